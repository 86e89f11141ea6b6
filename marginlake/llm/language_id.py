"""Language identification by cross-parsing texts with samples of each language.

A sample of labelled text per language is indexed by its suffix automaton.  A text is
parsed greedily into the longest phrases that occur in a sample; the language whose
sample needs the fewest phrases, each weighed by the bits that point into the sample,
is the text's language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlake.llm.text_blocks import slices

UNKNOWN = "und"
GAP = 1  # code of everything between words
LETTER_CODES, RARE_CODES = 94, 32  # own codes for the commonest letters; the others share the rest
CODES = 2 + LETTER_CODES + RARE_CODES
SEGMENT = 512  # letters and gaps parsed as one piece of a text


@dataclass(frozen=True)
class PhraseModel:
    """Suffix automata of all languages, with only the moves that exist.

    The move of a state at a code stands at ``place[state] + code``, if ``owner`` there is
    the state; otherwise the phrase can't go on.  Rows of moves lie interleaved, so a
    language takes about 20 bytes for each letter of its sample.
    """
    languages: tuple[str, ...]
    roots: np.ndarray
    bits: np.ndarray
    place: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    codes: np.ndarray

    def follow(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The next state, or 0."""
        at = self.place.take(state) + code
        return self.target.take(at) * (self.owner.take(at) == state)


def letter_codes(samples: Sequence[str]) -> np.ndarray:
    """The code of every code point: 0 for none, ``GAP`` for all but letters."""
    codes = np.full(0x110000, GAP, np.uint8)
    letters = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)
    codes[letters] = 2 + LETTER_CODES + np.flatnonzero(letters) % RARE_CODES
    seen = Counter(c for sample in samples for c in sample.lower() if c.isalpha())
    for i, (letter, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:LETTER_CODES]):
        codes[ord(letter)] = 2 + i
    return codes


def encode(text: str, codes: np.ndarray) -> np.ndarray:
    """Codes of the lower-cased text, with every run of other characters as one gap."""
    found = codes[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = found != GAP
    keep[1:] |= found[:-1] != GAP
    return found[keep]


def suffix_automaton(sequence: Sequence[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts the sequence's substrings from state 0."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in sequence:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
        last = new
    return moves


def interleave(automaton: Sequence[Mapping[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay the moves of all states into one row: where each state starts, and the state and target at each place.

    States with several moves take the next window in which all of them fit; those with one
    move fill the gaps.  Free places have the owner -1.
    """
    moves = sum(map(len, automaton))
    free = np.ones(3 * moves + 4 * CODES, bool)
    place = np.zeros(len(automaton), np.int32)
    at, window = 0, CODES
    for state in sorted((s for s, m in enumerate(automaton) if len(m) > 1), key=lambda s: -len(automaton[s])):
        while True:
            if at + window + CODES > len(free):
                free = np.concatenate([free, np.ones(len(free), bool)])
            fits = np.logical_and.reduce([free[at + code:at + code + window] for code in automaton[state]])
            first = int(fits.argmax())
            if fits[first]:
                break
            at += window // 2
        place[state] = at + first
        free[[at + first + code for code in automaton[state]]] = False
    single = [(state, *m) for state, m in enumerate(automaton) if len(m) == 1]
    if single:
        states, codes = np.array(single).T
        free = np.concatenate([free, np.ones(len(single), bool)])
        place[states] = np.flatnonzero(free[CODES:])[:len(single)] + CODES - codes
    size = int(place.max()) + CODES
    owner, target = np.full(size, -1, np.int32), np.zeros(size, np.int32)
    for state, found in enumerate(automaton):
        for code, following in found.items():
            owner[place[state] + code], target[place[state] + code] = state, following
    return place, owner, target


def build_model(samples: Mapping[str, str]) -> PhraseModel:
    """Index a sample of text for each language."""
    codes = letter_codes(list(samples.values()))
    roots, bits, states, places = [], [], 1, CODES
    parts = [(np.zeros(1, np.int32), np.full(CODES, -1, np.int32), np.zeros(CODES, np.int32))]  # state 0 has no moves
    for language in sorted(samples):
        sequence = encode(samples[language], codes)
        place, owner, target = interleave(suffix_automaton(sequence.tolist()))
        parts.append((place + places, np.where(owner < 0, -1, owner + states), target + states))
        roots.append(states)
        bits.append(np.log2(len(sequence) + 2))
        states += len(place)
        places += len(owner)
    return PhraseModel(tuple(sorted(samples)), np.array(roots, np.int32), np.array(bits),
                       *(np.concatenate(x).astype(np.int32) for x in zip(*parts)), codes)


def phrase_counts(model: PhraseModel, texts: Sequence[np.ndarray]) -> np.ndarray:
    """Phrases needed by each encoded text (rows) in each language (columns).

    Texts are parsed in segments, side by side, one letter of every segment at a time.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    segments = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), segments)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(segments) - segments, segments)
    long = np.minimum(SEGMENT, sizes[owner] - place * SEGMENT)
    start = (np.cumsum(sizes) - sizes)[owner] + place * SEGMENT
    order = np.argsort(-long, kind="stable")
    owner, long, start = owner[order], long[order], start[order]
    text = np.concatenate(texts) if len(texts) else np.zeros(0, np.uint8)
    first_moves = model.follow(model.roots[:, None], np.arange(CODES))
    first_moves = np.where(first_moves == 0, model.roots[:, None], first_moves)
    active = np.searchsorted(-long, -np.arange(SEGMENT), "left")
    state = np.repeat(model.roots[:, None], len(owner), 1)
    phrases = np.ones((len(model.roots), len(owner)), np.int32)
    for step in range(int(long[0]) if len(long) else 0):
        n = active[step]
        code = text[start[:n] + step]
        following = model.follow(state[:, :n], code)
        ended = following == 0
        phrases[:, :n] += ended
        state[:, :n] = np.where(ended, first_moves[:, code], following)
    return np.stack([np.bincount(owner, row, len(texts)) for row in phrases], 1)


def sample_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                     id_column: str = "doc_id", sample_chars: int = 24_000, sample_docs: int = 64) -> dict[str, str]:
    """Draw a sample of labelled text for each language, for fitting only.

    Of each language up to ``sample_docs`` documents are drawn by a hash of their id,
    shorter ones first where they are under an eighth of the sample, and joined up to
    ``sample_chars`` characters.  That bounds what reaches Spark's driver.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"),
                           F.col(text_column).alias("text")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    ranked = Window.partitionBy("lang").orderBy("large", "draw", "id")
    drawn = (rows.select("id", "lang", (F.length("text") > sample_chars // 8).alias("large"),
                         F.xxhash64("id").alias("draw"))
             .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= sample_docs))
    places = {(r.lang, r.id): r.place for r in drawn.collect()}
    texts = rows.where(F.col("id").isin(sorted({i for _, i in places}))) if places else rows.limit(0)
    samples: dict[str, str] = {}
    found = texts.select("lang", "id", F.substring("text", 1, sample_chars).alias("text")).collect()
    for row in sorted(found, key=lambda r: (r.lang, places.get((r.lang, r.id), 0), r.text)):
        samples[row.lang] = (samples.get(row.lang, "") + " " + row.text)[:sample_chars]
    return samples


def identify_languages(docs: DataFrame, samples: Mapping[str, str], id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id, ``lang_pred`` (a key of ``samples``) and
    ``score``, the share of the runner-up's bits that the best language saves (0 for a
    tie, 1 if there is one language only).  A text that is null or has no letter gets
    ``und`` and 0, and so do all texts if there are no samples.  Ties go to the language
    that sorts first.  Further columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(build_model(samples) if samples else None)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        for batch in slices(batches, "text", 4 << 20):
            n = batch.num_rows
            names, scores = np.full(n, UNKNOWN, object), np.zeros(n)
            if fitted:
                texts = [encode(text or "", fitted.codes) for text in batch.column("text").to_pylist()]
                known = np.array([bool((t != GAP).any()) for t in texts], bool)
                bits = phrase_counts(fitted, texts) * fitted.bits
                best = bits.argmin(1)
                least = bits.min(1)
                second = np.partition(bits, 1, 1)[:, 1] if bits.shape[1] > 1 else np.full(n, np.inf)
                names[known] = np.array(fitted.languages, object)[best[known]]
                scores[known] = 1 - least[known] / second[known]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["id", "lang_pred", "score"])

    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    return rows.mapInArrow(identify, "id long, lang_pred string, score double").withColumnRenamed("id", id_column)
