"""Quality rules in a cascade: the rules that reject most for their cost come first."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marginlake.llm.text_blocks import slices

SPACES, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SMALL_LETTERS = CAPITALS.lower()
LETTERLESS = re.compile(rb"(?<![^ \t\n\x0b\x0c\r])[\x21-\x40\x5b-\x60\x7b-\x7e]+(?![^ \t\n\x0b\x0c\r])")
WORD_AGAIN = re.compile(rb"(?<![^ \t\n\x0b\x0c\r])([^ \t\n\x0b\x0c\r]+)[ \t\n\x0b\x0c\r]+(?=\1(?![^ \t\n\x0b\x0c\r]))")
CUT_LINE = re.compile(rb"(?:\.\.\.|\xe2\x80\xa6)[ \t\r]*(?:\n|\Z)")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text, from its UTF-8 bytes and its counts."""
    name: str
    rejects: Callable[[bytes, dict[str, int]], bool]


def _without(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


# For languages that put spaces between words.
RULES = (
    Rule("symbols", lambda text, c: 10 * c["n_symbols"] > c["n_words"]),
    Rule("word length", lambda text, c: not 2 * c["n_words"] <= c["word_chars"] <= 15 * c["n_words"]),
    Rule("repeated lines", lambda text, c: 2 * c["n_dup_lines"] > text.count(b"\n") + 1),
    Rule("capitals", lambda text, c: 2 * _without(text, CAPITALS) > _without(text, SMALL_LETTERS)),
    Rule("words without letters", lambda text, c: 5 * sum(1 for _ in LETTERLESS.finditer(text)) > c["n_words"]),
    Rule("stuttering", lambda text, c: 5 * sum(1 for _ in WORD_AGAIN.finditer(text)) > c["n_words"]),
    Rule("cut lines", lambda text, c: 10 * sum(1 for _ in CUT_LINE.finditer(text)) > 3 * (text.count(b"\n") + 1)),
)


class Numbers(dict):
    """Numbers words in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """For each text, how many of its words lie in runs of three words that the text has at least twice."""
    numbers = Numbers()
    words = np.concatenate([np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if len(words) < 3:
        return np.zeros(len(texts), np.int64)
    pairs = words[:-2] * len(numbers) + words[1:-1]
    if len(numbers) >= 1 << 21:  # keeps the next product below 2^63
        pairs = np.unique(pairs, return_inverse=True)[1]
    runs = pairs * len(numbers) + words[2:]
    whole = np.flatnonzero(owner[:-2] == owner[2:])
    order = whole[np.argsort(runs[whole], kind="stable")]  # equal runs of one text end up side by side
    first, second = order[:-1], order[1:]
    again = (runs[first] == runs[second]) & (owner[first] == owner[second])
    starts = np.concatenate([first[again], second[again]])
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[starts + i] = True
    return np.bincount(owner[covered], minlength=len(texts))


def text_counts(texts: pa.Array) -> tuple[list[bytes], dict[str, np.ndarray]]:
    """The bytes of each text and its counts, by name; a null text is empty."""
    texts = pc.fill_null(texts, "")
    data = texts.cast(pa.binary()).to_pylist()
    words = [text.split() for text in data]
    lines = [[line for line in text.split(b"\n") if line.strip()] if b"\n" in text else () for text in data]
    chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    return data, dict(zip(COUNTS, (
        np.array([len(w) for w in words], np.int64), chars - np.array([_without(t, SPACES) for t in data], np.int64),
        np.array([_without(t, SYMBOLS) for t in data], np.int64),
        np.array([len(one) - len(set(one)) for one in lines], np.int64), repeated_words(words))))


def passes_base(counts: dict[str, np.ndarray], least_words: int) -> np.ndarray:
    """Texts with enough words, of which at most half lie in repeated runs."""
    return (counts["n_words"] >= least_words) & (100 * counts["n_repeat_words"] <= 50 * counts["n_words"])


def cheapest_first(rules: Sequence[Rule], seconds: np.ndarray, rejects: np.ndarray) -> list[Rule]:
    """Order rules by rejections per second, counting only texts that no earlier rule rejects.

    ``rejects`` has a row per text and a column per rule.
    """
    left, rest, order = np.ones(len(rejects), bool), list(range(len(rules))), []
    while rest:
        best = max(rest, key=lambda i: ((rejects[left, i].sum() + 1e-3) / max(seconds[i], 1e-9), -i))
        order.append(rules[best])
        rest.remove(best)
        left &= ~rejects[:, best]
    return order


def order_rules(docs: DataFrame, rules: Sequence[Rule], least_words: int, sample_rows: int) -> list[Rule]:
    """Time every rule on a sample of texts, in one task, and put those that reject most for their cost first."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejects = np.zeros(len(rules)), [np.zeros((0, len(rules)), bool)]
        for batch in slices(batches, "text", 2 << 20):
            data, counts = text_counts(batch.column("text"))
            found = []
            for row in np.flatnonzero(passes_base(counts, least_words)):
                of_text = {name: int(values[row]) for name, values in counts.items()}
                found.append([])
                for i, rule in enumerate(rules):
                    begin = time.perf_counter()
                    found[-1].append(bool(rule.rejects(data[row], of_text)))
                    seconds[i] += time.perf_counter() - begin
            rejects.append(np.array(found, bool).reshape(-1, len(rules)))
        order = cheapest_first(rules, seconds, np.concatenate(rejects))
        yield pa.RecordBatch.from_pydict({"rule": [rule.name for rule in order]})

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=7).repartition(1)
    by_name = {rule.name: rule for rule in rules}
    return [by_name[row.rule] for row in sample.mapInArrow(measure, "rule string").collect()]


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, least_words: int = 50, sample_rows: int = 500,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count what tells the quality of whole texts and reject the poor ones.

    Words are separated by spaces, tabs and line ends.  A text fails the base rules with
    fewer than ``least_words`` words, or if over half of them lie in runs of three that the
    text repeats.  The other rules form a cascade: their cost and what they reject is
    measured on about ``sample_rows`` texts, drawn at random; then each rule judges only the texts
    that all rules before it accept.  The order changes the time this takes, never the verdict.

    Returns one row per input row: the id, ``n_words``, ``word_chars``, ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (equal to an earlier line, blank ones left out),
    ``n_repeat_words``, ``base_failed`` and ``kept``.  Null and empty texts have no words
    and fail; repeated rows are judged alike; further columns are ignored.
    """
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("two rules have the same name")
    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    ordered = order_rules(rows.select("text"), rules, least_words, sample_rows) or list(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            data, counts = text_counts(batch.column("text"))
            passed = passes_base(counts, least_words)
            kept = passed.copy()
            for row in np.flatnonzero(passed):
                of_text = {name: int(values[row]) for name, values in counts.items()}
                kept[row] = not any(rule.rejects(data[row], of_text) for rule in ordered)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), **counts, "base_failed": ~passed, "kept": kept})

    columns = "id long, " + "".join(name + " long, " for name in COUNTS) + "base_failed boolean, kept boolean"
    return rows.mapInArrow(judge, columns).withColumnRenamed("id", id_column)
