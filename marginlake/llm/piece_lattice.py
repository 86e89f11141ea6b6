"""N-best SentencePiece segmentation of texts, and decoding."""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlake.llm.text_blocks import slices

# Letters, or other characters, with the spaces before them; no piece may cross these units.
UNIT = regex.compile(r" *(?:\p{L}+|[^\p{L} ]+)| +")

Segmentation = tuple[float, tuple[int, ...]]


@dataclass(frozen=True)
class Pieces:
    """A SentencePiece vocabulary, with spaces written as such.

    ``trie`` holds the pieces by character, with the score and ids of a piece at the key
    ``""`` of its last node; ``output`` has the bytes that each id decodes to.
    """
    trie: dict
    bytes_from: int
    byte_score: float
    output: tuple[bytes, ...]


def load_pieces(model_file: str) -> Pieces:
    """Read the vocabulary of a SentencePiece model with byte fallback.

    The model's own scores are kept; in a BPE vocabulary they rank the merges.  A byte piece costs more than any other, since it only
    stands in for characters that no piece holds.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (
        model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    lowest = min((score for i in plain if (score := model.get_score(i)) > -1e6), default=0.0)
    trie: dict = {}
    output = [b""] * size
    for i in plain:
        piece = model.id_to_piece(i).replace("\u2581", " ")
        if len(UNIT.findall(piece)) > 1:
            raise ValueError("a piece joins letters to other characters: " + piece)
        node = trie
        for character in piece:
            node = node.setdefault(character, {})
        node[""] = (max(model.get_score(i), lowest - 1), (i,))
        output[i] = piece.encode()
    spelled = [i for i in range(size) if model.is_byte(i)]
    if len(spelled) != 256:
        raise ValueError(model_file + " has no byte pieces, so it can't encode every text")
    for byte, i in enumerate(spelled):
        output[i] = bytes([byte])
    return Pieces(trie, spelled[0], lowest - 10, tuple(output))


def n_best(unit: str, pieces: Pieces, n: int) -> list[Segmentation]:
    """The ``n`` segmentations of a unit with the highest scores, best first.

    A forward Viterbi pass finds the best score of every prefix.  The backward A* search
    extends segmentations of suffixes to the left; the prefix scores tell exactly how good
    each one can become, so it completes them in order of their scores.
    """
    size, trie = len(unit), pieces.trie
    best = [0.0] + [-np.inf] * size
    edges: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
    for start in range(size):
        so_far, node, end = best[start], trie, start
        while end < size and (node := node.get(unit[end])) is not None:
            end += 1
            if "" in node:
                score, ids = node[""]
                edges[end].append((start, score, ids))
                if so_far + score > best[end]:
                    best[end] = so_far + score
        if unit[start] not in trie or "" not in trie[unit[start]]:
            spelled = unit[start].encode("utf-8", "surrogatepass")
            score = len(spelled) * pieces.byte_score
            edges[start + 1].append((start, score, tuple(pieces.bytes_from + b for b in spelled)))
            best[start + 1] = max(best[start + 1], so_far + score)
    found: list[Segmentation] = []
    # Of equally good ones, the nearest to the start of the unit goes first; the number settles ties.
    queue: list[tuple] = [(-best[size], size, 0, 0.0, None)]
    pushed = 0
    while queue and len(found) < n:
        total, end, _, score, chain = heapq.heappop(queue)
        if end == 0:
            chosen: list[int] = []
            while chain:
                chosen.extend(chain[0])
                chain = chain[1]
            found.append((-total, tuple(chosen)))
            continue
        for start, more, chunk in edges[end]:
            pushed += 1
            heapq.heappush(queue, (-(best[start] + more + score), start, pushed, more + score, (chunk, chain)))
    return found


def best_sums(losses: np.ndarray, n: int) -> list[tuple[float, dict[int, int]]]:
    """The ``n`` smallest sums that take one entry of each row, as (sum, {row: entry}).

    Rows ascend from 0, the loss of their best entry; rows at 0 are left out of the dict.
    Only the ``n`` - 1 rows with the smallest second entries can matter.
    """
    if losses.shape[1] < 2 or not len(losses):
        return [(0.0, {})]
    second = losses[:, 1]
    rows = np.argpartition(second, n - 2)[:n - 1] if len(second) > n - 1 else np.arange(len(second))
    rows = rows[np.lexsort((rows, second[rows]))]
    queue, found = [(0.0, (0,) * len(rows))], []
    seen = {queue[0][1]}
    while queue and len(found) < n:
        total, entries = heapq.heappop(queue)
        found.append((total, {int(r): e for r, e in zip(rows, entries) if e}))
        for i, row in enumerate(rows):
            entry = entries[i] + 1
            following = entries[:i] + (entry,) + entries[i + 1:]
            if entry < losses.shape[1] and losses[row, entry] < np.inf and following not in seen:
                seen.add(following)
                heapq.heappush(queue, (total + losses[row, entry] - losses[row, entry - 1], following))
    return found


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the runs of ``flat`` that begin at ``starts`` and have ``sizes``."""
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


class UnitTable(dict):
    """The numbers of the distinct units that a task has met, and their n-best segmentations."""

    def __init__(self, pieces: Pieces, n: int):
        super().__init__()
        self.pieces, self.n = pieces, n
        self.flat, self.starts, self.sizes, self.scores = array("i"), array("q"), array("i"), array("d")
        self.exact_chars = array("q")  # characters of a unit, or 0 if its best segmentation doesn't decode to it

    def __missing__(self, unit: str) -> int:
        number = self[unit] = len(self)
        segmentations = n_best(unit, self.pieces, self.n)
        spelled = b"".join(map(self.pieces.output.__getitem__, segmentations[0][1]))
        self.exact_chars.append(len(unit) if spelled == unit.encode("utf-8", "surrogatepass") else 0)
        for score, ids in segmentations + [(-np.inf, ())] * (self.n - len(segmentations)):
            self.starts.append(len(self.flat))
            self.sizes.append(len(ids))
            self.scores.append(score)
            self.flat.extend(ids)
        return number

    def table(self) -> tuple[np.ndarray, ...]:
        shaped = [np.array(x).reshape(-1, self.n) for x in (self.starts, self.sizes, self.scores)]
        return np.array(self.flat), *shaped


def decoded(ids: Iterable[int], output: Sequence[bytes]) -> str:
    """The text that piece ids stand for, without the space that encoding put first."""
    return b"".join(map(output.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_pieces(docs: DataFrame, pieces: Pieces, n: int = 1, id_column: str = "doc_id",
                  text_column: str = "text", units_at_once: int = 400_000, verify: bool = False) -> DataFrame:
    """Encode whole texts as their ``n`` best segmentations into pieces.

    A space is put before each text, as the library does.  The lattice of a text falls
    apart where no piece can cross; each distinct unit is searched once by ``n_best`` and
    the best sums over the units give the best segmentations of the text.  A task drops
    its units after ``units_at_once`` distinct ones, which bounds its memory only.

    Returns one row per input row: the id, ``score`` and ``ids`` of the best segmentation,
    and ``others``, an array of score and ids of the next ones (shorter if there are
    fewer).  Null and empty texts have a score of 0, no ids and no others; further
    columns are ignored.  With ``verify`` the best ids are decoded again, unit by unit, and
    ``exact`` says whether that gave the text (an empty one for null).
    """
    if n < 1:
        raise ValueError("n must be 1 or more")
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = UnitTable(vocabulary.value, n)
        for batch in slices(batches, "text", 2 << 20):
            if len(known) > units_at_once:
                known = UnitTable(vocabulary.value, n)
            texts = batch.column("text").to_pylist()
            units = [np.fromiter(map(known.__getitem__, UNIT.findall(" " + text)), np.int64) if text
                     else np.zeros(0, np.int64) for text in texts]
            flat, starts, sizes, scores = known.table()
            every = np.concatenate(units)
            ids = gather(flat, starts[every, 0], sizes[every, 0])
            ends = np.concatenate([[0], np.cumsum(sizes[every, 0])])[np.cumsum([0, *map(len, units)])]
            totals = [float(scores[u, 0].sum()) for u in units]
            other_scores, other_ids, n_others = [], [ids[:0]], [0]
            for unit, total in zip(units, totals):
                ranked = best_sums(scores[unit, :1] - scores[unit], n)[1:] if n > 1 else []
                n_others.append(len(ranked))
                for loss, changes in ranked:
                    entry = np.zeros(len(unit), np.int64)
                    entry[list(changes)] = list(changes.values())
                    other_scores.append(total - loss)
                    other_ids.append(gather(flat, starts[unit, entry], sizes[unit, entry]))
            other_ends = pa.array(np.cumsum(list(map(len, other_ids))), pa.int32())
            others = pa.ListArray.from_arrays(pa.array(np.cumsum(n_others), pa.int32()), pa.StructArray.from_arrays(
                [pa.array(other_scores, pa.float64()), pa.ListArray.from_arrays(other_ends, np.concatenate(other_ids))],
                ["score", "ids"]))
            columns = {"id": batch.column("id"), "score": pa.array(totals),
                       "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids), "others": others}
            if verify:
                exact = np.array(known.exact_chars)
                columns["exact"] = pa.array([not text or int(exact[unit].sum()) == len(text) + 1
                                             for text, unit in zip(texts, units)], pa.bool_())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    return rows.mapInArrow(encode, "id long, score double, ids array<int>, "
                                   "others array<struct<score: double, ids: array<int>>>" + ", exact boolean" * verify
                           ).withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, pieces: Pieces, id_column: str = "doc_id",
                  ids_column: str = "ids") -> DataFrame:
    """Turn arrays of piece ids back into texts, without the space that encoding put first.

    Returns one row per input row: the id and ``text``; null and empty arrays give an
    empty text.  Bytes that are not valid UTF-8 become U+FFFD, and an id that the
    vocabulary lacks raises an error.
    """
    output = encoded.sparkSession.sparkContext.broadcast(pieces.output)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = output.value
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [decoded(ids or (), pieces_of) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(decode, "id long, text string").withColumnRenamed("id", id_column)
