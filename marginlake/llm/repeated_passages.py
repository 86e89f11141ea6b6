"""Passages that repeat across or within documents, by a sparse suffix array.

Only suffixes that begin at content-selected positions are kept: places whose next words
hash lowest within a window.  Equal passages select equal places, so any long enough
repeat has suffixes that start with the same words.  Sorting all suffixes puts those next
to each other, ordered by the words around them.  Neighbours that agree in these too are
extended to the left and right on the texts.  Where they differ, texts may still share a
passage with others further off, so every run of words of the least length there is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlake.llm.text_blocks import MIX_1, mix, shingles, slices, text_bytes, words
from marginlake.session import checkpoint_dir

SLICE = 1 << 20  # bytes of text handled at a time
GRAM = 8  # words that decide whether a position is selected
NONE = np.uint64(2**64 - 1)


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every full window of ``width`` values, at the window's first place."""
    span = 1
    while 2 * span <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    return choose(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def run_hashes(owner: np.ndarray, hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of the next ``width`` words at each word, or ``NONE`` where the text has fewer."""
    found = np.full(len(owner), NONE)
    ends = np.arange(width - 1, len(owner))
    whole = ends[owner[ends] == owner[ends - width + 1]] - width + 1
    total = np.zeros(len(whole), np.uint64)
    for i in range(width):
        total = total * MIX_1 + hashes[whole + i]
    found[whole] = mix(total) >> np.uint64(1)
    return found


def selected_suffixes(owner: np.ndarray, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept suffixes, and the hash of the first ``window`` words of each.

    Of any ``window`` neighbouring places with enough words after them, at least one is
    kept.  Of places in a row that are alike, as when one word is repeated, the first is.
    """
    reach = run_hashes(owner, hashes, window)
    order = np.where(reach == NONE, NONE, run_hashes(owner, hashes, GRAM))
    pad = np.full(window - 1, NONE)
    lowest = sliding(np.concatenate([pad, order, pad]), window, np.minimum)
    lowest[lowest == NONE] = 0
    kept = (sliding(lowest, window, np.maximum) == order) & (order != NONE)
    kept[1:] &= (order[1:] != order[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(kept)
    return at, reach[at]


def surroundings(owner: np.ndarray, hashes: np.ndarray, at: np.ndarray, before: int, after: int) -> np.ndarray:
    """A hash of the words from ``before`` places ahead of each position up to ``after`` behind it, within its text."""
    total = np.zeros(len(at), np.uint64)
    for i in range(-before, after):
        place = np.clip(at + i, 0, max(len(owner) - 1, 0))
        inside = (place == at + i) & (owner[place] == owner[at])
        total = total * MIX_1 + np.where(inside, hashes[place], np.uint64(0))
    return mix(total)


def suffix_table(docs: DataFrame, least_words: int) -> DataFrame:
    """Each document's number of words, two hashes of its words, and its kept suffixes.

    A suffix has the hash of its first words and of all words ``around`` it that a passage of
    ``least_words`` words can hold together with these.
    """
    window = least_words // 2

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            data, offsets = text_bytes(batch.column("text"))
            owner, _, _, hashes = words(data, offsets)
            n_words = np.bincount(owner, minlength=batch.num_rows)
            firsts = np.cumsum(n_words) - n_words
            place = np.arange(len(owner)) - firsts[owner]
            both = np.zeros((2, batch.num_rows), np.uint64)
            if len(owner):
                for i in (0, 1):
                    keyed = mix(hashes + MIX_1 * mix(place.astype(np.uint64) + np.uint64(i << 40)))
                    both[i, n_words > 0] = np.add.reduceat(keyed, firsts[n_words > 0])
            at, reach = selected_suffixes(owner, hashes, window)
            lists = np.concatenate([[0], np.cumsum(np.bincount(owner[at], minlength=batch.num_rows))])
            around = surroundings(owner, hashes, at, window - 1, least_words)
            suffixes = pa.StructArray.from_arrays(
                [pa.array(reach.view(np.int64)), pa.array(around.view(np.int64)), pa.array(place[at], pa.int32())],
                ["words", "around", "place"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, both.view(np.int64)), pa.array(n_words, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(lists, pa.int32()), suffixes)],
                ["id", "words_1", "words_2", "n_words", "suffixes"])

    return docs.mapInArrow(select, "id long, words_1 long, words_2 long, n_words int, "
                                   "suffixes array<struct<words: long, around: long, place: int>>")


def equal_neighbours(suffixes: DataFrame) -> DataFrame:
    """Sort the suffixes and pair each one with its predecessor if both start with the same words.

    Returns ``a``, ``place_a``, ``b``, ``place_b`` and ``alike``, whether the words around both are the same.
    Rows are range-partitioned by words, surroundings and id, so a passage that very many documents
    share is spread over tasks.  The first and last suffix of every partition are compared
    with those of the partitions beside it in a second step.
    """
    columns = ("words", "around", "id", "place")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, last = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(c).to_numpy() for c in columns]
            if before is None:
                yield edge(rows, 0)
                before = [r[:0] for r in rows]
            joined = [np.concatenate([b, r]) for b, r in zip(before, rows)]
            at = np.flatnonzero(joined[0][1:] == joined[0][:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(joined[0][at]), *(pa.array(joined[c][at + s]) for s in (0, 1) for c in (1, 2, 3)),
                 pa.array(np.zeros(len(at), bool))], names)
            before = last = [r[-1:] for r in rows]
        if last is not None:
            yield edge(last, 0)

    names = ["words", "around_a", "a", "place_a", "around_b", "b", "place_b", "edge"]

    def edge(rows: list[np.ndarray], i: int) -> pa.RecordBatch:
        one = [pa.array(r[i:i + 1]) for r in rows]
        return pa.RecordBatch.from_arrays([*one, *one[1:], pa.array([True])], names)

    ordered = suffixes.select(*columns).repartitionByRange("words", "around", "id").sortWithinPartitions(*columns)
    found = ordered.mapInArrow(pair, "words long, around_a long, a long, place_a int, around_b long, b long, place_b int, "
                                     "edge boolean").checkpoint()
    row = Window.partitionBy("words").orderBy("around_a", "a", "place_a")
    before = [F.lag(c).over(row).alias("before_" + c) for c in ("around_a", "a", "place_a")]
    across = found.where("edge").select(*before, "around_b", "b", "place_b").where(
        "before_a IS NOT NULL AND (before_a <> b OR before_place_a <> place_b)").withColumnsRenamed(
        {"before_" + c: c for c in ("around_a", "a", "place_a")})
    return found.where("NOT edge").unionByName(across, allowMissingColumns=True).select(
        "a", "place_a", "b", "place_b", (F.col("around_a") == F.col("around_b")).alias("alike"))


def runs_around(texts: DataFrame, least_words: int) -> DataFrame:
    """The hash of every run of ``least_words`` words that holds the first words of a suffix at one of ``places``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            owner, _, _, hashes = words(*text_bytes(batch.column("text")))
            firsts = np.searchsorted(owner, np.arange(batch.num_rows))
            places = batch.column("places")
            at = firsts[np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())] + places.flatten().to_numpy()
            whole = run_hashes(owner, hashes, least_words)
            near = np.zeros(len(owner), bool)
            for back in range(least_words // 2):
                start = at - back
                near[start[(start >= 0) & (owner[np.maximum(start, 0)] == owner[at])]] = True
            starts = np.flatnonzero(near & (whole != NONE))
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole[starts].view(np.int64)), batch.column("id").take(pa.array(owner[starts])),
                 pa.array(starts - firsts[owner[starts]], pa.int32())], ["words", "id", "place"])

    return texts.select("id", "text", "places").mapInArrow(find, "words long, id long, place int")


def _runs(a: np.ndarray, b: np.ndarray, seeds: list[dict], least: int) -> Iterator[tuple[int, int, int]]:
    """Longest common runs of words through the seeds: first place in each text, and length."""
    reached: dict[int, int] = {}
    for seed in sorted(seeds, key=lambda s: s["place_a"]):
        i, j = seed["place_a"], seed["place_b"]
        if reached.get(i - j, -1) > i:
            continue
        left = right = 0
        while n := min(i - left, j - left, 256):  # extend by up to 256 words at a time
            unlike = np.flatnonzero(a[i - left - n:i - left] != b[j - left - n:j - left])
            left += n - 1 - int(unlike[-1]) if len(unlike) else n
            if len(unlike):
                break
        while n := min(len(a) - i - right, len(b) - j - right, 256):
            unlike = np.flatnonzero(a[i + right:i + right + n] != b[j + right:j + right + n])
            right += int(unlike[0]) if len(unlike) else n
            if len(unlike):
                break
        reached[i - j] = i + right
        if left + right >= least:
            yield i - left, j - left, left + right


def extend_matches(pairs: DataFrame, texts: DataFrame, least_words: int) -> DataFrame:
    """Extend seeds on the texts; returns ``id``, ``start``, ``end`` (code points) and ``other`` id of each repeat."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a", SLICE), "text_b", SLICE):
            sides = []
            for name in ("text_a", "text_b"):
                data, offsets = text_bytes(batch.column(name))
                owner, starts, ends, hashes = words(data, offsets)
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                sides.append((np.searchsorted(owner, np.arange(batch.num_rows + 1)), hashes,
                              points[starts], points[ends], points[offsets]))
            found = []
            a_ids, b_ids = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            for row, seeds in enumerate(batch.column("seeds").to_pylist()):
                (at_a, hash_a, *_), (at_b, hash_b, *_) = sides
                for i, j, n in _runs(hash_a[at_a[row]:at_a[row + 1]], hash_b[at_b[row]:at_b[row + 1]],
                                     seeds, least_words):
                    for side, first, own, other in ((sides[0], i, a_ids[row], b_ids[row]),
                                                    (sides[1], j, b_ids[row], a_ids[row])):
                        word, base = side[0][row] + first, side[4][row]
                        found.append((own, int(side[2][word] - base), int(side[3][word + n - 1] - base), other))
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64()))],
                ["id", "start", "end", "other"])

    joined = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.select("a", "b", "seeds", "text_a", "text_b").mapInArrow(
        extend, "id long, start int, end int, other long")


def merged_spans(spans: F.Column) -> F.Column:
    """Unite the overlapping and touching ones of an array of (start, end)."""
    none = F.array().cast("array<struct<start: int, end: int>>")

    def add(done: F.Column, span: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), none, add)


def repeated_passages(docs: DataFrame, least_words: int = 50, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Find every passage of at least ``least_words`` words that occurs more than once.

    Words are compared without case and punctuation.  Documents with the same words are
    represented by the one with the smallest id; each of them repeats as a whole.

    Returns one row per input row: the id, ``copy_of`` (that smallest id), ``spans`` (the
    repeated parts of the text as start and end in code points, merged, in order) and
    ``shares_with`` (ids of documents beside it in the sorted suffixes that hold one of
    its passages; following these leads to all of them).  Texts that are null or have
    fewer words have neither.  A run of one repeated word doesn't repeat itself.  Further
    columns are ignored.
    """
    if least_words < 2 * GRAM:
        raise ValueError(f"least_words must be {2 * GRAM} or more")
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    table = suffix_table(rows, least_words).checkpoint()
    classes = table.where("n_words > 0").groupBy("words_1", "words_2").agg(
        F.min("id").alias("copy_of"), F.count("*").alias("copies"))
    firsts = table.join(classes.select(F.col("copy_of").alias("id")), "id", "left_semi")
    suffixes = firsts.select("id", F.explode("suffixes").alias("s")).select("s.words", "s.around", "id", "s.place")
    neighbours = equal_neighbours(suffixes)
    sides = F.explode(F.array(*(F.struct(F.col(c).alias("id"), F.when(~F.col("alike"), F.col("place_" + c)).alias("place"))
                                for c in ("a", "b")))).alias("s")
    needed = neighbours.select("alike", sides).groupBy("s.id").agg(F.collect_set("s.place").alias("places"))
    texts = rows.join(needed, "id").dropDuplicates(["id"]).checkpoint()
    runs = runs_around(texts.where(F.size("places") > 0), least_words).withColumn("around", F.lit(0).cast("long"))
    pairs = neighbours.where("alike").unionByName(equal_neighbours(runs)).groupBy("a", "b").agg(
        F.collect_list(F.struct("place_a", "place_b")).alias("seeds")).checkpoint()
    repeats = extend_matches(pairs, texts, least_words).groupBy(F.col("id").alias("copy_of")).agg(
        merged_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.collect_set("other")).alias("shares_with"))
    named = table.select("id", "words_1", "words_2", "n_words").join(classes, ["words_1", "words_2"], "left")
    whole = (F.col("copies") > 1) & (F.col("n_words") >= least_words)
    return named.join(repeats, "copy_of", "left").select(
        F.col("id").alias(id_column), F.coalesce("copy_of", "id").alias("copy_of"),
        F.coalesce(whole, F.lit(False)).alias("repeats_whole"), F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("shares_with", F.array()).alias("shares_with"))
