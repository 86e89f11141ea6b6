"""Near-duplicate texts by consistent weighted sampling of their shingles.

Texts are bags of word shingles weighed by frequency and rarity.  Their similarity is
the weighted Jaccard similarity: the sum of the smaller weights over the sum of the
larger ones.  A consistent weighted sample of two texts agrees with that probability,
so texts that agree in all samples of some band are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlake.llm.components import connected_components
from marginlake.llm.text_blocks import MIX_1, mix, slices, weighted_shingles
from marginlake.session import checkpoint_dir

BUCKETS = 1 << 16  # of shingle hashes, for document frequencies
DRAWS = 1 << 16  # entries in the tables of random draws

_random = np.random.RandomState(7)
GAMMA = _random.gamma(2.0, 1.0, DRAWS).astype(np.float32)
LOG_GAMMA = np.log(_random.gamma(2.0, 1.0, DRAWS)).astype(np.float32)
SEEDS = mix(np.arange(1, 1025, dtype=np.uint64) * MIX_1)
SLICE = 1 << 20  # bytes of text handled at a time


def document_counts(docs: DataFrame, width: int) -> np.ndarray:
    """In how many documents a shingle of each bucket occurs, and last the number of documents.

    Each task counts its own documents and Spark sums the counts, so the table has a fixed
    size whatever the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in slices(batches, "text", SLICE):
            _, hashes, _ = weighted_shingles(batch.column("text"), width)
            found[:-1] += np.bincount((hashes & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
            found[-1] += batch.num_rows
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])], ["bucket", "n"])

    summed = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = summed.toArrow()
    counts = np.zeros(BUCKETS + 1, np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def one_of_each_group(docs: DataFrame, width: int, bands: int = 12, rows: int = 6) -> DataFrame:
    """Ids of documents that share no band of plain minhashes with a smaller id.

    Of a group of near copies, however large, that leaves about one.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            owner, hashes, _ = weighted_shingles(batch.column("text"), width)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            keys = np.zeros((bands, len(starts)), np.uint64)
            for i in range(bands * rows if len(starts) else 0):
                lowest = np.minimum.reduceat(hashes * (SEEDS[i] | np.uint64(1)), starts)
                keys[i // rows] = mix(keys[i // rows] * MIX_1 + lowest + np.uint64(i))
            ids = batch.column("id").take(pa.array(np.repeat(owner[starts], bands)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys.T.ravel().view(np.int64))], ["id", "band"])

    lowest = docs.select("id", "text").mapInArrow(sketch, "id long, band long").groupBy("band").agg(F.min("id").alias("id"))
    return lowest.groupBy("id").agg(F.count("*").alias("n")).where(F.col("n") >= bands).select("id")


def shingle_weights(docs: DataFrame, width: int) -> np.ndarray:
    """Inverse document frequencies of shingles, by the bucket of their hash.

    A group of near copies counts once: otherwise a large group would make its own text
    common and cheap, and the few words in which its members differ would decide.  A
    bucket's other shingles add about the same small share of all documents to its count at
    any size, so what is common to many documents stands out and the rest weighs about the same.
    """
    counts = document_counts(docs.join(one_of_each_group(docs, width), "id", "left_semi"), width)
    return np.log1p(max(counts[-1], 1) / np.maximum(counts[:-1], 1)).astype(np.float32)


def sample_bands(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key for each band of improved consistent weighted samples of each text that has shingles.

    ``owner``, ``hashes`` and ``weights`` describe the shingles, sorted by text.
    """
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    logs = np.log(weights)
    keys = np.zeros((bands, len(starts)), np.uint64)
    for i in range(bands * rows):
        draw = mix(hashes + SEEDS[i])
        step = GAMMA[(draw & np.uint64(DRAWS - 1)).astype(np.int64)]
        shift = (draw >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
        level = np.floor(logs / step + shift)
        value = LOG_GAMMA[((draw >> np.uint64(16)) & np.uint64(DRAWS - 1)).astype(np.int64)] - step * (level - shift + 1)
        # The smallest value wins; the low bits name the sampled shingle and its level.
        name = (draw + level.astype(np.int64).astype(np.uint64) * MIX_1) >> np.uint64(32)
        ranked = ((value.astype(np.float64) + 4096) * 2.0**19).astype(np.uint64) << np.uint64(32) | name
        keys[i // rows] = mix(keys[i // rows] * MIX_1 + (np.minimum.reduceat(ranked, starts) & np.uint64(2**32 - 1))
                              + np.uint64(i))
    return keys.T


def signatures(docs: DataFrame, weights: np.ndarray, width: int, bands: int, rows: int) -> DataFrame:
    """Each document's band keys (none if it has no words), and two hashes of its bag of shingles."""
    table = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = table.value
        for batch in slices(batches, "text", SLICE):
            owner, hashes, counts = weighted_shingles(batch.column("text"), width)
            weight = counts.astype(np.float32) * idf[(hashes & np.uint64(BUCKETS - 1)).astype(np.int64)]
            present = np.unique(owner)
            bag = np.zeros((2, batch.num_rows), np.uint64)
            sizes = np.zeros(batch.num_rows + 1, np.int32)
            sizes[present + 1] = bands
            keys = np.zeros((0, bands), np.uint64)
            if len(owner):
                keys = sample_bands(owner, hashes, weight, bands, rows)
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                for i in (0, 1):
                    entries = mix(hashes + MIX_1 * mix(counts.astype(np.uint64) + np.uint64(i)))
                    bag[i, present] = np.add.reduceat(entries, starts)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), keys.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, bag.view(np.int64)), lists],
                                             ["id", "bag_1", "bag_2", "bands"])

    return docs.mapInArrow(sign, "id long, bag_1 long, bag_2 long, bands array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, width: int,
                  similarity: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts have at least the given weighted Jaccard similarity."""
    table = pairs.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = table.value
        for batch in slices(slices(batches, "text_a", SLICE), "text_b", SLICE):
            sides, total = [], np.zeros(batch.num_rows)
            for name in ("text_a", "text_b"):
                owner, hashes, counts = weighted_shingles(batch.column(name), width)
                weight = counts * idf[(hashes & np.uint64(BUCKETS - 1)).astype(np.int64)].astype(np.float64)
                total += np.bincount(owner, weight, batch.num_rows)
                sides.append((owner.astype(np.uint64) << np.uint64(48) | hashes, weight))
            (keys_a, weight_a), (keys_b, weight_b) = sides
            _, at_a, at_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
            common = np.bincount((keys_a[at_a] >> np.uint64(48)).astype(np.int64),
                                 np.minimum(weight_a[at_a], weight_b[at_b]), batch.num_rows)
            close = common >= similarity * (total - common) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(close & (common > 0)))

    joined = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def central_members(shared: DataFrame) -> DataFrame:
    """Pair the members of each bucket of three or more with the one that is in the fullest buckets.

    In a group of variants that is one close to the text they all come from.
    """
    crowded = shared.where("n > 2").select("band", "id", "n")
    company = crowded.groupBy("id").agg(F.sum("n").alias("company"))
    centres = crowded.join(company, "id").groupBy("band").agg(F.max_by("id", F.struct("company", "id")).alias("centre"))
    return crowded.join(centres, "band").where("id <> centre").select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))


def open_buckets(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets of three or more that hold more than one group, without those compared with all."""
    placed = shared.where("n > 2").join(groups, "id", "left").select(
        "band", "id", "low", "high", F.coalesce("component_id", "id").alias("group"))
    apart = placed.groupBy("band").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g < h")
    return placed.join(apart.select("band"), "band").where("id <> low AND id <> high")


def rarest_shingles(texts: DataFrame, weights: np.ndarray, width: int, similarity: float) -> DataFrame:
    """The rarest shingles of each text, one of which any similar text must share.

    Shingles are taken from the rarest among these texts to the most common until the rest weighs less than
    two similar texts have in common.  That is ``similarity`` of the heavier text, and
    ``2 * similarity / (1 + similarity)`` of the lighter one, for which fewer shingles, marked
    ``first``, are enough.  Returns ``id``, ``weight`` of the whole text, ``shingle``, ``rest``
    (the weight from that shingle on) and ``first``.
    """
    table = texts.sparkSession.sparkContext.broadcast((weights, document_counts(texts, width)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_of, texts_with = table.value
        for batch in slices(batches, "text", SLICE):
            owner, hashes, counts = weighted_shingles(batch.column("text"), width)
            bucket = (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
            order = np.lexsort((hashes, texts_with[bucket], owner))
            weight = (counts * weight_of[bucket].astype(np.float64))[order]
            total = np.bincount(owner, weight, batch.num_rows)[owner]
            starts = np.searchsorted(owner, owner)
            before = np.concatenate([[0.0], np.cumsum(weight)])
            share = (before[:-1] - before[starts]) / total - 1e-9
            kept = share <= 1 - similarity
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner[kept])), pa.array(total[kept]),
                 pa.array(hashes[order][kept].view(np.int64)), pa.array((total * (1 - share))[kept]),
                 pa.array(share[kept] <= 1 - 2 * similarity / (1 + similarity))],
                ["id", "weight", "shingle", "rest", "first"])

    return texts.select("id", "text").mapInArrow(choose, "id long, weight double, shingle long, rest double, first boolean")


def pairs_across_groups(members: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Pairs of members in different groups that share one of their rarest shingles.

    Nothing before the first shingle that two texts share is common to them, so what
    follows it must weigh enough in both.  The largest group at a shingle is only joined with
    the others, never with itself.
    """
    share = similarity / (1 + similarity)
    placed = shingles.join(members.select("id", "group").distinct(), "id")
    largest = placed.groupBy("shingle", "group").agg(F.count("*").alias("n"), F.min("weight").alias("lightest")).groupBy(
        "shingle").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.min("lightest").alias("lightest"),
                       F.count("*").alias("groups")).where("groups > 1")
    placed = placed.join(largest, "shingle").where(F.col("rest") >= share * (F.col("weight") + F.col("lightest")))
    inside, others = placed.where("group = largest"), placed.where("group <> largest")
    pairs = None
    for x, y in ((others, placed), (inside, others)):
        found = x.where("first").alias("x").join(y.alias("y"), "shingle").where(
            "x.group <> y.group AND (x.weight < y.weight OR x.weight = y.weight AND x.id < y.id)").where(
            F.least("x.rest", "y.rest") >= share * (F.col("x.weight") + F.col("y.weight"))).select(
            F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        pairs = pairs.unionByName(found) if pairs else found
    return pairs


def near_copies(docs: DataFrame, similarity: float = 0.8, width: int = 5, bands: int = 12, rows: int = 4,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose texts are near-duplicates, directly or through others.

    Texts with the same bag of shingles are represented by one of them.  Representatives
    that share a band key are first compared with the smallest, the largest and the most
    central id of their bucket, which settles most large groups of copies with few comparisons.  Members
    of a bucket that still are in different groups are then compared across the groups,
    if they share a shingle that any two similar texts share; no link between two groups
    is lost.

    Returns one row per input row: the id, ``copy_of`` (smallest id with the same bag of
    shingles), ``group_id`` (smallest id of the group) and ``kept`` (whether it is that
    document).  Texts without words, null ones too, are each a group of their own; a text
    of fewer than ``width`` words is one shingle.  With 12 bands of 4 samples, texts of
    similarity 0.8 meet with a probability of 0.998.  Further columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows_in = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    weights = shingle_weights(rows_in, width)
    signed = signatures(rows_in, weights, width, bands, rows).checkpoint()
    worded = signed.where(F.size("bands") > 0)
    classes = worded.groupBy("bag_1", "bag_2").agg(F.min("id").alias("copy_of"), F.first("bands").alias("bands"))
    places = classes.select(F.col("copy_of").alias("id"), F.explode("bands").alias("band"))
    ends = places.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                      F.count("*").alias("n")).where("n > 1")
    shared = places.join(ends, "band").checkpoint()
    texts = rows_in.join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).checkpoint()

    compare = lambda pairs: similar_pairs(pairs.distinct(), texts, weights, width, similarity)
    links = compare(shared.where("id > low").select(F.col("low").alias("a"), F.col("id").alias("b")).unionByName(
        shared.where("id < high").select(F.col("id").alias("a"), F.col("high").alias("b"))).unionByName(
        central_members(shared))).checkpoint()
    groups = connected_components(links)
    apart = open_buckets(shared, groups).select("id", "group").distinct().checkpoint()
    rare = rarest_shingles(texts.join(apart, "id", "left_semi"), weights, width, similarity)
    groups = connected_components(links.unionByName(compare(pairs_across_groups(apart, rare, similarity))))

    named = signed.join(classes.select("bag_1", "bag_2", "copy_of"), ["bag_1", "bag_2"], "left").select(
        "id", F.when(F.size("bands") > 0, F.col("copy_of")).otherwise(F.col("id")).alias("copy_of"))
    return named.join(groups.withColumnRenamed("id", "copy_of"), "copy_of", "left").select(
        F.col("id").alias(id_column), "copy_of", F.coalesce("component_id", "copy_of").alias("group_id"),
        (F.col("id") == F.coalesce("component_id", "copy_of")).alias("kept"))
