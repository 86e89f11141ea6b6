"""Exact deduplication by sorting texts, in DataFrame operations only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlake.session import scratch_path

SAMPLES = 30  # texts sampled for each range


def normalised(text: str | Column) -> Column:
    """The text as compared: A-Z lower-cased, null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    # In a text of ASCII characters alone, which is cheap to tell, ``lower`` does the same faster.
    return F.coalesce(F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)), F.lit(""))


def _place() -> Column:
    """Where a row belongs in the order of ranges: by the first bytes of its text, then its digest, then its id."""
    return F.concat(F.substring("body", 1, 12), "text_sha256", F.hex(F.xxhash64("id")))


def _digested(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), normalised(text_column).alias("body")).select(
        "id", "body", F.sha2("body", 256).alias("text_sha256"))


def sampled_splitters(docs: DataFrame, ranges: int, id_column: str, text_column: str) -> list[tuple[str, str]]:
    """Sample splitters between ranges with about as many rows each: place and digest, in order."""
    drawn = docs.sample(min(1.0, SAMPLES * ranges / max(docs.count(), 1)), seed=7)
    found = sorted(map(tuple, _digested(drawn, id_column, text_column).select(_place(), "text_sha256").collect()))
    return [found[i * len(found) // ranges] for i in range(1, ranges)] if found else []


def range_of(splitters: list[str]) -> Column:
    """The number of splitters at or below a row's place, by binary search."""
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    if not steps:
        return F.lit(0)
    table = F.array(*map(F.lit, splitters))
    search = lambda place: F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= place, at + step).otherwise(at))
    return F.transform(F.array(_place()), search)[0]  # computes the place once


def exact_copies(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Group documents with equal normalised texts and choose the one that stays.

    Sampled splitters cut the texts into as many ranges as there are shuffle partitions.
    Each range is sorted externally by the whole text, which places equal texts next to
    each other; ranking them compares every text in full with its predecessor and numbers
    the runs of equal ones.  A text that very many documents share has splitters inside it,
    so its run covers several ranges; such runs, at most one a splitter, are joined up.

    ``keep`` names the id that stays, "smallest" or "largest"; ids can be of any type with an
    order.  Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Null and empty texts form one group; a repeated row with the same id
    counts in ``group_size`` and is kept or dropped with its id; further columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be smallest or largest, not " + keep)
    spark, best = docs.sparkSession, F.min if keep == "smallest" else F.max
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = sampled_splitters(docs, ranges, id_column, text_column)
    cut = F.col("text_sha256").isin([digest for _, digest in splitters]) if splitters else F.lit(False)

    in_order = Window.partitionBy("range").orderBy("body")
    texts = _digested(docs, id_column, text_column)
    ranged = texts.withColumn("range", range_of([place for place, _ in splitters])).repartitionById(ranges, "range")
    runs = ranged.select(
        "id", "text_sha256", "range", F.dense_rank().over(in_order).alias("run"))
    run = Window.partitionBy("range", "run")
    path = scratch_path(spark, "runs")
    runs.select("id", "text_sha256", cut.alias("cut"), best("id").over(run).alias("best"),
                F.count("*").over(run).alias("n")).write.parquet(path)
    found = spark.read.parquet(path)
    whole = found.where("cut").groupBy("text_sha256").agg(best("id").alias("whole_best"), F.count("*").alias("whole_n"))
    keep_id = F.when(F.col("cut"), F.col("whole_best")).otherwise(F.col("best"))
    return found.join(F.broadcast(whole), "text_sha256", "left").select(  # one row a splitter at most
        F.col("id").alias(id_column), keep_id.alias("keep_id"), F.coalesce("whole_n", "n").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
