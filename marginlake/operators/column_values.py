"""Moments and quantiles of many numeric columns, from two scans of the table.

The first scan sums up each column and counts its values in bins: doubles that agree in sign,
exponent and the first bits of their fraction.  The counts tell which bins hold the wanted order
statistics, and the second scan counts the values of those bins one by one.  Each task works on
whole columns with numpy, and Spark merges the counts, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlake.session import checkpoint_dir

BIN_SHIFT = 44  # leaves the first 8 bits of the fraction: 256 bins from one power of two to the next

SUMS = ("column_name string, rows bigint, nulls bigint, zeros bigint, negatives bigint, mean double, squares double, "
        "low double, high double, bins array<struct<bin: bigint, low: double, cnt: bigint>>")
BINS = pa.list_(pa.struct([("bin", pa.int64()), ("low", pa.float64()), ("cnt", pa.int64())]))


def bins_of(values: np.ndarray) -> np.ndarray:
    """The bin of each double; bins ascend with the values."""
    bits = (values + 0.0).view(np.int64)  # adding zero turns -0.0 into 0.0
    return np.where(bits < 0, bits ^ np.int64(0x7FFFFFFFFFFFFFFF), bits) >> BIN_SHIFT


def _values(column: pa.Array) -> np.ndarray:
    return column.drop_null().to_numpy(zero_copy_only=False)


class _Sums:
    """What one task knows about a column; ``squares`` sums squared distances from the mean."""

    def __init__(self):
        self.rows = self.nulls = self.zeros = self.negatives = 0
        self.mean = self.squares = 0.0
        self.bins: dict[int, tuple[float, int]] = {}

    def add(self, column: pa.Array) -> None:
        self.nulls += column.null_count
        v = np.sort(_values(column))
        if not len(v):
            return
        mean, rows = v.mean(), self.rows + len(v)
        apart = mean - self.mean
        self.squares += np.square(v - mean).sum() + apart * apart * self.rows * len(v) / rows
        self.mean += apart * len(v) / rows
        self.rows = rows
        below, upto = np.searchsorted(v, 0.0, "left"), np.searchsorted(v, 0.0, "right")
        self.negatives += int(below)
        self.zeros += int(upto - below)
        self.low = min(v[0], getattr(self, "low", v[0]))
        self.high = max(v[-1], getattr(self, "high", v[-1]))
        found, first, counts = np.unique(bins_of(v), return_index=True, return_counts=True)
        for b, low, n in zip(found.tolist(), v[first].tolist(), counts.tolist()):
            old = self.bins.get(b)
            self.bins[b] = (low, n) if old is None else (min(low, old[0]), n + old[1])

    def row(self, name: str) -> dict:
        some = self.rows > 0
        return {"column_name": name, "rows": self.rows, "nulls": self.nulls, "zeros": self.zeros,
                "negatives": self.negatives, "mean": float(self.mean) if some else None, "squares": float(self.squares),
                "low": float(self.low) if some else None, "high": float(self.high) if some else None,
                "bins": [{"bin": b, "low": low, "cnt": n} for b, (low, n) in self.bins.items()]}


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, _Sums] = {}
    for batch in batches:
        if batch.num_rows:
            for name, column in zip(batch.schema.names, batch.columns):
                sums.setdefault(name, _Sums()).add(column)
    schema = pa.schema([("column_name", pa.string()), *((c, pa.int64()) for c in ("rows", "nulls", "zeros", "negatives")),
                        *((c, pa.float64()) for c in ("mean", "squares", "low", "high")), ("bins", BINS)])
    for name, s in sums.items():
        yield pa.RecordBatch.from_pylist([s.row(name)], schema=schema)


def _doubles(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*(F.col(c).cast("double").alias(c) for c in cols))


def column_sums(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per task and column: its sums, and its values counted in bins.  They are stored, as several steps read them."""
    checkpoint_dir(df.sparkSession)
    return _doubles(df, cols).mapInArrow(_sum_up, SUMS).checkpoint()


def moments(sums: DataFrame) -> DataFrame:
    """count, mean, std, min, max, nulls, zeros and negatives per column."""
    column = Window.partitionBy("column_name")
    mean = F.try_divide(F.sum(F.col("mean") * F.col("rows")).over(column), F.sum("rows").over(column))
    total = F.sum("rows")
    squares = F.sum(F.col("squares") + F.coalesce(F.col("rows") * F.pow(F.col("mean") - F.col("_mean"), 2), F.lit(0.0)))
    return sums.drop("bins").withColumn("_mean", mean).groupBy("column_name").agg(
        total.alias("count"), F.first("_mean").alias("mean"),
        F.when(total > 1, F.sqrt(F.try_divide(squares, total - 1))).alias("std"),
        F.min("low").alias("min"), F.max("high").alias("max"),
        *(F.sum(c).alias(c) for c in ("nulls", "zeros", "negatives")))


def counts_near_column_quantiles(df: DataFrame, cols: list[str], sums: DataFrame, qs: list[float]) -> DataFrame:
    """Like ``ordering.counts_near_quantiles``, with one group per column (``column_name``).

    Values in the bins of the wanted order statistics are counted one by one, those of any other bin together.
    """
    column = Window.partitionBy("column_name")
    bins = sums.select("column_name", F.inline("bins")).groupBy("column_name", "bin").agg(
        F.min("low").alias("_v"), F.sum("cnt").alias("cnt"))
    upto = F.sum("cnt").over(column.orderBy("bin"))
    bins = bins.withColumns({"group_rows": F.sum("cnt").over(column), "_upto": upto})
    wanted = F.lit(False)
    for q in qs:
        position = F.lit(float(q)) * (F.col("group_rows") - 1)
        for k in (F.floor(position), F.ceil(position)):
            wanted = wanted | ((F.col("_upto") - F.col("cnt") <= k) & (k < F.col("_upto")))
    bins = bins.withColumn("_wanted", wanted).checkpoint()
    near: dict[str, list[int]] = {}
    for r in bins.where("_wanted").select("column_name", "bin").collect():  # two for each column and quantile at most
        near.setdefault(r.column_name, []).append(r.bin)

    def count_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for name, found in near.items():
                v = _values(batch.column(name))
                v, counts = np.unique(v[np.isin(bins_of(v), found)], return_counts=True)
                parts.append(pa.table({"column_name": pa.array([name] * len(v), pa.string()), "_v": v, "cnt": counts}))
            yield from pa.concat_tables(parts).combine_chunks().to_batches()

    each = (_doubles(df, cols).mapInArrow(count_each, "column_name string, _v double, cnt bigint")
            .groupBy("column_name", "_v").agg(F.sum("cnt").alias("cnt")))
    rows = bins.select("column_name", "group_rows").distinct()
    each = each.join(F.broadcast(rows), "column_name").withColumn("_between", F.lit(False))
    return each.unionByName(bins.where("NOT _wanted").select("column_name", "_v", "cnt", "group_rows",
                                                             F.lit(True).alias("_between")))
