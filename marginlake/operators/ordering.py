"""Global order without a single-task window.

Consecutive keys, global ranks and running totals all need
the position of a row in a total order.  A window without ``partitionBy``
would pull every row into one task, so these helpers range-partition the rows
on the order columns (balanced by sampling, and splitting a hot value's
neighbours across partitions), freeze the partition ids with a reliable
checkpoint, total each partition, and add the broadcast offsets of earlier
partitions.  The offset table has one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlake.session import checkpoint_dir, scratch_path

_PID = "_part_id"
ACCURACY = 10_000  # of the sketches that enclose quantiles
BROADCAST_GROUPS = 100_000  # tables of one narrow row per group are broadcast up to this size


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def _order_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_keys(df: DataFrame, order_by, key_col: str, start: int = 1,
                num_partitions: int | None = None,
                derive: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None) -> DataFrame:
    """Number rows start, start+1, ... in the order of ``order_by``.

    ``order_by`` must be a total order (ties make the numbering arbitrary
    among equal rows).  The rows are stored once, as Parquet, with their place in
    their partition; reading them adds the row count of all earlier partitions,
    so a reader of few columns scans only those.

    ``derive`` computes the columns to store from rows that are in order already, so that
    only its inputs are shuffled; it also gets the names of columns that it must keep.
    """
    order, spark = _order_cols(order_by), df.sparkSession
    place = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    path = scratch_path(spark, "numbered")
    placed = (df.repartitionByRange(_partitions(df, num_partitions), *order).sortWithinPartitions(*order)
              .withColumns({_PID: F.spark_partition_id(), "_local": place}))
    (derive(placed, [_PID, "_local"]) if derive else placed).write.parquet(path)
    local = spark.read.parquet(path)
    offsets = _offsets(local.groupBy(_PID).agg(F.count(F.lit(1)).alias("_ptotal")))
    out = local.join(F.broadcast(offsets), _PID, "left")
    return out.withColumn(key_col, (F.lit(start) + F.col("_poffset") + F.col("_local")).cast("long")) \
        .drop(_PID, "_local", "_poffset")


def _offsets(totals: DataFrame) -> DataFrame:
    """Exclusive running total of partition totals (one row per partition)."""
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(_PID, F.coalesce(F.sum("_ptotal").over(w), F.lit(0)).cast("long").alias("_poffset"))


def running_total(df: DataFrame, order_by, weight: str, out_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over all rows strictly before each row."""
    order = _order_cols(order_by)
    ranged = _ranged(df, order, num_partitions)
    w = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(w), F.lit(0)))
    offsets = _offsets(ranged.groupBy(_PID).agg(F.sum(weight).alias("_ptotal")))
    out = local.join(F.broadcast(offsets), _PID, "left")
    return out.withColumn(out_col, (F.col("_poffset") + F.col("_local")).cast("long")) \
        .drop(_PID, "_local", "_poffset")


def join_groups(df: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """Add the columns of ``groups``, one row per group, to each row of ``df``.

    Rows stay where they are when there are few groups, so a group that holds most
    rows doesn't end up in one task.
    """
    few = groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    return df.join(F.broadcast(groups) if few else groups, by)


def value_counts_with_offsets(df: DataFrame, value: str, by=(), descending: bool = False) -> DataFrame:
    """Per (by..., value): ``cnt`` rows and ``before`` = rows of the same group
    that sort strictly before this value; with ``by`` also ``group_rows``, the rows
    of the group.  NULL values are skipped.

    Hot values collapse in the map-side combine of the count, so a value that
    holds a third of all rows costs one row here.
    """
    by = list(by)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    vorder = F.col(value).desc() if descending else F.col(value).asc()
    ordered = running_total(counts, [*by, vorder], "cnt", "_global_before")
    if by:
        groups = ordered.groupBy(*by).agg(F.min("_global_before").alias("_group_start"),
                                          F.sum("cnt").alias("group_rows"))
        ordered = join_groups(ordered, groups, by).withColumn(
            "before", F.col("_global_before") - F.col("_group_start")).drop("_group_start")
    else:
        ordered = ordered.withColumn("before", F.col("_global_before"))
    return ordered.drop("_global_before")


def global_rank(df: DataFrame, value: str, rank_col: str, descending: bool = True) -> DataFrame:
    """SQL ``rank()`` over the whole frame: ties share a rank, the next rank skips.

    Rows with a NULL value rank after all others (as ``rank`` with NULLS LAST).
    The frame is stored first, as ranking reads it more than once.
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    vc = value_counts_with_offsets(df, value, descending=descending)
    ranks = vc.select(value, (F.col("before") + 1).cast("int").alias(rank_col))
    after_all = vc.select((F.coalesce(F.sum("cnt"), F.lit(0)) + 1).cast("int")).scalar()
    out = df.join(ranks, value, "left")
    return out.withColumn(rank_col, F.coalesce(F.col(rank_col), after_all))


def _near_quantiles(values: DataFrame, qs: list[float], by: list[str]) -> DataFrame:
    """Per group: ``group_rows`` and, for each quantile, values ``_low<i>`` and ``_high<i>`` that enclose it.

    The sketch places them within ``1 / ACCURACY`` of the rows; groups of fewer rows are enclosed whole.
    """
    fractions = [f for q in qs for f in (max(0.0, q - 5 / ACCURACY), min(1.0, q + 5 / ACCURACY))]
    sketch = values.groupBy(*by).agg(F.count(F.lit(1)).alias("group_rows"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
                                     F.percentile_approx("_v", fractions, ACCURACY).alias("_q"))
    few = F.col("group_rows") < ACCURACY
    return sketch.select(*by, "group_rows", *(
        F.when(few, F.col(whole)).otherwise(F.col("_q")[2 * i + side]).alias(f"{name}{i}")
        for i in range(len(qs)) for side, (name, whole) in enumerate((("_low", "_min"), ("_high", "_max")))))


def counts_near_quantiles(df: DataFrame, value: str, qs: list[float], by: list[str]) -> DataFrame:
    """Count the values near quantiles one by one, and those between them together.

    Returns, per group, ``group_rows`` and rows of ``_v``, ``_between`` and ``cnt``: a value near
    a quantile and its count, or with ``_between`` the number of values after ``_v`` (null: from
    the start) and before the next ones that are counted one by one.
    """
    checkpoint_dir(df.sparkSession)
    values = df.filter(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"))
    near = _near_quantiles(values, qs, by).checkpoint()
    v, each = F.col("_v"), range(len(qs))
    inside = reduce(lambda a, b: a | b, [v.between(F.col(f"_low{i}"), F.col(f"_high{i}")) for i in each])
    passed = F.greatest(F.lit(None), *(F.when(F.col(f"_high{i}") < v, F.col(f"_high{i}")) for i in each))
    return join_groups(values, near, by).groupBy(
        *by, "group_rows", F.when(inside, v).otherwise(passed).alias("_v"), (~inside).alias("_between")
    ).agg(F.count(F.lit(1)).alias("cnt"))


def exact_quantiles(df: DataFrame, value: str, qs: dict[str, float], by=()) -> DataFrame:
    """Quantiles by linear interpolation at position q*(n-1) of the sorted
    non-NULL values, per group of ``by``; one row per group with a column per
    entry of ``qs`` (doubles).

    A selection, not a sort: a sketch encloses each quantile between two values; all
    values outside are only counted, before the shuffle, and the few inside are put in
    order and numbered.  The result is exact whatever the sketch's error.
    """
    groups = list(by) or ["_all"]
    df = df if by else df.withColumn("_all", F.lit(0))
    return interpolate(counts_near_quantiles(df, value, list(qs.values()), groups), qs, groups).select(*by, *qs)


def interpolate(near: DataFrame, qs: dict[str, float], groups: list[str]) -> DataFrame:
    """Quantiles per group from values counted as ``counts_near_quantiles`` does."""
    ordered = running_total(near, [*groups, F.col("_v").asc_nulls_first(), "_between"], "cnt", "_global_before")
    starts = ordered.groupBy(*groups).agg(F.min("_global_before").alias("_start"))
    ordered = join_groups(ordered.filter("NOT _between"), starts, groups).withColumn(
        "before", F.col("_global_before") - F.col("_start"))

    def at(k: Column) -> Column:
        return F.max(F.when((F.col("before") <= k) & (k < F.col("before") + F.col("cnt")), F.col("_v").cast("double")))

    found = {}
    for name, q in qs.items():
        position = F.lit(float(q)) * (F.col("group_rows") - 1)
        found[name] = at(F.floor(position)), at(F.ceil(position)), F.max(position - F.floor(position))
    parts = ordered.groupBy(*groups).agg(*(c.alias(f"{part}_{name}") for name, columns in found.items()
                                           for part, c in zip(("_low", "_high", "_share"), columns)))
    return parts.select(*groups, *(
        (F.col(f"_low_{n}") + (F.col(f"_high_{n}") - F.col(f"_low_{n}")) * F.col(f"_share_{n}")).alias(n) for n in qs))
