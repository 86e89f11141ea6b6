"""Data-quality profiles and checks: table summaries, NULL and numeric profiles,
business-rule controls, declared value rules, duplicate keys and orphan keys.

Every profile is an aggregate over whole tables, so it runs as partial
aggregates on the executors and a final merge of one row per table, column or
key value; no table is sampled or capped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlake.operators.column_values import column_sums, counts_near_column_quantiles, moments
from marginlake.operators.ordering import interpolate

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)

KEYS_PER_TASK = 1_000_000

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _long(row_frame: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """One-row frame with a column per name -> (name, value) rows."""
    return row_frame.unpivot([], names, name_col, value_col) if names else row_frame.limit(0)


def table_summary(name: str, df: DataFrame) -> DataFrame:
    """Rows, columns, repeated whole rows (NULLs equal), NULL cells and columns with NULLs.

    NULLs are counted in a plain scan.  Rows are first grouped by a hash, and only those
    whose hash occurs again are compared in full, so few whole rows are shuffled.
    """
    cols = df.columns
    hashed = df.withColumn("_hash", F.xxhash64(*cols))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    groups = hashed.join(again, "_hash", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    totals = df.agg(F.count(F.lit(1)).alias("row_count"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]).withColumn(
        "duplicates", groups.select(F.sum(F.col("_copies") - 1)).scalar())
    null_cells = reduce(lambda a, b: a + b, [F.col(f"_n{i}") for i in range(len(cols))], F.lit(0).cast("long"))
    with_nulls = reduce(lambda a, b: a + b,
                        [F.when(F.col(f"_n{i}") > 0, 1).otherwise(0) for i in range(len(cols))], F.lit(0))
    return totals.select(
        F.lit(name).alias("dataset"), F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.lit(len(cols)).alias("column_count"), F.coalesce("duplicates", F.lit(0)).cast("long").alias("duplicates"),
        F.coalesce(null_cells, F.lit(0)).cast("long").alias("null_cells"), with_nulls.cast("int").alias("columns_with_nulls"))


def quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([table_summary(n, df) for n, df in tables.items()])


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns holding NULLs, with counts and share of rows, worst first."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot(["_rows"], df.columns, "column_name", "nulls")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "nulls",
                                  (F.lit(100.0) * F.col("nulls") / F.col("_rows")).alias("null_pct")))
    return union_all(frames).filter(F.col("nulls") > 0).orderBy(F.desc("null_pct"), "table_name", "column_name")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, std, min, max, nulls, zeros, negatives per column.

    The columns are unpivoted to (column_name, value) and aggregated by column
    name: one partial-then-final aggregate with a handful of expressions,
    instead of one very wide row of aggregates."""
    long = (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "v"))
    v = F.col("v")
    return long.groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == 0).alias("zeros"), F.count_if(v < 0).alias("negatives"))


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) for every non-NULL numeric cell, values as doubles."""
    return (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value").filter(F.col("value").isNotNull()))


def numeric_profile(df: DataFrame) -> DataFrame:
    """Exact profile of every numeric column; quartiles interpolate at q*(count-1).

    Two scans count the values (see ``column_values``), and only those near a quartile
    are put in order, so a column is never gathered into one task.
    """
    cols = numeric_columns(df)
    sums = column_sums(df, cols)
    quart = interpolate(counts_near_column_quantiles(df, cols, sums, list(QUARTILES.values())), QUARTILES, ["column_name"])
    return (moments(sums).join(quart, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max", "nulls", "zeros",
                    "negatives"))


def approx_numeric_profile(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The profile with quartiles from Spark's mergeable percentile sketch (rank
    error about count/accuracy): one grouped aggregate over the unpivoted values."""
    cols = numeric_columns(df)
    qs = list(QUARTILES.values())
    sketch = _long_values(df, cols).groupBy("column_name").agg(
        F.percentile_approx("value", qs, accuracy).alias("_q"))
    quart = sketch.select("column_name", *[F.col("_q")[j].alias(n) for j, n in enumerate(QUARTILES)])
    return (_moments(df, cols).join(quart, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max", "nulls", "zeros",
                    "negatives"))


def _controls(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    return counts.unpivot([], list(rules), "control", "result")


def _line_rules() -> dict[str, Column]:
    gross = F.col("units_sold") * F.col("gross_unit_price")
    return {
        "negative_net_sales": F.col("net_sales_amount") < 0,
        "negative_total_costs": F.col("total_costs_amount") < 0,
        "non_positive_units": F.col("units_sold") <= 0,
        "negative_discount": F.col("discount_amount") < 0,
        "discount_above_gross": F.col("discount_amount") > gross,
        "negative_margin": F.col("margin_amount") < 0,
    }


def quality_controls(clean: DataFrame) -> DataFrame:
    """Breaches of each business rule over all fact lines (silver)."""
    return _controls(clean, {**_line_rules(), "invalid_records": F.col("is_valid") == 0})


def business_controls(valid: DataFrame) -> DataFrame:
    """The same rules over valid lines, with an extreme negative ratio control."""
    return _controls(valid, {**_line_rules(), "margin_pct_below_minus_1": F.col("margin_pct") < -1})


def rule_breaches(table_name: str, df: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Rows failing each (column_name, rule, passing condition); a NULL condition passes."""
    counts = df.agg(*[F.count_if(~cond).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rules)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"_r{i}").alias("breaches"))
        for i, (col, rule, _) in enumerate(rules)])).alias("b")).select("b.*")


def non_negative(*cols: str) -> list[tuple[str, str, Column]]:
    return [(c, "non_negative", F.col(c) >= 0) for c in cols]


def duplicate_keys(table_name: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Key values held by more than one row; NULL keys are skipped.

    Nearly every key is a group of its own, so a task needs memory for all keys it gets.
    The number of tasks therefore follows the number of rows.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key_cols])
    tasks = df.count() // KEYS_PER_TASK + 1
    counts = df.filter(present).select(*key_cols).repartition(tasks, *key_cols).groupBy(*key_cols).agg(F.count(F.lit(1)).alias("occurrences"))
    value = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    return counts.filter(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"), F.lit(",".join(key_cols)).alias("key_name"),
        value.alias("key_value"), "occurrences")


def orphan_keys(relation: str, child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child values with no parent row, with the number of child rows carrying each.

    Child rows are counted per value first, so the anti join sees one row per
    distinct value (a hot key costs one row)."""
    counts = child.filter(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_col).alias(child_col)).filter(F.col(child_col).isNotNull())
    orphans = counts.join(parents, child_col, "left_anti")
    return orphans.select(F.lit(relation).alias("relation"), F.col(child_col).cast("long").alias("orphan_key"),
                          "rows")
