"""Demand features per (channel, category) series, the chronological split and
the feature preparation fitted on training rows.

Series are daily totals, so a series holds at most one row per day and the
per-series windows stay small at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlake.operators.ordering import exact_quantiles

SERIES = ("channel", "category")
LAGS = (1, 7, 14, 30)
ROLLS = (7, 14, 30)
MIN_ROLL_ROWS = 3
NUMERIC_FEATURES = ("year", "month", "day_of_week", "is_weekend", "days_since_start", "lag_1", "lag_7", "lag_14",
                    "lag_30", "roll_mean_7", "roll_mean_14", "roll_mean_30")
TEST_SHARE = 0.2

TRAINING_COLUMNS = ("sale_date", "channel", "category", "units", "year", "month", "day_of_week", "is_weekend",
                    "days_since_start", *[f"lag_{k}" for k in LAGS], *[f"roll_mean_{n}" for n in ROLLS],
                    "baseline")


def date_features(df: DataFrame, date: str = "sale_date") -> DataFrame:
    """Day of month, ISO week, month, quarter, year, weekday (Monday 1), weekend
    0/1 and days since the first date of the whole input (a scalar subquery)."""
    d = F.col(date)
    first_day = df.select(F.min(date)).scalar()
    return df.withColumns({
        "day": F.dayofmonth(d), "week_of_year": F.weekofyear(d), "month": F.month(d), "quarter": F.quarter(d),
        "year": F.year(d), "day_of_week": F.weekday(d) + 1,
        "is_weekend": F.when(F.weekday(d) >= 5, 1).otherwise(0), "days_since_start": F.datediff(d, first_day),
    })


def lag_features(df: DataFrame, keys, target: str, lags=LAGS, date: str = "sale_date") -> DataFrame:
    """``lag_k``: the target k rows earlier in its series."""
    order = Window.partitionBy(*keys).orderBy(date)
    return df.withColumns({f"lag_{k}": F.lag(target, k).over(order) for k in lags})


def rolling_features(df: DataFrame, keys, target: str, windows=ROLLS, date: str = "sale_date",
                     min_rows: int = MIN_ROLL_ROWS) -> DataFrame:
    """``roll_mean_n``: mean of the previous n rows (the current one excluded),
    NULL with fewer than ``min_rows`` of them."""
    order = Window.partitionBy(*keys).orderBy(date)
    cols = {}
    for n in windows:
        w = order.rowsBetween(-n, -1)
        cols[f"roll_mean_{n}"] = F.when(F.count(target).over(w) >= min_rows, F.avg(target).over(w))
    return df.withColumns(cols)


def training_set(base: DataFrame) -> DataFrame:
    """Calendar features, lags and previous-row means; rows with a missing feature dropped."""
    df = rolling_features(lag_features(base, SERIES, "units"), SERIES, "units")
    first_day = base.select(F.min("sale_date")).scalar()
    df = df.withColumns({"days_since_start": F.datediff("sale_date", first_day), "baseline": F.col("mean_7")})
    return df.select(*TRAINING_COLUMNS).dropna(subset=list(TRAINING_COLUMNS))


def temporal_split(features: DataFrame) -> DataFrame:
    """'train' for the first floor(n * 0.8) distinct dates (at least one), 'test' after.

    The distinct dates number one per calendar day, so ranking them in one
    ordered window is bounded by the calendar, not by the data."""
    dates = features.select("sale_date").distinct()
    n = dates.select(F.count(F.lit(1))).scalar()
    k = F.greatest(F.lit(1), F.floor(n.cast("double") * F.lit(1.0 - TEST_SHARE)))
    ranked = dates.withColumn("_pos", F.row_number().over(Window.orderBy("sale_date")))
    cutoff = ranked.filter(F.col("_pos") == k).select("sale_date").scalar()
    return dates.select("sale_date", F.when(F.col("sale_date") <= cutoff, "train").otherwise("test").alias("split"))


def with_split(features: DataFrame, split: DataFrame) -> DataFrame:
    return features.join(split, "sale_date", "inner")


def prepare_features(train: DataFrame) -> DataFrame:
    """Medians, means and population deviations (1 when 0) of the numeric
    features on train rows, and the channel and category levels seen there."""
    long = (train.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])
            .unpivot([], list(NUMERIC_FEATURES), "feature", "value").filter(F.col("value").isNotNull()))
    moments = long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("_sd"))
    medians = exact_quantiles(long, "value", {"median": 0.5}, by=["feature"])
    numeric = moments.join(medians, "feature", "left").select(
        F.lit("numeric").alias("kind"), "feature", "median", "mean",
        F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"))
    levels = [train.select(F.lit(kind).alias("kind"), F.col(kind).alias("feature")).distinct()
              for kind in ("channel", "category")]
    out = numeric
    for lv in levels:
        out = out.unionByName(lv.select("kind", "feature", *[F.lit(None).cast("double").alias(c)
                                                            for c in ("median", "mean", "scale")]))
    return out


class Design:
    """The prepared design: standardised numeric features and level indicators.

    Built from the preparation table (one row per feature or level, so it is
    small whatever the data size)."""

    def __init__(self, prep: DataFrame):
        rows = prep.collect()
        self.numeric = {r.feature: (r.median, r.mean, r.scale) for r in rows if r.kind == "numeric"}
        self.levels = {kind: sorted(r.feature for r in rows if r.kind == kind) for kind in ("channel", "category")}
        self.names = [*NUMERIC_FEATURES, *[f"{k}={v}" for k in ("channel", "category") for v in self.levels[k]]]

    def columns(self) -> list:
        cols = []
        for name in NUMERIC_FEATURES:
            median, mean, scale = self.numeric[name]
            x = F.coalesce(F.col(name).cast("double"), F.lit(median))
            cols.append(((x - F.lit(mean)) / F.lit(scale)).alias(name))
        for kind in ("channel", "category"):
            for v in self.levels[kind]:
                cols.append(F.when(F.col(kind) == v, 1.0).otherwise(0.0).alias(f"{kind}={v}"))
        return cols

    def apply(self, rows: DataFrame) -> DataFrame:
        """Keys, target and design columns of each row."""
        return rows.select("sale_date", "channel", "category", F.col("units").cast("double").alias("units"),
                           *self.columns())
