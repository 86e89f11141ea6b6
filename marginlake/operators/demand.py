"""Daily demand series and their trailing means, trends and moving averages.

A series is one (channel, category) pair.  Its rows are already daily totals,
so a series holds at most one row per calendar day; windows partitioned by
series therefore stay small however many lines the shop sells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlake.functions import calendar as cal
from marginlake.functions import measures as M

SERIES = ("channel", "category")

# Trend thresholds: short mean above 110% of the long mean is rising, below 90% falling.
RISING_PCT = 110
FALLING_PCT = 90


def daily_demand(facts_with_names: DataFrame) -> DataFrame:
    """Units, net sales and margin per sale date, channel and category name."""
    return with_calendar(facts_with_names.groupBy(
        "sale_date", F.col("channel_name").alias("channel"), F.col("category_name").alias("category"))
        .agg(M.units(), M.net_sales(), M.margin()))


def with_calendar(daily: DataFrame) -> DataFrame:
    """Daily totals of each series with the parts of their date."""
    d = F.col("sale_date")
    return daily.select("sale_date", "channel", "category", F.year(d).alias("year"), F.month(d).alias("month"),
                        cal.day_of_week(d).alias("day_of_week"),
                        F.when(cal.is_weekend(d), 1).otherwise(0).alias("is_weekend"), "units", "net_sales", "margin")


def _trend(s7: Column, n7: Column, s30: Column, n30: Column) -> Column:
    """Compare mean_7 = s7/n7 with mean_30 = s30/n30 exactly, in integers."""
    short = s7 * n30 * 100
    return (F.when(n30.isNull() | (n30 == 0) | (s30 == 0) | s30.isNull(), "no_history")
            .when(short > s30 * n7 * RISING_PCT, "rising")
            .when(short < s30 * n7 * FALLING_PCT, "falling")
            .otherwise("stable"))


def _window_stats(df: DataFrame, lo: int, hi: int, tag: str) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy("sale_date").rowsBetween(lo, hi)
    return df.withColumns({f"_s{tag}": F.sum("units").over(w), f"_n{tag}": F.count("units").over(w)})


def demand_trailing(demand: DataFrame) -> DataFrame:
    """Trailing 7- and 30-row means including the current row, forecast and trend."""
    df = _window_stats(_window_stats(demand, -6, 0, "7"), -29, 0, "30")
    df = df.withColumns({"mean_7": F.col("_s7") / F.col("_n7"), "mean_30": F.col("_s30") / F.col("_n30")})
    return df.select("sale_date", "channel", "category", "units", "mean_7", "mean_30",
                     F.col("mean_7").alias("next_day_forecast"),
                     _trend(F.col("_s7"), F.col("_n7"), F.col("_s30"), F.col("_n30")).alias("trend"))


def forecast_base(demand: DataFrame) -> DataFrame:
    """Means of the previous 7 and 30 rows (the current row excluded), naive forecast and trend."""
    df = _window_stats(_window_stats(demand, -7, -1, "7"), -30, -1, "30")
    df = df.withColumns({
        "mean_7": F.when(F.col("_n7") > 0, F.col("_s7") / F.col("_n7")),
        "mean_30": F.when(F.col("_n30") > 0, F.col("_s30") / F.col("_n30")),
    })
    return df.select("sale_date", "year", "month", "day_of_week", "is_weekend", "channel", "category", "units",
                     "net_sales", "margin", "mean_7", "mean_30", F.col("mean_7").alias("naive_forecast"),
                     _trend(F.col("_s7"), F.col("_n7"), F.col("_s30"), F.col("_n30")).alias("trend"))


def moving_average_3(monthly: DataFrame) -> DataFrame:
    """Mean net sales of each month and up to two earlier months (rows).

    The monthly series has one row per calendar month, so this single ordered
    window holds a few dozen rows at any data size.
    """
    w = Window.orderBy("month_start").rowsBetween(-2, 0)
    return monthly.select("month_start", "net_sales",
                          F.avg(F.col("net_sales").cast("double")).over(w).alias("moving_avg_3"))
