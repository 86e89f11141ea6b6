"""Demand jobs: daily series, trailing means, forecast base and monthly trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlake.operators import demand, marts
from marginlake.plans.context import Shop


def daily_demand(spark: SparkSession, path: str) -> DataFrame:
    return Shop.of(spark, path).daily_demand


def demand_trailing(spark: SparkSession, path: str) -> DataFrame:
    return demand.demand_trailing(Shop.of(spark, path).daily_demand)


def forecast_base(spark: SparkSession, path: str) -> DataFrame:
    return demand.forecast_base(Shop.of(spark, path).daily_demand)


def monthly_moving_average(spark: SparkSession, path: str) -> DataFrame:
    return demand.moving_average_3(marts.monthly_series(Shop.of(spark, path).valid))


def margin_band_counts(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the wide sales view per margin band, largest first."""
    return (Shop.of(spark, path).enriched.groupBy("margin_band").agg(F.count(F.lit(1)).alias("lines"))
            .filter(F.col("margin_band").isNotNull()).orderBy(F.desc("lines"), "margin_band"))


def _reference_sql() -> tuple[str, str]:
    from marginlake.plans.sales_jobs import SALES_FACTS_SQL
    daily = f"""
SELECT f.sale_date, ch.channel_name AS channel, c.category_name AS category,
  year(f.sale_date) AS year, month(f.sale_date) AS month, isodow(f.sale_date) AS day_of_week,
  CASE WHEN isodow(f.sale_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CAST(sum(units_sold) AS BIGINT) AS units, sum(net_sales_amount) AS net_sales, sum(margin_amount) AS margin
FROM ({SALES_FACTS_SQL}) f JOIN channels ch USING (channel_id)
JOIN products p ON p.product_id = f.product_id JOIN categories c ON c.category_id = p.category_id
GROUP BY ALL
"""
    base = f"""
WITH d AS ({daily}),
w AS (
  SELECT *,
    sum(units) OVER (PARTITION BY channel, category ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS s7,
    count(units) OVER (PARTITION BY channel, category ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS n7,
    sum(units) OVER (PARTITION BY channel, category ORDER BY sale_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS s30,
    count(units) OVER (PARTITION BY channel, category ORDER BY sale_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS n30
  FROM d
)
SELECT sale_date, year, month, day_of_week, is_weekend, channel, category, units, net_sales, margin,
  CASE WHEN n7 > 0 THEN CAST(s7 AS DOUBLE) / n7 END AS mean_7,
  CASE WHEN n30 > 0 THEN CAST(s30 AS DOUBLE) / n30 END AS mean_30,
  CASE WHEN n7 > 0 THEN CAST(s7 AS DOUBLE) / n7 END AS naive_forecast,
  CASE WHEN n30 = 0 OR s30 IS NULL OR s30 = 0 THEN 'no_history'
       WHEN s7 * n30 * 100 > s30 * n7 * 110 THEN 'rising'
       WHEN s7 * n30 * 100 < s30 * n7 * 90 THEN 'falling' ELSE 'stable' END AS trend
FROM w
"""
    return daily, base


DAILY_DEMAND_SQL, FORECAST_BASE_SQL = _reference_sql()


def _trailing_sql() -> str:
    w = "PARTITION BY channel, category ORDER BY sale_date"
    return f"""
WITH d AS ({DAILY_DEMAND_SQL}),
w AS (
  SELECT *,
    sum(units) OVER ({w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
    count(units) OVER ({w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
    sum(units) OVER ({w} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
    count(units) OVER ({w} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30
  FROM d
)
SELECT sale_date, channel, category, units, CAST(s7 AS DOUBLE) / n7 AS mean_7, CAST(s30 AS DOUBLE) / n30 AS mean_30,
  CAST(s7 AS DOUBLE) / n7 AS next_day_forecast,
  CASE WHEN s30 = 0 THEN 'no_history' WHEN s7 * n30 * 100 > s30 * n7 * 110 THEN 'rising'
       WHEN s7 * n30 * 100 < s30 * n7 * 90 THEN 'falling' ELSE 'stable' END AS trend
FROM w
"""


DEMAND_TRAILING_SQL = _trailing_sql()


def _moving_average_sql() -> str:
    from marginlake.plans.sales_jobs import MONTHLY_SERIES_SQL
    return f"""
SELECT month_start, net_sales,
  avg(CAST(net_sales AS DOUBLE)) OVER (ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM ({MONTHLY_SERIES_SQL}) m
"""


MONTHLY_MOVING_AVERAGE_SQL = _moving_average_sql()
