"""Statistics jobs over the sales lines: samples, shares, summaries, tests and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlake.ml.explain import explain_margin as fit_explain
from marginlake.operators import demand, marts
from marginlake.operators import statistics as ST
from marginlake.plans.context import Shop
from marginlake.plans.sales_jobs import ENRICHED_SALES_SQL, SALES_FACTS_SQL

SAMPLE_SIZE = 20000
SAMPLE_SEED = 42
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200

CORRELATION_VARIABLES = [
    "units_sold", "gross_unit_price", "net_sales_amount", "total_costs_amount", "margin_amount", "margin_ratio",
    "discount_amount", "commission_amount", "allocated_shipping_cost", "commission_share", "shipping_share",
    "discount_share",
]


def _ratios_by_channel(shop: Shop) -> DataFrame:
    facts = shop.with_dims(shop.facts, "channel")
    return facts.select("line_id", "channel_name", F.lower("channel_type").alias("channel_kind"),
                        F.col("margin_pct").cast("double").alias("margin_pct"))


def _lines_with_shares(shop: Shop) -> DataFrame:
    return ST.with_cost_shares(shop.clean)


def sample_sales_lines(spark: SparkSession, path: str) -> DataFrame:
    valid = Shop.of(spark, path).valid.select("line_id", "order_id", "sale_date", "channel_id", "product_id",
                                           "units_sold", "net_sales_amount", "margin_amount", "margin_pct")
    return ST.sample_lines(valid, SAMPLE_SIZE, SAMPLE_SEED)


def cost_shares(spark: SparkSession, path: str) -> DataFrame:
    return ST.cost_shares(Shop.of(spark, path).clean)


def group_summary(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    lines = shop.enriched.select(F.col("channel_name").alias("channel"), "margin_pct", "net_sales_amount",
                                 "margin_amount")
    return ST.group_summary(shop.stored("summary_lines", lines), "channel", {"margin_pct": "margin_pct", "net_sales": "net_sales_amount",
                                               "margin": "margin_amount"})


def margin_outliers(spark: SparkSession, path: str) -> DataFrame:
    return ST.margin_outliers(Shop.of(spark, path, reread=True).facts)


def outlier_summary(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path, reread=True)
    flagged = ST.margin_outliers(shop.facts, "channel_id").join(
        shop.raw("channels").select("channel_id", "channel_name"), "channel_id")
    return ST.outlier_summary(flagged)


def correlation_matrix(spark: SparkSession, path: str) -> DataFrame:
    return ST.correlation_matrix(_lines_with_shares(Shop.of(spark, path)), CORRELATION_VARIABLES)


def mann_whitney_channel_type(spark: SparkSession, path: str) -> DataFrame:
    return ST.mann_whitney(_ratios_by_channel(Shop.of(spark, path, reread=True)), "margin_pct", "channel_kind", "direct",
                           "marketplace", "direct_vs_marketplace")


def kruskal_wallis_channels(spark: SparkSession, path: str) -> DataFrame:
    return ST.kruskal_wallis(_ratios_by_channel(Shop.of(spark, path, reread=True)), "margin_pct", "channel_name", "channels")


def explain_margin(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    lines = _lines_with_shares(shop)
    named = shop.with_dims(lines, "category", "channel")
    return fit_explain(named)


def margin_histogram(spark: SparkSession, path: str) -> DataFrame:
    return ST.histogram(Shop.of(spark, path, reread=True).valid, "margin_amount", HISTOGRAM_BINS)


def margin_density(spark: SparkSession, path: str) -> DataFrame:
    return ST.density(Shop.of(spark, path, reread=True).valid, "margin_amount", DENSITY_POINTS)


def box_summary(spark: SparkSession, path: str) -> DataFrame:
    ratios = _ratios_by_channel(Shop.of(spark, path, reread=True)).withColumnRenamed("channel_name", "channel")
    return ST.box_summary(ratios, "margin_pct", "channel")


def margin_statistics_report(spark: SparkSession, path: str) -> DataFrame:
    """The two rank tests stacked (n = values tested)."""
    mw = mann_whitney_channel_type(spark, path).select(
        "comparison", (F.col("n_a") + F.col("n_b")).alias("n"), "statistic", "p_value", "verdict")
    kw = kruskal_wallis_channels(spark, path).select("comparison", "n", "statistic", "p_value", "verdict")
    return mw.unionByName(kw)


def write_statistics_report(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Run the statistics job over all fact lines and write its reports as CSV
    folders under ``out_dir``; returns the stacked rank tests."""
    shop = Shop.of(spark, path, reread=True)
    reports = {
        "channel_summary": group_summary(spark, path),
        "correlation_matrix": correlation_matrix(spark, path),
        "outlier_summary": outlier_summary(spark, path),
        "regression": explain_margin(spark, path),
        "monthly_moving_average": demand.moving_average_3(marts.monthly_series(shop.valid)),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").option("header", True).csv(out_dir.rstrip("/") + "/" + name)
    tests = margin_statistics_report(spark, path)
    tests.write.mode("overwrite").option("header", True).csv(out_dir.rstrip("/") + "/rank_tests")
    return tests


# Reference SQL (DuckDB dialect) for tests of the statistics jobs.
OUTLIER_SUMMARY_SQL = f"""
WITH f AS (SELECT channel_id, margin_pct::DOUBLE AS r FROM ({SALES_FACTS_SQL}) x),
q AS (SELECT quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.75) AS q3 FROM f),
o AS (SELECT channel_id, r, coalesce(r < q1 - 1.5 * (q3 - q1) OR r > q3 + 1.5 * (q3 - q1), false) AS outside FROM f, q)
SELECT c.channel_name AS channel, count(*) AS lines, count(*) FILTER (WHERE outside) AS outliers,
  avg(r) AS mean_margin_pct, count(*) FILTER (WHERE outside) / count(*) AS outlier_share
FROM o JOIN channels c USING (channel_id) GROUP BY 1
"""

_SUMMARY = ", ".join(
    f"count({c}) AS {m}_count, avg({c}::DOUBLE) AS {m}_mean, median({c}::DOUBLE) AS {m}_median, "
    f"stddev_samp({c}::DOUBLE) AS {m}_std, min({c})::DOUBLE AS {m}_min, max({c})::DOUBLE AS {m}_max"
    for m, c in {"margin_pct": "margin_pct", "net_sales": "net_sales_amount", "margin": "margin_amount"}.items())

GROUP_SUMMARY_SQL = f"""
SELECT e.channel_name AS channel, {_SUMMARY}
FROM ({SALES_FACTS_SQL}) f JOIN ({ENRICHED_SALES_SQL}) e USING (line_id) GROUP BY 1
"""
