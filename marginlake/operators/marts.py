"""Margin marts: grouped totals of sales lines by channel, month, product and category.

Each mart is one ``groupBy().agg()`` so Spark plans a partial (map-side)
aggregate before the shuffle: the shuffle carries one row per group and map
task, not one per line, and a hot product or channel collapses before it moves.
Distinct order counts add a second aggregate level keyed on (group, order_id),
which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlake.functions import measures as M
from marginlake.functions.money import margin_band, ratio
from marginlake.operators.ordering import global_rank


def executive_summary(valid: DataFrame) -> DataFrame:
    """One row of totals over valid lines."""
    return valid.agg(M.orders(), M.lines(), *M.core_totals(), M.negative_lines()).select(
        "orders", "lines", "units", "net_sales", "total_costs", "margin", "margin_pct", "negative_lines")


KPI_METRICS = ("orders", "lines", "units", "net_sales", "total_costs", "margin", "margin_pct", "net_per_order")


def kpi_table(valid: DataFrame) -> DataFrame:
    """The headline figures as (metric, value) rows."""
    summary = executive_summary(valid).withColumn("net_per_order", ratio("net_sales", "orders"))
    wide = summary.select(*[F.col(m).cast("double").alias(m) for m in KPI_METRICS])
    return wide.unpivot([], list(KPI_METRICS), "metric", "value")


def channel_margin(valid_with_channel: DataFrame) -> DataFrame:
    """Totals and costs per channel over valid lines."""
    return (valid_with_channel.groupBy(F.col("channel_name").alias("channel"), "channel_type")
            .agg(M.orders(), *M.core_totals(), M.commission(), M.payment_costs(), M.shipping_costs(),
                 M.negative_lines())
            .select("channel", "channel_type", "orders", "units", "net_sales", "total_costs", "margin",
                    "margin_pct", "commission", "payment_costs", "shipping_costs", "negative_lines"))


def channel_costs(facts_with_channel: DataFrame) -> DataFrame:
    """Cost breakdown per channel over every fact line."""
    return (facts_with_channel.groupBy("channel_id", F.col("channel_name").alias("channel"), "channel_type",
                                       "commission_rate")
            .agg(M.lines(), M.orders(), M.units(), M.net_sales(), M.discounts(), M.total_costs(),
                 M.commission(), M.payment_costs(), M.shipping_costs(), M.margin(), M.margin_pct(),
                 M.negative_lines()))


def _month_keys() -> list:
    return [F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
            F.date_format("sale_date", "MMMM").alias("month_name")]


def monthly_summary(valid_enriched: DataFrame) -> DataFrame:
    """Valid lines per year, month, channel, channel type and category name."""
    return (valid_enriched.groupBy(*_month_keys(), F.col("channel_name").alias("channel"), "channel_type",
                                   F.col("category_name").alias("category"))
            .agg(M.lines(), M.orders(), *M.core_totals(), M.negative_lines())
            .select("year", "month", "month_name", "channel", "channel_type", "category", "lines", "orders",
                    "units", "net_sales", "total_costs", "margin", "margin_pct", "negative_lines"))


def monthly_costs(enriched: DataFrame) -> DataFrame:
    """All fact lines per year, month, channel, channel type and category, with costs."""
    return (enriched.groupBy(*_month_keys(), F.col("channel_name").alias("channel"), "channel_type",
                             F.col("category_name").alias("category"))
            .agg(M.lines(), M.orders(), M.units(), M.net_sales(), M.discounts(), M.commission(),
                 M.payment_costs(), M.shipping_costs(), M.total_costs(), M.margin(), M.margin_pct(),
                 M.negative_lines()))


def monthly_margin(enriched: DataFrame) -> DataFrame:
    """All fact lines per year, month, channel and category name."""
    return (enriched.groupBy(*_month_keys(), F.col("channel_name").alias("channel"),
                             F.col("category_name").alias("category"))
            .agg(*M.core_totals()))


PRODUCT_ATTRIBUTES = ("product_code", "sku", "product_name", "category_name", "subcategory_name",
                      "brand_name", "supplier_name")


def product_profitability(valid: DataFrame, product_attributes: DataFrame) -> DataFrame:
    """Valid sales per product with catalogue attributes and a global margin rank.

    Lines are totalled per product_id first; the attributes join the (much
    smaller) per-product result, so the wide product rows never travel with
    the lines.
    """
    totals = valid.groupBy("product_id").agg(M.lines(), M.orders(), *M.core_totals())
    attrs = product_attributes.select("product_id", *PRODUCT_ATTRIBUTES)
    df = totals.join(attrs, "product_id", "inner")
    df = global_rank(df, "margin", "margin_rank")
    return df.select("product_id", *PRODUCT_ATTRIBUTES, "lines", "orders", "units", "net_sales",
                     "total_costs", "margin", "margin_pct", "margin_rank")


def product_classification(facts: DataFrame, product_dimension: DataFrame) -> DataFrame:
    """Every fact line per product with mean price, discounts, commission, rank and band."""
    totals = facts.groupBy("product_id").agg(
        M.lines(), M.orders(), M.units(), F.avg(F.col("gross_unit_price").cast("double")).alias("avg_unit_price"),
        M.net_sales(), M.discounts(), M.commission(), M.total_costs(), M.margin(), M.margin_pct())
    attrs = product_dimension.select("product_id", "product_name", "category_name")
    df = global_rank(totals.join(attrs, "product_id", "inner"), "margin", "margin_rank")
    df = df.withColumn("margin_band", margin_band("margin", "margin_pct"))
    return df.select("product_id", "product_name", "category_name", "lines", "orders", "units",
                     "avg_unit_price", "net_sales", "discounts", "commission", "total_costs", "margin",
                     "margin_pct", "margin_rank", "margin_band")


def category_margin(valid_with_category: DataFrame) -> DataFrame:
    """Valid sales per category and subcategory name."""
    return (valid_with_category.groupBy(F.col("category_name").alias("category"),
                                        F.col("subcategory_name").alias("subcategory"))
            .agg(M.orders(), M.units(), M.net_sales(), M.margin(), M.margin_pct(), M.negative_lines()))


def monthly_series(valid: DataFrame) -> DataFrame:
    """Valid sales per calendar month (first day of the month)."""
    return (valid.groupBy(F.trunc("sale_date", "month").alias("month_start"))
            .agg(M.orders(), M.units(), M.net_sales(), M.margin(), M.margin_pct()))
