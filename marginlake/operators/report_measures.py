"""Report measures: the grouped figures behind the report's cards, tables and charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlake.functions import measures as M
from marginlake.functions.money import ratio

# Relative standard error of the approximate distinct counts (HyperLogLog++).
APPROX_DISTINCT_RSD = 0.02


def sales_measures(valid_named: DataFrame) -> DataFrame:
    return (valid_named.groupBy(F.col("channel_name").alias("channel"), F.col("category_name").alias("category"))
            .agg(M.net_sales(), M.total_costs(), M.margin(), M.margin_pct(), M.units(), M.orders(), M.lines()))


def _basket(valid_with_segment: DataFrame, distinct) -> DataFrame:
    df = valid_with_segment.groupBy("customer_segment").agg(
        distinct("order_id").alias("orders"), F.sum("net_sales_amount").alias("_net"),
        F.sum("units_sold").alias("_units"), distinct("product_id").alias("products"),
        distinct("customer_id").alias("customers"))
    return df.select("customer_segment", "orders", ratio("_net", "orders").alias("net_per_order"),
                     ratio("_units", "orders").alias("units_per_order"), "products", "customers")


def basket_measures(valid_with_segment: DataFrame) -> DataFrame:
    """Exact distinct counts: Spark plans them as an aggregate on (segment, value)
    first, so each segment's distinct values are spread over many tasks."""
    return _basket(valid_with_segment, F.count_distinct)


def approx_basket_measures(valid_with_segment: DataFrame) -> DataFrame:
    """Distinct counts from mergeable HyperLogLog sketches: one pass, fixed memory per group."""
    return _basket(valid_with_segment, lambda c: F.approx_count_distinct(c, APPROX_DISTINCT_RSD))


def cost_measures(valid_with_channel: DataFrame) -> DataFrame:
    return (valid_with_channel.groupBy(F.col("channel_name").alias("channel"))
            .agg(M.product_cost(), M.commission(), M.payment_costs(), M.shipping_costs(), M.discounts(),
                 M.gross_sales(), M.discount_rate()))


def channel_type_margins(valid_named: DataFrame) -> DataFrame:
    def margin_of(kind: str) -> Column:
        return F.sum(F.when(F.col("channel_type") == kind, F.col("margin_amount")))
    return valid_named.groupBy(F.col("category_name").alias("category")).agg(
        margin_of("Direct").alias("direct_margin"), margin_of("Marketplace").alias("marketplace_margin"))


def alert_measures(valid_with_category: DataFrame, controls: DataFrame) -> DataFrame:
    total = controls.select(F.sum("result")).scalar()
    df = valid_with_category.groupBy(F.col("category_name").alias("category")).agg(M.lines(), M.negative_lines())
    return df.select("category", "lines", "negative_lines", ratio("negative_lines", "lines").alias("negative_share"),
                     total.cast("long").alias("control_total"))


def product_measures(product_mart: DataFrame) -> DataFrame:
    return product_mart.groupBy(F.col("category_name").alias("category")).agg(
        F.count(F.lit(1)).alias("products"), F.sum("margin").alias("margin"), F.sum("net_sales").alias("net_sales"))


def stock_measures(positions: DataFrame) -> DataFrame:
    df = positions.groupBy(F.col("warehouse_name").alias("warehouse")).agg(
        F.count(F.lit(1)).alias("positions"), F.sum("stock_available").alias("available"),
        F.sum("stock_reserved").alias("reserved"), F.sum("incoming_units").alias("incoming"),
        F.sum("high_risk_flag").cast("long").alias("high_risk"), F.avg("cover_days").alias("mean_cover_days"))
    return df.select("warehouse", "positions", "available", "reserved", "incoming", "high_risk",
                     ratio("high_risk", "positions").alias("high_risk_share"), "mean_cover_days")


def extended_measures(channels: DataFrame, valid: DataFrame, published: DataFrame) -> DataFrame:
    """Per channel of the channel table: cost ratios and low-margin lines of valid
    sales, and error totals of the published forecast rows of that channel."""
    sales = valid.groupBy("channel_id").agg(
        ratio(F.sum("total_costs_amount"), F.sum("net_sales_amount")).alias("cost_ratio"),
        ratio(F.sum("commission_amount"), F.sum("net_sales_amount")).alias("commission_ratio"),
        M.low_margin_lines(), M.lines())
    scored = published.filter(F.col("actual").isNotNull()).select(
        "channel", F.col("actual").cast("double").alias("a"), F.col("error").cast("double").alias("e"),
        F.col("abs_error").cast("double").alias("ae"))
    errors = scored.groupBy("channel").agg(
        F.sum("e").alias("total_error"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.when(F.col("a") != 0, F.col("ae") / F.col("a"))).alias("mape_fraction"))
    df = (channels.select("channel_id", F.col("channel_name").alias("channel"))
          .join(sales, "channel_id", "left").join(errors, "channel", "left"))
    return df.select("channel", "cost_ratio", "commission_ratio",
                     F.coalesce("low_margin_lines", F.lit(0)).alias("low_margin_lines"),
                     ratio("low_margin_lines", "lines").alias("low_margin_share"), "total_error", "rmse",
                     "mape_fraction")


def date_rollup(valid: DataFrame) -> DataFrame:
    """Totals at every prefix of (year, quarter, month, day) plus the grand total."""
    d = F.col("sale_date")
    parts = [F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
             F.dayofmonth(d).alias("day")]
    df = valid.rollup(*parts).agg(M.net_sales(), M.margin(), M.margin_pct(), M.lines(),
                                  F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 15, "total").when(F.col("_gid") == 7, "year")
             .when(F.col("_gid") == 3, "quarter").when(F.col("_gid") == 1, "month").otherwise("day"))
    return df.select(level.alias("level"), "year", "quarter", "month", "day", "net_sales", "margin",
                     "margin_pct", "lines")


def reporting_product_dimension(product_dimension: DataFrame) -> DataFrame:
    return product_dimension.select("product_id", "product_code", "product_name", "category_name",
                                    "subcategory_name", "brand_name", "brand_segment", "supplier_name",
                                    "standard_price")


def margin_watchlist(valid_named: DataFrame) -> DataFrame:
    df = valid_named.groupBy("product_id", F.col("channel_name").alias("channel"), "product_name",
                             "category_name").agg(
        M.net_sales(), M.margin(), M.margin_pct(), M.negative_lines(), M.low_margin_lines())
    return df.filter((F.col("negative_lines") > 0) | (F.col("low_margin_lines") > 0))


def top_k(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    """The first k rows in ``order`` numbered 1..k.  ``orderBy().limit()`` is a
    top-k: each task keeps a bounded heap and only k rows per task are merged."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *cols)
