"""Report jobs: measures, top-k tables, drill-throughs, the report pages and their filters.

Every page takes the same ``filters``; each filter reaches only the tables that have its column.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlake.functions.money import ratio
from marginlake.operators import marts, report_pages as P
from marginlake.operators import report_measures as R
from marginlake.operators.report_filters import FILTERS, ReportFilters, check_links, under_each_combination
from marginlake.operators.enrich import enriched_lines
from marginlake.operators.quality import quality_controls as controls_of
from marginlake.plans import forecast_jobs
from marginlake.plans.context import Shop
from marginlake.plans.quality_jobs import QUALITY_CONTROLS_SQL
from marginlake.plans.sales_jobs import CATEGORY_MARGIN_SQL, VALID_FACTS_SQL
from marginlake.plans.stock_jobs import build_calendar
from marginlake.session import scratch_path
from marginlake.sources.files import current_table, replace_table

# The report's default drill-through selections.
DRILL_PRODUCT_ID = 8
DRILL_CHANNEL = "Marketplace Alpha"
DRILL_CATEGORY = "Kitchen"

# The filters that the filter report combines.
NO_FILTERS = ReportFilters()
REPORTED_FILTERS = ReportFilters(datetime.date(2025, 11, 1), datetime.date(2025, 11, 30), DRILL_CHANNEL, DRILL_CATEGORY)

TOP_PRODUCTS = 15
TOP_CATEGORIES = 10


def _product_mart(shop: Shop) -> DataFrame:
    return marts.product_profitability(shop.valid, shop.product_attributes)


def _named_lines(shop: Shop) -> DataFrame:
    """Valid lines with the names that filters select by; lines without a category stay."""
    channels = shop.raw("channels").select("channel_id", "channel_name", "channel_type")
    categories = shop.product_attributes.select("product_id", "category_name")
    return shop.valid.join(channels, "channel_id", "left").join(categories, "product_id", "left")


def _lines(shop: Shop, filters: ReportFilters) -> DataFrame:
    """The valid lines under the filters."""
    if filters == NO_FILTERS:
        return shop.valid
    named = filters.select(_named_lines(shop), date="sale_date", channel="channel_name", category="category_name")
    return named.select(shop.valid.columns)


def _published(spark: SparkSession, path: str, filters: ReportFilters) -> DataFrame:
    return filters.select(forecast_jobs.publish_forecast(spark, path), date="score_date", channel="channel",
                          category="category")


def sales_measures(spark: SparkSession, path: str) -> DataFrame:
    return R.sales_measures(Shop.of(spark, path).valid_named)


def basket_measures(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return R.basket_measures(shop.with_dims(shop.valid, "customer"))


def approx_basket_measures(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return R.approx_basket_measures(shop.with_dims(shop.valid, "customer"))


def cost_measures(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return R.cost_measures(shop.with_dims(shop.valid, "channel"))


def channel_type_margins(spark: SparkSession, path: str) -> DataFrame:
    return R.channel_type_margins(Shop.of(spark, path).valid_named)


def alert_measures(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path, reread=True)
    return R.alert_measures(shop.with_dims(shop.valid, "category"), controls_of(shop.clean))


def product_measures(spark: SparkSession, path: str) -> DataFrame:
    return R.product_measures(_product_mart(Shop.of(spark, path)))


def stock_measures(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path, reread=True)
    keys = ["snapshot_date", "product_id", "warehouse_id"]
    extra = shop.inventory_facts.select(*keys, "stock_reserved", "incoming_units")
    return R.stock_measures(shop.stock_risk.join(extra, keys, "left"))


def extended_measures(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    published = forecast_jobs.publish_forecast(spark, path)
    return R.extended_measures(shop.raw("channels"), shop.valid, published)


def date_rollup(spark: SparkSession, path: str) -> DataFrame:
    return R.date_rollup(Shop.of(spark, path).valid)


def reporting_product_dimension(spark: SparkSession, path: str) -> DataFrame:
    return R.reporting_product_dimension(Shop.of(spark, path).product_dimension)


def margin_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return R.margin_watchlist(Shop.of(spark, path).valid_named)


def top_products(spark: SparkSession, path: str) -> DataFrame:
    order = [F.col("margin").desc(), F.col("product_id")]
    return R.top_k(_product_mart(Shop.of(spark, path)), order, TOP_PRODUCTS,
                   ["product_id", "product_name", "category_name", "net_sales", "margin", "margin_pct"])


def weakest_products(spark: SparkSession, path: str) -> DataFrame:
    order = [F.col("margin_pct").asc_nulls_last(), F.col("product_id")]
    return R.top_k(_product_mart(Shop.of(spark, path)), order, TOP_PRODUCTS,
                   ["product_id", "product_name", "category_name", "net_sales", "margin", "margin_pct"])


def top_categories(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    cats = marts.category_margin(shop.with_dims(shop.valid, "category"))
    order = [F.col("margin").desc(), F.col("category"), F.col("subcategory").asc_nulls_last()]
    return R.top_k(cats, order, TOP_CATEGORIES, ["category", "subcategory", "net_sales", "margin", "margin_pct"])


def drill_product(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS,
                  shop: Shop | None = None) -> DataFrame:
    shop = shop or Shop.of(spark, path)
    return P.drill_product(shop.with_dims(_lines(shop, filters), "channel", "payment"), DRILL_PRODUCT_ID)


def drill_channel(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS,
                  shop: Shop | None = None) -> DataFrame:
    shop = shop or Shop.of(spark, path)
    return P.drill_channel(enriched_lines(_lines(shop, filters), shop), DRILL_CHANNEL)


def drill_category(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS,
                   shop: Shop | None = None) -> DataFrame:
    shop = shop or Shop.of(spark, path)
    return P.drill_category(shop.with_dims(_lines(shop, filters), "category", "channel"), DRILL_CATEGORY)


def report_overview(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS,
                    shop: Shop | None = None) -> DataFrame:
    shop = shop or Shop.of(spark, path)
    return P.report_overview(shop.with_dims(_lines(shop, filters), "channel"))


def report_channels(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS,
                    shop: Shop | None = None) -> DataFrame:
    shop = shop or Shop.of(spark, path, reread=True)
    return P.report_channels(shop.with_dims(_lines(shop, filters), "channel"))


def report_products(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS,
                    shop: Shop | None = None) -> DataFrame:
    return P.report_products(filters.select(_product_mart(shop or Shop.of(spark, path)), category="category_name"))


def report_costs(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS,
                 shop: Shop | None = None) -> DataFrame:
    shop = shop or Shop.of(spark, path)
    return P.report_costs(enriched_lines(_lines(shop, filters), shop))


def report_customers(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS,
                     shop: Shop | None = None) -> DataFrame:
    shop = shop or Shop.of(spark, path)
    return P.report_customers(shop.with_dims(_lines(shop, filters), "customer"))


def report_forecast(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS,
                    shop: Shop | None = None) -> DataFrame:
    return P.report_forecast(_published(spark, path, filters))


def report_stock(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS,
                 shop: Shop | None = None) -> DataFrame:
    shop = shop or Shop.of(spark, path, reread=True)
    return P.report_stock(filters.select(shop.stock_risk, date="snapshot_date", category="category_name"))


def report_quality(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS,
                   shop: Shop | None = None) -> DataFrame:
    """The controls cover the whole load; filters reach the sales lines only."""
    shop = shop or Shop.of(spark, path, reread=True)
    return P.report_quality(controls_of(shop.clean), enriched_lines(_lines(shop, filters), shop))


def report_under_filters(spark: SparkSession, path: str, filters: ReportFilters = REPORTED_FILTERS) -> DataFrame:
    """The report's measures under every combination of the date, channel and category filter."""
    shop = Shop.of(spark, path, reread=True)
    all_three = {"date": "sale_date", "channel": "channel_name", "category": "category_name"}
    direct = F.when(F.col("channel_type") == "Direct", F.col("margin_amount"))
    error = F.col("abs_error")
    parts = [
        under_each_combination(_named_lines(shop), filters, all_three, {
            "net_sales": F.sum("net_sales_amount"), "margin": F.sum("margin_amount"), "units": F.sum("units_sold"),
            "direct_margin": F.sum(direct)}, {"orders": "order_id"}),
        under_each_combination(_product_mart(shop), filters, {"category": "category_name"},
                               {"product_margin": F.sum("margin")}),
        under_each_combination(shop.stock_risk, filters, {"date": "snapshot_date", "category": "category_name"},
                               {"positions": F.count("*"), "high_risk": F.sum("high_risk_flag")}),
        under_each_combination(forecast_jobs.publish_forecast(spark, path), filters,
                               {"date": "score_date", "channel": "channel", "category": "category"},
                               {"predicted_units": F.sum("prediction"), "errors": F.sum(error),
                                "scored": F.count(error)}),
        under_each_combination(controls_of(shop.clean), filters, {}, {"control_total": F.sum("result")})]
    df = spark.range(1 << len(FILTERS)).select(F.col("id").cast("int").alias("chosen"))
    for part in parts:
        df = df.join(part, "chosen", "left")
    return df.select(
        *(F.col("chosen").bitwiseAND(1 << i).cast("boolean").alias("by_" + name) for i, name in enumerate(FILTERS)),
        *(F.col(c).cast("decimal(28,2)").alias(c) for c in ("net_sales", "margin")), "units",
        F.coalesce("orders", F.lit(0)).alias("orders"), F.col("direct_margin").cast("decimal(28,2)").alias("direct_margin"),
        F.col("product_margin").cast("decimal(38,2)").alias("product_margin"),
        F.coalesce("positions", F.lit(0)).alias("positions"), "high_risk",
        F.col("predicted_units").cast("double").alias("predicted_units"),
        ratio("errors", "scored").alias("mean_abs_error"), "control_total")


def build_report_dimensions(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the report's dimensions under ``target`` and check that related tables find their rows in them."""
    shop = Shop.of(spark, path, reread=True)
    target = (target or scratch_path(spark, "report-dimensions")).rstrip("/")
    tables = {
        "date": (build_calendar(spark, path).drop("is_month_start", "is_month_end"), "full_date"),
        "channel": (shop.raw("channels").drop("is_active"), "channel_name"),
        "category": (shop.raw("categories").select("category_name").distinct(), "category_name"),
        "product": (R.reporting_product_dimension(shop.product_dimension), "product_id")}
    dimensions = {}
    for name, (table, link) in tables.items():
        replace_table(table, f"{target}/{name}")
        dimensions[name] = current_table(spark, f"{target}/{name}"), link
    lines, risk = _named_lines(shop), shop.stock_risk
    published = forecast_jobs.publish_forecast(spark, path)
    monthly = marts.monthly_summary(shop.valid_named)
    return check_links(dimensions, [
        ("date", "valid_sales", lines, "sale_date"), ("date", "publish_forecast", published, "score_date"),
        ("date", "stock_risk", risk, "snapshot_date"),
        ("channel", "valid_sales", lines, "channel_name"), ("channel", "publish_forecast", published, "channel"),
        ("channel", "channel_margin", marts.channel_margin(shop.with_dims(shop.valid, "channel")), "channel"),
        ("channel", "monthly_summary", monthly, "channel"),
        ("category", "publish_forecast", published, "category"), ("category", "monthly_summary", monthly, "category"),
        ("category", "reporting_product_dimension", dimensions["product"][0], "category_name"),
        ("product", "valid_sales", lines, "product_id"),
        ("product", "product_profitability", _product_mart(shop), "product_id"),
        ("product", "stock_risk", risk, "product_id")])


REPORT_PAGES = {
    "overview": report_overview, "channels": report_channels, "products": report_products,
    "costs": report_costs, "customers": report_customers, "forecast": report_forecast,
    "stock": report_stock, "quality": report_quality, "drill_product": drill_product,
    "drill_channel": drill_channel, "drill_category": drill_category,
}


def refresh_report_model(spark: SparkSession, path: str, filters: ReportFilters = NO_FILTERS) -> DataFrame:
    """Evaluate every visual of the eleven report pages, under the same filters, into one long table:
    (page, visual, group_value, measure, value), one row per measure value.

    The pages share one shop, so the order lines are costed and stored once for all of them."""
    shop = Shop.of(spark, path, reread=True)
    frames = []
    for page, job in REPORT_PAGES.items():
        df = job(spark, path, filters, shop)
        measures = [c for c in df.columns if c not in ("visual", "group_value")]
        long = df.select("visual", "group_value", *[F.col(m).cast("double").alias(m) for m in measures]) \
            .unpivot(["visual", "group_value"], measures, "measure", "value")
        frames.append(long.select(F.lit(page).alias("page"), "visual", "group_value", "measure", "value"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Reference SQL (DuckDB dialect) for tests of the report datasets.
def _report_sql() -> tuple[str, str, str]:
    ratio = ("CASE WHEN sum(net_sales_amount) = 0 THEN NULL "
             "ELSE sum(margin_amount)::DOUBLE / sum(net_sales_amount)::DOUBLE END")
    vc = f"SELECT v.*, ch.channel_name, ch.channel_type FROM ({VALID_FACTS_SQL}) v JOIN channels ch USING (channel_id)"

    def visuals(src: str, groups: list[tuple[str, str | None]], measures: str) -> str:
        parts = []
        for name, expr in groups:
            g = "CAST(NULL AS VARCHAR)" if expr is None else f"CAST({expr} AS VARCHAR)"
            tail = "" if expr is None else " GROUP BY 2"
            parts.append(f"SELECT '{name}' AS visual, {g} AS group_value, {measures} FROM ({src}) s{tail}")
        return "\nUNION ALL\n".join(parts)

    overview = visuals(vc, [("total", None), ("channel", "channel_name"), ("channel_type", "channel_type"),
                            ("month_number", "month(sale_date)")],
                       f"sum(net_sales_amount) AS net_sales, sum(margin_amount) AS margin, {ratio} AS margin_pct, "
                       "count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers")
    named = (f"SELECT v.*, ch.channel_name, c.category_name FROM ({VALID_FACTS_SQL}) v "
             "JOIN channels ch USING (channel_id) JOIN products p ON p.product_id = v.product_id "
             "JOIN categories c ON c.category_id = p.category_id")
    sales = (f"SELECT channel_name AS channel, category_name AS category, sum(net_sales_amount) AS net_sales, "
             f"sum(total_costs_amount) AS total_costs, sum(margin_amount) AS margin, {ratio} AS margin_pct, "
             "CAST(sum(units_sold) AS BIGINT) AS units, count(DISTINCT order_id) AS orders, count(*) AS lines "
             f"FROM ({named}) s GROUP BY 1, 2")
    cust = (f"SELECT v.*, cu.customer_segment FROM ({VALID_FACTS_SQL}) v "
            "JOIN customers cu ON cu.customer_id = v.customer_id")
    basket = ("SELECT customer_segment, count(DISTINCT order_id) AS orders, "
              "sum(net_sales_amount)::DOUBLE / count(DISTINCT order_id) AS net_per_order, "
              "sum(units_sold)::DOUBLE / count(DISTINCT order_id) AS units_per_order, "
              "count(DISTINCT product_id) AS products, count(DISTINCT customer_id) AS customers "
              f"FROM ({cust}) s GROUP BY 1")
    return overview, sales, basket


REPORT_OVERVIEW_SQL, SALES_MEASURES_SQL, BASKET_MEASURES_SQL = _report_sql()

_NAMED_SQL = f"""
SELECT v.*, ch.channel_name AS channel, ch.channel_type, c.category_name AS category, p.product_name
FROM ({VALID_FACTS_SQL}) v JOIN channels ch USING (channel_id)
JOIN products p ON p.product_id = v.product_id JOIN categories c ON c.category_id = p.category_id
"""

COST_MEASURES_SQL = f"""
SELECT ch.channel_name AS channel, sum(product_cost_amount) AS product_cost, sum(commission_amount) AS commission,
  sum(payment_fee_amount) AS payment_costs, sum(allocated_shipping_cost) AS shipping_costs,
  sum(discount_amount) AS discounts, sum(units_sold * gross_unit_price) AS gross_sales,
  sum(discount_amount)::DOUBLE / nullif(sum(units_sold * gross_unit_price), 0)::DOUBLE AS discount_rate
FROM ({VALID_FACTS_SQL}) v JOIN channels ch USING (channel_id) GROUP BY 1
"""

CHANNEL_TYPE_MARGINS_SQL = f"""
SELECT category, sum(margin_amount) FILTER (WHERE channel_type = 'Direct') AS direct_margin,
  sum(margin_amount) FILTER (WHERE channel_type = 'Marketplace') AS marketplace_margin
FROM ({_NAMED_SQL}) n GROUP BY 1
"""

ALERT_MEASURES_SQL = f"""
SELECT c.category_name AS category, count(*) AS lines, count(*) FILTER (WHERE margin_amount < 0) AS negative_lines,
  count(*) FILTER (WHERE margin_amount < 0) / count(*) AS negative_share,
  (SELECT sum(result) FROM ({QUALITY_CONTROLS_SQL}) q) AS control_total
FROM ({VALID_FACTS_SQL}) v JOIN products p ON p.product_id = v.product_id
JOIN categories c ON c.category_id = p.category_id GROUP BY 1
"""

MARGIN_WATCHLIST_SQL = f"""
SELECT product_id, channel, product_name, category AS category_name, sum(net_sales_amount) AS net_sales,
  sum(margin_amount) AS margin, sum(margin_amount)::DOUBLE / nullif(sum(net_sales_amount), 0)::DOUBLE AS margin_pct,
  count(*) FILTER (WHERE margin_amount < 0) AS negative_lines,
  count(*) FILTER (WHERE margin_pct < 0.10) AS low_margin_lines
FROM ({_NAMED_SQL}) n GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (WHERE n.margin_amount < 0 OR n.margin_pct < 0.10) > 0
"""

TOP_CATEGORIES_SQL = f"""
SELECT row_number() OVER (ORDER BY margin DESC, category, subcategory NULLS LAST) AS position, category, subcategory,
  net_sales, margin, margin_pct
FROM ({CATEGORY_MARGIN_SQL}) c QUALIFY position <= {TOP_CATEGORIES}
"""
