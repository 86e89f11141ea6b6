"""Planning jobs: customers, margin drivers, campaigns, purchase orders, stock-outs and the demand forecast.

Jobs that write take the ``target`` folder of their table; without one they write under the
session's checkpoint folder.  They return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlake.operators import planning
from marginlake.plans.context import Shop
from marginlake.plans.sales_jobs import SALES_FACTS_SQL, VALID_FACTS_SQL
from marginlake.plans.stock_jobs import INVENTORY_FACTS_SQL
from marginlake.session import scratch_path
from marginlake.sources.files import current_table, replace_table

DRIVER_YEARS = (2024, 2025)


def _last_sale(facts: DataFrame):
    return facts.select(F.max("sale_date")).scalar()


def _written(table: DataFrame, target: str | None, name: str) -> DataFrame:
    target = target or scratch_path(table.sparkSession, name)
    replace_table(table, target)
    return current_table(table.sparkSession, target)


def customer_profitability(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Which customers bring margin, with repeated registrations of one customer merged."""
    shop = Shop.of(spark, path)
    return _written(planning.customer_profitability(shop.valid, shop.raw("customers")), target, "customer-mart")


def margin_change_drivers(spark: SparkSession, path: str) -> DataFrame:
    """Why margin changed from one year to the next in each channel and category."""
    return planning.margin_change_drivers(Shop.of(spark, path).valid_named, *DRIVER_YEARS)


def promotion_impact(spark: SparkSession, path: str) -> DataFrame:
    """What each campaign sold, against the same number of days just before."""
    shop = Shop.of(spark, path, reread=True)
    return planning.promotion_impact(shop.with_dims(shop.valid, "category"), shop.raw("promotions"),
                                     shop.facts.select(F.min("sale_date")).scalar())


def plan_replenishment(spark: SparkSession, path: str) -> DataFrame:
    """How many units of each product to order from its supplier."""
    shop = Shop.of(spark, path, reread=True)
    return planning.plan_replenishment(shop.inventory_facts, shop.facts, shop.raw("products"))


def stockout_losses(spark: SparkSession, path: str) -> DataFrame:
    """Units and margin lost in weeks without stock."""
    shop = Shop.of(spark, path, reread=True)
    return planning.stockout_losses(shop.inventory_facts, shop.valid, _last_sale(shop.facts))


def forecast_next_days(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Units per day, channel and category over the 30 days after the last sale.

    Writes the forecast to ``target`` and its accuracy on the last known days beside it.
    """
    shop = Shop.of(spark, path)
    target = target or scratch_path(spark, "demand-forecast")
    demand = shop.stored("daily_demand", shop.daily_demand)
    replace_table(planning.forecast_accuracy(demand, _last_sale(demand)), target.rstrip("/") + "/accuracy")
    return _written(planning.forecast_next_days(demand, _last_sale(demand)), target.rstrip("/") + "/forecast", "")


# Reference SQL (DuckDB dialect, raw tables as views under their names) for tests of these jobs.
CUSTOMER_PROFITABILITY_SQL = f"""
WITH codes AS (SELECT *, lower(trim(customer_code)) AS code FROM customers),
merged AS (
  SELECT code, first(customer_id ORDER BY registered_on, customer_id) AS customer_id,
    first(customer_segment ORDER BY registered_on DESC, customer_id DESC) AS customer_segment,
    first(loyalty_level ORDER BY registered_on DESC, customer_id DESC) AS loyalty_level, count(*) AS registrations
  FROM codes GROUP BY code
), totals AS (
  SELECT code, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(units_sold) AS units,
    sum(net_sales_amount) AS net_sales, sum(margin_amount) AS margin, min(sale_date) AS first_sale, max(sale_date) AS last_sale
  FROM ({VALID_FACTS_SQL}) v JOIN codes USING (customer_id) GROUP BY code
)
SELECT customer_id, customer_segment, loyalty_level, registrations, lines, orders, units, net_sales, margin,
  CASE WHEN net_sales <> 0 THEN margin::DOUBLE / net_sales::DOUBLE END AS margin_pct, first_sale, last_sale,
  rank() OVER (ORDER BY margin DESC) AS margin_rank
FROM totals JOIN merged USING (code)
"""

PROMOTION_IMPACT_SQL = f"""
WITH facts AS ({SALES_FACTS_SQL}), campaigns AS (
  SELECT *, start_date - CAST(end_date - start_date + 1 AS INTEGER) AS earlier FROM promotions
  WHERE is_active AND start_date <= end_date
), lines AS (
  SELECT v.*, c.category_name AS category
  FROM ({VALID_FACTS_SQL}) v JOIN products p USING (product_id) JOIN categories c USING (category_id)
), placed AS (
  SELECT c.promotion_id AS campaign, l.*, l.sale_date >= c.start_date AS running
  FROM campaigns c JOIN lines l ON l.sale_date BETWEEN c.earlier AND c.end_date
  WHERE c.earlier >= (SELECT min(sale_date) FROM facts)
)
SELECT campaign AS promotion_id, category,
  coalesce(sum(units_sold) FILTER (running), 0) AS units, coalesce(sum(net_sales_amount) FILTER (running), 0) AS net_sales,
  coalesce(sum(margin_amount) FILTER (running), 0) AS margin,
  coalesce(sum(units_sold) FILTER (NOT running), 0) AS units_before,
  coalesce(sum(net_sales_amount) FILTER (NOT running), 0) AS net_sales_before,
  coalesce(sum(margin_amount) FILTER (NOT running), 0) AS margin_before,
  coalesce(sum(units_sold) FILTER (running AND promotion_id = campaign), 0) AS promoted_units,
  coalesce(sum(discount_amount) FILTER (running AND promotion_id = campaign), 0) AS discount
FROM placed GROUP BY campaign, category
"""

PLAN_REPLENISHMENT_SQL = f"""
WITH counts AS ({INVENTORY_FACTS_SQL}), facts AS ({SALES_FACTS_SQL}), stock AS (
  SELECT product_id, sum(stock_available) AS available, sum(incoming_units) AS incoming, sum(reorder_point) AS reorder_point
  FROM counts WHERE snapshot_date = (SELECT max(snapshot_date) FROM counts) GROUP BY product_id
), sold AS (
  SELECT product_id, sum(units_sold) AS units FROM facts
  WHERE sale_date > (SELECT max(sale_date) FROM facts) - 30 GROUP BY product_id
), needed AS (
  SELECT p.*, s.available, s.incoming, s.reorder_point, coalesce(d.units, 0) AS units_30,
    CASE WHEN lead_time_days IS NOT NULL THEN CAST(greatest(0, ceil(
      (coalesce(d.units, 0) * lead_time_days + 30 * (s.reorder_point - s.available - s.incoming)) / 30)) AS BIGINT) END AS order_units
  FROM products p JOIN stock s USING (product_id) LEFT JOIN sold d USING (product_id) WHERE p.is_active
)
SELECT product_id, supplier_name, lead_time_days, units_30, available, incoming, reorder_point, order_units,
  order_units * standard_cost AS order_cost
FROM needed
"""

STOCKOUT_LOSSES_SQL = f"""
WITH weeks AS (
  SELECT snapshot_date, product_id, max(stock_available) <= 0 AS empty FROM ({INVENTORY_FACTS_SQL}) i
  WHERE snapshot_date + 6 <= (SELECT max(sale_date) FROM ({SALES_FACTS_SQL}) f) GROUP BY ALL
), weekly AS (
  SELECT w.*, coalesce(sum(v.units_sold), 0) AS units_sold, coalesce(sum(v.margin_amount), 0) AS margin
  FROM weeks w LEFT JOIN ({VALID_FACTS_SQL}) v
    ON v.product_id = w.product_id AND v.sale_date BETWEEN w.snapshot_date AND w.snapshot_date + 6
  GROUP BY ALL
), typical AS (
  SELECT product_id, avg(units_sold) AS typical_units,
    CASE WHEN sum(units_sold) <> 0 THEN sum(margin)::DOUBLE / sum(units_sold)::DOUBLE END AS unit_margin
  FROM weekly WHERE NOT empty GROUP BY product_id
), lost AS (
  SELECT *, CASE WHEN typical_units IS NOT NULL THEN greatest(typical_units - units_sold, 0) END AS lost_units
  FROM weekly LEFT JOIN typical USING (product_id) WHERE empty
)
SELECT snapshot_date, product_id, units_sold, typical_units, lost_units, lost_units * unit_margin AS lost_margin FROM lost
"""
