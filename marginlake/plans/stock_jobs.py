"""Stock jobs: inventory facts, stock-out risk, cover alerts and missing counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlake.functions.calendar import calendar_columns
from marginlake.operators import inventory
from marginlake.plans.context import Shop
from marginlake.session import scratch_path
from marginlake.sources.files import append_once, current_table, replace_table

ALERT_POSITIONS = 20


def load_inventory_facts(spark: SparkSession, path: str) -> DataFrame:
    return Shop.of(spark, path, reread=True).inventory_table


def store_inventory_facts(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the inventory table, in a folder for each count date, and its quarantine under ``target``, once
    (refuses when the table already has rows); returns the row counts."""
    shop = Shop.of(spark, path, reread=True)
    loaded = append_once(shop.inventory_table, target.rstrip("/") + "/inventory_facts", partitions=["snapshot_date"])
    held = append_once(inventory.quarantined(shop.inventory_checked), target.rstrip("/") + "/inventory_quarantine")
    return spark.createDataFrame([("inventory_facts", loaded), ("inventory_quarantine", held)],
                                 "table_name string, rows long")


def inventory_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Stock counts kept out of the inventory table, with the reason."""
    return inventory.quarantined(Shop.of(spark, path).inventory_checked)


def build_calendar(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the date dimension to ``target``: one row per day from the first to the last sale time of all order lines."""
    lines = Shop.of(spark, path).raw("order_lines")
    span = lines.agg(F.to_date(F.min("ordered_at")).alias("first"), F.to_date(F.max("ordered_at")).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("full_date"))
    target = target or scratch_path(spark, "calendar")
    replace_table(days.select(*[c.alias(n) for n, c in calendar_columns(F.col("full_date")).items()]), target)
    return current_table(spark, target)


def stock_risk(spark: SparkSession, path: str) -> DataFrame:
    return Shop.of(spark, path, reread=True).stock_risk


def stored_stock_risk(spark: SparkSession, path: str, target: str) -> DataFrame:
    """The stock risk from the fact tables that were stored under ``target``.

    Both tables lie in folders by date, so this reads the last stock counts and the last 30
    days of sales, however long the history is.
    """
    shop, target = Shop.of(spark, path), target.rstrip("/")
    return inventory.stock_risk(spark.read.parquet(target + "/inventory_facts"), spark.read.parquet(target + "/sales_facts"),
                                shop.product_attributes, shop.raw("warehouses"))


def stock_risk_counts(spark: SparkSession, path: str) -> DataFrame:
    return (Shop.of(spark, path, reread=True).stock_risk.groupBy("risk_level")
            .agg(F.count(F.lit(1)).alias("positions")).orderBy(F.desc("positions"), "risk_level"))


def lowest_cover(spark: SparkSession, path: str) -> DataFrame:
    """The 20 positions with the fewest days of cover (a top-k: Spark keeps a
    bounded heap per task and merges them, never sorting all positions)."""
    order = [F.col("cover_days").asc_nulls_last(), F.col("product_id"), F.col("warehouse_id")]
    top = Shop.of(spark, path, reread=True).stock_risk.orderBy(*order).limit(ALERT_POSITIONS)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), "product_id", "warehouse_id",
                      "product_name", "stock_available", "daily_demand", "cover_days", "risk_level")


def missing_stock_snapshots(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    expected = inventory.expected_counts(shop.raw("stock_snapshots"), shop.raw("products"),
                                         shop.raw("warehouses"))
    return inventory.missing_counts(expected, shop.inventory_facts)


# Reference SQL (DuckDB dialect, raw tables as views under their names) for
# tests of the stock jobs.
INVENTORY_FACTS_SQL = """
WITH latest AS (
  SELECT * FROM stock_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, product_id, warehouse_id
                             ORDER BY recorded_at DESC, snapshot_id DESC) = 1
), known AS (
  SELECT l.* FROM latest l
  WHERE l.product_id IN (SELECT product_id FROM products)
    AND l.warehouse_id IN (SELECT warehouse_id FROM warehouses)
)
SELECT row_number() OVER (ORDER BY snapshot_date, product_id, warehouse_id) AS inventory_key,
  snapshot_id, CAST(strftime(snapshot_date, '%Y%m%d') AS INTEGER) AS date_id, snapshot_date,
  product_id, warehouse_id,
  coalesce(stock_available, 0) AS stock_available, coalesce(stock_reserved, 0) AS stock_reserved,
  coalesce(incoming_units, 0) AS incoming_units, coalesce(reorder_point, 0) AS reorder_point,
  coalesce(stock_available, 0) <= coalesce(reorder_point, 0) AS stockout_risk_flag
FROM known
"""

MISSING_SNAPSHOTS_SQL = f"""
WITH span AS (SELECT min(snapshot_date) AS s, max(snapshot_date) AS e FROM stock_snapshots),
grid_dates AS (
  SELECT CAST(s + INTERVAL (7 * k) DAY AS DATE) AS d
  FROM span, range(0, 1000) t(k) WHERE s + INTERVAL (7 * k) DAY <= e
),
grid AS (
  SELECT g.d AS snapshot_date, p.product_id, w.warehouse_id
  FROM grid_dates g, products p, warehouses w
  WHERE p.is_active AND w.is_active
    AND (p.launch_date IS NULL OR g.d >= p.launch_date - INTERVAL 6 DAY)
)
SELECT * FROM grid
WHERE (snapshot_date, product_id, warehouse_id) NOT IN (
  SELECT (snapshot_date, product_id, warehouse_id) FROM ({INVENTORY_FACTS_SQL}) f)
"""

CALENDAR_SQL = """
WITH span AS (SELECT CAST(min(ordered_at) AS DATE) AS s, CAST(max(ordered_at) AS DATE) AS e FROM order_lines),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date, day(d) AS day, month(d) AS month,
  strftime(d, '%B') AS month_name, quarter(d) AS quarter, year(d) AS year,
  CAST(weekofyear(d) AS INTEGER) AS week_of_year, isodow(d) AS day_of_week, strftime(d, '%A') AS day_name,
  isodow(d) >= 6 AS is_weekend, day(d) = 1 AS is_month_start, last_day(d) = d AS is_month_end
FROM days
"""


def _stock_risk_sql() -> str:
    from marginlake.plans.sales_jobs import SALES_FACTS_SQL

    def below(days: int) -> str:
        return (f"((d.u > 0 AND i.stock_available * 30 < {days} * d.u) "
                f"OR (d.u < 0 AND i.stock_available * 30 > {days} * d.u))")
    return f"""
WITH i0 AS ({INVENTORY_FACTS_SQL}), f AS ({SALES_FACTS_SQL}),
last AS (SELECT max(snapshot_date) AS day FROM i0),
anchor AS (SELECT max(sale_date) AS day FROM f),
demand AS (
  SELECT product_id, sum(units_sold) AS u FROM f, anchor
  WHERE sale_date > anchor.day - INTERVAL 30 DAY AND sale_date <= anchor.day GROUP BY product_id
),
i AS (SELECT i0.* FROM i0, last WHERE i0.snapshot_date = last.day),
r AS (
  SELECT i.snapshot_date, i.product_id, i.warehouse_id, p.product_name, c.category_name, w.warehouse_name,
    i.stock_available, i.reorder_point, CAST(coalesce(d.u, 0) AS DOUBLE) / 30.0 AS daily_demand,
    CASE WHEN coalesce(d.u, 0) <> 0 THEN i.stock_available / (CAST(d.u AS DOUBLE) / 30.0) END AS cover_days,
    CASE WHEN i.stockout_risk_flag OR i.stock_available <= i.reorder_point THEN 'high'
         WHEN {below(14)} THEN 'medium' ELSE 'none' END AS risk_level,
    CASE WHEN coalesce(d.u, 0) = 0 THEN 'no_recent_sales' WHEN {below(14)} THEN 'low'
         WHEN {below(30)} THEN 'medium' ELSE 'sufficient' END AS cover_band
  FROM i LEFT JOIN demand d USING (product_id)
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN categories c ON c.category_id = p.category_id
  LEFT JOIN warehouses w ON w.warehouse_id = i.warehouse_id
)
SELECT *, CASE WHEN risk_level = 'high' THEN 1 ELSE 0 END AS high_risk_flag FROM r
"""


STOCK_RISK_SQL = _stock_risk_sql()
