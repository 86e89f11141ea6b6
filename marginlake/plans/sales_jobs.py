"""Sales fact and margin mart jobs over a folder of raw shop tables.

Each function takes a session and the folder holding the raw Parquet tables
and returns the job's DataFrame, unevaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlake.operators import enrich, marts, sales
from marginlake.plans.context import Shop
from marginlake.session import scratch_path
from marginlake.sources.files import append_once, current_table, replace_table

VALID_COLUMNS = ("line_id", "order_id", "sale_date", "channel_id", "product_id", "customer_id", "units_sold",
                 "net_sales_amount", "total_costs_amount", "margin_amount", "margin_pct")


def load_sales_facts(spark: SparkSession, path: str) -> DataFrame:
    """The costed sales fact table, one row per distinct order line."""
    return Shop.of(spark, path, reread=True).fact_table


def store_sales_facts(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the fact table, in a folder for each sale date, and its quarantine under ``target``, once.

    Refuses to load when the fact table already has rows; returns the loaded
    and quarantined row counts as (table_name, rows)."""
    shop = Shop.of(spark, path, reread=True)
    loaded = append_once(shop.fact_table, target.rstrip("/") + "/sales_facts", partitions=["sale_date"])
    held = append_once(shop.quarantine, target.rstrip("/") + "/sales_quarantine")
    return spark.createDataFrame([("sales_facts", loaded), ("sales_quarantine", held)],
                                 "table_name string, rows long")


def sales_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Order lines kept out of the fact table, with the reason."""
    return Shop.of(spark, path).quarantine


def reconcile_deliveries(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write a ledger of all delivered records to ``target``: loaded, quarantined or repeated, by day and channel."""
    shop = Shop.of(spark, path)
    deliveries = shop.stored("deliveries", sales.with_delivery(shop.raw("order_lines")))
    first = deliveries.where("delivery = 1").withColumns({"sale_date": F.to_date("ordered_at"), "first_loaded_at": F.col("loaded_at")})
    target = target or scratch_path(spark, "delivery-ledger")
    replace_table(sales.delivery_ledger(deliveries, shop.cost(first)), target)
    return current_table(spark, target)


def clean_sales(spark: SparkSession, path: str) -> DataFrame:
    """Silver sales: the fact lines with gross amount, discount ratio and flags."""
    return Shop.of(spark, path).clean.select(
        "line_id", "gross_amount", "discount_ratio", "negative_margin_flag", "low_margin_flag",
        "discount_above_gross_flag", "is_valid")


def valid_sales(spark: SparkSession, path: str) -> DataFrame:
    """Gold sales: the fact lines that pass the validity rules."""
    return Shop.of(spark, path).valid.select(*VALID_COLUMNS)


def enriched_sales(spark: SparkSession, path: str) -> DataFrame:
    return enrich.enriched_sales(Shop.of(spark, path).enriched)


def enriched_sales_compact(spark: SparkSession, path: str) -> DataFrame:
    return enrich.enriched_sales_compact(Shop.of(spark, path).enriched)


def executive_summary(spark: SparkSession, path: str) -> DataFrame:
    return marts.executive_summary(Shop.of(spark, path).valid)


def kpi_table(spark: SparkSession, path: str) -> DataFrame:
    return marts.kpi_table(Shop.of(spark, path).valid)


def channel_margin(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return marts.channel_margin(shop.with_dims(shop.valid, "channel"))


def channel_costs(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return marts.channel_costs(shop.with_dims(shop.facts, "channel"))


def monthly_summary(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return marts.monthly_summary(shop.with_dims(shop.valid, "channel", "category"))


def monthly_costs(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return marts.monthly_costs(shop.with_dims(shop.facts, "channel", "category"))


def monthly_margin(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return marts.monthly_margin(shop.with_dims(shop.facts, "channel", "category"))


def product_profitability(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return marts.product_profitability(shop.valid, shop.product_attributes)


def product_classification(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return marts.product_classification(shop.facts, shop.product_dimension)


def category_margin(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return marts.category_margin(shop.with_dims(shop.valid, "category"))


def monthly_series(spark: SparkSession, path: str) -> DataFrame:
    return marts.monthly_series(Shop.of(spark, path).valid)


# Reference SQL (DuckDB dialect, raw tables registered as views under their
# names) stating what the sales fact table holds; tests compare the Spark job
# with it.  The margin ratio is formed in integer ten-thousandths so that the
# SQL engine's decimal division cannot round it differently.
SALES_FACTS_SQL = """
WITH lines AS (
  SELECT line_id, order_id, line_number, ordered_at, customer_id, product_id, channel_id,
         payment_method_id, shipment_id, units, unit_price, discount_rate, promo_applied,
         loaded_at AS created_at, CAST(ordered_at AS DATE) AS sale_date
  FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) = 1
), promo AS (
  SELECT l.line_id, min(p.promotion_id) AS promotion_id
  FROM lines l JOIN promotions p
    ON l.promo_applied AND p.is_active AND p.start_date <= l.sale_date AND l.sale_date <= p.end_date
  GROUP BY l.line_id
), costed AS (
  SELECT l.*, pr.promotion_id, pd.standard_cost, ch.commission_rate, ch.channel_type,
         pm.fee_rate, pm.fee_fixed, sh.estimated_cost,
         CASE WHEN pr.promotion_id IS NOT NULL THEN coalesce(pp.discount_rate, 0)
              ELSE coalesce(l.discount_rate, 0) END AS rate
  FROM lines l
  LEFT JOIN promo pr USING (line_id)
  LEFT JOIN promotions pp ON pp.promotion_id = pr.promotion_id
  JOIN products pd ON pd.product_id = l.product_id
  JOIN customers cu ON cu.customer_id = l.customer_id
  JOIN channels ch ON ch.channel_id = l.channel_id
  JOIN payment_methods pm ON pm.payment_method_id = l.payment_method_id
  JOIN shipping_services sh ON sh.shipment_id = l.shipment_id
), amounts AS (
  SELECT *,
    round(units * unit_price * rate, 2) AS discount_amount,
    round(units * standard_cost, 2) AS product_cost_amount,
    units * unit_price - round(units * unit_price * rate, 2) AS net
  FROM costed
), costs AS (
  SELECT *,
    round(net * commission_rate, 2) AS commission_amount,
    round(net * fee_rate + fee_fixed, 2) AS payment_fee_amount,
    round(estimated_cost * CASE WHEN channel_type = 'Marketplace' THEN 0.60
                                WHEN units >= 3 THEN 0.75 ELSE 1 END, 2) AS allocated_shipping_cost
  FROM amounts
), totals AS (
  SELECT *,
    product_cost_amount + commission_amount + payment_fee_amount + allocated_shipping_cost AS total_costs
  FROM costs
), margins AS (
  SELECT *, net - total_costs AS margin,
    CAST(round(net * 100) AS HUGEINT) AS n_c, CAST(round((net - total_costs) * 100) AS HUGEINT) AS m_c
  FROM totals
)
SELECT row_number() OVER (ORDER BY ordered_at, line_id) AS sales_key,
  line_id, order_id, CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_id, sale_date,
  product_id, customer_id, channel_id, promotion_id, payment_method_id, shipment_id,
  units AS units_sold, unit_price AS gross_unit_price,
  CAST(discount_amount AS DECIMAL(12,2)) AS discount_amount,
  CAST(product_cost_amount AS DECIMAL(12,2)) AS product_cost_amount,
  CAST(commission_amount AS DECIMAL(12,2)) AS commission_amount,
  CAST(payment_fee_amount AS DECIMAL(12,2)) AS payment_fee_amount,
  CAST(allocated_shipping_cost AS DECIMAL(12,2)) AS allocated_shipping_cost,
  CAST(net AS DECIMAL(18,2)) AS net_sales_amount,
  CAST(total_costs AS DECIMAL(18,2)) AS total_costs_amount,
  CAST(margin AS DECIMAL(18,2)) AS margin_amount,
  CASE WHEN n_c = 0 THEN NULL ELSE CAST(
    sign(m_c) * sign(n_c) * ((abs(m_c) * 20000 + abs(n_c)) // (2 * abs(n_c))) AS DECIMAL(18,0)
  ) / 10000 END :: DECIMAL(12,4) AS margin_pct,
  created_at
FROM margins
"""

# The valid fact lines, as the gold marts read them.
VALID_FACTS_SQL = f"""
SELECT * FROM ({SALES_FACTS_SQL}) f
WHERE units_sold > 0 AND net_sales_amount >= 0 AND total_costs_amount >= 0
  AND discount_amount >= 0 AND discount_amount <= units_sold * gross_unit_price
"""

EXECUTIVE_SUMMARY_SQL = f"""
SELECT count(DISTINCT order_id) AS orders, count(*) AS lines, sum(units_sold) AS units,
  sum(net_sales_amount) AS net_sales, sum(total_costs_amount) AS total_costs,
  sum(margin_amount) AS margin,
  CASE WHEN sum(net_sales_amount) = 0 THEN NULL
       ELSE sum(margin_amount)::DOUBLE / sum(net_sales_amount)::DOUBLE END AS margin_pct,
  count(*) FILTER (WHERE margin_amount < 0) AS negative_lines
FROM ({VALID_FACTS_SQL}) v
"""

CHANNEL_MARGIN_SQL = f"""
SELECT c.channel_name AS channel, c.channel_type, count(DISTINCT order_id) AS orders,
  sum(units_sold) AS units, sum(net_sales_amount) AS net_sales,
  sum(total_costs_amount) AS total_costs, sum(margin_amount) AS margin,
  CASE WHEN sum(net_sales_amount) = 0 THEN NULL
       ELSE sum(margin_amount)::DOUBLE / sum(net_sales_amount)::DOUBLE END AS margin_pct,
  sum(commission_amount) AS commission, sum(payment_fee_amount) AS payment_costs,
  sum(allocated_shipping_cost) AS shipping_costs,
  count(*) FILTER (WHERE margin_amount < 0) AS negative_lines
FROM ({VALID_FACTS_SQL}) v JOIN channels c USING (channel_id)
GROUP BY 1, 2
"""

PRODUCT_PROFITABILITY_SQL = f"""
WITH t AS (
  SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(units_sold) AS units,
    sum(net_sales_amount) AS net_sales, sum(total_costs_amount) AS total_costs,
    sum(margin_amount) AS margin,
    CASE WHEN sum(net_sales_amount) = 0 THEN NULL
         ELSE sum(margin_amount)::DOUBLE / sum(net_sales_amount)::DOUBLE END AS margin_pct
  FROM ({VALID_FACTS_SQL}) v GROUP BY product_id
)
SELECT t.product_id, p.product_code, p.sku, p.product_name, c.category_name, c.subcategory_name,
  p.brand_name, p.supplier_name, lines, orders, units, net_sales, total_costs, margin, margin_pct,
  CAST(rank() OVER (ORDER BY margin DESC) AS INTEGER) AS margin_rank
FROM t JOIN products p USING (product_id) LEFT JOIN categories c ON c.category_id = p.category_id
"""

_CORE = """
  CAST(sum(units_sold) AS BIGINT) AS units, sum(net_sales_amount) AS net_sales,
  sum(total_costs_amount) AS total_costs, sum(margin_amount) AS margin,
  CASE WHEN sum(net_sales_amount) = 0 THEN NULL
       ELSE sum(margin_amount)::DOUBLE / sum(net_sales_amount)::DOUBLE END AS margin_pct"""

CHANNEL_COSTS_SQL = f"""
SELECT channel_id, c.channel_name AS channel, c.channel_type, c.commission_rate, count(*) AS lines,
  count(DISTINCT order_id) AS orders, CAST(sum(units_sold) AS BIGINT) AS units, sum(net_sales_amount) AS net_sales,
  sum(discount_amount) AS discounts, sum(total_costs_amount) AS total_costs, sum(commission_amount) AS commission,
  sum(payment_fee_amount) AS payment_costs, sum(allocated_shipping_cost) AS shipping_costs,
  sum(margin_amount) AS margin,
  CASE WHEN sum(net_sales_amount) = 0 THEN NULL
       ELSE sum(margin_amount)::DOUBLE / sum(net_sales_amount)::DOUBLE END AS margin_pct,
  count(*) FILTER (WHERE margin_amount < 0) AS negative_lines
FROM ({SALES_FACTS_SQL}) f JOIN channels c USING (channel_id)
GROUP BY 1, 2, 3, 4
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT year(sale_date) AS year, month(sale_date) AS month, strftime(sale_date, '%B') AS month_name,
  ch.channel_name AS channel, ch.channel_type, c.category_name AS category, count(*) AS lines,
  count(DISTINCT order_id) AS orders, {_CORE},
  count(*) FILTER (WHERE margin_amount < 0) AS negative_lines
FROM ({VALID_FACTS_SQL}) v JOIN channels ch USING (channel_id)
JOIN products p ON p.product_id = v.product_id JOIN categories c ON c.category_id = p.category_id
GROUP BY ALL
"""

CATEGORY_MARGIN_SQL = f"""
SELECT c.category_name AS category, c.subcategory_name AS subcategory, count(DISTINCT order_id) AS orders,
  CAST(sum(units_sold) AS BIGINT) AS units, sum(net_sales_amount) AS net_sales, sum(margin_amount) AS margin,
  CASE WHEN sum(net_sales_amount) = 0 THEN NULL
       ELSE sum(margin_amount)::DOUBLE / sum(net_sales_amount)::DOUBLE END AS margin_pct,
  count(*) FILTER (WHERE margin_amount < 0) AS negative_lines
FROM ({VALID_FACTS_SQL}) v JOIN products p ON p.product_id = v.product_id
JOIN categories c ON c.category_id = p.category_id
GROUP BY ALL
"""

MONTHLY_SERIES_SQL = f"""
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, count(DISTINCT order_id) AS orders,
  CAST(sum(units_sold) AS BIGINT) AS units, sum(net_sales_amount) AS net_sales, sum(margin_amount) AS margin,
  CASE WHEN sum(net_sales_amount) = 0 THEN NULL
       ELSE sum(margin_amount)::DOUBLE / sum(net_sales_amount)::DOUBLE END AS margin_pct
FROM ({VALID_FACTS_SQL}) v GROUP BY 1
"""

CLEAN_SALES_SQL = f"""
SELECT line_id, CAST(units_sold * gross_unit_price AS DECIMAL(18,2)) AS gross_amount,
  CASE WHEN units_sold * gross_unit_price = 0 THEN NULL
       ELSE discount_amount::DOUBLE / (units_sold * gross_unit_price)::DOUBLE END AS discount_ratio,
  CASE WHEN margin_amount < 0 THEN 1 ELSE 0 END AS negative_margin_flag,
  CASE WHEN margin_pct < 0.10 THEN 1 ELSE 0 END AS low_margin_flag,
  CASE WHEN discount_amount > units_sold * gross_unit_price THEN 1 ELSE 0 END AS discount_above_gross_flag,
  CASE WHEN units_sold > 0 AND net_sales_amount >= 0 AND total_costs_amount >= 0 AND discount_amount >= 0
            AND discount_amount <= units_sold * gross_unit_price THEN 1 ELSE 0 END AS is_valid
FROM ({SALES_FACTS_SQL}) f
"""

VALID_SALES_SQL = f"""
SELECT line_id, order_id, sale_date, channel_id, product_id, customer_id, units_sold, net_sales_amount,
  total_costs_amount, margin_amount, margin_pct
FROM ({VALID_FACTS_SQL}) v
"""

ENRICHED_COMPACT_SQL = f"""
SELECT f.line_id, f.order_id, f.sale_date, p.product_name, c.category_name, c.subcategory_name, p.brand_name,
  p.supplier_name, cu.customer_code, ch.channel_name, ch.channel_type, pm.payment_method_name, sh.service_name,
  pr.promotion_name, f.units_sold, f.net_sales_amount, f.total_costs_amount, f.margin_amount, f.margin_pct
FROM ({SALES_FACTS_SQL}) f
JOIN products p ON p.product_id = f.product_id JOIN categories c ON c.category_id = p.category_id
JOIN customers cu ON cu.customer_id = f.customer_id JOIN channels ch ON ch.channel_id = f.channel_id
JOIN payment_methods pm ON pm.payment_method_id = f.payment_method_id
JOIN shipping_services sh ON sh.shipment_id = f.shipment_id
LEFT JOIN promotions pr ON pr.promotion_id = f.promotion_id
"""

MARGIN_BAND_COUNTS_SQL = f"""
SELECT CASE WHEN margin_amount < 0 THEN 'negative' WHEN margin_pct < 0.10 THEN 'low'
            WHEN margin_pct < 0.25 THEN 'medium' ELSE 'high' END AS margin_band, count(*) AS lines
FROM ({SALES_FACTS_SQL}) f JOIN products p ON p.product_id = f.product_id
JOIN categories c ON c.category_id = p.category_id
GROUP BY 1
"""

KPI_TABLE_SQL = f"""
WITH s AS (
  SELECT count(DISTINCT order_id) AS orders, count(*) AS lines, sum(units_sold) AS units,
    sum(net_sales_amount) AS net_sales, sum(total_costs_amount) AS total_costs, sum(margin_amount) AS margin
  FROM ({VALID_FACTS_SQL}) v
)
SELECT 'orders' AS metric, orders::DOUBLE AS value FROM s
UNION ALL SELECT 'lines', lines::DOUBLE FROM s
UNION ALL SELECT 'units', units::DOUBLE FROM s
UNION ALL SELECT 'net_sales', net_sales::DOUBLE FROM s
UNION ALL SELECT 'total_costs', total_costs::DOUBLE FROM s
UNION ALL SELECT 'margin', margin::DOUBLE FROM s
UNION ALL SELECT 'margin_pct', CASE WHEN net_sales = 0 THEN NULL ELSE margin::DOUBLE / net_sales::DOUBLE END FROM s
UNION ALL SELECT 'net_per_order', CASE WHEN orders = 0 THEN NULL ELSE net_sales::DOUBLE / orders END FROM s
"""

ENRICHED_SALES_SQL = f"""
SELECT f.line_id, f.sale_date, year(f.sale_date) AS year, month(f.sale_date) AS month,
  strftime(f.sale_date, '%B') AS month_name, p.product_code, p.product_name, c.category_name, c.subcategory_name,
  p.brand_name, p.supplier_name, cu.customer_code, cu.customer_segment, cu.region, cu.loyalty_level,
  ch.channel_name, ch.channel_type, pm.payment_method_name, sh.service_name, f.promotion_id,
  coalesce(pr.promotion_name, 'No promotion') AS promotion_name,
  coalesce(pr.promotion_type, 'No promotion') AS promotion_type, pr.discount_rate AS promotion_discount_rate,
  CASE WHEN f.margin_amount < 0 THEN 'negative' WHEN f.margin_pct < 0.10 THEN 'low'
       WHEN f.margin_pct < 0.25 THEN 'medium' ELSE 'high' END AS margin_band
FROM ({SALES_FACTS_SQL}) f
JOIN products p ON p.product_id = f.product_id JOIN categories c ON c.category_id = p.category_id
JOIN customers cu ON cu.customer_id = f.customer_id JOIN channels ch ON ch.channel_id = f.channel_id
JOIN payment_methods pm ON pm.payment_method_id = f.payment_method_id
JOIN shipping_services sh ON sh.shipment_id = f.shipment_id
LEFT JOIN promotions pr ON pr.promotion_id = f.promotion_id
"""

PRODUCT_CLASSIFICATION_SQL = f"""
WITH t AS (
  SELECT f.product_id, p.product_name, c.category_name, count(*) AS lines, count(DISTINCT order_id) AS orders,
    CAST(sum(units_sold) AS BIGINT) AS units, avg(CAST(gross_unit_price AS DOUBLE)) AS avg_unit_price,
    sum(net_sales_amount) AS net_sales, sum(discount_amount) AS discounts, sum(commission_amount) AS commission,
    sum(total_costs_amount) AS total_costs, sum(margin_amount) AS margin,
    CASE WHEN sum(net_sales_amount) = 0 THEN NULL
         ELSE sum(margin_amount)::DOUBLE / sum(net_sales_amount)::DOUBLE END AS margin_pct
  FROM ({SALES_FACTS_SQL}) f JOIN products p ON p.product_id = f.product_id
  JOIN categories c ON c.category_id = p.category_id
  GROUP BY 1, 2, 3
)
SELECT *, CAST(rank() OVER (ORDER BY margin DESC) AS INTEGER) AS margin_rank,
  CASE WHEN margin < 0 THEN 'negative' WHEN margin_pct < 0.10 THEN 'low'
       WHEN margin_pct < 0.25 THEN 'medium' ELSE 'high' END AS margin_band
FROM t
"""

MONTHLY_MARGIN_SQL = f"""
SELECT e.year, e.month, e.month_name, e.channel_name AS channel, e.category_name AS category, {_CORE}
FROM ({SALES_FACTS_SQL}) f JOIN ({ENRICHED_SALES_SQL}) e USING (line_id)
GROUP BY ALL
"""

MONTHLY_COSTS_SQL = f"""
SELECT e.year, e.month, e.month_name, e.channel_name AS channel, e.channel_type, e.category_name AS category,
  count(*) AS lines, count(DISTINCT order_id) AS orders, {_CORE}, sum(discount_amount) AS discounts,
  sum(commission_amount) AS commission, sum(payment_fee_amount) AS payment_costs,
  sum(allocated_shipping_cost) AS shipping_costs, count(*) FILTER (WHERE margin_amount < 0) AS negative_lines
FROM ({SALES_FACTS_SQL}) f JOIN ({ENRICHED_SALES_SQL}) e USING (line_id)
GROUP BY ALL
"""

DELIVERY_LEDGER_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) AS delivery,
    hash(line_id, order_id, line_number, ordered_at, customer_id, product_id, channel_id, payment_method_id, shipment_id,
         units, unit_price, discount_rate, promo_applied) AS content FROM order_lines),
d AS (SELECT *, content <> first(content) OVER (PARTITION BY line_id ORDER BY delivery) AS corrects FROM r),
f AS (SELECT line_id, net_sales_amount, sale_date FROM ({SALES_FACTS_SQL}) s)
SELECT CAST(loaded_at AS DATE) AS loaded_on, channel_id, count(*) AS records, count(*) FILTER (delivery > 1) AS repeats,
  count(*) FILTER (delivery > 1 AND corrects) AS corrections,
  count(*) FILTER (delivery = 1 AND f.line_id IS NOT NULL) AS loaded,
  count(*) FILTER (delivery = 1 AND f.line_id IS NULL) AS quarantined,
  coalesce(sum(net_sales_amount) FILTER (delivery = 1), 0) AS net_sales, min(sale_date) FILTER (delivery = 1) AS oldest_sale
FROM d LEFT JOIN f USING (line_id) GROUP BY ALL
"""
