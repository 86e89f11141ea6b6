"""Data-quality jobs: profiles of the raw tables and of the sales facts, controls and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlake.operators import quality as Q
from marginlake.plans.context import Shop
from marginlake.sources.tables import RAW_TABLES

# Raw tables whose first column is their unique id, plus the further unique
# business keys of the shop's schema.
UNIQUE_FIRST_COLUMN = ("order_lines", "stock_snapshots", "customers", "products", "categories", "channels",
                       "payment_methods", "shipping_services", "warehouses", "promotions")
UNIQUE_KEYS = (("customers", ["customer_code"]), ("products", ["product_code"]), ("products", ["sku"]),
               ("stock_snapshots", ["snapshot_date", "product_id", "warehouse_id"]))

# (child table, child column, parent table, parent id column)
REFERENCES = (
    ("order_lines", "customer_id", "customers", "customer_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "channel_id", "channels", "channel_id"),
    ("order_lines", "payment_method_id", "payment_methods", "payment_method_id"),
    ("order_lines", "shipment_id", "shipping_services", "shipment_id"),
    ("products", "category_id", "categories", "category_id"),
    ("stock_snapshots", "product_id", "products", "product_id"),
    ("stock_snapshots", "warehouse_id", "warehouses", "warehouse_id"),
)


def raw_tables(shop: Shop) -> dict[str, DataFrame]:
    return {name: shop.raw(name) for name in RAW_TABLES}


def quality_summary(spark: SparkSession, path: str) -> DataFrame:
    return Q.quality_summary(raw_tables(Shop.of(spark, path)))


def null_profile(spark: SparkSession, path: str) -> DataFrame:
    return Q.null_profile(raw_tables(Shop.of(spark, path)))


def numeric_profile(spark: SparkSession, path: str) -> DataFrame:
    return Q.numeric_profile(Shop.of(spark, path, reread=True).fact_table)


def approx_numeric_profile(spark: SparkSession, path: str) -> DataFrame:
    return Q.approx_numeric_profile(Shop.of(spark, path, reread=True).fact_table)


def quality_controls(spark: SparkSession, path: str) -> DataFrame:
    return Q.quality_controls(Shop.of(spark, path).clean)


def business_controls(spark: SparkSession, path: str) -> DataFrame:
    return Q.business_controls(Shop.of(spark, path).valid)


def check_rules(spark: SparkSession, path: str) -> DataFrame:
    """Breaches of the value rules the schema declares, zeros included."""
    shop = Shop.of(spark, path)
    facts = shop.facts
    gross = F.col("units_sold") * F.col("gross_unit_price")
    checks = [
        Q.rule_breaches("channels", shop.raw("channels"), Q.non_negative("commission_rate")),
        Q.rule_breaches("payment_methods", shop.raw("payment_methods"), Q.non_negative("fee_rate", "fee_fixed")),
        Q.rule_breaches("shipping_services", shop.raw("shipping_services"),
                        Q.non_negative("estimated_cost", "delivery_days")),
        Q.rule_breaches("promotions", shop.raw("promotions"), [
            *Q.non_negative("discount_rate"),
            ("end_date", "not_before_start", F.col("end_date") >= F.col("start_date"))]),
        Q.rule_breaches("products", shop.raw("products"),
                        Q.non_negative("standard_cost", "standard_price", "lead_time_days")),
        Q.rule_breaches("sales_facts", facts, [
            *Q.non_negative("gross_unit_price", "discount_amount", "product_cost_amount", "commission_amount",
                            "payment_fee_amount", "allocated_shipping_cost"),
            ("units_sold", "positive", F.col("units_sold") > 0),
            ("discount_amount", "not_above_gross", F.col("discount_amount") <= gross)]),
        Q.rule_breaches("inventory_facts", shop.inventory_facts,
                        Q.non_negative("stock_available", "stock_reserved", "incoming_units", "reorder_point")),
        Q.rule_breaches("order_lines", shop.raw("order_lines"), [
            ("customer_id", "not_null", F.col("customer_id").isNotNull()),
            ("payment_method_id", "not_null", F.col("payment_method_id").isNotNull())]),
    ]
    return Q.union_all(checks)


def check_keys(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    keys = [(t, [shop.raw(t).columns[0]]) for t in UNIQUE_FIRST_COLUMN] + list(UNIQUE_KEYS)
    return Q.union_all([Q.duplicate_keys(t, shop.raw(t), cols) for t, cols in keys])


def check_references(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.of(spark, path)
    return Q.union_all([Q.orphan_keys(f"{child}.{col}", shop.raw(child), col, shop.raw(parent), pcol)
                        for child, col, parent, pcol in REFERENCES])


# Reference SQL (DuckDB dialect) for the exact numeric profile of the fact table.
FACT_NUMERIC_COLUMNS = (
    "sales_key", "line_id", "date_id", "product_id", "customer_id", "channel_id", "promotion_id",
    "payment_method_id", "shipment_id", "units_sold", "gross_unit_price", "discount_amount",
    "product_cost_amount", "commission_amount", "payment_fee_amount", "allocated_shipping_cost",
    "net_sales_amount", "total_costs_amount", "margin_amount", "margin_pct",
)


def _numeric_profile_sql() -> str:
    from marginlake.plans.sales_jobs import SALES_FACTS_SQL
    doubles = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FACT_NUMERIC_COLUMNS)
    return f"""
WITH f AS (SELECT {doubles} FROM ({SALES_FACTS_SQL}) x),
n AS (SELECT count(*) AS total FROM f),
long AS (UNPIVOT f ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.75) AS p75, max(value) AS max, any_value(n.total) - count(value) AS nulls,
  count(*) FILTER (WHERE value = 0) AS zeros, count(*) FILTER (WHERE value < 0) AS negatives
FROM long, n GROUP BY column_name
UNION ALL
SELECT 'promotion_id', 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, total, 0, 0
FROM n WHERE NOT EXISTS (SELECT 1 FROM f WHERE promotion_id IS NOT NULL)
"""


NUMERIC_PROFILE_SQL = _numeric_profile_sql()


def _controls_sql() -> str:
    from marginlake.plans.sales_jobs import SALES_FACTS_SQL
    rules = [
        ("negative_net_sales", "net_sales_amount < 0"), ("negative_total_costs", "total_costs_amount < 0"),
        ("non_positive_units", "units_sold <= 0"), ("negative_discount", "discount_amount < 0"),
        ("discount_above_gross", "discount_amount > units_sold * gross_unit_price"),
        ("negative_margin", "margin_amount < 0"),
        ("invalid_records", "NOT (units_sold > 0 AND net_sales_amount >= 0 AND total_costs_amount >= 0 "
                            "AND discount_amount >= 0 AND discount_amount <= units_sold * gross_unit_price)"),
    ]
    parts = [f"SELECT '{name}' AS control, count(*) FILTER (WHERE {cond}) AS result FROM f" for name, cond in rules]
    return f"WITH f AS ({SALES_FACTS_SQL})\n" + "\nUNION ALL\n".join(parts)


QUALITY_CONTROLS_SQL = _controls_sql()

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS relation, CAST({col} AS BIGINT) AS orphan_key, count(*) AS rows "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} "
    f"WHERE {pcol} IS NOT NULL) GROUP BY {col}"
    for child, col, parent, pcol in REFERENCES)
