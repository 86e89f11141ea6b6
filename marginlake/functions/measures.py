"""Named aggregate measures, defined once and reused by every mart and report.

Each function returns aggregate Columns for ``groupBy(...).agg(...)``.  Sums
keep Spark's decimal widening (decimal(18,2) sums to decimal(28,2)); ratios of
sums are doubles and NULL when the denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginlake.functions.money import ratio


def orders() -> Column:
    return F.countDistinct("order_id").alias("orders")


def lines() -> Column:
    return F.count(F.lit(1)).alias("lines")


def units() -> Column:
    return F.sum("units_sold").alias("units")


def net_sales() -> Column:
    return F.sum("net_sales_amount").alias("net_sales")


def total_costs() -> Column:
    return F.sum("total_costs_amount").alias("total_costs")


def margin() -> Column:
    return F.sum("margin_amount").alias("margin")


def margin_pct() -> Column:
    return ratio(F.sum("margin_amount"), F.sum("net_sales_amount")).alias("margin_pct")


def negative_lines() -> Column:
    return F.count_if(F.col("margin_amount") < 0).alias("negative_lines")


def low_margin_lines() -> Column:
    return F.count_if(F.col("margin_pct") < F.lit(0.10)).alias("low_margin_lines")


def commission() -> Column:
    return F.sum("commission_amount").alias("commission")


def payment_costs() -> Column:
    return F.sum("payment_fee_amount").alias("payment_costs")


def shipping_costs() -> Column:
    return F.sum("allocated_shipping_cost").alias("shipping_costs")


def discounts() -> Column:
    return F.sum("discount_amount").alias("discounts")


def product_cost() -> Column:
    return F.sum("product_cost_amount").alias("product_cost")


def gross_sales() -> Column:
    return F.sum((F.col("units_sold") * F.col("gross_unit_price")).cast("decimal(18,2)")).alias("gross_sales")


def discount_rate() -> Column:
    gross = F.sum((F.col("units_sold") * F.col("gross_unit_price")).cast("decimal(18,2)"))
    return ratio(F.sum("discount_amount"), gross).alias("discount_rate")


def customers() -> Column:
    return F.countDistinct("customer_id").alias("customers")


def products() -> Column:
    return F.countDistinct("product_id").alias("products")


def core_totals() -> list[Column]:
    """Units, net sales, costs, margin and the ratio of sums."""
    return [units(), net_sales(), total_costs(), margin(), margin_pct()]
