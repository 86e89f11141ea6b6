"""Sales facts: from raw order lines to costed, cleaned and valid fact rows.

The fact table carries exact money: every amount is a decimal rounded half
away from zero to cents on its own, and the line margin ratio is formed in
integer ten-thousandths.  Joins to dimensions are plain equi-joins; Spark's
planner and adaptive execution broadcast a dimension only when its measured
size is under the broadcast threshold and otherwise sort-merge it, splitting
hot keys (one product can hold a tenth of all lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlake.functions.money import AMOUNT, cents, flag, ratio, ratio4

LINE_VALUE_COLUMNS = (
    "line_id", "order_id", "line_number", "ordered_at", "customer_id", "product_id",
    "channel_id", "payment_method_id", "shipment_id", "units", "unit_price",
    "discount_rate", "promo_applied",
)

FACT_COLUMNS = (
    "line_id", "order_id", "date_id", "sale_date", "product_id", "customer_id", "channel_id",
    "promotion_id", "payment_method_id", "shipment_id", "units_sold", "gross_unit_price",
    "discount_amount", "product_cost_amount", "commission_amount", "payment_fee_amount",
    "allocated_shipping_cost", "net_sales_amount", "total_costs_amount", "margin_amount",
    "margin_pct",
)

# Shipping factors on the carrier's estimate: marketplaces bill 60%, a direct
# order of three or more units 75%, any other direct order the full estimate.
MARKETPLACE_SHIPPING_FACTOR = "0.60"
BULK_SHIPPING_FACTOR = "0.75"
BULK_UNITS = 3


def dedup_lines(order_lines: DataFrame) -> DataFrame:
    """One row per line_id: its earliest delivery, with ``first_loaded_at``.

    Repeated deliveries should carry the same values, but a re-delivery that
    differs must still not double the line, so the first delivery wins.  The
    ``row_number() == 1`` filter lets Spark insert a partial group limit before
    the shuffle: exact copies within a map partition collapse before they move.
    """
    first = Window.partitionBy("line_id").orderBy("loaded_at")
    return (order_lines.withColumn("_delivery", F.row_number().over(first))
            .filter(F.col("_delivery") == 1)
            .select(*LINE_VALUE_COLUMNS, F.col("loaded_at").alias("first_loaded_at")))


def promotion_calendar(promotions: DataFrame) -> DataFrame:
    """Which promotion runs on each day: (sale_date, promotion_id, promotion_rate).

    Only active promotions over a closed range count (a NULL bound never
    matches).  Where ranges overlap the lowest promotion id wins.  The result
    has at most one row per calendar day, however large the sales are.
    """
    active = promotions.filter(
        F.col("is_active") & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date")))
    days = active.select(
        F.explode(F.sequence("start_date", "end_date")).alias("sale_date"),
        "promotion_id", F.col("discount_rate").alias("promotion_rate"))
    return (days.groupBy("sale_date")
            .agg(F.min("promotion_id").alias("promotion_id"),
                 F.min_by("promotion_rate", "promotion_id").alias("promotion_rate")))


def match_promotion(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach the running promotion to lines whose shop flag says one applied.

    ``lines`` needs ``sale_date`` and ``promo_applied``.  The calendar holds one
    row per day, so broadcasting it is bounded by the date span, not the data.
    """
    cal = F.broadcast(calendar.withColumnRenamed("sale_date", "_promo_date"))
    joined = lines.join(cal, (F.col("sale_date") == F.col("_promo_date")) & F.col("promo_applied"), "left")
    return joined.drop("_promo_date")


def cost_lines(lines: DataFrame, products: DataFrame, customers: DataFrame, channels: DataFrame,
               payments: DataFrame, shipping: DataFrame, promotions: DataFrame) -> DataFrame:
    """Deduplicated lines with every fact column and a ``quarantine_reason``.

    The reason names the first missing or unknown key (customer, product,
    channel, payment method, shipment); NULL means the line is loadable.
    Inactive dimension rows still match.
    """
    base = dedup_lines(lines).withColumn("sale_date", F.to_date("ordered_at"))
    return cost_new_lines(base, products, customers, channels, payments, shipping, promotions)


def cost_new_lines(base: DataFrame, products: DataFrame, customers: DataFrame, channels: DataFrame,
                   payments: DataFrame, shipping: DataFrame, promotions: DataFrame) -> DataFrame:
    """Cost deduplicated lines (``dedup_lines`` output plus ``sale_date``)."""
    return cost_matched(match_dimensions(base, products, customers, channels, payments, shipping, promotions))


def match_dimensions(base: DataFrame, products: DataFrame, customers: DataFrame, channels: DataFrame,
                     payments: DataFrame, shipping: DataFrame, promotions: DataFrame) -> DataFrame:
    """Deduplicated lines with the rates and costs that apply to them, and a ``quarantine_reason``."""
    base = match_promotion(base, promotion_calendar(promotions))
    prod = products.select("product_id", "standard_cost", F.lit(True).alias("_product_known"))
    cust = customers.select("customer_id", F.lit(True).alias("_customer_known"))
    chan = channels.select("channel_id", "commission_rate", "channel_type", F.lit(True).alias("_channel_known"))
    pay = payments.select("payment_method_id", "fee_rate", "fee_fixed", F.lit(True).alias("_payment_known"))
    ship = shipping.select("shipment_id", "estimated_cost", F.lit(True).alias("_shipment_known"))
    df = (base.join(prod, "product_id", "left")
          .join(cust, "customer_id", "left")
          .join(chan, "channel_id", "left")
          .join(pay, "payment_method_id", "left")
          .join(ship, "shipment_id", "left"))

    checks = [("customer_id", "_customer_known"), ("product_id", "_product_known"),
              ("channel_id", "_channel_known"), ("payment_method_id", "_payment_known"),
              ("shipment_id", "_shipment_known")]
    why = F.lit(None).cast("string")
    for key, known in reversed(checks):
        missing, unknown = F.col(key).isNull(), F.col(known).isNull()
        why = F.when(missing, F.lit("missing " + key)).when(unknown, F.lit("unknown " + key)).otherwise(why)
    return df.withColumn("quarantine_reason", why).drop(*(known for _, known in checks))


def cost_matched(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fact columns of lines from ``match_dimensions``, and the columns named in ``keep``."""
    units = F.col("units")
    gross = units * F.col("unit_price")
    rate = F.when(F.col("promotion_id").isNotNull(), F.coalesce(F.col("promotion_rate"), F.lit(0).cast(
        "decimal(8,4)"))).otherwise(F.coalesce(F.col("discount_rate"), F.lit(0).cast("decimal(8,4)")))
    shipping_factor = (F.when(F.col("channel_type") == "Marketplace", F.lit(MARKETPLACE_SHIPPING_FACTOR).cast("decimal(3,2)"))
                       .when(units >= BULK_UNITS, F.lit(BULK_SHIPPING_FACTOR).cast("decimal(3,2)"))
                       .otherwise(F.lit("1.00").cast("decimal(3,2)")))
    df = df.withColumns({
        "date_id": F.year("sale_date") * 10000 + F.month("sale_date") * 100 + F.dayofmonth("sale_date"),
        "units_sold": units,
        "gross_unit_price": F.col("unit_price"),
        "discount_amount": cents(gross * rate),
        "product_cost_amount": cents(units * F.col("standard_cost")),
    })
    df = df.withColumn("net_sales_amount", (gross - F.col("discount_amount")).cast(AMOUNT))
    df = df.withColumns({
        "commission_amount": cents(F.col("net_sales_amount") * F.col("commission_rate")),
        "payment_fee_amount": cents(F.col("net_sales_amount") * F.col("fee_rate") + F.col("fee_fixed")),
        "allocated_shipping_cost": cents(F.col("estimated_cost") * shipping_factor),
    })
    df = df.withColumn("total_costs_amount", (
        F.col("product_cost_amount") + F.col("commission_amount") + F.col("payment_fee_amount")
        + F.col("allocated_shipping_cost")).cast(AMOUNT))
    df = df.withColumn("margin_amount", (F.col("net_sales_amount") - F.col("total_costs_amount")).cast(AMOUNT))
    df = df.withColumn("margin_pct", ratio4("margin_amount", "net_sales_amount"))
    return df.select(*FACT_COLUMNS, "ordered_at", F.col("first_loaded_at").alias("created_at"),
                     "quarantine_reason", *keep)


def loadable(costed: DataFrame) -> DataFrame:
    """Costed lines whose keys all resolve."""
    return costed.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason")


def quarantined(costed: DataFrame) -> DataFrame:
    """Lines kept out of the fact table, with the reason."""
    return costed.filter(F.col("quarantine_reason").isNotNull()).select(
        "line_id", "order_id", "sale_date", "customer_id", "product_id", "channel_id",
        "payment_method_id", "shipment_id", "quarantine_reason")


def clean_sales(facts: DataFrame) -> DataFrame:
    """Silver sales: every fact line plus gross amount, discount ratio and flags.

    ``is_valid`` is 0 when units <= 0, net < 0, costs < 0, discount < 0 or the
    discount exceeds the gross amount; a negative margin alone stays valid.
    """
    gross = (F.col("units_sold") * F.col("gross_unit_price")).cast(AMOUNT)
    df = facts.withColumn("gross_amount", gross)
    bad = ((F.col("units_sold") <= 0) | (F.col("net_sales_amount") < 0) | (F.col("total_costs_amount") < 0)
           | (F.col("discount_amount") < 0) | (F.col("discount_amount") > F.col("gross_amount")))
    return df.withColumns({
        "discount_ratio": ratio("discount_amount", "gross_amount"),
        "negative_margin_flag": flag(F.col("margin_amount") < 0),
        "low_margin_flag": flag(F.col("margin_pct") < F.lit(0.10)),
        "discount_above_gross_flag": flag(F.col("discount_amount") > F.col("gross_amount")),
        "is_valid": F.when(bad, 0).otherwise(1),
    })


def valid_sales(facts: DataFrame) -> DataFrame:
    """Gold sales: the fact lines that pass every validity rule (``is_valid`` = 1).

    The rules are stated as plain column comparisons rather than through the
    derived flag, so the scan of the stored lines receives them as pushed filters."""
    gross = F.col("units_sold") * F.col("gross_unit_price")
    return facts.filter((F.col("units_sold") > 0) & (F.col("net_sales_amount") >= 0)
                        & (F.col("total_costs_amount") >= 0) & (F.col("discount_amount") >= 0)
                        & (F.col("discount_amount") <= gross))


def with_delivery(order_lines: DataFrame) -> DataFrame:
    """Every delivered record, with ``delivery`` (1 is its line's first) and whether it ``corrects`` the first one."""
    values = F.struct(*(c for c in LINE_VALUE_COLUMNS))
    order = Window.partitionBy("line_id").orderBy("loaded_at")
    return order_lines.withColumns({"delivery": F.row_number().over(order),
                                    "corrects": ~F.first(values).over(order).eqNullSafe(values)})


def delivery_ledger(deliveries: DataFrame, costed_first: DataFrame) -> DataFrame:
    """Account for every record by the day of its arrival and its channel.

    ``costed_first`` has the costed first deliveries.  Reading the ledger fails if the counts of a
    row don't add up to its records.
    """
    arrived = deliveries.groupBy(F.to_date("loaded_at").alias("loaded_on"), "channel_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("delivery") > 1).alias("repeats"),
        F.count_if((F.col("delivery") > 1) & F.col("corrects")).alias("corrections"))
    loaded = F.col("quarantine_reason").isNull()
    booked = costed_first.groupBy(F.to_date("created_at").alias("loaded_on"), "channel_id").agg(
        F.count_if(loaded).alias("loaded"), F.count_if(~loaded).alias("quarantined"),
        F.sum(F.when(loaded, F.col("net_sales_amount"))).alias("net_sales"),
        F.min(F.when(loaded, F.col("sale_date"))).alias("oldest_sale"))
    ledger = arrived.join(booked, ["loaded_on", "channel_id"], "left")
    count = lambda name: F.coalesce(name, F.lit(0))
    complete = F.col("records") == count("loaded") + count("quarantined") + F.col("repeats")
    return ledger.select(
        "loaded_on", "channel_id",
        F.when(complete, F.col("records")).otherwise(F.raise_error(F.lit("records are missing from the ledger"))).alias("records"),
        "repeats", "corrections", count("loaded").alias("loaded"), count("quarantined").alias("quarantined"),
        count("net_sales").cast("decimal(28,2)").alias("net_sales"), "oldest_sale")
