"""Planning marts: customers, margin drivers, campaigns, purchase orders, stock-outs and the demand forecast.

Each one first totals the sales lines per day, order or product, so that what is joined
afterwards no longer grows with the lines of a hot product or customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlake.functions.money import ratio
from marginlake.operators.inventory import DEMAND_WINDOW_DAYS, product_demand
from marginlake.operators.ordering import global_rank

FORECAST_DAYS = 30
LEVEL_DAYS = 30  # days whose mean is the level of a series
WEEKS = 52  # weeks that tell how demand spreads over the days of the week


def merged_customers(customers: DataFrame) -> DataFrame:
    """One row per customer code, ignoring case and outer spaces, with the ids of its registrations."""
    registered = F.struct("registered_on", "customer_id")
    return customers.groupBy(F.lower(F.trim("customer_code")).alias("code")).agg(
        F.min_by("customer_id", registered).alias("first_id"),
        F.max_by(F.struct("customer_segment", "loyalty_level"), registered).alias("latest"),
        F.count("*").alias("registrations"))


def customer_profitability(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """Totals of the valid lines of each customer, repeated registrations merged, ranked by margin."""
    merged = merged_customers(customers)
    codes = customers.select("customer_id", F.lower(F.trim("customer_code")).alias("code"))
    summed = [F.sum(c).alias(c) for c in ("lines", "units", "net_sales", "margin")]
    span = [F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale")]
    baskets = valid.groupBy("customer_id", "order_id").agg(
        F.count("*").alias("lines"), F.sum("units_sold").alias("units"), F.sum("net_sales_amount").alias("net_sales"),
        F.sum("margin_amount").alias("margin"), F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"))
    per_order = baskets.join(codes, "customer_id").groupBy("code", "order_id").agg(*summed, *span)
    totals = per_order.groupBy("code").agg(*summed, *span, F.count("*").alias("orders"))
    money = [F.col(c).cast("decimal(28,2)").alias(c) for c in ("net_sales", "margin")]
    named = totals.join(merged, "code").select(
        F.col("first_id").alias("customer_id"), "latest.customer_segment", "latest.loyalty_level", "registrations",
        "lines", "orders", "units", *money, ratio("margin", "net_sales").alias("margin_pct"), "first_sale", "last_sale")
    return global_rank(named, "margin", "margin_rank").select(*named.columns, "margin_rank")


def margin_change_drivers(valid_named: DataFrame, before: int, after: int) -> DataFrame:
    """Split the change in margin between two years into volume, price, discount and cost effects.

    Per product, channel and category, the change in units is valued at the earlier margin
    per unit, and changes per unit at the later units.  What sold in one year only counts as volume.
    """
    year = F.year("sale_date")
    amounts = {"units": F.col("units_sold"), "gross": F.col("units_sold") * F.col("gross_unit_price"),
               "discount": F.col("discount_amount"), "costs": F.col("total_costs_amount"),
               "margin": F.col("margin_amount")}
    products = valid_named.where(year.isin(before, after)).groupBy(
        "product_id", F.col("channel_name").alias("channel"), F.col("category_name").alias("category")).agg(
        *(F.sum(F.when(year == y, amount)).alias(f"{name}_{i}")
          for i, y in enumerate((before, after)) for name, amount in amounts.items()))

    def change_per_unit(name: str) -> Column:
        return F.col(name + "_1") / F.col("units_1").cast("double") - F.col(name + "_0") / F.col("units_0").cast("double")

    both = F.col("units_0").isNotNull() & F.col("units_1").isNotNull()
    margins = [F.coalesce(f"margin_{i}", F.lit(0)) for i in (0, 1)]
    volume = F.when(both, (F.col("units_1") - F.col("units_0")) * F.col("margin_0") / F.col("units_0").cast("double"))
    effect = lambda name: F.sum(F.when(both, F.col("units_1") * change_per_unit(name)).otherwise(0.0))
    return products.groupBy("channel", "category").agg(
        *(F.sum(m).cast("decimal(28,2)").alias(f"margin_{y}") for m, y in zip(margins, (before, after))),
        F.sum(F.coalesce(volume, (margins[1] - margins[0]).cast("double"))).alias("volume_effect"),
        effect("gross").alias("price_effect"), (-effect("discount")).alias("discount_effect"),
        (-effect("costs")).alias("cost_effect"))


def promotion_impact(valid_named: DataFrame, promotions: DataFrame, first_sale: Column) -> DataFrame:
    """Totals per campaign and category while it ran, and over as many days just before.

    Campaigns whose earlier days begin before ``first_sale`` are left out.  A line counts
    for every campaign that ran on its day.
    """
    days = F.datediff("end_date", "start_date") + 1
    campaigns = promotions.where(F.col("is_active") & (F.col("start_date") <= F.col("end_date"))).select(
        F.col("promotion_id").alias("campaign"), "start_date", "end_date",
        F.date_sub("start_date", days).alias("earlier")).where(F.col("earlier") >= first_sale)
    dated = campaigns.select("campaign", "start_date", F.explode(F.sequence("earlier", "end_date")).alias("sale_date"))
    daily = valid_named.groupBy("sale_date", F.col("category_name").alias("category"), "promotion_id").agg(
        F.sum("units_sold").alias("units"), F.sum("net_sales_amount").alias("net_sales"),
        F.sum("margin_amount").alias("margin"), F.sum("discount_amount").alias("discount"))
    running = F.col("sale_date") >= F.col("start_date")
    own = running & (F.col("promotion_id") == F.col("campaign"))
    types = {"units": "long", "net_sales": "decimal(28,2)", "margin": "decimal(28,2)"}

    def total(name: str, when: Column, kind: str, alias: str) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0)).cast(kind).alias(alias)

    return daily.join(dated, "sale_date").groupBy(F.col("campaign").alias("promotion_id"), "category").agg(
        *(total(name, running, kind, name) for name, kind in types.items()),
        *(total(name, ~running, kind, name + "_before") for name, kind in types.items()),
        total("units", own, "long", "promoted_units"), total("discount", own, "decimal(22,2)", "discount"))


def plan_replenishment(inventory: DataFrame, facts: DataFrame, products: DataFrame) -> DataFrame:
    """Units to order of each active product, so that its stock lasts through the supplier's lead time.

    Products without a lead time have no order quantity.
    """
    last_count = inventory.select(F.max("snapshot_date")).scalar()
    stock = inventory.where(F.col("snapshot_date") == last_count).groupBy("product_id").agg(
        F.sum("stock_available").alias("available"), F.sum("incoming_units").alias("incoming"),
        F.sum("reorder_point").alias("reorder_point"))
    sold = product_demand(facts).select("product_id", F.col("window_units").alias("sold"))
    df = products.where("is_active").join(stock, "product_id").join(sold, "product_id", "left").withColumn(
        "units_30", F.coalesce("sold", F.lit(0)))
    # Kept in whole numbers up to the one division, so that nothing is rounded up by mistake.
    needed = (F.col("units_30") * F.col("lead_time_days") + DEMAND_WINDOW_DAYS
              * (F.col("reorder_point") - F.col("available") - F.col("incoming")))
    order = F.when(needed > 0, F.ceil(needed / F.lit(float(DEMAND_WINDOW_DAYS)))).when(needed <= 0, 0).cast("long")
    return df.withColumn("order_units", order).select(
        "product_id", "supplier_name", "lead_time_days", "units_30", "available", "incoming", "reorder_point",
        "order_units", (F.col("order_units") * F.col("standard_cost")).cast("decimal(28,2)").alias("order_cost"))


def stockout_losses(inventory: DataFrame, valid: DataFrame, last_sale: Column) -> DataFrame:
    """Units and margin lost in weeks when a product was out of stock in every warehouse.

    A week starts at its stock count.  A product's typical week is the mean of its weeks with stock.
    """
    weeks = inventory.where(F.date_add("snapshot_date", 6) <= last_sale).groupBy("snapshot_date", "product_id").agg(
        (F.max("stock_available") <= 0).alias("out"))
    days = weeks.select("*", F.explode(F.sequence("snapshot_date", F.date_add("snapshot_date", 6))).alias("sale_date"))
    sold = valid.groupBy("product_id", "sale_date").agg(F.sum("units_sold").alias("units"),
                                                        F.sum("margin_amount").alias("margin"))
    weekly = days.join(sold, ["product_id", "sale_date"], "left").groupBy("product_id", "snapshot_date", "out").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units_sold"), F.coalesce(F.sum("margin"), F.lit(0)).alias("margin"))
    typical = weekly.where("NOT out").groupBy("product_id").agg(
        F.avg("units_sold").alias("typical_units"), ratio(F.sum("margin"), F.sum("units_sold")).alias("unit_margin"))
    gap = F.col("typical_units") - F.col("units_sold")
    return weekly.where("out").join(typical, "product_id", "left").withColumn(
        "lost_units", F.when(gap > 0, gap).when(gap <= 0, 0.0)).select(
        "snapshot_date", "product_id", "units_sold", "typical_units", "lost_units",
        (F.col("lost_units") * F.col("unit_margin") + 0.0).alias("lost_margin"))  # turns -0.0 into 0.0


def forecast_next_days(demand: DataFrame, last_day: Column, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected units per day of every series over the days after ``last_day``.

    A series' level is its mean over the last 30 days, days without sales included.  It is
    spread over the days of the week as the sales of all series together were in the last
    year, since single series are too sparse to tell.  Negative levels (returns) count as 0.
    """
    known = demand.where(F.col("sale_date") <= last_day)
    seen = F.datediff(last_day, F.min("sale_date")) + 1
    span = known.select(F.least(seen, F.lit(LEVEL_DAYS))).scalar()
    recent = F.when(F.col("sale_date") > F.date_sub(last_day, LEVEL_DAYS), F.col("units"))
    level = known.groupBy("channel", "category").agg(
        F.greatest(F.coalesce(F.sum(recent), F.lit(0)) / span, F.lit(0.0)).alias("level"))
    year = known.where(F.col("sale_date") > F.date_sub(last_day, 7 * WEEKS))
    daily_mean = F.sum("units") / F.count_distinct("sale_date")
    shares = year.groupBy(F.weekday("sale_date").alias("weekday")).agg(
        ratio(daily_mean, year.select(daily_mean).scalar()).alias("share"))
    ahead = level.select("*", F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, days))).alias(
        "forecast_date")).withColumn("weekday", F.weekday("forecast_date"))
    return ahead.join(shares, "weekday", "left").select(
        "forecast_date", "channel", "category",
        (F.col("level") * F.greatest(F.coalesce("share", F.lit(1.0)), F.lit(0.0))).alias("predicted_units"))


def forecast_accuracy(demand: DataFrame, last_day: Column, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast the last known days from those before them, and compare with what was sold.

    Returns one row: ``root_mean_squared_error``, and ``error_of_means`` for repeating each
    series' mean of the 30 days before.
    """
    start = F.date_sub(last_day, days)
    forecast = forecast_next_days(demand, start, days)
    recent = demand.where((F.col("sale_date") > F.date_sub(start, LEVEL_DAYS)) & (F.col("sale_date") <= start))
    means = recent.groupBy("channel", "category").agg((F.sum("units") / LEVEL_DAYS).alias("mean_units"))
    sold = demand.select(F.col("sale_date").alias("forecast_date"), "channel", "category", "units")
    compared = (forecast.join(sold, ["forecast_date", "channel", "category"], "left")
                .join(means, ["channel", "category"], "left").fillna(0, ["units", "mean_units"]))
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("units")) ** 2))
    return compared.agg(error("predicted_units").alias("root_mean_squared_error"),
                        error("mean_units").alias("error_of_means"))
