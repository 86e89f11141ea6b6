"""Stock counts: the inventory fact table, stock-out risk and missing counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTITIES = ("stock_available", "stock_reserved", "incoming_units", "reorder_point")

INVENTORY_COLUMNS = ("snapshot_id", "date_id", "snapshot_date", "product_id", "warehouse_id", *QUANTITIES,
                     "stockout_risk_flag")

# Days of trailing sales that make up the daily demand rate, and the cover
# thresholds (in days) of the risk level and cover band.
DEMAND_WINDOW_DAYS = 30
LOW_COVER_DAYS = 14
MEDIUM_COVER_DAYS = 30


def latest_counts(snapshots: DataFrame) -> DataFrame:
    """One count per (snapshot_date, product_id, warehouse_id): the latest recorded,
    ties to the highest snapshot_id.  Recounts are rare, so the partial group
    limit before the shuffle removes most of the work."""
    latest = Window.partitionBy("snapshot_date", "product_id", "warehouse_id").orderBy(
        F.col("recorded_at").desc(), F.col("snapshot_id").desc())
    return (snapshots.withColumn("_pick", F.row_number().over(latest))
            .filter(F.col("_pick") == 1).drop("_pick"))


def resolve_snapshots(snapshots: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Latest counts with defaults, the stock-out flag and a ``quarantine_reason``
    naming an unknown product or warehouse (inactive rows still match)."""
    counts = latest_counts(snapshots)
    prod = products.select("product_id", F.lit(True).alias("_product_known"))
    wh = warehouses.select("warehouse_id", F.lit(True).alias("_warehouse_known"))
    df = counts.join(prod, "product_id", "left").join(wh, "warehouse_id", "left")
    why = (F.when(F.col("_product_known").isNull(), F.lit("unknown product_id"))
           .when(F.col("_warehouse_known").isNull(), F.lit("unknown warehouse_id")))
    df = df.withColumns({q: F.coalesce(F.col(q), F.lit(0)) for q in QUANTITIES})
    return df.withColumns({
        "date_id": F.date_format("snapshot_date", "yyyyMMdd").cast("int"),
        "stockout_risk_flag": F.col("stock_available") <= F.col("reorder_point"),
        "quarantine_reason": why,
    }).select(*INVENTORY_COLUMNS, "quarantine_reason")


def loadable(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason")


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("quarantine_reason").isNotNull())


def product_demand(facts: DataFrame) -> DataFrame:
    """Units per day per product over the 30 days ending at the latest sale date.

    Every fact line counts (valid or not, any channel).  The latest sale date is
    a scalar subquery, so the filter runs on the executors."""
    last_day = facts.select(F.max("sale_date")).scalar()
    recent = facts.filter((F.col("sale_date") > F.date_sub(last_day, DEMAND_WINDOW_DAYS))
                          & (F.col("sale_date") <= last_day))
    return recent.groupBy("product_id").agg(F.sum("units_sold").alias("window_units")).withColumn(
        "daily_demand", F.col("window_units") / F.lit(float(DEMAND_WINDOW_DAYS)))


def stock_risk(inventory: DataFrame, facts: DataFrame, product_dimension: DataFrame,
               warehouses: DataFrame) -> DataFrame:
    """Latest positions with demand, days of cover, risk level and cover band."""
    last_count = inventory.select(F.max("snapshot_date")).scalar()
    latest = inventory.filter(F.col("snapshot_date") == last_count)
    demand = product_demand(facts)
    df = (latest.join(demand, "product_id", "left")
          .join(product_dimension.select("product_id", "product_name", "category_name"), "product_id", "left")
          .join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id", "left"))
    df = df.withColumns({"daily_demand": F.coalesce(F.col("daily_demand"), F.lit(0.0)),
                         "window_units": F.coalesce(F.col("window_units"), F.lit(0))})
    df = df.withColumn("cover_days", F.when(F.col("window_units") != 0,
                                            F.col("stock_available") / F.col("daily_demand")))

    def cover_below(days: int):
        # cover < days, compared exactly in integers: stock * 30 < days * units (units of the window).
        units, stock = F.col("window_units"), F.col("stock_available").cast("long")
        return F.when(units > 0, stock * DEMAND_WINDOW_DAYS < F.lit(days) * units) \
            .when(units < 0, stock * DEMAND_WINDOW_DAYS > F.lit(days) * units)

    risk = (F.when(F.col("stockout_risk_flag") | (F.col("stock_available") <= F.col("reorder_point")), "high")
            .when(cover_below(LOW_COVER_DAYS), "medium").otherwise("none"))
    band = (F.when(F.col("cover_days").isNull(), "no_recent_sales")
            .when(cover_below(LOW_COVER_DAYS), "low")
            .when(cover_below(MEDIUM_COVER_DAYS), "medium").otherwise("sufficient"))
    df = df.withColumns({"risk_level": risk, "cover_band": band})
    df = df.withColumn("high_risk_flag", F.when(F.col("risk_level") == "high", 1).otherwise(0))
    return df.select("snapshot_date", "product_id", "warehouse_id", "product_name", "category_name",
                     "warehouse_name", "stock_available", "reorder_point", "daily_demand", "cover_days",
                     "risk_level", "cover_band", "high_risk_flag")


def expected_counts(snapshots: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """The weekly grid of counts that should exist.

    Dates run every 7 days from the first to the last snapshot date.  Each
    active product enters at its first grid date on or after launch_date - 6
    days and is expected at every active warehouse.  Each product's dates come
    from ``sequence``; the active warehouse ids come in as a scalar-subquery
    array (the warehouse table is a small fixed list), so the grid is built by
    generators on the product rows, with no join of products to warehouses.
    """
    first = snapshots.select(F.min("snapshot_date")).scalar()
    last = snapshots.select(F.max("snapshot_date")).scalar()
    sites = warehouses.filter("is_active").select(F.sort_array(F.collect_list("warehouse_id"))).scalar()
    launch = F.date_sub(F.col("launch_date"), 6)
    step = F.ceil(F.datediff(launch, first) / F.lit(7.0))
    start = F.when(F.col("launch_date").isNull() | (launch <= first), first) \
        .otherwise(F.date_add(first, (step * 7).cast("int")))
    active = products.filter("is_active").select("product_id", start.alias("_start"))
    dated = active.filter(F.col("_start") <= last).select(
        "product_id", F.explode(F.sequence("_start", last, F.expr("INTERVAL 7 DAYS"))).alias("snapshot_date"))
    return dated.select("snapshot_date", "product_id", F.explode(sites).alias("warehouse_id"))


def missing_counts(expected: DataFrame, inventory: DataFrame) -> DataFrame:
    keys = ["snapshot_date", "product_id", "warehouse_id"]
    return expected.join(inventory.select(*keys), keys, "left_anti")
