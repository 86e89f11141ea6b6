"""Warehouse jobs: the bronze, silver and gold layers, the customer merge and the
profiling report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlake.operators import customers as C
from marginlake.operators import demand, enrich, marts
from marginlake.operators import quality as Q
from marginlake.plans import forecast_jobs, sales_jobs
from marginlake.plans.context import Shop
from marginlake.session import scratch_path
from marginlake.sources.catalog import inventory, register_table, register_view
from marginlake.sources.files import write_csv
from marginlake.sources.tables import RAW_TABLES

# Customers registered before this date form the stored dimension; later ones arrive as new records.
CUSTOMER_CUTOFF = dt.date(2025, 1, 1)


def _write(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def build_layers(spark: SparkSession, path: str, target: str, shop: Shop | None = None) -> DataFrame:
    """Write the bronze copies, silver and gold tables under ``target`` (each
    replaced whole on a rerun) and return (layer, table_name, row_count).

    Sales lines are costed into the silver table, which all later tables read.  A caller that goes
    on with the same tables passes its ``shop``, whose facts are then read from there too."""
    shop = shop or Shop.of(spark, path, reread=True)
    shop.store_clean(f"{target}/silver/clean_sales")
    silver = {
        "clean_inventory": shop.stock_risk,
        "forecast_base": demand.forecast_base(shop.daily_demand),
        "quality_controls": Q.quality_controls(shop.clean),
    }
    gold = {
        "valid_sales": shop.valid.select(*sales_jobs.VALID_COLUMNS),
        "executive_summary": marts.executive_summary(shop.valid),
        "channel_margin": marts.channel_margin(shop.with_dims(shop.valid, "channel")),
        "monthly_summary": marts.monthly_summary(shop.with_dims(shop.valid, "channel", "category")),
        "product_profitability": marts.product_profitability(shop.valid, shop.product_attributes),
    }
    counts = []
    for name in RAW_TABLES:
        counts.append(("bronze", name, _write(shop.raw(name), f"{target}/bronze/{name}")))
    counts.append(("silver", "clean_sales", shop.clean.count()))
    silver_counts = {}
    for name, df in silver.items():
        silver_counts[name] = _write(df, f"{target}/silver/{name}")
        counts.append(("silver", name, silver_counts[name]))
    for name, df in gold.items():
        counts.append(("gold", name, _write(df, f"{target}/gold/{name}")))
    # Gold serves these silver tables as they are.
    for gold_name, silver_name in (("stock_risk", "clean_inventory"), ("quality_controls", "quality_controls"),
                                   ("forecast_base", "forecast_base")):
        counts.append(("gold", gold_name, _write(spark.read.parquet(f"{target}/silver/{silver_name}"),
                                                 f"{target}/gold/{gold_name}")))
    schema = T.StructType([T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def build_medallion_layers(spark: SparkSession, path: str) -> DataFrame:
    return build_layers(spark, path, scratch_path(spark, "medallion"))


BASE_VIEWS = {
    "enriched_sales": lambda shop: enrich.enriched_sales(shop.enriched),
    "enriched_sales_compact": lambda shop: enrich.enriched_sales_compact(shop.enriched),
    "monthly_margin": lambda shop: marts.monthly_margin(shop.with_dims(shop.facts, "channel", "category")),
    "monthly_costs": lambda shop: marts.monthly_costs(shop.with_dims(shop.facts, "channel", "category")),
    "product_classification": lambda shop: marts.product_classification(shop.facts, shop.product_dimension),
    "channel_costs": lambda shop: marts.channel_costs(shop.with_dims(shop.facts, "channel")),
    "demand_trailing": lambda shop: demand.demand_trailing(shop.daily_demand),
}


def warehouse_inventory(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Build the warehouse under ``target``, name its tables and views in the catalog, and list them with their rows.

    The lists of tables and of views are also written as CSV to ``inventory`` beside them.
    """
    target = (target or scratch_path(spark, "warehouse")).rstrip("/")
    shop = Shop.of(spark, path, reread=True)
    for layer, name, _ in build_layers(spark, path, target, shop).collect():
        register_table(spark, layer, name, f"{target}/{layer}/{name}")
    published = f"{target}/gold/fact_prediction"
    _write(forecast_jobs.publish_forecast(spark, path), published)
    register_table(spark, "gold", "fact_prediction", published)
    register_view(spark, "gold", "served_predictions", published)
    for name, rows_of in BASE_VIEWS.items():
        rows_of(shop).write.mode("overwrite").parquet(f"{target}/base/{name}")
        register_view(spark, "base", name, f"{target}/base/{name}")
    register_view(spark, "base", "stock_risk", f"{target}/silver/clean_inventory")
    listed = inventory(spark, ("bronze", "silver", "gold", "base"))
    for kind in ("table", "view"):
        write_csv(listed.where(F.col("object_type") == kind), f"{target}/inventory/{kind}s")
    return listed


def merge_new_customers(spark: SparkSession, path: str) -> DataFrame:
    """The stored dimension (customers registered before the cutoff) merged with
    the later registrations as incoming records."""
    customers = Shop.of(spark, path).raw("customers")
    target = customers.filter(F.col("registered_on") < F.lit(CUSTOMER_CUTOFF))
    incoming = customers.filter(F.col("registered_on") >= F.lit(CUSTOMER_CUTOFF))
    return C.merge_customers(target, incoming)


def append_new_customers(dimension_path: str, incoming: DataFrame) -> int:
    """Append incoming customers with a new natural key to the stored dimension
    at ``dimension_path``; existing rows are never rewritten.  Returns rows added."""
    spark = incoming.sparkSession
    stored = spark.read.parquet(dimension_path)
    added = C.new_customers(stored, incoming).persist()
    try:
        rows = added.count()
        if rows:
            added.write.mode("append").parquet(dimension_path)
        return rows
    finally:
        added.unpersist()


PROFILED = ("enriched_sales", "valid_sales", "channel_margin", "monthly_summary", "product_profitability",
            "stock_risk", "forecast_base")


def profiled_datasets(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    shop = Shop.of(spark, path, reread=True)
    return {
        "enriched_sales": enrich.enriched_sales(shop.enriched),
        "valid_sales": shop.valid.select(*sales_jobs.VALID_COLUMNS),
        "channel_margin": marts.channel_margin(shop.with_dims(shop.valid, "channel")),
        "monthly_summary": marts.monthly_summary(shop.with_dims(shop.valid, "channel", "category")),
        "product_profitability": marts.product_profitability(shop.valid, shop.product_attributes),
        "stock_risk": shop.stock_risk,
        "forecast_base": demand.forecast_base(shop.daily_demand),
    }


def quality_report_export(spark: SparkSession, path: str) -> DataFrame:
    """Summary profile (rows, columns, repeats, missing cells) of every produced dataset."""
    return Q.quality_summary(profiled_datasets(spark, path))


def write_quality_report(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The profiling job: write the dataset summary, the NULL profile of the
    enriched sales, the numeric profile of the facts, the business controls and
    the band and risk counts as CSV folders under ``out_dir``."""
    shop = Shop.of(spark, path, reread=True)
    datasets = profiled_datasets(spark, path)
    summary = Q.quality_summary(datasets)
    reports = {
        "dataset_summary": summary,
        "enriched_sales_nulls": Q.null_profile({"enriched_sales": datasets["enriched_sales"]}),
        "sales_numeric_profile": Q.numeric_profile(shop.fact_table),
        "business_controls": Q.business_controls(shop.valid),
        "margin_band_counts": shop.enriched.groupBy("margin_band").agg(F.count(F.lit(1)).alias("lines")),
        "stock_risk_counts": shop.stock_risk.groupBy("risk_level").agg(F.count(F.lit(1)).alias("positions")),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").option("header", True).csv(out_dir.rstrip("/") + "/" + name)
    return summary
