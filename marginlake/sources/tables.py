"""Raw input tables of the shop: declared schemas and conformed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(8, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _schema(
        ("line_id", T.LongType()), ("order_id", T.StringType()), ("line_number", T.IntegerType()),
        ("ordered_at", T.TimestampNTZType()), ("customer_id", T.LongType()), ("product_id", T.LongType()),
        ("channel_id", T.IntegerType()), ("payment_method_id", T.IntegerType()),
        ("shipment_id", T.IntegerType()), ("units", T.IntegerType()), ("unit_price", MONEY),
        ("discount_rate", RATE), ("promo_applied", T.BooleanType()), ("loaded_at", T.TimestampNTZType())),
    "stock_snapshots": _schema(
        ("snapshot_id", T.LongType()), ("snapshot_date", T.DateType()), ("product_id", T.LongType()),
        ("warehouse_id", T.IntegerType()), ("stock_available", T.IntegerType()),
        ("stock_reserved", T.IntegerType()), ("incoming_units", T.IntegerType()),
        ("reorder_point", T.IntegerType()), ("recorded_at", T.TimestampNTZType())),
    "customers": _schema(
        ("customer_id", T.LongType()), ("customer_code", T.StringType()), ("customer_segment", T.StringType()),
        ("country", T.StringType()), ("region", T.StringType()), ("city", T.StringType()),
        ("acquisition_channel", T.StringType()), ("loyalty_level", T.StringType()),
        ("registered_on", T.DateType()), ("is_active", T.BooleanType())),
    "products": _schema(
        ("product_id", T.LongType()), ("product_code", T.StringType()), ("product_name", T.StringType()),
        ("sku", T.StringType()), ("category_id", T.IntegerType()), ("brand_name", T.StringType()),
        ("brand_segment", T.StringType()), ("supplier_name", T.StringType()),
        ("supplier_country", T.StringType()), ("lead_time_days", T.IntegerType()),
        ("launch_date", T.DateType()), ("standard_cost", MONEY), ("standard_price", MONEY),
        ("is_active", T.BooleanType())),
    "categories": _schema(
        ("category_id", T.IntegerType()), ("category_name", T.StringType()),
        ("subcategory_name", T.StringType()), ("business_unit", T.StringType()),
        ("is_active", T.BooleanType())),
    "channels": _schema(
        ("channel_id", T.IntegerType()), ("channel_name", T.StringType()), ("channel_type", T.StringType()),
        ("commission_rate", RATE), ("fulfillment_type", T.StringType()), ("country_scope", T.StringType()),
        ("is_active", T.BooleanType())),
    "payment_methods": _schema(
        ("payment_method_id", T.IntegerType()), ("payment_method_name", T.StringType()),
        ("fee_rate", RATE), ("fee_fixed", MONEY), ("is_active", T.BooleanType())),
    "shipping_services": _schema(
        ("shipment_id", T.IntegerType()), ("service_name", T.StringType()), ("carrier_name", T.StringType()),
        ("shipping_zone", T.StringType()), ("estimated_cost", MONEY), ("delivery_days", T.IntegerType()),
        ("is_active", T.BooleanType())),
    "warehouses": _schema(
        ("warehouse_id", T.IntegerType()), ("warehouse_name", T.StringType()),
        ("warehouse_region", T.StringType()), ("capacity_level", T.StringType()),
        ("is_active", T.BooleanType())),
    "promotions": _schema(
        ("promotion_id", T.IntegerType()), ("promotion_name", T.StringType()),
        ("promotion_type", T.StringType()), ("discount_rate", RATE), ("start_date", T.DateType()),
        ("end_date", T.DateType()), ("is_active", T.BooleanType())),
    "forecast_scores": _schema(
        ("score_date", T.DateType()), ("channel", T.StringType()), ("category", T.StringType()),
        ("model", T.StringType()), ("actual", T.DoubleType()), ("prediction", T.DoubleType())),
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Cast columns to a declared schema and fill omitted columns.

    Columns present in ``df`` are cast to their declared type; a declared column
    that ``df`` lacks takes its default from ``defaults`` (a literal or a
    Column), else NULL.  Extra columns are dropped, so the result has exactly the
    declared columns in the declared order.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            expr = value if hasattr(value, "cast") and not isinstance(value, (str, int, float, bool)) \
                else F.lit(value)
            cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(base_path: str, name: str) -> str:
    return base_path.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read one raw table from ``base_path`` with its declared schema.

    Declaring the schema skips schema inference (no footer reads at planning
    time) and prunes to the declared columns."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_path, name))
