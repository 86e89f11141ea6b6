"""Streaming jobs: the incremental fact load and the continuously updated daily demand."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from marginlake.operators import sales
from marginlake.plans.context import Shop
from marginlake.session import scratch_path
from marginlake.streaming.sales_stream import (BatchTables, Dimensions, daily_demand_of, demand_batch_writer,
                                               order_line_stream, run_until_caught_up, sales_batch_writer)

DIMENSION_TABLES = ("products", "customers", "channels", "payment_methods", "shipping_services", "promotions",
                    "categories")

# Batches of facts are not kept in memory, so they can be larger than others; each one looks up all
# earlier line ids and writes files for every sale date.
FACT_BATCH_BYTES = 8 << 30


def _dimensions(shop: Shop) -> Dimensions:
    return Dimensions({name: shop.raw(name) for name in DIMENSION_TABLES})


def _source(path: str) -> str:
    return path.rstrip("/") + "/order_lines*.parquet"


def _tables(target: str, checkpoint: str) -> BatchTables:
    """Batches are told apart by the checkpoint that numbers them."""
    return BatchTables(target, f"s{zlib.crc32(checkpoint.encode()):08x}")


def load_sales_stream(spark: SparkSession, path: str, target: str, checkpoint: str) -> DataFrame:
    """Stream order lines from ``path`` into the fact table at ``target``.

    Re-running with the same ``checkpoint`` resumes where the last run stopped."""
    shop = Shop.of(spark, path)
    writer = sales_batch_writer(_dimensions(shop), _tables(target, checkpoint))
    run_until_caught_up(order_line_stream(spark, _source(path), FACT_BATCH_BYTES), writer, checkpoint)
    return spark.read.parquet(target + "/facts").select(*sales.FACT_COLUMNS)


def stream_daily_demand(spark: SparkSession, path: str, target: str, checkpoint: str) -> DataFrame:
    """Stream order lines from ``path`` and keep the daily demand table at ``target`` current."""
    shop = Shop.of(spark, path)
    writer = demand_batch_writer(_dimensions(shop), _tables(target, checkpoint))
    run_until_caught_up(order_line_stream(spark, _source(path)), writer, checkpoint)
    return daily_demand_of(spark.read.parquet(target + "/demand"))


def incremental_sales_load(spark: SparkSession, path: str) -> DataFrame:
    """The fact table as the streaming load leaves it, in a fresh target folder."""
    target = scratch_path(spark, "stream-facts")
    return load_sales_stream(spark, path, target, target + "/_checkpoint")


def streaming_daily_demand(spark: SparkSession, path: str) -> DataFrame:
    target = scratch_path(spark, "stream-demand")
    return stream_daily_demand(spark, path, target, target + "/_checkpoint")
