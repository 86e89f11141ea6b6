"""Customer dimension maintenance: insert customers whose natural key is new."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSION_COLUMNS = ("customer_id", "customer_code", "country", "customer_segment", "registered_on")


def natural_key(df: DataFrame) -> list[Column]:
    """(customer_code, country) with a NULL part read as ''; text compares exactly."""
    return [F.coalesce(F.col("customer_code"), F.lit("")).alias("_code"),
            F.coalesce(F.col("country"), F.lit("")).alias("_country")]


def new_customers(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows whose natural key is absent from the target (no dedup among them)."""
    keys = target.select(*natural_key(target)).distinct()
    tagged = incoming.select(*DIMENSION_COLUMNS, *natural_key(incoming))
    return tagged.join(keys, ["_code", "_country"], "left_anti").select(*DIMENSION_COLUMNS)


def merge_customers(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing rows unchanged, plus the new ones, each with its origin."""
    existing = target.select(*DIMENSION_COLUMNS, F.lit("existing").alias("origin"))
    added = new_customers(target, incoming).withColumn("origin", F.lit("added"))
    return existing.unionByName(added)
