"""Relational sources: a gold mart or any SQL query read in parallel partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
               properties: dict | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a table name or a SELECT statement over JDBC.

    With ``partition_column`` and its bounds, Spark issues ``num_partitions``
    range queries in parallel (one per task), so no single connection carries
    the whole result; without them the read is one partition.  Filters and
    column selections on the result are pushed into the SQL where the
    dialect allows.
    """
    is_select = query.lstrip().lower().startswith("select")
    source = f"({query}) AS extract" if is_select else query
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()
