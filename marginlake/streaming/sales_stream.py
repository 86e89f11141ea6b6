"""Structured Streaming loaders: order lines arrive as a stream of records.

Both loaders process each micro-batch with ``foreachBatch``:

* the batch keeps the first delivery of each line_id (as the batch load does);
* lines that an earlier batch has taken are left out, by line_id alone: a narrow
  table holds the ids that each batch took, and only ids of the current batch
  are looked up in it;
* the new lines are costed against the static dimension tables; lines with a
  missing or unknown key go to a quarantine table instead.

Whatever a batch writes lies in its own partition of each table.  A replayed batch
(after a stop between the write and the checkpoint commit) replaces that partition
with the same rows, so results do not depend on batch sizes or restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlake.operators import demand, enrich, sales
from marginlake.sources.files import read_existing
from marginlake.sources.tables import RAW_SCHEMAS

BATCH_BYTES = 1 << 30


def order_line_stream(spark: SparkSession, source_glob: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Order-line files under ``source_glob`` as a stream, with the declared schema.

    A batch takes all waiting files up to ``batch_bytes``, and one at least.  Each batch looks up the
    earlier ids and writes files of its own, so its size, not the number of files, decides the load's cost.
    """
    return (spark.readStream.schema(RAW_SCHEMAS["order_lines"]).option("maxBytesPerTrigger", batch_bytes)
            .parquet(source_glob))


class BatchTables:
    """The tables that a stream keeps under ``target``, with one partition for each of its batches."""

    def __init__(self, target: str, stream: str):
        self.target, self.stream = target.rstrip("/"), stream

    def new_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's first delivery of each line, without lines that other batches took."""
        first = sales.dedup_lines(batch).withColumn("sale_date", F.to_date("ordered_at"))
        taken = read_existing(batch.sparkSession, self.target + "/line_ids")
        if taken is None:
            return first
        earlier = taken.where(F.col("batch") != self._name(batch_id)).join(first.select("line_id"), "line_id", "left_semi")
        return first.join(earlier.select("line_id"), "line_id", "left_anti")

    def write(self, df: DataFrame, table: str, batch_id: int, *partitions: str) -> None:
        df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{self.target}/{table}/batch={self._name(batch_id)}")

    def ids(self, spark: SparkSession, table: str, batch_id: int) -> DataFrame:
        """The line ids that a batch has written to a table."""
        path = f"{self.target}/{table}/batch={self._name(batch_id)}"
        return spark.read.schema("line_id bigint").parquet(path).select("line_id")

    def _name(self, batch_id: int) -> str:
        return f"{self.stream}-{batch_id}"


class Dimensions:
    """The static tables a costed line needs."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    def raw(self, name: str) -> DataFrame:
        return self.tables[name]

    def match(self, lines: DataFrame) -> DataFrame:
        t = self.tables
        return sales.match_dimensions(lines, t["products"], t["customers"], t["channels"], t["payment_methods"],
                                      t["shipping_services"], t["promotions"])

    def cost(self, lines: DataFrame) -> DataFrame:
        return sales.cost_matched(self.match(lines))


def sales_batch_writer(dims: Dimensions, tables: BatchTables) -> Callable[[DataFrame, int], None]:
    """foreachBatch function adding new costed lines to ``facts``, or to ``quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Few files per sale date and batch; Spark splits large dates over several writers.
        # Lines are costed after that shuffle, so it carries no amounts.
        known = dims.match(tables.new_lines(batch, batch_id)).where("quarantine_reason IS NULL").hint("rebalance", "sale_date")
        tables.write(sales.cost_matched(known).select(*sales.FACT_COLUMNS), "facts", batch_id, "sale_date")
        loaded = tables.ids(batch.sparkSession, "facts", batch_id)
        # A line is quarantined if its first delivery has a bad key; one with a good first delivery is loaded by now.
        bad = dims.match(batch.withColumn("sale_date", F.to_date("ordered_at"))).where("quarantine_reason IS NOT NULL")
        refused = tables.new_lines(bad.select(*batch.columns), batch_id).join(loaded, "line_id", "left_anti")
        tables.write(sales.quarantined(dims.match(refused)), "quarantine", batch_id)
        tables.write(loaded.union(tables.ids(batch.sparkSession, "quarantine", batch_id)), "line_ids", batch_id)

    return write


DEMAND_SUMS = {"units": "bigint", "net_sales": "decimal(28,2)", "margin": "decimal(28,2)"}


def demand_batch_writer(dims: Dimensions, tables: BatchTables) -> Callable[[DataFrame, int], None]:
    """foreachBatch function keeping the daily demand current.

    Each batch adds what its new lines sold per day, channel and category, as a delta of
    its own; ``daily_demand_of`` sums the deltas.  No line is stored or read again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        costed = dims.cost(tables.new_lines(batch, batch_id)).persist()
        try:
            named = enrich.attach(sales.loadable(costed), dims, ("category", "channel"))
            delta = demand.daily_demand(named).select("sale_date", "channel", "category", *DEMAND_SUMS)
            tables.write(delta.coalesce(1), "demand", batch_id)  # one row a day and series at most
            tables.write(costed.select("line_id"), "line_ids", batch_id)
        finally:
            costed.unpersist()

    return write


def daily_demand_of(deltas: DataFrame) -> DataFrame:
    """The daily demand series that the batches' deltas add up to."""
    sums = deltas.groupBy("sale_date", "channel", "category").agg(*(F.sum(c).cast(t).alias(c) for c, t in DEMAND_SUMS.items()))
    return demand.with_calendar(sums)


def run_until_caught_up(stream: DataFrame, writer, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop.

    The checkpoint folder holds the stream's progress; running again with the
    same folder resumes after the last committed batch."""
    query = (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
