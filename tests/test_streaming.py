"""Streaming loads give the batch results whatever the batch sizes and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from marginlake.plans import demand_jobs, sales_jobs, streaming_jobs
from marginlake.plans.context import Shop
from marginlake.streaming.sales_stream import BatchTables, daily_demand_of, demand_batch_writer
from tests.sqlcheck import _norm


def _split_source(src: str, parts: int) -> tuple[str, list[str]]:
    """A copy of the tables with order lines cut into files in arrival order."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for name in os.listdir(src):
        if name.endswith(".parquet") and name != "order_lines.parquet":
            shutil.copyfile(os.path.join(src, name), os.path.join(folder, name))
    lines = pq.read_table(os.path.join(src, "order_lines.parquet")).sort_by("loaded_at")
    step = -(-lines.num_rows // parts)
    chunks = []
    for i in range(parts):
        path = os.path.join(tempfile.mkdtemp(prefix="stream-chunk-"), f"order_lines_{i:02d}.parquet")
        pq.write_table(lines.slice(i * step, step), path)
        chunks.append(path)
    return folder, chunks


def _rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def test_stream_load_equals_batch_across_restarts(spark, odd_dir):
    folder, chunks = _split_source(odd_dir, 3)
    target = tempfile.mkdtemp(prefix="stream-out-")
    ckpt = os.path.join(target, "_checkpoint")
    shutil.copy(chunks[0], folder)
    streaming_jobs.load_sales_stream(spark, folder, target, ckpt)
    for chunk in chunks[1:]:  # later arrivals, each run resuming from the checkpoint
        shutil.copy(chunk, folder)
        got = streaming_jobs.load_sales_stream(spark, folder, target, ckpt)
    expected = sales_jobs.load_sales_facts(spark, odd_dir)
    cols = [c for c in got.columns]
    assert _rows(got, cols) == _rows(expected, cols)
    again = streaming_jobs.load_sales_stream(spark, folder, target, ckpt)
    assert again.count() == expected.count()


def test_stream_daily_demand_equals_batch(spark, odd_dir):
    folder, chunks = _split_source(odd_dir, 4)
    target = tempfile.mkdtemp(prefix="stream-out-")
    ckpt = os.path.join(target, "_checkpoint")
    for chunk in chunks:
        shutil.copy(chunk, folder)
        got = streaming_jobs.stream_daily_demand(spark, folder, target, ckpt)
    expected = demand_jobs.daily_demand(spark, odd_dir)
    cols = expected.columns
    assert _rows(got, cols) == _rows(expected, cols)


def test_redelivered_lines_and_replayed_batches_add_nothing(spark, odd_dir):
    folder, chunks = _split_source(odd_dir, 2)
    target, demand = tempfile.mkdtemp(prefix="stream-out-"), tempfile.mkdtemp(prefix="stream-out-")
    shutil.copy(chunks[0], folder)
    lines = pq.read_table(chunks[0])
    first = streaming_jobs.load_sales_stream(spark, folder, target, target + "/_checkpoint")
    daily = streaming_jobs.stream_daily_demand(spark, folder, demand, demand + "/_checkpoint")
    loaded, sold = _rows(first, first.columns), _rows(daily, daily.columns)
    # Made-up re-delivery: the same lines, all moved to another sale date.
    moved = pc.add(lines["ordered_at"], pa.scalar(3 * 86_400_000_000, pa.duration("us")))
    pq.write_table(lines.set_column(lines.column_names.index("ordered_at"), "ordered_at", moved),
                   os.path.join(folder, "order_lines_99.parquet"))
    for checkpoint in ("/_checkpoint", "/_another"):  # the new file alone, then everything again
        again = streaming_jobs.load_sales_stream(spark, folder, target, target + checkpoint)
        daily = streaming_jobs.stream_daily_demand(spark, folder, demand, demand + checkpoint)
        assert _rows(again, again.columns) == loaded and _rows(daily, daily.columns) == sold
    tables, batch = BatchTables(demand, "replay"), spark.read.parquet(chunks[1])
    writer = demand_batch_writer(streaming_jobs._dimensions(Shop.of(spark, folder)), tables)
    results = []
    for _ in range(2):  # a batch that stopped before its commit runs once more
        writer(batch, 7)
        results.append(_rows(daily_demand_of(spark.read.parquet(demand + "/demand")), daily.columns))
    assert results[0] == results[1] != sold


def test_waiting_files_load_in_one_batch(spark, odd_dir):
    folder, chunks = _split_source(odd_dir, 5)
    for chunk in chunks:
        shutil.copy(chunk, folder)
    target = tempfile.mkdtemp(prefix="stream-out-")
    got = streaming_jobs.stream_daily_demand(spark, folder, target, target + "/_checkpoint")
    expected = demand_jobs.daily_demand(spark, odd_dir)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    assert spark.read.parquet(target + "/line_ids").select("batch").distinct().count() == 1


def test_waiting_files_add_one_batch_of_facts(spark, odd_dir):
    folder, chunks = _split_source(odd_dir, 3)
    for chunk in chunks:
        shutil.copy(chunk, folder)
    target = tempfile.mkdtemp(prefix="stream-out-")
    got = streaming_jobs.load_sales_stream(spark, folder, target, target + "/_checkpoint")
    assert _rows(got, got.columns) == _rows(sales_jobs.load_sales_facts(spark, odd_dir), got.columns)
    assert spark.read.parquet(target + "/facts").select("batch").distinct().count() == 1


def test_first_delivery_decides_and_no_batch_of_facts_stays_in_memory(spark, odd_dir, monkeypatch):
    folder, _ = _split_source(odd_dir, 1)
    lines = pq.read_table(os.path.join(odd_dir, "order_lines.parquet")).sort_by("loaded_at").slice(0, 400)
    # Made-up re-deliveries: half of the lines come again a day later, the others came a day earlier, all without a customer.
    at, customer = lines.column_names.index("loaded_at"), lines.column_names.index("customer_id")
    bare = lines.set_column(customer, lines.schema.field(customer), pa.nulls(400, lines.schema.field(customer).type))
    day = pa.scalar(86_400_000_000, pa.duration("us"))
    later = bare.set_column(at, "loaded_at", pc.add(lines["loaded_at"], day)).slice(0, 200)
    earlier = bare.set_column(at, "loaded_at", pc.subtract(lines["loaded_at"], day)).slice(200)
    pq.write_table(pa.concat_tables([lines, later.cast(lines.schema), earlier.cast(lines.schema)]),
                   os.path.join(folder, "order_lines.parquet"))
    held, write = [], BatchTables.write
    before = len(spark.sparkContext._jsc.getPersistentRDDs())

    def watched(self, *args):
        write(self, *args)
        held.append(len(spark.sparkContext._jsc.getPersistentRDDs()) - before)

    monkeypatch.setattr(BatchTables, "write", watched)
    target = tempfile.mkdtemp(prefix="stream-out-")
    got = streaming_jobs.load_sales_stream(spark, folder, target, target + "/_checkpoint")
    assert _rows(got, got.columns) == _rows(sales_jobs.load_sales_facts(spark, folder), got.columns)
    loaded, refused = ({r.line_id for r in spark.read.parquet(f"{target}/{t}").collect()} for t in ("facts", "quarantine"))
    assert loaded and refused and not loaded & refused
    assert loaded | refused == set(lines["line_id"].to_pylist())
    assert len(held) == 3 and max(held) <= 0
