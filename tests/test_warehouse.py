"""Layer build, customer merge and profiling report."""

from __future__ import annotations

import tempfile

from marginlake.operators import customers as C
from marginlake.operators import sales
from marginlake.plans import sales_jobs, warehouse_jobs
from marginlake.plans.context import Shop


def test_layers_rerun_replaces_tables(spark, small_dir):
    target = tempfile.mkdtemp(prefix="layers-")
    first = {(r.layer, r.table_name): r.row_count for r in warehouse_jobs.build_layers(spark, small_dir, target).collect()}
    second = {(r.layer, r.table_name): r.row_count for r in warehouse_jobs.build_layers(spark, small_dir, target).collect()}
    assert first == second
    assert first[("gold", "executive_summary")] == 1 and first[("silver", "quality_controls")] == 7
    assert first[("gold", "valid_sales")] == sales_jobs.valid_sales(spark, small_dir).count()
    assert first[("gold", "stock_risk")] == first[("silver", "clean_inventory")]


def test_layers_store_sales_lines_once(spark, small_dir, monkeypatch):
    kept, stored = [], Shop.stored
    monkeypatch.setattr(Shop, "stored", lambda shop, name, df: kept.append(name) or stored(shop, name, df))
    target = tempfile.mkdtemp(prefix="layers-")
    warehouse_jobs.build_layers(spark, small_dir, target)
    assert "costed_lines" not in kept  # the silver table holds them
    clean = spark.read.parquet(f"{target}/silver/clean_sales")
    expected = Shop.of(spark, small_dir).clean
    assert clean.columns == expected.columns and clean.count() == expected.count()
    assert clean.exceptAll(expected).isEmpty()


def test_merge_adds_only_new_keys_and_is_idempotent(spark):
    # Made-up customer records for the test.
    cols = "customer_id long, customer_code string, country string, customer_segment string, registered_on date"
    target = spark.createDataFrame([(1, "C1", "ES", "Retail", None), (2, "C2", None, "Retail", None)], cols)
    incoming = spark.createDataFrame([(3, "C1", "ES", "Retail", None), (4, "c1", "ES", "Retail", None),
                                      (5, "C2", "", "Retail", None), (6, "C9", "FR", "Retail", None),
                                      (7, "C9", "FR", "Retail", None)], cols)
    merged = C.merge_customers(target, incoming)
    added = sorted(r.customer_id for r in merged.filter("origin = 'added'").collect())
    assert added == [4, 6, 7]
    again = C.merge_customers(merged.drop("origin"), incoming)
    assert again.filter("origin = 'added'").count() == 0


def test_profile_report_covers_each_dataset(spark, small_dir, monkeypatch):
    costings, cost_lines = [], sales.cost_lines
    monkeypatch.setattr(sales, "cost_lines", lambda *tables: costings.append(1) or cost_lines(*tables))
    rows = {r.dataset: r for r in warehouse_jobs.quality_report_export(spark, small_dir).collect()}
    assert set(rows) == set(warehouse_jobs.PROFILED)
    assert rows["channel_margin"].column_count == 12 and rows["valid_sales"].column_count == 11
    assert len(costings) == 1
