"""Sales facts and margin marts against reference SQL and their stated laws."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from marginlake.plans import demand_jobs
from marginlake.plans import sales_jobs as S
from tests.sqlcheck import assert_same_rows


def test_fact_table_matches_sql(spark, medium_dir):
    assert_same_rows(S.load_sales_facts(spark, medium_dir), S.SALES_FACTS_SQL, medium_dir)


def test_fact_table_on_odd_rows(spark, odd_dir):
    assert_same_rows(S.load_sales_facts(spark, odd_dir), S.SALES_FACTS_SQL, odd_dir)


def test_summary_and_channels_match_sql(spark, medium_dir):
    assert_same_rows(S.executive_summary(spark, medium_dir), S.EXECUTIVE_SUMMARY_SQL, medium_dir)
    assert_same_rows(S.channel_margin(spark, medium_dir), S.CHANNEL_MARGIN_SQL, medium_dir)


def test_product_mart_matches_sql(spark, medium_dir):
    assert_same_rows(S.product_profitability(spark, medium_dir), S.PRODUCT_PROFITABILITY_SQL, medium_dir)


def test_marts_add_up_to_summary(spark, small_dir):
    total = S.executive_summary(spark, small_dir).first()
    for job in (S.channel_margin, S.monthly_summary):
        sums = job(spark, small_dir).agg(F.sum("units").alias("u"), F.sum("margin").alias("m")).first()
        assert (sums.u, sums.m) == (total.units, total.margin)


def test_quarantine_and_facts_partition_distinct_lines(spark, odd_dir):
    facts = S.load_sales_facts(spark, odd_dir)
    held = S.sales_quarantine(spark, odd_dir)
    raw = spark.read.parquet(odd_dir + "/order_lines.parquet")
    assert facts.count() + held.count() == raw.select("line_id").distinct().count()
    assert facts.select("sales_key").distinct().count() == facts.count()
    assert facts.agg(F.min("sales_key"), F.max("sales_key")).first() == (1, facts.count())


def test_store_facts_once_with_counts(spark, small_dir, tmp_path):
    counts = {r.table_name: r.rows for r in S.store_sales_facts(spark, small_dir, str(tmp_path)).collect()}
    assert counts["sales_facts"] == S.load_sales_facts(spark, small_dir).count()
    assert counts["sales_quarantine"] == S.sales_quarantine(spark, small_dir).count()
    with pytest.raises(RuntimeError):
        S.store_sales_facts(spark, small_dir, str(tmp_path))


def test_more_marts_match_sql(spark, medium_dir):
    assert_same_rows(S.channel_costs(spark, medium_dir), S.CHANNEL_COSTS_SQL, medium_dir)
    assert_same_rows(S.monthly_summary(spark, medium_dir), S.MONTHLY_SUMMARY_SQL, medium_dir)
    assert_same_rows(S.category_margin(spark, medium_dir), S.CATEGORY_MARGIN_SQL, medium_dir)
    assert_same_rows(S.monthly_series(spark, medium_dir), S.MONTHLY_SERIES_SQL, medium_dir)


def test_layers_and_views_match_sql(spark, medium_dir, odd_dir):
    for d in (medium_dir, odd_dir):
        assert_same_rows(S.clean_sales(spark, d), S.CLEAN_SALES_SQL, d)
        assert_same_rows(S.valid_sales(spark, d), S.VALID_SALES_SQL, d)
        assert_same_rows(S.enriched_sales_compact(spark, d), S.ENRICHED_COMPACT_SQL, d)
        assert_same_rows(demand_jobs.margin_band_counts(spark, d), S.MARGIN_BAND_COUNTS_SQL, d)
        assert_same_rows(S.kpi_table(spark, d), S.KPI_TABLE_SQL, d)


def test_wide_view_and_classification_match_sql(spark, medium_dir, odd_dir):
    for d in (medium_dir, odd_dir):
        assert_same_rows(S.enriched_sales(spark, d), S.ENRICHED_SALES_SQL, d)
        assert_same_rows(S.product_classification(spark, d), S.PRODUCT_CLASSIFICATION_SQL, d)


def test_quarantine_reasons_brute_force(spark, odd_dir):
    raw = spark.read.parquet(odd_dir + "/order_lines.parquet").collect()
    known = {t: {r[0] for r in spark.read.parquet(f"{odd_dir}/{t}.parquet").select(k).collect()}
             for t, k in (("customers", "customer_id"), ("products", "product_id"), ("channels", "channel_id"),
                          ("payment_methods", "payment_method_id"), ("shipping_services", "shipment_id"))}
    first = {}
    for r in sorted(raw, key=lambda r: r.loaded_at):
        first.setdefault(r.line_id, r)
    expected = {}
    for line_id, r in first.items():
        for key, table in (("customer_id", "customers"), ("product_id", "products"), ("channel_id", "channels"),
                           ("payment_method_id", "payment_methods"), ("shipment_id", "shipping_services")):
            if r[key] is None:
                expected[line_id] = f"missing {key}"
                break
            if r[key] not in known[table]:
                expected[line_id] = f"unknown {key}"
                break
    got = {r.line_id: r.quarantine_reason for r in S.sales_quarantine(spark, odd_dir).collect()}
    assert got == expected


def test_fact_table_is_written_once(spark, small_dir, monkeypatch):
    written, parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: written.append(path) or parquet(self, path, *a, **k))
    assert S.load_sales_facts(spark, small_dir).count()
    assert len(written) == 1
