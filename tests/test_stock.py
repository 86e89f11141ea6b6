"""Stock jobs against reference SQL and brute-force checks."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from marginlake.plans import sales_jobs
from marginlake.plans import stock_jobs as K
from tests.sqlcheck import assert_same_rows


def test_inventory_facts_match_sql(spark, medium_dir):
    assert_same_rows(K.load_inventory_facts(spark, medium_dir), K.INVENTORY_FACTS_SQL, medium_dir)


def test_inventory_facts_on_odd_rows(spark, odd_dir):
    assert_same_rows(K.load_inventory_facts(spark, odd_dir), K.INVENTORY_FACTS_SQL, odd_dir)


def test_missing_snapshots_match_sql(spark, medium_dir):
    assert_same_rows(K.missing_stock_snapshots(spark, medium_dir), K.MISSING_SNAPSHOTS_SQL, medium_dir)


def test_calendar_matches_sql(spark, small_dir):
    assert_same_rows(K.build_calendar(spark, small_dir), K.CALENDAR_SQL, small_dir)


def test_lowest_cover_is_head_of_full_order(spark, small_dir):
    risk = K.stock_risk(spark, small_dir).collect()
    inf = float("inf")
    ordered = sorted(risk, key=lambda r: (r.cover_days is None, r.cover_days if r.cover_days is not None else inf,
                                          r.product_id, r.warehouse_id))
    top = K.lowest_cover(spark, small_dir).orderBy("position").collect()
    assert [(r.product_id, r.warehouse_id) for r in top] == \
        [(r.product_id, r.warehouse_id) for r in ordered[:20]]
    assert [r.position for r in top] == list(range(1, len(top) + 1))


def test_risk_counts_cover_all_positions(spark, small_dir):
    total = K.stock_risk_counts(spark, small_dir).agg(F.sum("positions")).first()[0]
    assert total == K.stock_risk(spark, small_dir).count()


def test_stock_risk_matches_sql(spark, medium_dir):
    assert_same_rows(K.stock_risk(spark, medium_dir), K.STOCK_RISK_SQL, medium_dir)


def test_stored_facts_are_read_by_date(spark, small_dir):
    target = tempfile.mkdtemp(prefix="facts-")
    sales_jobs.store_sales_facts(spark, small_dir, target)
    K.store_inventory_facts(spark, small_dir, target)
    risk = K.stored_stock_risk(spark, small_dir, target)
    assert_same_rows(risk, K.STOCK_RISK_SQL, small_dir)
    plan = risk._jdf.queryExecution().executedPlan().toString()
    dated = [line for line in plan.splitlines() if "FileScan" in line and ("units_sold" in line or "stock_available" in line)]
    assert dated and all("PartitionFilters: [isnotnull(" in line and "subquery" in line for line in dated)
    # Days that don't count can be unreadable: spoil the oldest sales and stock counts of this made-up copy.
    for table in ("sales_facts", "inventory_facts"):
        oldest = min(glob.glob(f"{target}/{table}/*=*"))
        for file in glob.glob(oldest + "/*.parquet"):
            with open(file, "r+b") as data:
                data.seek(4)
                data.write(b"x" * 64)
    assert_same_rows(K.stored_stock_risk(spark, small_dir, target), K.STOCK_RISK_SQL, small_dir)
