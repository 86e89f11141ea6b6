"""Quality profiles and checks: hand-made tables, reference SQL and brute force."""

from __future__ import annotations

from marginlake.operators import quality as Q
from marginlake.plans import quality_jobs as QJ
from tests.sqlcheck import assert_same_rows


def test_summary_counts_repeats_with_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    row = Q.table_summary("t", df).first()
    assert (row.row_count, row.column_count, row.duplicates, row.null_cells, row.columns_with_nulls) == (3, 2, 1, 2, 1)


def test_exact_quartile_of_a_long_run(spark):
    df = spark.range(1, 75001).selectExpr("CAST(id AS INT) AS v")
    row = Q.numeric_profile(df).first()
    assert row.p25 == 18750.75 and row.p50 == 37500.5 and row.min == 1 and row.max == 75000


def test_numeric_profile_matches_sql(spark, medium_dir):
    assert_same_rows(QJ.numeric_profile(spark, medium_dir), QJ.NUMERIC_PROFILE_SQL, medium_dir, rel=1e-9)


def test_approx_quartiles_within_rank_bound(spark, small_dir):
    exact = {r.column_name: r for r in QJ.numeric_profile(spark, small_dir).collect()}
    approx = {r.column_name: r for r in QJ.approx_numeric_profile(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    facts = QJ.Shop(spark, small_dir).fact_table
    for name in ("units_sold", "net_sales_amount", "margin_pct"):
        values = sorted(float(r[0]) for r in facts.select(name).collect() if r[0] is not None)
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = approx[name][col]
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (name, col, v)
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
        assert approx[name]["count"] == exact[name]["count"]


def test_orphans_and_duplicate_keys_brute_force(spark, odd_dir):
    raw = spark.read.parquet(odd_dir + "/order_lines.parquet").collect()
    cust = {r.customer_id for r in spark.read.parquet(odd_dir + "/customers.parquet").collect()}
    expected = {}
    for r in raw:
        if r.customer_id is not None and r.customer_id not in cust:
            expected[r.customer_id] = expected.get(r.customer_id, 0) + 1
    got = {r.orphan_key: r.rows for r in QJ.check_references(spark, odd_dir)
           .filter("relation = 'order_lines.customer_id'").collect()}
    assert got == expected
    ids = {}
    for r in raw:
        ids[r.line_id] = ids.get(r.line_id, 0) + 1
    dup = {int(r.key_value): r.occurrences for r in QJ.check_keys(spark, odd_dir)
           .filter("table_name = 'order_lines'").collect()}
    assert dup == {k: v for k, v in ids.items() if v > 1}


def test_controls_have_seven_rows_with_zeros(spark, small_dir):
    assert QJ.quality_controls(spark, small_dir).count() == 7
    biz = {r.control: r.result for r in QJ.business_controls(spark, small_dir).collect()}
    assert len(biz) == 7 and biz["non_positive_units"] == 0


def test_controls_and_references_match_sql(spark, medium_dir, odd_dir):
    for d in (medium_dir, odd_dir):
        assert_same_rows(QJ.quality_controls(spark, d), QJ.QUALITY_CONTROLS_SQL, d)
        assert_same_rows(QJ.check_references(spark, d), QJ.CHECK_REFERENCES_SQL, d)


def test_tasks_that_look_for_repeated_keys_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(Q, "KEYS_PER_TASK", 10)
    df = spark.range(95).selectExpr("IF(id = 94, 1, NULLIF(id, 0)) AS k")
    repeated = Q.duplicate_keys("t", df, ["k"])
    assert repeated.rdd.getNumPartitions() == 10
    assert [tuple(r) for r in repeated.collect()] == [("t", "k", "1", 2)]
