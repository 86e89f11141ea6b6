"""Report datasets against reference SQL and their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from marginlake.operators import sales
from marginlake.plans import report_jobs as R
from marginlake.plans import sales_jobs as S
from tests.sqlcheck import assert_same_rows


def test_report_sql(spark, medium_dir):
    for job, sql in ((R.report_overview, R.REPORT_OVERVIEW_SQL), (R.sales_measures, R.SALES_MEASURES_SQL),
                     (R.basket_measures, R.BASKET_MEASURES_SQL)):
        assert_same_rows(job(spark, medium_dir), sql, medium_dir)


def test_top_k_are_heads_of_the_mart(spark, small_dir):
    mart = sorted(S.product_profitability(spark, small_dir).collect(), key=lambda r: (-r.margin, r.product_id))
    top = R.top_products(spark, small_dir).orderBy("position").collect()
    assert [r.product_id for r in top] == [r.product_id for r in mart[:15]]
    inf = float("inf")
    weak = sorted(S.product_profitability(spark, small_dir).collect(),
                  key=lambda r: (r.margin_pct is None, r.margin_pct if r.margin_pct is not None else inf, r.product_id))
    got = R.weakest_products(spark, small_dir).orderBy("position").collect()
    assert [r.product_id for r in got] == [r.product_id for r in weak[:15]]


def test_rollup_levels_add_up(spark, small_dir):
    roll = R.date_rollup(spark, small_dir)
    totals = {r.level: r.s for r in roll.groupBy("level").agg(F.sum("net_sales").alias("s")).collect()}
    assert len(set(totals.values())) == 1 and set(totals) == {"total", "year", "quarter", "month", "day"}


def test_product_measures_total_equals_summary(spark, small_dir):
    pm = R.product_measures(spark, small_dir).agg(F.sum("margin"), F.sum("net_sales")).first()
    es = S.executive_summary(spark, small_dir).first()
    assert (pm[0], pm[1]) == (es.margin, es.net_sales)


def test_channel_page_type_margins(spark, small_dir):
    rows = {(r.visual, r.group_value): r for r in R.report_channels(spark, small_dir).collect()}
    total = rows[("total", None)]
    for (visual, _), r in rows.items():
        if visual == "channel_type":
            assert (r.direct_margin, r.marketplace_margin) == (total.direct_margin, total.marketplace_margin)


def test_report_pages_share_the_costed_lines(spark, small_dir, monkeypatch):
    costings, cost_lines = [], sales.cost_lines
    monkeypatch.setattr(sales, "cost_lines", lambda *tables: costings.append(1) or cost_lines(*tables))
    model = R.refresh_report_model(spark, small_dir)
    assert len(costings) == 1
    assert {r.page for r in model.select("page").distinct().collect()} == set(R.REPORT_PAGES)
