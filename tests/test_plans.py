"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from marginlake.operators import marts, sales
from marginlake.plans import quality_jobs, report_jobs, sales_jobs, stock_jobs
from marginlake.session import scratch_path


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_validity_rules_reach_the_scan(spark, small_dir):
    shop = sales_jobs.Shop.of(spark, small_dir, reread=True)
    plan = _plan(marts.executive_summary(shop.valid))
    assert "GreaterThan(units_sold,0)" in plan and "IsNull(quarantine_reason)" in plan


def test_costing_deduplicates_before_the_shuffle_and_broadcasts_dimensions(spark, small_dir):
    shop = sales_jobs.Shop.of(spark, small_dir)
    costed = sales.cost_lines(shop.raw("order_lines"), shop.raw("products"), shop.raw("customers"),
                              shop.raw("channels"), shop.raw("payment_methods"), shop.raw("shipping_services"),
                              shop.raw("promotions"))
    plan = _plan(costed)
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [sales_jobs.channel_margin, sales_jobs.monthly_summary, stock_jobs.stock_risk,
                                 stock_jobs.missing_stock_snapshots, report_jobs.report_overview,
                                 quality_jobs.check_references, quality_jobs.quality_summary])
def test_no_pairwise_joins(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_marts_aggregate_before_the_shuffle(spark, small_dir):
    plan = _plan(sales_jobs.channel_margin(spark, small_dir))
    assert "partial_sum" in plan


def test_reports_read_only_the_columns_they_need(spark, small_dir):
    folder = os.path.dirname(scratch_path(spark, "any")).removeprefix("file:")
    before = os.listdir(folder)
    plan = _plan(sales_jobs.channel_margin(spark, small_dir))
    (read,) = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "line_id" in line]
    assert "order_id" in read and "line_number" not in read and os.listdir(folder) == before
