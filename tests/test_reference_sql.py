"""Jobs whose result plain SQL over the raw tables can state."""

from __future__ import annotations

import pytest

from marginlake.plans import forecast_jobs, report_jobs, sales_jobs, statistics_jobs
from tests.sqlcheck import assert_same_rows

JOBS = [
    (sales_jobs.monthly_margin, sales_jobs.MONTHLY_MARGIN_SQL),
    (sales_jobs.monthly_costs, sales_jobs.MONTHLY_COSTS_SQL),
    (report_jobs.cost_measures, report_jobs.COST_MEASURES_SQL),
    (report_jobs.channel_type_margins, report_jobs.CHANNEL_TYPE_MARGINS_SQL),
    (report_jobs.alert_measures, report_jobs.ALERT_MEASURES_SQL),
    (report_jobs.margin_watchlist, report_jobs.MARGIN_WATCHLIST_SQL),
    (report_jobs.top_categories, report_jobs.TOP_CATEGORIES_SQL),
    (statistics_jobs.outlier_summary, statistics_jobs.OUTLIER_SUMMARY_SQL),
    (statistics_jobs.group_summary, statistics_jobs.GROUP_SUMMARY_SQL),
    (forecast_jobs.forecast_assessment, forecast_jobs.ASSESSMENT_SQL),
    (forecast_jobs.forecast_vs_actual_long, forecast_jobs.FORECAST_VS_ACTUAL_SQL),
    (forecast_jobs.forecast_filter_domains, forecast_jobs.FILTER_DOMAINS_SQL),
    (forecast_jobs.best_segments, forecast_jobs.BEST_SEGMENTS_SQL),
    (forecast_jobs.latest_predictions, forecast_jobs.LATEST_PREDICTIONS_SQL),
    (forecast_jobs.forecast_measures, forecast_jobs.FORECAST_MEASURES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)
