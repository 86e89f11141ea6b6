"""Daily demand and its trailing windows against reference SQL."""

from __future__ import annotations

from marginlake.plans import demand_jobs as D
from tests.sqlcheck import assert_same_rows


def test_daily_demand_matches_sql(spark, medium_dir):
    assert_same_rows(D.daily_demand(spark, medium_dir), D.DAILY_DEMAND_SQL, medium_dir)


def test_forecast_base_matches_sql(spark, medium_dir):
    assert_same_rows(D.forecast_base(spark, medium_dir), D.FORECAST_BASE_SQL, medium_dir)


def test_odd_rows(spark, odd_dir):
    assert_same_rows(D.forecast_base(spark, odd_dir), D.FORECAST_BASE_SQL, odd_dir)


def test_trailing_and_moving_average_match_sql(spark, medium_dir):
    assert_same_rows(D.demand_trailing(spark, medium_dir), D.DEMAND_TRAILING_SQL, medium_dir)
    assert_same_rows(D.monthly_moving_average(spark, medium_dir), D.MONTHLY_MOVING_AVERAGE_SQL, medium_dir)
