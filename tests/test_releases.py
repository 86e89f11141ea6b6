"""Releases of predictions, the delivery ledger and the written calendar."""

from __future__ import annotations

import tempfile

import pytest

from marginlake.plans import forecast_jobs, sales_jobs, stock_jobs
from marginlake.sources.files import Releases
from tests.sqlcheck import assert_same_rows


def test_releases_follow_the_months(spark, small_dir):
    target = tempfile.mkdtemp(prefix="releases-")
    found = forecast_jobs.served_predictions(spark, small_dir, target)
    rows = found.collect()
    months = sorted({r.release_month for r in rows})
    assert len(months) == 5 and len({(r.release_month, r.score_date, r.channel, r.category) for r in rows}) == len(rows)
    for month in months:
        release = [r for r in rows if r.release_month == month]
        assert len({r.model for r in release}) == 1 and {r.is_current for r in release} == {month == months[-1]}
        assert max(r.score_date for r in release).replace(day=1) == month
    last = {tuple(r[1:7]) for r in rows if r.is_current}
    published = forecast_jobs.publish_forecast(spark, small_dir).select(*forecast_jobs.SERVED_COLUMNS).collect()
    assert last == set(map(tuple, published)) == set(map(tuple, spark.table("served_predictions").collect()))
    folders = Releases(spark, target).folders()
    forecast_jobs.release_predictions(spark, small_dir, target)
    assert Releases(spark, target).folders() == folders


def test_a_release_without_rows_is_never_served(spark):
    releases = Releases(spark, tempfile.mkdtemp(prefix="releases-"))
    assert releases.publish("1", spark.range(3)) and not releases.publish("1", spark.range(5))
    with pytest.raises(ValueError):
        releases.publish("2", spark.range(0))
    assert list(releases.folders()) == ["1"] and releases.read().count() == 3


def test_every_record_is_in_the_ledger(spark, small_dir):
    assert_same_rows(sales_jobs.reconcile_deliveries(spark, small_dir), sales_jobs.DELIVERY_LEDGER_SQL, small_dir)


def test_calendar_is_written(spark, small_dir):
    target = tempfile.mkdtemp(prefix="calendar-")
    assert_same_rows(stock_jobs.build_calendar(spark, small_dir, target), stock_jobs.CALENDAR_SQL, small_dir)
    assert {"is_month_start", "is_month_end"} <= set(spark.read.parquet(target).columns)
