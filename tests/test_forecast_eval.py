"""Forecast evaluation: metric definitions on a hand-made run and against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from marginlake.operators import forecast_eval as FE
from marginlake.plans import forecast_jobs as FJ
from marginlake.sources.tables import RAW_SCHEMAS
from tests.sqlcheck import assert_same_rows


def _scores(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["forecast_scores"])


def test_metric_definitions_on_small_run(spark):
    day = dt.date(2025, 9, 1)
    rows = [(day + dt.timedelta(days=i), "Web", "Bath", "m", a, p)
            for i, (a, p) in enumerate([(0.0, 1.0), (2.0, 2.0), (4.0, 2.0), (10.0, 12.0)])]
    rows.append((day, "Web", "Bath", "m2", None, -3.0))  # a NULL actual and a negative prediction
    errors = FE.prediction_errors(_scores(spark, rows))
    m = {r.model: r for r in FE.regression_metrics(errors).collect()}["m"]
    assert m.rows == 4
    assert m.mae == pytest.approx(1.25)
    assert m.rmse == pytest.approx(1.5)
    assert m.mape_pct == pytest.approx(23.333333, rel=1e-6)
    assert m.wmape_pct == pytest.approx(31.25)
    assert m.r2 == pytest.approx(0.839286, rel=1e-5)
    assert m.bias_pct == pytest.approx(-6.25)
    clipped = errors.filter("model = 'm2'").first()
    assert clipped.prediction == 0.0 and clipped.error is None and clipped.abs_error is None


def test_best_model_tie_breaks(spark):
    metrics = spark.createDataFrame(
        [("b", 1.0, 0.5), ("a", 1.0, 0.5), ("c", 1.0, 0.4), ("d", None, None)], "model string, rmse double, mae double")
    assert FE.best_model(metrics).first().model == "c"


def test_leaderboard_needs_baseline(spark):
    day = dt.date(2025, 9, 1)
    s = FJ.Scores(_scores(spark, [(day, "Web", "Bath", "ridge", 1.0, 1.0)]))
    with pytest.raises(ValueError):
        FE.leaderboard(s.summary, s.metrics)


def test_metrics_match_sql(spark, medium_dir):
    assert_same_rows(FJ.regression_metrics(spark, medium_dir), FJ.REGRESSION_METRICS_SQL, medium_dir, rel=1e-7)
    assert_same_rows(FJ.best_model(spark, medium_dir), FJ.BEST_MODEL_SQL, medium_dir)
    assert_same_rows(FJ.segment_errors(spark, medium_dir), FJ.SEGMENT_ERRORS_SQL, medium_dir, rel=1e-7)


def test_published_rows_are_numbered_and_whole(spark, small_dir):
    rows = FJ.publish_forecast(spark, small_dir).orderBy("prediction_id").collect()
    best = FJ.best_model(spark, small_dir).first().model
    n = FJ.prediction_errors(spark, small_dir).filter(f"model = '{best}'").count()
    assert [r.prediction_id for r in rows] == list(range(1, n + 1))
    assert len({r.run_at for r in rows}) == 1
    keys = [(r.score_date, r.channel, r.category) for r in rows]
    assert keys == sorted(keys)


def test_summary_and_dates_match_sql(spark, medium_dir, odd_dir):
    for d in (medium_dir, odd_dir):
        assert_same_rows(FJ.model_error_summary(spark, d), FJ.MODEL_ERROR_SUMMARY_SQL, d, rel=1e-7)
        assert_same_rows(FJ.forecast_by_date(spark, d), FJ.FORECAST_BY_DATE_SQL, d, rel=1e-7)
