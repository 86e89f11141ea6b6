"""Forecast features, split and the least-squares models against numpy brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlake.ml import models as MD
from marginlake.ml.network import Training, Weights, fit_network, predict
from marginlake.plans import training_jobs as TJ
from marginlake.sources.files import current_table


def test_split_takes_first_eighty_percent_of_dates(spark, small_dir):
    split = TJ.temporal_split(spark, small_dir).orderBy("sale_date").collect()
    n = len(split)
    k = max(1, math.floor(n * (1 - 0.2)))
    assert [r.split for r in split] == ["train"] * k + ["test"] * (n - k)


def test_features_are_complete_and_causal(spark, small_dir):
    feats = TJ.forecast_training_set(spark, small_dir)
    assert feats.filter(F.col("lag_30").isNull() | F.col("roll_mean_30").isNull()).count() == 0
    row = feats.orderBy("channel", "category", "sale_date").first()
    series = (TJ.Shop.of(spark, small_dir).daily_demand
              .filter((F.col("channel") == row.channel) & (F.col("category") == row.category))
              .orderBy("sale_date").collect())
    pos = [r.sale_date for r in series].index(row.sale_date)
    assert row.lag_1 == series[pos - 1].units and row.lag_30 == series[pos - 30].units
    prev7 = [r.units for r in series[pos - 7:pos]]
    assert row.roll_mean_7 == pytest.approx(sum(prev7) / 7)


def test_linear_and_ridge_match_numpy(spark, small_dir):
    run = TJ._run(spark, small_dir)
    names = run.design.names
    train = run.train.toPandas()
    test = run.test.toPandas().sort_values(["sale_date", "channel", "category"])
    x = np.column_stack([np.ones(len(train)), train[names].to_numpy(dtype=float)])
    y = train["units"].to_numpy(dtype=float)
    xt = np.column_stack([np.ones(len(test)), test[names].to_numpy(dtype=float)])
    ols = xt @ np.linalg.lstsq(x, y, rcond=None)[0]
    pen = np.diag([0.0] + [1.0] * len(names))
    ridge = xt @ np.linalg.solve(x.T @ x + pen, x.T @ y)
    got_l = MD.linear_forecast(run.train, run.test, names).orderBy("sale_date", "channel", "category").toPandas()
    got_r = MD.ridge_forecast(run.train, run.test, names).orderBy("sale_date", "channel", "category").toPandas()
    assert np.allclose(got_l["prediction"], ols, rtol=1e-7, atol=1e-7)
    assert np.allclose(got_r["prediction"], ridge, rtol=1e-7, atol=1e-7)


def test_preparation_uses_train_rows_only(spark, small_dir):
    run = TJ._run(spark, small_dir)
    prep = {r.feature: r for r in TJ.prepare_features(spark, small_dir).filter("kind = 'numeric'").collect()}
    train = run.rows.filter("split = 'train'").select("lag_1").toPandas()["lag_1"].astype(float)
    assert prep["lag_1"].median == pytest.approx(float(np.median(train)))
    assert prep["lag_1"].scale == pytest.approx(float(train.std(ddof=0)))


def test_training_outputs_are_written(spark, small_dir, tmp_path):
    written = TJ.write_training_outputs(spark, small_dir, str(tmp_path))
    predictions = current_table(spark, str(tmp_path / "predictions"))
    metrics = {r.model: r for r in current_table(spark, str(tmp_path / "metrics")).collect()}
    assert written["metrics"] == 6 and written["predictions"] == predictions.count() and written["loss_curve"] > 1
    assert {r.model: r["count"] for r in predictions.groupBy("model").count().collect()} == \
        {model: r.rows for model, r in metrics.items()}
    errors = predictions.selectExpr("model", "abs(actual - greatest(prediction, 0)) AS e").groupBy("model").avg("e")
    assert all(metrics[r.model].mae == pytest.approx(r["avg(e)"]) for r in errors.collect())
    best = min(metrics.values(), key=lambda r: r.rmse).model
    assert ("feature_importance" in written) == (best in ("random_forest", "gradient_boosting"))


def test_network_gradient_equals_differences():
    rng = np.random.default_rng(1)
    weights, x, y = Weights.random([3, 4, 2, 1], 5), rng.normal(size=(20, 3)), rng.normal(size=20)
    weights.flat += 0.1 * rng.normal(size=len(weights.flat))
    loss = lambda flat: (np.mean((Weights(weights.sizes, flat).outputs(x)[-1][:, 0] - y) ** 2)
                         + 0.01 * sum((m ** 2).sum() for m, _ in Weights(weights.sizes, flat).layers))
    steps = np.eye(len(weights.flat)) * 1e-6
    slopes = [(loss(weights.flat + s) - loss(weights.flat - s)) / 2e-6 for s in steps]
    assert np.allclose(weights.gradient(x, y, 0.01), slopes, atol=1e-5)


@pytest.mark.parametrize("rows_per_task", [250, 10_000])
def test_network_learns_a_curve_in_one_or_many_tasks(spark, rows_per_task):
    table = spark.range(1000).selectExpr("id", "pmod(id * 37, 100) / 50 - 1 AS `a.b`", "pmod(id * 11, 7) / 7 AS c").selectExpr(
        "*", "abs(`a.b`) * 4 + c AS y")
    settings = Training(hidden=(16, 8), learning_rate=0.01, batch=16, max_epochs=12, rows_per_task=rows_per_task)
    weights, curve = fit_network(table, ["a.b", "c"], "y", ["id"], settings)
    error, spread = predict(table, ["a.b", "c"], weights).selectExpr("avg(pow(y - prediction, 2))", "var_pop(y)").first()
    assert len(curve) == 12 and all(0 <= loss < float("inf") for loss in curve)
    assert error == pytest.approx(min(curve), rel=0.5) and error < 0.05 * spread


def test_network_without_rows(spark):
    empty = spark.createDataFrame([], "id long, x double, y double")
    weights, curve = fit_network(empty, ["x"], "y", ["id"])
    assert curve == [] and predict(empty, ["x"], weights).count() == 0


def test_tree_forecasts_find_steps(spark):
    table = spark.range(600).selectExpr(
        "date_add(DATE '2025-01-01', CAST(id AS INT)) AS sale_date", "'web' AS channel", "'toys' AS category",
        "CAST(id % 10 AS DOUBLE) AS `day.no`", "CAST(id % 7 AS DOUBLE) AS noise").withColumn(
        "units", F.when(F.col("`day.no`") < 5, 2.0).otherwise(12.0))
    train, test = table.where("sale_date < '2026-06-01'"), table.where("sale_date >= '2026-06-01'")
    for scores, importances in (MD.forest_forecast(train, test, ["day.no", "noise"], trees=5),
                                MD.boosted_forecast(train, test, ["day.no", "noise"])):
        found = scores.collect()
        assert len(found) == test.count() > 0 and importances[0] > 0.99
        assert all(r.prediction == pytest.approx(r.actual, abs=0.01) for r in found)


def test_baseline_is_the_mean_of_the_seven_days_before(spark, small_dir):
    series = defaultdict(list)
    for r in TJ.Shop.of(spark, small_dir).daily_demand.orderBy("sale_date").collect():
        series[r.channel, r.category].append((r.sale_date, r.units))
    found = TJ.baseline_forecast(spark, small_dir).collect()
    assert found
    for r in found:
        days = series[r.channel, r.category]
        at = days.index((r.sale_date, r.actual))
        assert r.prediction == pytest.approx(sum(units for _, units in days[at - 7:at]) / 7)


def test_importances_belong_to_the_best_model(spark, small_dir):
    run = TJ._run(spark, small_dir)
    best = min(run.metrics.collect(), key=lambda r: r.rmse).model
    trees = {"random_forest": run.forest[1], "gradient_boosting": run.boosted[1]}
    expected = sorted(zip(run.design.names, trees.get(best, [])), key=lambda p: (-p[1], p[0]))[:25]
    assert [tuple(r) for r in TJ.feature_importance(spark, small_dir).collect()] == expected
