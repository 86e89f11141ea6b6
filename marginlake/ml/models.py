"""Demand models fitted on the prepared design and scored on the test rows.

Least squares and ridge solve the normal equations: the Gram matrix X'X and
X'y come from one distributed aggregate (size p x p, p the number of design
columns, whatever the number of rows) and are solved with numpy; scoring is a
Spark column expression.  Trees use Spark ML, and the network is trained by
tasks that exchange their weights.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlake.functions.cross_products import cross_products
from marginlake.ml.network import Training, fit_network, predict

KEYS = ("sale_date", "channel", "category")
SEED = 42


def _scored(test: DataFrame, model: str, prediction: Column) -> DataFrame:
    return test.select(*KEYS, F.lit(model).alias("model"), F.col("units").alias("actual"),
                       prediction.alias("prediction"))


def gram(train: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """[1, x] Gram matrix, [1, x]'y and n over the train rows."""
    full = cross_products(train, [F.lit(1.0), *[F.col(f"`{c}`") for c in names], F.col("units")])
    return full[:-1, :-1], full[:-1, -1], full[0, 0]


def _linear_prediction(coef: np.ndarray, names: list[str]) -> Column:
    expr = F.lit(float(coef[0]))
    for c, name in zip(coef[1:], names):
        expr = expr + F.lit(float(c)) * F.col(f"`{name}`")
    return expr


def linear_forecast(train: DataFrame, test: DataFrame, names: list[str]) -> DataFrame:
    """Ordinary least squares with intercept (a minimum-norm solution when
    indicators make the design rank-deficient)."""
    g, b, _ = gram(train, names)
    coef = np.linalg.lstsq(g, b, rcond=None)[0]
    return _scored(test, "linear", _linear_prediction(coef, names))


def ridge_forecast(train: DataFrame, test: DataFrame, names: list[str], penalty: float = 1.0) -> DataFrame:
    """Least squares plus penalty * ||w||^2, the intercept not penalised."""
    g, b, _ = gram(train, names)
    reg = g + penalty * np.diag([0.0] + [1.0] * len(names))
    coef = np.linalg.solve(reg, b)
    return _scored(test, "ridge", _linear_prediction(coef, names))


def baseline_forecast(test_rows: DataFrame) -> DataFrame:
    return test_rows.select(*KEYS, F.lit("baseline_mean7").alias("model"),
                            F.col("units").cast("double").alias("actual"),
                            F.col("baseline").cast("double").alias("prediction"))


def _vectors(df: DataFrame, names: list[str]) -> DataFrame:
    safe = [f"_f{i}" for i in range(len(names))]
    renamed = df.select(*KEYS, "units", *[F.col(f"`{n}`").alias(s) for n, s in zip(names, safe)])
    return VectorAssembler(inputCols=safe, outputCol="features").transform(renamed)


def forest_forecast(train: DataFrame, test: DataFrame, names: list[str], trees: int = 120,
                    max_depth: int = 10) -> tuple[DataFrame, list[float]]:
    model = RandomForestRegressor(numTrees=trees, minInstancesPerNode=3, featureSubsetStrategy="all",
                                  maxDepth=max_depth, seed=SEED, labelCol="units").fit(_vectors(train, names))
    scored = model.transform(_vectors(test, names))
    return _scored(scored, "random_forest", F.col("prediction")), list(model.featureImportances.toArray())


def boosted_forecast(train: DataFrame, test: DataFrame, names: list[str]) -> tuple[DataFrame, list[float]]:
    model = GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.1, lossType="squared", seed=SEED,
                         labelCol="units").fit(_vectors(train, names))
    scored = model.transform(_vectors(test, names))
    return _scored(scored, "gradient_boosting", F.col("prediction")), list(model.featureImportances.toArray())


def neural_forecast(train: DataFrame, test: DataFrame, names: list[str],
                    settings: Training = Training()) -> tuple[DataFrame, list[tuple[int, float]]]:
    """Feed-forward network; returns the test scores and the loss after each iteration."""
    weights, curve = fit_network(train, names, "units", list(KEYS), settings)
    return _scored(predict(test, names, weights), "neural_net", F.col("prediction")), list(enumerate(curve, 1))
