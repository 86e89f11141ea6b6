"""The forecasting job: features, chronological split, preparation, the six
demand models, their hold-out scores and the comparison of models."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlake.ml import features as FT
from marginlake.ml import models as MD
from marginlake.operators import demand
from marginlake.operators import forecast_eval as FE
from marginlake.plans.context import Shop
from marginlake.sources.files import replace_table

TOP_IMPORTANCES = 25


class ForecastRun:
    """One training run over a shop's daily demand; every model sees the same split."""

    def __init__(self, shop: Shop):
        self.shop = shop

    @cached_property
    def features(self) -> DataFrame:
        return self.shop.stored("forecast_features", FT.training_set(demand.forecast_base(self.shop.daily_demand)))

    @cached_property
    def split(self) -> DataFrame:
        return FT.temporal_split(self.features)

    @cached_property
    def rows(self) -> DataFrame:
        return FT.with_split(self.features, self.split)

    @cached_property
    def preparation(self) -> DataFrame:
        return FT.prepare_features(self.rows.filter(F.col("split") == "train"))

    @cached_property
    def design(self) -> FT.Design:
        return FT.Design(self.preparation)

    @cached_property
    def prepared(self) -> DataFrame:
        """Keys, target, split and design columns of every row, stored once."""
        d = self.design
        table = self.rows.select("sale_date", "channel", "category", F.col("units").cast("double").alias("units"),
                                 "split", *d.columns())
        return self.shop.stored("forecast_design", table)

    @property
    def train(self) -> DataFrame:
        return self.prepared.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.prepared.filter(F.col("split") == "test")

    def baseline(self) -> DataFrame:
        return MD.baseline_forecast(self.rows.filter(F.col("split") == "test"))

    def linear(self) -> DataFrame:
        return MD.linear_forecast(self.train, self.test, self.design.names)

    def ridge(self) -> DataFrame:
        return MD.ridge_forecast(self.train, self.test, self.design.names)

    @cached_property
    def forest(self) -> tuple[DataFrame, list[float]]:
        return MD.forest_forecast(self.train, self.test, self.design.names)

    @cached_property
    def boosted(self) -> tuple[DataFrame, list[float]]:
        return MD.boosted_forecast(self.train, self.test, self.design.names)

    @cached_property
    def network(self) -> tuple[DataFrame, list[tuple[int, float]]]:
        return MD.neural_forecast(self.train, self.test, self.design.names)

    @cached_property
    def all_scores(self) -> DataFrame:
        frames = [self.baseline(), self.linear(), self.ridge(), self.forest[0], self.boosted[0], self.network[0]]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return self.shop.stored("forecast_scores_run", out)

    @cached_property
    def metrics(self) -> DataFrame:
        scores = self.all_scores.withColumnRenamed("sale_date", "score_date")
        return FE.regression_metrics(FE.prediction_errors(scores))

    @property
    def loss_curve(self) -> DataFrame:
        schema = T.StructType([T.StructField("iteration", T.IntegerType()), T.StructField("loss", T.DoubleType())])
        return self.shop.spark.createDataFrame([(int(i), float(v)) for i, v in self.network[1]], schema)

    @property
    def feature_importance(self) -> DataFrame:
        """Top named importances of the winning model; no rows unless it is a tree ensemble."""
        winner = FE.best_model(self.metrics).first()["model"]
        trees = {"random_forest": "forest", "gradient_boosting": "boosted"}
        importances = getattr(self, trees[winner])[1] if winner in trees else []
        ranked = sorted(zip(self.design.names, importances), key=lambda p: (-p[1], p[0]))[:TOP_IMPORTANCES]
        schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
        return self.shop.spark.createDataFrame([(n, float(v)) for n, v in ranked], schema)


def _run(spark: SparkSession, path: str) -> ForecastRun:
    shop = Shop.of(spark, path)
    if not hasattr(shop, "_forecast_run"):
        shop._forecast_run = ForecastRun(shop)
    return shop._forecast_run


def forecast_training_set(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).features


def temporal_split(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).split


def prepare_features(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).preparation


def baseline_forecast(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).baseline()


def linear_forecast(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).linear()


def ridge_forecast(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).ridge()


def forest_forecast(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).forest[0]


def boosted_forecast(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).boosted[0]


def neural_forecast(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).network[0]


def loss_curve(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).loss_curve


def train_forecast_models(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).metrics


def feature_importance(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path).feature_importance


def write_training_outputs(spark: SparkSession, path: str, target: str) -> dict[str, int]:
    """Train all models and write their test predictions, metrics, loss curve and feature importances.

    Returns the rows of each table under ``target``.  Importances are written only when the
    best model is a tree ensemble.
    """
    run = _run(spark, path)
    outputs = {"predictions": run.all_scores, "metrics": run.metrics, "loss_curve": run.loss_curve,
               "feature_importance": run.feature_importance}
    return {name: replace_table(table, f"{target.rstrip('/')}/{name}")
            for name, table in outputs.items() if name != "feature_importance" or not table.isEmpty()}
