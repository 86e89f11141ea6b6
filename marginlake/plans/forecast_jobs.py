"""Forecast evaluation jobs over the hold-out scores of a model run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlake.operators import forecast_eval as FE
from marginlake.operators.reshape import stack_results
from marginlake.session import scratch_path
from marginlake.sources.files import Releases, read_available, replace_table
from marginlake.sources.tables import RAW_SCHEMAS, table_path

SERVED_COLUMNS = ("score_date", "channel", "category", "model", "actual", "prediction")

# The explorer's default selection.
EXPLORER_MODEL = "ridge"
EXPLORER_CHANNEL = "Marketplace Alpha"
EXPLORER_FIRST_DATE = "2025-10-01"
EXPLORER_LAST_DATE = "2025-11-30"


class Scores:
    """Scored rows of one run and the figures derived from them."""

    def __init__(self, scores: DataFrame):
        self.scores = scores
        self.errors = FE.prediction_errors(scores)
        self.metrics = FE.regression_metrics(self.errors)
        self.summary = FE.model_error_summary(self.errors)
        self.best = FE.best_model(self.metrics)

    @property
    def chosen(self) -> DataFrame:
        return FE.of_model(self.errors, self.best)


def _scores(spark: SparkSession, path: str) -> Scores:
    return Scores(read_available(spark, [table_path(path, "forecast_scores")], RAW_SCHEMAS["forecast_scores"]))


def read_score_files(spark: SparkSession, path: str) -> DataFrame:
    """Scores from the first existing of the run's candidate files."""
    candidates = [table_path(path, "forecast_scores_latest"), table_path(path, "forecast_scores")]
    return read_available(spark, candidates, RAW_SCHEMAS["forecast_scores"])


def prediction_errors(spark: SparkSession, path: str) -> DataFrame:
    return _scores(spark, path).errors


def regression_metrics(spark: SparkSession, path: str) -> DataFrame:
    return _scores(spark, path).metrics


def model_error_summary(spark: SparkSession, path: str) -> DataFrame:
    return _scores(spark, path).summary


def best_model(spark: SparkSession, path: str) -> DataFrame:
    return _scores(spark, path).best


def validate_forecast(spark: SparkSession, path: str) -> DataFrame:
    s = _scores(spark, path)
    return FE.leaderboard(s.summary, s.metrics)


def segment_errors(spark: SparkSession, path: str) -> DataFrame:
    return FE.segment_errors(_scores(spark, path).chosen)


def forecast_assessment(spark: SparkSession, path: str) -> DataFrame:
    return FE.assessment(_scores(spark, path).summary)


def forecast_by_date(spark: SparkSession, path: str) -> DataFrame:
    return FE.by_date(_scores(spark, path).chosen)


def forecast_vs_actual_long(spark: SparkSession, path: str) -> DataFrame:
    return FE.by_date_long(FE.by_date(_scores(spark, path).chosen))


def forecast_filter_domains(spark: SparkSession, path: str) -> DataFrame:
    return FE.filter_domains(_scores(spark, path).scores)


def filter_predictions(spark: SparkSession, path: str) -> DataFrame:
    return FE.filter_predictions(_scores(spark, path).errors, model=EXPLORER_MODEL, channel=EXPLORER_CHANNEL,
                                 first_date=EXPLORER_FIRST_DATE, last_date=EXPLORER_LAST_DATE)


def best_segments(spark: SparkSession, path: str) -> DataFrame:
    return FE.best_segments(FE.segment_errors(_scores(spark, path).chosen))


def latest_predictions(spark: SparkSession, path: str) -> DataFrame:
    return FE.latest(_scores(spark, path).chosen)


def publish_forecast(spark: SparkSession, path: str) -> DataFrame:
    """The rows the served prediction table is replaced with (see ``publish``)."""
    return FE.published_rows(_scores(spark, path).chosen)


def publish(spark: SparkSession, path: str, target: str) -> int:
    """Replace the served prediction table at ``target`` with the winner's rows.

    Read it with ``sources.files.current_table``.  A run that fails or has no rows leaves
    the previous table in place.
    """
    return replace_table(publish_forecast(spark, path), target)


def release_predictions(spark: SparkSession, path: str, target: str) -> Releases:
    """Publish a release of the winner's predictions for each month that has scores and none yet.

    A release holds all scores up to the end of its month; its winner is chosen on those
    alone.  The view ``served_predictions`` shows the latest release.
    """
    scores, releases = _scores(spark, path).scores, Releases(spark, target)
    month = F.trunc("score_date", "month")
    months = [r.month for r in scores.select(month.alias("month")).distinct().orderBy("month").collect() if r.month]
    for first_day in months:
        if str(first_day) not in releases.folders():
            known = Scores(scores.where(month <= F.lit(first_day)))
            releases.publish(str(first_day), FE.served_values(known.chosen).select(*SERVED_COLUMNS))
    if months:
        releases.read().createOrReplaceTempView("served_predictions")
    return releases


def served_predictions(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """All releases of the predictions, and which one is served now."""
    releases = release_predictions(spark, path, target or scratch_path(spark, "predictions"))
    folders = releases.folders()
    return stack_results([releases.read(name).select(
        F.lit(name).cast("date").alias("release_month"), *SERVED_COLUMNS, F.lit(name == max(folders)).alias("is_current"))
        for name in folders])


def write_validation_reports(spark: SparkSession, path: str, target: str) -> dict[str, int]:
    """Write the leaderboard and the winner's errors per channel and per category; returns the rows of each."""
    segments = segment_errors(spark, path)
    reports = {"leaderboard": validate_forecast(spark, path),
               "channel_errors": segments.where("segment_type = 'channel'"),
               "category_errors": segments.where("segment_type = 'category'")}
    return {name: replace_table(report, f"{target.rstrip('/')}/{name}") for name, report in reports.items()}


def forecast_measures(spark: SparkSession, path: str) -> DataFrame:
    return FE.forecast_measures(publish_forecast(spark, path))


# Reference SQL (DuckDB dialect) for tests of the forecast evaluation jobs.
PREDICTION_ERRORS_SQL = """
SELECT score_date, channel, category, model, actual,
  CASE WHEN prediction < 0 THEN 0.0 ELSE prediction END AS prediction,
  actual - CASE WHEN prediction < 0 THEN 0.0 ELSE prediction END AS error,
  abs(actual - CASE WHEN prediction < 0 THEN 0.0 ELSE prediction END) AS abs_error
FROM forecast_scores
"""

REGRESSION_METRICS_SQL = f"""
WITH e AS (SELECT * FROM ({PREDICTION_ERRORS_SQL}) x WHERE actual IS NOT NULL),
m AS (SELECT model, avg(actual) AS mean_a FROM e GROUP BY model)
SELECT e.model, count(*) AS rows, avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse,
  100 * avg(CASE WHEN actual <> 0 THEN abs_error / actual END) AS mape_pct,
  CASE WHEN sum(actual) = 0 THEN NULL ELSE 100 * sum(abs_error) / sum(actual) END AS wmape_pct,
  CASE WHEN sum((actual - mean_a) ^ 2) = 0 THEN NULL
       ELSE 1 - sum(error * error) / sum((actual - mean_a) ^ 2) END AS r2,
  CASE WHEN sum(actual) = 0 THEN NULL ELSE 100 * sum(error) / sum(actual) END AS bias_pct
FROM e JOIN m USING (model) GROUP BY e.model
"""

BEST_MODEL_SQL = f"""
SELECT model, rmse, mae FROM ({REGRESSION_METRICS_SQL}) r
ORDER BY rmse NULLS LAST, mae NULLS LAST, model LIMIT 1
"""

SEGMENT_ERRORS_SQL = f"""
WITH e AS (
  SELECT * FROM ({PREDICTION_ERRORS_SQL}) x
  WHERE actual IS NOT NULL AND model = (SELECT model FROM ({BEST_MODEL_SQL}) b)
), s AS (
  SELECT 'channel' AS segment_type, channel AS segment, * FROM e
  UNION ALL SELECT 'category', category, * FROM e
)
SELECT segment_type, segment, count(*) AS rows, sum(actual) AS actual_total, sum(prediction) AS predicted_total,
  avg(abs_error) AS mae, sum(abs_error) AS abs_error_total, sum(error) AS error_total,
  CASE WHEN sum(actual) = 0 THEN NULL ELSE 100 * sum(abs_error) / sum(actual) END AS wmape_pct,
  CASE WHEN sum(actual) = 0 THEN NULL ELSE 100 * sum(error) / sum(actual) END AS bias_pct
FROM s GROUP BY segment_type, segment
"""

MODEL_ERROR_SUMMARY_SQL = f"""
SELECT model, count(*) AS rows, sum(actual) AS actual_total, sum(prediction) AS predicted_total,
  CASE WHEN sum(actual) = 0 THEN NULL ELSE 100 * sum(abs_error) / sum(actual) END AS wmape_pct,
  CASE WHEN sum(actual) = 0 THEN NULL ELSE 100 * sum(error) / sum(actual) END AS bias_pct
FROM ({PREDICTION_ERRORS_SQL}) e WHERE actual IS NOT NULL GROUP BY model
"""

FORECAST_BY_DATE_SQL = f"""
SELECT score_date, sum(actual) AS actual_total, sum(prediction) AS predicted_total, avg(abs_error) AS mae
FROM ({PREDICTION_ERRORS_SQL}) e
WHERE actual IS NOT NULL AND model = (SELECT model FROM ({BEST_MODEL_SQL}) b)
GROUP BY score_date
"""

ASSESSMENT_SQL = f"""
SELECT model, actual_total, predicted_total,
  CASE WHEN actual_total = 0 OR abs(predicted_total - actual_total) < 0.03 * actual_total THEN 'aligned'
       WHEN predicted_total > actual_total THEN 'over' ELSE 'under' END AS total_label, wmape_pct,
  CASE WHEN wmape_pct IS NULL THEN 'unknown' WHEN wmape_pct < 35 THEN 'reasonable'
       WHEN wmape_pct < 55 THEN 'acceptable' ELSE 'caution' END AS quality_label, bias_pct,
  CASE WHEN bias_pct IS NULL THEN 'unknown' WHEN abs(bias_pct) < 3 THEN 'low'
       WHEN bias_pct > 0 THEN 'under' ELSE 'over' END AS bias_label
FROM ({MODEL_ERROR_SUMMARY_SQL}) s
"""

FORECAST_VS_ACTUAL_SQL = f"""
SELECT score_date, 'Actual' AS series, actual_total AS value FROM ({FORECAST_BY_DATE_SQL}) a
UNION ALL SELECT score_date, 'Predicted', predicted_total FROM ({FORECAST_BY_DATE_SQL}) p
"""

FILTER_DOMAINS_SQL = """
SELECT DISTINCT 'model' AS domain, model AS value FROM forecast_scores WHERE model IS NOT NULL
UNION ALL SELECT DISTINCT 'channel', channel FROM forecast_scores WHERE channel IS NOT NULL
UNION ALL SELECT DISTINCT 'category', category FROM forecast_scores WHERE category IS NOT NULL
UNION ALL SELECT 'first_date', strftime(min(score_date), '%Y-%m-%d') FROM forecast_scores
UNION ALL SELECT 'last_date', strftime(max(score_date), '%Y-%m-%d') FROM forecast_scores
"""

BEST_SEGMENTS_SQL = f"""
SELECT * FROM (
  SELECT segment_type, segment, wmape_pct,
    row_number() OVER (PARTITION BY segment_type ORDER BY wmape_pct NULLS LAST, segment) AS position
  FROM ({SEGMENT_ERRORS_SQL}) s) r
WHERE segment_type = 'channel' OR position <= 12
"""

LATEST_PREDICTIONS_SQL = f"""
SELECT * FROM ({PREDICTION_ERRORS_SQL}) e WHERE model = (SELECT model FROM ({BEST_MODEL_SQL}) b)
ORDER BY score_date DESC, channel, category LIMIT 100
"""

FORECAST_MEASURES_SQL = f"""
SELECT channel, avg(round(abs_error::VARCHAR::DECIMAL(38,17), 4)::DOUBLE) AS mean_abs_error,
  sum(round(actual::VARCHAR::DECIMAL(38,17), 4)::DOUBLE) AS actual_units,
  sum(round(prediction::VARCHAR::DECIMAL(38,17), 4)::DOUBLE) AS predicted_units,
  avg(round(error::VARCHAR::DECIMAL(38,17), 4)::DOUBLE) AS mean_error
FROM ({PREDICTION_ERRORS_SQL}) e WHERE model = (SELECT model FROM ({BEST_MODEL_SQL}) b) GROUP BY channel
"""
