"""Forecast evaluation: errors, accuracy metrics, the winning model and reports.

Metrics are plain aggregates over scored rows (sums of errors, squares and
actuals), so each model's or segment's figures come from one partial-then-final
aggregate, however many rows a run scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlake.functions.money import ratio
from marginlake.operators.ordering import assign_keys

SCORE_COLUMNS = ("score_date", "channel", "category", "model", "actual", "prediction", "error", "abs_error")

BASELINE_MODEL = "baseline_mean7"

# Label thresholds of the plain-language assessment (percent).
ALIGNED_TOTAL_SHARE = 0.03
REASONABLE_WMAPE = 35
ACCEPTABLE_WMAPE = 55
LOW_BIAS = 3


def prediction_errors(scores: DataFrame) -> DataFrame:
    """Clip negative predictions to 0 and add signed and absolute errors."""
    pred = F.when(F.col("prediction") < 0, F.lit(0.0)).otherwise(F.col("prediction"))
    df = scores.withColumn("prediction", pred)
    df = df.withColumn("error", F.col("actual") - F.col("prediction"))
    return df.withColumn("abs_error", F.abs("error")).select(*SCORE_COLUMNS)


def scored(errors: DataFrame) -> DataFrame:
    return errors.filter(F.col("actual").isNotNull())


def _pct(num: Column, den: Column) -> Column:
    return F.lit(100.0) * ratio(num, den)


def regression_metrics(errors: DataFrame) -> DataFrame:
    """MAE, RMSE, MAPE, WMAPE, R squared and bias per model.

    R squared is NULL when all actuals are equal.
    """
    df = scored(errors)
    n = F.count(F.lit(1))
    sum_a = F.sum("actual")
    ss_tot = n * F.var_pop("actual")
    ss_res = F.sum(F.col("error") * F.col("error"))
    nonzero = F.col("actual") != 0
    mape = F.avg(F.when(nonzero, F.col("abs_error") / F.col("actual")))
    return df.groupBy("model").agg(
        n.alias("rows"),
        F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        (F.lit(100.0) * mape).alias("mape_pct"),
        _pct(F.sum("abs_error"), sum_a).alias("wmape_pct"),
        (F.lit(1.0) - ratio(ss_res, ss_tot)).alias("r2"),
        _pct(F.sum("error"), sum_a).alias("bias_pct"),
    )


def model_error_summary(errors: DataFrame) -> DataFrame:
    return scored(errors).groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("actual").alias("actual_total"),
        F.sum("prediction").alias("predicted_total"),
        _pct(F.sum("abs_error"), F.sum("actual")).alias("wmape_pct"),
        _pct(F.sum("error"), F.sum("actual")).alias("bias_pct"),
    )


def _leader_order() -> list[Column]:
    return [F.col("rmse").asc_nulls_last(), F.col("mae").asc_nulls_last(), F.col("model").asc()]


def best_model(metrics: DataFrame) -> DataFrame:
    """The model with the lowest RMSE, then MAE, then name (one row per model in)."""
    best = metrics.agg(F.min(F.struct(
        F.col("rmse").isNull().alias("_no_rmse"), F.col("rmse"), F.col("mae").isNull().alias("_no_mae"),
        F.col("mae"), F.col("model"))).alias("b"))
    return best.select(F.col("b.model").alias("model"), F.col("b.rmse").alias("rmse"), F.col("b.mae").alias("mae"))


def of_model(errors: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of the chosen model (a one-row frame), as a scalar-subquery filter."""
    return errors.filter(F.col("model") == chosen.select("model").scalar())


def leaderboard(summary: DataFrame, metrics: DataFrame) -> DataFrame:
    """All models ranked, the first selected, with gains over the naive baseline.

    Raises when the baseline model has no scored rows.
    """
    df = summary.join(metrics.drop("rows", "wmape_pct", "bias_pct"), "model", "inner")
    if df.filter(F.col("model") == BASELINE_MODEL).isEmpty():
        raise ValueError(f"no scored rows for the baseline model {BASELINE_MODEL!r}")
    base = df.filter(F.col("model") == BASELINE_MODEL)
    b_rmse, b_mae = base.select("rmse").scalar(), base.select("mae").scalar()
    # One row per model: ranking them in a single ordered window is bounded by the model count.
    rank = F.row_number().over(Window.orderBy(*_leader_order())).cast("int")
    df = df.withColumn("rank", rank)
    return df.select(
        "model", "rank", F.when(F.col("rank") == 1, "selected").otherwise("comparison").alias("status"),
        "rows", "actual_total", "predicted_total", "mae", "rmse", "mape_pct", "wmape_pct", "r2", "bias_pct",
        _pct(b_rmse - F.col("rmse"), b_rmse).alias("rmse_gain_pct"),
        _pct(b_mae - F.col("mae"), b_mae).alias("mae_gain_pct"))


def segment_errors(chosen_errors: DataFrame) -> DataFrame:
    """Errors per channel and per category, worst mean absolute error first."""
    df = scored(chosen_errors)
    seg = df.select(F.explode(F.array(
        F.struct(F.lit("channel").alias("segment_type"), F.col("channel").alias("segment")),
        F.struct(F.lit("category").alias("segment_type"), F.col("category").alias("segment")))).alias("s"),
        "actual", "prediction", "error", "abs_error")
    out = seg.groupBy(F.col("s.segment_type").alias("segment_type"), F.col("s.segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("actual").alias("actual_total"),
        F.sum("prediction").alias("predicted_total"), F.avg("abs_error").alias("mae"),
        F.sum("abs_error").alias("abs_error_total"), F.sum("error").alias("error_total"))
    return out.withColumns({
        "wmape_pct": _pct(F.col("abs_error_total"), F.col("actual_total")),
        "bias_pct": _pct(F.col("error_total"), F.col("actual_total")),
    }).orderBy(F.desc("mae"))


def assessment(summary: DataFrame) -> DataFrame:
    a, p = F.col("actual_total"), F.col("predicted_total")
    total = (F.when((a == 0) | (F.abs(p - a) < F.lit(ALIGNED_TOTAL_SHARE) * a), "aligned")
             .when(p > a, "over").otherwise("under"))
    w = F.col("wmape_pct")
    quality = (F.when(w.isNull(), "unknown").when(w < REASONABLE_WMAPE, "reasonable")
               .when(w < ACCEPTABLE_WMAPE, "acceptable").otherwise("caution"))
    b = F.col("bias_pct")
    bias = (F.when(b.isNull(), "unknown").when(F.abs(b) < LOW_BIAS, "low")
            .when(b > 0, "under").otherwise("over"))
    return summary.select("model", "actual_total", "predicted_total", total.alias("total_label"), "wmape_pct",
                          quality.alias("quality_label"), "bias_pct", bias.alias("bias_label"))


def by_date(chosen_errors: DataFrame) -> DataFrame:
    return scored(chosen_errors).groupBy("score_date").agg(
        F.sum("actual").alias("actual_total"), F.sum("prediction").alias("predicted_total"),
        F.avg("abs_error").alias("mae"))


def by_date_long(per_date: DataFrame) -> DataFrame:
    return per_date.select("score_date", F.explode(F.array(
        F.struct(F.lit("Actual").alias("series"), F.col("actual_total").alias("value")),
        F.struct(F.lit("Predicted").alias("series"), F.col("predicted_total").alias("value")))).alias("p")
    ).select("score_date", "p.series", "p.value")


def filter_domains(scores: DataFrame) -> DataFrame:
    """Distinct models, channels and categories, plus the first and last score dates."""
    names = scores.select(F.explode(F.array(
        F.struct(F.lit("model").alias("domain"), F.col("model").alias("value")),
        F.struct(F.lit("channel").alias("domain"), F.col("channel").alias("value")),
        F.struct(F.lit("category").alias("domain"), F.col("category").alias("value")))).alias("d")
    ).select("d.domain", "d.value").filter(F.col("value").isNotNull()).distinct()
    dates = scores.agg(F.min("score_date").alias("first"), F.max("score_date").alias("last")).select(
        F.explode(F.array(
            F.struct(F.lit("first_date").alias("domain"), F.date_format("first", "yyyy-MM-dd").alias("value")),
            F.struct(F.lit("last_date").alias("domain"), F.date_format("last", "yyyy-MM-dd").alias("value")))
        ).alias("d")).select("d.domain", "d.value")
    return names.unionByName(dates)


def filter_predictions(errors: DataFrame, model: str | None = None, channel: str | None = None,
                       category: str | None = None, first_date: str | None = None,
                       last_date: str | None = None) -> DataFrame:
    """Scored rows matching every given parameter; an unset one does not filter."""
    df = errors
    for name, value in (("model", model), ("channel", channel), ("category", category)):
        if value is not None:
            df = df.filter(F.col(name) == F.lit(value))
    if first_date is not None:
        df = df.filter(F.col("score_date") >= F.to_date(F.lit(first_date)))
    if last_date is not None:
        df = df.filter(F.col("score_date") <= F.to_date(F.lit(last_date)))
    return df


def best_segments(segments: DataFrame, top_categories: int = 12) -> DataFrame:
    """All channels and the best categories by ascending WMAPE, numbered per type.

    Segments are already aggregated (one row per channel or category), so the
    per-type window is small.
    """
    w = Window.partitionBy("segment_type").orderBy(F.col("wmape_pct").asc_nulls_last(), "segment")
    df = segments.select("segment_type", "segment", "wmape_pct", F.row_number().over(w).cast("int").alias("position"))
    return df.filter((F.col("segment_type") == "channel") | (F.col("position") <= top_categories))


def latest(chosen_errors: DataFrame, n: int = 100) -> DataFrame:
    return chosen_errors.orderBy(F.desc("score_date"), "channel", "category").limit(n)


def served_values(chosen_errors: DataFrame) -> DataFrame:
    """The winner's rows with values of four decimals."""
    return chosen_errors.withColumns({
        c: F.round(F.col(c), 4).cast("decimal(18,4)") for c in ("actual", "prediction", "error", "abs_error")})


def published_rows(chosen_errors: DataFrame) -> DataFrame:
    """The winner's rows as served: 4-decimal values, ids by date, channel, category."""
    keyed = assign_keys(served_values(chosen_errors), ["score_date", "channel", "category"], "prediction_id")
    return keyed.select("prediction_id", "score_date", "channel", "category", "model", "actual", "prediction",
                        "error", "abs_error", F.localtimestamp().alias("run_at"))


def forecast_measures(published: DataFrame) -> DataFrame:
    has_actual = F.col("actual").isNotNull()
    return published.groupBy("channel").agg(
        F.avg(F.when(has_actual, F.col("abs_error").cast("double"))).alias("mean_abs_error"),
        F.sum("actual").cast("double").alias("actual_units"),
        F.sum("prediction").cast("double").alias("predicted_units"),
        F.avg(F.when(has_actual, F.col("error").cast("double"))).alias("mean_error"))
