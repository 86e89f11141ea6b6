"""Line-level statistics of margins: samples, cost shares, group summaries,
outliers, correlations, rank tests, regression, histogram and density.

Ranks, medians and quartiles come from per-value counts and their running
totals (``marginlake.operators.ordering``), never from a group gathered into
one task: a channel holding a third of all lines costs one row per distinct
margin ratio.  Sums of squares and cross products are plain aggregates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlake.functions.cross_products import complete_rows, cross_products
from marginlake.functions.distributions import chi2_tail, two_sided_normal
from marginlake.functions.money import ratio
from marginlake.operators.ordering import exact_quantiles, join_groups, value_counts_with_offsets

SIGNIFICANCE = 0.05
KERNEL_REACH = 39.0
FENCE = 1.5


def _verdict(p: Column, alpha: float = SIGNIFICANCE) -> Column:
    return (F.when(p.isNull(), "not_computable").when(p < alpha, "significant")
            .otherwise("not_significant"))


def significance(tests: DataFrame, alpha: float = SIGNIFICANCE, p_value: str = "p_value") -> DataFrame:
    """Label test results: missing p 'not_computable', p < alpha 'significant', else 'not_significant'."""
    return tests.withColumn("verdict", _verdict(F.col(p_value), alpha))


def sample_lines(valid: DataFrame, n: int, seed: int) -> DataFrame:
    """n lines without replacement, each equally likely: the n smallest seeded
    hashes of line_id.  The hash depends only on the line and the seed, so the
    sample does not depend on partitioning; the top-n runs as a bounded heap per
    task."""
    key = F.xxhash64(F.col("line_id"), F.lit(seed))
    return valid.orderBy(key, "line_id").limit(n)


SHARE_COLUMNS = ("commission_share", "shipping_share", "product_cost_share", "discount_share", "margin_ratio")


def with_cost_shares(clean: DataFrame) -> DataFrame:
    """Clean lines with their cost shares added (doubles, NULL when the
    denominator is 0 or the result is not finite); no join needed."""
    return clean.withColumns({
        "commission_share": ratio("commission_amount", "net_sales_amount"),
        "shipping_share": ratio("allocated_shipping_cost", "net_sales_amount"),
        "product_cost_share": ratio("product_cost_amount", "net_sales_amount"),
        "discount_share": ratio("discount_amount", "gross_amount"),
        "margin_ratio": F.col("margin_pct").cast("double"),
    })


def cost_shares(clean: DataFrame) -> DataFrame:
    return with_cost_shares(clean).select("line_id", *SHARE_COLUMNS)


def group_summary(lines: DataFrame, group: str, metrics: dict[str, str]) -> DataFrame:
    """count, mean, median, sample std, min, max per group for each metric.

    The lines are unpivoted to (group, metric, value); moments are one
    aggregate and medians come from ``exact_quantiles`` by (group, metric)."""
    long = (lines.select(F.col(group).alias("_g"), *[F.col(c).cast("double").alias(m) for m, c in metrics.items()])
            .unpivot(["_g"], list(metrics), "_metric", "_value").filter(F.col("_value").isNotNull()))
    moments = long.groupBy("_g", "_metric").agg(
        F.count(F.lit(1)).alias("count"), F.avg("_value").alias("mean"), F.stddev_samp("_value").alias("std"),
        F.min("_value").alias("min"), F.max("_value").alias("max"))
    medians = exact_quantiles(long, "_value", {"median": 0.5}, by=["_g", "_metric"])
    stats = moments.join(medians, ["_g", "_metric"], "left")
    aggs = []
    for m in metrics:
        for s in ("count", "mean", "median", "std", "min", "max"):
            aggs.append(F.max(F.when(F.col("_metric") == m, F.col(s))).alias(f"{m}_{s}"))
    out = stats.groupBy(F.col("_g").alias(group)).agg(*aggs)
    return out.withColumns({f"{m}_count": F.coalesce(F.col(f"{m}_count"), F.lit(0)).cast("long") for m in metrics})


def quartile_fences(values: DataFrame, value: str) -> DataFrame:
    """One row: q1, q3 and the 1.5 IQR fences of a column over all rows."""
    q = exact_quantiles(values, value, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "q3", (F.col("q1") - FENCE * iqr).alias("low_fence"),
                    (F.col("q3") + FENCE * iqr).alias("high_fence"))


def margin_outliers(facts: DataFrame, *also: str) -> DataFrame:
    """Each line's margin ratio, whether it is outside the fences, and the columns named in ``also``."""
    ratios = facts.select("line_id", *also, F.col("margin_pct").cast("double").alias("margin_pct"))
    fences = quartile_fences(ratios.filter(F.col("margin_pct").isNotNull()), "margin_pct")
    lo, hi = fences.select("low_fence").scalar(), fences.select("high_fence").scalar()
    outside = (F.col("margin_pct") < lo) | (F.col("margin_pct") > hi)
    return ratios.withColumn("is_outlier", F.coalesce(outside, F.lit(False)))


def outlier_summary(outliers_named: DataFrame) -> DataFrame:
    df = outliers_named.groupBy(F.col("channel_name").alias("channel")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_outlier").alias("outliers"),
        F.avg("margin_pct").alias("mean_margin_pct"))
    return df.withColumn("outlier_share", ratio("outliers", "lines"))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def correlation_matrix(df: DataFrame, variables: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where all variables are finite.

    Two passes: the means (one row), then the cross products of the centred values.
    A constant variable gives NULL correlations; 1 stays on the diagonal of the others."""
    data = complete_rows(df, variables)
    means = data.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(v).alias(v) for v in variables]).first()
    s = cross_products(data, [F.col(v) - F.lit(means[v] or 0.0) for v in variables])

    def corr(i: int, j: int) -> float | None:
        if means["_n"] < 2 or s[i, i] <= 0 or s[j, j] <= 0:
            return None
        return 1.0 if i == j else float(s[i, j] / math.sqrt(s[i, i] * s[j, j]))

    rows = [(x, y, corr(i, j)) for i, x in enumerate(variables) for j, y in enumerate(variables)]
    return df.sparkSession.createDataFrame(rows, "var_x string, var_y string, correlation double")


def _midranks(values: DataFrame, value: str, group: str) -> DataFrame:
    """Per (value, group): count and the mid-rank of the value over all groups,
    plus the tie size of the value."""
    counts = values.groupBy(value, group).agg(F.count(F.lit(1)).alias("n_g"))
    ranked = value_counts_with_offsets(values, value)
    ranked = ranked.select(value, "cnt", (F.col("before") + (F.col("cnt") + 1) / 2.0).alias("midrank"))
    return counts.join(ranked, value, "inner")


def mann_whitney(values: DataFrame, value: str, group: str, a: str, b: str, comparison: str) -> DataFrame:
    """Two-sided Mann-Whitney U test with tie and continuity corrections (normal approximation)."""
    vals = values.filter(F.col(value).isNotNull() & F.col(group).isin(a, b)).select(value, group)
    ranks = _midranks(vals, value, group)
    sums = ranks.agg(
        F.sum(F.when(F.col(group) == a, F.col("n_g"))).alias("n_a"),
        F.sum(F.when(F.col(group) == b, F.col("n_g"))).alias("n_b"),
        F.sum(F.when(F.col(group) == a, F.col("midrank") * F.col("n_g"))).alias("r_a"),
        (F.min(value) < F.max(value)).alias("varied"))
    ties = ranks.select(value, "cnt").distinct().agg(
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("t"))
    med = exact_quantiles(vals, value, {"m": 0.5}, by=[group])
    med_a = med.filter(F.col(group) == a).select("m").scalar()
    med_b = med.filter(F.col(group) == b).select("m").scalar()
    n_a, n_b = F.coalesce(F.col("n_a"), F.lit(0)).cast("double"), F.coalesce(F.col("n_b"), F.lit(0)).cast("double")
    n = n_a + n_b
    u = F.col("r_a") - n_a * (n_a + 1) / 2
    t = ties.select("t").scalar()
    sigma2 = n_a * n_b / 12 * (n + 1 - F.try_divide(t, n * (n - 1)))
    z = F.try_divide(F.abs(u - n_a * n_b / 2) - 0.5, F.sqrt(sigma2))
    p = F.when(F.col("varied") & (sigma2 > 0), two_sided_normal(z))
    out = sums.select(F.lit(comparison).alias("comparison"), n_a.cast("long").alias("n_a"),
                      n_b.cast("long").alias("n_b"), med_a.alias("median_a"), med_b.alias("median_b"),
                      u.alias("statistic"), p.alias("p_value"))
    return out.withColumn("verdict", _verdict(F.col("p_value")))


def kruskal_wallis(values: DataFrame, value: str, group: str, comparison: str) -> DataFrame:
    """Kruskal-Wallis H test with tie correction; p from the chi-squared tail."""
    vals = values.filter(F.col(value).isNotNull()).select(value, group)
    ranks = _midranks(vals, value, group)
    per_group = ranks.groupBy(group).agg(F.sum(F.col("midrank") * F.col("n_g")).alias("r"),
                                         F.sum("n_g").alias("n_i"))
    totals = per_group.agg(F.count(F.lit(1)).alias("k"), F.sum("n_i").alias("n"),
                           F.sum(F.col("r") * F.col("r") / F.col("n_i")).alias("s"))
    t = ranks.select(value, "cnt").distinct().agg(
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("t")).select("t").scalar()
    n = F.col("n").cast("double")
    correction = 1 - F.try_divide(t, F.pow(n, 3) - n)
    varied = vals.agg((F.min(value) < F.max(value)).alias("v")).select("v").scalar()
    h = F.when(varied & (correction > 0), F.try_divide(12 / (n * (n + 1)) * F.col("s") - 3 * (n + 1), correction))
    out = totals.select(F.lit(comparison).alias("comparison"), F.col("k").cast("int").alias("groups"),
                        F.col("n").cast("long").alias("n"), h.alias("statistic"))
    out = out.withColumn("p_value", F.when(F.col("statistic").isNotNull(),
                                           chi2_tail(F.col("statistic"), (F.col("groups") - 1).cast("double"))))
    return out.withColumn("verdict", _verdict(F.col("p_value")))


def histogram(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width bins between the minimum and maximum; the maximum falls in the last bin."""
    v = values.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    span = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    w = (hi - lo) / bins
    b = F.when(w == 0, F.lit(1)).otherwise(F.least(F.floor((F.col("v") - lo) / w) + 1, F.lit(bins))).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("bin", (lo + (F.col("bin") - 1) * w).alias("bin_start"),
                         F.when(w == 0, hi).otherwise(lo + F.col("bin") * w).alias("bin_end"), "lines")


def density(values: DataFrame, value: str, points: int) -> DataFrame:
    """Gaussian kernel density at evenly spaced points, bandwidth s * n^(-1/5).

    Repeated values are counted first (map-side).  Each partition then adds, for every point,
    the kernels of the values within ``KERNEL_REACH`` bandwidths; beyond that a kernel is zero
    in double precision, so nothing is lost.  The bandwidth shrinks as values are added, and
    with it the number of points that a value reaches."""
    v = values.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"),
                  F.max("v").alias("hi")).first()
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    grid = np.linspace(lo, hi, points) if n else np.array([])
    h = s * n ** (-0.2) if s is not None and n else 0.0
    weighted = v.groupBy("v").agg(F.count(F.lit(1)).alias("w"))

    def partial_sums(batches):
        acc = np.zeros(len(grid))
        for pdf in batches if h > 0 else ():
            pdf = pdf.sort_values("v")
            vals, wts = pdf["v"].to_numpy(), pdf["w"].to_numpy(dtype=float)
            starts, ends = (np.searchsorted(vals, grid + side * KERNEL_REACH * h) for side in (-1, 1))
            for i in np.flatnonzero(starts < ends):
                z = (vals[starts[i]:ends[i]] - grid[i]) / h
                acc[i] += np.exp(-0.5 * z * z) @ wts[starts[i]:ends[i]]
        yield pd.DataFrame({"point": np.arange(1, len(grid) + 1, dtype="int32"), "partial": acc})

    sums = weighted.mapInPandas(partial_sums, "point int, partial double").groupBy("point").agg(
        F.sum("partial").alias("total"))
    scale = 1.0 / (n * h * math.sqrt(2 * math.pi)) if h > 0 else None
    x = F.element_at(F.array(*[F.lit(float(g)) for g in grid]), F.col("point")) if len(grid) else F.lit(None)
    dens = (F.col("total") * F.lit(scale)) if scale is not None else F.lit(None).cast("double")
    return sums.select("point", x.alias("x"), dens.alias("density"))


def box_summary(values: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group."""
    vals = values.filter(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("v"))
    q = exact_quantiles(vals, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=[group])
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"_lo": F.col("q1") - FENCE * iqr, "_hi": F.col("q3") + FENCE * iqr})
    joined = join_groups(vals, q, [group])
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    w = joined.groupBy(group).agg(F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("low_whisker"),
                                  F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("high_whisker"),
                                  F.count_if(~inside).alias("outliers"))
    return q.join(w, group, "inner").select(group, "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")
