"""Quantiles by selection equal those of the sorted values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marginlake.operators.column_values import column_sums, counts_near_column_quantiles
from marginlake.operators.ordering import counts_near_quantiles, exact_quantiles
from marginlake.operators.quality import numeric_profile

QUARTILES = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.75, "e": 0.999, "f": 1.0}


def test_quantiles_match_sorted_values(spark):
    rng = np.random.default_rng(1)
    # Made-up groups: many distinct values, one hot value, few rows, a single row, and none but NULLs.
    groups = {"wide": rng.normal(size=40_000), "hot": np.where(rng.random(30_000) < 0.7, 5.0, rng.integers(0, 9, 30_000)),
              "few": np.array([3.0, 1.0, 2.0]), "one": np.array([7.0]), "skewed": np.exp(4 * rng.normal(size=20_001))}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("few", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    found = {r.g: r for r in exact_quantiles(df, "v", QUARTILES, ["g"]).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        np.testing.assert_allclose([found[g][n] for n in QUARTILES], np.quantile(values, list(QUARTILES.values())), rtol=1e-12)
    whole = exact_quantiles(df, "v", {"m": 0.5}).first().m
    assert np.isclose(whole, np.median(np.concatenate(list(groups.values()))), rtol=1e-12)
    assert exact_quantiles(df.where("false"), "v", {"m": 0.5}).count() == 0


def test_only_values_near_quantiles_are_ordered(spark):
    df = spark.range(200_000).select(F.hash("id").alias("v"), F.lit(0).alias("g"))
    near = counts_near_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"])
    assert near.agg(F.sum("cnt")).first()[0] == 200_000 and near.count() < 2_000


def test_column_profile_orders_only_values_near_quartiles(spark):
    rng = np.random.default_rng(2)
    # Made-up columns: wide, with one hot value, large ids that lie close together, and one of NULLs.
    columns = {"wide": rng.normal(scale=1e6, size=60_000).astype(int), "hot": np.where(rng.random(60_000) < 0.7, 0, -3),
               "near": 9_500_000_000 + rng.permutation(60_000)}
    rows = list(zip(*(c.tolist() for c in columns.values())))
    df = spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in columns)).withColumn("none", F.lit(None).cast("int"))
    found = {r.column_name: r for r in numeric_profile(df.repartition(5)).collect()}
    for name, v in columns.items():
        r = found[name]
        expected = [len(v), v.mean(), v.std(ddof=1), *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]), 0, (v == 0).sum(), (v < 0).sum()]
        np.testing.assert_allclose(list(r)[1:], expected, rtol=1e-12)
    assert list(found["none"])[1:] == [0, *[None] * 7, 60_000, 0, 0]
    wide = df.select("wide")
    near = counts_near_column_quantiles(wide, ["wide"], column_sums(wide, ["wide"]), [0.25, 0.5, 0.75])
    assert near.agg(F.sum("cnt")).first()[0] == 60_000 and near.where("NOT _between").count() < 1_500
