"""Statistics operators: textbook examples and brute-force checks on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marginlake.operators import statistics as ST
from marginlake.plans import statistics_jobs as SJ
from marginlake.plans.context import Shop


def _groups(spark, groups: dict[str, list[float]]):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


def test_mann_whitney_example(spark):
    df = _groups(spark, {"a": [1, 2, 2, 5], "b": [2, 3, 6, 7, 8]})
    r = ST.mann_whitney(df, "v", "g", "a", "b", "a_vs_b").first()
    assert r.statistic == pytest.approx(3.0)
    assert r.p_value == pytest.approx(0.105364, abs=1e-6)
    assert (r.n_a, r.n_b, r.median_a, r.median_b) == (4, 5, 2.0, 6.0)
    assert r.verdict == "not_significant"


def test_kruskal_wallis_example(spark):
    df = _groups(spark, {"a": [1, 2, 2, 5], "b": [2, 3, 6, 7, 8], "c": [4, 9, 9]})
    r = ST.kruskal_wallis(df, "v", "g", "three").first()
    assert (r.groups, r.n) == (3, 12)
    assert r.statistic == pytest.approx(5.271649, abs=1e-6)
    assert r.p_value == pytest.approx(0.071660, abs=1e-6)


def test_all_ties_are_not_computable(spark):
    df = _groups(spark, {"a": [1, 1], "b": [1, 1, 1]})
    assert ST.kruskal_wallis(df, "v", "g", "t").first().verdict == "not_computable"
    assert ST.mann_whitney(df, "v", "g", "a", "b", "t").first().verdict == "not_computable"


def test_histogram_and_density_brute_force(spark):
    vals = [-5.0, -1.0, 0.0, 0.0, 2.5, 3.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "m double")
    hist = {r.bin: r.lines for r in ST.histogram(df, "m", 5).collect()}
    lo, hi, w = -5.0, 10.0, 3.0
    expect = {}
    for v in vals:
        b = min(int((v - lo) // w) + 1, 5)
        expect[b] = expect.get(b, 0) + 1
    assert hist == expect
    dens = {r.point: r.density for r in ST.density(df, "m", 11).collect()}
    arr = np.array(vals)
    h = arr.std(ddof=1) * len(arr) ** (-0.2)
    for i, x in enumerate(np.linspace(lo, hi, 11), start=1):
        exact = np.exp(-0.5 * ((x - arr) / h) ** 2).sum() / (len(arr) * h * math.sqrt(2 * math.pi))
        assert dens[i] == pytest.approx(exact, rel=1e-9)


def test_box_summary_brute_force(spark):
    vals = [0.1, 0.2, 0.2, 0.3, 0.4, 5.0, -3.0, 0.25]
    df = spark.createDataFrame([("x", v) for v in vals], "channel string, r double")
    r = ST.box_summary(df, "r", "channel").first()
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert r.low_whisker == min(v for v in vals if v >= lo)
    assert r.high_whisker == max(v for v in vals if v <= hi)
    assert r.outliers == sum(1 for v in vals if v < lo or v > hi)


def test_correlations_match_numpy(spark, small_dir):
    cells = {(r.var_x, r.var_y): r.correlation for r in SJ.correlation_matrix(spark, small_dir).collect()}
    assert len(cells) == 144
    rows = SJ._lines_with_shares(SJ.Shop(spark, small_dir)).select(*SJ.CORRELATION_VARIABLES).collect()
    data = np.array([[float(x) if x is not None else np.nan for x in r] for r in rows])
    data = data[np.isfinite(data).all(axis=1)]
    ref = np.corrcoef(data, rowvar=False)
    for i, x in enumerate(SJ.CORRELATION_VARIABLES):
        for j, y in enumerate(SJ.CORRELATION_VARIABLES):
            assert cells[(x, y)] == pytest.approx(ref[i, j], abs=1e-9)


def test_sample_is_repeatable_and_whole(spark, small_dir):
    a = {r.line_id for r in SJ.sample_sales_lines(spark, small_dir).select("line_id").collect()}
    valid = SJ.Shop(spark, small_dir).valid.count()
    assert len(a) == min(SJ.SAMPLE_SIZE, valid)
    small = {r.line_id for r in ST.sample_lines(SJ.Shop(spark, small_dir).valid, 100, 42).collect()}
    again = {r.line_id for r in ST.sample_lines(SJ.Shop(spark, small_dir).valid.repartition(3), 100, 42).collect()}
    assert small == again and len(small) == 100


def test_group_summary_stores_only_its_columns(spark, small_dir, monkeypatch):
    kept, stored = [], Shop.stored
    monkeypatch.setattr(Shop, "stored", lambda shop, name, df: kept.append(df.columns) or stored(shop, name, df))
    assert SJ.group_summary(spark, small_dir).count() > 0
    assert kept == [["channel", "margin_pct", "net_sales_amount", "margin_amount"]]
