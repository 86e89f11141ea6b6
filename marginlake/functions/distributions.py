"""Tail probabilities of the normal and chi-squared distributions as Spark column
functions (Arrow-batched pandas UDFs; applied to one-row test results).

The functions are built inside factories so that they travel to the Python
workers by value and need no installed copy of this package there.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _make_chi2_upper_tail():
    eps, tiny = 1e-15, 1e-300

    def lower_series(a: float, x: float) -> float:
        # Regularized lower incomplete gamma P(a, x) by its power series (x < a + 1).
        term = total = 1.0 / a
        n = a
        for _ in range(10000):
            n += 1.0
            term *= x / n
            total += term
            if abs(term) < abs(total) * eps:
                break
        return total * math.exp(-x + a * math.log(x) - math.lgamma(a))

    def upper_fraction(a: float, x: float) -> float:
        # Regularized upper incomplete gamma Q(a, x) by its continued fraction (x >= a + 1).
        b = x + 1.0 - a
        c = 1.0 / tiny
        d = 1.0 / b
        h = d
        for i in range(1, 10000):
            an = -i * (i - a)
            b += 2.0
            d = an * d + b
            d = tiny if abs(d) < tiny else d
            c = b + an / c
            c = tiny if abs(c) < tiny else c
            d = 1.0 / d
            step = d * c
            h *= step
            if abs(step - 1.0) < eps:
                break
        return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h

    def chi2_upper_tail(stat: float, dof: float) -> float | None:
        """P(X >= stat) for X chi-squared with ``dof`` degrees of freedom."""
        if stat is None or dof is None or math.isnan(stat) or dof <= 0:
            return None
        if stat <= 0:
            return 1.0
        a, x = dof / 2.0, stat / 2.0
        return 1.0 - lower_series(a, x) if x < a + 1.0 else upper_fraction(a, x)

    return chi2_upper_tail


chi2_upper_tail = _make_chi2_upper_tail()


def _normal_udf():
    def two_sided(z: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(v) else min(1.0, math.erfc(abs(v) / math.sqrt(2.0))) for v in z],
                         dtype="float64")
    return pandas_udf(two_sided, DoubleType())


def _chi2_udf():
    tail_of = _make_chi2_upper_tail()

    def tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(s) or pd.isna(k) else tail_of(float(s), float(k))
                          for s, k in zip(stat, dof)], dtype="float64")
    return pandas_udf(tail, DoubleType())


def two_sided_normal(z: Column) -> Column:
    """min(1, erfc(|z| / sqrt 2)): the two-sided normal tail beyond |z|."""
    return _normal_udf()(z)


def chi2_tail(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-squared distribution with ``dof`` degrees of freedom."""
    return _chi2_udf()(stat, dof)
