"""Explanatory least squares of the line margin ratio, fitted with Spark ML.

Spark's normal-equation solver accumulates X'X and X'y with one distributed
aggregate (the design has a few dozen columns, whatever the number of lines)
and reports standard errors, t values and p values of every coefficient.  The fit
reads its rows several times, so the few columns it uses are stored first.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlake.functions.cross_products import complete_rows, cross_products

NUMERIC_TERMS = ("commission_share", "shipping_share", "product_cost_share", "discount_share", "units_sold")


def _levels(df: DataFrame, col: str) -> list[str]:
    """Distinct levels of a dimension attribute (bounded by its dimension table)."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


def independent_terms(design: DataFrame, terms: list[str]) -> list[str]:
    """The terms that aren't a combination of the intercept and earlier ones.

    One aggregation gives the cross-products of all terms, a few dozen squared.
    """
    cross = cross_products(design, [F.lit(1.0), *(F.col(f"`{t}`") for t in terms)])
    kept = [0]
    for i in range(1, len(cross)):
        explained = cross[i, kept] @ np.linalg.pinv(cross[np.ix_(kept, kept)]) @ cross[kept, i]
        if cross[i, i] - explained > 1e-9 * cross[i, i]:
            kept.append(i)
    return [terms[i - 1] for i in kept[1:]]


def explain_margin(lines: DataFrame, target: str = "margin_ratio") -> DataFrame:
    """OLS with intercept of ``target`` on the numeric terms and indicator columns
    of channel_name and category_name, each without its alphabetically first level.
    Terms that depend on earlier ones are left out of the fit and come back as NULL."""
    data = complete_rows(lines, [target, *NUMERIC_TERMS], ["channel_name", "category_name"])
    terms, cols = list(NUMERIC_TERMS), [F.col(c) for c in NUMERIC_TERMS]
    for attr, label in (("channel_name", "channel"), ("category_name", "category")):
        for level in _levels(data, attr)[1:]:
            name = f"{label}[{level}]"
            terms.append(name)
            cols.append(F.when(F.col(attr) == level, 1.0).otherwise(0.0).alias(name))
    design = data.select(F.col(target).alias("label"), *cols)
    used_terms = independent_terms(design, terms)
    assembled = VectorAssembler(inputCols=used_terms, outputCol="features").transform(design)
    model = LinearRegression(solver="normal", fitIntercept=True, regParam=0.0, standardization=False,
                             featuresCol="features", labelCol="label").fit(assembled)
    s = model.summary
    names = used_terms + ["intercept"]
    coefs = [float(c) for c in model.coefficients] + [float(model.intercept)]
    rows = [(n, c, float(se), float(t), float(p), float(s.r2))
            for n, c, se, t, p in zip(names, coefs, s.coefficientStandardErrors, s.tValues, s.pValues)]
    rows += [(n, None, None, None, None, float(s.r2)) for n in terms if n not in used_terms]
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("term", T.StringType()), ("coefficient", T.DoubleType()), ("std_error", T.DoubleType()),
        ("t_value", T.DoubleType()), ("p_value", T.DoubleType()), ("r2", T.DoubleType()))])
    return lines.sparkSession.createDataFrame(rows, schema)
