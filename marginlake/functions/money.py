"""Money, ratio and label expressions shared by the sales operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(12,2)"
AMOUNT = "decimal(18,2)"
RATIO4 = "decimal(12,4)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(x: Column) -> Column:
    """Round a decimal half away from zero to cents, as decimal(12,2)."""
    return F.round(x, 2).cast(CENTS)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL, or the result is not finite."""
    q = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return F.when(F.isnan(q) | (F.abs(q) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(q)


def ratio4(num: str | Column, den: str | Column) -> Column:
    """num / den rounded half away from zero to 4 places, exactly; NULL at den 0.

    The quotient is formed in integer ten-thousandths,
    ``(|num|*20000 + |den|) div (2|den|)``, so no intermediate rounding of a
    decimal division can shift the last place.
    """
    n, d = col(num), col(den)
    q = F.call_function("div", F.abs(n) * 20000 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    scaled = signed * F.lit("0.0001").cast("decimal(4,4)")  # exact, and far cheaper than a decimal division
    return F.when(d == 0, F.lit(None).cast(RATIO4)).otherwise(scaled.cast(RATIO4))


def margin_band(margin: str | Column, ratio_col: str | Column) -> Column:
    """First match: margin < 0 'negative'; ratio < 0.10 'low'; < 0.25 'medium'; else 'high'.

    A NULL ratio with a non-negative margin falls through to 'high'.
    """
    m, r = col(margin), col(ratio_col)
    return (F.when(m < 0, "negative")
            .when(r < F.lit(0.10), "low")
            .when(r < F.lit(0.25), "medium")
            .otherwise("high"))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as 0)."""
    return F.when(cond, 1).otherwise(0)
