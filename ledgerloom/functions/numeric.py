"""Exact integer rounding on decimal amounts.

Spark's decimal division keeps six fractional digits and rounds them, so
``round(x / 1e9)`` can round twice and give 2 for 1,499,999,500.  These helpers
work with the exact remainder instead and never leave integer arithmetic.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

AMOUNT_TYPE = "decimal(38,0)"


def _dec(value: int) -> Column:
    return F.lit(Decimal(value))


def div_round_half_away(x: Column, divisor: int) -> Column:
    """``x / divisor`` rounded to a whole number, halves away from zero, as a long."""
    x = x.cast(AMOUNT_TYPE)
    a = F.abs(x)
    d = _dec(divisor)
    r = F.pmod(a, d)
    q = ((a - r) / d).cast("long") + F.when(r * 2 >= d, 1).otherwise(0)
    return F.when(x < 0, -q).otherwise(q)


def round_half_away_amount(x: Column) -> Column:
    """Round a double amount to a whole decimal(38,0), halves away from zero."""
    return F.round(x.cast("double"), 0).cast(AMOUNT_TYPE)


def percent_change_half_even(latest: Column, prev: Column) -> Column:
    """``100 * (latest - prev) / prev`` rounded half to even, exact for whole numbers.

    Null unless ``prev`` is positive, and if the change does not fit an ``int``.
    """
    n = ((latest.cast(AMOUNT_TYPE) - prev.cast(AMOUNT_TYPE)) * 100).cast(AMOUNT_TYPE)
    p = prev.cast(AMOUNT_TYPE)
    r = F.pmod(n, p)
    q = ((n - r) / p).try_cast("long")
    bump = (F.when(r * 2 > p, 1)
            .when((r * 2 == p) & (F.pmod(q, F.lit(2)) == 1), 1)
            .otherwise(0))
    return F.when(prev.isNotNull() & (prev > 0), (q + bump).try_cast("int"))


def percent_change_double(latest: Column, prev: Column) -> Column:
    """Percent change of double values, rounded half to even, exact for the values as stored.

    Null unless ``prev`` is positive, and if the change does not fit an ``int``.  Floating-point
    division can land on a half that the exact quotient only comes near to, so fractions are
    compared in Python: for reports of few rows.
    """
    return _exact_percent(latest.cast("double"), prev.cast("double"))


@F.pandas_udf(IntegerType())
def _exact_percent(latest: pd.Series, prev: pd.Series) -> pd.Series:
    def percent(now: float, before: float) -> int | None:
        if not (math.isfinite(now) and math.isfinite(before) and before > 0):
            return None
        change = round(100 * (Fraction(now) / Fraction(before) - 1))
        return change if -(2**31) <= change < 2**31 else None

    return pd.Series([percent(*values) for values in zip(latest, prev)], dtype="Int32")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio of two amounts; null when the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
