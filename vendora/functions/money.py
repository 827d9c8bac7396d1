"""Exact money arithmetic and month labels.

Money is DECIMAL throughout.  Spark rounds decimals half-up; divisions, however, are
carried to a limited number of places first, which can move a value that sits just
below a half-cent.  ``half_up_div`` therefore rounds the exact quotient using only
integer arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F, types as T

_INT38 = T.DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_div(numerator, denominator, scale: int = 2) -> Column:
    """numerator / denominator rounded half-up (away from zero) to ``scale`` places, exactly.

    ``numerator`` is a decimal with at most ``scale`` fractional digits, ``denominator``
    a positive integer.  NULL when either is NULL or the denominator is 0.
    """
    num = _col(numerator)
    den = _col(denominator).cast(_INT38)
    factor = F.lit(Decimal(10) ** scale)
    units = (num * factor).cast(_INT38)           # exact: the value in 10^-scale units
    a = F.abs(units) * 2 + den                    # round(|u|/d) = floor((2|u| + d) / 2d)
    b = den * 2
    q0 = F.floor(a / b)                           # may be one off after the decimal division
    q = (F.when((q0 + 1) * b <= a, q0 + 1)
          .when(q0 * b > a, q0 - 1)
          .otherwise(q0))
    signed = F.when(units < 0, -q).otherwise(q)
    result = (signed.cast(_INT38) / factor).cast(T.DecimalType(38, scale))
    return F.when(den > 0, result)


def month_label(date) -> Column:
    """yyyy-MM of a date; NULL with it."""
    return F.date_format(_col(date), "yyyy-MM")
