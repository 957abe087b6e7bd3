"""Exact decimal arithmetic for means and percentages.

Spark's decimal division keeps a limited scale and rounds before a later
``round`` would, and floating point prints ``50.0`` where a report wants
``50.00``. These helpers compute a quotient rounded once, half away from
zero, from integers held in ``decimal(38,0)``, so the result is exact for any
input whose integer parts fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = T.DecimalType(38, 0)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for whole, non-negative ``a`` and positive ``b``, exactly."""
    return ((a - a % b) / b).cast(_WHOLE)


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 2, factor: int = 1,
                  in_scale: int = 2, precision: int = 20) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` are exact numbers (integers or decimals of at most
    ``in_scale`` places). The result is ``decimal(precision, scale)``; it is
    null when either input is null or ``den`` is zero.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    lift = 10 ** in_scale
    n = (num.cast(T.DecimalType(38, in_scale)) * F.lit(lift)).cast(_WHOLE)
    d = (den.cast(T.DecimalType(38, in_scale)) * F.lit(lift)).cast(_WHOLE)
    an, ad = F.abs(n), F.abs(d)
    q = _floor_div(an * F.lit(2 * factor * 10 ** scale) + ad, ad * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    out = (signed / F.lit(10 ** scale)).cast(T.DecimalType(precision, scale))
    return F.when(d != 0, out)


def rounded_mean(total: Column | str, count: Column | str, scale: int = 2, in_scale: int = 2,
                 precision: int = 20) -> Column:
    """Mean from a sum and a count, rounded half away from zero; null when the count is 0."""
    return rounded_ratio(total, count, scale=scale, in_scale=in_scale, precision=precision)


def pct(num: Column | str, den: Column | str) -> Column:
    """Percent text with two decimals, such as ``'-50.00%'``: ``100 * num / den``.

    Null when either side is null or ``den`` is zero.
    """
    return F.concat(rounded_ratio(num, den, scale=2, factor=100, precision=38).cast("string"), F.lit("%"))
