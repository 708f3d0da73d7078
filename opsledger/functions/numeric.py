"""Exact decimal arithmetic.

Spark's ``avg`` of a ``decimal(p, 2)`` already rounds to six places, so
rounding that to two places rounds twice. These helpers divide exact integer
sums instead and round once, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, scale: int = 0) -> Column:
    """Round a decimal column to ``scale`` places, halves away from zero."""
    return F.round(_col(c), scale)


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int = 0,
                  precision: int = 38) -> Column:
    """``numerator / denominator`` rounded once to ``scale`` places, halves
    away from zero, as ``decimal(precision, scale)``.

    Both inputs must hold whole numbers. The quotient is
    ``sign * ((2|n| + |d|) div 2|d|)`` on ``decimal(38, 0)``, so no
    intermediate value is rounded. A zero or NULL denominator gives NULL.
    """
    n = _col(numerator).cast(_WIDE) * F.lit(10 ** scale).cast(_WIDE)
    d = _col(denominator).cast(_WIDE)
    whole = F.call_function("div", (F.abs(n) * 2 + F.abs(d)).cast(_WIDE),
                            (F.abs(d) * 2).cast(_WIDE))
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole).cast(_WIDE)
    if scale:
        signed = signed / F.lit(10 ** scale).cast(_WIDE)
    return F.when(d != 0, signed.cast(DecimalType(precision, scale)))


def exact_mean(total: Column | str, count: Column | str, scale: int, unit_scale: int,
               precision: int = 38) -> Column:
    """Mean from an exact ``total`` of values with ``unit_scale`` decimals and
    their ``count``, rounded once to ``scale`` places."""
    unit = F.lit(10 ** unit_scale).cast(_WIDE)
    return rounded_ratio(_col(total) * unit, _col(count).cast(_WIDE) * unit, scale, precision)
