"""Exact arithmetic for report figures.

Ratios are rounded half up from their exact value, never from a double or
from an intermediate decimal that was already rounded: ``n / d`` to ``k``
places is ``floor((2 * |n| * 10^k + |d|) / (2 * |d|))`` units of ``10^-k``,
computed on wide scale-0 decimals with an exact floor division, then given
the sign of the ratio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE = DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for whole decimals ``a >= 0`` and ``b > 0``.

    Decimal division rounds its quotient to a few places, so the estimate is
    corrected by one using the exact remainder.
    """
    estimate = F.floor(a / b).cast(_WIDE)
    remainder = (a - estimate * b).cast(_WIDE)
    return (F.when(remainder < 0, estimate - F.lit(1))
            .when(remainder >= b, estimate + F.lit(1))
            .otherwise(estimate)).cast(_WIDE)


def round_half_up_ratio(numerator, denominator, places: int, precision: int = 14) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``places``.

    Returns ``decimal(precision, places)``; NULL when the denominator is 0 or
    NULL.  Both inputs must be whole numbers (longs or scale-0 decimals).
    """
    n = _col(numerator).cast(_WIDE)
    d = _col(denominator).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    scale = F.lit(10 ** places).cast(_WIDE)
    units = _floor_div((F.abs(n) * scale * two + F.abs(d)).cast(_WIDE),
                       (F.abs(d) * two).cast(_WIDE))
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    out = DecimalType(precision, places)
    result = (signed.cast(_WIDE) / scale).cast(out)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(out)).otherwise(result)


def percent_watched(position_s, duration_s) -> Column:
    """``position * 100 / duration`` rounded half up to one place; NULL for 0 duration."""
    return round_half_up_ratio(_col(position_s).cast(_WIDE) * F.lit(100).cast(_WIDE),
                               duration_s, 1, 14)


def seconds_to_units(seconds, unit_seconds: int, places: int = 2, precision: int = 14) -> Column:
    """Whole seconds as minutes (60) or hours (3600), rounded half up."""
    return round_half_up_ratio(seconds, F.lit(unit_seconds), places, precision)


def exact_mean(total, count, places: int, precision: int) -> Column:
    """Mean ``total / count`` rounded half up to ``places``."""
    return round_half_up_ratio(total, count, places, precision)
