"""Exact decimal arithmetic and rounding.

Spark keeps at most 38 digits and cuts a decimal quotient to about six
places, which can round a value twice.  The helpers here round quotients
exactly with integer arithmetic on unscaled values instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import SUM_TYPE

_INT = "decimal(38,0)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_exact(c: Column | str) -> Column:
    """Exact sum of a decimal column as decimal(38,3)."""
    return F.sum(_c(c)).cast(SUM_TYPE)


def unscaled(c: Column | str, scale: int) -> Column:
    """The integer ``c * 10**scale`` as decimal(38,0); exact for values of that scale."""
    return (_c(c) * F.lit(10**scale)).cast(_INT)


def _floor_div(a: Column, b: Column) -> Column:
    """Quotient of non-negative integers held as decimal(38,0); exact."""
    return ((a - a % b) / b).cast(_INT)


def _to_places(units: Column, places: int) -> Column:
    """Turn an integer count of 10**-places into decimal(38, places)."""
    if places == 0:
        return units.cast(_INT)
    step = F.lit(Decimal(1).scaleb(-places))
    return (units.cast(_INT) * step).cast(f"decimal(38,{places})")


def _scaled_terms(num, den, places, num_scale, den_scale, factor):
    top = unscaled(num, num_scale) * F.lit(factor * 10 ** (places + den_scale)).cast(_INT)
    bottom = unscaled(den, den_scale) * F.lit(10**num_scale).cast(_INT)
    return top.cast(_INT), bottom.cast(_INT)


def round_half_up_div(
    num: Column | str,
    den: Column | str,
    places: int = 2,
    num_scale: int = 0,
    den_scale: int = 0,
    factor: int = 1,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` are integers or decimals of the given scales.  The
    result is NULL when ``den`` is 0 or either side is NULL.
    """
    top, bottom = _scaled_terms(num, den, places, num_scale, den_scale, factor)
    a, b = F.abs(top), F.abs(bottom)
    units = _floor_div((a * 2 + b).cast(_INT), (b * 2).cast(_INT))
    signed = F.when(F.signum(top) * F.signum(bottom) < 0, -units).otherwise(units)
    return F.when(bottom == 0, F.lit(None)).otherwise(_to_places(signed, places)).cast(
        f"decimal(38,{places})"
    )


def half_even_div(num: Column | str, den: Column | str, num_scale: int = 0) -> Column:
    """``num / den`` rounded half to even to a whole number, exactly, as int.

    ``num`` may be a decimal of scale ``num_scale``; ``den`` is a positive count.
    """
    top, bottom = _scaled_terms(num, den, 0, num_scale, 0, 1)
    a, b = F.abs(top), F.abs(bottom)
    q = _floor_div(a, b)
    twice_rem = ((a - q * b) * 2).cast(_INT)
    up = (twice_rem > b) | ((twice_rem == b) & ((q % 2) == 1))
    mag = F.when(up, q + 1).otherwise(q)
    signed = F.when(F.signum(top) * F.signum(bottom) < 0, -mag).otherwise(mag)
    return F.when(bottom == 0, F.lit(None)).otherwise(signed).cast("int")
