"""Deterministic sums and means that do not depend on row order.

Summed as doubles, a thousand readings of 0.1 mm total just under 100 and fall outside a range that
starts at 100. Values are therefore summed as integer millionths. A double represents integers exactly
up to 2**53, so a sum is exact to six decimals as long as it never exceeds a billion, which is enough
for a single station. Unlike a decimal cast, this needs no per-row string conversion. Totals across
stations grow with the network, so :func:`exact_large_sum` sums them as decimals.
"""

import math
from typing import Literal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from gaugeline.options import require_choice

Rounding = Literal["half_up", "half_even"]

_DECIMALS = 6
_SCALE_FACTOR = 10.0**_DECIMALS
_ROUNDERS = {"half_up": F.round, "half_even": F.bround}
_EPSILON = 1e-9


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def millionths(value: Column) -> Column:
    """Scale ``value`` to a whole number of millionths, rounding ties away from zero."""
    scaled = value * _SCALE_FACTOR
    rounded = F.rint(scaled)
    return F.when(
        F.abs(scaled - rounded) == 0.5, scaled + F.signum(scaled) * 0.5
    ).otherwise(rounded)


def exact_sum(
    column: Column, *other_columns: Column, over: WindowSpec | None = None
) -> Column:
    """Sum one or more columns per group or ``over`` a window, rounding each value to six decimals."""
    total = F.sum(sum(map(millionths, other_columns), millionths(column)))
    return (total if over is None else total.over(over)) / _SCALE_FACTOR


def exact_large_sum(value: Column) -> Column:
    """Sum like :func:`exact_sum` for values and totals below 1e32, otherwise fall back to a floating-point sum."""
    decimal_value = value.try_cast(f"decimal(38, {_DECIMALS})")
    exact_total = F.when(
        F.count(decimal_value) == F.count(value),
        F.try_sum(decimal_value).cast("double"),
    )
    return F.coalesce(exact_total, F.sum(value))


def exact_array_sum(values: Column) -> Column:
    """Sum an array, rounding each value to six decimals. The array must not contain nulls."""
    return (
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + millionths(value))
        / _SCALE_FACTOR
    )


def rounded_ratio(
    numerator: Column,
    denominator: Column,
    scale: int = 1,
    rounding: Rounding = "half_up",
) -> Column:
    """Return ``numerator / denominator`` rounded to ``scale`` decimals, or null if the denominator is zero.

    The quotient is computed in units of the last retained decimal place, so a tie is exactly one half.
    ``"half_up"`` rounds ties away from zero; ``"half_even"`` rounds them to the nearest even digit.
    """
    require_choice("rounding", rounding, _ROUNDERS)
    scaled_ratio = F.try_divide(
        millionths(numerator), denominator * 10.0 ** (_DECIMALS - scale)
    )
    return _ROUNDERS[rounding](scaled_ratio) / 10.0**scale


def zero_if_tiny(value: Column) -> Column:
    """Replace near-zero residuals from floating-point cancellation with 0."""
    return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
