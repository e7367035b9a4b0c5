"""Clipping, rounding and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    rint,
    try_divide,
)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value``, which must not be null, to the range from ``low`` to ``high``."""
    return least(greatest(value, lit(float(low))), lit(float(high)))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round ``value`` with ties to even, so 0.125 rounds to 0.12."""
    return rint(value * 10**decimals) / 10**decimals


def percent(
    numerator: Column, denominator: Column, decimals: int, *, halves_up: bool = False
) -> Column:
    """Return the ratio of two counts as a rounded percentage, or 0 if the denominator is 0.

    Scaling is applied before dividing the counts, so a tie such as 6.25 is detected exactly.
    """
    scaled = coalesce(
        try_divide(numerator * (100.0 * 10**decimals), denominator), lit(0.0)
    )
    return (floor(scaled + 0.5) if halves_up else rint(scaled)) / 10**decimals


def total(value: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))
