"""Exact arithmetic for very large counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to ``decimal(38,0)`` to avoid overflow and precision loss when multiplying counts."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, e.g. after an outer join or a sum over no rows."""
    return F.coalesce(value, F.lit(0))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Encode a non-negative fraction as a struct that compares exactly with other ``exact_ratio`` results.

    Denominators are limited to 12 digits, so 26 decimal places are enough to distinguish unequal fractions.
    """
    denominator = denominator.cast("decimal(12,0)")
    remainder = to_wide_decimal(numerator) % denominator
    return F.struct(
        to_wide_decimal((to_wide_decimal(numerator) - remainder) / denominator).alias(
            "whole"
        ),
        (remainder.cast("decimal(25,13)") / denominator).alias("fraction"),
    )
