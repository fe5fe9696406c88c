"""Statistics for daily time series stored as arrays. Array size depends on the date range, not traffic volume."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipwatch.functions.numbers import to_wide_decimal


def collect_series(date_col: str, *value_cols: str) -> Column:
    """Aggregate a group's rows, one per day, into an array of structs sorted by date."""
    return F.sort_array(F.collect_list(F.struct(date_col, *value_cols)))


def median(values: Column) -> Column:
    """Return the median as a double, averaging the middle two values for even sizes. Null for an empty array."""
    sorted_values = F.sort_array(values)
    size = F.array_size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def median_absolute_deviation(values: Column, centre: Column) -> Column:
    """Return the median absolute deviation of the values from ``centre``."""
    return median(F.transform(values, lambda value: F.abs(value - centre)))


def from_moments(values: Column, finish: Callable[[Column, Column], Column]) -> Column:
    """Return ``finish(total, scaled_variance)`` for an integer array, computing both exactly in a single pass.

    ``scaled_variance`` is the population variance multiplied by the squared array size, which is always an integer.
    """

    def build_accumulator(total: Column, sum_of_squares: Column) -> Column:
        return F.struct(
            to_wide_decimal(total).alias("total"),
            to_wide_decimal(sum_of_squares).alias("squares"),
        )

    return F.aggregate(
        values,
        build_accumulator(F.lit(0), F.lit(0)),
        lambda acc, value: build_accumulator(
            acc["total"] + value, acc["squares"] + to_wide_decimal(value) * value
        ),
        lambda acc: finish(
            acc["total"],
            acc["squares"] * F.array_size(values) - acc["total"] * acc["total"],
        ),
    )
