"""String and array column expressions shared by the operators that avoid Python UDFs."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, or an empty array for null text."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of ``pattern`` returned by ``extract_matches``."""
    return F.size(extract_matches(text, pattern))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def drop_last(array: Column, count: int) -> Column:
    """Return the array without its last ``count`` elements."""
    return F.slice(array, 1, F.greatest(F.size(array) - count, F.lit(0)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    The optimizer inlines an ordinary column's expression into each downstream filter or lambda that references it.
    It cannot inline the output of a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as running totals, in log2(n) passes over the array."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)
