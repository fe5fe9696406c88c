"""Bitmap-based exact distinct counts for many integer-keyed groups at once.

A pageview belongs to several monitors, or to several overlapping periods. Shuffling it once per group would
multiply the shuffle volume by the number of groups. Instead, group ids are packed into bitmaps, 64 per ``word``,
so the pageview is shuffled once per word. Map-side aggregation merges duplicates, which handles hot pageview ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.numbers import zero_if_null
from dipwatch.operators.joins import left_join_lookup

_WORD_SHIFT = 6
_WORD_SIZE = 1 << _WORD_SHIFT


def pack_bitmaps(
    df: DataFrame, id_col: str, keys: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Pack the ``id_col`` values into a ``bits`` bitmap, returning one row per ``keys`` and ``word``.

    Each boolean column in ``flags`` becomes a bitmap of the ids for which it is true in at least one row.
    """
    bit_position = F.pmod(id_col, F.lit(_WORD_SIZE)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    return df.groupBy(*keys, F.shiftright(id_col, _WORD_SHIFT).alias("word")).agg(
        F.bit_or(mask).alias("bits"),
        *(
            F.bit_or(F.when(F.col(flag), mask).otherwise(0)).alias(flag)
            for flag in flags
        )
    )


def unpack_bitmaps(
    packed: DataFrame, id_col: str, flags: Sequence[str] = ()
) -> DataFrame:
    """Explode each bitmap into one row per set bit, restoring ``id_col`` and its boolean flags."""

    def is_set(bitmap_col: str) -> Column:
        return F.bit_get(bitmap_col, "place") == 1

    max_bit_position = F.octet_length(F.bin("bits")) - 1
    return (
        packed.withColumn("place", F.explode(F.sequence(F.lit(0), max_bit_position)))
        .filter(is_set("bits"))
        .withColumns(
            {
                id_col: F.col("word") * _WORD_SIZE + F.col("place"),
                **{flag: is_set(flag) for flag in flags},
            }
        )
        .drop("word", "bits", "place")
    )


def count_from_bitmaps(
    packed: DataFrame, id_col: str, keys: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Count the packed rows per ``id_col``, keys and flags, as partial ``impressions`` for the caller to sum.

    Rows with identical bitmaps are aggregated first, so only distinct bit patterns are unpacked.
    """
    return unpack_bitmaps(
        packed.groupBy(*keys, "word", "bits", *flags).agg(
            F.count("*").alias("impressions")
        ),
        id_col,
        flags,
    )


def unseen(packed: DataFrame, earlier: DataFrame) -> DataFrame:
    """Clear the bits already set in ``earlier`` for the same keys, and drop rows with no bits left."""
    keys = [name for name in packed.columns if name != "bits"]
    seen = earlier.groupBy(*keys).agg(F.bit_or("bits").alias("seen"))
    new_bits = F.col("bits").bitwiseAND(F.bitwise_not(zero_if_null("seen")))
    return (
        left_join_lookup(packed, seen, keys)
        .select(*keys, new_bits.alias("bits"))
        .filter(F.col("bits") != 0)
    )
