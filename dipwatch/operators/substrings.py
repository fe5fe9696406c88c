"""Substring joins that avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.operators.skew import broadcast_if_small
from dipwatch.sources.literals import create_literal_table

# Maximum number of distinct substrings inlined in the query plan as literals.
INLINE_LIMIT = 64
_PREFIX_LENGTH = 4


def match_substrings(
    rows: DataFrame, text: str, substrings: DataFrame, substring_col: str
) -> DataFrame:
    """Return each row once per distinct value of ``substrings[substring_col]`` that its ``text`` column contains.

    The matched value is added as ``substring_col``. Up to ``INLINE_LIMIT`` substrings are inlined, with no join.
    Larger sets are equi-joined on each substring's prefix, which any matching text must also contain.
    """
    substrings = (
        substrings.select(substring_col)
        .filter(F.col(substring_col).isNotNull())
        .distinct()
    )
    collected_values = sorted(value for (value,) in substrings.take(INLINE_LIMIT + 1))
    if len(collected_values) <= INLINE_LIMIT:
        candidates = rows.withColumn(
            substring_col, F.explode(F.lit(collected_values).cast("array<string>"))
        )
    else:
        ngrams = (
            F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), 1)
            for size in range(_PREFIX_LENGTH + 1)
        )
        candidates = (
            rows.withColumn("prefix", F.explode(F.array_distinct(F.concat(*ngrams))))
            .join(
                broadcast_if_small(
                    substrings.withColumn(
                        "prefix", F.substring(substring_col, 1, _PREFIX_LENGTH)
                    )
                ),
                "prefix",
            )
            .drop("prefix")
        )
    return candidates.filter(F.col(text).contains(F.col(substring_col)))


def match_substrings_or_empty(
    rows: DataFrame, text: str, substrings: DataFrame, substring_col: str
) -> DataFrame:
    """Like ``match_substrings``, but every row also matches the empty string once, even if its text is null."""
    with_empty = substrings.select(substring_col).union(
        create_literal_table(
            rows.sparkSession, [{substring_col: ""}], f"{substring_col} string"
        )
    )
    filled = rows.withColumn("haystack", F.coalesce(text, F.lit("")))
    return match_substrings(filled, "haystack", with_empty, substring_col).drop(
        "haystack"
    )
