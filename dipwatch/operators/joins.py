"""Null-safe joins, in which null keys match each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _join_on_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(others.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def left_join_lookup(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of ``others`` with a null-safe left join. They are null for unmatched rows."""
    return _join_on_keys(rows, others, keys, "left")


def without(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in ``others``, using a null-safe anti join."""
    return _join_on_keys(rows, others.select(*keys), keys, "left_anti")
