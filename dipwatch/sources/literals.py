"""Small DataFrames built from literal values, such as job arguments."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows. Unlike ``createDataFrame``, this doesn't start Python workers."""
    rows_json = F.lit(json.dumps(list(rows), default=str))
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, f"array<struct<{schema}>>"))
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    return create_literal_table(spark, [], schema).limit(0)
