"""Read and write CSV result files so that strings round-trip losslessly.

The files follow RFC 4180. Nulls are written as empty fields and empty strings as ``""``.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dipwatch.sources.outputs import (
    clearing_unwritten_days,
    gathered,
    dynamic_overwrite_writer,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_days(
    counts: DataFrame, path: str, date_col: str, days: Sequence[date]
) -> None:
    """Write aggregated counts as CSV partitioned by ``date_col``, overwriting exactly the partitions for ``days``."""
    clear_partition = (
        counts.drop(date_col)
        .limit(0)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .csv
    )
    with clearing_unwritten_days(counts.sparkSession, path, days, clear_partition):
        dynamic_overwrite_writer(
            gathered(counts, date_col, summary=True), date_col
        ).options(**_CSV_OPTIONS).csv(path)


def read_csv_days(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read partitioned CSV with an explicit schema. Malformed records raise an error instead of becoming nulls."""
    # Spark replaces empty fields with ``nullValue``, then reads any string equal to it as null. The default would
    # also turn ``""`` into null, and a fixed sentinel could collide with real data, so each read uses a random one.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.csv(path).select(*StructType.fromDDL(schema).names)
