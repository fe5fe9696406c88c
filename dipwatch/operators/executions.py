"""Read query execution state logs, and serialize and parse stored result rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.functions.numbers import zero_if_null
from dipwatch.functions.run_states import log_entry
from dipwatch.operators.skew import salted_join

# A stored count is an optional sign and ASCII digits; a cast alone would also accept surrounding whitespace.
COUNT_PATTERN = r"\A[+-]?[0-9]+\z"


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return each execution's latest ``run_state``, even if it is null or follows a terminal state."""
    return states.groupBy("execution_id").agg(
        F.max(log_entry())["run_state"].alias("run_state")
    )


def serialize_result_rows(executions: DataFrame, counts: DataFrame) -> DataFrame:
    """Serialize per-version counts to text rows. Every execution gets a header, so empty results are stored too."""
    header = F.lit(["browser_version", "impressions"])
    header_rows = executions.select(
        "execution_id", F.lit(0).alias("row_no"), header.alias("cells")
    )
    return header_rows.union(
        counts.select(
            "execution_id",
            F.row_number().over(
                Window.partitionBy("execution_id").orderBy("browser_version")
            ),
            F.array("browser_version", F.col("impressions").cast("string")),
        )
    )


def parse_result_rows(result_rows: DataFrame) -> DataFrame:
    """Add ``is_data``, ``browser_version``, ``impressions`` and ``is_bad`` to stored text rows.

    Row 0 is the header. A data row is flagged ``is_bad`` unless its second cell is a 32-bit integer.
    """
    is_data = F.col("row_no") > 0
    count_text = F.get("cells", 1)
    parsed = result_rows.withColumns(
        {
            "is_data": is_data,
            "browser_version": F.get("cells", 0),
            "impressions": F.when(
                is_data & count_text.rlike(COUNT_PATTERN), count_text.try_cast("int")
            ),
        }
    )
    return parsed.withColumn("is_bad", is_data & F.col("impressions").isNull())


def with_stored_total(
    executions: DataFrame, result_rows: DataFrame, skewed_keys: DataFrame | None = None
) -> DataFrame:
    """Add each execution's stored ``total``: 0 if it has no data rows, and null if it has any ``bad_rows``.

    If ``executions`` may be skewed on ``execution_id``, pass its ``hot_keys`` as ``skewed_keys`` to salt the join.
    """
    stored_totals = (
        parse_result_rows(result_rows)
        .filter("is_data")
        .select("execution_id", "row_no", "impressions", "is_bad")
        .distinct()
        .groupBy("execution_id")
        .agg(
            F.sum("impressions").alias("total"), F.count_if("is_bad").alias("bad_rows")
        )
    )
    total = F.when(zero_if_null("bad_rows") == 0, zero_if_null("total"))
    return salted_join(
        executions, stored_totals, "execution_id", skewed_keys
    ).withColumn("total", total)
