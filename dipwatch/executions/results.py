"""Jobs that process stored query results without scanning the pageviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.alerts import alert_target
from dipwatch.functions.numbers import floor_div, zero_if_null
from dipwatch.functions.run_states import has_ended, has_failed, has_succeeded
from dipwatch.operators.catalogue import filter_by_ids
from dipwatch.operators.checks import build_alerts, evaluate_checks
from dipwatch.operators.executions import (
    get_latest_states,
    parse_result_rows,
    with_stored_total,
)
from dipwatch.operators.requests import REQUEST_COLUMNS, get_monitored_requests
from dipwatch.operators.skew import skew_aware_join
from dipwatch.sources.lake import Lake
from dipwatch.sources.outputs import append_new, overwrite_table
from dipwatch.sources.scratch import materialize, create_scratch_path

# Large results are parsed, sorted and formatted in blocks of this many rows to distribute work across the cluster.
_BLOCK_ROWS = 4096


def recheck_stored_executions(
    spark: SparkSession,
    root: str,
    *,
    feature_id: str | None = None,
    platform_id: str | None = None,
    execution_id: str | None = None,
    queue_root: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Check the stored result of each requested execution that succeeded, optionally filtered by id.

    Executions with an invalid row are skipped and reported in the ``unreadable_executions`` table.
    """
    lake = Lake(spark, root, queue_root)
    requests = get_monitored_requests(lake.messages, lake.monitors).select(
        *REQUEST_COLUMNS, "thresholds"
    )
    requests = filter_by_ids(
        requests,
        feature_id=feature_id,
        platform_id=platform_id,
        execution_id=execution_id,
    )
    states = get_latest_states(filter_by_ids(lake.states, execution_id=execution_id))
    succeeded = requests.distinct().join(
        states.filter(has_succeeded(F.col("run_state"))), "execution_id", "left_semi"
    )
    totals = materialize(
        with_stored_total(
            succeeded, filter_by_ids(lake.result_rows, execution_id=execution_id)
        ),
        "totals",
    )

    unreadable = totals.filter(F.col("total").isNull()).select(
        *REQUEST_COLUMNS, "bad_rows"
    )
    append_new(
        unreadable,
        f"{output or create_scratch_path(spark, 'recheck')}/unreadable_executions",
        REQUEST_COLUMNS,
    )
    return evaluate_checks(totals.filter(F.col("total").isNotNull()), *REQUEST_COLUMNS)


def alert_outbox(
    spark: SparkSession,
    root: str,
    *,
    queue_root: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge alerts for failed runs and failed checks into the ``alert_outbox`` table, and return the table.

    Alerts are keyed by execution, feature, platform and recipient, so redeliveries and reruns create no duplicates.
    """
    lake = Lake(spark, root, queue_root)
    target = alert_target(F.col("stage"))
    state = F.col("run_state")
    finished_runs = (
        get_monitored_requests(lake.messages, lake.monitors)
        .select(*REQUEST_COLUMNS, "thresholds", target.alias("recipient"))
        .distinct()
        .join(get_latest_states(lake.states).filter(has_ended(state)), "execution_id")
    )
    totals = with_stored_total(finished_runs, lake.result_rows)
    alerts = build_alerts(totals, F.col("recipient"), has_failed(state), "execution_id")
    return append_new(
        alerts,
        f"{output or create_scratch_path(spark, 'alerts')}/alert_outbox",
        [*REQUEST_COLUMNS, "alert_target"],
    )


def stored_result_summaries(
    spark: SparkSession,
    root: str,
    *,
    queue_root: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute each stored result's total and a summary with one 'version: count' line per row.

    Both are null if any row lacks a valid count. Invalid rows are identified first and written to the
    ``bad_result_rows`` table, which avoids collecting summary text for their executions.
    """
    rows = parse_result_rows(Lake(spark, root, queue_root).result_rows)
    bad_rows = (
        rows.filter("is_bad").select("execution_id", "row_no", "cells").distinct()
    )
    bad_rows = overwrite_table(
        bad_rows, f"{output or create_scratch_path(spark, 'summaries')}/bad_result_rows"
    )
    bad_row_counts = bad_rows.groupBy("execution_id").agg(
        F.count("*").alias("bad_rows")
    )

    is_readable = F.col("bad_rows") == 0
    summary = F.array_join(
        F.sort_array(F.collect_list(F.when(is_readable, F.struct("block", "lines"))))[
            "lines"
        ],
        "\n",
    )
    return (
        _summarise_blocks(
            skew_aware_join(rows, bad_row_counts, "execution_id", "left").fillna(
                0, ["bad_rows"]
            )
        )
        .groupBy("execution_id", "bad_rows")
        .agg(
            F.sum("data_rows").alias("data_rows"),
            F.when(is_readable, F.sum("total")).alias("total"),
            F.when(is_readable, summary).alias("summary"),
        )
        .select("execution_id", "data_rows", "bad_rows", "total", "summary")
    )


def _summarise_blocks(rows: DataFrame) -> DataFrame:
    """Aggregate distinct data rows by execution and block, building ``lines`` only for executions with no bad rows."""
    line = F.concat(
        F.coalesce("browser_version", F.lit("null")),
        F.lit(": "),
        F.col("impressions").cast("string"),
    )
    entry = F.struct(
        "row_no", "impressions", F.when(F.col("bad_rows") == 0, line).alias("line")
    )
    size = F.array_size("entries")
    counts = F.col("entries.impressions")
    return (
        rows.groupBy(
            "execution_id",
            "bad_rows",
            floor_div(F.col("row_no"), _BLOCK_ROWS).alias("block"),
        )
        .agg(F.collect_set(F.when(F.col("is_data"), entry)).alias("entries"))
        .select(
            "execution_id",
            "bad_rows",
            "block",
            size.alias("data_rows"),
            F.aggregate(
                counts,
                F.lit(0).cast("bigint"),
                lambda total, count: total + zero_if_null(count),
            ).alias("total"),
            F.when(size > 0, F.array_join(F.sort_array("entries")["line"], "\n")).alias(
                "lines"
            ),
        )
    )
