"""The first step of a two-step run: compute and store counts, then enqueue the checks for the queue worker.

The three tables that the worker reads are written to the output directory, so it can serve as its ``queue_root``.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.checks import active_thresholds
from dipwatch.functions.requests import FIRST_DELAY, request_body
from dipwatch.functions.run_states import FAILED, SUCCEEDED
from dipwatch.functions.times import add_micros
from dipwatch.operators.catalogue import (
    PAIR,
    filter_by_ids,
    find_monitors,
    scheduled_pairs,
    duplicate_monitors,
)
from dipwatch.operators.executions import serialize_result_rows, parse_result_rows
from dipwatch.operators.isolation import count_monitors
from dipwatch.settings import DEFAULT_STAGE, yesterday
from dipwatch.sources import schemas
from dipwatch.sources.lake import Lake
from dipwatch.sources.outputs import (
    append_new,
    read_output,
    overwrite_partitions,
    write_together,
)
from dipwatch.sources.scratch import materialize, create_scratch_path

_EXECUTION_ROWS_SCHEMA = f"{schemas.TABLE_SCHEMAS['execution_rows']}, check_date date"


def scheduler_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """List the feature/platform pairs a run would start, in order. Reads only the catalogue and writes nothing."""
    lake = Lake(spark, root)
    # The unpartitioned window runs in a single task, but there is only one row per catalogue pair.
    return scheduled_pairs(lake.features, lake.monitors).select(
        *PAIR,
        F.row_number()
        .over(Window.orderBy("list_no", "feature_id", "place"))
        .alias("run_order"),
        "monitor_id",
        F.array_size(active_thresholds("thresholds")).alias("checks"),
    )


def scheduler_start_queries(
    spark: SparkSession,
    root: str,
    *,
    day: date | None = None,
    stage: str = DEFAULT_STAGE,
    feature_id: str | None = None,
    platform_id: str | None = None,
    attempt: int = 1,
    dry_run: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Count a day's impressions per scheduled pair, optionally filtered by id, and enqueue each result for the worker.

    ``day`` defaults to yesterday. Returns the stored counts with their request bodies; see ``start_executions``.
    """
    lake = Lake(spark, root)
    day = day or yesterday()
    ids = {"feature_id": feature_id, "platform_id": platform_id}
    if feature_id is not None and platform_id is not None:
        find_monitors(lake.features, lake.monitors, **ids)
    if dry_run:
        return filter_by_ids(scheduler_dry_run(spark, root), **ids)

    output = output or create_scratch_path(spark, "scheduler")
    pairs = start_executions(
        lake,
        lake.pageviews,
        day,
        stage,
        output,
        datetime.now(timezone.utc),
        attempt,
        **ids,
    )
    return (
        parse_result_rows(_read_execution_rows(spark, output, day))
        .filter("is_data")
        .join(pairs, "execution_id")
        .withColumns(
            {"impressions": F.get("cells", 1).cast("bigint"), "body": request_body()}
        )
        .select(*PAIR, "browser_version", "impressions", "execution_id", "body")
    )


def start_executions(
    lake: Lake,
    pageviews: DataFrame,
    day: date,
    stage: str,
    output: str,
    now: datetime,
    attempt: int = 1,
    **ids: str,
) -> DataFrame:
    """Store each scheduled pair's counts, log its state and enqueue its request. Returns the pairs and execution ids.

    Execution ids are derived from the day, stage, pair and ``attempt``, so rerunning an interrupted job enqueues no
    duplicates, while a new attempt rechecks everything. A monitor that errors does not affect the others: it is
    logged as failed, with its ``error_text``, and still enqueued so that the worker raises the alert. Pairs without
    a monitor and duplicate monitors for a pair are written to the ``not_started`` table.
    """
    digest = F.md5(F.to_json(F.array(F.lit(stage), F.lit(str(attempt)), *PAIR)))
    execution_columns = {
        "execution_id": F.concat(F.lit(f"{day:%Y%m%d}-"), digest),
        "check_date": F.lit(day),
    }
    pairs = materialize(
        filter_by_ids(scheduled_pairs(lake.features, lake.monitors), **ids).withColumns(
            execution_columns
        ),
        "pairs",
    )
    has_monitor = F.col("monitor_id").isNotNull()
    run = count_monitors(
        pageviews.filter(F.col("received_date") == day), pairs.filter(has_monitor)
    )
    started = materialize(pairs.join(run.totals, "monitor_id"), "started")

    succeeded = started.filter(F.col("error_text").isNull())
    new_rows = serialize_result_rows(
        succeeded, run.counts.join(succeeded, "monitor_id")
    ).withColumn("check_date", F.lit(day))
    unchanged_rows = _read_execution_rows(lake.spark, output, day).join(
        succeeded, "execution_id", "left_anti"
    )
    overwrite_partitions(
        new_rows.unionByName(unchanged_rows),
        f"{output}/execution_rows.parquet",
        "check_date",
        summary=True,
    )

    unmonitored_pairs = pairs.filter(~has_monitor).select(
        *PAIR, F.lit("no_monitor").alias("problem"), "monitor_id"
    )
    not_started = unmonitored_pairs.unionByName(
        filter_by_ids(duplicate_monitors(lake.monitors), **ids)
    ).withColumns(execution_columns)
    _log_states_and_enqueue(started, not_started, stage, output, F.lit(now))
    return pairs


def _read_execution_rows(spark: SparkSession, output: str, day: date) -> DataFrame:
    return read_output(
        spark, f"{output}/execution_rows.parquet", _EXECUTION_ROWS_SCHEMA
    ).filter(F.col("check_date") == day)


def _log_states_and_enqueue(
    started: DataFrame, not_started: DataFrame, stage: str, output: str, now: Column
) -> None:
    """Write the final execution states, then enqueue the requests, so each state exists before the worker needs it."""
    run_state = F.when(F.col("error_text").isNull(), SUCCEEDED).otherwise(FAILED)
    states = started.select(
        F.xxhash64("execution_id", run_state).alias("state_id"),
        "execution_id",
        now.alias("changed_at"),
        run_state.alias("run_state"),
        F.lit(None).cast("bigint").alias("scanned_bytes"),
        "error_text",
    )
    requests = started.select(
        F.xxhash64("execution_id").alias("message_id"),
        F.lit(stage).alias("stage"),
        now.alias("sent_at"),
        add_micros(now, FIRST_DELAY).alias("due_at"),
        request_body().alias("body"),
    )
    dedup_keys = {
        "execution_states.parquet": ["state_id"],
        "not_started": ["execution_id", "monitor_id"],
    }
    write_together(
        {
            "execution_states.parquet": states,
            "not_started": not_started.withColumn("noted_at", now),
        },
        lambda name, df: append_new(df, f"{output}/{name}", dedup_keys[name]),
    )
    append_new(requests, f"{output}/queue_messages.parquet", ["message_id"])
