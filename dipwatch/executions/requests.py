"""Jobs that decode, monitor and retry queued requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.requests import RETRY_DELAY, request_body
from dipwatch.functions.run_states import has_ended
from dipwatch.functions.times import MINUTE, period_start, add_micros
from dipwatch.operators.catalogue import PAIR
from dipwatch.operators.executions import get_latest_states
from dipwatch.operators.requests import (
    OK,
    REQUEST_COLUMNS,
    decode,
    parse_requests,
    validate_messages,
    with_id_error,
)
from dipwatch.sources.lake import Lake
from dipwatch.sources.outputs import append_new, overwrite_tables
from dipwatch.sources.scratch import cached, materialize, create_scratch_path

ALARM_PERIOD = 5 * MINUTE


def decode_requests(
    spark: SparkSession,
    root: str,
    *,
    queue_root: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate and decode queue messages, then validate them against the catalogue.

    Valid requests are written to the ``requests`` table. The rest are written to ``rejected_messages`` with their
    body and verdict, so no message is silently dropped.
    """
    lake = Lake(spark, root, queue_root)
    messages = lake.messages.groupBy(*lake.messages.columns).agg(
        F.count("*").alias("deliveries")
    )
    is_valid = F.col("verdict") == OK
    with cached(
        validate_messages(messages, lake.features, lake.monitors).drop("thresholds")
    ) as validated:
        tables = overwrite_tables(
            output or create_scratch_path(spark, "requests"),
            requests=validated.filter(is_valid).drop("body"),
            rejected_messages=validated.filter(~is_valid),
        )
    all_messages = tables["requests"].unionByName(
        tables["rejected_messages"].drop("body")
    )
    return all_messages.select(
        "message_id", "deliveries", *PAIR, "execution_id", "verdict"
    )


def worker_error_alarm(
    spark: SparkSession, root: str, *, queue_root: str | None = None
) -> DataFrame:
    """List the five-minute windows in which a stage's worker received a request with an unknown id."""
    lake = Lake(spark, root, queue_root)
    return (
        with_id_error(decode(lake.messages), lake.features)
        .groupBy("stage", period_start("due_at", ALARM_PERIOD).alias("period_start"))
        .agg(F.count("id_fault").alias("errors"), F.count("*").alias("deliveries"))
        .filter(F.col("errors") > 0)
    )


def requeue_pending_requests(
    spark: SparkSession,
    root: str,
    *,
    queue_root: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Queue a retry for each requested execution that is still pending, and return the current retries.

    The ``retry_outbox`` table is keyed by request and due time, so a rerun appends nothing until the
    request is delivered again with a later due time.
    """
    lake = Lake(spark, root, queue_root)
    retries = (
        parse_requests(lake.messages)
        .join(lake.monitors, PAIR, "left_semi")
        .groupBy("stage", *REQUEST_COLUMNS)
        .agg(
            F.count_distinct("message_id").alias("attempts"),
            add_micros(F.max("due_at"), RETRY_DELAY).alias("next_due_at"),
        )
        .join(get_latest_states(lake.states), "execution_id", "left")
        .filter(~has_ended(F.col("run_state")))
        .select(
            "stage",
            *REQUEST_COLUMNS,
            "attempts",
            "next_due_at",
            request_body().alias("body"),
        )
    )
    retries = materialize(retries, "current-retries")
    append_new(
        retries,
        f"{output or create_scratch_path(spark, 'retries')}/retry_outbox",
        ["stage", *REQUEST_COLUMNS, "next_due_at"],
    )
    return retries
