"""Health and cost audits for the monitoring system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.numbers import floor_div, zero_if_null
from dipwatch.functions.run_states import (
    has_ended,
    has_failed,
    has_succeeded,
    log_entry,
)
from dipwatch.functions.times import SECOND, utc_date
from dipwatch.operators.calendar import all_days, explode_rows
from dipwatch.operators.catalogue import PAIR, explode_feature_platforms
from dipwatch.operators.executions import get_latest_states
from dipwatch.operators.ranks import get_values_at_ranks
from dipwatch.operators.requests import REQUEST_COLUMNS, parse_requests
from dipwatch.operators.skew import hot_keys, salted_join
from dipwatch.settings import PRODUCTION
from dipwatch.sources.lake import Lake
from dipwatch.sources.scratch import materialize


def execution_cost_by_monitor(
    spark: SparkSession, root: str, *, queue_root: str | None = None
) -> DataFrame:
    """Report executions, failures, bytes scanned and successful run durations per feature-platform pair."""
    lake = Lake(spark, root, queue_root)
    latest_state = F.max(log_entry())["run_state"]
    changed_us = F.unix_micros("changed_at")
    executions = lake.states.groupBy("execution_id").agg(
        has_failed(latest_state).alias("failed"),
        zero_if_null(F.max("scanned_bytes")).alias("scanned_bytes"),
        F.when(
            has_succeeded(latest_state), F.max(changed_us) - F.min(changed_us)
        ).alias("duration"),
    )
    requests = parse_requests(lake.messages).select(*REQUEST_COLUMNS).distinct()
    runs = materialize(
        requests.join(executions, "execution_id").drop("execution_id"), "runs"
    )
    costs = runs.groupBy(*PAIR).agg(
        F.count("*").alias("executions"),
        F.count_if("failed").alias("failed"),
        F.sum("scanned_bytes").alias("scanned_bytes"),
        F.max("duration").alias("max_us"),
    )
    middle_values = get_values_at_ranks(
        runs.filter(F.col("duration").isNotNull()),
        PAIR,
        "duration",
        SECOND,
        _explode_median_ranks,
    )
    medians = middle_values.groupBy(*PAIR).agg(F.avg("duration").alias("median_us"))
    return costs.join(medians, PAIR, "left").select(
        *PAIR, "executions", "failed", "scanned_bytes", "median_us", "max_us"
    )


def _explode_median_ranks(groups: DataFrame) -> DataFrame:
    size = F.col("size")
    return groups.withColumn(
        "rank", F.explode(F.sequence(floor_div(size + 1, 2), floor_div(size, 2) + 1))
    )


def missed_monitor_runs(
    spark: SparkSession, root: str, *, queue_root: str | None = None
) -> DataFrame:
    """Find days when a catalogued feature-platform pair had no successful production run and so could not alert."""
    lake = Lake(spark, root, queue_root)
    runs = (
        parse_requests(lake.messages.filter(F.col("stage") == PRODUCTION))
        .select(*REQUEST_COLUMNS, utc_date("sent_at").alias("run_date"))
        .distinct()
        .join(get_latest_states(lake.states), "execution_id", "left")
        .groupBy(*PAIR, "run_date")
        .agg(
            F.count("*").alias("executions"),
            F.count_if(has_succeeded(F.col("run_state"))).alias("successes"),
        )
    )
    expected_runs = explode_rows(
        explode_feature_platforms(lake.features),
        all_days(lake.messages, utc_date("sent_at")),
        "run_date",
    )
    reason = F.when(F.col("executions").isNull(), "not_started").otherwise(
        "not_succeeded"
    )
    return (
        expected_runs.join(runs, [*PAIR, "run_date"], "left")
        .filter(zero_if_null("successes") == 0)
        .select(
            *PAIR,
            "run_date",
            zero_if_null("executions").alias("executions"),
            reason.alias("reason")
        )
    )


def request_polling_audit(
    spark: SparkSession, root: str, *, queue_root: str | None = None
) -> DataFrame:
    """Reconcile the queue with the state log and classify executions by how many times they were checked.

    A delivery counts as a check if it is due at or after the time the execution first reached a terminal state.
    """
    lake = Lake(spark, root, queue_root)
    finished_at = F.min(
        F.when(has_ended(F.col("run_state")), F.col("changed_at"))
    ).alias("finished_at")
    executions = lake.states.groupBy("execution_id").agg(
        finished_at, F.count("*").alias("entries")
    )
    delivery_counts = (
        parse_requests(lake.messages)
        .groupBy("message_id", "execution_id", "due_at")
        .agg(F.count("*").alias("copies"))
    )
    messages = materialize(delivery_counts, "messages")
    verdict = (
        F.when(F.col("messages") == 0, "never_queued")
        .when(F.col("entries").isNull(), "unknown_execution")
        .when(F.col("finished_at").isNull(), "unfinished")
        .when(F.col("checks") == 0, "lost")
        .when(F.col("checks") == 1, "checked_once")
        .otherwise("checked_again")
    )
    return (
        salted_join(
            messages,
            executions,
            "execution_id",
            hot_keys(messages, "execution_id"),
            "full",
        )
        .groupBy("execution_id", "finished_at", "entries")
        .agg(
            F.count("message_id").alias("messages"),
            zero_if_null(F.sum("copies")).alias("deliveries"),
            zero_if_null(
                F.sum(F.when(F.col("due_at") >= F.col("finished_at"), F.col("copies")))
            ).alias("checks"),
        )
        .select(
            "execution_id",
            "messages",
            "deliveries",
            "finished_at",
            "checks",
            verdict.alias("verdict"),
        )
    )
