"""Queue worker that consumes requests and runs checks, raises alerts or schedules retries."""

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.alerts import CHECK_FAILED, RUN_FAILED, alert_target
from dipwatch.functions.checks import failed_checks, success_report
from dipwatch.functions.requests import RETRY_DELAY, request_body
from dipwatch.functions.run_states import has_failed, has_succeeded, log_entry
from dipwatch.functions.times import add_micros
from dipwatch.operators.as_of import find_hot_join_keys, join_as_of
from dipwatch.operators.checks import build_alerts
from dipwatch.operators.executions import with_stored_total
from dipwatch.operators.requests import (
    MALFORMED,
    OK,
    REQUEST_COLUMNS,
    UNKNOWN_FEATURE,
    UNKNOWN_PLATFORM,
    validate_messages,
)
from dipwatch.operators.skew import prefilter_by_keys
from dipwatch.sources import files, schemas
from dipwatch.sources.lake import Lake
from dipwatch.sources.outputs import append_new, read_output, write_together
from dipwatch.sources.scratch import (
    cached,
    cache_in_scope,
    create_scratch_path,
    scratch_scope,
)
from dipwatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# Message outcomes, in addition to the alerting outcomes CHECK_FAILED and RUN_FAILED.
DROPPED = "dropped"
ERROR = "error"
REQUEUED = "requeued"
PASSED = "passed"

OUTCOMES_SCHEMA = "message_id bigint, outcome string, total bigint, alert_target string"

_EPOCH = datetime.fromtimestamp(0, timezone.utc)


def worker_queue_run(
    spark: SparkSession,
    root: str,
    *,
    queue_root: str | None = None,
    now: datetime | None = None,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the request queue and record exactly one outcome per message, even if it is redelivered.

    Messages not due by ``now`` (default: the current time) are held in the ``waiting`` table until due. Each request
    is evaluated against its execution's state as of the due time. Besides ``outcomes``, the worker writes ``alerts``
    for failed runs and checks, ``reports`` for passed checks, ``quarantine`` for unprocessable messages, and
    ``retries`` for messages to requeue because their execution is unfinished. Returns all outcomes recorded so far.
    """
    lake, output = Lake(spark, root, queue_root), output or create_scratch_path(
        spark, "worker"
    )

    def get_processing_time() -> datetime:
        # Keep time monotonic, or a message could be deferred to a due time the watermark has already passed.
        return max(
            (now or datetime.now(timezone.utc)).astimezone(timezone.utc),
            _taken_up(spark, output)[1],
        )

    def process_batch(batch: DataFrame, number: int) -> None:
        handle_batch(
            Lake(batch.sparkSession, root, queue_root),
            batch,
            number,
            output,
            get_processing_time(),
        )

    # The stream only triggers a batch on new files, so poll separately for waiting messages that have become due.
    while True:
        run_stream(
            lake.stream("queue_messages", pace.files_per_batch),
            process_batch,
            output,
            Pace(pace.files_per_batch),
        )
        _process_due_messages(lake, output, get_processing_time())
        if not pace.every_seconds:
            return read_output(spark, f"{output}/outcomes", OUTCOMES_SCHEMA)
        time.sleep(pace.every_seconds)


def _process_due_messages(lake: Lake, output: str, now: datetime) -> None:
    """Process waiting messages that became due since the last watermark, using a negative batch number.

    Writing the new watermark commits the batch. If it is missing, the next call reuses the number and finishes the batch.
    """
    batch_count, watermark = _taken_up(lake.spark, output)
    waiting = read_output(
        lake.spark, f"{output}/waiting", schemas.TABLE_SCHEMAS["queue_messages"]
    )
    due_messages = waiting.filter(
        (F.col("due_at") > watermark) & (F.col("due_at") <= now)
    )
    if not due_messages.isEmpty():
        handle_batch(lake, due_messages, -1 - batch_count, output, now)
        files.write_text_atomically(
            lake.spark, f"{output}/_taken_up/{batch_count:012d}", now.isoformat()
        )


def _taken_up(spark: SparkSession, output: str) -> tuple[int, datetime]:
    """Return the number of committed batches of waiting messages and the latest due-time watermark."""
    commit_files = [
        name
        for name in files.list_names(spark, f"{output}/_taken_up")
        if name.isdigit()
    ]
    if not commit_files:
        return 0, _EPOCH
    return len(commit_files), datetime.fromisoformat(
        files.read_text(spark, f"{output}/_taken_up/{commit_files[-1]}")
    )


def handle_batch(
    lake: Lake, batch: DataFrame, number: int, output: str, now: datetime
) -> None:
    """Record outcomes for a batch's new messages, then write the derived tables. Defer messages not due by ``now``.

    Writes are idempotent and append only missing rows. A batch replayed after an interruption keeps its recorded
    outcomes, even if the state log has since changed, and neither loses nor duplicates alerts.
    """

    def append_to_table(table: str, df: DataFrame) -> DataFrame:
        return append_new(df, f"{output}/{table}/batch_no={number}", ["message_id"])

    is_due = F.col("due_at") <= now
    body = F.col("body")
    # A redelivery has the same due time as the original, so file statistics let the scan skip older outcomes.
    processed = read_output(
        lake.spark, f"{output}/outcomes", "message_id bigint, due_at timestamp"
    )
    recent = processed.filter(
        F.col("due_at") >= batch.filter(is_due).agg(F.min("due_at")).scalar()
    )
    is_processed = is_due & (F.col("message_id") == F.col("handled_id"))
    messages = batch.distinct().join(
        recent.select("message_id").toDF("handled_id"), is_processed, "left_anti"
    )
    # Handle due and waiting messages in a single pass, but defer parsing the bodies of waiting messages.
    messages = messages.withColumns(
        {"body": F.when(is_due, body), "waiting_body": F.when(~is_due, body)}
    )
    with scratch_scope(), cached(
        validate_messages(messages, lake.features, lake.monitors)
    ) as validated:
        waiting = (
            validated.filter(~is_due)
            .withColumn("body", F.col("waiting_body"))
            .select(*batch.columns)
        )
        if not waiting.isEmpty():
            append_to_table("waiting", waiting)
        due_messages = validated.filter(is_due).drop("waiting_body")
        outcomes = append_to_table(
            "outcomes", determine_outcomes(due_messages, lake.states, lake.result_rows)
        )
    quarantined_body = F.when(F.col("outcome").isin(DROPPED, ERROR), body)
    with cached(
        outcomes.drop("sent_at").withColumn("body", quarantined_body)
    ) as cached_outcomes:
        # Materialize the cache first, or each concurrent write would start populating it.
        cached_outcomes.count()
        write_together(_build_output_tables(cached_outcomes), append_to_table)


def _filter_execution_history(
    validated: DataFrame, states: DataFrame, result_rows: DataFrame
) -> list[DataFrame]:
    """Select the state log entries and result rows relevant to the messages, using filters that allow file skipping.

    The scheduler's execution IDs are prefixed with their date, so a batch's IDs span a narrow range.
    """
    bounds = (
        F.min("execution_id"),
        F.max("execution_id"),
        F.unix_micros(F.max("due_at")),
    )
    min_id, max_id, max_due_micros = validated.agg(*bounds).first()
    in_id_range = F.col("execution_id").between(min_id, max_id)
    in_time_range = F.col("changed_at") <= F.timestamp_micros(
        F.lit(max_due_micros).cast("bigint")
    )
    return prefilter_by_keys(
        validated,
        "execution_id",
        states.filter(in_id_range & in_time_range),
        result_rows.filter(in_id_range),
    )


def determine_outcomes(
    validated: DataFrame, states: DataFrame, result_rows: DataFrame
) -> DataFrame:
    """Add ``outcome`` and, where applicable, ``total`` and ``alert_target`` to each validated message."""
    verdict = F.col("verdict")
    state = F.col("entry.run_state")
    total = F.col("total")
    is_rejected = verdict.isin(MALFORMED, UNKNOWN_FEATURE, UNKNOWN_PLATFORM)
    states, result_rows = _filter_execution_history(validated, states, result_rows)
    accepted = validated.filter(~is_rejected)
    states = cache_in_scope(states.drop("scanned_bytes"))
    hot_keys = find_hot_join_keys(accepted, states, "execution_id")
    with_state = join_as_of(
        accepted,
        states,
        key="execution_id",
        probe_time="due_at",
        entry_time="changed_at",
        entry=log_entry(),
        hot=hot_keys,
    )
    enriched = with_stored_total(with_state, result_rows, hot_keys)
    outcome = (
        F.when(verdict == MALFORMED, DROPPED)
        .when(is_rejected, ERROR)
        .when(has_failed(state), RUN_FAILED)
        .when(~has_succeeded(state), REQUEUED)
        .when((verdict != OK) | total.isNull(), ERROR)
        .when(failed_checks(total, "thresholds") > 0, CHECK_FAILED)
        .otherwise(PASSED)
    )
    return (
        enriched.unionByName(validated.filter(is_rejected), allowMissingColumns=True)
        .withColumn("outcome", outcome)
        .select(
            *validated.columns,
            "outcome",
            F.when(F.col("outcome").isin(CHECK_FAILED, PASSED), total).alias("total"),
            F.when(
                F.col("outcome").isin(CHECK_FAILED, RUN_FAILED),
                alert_target(F.col("stage")),
            ).alias("alert_target"),
        )
    )


def _build_output_tables(outcomes: DataFrame) -> dict[str, DataFrame]:
    outcome = F.col("outcome")
    verdict = F.col("verdict")
    target = F.col("alert_target")
    reason = F.when(verdict == OK, "unreadable_result").otherwise(verdict)
    return {
        "quarantine": outcomes.filter(outcome.isin(DROPPED, ERROR)).select(
            "message_id", "stage", "due_at", "body", reason.alias("reason")
        ),
        "alerts": build_alerts(
            outcomes.filter(target.isNotNull()),
            target,
            outcome == RUN_FAILED,
            "message_id",
            "execution_id",
        ),
        "reports": outcomes.filter(outcome == PASSED).select(
            "message_id",
            *REQUEST_COLUMNS,
            success_report(F.col("total"), "thresholds").alias("message"),
        ),
        "retries": outcomes.filter(outcome == REQUEUED).select(
            F.xxhash64("message_id").alias("message_id"),
            "stage",
            F.col("due_at").alias("sent_at"),
            add_micros("due_at", RETRY_DELAY).alias("due_at"),
            request_body().alias("body"),
            F.col("message_id").alias("retry_of"),
        ),
    }
