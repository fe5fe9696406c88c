"""Join the request stream to the stream of terminal execution states, without polling."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.run_states import has_ended, log_entry
from dipwatch.functions.times import MINUTE, add_micros, utc_date
from dipwatch.operators.as_of import join_as_of
from dipwatch.operators.requests import parse_requests
from dipwatch.operators.skew import prefilter_by_keys
from dipwatch.sources.lake import Lake
from dipwatch.sources.scratch import create_scratch_path
from dipwatch.sources.store import Days, Snapshot, Store, Table
from dipwatch.streaming.runner import AVAILABLE_NOW, Pace, merge_stream

COMPLETION_TIMEOUT = 10 * MINUTE

# Each row is either a request, with ``message_id`` and ``sent_at``, or a log entry with a terminal state.
EVENTS = Table(
    "events",
    """execution_id string, message_id bigint, sent_at timestamp, state_id bigint, changed_at timestamp,
    run_state string, event_date date""",
    day="event_date",
)
# A request gets another row whenever an earlier terminal state arrives; ``read_completions`` selects the earliest.
PAIRINGS = Table(
    "pairings",
    """message_id bigint, execution_id string, ending struct<changed_at timestamp, state_id bigint, run_state string>,
    event_date date""",
    day="event_date",
)


def stream_request_completion(
    spark: SparkSession,
    root: str,
    *,
    queue_root: str | None = None,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Join each request to the first terminal state its execution logs within ten minutes after ``sent_at``.

    An unmatched request is marked ``timed_out`` until a late-arriving entry matches it. Either side may arrive first.
    """
    lake = Lake(spark, root, queue_root)
    terminal_states = lake.stream("execution_states", pace.files_per_batch).filter(
        has_ended(F.col("run_state"))
    )
    events = (
        parse_requests(lake.stream("queue_messages", pace.files_per_batch))
        .unionByName(terminal_states, allowMissingColumns=True)
        .withColumn("event_date", utc_date(F.coalesce("sent_at", "changed_at")))
        .select(*EVENTS.columns)
    )
    return read_completions(
        merge_stream(
            events,
            _merge_batch,
            output or create_scratch_path(spark, "completion"),
            pace,
        )
    )


def read_completions(store: Store, days: Days | None = None) -> DataFrame:
    """Return the completion status of each ingested request, optionally only for those sent on ``days``."""
    first_terminal_state = F.min("ending")
    return (
        store.read(PAIRINGS, days)
        .groupBy("message_id", "execution_id")
        .agg(
            first_terminal_state["run_state"].alias("run_state"),
            first_terminal_state["changed_at"].alias("finished_at"),
            first_terminal_state.isNull().alias("timed_out"),
        )
    )


def _merge_batch(tables: Snapshot, batch: DataFrame) -> None:
    """Append new events and recompute the join for the affected executions only."""
    appended = tables.append_unseen(
        EVENTS, batch.distinct(), "execution_id", DataFrame.subtract
    )
    if not appended.days:
        return
    # The timeout can span midnight: a terminal state may match the previous day, and a request the next day.
    affected_days = _include_offset_days(appended.days, -1)
    requests, terminal_states = prefilter_by_keys(
        appended.rows,
        "execution_id",
        tables.read(EVENTS, affected_days).filter(F.col("message_id").isNotNull()),
        tables.read(EVENTS, _include_offset_days(affected_days, 1)).filter(
            F.col("state_id").isNotNull()
        ),
    )
    joined = join_as_of(
        requests.select("message_id", "execution_id", "sent_at", "event_date"),
        terminal_states,
        key="execution_id",
        probe_time="sent_at",
        entry_time="changed_at",
        entry=log_entry(),
        forward=True,
    )
    terminal_state = F.when(
        F.col("entry.changed_at") <= add_micros("sent_at", COMPLETION_TIMEOUT),
        F.col("entry"),
    )
    tables.append_unseen(
        PAIRINGS,
        joined.withColumn("ending", terminal_state),
        "message_id",
        DataFrame.subtract,
    )


def _include_offset_days(days: Days, offset: int) -> Days:
    return {
        *days,
        *(str(date.fromisoformat(day) + timedelta(days=offset)) for day in days),
    }
