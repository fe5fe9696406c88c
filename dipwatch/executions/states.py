"""Incrementally maintain the current state of each execution from the state log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.run_states import log_entry, next_step
from dipwatch.functions.times import utc_date
from dipwatch.operators.joins import without
from dipwatch.sources.lake import Lake
from dipwatch.sources.loads import FULL_LOAD, Load
from dipwatch.sources.scratch import create_scratch_path
from dipwatch.sources.store import Snapshot, Store, Table

ENTRIES = Table(
    "merged_entries",
    "state_id bigint, execution_id string, changed_at timestamp, run_state string, changed_date date",
    day="changed_date",
)
CURRENT_STATES = Table(
    "current_states",
    """execution_id string, run_state string, changed_at timestamp, first_changed_at timestamp, entries bigint,
    next_step string, state_id bigint, first_date date""",
    day="first_date",
)


def execution_state_upsert(
    spark: SparkSession,
    root: str,
    *,
    loads: Sequence[Load] = FULL_LOAD,
    queue_root: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally upsert the state log into a table of each execution's latest state and next step.

    The result is independent of how entries are batched, ordered or duplicated. Reruns pick up new files,
    so late-arriving entries are always included.
    """
    store = Store(spark, output or create_scratch_path(spark, "states"))
    store.commit_loads(
        merge_entries, Lake(spark, root, queue_root).states, "changed_at", loads
    )
    return store.read(CURRENT_STATES).drop("state_id", "first_date")


def merge_entries(tables: Snapshot, entries: DataFrame) -> None:
    """Merge a batch of log entries. Duplicates share a timestamp, so deduplication scans only their day partition."""
    dated_entries = entries.withColumn("changed_date", utc_date("changed_at")).select(
        *ENTRIES.columns
    )
    appended = tables.append_unseen(
        ENTRIES,
        dated_entries.distinct(),
        "state_id",
        partial(without, keys=["state_id"]),
    )
    if appended.days:
        updates = appended.rows.withColumns(
            {"first_changed_at": F.col("changed_at"), "entries": F.lit(1)}
        )
        tables.upsert(CURRENT_STATES, updates, "execution_id", _combine)


def _combine(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("execution_id")
        .agg(
            F.max(log_entry()).alias("latest"),
            F.min("first_changed_at").alias("first_changed_at"),
            F.sum("entries").alias("entries"),
        )
        .select("execution_id", "latest.*", "first_changed_at", "entries")
        .withColumns(
            {
                "next_step": next_step(F.col("run_state")),
                "first_date": utc_date("first_changed_at"),
            }
        )
    )
