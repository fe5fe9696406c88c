"""Terminal states of a query execution. Matching is case-sensitive; any other value means it is still running."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
CANCELLED = "CANCELLED"


def has_succeeded(state: Column) -> Column:
    """Return whether the execution succeeded. Never null."""
    return state.eqNullSafe(SUCCEEDED)


def has_failed(state: Column) -> Column:
    """Return whether the execution failed or was cancelled. Never null."""
    return state.isNotNull() & state.isin(FAILED, CANCELLED)


def has_ended(state: Column) -> Column:
    """Return whether the state is terminal. Never null."""
    return state.isNotNull() & state.isin(SUCCEEDED, FAILED, CANCELLED)


def next_step(state: Column) -> Column:
    """Map an execution state to the worker's next action: 'check', 'alert' or 'wait'."""
    return (
        F.when(has_succeeded(state), "check")
        .when(has_failed(state), "alert")
        .otherwise("wait")
    )


def log_entry() -> Column:
    """Return a state log row as a struct that sorts chronologically."""
    return F.struct("changed_at", "state_id", "run_state")
