"""Run checkpointed streaming queries that resume after a restart."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dipwatch.sources.store import MergeFn, Store


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query. By default it processes all available files in large batches and stops.

    With ``every_seconds``, the query keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    every_seconds: int | None = None


AVAILABLE_NOW = Pace()


def _start_query(writer: DataStreamWriter, output: str, pace: Pace) -> StreamingQuery:
    trigger = (
        {"processingTime": f"{pace.every_seconds} seconds"}
        if pace.every_seconds
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .start()
    )


def run_stream(
    rows: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output: str,
    pace: Pace,
    mode: str = "append",
) -> None:
    """Call ``batch_fn`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    _start_query(
        rows.writeStream.outputMode(mode).foreachBatch(batch_fn), output, pace
    ).awaitTermination()


@contextmanager
def side_table(rows: DataFrame, path: str, pace: Pace) -> Iterator[None]:
    """Append a stream to a plain Parquet table, exactly once, while the block runs another streaming query."""
    query = _start_query(
        rows.writeStream.format("parquet").option("path", path), path, pace
    )
    try:
        yield
        query.awaitTermination()
    finally:
        query.stop()


def merge_stream(
    rows: DataFrame, merge_fn: MergeFn, output: str, pace: Pace, mode: str = "append"
) -> Store:
    """Merge each micro-batch into the store at ``output`` with exactly-once semantics.

    In append mode, batches that were already committed are skipped. In other output modes, every batch must be
    consumed for Spark to commit its state. Those batches hold cumulative aggregates, which are safe to merge again.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        Store(batch.sparkSession, output).commit(
            merge_fn, batch, "stream" if mode == "append" else None, batch_id
        )

    run_stream(rows, commit_batch, output, pace, mode)
    return Store(rows.sparkSession, output)
