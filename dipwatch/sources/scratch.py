"""Scratch storage in the cluster's shared checkpoint directory."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dipwatch.sources.files import TemporaryDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scopes: ContextVar[tuple[ExitStack, ...]] = ContextVar("scratch_scopes", default=())


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        TemporaryDirectory(spark, tempfile.gettempdir(), "dipwatch").path
    )
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Open a scope that deletes its scratch directories on exit."""
    with ExitStack() as scope:
        scope.callback(_scopes.reset, _scopes.set((*_scopes.get(), scope)))
        yield


def create_scratch_dir(
    spark: SparkSession, purpose: str, *, outlast: bool = False
) -> TemporaryDirectory:
    """Create a shared directory tied to the current ``scratch_scope``, or to the Spark application if there is none.

    With ``outlast``, it is tied to the parent scope (or application) instead, for results that outlive the block.
    """
    scratch_dir = TemporaryDirectory(
        spark, _get_checkpoint_dir(spark), f"dipwatch-{purpose}"
    )
    scopes = _scopes.get()[:-1] if outlast else _scopes.get()
    if scopes:
        scopes[-1].callback(scratch_dir.remove)
    return scratch_dir


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Create a directory with ``create_scratch_dir`` and return its path."""
    return create_scratch_dir(spark, purpose).path


def materialize(rows: DataFrame, purpose: str, *, outlast: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch directory and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, purpose, outlast=outlast).path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block for reuse across multiple writes. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def cache_in_scope(rows: DataFrame) -> DataFrame:
    """Cache ``rows`` until the current ``scratch_scope`` exits. Outside a scope, return them uncached."""
    scopes = _scopes.get()
    return scopes[-1].enter_context(cached(rows)) if scopes else rows
