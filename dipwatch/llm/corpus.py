"""Corpus table readers, and helpers for sampling rows and joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.sources.lake import Lake

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
BENCHMARK = "item_id bigint, text string"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the corpus documents."""
    return Lake(spark, root).read("documents", DOCUMENTS)


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """Read the binary (0 or 1) labels, which cover a subset of the documents."""
    return Lake(spark, root).read("labels", LABELS)


def read_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Read the evaluation items that training data must not contain."""
    return Lake(spark, root).read("benchmark", BENCHMARK)


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest key hashes, with a broadcast hint. ``key`` must be unique.

    Rows are prefiltered by a hash threshold, so the final sort stays small regardless of the input size.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 1)
    candidates = df.filter(key_hash <= 2.0**63 * (2 * size + 100) / max(df.count(), 1))
    return F.broadcast(candidates.orderBy(key_hash).limit(size))


def row_key() -> Column:
    """Build a non-null join key that identifies a row by its document id and text hash."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``row_key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))
