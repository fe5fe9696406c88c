"""Corpus pipeline: filter toxic text, remove near-duplicates, decontaminate, redact PII and tokenize.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except the last preserve
the input schema, including any extra columns. Null and empty texts pass through every stage unchanged, long texts
are never truncated, and empty input produces empty output. This module is part of
``dipwatch.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from dipwatch.llm.corpus import read_benchmark, read_documents, read_labels
from dipwatch.llm.decontamination import drop_leaks, find_leaks
from dipwatch.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from dipwatch.llm.personal_data import find_personal_data, redact
from dipwatch.llm.piece_sampling import PieceModel, encode
from dipwatch.llm.toxicity import drop_toxic, train_toxicity_model
from dipwatch.llm.vocabularies import SENTENCEPIECE_FILE, vocabulary_path
from dipwatch.sources import files
from dipwatch.sources.scratch import create_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled corpus, score each row independently and drop those at 0.5 or above."""
    return drop_toxic(
        docs,
        train_toxicity_model(read_documents(spark, sf_dir), read_labels(spark, sf_dir)),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Rows with a null id are always kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark in ``sf_dir``, regardless of document id."""
    return drop_leaks(docs, find_leaks(docs, read_benchmark(spark, sf_dir)))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags without dropping any rows."""
    return redact(docs, find_personal_data(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its ``doc_id`` and sampled SentencePiece ids."""
    return encode(docs, PieceModel(vocabulary_path(SENTENCEPIECE_FILE)))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's result as Parquet.

    Results are written to ``output``, which defaults to shared scratch space. Rerunning with the same ``output``
    resumes after the last completed stage, so use a new directory for new input.
    """
    output = output or create_scratch_path(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        marker_path = f"{output}/{name}.finished"
        if not files.exists(spark, marker_path):
            attempt_dir = (
                f"{name}/attempt-{len(files.list_names(spark, f'{output}/{name}'))}"
            )
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(f"{output}/{attempt_dir}")
            files.write_text_atomically(spark, marker_path, attempt_dir)
        docs = spark.read.parquet(f"{output}/{files.read_text(spark, marker_path)}")
    return docs
