"""Queries that run each operator over an entire stored corpus and return one row per document.

``root`` contains the ``documents``, ``labels`` and ``benchmark`` tables. ``tokenizers`` is the directory of
vocabulary files and defaults to ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.llm.corpus import read_benchmark, read_documents, read_labels, row_key
from dipwatch.llm.decontamination import find_leaks, flag_leaks
from dipwatch.llm.expressions import empty_if_null
from dipwatch.llm.identifiers import KINDS
from dipwatch.llm.language_model import SubwordTokenizer, train_language_model
from dipwatch.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from dipwatch.llm.personal_data import find_personal_data, list_spans
from dipwatch.llm.piece_sampling import PieceModel, encode
from dipwatch.llm.quality_classifier import score_quality, train_quality_classifier
from dipwatch.llm.quality_rules import MINIMAL, apply_policy, build_ledger
from dipwatch.llm.resharding import Layout, reshard, row_size
from dipwatch.llm.token_counts import count_tokens
from dipwatch.llm.toxicity import score_toxicity, train_toxicity_model
from dipwatch.llm.unigrams import unigram_scores
from dipwatch.llm.vocabularies import (
    BYTE_PAIR_FILE,
    SENTENCEPIECE_FILE,
    read_word_pieces,
    vocabulary_path,
)
from dipwatch.sources.lake import Lake
from dipwatch.sources.scratch import materialize, create_scratch_path, scratch_scope

FOLDS = 5


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``FOLDS``, equals ``fold``. Null ids match no fold."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(FOLDS)).eqNullSafe(
        fold
    )


def word_piece_counts(
    spark: SparkSession, root: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's words and greedily matched word pieces."""
    return count_tokens(
        read_documents(spark, root),
        read_word_pieces(vocabulary_path(SENTENCEPIECE_FILE, tokenizers)),
    )


def language_model_scores(
    spark: SparkSession, root: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Score each document with a self-attention model and a unigram model, both trained on four of five folds."""
    docs = read_documents(spark, root)
    held_out = in_fold(1)
    tokenizer = SubwordTokenizer(vocabulary_path(BYTE_PAIR_FILE, tokenizers))
    with scratch_scope():
        encoded = materialize(
            docs.select("doc_id", row_key(), tokenizer.ids("text").alias("ids")),
            "subwords",
        )
        likelihood = train_language_model(
            encoded.filter(~held_out), tokenizer.shape
        ).likelihood("ids")
        scored = encoded.select(
            "doc_id", "row_key", held_out.alias("held_out"), likelihood.alias("model")
        )
        scored = materialize(scored, "likelihoods", outlast=True)
    combined_scores = scored.join(
        unigram_scores(docs, docs.filter(~held_out)), "row_key"
    )
    return combined_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "model.*",
    )


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Compute each document's quality metrics, flag failed rules, and apply the minimal and current policies."""
    ledger = apply_policy(build_ledger(read_documents(spark, root)))
    base_failed = (~MINIMAL.keeps(F.col("failure_bits"))).alias("base_failed")
    metrics = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return ledger.select(
        "doc_id",
        *metrics,
        base_failed,
        "kept",
        "failure_bits",
        "failed_rules",
        "policy_version",
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each document for toxicity with a model trained on the labels from four of five folds."""
    docs = read_documents(spark, root)
    held_out = in_fold(0)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_labels(spark, root).filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Flag whether each document contains benchmark items."""
    docs = read_documents(spark, root)
    return flag_leaks(docs, find_leaks(docs, read_benchmark(spark, root)))


def balanced_shards(
    spark: SparkSession, root: str, *, shards: int = 24, output: str | None = None
) -> DataFrame:
    """Reshard the corpus into shards of roughly equal byte size and return each document's new location.

    The result is read back from the shards. Null text is treated as empty, so its checksum is 0.
    """
    source_layout = Layout.of_files(Lake(spark, root).read_as_stored("documents"))
    resharded = reshard(
        spark, source_layout, shards, output or create_scratch_path(spark, "shards")
    ).read(spark)
    return resharded.select(
        "row.doc_id",
        row_size(F.col("row.text")).alias("size"),
        F.crc32(empty_if_null("row.text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by kind (``KINDS`` order, then others) and start."""

    def to_sort_key(span: Column) -> Column:
        rank = F.array_position(F.array(*map(F.lit, KINDS), span["kind"]), span["kind"])
        return F.struct(
            rank, *(span[field].alias(field) for field in ("kind", "start", "end"))
        )

    sorted_spans = F.sort_array(F.transform(spans, to_sort_key))
    return F.array_join(
        F.transform(
            sorted_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the spans identified by format alone."""
    docs = read_documents(spark, root)
    base_spans = F.col("base_spans")
    counts = (
        F.size(base_spans) - F.size(F.array_remove(base_spans["kind"], kind))
        for kind in KINDS
    )
    return list_spans(docs, find_personal_data(docs)).select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in zip(KINDS, counts)),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.concat(base_spans, "added_spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each document's quality with a weakly supervised classifier that needs no labelled data."""
    docs = read_documents(spark, root)
    return score_quality(docs, train_quality_classifier(docs))


def sampled_pieces(
    spark: SparkSession, root: str, *, seed: int = 0, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document with a sampled SentencePiece segmentation, and check that it decodes to the same text."""
    model = PieceModel(vocabulary_path(SENTENCEPIECE_FILE, tokenizers))
    return encode(read_documents(spark, root), model, seed=seed)


def near_duplicate_groups(
    spark: SparkSession, root: str, *, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate group and mark the first in each group as kept."""
    return group_near_duplicates(
        read_documents(spark, root), SimilarityConfig(shingle_words, percent)
    )


QUERIES = (
    word_piece_counts,
    language_model_scores,
    quality_rule_verdicts,
    toxicity_scores,
    benchmark_leaks,
    balanced_shards,
    personal_data_spans,
    quality_scores,
    sampled_pieces,
    near_duplicate_groups,
)
