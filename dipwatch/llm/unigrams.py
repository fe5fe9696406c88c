"""Unigram baseline for language models: each text's probability under smoothed corpus word counts."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.batches import (
    BATCH_BYTES,
    Batches,
    Words,
    to_list_array,
    map_slices,
    segment_offsets,
    to_struct_array,
    text_udf,
)
from dipwatch.sources.scratch import materialize

# End-of-text token. It can't collide with a word, because words contain no spaces.
_END_TOKEN = " "

# Tokens with at least this relative frequency in the training data are sent to every task. Their number is bounded by
# its inverse, and none exceeds 64 bytes, because longer words are replaced by their digest.
COMMON_SHARE = 2.0**-22
_MAX_WORD_LENGTH = 63

_TOKENS_PER_TASK = 1_000_000


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append the end-of-text token."""
    words = Words.of(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(words.spellings), _MAX_WORD_LENGTH)
    digests = [
        hashlib.sha256(word.encode()).hexdigest()
        for word in words.spellings.filter(is_long).to_pylist()
    ]
    vocab = pc.replace_with_mask(
        words.spellings, is_long, pa.array(digests, texts.type)
    )
    ids = np.insert(words.ids, np.cumsum(words.counts), len(vocab))
    return Words(
        pa.concat_arrays([vocab, pa.array([_END_TOKEN], texts.type)]),
        ids,
        words.counts + 1,
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return the exact ``count`` of each ``token`` across all texts."""

    def count_batches(batches: Batches) -> Batches:
        for tokens in (_tokenize(batch["text"]) for batch in batches):
            yield pa.record_batch(
                {"token": tokens.spellings, "count": np.bincount(tokens.ids)}
            )

    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    partial_counts = map_slices(
        texts, "text", count_batches, "token string, count long", BATCH_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _token_stats(text: str, common: pa.Table) -> Column:
    """Return a text's number of ``tokens``, the score ``gain`` of common over unseen tokens, and its ``rare`` tokens."""

    def compute_stats(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        counts = (
            common["count"]
            .take(pc.index_in(tokens.spellings, common["token"]))
            .fill_null(0)
            .to_numpy()
        )
        gains = np.log10(2 * counts + 1)[tokens.ids]
        offsets = segment_offsets(tokens.counts)
        rare_positions = np.flatnonzero(gains == 0)
        n_rare = np.diff(
            rare_positions.searchsorted(offsets), append=len(rare_positions)
        )
        rare_tokens = to_list_array(
            tokens.spellings.take(tokens.ids[rare_positions]), n_rare
        )
        return to_struct_array(
            tokens=tokens.counts, gain=np.add.reduceat(gains, offsets), rare=rare_tokens
        )

    return text_udf(
        compute_stats, "tokens long, gain double, rare array<string>", BATCH_BYTES
    )(text)


def unigram_scores(docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``base_score`` and ``train_tokens`` for each distinct ``row_key``.

    Tokens are the ASCII-lowercased words plus an end-of-text token; a null text has only the latter. A token seen
    c times in ``train_docs`` (N tokens, vocabulary size V) scores log10((c + 0.5) / (N + 0.5 (V + 1))), and is known
    if c > 0. Counts are exact. Common tokens are looked up map-side, so only rare tokens are shuffled.
    """
    counts = materialize(count_words(train_docs), "word-counts")
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    count = F.col("count")
    is_common = count >= total_tokens * COMMON_SHARE
    stats = _token_stats("text", counts.filter(is_common).toArrow())
    doc_stats = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), stats.alias("tally")
    )

    # Attach each row's stats to its first rare token. Rows with none get their own join key, which never matches.
    rare = doc_stats.select("doc_id", "text_hash", "tally.*")
    rare = rare.withColumn("common", F.col("tokens") - F.size("rare")).select(
        "*", F.posexplode_outer("rare")
    )
    join_key = F.coalesce(
        "col",
        F.concat(F.lit(_END_TOKEN), F.xxhash64("doc_id", "text_hash").cast("string")),
    )
    stats = F.when(
        F.coalesce("pos", F.lit(0)) == 0, F.struct("tokens", "common", "gain")
    )
    rare = rare.select(
        "doc_id", "text_hash", join_key.alias("token"), stats.alias("tally")
    )
    n_partitions = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        vocab_size // _TOKENS_PER_TASK,
    )
    rare_counts = (
        counts.filter(~is_common)
        .repartition(n_partitions, "token")
        .hint("shuffle_hash")
    )
    joined = rare.repartition(n_partitions, "token").join(rare_counts, "token", "left")

    doc_totals = joined.groupBy("doc_id", "text_hash").agg(
        F.count("tally").alias("copies"),
        F.max("tally.tokens").alias("n_tokens"),
        (F.sum("tally.common") + F.count(count)).alias("known"),
        (
            F.sum("tally.gain") + F.coalesce(F.sum(F.log10(2 * count + 1)), F.lit(0))
        ).alias("gain"),
    )
    unseen_log_prob = math.log10(0.5 / (total_tokens + 0.5 * (vocab_size + 1)))
    return doc_totals.select(
        F.struct("doc_id", "text_hash").alias("row_key"),
        "n_tokens",
        F.expr("known DIV copies").alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (F.col("gain") / F.col("copies") + F.col("n_tokens") * unseen_log_prob).alias(
            "base_score"
        ),
    )
