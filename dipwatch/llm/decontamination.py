"""Benchmark contamination detection using SimHash windows and exact verification. No Python runs on executors.

1. For each item, pick the largest window size that fits it and the largest that fits half of it. Index its windows
   of both sizes at every offset.
2. Filter out documents whose full text contains too few of any item's shingles to pass step 4. Split the rest into
   sliding windows of the indexed sizes, also at every offset.
3. Use the multi-index to find every pair of windows whose fingerprints are within the Hamming radius.
4. Compare the item-sized passage around each matching window with the item by weighted shingle containment.

Items that are too short for any window are matched exactly against each document's word n-grams of the same length.

Words are case-insensitive runs of letters and digits, so matching ignores punctuation, spacing and case.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.corpus import pack_rows, row_key
from dipwatch.llm.expressions import (
    drop_last,
    with_columns_evaluated_once,
    let,
    extract_matches,
)
from dipwatch.llm.simhash import (
    LARGEST_WINDOW,
    fingerprint_windows,
    index_keys,
    probe_keys,
)
from dipwatch.operators.skew import skew_aware_join, broadcast_if_small
from dipwatch.sources.scratch import materialize, scratch_scope

# Maps each window size to the minimum word count it is used for, which lets the window fit at several offsets.
WINDOW_SIZES = {5: 7, 7: 10, 11: 14, 15: 19, 23: 29, 31: 39, 47: 59, LARGEST_WINDOW: 79}
SHINGLE_WORDS = 3

# Extend each passage by this many words at both ends to allow for insertions.
_SLACK = 4
_SHORT_WORD_LENGTH = 3


def _words() -> Column:
    return extract_matches(F.upper("text"), r"[\p{L}\p{M}\p{N}]+")


def _feature_hashes(words: Column) -> Column:
    """Hash every word except the last. Short words occur in any window, so they are hashed with the next word."""

    def hash_words(tokens: Column) -> Column:
        def hash_word(word: Column, i: Column) -> Column:
            return F.xxhash64(
                word, F.when(F.octet_length(word) <= _SHORT_WORD_LENGTH, tokens[i + 1])
            )

        return F.transform(drop_last(tokens, 1), hash_word)

    return let(words, hash_words)


def _largest_window_size(words: Column) -> Column:
    """Return the largest window size for the given word count, or null if none fits."""
    return F.greatest(
        *(F.when(words >= min_words, size) for size, min_words in WINDOW_SIZES.items())
    )


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _shingles(words: Column, combine: Callable[..., Column] = _join_words) -> Column:
    def build_shingles(tokens: Column) -> Column:
        starts = drop_last(tokens, SHINGLE_WORDS - 1)
        return F.transform(
            starts, lambda _, i: combine(*(tokens[i + k] for k in range(SHINGLE_WORDS)))
        )

    return F.array_distinct(let(words, build_shingles))


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    """Return the distinct items that contain words, with their ``item`` key, ``words`` and any window ``sizes``."""
    keyed = benchmark.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", "text"
    ).distinct()
    sizes = F.array_compact(
        F.array(
            _largest_window_size(F.size("words")),
            _largest_window_size(F.shiftright(F.size("words"), 1)),
        )
    )
    items = with_columns_evaluated_once(keyed, words=_words()).select(
        "item", "item_id", "words", F.array_distinct(sizes).alias("sizes")
    )
    return items.filter(F.size("words") > 0)


def _item_windows(items: DataFrame) -> DataFrame:
    hashed = with_columns_evaluated_once(
        items, length=F.size("words"), hashes=_feature_hashes(F.col("words"))
    )
    starts = F.sequence(F.lit(0), F.size("hashes") - F.col("size"))
    windows = hashed.withColumn("size", F.explode("sizes")).withColumn(
        "start", F.explode(starts)
    )
    return fingerprint_windows(windows, "item", "length")


def _prefilter_by_similarity(
    docs: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep documents whose full text reaches ``min_similarity`` with an item, since no passage can score higher."""
    words = F.split("part.shingle", " ")
    shingle_hash = F.xxhash64(*(words[i] for i in range(SHINGLE_WORDS))).alias(
        "shingle_hash"
    )
    lookup = materialize(
        weights.select(shingle_hash, "part.item", "weight", "total"), "shingle-hashes"
    )
    texts = docs.select("doc_id", "text")
    hashed = with_columns_evaluated_once(
        texts, text_hash=F.xxhash64("text"), hashes=_shingles(_words(), F.xxhash64)
    )
    shingles = hashed.select(
        "doc_id", "text_hash", F.explode("hashes").alias("shingle_hash")
    )
    overlap = skew_aware_join(shingles, lookup, "shingle_hash").groupBy(
        "doc_id", "text_hash", "item"
    )
    matches = overlap.agg((F.sum("weight") / F.max("total")).alias("share")).filter(
        F.col("share") >= min_similarity
    )
    keys = materialize(
        matches.select(F.struct("doc_id", "text_hash").alias("row_key")), "reached"
    )
    filtered_docs = pack_rows(texts).join(
        broadcast_if_small(keys), "row_key", "left_semi"
    )
    return materialize(filtered_docs.select("row.*"), "within-reach")


def _build_probes(docs: DataFrame, sizes: list[int]) -> DataFrame:
    hashed = with_columns_evaluated_once(
        docs.select("doc_id", "text"),
        text_hash=F.xxhash64("text"),
        hashes=_feature_hashes(_words()),
    )
    last_start = F.size("hashes") - F.col("size")
    sized = hashed.select(
        "*", F.explode(F.lit(sizes).cast("array<int>")).alias("size")
    ).filter(last_start >= 0)
    windows = sized.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
    return fingerprint_windows(windows, "doc_id", "text_hash").withColumn(
        "key", F.explode(probe_keys())
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, radius: int, index_rows: int
) -> DataFrame:
    """Return the candidate items and their word offsets, as ``suspects``, for each document with a matching window.

    The probes are many times larger than the texts and are never shuffled. The index is broadcast instead, in blocks
    of about ``index_rows`` rows, and ``docs`` is scanned once per block.
    """
    windows = materialize(_item_windows(items), "item-windows").withColumn(
        "keys", index_keys(radius)
    )
    sizes, num_rows = windows.agg(F.collect_set("size"), F.sum(F.size("keys"))).first()
    probes = _build_probes(docs, sorted(sizes))
    num_blocks = (num_rows or 0) // index_rows + 1

    def probe_block(block: int) -> DataFrame:
        block_df = windows.filter(
            F.pmod(F.xxhash64("item", "size", "start"), F.lit(num_blocks)) == block
        )
        index = block_df.selectExpr(
            "explode(keys) AS key",
            "fingerprint AS indexed",
            "start AS offset",
            "item",
            "length",
        )
        pairs = probes.join(F.broadcast(index), "key").filter(
            F.expr("bit_count(fingerprint ^ indexed)") <= radius
        )
        candidate = F.struct(
            "item", "length", (F.col("start") - F.col("offset")).alias("first_word")
        )
        return materialize(
            pairs.select("doc_id", "text_hash", candidate.alias("suspect")),
            "near-windows",
        )

    matches = reduce(DataFrame.union, map(probe_block, range(num_blocks)))
    per_document = matches.groupBy(F.struct("doc_id", "text_hash").alias("row_key"))
    return per_document.agg(F.collect_set("suspect").alias("suspects"))


def _shingle_weights(items: DataFrame) -> DataFrame:
    """Return each item's shingles with their IDF ``weight`` and the item's ``total``. Common shingles weigh less."""
    shingles = items.select(
        "item", "item_id", F.explode(_shingles(F.col("words"))).alias("shingle")
    )
    # Integer weights sum to the same value in any order, so results do not depend on partitioning.
    idf = (
        F.round(1e6 * F.log1p(items.count() / F.count("*")))
        .cast("long")
        .alias("weight")
    )
    weighted = shingles.join(shingles.groupBy("shingle").agg(idf), "shingle")
    totals = weighted.groupBy("item").agg(F.sum("weight").alias("total"))
    return weighted.join(totals, "item").select(
        F.struct("item", "shingle").alias("part"), "item_id", "weight", "total"
    )


def _find_exact_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``first_word`` offset of each exact match of an item. Skips scanning texts if there are no items."""
    lookup = items.select(
        "item_id", F.col("words").alias("wanted"), F.xxhash64("words").alias("run_hash")
    )
    lookup = materialize(lookup, "short-items")
    (lengths,) = lookup.agg(F.collect_set(F.size("wanted"))).first()
    texts = with_columns_evaluated_once(
        docs.select("doc_id", "text").filter(F.lit(bool(lengths))),
        row_key=row_key(),
        words=_words(),
    )
    first_word = F.col("first_word")
    last_start = F.size("words") - F.col("length")
    sized = texts.withColumn(
        "length", F.explode(F.lit(lengths).cast("array<int>"))
    ).filter(last_start >= 0)
    ngrams = sized.withColumn("first_word", F.explode(F.sequence(F.lit(0), last_start)))
    ngrams = ngrams.select(
        "row_key",
        first_word,
        F.slice("words", first_word + 1, F.col("length")).alias("run"),
    )
    matches = skew_aware_join(
        ngrams.withColumn("run_hash", F.xxhash64("run")), lookup, "run_hash"
    ).filter("run = wanted")
    return matches.select(
        "row_key", "item_id", first_word, F.lit(1.0).alias("similarity")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    radius: int = 7,
    min_similarity: float = 0.6,
    index_rows: int = 1_000_000,
) -> DataFrame:
    """Return one row for each document and ``benchmark`` item (``item_id``, ``text``) that it contains.

    Each row has the document's ``row_key`` and ``doc_id``, the ``item_id``, the ``first_word`` of the best passage
    (zero-based; earliest on ties) and its ``similarity``: the fraction of the item's shingle weight in the passage. A
    passage is reported if it reaches ``min_similarity`` and one of its windows is within Hamming distance ``radius``
    of an item window. A window match is guaranteed, at any position in a text of any length, if the item is copied in
    full, or if half of an item of 14 or more words is intact, as after any single edit. Each item uses about 2,500
    of the ``index_rows`` at a radius of 7, and 150 at a radius of 3.

    Items shorter than seven words match wherever all their words appear consecutively, even by chance. Null texts
    and texts without words match nothing. Null ids are preserved, duplicate rows count once, and other columns are
    ignored.
    """
    with scratch_scope():
        all_items = materialize(_prepare_items(benchmark), "items")
        items = all_items.filter(F.size("sizes") > 0)
        short_items = all_items.filter(F.size("sizes") == 0)
        weights = materialize(_shingle_weights(items), "weights")
        filtered_docs = _prefilter_by_similarity(docs, weights, min_similarity)
        candidates = broadcast_if_small(
            materialize(
                _find_candidates(filtered_docs, items, radius, index_rows), "candidates"
            )
        )
        candidate_docs = with_columns_evaluated_once(
            filtered_docs.select(row_key(), "text").join(candidates, "row_key"),
            words=_words(),
        )
        first_word = F.col("first_word")
        length = F.col("length")
        start = F.greatest(first_word - _SLACK, F.lit(0))
        passage = F.slice("words", start + 1, first_word + length + _SLACK - start)
        passages = candidate_docs.select("row_key", "words", F.inline("suspects"))
        passages = materialize(
            passages.select("row_key", "item", first_word, passage.alias("words")),
            "passages",
        )

        shingles = passages.withColumn("shingle", F.explode(_shingles(F.col("words"))))
        keyed_shingles = shingles.select(
            "row_key", "item", first_word, F.struct("item", "shingle").alias("part")
        )
        overlap = skew_aware_join(keyed_shingles, weights, "part")
        similarity = (F.sum("weight") / F.max("total")).alias("similarity")
        scored = overlap.groupBy("row_key", "item", "item_id", first_word).agg(
            similarity
        )
        verified = scored.filter(F.col("similarity") >= min_similarity).drop("item")
        verified = verified.unionByName(_find_exact_matches(docs, short_items))
        best_start = F.greatest(
            F.max_by(first_word, F.struct("similarity", -first_word)), F.lit(0)
        ).alias("first_word")
        leaks = verified.groupBy("row_key", "item_id").agg(
            best_start, F.max("similarity").alias("similarity")
        )
        return materialize(
            leaks.withColumn("doc_id", F.col("row_key.doc_id")), "leaks", outlast=True
        )


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, leaked item count (``n_items``) and maximum ``similarity``."""
    leak_stats = leaks.groupBy("row_key").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    flagged = (
        docs.select("doc_id", row_key())
        .join(leak_stats, "row_key", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return flagged.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Remove contaminated documents, preserving all columns."""
    return (
        pack_rows(docs)
        .join(broadcast_if_small(leaks.select("row_key")), "row_key", "left_anti")
        .select("row.*")
    )
