"""Toxicity classification based on which of two zstandard dictionaries compresses a text's windows better.

Only about one word in fifty of a toxic document is toxic. Dictionaries trained naively on the two classes differ
mostly by chance, and that noise outweighs the few bytes saved on those words. Two steps remove it:

- Every word is encoded as an 8-byte hash code before compression, so that only whole words can match.
- Each dictionary holds the words significantly associated with its class, plus a shared set of common words.

A window's *gain* is the number of bytes the toxic dictionary saves over the ordinary one. Two logistic regressions,
fitted on out-of-fold gains, calibrate the scores. One uses all of a text's gains and its length. The other uses only
the highest-gain passage, so no amount of clean text can dilute it. The final score is the higher of the two.
"""

from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.batches import (
    Batches,
    Words,
    hash_strings,
    to_list_array,
    map_slices,
    to_struct_array,
    text_udf,
)
from dipwatch.llm.corpus import bounded_sample
from dipwatch.llm.superminhash import ShingleSets
from dipwatch.sources.scratch import materialize, scratch_scope

WINDOW_WORDS = 64

# A passage is a run of up to this many windows, so any 320 consecutive words fit within one.
PASSAGE_WINDOWS = 6

# Maximum numbers of class-specific and common words in the dictionaries, selected by document frequency.
TYPICAL_WORDS = 8_000
COMMON_WORDS = 500

# Minimum frequency ratio and log-likelihood ratio for a word to count as class-specific.
MIN_RATIO = 20
MIN_EVIDENCE = 8

_FOLDS = 5
_COPY_TESTS = 3

# The two compressed sizes can differ by this many bytes even without any class-specific word.
_NOISE_BYTES = 1

# A single word saves fewer bytes than its code size. Long clean texts inevitably match an isolated dictionary word.
_CODE_BYTES = 8

# Prior means and precisions for the ``_features`` weights. Spurious gains grow with text length.
_PRIOR_WEIGHTS = np.array([0, 0, 0, -1.0, 0])
_PRIOR_STRENGTHS = np.array([0.1, 0.1, 0.1, 10, 0.1])

# Masks over ``_features`` for the two regressions: whole text and highest-gain passage.
_CURVES = np.array([[1, 1, 1, 1, 0], [1, 0, 0, 0, 1]])


def _encode_texts(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as an array of word hash codes, ignoring case and punctuation."""
    words = Words.of(texts)
    codes = hash_strings(
        pc.replace_substring_regex(pc.utf8_lower(words.spellings), r"[^\pL\pN]+", "")
    )
    return np.split(codes[words.ids], np.cumsum(words.counts))[:-1]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Hash chain search finds every dictionary word, whereas the fast strategies miss some at random.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=17,
        chain_log=17,
        search_log=4,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + content + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _max_passage_gain(gains: list[int]) -> int:
    """Return the maximum gain of any passage, or 0 if none is positive."""
    passages = (
        gains[i : i + PASSAGE_WINDOWS] for i, gain in enumerate(gains) if gain > 0
    )
    return max((max(accumulate(passage)) for passage in passages), default=0)


@dataclass(frozen=True)
class Dictionaries:
    """The raw contents of the two compression dictionaries."""

    ordinary: bytes
    toxic: bytes

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return each text's peak gain, total gain, window count, ``_max_passage_gain`` and peak window index."""
        compress_ordinary = _compressor(self.ordinary).compress
        compress_toxic = _compressor(self.toxic).compress
        # zstandard stores a block uncompressed unless it shrinks by a minimum amount. Zero padding ensures it does.
        padding = bytes(64)
        metrics = np.zeros((len(texts), 5), np.int64)
        for row, codes in enumerate(_encode_texts(texts)):
            windows = (
                codes[i : i + WINDOW_WORDS].tobytes() + padding
                for i in range(0, len(codes), WINDOW_WORDS)
            )
            gains = (
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            )
            gains = [gain if abs(gain) > _NOISE_BYTES else 0 for gain in gains] or [0]
            metrics[row] = (
                max(gains),
                sum(gains),
                len(gains),
                _max_passage_gain(gains),
                gains.index(max(gains)),
            )
        return metrics


def _features(metrics: np.ndarray) -> np.ndarray:
    """Build the feature matrix. Length only controls for spurious gains, so texts without gain get just an intercept."""
    peak, total, n_windows, passage = np.maximum(metrics[:, :4], 0).T
    log_length = (peak > 0) * np.log(n_windows)
    log_passage = (passage >= _CODE_BYTES) * np.log1p(passage)
    return np.column_stack(
        [np.ones(len(peak)), np.log1p(peak), np.log1p(total), log_length, log_passage]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries and the weights of each regression that maps their gains to a probability."""

    dictionaries: Dictionaries
    calibration: np.ndarray

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1), ``peak_gain`` and ``peak_word``, the peak window's word offset.

        Every window is scored regardless of text length, and ties resolve to the first window. Null and empty texts
        score the same as any other text without gain.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            metrics = self.dictionaries.measure(texts)
            score = _logistic(
                (_features(metrics)[:, None] * self.calibration).sum(axis=2).max(axis=1)
            )
            return to_struct_array(
                score=score,
                peak_gain=metrics[:, 0],
                peak_word=metrics[:, 4] * WINDOW_WORDS,
            )

        return text_udf(score_batch, "score double, peak_gain long, peak_word long")(
            text
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a bounded sample of labelled texts with their distinct ``codes`` and a cross-validation ``fold``.

    Near-duplicates are removed; otherwise every rare word in a heavily duplicated toxic text would look toxic.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        codes = [
            np.unique(text_codes).view(np.int64) for text_codes in _encode_texts(texts)
        ]
        signatures = ShingleSets.of(texts, 3).signatures(_COPY_TESTS).view(np.int64)
        return to_struct_array(
            codes=to_list_array(
                np.concatenate(codes),
                np.array([len(text_codes) for text_codes in codes]),
            ),
            marks=to_list_array(
                signatures.reshape(-1), np.full(len(texts), _COPY_TESTS)
            ),
        )

    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sample = bounded_sample(doc_labels, "doc_id", max_examples)
    texts = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(sample, "doc_id")
    )
    texts = texts.select(
        F.xxhash64("text", "toxic").alias("key"), "text", "toxic"
    ).distinct()
    features = text_udf(featurize, "codes array<long>, marks array<long>")("text")
    featurized = materialize(
        texts.withColumn("about", features).select(*texts.columns, "about.*"),
        "examples",
    )
    buckets = featurized.select("key", "toxic", F.explode("marks").alias("mark"))
    min_keys = buckets.groupBy("mark", "toxic").agg(F.min("key").alias("key"))
    deduped_keys = (
        min_keys.groupBy("key")
        .count()
        .filter(F.col("count") == _COPY_TESTS)
        .select("key")
    )
    return featurized.join(F.broadcast(deduped_keys), "key").withColumn(
        "fold", F.pmod("key", F.lit(_FOLDS))
    )


def _train_dictionaries(examples: DataFrame) -> list[Dictionaries]:
    """Train a dictionary pair with each fold held out, followed by a final pair on all examples."""
    fold = F.col("fold")
    ordinary = F.col("ordinary")
    toxic = F.col("toxic")
    fold_counts = (
        F.struct(
            F.count_if((fold != k) & ~toxic).alias("ordinary"),
            F.count_if((fold != k) & toxic).alias("toxic"),
        )
        for k in range(_FOLDS + 1)
    )
    words = examples.select("fold", "toxic", F.explode("codes").alias("code")).groupBy(
        "code"
    )
    words = materialize(
        words.agg(
            F.count("*").alias("docs"), F.array(*fold_counts).alias("seen")
        ).filter("docs > 1"),
        "words",
    )
    counts = words.select(
        "code", "docs", F.posexplode("seen").alias("fold", "own")
    ).select("*", "own.*")

    totals = counts.groupBy("fold").agg(
        ((F.sum(toxic) + 1) / (F.sum(ordinary + toxic) + 2)).alias("toxic_share")
    )
    class_words = counts.join(F.broadcast(totals), "fold").select(
        "code", "docs", "fold", _typical_class().alias("of")
    )
    class_words = (
        class_words.dropna()
        .orderBy(F.desc("docs"), "code", "fold")
        .take(TYPICAL_WORDS * (_FOLDS + 1))
    )
    common_codes = [
        word.code for word in words.orderBy(F.desc("docs"), "code").take(COMMON_WORDS)
    ]

    def build_dictionaries(held_out: int) -> Dictionaries:
        classes = dict(
            islice(
                ((word.code, word.of) for word in class_words if word.fold == held_out),
                TYPICAL_WORDS,
            )
        )
        shared = [code for code in common_codes if code not in classes]
        contents = (
            [code for code in classes if classes[code] == label] + shared
            for label in ("ordinary", "toxic")
        )
        return Dictionaries(
            *(np.array(codes, np.int64).tobytes() for codes in contents)
        )

    return [build_dictionaries(k) for k in range(_FOLDS + 1)]


def _typical_class() -> Column:
    """Return the class a word is specific to, if any, based on its ``ordinary`` and ``toxic`` document counts."""
    priors = {"ordinary": 1 - F.col("toxic_share"), "toxic": F.col("toxic_share")}
    total = F.greatest(F.col("ordinary") + F.col("toxic"), F.lit(1))
    llr = sum(
        F.col(label) * F.log(F.greatest(label, F.lit(1)) / (total * prior))
        for label, prior in priors.items()
    )

    def when_dominant(label: str, other: str) -> Column:
        return F.when(
            F.col(label) / priors[label]
            >= MIN_RATIO * (F.col(other) + 0.5) / priors[other],
            label,
        )

    return F.when(
        llr >= MIN_EVIDENCE,
        F.coalesce(
            when_dominant("ordinary", "toxic"), when_dominant("toxic", "ordinary")
        ),
    )


def _calibrate(
    examples: DataFrame, fold_dictionaries: list[Dictionaries]
) -> np.ndarray:
    """Fit the weights of each regression in ``_CURVES`` on out-of-fold gains."""
    columns = ["peak", "total", "windows", "passage", "toxic"]

    def compute_metrics(batches: Batches) -> Batches:
        for batch in batches:
            for fold, dictionaries in enumerate(fold_dictionaries):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                *metrics, _ = dictionaries.measure(held_out["text"]).T
                yield pa.record_batch([*metrics, held_out["toxic"]], columns)

    texts = examples.select(
        F.make_valid_utf8("text").alias("text"), "fold", F.col("toxic").cast("long")
    )
    metrics_table = map_slices(
        texts, "text", compute_metrics, ", ".join(f"{name} long" for name in columns)
    ).toArrow()
    rows = np.column_stack([column.to_numpy() for column in metrics_table.columns])
    # Add one synthetic ordinary example without gain, so the model predicts ordinary when there is no training data.
    rows, counts = np.unique(
        np.vstack([rows, [0, 0, 1, 0, 0]]), axis=0, return_counts=True
    )
    return np.array(
        [
            mask * _fit_logistic(mask * _features(rows), rows[:, -1], counts)
            for mask in _CURVES
        ]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        scores = _logistic(features @ weights)
        gradient = features.T @ (counts * (scores - labels)) + _PRIOR_STRENGTHS * (
            weights - _PRIOR_WEIGHTS
        )
        hessian = features.T * (counts * scores * (1 - scores)) @ features + np.diag(
            _PRIOR_STRENGTHS
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
    return weights


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 50_000
) -> ToxicityModel:
    """Train on a hash-based sample of up to ``max_examples`` documents from ``labels`` (``doc_id``, ``toxic``).

    Label rows with nulls and null texts are skipped, an id with conflicting labels is toxic, and duplicates count
    once. Other columns are ignored. With no toxic examples, or no examples at all, the model always predicts ordinary.
    """
    with scratch_scope():
        examples = _sample_examples(docs, labels, max_examples)
        *fold_dictionaries, final_dictionaries = _train_dictionaries(examples)
        return ToxicityModel(
            final_dictionaries, _calibrate(examples, fold_dictionaries)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``verdict`` fields and ``predicted`` label: 1 if the score is >= 0.5, else 0."""
    scored = docs.select("doc_id", model.verdict("text").alias("verdict"))
    predicted = (F.col("verdict.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "verdict.score", predicted, "verdict.peak_gain", "verdict.peak_word"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows that score below the threshold, with all their columns. Nothing is shuffled."""
    return docs.filter(model.verdict("text")["score"] < threshold)
