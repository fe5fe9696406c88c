"""Weakly supervised quality classifier: logistic regression on hashed features, trained on label model posteriors.

The features are words, word shapes and shape bigrams. The classifier can therefore score texts on which the
labellers abstain or disagree, at a fraction of the cost of running them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.batches import (
    Batches,
    Words,
    hash_strings,
    mix64,
    segment_ids,
    segment_offsets,
    text_udf,
)
from dipwatch.llm.corpus import bounded_sample, row_key
from dipwatch.llm.replicas import train_replicas
from dipwatch.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    cast_votes,
    fit_label_model,
)
from dipwatch.sources.scratch import materialize, scratch_scope

HASH_BITS = 18

_EXAMPLES_PER_REPLICA = 2_500
_STEPS_PER_BATCH = 40
_RATE = 0.3
_MOMENTUM = 0.9

# Downweight words relative to shapes to avoid overfitting to the vocabulary of the few negative examples.
_WORD_SCALE = 0.3

# Word shapes collapse each run of lowercase letters, uppercase letters or digits to one character and keep symbols.
_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))


@dataclass(frozen=True)
class Features:
    """Sparse feature matrix with one row per text. Values are based on sqrt(feature count / word count)."""

    texts: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Extract hashed features from every word. A text without words has no features."""
        words = Words.of(texts)
        shapes = words.spellings
        for pattern, replacement in _SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        word_hashes = hash_strings(words.spellings)[words.ids]
        shape_hashes = mix64(hash_strings(shapes))[words.ids]
        # Sentinels replace the previous shape for a repeated word (1) and at the start of a text (0).
        prev_shapes = np.where(
            word_hashes == np.roll(word_hashes, 1), 1, np.roll(shape_hashes, 1)
        )
        prev_shapes[segment_offsets(words.counts)[words.counts > 0]] = 0
        buckets = (
            np.stack([word_hashes, shape_hashes, mix64(3 * prev_shapes + shape_hashes)])
            >> (65 - HASH_BITS)
        ).view(np.int64)
        # Word features use the odd column indices.
        flat_indices = (
            segment_ids(words.counts) << HASH_BITS | buckets << 1 | [[1], [0], [0]]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows = flat_indices >> HASH_BITS
        values = np.sqrt(counts / words.counts[rows]) * np.where(
            flat_indices & 1, _WORD_SCALE, 1
        )
        return cls(len(texts), rows, flat_indices & (2**HASH_BITS - 1), values)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's probability of being high quality, or 0 for a text without words."""
        logits = np.bincount(self.rows, weights[self.columns] * self.values, self.texts)
        return np.exp(-np.logaddexp(0, -logits)) * (
            np.bincount(self.rows, minlength=self.texts) > 0
        )

    def gradient(self, weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy between the scores and target probabilities."""
        errors = (self.scores(weights) - targets) / self.texts
        return np.bincount(self.columns, errors[self.rows] * self.values, len(weights))


@dataclass(frozen=True)
class QualityClassifier:
    """Trained classifier weights and the label model that produced the training targets."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text is high quality, or 0 if it is null or has no words."""
        return text_udf(
            lambda texts: pa.array(Features.of(texts).scores(self.weights)), "double"
        )(text)


def _train_scorer(weights: np.ndarray, batches: Batches, wave: int) -> None:
    velocity = np.zeros_like(weights)
    for batch in batches:
        features = Features.of(batch["text"])
        targets = batch["target"].to_numpy()
        for _ in range(_STEPS_PER_BATCH):
            velocity = _MOMENTUM * velocity + features.gradient(weights, targets)
            weights -= _RATE / (1 - _MOMENTUM) / (1 + wave) * velocity


def train_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    *,
    max_examples: int = 20_000,
) -> QualityClassifier:
    """Fit the label model on all rows, then train on the posteriors of up to ``max_examples`` hash-sampled rows.

    Null texts are treated as empty. The label model counts duplicate rows, while the classifier's examples are
    deduplicated by text. ``doc_id`` may be null and is only used for sampling. Other columns are ignored. If the
    input is empty, the classifier scores every text that contains a word as 0.5.
    """
    label_model = fit_label_model(docs, labellers)
    keyed_docs = docs.select(row_key(), "doc_id", "text")
    sampled_keys = bounded_sample(
        keyed_docs.select("row_key").distinct(), "row_key", max_examples
    )
    sample = (
        keyed_docs.join(sampled_keys, "row_key")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    labelled = cast_votes(sample, labellers).withColumn(
        "target", label_model.posterior(F.col("votes"))
    )
    with scratch_scope():
        examples = materialize(
            labelled.select(
                "doc_id", F.make_valid_utf8("text").alias("text"), "target"
            ),
            "examples",
        )
        weights = train_replicas(
            examples,
            "text",
            np.zeros(2**HASH_BITS),
            _train_scorer,
            _EXAMPLES_PER_REPLICA,
        )
    return QualityClassifier(label_model, weights)


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``kept`` flag (score >= 0.5). No shuffle is required."""
    return docs.select("doc_id", classifier.score("text").alias("score")).withColumn(
        "kept", F.col("score") >= 0.5
    )
