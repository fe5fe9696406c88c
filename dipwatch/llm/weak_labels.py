"""Heuristic labellers, and a label model that estimates their accuracies from their agreement alone.

The model follows Dawid and Skene (1979): labellers vote independently given a document's latent class, each with
its own accuracy. Expectation-maximization runs on vote pattern counts aggregated over all documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.expressions import (
    WORD_PATTERN,
    with_columns_evaluated_once,
    count_matches,
    extract_matches,
)

# Limits the number of vote patterns collected to the driver to 3 ** MAX_LABELLERS.
MAX_LABELLERS = 12

_INITIAL_ACCURACY = 0.7
_PRIOR_VOTES = 5


@dataclass(frozen=True)
class Labeller:
    """A rule on ``compute_text_statistics``: votes ``bad``, else ``good``, if that SQL condition holds, or abstains."""

    name: str
    bad: str = "false"
    good: str = "false"


LABELLERS = (
    Labeller(
        "plain_words",
        bad="words >= 20 AND plain < 0.5 * words",
        good="plain > 0.6 * words AND varied",
    ),
    Labeller(
        "function_words",
        bad="short_kinds < least(0.06 * words, 8)",
        good="short_kinds > least(0.1 * words, 16)",
    ),
    Labeller(
        "variety", bad="NOT varied", good="kinds > 0.6 * words AND plain > 0.3 * words"
    ),
    Labeller(
        "sentences",
        bad="words >= 40 AND sentences NOT BETWEEN words / 40 AND words / 3",
        good="sentences BETWEEN words / 20 AND words / 4",
    ),
    Labeller("symbols", bad="symbols > 0.1 * words", good="symbols = 0 AND varied"),
    Labeller("shouting", bad="shouted > 0.3 * words"),
    Labeller("length", bad="words < 20", good="words > 200"),
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with the statistics available to labellers.

    The counts are ``words``, ``kinds`` (distinct words), ``plain`` (words of lowercase letters only), ``short_kinds``
    (distinct short plain words), ``sentences``, ``symbols`` and ``shouted`` (uppercase runs). ``varied`` flags
    lexically diverse texts.
    """
    tokenized = with_columns_evaluated_once(
        docs.select("doc_id", "text"), tokens=extract_matches("text", WORD_PATTERN)
    )
    tokenized = with_columns_evaluated_once(
        tokenized,
        lower=F.filter("tokens", lambda word: word.rlike(r"\A[\p{Ll}\p{Lo}]++\z")),
    )
    stats = with_columns_evaluated_once(
        tokenized,
        words=F.size("tokens"),
        kinds=F.size(F.array_distinct("tokens")),
        plain=F.size("lower"),
        short_kinds=F.size(
            F.array_distinct(F.filter("lower", lambda word: F.length(word) <= 3))
        ),
        sentences=count_matches("text", r"[.!?。](?<![.!?].)(?!\S)"),
        symbols=count_matches("text", r"[#*$%&|<>{}!]"),
        shouted=count_matches("text", r"\p{Lu}{2,}"),
    )
    # The vocabulary of natural prose grows sublinearly with its length (Heaps' law).
    return stats.drop("tokens", "lower").withColumn(
        "varied", F.col("kinds") >= 0.8 * F.pow("words", 0.8)
    )


def cast_votes(docs: DataFrame, labellers: Sequence[Labeller]) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``votes``, one per labeller: 1 (good), -1 (bad) or 0 (abstain)."""
    votes = (
        F.when(F.expr(labeller.bad), -1).when(F.expr(labeller.good), 1).otherwise(0)
        for labeller in labellers
    )
    return compute_text_statistics(docs).select(
        "doc_id", "text", F.array(*votes).alias("votes")
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, each labeller's accuracy when it votes, and the document count."""

    good_share: float
    accuracies: np.ndarray
    documents: int

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, iterations: int = 200
    ) -> "LabelModel":
        """Fit the model to distinct vote patterns and their counts."""
        model = cls(
            0.5, np.full(patterns.shape[1], _INITIAL_ACCURACY), int(counts.sum())
        )
        for _ in range(iterations):
            good_counts = counts / (
                1
                + np.exp(
                    -_log_odds(model.good_share)
                    - patterns @ _log_odds(model.accuracies)
                )
            )
            correct_votes = good_counts @ (patterns > 0) + (counts - good_counts) @ (
                patterns < 0
            )
            accuracies = (correct_votes + _PRIOR_VOTES * _INITIAL_ACCURACY) / (
                counts @ (patterns != 0) + _PRIOR_VOTES
            )
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                accuracies,
                model.documents,
            )
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its votes."""
        weighted_votes = sum(
            votes[i] * weight
            for i, weight in enumerate(_log_odds(self.accuracies).tolist())
        )
        return 1 / (1 + F.exp(-weighted_votes - float(_log_odds(self.good_share))))


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def fit_label_model(
    docs: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> LabelModel:
    """Count the vote patterns of all rows, and fit the label model to them."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"There must be 1 to {MAX_LABELLERS} labellers")
    pattern_counts = sorted(
        cast_votes(docs, labellers).groupBy("votes").count().collect()
    )
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
        len(pattern_counts), len(labellers)
    )
    return LabelModel.fit(patterns, np.array([count for _, count in pattern_counts]))
