"""Tests for the language model's math, its distributed training, and the unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dipwatch.llm import attention, unigrams
from dipwatch.llm.attention import (
    PADDING,
    Network,
    NetworkConfig,
    Trainer,
    build_windows,
    initial_weights,
)
from dipwatch.llm.language_model import SubwordTokenizer, train_language_model
from dipwatch.llm.queries import language_model_scores
from dipwatch.llm.vocabularies import BYTE_PAIR_FILE, read_ranks, vocabulary_path
from tests.compare import assert_same_rows, values
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, run_sql_on_docs, split_words

MODEL_SHAPE = NetworkConfig(vocabulary=11, width=4, topics=6, context=5, stride=3)


@pytest.fixture
def network():
    return Network(MODEL_SHAPE, initial_weights(MODEL_SHAPE, 0).astype(np.float64))


@pytest.fixture(scope="module")
def subwords():
    return SubwordTokenizer(vocabulary_path(BYTE_PAIR_FILE))


def encode_token_ids(tokenizer, texts):
    return [
        np.frombuffer(packed, np.uint16).tolist()
        for packed in tokenizer.encode(pa.array(texts)).to_pylist()
    ]


def test_overlapping_windows_target_each_token_once_with_preceding_context():
    sequences = [
        list(np.random.default_rng(size).integers(0, 10, size))
        for size in (0, 1, 2, 3, 4, 17)
    ]
    inputs, targets, doc_indices = build_windows(
        np.concatenate(sequences),
        np.array([len(ids) for ids in sequences]),
        MODEL_SHAPE,
    )
    for i, ids in enumerate(sequences):
        doc_targets = targets[doc_indices == i].ravel()
        assert list(doc_targets[doc_targets != PADDING]) == [*ids, MODEL_SHAPE.end]
        padded = [MODEL_SHAPE.end] * 3 + ids + [MODEL_SHAPE.end] * 5
        assert inputs[doc_indices == i].tolist() == [
            padded[start : start + 5] for start in range(0, len(ids) + 1, 3)
        ]


def test_predictions_are_normalized_and_causal(network):
    def predict(window):
        targets = np.repeat(np.arange(11)[:, None], 3, axis=1)
        return network.forward(np.tile(window, (11, 1)), targets).probability.reshape(
            11, 3
        )

    original, last_changed, first_changed = map(
        predict, ([1, 2, 3, 4, 5], [1, 2, 3, 4, 9], [9, 2, 3, 4, 5])
    )
    assert original.sum(axis=0) == pytest.approx([1, 1, 1])
    assert np.isclose(original, last_changed, rtol=1e-12).all(axis=0).tolist() == [
        True,
        True,
        False,
    ]
    assert not np.isclose(original, first_changed, rtol=1e-12).all(axis=0).any()


def test_gradients_match_finite_differences(network):
    inputs, targets, _ = build_windows(
        np.array([1, 2, 1, 4, 5, 1, 7]), np.array([7]), MODEL_SHAPE
    )
    gradients, _ = network.backward(network.forward(inputs, targets), targets)
    gradients["embeddings"] = np.eye(11)[inputs.ravel()].T @ gradients[
        "embeddings"
    ].reshape(inputs.size, -1)

    def compute_loss(matrix, index, delta):
        matrix[index] += delta
        loss = -network.log10_probabilities(inputs, targets).sum() * math.log2(10)
        matrix[index] -= delta
        return loss

    for name, gradient in gradients.items():
        matrix = network.matrices[name]
        for index in np.ndindex(matrix.shape):
            numerical_gradient = (
                compute_loss(matrix, index, 1e-6) - compute_loss(matrix, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


def test_only_attention_uses_batched_matmul():
    batched_flags = []

    class MatmulSpy(np.ndarray):
        def __matmul__(self, other):
            batched_flags.append(self.ndim > 2)
            return super().__matmul__(other)

    network = Network(MODEL_SHAPE, initial_weights(MODEL_SHAPE, 0).view(MatmulSpy))
    inputs, targets, _ = build_windows(np.arange(30) % 10, np.array([30]), MODEL_SHAPE)
    activations = network.forward(inputs, targets)
    assert sum(batched_flags) == 2
    network.backward(activations, targets)
    assert sum(batched_flags) == 6


@pytest.mark.parametrize(
    ("size", "kinds"), [(1, 1), (256, 1), (256, 50_000), (3072, 100), (70_000, 50_000)]
)
def test_sum_by_id_adds_each_row_once(size, kinds):
    rng = np.random.default_rng(0)
    ids = rng.integers(0, kinds, size)
    rows = rng.integers(-9, 10, (size, 4)).astype(np.float32)
    expected = np.column_stack([np.bincount(ids, column) for column in rows.T])
    distinct_ids, sums = attention._sum_by_id(ids, rows)
    assert sorted(distinct_ids) == sorted(set(ids))
    assert np.array_equal(sums, expected[distinct_ids])


def test_attention_learns_dependency_two_tokens_back():
    def make_windows(seed):
        keys, noise = np.random.default_rng(seed).integers(0, 4, (2, 300_000))
        return build_windows(
            np.column_stack([keys, 4 + noise, 8 + keys]).ravel(),
            np.array([900_000]),
            config,
        )[:2]

    config = NetworkConfig(vocabulary=13)
    network = Network(config, initial_weights(config, 0))
    Trainer(network, 0.25, 0).learn(*make_windows(0))
    # Two tokens in each triple are uniform over four values. Without attention, the third would appear to be too.
    assert -network.log10_probabilities(
        *make_windows(1)
    ).sum() / 900_000 < 0.75 * math.log10(4)


def test_attention_learns_dependency_on_any_earlier_token():
    def make_windows(seed):
        keys = np.random.default_rng(seed).integers(1, 5, (10_000, 1))
        return build_windows(
            np.tile(keys * [0, 1], 20).ravel(), np.full(10_000, 40), config
        )[:2]

    config = NetworkConfig(vocabulary=6)
    network = Network(config, initial_weights(config, 0))
    Trainer(network, 0.25, 0).learn(*make_windows(0))
    # Each sequence repeats one of four keys 20 times, always after a 0. Without attention, all 20 would be guesses.
    assert -network.log10_probabilities(
        *make_windows(1)
    ).sum() / 10_000 < 5 * math.log10(4)


def test_subwords_decode_to_lowercased_words(subwords):
    pieces = {
        rank: piece
        for piece, rank in read_ranks(vocabulary_path(BYTE_PAIR_FILE)).items()
    }
    for text, ids in zip(EDGE_CASE_TEXTS, encode_token_ids(subwords, EDGE_CASE_TEXTS)):
        assert b"".join(map(pieces.get, ids)) == b"".join(
            f" {word}".encode().lower() for word in split_words(text)
        )


def test_averaged_model_is_partition_independent_and_beats_unigram_baseline(
    make_docs, subwords
):
    texts = [prose(seed, 1500) for seed in range(200)]
    docs = make_docs(enumerate(texts)).withColumn("ids", subwords.ids("text"))
    config = subwords.shape
    model, repartitioned_model = (
        train_language_model(df, config, docs_per_replica=50)
        for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    held_out = prose(1000, 2000)
    scrambled = "".join(random.Random(0).sample(held_out, len(held_out)))
    scored_df = make_docs([(1, held_out), (2, scrambled), (3, None), (4, "")])
    scored_df = scored_df.withColumn("model", model.likelihood(subwords.ids("text")))
    (_, score, length), (_, noise_score, noise_length), null_row, empty_row = values(
        scored_df, "doc_id", "model.*"
    )
    counts = Counter(*encode_token_ids(subwords, [" ".join(texts)]))
    unigram_score = sum(
        math.log10((counts[rank] + 1) / counts.total())
        for rank in encode_token_ids(subwords, [held_out])[0]
    )
    assert score > 0.9 * unigram_score
    assert score / length > noise_score / noise_length + 1
    assert (
        null_row[1:] == pytest.approx(empty_row[1:])
        and null_row[1] < 0
        and null_row[2] == 1
    )


@pytest.mark.parametrize("replicas", [1, 2, 10])
def test_learns_single_occurrence_subwords_regardless_of_training_order(
    spark, replicas
):
    num_docs = 4 * replicas
    length = 100_000
    num_common = 8
    config = NetworkConfig(vocabulary=50_000)
    sequences = np.random.default_rng(0).integers(
        0, num_common, (num_docs, length), np.uint16
    )
    sequences[:, length // 2] = num_common + np.arange(num_docs)
    docs = spark.createDataFrame(
        [(i, ids.tobytes()) for i, ids in enumerate(sequences)],
        "doc_id long, ids binary",
    )
    network = Network(
        config, train_language_model(docs, config, docs_per_replica=4).weights
    )

    inputs, targets, _ = build_windows(sequences[0, :2000], np.array([2000]), config)
    rare_ids = range(num_common, num_common + num_docs + 1)
    *seen_probs, unseen_prob = (
        network.forward(inputs, np.full_like(targets, token_id)).probability.mean()
        for token_id in rare_ids
    )
    assert min(seen_probs) > 50 * unseen_prob
    assert all(0.5 < prob * sequences.size < 2 for prob in seen_probs)
    assert network.matrices["topics"].sum(axis=0, dtype=np.float64) == pytest.approx(
        1, abs=2e-4
    )


@pytest.mark.parametrize(
    ("tables", "common_share"),
    [("sample", 1e-4), ("odd", unigrams.COMMON_SHARE), ("odd", 2)],
)
def test_unigram_scores_match_reference_sql(
    spark, sample_root, make_corpus, monkeypatch, tables, common_share
):
    monkeypatch.setattr(unigrams, "COMMON_SHARE", common_share)
    root = (
        sample_root
        if tables == "sample"
        else make_corpus(list(enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:-1])))
    )
    docs = pq.read_table(f"{root}/documents.parquet", columns=["doc_id", "text"])
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs["doc_id"].to_pylist()
    ]
    expected = run_sql_on_docs(
        "unigram_scores.sql", docs.append_column("held_out", pa.array(held_out))
    )
    assert_same_rows(
        language_model_scores(spark, root).drop("score", "n_subwords"), expected
    )


def test_duplicate_row_counts_twice_in_training_but_is_scored_once(make_docs):
    docs = make_docs([(1, "a B"), (1, "a B"), (1, "c")])
    assert values(
        unigrams.unigram_scores(docs, docs.filter("text != 'c'")).drop("row_key")
    ) == [
        (2, 1, 6, pytest.approx(math.log10(0.5 / 8) + math.log10(2.5 / 8))),
        (3, 3, 6, pytest.approx(3 * math.log10(2.5 / 8))),
    ]
