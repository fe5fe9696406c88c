"""Test the label model on votes of known accuracy, and the quality classifier against held-out labels."""

import numpy as np
import pytest

from dipwatch.llm.corpus import read_documents, read_labels
from dipwatch.llm.quality_classifier import score_quality, train_quality_classifier
from dipwatch.llm.weak_labels import LABELLERS, Labeller, LabelModel, fit_label_model
from tests.compare import values
from tests.llm.corpora import LONG_TEXT, prose


@pytest.fixture(scope="module")
def classifier(spark, sample_root):
    return train_quality_classifier(
        read_documents(spark, sample_root).filter("doc_id < 500")
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    true_labels = np.where(rng.random((50_000, 1)) < 0.8, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.8, abs=0.015)


def test_random_labeller_gets_chance_level_accuracy(spark, sample_root):
    random_labeller = Labeller("guess", bad="words % 2 = 0", good="true")
    model = fit_label_model(
        read_documents(spark, sample_root), [*LABELLERS, random_labeller]
    )
    assert (
        model.accuracies[-1] == pytest.approx(0.5, abs=0.06)
        and model.accuracies[0] > 0.95
    )
    assert model.documents == 1000
    with pytest.raises(ValueError, match="labellers"):
        fit_label_model(read_documents(spark, sample_root), [random_labeller] * 13)


def test_predictions_match_labels_on_held_out_documents(spark, sample_root, classifier):
    scored_df = score_quality(
        read_documents(spark, sample_root).filter("doc_id >= 500"), classifier
    )
    labelled_df = scored_df.join(read_labels(spark, sample_root), "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    (_, bad_keep_rate), (_, good_keep_rate) = values(
        labelled_df.groupBy("quality").avg("kept")
    )
    assert bad_keep_rate < 0.05 and good_keep_rate > 0.98


def test_classifier_generalizes_to_unseen_vocabulary(make_docs, classifier):
    # The low-quality texts are synthetic.
    bad_texts = [
        prose(1).upper().replace(" ", "!! "),
        prose(2).replace(" ", " | "),
        "kalo " * 200,
        None,
        "",
        " \n",
    ]
    scored_df = score_quality(
        make_docs(enumerate([prose(0), LONG_TEXT, *bad_texts])), classifier
    )
    assert values(scored_df, "doc_id", "kept") == list(
        enumerate([True] * 2 + [False] * 6)
    )
    assert values(scored_df.filter("doc_id > 4"), "score") == [(0.0,)] * 3


def test_capped_training_sample_is_partition_independent(spark, sample_root):
    docs = read_documents(spark, sample_root)
    first, second = (
        train_quality_classifier(df, max_examples=100)
        for df in (docs, docs.repartition(3))
    )
    assert first.weights.any() and np.array_equal(first.weights, second.weights)
