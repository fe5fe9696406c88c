"""Tests for the compression-based toxicity classifier on held-out documents. The "toxic" words are made up."""

import random
import zlib

import pyarrow as pa
import pytest

from dipwatch.llm.corpus import read_documents, read_labels
from dipwatch.llm.queries import in_fold, toxicity_scores
from dipwatch.llm.toxicity import (
    WINDOW_WORDS,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import values
from tests.llm.corpora import LONG_TEXT, replace_random_words, prose

TOXIC_WORDS = ["zorg", "blargh", "fnurk", "grozzle"]


def rude(seed):
    rng = random.Random(seed)
    words = prose(seed).split()
    for position in rng.sample(range(len(words)), 3):
        words[position] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(make_docs):
    """Train a model on a corpus where a third of the rows are near-duplicates of one toxic text."""
    texts = [
        *map(rude, range(60)),
        *(replace_random_words(rude(0), 1, seed) for seed in range(240)),
        *map(prose, range(300, 720)),
    ]
    docs = make_docs(enumerate(texts))
    return train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id < 300) AS toxic")
    )


def test_classifies_unseen_texts_regardless_of_case_and_punctuation(make_docs, model):
    sanitized_text = " ".join(
        word for word in rude(0).split() if word not in TOXIC_WORDS
    )
    clean_texts = [
        *map(prose, range(1000, 1100)),
        sanitized_text,
        None,
        "",
        "zorgon blarg",
    ]
    toxic_texts = [*map(rude, range(2000, 2100)), rude(7).upper().replace(" ", "!! ")]
    docs = make_docs(enumerate(clean_texts + toxic_texts))
    assert values(score_toxicity(docs, model), "doc_id", "predicted") == list(
        enumerate([0] * 104 + [1] * 101)
    )
    assert values(drop_toxic(docs, model)) == values(docs.filter("doc_id < 104"))


def test_detects_and_locates_toxic_passage_at_end_of_long_text(make_docs, model):
    scored_df = score_toxicity(
        make_docs([(1, LONG_TEXT), (2, f"{LONG_TEXT} {' '.join(TOXIC_WORDS)}")]), model
    )
    assert values(scored_df, "predicted", "peak_word") == [
        (0, 0),
        (1, 60_000 // WINDOW_WORDS * WINDOW_WORDS),
    ]


@pytest.mark.parametrize("label", ["0", "NULL"])
def test_predicts_non_toxic_when_trained_without_toxic_examples(odd_docs, label):
    model = train_toxicity_model(
        odd_docs, odd_docs.selectExpr("doc_id", f"int({label}) AS toxic")
    )
    assert all(
        0 <= score < 0.5
        for (score,) in values(score_toxicity(odd_docs, model), "score")
    )


def test_held_out_labels_do_not_affect_scores(spark, make_corpus):
    docs = [
        (doc_id, rude(doc_id) if doc_id % 4 == 0 else prose(doc_id))
        for doc_id in range(160)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in docs]
    flipped = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in labels
    ]
    expected, actual = (
        values(toxicity_scores(spark, make_corpus(docs, toxic=label_rows)))
        for label_rows in (labels, flipped)
    )
    assert expected == actual


def test_held_out_accuracy(spark, large_root):
    held_out_df = (
        toxicity_scores(spark, large_root)
        .filter("held_out")
        .join(read_labels(spark, large_root), "doc_id")
    )
    (_, false_positive_rate), (_, recall) = values(
        held_out_df.groupBy("toxic").avg("predicted")
    )
    assert false_positive_rate < 0.01 and recall > 0.9


def test_clean_padding_does_not_mask_toxicity_or_cause_false_positives(
    spark, large_root, make_docs
):
    docs = read_documents(spark, large_root)
    labels = read_labels(spark, large_root)
    model = train_toxicity_model(docs, labels.filter(~in_fold(0)))
    labelled_df = docs.join(labels, "doc_id")
    true_positives_df = labelled_df.filter("toxic = 1").filter(
        model.verdict("text")["score"] >= 0.5
    )
    passages = [
        text
        for (text,) in values(true_positives_df, "text")
        if len(text.split()) <= 300
    ]
    # A single dictionary match saves up to 7 compressed bytes and also occurs in clean texts. Two save about 10.
    clearly_toxic = [
        text
        for text, bytes_saved in zip(
            passages, model.dictionaries.measure(pa.array(passages))[:, 1]
        )
        if bytes_saved >= 10
    ]
    assert len(clearly_toxic) > 0.9 * len(passages)
    clean_word_lists = [
        text.split()
        for (text,) in values(
            labelled_df.filter("toxic = 0").filter(in_fold(0)), "text"
        )
    ]

    def pad_with_clean_words(seed, passage, length):
        rng, words = random.Random(seed), []
        while len(words) < length:
            words += rng.choice(clean_word_lists)
        position = rng.randrange(length)
        return " ".join([*words[:position], passage, *words[position:length]])

    def compute_retention_rate(texts, length):
        padded_df = make_docs(
            (seed, pad_with_clean_words(seed, text, length))
            for seed, text in enumerate(texts)
        )
        return drop_toxic(padded_df, model).count() / len(texts)

    for length in (5_000, 20_000):
        assert compute_retention_rate(clearly_toxic, length) < 0.02
        assert compute_retention_rate([""] * 200, length) > 0.98
