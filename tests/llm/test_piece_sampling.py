"""Tests for subword sampling: distribution against exhaustive enumeration, determinism, and round-trip decoding."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dipwatch.llm.piece_sampling import PieceModel, decode, encode
from dipwatch.llm.vocabularies import SENTENCEPIECE_FILE, vocabulary_path
from dipwatch.sources.literals import create_literal_table
from tests.compare import values
from tests.llm.corpora import prose


@pytest.fixture(scope="module")
def model():
    return PieceModel(vocabulary_path(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(vocabulary_path(SENTENCEPIECE_FILE)))


@pytest.mark.parametrize("alpha", [0, 0.2])
def test_segmentations_are_sampled_in_proportion_to_probability(model, library, alpha):
    def iter_segmentations(text):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if piece_id := library.piece_to_id(text[:end]):
                yield from (
                    (piece_id, *rest) for rest in iter_segmentations(text[end:])
                )

    weights = {
        ids: math.exp(alpha * model.log_probabilities[list(ids)].sum())
        for ids in iter_segmentations("▁then▁é")
    }
    num_samples = 60_000
    sampled = model.sample(
        pa.array(["then é"] * num_samples),
        np.arange(num_samples, dtype=np.uint64),
        alpha,
    )
    counts = Counter(map(tuple, sampled.to_pylist()))
    assert counts.keys() <= weights.keys() and len(weights) > 20
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(counts[ids] - expected) < 4.5 * math.sqrt(expected) + 2


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.one_of(st.none(), st.text(), st.text(" ▁\nabé中\U0001f600")), max_size=5
    )
)
def test_any_text_round_trips_with_model_and_sentencepiece_decoders(
    model, library, texts
):
    ids = model.sample(
        pa.array(texts, pa.string()), np.arange(len(texts), dtype=np.uint64), 0.1
    )
    assert model.spell(ids).cast(pa.string()).to_pylist() == texts
    assert [
        None if piece_ids is None else library.decode(piece_ids)
        for piece_ids in ids.to_pylist()
    ] == texts


def test_edge_case_rows_round_trip(odd_docs, model):
    encoded_df = encode(odd_docs, model)
    assert values(decode(encoded_df, model)) == values(odd_docs, "doc_id", "text")
    assert encoded_df.filter(
        "NOT lossless OR n_pieces != coalesce(array_size(piece_ids), 0)"
    ).isEmpty()
    assert values(encoded_df.filter("doc_id IN (0, 1)"), "piece_ids") == [
        (None,),
        ([],),
    ]


def test_sampling_depends_on_key_and_seed_but_not_other_rows(make_docs, model):
    docs = make_docs((doc_id, prose(doc_id // 2)) for doc_id in range(40))
    sampled = values(encode(docs, model), "doc_id", "piece_ids")
    assert (
        values(
            encode(docs.filter("doc_id > 10").repartition(3), model),
            "doc_id",
            "piece_ids",
        )
        == sampled[11:]
    )
    reseeded = values(encode(docs, model, seed=1), "doc_id", "piece_ids")
    assert len({tuple(ids) for _, ids in sampled + reseeded}) == 80


def test_decode_handles_control_tokens_invalid_ids_and_invalid_utf8(
    spark, model, library
):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    sequences = [
        [library.bos_id(), word_id, library.eos_id()],
        [word_id, None],
        [-1],
        [len(library)],
        [word_id, invalid_byte_id],
    ]
    rows = (
        {"doc_id": doc_id, "piece_ids": ids} for doc_id, ids in enumerate(sequences)
    )
    decoded_df = decode(
        create_literal_table(spark, rows, "doc_id long, piece_ids array<int>"), model
    )
    assert values(decoded_df) == list(enumerate(["the", None, None, None, "the�"]))
