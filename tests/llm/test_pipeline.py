"""Test that every stage is applied, clean documents pass through unchanged, and an interrupted run resumes."""

import pytest

import corpus_pipeline
from dipwatch.llm.piece_sampling import PieceModel, decode
from dipwatch.llm.vocabularies import SENTENCEPIECE_FILE, vocabulary_path
from tests.compare import values
from tests.llm.corpora import EDGE_CASE_DOCS, replace_random_words, prose


def test_pipeline_applies_every_stage_and_resumes_after_interruption(
    spark, make_corpus, output, monkeypatch
):
    # The toxic words and the email address are synthetic.
    clean_docs = {doc_id: prose(doc_id) for doc_id in range(150)} | {150: None, 151: ""}
    toxic_docs = {doc_id: f"zorg {prose(doc_id)} blargh" for doc_id in range(200, 230)}
    benchmark_item = prose(900, 30)
    dirty_docs = {
        300: prose(0),
        301: replace_random_words(prose(1), 1, 0),
        302: f"{prose(302)} {benchmark_item}",
        303: "write to ann@example.org",
    }
    labels = [(doc_id, int(doc_id in toxic_docs)) for doc_id in range(220)]
    root = make_corpus(
        (clean_docs | toxic_docs | dirty_docs).items(),
        toxic=labels,
        items=[(1, benchmark_item)],
    )

    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, root, output=output)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in stages[:2]), *stages[2:]],
    )
    decoded_df = decode(
        corpus_pipeline.run(spark, root, output=output),
        PieceModel(vocabulary_path(SENTENCEPIECE_FILE)),
    )
    assert values(decoded_df) == [*clean_docs.items(), (303, "write to <EMAIL>")]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_rows_and_schema_for_edge_case_and_empty_input(
    spark, make_docs, make_corpus, name, stage
):
    root = make_corpus(EDGE_CASE_DOCS, toxic=[(11, 0)], items=[(1, prose(900, 30))])
    for docs in (make_docs(EDGE_CASE_DOCS[:12] + EDGE_CASE_DOCS[-4:]), make_docs([])):
        result = stage(spark, docs, root)
        columns = ["doc_id"] if name == "encoding" else []
        assert values(result, *columns) == values(docs, *columns)
        assert name == "encoding" or result.dtypes == docs.dtypes
