"""Every query gives one row per input row, whatever the rows are, and the plans hold what they promise."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from dipwatch.cli import main
from dipwatch.llm import queries
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_DOCS

JVM_ONLY_QUERIES = [
    queries.quality_rule_verdicts,
    queries.benchmark_leaks,
    queries.personal_data_spans,
]
CORPORA = {"odd": EDGE_CASE_DOCS, "empty": [], "nulls": [(1, None), (None, None)]}
CASE_CONF_KEY = "tests.case"


@pytest.fixture(scope="module")
def runs(spark, make_corpus):
    """Each query's rows on each corpus, and the plans of all that it wrote or returned. They run side by side."""
    frame, plans = type(spark.range(0)), {}
    writer_of = frame.write.fget

    def recording(rows):
        plans[rows.sparkSession.conf.get(CASE_CONF_KEY)].append(get_physical_plan(rows))
        return writer_of(rows)

    def run(query, root):
        session = spark.newSession()
        case = f"{query.__name__} on {root}"
        session.conf.set(CASE_CONF_KEY, case)
        plans[case] = []
        result = query(session, root)
        return collect_rows(result), "".join([get_physical_plan(result), *plans[case]])

    labels = [(None, 1), (0, 1), (1, 0), (3, None), (11, 1), (11, 0), (51, 1), (404, 1)]
    roots = {
        name: make_corpus(docs, toxic=labels * bool(docs), items=docs[:12] * 2)
        for name, docs in CORPORA.items()
    }
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(frame, "write", property(recording))
        return {
            (query, name): pool.submit(run, query, roots[name])
            for name in CORPORA
            for query in queries.QUERIES
        }


@pytest.mark.parametrize("corpus", CORPORA)
@pytest.mark.parametrize("query", queries.QUERIES)
def test_every_row_gets_one_result(runs, query, corpus):
    rows, plans = runs[query, corpus].result()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in CORPORA[corpus]
    )
    may_be_null = {"doc_id", "component_id", "grown_shard", "piece_ids"}
    assert not [
        row
        for row in rows
        for name, value in row.items()
        if value is None and name not in may_be_null
    ]
    assert "CartesianProduct" not in plans and "NestedLoopJoin" not in plans


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_no_python_runs_where_none_should(runs, query):
    _, plans = runs[query, "odd"].result()
    assert not [
        word for word in ("Python", "Arrow", "Pandas", "ExistingRDD") if word in plans
    ]


def test_the_command_line_runs_a_query(spark, make_corpus, output):
    assert (
        main(
            ["word_piece_counts", make_corpus([(1, "the end")]), "--save", output],
            spark,
            queries.QUERIES,
        )
        == 0
    )
    assert spark.read.parquet(output).first() == (1, 2, 2, 0)
