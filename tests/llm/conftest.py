"""Shared corpus fixtures."""

from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_DOCS, Doc, documents, write_corpus


@pytest.fixture(scope="session")
def make_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[Iterable[Doc]], DataFrame]:
    """Return a factory that writes (ID, text) pairs as a documents table with extra columns to test name collisions."""

    def _make_docs(docs: Iterable[Doc]) -> DataFrame:
        path = tmp_path_factory.mktemp("docs") / "rows.parquet"
        pq.write_table(documents(docs), path)
        return spark.read.parquet(str(path))

    return _make_docs


@pytest.fixture(scope="session")
def make_corpus(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    return lambda docs, **kwargs: write_corpus(
        tmp_path_factory.mktemp("corpus"), docs, **kwargs
    )


@pytest.fixture(scope="session")
def odd_docs(make_docs: Callable[[Iterable[Doc]], DataFrame]) -> DataFrame:
    return make_docs(EDGE_CASE_DOCS)
