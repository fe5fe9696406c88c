"""Builders for small corpora. All texts, addresses, numbers and keys in these tests are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dipwatch import llm

Doc = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "score",
    "kept",
    "words",
    "size",
    "shard",
    "slot",
    "count",
    "start",
    "key",
    "path",
)

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vo", "del", "pi", "nor", "é", "gu"]
_SHORT_WORDS = "the of and to a in is it as be on at by or an we so if no up".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        is_short = rng.random() < 0.3
        return (
            rng.choice(_SHORT_WORDS)
            if is_short
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    sentences = (
        " ".join(generate_word() for _ in range(min(10, words - offset)))
        for offset in range(0, words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = "".join(rng.choices(string.ascii_lowercase, k=7))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = prose(99, 60_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "ÉCOLE İstanbul straße     \x1c \x00 \x85",
    "\U0001f600 ▁ marker ▁▁ 中文没有空格 ﻿ é <s> <0x41> <|endoftext|>",
    "  leading and trailing  \n",
    "a b c " * 40,
    "same line\n\nsame line\n \nsame line\r\nsame line",
    "x" * 20_000,
    prose(1),
    prose(1),
    LONG_TEXT,
]

# The edge-case texts, plus a duplicate row, an ID with two different texts, null IDs and the int64 min and max IDs.
EDGE_CASE_DOCS: list[Doc] = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, prose(2)),
    (50, prose(2)),
    (51, prose(3)),
    (51, prose(4)),
    (None, prose(5)),
    (None, None),
    (-(2**63), prose(6)),
    (2**63 - 1, prose(7)),
]


def documents(docs: Iterable[Doc], clashing: bool = True) -> pa.Table:
    """Build an Arrow table of documents, including ``CONFLICTING_COLUMNS`` by default."""
    docs = list(docs)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        "lang": pa.nulls(len(docs), pa.string()),
        "source": pa.array(["one"] * len(docs), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in docs], pa.int64()
        ),
    }
    return pa.table(
        columns
        | {
            name: pa.array([name] * len(docs), pa.string())
            for name in CONFLICTING_COLUMNS * clashing
        }
    )


def write_corpus(
    root: Path,
    docs: Iterable[Doc],
    toxic: Iterable[tuple] = (),
    items: Iterable[Doc] = (),
) -> str:
    """Write the documents, labels and benchmark tables. ``toxic`` contains (document ID, label) pairs."""
    labels = [{"doc_id": doc_id, "toxic": label} for doc_id, label in toxic]
    tables = {
        "documents": documents(docs),
        "labels": pa.Table.from_pylist(
            labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
        ),
        "benchmark": documents(items).rename_columns({"doc_id": "item_id"}),
    }
    for name, table in tables.items():
        pq.write_table(table, root / f"{name}.parquet")
    return str(root)


def run_sql_on_docs(filename: str, docs: pa.Table) -> list[dict]:
    """Run one of the package's reference SQL files in DuckDB against a documents table."""
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        return (
            connection.sql(
                Path(llm.__file__).with_name("sql").joinpath(filename).read_text()
            )
            .to_arrow_table()
            .to_pylist()
        )
