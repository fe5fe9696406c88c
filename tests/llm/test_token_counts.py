"""Test the longest-match automaton against naive greedy matching and a WordPiece tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from dipwatch.llm.token_counts import UNKNOWN, LongestMatchAutomaton, count_tokens
from dipwatch.llm.vocabularies import (
    BYTE_PAIR_FILE,
    SENTENCEPIECE_FILE,
    read_word_pieces,
    vocabulary_path,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, split_words


def count_tokens_greedily(word, pieces, max_piece_length=300):
    rest, count = b" " + word, 0
    while rest:
        size = next(
            (
                size
                for size in range(min(len(rest), max_piece_length), 0, -1)
                if rest[:size] in pieces
            ),
            None,
        )
        if size is None:
            return UNKNOWN
        rest, count = rest[size:], count + 1
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(st.from_regex(rb" ?[ab]{1,4}| ", fullmatch=True), max_size=14),
    st.text("ab", min_size=1, max_size=14),
)
def test_automaton_counts_match_greedy_reference(pieces, word):
    for vocabulary in (pieces, pieces | {b" ", b"a", b"b"}):
        assert LongestMatchAutomaton(vocabulary).count(
            word.encode()
        ) == count_tokens_greedily(word.encode(), vocabulary)


def test_automaton_counts_match_wordpiece_tokenizer(tmp_path):
    entries = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "é"]
    (tmp_path / "vocab.txt").write_text("\n".join(entries), encoding="utf-8")
    automaton = LongestMatchAutomaton(read_word_pieces(tmp_path / "vocab.txt"))
    tokenizer = WordPiece(
        {entry: token_id for token_id, entry in enumerate(entries)}, unk_token="[UNK]"
    )
    for word in ("abcdz", "abcdx", "abcd", "abcz", "b", "ébcdy", "abcdxb"):
        assert automaton.count(word.encode()) == sum(
            token.id > 0 for token in tokenizer.tokenize(word)
        )


@pytest.mark.parametrize("file", [SENTENCEPIECE_FILE, BYTE_PAIR_FILE, None])
def test_counts_all_tokens_in_every_row(odd_docs, file):
    pieces = (
        read_word_pieces(vocabulary_path(file))
        if file
        else {b" a", b" b", b" ka", b"lo"}
    )

    def build_expected(doc_id, text):
        counts = [
            count_tokens_greedily(word.encode(), pieces) for word in split_words(text)
        ]
        num_unknown = counts.count(UNKNOWN)
        return {
            "doc_id": doc_id,
            "n_words": len(counts),
            "n_tokens": sum(counts) + num_unknown,
            "n_unknown": num_unknown,
        }

    assert_same_rows(
        count_tokens(odd_docs, pieces), [build_expected(*doc) for doc in EDGE_CASE_DOCS]
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'6120FF' AS string) AS text")
    assert count_tokens(docs, {b" a", b" ", "�".encode()}).first() == (1, 2, 3, 0)


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path(SENTENCEPIECE_FILE)
