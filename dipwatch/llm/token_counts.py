"""Linear-time token counting for greedy WordPiece tokenization, without materializing the tokens.

The automaton is LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), with each list of failure pops
replaced by its length.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dipwatch.llm.batches import Words, to_struct_array, segment_sums, text_udf
from dipwatch.llm.vocabularies import build_trie

ROOT = 0
NO_LINK = -1
UNKNOWN = 0


class LongestMatchAutomaton:
    """A vocabulary trie with precomputed failure links for greedy longest-match tokenization.

    When the next byte has no edge, matching pops ``pops[node]`` longest pieces off the front of the node's prefix
    and resumes at ``links[node]``, the node for the remaining bytes. It never backtracks over the input.
    """

    def __init__(self, pieces: Collection[bytes]):
        nodes, self.edges = build_trie(pieces)
        self.links = [NO_LINK] * len(nodes)
        self.pops = [0] * len(nodes)
        terminals = {nodes[piece] for piece in pieces}
        for edge, node in self.edges.items():
            self.links[node], self.pops[node] = (
                (ROOT, 1) if node in terminals else self._failure(*divmod(edge, 256))
            )

    def _failure(self, parent: int, byte: int) -> tuple[int, int]:
        link = self.links[parent]
        n_pops = self.pops[parent]
        while link != NO_LINK and link << 8 | byte not in self.edges:
            link, n_pops = self.links[link], n_pops + self.pops[link]
        return self.edges.get(link << 8 | byte, NO_LINK), n_pops

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word under greedy longest matching, or ``UNKNOWN`` if matching fails."""
        get_child = self.edges.get
        links = self.links
        pops = self.pops
        node, total = ROOT, 0
        for byte in b" " + word:
            while (child := get_child(node << 8 | byte)) is None:
                node, total = links[node], total + pops[node]
                if node == NO_LINK:
                    return UNKNOWN
            node = child
        while node > ROOT:
            node, total = links[node], total + pops[node]
        return total if node == ROOT else UNKNOWN


def count_tokens(docs: DataFrame, pieces: Collection[bytes]) -> DataFrame:
    """Compute ``n_words``, ``n_tokens`` and ``n_unknown`` words for each row, in one pass without a shuffle.

    Words are split on ASCII whitespace, and word-initial pieces begin with a space. A word that can't be tokenized
    counts as one unknown token; words and texts may be of any length. Null and empty texts have counts of 0.
    Each input row yields one output row, even if it is a duplicate or has a null ``doc_id``. Other columns are ignored.
    """
    automaton = LongestMatchAutomaton(pieces)

    def count_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        vocab = words.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        n_pieces = np.fromiter(map(automaton.count, vocab), np.int64, len(vocab))[
            words.ids
        ]
        n_unknown = segment_sums(n_pieces == UNKNOWN, words.counts)
        return to_struct_array(
            n_words=words.counts,
            n_tokens=segment_sums(n_pieces, words.counts) + n_unknown,
            n_unknown=n_unknown,
        )

    count_udf = text_udf(count_batch, "n_words long, n_tokens long, n_unknown long")
    return docs.select("doc_id", count_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
