"""SentencePiece encoding with sampled segmentations, and lossless decoding.

A segmentation is sampled in proportion to the product of its piece probabilities raised to the power ``alpha``
(Kudo, "Subword Regularization", 2018), using forward filtering and backward sampling over the lattice of all pieces
that match the text. Random numbers depend only on the row key and byte position, so the ids are deterministic
across task retries and repartitioning.
"""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dipwatch.llm.batches import (
    to_list_array,
    segment_ids,
    random_bits,
    concat_ranges,
    segment_offsets,
    to_struct_array,
    text_udf,
)
from dipwatch.llm.vocabularies import build_trie, surfaces

_SLICE_BYTES = 1 << 20

# Scores below this threshold are the negated merge ranks of a BPE model, not log probabilities.
_MIN_LOG_PROBABILITY = -100


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice: the pieces ending at each chunk byte, with each one's probability of ending that prefix.

    The edges for a byte start at ``first[byte]``, longest piece first. The last edge's probability is set to
    infinity to absorb rounding error.
    """

    first: np.ndarray
    pieces: np.ndarray
    chances: np.ndarray

    def draw(self, positions: np.ndarray, uniform_samples: np.ndarray) -> np.ndarray:
        """Sample a piece ending at each position, given one uniform random number in [0, 1) per position."""
        edges = self.first[positions]
        pending = np.arange(len(edges))
        residuals = uniform_samples - self.chances[edges]
        while (active := np.flatnonzero(residuals >= 0)).size:
            pending = pending[active]
            edges[pending] += 1
            residuals = residuals[active] - self.chances[edges[pending]]
        return self.pieces[edges]


class PieceModel:
    """Vocabulary and log probabilities of a SentencePiece model with byte fallback.

    BPE models store merge ranks instead of probabilities, so their probabilities are estimated with Zipf's law.
    """

    def __init__(self, path: Path):
        model = SentencePieceProcessor(model_file=str(path))
        piece_bytes = surfaces(model)
        byte_to_id = {
            piece[0]: piece_id
            for piece_id, piece in enumerate(piece_bytes)
            if model.is_byte(piece_id)
        }
        if len(byte_to_id) < 256:
            raise ValueError(
                f"{path} has no byte fallback, so it can't encode every text without loss"
            )
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(piece_bytes)
            if piece and not model.is_byte(piece_id)
        }

        self.surfaces = pa.array(piece_bytes, pa.binary())
        self.lengths = np.array([len(piece) for piece in piece_bytes], np.int32)
        self.byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        self.log_probabilities = np.array(
            [model.get_score(piece_id) for piece_id in range(len(model))]
        )
        if self.log_probabilities.min() < _MIN_LOG_PROBABILITY:
            frequencies = 1 / np.arange(1, len(model) + 1)
            self.log_probabilities = np.log(frequencies / frequencies.sum())

        nodes, edges = build_trie(piece[::-1] for piece in piece_to_id)
        self._backward_edges = pd.Index(list(edges))
        self._node_pieces = np.array(
            [piece_to_id.get(suffix[::-1], -1) for suffix in nodes], np.int32
        )
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for pair in {pair for piece in piece_to_id for pair in pairwise(piece)}:
            self._joined[pair] = True

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, as a list of piece ids.

        Texts are split into independent chunks, mostly words, between bytes that are never adjacent within a piece.
        Forward filtering runs once per distinct chunk, and backward sampling once per occurrence.
        """
        encoded = [
            b" " + text if text else b""
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        sizes = np.array([len(text) for text in encoded], np.int64)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        if not data.size:
            return to_list_array(np.empty(0, np.int32), sizes, texts.is_null())
        is_boundary = np.concatenate(
            [[True], ~self._joined[data[:-1], data[1:]], [True]]
        )
        text_starts = segment_offsets(sizes)
        is_boundary[text_starts] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        chunks = chunks.dictionary_encode()
        chunk_sizes = pc.binary_length(chunks.dictionary).to_numpy()
        lattice = self._filter(
            np.frombuffer(chunks.dictionary.buffers()[2], np.uint8), chunk_sizes, alpha
        )

        starts, remaining = bounds[:-1], np.diff(bounds)
        lattice_offsets = segment_offsets(chunk_sizes)[chunks.indices.to_numpy()]
        text_indices = segment_ids(
            np.diff(np.searchsorted(starts, text_starts), append=len(starts))
        )
        chunk_seeds = random_bits(
            seeds[text_indices], starts - text_starts[text_indices]
        )
        sampled_ids = np.full(len(data), -1, np.int32)
        while starts.size:
            pieces = lattice.draw(
                lattice_offsets + remaining - 1,
                (random_bits(chunk_seeds, remaining) >> 11) / 2**53,
            )
            remaining = remaining - self.lengths[pieces]
            sampled_ids[starts + remaining] = pieces
            active = np.flatnonzero(remaining)
            starts = starts[active]
            remaining = remaining[active]
            lattice_offsets = lattice_offsets[active]
            chunk_seeds = chunk_seeds[active]
        piece_starts = np.flatnonzero(sampled_ids >= 0)
        counts = np.diff(
            np.searchsorted(piece_starts, text_starts), append=len(piece_starts)
        )
        return to_list_array(sampled_ids[piece_starts], counts, texts.is_null())

    def _edges(
        self, data: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and id of each piece matching within a chunk, with byte fallback for unknown characters."""
        is_lead_byte = (data & 0xC0) != 0x80
        char_indices = np.cumsum(is_lead_byte) - 1
        char_widths = np.bincount(char_indices)[char_indices]
        has_piece = np.zeros(len(data), bool)
        matches = []
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while ends.size:
            lookback = len(matches)
            nodes = (
                self._backward_edges.get_indexer(nodes << 8 | data[ends - lookback]) + 1
            )
            pieces = self._node_pieces[nodes]
            match_indices = np.flatnonzero(pieces >= 0)
            matches.append((match_ends := ends[match_indices], pieces[match_indices]))
            has_piece[
                char_indices[match_ends[char_widths[match_ends] == lookback + 1]]
            ] = True
            active = np.flatnonzero((nodes > 0) & (depths[ends] > lookback))
            ends, nodes = ends[active], nodes[active]
        fallback_positions = np.flatnonzero(~has_piece[char_indices])
        matches.append((fallback_positions, self.byte_ids[data[fallback_positions]]))
        return tuple(np.concatenate(column) for column in zip(*matches))

    def _filter(
        self, data: np.ndarray, chunk_sizes: np.ndarray, alpha: float
    ) -> Lattice:
        """Build the lattice by forward filtering: sum segmentation weights up to each byte, vectorized across chunks."""
        depths = concat_ranges(np.zeros_like(chunk_sizes), chunk_sizes)
        ends, pieces = self._edges(data[: len(depths)], depths)
        order = np.argsort(
            (depths[ends] * len(depths) + ends) * (self.lengths.max() + 1)
            - self.lengths[pieces]
        )
        ends, pieces = ends[order], pieces[order]
        bounds = np.append(np.flatnonzero(np.diff(ends, prepend=-1)), len(ends))
        nodes = ends[bounds[:-1]]
        degrees = np.diff(bounds)
        # A piece at the start of a chunk uses the trailing sentinel as its source, whose log weight stays 0.
        sources = np.where(
            self.lengths[pieces] > depths[ends], -1, ends - self.lengths[pieces]
        )
        forward_scores = np.zeros(len(depths) + 1)
        edge_scores = alpha * self.log_probabilities[pieces]
        for low, high in pairwise(
            [*np.flatnonzero(np.diff(depths[nodes], prepend=-1)).tolist(), len(nodes)]
        ):
            edges = slice(bounds[low], bounds[high])
            edge_scores[edges] += forward_scores[sources[edges]]
            forward_scores[nodes[low:high]] = np.logaddexp.reduceat(
                edge_scores[edges], bounds[low:high] - edges.start
            )
        edge_scores = np.exp(edge_scores - np.repeat(forward_scores[nodes], degrees))
        edge_scores[bounds[1:] - 1] = np.inf
        first_edges = np.zeros(len(depths), np.int64)
        first_edges[nodes] = bounds[:-1]
        return Lattice(first_edges, pieces, edge_scores)

    def spell(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids to bytes. A list that is null or contains a null or unknown id decodes to null."""
        ids = piece_ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces))),
            ids,
            None,
        )
        lengths = piece_ids.value_lengths().fill_null(0).to_numpy()
        joined = pc.binary_join(
            to_list_array(self.surfaces.take(valid_ids), lengths, piece_ids.is_null()),
            pa.scalar(b""),
        )
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, ""),
            joined,
        )


def encode(
    docs: DataFrame, model: PieceModel, *, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Encode each row as sampled ``piece_ids``, with their count ``n_pieces`` and a round-trip check ``lossless``.

    Sampling depends only on the text, ``doc_id`` and ``seed``; pass the epoch as the seed to resample. An ``alpha``
    of 0 samples segmentations uniformly, and a large value almost always picks the most likely one.
    Texts are neither truncated nor normalized. Null text yields null ids and empty text an empty list; both have
    0 pieces. Returns one row per input row. Duplicate rows get identical ids, and a null ``doc_id`` is a valid
    key. Other columns are ignored. No shuffle is required.
    """

    def encode_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = model.sample(texts, keys.to_numpy().view(np.uint64), alpha)
        lossless = pc.equal(model.spell(ids), texts.cast(pa.binary())).fill_null(True)
        return to_struct_array(
            piece_ids=ids,
            n_pieces=ids.value_lengths().fill_null(0).cast(pa.int64()),
            lossless=lossless,
        )

    encode_udf = text_udf(
        encode_batch,
        "piece_ids array<int>, n_pieces long, lossless boolean",
        _SLICE_BYTES,
    )
    key = F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id").cast("long"))
    return docs.select("doc_id", encode_udf("text", key).alias("sampled")).select(
        "doc_id", "sampled.*"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``piece_ids`` and return its ``doc_id`` and ``text``.

    Special tokens are skipped. The text is null if the list is null or contains a null or out-of-vocabulary id.
    Invalid UTF-8, which ``encode`` never produces, is converted to replacement characters.
    """

    def decode_batch(piece_ids: pa.Array) -> pa.Array:
        return model.spell(piece_ids)

    text = F.arrow_udf(decode_batch, "binary")("piece_ids").cast("string")
    return encoded.select("doc_id", F.make_valid_utf8(text).alias("text"))
