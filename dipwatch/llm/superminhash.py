"""Shingle sets and their SuperMinHash signatures (Ertl, 2017), computed per batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dipwatch.llm.batches import (
    Words,
    hash_strings,
    mix64,
    segment_ids,
    random_bits,
    concat_ranges,
    segment_offsets,
)

SIGNATURE_SIZE = 128

_FRACTION_BITS = 48
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class ShingleSets:
    """The distinct word shingles of a batch of texts as 64-bit ``hashes``, sorted per text, with the set ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle the ASCII-lowercased texts. A text under ``width`` words yields one shingle, or none if blank."""
        words = Words.of(pc.ascii_lower(texts))
        offsets = segment_offsets(words.counts + width)
        padded = np.zeros(len(words.ids) + width * len(texts), np.uint64)
        padded[concat_ranges(offsets, words.counts)] = hash_strings(words.spellings)[
            words.ids
        ]
        shingle_counts = np.maximum(
            words.counts - (width - 1), np.minimum(words.counts, 1)
        )
        positions = concat_ranges(offsets, shingle_counts)
        hashes = np.zeros(len(positions), np.uint64)
        for shift in range(width):
            hashes = mix64(hashes + padded[shift:][positions])
        for text_hashes in np.split(hashes, np.cumsum(shingle_counts)):
            text_hashes.sort()
        set_ids = segment_ids(shingle_counts)
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (set_ids[1:] != set_ids[:-1])
        return cls(
            hashes[is_first], np.bincount(set_ids[is_first], minlength=len(texts))
        )

    def each(self) -> list[np.ndarray]:
        """Return one array of shingle hashes per text."""
        return np.split(self.hashes, np.cumsum(self.sizes))[:-1]

    def signatures(self, size: int = SIGNATURE_SIZE) -> np.ndarray:
        """Return ``size`` values per set. Two sets match in each slot with probability equal to their Jaccard index.

        Each shingle permutes the slots with a Fisher-Yates shuffle, and its candidate value for a slot is the slot's
        rank plus a random fraction. A shingle that is low in one slot is higher in the others, which reduces the
        variance. A set terminates early once all its slots are below the next rank.
        """
        min_hashes = np.full((len(self.sizes), size), size << _FRACTION_BITS, np.uint64)
        shingles = self.hashes
        set_ids = segment_ids(self.sizes)
        # Permutations are stored XORed with the identity, so zeroed memory initializes them to the identity.
        permutations = np.zeros(len(shingles) * size, np.min_scalar_type(size - 1))
        offsets = np.arange(len(shingles)) * size
        for rank in range(size):
            swap_idx = rank + (
                (random_bits(shingles, 2 * rank) >> 32) * (size - rank) >> 32
            ).view(np.int64)
            slots = permutations[offsets + swap_idx] ^ swap_idx
            permutations[offsets + swap_idx] = permutations[offsets + rank] ^ (
                rank ^ swap_idx
            )
            candidates = rank << _FRACTION_BITS | random_bits(
                shingles, 2 * rank + 1
            ) >> (64 - _FRACTION_BITS)
            np.minimum.at(min_hashes.reshape(-1), set_ids * size + slots, candidates)
            active = np.flatnonzero(
                (min_hashes.max(axis=1) >> _FRACTION_BITS > rank)[set_ids]
            )
            if not active.size:
                break
            shingles = shingles[active]
            set_ids = set_ids[active]
            offsets = offsets[active]
        return min_hashes

    def intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each set indexed by ``left`` with every other set in ``right``."""
        _, columns, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[columns] > 1
        columns = (np.cumsum(doc_freqs > 1) - 1)[columns[is_shared]]
        set_ids = segment_ids(self.sizes)[is_shared]
        n_columns = np.count_nonzero(doc_freqs > 1)
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, n_columns, _COLUMNS_PER_BATCH):
            in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
            membership = np.zeros(
                (len(self.sizes), min(n_columns - start, _COLUMNS_PER_BATCH)),
                np.float32,
            )
            membership[set_ids[in_batch], columns[in_batch] - start] = 1
            intersection_sizes += (membership[left] @ membership[right].T).astype(
                np.int64
            )
        return intersection_sizes


def rows_per_band(
    similarity: float, max_miss_rate: float, size: int = SIGNATURE_SIZE
) -> int:
    """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
    candidates = (
        rows
        for rows in range(1, size + 1)
        if (1 - similarity**rows) ** (size // rows) <= max_miss_rate
    )
    return max(candidates, default=1)


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Return one signed 64-bit bucket key for each band of each signature."""
    n_bands = signatures.shape[1] // band_size
    salted = random_bits(
        signatures[:, : n_bands * band_size], np.arange(n_bands * band_size)
    )
    return (
        salted.reshape(len(signatures), n_bands, band_size)
        .sum(axis=2, dtype=np.uint64)
        .view(np.int64)
    )
