"""Arrow and NumPy helpers for operators that run Python on executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Tasks process about this much text at a time to bound memory usage. A single longer text is never split.
SLICE_BYTES = 4 << 20

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, since several copies of a batch are held off-heap."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts that start in the same ``size``-byte block. Always yields at least one."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(segment_offsets(lengths) // size)) + 1
    yield from (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )
    # Arrow's pool would otherwise retain this memory, on top of what NumPy allocates in the worker's next task.
    pa.default_memory_pool().release_unused()


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that slices all its input arrays by applying ``slice_by_bytes`` to the first."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[part] for column in columns))
                for part in slice_by_bytes(columns[0], size)
            ]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_slices, return_type)


def text_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a ``sliced_udf`` over a text column, converting invalid UTF-8 bytes to replacement characters."""
    udf = sliced_udf(func, return_type, size)
    return lambda text, *args: udf(F.make_valid_utf8(text), *args)


def map_slices(
    df: DataFrame,
    content_col: str,
    func: Callable[[Batches], Batches],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, splitting its batches with ``slice_by_bytes`` on ``content_col``."""

    def apply_in_slices(batches: Batches) -> Batches:
        return func(
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch[content_col], size)
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_in_slices, schema)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array | np.ndarray,
    lengths: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths. Lists are null where ``null_mask`` is true."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of an integer array."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    return np.repeat(starts - segment_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 bit-mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_bits(seeds: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    """Return the 64 random bits at the given position in each seed's SplitMix64 stream, without keeping state."""
    return mix64(
        seeds
        + (np.atleast_1d(counters).astype(np.uint64) + 1)
        * np.uint64(0x9E3779B97F4A7C15)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, dictionary-encoded so that each distinct word is processed once.

    ``ids`` holds each word's index into the ``spellings`` dictionary, and ``counts`` holds each text's word count.
    """

    spellings: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        counts = tokens.value_lengths().to_numpy().astype(np.int64)
        vocab = encoded.dictionary
        ids = encoded.indices.to_numpy()
        # Drop the empty tokens produced by leading or trailing whitespace.
        if (empty_id := pc.index(vocab, "").as_py()) >= 0:
            empty_positions = np.flatnonzero(ids == empty_id)
            np.subtract.at(
                counts,
                np.searchsorted(np.cumsum(counts), empty_positions, side="right"),
                1,
            )
            vocab = vocab.filter(pc.not_equal(vocab, ""))
            ids = np.delete(ids - (ids > empty_id), empty_positions)
        return cls(vocab, ids, counts)
