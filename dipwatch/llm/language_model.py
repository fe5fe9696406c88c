"""Score documents by their likelihood under a causal self-attention model trained on the corpus."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame

from dipwatch.llm.attention import (
    PADDING,
    Network,
    NetworkConfig,
    Trainer,
    build_windows,
    initial_weights,
)
from dipwatch.llm.batches import (
    BATCH_BYTES,
    Batches,
    Words,
    to_list_array,
    sliced_udf,
    to_struct_array,
    text_udf,
)
from dipwatch.llm.replicas import train_replicas
from dipwatch.llm.vocabularies import read_ranks

# Each word is encoded with its leading space. Very long words are chunked because BPE merging takes quadratic time.
_CHUNK_PATTERN = " ?[^ ]{1,64}"

# Weight of one subword occurrence in the replicas' counts, small enough that trillions fit in their fixed-point sums.
_OCCURRENCE = 2.0**-20


class SubwordTokenizer:
    """Byte-pair encoding (BPE) tokenizer loaded from a rank file. ASCII letters are lowercased before encoding."""

    def __init__(self, path: Path):
        ranks = read_ranks(path)
        self.size = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            path.stem, pat_str=_CHUNK_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._starts_word = np.zeros(self.size, bool)
        self._starts_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    @property
    def shape(self) -> NetworkConfig:
        """The default network config for this vocabulary plus an end-of-sequence (EOS) token."""
        return NetworkConfig(self.size + 1)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token ids packed into bytes, once per distinct word. A null text yields no ids."""
        words = Words.of(pc.ascii_lower(texts))
        id_type = _id_type(self.shape)
        joined_words = " ".join(["", *words.spellings.to_numpy(zero_copy_only=False)])
        ids = self._encoding.encode_to_numpy(joined_words, disallowed_special=())
        offsets = (
            np.append(np.flatnonzero(self._starts_word[ids]), len(ids)).astype(np.int32)
            * id_type.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(id_type))]
        encoded_words = pa.Array.from_buffers(
            pa.binary(), len(words.spellings), buffers
        )
        return pc.binary_join(
            to_list_array(encoded_words.take(words.ids), words.counts), pa.scalar(b"")
        )

    def ids(self, text: Column | str) -> Column:
        """Apply ``encode`` to a column. Persist the result to tokenize only once for training and scoring."""
        return text_udf(self.encode, "binary", BATCH_BYTES)(text)


def _id_type(config: NetworkConfig) -> np.dtype:
    return np.min_scalar_type(config.end)


def _unpack_windows(
    packed_ids: pa.Array, config: NetworkConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(packed_ids.to_pylist()), _id_type(config))
    return build_windows(
        ids, pc.binary_length(packed_ids).to_numpy() // ids.itemsize, config
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network. Its size depends only on its config, not on the corpus."""

    shape: NetworkConfig
    weights: np.ndarray

    def likelihood(self, ids: Column | str) -> Column:
        """Return a struct of ``score`` (log10 probability of ``SubwordTokenizer.ids`` plus EOS) and ``n_subwords``.

        EOS counts as a subword. Overlapping windows score each subword exactly once, regardless of text length.
        A null text is treated as empty, so only its EOS is scored. Identical texts get the same score, up to
        single-precision rounding.
        """

        def score(packed_ids: pa.Array) -> pa.Array:
            inputs, targets, doc_indices = _unpack_windows(packed_ids, self.shape)
            window_scores = Network(self.shape, self.weights).log10_probabilities(
                inputs, targets
            )
            n_subwords = np.bincount(
                doc_indices, np.count_nonzero(targets != PADDING, axis=1)
            ).astype(np.int64)
            return to_struct_array(
                score=np.bincount(doc_indices, window_scores), n_subwords=n_subwords
            )

        return sliced_udf(score, "score double, n_subwords long")(ids)


def train_language_model(
    encoded_docs: DataFrame,
    config: NetworkConfig,
    *,
    docs_per_replica: int = 6_000,
    learning_rate: float = 0.25,
    seed: int = 0,
) -> LanguageModel:
    """Train for one epoch over all subwords. Each row must have a ``doc_id`` and packed token ``ids``.

    Rows are not deduplicated. ``doc_id`` may be null and is used only to assign rows to replicas. Other columns
    are ignored. On empty input the model stays close to uniform.

    Topics are computed from the counts of all replicas in all waves, so every subword occurrence has equal weight.
    """

    def train_replica(weights: np.ndarray, batches: Batches, wave: int) -> None:
        network = Network(config, weights)
        topic_counts = network.matrices["topics"] / _OCCURRENCE
        network.normalize_topics()
        trainer = Trainer(
            network,
            learning_rate / (1 + wave),
            seed + wave,
            int(topic_counts.sum(dtype=np.float64)),
        )
        for batch in batches:
            inputs, targets, _ = _unpack_windows(batch["ids"], config)
            trainer.learn(inputs, targets)
        topic_counts += trainer.counts
        np.multiply(topic_counts, _OCCURRENCE, out=network.matrices["topics"])

    # Topics are the trailing weights and are exchanged as counts. Each random initial topic counts as one occurrence.
    weights = initial_weights(config, seed)
    topic_slice = slice(-config.vocabulary * config.topics, None)
    weights[topic_slice] *= _OCCURRENCE
    weights = train_replicas(
        encoded_docs.select("doc_id", "ids"),
        "ids",
        weights,
        train_replica,
        docs_per_replica,
        topic_slice,
    )
    Network(config, weights).normalize_topics()
    return LanguageModel(config, weights)
