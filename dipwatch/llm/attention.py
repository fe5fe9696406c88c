"""A small causal self-attention network in NumPy, cheap enough to train on and score an entire corpus.

A single masked attention head with a residual connection reads a window of subword token ids. A softmax over the full
vocabulary would cost a hundred times more than the rest of the network, so it predicts a mixture of a few *topics*
instead, each a distribution over the vocabulary. The mixture is still exactly normalized. The network is trained by
gradient descent, and the topics by online expectation-maximization (EM).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import log, prod
from typing import NamedTuple

import numpy as np

from dipwatch.llm.batches import segment_ids, concat_ranges, segment_offsets

PADDING = -1

_WINDOWS_PER_STEP = 128

# Learning rate of the shared matrices, as a fraction of the embedding rate. Higher values saturate both softmaxes.
_SHARED_RATE = 0.1

# The weights produce base-2 logits. Convert them to base e, as NumPy vectorizes exp on more processors than exp2.
_LN2 = log(2)

# Logits up to this magnitude can be exponentiated safely without first subtracting the row maximum.
_SAFE_LOGIT = 50 * _LN2

# _SMOOTHING is the fraction of each topic's probability mass spread uniformly over the vocabulary. The weights hold
# the rest, in which the cumulative weight of the first t steps grows roughly as t ** _RECENCY during training.
_SMOOTHING = 1e-4
_RECENCY = 3


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. A window of ``context`` tokens predicts the next token at its last ``stride`` positions."""

    vocabulary: int
    width: int = 16
    topics: int = 32
    context: int = 24
    stride: int = 16

    @property
    def end(self) -> int:
        """The end-of-text token id, which is last in the vocabulary and also left-pads the context."""
        return self.vocabulary - 1

    @property
    def parts(self) -> dict[str, tuple[int, int]]:
        """The name and shape of each matrix in the flat weight vector."""
        return {
            "positions": (self.context, self.width),
            "query_key": (self.width, self.width),
            "value": (self.width, self.width),
            "output": (self.width, self.topics),
            "embeddings": (self.vocabulary, self.width),
            "topics": (self.vocabulary, self.topics),
        }


def build_windows(
    ids: np.ndarray, lengths: np.ndarray, config: NetworkConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return overlapping input windows over concatenated texts, their targets, and each window's text index.

    Every token, plus one end-of-text token per text, is a target exactly once. Targets past the end are ``PADDING``.
    """
    prefix_len = config.context - config.stride + 1
    counts = lengths // config.stride + 1
    sizes = prefix_len + counts * config.stride
    starts = segment_offsets(sizes)
    tokens = np.full(sizes.sum(), config.end, np.int32)
    tokens[concat_ranges(starts + prefix_len, lengths)] = ids
    tokens[
        concat_ranges(
            starts + prefix_len + lengths + 1, sizes - prefix_len - lengths - 1
        )
    ] = PADDING
    text_indices = segment_ids(counts)
    offsets = (
        starts[text_indices]
        + concat_ranges(np.zeros_like(counts), counts) * config.stride
    )
    windows = np.lib.stride_tricks.sliding_window_view(tokens, config.context + 1)[
        offsets
    ]
    return (
        np.where(windows[:, :-1] == PADDING, config.end, windows[:, :-1]),
        windows[:, prefix_len:],
        text_indices,
    )


def initial_weights(config: NetworkConfig, seed: int) -> np.ndarray:
    """Return a random flat weight vector under which all tokens are about equally likely."""
    rng = np.random.default_rng(seed)
    stddevs = {
        "positions": 0.3,
        "query_key": 0.1,
        "value": 0.1,
        "output": 0.3,
        "embeddings": 0.3,
    }
    matrices = [
        rng.normal(0, stddev, config.parts[name]) for name, stddev in stddevs.items()
    ]
    topics = (1 - _SMOOTHING) * rng.dirichlet(
        np.full(config.vocabulary, 0.5), config.topics
    ).T
    return np.concatenate(
        [matrix.reshape(-1) for matrix in (*matrices, topics)], dtype=np.float32
    )


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    width = matrix.shape[-1]
    return (matrix.reshape(-1, width) @ np.ones(width, matrix.dtype)).reshape(
        *matrix.shape[:-1], 1
    )


def _mean_squares(matrix: np.ndarray) -> np.ndarray:
    return _row_sums(np.square(matrix))[:, 0] / matrix.shape[1]


def _unnormalized_softmax(
    logits: np.ndarray, mask: np.ndarray | bool = True
) -> np.ndarray:
    """Compute the unnormalized softmax of each row in place."""
    if max(logits.max(), -logits.min()) > _SAFE_LOGIT:
        logits -= logits.max(axis=-1, keepdims=True, where=mask > 0, initial=-np.inf)
        logits.clip(-2 * _SAFE_LOGIT, 0, out=logits)
    return np.exp(logits, out=logits)


def _flatten_windows(windows: np.ndarray) -> np.ndarray:
    return windows.reshape(-1, windows.shape[-1])


def _batched_matmul(windows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply all windows by the same matrix in one product. NumPy would otherwise make one call per window."""
    return (_flatten_windows(windows) @ matrix).reshape(*windows.shape[:-1], -1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _flatten_windows(left).T @ _flatten_windows(right)


def _sum_by_id(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids, unordered, and the sum of each id's rows. Accumulates in place into one row per id."""
    ids = ids.reshape(-1).astype(np.intp)
    rows = _flatten_windows(rows)
    row_idx = np.arange(ids.size, dtype=np.min_scalar_type(ids.size))
    row_by_id = np.empty(ids.max() + 1, row_idx.dtype)
    row_by_id[ids] = row_idx
    dest_idx = row_by_id.take(ids)
    (unique_idx,), (duplicate_idx,) = (dest_idx == row_idx).nonzero(), (
        dest_idx != row_idx
    ).nonzero()
    # View the rows as complex numbers to sum two columns at a time.
    pairs = rows.view(np.complex64)
    flat_idx = _flat_indices(*pairs.shape).take(dest_idx.take(duplicate_idx), axis=0)
    np.add.at(
        pairs.reshape(-1),
        flat_idx.reshape(-1),
        pairs.take(duplicate_idx, axis=0).reshape(-1),
    )
    return ids.take(unique_idx), rows.take(unique_idx, axis=0)


@lru_cache(maxsize=4)
def _flat_indices(height: int, width: int) -> np.ndarray:
    return np.arange(height * width).reshape(height, width)


def _minibatch_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, start + _WINDOWS_PER_STEP)
        for start in range(0, size, _WINDOWS_PER_STEP)
    )


class Activations(NamedTuple):
    """Forward-pass intermediates and each target's ``probability``. ``mixture`` and ``joint`` are unnormalized."""

    states: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    hidden: np.ndarray
    mixture: np.ndarray
    mixture_sums: np.ndarray
    joint: np.ndarray
    probability: np.ndarray


class Network:
    """The network described by a ``NetworkConfig``. Its matrices are views into a flat weight vector."""

    def __init__(self, config: NetworkConfig, weights: np.ndarray):
        self.shape = config
        flat = np.split(
            weights, np.cumsum([prod(shape) for shape in config.parts.values()])
        )
        self.matrices = {
            name: part.reshape(shape)
            for (name, shape), part in zip(config.parts.items(), flat)
        }
        self.visible = np.tri(
            config.stride, config.context, config.context - config.stride, weights.dtype
        )

    def normalize_topics(self) -> None:
        """Normalize topic counts of any scale into distributions, in place."""
        topics = self.matrices["topics"]
        topics *= (1 - _SMOOTHING) / topics.sum(axis=0, dtype=np.float64)

    def forward(self, inputs: np.ndarray, targets: np.ndarray) -> Activations:
        """Compute the activations and target probabilities for a batch of windows."""
        matrices = self.matrices
        states = matrices["embeddings"].take(inputs, axis=0)
        states += matrices["positions"]
        residual = states[:, -self.shape.stride :].copy()
        queries = _batched_matmul(residual, _LN2 * matrices["query_key"])
        attention = _unnormalized_softmax(queries @ states.mT, self.visible)
        attention *= self.visible
        attention *= 1 / _row_sums(attention)
        attended = attention @ states
        hidden = _batched_matmul(attended, matrices["value"])
        hidden += residual
        mixture = _unnormalized_softmax(
            _batched_matmul(hidden, _LN2 * matrices["output"])
        )
        joint = matrices["topics"].take(targets, axis=0)
        joint += _SMOOTHING / self.shape.vocabulary
        joint *= mixture
        sums = _row_sums(mixture)
        probability = _row_sums(joint) / sums
        return Activations(
            states,
            residual,
            queries,
            attention,
            attended,
            hidden,
            mixture,
            sums,
            joint,
            probability,
        )

    def backward(
        self, activations: Activations, targets: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the negative log2 likelihood and the topic responsibilities for each target.

        The embedding gradient has one row per input token. Overwrites ``activations`` to reuse its memory.
        """
        query_slice = np.s_[:, -self.shape.stride :]
        matrices = self.matrices
        responsibilities = activations.joint
        grad_logits = activations.mixture
        scale = (targets != PADDING)[..., None] / activations.mixture_sums
        responsibilities *= scale / activations.probability
        grad_logits *= scale
        grad_logits -= responsibilities
        grad_hidden = _batched_matmul(grad_logits, matrices["output"].T.copy())
        grad_attended = _batched_matmul(grad_hidden, matrices["value"].T.copy())
        grad_scores = grad_attended @ activations.states.mT
        grad_scores -= _row_sums(grad_attended * activations.gathered)
        grad_scores *= activations.attention
        grad_queries = grad_scores @ activations.states
        grad_states = activations.attention.mT @ grad_attended
        grad_states += grad_scores.mT @ activations.queries
        grad_residual = _batched_matmul(
            grad_queries, _LN2 * matrices["query_key"].T.copy()
        )
        grad_residual += grad_hidden
        grad_states[query_slice] += grad_residual
        gradients = {
            "positions": grad_states.sum(axis=0),
            "query_key": _LN2 * _sum_outer_products(activations.own, grad_queries),
            "value": _sum_outer_products(activations.gathered, grad_hidden),
            "output": _sum_outer_products(activations.hidden, grad_logits),
            "embeddings": grad_states,
        }
        return gradients, responsibilities

    def log10_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the summed log10 probability of each window's targets."""
        scores = np.empty(len(inputs))
        for batch in _minibatch_slices(len(inputs)):
            log_probs = np.log10(
                self.forward(inputs[batch], targets[batch]).probability[..., 0]
            )
            scores[batch] = np.where(targets[batch] == PADDING, 0, log_probs).sum(
                axis=1, dtype=np.float64
            )
        return scores


class Trainer:
    """Trains a network in place with row-wise AdaGrad, and its topics with recency-weighted online EM.

    ``counts`` holds expected counts without decay: each target counts once, split across topics by responsibility.
    ``targets_seen`` is the number of targets the topics have already been trained on.
    """

    def __init__(self, network: Network, lr: float, seed: int, targets_seen: int = 0):
        self.network = network
        self.rate = lr
        self.steps = targets_seen // (_WINDOWS_PER_STEP * network.shape.stride)
        self.counts = np.zeros_like(network.matrices["topics"])
        self.random = np.random.default_rng(seed)
        self.squares = {
            name: np.ones(len(matrix), np.float32)
            for name, matrix in network.matrices.items()
        }

    def learn(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over the windows, in shuffled minibatches.

        Updates are sparse: a step only touches the rows of its tokens. The topic sums grow at the same rate and are
        renormalized once at the end.
        """
        network = self.network
        order = self.random.permutation(len(inputs))
        inputs = inputs.take(order, axis=0)
        targets = targets.take(order, axis=0)
        topics = network.matrices["topics"]
        total_mass = 1 - _SMOOTHING
        for batch in _minibatch_slices(len(order)):
            input_ids = inputs[batch]
            target_ids = targets[batch]
            gradients, responsibilities = network.backward(
                network.forward(input_ids, target_ids), target_ids
            )
            self._descend(input_ids, gradients)
            self.steps += 1
            added_mass = total_mass * _RECENCY / self.steps
            rows, counts = _sum_by_id(np.maximum(target_ids, 0), responsibilities)
            self.counts[rows] = self.counts.take(rows, axis=0) + counts
            # Add the same mass to every topic. Otherwise the mixture would collapse onto the first useful one.
            counts *= added_mass / _row_sums(counts.T).T
            topics[rows] = topics.take(rows, axis=0) + counts
            total_mass += added_mass
        topics *= (1 - _SMOOTHING) / total_mass

    def _descend(self, input_ids: np.ndarray, gradients: dict[str, np.ndarray]) -> None:
        matrices = self.network.matrices
        sum_squares = self.squares
        rows, row_grads = _sum_by_id(input_ids, gradients.pop("embeddings"))
        sum_squares["embeddings"][rows] = accumulated = sum_squares["embeddings"].take(
            rows
        ) + _mean_squares(row_grads)
        row_grads *= (self.rate / np.sqrt(accumulated))[:, None]
        matrices["embeddings"][rows] = (
            matrices["embeddings"].take(rows, axis=0) - row_grads
        )
        for name, gradient in gradients.items():
            sum_squares[name] += _mean_squares(gradient)
            matrices[name] -= (
                gradient
                * (self.rate * _SHARED_RATE / np.sqrt(sum_squares[name]))[:, None]
            )
