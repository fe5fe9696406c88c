"""Data-parallel training over a full table by averaging model replicas, each trained on its own partition."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.batches import Batches, map_slices

Learner = Callable[[np.ndarray, Batches, int], None]

_GROWTH = 8

# Weight deltas are quantized to integer multiples of this step so that their sum is order-independent.
_RESOLUTION = 2.0**-36


def train_replicas(
    examples: DataFrame,
    content_col: str,
    weights: np.ndarray,
    train_fn: Learner,
    rows_per_replica: int,
    counter_slice: slice = slice(0),
) -> np.ndarray:
    """Return the weights after one epoch over ``examples``, which need a ``doc_id`` and a text or binary ``content_col``.

    Rows are hash-partitioned across replicas by id and content. Replicas run in waves of 1, 8, 64 and so on, each
    starting from the previous wave's average: early steps determine which solution the replicas converge to, and
    later steps only refine it. ``train_fn(weights, batches, wave)`` updates a replica's weights in place. Spark sums
    the deltas, so only one model-sized result is collected per wave. The result is independent of input
    partitioning and row order, and failed tasks are safe to retry.

    The weights in ``counter_slice`` are counters, so their deltas are summed across replicas instead of averaged.
    """
    num_replicas = -(-examples.count() // rows_per_replica)
    key = F.xxhash64("doc_id", content_col)
    replica_id = F.pmod(key, F.lit(num_replicas)).cast("int")
    completed, wave = 0, 0
    while completed < num_replicas:
        wave_size = min(_GROWTH**wave, num_replicas - completed)
        wave_examples = examples.filter(
            replica_id.between(completed, completed + wave_size - 1)
        ).repartitionById(wave_size, replica_id - completed)
        delta = (
            _sum_weight_deltas(
                wave_examples.sortWithinPartitions(key),
                content_col,
                weights,
                train_fn,
                wave,
            )
            / wave_size
        )
        delta[counter_slice] *= wave_size
        weights = weights + delta.astype(weights.dtype)
        completed, wave = completed + wave_size, wave + 1
    return weights


def _sum_weight_deltas(
    examples: DataFrame,
    content_col: str,
    initial_weights: np.ndarray,
    train_fn: Learner,
    wave: int,
) -> np.ndarray:
    def train_partition(batches: Batches) -> Batches:
        weights = initial_weights.copy()
        train_fn(weights, batches, wave)
        steps = np.rint((weights - initial_weights) / _RESOLUTION).astype(np.int64)
        yield pa.record_batch(
            {"position": np.flatnonzero(steps), "steps": steps[steps != 0]}
        )

    deltas = map_slices(
        examples, content_col, train_partition, "position long, steps long"
    )
    summed = deltas.groupBy("position").agg(F.sum("steps").alias("steps")).toArrow()
    total_delta = np.zeros(len(initial_weights))
    total_delta[summed["position"].to_numpy()] = (
        summed["steps"].to_numpy() * _RESOLUTION
    )
    return total_delta
