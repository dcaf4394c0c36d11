"""Sparse linear models trained with follow-the-regularised-leader (FTRL-Proximal; McMahan et al., 2013).

Training is distributed by iterative parameter mixing: in each epoch, every shard of the examples starts from the
shared optimiser state, and the per-shard updates are then averaged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from curbcast.llm.frames import sum_over_partitions
from curbcast.operators.passes import block_count, hash_block_id
from curbcast.session import materialize

ROWS_PER_SHARD = 1000
MINIBATCH_SIZE = 8
MIN_STEPS_PER_EPOCH = 60

# Maps a minibatch to the distinct indices of its active weight rows and a function from those weights to the gradient.
LossFunction = Callable[
    [pa.RecordBatch], tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]
]


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser with elastic net penalties `l1` and `l2`.

    The per-coordinate learning rate is `rate / (damping + L2 norm of past gradients)`.
    """

    rate: float
    damping: float
    l1: float
    l2: float
    epochs: int = 3

    def fit(
        self, examples_df: DataFrame, loss: LossFunction, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Return the fitted weights, or zeros for empty input. Row order and partitioning don't affect the result."""
        num_examples = examples_df.count()
        if num_examples == 0:
            return np.zeros(shape)
        num_shards = block_count(num_examples, ROWS_PER_SHARD)
        num_passes = math.ceil(MIN_STEPS_PER_EPOCH * MINIBATCH_SIZE / num_examples)
        sharded_df = examples_df.repartitionById(
            num_shards, hash_block_id(num_shards, *examples_df.columns)
        )
        train_df = materialize(
            sharded_df.sortWithinPartitions(xxhash64(*examples_df.columns))
        )
        # Use float32 because every executor stores a copy of each epoch's state.
        state = np.zeros((2, *shape), np.float32)
        for _ in range(self.epochs):
            total_delta = sum_over_partitions(
                train_df, partial(self._progress, state, loss, num_passes), state.shape
            )
            state = (state + total_delta / num_shards).astype(np.float32)
        return self._weights(*state)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / (
            (self.damping + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )

    def _progress(
        self,
        state: np.ndarray,
        loss: LossFunction,
        num_passes: int,
        batches: Iterator[pa.RecordBatch],
    ) -> np.ndarray:
        """Train on one shard and return its delta to the state: adjusted gradient sums (z) and squared gradient sums."""
        z, grad_sq_sum = local_state = state.astype(float)
        for batch in batches:
            for offset in [*range(0, batch.num_rows, MINIBATCH_SIZE)] * num_passes:
                indices, gradient_func = loss(batch.slice(offset, MINIBATCH_SIZE))
                weights = self._weights(z[indices], grad_sq_sum[indices])
                gradient = gradient_func(weights)
                sigma = (
                    np.sqrt(grad_sq_sum[indices] + gradient**2)
                    - np.sqrt(grad_sq_sum[indices])
                ) / self.rate
                z[indices] += gradient - sigma * weights
                grad_sq_sum[indices] += gradient**2
        return local_state - state
