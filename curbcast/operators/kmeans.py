"""K-means with multiple initialisations, for several values of k at once.

MLlib's KMeans runs one initialisation per fit, so 80 initialisations for each of seven k values would take thousands
of jobs. Here all runs are batched: one pass over the points samples the next k-means++ centre for every run, and one
pass performs the next Lloyd iteration for every run that has not converged. Each task processes a partition of the
points and returns only partial sums.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    lit,
    max_by,
    pandas_udf,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from curbcast.operators.passes import (
    ROWS_PER_TASK,
    as_matrix,
    block_count,
    sum_over_batches,
)
from curbcast.session import materialize
from curbcast.settings import SEED

NUM_INITIALISATIONS = 80
# Each point is compared with thousands of centres, so even a chunk this small justifies a task and fills a CPU cache.
POINTS_PER_CHUNK = 256
# A converged run continues only if reassigning individual points reduces its sum of squares by this fraction.
MIN_HARTIGAN_GAIN = 0.001


class DistinctPoints(NamedTuple):
    """Deduplicated points: one row per distinct `point`, with its occurrence count as `weight`."""

    frame: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, point_col: Column | str = "point") -> "DistinctPoints":
        row_count = df.count()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(block_count(row_count, POINTS_PER_CHUNK), num_cores),
            block_count(row_count, ROWS_PER_TASK),
        )
        weighted_df = (
            df.select(point_col)
            .toDF("point")
            .groupBy("point")
            .agg(count("*").alias("weight"))
        )
        points_df = materialize(
            weighted_df.repartition(num_partitions, xxhash64("point"))
        )
        return cls(points_df, points_df.count())


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Points go to the nearest centre in `anchors`; `means` and `sizes` describe those clusters."""

    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    within_ss: float

    @property
    def k(self) -> int:
        return len(self.anchors)

    @property
    def between_ss(self) -> float:
        """The between-cluster sum of squares: the reduction compared with putting all points in one cluster."""
        return float(
            self.sizes
            @ (
                (self.means - np.average(self.means, axis=0, weights=self.sizes)) ** 2
            ).sum(axis=1)
        )

    def assign(self, point_col: Column | str) -> Column:
        """Return a struct of the point's `cluster` (1 is the largest) and `squared_distance` to the cluster mean."""
        centres, means = self.anchors, self.means
        cluster_ids = np.argsort(np.lexsort([*means.round(9).T, -self.sizes])) + 1

        @pandas_udf("cluster int, squared_distance double")
        def find_nearest_cluster(batch: pd.Series) -> pd.DataFrame:
            points = np.stack(batch)
            labels = squared_distances(points, centres).argmin(axis=1)
            distances = ((points - means[labels]) ** 2).sum(axis=1)
            return pd.DataFrame(
                {"cluster": cluster_ids[labels], "squared_distance": distances}
            )

        return find_nearest_cluster(point_col)


class _IterationState(NamedTuple):
    """The centres for a run's next iteration, and the cluster sizes from its previous one."""

    anchors: np.ndarray
    sizes: np.ndarray


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = -2 * left @ right.T
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def fit_kmeans(
    points: DistinctPoints,
    k_values: Sequence[int],
    seed: int = SEED,
    starts: int = NUM_INITIALISATIONS,
) -> list[Clustering]:
    """Return the best clustering over all initialisations for each k. No k may exceed the number of distinct points.

    Once Lloyd's algorithm converges, a run tries reassigning points by Hartigan's rule. It stops when the improvement
    is negligible, or before an iteration that would leave a cluster empty.
    """
    if not k_values:
        return []
    initial_centres = np.empty((starts, 0, 0))
    for _ in range(max(k_values)):
        initial_centres = _add_kmeans_pp_seeds(points.frame, initial_centres, seed)
    initial_states = [
        _IterationState(centres[:k], np.full(k, np.inf))
        for k in k_values
        for centres in initial_centres
    ]
    active, finished = _run_lloyd_iteration(points.frame, initial_states), []
    while active:
        results = zip(
            active,
            _run_lloyd_iteration(points.frame, [state for _, state in active]),
            strict=True,
        )
        active = []
        for (previous, _), (current, state) in results:
            improved = current.within_ss < (1 - MIN_HARTIGAN_GAIN) * previous.within_ss
            if (
                _are_close(previous.anchors, previous.means) and not improved
            ) or not current.sizes.all():
                finished.append(previous)
            elif _are_close(state.anchors, current.anchors):
                finished.append(current)
            else:
                active.append((current, state))
    return [
        min(
            (result for result in finished if result.k == k),
            key=lambda result: result.within_ss,
        )
        for k in k_values
    ]


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, POINTS_PER_CHUNK)
        for offset in range(0, batch.num_rows, POINTS_PER_CHUNK)
    )


def _distances_to_centre_sets(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances with shape (points, centre sets, centres per set)."""
    return squared_distances(points, centres.reshape(-1, points.shape[1])).reshape(
        len(points), *centres.shape[:2]
    )


def _add_kmeans_pp_seeds(
    points_df: DataFrame, centres: np.ndarray, seed: int
) -> np.ndarray:
    """Add one k-means++ centre per run, sampled in proportion to the squared distance to its nearest existing centre.

    Weighted sampling uses exponential keys: the point with the highest sampling weight / -log(uniform) is selected.
    The uniform draws are hash-based, so the result does not depend on how the points are partitioned.
    """
    num_runs, num_centres = centres.shape[:2]

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in _iter_chunks(batch)):
            distances = (
                _distances_to_centre_sets(as_matrix(chunk["point"]), centres).min(
                    axis=2
                )
                if num_centres
                else 1
            )
            sampling_keys = (
                chunk["weight"].to_numpy()[:, None]
                * distances
                / -np.log(as_matrix(chunk["draws"]))
            )
            candidates = chunk["point"].take(sampling_keys.argmax(axis=0))
            yield pa.record_batch(
                {
                    "start": np.arange(num_runs),
                    "speed": sampling_keys.max(axis=0),
                    "point": candidates,
                }
            )

    def draw_uniform(run_id: Column) -> Column:
        return (
            shiftrightunsigned(
                xxhash64("point", lit(seed), lit(num_centres), run_id), 12
            )
            + 0.5
        ) / 2**52

    draws_df = points_df.withColumn(
        "draws", transform(sequence(lit(1), lit(num_runs)), draw_uniform)
    )
    candidates_df = draws_df.mapInArrow(
        sample_candidates, "start bigint, speed double, point array<double>"
    )
    new_centres = np.array(
        [
            [point]
            for _, point in sorted(
                candidates_df.groupBy("start").agg(max_by("point", "speed")).collect()
            )
        ]
    )
    return np.hstack([centres, new_centres]) if num_centres else new_centres


def _run_lloyd_iteration(
    points_df: DataFrame, states: Sequence[_IterationState]
) -> list[tuple[Clustering, _IterationState]]:
    """Assign all points to each state's centres, and return the resulting clustering and next state for each."""
    max_k = max(len(state.anchors) for state in states)
    # Pad smaller centre sets to max_k with repeats, masked by an infinite distance so no point is assigned to them.
    centres = np.stack(
        [np.resize(state.anchors, (max_k, state.anchors.shape[1])) for state in states]
    )
    sizes = np.stack([np.resize(state.sizes, max_k) for state in states])
    padding_mask = np.where(
        [np.arange(max_k) < len(state.anchors) for state in states], 0, np.inf
    )

    def compute_cluster_sums(chunk: pa.RecordBatch) -> np.ndarray:
        """Sum weights, squared norms and coordinates per state, assignment rule (Lloyd, Hartigan) and cluster."""
        points = as_matrix(chunk["point"])
        weights = chunk["weight"].to_numpy()
        distances = _distances_to_centre_sets(points, centres) + padding_mask
        nearest = distances.argmin(axis=2)
        labels = np.stack(
            [
                nearest,
                _hartigan_labels(distances, nearest, weights[:, None, None] / sizes),
            ],
            axis=2,
        )
        point_stats = weights[:, None] * np.column_stack(
            [np.ones(len(points)), (points**2).sum(axis=1), points]
        )
        return np.tensordot(np.eye(max_k).take(labels, axis=0), point_stats, (0, 0))

    shape = (len(states), 2, max_k, 2 + centres.shape[2])
    sums = sum_over_batches(
        points_df,
        lambda batch: sum(map(compute_cluster_sums, _iter_chunks(batch))),
        shape,
    )
    weights = sums[..., :1]
    means = np.where(
        weights > 0, sums[..., 2:] / np.maximum(weights, 1), centres[:, None]
    )
    costs = (sums[..., 1] - (weights * means**2).sum(axis=3))[:, 0].sum(axis=1).clip(0)
    results = []
    for state, run_means, run_sizes, cost in zip(
        states, means, weights[:, 0, :, 0], costs.tolist(), strict=True
    ):
        (lloyd_means, hartigan_means), cluster_sizes = (
            run_means[:, : len(state.anchors)],
            run_sizes[: len(state.anchors)],
        )
        next_state = _IterationState(
            hartigan_means if _are_close(lloyd_means, state.anchors) else lloyd_means,
            np.maximum(cluster_sizes, 1),
        )
        results.append(
            (Clustering(state.anchors, lloyd_means, cluster_sizes, cost), next_state)
        )
    return results


def _hartigan_labels(
    distances: np.ndarray, nearest: np.ndarray, weight_ratios: np.ndarray
) -> np.ndarray:
    """Return each point's lowest-cost cluster, accounting for how adding or removing it shifts the cluster mean."""
    is_current_cluster = nearest[..., None] == np.arange(distances.shape[2])
    size_factors = np.where(is_current_cluster, 1 - weight_ratios, 1 + weight_ratios)
    return np.divide(
        distances, size_factors, out=np.zeros(distances.shape), where=size_factors > 0
    ).argmin(axis=2)


def _are_close(left: np.ndarray, right: np.ndarray) -> bool:
    return np.abs(left - right).max() <= 1e-10 * (1 + np.abs(right).max())
