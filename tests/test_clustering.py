"""Compare the clustering operators with brute-force implementations on small and large datasets."""

import numpy as np
import pandas as pd
import pytest

from curbcast.operators.hierarchy import fit_hierarchical_clusters
from curbcast.operators.kmeans import DistinctPoints, fit_kmeans
from curbcast.operators.silhouette import estimate_silhouettes, compute_silhouettes
from curbcast.session import materialize
from tests import brute_force
from tests.support import to_pandas


def make_blobs(size: int, copies: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate points and labels for four overlapping, imbalanced clusters. The first `copies` points are identical."""
    rng = np.random.default_rng(5)
    labels = rng.choice(4, size, p=[0.5, 0.3, 0.15, 0.05])
    points = 2 * rng.normal(size=(4, 6))[labels] + rng.standard_t(5, size=(size, 6))
    points[:copies] = points[0]
    return points, labels


def members(spark, points, *label_arrays):
    columns = {"id": [f"{i:05d}" for i in range(len(points))], "point": list(points)}
    if label_arrays:
        columns["labels"] = list(np.column_stack(label_arrays).astype("int32"))
    return spark.createDataFrame(pd.DataFrame(columns))


@pytest.mark.parametrize("size", [30, 3600])
def test_kmeans_cost_is_close_to_best_of_reference_restarts(spark, size):
    points, _ = make_blobs(size, copies=size // 3)
    df = members(spark, points)
    for model in fit_kmeans(DistinctPoints.of(df), [2, 4, 7]):
        assignments = to_pandas(
            df.select("id", model.assign("point").alias("at")).select("id", "at.*")
        ).sort_values("id")
        labels = assignments.cluster.to_numpy()
        centroids = np.array(
            [
                points[labels == cluster_id].mean(axis=0)
                for cluster_id in range(1, model.k + 1)
            ]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert assignments.squared_distance.tolist() == pytest.approx(
            squared_distances[np.arange(size), labels - 1], abs=1e-9
        )
        assert (squared_distances.argmin(axis=1) + 1 == labels).all()
        assert model.within_ss == pytest.approx(brute_force.within_ss(points, labels))
        assert model.within_ss <= 1.05 * brute_force.best_kmeans_cost(points, model.k)


def test_kmeans_with_one_cluster_or_one_per_distinct_point(spark):
    points = DistinctPoints.of(members(spark, np.array([[0.0], [-0.0], [1.0], [5.0]])))
    min_k_model, max_k_model = fit_kmeans(points, [1, points.size])
    assert (
        min_k_model.within_ss,
        sorted(max_k_model.sizes),
        max_k_model.within_ss,
    ) == (pytest.approx(17), [1, 1, 2], 0)


def test_kmeans_depends_on_seed_but_not_partitioning(spark):
    points = DistinctPoints.of(members(spark, make_blobs(60)[0]))
    repartitioned = points._replace(frame=materialize(points.frame.repartition(3)))
    baseline_cost, repartitioned_cost, reseeded_cost = (
        fit_kmeans(dataset, [5], seed, starts=1)[0].within_ss
        for dataset, seed in [(points, 1), (repartitioned, 1), (points, 2)]
    )
    assert baseline_cost == pytest.approx(repartitioned_cost) != reseeded_cost


def test_kmeans_sweep_max_collect_size_does_not_grow_with_partition_count(
    spark, collected_bytes
):
    points = DistinctPoints.of(members(spark, make_blobs(60)[0]))
    baseline_models = fit_kmeans(points, range(2, 9))
    single_task_bytes = max(collected_bytes)
    repartitioned_models = fit_kmeans(
        points._replace(frame=materialize(points.frame.repartition(6))), range(2, 9)
    )
    assert max(collected_bytes) <= 1.1 * single_task_bytes
    assert [model.within_ss for model in repartitioned_models] == pytest.approx(
        [model.within_ss for model in baseline_models]
    )


def test_hierarchical_clustering_cost_is_close_to_ward_linkage(spark):
    points, _ = make_blobs(2200, copies=100)
    labels = (
        to_pandas(fit_hierarchical_clusters(members(spark, points), "id", 4))
        .sort_values("id")
        .cluster
    )
    assert set(labels) == {1, 2, 3, 4}
    assert brute_force.within_ss(points, labels) <= 1.1 * brute_force.ward_cost(
        points, 4
    )


def test_hierarchical_clustering_splits_by_largest_gain_and_keeps_duplicates_together(
    spark,
):
    points = np.array([[0.0]] * 9 + [[100.0], [104.0], [200.0], [201.0]])
    labels = (
        to_pandas(fit_hierarchical_clusters(members(spark, points), "id", 4))
        .sort_values("id")
        .cluster
    )
    assert brute_force.adjusted_rand_index(labels, [0] * 9 + [1, 2, 3, 3]) == 1


@pytest.mark.parametrize("block_members", [8192, 40, 8])
def test_silhouettes_with_duplicates_singletons_and_single_cluster(
    spark, block_members
):
    points, labels = make_blobs(150, copies=50)
    labels[-1] = -9
    df = members(spark, points, labels, np.zeros(150))
    actual = to_pandas(compute_silhouettes(df, "id", block_members)).sort_values("id")
    multi_cluster = actual[actual.grouping == 0]
    single_cluster = actual[actual.grouping == 1]
    assert multi_cluster.silhouette.tolist() == pytest.approx(
        brute_force.silhouettes(points, labels), abs=1e-10
    )
    assert multi_cluster.own_distance.isna().tolist() == [False] * 149 + [True]
    assert single_cluster.silhouette.isna().tolist() == [True] * 150


def test_identical_clusters_have_zero_silhouette(spark):
    df = members(spark, np.full((4, 3), 0.1), [1, 1, 2, 2])
    assert {row[-3:] for row in compute_silhouettes(df, "id").collect()} == {
        (0.0, 0.0, 0.0)
    }


def test_sampled_silhouettes_are_close_to_exact_cluster_means(spark):
    points, labels = make_blobs(4000)
    points[:3] *= 200
    labels[-1] = 9
    estimated = to_pandas(
        estimate_silhouettes(
            members(spark, points, labels), "id", peers_per_cluster=400
        )
    )
    exact = pd.Series(brute_force.silhouettes(points, labels)).groupby(labels).mean()
    assert len(estimated) == 4000
    assert estimated.groupby("label").silhouette.mean().tolist() == pytest.approx(
        exact.tolist(), abs=0.03
    )
