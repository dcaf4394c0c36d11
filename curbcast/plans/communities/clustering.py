"""Cluster communities, select the number of clusters and run three stability checks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from curbcast.operators.agreement import adjusted_rand_index
from curbcast.operators.hierarchy import fit_hierarchical_clusters
from curbcast.operators.kmeans import Clustering, DistinctPoints, fit_kmeans
from curbcast.operators.silhouette import compute_silhouettes
from curbcast.plans.communities.features import Profiles, YearlyMix
from curbcast.session import in_parallel, materialize, create_small_df
from curbcast.settings import SEED
from curbcast.sources.published import publish

CLUSTER_COUNTS = range(2, 9)
# A clustering with a cluster below this size is selected only if no candidate meets the minimum.
MIN_CLUSTER_SIZE = 8


class ClusteringCandidate(NamedTuple):
    k: int
    members: int
    within_ss: float
    smallest_cluster: int
    silhouette: float


def select_best_candidate(
    candidates: Sequence[ClusteringCandidate],
) -> ClusteringCandidate | None:
    """Select the candidate with the highest silhouette, preferring those that meet `MIN_CLUSTER_SIZE`.

    Ties are broken by the larger minimum cluster size, then by the smaller k.
    """

    def ranking_key(candidate: ClusteringCandidate) -> tuple:
        smallest_size = candidate.smallest_cluster
        return (
            smallest_size >= MIN_CLUSTER_SIZE,
            candidate.silhouette,
            smallest_size,
            -candidate.k,
        )

    return max(candidates, key=ranking_key, default=None)


def sweep_cluster_counts(profiles: Profiles, seed: int = SEED) -> list[Clustering]:
    """Return the best k-means clustering for each candidate k below the number of distinct points."""
    points = DistinctPoints.of(profiles.frame)
    return fit_kmeans(points, [k for k in CLUSTER_COUNTS if k < points.size], seed)


def compute_sweep_assignments(
    profiles: Profiles, clusterings: Sequence[Clustering]
) -> DataFrame:
    """Return each community's cluster and squared distance to the centroid for every k."""
    assignments = array(
        *(
            struct(lit(clustering.k), clustering.assign("point"))
            for clustering in clusterings
        )
    )
    typed_assignments = assignments.cast(
        "array<struct<k: int, placed: struct<cluster: int, squared_distance: double>>>"
    )
    return profiles.frame.select("comm_code", inline(typed_assignments)).select(
        "k", "comm_code", "placed.*"
    )


@dataclass(frozen=True)
class ClusteringSelection:
    """The candidate clusterings, the selected one and its `assignments`.

    All are empty if there are fewer than three distinct points. The stability checks reuse `seed`.
    """

    profiles: Profiles
    candidates: list[ClusteringCandidate]
    chosen: ClusteringCandidate | None
    assignments: DataFrame
    seed: int

    def publish(self, output_dir: str) -> DataFrame:
        candidates_df = create_small_df(
            self.assignments.sparkSession,
            [(*candidate, candidate == self.chosen) for candidate in self.candidates],
            "k int, members bigint, within_ss double, smallest_cluster bigint, silhouette double, selected boolean",
        )
        return publish(candidates_df.orderBy("k"), f"{output_dir}/cluster_counts")


def select_clustering(profiles: Profiles, seed: int = SEED) -> ClusteringSelection:
    """Sweep k and select a clustering by the exact mean silhouette score."""
    clusterings = sweep_cluster_counts(profiles, seed)
    if not clusterings:
        empty_df = create_small_df(
            profiles.frame.sparkSession,
            [],
            "comm_code string, selected_k int, cluster int",
        )
        return ClusteringSelection(profiles, [], None, empty_df, seed)
    labels = array(
        *(clustering.assign("point")["cluster"] for clustering in clusterings)
    )
    labeled_df = materialize(
        profiles.frame.select("comm_code", "point", labels.alias("labels"))
    )
    mean_silhouettes = dict(
        compute_silhouettes(labeled_df, "comm_code")
        .groupBy("grouping")
        .agg(avg("silhouette"))
        .collect()
    )
    candidates = [
        ClusteringCandidate(
            clustering.k,
            int(clustering.sizes.sum()),
            clustering.within_ss,
            int(clustering.sizes.min()),
            mean_silhouettes[index],
        )
        for index, clustering in enumerate(clusterings)
    ]
    best_candidate = select_best_candidate(candidates)
    cluster = col("labels")[candidates.index(best_candidate)]
    assignments_df = labeled_df.select(
        "comm_code", lit(best_candidate.k).alias("selected_k"), cluster.alias("cluster")
    )
    return ClusteringSelection(
        profiles, candidates, best_candidate, assignments_df, seed
    )


def compute_hierarchical_agreement(selection: ClusteringSelection) -> DataFrame:
    """Compare the assignments with hierarchical clustering, adding `hierarchical_cluster` and `ward_ari`."""
    k = selection.chosen.k if selection.chosen else 1
    hierarchical_df = fit_hierarchical_clusters(
        selection.profiles.frame, "comm_code", k, selection.seed
    )
    joined_df = selection.assignments.join(
        hierarchical_df.withColumnRenamed("cluster", "hierarchical_cluster"),
        "comm_code",
    )
    return _with_adjusted_rand_index(
        joined_df, "cluster", "hierarchical_cluster", "ward_ari"
    )


def compute_composition_agreement(selection: ClusteringSelection) -> DataFrame:
    """Compare the assignments with a refit on share features only, adding `composition_cluster` and `composition_ari`."""
    profiles = selection.profiles
    composition_df = _refit_kmeans(
        selection, profiles.frame, profiles.composition(), "composition_cluster"
    )
    joined_df = selection.assignments.join(composition_df, "comm_code")
    return _with_adjusted_rand_index(
        joined_df, "cluster", "composition_cluster", "composition_ari"
    )


def compute_temporal_agreement(
    selection: ClusteringSelection, yearly_mix: YearlyMix
) -> DataFrame:
    """Compare clusterings of the early and late windows, returning `early_cluster`, `late_cluster` and `temporal_ari`."""
    early_df, late_df = in_parallel(
        yearly_mix.frame.sparkSession,
        (
            partial(
                _refit_kmeans, selection, window.frame, col("point"), f"{name}_cluster"
            )
            for name, window in yearly_mix.window_profiles(selection.profiles).items()
        ),
    )
    joined_df = (
        selection.assignments.drop("cluster")
        .join(early_df, "comm_code")
        .join(late_df, "comm_code")
    )
    return _with_adjusted_rand_index(
        joined_df, "early_cluster", "late_cluster", "temporal_ari"
    )


def _refit_kmeans(
    selection: ClusteringSelection, communities: DataFrame, point: Column, name: str
) -> DataFrame:
    """Refit k-means on the `point` vectors with the selected k, capped at the number of distinct points."""
    points = DistinctPoints.of(communities, point)
    if selection.chosen is None or points.size == 0:
        return create_small_df(
            communities.sparkSession, [], f"comm_code string, {name} int"
        )
    (clustering,) = fit_kmeans(
        points, [min(selection.chosen.k, points.size)], selection.seed
    )
    return communities.select(
        "comm_code", clustering.assign(point)["cluster"].alias(name)
    )


def _with_adjusted_rand_index(
    labels_df: DataFrame, left_col: str, right_col: str, name: str
) -> DataFrame:
    labels_df = materialize(labels_df)
    return labels_df.withColumn(
        name, lit(adjusted_rand_index(labels_df, left_col, right_col))
    )
