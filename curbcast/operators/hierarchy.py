"""Divisive hierarchical clustering using Ward's criterion.

Ward's method is agglomerative and needs all pairwise distances. This module builds the hierarchy top-down instead,
always bisecting the cluster whose best split most reduces the within-cluster sum of squares. Each split only needs
passes over the cluster's points, so the same method works at any scale. MLlib's BisectingKMeans uses a single
initialisation per split and splits the largest clusters first, which misses small outlying groups.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from curbcast.operators.kmeans import Clustering, DistinctPoints, fit_kmeans
from curbcast.operators.selection import union_by_name
from curbcast.session import in_parallel, materialize
from curbcast.settings import SEED


class _Cluster(NamedTuple):
    members: DataFrame
    split: Clustering | None


def fit_hierarchical_clusters(
    members: DataFrame, key_col: str, k: int, seed: int = SEED
) -> DataFrame:
    """Return each member's key and `cluster` (1 to k). `k` must not exceed the number of distinct `point` values."""
    candidates: list[_Cluster] = []
    pending_dfs = [members.select(key_col, "point")]
    while len(candidates) + len(pending_dfs) < k:
        candidates += in_parallel(
            members.sparkSession,
            (partial(_bisect_cluster, df, seed) for df in pending_dfs),
        )
        candidates.sort(
            key=lambda cluster: cluster.split.between_ss if cluster.split else -1
        )
        parent_df, split = candidates.pop()
        assigned_df = materialize(
            parent_df.withColumn("side", split.assign("point")["cluster"])
        )
        pending_dfs = [
            assigned_df.filter(col("side") == side).drop("side") for side in (1, 2)
        ]
    leaf_dfs = [*(cluster.members for cluster in candidates), *pending_dfs]
    return union_by_name(
        df.select(key_col, lit(cluster_id).alias("cluster"))
        for cluster_id, df in enumerate(leaf_dfs, 1)
    )


def _bisect_cluster(members: DataFrame, seed: int) -> _Cluster:
    points = DistinctPoints.of(members)
    return _Cluster(
        members, fit_kmeans(points, [2], seed)[0] if points.size > 1 else None
    )
