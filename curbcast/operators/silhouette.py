"""Silhouette scores with Euclidean distance. MLlib's evaluator uses squared distances, which gives different values.

Point pairs are never materialized as rows. Cluster members and their peers (the reference points they are compared
with) are hashed into blocks. Each task takes one block of each (a tile), computes the distances by matrix
multiplication and emits one sum per member and cluster. The exact silhouette is still quadratic, but the work is
evenly distributed regardless of cluster skew. The estimate compares each member with a bounded number of peers per
cluster, so it runs in linear time.
"""

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from curbcast.functions.numeric import ratio_or_zero, sum_columns
from curbcast.operators.kmeans import squared_distances
from curbcast.operators.lookup import lookup_join
from curbcast.operators.passes import apply_to_blocks, block_count, hash_block_id
from curbcast.operators.selection import union_by_name
from curbcast.session import materialize
from curbcast.settings import SEED

MEMBERS_PER_BLOCK = 2048
# Each member's partial sums are shuffled once per peer block, so peer blocks are larger.
PEER_BLOCK_FACTOR = 16
# Distances are computed in square submatrices of this size, which fit in the CPU cache.
MATMUL_BLOCK_SIZE = 256
PEERS_PER_CLUSTER = 4096


def compute_silhouettes(
    members: DataFrame, key_col: str, members_per_block: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Compute the exact `own_distance`, `other_distance` and `silhouette` per member and `grouping`, with its `label`.

    `members` has a unique key, a `point` and `labels`: an array with the member's cluster in each of several
    clusterings, which share the distance computations. It is read several times, so materialize it first. The
    silhouette is 0 for a singleton cluster and null if there is no other cluster.
    """
    members = members.select(col(key_col).alias("member"), "point", "labels")
    peers = members.withColumn("weight", lit(1.0))
    member_count = members.count()
    return _measure(
        members, member_count, peers, member_count, members_per_block
    ).withColumnRenamed("member", key_col)


def estimate_silhouettes(
    members: DataFrame,
    key_col: str,
    peers_per_cluster: int = PEERS_PER_CLUSTER,
    seed: int = SEED,
) -> DataFrame:
    """Approximate `compute_silhouettes` using mean distances to sampled peers. Small clusters are used in full.

    Members far from their centroid affect mean distances most, so they are sampled with higher probability and
    given lower weight (Chechik, Cohen and Kaplan, "Average distance queries through weighted samples", 2015).
    """
    member_count, num_dims = members.agg(count("*"), F.max(size("point"))).first()
    if member_count <= peers_per_cluster:
        return compute_silhouettes(members, key_col)
    members = members.select(col(key_col).alias("member"), "point", "labels")
    peers = materialize(
        members.join(
            _sample_peers(members, num_dims, peers_per_cluster, seed), "member"
        )
    )
    return _measure(
        members, member_count, peers, peers.count(), MEMBERS_PER_BLOCK
    ).withColumnRenamed("member", key_col)


def _sample_peers(
    members: DataFrame, num_dims: int, peers_per_cluster: int, seed: int
) -> DataFrame:
    """Return the sampled members, each with its inverse inclusion probability as `weight`."""
    cluster_keys = ["grouping", "label"]
    assignments = members.select(
        "member", "point", posexplode("labels").alias(*cluster_keys)
    )
    centroids = assignments.groupBy(*cluster_keys).agg(
        vector_to_array(Summarizer.mean(array_to_vector("point"))).alias("centre")
    )
    centroid_distance = sqrt(
        sum_columns(
            expr(f"pow(point[{axis}] - centre[{axis}], 2)") for axis in range(num_dims)
        )
    )
    distances_df = lookup_join(assignments, centroids, cluster_keys).select(
        "member", *cluster_keys, centroid_distance.alias("radius")
    )
    cluster_totals = distances_df.groupBy(*cluster_keys).agg(
        count("*").alias("size"), F.sum("radius").alias("radii")
    )
    inclusion_prob = least(
        peers_per_cluster * greatest(1 / col("size"), ratio_or_zero("radius", "radii")),
        lit(1.0),
    )
    uniform_hash = pmod(xxhash64("member", lit(seed)), lit(2**52)) / 2**52
    sampled_df = lookup_join(distances_df, cluster_totals, cluster_keys).where(
        uniform_hash < inclusion_prob
    )
    return sampled_df.groupBy("member").agg((1 / F.max(inclusion_prob)).alias("weight"))


def _measure(
    members: DataFrame,
    member_count: int,
    peers: DataFrame,
    peer_count: int,
    members_per_block: int,
) -> DataFrame:
    num_member_blocks = block_count(member_count, members_per_block)
    num_peer_blocks = block_count(peer_count, PEER_BLOCK_FACTOR * members_per_block)
    block_counts = {"member_block": num_member_blocks, "peer_block": num_peer_blocks}

    def replicate_to_tiles(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        df = df.withColumn(block_col, hash_block_id(block_counts[block_col], "member"))
        df = df.withColumn(
            other_block_col,
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
        )
        tile_id = col("member_block") * num_peer_blocks + col("peer_block")
        return df.withColumns(
            {"block": tile_id, "is_peer": lit(block_col == "peer_block")}
        )

    tiles = union_by_name(
        [
            replicate_to_tiles(members, "member_block", "peer_block"),
            replicate_to_tiles(peers, "peer_block", "member_block"),
        ]
    )
    key_type = members.schema["member"].dataType.simpleString()
    schema = f"member {key_type}, grouping int, label int, peer_label int, distance double, peers double"
    mean_distances = (
        apply_to_blocks(
            tiles, num_member_blocks * num_peer_blocks, _sum_tile_distances, schema
        )
        .groupBy("member", "grouping", "label", "peer_label")
        .agg(try_divide(F.sum("distance"), F.sum("peers")).alias("mean_distance"))
    )
    is_same_cluster = col("label") == col("peer_label")
    return (
        mean_distances.groupBy("member", "grouping", "label")
        .agg(
            F.min(when(is_same_cluster, col("mean_distance"))).alias("own_distance"),
            F.min(when(~is_same_cluster, col("mean_distance"))).alias("other_distance"),
        )
        .withColumn(
            "silhouette",
            _silhouette_coefficient(col("own_distance"), col("other_distance")),
        )
    )


def _silhouette_coefficient(intra_dist: Column, inter_dist: Column) -> Column:
    return when(
        inter_dist.isNotNull(),
        ratio_or_zero(inter_dist - intra_dist, greatest(intra_dist, inter_dist)),
    )


def _sum_tile_distances(tile: pd.DataFrame) -> pd.DataFrame:
    """Sum the weighted distances and peer weights in a tile per member and cluster, excluding self-pairs."""
    members = tile[~tile["is_peer"]]
    peers = tile[tile["is_peer"]]
    if members.empty or peers.empty:
        return pd.DataFrame()
    peer_labels = np.stack(peers["labels"])
    grouping, label = np.array(
        [
            (index, value)
            for index, row in enumerate(peer_labels.T)
            for value in set(row)
        ]
    ).T
    weights = (peer_labels[:, grouping] == label) * peers["weight"].to_numpy()[:, None]
    peer_chunks = list(
        zip(
            _split_row_blocks(np.stack(peers["point"])),
            _split_row_blocks(weights),
            strict=True,
        )
    )
    distance_sums = np.vstack(
        [
            sum(
                _pairwise_distances(member_points, peer_points) @ peer_weights
                for peer_points, peer_weights in peer_chunks
            )
            for member_points in _split_row_blocks(np.stack(members["point"]))
        ]
    )
    self_indices = pd.Index(peers["member"]).get_indexer(members["member"])
    return pd.DataFrame(
        {
            "member": members["member"].to_numpy().repeat(len(label)),
            "grouping": np.tile(grouping, len(members)),
            "label": np.stack(members["labels"])[:, grouping].ravel(),
            "peer_label": np.tile(label, len(members)),
            "distance": distance_sums.ravel(),
            "peers": (
                weights.sum(axis=0)
                - weights[self_indices] * (self_indices >= 0)[:, None]
            ).ravel(),
        }
    )


def _split_row_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix, block_count(len(matrix), MATMUL_BLOCK_SIZE))


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared = squared_distances(left, right)
    # The dot-product formula loses half its precision for nearly identical points, so recompute those by subtraction.
    is_imprecise = squared < 1e-6 * (left**2).sum(axis=1)[:, None]
    if is_imprecise.any():
        rows, columns = np.nonzero(is_imprecise)
        squared[rows, columns] = ((left[rows] - right[columns]) ** 2).sum(axis=1)
    return np.sqrt(squared, out=squared)
