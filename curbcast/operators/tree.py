"""Evaluation of MLlib decision trees at several depth limits from a single fit.

Two properties keep a grid search over depth cheap and accurate:

* A depth-limited tree is a truncation of the same tree grown deeper. MLlib fits only the deepest tree, and
  the shallower ones are derived from its saved node table.
* For binary labels, the variance reduction is half the Gini impurity reduction. Regression trees therefore choose
  the same splits as classification trees and predict the positive rate, whereas MLlib's classifiers merge sibling
  leaves that predict the same class and so lose the ranking of a rare class.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, floor, lit

from curbcast.session import new_scratch_path
from curbcast.settings import SEED

# Smaller gains are rounding noise in nodes that are already pure.
MIN_GAIN = 1e-12
TREES_PER_TASK = 32


def score_by_depth(
    train_df: DataFrame,
    scoring_df: DataFrame,
    depth_limits: Sequence[int],
    min_leaf_share: float,
    seed: int = SEED,
) -> DataFrame:
    """Fit a tree and add `leaves` and `scores` to `scoring_df`, as arrays with one entry per depth limit.

    Both DataFrames need a `features` vector, and `train_df` also needs `label` and `weight`. Every leaf holds at
    least `min_leaf_share` of the total weight, which bounds the size of the broadcast leaf lookup table.
    """
    estimator = DecisionTreeRegressor(
        maxDepth=max(depth_limits),
        minWeightFractionPerNode=min_leaf_share,
        minInfoGain=MIN_GAIN,
        weightCol="weight",
        leafCol="leaf",
        seed=seed,
    )
    model = estimator.fit(train_df)
    leaf_lookup = map_leaves_to_depth_limits(
        node_table(scoring_df.sparkSession, model), depth_limits
    ).drop("tree")
    return (
        model.transform(scoring_df)
        .join(broadcast(leaf_lookup), "leaf", "left")
        .drop("leaf", "prediction")
    )


def node_table(
    spark: SparkSession, model: MLWritable, first_tree: int = 0
) -> DataFrame:
    """Return the nodes of a fitted tree or forest, numbered depth-first per tree. Only a saved model exposes them."""
    path = new_scratch_path(spark)
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data")
    nodes = (
        nodes.select("treeID", "nodeData.*")
        if "treeID" in nodes.columns
        else nodes.withColumn("treeID", lit(0))
    )
    return nodes.selectExpr(
        f"treeID + {first_tree} AS tree",
        "id AS node",
        "leftChild AS left",
        "rightChild AS right",
        "split.featureIndex AS feature",
        "prediction AS value",
        "gain * impurityStats[0] AS reduction",
    )


def map_leaves_to_depth_limits(
    nodes: DataFrame, depth_limits: Sequence[int]
) -> DataFrame:
    """Map each `tree` and MLlib `leaf` index to its node ID (`leaves`) and value (`scores`) at each depth limit."""

    def truncate_trees(trees: pa.Table, depths: np.ndarray) -> pa.Table:
        row_indices = np.arange(trees.num_rows)
        is_leaf = trees["left"].to_numpy() < 0
        # In depth-first order, a leaf maps to the last node at or before it that is within the depth limit.
        ancestor_indices = np.column_stack(
            [
                np.maximum.accumulate(row_indices * (depths <= limit))
                for limit in depth_limits
            ]
        )[is_leaf]
        tree_ids = trees["tree"].to_numpy()[is_leaf]
        offsets = np.arange(0, ancestor_indices.size + 1, len(depth_limits))
        ancestors = trees.take(ancestor_indices.ravel())
        leaves, scores = (
            pa.ListArray.from_arrays(offsets, ancestors[name].to_numpy())
            for name in ("node", "value")
        )
        leaf_ids = np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids)
        return pa.table(
            {
                "tree": tree_ids,
                "leaf": leaf_ids.astype(np.int32),
                "leaves": leaves,
                "scores": scores,
            }
        )

    return _apply_to_tree_batches(
        nodes,
        truncate_trees,
        "tree int, leaf int, leaves array<int>, scores array<double>",
    )


def get_splits_within_depth(nodes: DataFrame, depth_limit: int) -> DataFrame:
    """Return the `tree`, `feature` and impurity `reduction` of each split within the depth limit."""

    def filter_splits(trees: pa.Table, depths: np.ndarray) -> pa.Table:
        is_split_within_limit = (depths < depth_limit) & (trees["left"].to_numpy() >= 0)
        return trees.select(["tree", "feature", "reduction"]).filter(
            is_split_within_limit
        )

    return _apply_to_tree_batches(
        nodes, filter_splits, "tree int, feature int, reduction double"
    )


def _apply_to_tree_batches(
    nodes: DataFrame, func: Callable[[pa.Table, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete trees, passing the nodes in depth-first order and their depths."""

    def process_batch(trees: pa.Table) -> pa.Table:
        trees = trees.sort_by([("tree", "ascending"), ("node", "ascending")])
        node_ids, left, right = (
            trees[name].to_numpy() for name in ("node", "left", "right")
        )
        depths = np.zeros(len(node_ids), int)
        frontier = np.flatnonzero(node_ids == 0)
        while len(parents := frontier[left[frontier] >= 0]):
            frontier = np.hstack(
                [
                    parents - node_ids[parents] + children[parents]
                    for children in (left, right)
                ]
            )
            depths[frontier] = depths[parents[0]] + 1
        return func(trees, depths)

    return nodes.groupBy(floor(col("tree") / TREES_PER_TASK)).applyInArrow(
        process_batch, schema
    )
