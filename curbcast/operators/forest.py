"""MLlib random forests over a grid of depth limits and leaf sizes.

As in `operators.tree`, regression trees are used for classification too, and only the deepest forest is trained
for each leaf size. MLlib assigns each row to its leaves, and a join with the leaf lookup table gives the
predictions at every depth limit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, count, lit, posexplode

from curbcast.operators.lookup import Lookup
from curbcast.operators.passes import repartition_and_materialize
from curbcast.operators.selection import combine_on_keys, union_by_name
from curbcast.operators.tree import (
    MIN_GAIN,
    map_leaves_to_depth_limits,
    node_table,
    get_splits_within_depth,
)
from curbcast.session import in_parallel
from curbcast.settings import SEED
from curbcast.sources.files import HadoopDirectory

# The maximum tree depth MLlib supports. Used when no depth limit is set.
MAX_TREE_DEPTH = 30
# Sample the expected fraction of distinct examples in a bootstrap sample, but without replacement. With replacement,
# MLlib would let one example drawn three times satisfy a minimum leaf size of 3.
SUBSAMPLING_RATE = 1 - 1 / math.e
# A forest is split into several concurrent fits if trees x features per split / leaf size exceeds this.
EFFORT_PER_FIT = 600


class ForestParams(NamedTuple):
    max_depth: int | None
    min_samples_leaf: int


class ForestParamGrid(NamedTuple):
    """Hyperparameter grid. With `sample_features`, each split considers about sqrt(feature count) features."""

    trees: int
    depth_limits: Sequence[int | None]
    leaf_sizes: Sequence[int]
    sample_features: bool

    @property
    def deepest(self) -> int:
        return max(limit or MAX_TREE_DEPTH for limit in self.depth_limits)


@dataclass(frozen=True, eq=False)
class _Trees:
    """The fitted models that make up one forest, with their node table and leaf value lookup."""

    models: list[RandomForestRegressionModel]
    nodes: DataFrame
    depth_limits: list[int | None]
    leaves: Lookup

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        models: list[RandomForestRegressionModel],
        depth_limits: Sequence[int | None],
    ) -> "_Trees":
        tree_offsets = accumulate((model.getNumTrees for model in models), initial=0)
        node_tasks = (
            partial(node_table, spark, model, offset)
            for model, offset in zip(models, tree_offsets, strict=False)
        )
        nodes_df = union_by_name(in_parallel(spark, node_tasks))
        leaf_values_df = map_leaves_to_depth_limits(
            nodes_df, [limit or MAX_TREE_DEPTH for limit in depth_limits]
        )
        return cls(
            models,
            nodes_df,
            list(depth_limits),
            Lookup.of(leaf_values_df.drop("leaves")),
        )

    def predict(
        self, rows: DataFrame, depth_by_col: dict[str, int | None]
    ) -> DataFrame:
        """Replace `features` with one column per `depth_by_col` entry: the mean tree prediction at that depth limit."""
        passthrough_cols = rows.drop("features").columns
        leaf_cols = [f"leaves_{index}" for index in range(len(self.models))]
        leaves_df = rows.withColumn("features", array_to_vector("features"))
        for model, name in zip(self.models, leaf_cols, strict=True):
            leaves_df = (
                model.transform(leaves_df)
                .withColumn(name, vector_to_array("leaves"))
                .drop("leaves", "prediction")
            )
        per_tree_df = leaves_df.select(
            *passthrough_cols,
            posexplode(concat(*leaf_cols).cast("array<int>")).alias("tree", "leaf"),
        )
        means = (
            avg(col("scores")[self.depth_limits.index(limit)]).alias(name)
            for name, limit in depth_by_col.items()
        )
        return (
            self.leaves.join_to(per_tree_df, ["tree", "leaf"])
            .groupBy(*passthrough_cols)
            .agg(*means)
        )


@dataclass(frozen=True)
class Forest:
    """A fitted forest whose trees are truncated at `setting.max_depth`."""

    setting: ForestParams
    trees: _Trees

    def predict(self, rows: DataFrame) -> DataFrame:
        """Replace `features` with a `prediction` column. The remaining columns must uniquely identify each row."""
        return self.trees.predict(rows, {"prediction": self.setting.max_depth})

    def impurity_importances(self, feature_count: int) -> list[float]:
        """Return each feature's fraction of a tree's impurity reduction, averaged over the trees that have splits."""
        splits_df = get_splits_within_depth(
            self.trees.nodes, self.setting.max_depth or MAX_TREE_DEPTH
        )
        share = col("reduction") / F.sum("reduction").over(Window.partitionBy("tree"))
        share_sums = dict(
            splits_df.select("feature", share.alias("share"))
            .groupBy("feature")
            .sum("share")
            .collect()
        )
        return [
            share_sums.get(feature, 0.0) / max(sum(share_sums.values()), 1)
            for feature in range(feature_count)
        ]

    def save(self, path: str) -> None:
        for index, model in enumerate(self.trees.models):
            model.save(f"{path}/{index:04d}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, params: ForestParams) -> "Forest":
        model_dir = HadoopDirectory(spark, path)
        models = [
            RandomForestRegressionModel.load(model_dir / name)
            for name in model_dir.children()
        ]
        return cls(params, _Trees.of(spark, models, [params.max_depth]))


def grow_forests(
    train_df: DataFrame, grid: ForestParamGrid, seed: int = SEED
) -> list[Forest]:
    """Train one forest per parameter combination, ordered by depth limit and then leaf size.

    `train_df` has the columns `features` (array<double>), `label` and `weight`. If it is empty, so is the result.
    """
    spark = train_df.sparkSession
    row_count, feature_count = train_df.agg(
        count("*"), F.max(F.size("features"))
    ).first()
    if row_count == 0:
        return []
    train_df = repartition_and_materialize(
        train_df.select("features", "label", "weight"), row_count
    )
    train_df = train_df.withColumn("features", array_to_vector("features"))
    features_per_split = (
        round(math.sqrt(feature_count)) if grid.sample_features else feature_count
    )

    def fit_shard(
        leaf_size: int, shard: int, num_trees: int
    ) -> RandomForestRegressionModel:
        estimator = RandomForestRegressor(
            numTrees=num_trees,
            maxDepth=grid.deepest,
            minInstancesPerNode=leaf_size,
            minInfoGain=MIN_GAIN,
            featureSubsetStrategy=str(features_per_split),
            bootstrap=False,
            subsamplingRate=SUBSAMPLING_RATE,
            weightCol="weight",
            leafCol="leaves",
            cacheNodeIds=True,
            checkpointInterval=-1,
            seed=int(np.random.SeedSequence([seed, shard]).generate_state(1)[0]),
        )
        return estimator.fit(train_df)

    def fit_forest(leaf_size: int) -> _Trees:
        num_shards = math.ceil(
            grid.trees * features_per_split / leaf_size / EFFORT_PER_FIT
        )
        fit_tasks = (
            partial(
                fit_shard, leaf_size, shard, len(range(shard, grid.trees, num_shards))
            )
            for shard in range(num_shards)
        )
        return _Trees.of(spark, in_parallel(spark, fit_tasks), grid.depth_limits)

    fitted_trees = in_parallel(
        spark, (partial(fit_forest, size) for size in grid.leaf_sizes)
    )
    return [
        Forest(ForestParams(limit, size), trees)
        for limit in grid.depth_limits
        for size, trees in zip(grid.leaf_sizes, fitted_trees, strict=True)
    ]


def predict_with_forests(forests: Sequence[Forest], rows: DataFrame) -> DataFrame:
    """Like `Forest.predict`, but with a `predictions` array covering all forests. Shared trees are scored once."""
    prediction_cols = [f"prediction_{index}" for index in range(len(forests))]
    depths_by_trees = {}
    for name, forest in zip(prediction_cols, forests, strict=True):
        depths_by_trees.setdefault(forest.trees, {})[name] = forest.setting.max_depth
    key_cols = rows.drop("features").columns
    prediction_dfs = [
        trees.predict(rows, depths) for trees, depths in depths_by_trees.items()
    ]
    combined_df = combine_on_keys(prediction_dfs, key_cols) if prediction_dfs else rows
    return combined_df.select(
        *key_cols, array(*prediction_cols).cast("array<double>").alias("predictions")
    )


def forest_prediction(forest: Forest | None, rows: DataFrame) -> DataFrame:
    """Call `Forest.predict`, or return an empty DataFrame with the same columns if `forest` is None."""
    return (
        forest.predict(rows)
        if forest
        else rows.drop("features").limit(0).withColumn("prediction", lit(0.0))
    )


def hyperparameter_columns(forest: Forest | None) -> list[Column]:
    """Return literal columns for the forest's `max_depth` (null if unlimited) and `min_samples_leaf`."""
    params = forest.setting._asdict() if forest else dict.fromkeys(ForestParams._fields)
    return [lit(value).cast("int").alias(name) for name, value in params.items()]
