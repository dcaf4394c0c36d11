"""Decision tree model of slow closure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from curbcast.functions.dates import VALIDATION, in_split
from curbcast.operators.passes import repartition_and_materialize
from curbcast.operators.tree import score_by_depth
from curbcast.operators.tuning import average_precisions, argmax_first
from curbcast.plans.closure.examples import RequestKinds
from curbcast.session import cached, materialize
from curbcast.settings import SEED

# Candidate maximum depths, and the minimum fraction of the total training weight per leaf.
DEPTH_LIMITS = (6, 10, 14)
MIN_LEAF_WEIGHT_SHARE = 0.0004


def compute_tree_scores(dataset: RequestKinds, seed: int = SEED) -> DataFrame:
    """Add `leaf_id` and `score` to each row, using the `max_depth` with the best validation average precision.

    Returns an empty DataFrame if either class is missing from the training split.
    """
    if not dataset.factors.has_both_classes:
        placeholder_columns = {
            "leaf_id": lit(0).cast("bigint"),
            "score": lit(0.0),
            "max_depth": lit(0),
        }
        return dataset.frame.limit(0).withColumns(placeholder_columns)
    # No split can use a level below the minimum leaf weight, which bounds the feature count at any cardinality.
    total_weight, train_row_count = (
        dataset.factors.training_examples(dataset.frame)
        .agg(F.sum("weight"), count("*"))
        .first()
    )
    can_split = (
        dataset.factors.balanced_weight() >= MIN_LEAF_WEIGHT_SHARE * total_weight
    )
    with cached(dataset.encoding.with_vectors(dataset.frame, can_split)) as encoded_df:
        train_df = dataset.factors.training_examples(encoded_df).select(
            "features", "label", "weight"
        )
        scored_df = score_by_depth(
            repartition_and_materialize(train_df, train_row_count),
            encoded_df,
            DEPTH_LIMITS,
            MIN_LEAF_WEIGHT_SHARE,
            seed,
        )
        scored_df = materialize(scored_df.drop("features"))
    best_index = argmax_first(
        average_precisions(scored_df.filter(in_split(VALIDATION)), "scores")
    )
    return scored_df.select(
        *dataset.frame.columns,
        col("leaves")[best_index].cast("bigint").alias("leaf_id"),
        col("scores")[best_index].alias("score"),
        lit(DEPTH_LIMITS[best_index]).alias("max_depth"),
    )
