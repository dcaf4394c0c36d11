"""Permutation importance."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from curbcast.operators.selection import row_number_per_group
from curbcast.settings import SEED


def permutation_importance(
    daily_df: DataFrame,
    date_col: str,
    predict: Callable[[DataFrame], DataFrame],
    repeats: int,
    seed: int = SEED,
) -> DataFrame:
    """Return `base_mae` and `importance_mae`, the mean MAE increase after permutation, per feature `position`.

    `daily_df` has one row per day, with `features` and `label`. All permutations are exploded into rows and scored
    in one job. Within a permutation, the n-th day in date order takes its value from the n-th day in a random order.
    `predict` must add a `prediction` column computed from `features`.
    """
    permutation_keys = ["position", "repeat"]
    abs_error = F.abs(col("label") - col("prediction"))
    base_mae = lit(
        predict(daily_df.select(date_col, "label", "features"))
        .agg(avg(abs_error))
        .first()[0]
    ).cast("double")
    exploded_df = (
        daily_df.select(
            date_col,
            "features",
            "label",
            posexplode("features").alias("position", "value"),
        ).withColumn("repeat", explode(sequence(lit(1), lit(repeats))))
        # The data is small but expensive to score, so use more partitions than its size would suggest.
        .repartition(
            daily_df.sparkSession.sparkContext.defaultParallelism, *permutation_keys
        )
    )
    ordered_df = exploded_df.withColumn(
        "slot", row_number_per_group(permutation_keys, date_col)
    ).drop("value")
    random_order = row_number_per_group(
        permutation_keys, xxhash64(lit(seed), *permutation_keys, date_col), date_col
    )
    permuted_values_df = exploded_df.select(
        *permutation_keys, random_order.alias("slot"), "value"
    )
    permuted_features = expr(
        "transform(features, (own, index) -> IF(index = position, value, own))"
    )
    permuted_df = ordered_df.join(
        permuted_values_df, [*permutation_keys, "slot"]
    ).select(*permutation_keys, date_col, "label", permuted_features.alias("features"))
    mae_increase = (avg(abs_error) - base_mae).alias("importance_mae")
    return (
        predict(permuted_df)
        .groupBy("position")
        .agg(base_mae.alias("base_mae"), mae_increase)
    )
