"""Build weighted training examples from aggregated closure outcomes, without expanding to one row per request."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode, try_divide, when

from curbcast.functions.dates import TRAIN, in_split, split_name_for_year
from curbcast.plans.closure.categories import (
    Vocabulary,
    collapse_rare_categories,
    fit_vocabulary,
)
from curbcast.plans.closure.encoding import PREDICTORS, Encoding
from curbcast.plans.ingest.extracts import CLOSURE_KEYS
from curbcast.session import in_parallel, materialize
from curbcast.settings import TEST_YEAR


def summarize_splits(extract_df: DataFrame) -> DataFrame:
    """Return the size and slow-closure rate of each split, with class weights that balance the training split."""

    def sum_over_training(value: Column) -> Column:
        return F.sum(when(in_split(TRAIN), value)).over(Window.partitionBy())

    requests = col("requests")
    slow = col("slow_requests")
    return (
        extract_df.groupBy(split_name_for_year("year").alias("split_name"))
        .agg(
            F.count("*").alias("grouped_rows"),
            F.sum("n").alias("requests"),
            F.sum(col("n") - col("quick")).alias("slow_requests"),
        )
        .withColumns(
            {
                "slow_prevalence": slow / requests,
                "quick_factor": try_divide(
                    sum_over_training(requests), 2 * sum_over_training(requests - slow)
                ),
                "slow_factor": try_divide(
                    sum_over_training(requests), 2 * sum_over_training(slow)
                ),
            }
        )
    )


class ClassFactors(NamedTuple):
    """Class weights that give quick and slow requests equal total training weight; None for a missing class."""

    quick: float | None
    slow: float | None

    @classmethod
    def learn(cls, train_df: DataFrame) -> "ClassFactors":
        total_count, *class_counts = train_df.selectExpr(
            "sum(n)", "sum(quick)", "sum(n - quick)"
        ).first()
        return cls(
            *(total_count / (2 * count) if count else None for count in class_counts)
        )

    @property
    def has_both_classes(self) -> bool:
        return None not in self

    def balanced_weight(self) -> Column:
        """Return the weight of a row with `positive` slow and `negative` quick requests. Requires both classes."""
        return col("positive") * self.slow + col("negative") * self.quick

    def training_examples(self, grouped_df: DataFrame) -> DataFrame:
        """Return the training rows with a class-balanced `weight` and the weighted slow fraction as `label`."""
        weight = self.balanced_weight()
        label = col("positive") * self.slow / weight
        return grouped_df.filter(in_split(TRAIN)).withColumns(
            {"label": label, "weight": weight}
        )


def build_weighted_examples(
    extract_df: DataFrame, test_year: int = TEST_YEAR
) -> DataFrame:
    """Explode each group into one row per observed outcome, with request-count and class-balanced weights."""
    groups_df, _, class_weights = _prepare_collapsed_groups(extract_df, test_year)
    outcomes = posexplode(array("quick", col("n") - col("quick"))).alias(
        "target_slow", "sample_weight"
    )
    class_weight = (
        when(col("target_slow") == 1, class_weights.slow)
        .otherwise(class_weights.quick)
        .cast("double")
    )
    return (
        groups_df.select("split_name", *CLOSURE_KEYS, outcomes)
        .filter(col("sample_weight") > 0)
        .withColumn("balanced_weight", col("sample_weight") * class_weight)
    )


@dataclass(frozen=True)
class RequestKinds:
    """Weighted examples aggregated by predictor values, with the preprocessing fitted on the training split.

    `frame` has one row per split and combination of predictors, so the vocabulary bounds its size. As the metric
    operators expect, `positive` and `negative` hold the weights of the slow and quick requests, and `rows` counts
    the examples that were aggregated.
    """

    frame: DataFrame
    vocabulary: Vocabulary
    factors: ClassFactors
    encoding: Encoding

    @classmethod
    def of(cls, extract_df: DataFrame, test_year: int = TEST_YEAR) -> "RequestKinds":
        groups_df, vocabulary, class_weights = _prepare_collapsed_groups(
            extract_df, test_year
        )
        aggregated_df = materialize(
            groups_df.groupBy("split_name", *PREDICTORS).agg(
                expr("double(sum(n - quick)) AS positive"),
                expr("double(sum(quick)) AS negative"),
                expr("count_if(quick < n) + count_if(quick > 0) AS rows"),
            )
        )
        return cls(
            aggregated_df,
            vocabulary,
            class_weights,
            Encoding.learn(aggregated_df.filter(in_split(TRAIN))),
        )


def _prepare_collapsed_groups(
    extract_df: DataFrame, test_year: int
) -> tuple[DataFrame, Vocabulary, ClassFactors]:
    """Add `split_name` and collapse rare categories. Also return the training split's vocabulary and class weights."""
    extract_df = materialize(
        extract_df.withColumn(
            "split_name", split_name_for_year("year", test_year)
        ).dropna(subset="split_name")
    )
    train_df = extract_df.filter(in_split(TRAIN))
    vocabulary, class_weights = in_parallel(
        extract_df.sparkSession,
        [
            lambda: fit_vocabulary(train_df, test_year),
            lambda: ClassFactors.learn(train_df),
        ],
    )
    return collapse_rare_categories(extract_df, vocabulary), vocabulary, class_weights
