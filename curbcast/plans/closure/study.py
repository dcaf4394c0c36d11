"""The closure study: fit both models, evaluate them on the test year and publish the supporting tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, try_divide

from curbcast.functions.dates import SPLITS, TEST, in_split
from curbcast.functions.numeric import sum_if
from curbcast.operators.selection import union_by_name
from curbcast.operators.thresholds import HOLDOUT_METRICS, evaluate_on_holdout
from curbcast.plans.closure.encoding import PREDICTORS
from curbcast.plans.closure.examples import RequestKinds
from curbcast.plans.closure.logistic import RiskModel, publish_coefficients
from curbcast.plans.closure.rates import publish_slow_rates
from curbcast.plans.closure.tree import compute_tree_scores
from curbcast.session import in_parallel, materialize
from curbcast.settings import SEED, TEST_YEAR


@dataclass(frozen=True)
class ClosureStudy:
    metrics: DataFrame
    slow_rates: DataFrame


def run_closure_study(
    extract_df: DataFrame, output_dir: str, seed: int = SEED, test_year: int = TEST_YEAR
) -> ClosureStudy:
    """Compare the logistic and tree models. Both train on balanced weights but are evaluated on request counts."""
    spark = extract_df.sparkSession
    dataset = RequestKinds.of(extract_df, test_year)
    model, tree_scores_df, rates_df = in_parallel(
        spark,
        [
            lambda: RiskModel.fit(dataset),
            lambda: compute_tree_scores(dataset, seed),
            lambda: publish_slow_rates(
                extract_df, dataset.vocabulary, output_dir, test_year
            ),
        ],
    )
    publish_coefficients(spark, model, output_dir)

    scores_by_model = {
        "decision_tree": tree_scores_df,
        **({"logistic": model.score(dataset.frame)} if model else {}),
    }
    scores_df = union_by_name(
        df.withColumn("model_name", lit(name)) for name, df in scores_by_model.items()
    )
    scores_df = materialize(scores_df.drop(*PREDICTORS))
    request_counts = {
        split: sum_if(in_split(split), expr("positive + negative")) for split in SPLITS
    }
    volumes_df = scores_df.groupBy("model_name", "max_depth").agg(
        *(
            total.cast("bigint").alias(f"{split}_requests")
            for split, total in request_counts.items()
        ),
        try_divide(sum_if(in_split(TEST), "positive"), request_counts[TEST]).alias(
            "test_slow_prevalence"
        ),
    )
    metrics_df = volumes_df.join(
        evaluate_on_holdout(scores_df, ["model_name"]), "model_name", "left"
    )
    columns = [*volumes_df.drop("max_depth").columns, *HOLDOUT_METRICS, "max_depth"]
    return ClosureStudy(materialize(metrics_df.select(columns)), rates_df)
