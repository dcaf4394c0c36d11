"""Combine and publish the test metrics of all models, and select the best model in each comparison."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from curbcast.operators.regression import ERROR_METRICS
from curbcast.operators.selection import union_by_name
from curbcast.operators.thresholds import HOLDOUT_METRICS
from curbcast.session import create_small_df
from curbcast.sources.published import CorruptTableError, PublishedTable, publish

COUNT = "count"
HIGH_DEMAND = "high_demand"
SLOW_CLOSURE = "slow_closure"

MODEL_KEY = ("question", "model_name")
METRICS = (*ERROR_METRICS, *HOLDOUT_METRICS)
METRICS_DOCUMENT_SCHEMA = f"questions map<string, map<string, struct<{', '.join(f'`{name}`: double' for name in METRICS)}>>>"


class ModelComparison(NamedTuple):
    """Two models for the same question, ranked by lower `mae` or higher `pr_auc`. Ties go to the first model."""

    name: str
    question: str
    metric: str
    models: tuple[str, str]


MODEL_COMPARISONS = (
    ModelComparison("count", COUNT, "mae", ("poisson", "random_forest")),
    ModelComparison(
        "high_demand", HIGH_DEMAND, "pr_auc", ("logistic", "random_forest")
    ),
    ModelComparison(
        "high_demand_weather_only",
        HIGH_DEMAND,
        "pr_auc",
        ("logistic_weather_only", "random_forest_weather_only"),
    ),
    ModelComparison(
        "slow_closure", SLOW_CLOSURE, "pr_auc", ("logistic", "decision_tree")
    ),
)


def union_metrics(
    metric_dfs: Iterable[DataFrame], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union regression and classification metrics into one table. Metrics that do not apply to a model are null."""
    return union_by_name(metric_dfs).select(*MODEL_KEY, *METRICS, *extra_columns)


def select_best_models(metrics: DataFrame) -> DataFrame:
    """Return the best model per comparison, with the selection `metric`, `best_value` and runner-up's `other_value`.

    Comparisons with no model in `metrics` are omitted.
    """
    candidates = create_small_df(
        metrics.sparkSession,
        [
            (*comparison[:3], model, position)
            for comparison in MODEL_COMPARISONS
            for position, model in enumerate(comparison.models)
        ],
        "contest string, question string, metric string, model_name string, place int",
    )
    is_error_metric = col("metric") == "mae"
    metric_value = when(is_error_metric, col("mae")).otherwise(col("pr_auc"))
    sort_key = struct(
        when(is_error_metric, metric_value).otherwise(-metric_value),
        "place",
        "model_name",
        metric_value.alias("value"),
    )
    return (
        metrics.join(broadcast(candidates), list(MODEL_KEY))
        .groupBy("contest", "question", "metric")
        .agg(
            F.min(sort_key).alias("best"),
            when(count("*") > 1, F.max(sort_key)["value"]).alias("other_value"),
        )
        .selectExpr(
            "contest",
            "question",
            "best.model_name",
            "metric",
            "best.value AS best_value",
            "other_value",
        )
    )


def with_headline_flag(metrics: DataFrame) -> DataFrame:
    """Add a `headline` column that is true for the best model in each comparison."""
    best_models = select_best_models(metrics).select(
        *MODEL_KEY, lit(True).alias("headline")
    )
    return metrics.join(best_models, list(MODEL_KEY), "left").fillna(False, "headline")


def publish_metrics(metrics: DataFrame, output_dir: str) -> DataFrame:
    """Write the metrics as a CSV table and as a JSON document nested by question and model.

    Both outputs are read back and checked for consistency. Returns the published table.
    """
    table = publish(metrics.orderBy(*MODEL_KEY), f"{output_dir}/model_metrics")
    metrics_by_model = map_from_entries(
        sort_array(collect_list(struct("model_name", struct(*METRICS))))
    )
    by_question = table.groupBy("question").agg(metrics_by_model.alias("models"))
    document = by_question.agg(
        map_from_entries(collect_list(struct("question", "models"))).alias("questions")
    )
    publish(document, f"{output_dir}/model_metrics_document", "json")
    document_metrics = read_metrics_document(metrics.sparkSession, output_dir)
    if not table.select(document_metrics.columns).exceptAll(document_metrics).isEmpty():
        raise CorruptTableError(
            f"The metrics table and the metrics document in {output_dir} disagree"
        )
    return table


def read_metrics_document(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metrics document and flatten it to one row per question and model."""
    document = PublishedTable(
        spark, f"{output_dir}/model_metrics_document", METRICS_DOCUMENT_SCHEMA, "json"
    ).read()
    return (
        document.select(explode("questions").alias("question", "models"))
        .select("question", explode("models").alias("model_name", "metrics"))
        .select(*MODEL_KEY, "metrics.*")
    )
