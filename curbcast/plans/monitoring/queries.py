"""Evaluation jobs over the logs of classifier scores and count forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from curbcast.functions.dates import VALIDATION, in_split
from curbcast.operators.binned_ranking import estimate_ranking_metrics
from curbcast.operators.classification import (
    CONFUSION_RATES,
    compute_curve_points,
    metrics_at_threshold,
    ranking_metrics,
    roc_auc_intervals,
    build_score_curve,
)
from curbcast.operators.correlation import compute_spearman
from curbcast.operators.regression import error_metrics
from curbcast.operators.thresholds import (
    estimate_candidate_thresholds,
    evaluate_on_holdout,
    sweep_thresholds,
)
from curbcast.plans.monitoring.drift import compute_score_drift
from curbcast.plans.monitoring.logs import (
    CLASSIFIER_KEYS,
    CLASSIFIER_MONTH_KEYS,
    CLASSIFIER_SPLIT_KEYS,
    DEFAULT_THRESHOLD,
    build_score_counts,
    filter_valid_forecasts,
)
from curbcast.plans.report.scoreboard import (
    COUNT,
    select_best_models,
    publish_metrics,
    union_metrics,
)
from curbcast.session import new_scratch_path
from curbcast.sources.tables import read_table


def _load_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_score_counts(read_table(spark, data_dir, "risk_scores"))


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_forecasts(read_table(spark, data_dir, "count_forecasts"))


def _compute_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast_metrics = regression_metrics(spark, data_dir).withColumn(
        "question", lit(COUNT)
    )
    return union_metrics([forecast_metrics, holdout_evaluation(spark, data_dir)])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, R-squared and mean Poisson deviance for each forecasting model."""
    by_model = _load_forecasts(spark, data_dir).groupBy("model_name")
    return by_model.agg(
        count("*").alias("row_count"), *error_metrics("y", "prediction")
    )


def forecast_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Spearman correlation between predicted and actual counts for each forecasting model."""
    return compute_spearman(
        _load_forecasts(spark, data_dir), ["model_name"], coarse="y", fine="prediction"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's weighted confusion matrix and derived rates at threshold 0.5, plus its Brier score."""
    metrics = metrics_at_threshold(
        _load_score_counts(spark, data_dir), CLASSIFIER_SPLIT_KEYS, DEFAULT_THRESHOLD
    )
    return metrics.select(
        *CLASSIFIER_SPLIT_KEYS, "tp", "fp", "fn", "tn", *CONFUSION_RATES, "brier"
    )


def weighted_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact weighted area under the ROC curve."""
    metrics = ranking_metrics(
        _load_score_counts(spark, data_dir), CLASSIFIER_SPLIT_KEYS
    )
    return metrics.select(
        *CLASSIFIER_SPLIT_KEYS, "positive_weight", "negative_weight", "roc_auc"
    )


def roc_auc_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each classifier's ROC-AUC, which is noisy when positives are rare."""
    return roc_auc_intervals(_load_score_counts(spark, data_dir), CLASSIFIER_SPLIT_KEYS)


def weighted_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact weighted average precision, with prevalence as the baseline."""
    metrics = ranking_metrics(
        _load_score_counts(spark, data_dir), CLASSIFIER_SPLIT_KEYS
    )
    return metrics.select(*CLASSIFIER_SPLIT_KEYS, "prevalence", "pr_auc")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's full precision-recall and ROC curves, with one point per distinct score."""
    return compute_curve_points(
        _load_score_counts(spark, data_dir), CLASSIFIER_SPLIT_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 160 score quantiles as thresholds on validation data and flag the best by F1 and balanced accuracy."""
    validation_counts = _load_score_counts(spark, data_dir).filter(in_split(VALIDATION))
    return sweep_thresholds(
        build_score_curve(validation_counts, CLASSIFIER_KEYS), CLASSIFIER_KEYS
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each classifier's threshold on validation data and report its metrics on the held-out test data."""
    return evaluate_on_holdout(_load_score_counts(spark, data_dir), CLASSIFIER_KEYS)


def approx_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's 160 candidate thresholds in one pass, without sorting the scores."""
    return estimate_candidate_thresholds(
        _load_score_counts(spark, data_dir).filter(in_split(VALIDATION)),
        CLASSIFIER_KEYS,
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's monthly ROC-AUC and average precision with bounded error; the Brier score is exact."""
    return estimate_ranking_metrics(
        _load_score_counts(spark, data_dir), CLASSIFIER_MONTH_KEYS
    )


def score_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of each classifier's score distribution from its validation baseline."""
    return compute_score_drift(_load_score_counts(spark, data_dir))


def model_metrics_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the metrics of all logged models as a sparse table and a nested JSON document."""
    return publish_metrics(
        _compute_all_metrics(spark, data_dir), output_dir or new_scratch_path(spark)
    )


def best_model_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best logged model in each of the report's four comparisons."""
    return select_best_models(_compute_all_metrics(spark, data_dir)).drop("question")
