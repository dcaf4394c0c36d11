"""Logistic regression model of slow closure, including the preprocessing needed to score raw requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, exp, lit

from curbcast.functions.dates import VALIDATION, in_split
from curbcast.functions.numeric import sigmoid, sum_columns
from curbcast.functions.requests import CATEGORY_COLUMNS
from curbcast.operators.classification import build_score_curve
from curbcast.operators.glm import LOGISTIC, fit_linear_models
from curbcast.operators.lookup import Lookup
from curbcast.operators.thresholds import select_best_thresholds
from curbcast.plans.closure.categories import Vocabulary, collapse_rare_categories
from curbcast.plans.closure.encoding import (
    Scaling,
    build_level_feature_name,
    standardize_column,
    with_level_values,
)
from curbcast.plans.closure.examples import RequestKinds
from curbcast.plans.ingest.extracts import with_submission_date_parts
from curbcast.session import create_small_df
from curbcast.sources.published import PublishedTable, publish

# Inverse L2 regularization strength. The penalty also applies to the intercept.
C_VALUE = 0.5

EFFECT_COLUMNS = ("field", "level", "coefficient")
STORED_MODEL_SCHEMA = (
    "vocabulary map<string, array<string>>, scaling map<string, struct<center: double, spread: double>>, "
    "intercept double, slopes map<string, double>, objective double"
)


@dataclass(frozen=True)
class RiskModel:
    """Logistic model fitted with balanced class weights, so its scores rank requests but overestimate the slow rate.

    `slopes` holds the coefficients of the numeric features, and `effects` maps each `field` and `level` to its
    `coefficient`. `objective` is half the sum of the squared coefficients plus C times the weighted log loss.
    """

    vocabulary: Vocabulary
    scaling: Scaling
    intercept: float
    slopes: dict[str, float]
    objective: float
    effects: Lookup

    @classmethod
    def fit(cls, dataset: RequestKinds) -> "RiskModel | None":
        """Fit the model on the training split. Return None if either class is missing from it."""
        if not dataset.factors.has_both_classes:
            return None
        encoding = dataset.encoding
        level_count = dataset.encoding.levels.rows
        train_df = encoding.with_entries(
            dataset.factors.training_examples(dataset.frame)
        )
        (fit,) = fit_linear_models(
            train_df,
            encoding.feature_count,
            LOGISTIC,
            [1 / C_VALUE],
            penalise_intercept=True,
        )
        coefficients_df = create_small_df(
            train_df.sparkSession,
            enumerate(fit.coefficients),
            "position int, coefficient double",
        )
        effects = encoding.levels.derive(
            lambda df: df.join(coefficients_df, "position").select(*EFFECT_COLUMNS)
        )
        slopes = dict(
            zip(encoding.scaling, fit.coefficients[level_count:], strict=True)
        )
        return cls(
            dataset.vocabulary,
            encoding.scaling,
            fit.intercept,
            slopes,
            C_VALUE * fit.objective,
            effects,
        )

    def score(self, collapsed_df: DataFrame) -> DataFrame:
        """Add `score` to rows whose rare categories are already collapsed. Supports streaming DataFrames.

        A dot product with a one-hot vector is a coefficient lookup, so scoring uses four joins and no feature vectors.
        """
        joined_df = with_level_values(collapsed_df, self.effects, "coefficient")
        terms = [
            lit(self.intercept),
            *(coalesce(f"{name}_coefficient", lit(0.0)) for name in CATEGORY_COLUMNS),
        ]
        terms += [
            slope * standardize_column(name, self.scaling)
            for name, slope in sorted(self.slopes.items())
        ]
        return joined_df.select(
            *collapsed_df.columns, sigmoid(sum_columns(terms)).alias("score")
        )

    def score_requests(self, requests_df: DataFrame) -> DataFrame:
        """Add the `probability` of slow closure to raw requests, using only fields known at submission."""
        scored_df = self.score(
            collapse_rare_categories(
                with_submission_date_parts(requests_df), self.vocabulary
            )
        )
        return scored_df.withColumnRenamed("score", "probability")

    def best_threshold(self, dataset: RequestKinds) -> float | None:
        """Return the threshold that maximizes F1 on the validation year, or None if that year has no requests."""
        curve_df = build_score_curve(
            self.score(dataset.frame.filter(in_split(VALIDATION))), ["split_name"]
        )
        return (
            select_best_thresholds(curve_df, ["split_name"])
            .agg(F.min("threshold"))
            .first()[0]
        )

    @staticmethod
    def stored_at(spark: SparkSession, path: str) -> PublishedTable:
        return PublishedTable(spark, f"{path}/parameters", STORED_MODEL_SCHEMA, "json")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. The parameters are written last, so their presence marks a complete save."""
        publish(self.effects.frame, f"{path}/effects", "parquet")
        row = (
            self.vocabulary,
            self.scaling,
            self.intercept,
            self.slopes,
            self.objective,
        )
        self.stored_at(spark, path).replace(
            create_small_df(spark, [row], STORED_MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        effects = Lookup.of(PublishedTable.at(spark, f"{path}/effects").read())
        return cls(*cls.stored_at(spark, path).read().first(), effects)


def publish_coefficients(
    spark: SparkSession, model: RiskModel | None, output_dir: str
) -> DataFrame:
    """Write each feature's coefficient and odds ratio in descending order. The table is empty if `model` is None."""
    coefficients_df = create_small_df(
        spark, [], "feature string, coefficient_for_slow double"
    )
    if model:
        numeric_rows = [
            ("intercept", model.intercept),
            *((f"num__{name}", slope) for name, slope in model.slopes.items()),
        ]
        levels_df = model.effects.frame.select(
            build_level_feature_name(), "coefficient"
        )
        coefficients_df = create_small_df(
            spark, numeric_rows, coefficients_df.schema
        ).union(levels_df)
    coefficients_df = coefficients_df.withColumn(
        "odds_ratio", exp("coefficient_for_slow")
    )
    return publish(
        coefficients_df.orderBy(desc("coefficient_for_slow"), "feature"),
        f"{output_dir}/closure_coefficients",
    )
