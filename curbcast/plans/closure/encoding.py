"""Feature encoding for the closure models: one-hot categories followed by the standardized month and weekday."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit, posexplode

from curbcast.functions.dates import SPLITS, in_split
from curbcast.functions.numeric import sum_if
from curbcast.functions.requests import CATEGORY_COLUMNS
from curbcast.operators.lookup import Lookup
from curbcast.operators.selection import row_number_per_group
from curbcast.session import in_parallel, create_small_df

NUMERIC_COLUMNS = ("month", "day_of_week")
PREDICTORS = (*NUMERIC_COLUMNS, *CATEGORY_COLUMNS)

# Maps each numeric column to its (mean, standard deviation).
Scaling = dict[str, tuple[float, float]]


@dataclass(frozen=True)
class Encoding:
    """Fitted encoder. `levels` holds `positive` and `negative` counts and a `position` per training (`field`, `level`).

    Levels stay in a DataFrame to support high-cardinality fields. Numeric features are positioned after the levels.
    """

    levels: Lookup
    scaling: Scaling

    @classmethod
    def learn(cls, train_df: DataFrame) -> "Encoding":
        """Fit the levels and scaling on the training request groups. Scaling weights each group by its `rows`."""
        levels_df = (
            train_df.unpivot(
                ["positive", "negative"], list(CATEGORY_COLUMNS), "field", "level"
            )
            .groupBy("field", "level")
            .agg(
                F.sum("positive").alias("positive"), F.sum("negative").alias("negative")
            )
        )
        return cls(
            *in_parallel(
                train_df.sparkSession,
                [lambda: _index_levels(levels_df), lambda: _fit_scaling(train_df)],
            )
        )

    @property
    def feature_count(self) -> int:
        return self.levels.rows + len(self.scaling)

    def without(self, field: str) -> "Encoding":
        scaling = {name: stats for name, stats in self.scaling.items() if name != field}
        return Encoding(
            _index_levels(self.levels.frame.filter(col("field") != field)), scaling
        )

    def features(self) -> DataFrame:
        """Return the `position`, name (`feature`), `center` and `spread` of each feature."""
        numeric_features = enumerate(self.scaling.items(), self.levels.rows)
        return create_small_df(
            self.levels.frame.sparkSession,
            [
                (position, f"num__{name}", *stats)
                for position, (name, stats) in numeric_features
            ],
            "position int, feature string, center double, spread double",
        ).union(
            self.levels.frame.select(
                "position", build_level_feature_name(), lit(0.0), lit(1.0)
            )
        )

    def with_entries(self, df: DataFrame) -> DataFrame:
        """Add the sparse encoding as `positions` and `features` arrays, each with one entry per predictor.

        A category unseen in training activates none of its column's features, so its entry is 0.
        """
        level_positions = [col(f"{name}_position") for name in CATEGORY_COLUMNS]
        numeric_positions = map(lit, range(self.levels.rows, self.feature_count))
        scaled_cols = (standardize_column(name, self.scaling) for name in self.scaling)
        return with_level_values(df, self.levels, "position").select(
            *df.columns,
            array(
                *(coalesce(position, lit(0)) for position in level_positions),
                *numeric_positions,
            ).alias("positions"),
            array(
                *(position.isNotNull().cast("double") for position in level_positions),
                *scaled_cols,
            ).alias("features"),
        )

    def with_vectors(self, df: DataFrame, level_filter: Column) -> DataFrame:
        """Add an MLlib `features` vector built from the levels matching `level_filter` and the numeric features."""
        index = row_number_per_group(["field"], "level") - 1
        selected_levels = self.levels.derive(
            lambda levels_df: levels_df.filter(level_filter).withColumn("index", index)
        )
        level_counts = dict(selected_levels.frame.groupBy("field").count().collect())
        index_exprs = []
        for name in CATEGORY_COLUMNS:
            # Unmatched values share an extra last index, which OneHotEncoder drops. It requires at least two indexes.
            other_index = level_counts.get(name, 1)
            metadata = {"ml_attr": {"type": "nominal", "num_vals": other_index + 1}}
            index_exprs.append(
                coalesce(f"{name}_index", lit(other_index)).alias(
                    f"{name}_index", metadata=metadata
                )
            )
        index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in CATEGORY_COLUMNS]
            for suffix in ("index", "one_hot")
        )
        scaled_cols = {
            f"{name}_scaled": standardize_column(name, self.scaling)
            for name in self.scaling
        }
        indexed_df = (
            with_level_values(df, selected_levels, "index")
            .select(*df.columns, *index_exprs)
            .withColumns(scaled_cols)
        )
        one_hot_df = (
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
            .fit(indexed_df)
            .transform(indexed_df)
        )
        assembled_df = VectorAssembler(
            inputCols=[*one_hot_cols, *scaled_cols], outputCol="features"
        ).transform(one_hot_df)
        return assembled_df.select(*df.columns, "features")


def standardize_column(name: str, scaling: Scaling) -> Column:
    mean, stddev = scaling[name]
    return (col(name) - mean) / stddev


def build_level_feature_name() -> Column:
    return concat(lit("cat__"), "field", lit("_"), "level")


def with_level_values(df: DataFrame, levels: Lookup, value_col: str) -> DataFrame:
    """Left-join `levels` on each category column to add `<field>_<value_col>`, which is null for unmatched levels."""
    for name in CATEGORY_COLUMNS:
        df = _get_field_lookup(levels, name, value_col).join_to(df, [name], "left")
    return df


def compute_encoded_totals(
    request_groups_df: DataFrame, encoding: Encoding
) -> DataFrame:
    """Return each feature's `center`, `spread` and request-weighted sum per split of `RequestKinds.frame`."""
    sums_df = (
        encoding.with_entries(request_groups_df)
        .select("*", posexplode("positions").alias("entry", "position"))
        .withColumn("amount", expr("(positive + negative) * features[entry]"))
        .groupBy("position")
        .agg(
            *(
                sum_if(in_split(split), "amount").alias(f"{split}_sum")
                for split in SPLITS
            )
        )
    )
    return encoding.features().join(sums_df, "position").drop("position")


def _get_field_lookup(levels: Lookup, field: str, value_col: str) -> Lookup:
    columns = col("level").alias(field), col(value_col).alias(f"{field}_{value_col}")
    return levels.derive(
        lambda levels_df: levels_df.filter(col("field") == field).select(*columns)
    )


def _index_levels(levels_df: DataFrame) -> Lookup:
    return Lookup.of(
        levels_df.withColumn("position", row_number_per_group([], "field", "level") - 1)
    )


def _fit_scaling(train_df: DataFrame) -> Scaling:
    """Compute the mean and population standard deviation from exact sums. Constant columns get a scale of 1."""
    moments = (
        f"array(sum(rows), sum(rows * {name}), sum(rows * {name} * {name}))"
        for name in NUMERIC_COLUMNS
    )
    return {
        name: (total / count, math.sqrt(count * sum_squares - total**2) / count or 1.0)
        for name, (count, total, sum_squares) in zip(
            NUMERIC_COLUMNS, train_df.selectExpr(*moments).first(), strict=True
        )
        if count
    }
