"""Category vocabulary for the closure models, with category volume and drift reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, desc, lit, when

from curbcast.functions.dates import TRAIN, split_name_for_year
from curbcast.functions.numeric import sum_if
from curbcast.functions.requests import CATEGORY_COLUMNS, or_missing
from curbcast.operators.selection import top_n_per_group
from curbcast.settings import LAST_TRAINING_YEAR, TEST_YEAR

# Number of most frequent categories to keep per column, and the fallback label for the rest.
VOCABULARY_SIZES = {"service_name": 180, "agency_responsible": 70}
OTHER_CATEGORY = {"service_name": "OTHER_SERVICE", "agency_responsible": "OTHER_AGENCY"}

Vocabulary = Mapping[str, Sequence[str]]


def lookup_by_dimension(mapping: Mapping[str, int]) -> Column:
    """Look up the row's `dimension` in `mapping`."""
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))[
        col("dimension")
    ]


def compute_category_volumes(
    extract_df: DataFrame, dimensions: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count total (`n`) and `slow` requests per `year`, `dimension` and `category`."""
    return (
        extract_df.select("year", "n", "quick", *map(or_missing, dimensions))
        .unpivot(["year", "n", "quick"], list(dimensions), "dimension", "category")
        .groupBy("year", "dimension", "category")
        .agg(F.sum("n").alias("n"), F.sum(col("n") - col("quick")).alias("slow"))
    )


def get_top_categories(extract_df: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Return the top services and agencies by training volume, with their `requests` and `volume_rank`."""
    train_df = compute_category_volumes(
        extract_df.filter(split_name_for_year("year", test_year) == TRAIN),
        list(VOCABULARY_SIZES),
    )
    totals_df = train_df.groupBy("dimension", "category").agg(
        F.sum("n").alias("requests")
    )
    order_by = [desc("requests"), "category"]
    ranked_df = top_n_per_group(
        totals_df,
        ["dimension"],
        order_by,
        max(VOCABULARY_SIZES.values()),
        "volume_rank",
    )
    return ranked_df.filter(col("volume_rank") <= lookup_by_dimension(VOCABULARY_SIZES))


def fit_vocabulary(extract_df: DataFrame, test_year: int = TEST_YEAR) -> Vocabulary:
    top_categories = get_top_categories(extract_df, test_year).collect()
    return {
        name: sorted(row.category for row in top_categories if row.dimension == name)
        for name in VOCABULARY_SIZES
    }


def collapse_rare_categories(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fill null categories, then map out-of-vocabulary services and agencies to their `OTHER_CATEGORY` label."""
    collapsed_cols = {
        name: when(col(name).isin(list(categories)), col(name)).otherwise(
            OTHER_CATEGORY[name]
        )
        for name, categories in vocabulary.items()
    }
    return df.withColumns(
        {name: or_missing(name) for name in CATEGORY_COLUMNS}
    ).withColumns(collapsed_cols)


def compute_category_drift(extract_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count categories and requests unseen in training, and out-of-vocabulary requests, per year and dimension."""
    is_unseen = (
        F.min("year").over(Window.partitionBy("dimension", "category"))
        > LAST_TRAINING_YEAR
    )
    is_oov = col("unseen")
    for name, categories in vocabulary.items():
        is_oov = when(
            col("dimension") == name, ~col("category").isin(list(categories))
        ).otherwise(is_oov)
    return (
        compute_category_volumes(extract_df)
        .withColumn("unseen", is_unseen)
        .groupBy("year", "dimension")
        .agg(
            F.sum("n").alias("requests"),
            count("*").alias("categories"),
            count_if("unseen").alias("unseen_categories"),
            sum_if(col("unseen"), "n").alias("unseen_requests"),
            sum_if(is_oov, "n").alias("outside_requests"),
        )
        .withColumn("outside_share", col("outside_requests") / col("requests"))
    )
