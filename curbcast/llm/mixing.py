"""Mix data sources to target weights by Poisson resampling, using only built-in Spark functions."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    create_map,
    exp,
    floor,
    length,
    lit,
    log,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from curbcast.llm.frames import text_or_empty, hash_to_unit_interval
from curbcast.operators.lookup import lookup_join
from curbcast.session import materialize, working_name

# Maps a source's name and character count to its target weight. Weights need not sum to 1.
Weights = Callable[[Column, Column], Column]

# The tail probability beyond rate + 10 * sqrt(rate) + 20 is below the resolution of the uniform draws.
POISSON_TAIL_STDDEVS = 10
POISSON_TAIL_MARGIN = 20


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Weight sources by name, using the key `None` for the null source. Unlisted sources get no weight."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")

    def get_weight(source: Column, char_count: Column) -> Column:
        map_args = [
            lit(value)
            for name, weight in weights.items()
            if name is not None
            for value in (name, float(weight))
        ]
        source_weight = try_element_at(
            create_map(*map_args).cast("map<string, double>"), source.cast("string")
        )
        return when(source.isNull(), float(weights.get(None, 0))).otherwise(
            source_weight
        )

    return get_weight


def tempered_weights(exponent: float = 0.5) -> Weights:
    """Weight sources by size raised to `exponent`: 1 preserves the input proportions and 0 weights sources equally."""
    return lambda source, char_count: F.pow(char_count, exponent)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    epochs: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Resample and shuffle documents so that each source's expected share of characters matches its weight.

    The expected output size is `epochs` times the input size. The number of copies of each document, possibly
    zero, is Poisson distributed with its source's `repetition_rate` as the mean. Output rows include that rate,
    a zero-based `copy` index and a `shuffle_key`, by which the result is globally sorted.

    Random draws are hashes of the seed, key and text, so task retries are deterministic, rows with a null key are
    sampled independently, and duplicate rows get the same copies and shuffle keys. Null is treated as a regular
    source. Sources with no weight or no characters are dropped and their share is redistributed to the others.
    """
    source_col, rate_col, hash_col = map(working_name, ("origin", "rate", "draw"))
    # Wrap the source in a struct to make the join key null-safe.
    hashed_df = documents.withColumns(
        {
            source_col: struct(col(source).alias("name")),
            hash_col: xxhash64(lit(seed), key, text),
        }
    )
    rates_df = _compute_sampling_rates(
        hashed_df.select(
            col(source_col).alias("origin"), text_or_empty(text).alias("text")
        ),
        weights,
        epochs,
    )
    joined_df = lookup_join(
        hashed_df,
        rates_df.toDF(source_col, rate_col),
        [source_col],
        spread_by=[hash_col],
    )

    num_copies = poisson_quantile(col(rate_col), hash_to_unit_interval(col(hash_col)))
    copy_col, dummy_col = map(working_name, ("copy", "filler"))
    exploded_df = joined_df.select(
        "*", posexplode(array_repeat(lit(True), num_copies)).alias(copy_col, dummy_col)
    )
    mixed_df = exploded_df.withColumns(
        {
            "repetition_rate": col(rate_col),
            "copy": col(copy_col),
            "shuffle_key": xxhash64(hash_col, copy_col),
        }
    )
    return _sort_by_hash(
        mixed_df.drop(source_col, rate_col, hash_col, copy_col, dummy_col),
        "shuffle_key",
    )


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`. The rate must be positive.

    The PMF is computed in log space because it underflows for small counts at high rates.
    """

    def make_state(count: Column, log_pmf: Column, previous_cdf: Column) -> Column:
        return struct(
            count.alias("count"),
            log_pmf.alias("log_mass"),
            (previous_cdf + exp(log_pmf)).alias("reached"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["log_mass"] + log(rate / count), acc["reached"]
        )
        return when(acc["reached"] > probability, acc).otherwise(next_state)

    counts = sequence(
        lit(1),
        ceil(rate + POISSON_TAIL_STDDEVS * sqrt(rate) + POISSON_TAIL_MARGIN).cast(
            "int"
        ),
    )
    return aggregate(counts, make_state(lit(0), -rate, lit(0.0)), update_state)["count"]


def _compute_sampling_rates(
    texts_df: DataFrame, weights: Weights, epochs: float
) -> DataFrame:
    """Compute the ratio of target to actual character count for each `origin` included in the mix."""
    char_count = col("characters")
    weight = col("weight")
    source_stats_df = materialize(
        texts_df.groupBy("origin")
        .agg(F.sum(length("text")).alias("characters"))
        .withColumn(
            "weight", when(char_count > 0, weights(col("origin.name"), char_count))
        )
    )
    total_chars, total_weight = source_stats_df.select(
        F.sum(char_count), F.sum(weight)
    ).first()
    chars_per_weight = epochs * total_chars / total_weight if total_weight else 0.0
    rate = try_divide(weight * chars_per_weight, char_count)
    return source_stats_df.filter(rate > 0).select("origin", rate)


def _sort_by_hash(df: DataFrame, hash_col: str) -> DataFrame:
    """Sort globally by a hash column. Hashes are uniform, so equal-width ranges avoid the `orderBy` sampling pass."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = floor(hash_to_unit_interval(col(hash_col)) * num_partitions).cast(
        "int"
    )
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        hash_col
    )
