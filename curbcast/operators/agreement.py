"""Agreement metrics for two clusterings of the same records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from curbcast.functions.numeric import sum_if


def compute_pair_agreement(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return one row with the pair counts and adjusted Rand index, computed over rows that have both labels.

    Pair counts are derived from the cells and marginals of the contingency table, so pairs are never enumerated.
    """
    contingency = (
        df.dropna(subset=[left_col, right_col]).groupBy(left_col, right_col).count()
    )
    marginals = contingency.cube(left_col, right_col).agg(F.sum("count").alias("size"))
    by_left = col(left_col).isNotNull()
    by_right = col(right_col).isNotNull()
    num_pairs = expr("CAST(size AS DECIMAL(18, 0)) * (size - 1) DIV 2")
    counts = marginals.agg(
        sum_if(~by_left & ~by_right, "size").alias("members"),
        sum_if(~by_left & ~by_right, num_pairs).alias("pairs_all"),
        sum_if(by_left & ~by_right, num_pairs).alias("pairs_a"),
        sum_if(~by_left & by_right, num_pairs).alias("pairs_b"),
        sum_if(by_left & by_right, num_pairs).alias("pairs_both"),
    )
    return counts.withColumn("ari", _ari_from_pair_counts())


def _ari_from_pair_counts() -> Column:
    # Use decimals because products of pair counts overflow 64-bit integers at around 100,000 records.
    total, a, b, both = (
        col(f"pairs_{name}").cast("decimal(19, 0)")
        for name in ("all", "a", "b", "both")
    )
    above_chance = (both * total - a * b).cast("double")
    max_above_chance = (a * (total - b) + b * (total - a)).cast("double") / 2
    return when((a == both) & (b == both), 1.0).otherwise(
        above_chance / max_above_chance
    )


def adjusted_rand_index(df: DataFrame, left_col: str, right_col: str) -> float:
    return compute_pair_agreement(df, left_col, right_col).first()["ari"]
