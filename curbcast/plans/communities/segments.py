"""Summary statistics for community segments, whether defined manually or by clustering."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    format_string,
    sort_array,
    split,
    struct,
)

from curbcast.operators.running import MEDIAN, exact_quantiles
from curbcast.operators.selection import (
    row_number_per_group,
    combine_on_keys,
    top_n_per_group,
)
from curbcast.plans.communities.features import Profiles

TOP_N_SHARES = 4
NUM_EXAMPLE_MEMBERS = 5
# Round lifts to this precision before ranking so that floating-point error cannot reorder ties.
LIFT_DECIMALS = 9

MEDIAN_ALIASES = {
    "mean_annual_requests": "median_annual_requests",
    "annual_cv": "median_annual_cv",
}


def join_labels(profiles: Profiles, labels_df: DataFrame, label_col: str) -> Profiles:
    """Join labels onto the profiles, dropping unlabelled communities. Feature vectors are not recomputed."""
    return replace(
        profiles,
        frame=profiles.frame.join(
            labels_df.select("comm_code", label_col).dropna(), "comm_code"
        ),
    )


def compute_share_lifts(members: Profiles, label_col: str) -> DataFrame:
    """Compute each segment's mean shares minus the overall mean shares, weighting all communities equally."""
    segment_totals_df = (
        members.frame.select(label_col, members.share_rows())
        .groupBy(label_col, "feature")
        .agg(F.sum("share").alias("shares"), count("*").alias("members"))
    )
    overall_df = segment_totals_df.groupBy("feature").agg(
        (F.sum("shares") / F.sum("members")).alias("overall_share")
    )
    return (
        # Safe to broadcast: there is only one row for each of the few top categories.
        segment_totals_df.join(broadcast(overall_df), "feature")
        .select(
            label_col,
            "feature",
            (col("shares") / col("members")).alias("segment_share"),
            "overall_share",
        )
        .withColumn("lift", col("segment_share") - col("overall_share"))
        .withColumn(
            "lift_rank",
            row_number_per_group(
                [label_col], F.round("lift", LIFT_DECIMALS).desc(), "feature"
            ),
        )
    )


def describe_segments(members: Profiles, label_col: str) -> DataFrame:
    """Return each segment's size, median volume and variation, top share lifts and highest-volume member names."""
    category = split("feature", "__", 2)[1]
    lift_text = format_string(
        "%s (%+.1f%%)", category, 100 * F.round("lift", LIFT_DECIMALS)
    )
    top_lifts_df = (
        compute_share_lifts(members, label_col)
        .filter(col("lift_rank") <= TOP_N_SHARES)
        .groupBy(label_col)
        .agg(_concat_by_rank(lift_text, "lift_rank", "; ").alias("profile"))
    )
    examples_df = (
        top_n_per_group(
            members.frame,
            [label_col],
            [desc("total_requests"), "comm_code"],
            NUM_EXAMPLE_MEMBERS,
            "rank",
        )
        .groupBy(label_col)
        .agg(_concat_by_rank(col("comm_name"), "rank", ", ").alias("examples"))
    )
    unpivoted_df = members.frame.unpivot(
        [label_col], list(MEDIAN_ALIASES), "measure", "value"
    )
    medians_df = (
        exact_quantiles(unpivoted_df, [label_col, "measure"], "value", MEDIAN)
        .groupBy(label_col)
        .pivot("measure", list(MEDIAN_ALIASES))
        .max("quantile")
        .withColumnsRenamed(MEDIAN_ALIASES)
    )
    sizes_df = members.frame.groupBy(label_col).agg(count("*").alias("members"))
    return combine_on_keys(
        [sizes_df, medians_df, top_lifts_df, examples_df], [label_col]
    )


def _concat_by_rank(text: Column, rank_col: str, separator: str) -> Column:
    """Return an aggregate expression that concatenates `text` in rank order. Intended for small groups."""
    return array_join(
        sort_array(collect_list(struct(rank_col, text.alias("text"))))["text"],
        separator,
    )
