"""Community profiling study: cluster the communities, validate and summarise the clusters, and publish the results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from curbcast.plans.communities.clustering import (
    compute_composition_agreement,
    compute_hierarchical_agreement,
    select_clustering,
    compute_temporal_agreement,
)
from curbcast.plans.communities.features import YearlyMix
from curbcast.plans.communities.segments import describe_segments, join_labels
from curbcast.session import in_parallel
from curbcast.settings import SEED
from curbcast.sources.published import publish

COMMUNITY_COLUMNS = ("comm_code", "comm_name", "total_requests", "mean_annual_requests")


@dataclass(frozen=True)
class ClusterStudy:
    """Study results: one row per clustered community, one row per cluster, and a single-row summary."""

    communities: DataFrame
    clusters: DataFrame
    summary: DataFrame


def run_cluster_study(
    counts_df: DataFrame, output_dir: str, seed: int = SEED
) -> ClusterStudy:
    yearly_mix = YearlyMix.of_extracts(counts_df)
    selection = select_clustering(yearly_mix.profiles(), seed)
    members = join_labels(selection.profiles, selection.assignments, "cluster")
    best_fit = selection.chosen
    # Use long format: categories that differ only in case or contain line breaks are unsafe as column names.
    assignments_df = members.frame.select(
        *COMMUNITY_COLUMNS, "cluster", members.feature_rows()
    )
    ward_ari, composition_ari, temporal_ari, clusters_df, *_ = in_parallel(
        counts_df.sparkSession,
        [
            lambda: _get_constant_value(
                compute_hierarchical_agreement(selection), "ward_ari"
            ),
            lambda: _get_constant_value(
                compute_composition_agreement(selection), "composition_ari"
            ),
            lambda: _get_constant_value(
                compute_temporal_agreement(selection, yearly_mix), "temporal_ari"
            ),
            lambda: publish(
                describe_segments(members, "cluster").orderBy("cluster"),
                f"{output_dir}/cluster_profiles",
            ),
            lambda: publish(assignments_df, f"{output_dir}/cluster_assignments"),
            lambda: selection.publish(output_dir),
        ],
    )
    scores = {
        "silhouette": best_fit and best_fit.silhouette,
        "ward_ari": ward_ari,
        "composition_ari": composition_ari,
        "temporal_ari": temporal_ari,
    }
    summary_cols = [
        lit(best_fit and best_fit.k).cast("int").alias("selected_k"),
        *(lit(value).cast("double").alias(name) for name, value in scores.items()),
    ]
    # Safe to broadcast: there are at most eight clusters.
    enriched_df = members.frame.join(
        broadcast(clusters_df.withColumnRenamed("members", "cluster_size")), "cluster"
    )
    return ClusterStudy(
        enriched_df.select(
            *COMMUNITY_COLUMNS,
            "annual_cv",
            "cluster",
            "cluster_size",
            "profile",
            "examples",
            *summary_cols,
        ),
        clusters_df,
        selection.profiles.frame.agg(
            count("*").alias("eligible_communities"), *summary_cols
        ),
    )


def _get_constant_value(df: DataFrame, col_name: str) -> float | None:
    return df.agg(F.max(col_name)).first()[0]
