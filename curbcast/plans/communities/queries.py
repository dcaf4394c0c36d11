"""Community profiling jobs over the input tables. Segments are the planner-defined groups in `label_a`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr, lit

from curbcast.operators.agreement import compute_pair_agreement
from curbcast.operators.selection import union_by_name
from curbcast.operators.silhouette import estimate_silhouettes, compute_silhouettes
from curbcast.plans.communities.clustering import (
    compute_composition_agreement,
    compute_hierarchical_agreement,
    select_clustering,
    compute_sweep_assignments,
    sweep_cluster_counts,
    compute_temporal_agreement,
)
from curbcast.plans.communities.features import (
    Profiles,
    YearlyMix,
    compute_community_volumes,
)
from curbcast.plans.communities.segments import (
    describe_segments,
    join_labels,
    compute_share_lifts,
)
from curbcast.plans.communities.study import run_cluster_study
from curbcast.plans.ingest.extracts import (
    count_community_requests,
    read_community_counts,
)
from curbcast.plans.ingest.run import COMMUNITY_EXTRACTS, publish_extracts
from curbcast.session import materialize, new_scratch_path
from curbcast.sources.published import publish
from curbcast.sources.tables import read_table

SEGMENT_COLUMN = "label_a"


def _load_yearly_mix(spark: SparkSession, data_dir: str) -> YearlyMix:
    return YearlyMix.of_requests(read_table(spark, data_dir, "service_requests"))


def _load_segment_members(spark: SparkSession, data_dir: str) -> Profiles:
    return join_labels(
        _load_yearly_mix(spark, data_dir).profiles(),
        read_table(spark, data_dir, "communities"),
        SEGMENT_COLUMN,
    )


def _load_segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    members_df = _load_segment_members(spark, data_dir).frame
    return materialize(
        members_df.select("comm_code", "point", array(SEGMENT_COLUMN).alias("labels"))
    )


def community_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's request volume, variation, trend and eligibility for profiling."""
    return compute_community_volumes(
        count_community_requests(read_table(spark, data_dir, "service_requests"))
    )


def community_request_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible community's request shares for the top 15 services and top 8 agencies."""
    profiles = _load_yearly_mix(spark, data_dir).profiles()
    return profiles.frame.select("comm_code", profiles.share_rows())


def community_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and standardised features used to cluster communities."""
    profiles = _load_yearly_mix(spark, data_dir).profiles()
    return profiles.frame.select("comm_code", profiles.feature_rows())


def community_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for the early and late four-year windows, limited to the communities and features in both."""
    yearly_mix = _load_yearly_mix(spark, data_dir)
    return union_by_name(
        profiles.frame.select(
            lit(window_name).alias("window_name"), "comm_code", profiles.feature_rows()
        )
        for window_name, profiles in yearly_mix.window_profiles(
            yearly_mix.profiles()
        ).items()
    )


def community_kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the communities for each k from 2 to 8, keeping the best of 80 initialisations."""
    profiles = _load_yearly_mix(spark, data_dir).profiles()
    return compute_sweep_assignments(profiles, sweep_cluster_counts(profiles))


def community_k_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select k by silhouette score, avoiding clusters with fewer than eight members, and publish the results."""
    return select_clustering(_load_yearly_mix(spark, data_dir).profiles()).publish(
        output_dir or new_scratch_path(spark)
    )


def community_hierarchical_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the selected clustering with divisive hierarchical clustering using Ward's criterion."""
    return compute_hierarchical_agreement(
        select_clustering(_load_yearly_mix(spark, data_dir).profiles())
    )


def community_composition_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the selected clustering with one fitted on the request mix features only."""
    return compute_composition_agreement(
        select_clustering(_load_yearly_mix(spark, data_dir).profiles())
    )


def community_temporal_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster stability between the early and late four-year windows."""
    yearly_mix = _load_yearly_mix(spark, data_dir)
    return compute_temporal_agreement(
        select_clustering(yearly_mix.profiles()), yearly_mix
    )


def community_clustering_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the profiling study from its extracts and return each community's cluster profile and validation metrics."""
    output_dir = output_dir or new_scratch_path(spark)
    publish_extracts(
        spark,
        data_dir,
        f"{output_dir}/extracts",
        COMMUNITY_EXTRACTS,
        keep_finished=False,
    )
    return run_cluster_study(
        read_community_counts(spark, f"{output_dir}/extracts"), output_dir
    ).communities


def segment_share_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each segment's service and agency shares over the mean of all labelled communities."""
    return compute_share_lifts(_load_segment_members(spark, data_dir), SEGMENT_COLUMN)


def segment_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each segment's size, medians, distinguishing request types and largest members."""
    summary_df = describe_segments(
        _load_segment_members(spark, data_dir), SEGMENT_COLUMN
    )
    return publish(
        summary_df.orderBy(SEGMENT_COLUMN),
        f"{output_dir or new_scratch_path(spark)}/segment_profiles",
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's exact Euclidean silhouette score for its segment."""
    scores_df = materialize(
        compute_silhouettes(_load_segment_points(spark, data_dir), "comm_code")
    )
    mean_score = lit(scores_df.agg(avg("silhouette")).first()[0]).cast("double")
    return (
        scores_df.drop("grouping")
        .withColumnRenamed("label", SEGMENT_COLUMN)
        .withColumn("mean_silhouette", mean_score)
    )


def approx_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's mean silhouette in linear time by comparing every member with sampled communities."""
    segment_scores_df = materialize(
        estimate_silhouettes(_load_segment_points(spark, data_dir), "comm_code")
        .groupBy(col("label").alias(SEGMENT_COLUMN))
        .agg(count("*").alias("members"), avg("silhouette").alias("silhouette"))
    )
    mean_score = segment_scores_df.agg(
        expr("sum(members * silhouette) / sum(members)")
    ).first()[0]
    return segment_scores_df.withColumn(
        "mean_silhouette", lit(mean_score).cast("double")
    )


def segment_agreement_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index between the two planner-defined groupings."""
    return compute_pair_agreement(
        read_table(spark, data_dir, "communities"), "label_a", "label_b"
    )
