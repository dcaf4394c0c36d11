"""Build and publish the results document, a nested JSON object containing all report data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructField

from curbcast.operators.regression import ERROR_METRICS
from curbcast.operators.selection import combine_on_keys
from curbcast.operators.thresholds import HOLDOUT_METRICS
from curbcast.sources.published import PublishedTable


def _build_double_fields_ddl(*names: str) -> str:
    return ", ".join(f"`{name}` double" for name in names)


_FOREST_PARAM_FIELDS = "max_depth int, min_samples_leaf int"
_RATE_FIELDS = "category string, n bigint, slow bigint, slow_rate double"

RESULTS_SCHEMA = f"""
    data_totals struct<
        snow_requests bigint, daily_rows bigint, closure_requests bigint, closure_grouped_rows bigint,
        community_service_grouped_rows bigint, eligible_communities bigint>,
    headline_models array<struct<
        contest string, model_name string, metric string, best_value double, other_value double>>,
    count_models array<struct<
        model_name string, test_days bigint, {_build_double_fields_ddl(*ERROR_METRICS, "alpha")}, {_FOREST_PARAM_FIELDS}>>,
    count_leading_features array<struct<feature string, importance_mae double>>,
    weather_correlations array<struct<feature string, spearman_rho double>>,
    high_demand_models array<struct<
        model_name string, demand_threshold bigint, test_days bigint, test_high_days bigint,
        {_build_double_fields_ddl("test_prevalence", *HOLDOUT_METRICS, "c_value")}, {_FOREST_PARAM_FIELDS}>>,
    high_demand_leading_features array<struct<feature string, importance double>>,
    slow_closure_models array<struct<
        model_name string, train_requests bigint, validation_requests bigint, test_requests bigint,
        {_build_double_fields_ddl("test_slow_prevalence", *HOLDOUT_METRICS)}, max_depth int>>,
    slowest_services array<struct<{_RATE_FIELDS}>>,
    fastest_services array<struct<{_RATE_FIELDS}>>,
    source_slow_rates array<struct<{_RATE_FIELDS}>>,
    clustering struct<
        eligible_communities bigint, selected_k int,
        {_build_double_fields_ddl("silhouette", "ward_ari", "composition_ari", "temporal_ari")}>,
    cluster_profiles array<struct<
        cluster int, members bigint, median_annual_requests double, median_annual_cv double,
        profile string, examples string>>
"""


def get_results_table(spark: SparkSession, output_dir: str) -> PublishedTable:
    return PublishedTable(spark, f"{output_dir}/results", RESULTS_SCHEMA, "json")


def publish_results(
    spark: SparkSession,
    sections: Mapping[str, tuple[DataFrame, Sequence[Column | str]]],
    output_dir: str,
) -> DataFrame:
    """Write the results document and read it back.

    `sections` maps each section name to a small DataFrame and its ascending sort keys.
    """
    table = get_results_table(spark, output_dir)
    section_dfs = []
    for section in table.schema:
        df, sort_keys = sections[section.name]
        is_array = isinstance(section.dataType, ArrayType)
        entry = struct(
            *(section.dataType.elementType if is_array else section.dataType).names
        ).alias("entry")
        entries = sort_array(collect_list(struct(*sort_keys, entry)))["entry"]
        section_dfs.append(
            df.agg((entries if is_array else get(entries, 0)).alias(section.name))
        )
    table.replace(combine_on_keys(section_dfs))
    return table.read()


def flatten_document(document: DataFrame) -> DataFrame:
    """Flatten the document to one string value per row, keyed by `section`, `entry` (1-based) and `field`."""

    def to_string_maps(section: StructField) -> Column:
        entries = (
            section.name
            if isinstance(section.dataType, ArrayType)
            else array(section.name)
        )
        return from_json(
            to_json(entries, {"ignoreNullFields": "false"}),
            "array<map<string, string>>",
        )

    section_maps = array(*map(to_string_maps, document.schema))
    return (
        document.select(
            explode(map_from_arrays(lit(document.columns), section_maps)).alias(
                "section", "entries"
            )
        )
        .select("section", posexplode("entries").alias("position", "fields"))
        .select(
            "section",
            (col("position") + 1).alias("entry"),
            explode("fields").alias("field", "value"),
        )
    )
