"""Community features: request mix, volume, variation and trend.

Communities are keyed by `comm_code`, so rows with the same code but different names are aggregated together.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    expr,
    greatest,
    inline,
    lit,
    log,
    log1p,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from curbcast.functions.numeric import sum_if, sum_columns
from curbcast.operators.scaling import fit_scaler
from curbcast.operators.selection import top_n_per_group
from curbcast.plans.ingest.extracts import COMMUNITY_KEYS, filter_community_requests
from curbcast.session import in_parallel, materialize
from curbcast.settings import PROFILE_YEARS


class ShareFeatureSpec(NamedTuple):
    """A dimension's share feature settings: name prefix, number of top categories and label for the remainder."""

    prefix: str
    leaders: int
    others: str


SHARE_FEATURE_SPECS = {
    "service_name": ShareFeatureSpec("service_share__", 15, "Other services"),
    "agency_responsible": ShareFeatureSpec("agency_share__", 8, "Other agencies"),
}
INTENSITY_FEATURES = ("log_mean_annual_requests", "annual_cv", "recent_log_ratio")

# To be profiled, a community needs at least this many requests and at most one inactive year in the window.
MIN_REQUESTS = 500

WINDOWS = {"early": PROFILE_YEARS[:-1], "late": PROFILE_YEARS[1:]}


def compute_community_volumes(
    yearly_df: DataFrame, years: range = PROFILE_YEARS, sums: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per community with volume metrics over `years`, an `eligible` flag and any extra `sums`."""
    annual_totals = array(*(sum_if(col("year") == year, "n") for year in years))
    first, second, *_, second_last, last = counts = [
        col("annual")[index] for index in range(len(years))
    ]
    # Sort so that the same counts in a different order give an identical floating-point standard deviation.
    nonzero_counts = sort_array(array_remove("annual", 0))
    mean = col("mean_annual_requests")
    sum_of_squares = aggregate(
        nonzero_counts,
        lit(0.0),
        lambda acc, count: acc + (count - mean) * (count - mean),
    )
    return (
        yearly_df.filter(col("year").between(years[0], years[-1]))
        .groupBy("comm_code")
        .agg(
            coalesce(F.max("comm_name"), "comm_code").alias("comm_name"),
            annual_totals.alias("annual"),
            *sums,
        )
        .withColumns(
            {
                "total_requests": sum_columns(counts),
                "active_years": size(nonzero_counts),
            }
        )
        .withColumn(
            "mean_annual_requests", try_divide("total_requests", "active_years")
        )
        .withColumn(
            "sd_annual_requests",
            sqrt(try_divide(sum_of_squares, col("active_years") - 1)),
        )
        .withColumns(
            {
                "log_mean_annual_requests": log1p(mean),
                "annual_cv": coalesce("sd_annual_requests", lit(0.0))
                / greatest(mean, lit(1.0)),
                "recent_log_ratio": log(
                    (2 + second_last + last) / (2 + first + second)
                ),
                "eligible": (col("total_requests") >= MIN_REQUESTS)
                & (col("active_years") >= len(years) - 1),
            }
        )
        .drop("annual")
    )


@dataclass(frozen=True)
class Profiles:
    """One row per eligible community with its volume metrics and three array columns.

    `requests` holds the request count for each of `share_names`. `raw` holds the share features followed by the
    intensity features. `point` holds the same features standardized across communities.
    """

    frame: DataFrame
    share_names: list[str]

    @classmethod
    def of(
        cls,
        communities_df: DataFrame,
        all_shares: Sequence[str],
        selected_shares: Sequence[str] | None = None,
    ) -> "Profiles":
        """Build standardized profiles from communities whose `requests` array has one count per name in `all_shares`.

        Only `selected_shares` become features. The default is every share that is nonzero for at least one community.
        """
        shares = transform("requests", lambda count: count / col("total_requests"))
        features_df = communities_df.withColumn(
            "raw", concat(shares, array(*INTENSITY_FEATURES))
        )
        scaler = fit_scaler(features_df, "raw")
        if selected_shares is None:
            selected_shares = [
                name
                for name, mean_share in zip(all_shares, scaler.centers, strict=False)
                if mean_share > 0
            ]
        all_features = [*all_shares, *INTENSITY_FEATURES]

        def select_elements(array_col: str, names: Sequence[str]) -> Column:
            positions = ", ".join(str(all_features.index(name)) for name in names)
            return expr(
                f"transform(CAST(array({positions}) AS ARRAY<INT>), position -> {array_col}[position])"
            )

        selected_features = [*selected_shares, *INTENSITY_FEATURES]
        selected_arrays = {
            "requests": select_elements("requests", selected_shares),
            "raw": select_elements("raw", selected_features),
            "point": select_elements("point", selected_features),
        }
        return cls(
            materialize(
                features_df.withColumn("point", scaler.standardise("raw"))
            ).withColumns(selected_arrays),
            list(selected_shares),
        )

    @property
    def feature_names(self) -> list[str]:
        return [*self.share_names, *INTENSITY_FEATURES]

    def composition(self) -> Column:
        """Return the `point` vector without its intensity features."""
        return F.slice("point", 1, len(self.share_names))

    def share_rows(self) -> Column:
        """Return a generator expression that yields one (`feature`, `requests`, `share`) row per share feature."""
        names = lit(self.share_names).cast("array<string>").alias("feature")
        return inline(
            arrays_zip(
                names,
                "requests",
                F.slice("raw", 1, len(self.share_names)).alias("share"),
            )
        )

    def feature_rows(self) -> Column:
        """Return a generator expression that yields one (`feature`, `raw_value`, `z_value`) row per feature."""
        names = lit(self.feature_names).alias("feature")
        return inline(
            arrays_zip(
                names, col("raw").alias("raw_value"), col("point").alias("z_value")
            )
        )


@dataclass(frozen=True)
class YearlyMix:
    """Request counts per community and year, from which the profiles for every time window are built.

    `n` is the total count and `requests` holds the count for each share feature.
    """

    frame: DataFrame
    share_names: list[str]

    @classmethod
    def of_requests(cls, requests_df: DataFrame) -> "YearlyMix":
        """Build from raw requests, counting each request once in both dimensions."""
        return cls._of(
            filter_community_requests(requests_df).withColumns(
                {f"n_by_{dimension}": lit(1) for dimension in SHARE_FEATURE_SPECS}
            )
        )

    @classmethod
    def of_extracts(cls, counts_df: DataFrame) -> "YearlyMix":
        """Build from the output of `read_community_counts`, where each row counts toward a single dimension."""
        for dimension in SHARE_FEATURE_SPECS:
            dimension_count = when(col("dimension") == dimension, col("n")).otherwise(0)
            counts_df = counts_df.withColumns(
                {dimension: col("category"), f"n_by_{dimension}": dimension_count}
            )
        return cls._of(counts_df)

    @classmethod
    def _of(cls, counts_df: DataFrame) -> "YearlyMix":
        top_categories = _get_top_categories(counts_df)
        sums = {}
        for dimension, spec in SHARE_FEATURE_SPECS.items():
            categories = [
                spec.others,
                *(name for name in top_categories[dimension] if name != spec.others),
            ]
            position = array_position(lit(categories), col(dimension))
            counts_df = counts_df.withColumn(
                f"{dimension}_place", greatest(position, lit(1))
            )
            for position, name in enumerate(categories, 1):
                sums[spec.prefix + name] = (
                    f"sum(IF({dimension}_place = {position}, n_by_{dimension}, 0))"
                )
        share_names = sorted(sums)
        share_counts = expr(f"array({', '.join(sums[name] for name in share_names)})")
        yearly_df = counts_df.groupBy(*COMMUNITY_KEYS).agg(
            F.sum("n_by_service_name").alias("n"), share_counts.alias("requests")
        )
        return cls(materialize(yearly_df), share_names)

    def profiles(self, years: range = PROFILE_YEARS) -> Profiles:
        """Build profiles of the communities eligible in `years`, dropping shares that are zero for all of them."""
        sums = ", ".join(
            f"sum(requests[{position}])" for position in range(len(self.share_names))
        )
        eligible_df = compute_community_volumes(
            self.frame, years, [expr(f"array({sums}) AS requests")]
        ).filter("eligible")
        return Profiles.of(materialize(eligible_df), self.share_names)

    def window_profiles(self, full_profiles: Profiles) -> dict[str, Profiles]:
        """Build early and late window profiles, limited to the communities and shares in both and in `full_profiles`."""
        spark = self.frame.sparkSession
        windows = in_parallel(
            spark, (partial(self.profiles, years) for years in WINDOWS.values())
        )
        common_shares = [
            name
            for name in full_profiles.share_names
            if all(name in window.share_names for window in windows)
        ]
        common_codes_df = full_profiles.frame.select("comm_code")
        for window in windows:
            common_codes_df = common_codes_df.join(
                window.frame, "comm_code", "left_semi"
            )

        def align_profiles(window: Profiles) -> Profiles:
            common_df = materialize(
                window.frame.join(common_codes_df, "comm_code", "left_semi")
            )
            return Profiles.of(common_df, window.share_names, common_shares)

        return dict(
            zip(
                WINDOWS,
                in_parallel(
                    spark, (partial(align_profiles, window) for window in windows)
                ),
                strict=True,
            )
        )


def _get_top_categories(counts_df: DataFrame) -> dict[str, list[str]]:
    """Return each dimension's top categories in descending order of request count."""
    combinations_df = counts_df.groupBy(*SHARE_FEATURE_SPECS).agg(
        *(F.sum(f"n_by_{name}").alias(f"n_by_{name}") for name in SHARE_FEATURE_SPECS)
    )
    dimension_structs = (
        expr(
            f"named_struct('dimension', '{name}', 'category', {name}, 'n', n_by_{name})"
        )
        for name in SHARE_FEATURE_SPECS
    )
    totals_df = (
        combinations_df.select(inline(array(*dimension_structs)))
        .filter("category IS NOT NULL AND n > 0")
        .groupBy("dimension", "category")
        .agg(F.sum("n").alias("n"))
    )
    max_top_n = max(spec.leaders for spec in SHARE_FEATURE_SPECS.values())
    ranked_df = top_n_per_group(
        totals_df, ["dimension"], [desc("n"), "category"], max_top_n, "rank"
    )
    top_rows = sorted(ranked_df.select("rank", "dimension", "category").collect())
    return {
        dimension: [row.category for row in top_rows if row.dimension == dimension][
            : spec.leaders
        ]
        for dimension, spec in SHARE_FEATURE_SPECS.items()
    }
