"""Daily demand per service and per community.

Requests are aggregated by day first, which bounds the rows per key by the number of days and limits data skew.
"""

from calendar import monthrange
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    nanvl,
    sequence,
    sort_array,
    struct,
    when,
)

from curbcast.functions.dates import day_of, in_snow_season
from curbcast.functions.numeric import sum_if, ceil_with_tolerance
from curbcast.functions.requests import requested_in_years
from curbcast.operators.correlation import (
    centred_rank,
    pearson_from_sums,
    frequency_weighted_rank,
)
from curbcast.operators.regression import error_metrics
from curbcast.operators.selection import row_number_per_group
from curbcast.plans.snow.days import HIGH_DEMAND_QUANTILE
from curbcast.settings import (
    ANALYSIS_WINDOW,
    LAST_TRAINING_YEAR,
    TEST_WINDOW,
    TRAINING_WINDOW,
)

CORRELATION_MEASURES = (
    "snowfall_sum",
    "rain_sum",
    "temperature_2m_mean",
    "wind_gusts_10m_max",
)
SNOWFALL_LAGS = range(8)


def count_daily_service_requests(requests_df: DataFrame) -> DataFrame:
    """Count requests of any status per non-null service and day. Days without requests have no row."""
    non_null_df = requests_df.filter(col("service_name").isNotNull())
    return non_null_df.groupBy(
        "service_name", day_of("requested_date").alias("request_day")
    ).agg(F.count("*").alias("request_count"))


def find_high_demand_service_days(requests_df: DataFrame) -> DataFrame:
    """Return the post-training days on which a service reaches its own high-demand threshold (minimum 1)."""
    daily_counts_df = count_daily_service_requests(
        requests_df.filter(requested_in_years(ANALYSIS_WINDOW.years))
    )
    in_training = F.year("request_day") <= LAST_TRAINING_YEAR
    services_df = daily_counts_df.groupBy("service_name").agg(
        sort_array(
            collect_list(when(in_training, col("request_count"))), asc=False
        ).alias("busiest_first"),
        collect_list(when(~in_training, struct("request_day", "request_count"))).alias(
            "later_days"
        ),
    )
    # Interpolate the quantile in descending order: zero-count days sort last, so they need no rows.
    index, fraction = divmod(
        (1 - HIGH_DEMAND_QUANTILE) * (TRAINING_WINDOW.day_count - 1), 1
    )
    upper, lower = (
        coalesce(get("busiest_first", int(index) + offset), lit(0)) for offset in (0, 1)
    )
    threshold = greatest(
        ceil_with_tolerance(upper - fraction * (upper - lower)), lit(1)
    )
    return services_df.select(
        "service_name", inline("later_days"), threshold.alias("demand_threshold")
    ).filter(col("request_count") >= col("demand_threshold"))


def compute_weather_sensitivity(
    requests_df: DataFrame,
    weather_daily_df: DataFrame,
    measure_cols: Sequence[str] = CORRELATION_MEASURES,
) -> DataFrame:
    """Compute the Spearman correlation between each service's daily count and each of `measure_cols`.

    A service's zero-count days all tie for one rank, so their contribution to the sums has a closed form.
    This avoids materializing the cross join of services and days.
    """
    group_cols = ["service_name", "measure"]
    measure_ranks_df = (
        weather_daily_df.unpivot(["time"], list(measure_cols), "measure", "value")
        .withColumn("value", nanvl("value", lit(None)))
        .select(
            col("time").alias("request_day"),
            "measure",
            centred_rank("value", ["measure"]).alias("measure_rank"),
        )
    )
    measure_stats_df = measure_ranks_df.groupBy("measure").agg(
        expr("count(measure_rank) AS days"),
        expr("sum(measure_rank * measure_rank) AS measure_squares"),
    )
    nonzero_stats_df = (
        count_daily_service_requests(requests_df)
        .join(measure_ranks_df, "request_day")
        .groupBy(*group_cols, "request_count")
        .agg(
            F.count("measure_rank").alias("rows"),
            F.sum("measure_rank").alias("measure_ranks"),
        )
        .withColumn(
            "rank_among_busy", frequency_weighted_rank("request_count", group_cols)
        )
        .groupBy(*group_cols)
        .agg(
            expr("double(sum(rows)) AS busy"),
            expr("sum(rows * request_count) AS requests"),
            expr("sum(measure_ranks) AS measure_ranks"),
            expr("sum(measure_ranks * rank_among_busy) AS products"),
            expr("sum(rows * rank_among_busy * rank_among_busy) AS squares"),
        )
    )
    # Ranked over all days, each nonzero day's centred rank rises by (days - busy) / 2, and zero days rank -busy / 2.
    products = expr("products + days / 2 * measure_ranks")
    count_squares = expr("squares + busy * (days - busy) * days / 4")
    rho = pearson_from_sums(products, count_squares, col("measure_squares"))
    return nonzero_stats_df.join(measure_stats_df, "measure").select(
        *group_cols, "days", "requests", rho.alias("spearman_rho")
    )


def compute_snowfall_lag_correlations(
    requests_df: DataFrame, weather_daily_df: DataFrame
) -> DataFrame:
    """Compute the Spearman correlation between each service's daily count and the snowfall `lag_days` earlier.

    Only dates present in the weather table are used. `strongest` flags each service's highest correlation.
    """
    lagged_df = (
        weather_daily_df.select(
            "time", "snowfall_sum", explode(lit(list(SNOWFALL_LAGS))).alias("lag")
        )
        .groupBy(date_add("time", "lag").alias("time"))
        .pivot("lag", list(SNOWFALL_LAGS))
        .max("snowfall_sum")
        .join(weather_daily_df, "time", "left_semi")
    )
    correlations_df = compute_weather_sensitivity(
        requests_df, lagged_df, [str(lag) for lag in SNOWFALL_LAGS]
    ).select(
        "service_name",
        col("measure").cast("int").alias("lag_days"),
        "days",
        "spearman_rho",
    )
    is_top_ranked = (
        row_number_per_group(
            ["service_name"], F.round("spearman_rho", 12).desc(), "lag_days"
        )
        == 1
    )
    return correlations_df.withColumn(
        "strongest", is_top_ranked & col("spearman_rho").isNotNull()
    )


def compute_baseline_errors(community_counts_df: DataFrame) -> DataFrame:
    """Evaluate each community's baseline forecast (monthly training means) on the test year's snow-season days."""
    day = col("request_day")
    count = col("request_count")
    in_training = F.year(day) <= LAST_TRAINING_YEAR
    training_days = {
        month: sum(monthrange(year, month)[1] for year in TRAINING_WINDOW.years)
        for month in range(1, 13)
    }
    monthly_means = (
        sum_if(in_training & (F.month(day) == month), count) / num_days
        for month, num_days in training_days.items()
    )
    test_counts = collect_list(when(day >= TEST_WINDOW.first, struct(day, count)))
    communities_df = (
        community_counts_df.dropna(subset="comm_code")
        .groupBy("comm_code", day)
        .agg(F.sum(count).alias("request_count"))
        .groupBy("comm_code")
        .agg(
            sum_if(in_training & in_snow_season("request_day"), count).alias(
                "train_requests"
            ),
            array(*monthly_means).alias("monthly_means"),
            map_from_entries(test_counts).alias("observed"),
        )
    )
    return (
        communities_df.withColumn(
            "offset", explode(sequence(lit(0), lit(TEST_WINDOW.day_count - 1)))
        )
        .withColumn("request_day", date_add(lit(TEST_WINDOW.first), col("offset")))
        .filter(in_snow_season("request_day"))
        .withColumn("request_count", coalesce(col("observed")[day], lit(0)))
        .withColumn("prediction", col("monthly_means")[F.month(day) - 1])
        .groupBy("comm_code", "train_requests")
        .agg(
            F.sum(count).alias("test_requests"),
            *error_metrics("request_count", "prediction")
        )
    )
