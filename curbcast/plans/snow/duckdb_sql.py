"""DuckDB reference queries over the input tables, used by the tests to verify the Spark snow jobs."""

from curbcast.plans.ingest.duckdb_sql import SNOW_REQUESTS
from curbcast.plans.snow.daily import (
    LAGGED_MEASURES,
    LAGS,
    MODEL_FEATURES,
    WEATHER_FEATURES,
)
from curbcast.sources.tables import MEASURE_COLUMNS

SPLIT_NAME = "CASE WHEN year <= 2023 THEN 'train' WHEN year = 2024 THEN 'validation' ELSE 'test' END"

CALENDAR_COLUMNS = """
year(weather_date)::INT AS year, month(weather_date)::INT AS month, (isodow(weather_date) - 1)::INT AS day_of_week,
dayofyear(weather_date)::INT AS day_of_year, (isodow(weather_date) > 5)::INT AS weekend,
month(weather_date) NOT BETWEEN 5 AND 9 AS snow_season,
(temperature_2m_min < 0 AND temperature_2m_max > 0)::INT AS freeze_thaw,
sin(2 * pi() * month(weather_date) / 12) AS month_sin, cos(2 * pi() * month(weather_date) / 12) AS month_cos,
sin(2 * pi() * dayofyear(weather_date) / 365.25) AS doy_sin,
cos(2 * pi() * dayofyear(weather_date) / 365.25) AS doy_cos,
(year(weather_date) - 2018)::INT AS trend
"""


def build_mean_rank_sql(value_col: str, partition_keys: str) -> str:
    """Build a SQL expression that ranks a column within its partition, assigning ties their average rank."""
    tie_count = f"count(*) OVER (PARTITION BY {partition_keys}, {value_col})"
    return f"rank() OVER (PARTITION BY {partition_keys} ORDER BY {value_col}) + ({tie_count} - 1) / 2"


RANK_CORRELATION = "CASE WHEN min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank) THEN corr(x_rank, y_rank) END"

DAILY_FEATURES = f"""
WITH days AS (
    SELECT time AS weather_date, {", ".join(MEASURE_COLUMNS)}, coalesce(n, 0) AS request_count
    FROM weather_daily
    LEFT JOIN (SELECT request_day, count(*) AS n FROM ({SNOW_REQUESTS}) GROUP BY ALL) ON request_day = time
), derived AS (
    SELECT *, {CALENDAR_COLUMNS},
           {", ".join(f"lag({name}, {lag}) OVER w AS {name}_lag{lag}" for name in LAGGED_MEASURES for lag in LAGS)},
           sum(snowfall_sum) OVER (w ROWS 2 PRECEDING) AS snowfall_3day,
           sum(precipitation_sum) OVER (w ROWS 2 PRECEDING) AS precipitation_3day
    FROM days WINDOW w AS (ORDER BY weather_date)
)
-- DuckDB would settle isnan() from the Parquet statistics, which leave NaN out.
SELECT * FROM derived WHERE COLUMNS(*)::VARCHAR NOT LIKE '%nan'
"""

SEASON_DAYS = f"SELECT *, {SPLIT_NAME} AS split_name FROM ({DAILY_FEATURES}) WHERE snow_season AND year <= 2025"

MONTHLY_TOTALS = f"""
WITH days AS (SELECT date_trunc('month', weather_date)::DATE AS month_start, * FROM ({DAILY_FEATURES})),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM days
)
SELECT month_start, count(weather_date) AS days, coalesce(sum(request_count), 0)::BIGINT AS requests,
       coalesce(sum(snowfall_sum), 0) AS snowfall
FROM months LEFT JOIN days USING (month_start) GROUP BY ALL
"""

ROUNDED_WEATHER_FEATURES = f"""
unnest({list(WEATHER_FEATURES)}) AS feature, round(unnest([{", ".join(WEATHER_FEATURES)}]), 6) AS reading
"""

WEATHER_CORRELATIONS = f"""
WITH ranked AS (
    SELECT feature, {build_mean_rank_sql("reading", "feature")} AS x_rank, {build_mean_rank_sql("request_count", "feature")} AS y_rank
    FROM (SELECT request_count, {ROUNDED_WEATHER_FEATURES} FROM ({DAILY_FEATURES}) WHERE snow_season)
)
SELECT *, row_number() OVER (ORDER BY abs(spearman_rho) DESC NULLS LAST, feature)::INT AS strength_rank
FROM (SELECT feature, {RANK_CORRELATION} AS spearman_rho FROM ranked GROUP BY ALL)
"""

_SCALED_FEATURE = """
({0} - avg({0}) FILTER (year <= 2023) OVER ())
/ coalesce(nullif(stddev_pop({0}) FILTER (year <= 2023) OVER (), 0), 1) AS {0}
"""

STANDARDISED_DAYS = f"""
SELECT weather_date, split_name, request_count, {", ".join(map(_SCALED_FEATURE.format, MODEL_FEATURES))}
FROM ({SEASON_DAYS}) QUALIFY min(year) OVER () <= 2023
"""

SEASONAL_BASELINE = f"""
WITH days AS ({SEASON_DAYS}),
monthly AS (SELECT month, avg(request_count) AS monthly_mean FROM days WHERE year <= 2023 GROUP BY ALL)
SELECT weather_date, request_count,
       coalesce(monthly_mean, (SELECT avg(request_count) FROM days WHERE year <= 2023)) AS prediction,
       monthly_mean IS NULL AS used_fallback
FROM days LEFT JOIN monthly USING (month) WHERE year = 2025
"""

DEMAND_LABELS = f"""
SELECT *, (request_count >= demand_threshold)::INT AS high_demand
FROM (
    SELECT weather_date, split_name, request_count,
           ceil(round(quantile_cont(request_count, 0.95) FILTER (year <= 2023) OVER (), 6))::BIGINT AS demand_threshold
    FROM ({SEASON_DAYS})
)
WHERE demand_threshold IS NOT NULL
"""
