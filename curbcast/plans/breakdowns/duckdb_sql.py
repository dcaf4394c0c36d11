"""DuckDB reference queries for the breakdown jobs. Tests compare the Spark output against their results."""

from curbcast.plans.ingest.duckdb_sql import (
    COMMUNITY_COUNTS,
    IN_CLOSURE_EXTRACT,
    IS_QUICK,
    SITE_WEATHER_DAYS,
    SNOW_REQUESTS,
    VALID_STATUS,
)
from curbcast.plans.monitoring.duckdb_sql import ERROR_COLUMNS
from curbcast.plans.snow.daily import LAGGED_MEASURES, LAGS
from curbcast.plans.snow.duckdb_sql import (
    CALENDAR_COLUMNS,
    DEMAND_LABELS,
    RANK_CORRELATION,
    ROUNDED_WEATHER_FEATURES,
    build_mean_rank_sql,
)

_SITE_DAYS = f"""
SELECT * EXCLUDE (response_id, n), coalesce(n, 0) AS request_count
FROM ({SITE_WEATHER_DAYS})
LEFT JOIN (
    SELECT site_id, request_day AS weather_date, count(*) AS n
    FROM ({SNOW_REQUESTS}) JOIN communities USING (comm_code) GROUP BY ALL
) USING (site_id, weather_date)
"""

SNOWSTORMS = f"""
WITH days AS ({_SITE_DAYS}),
snowy AS (
    SELECT *, weather_date - 1 IS DISTINCT FROM lag(weather_date) OVER w AS begins
    FROM days WHERE snowfall_sum >= 1 WINDOW w AS (PARTITION BY site_id ORDER BY weather_date)
), storms AS (
    SELECT site_id, min(weather_date) AS first_day, max(weather_date) AS last_day, sum(snowfall_sum) AS snowfall,
           sum(request_count)::BIGINT AS requests_during
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY site_id ORDER BY weather_date) AS storm FROM snowy)
    GROUP BY site_id, storm
)
SELECT storms.*, coalesce(sum(request_count), 0)::BIGINT AS requests_after
FROM storms LEFT JOIN days ON days.site_id = storms.site_id AND weather_date BETWEEN last_day + 1 AND last_day + 3
GROUP BY ALL
"""

SITE_FEATURES = f"""
WITH days AS (
    SELECT *, {CALENDAR_COLUMNS} FROM ({_SITE_DAYS})
), derived AS (
    SELECT d0.*, {", ".join(f"d{lag}.{name} AS {name}_lag{lag}" for name in LAGGED_MEASURES for lag in LAGS)},
           d0.snowfall_sum + d1.snowfall_sum + d2.snowfall_sum AS snowfall_3day,
           d0.precipitation_sum + d1.precipitation_sum + d2.precipitation_sum AS precipitation_3day
    FROM days d0
    JOIN days d1 ON d1.site_id = d0.site_id AND d1.weather_date = d0.weather_date - 1
    JOIN days d2 ON d2.site_id = d0.site_id AND d2.weather_date = d0.weather_date - 2
    JOIN days d3 ON d3.site_id = d0.site_id AND d3.weather_date = d0.weather_date - 3
)
SELECT * FROM derived WHERE COLUMNS(*) IS NOT NULL
"""

SITE_CORRELATIONS = f"""
SELECT site_id, feature, count(*) AS days, {RANK_CORRELATION} AS spearman_rho
FROM (
    SELECT site_id, feature, {build_mean_rank_sql("reading", "site_id, feature")} AS x_rank,
           {build_mean_rank_sql("request_count", "site_id, feature")} AS y_rank
    FROM (SELECT site_id, request_count, {ROUNDED_WEATHER_FEATURES} FROM ({SITE_FEATURES}) WHERE snow_season)
)
GROUP BY site_id, feature
"""

_DATE_SPINE = "unnest(generate_series(DATE '2018-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS request_day"

BASELINE_ERRORS = f"""
WITH counts AS (
    SELECT comm_code, request_day, count(*) AS n FROM ({SNOW_REQUESTS}) WHERE comm_code IS NOT NULL GROUP BY ALL
), series AS (
    SELECT comm_code, year(request_day) AS year, month(request_day) AS month, coalesce(n, 0) AS y
    FROM (SELECT comm_code, {_DATE_SPINE} FROM (SELECT DISTINCT comm_code FROM counts))
    LEFT JOIN counts USING (comm_code, request_day)
    WHERE month(request_day) NOT BETWEEN 5 AND 9
), means AS (
    SELECT comm_code, month, greatest(avg(y), 1e-8) AS p,
           sum(sum(y)) OVER (PARTITION BY comm_code)::BIGINT AS train_requests
    FROM series WHERE year <= 2023 GROUP BY comm_code, month
)
SELECT comm_code, train_requests, sum(y)::BIGINT AS test_requests, {ERROR_COLUMNS}
FROM series JOIN means USING (comm_code, month) WHERE year = 2025 GROUP BY comm_code, train_requests
"""

_DAILY_SERVICE_COUNTS = """
SELECT service_name, requested_date::DATE AS request_day, count(*) AS request_count
FROM service_requests WHERE service_name IS NOT NULL GROUP BY ALL
"""

HIGH_DEMAND_SERVICE_DAYS = f"""
WITH counts AS ({_DAILY_SERVICE_COUNTS}),
thresholds AS (
    SELECT service_name,
           greatest(ceil(round(quantile_cont(coalesce(request_count, 0), 0.95), 6)), 1)::BIGINT AS demand_threshold
    FROM (SELECT service_name, {_DATE_SPINE} FROM (SELECT DISTINCT service_name FROM counts))
    LEFT JOIN counts USING (service_name, request_day)
    WHERE year(request_day) <= 2023 GROUP BY ALL
)
SELECT * FROM counts JOIN thresholds USING (service_name)
WHERE year(request_day) IN (2024, 2025) AND request_count >= demand_threshold
"""


def _build_correlation_sql(readings_sql: str) -> str:
    """Build the per-service rank correlation query. `readings_sql` must select `request_day`, `measure`, `reading`."""
    return f"""
    WITH counts AS (SELECT * FROM ({_DAILY_SERVICE_COUNTS}) WHERE request_day IN (SELECT time FROM weather_daily)),
    grid AS (
        SELECT service_name, measure, reading, coalesce(request_count, 0) AS n
        FROM (SELECT *, unnest((SELECT list(DISTINCT service_name) FROM counts)) AS service_name FROM ({readings_sql}))
        LEFT JOIN counts USING (service_name, request_day)
    ), ranked AS (
        SELECT *, {build_mean_rank_sql("reading", "service_name, measure")} AS x_rank,
               {build_mean_rank_sql("n", "service_name, measure")} AS y_rank
        FROM grid WHERE reading::VARCHAR NOT LIKE '%nan'
    )
    SELECT service_name, measure, count(n) AS days, coalesce(sum(n), 0)::BIGINT AS requests,
           {RANK_CORRELATION} AS spearman_rho
    FROM (SELECT DISTINCT service_name, measure FROM grid) LEFT JOIN ranked USING (service_name, measure)
    GROUP BY service_name, measure
    """


WEATHER_SENSITIVITY = _build_correlation_sql("""
SELECT time AS request_day,
       unnest(['snowfall_sum', 'rain_sum', 'temperature_2m_mean', 'wind_gusts_10m_max']) AS measure,
       unnest([snowfall_sum, rain_sum, temperature_2m_mean, wind_gusts_10m_max]) AS reading
FROM weather_daily
""")

_LAGGED_SNOWFALL = """
SELECT request_day, measure, snowfall_sum AS reading
FROM (SELECT time AS request_day, unnest(range(8))::INT AS measure FROM weather_daily)
LEFT JOIN weather_daily ON time = request_day - measure
"""

SNOWFALL_LAG_CORRELATIONS = f"""
SELECT service_name, measure AS lag_days, days, spearman_rho,
       spearman_rho IS NOT NULL AND row_number() OVER by_strength = 1 AS strongest
FROM ({_build_correlation_sql(_LAGGED_SNOWFALL)})
WINDOW by_strength AS (PARTITION BY service_name ORDER BY round(spearman_rho, 12) DESC NULLS LAST, measure)
"""

_REQUEST_LIFETIMES = f"""
SELECT coalesce(service_name, 'MISSING') AS service_name, coalesce(agency_responsible, 'MISSING') AS agency_responsible,
       requested_date::DATE AS made, if(closed_date < requested_date, requested_date, closed_date)::DATE AS ended,
       max(greatest(requested_date, updated_date, closed_date)) OVER ()::DATE AS today
FROM service_requests WHERE {VALID_STATUS}
"""

DAILY_BACKLOG = f"""
WITH requests AS ({_REQUEST_LIFETIMES}),
flows AS (
    SELECT agency_responsible, activity_day, coalesce(opened, 0) AS opened, coalesce(closed, 0) AS closed
    FROM (SELECT agency_responsible, made AS activity_day, count(*) AS opened FROM requests GROUP BY ALL)
    FULL JOIN (SELECT agency_responsible, ended AS activity_day, count(*) AS closed FROM requests GROUP BY ALL)
    USING (agency_responsible, activity_day)
)
SELECT *, sum(opened - closed) OVER (PARTITION BY agency_responsible ORDER BY activity_day)::BIGINT AS backlog
FROM flows WHERE activity_day IS NOT NULL
"""

SURVIVAL_CURVES = f"""
WITH requests AS (SELECT *, (coalesce(ended, today) - made)::INT AS age FROM ({_REQUEST_LIFETIMES})),
steps AS (
    SELECT service_name, days_open, count(*) AS at_risk, count(ended) FILTER (age = days_open) AS closed
    FROM (SELECT DISTINCT service_name, age AS days_open FROM requests WHERE ended IS NOT NULL)
    JOIN requests USING (service_name) WHERE age >= days_open GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY service_name ORDER BY days_open) AS open_share FROM steps
"""

_CLOSURE_OUTCOMES = f"""
SELECT coalesce(service_name, 'MISSING') AS service_name, coalesce(agency_responsible, 'MISSING') AS agency_responsible,
       coalesce(service_name IN (SELECT service_name FROM snow_services), false) AS snow_service, comm_code,
       requested_date, closed_date, year(requested_date)::INT AS year, (NOT {IS_QUICK})::INT AS is_slow
FROM service_requests WHERE {IN_CLOSURE_EXTRACT}
"""

MONTHLY_SLOW_RATES = f"""
WITH outcomes AS (SELECT *, date_trunc('month', requested_date)::DATE AS month_start FROM ({_CLOSURE_OUTCOMES})),
months AS (
    SELECT service_name,
           unnest(generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT service_name FROM outcomes)
)
SELECT *, slow / nullif(n, 0) AS slow_rate,
       sum(n) OVER w::BIGINT AS trailing_n, sum(slow) OVER w::BIGINT AS trailing_slow,
       trailing_slow / nullif(trailing_n, 0) AS trailing_slow_rate
FROM (
    SELECT service_name, month_start, count(is_slow) AS n, count(*) FILTER (is_slow = 1) AS slow
    FROM months LEFT JOIN outcomes USING (service_name, month_start) GROUP BY ALL
)
WINDOW w AS (PARTITION BY service_name ORDER BY month_start ROWS 2 PRECEDING)
"""

EXCESS_SLOW_RATES = f"""
SELECT comm_code, count(*) AS n, sum(is_slow)::BIGINT AS slow, avg(is_slow) AS slow_rate,
       avg(baseline) AS expected_rate, avg(is_slow) - avg(baseline) AS excess_rate
FROM (
    SELECT *, coalesce(avg(is_slow) FILTER (year <= 2023) OVER (PARTITION BY service_name),
                       avg(is_slow) FILTER (year <= 2023) OVER ()) AS baseline
    FROM ({_CLOSURE_OUTCOMES})
)
WHERE year = 2025 AND comm_code IS NOT NULL GROUP BY comm_code
"""

SLOW_RATES_BY_DEMAND = f"""
SELECT agency_responsible, snow_service, high_demand, count(DISTINCT weather_date) AS days, count(*) AS n,
       sum(is_slow)::BIGINT AS slow, avg(is_slow) AS slow_rate
FROM ({_CLOSURE_OUTCOMES}) JOIN ({DEMAND_LABELS}) ON weather_date = requested_date::DATE GROUP BY ALL
"""

HOURS_TO_CLOSE = f"""
SELECT service_name, year, date_diff('microsecond', requested_date, closed_date) / 1e6 / 3600 AS hours
FROM ({_CLOSURE_OUTCOMES}) WHERE closed_date >= requested_date
"""

EXACT_SERVICE_REACH = f"""
SELECT category AS service_name, year, sum(n)::BIGINT AS requests, count(DISTINCT comm_code) AS communities_reached
FROM ({COMMUNITY_COUNTS}) WHERE dimension = 'service_name' AND category IS NOT NULL GROUP BY category, ROLLUP (year)
"""
