"""DuckDB reference queries over the input tables, used by the tests as each streaming job's expected result."""

from curbcast.plans.ingest.duckdb_sql import IS_QUICK, SITE_WEATHER_DAYS, VALID_STATUS
from curbcast.plans.monitoring.duckdb_sql import VALID_SCORES, build_confusion_sql
from curbcast.plans.snow.duckdb_sql import DEMAND_LABELS

LANDED_REQUESTS = f"SELECT DISTINCT * FROM service_requests WHERE {VALID_STATUS}"

HIGH_DEMAND_ALERTS = f"""
SELECT * FROM (
    SELECT requested_date::DATE AS request_day, count(*) AS request_count,
           (SELECT max(demand_threshold) FROM ({DEMAND_LABELS})) AS demand_threshold
    FROM service_requests JOIN snow_services USING (service_name)
    WHERE year(requested_date) >= 2024 AND month(requested_date) NOT BETWEEN 5 AND 9
    GROUP BY request_day
)
WHERE request_count >= demand_threshold
"""

_LATEST_VERSIONS = """
SELECT * FROM request_updates
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_date DESC, update_id DESC) = 1
"""

MONTHLY_CLOSURE_RATES = f"""
SELECT date_trunc('month', requested_date)::DATE AS month_start,
       coalesce(agency_responsible, 'MISSING') AS agency_responsible,
       count(*) AS n, count(*) FILTER (NOT {IS_QUICK}) AS slow, avg((NOT {IS_QUICK})::INT) AS slow_rate
FROM ({_LATEST_VERSIONS}) WHERE {VALID_STATUS} GROUP BY ALL
"""

OVERDUE_REQUESTS = f"""
SELECT * FROM (
    SELECT request_id, requested_date, service_name, agency_responsible, comm_code,
           ((SELECT max(updated_date)::DATE FROM request_updates) - requested_date::DATE)::INT AS days_open
    FROM ({_LATEST_VERSIONS}) WHERE closed_date IS NULL AND {VALID_STATUS}
)
WHERE days_open > 7
"""

SITE_SNOWFALL = f"""
SELECT site_id, weather_date, snowfall_sum,
       sum(snowfall_sum) OVER (PARTITION BY site_id ORDER BY weather_date RANGE INTERVAL 2 DAYS PRECEDING)
           AS snowfall_3day
FROM ({SITE_WEATHER_DAYS})
"""

MONTHLY_MODEL_METRICS = f"""
SELECT question, model_name, month_start, tp, fp, fn, tn, f1, brier
FROM ({build_confusion_sql(f"SELECT DISTINCT * FROM ({VALID_SCORES})", "question, model_name, month_start", "0.5")})
"""
