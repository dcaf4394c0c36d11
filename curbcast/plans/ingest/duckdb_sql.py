"""DuckDB reference queries over the input tables, used by the tests to verify the Spark ingest jobs."""

from curbcast.sources.tables import (
    CONTINUOUS_MEASURE_COLUMNS,
    MEASURE_COLUMNS,
    REQUEST_COLUMNS,
    REQUEST_STRING_COLUMNS,
    REQUEST_TIMESTAMP_COLUMNS,
)

VALID_STATUS = "(status_description NOT LIKE 'Duplicate%' AND status_description <> 'TO BE DELETED')"
IS_QUICK = "coalesce(closed_date::DATE - requested_date::DATE <= 7, false)"
IN_CLOSURE_EXTRACT = f"requested_date BETWEEN TIMESTAMP '2021-01-01' AND TIMESTAMP '2025-12-31' AND {VALID_STATUS}"

SNOW_REQUESTS = """
SELECT *, requested_date::DATE AS request_day FROM service_requests
WHERE service_name IN (SELECT service_name FROM snow_services)
  AND requested_date BETWEEN TIMESTAMP '2018-01-01' AND TIMESTAMP '2025-12-31'
"""

SNOW_DAILY_COUNTS = f"SELECT request_day, service_name, count(*) AS request_count FROM ({SNOW_REQUESTS}) GROUP BY ALL"

_CLOSURE_GROUP_COLUMNS = f"""
year(requested_date)::INT AS year, month(requested_date)::INT AS month, dayofweek(requested_date)::INT AS day_of_week,
source, service_name, agency_responsible, location_type, count(*) AS n, count(*) FILTER ({IS_QUICK}) AS quick
"""

CLOSURE_GROUPS = f"SELECT {_CLOSURE_GROUP_COLUMNS} FROM service_requests WHERE {IN_CLOSURE_EXTRACT} GROUP BY ALL"

COMMUNITY_COUNTS = " UNION ALL ".join(f"""
    SELECT '{dimension}' AS dimension, year(requested_date)::INT AS year, comm_code, comm_name,
           {dimension} AS category, count(*) AS n
    FROM service_requests
    WHERE year(requested_date) BETWEEN 2021 AND 2025 AND comm_code IS NOT NULL AND {VALID_STATUS}
    GROUP BY ALL
    """ for dimension in ("service_name", "agency_responsible"))

EXCLUSION_AUDIT = """
SELECT year(requested_date)::INT AS year,
       CASE WHEN status_description IS NULL THEN 'no_status'
            WHEN status_description LIKE 'Duplicate%' THEN 'duplicate'
            WHEN status_description = 'TO BE DELETED' THEN 'deleted'
            WHEN comm_code IS NULL THEN 'no_community'
            ELSE 'kept' END AS verdict,
       count(*) AS row_count,
       count(*) - count(DISTINCT request_id) AS repeated_rows,
       count(*) FILTER (closed_date IS NULL) AS never_closed,
       count(*) FILTER (closed_date < requested_date) AS closed_early,
       count(*) FILTER ((source || service_name || agency_responsible || location_type) IS NULL) AS missing_category
FROM service_requests GROUP BY ALL
"""

LATEST_REQUESTS = f"""
SELECT {", ".join(REQUEST_COLUMNS)}, update_id
FROM (SELECT * FROM service_requests UNION ALL BY NAME SELECT * FROM request_updates)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_date DESC NULLS LAST, update_id DESC NULLS LAST) = 1
"""

REFRESHED_CLOSURE_GROUPS = f"""
SELECT {_CLOSURE_GROUP_COLUMNS} FROM ({LATEST_REQUESTS}) WHERE {IN_CLOSURE_EXTRACT} GROUP BY ALL
"""

PAGE_RECORDS = f"""
WITH pages AS (
    SELECT page_offset, page_id, CASE WHEN json_valid(body) THEN body END::JSON AS page FROM request_pages
), first_good AS (
    SELECT page_offset, json_extract(page, '$[*]') AS records FROM pages
    WHERE json_type(page) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(page, '$[*]'))
    QUALIFY row_number() OVER (PARTITION BY page_offset ORDER BY page_id) = 1
), typed AS (
    SELECT page_offset, record_number::INT AS record_number, record,
           try_cast(record ->> 'request_id' AS BIGINT) AS request_id,
           {", ".join(f"try_cast(record ->> '{name}' AS TIMESTAMP) AS {name}" for name in REQUEST_TIMESTAMP_COLUMNS)},
           {", ".join(f"record ->> '{name}' AS {name}" for name in REQUEST_STRING_COLUMNS)}
    FROM (
        SELECT page_offset, unnest(records) AS record, generate_subscripts(records, 1) AS record_number FROM first_good
    )
)
SELECT * EXCLUDE (record) FROM typed
WHERE request_id IS NOT NULL AND requested_date IS NOT NULL AND regexp_full_match(record ->> 'request_id', '[0-9]+')
""" + "".join(
    f" AND strftime({name}, '%Y-%m-%dT%H:%M:%S.%g') IS NOT DISTINCT FROM (record ->> '{name}')"
    for name in REQUEST_TIMESTAMP_COLUMNS
)

SITE_WEATHER_DAYS = f"""
WITH answers AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.daily') AS daily FROM weather_responses
), arrays AS (
    SELECT site_id, fetched_at, response_id, json_extract_string(daily, '$.time[*]') AS days,
           {", ".join(f"json_extract_string(daily, '$.{name}[*]') AS {name}" for name in MEASURE_COLUMNS)},
           least({", ".join(f"json_array_length(nullif(daily -> '{name}', 'null'))" for name in ("time", *MEASURE_COLUMNS))})
               AS shortest
    FROM answers
    WHERE json_type(daily, '$.time') = 'ARRAY' AND list_has_all(
        ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
        flatten([{", ".join(f"json_type(daily, '$.{name}[*]')" for name in MEASURE_COLUMNS)}])
    )
), readings AS (
    SELECT site_id, fetched_at, response_id, shortest, generate_subscripts(days, 1) AS place, unnest(days) AS day_text,
           {", ".join(f"unnest({name}) AS {name}" for name in MEASURE_COLUMNS)}
    FROM arrays
)
SELECT site_id, try_cast(day_text AS DATE) AS weather_date, weather_code::INT AS weather_code,
       {", ".join(f"{name}::DOUBLE AS {name}" for name in CONTINUOUS_MEASURE_COLUMNS)}, response_id
FROM readings
WHERE place <= shortest AND strftime(try_cast(day_text AS DATE), '%Y-%m-%d') = day_text
QUALIFY row_number() OVER (PARTITION BY site_id, day_text ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
"""

EXTRACT_SIZES = f"""
SELECT extract_name, count(*) AS row_count, sum(n)::BIGINT AS request_total,
       min(year)::INT AS first_year, max(year)::INT AS last_year
FROM (
    SELECT 'closure' AS extract_name, year, n FROM ({CLOSURE_GROUPS})
    UNION ALL SELECT 'snow_daily', year(request_day), request_count FROM ({SNOW_DAILY_COUNTS})
    UNION ALL SELECT 'community_' || split_part(dimension, '_', 1), year, n FROM ({COMMUNITY_COUNTS})
    UNION ALL SELECT 'weather', year(weather_date), NULL FROM ({SITE_WEATHER_DAYS})
)
GROUP BY ALL
"""

WEATHER_GAPS = f"""
WITH missing AS (
    SELECT site_id, unnest(generate_series(DATE '2018-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT site_id FROM weather_responses)
    EXCEPT SELECT site_id, weather_date FROM ({SITE_WEATHER_DAYS})
)
SELECT site_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM (SELECT *, day - row_number() OVER (PARTITION BY site_id ORDER BY day)::INT AS stretch FROM missing)
GROUP BY site_id, stretch
"""

FIELD_CHANGES = " UNION ALL ".join(
    f"""
    SELECT month_start, '{field}' AS field, count(*) AS requests, count(*) FILTER (variants > 1) AS changed,
           changed / requests AS changed_share
    FROM (
        SELECT date_trunc('month', min(requested_date))::DATE AS month_start, count(DISTINCT [{field}]) AS variants
        FROM (FROM request_updates UNION ALL BY NAME FROM service_requests)
        WHERE request_id IN (SELECT request_id FROM request_updates) GROUP BY request_id
    )
    GROUP BY month_start
    """
    for field in (
        "requested_date",
        "source",
        "service_name",
        "agency_responsible",
        "location_type",
        "comm_code",
    )
)
