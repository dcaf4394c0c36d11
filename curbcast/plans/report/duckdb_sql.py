"""DuckDB reference query for the dataset totals over the input tables, used by the tests to verify the Spark job."""

from curbcast.plans.communities.duckdb_sql import COMMUNITY_VOLUMES
from curbcast.plans.ingest.duckdb_sql import (
    CLOSURE_GROUPS,
    COMMUNITY_COUNTS,
    SNOW_REQUESTS,
)
from curbcast.plans.snow.duckdb_sql import DAILY_FEATURES

DATA_TOTALS = f"""
SELECT (SELECT count(*) FROM ({SNOW_REQUESTS}) WHERE request_day IN (SELECT time FROM weather_daily)) AS snow_requests,
       (SELECT count(*) FROM ({DAILY_FEATURES})) AS daily_rows,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM ({CLOSURE_GROUPS})) AS closure_requests,
       (SELECT count(*) FROM ({CLOSURE_GROUPS})) AS closure_grouped_rows,
       (SELECT count(*) FROM ({COMMUNITY_COUNTS}) WHERE dimension = 'service_name') AS community_service_grouped_rows,
       (SELECT count(*) FROM ({COMMUNITY_VOLUMES}) WHERE eligible) AS eligible_communities
"""
