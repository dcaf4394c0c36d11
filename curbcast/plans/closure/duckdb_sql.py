"""DuckDB reference queries for the closure jobs. Tests compare the Spark output against their results."""

from curbcast.functions.requests import CATEGORY_COLUMNS
from curbcast.plans.ingest.duckdb_sql import CLOSURE_GROUPS
from curbcast.plans.snow.duckdb_sql import SPLIT_NAME

IMPUTED_GROUPS = f"""
SELECT {SPLIT_NAME} AS split_name, year, month, day_of_week,
       {", ".join(f"coalesce({name}, 'MISSING') AS {name}" for name in CATEGORY_COLUMNS)}, n, quick, n - quick AS slow
FROM ({CLOSURE_GROUPS})
"""

_UNPIVOT_CATEGORIES = f"unnest({list(CATEGORY_COLUMNS)}) AS dimension, unnest([{', '.join(CATEGORY_COLUMNS)}]) AS category"

TOP_CATEGORIES = f"""
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY requests DESC, category)::INT AS volume_rank
FROM (
    SELECT dimension, category, sum(n)::BIGINT AS requests
    FROM (SELECT n, {_UNPIVOT_CATEGORIES} FROM ({IMPUTED_GROUPS}) WHERE year <= 2023) GROUP BY ALL
)
QUALIFY volume_rank <= CASE dimension WHEN 'service_name' THEN 180 WHEN 'agency_responsible' THEN 70 END
"""

COLLAPSED_GROUPS = f"""
WITH known AS ({TOP_CATEGORIES})
SELECT named.* REPLACE (
    coalesce(service.category, 'OTHER_SERVICE') AS service_name,
    coalesce(agency.category, 'OTHER_AGENCY') AS agency_responsible
)
FROM ({IMPUTED_GROUPS}) named
LEFT JOIN known service ON service.dimension = 'service_name' AND service.category = named.service_name
LEFT JOIN known agency ON agency.dimension = 'agency_responsible' AND agency.category = named.agency_responsible
"""

SPLIT_SUMMARY = f"""
WITH named AS ({IMPUTED_GROUPS})
SELECT split_name, count(*) AS grouped_rows, sum(n)::BIGINT AS requests, sum(slow)::BIGINT AS slow_requests,
       sum(slow) / sum(n) AS slow_prevalence,
       (SELECT sum(n) / nullif(2 * sum(quick), 0) FROM named WHERE year <= 2023) AS quick_factor,
       (SELECT sum(n) / nullif(2 * sum(slow), 0) FROM named WHERE year <= 2023) AS slow_factor
FROM named GROUP BY split_name
"""

WEIGHTED_EXAMPLES = f"""
SELECT *, sample_weight * sum(sample_weight) FILTER (year <= 2023) OVER ()
          / (2 * sum(sample_weight) FILTER (year <= 2023) OVER (PARTITION BY target_slow)) AS balanced_weight
FROM (
    SELECT * EXCLUDE (n, quick, slow), unnest([0, 1]) AS target_slow, unnest([quick, slow]) AS sample_weight
    FROM ({COLLAPSED_GROUPS})
)
WHERE sample_weight > 0
"""

ENCODED_TOTALS = f"""
WITH examples AS ({WEIGHTED_EXAMPLES}),
cells AS (
    SELECT split_name, sample_weight, 'cat__' || dimension || '_' || category AS feature,
           1::DOUBLE AS cell, 0::DOUBLE AS center, 1::DOUBLE AS spread
    FROM (SELECT split_name, sample_weight, {_UNPIVOT_CATEGORIES} FROM examples)
    UNION ALL
    SELECT *, avg(cell) FILTER (split_name = 'train') OVER (PARTITION BY feature),
           coalesce(nullif(stddev_pop(cell) FILTER (split_name = 'train') OVER (PARTITION BY feature), 0), 1)
    FROM (
        SELECT split_name, sample_weight, unnest(['num__month', 'num__day_of_week']) AS feature,
               unnest([month, day_of_week]) AS cell
        FROM examples
    )
)
SELECT feature, any_value(center) AS center, any_value(spread) AS spread,
       fsum((split_name = 'train')::INT * sample_weight * (cell - center) / spread) AS train_sum,
       fsum((split_name = 'validation')::INT * sample_weight * (cell - center) / spread) AS validation_sum,
       fsum((split_name = 'test')::INT * sample_weight * (cell - center) / spread) AS test_sum
FROM cells GROUP BY feature HAVING bool_or(split_name = 'train')
"""

SLOW_RATES = f"""
WITH rates AS (
    SELECT dimension, category, sum(n)::BIGINT AS n, sum(slow)::BIGINT AS slow, sum(slow) / sum(n) AS slow_rate,
           sum(n) >= CASE dimension WHEN 'service_name' THEN 600 WHEN 'source' THEN 1 ELSE 1500 END AS reported
    FROM (SELECT n, slow, {_UNPIVOT_CATEGORIES} FROM ({COLLAPSED_GROUPS}) WHERE year = 2025)
    WHERE dimension <> 'location_type' GROUP BY dimension, category
), ranks AS (
    SELECT dimension, category, row_number() OVER (ORDER BY slow_rate DESC, category)::INT AS slowest,
           row_number() OVER (ORDER BY slow_rate, category)::INT AS fastest
    FROM rates WHERE dimension = 'service_name' AND reported
)
SELECT rates.*, if(slowest <= 10, slowest, NULL) AS slowest_rank, if(fastest <= 10, fastest, NULL) AS fastest_rank
FROM rates LEFT JOIN ranks USING (dimension, category)
"""

CATEGORY_DRIFT = f"""
WITH mentions AS (SELECT year, n, {_UNPIVOT_CATEGORIES} FROM ({IMPUTED_GROUPS})),
marked AS (
    SELECT mentions.*, seen IS NULL AS unseen,
           if(dimension IN ('source', 'location_type'), seen IS NULL, volume_rank IS NULL) AS outside
    FROM mentions
    LEFT JOIN (SELECT DISTINCT dimension, category, true AS seen FROM mentions WHERE year <= 2023)
    USING (dimension, category)
    LEFT JOIN ({TOP_CATEGORIES}) USING (dimension, category)
)
SELECT year, dimension, sum(n)::BIGINT AS requests, count(DISTINCT category) AS categories,
       count(DISTINCT category) FILTER (unseen) AS unseen_categories, sum(n * unseen::INT)::BIGINT AS unseen_requests,
       sum(n * outside::INT)::BIGINT AS outside_requests, sum(n * outside::INT) / sum(n) AS outside_share
FROM marked GROUP BY ALL
"""
