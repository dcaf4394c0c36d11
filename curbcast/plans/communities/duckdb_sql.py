"""DuckDB reference queries for the community results. The tests compare the Spark jobs' output against them."""

from curbcast.plans.ingest.duckdb_sql import COMMUNITY_COUNTS


def _build_volumes_sql(first_year: int, last_year: int) -> str:
    return f"""
    SELECT comm_code, coalesce(max(name), comm_code) AS comm_name, sum(n)::BIGINT AS total_requests,
           count(*)::INT AS active_years, avg(n) AS mean_annual_requests, stddev_samp(n) AS sd_annual_requests,
           ln(1 + avg(n)) AS log_mean_annual_requests, coalesce(stddev_samp(n) / greatest(avg(n), 1), 0) AS annual_cv,
           ln(1 + sum(if(year >= {last_year - 1}, n, 0)) / 2) - ln(1 + sum(if(year <= {first_year + 1}, n, 0)) / 2)
               AS recent_log_ratio,
           sum(n) >= 500 AND count(*) >= {last_year - first_year} AS eligible
    FROM (
        SELECT comm_code, year, max(comm_name) AS name, sum(n) AS n FROM ({COMMUNITY_COUNTS})
        WHERE dimension = 'service_name' AND year BETWEEN {first_year} AND {last_year} GROUP BY ALL
    )
    GROUP BY comm_code
    """


def _build_request_mix_sql(first_year: int, last_year: int) -> str:
    return f"""
    WITH counts AS ({COMMUNITY_COUNTS}),
    members AS (SELECT comm_code, total_requests FROM ({_build_volumes_sql(first_year, last_year)}) WHERE eligible),
    leaders AS (
        SELECT dimension, category, category AS leader
        FROM counts WHERE category IS NOT NULL GROUP BY dimension, category
        QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY sum(n) DESC, category)
                <= if(dimension = 'service_name', 15, 8)
    ), held AS (
        SELECT comm_code, sum(n)::BIGINT AS n,
               if(dimension = 'service_name', 'service_share__' || coalesce(leader, 'Other services'),
                  'agency_share__' || coalesce(leader, 'Other agencies')) AS feature
        FROM counts JOIN members USING (comm_code) LEFT JOIN leaders USING (dimension, category)
        WHERE year BETWEEN {first_year} AND {last_year} GROUP BY ALL
    )
    SELECT comm_code, feature, coalesce(n, 0) AS requests, coalesce(n, 0) / total_requests AS share
    FROM (SELECT *, unnest((SELECT list(DISTINCT feature) FROM held)) AS feature FROM members)
    LEFT JOIN held USING (comm_code, feature)
    """


def _build_raw_features_sql(first_year: int, last_year: int) -> str:
    return f"""
    SELECT comm_code, feature, share AS raw_value FROM ({_build_request_mix_sql(first_year, last_year)})
    UNION ALL
    SELECT comm_code, unnest(['log_mean_annual_requests', 'annual_cv', 'recent_log_ratio']),
           unnest([log_mean_annual_requests, annual_cv, recent_log_ratio])
    FROM ({_build_volumes_sql(first_year, last_year)}) WHERE eligible
    """


_Z_SCORE = """
if(min(raw_value) OVER w < max(raw_value) OVER w, (raw_value - avg(raw_value) OVER w) / stddev_pop(raw_value) OVER w, 0)
"""

COMMUNITY_VOLUMES = _build_volumes_sql(2021, 2025)

REQUEST_MIX = _build_request_mix_sql(2021, 2025)

FEATURE_MATRIX = f"""
SELECT *, {_Z_SCORE} AS z_value FROM ({_build_raw_features_sql(2021, 2025)}) WINDOW w AS (PARTITION BY feature)
"""

WINDOW_FEATURES = f"""
WITH shared AS (
    SELECT * FROM (
        SELECT 'early' AS window_name, * FROM ({_build_raw_features_sql(2021, 2024)})
        UNION ALL SELECT 'late', * FROM ({_build_raw_features_sql(2022, 2025)})
        UNION ALL SELECT 'whole', * FROM ({_build_raw_features_sql(2021, 2025)})
    )
    QUALIFY count(*) OVER (PARTITION BY comm_code, feature) = 3
)
SELECT *, {_Z_SCORE} AS z_value FROM shared WHERE window_name <> 'whole' WINDOW w AS (PARTITION BY window_name, feature)
"""

SHARE_LIFTS = f"""
WITH members AS (SELECT * FROM ({REQUEST_MIX}) JOIN communities USING (comm_code) WHERE label_a IS NOT NULL)
SELECT label_a, feature, segment_share, overall_share, segment_share - overall_share AS lift,
       row_number() OVER (PARTITION BY label_a ORDER BY round(lift, 9) DESC, feature)::INT AS lift_rank
FROM (SELECT label_a, feature, avg(share) AS segment_share FROM members GROUP BY ALL)
JOIN (SELECT feature, avg(share) AS overall_share FROM members GROUP BY ALL) USING (feature)
"""

SEGMENT_DESCRIPTIONS = f"""
SELECT label_a, members, median_annual_requests, median_annual_cv, profile, examples
FROM (
    SELECT label_a, count(*) AS members, median(mean_annual_requests) AS median_annual_requests,
           median(annual_cv) AS median_annual_cv,
           array_to_string(list(comm_name ORDER BY total_requests DESC, comm_code)[:5], ', ') AS examples
    FROM ({COMMUNITY_VOLUMES}) JOIN communities USING (comm_code) WHERE eligible GROUP BY ALL
)
JOIN (
    SELECT label_a,
           string_agg(printf('%s (%+.1f%%)', feature[strpos(feature, '__') + 2:], 100 * lift), '; ' ORDER BY lift_rank)
               AS profile
    FROM ({SHARE_LIFTS}) WHERE lift_rank <= 4 GROUP BY ALL
) USING (label_a)
"""

SILHOUETTES = f"""
WITH points AS (
    SELECT comm_code, label_a, list(z_value ORDER BY feature) AS point
    FROM ({FEATURE_MATRIX}) JOIN communities USING (comm_code) WHERE label_a IS NOT NULL GROUP BY ALL
), to_segments AS (
    SELECT a.comm_code, a.label_a, b.label_a AS segment,
           avg(list_distance(a.point, b.point)) FILTER (a.comm_code <> b.comm_code) AS distance
    FROM points a, points b GROUP BY ALL
), measured AS (
    SELECT comm_code, label_a, min(distance) FILTER (segment = label_a) AS own_distance,
           min(distance) FILTER (segment <> label_a) AS other_distance
    FROM to_segments GROUP BY ALL
), scored AS (
    SELECT *, CASE WHEN other_distance IS NOT NULL THEN
           coalesce((other_distance - own_distance) / nullif(greatest(own_distance, other_distance), 0), 0)
       END AS silhouette
    FROM measured
)
SELECT *, avg(silhouette) OVER () AS mean_silhouette FROM scored
"""

PAIR_AGREEMENT = """
WITH members AS (
    SELECT count(*) OVER () - 1 AS others, count(*) OVER (PARTITION BY label_a) - 1 AS same_a,
           count(*) OVER (PARTITION BY label_b) - 1 AS same_b, count(*) OVER (PARTITION BY label_a, label_b) - 1 AS same
    FROM communities WHERE label_a IS NOT NULL AND label_b IS NOT NULL
), pairs AS (
    SELECT count(*) AS members, coalesce(sum(others) // 2, 0)::BIGINT AS pairs_all,
           coalesce(sum(same_a) // 2, 0)::BIGINT AS pairs_a, coalesce(sum(same_b) // 2, 0)::BIGINT AS pairs_b,
           coalesce(sum(same) // 2, 0)::BIGINT AS pairs_both
    FROM members
)
SELECT * EXCLUDE (expected),
       if(pairs_a = pairs_both AND pairs_b = pairs_both, 1,
          (pairs_both - expected) / ((pairs_a + pairs_b) / 2 - expected))
           AS ari
FROM (SELECT *, pairs_a::DOUBLE * pairs_b / pairs_all AS expected FROM pairs)
"""
