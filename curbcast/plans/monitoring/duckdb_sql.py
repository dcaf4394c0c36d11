"""DuckDB reference queries for model evaluation over the input tables, used by the tests to verify the Spark jobs."""

from curbcast.plans.snow.duckdb_sql import RANK_CORRELATION, build_mean_rank_sql

VALID_SCORES = """
SELECT *, coalesce(weight, 1) AS w, date_trunc('month', scored_at)::DATE AS month_start FROM risk_scores
WHERE y IN (0, 1) AND score BETWEEN 0 AND 1 AND coalesce(weight, 1) > 0 AND isfinite(coalesce(weight, 1))
"""
VALID_FORECASTS = "SELECT * FROM count_forecasts WHERE y >= 0 AND isfinite(y) AND isfinite(prediction)"

ERROR_COLUMNS = """
avg(abs(y - p)) AS mae, sqrt(avg((y - p) ** 2)) AS rmse,
CASE WHEN count(*) = 1 THEN NULL
     WHEN min(y) = max(y) THEN bool_and(y = p)::DOUBLE
     ELSE 1 - avg((y - p) ** 2) / var_pop(y) END AS r2,
avg(2 * (CASE WHEN y > 0 THEN y * ln(y / p) ELSE 0 END - y + p)) AS poisson_deviance
"""

FORECAST_ERRORS = f"""
SELECT model_name, count(*) AS row_count, {ERROR_COLUMNS}
FROM (SELECT *, greatest(prediction, 1e-8) AS p FROM ({VALID_FORECASTS})) GROUP BY model_name
"""

FORECAST_CORRELATIONS = f"""
SELECT model_name, count(*) AS row_count, {RANK_CORRELATION} AS spearman_rho
FROM (
    SELECT model_name, {build_mean_rank_sql("prediction", "model_name")} AS x_rank, {build_mean_rank_sql("y", "model_name")} AS y_rank
    FROM ({VALID_FORECASTS})
)
GROUP BY model_name
"""


def build_confusion_sql(scores_sql: str, keys: str, threshold: str) -> str:
    """Build a query for the weighted confusion matrix, derived rates and Brier score of valid scores."""
    return f"""
    SELECT {keys}, tp, fp, fn, tn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy, brier
    FROM (
        SELECT {keys},
               sum(if(y = 1 AND score >= {threshold}, w, 0)) AS tp, sum(if(y = 0 AND score >= {threshold}, w, 0)) AS fp,
               sum(if(y = 1 AND score < {threshold}, w, 0)) AS fn, sum(if(y = 0 AND score < {threshold}, w, 0)) AS tn,
               sum(w * (score - y) ** 2) / sum(w) AS brier
        FROM ({scores_sql}) GROUP BY {keys}
    )
    """


def _build_curve_sql(keys: str) -> str:
    return f"""
    SELECT *, sum(pos) OVER from_top AS tp, sum(neg) OVER from_top AS fp,
           sum(pos) OVER whole AS positive_weight, sum(neg) OVER whole AS negative_weight
    FROM (SELECT {keys}, score, sum(w * y) AS pos, sum(w * (1 - y)) AS neg FROM ({VALID_SCORES}) GROUP BY ALL)
    WINDOW whole AS (PARTITION BY {keys}), from_top AS (PARTITION BY {keys} ORDER BY score DESC)
    """


def _build_ranking_metrics_sql(keys: str) -> str:
    return f"""
    SELECT {keys}, sum(pos) AS positive_weight, sum(neg) AS negative_weight, sum(pos + neg) AS total_weight,
           sum(pos) / sum(pos + neg) AS prevalence,
           sum(pos * (1 - score) ** 2 + neg * score ** 2) / sum(pos + neg) AS brier,
           sum(pos * (negative_weight - fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
           coalesce(sum(pos * tp / (tp + fp)) / nullif(sum(pos), 0), 0) AS pr_auc
    FROM ({_build_curve_sql(keys)}) GROUP BY {keys}
    """


_MODEL_KEYS = "question, model_name"
_SPLIT_KEYS = f"{_MODEL_KEYS}, split_name"
_MONTH_KEYS = f"{_MODEL_KEYS}, month_start"

METRICS_AT_DEFAULT_THRESHOLD = build_confusion_sql(VALID_SCORES, _SPLIT_KEYS, "0.5")
ROC_AUC_SCORES = f"SELECT {_SPLIT_KEYS}, positive_weight, negative_weight, roc_auc FROM ({_build_ranking_metrics_sql(_SPLIT_KEYS)})"
AVERAGE_PRECISIONS = f"SELECT {_SPLIT_KEYS}, prevalence, pr_auc FROM ({_build_ranking_metrics_sql(_SPLIT_KEYS)})"
EXACT_MONTHLY_RANKING_METRICS = f"SELECT * EXCLUDE (positive_weight, negative_weight) FROM ({_build_ranking_metrics_sql(_MONTH_KEYS)})"

CURVE_POINTS = f"""
SELECT {_SPLIT_KEYS}, score, tp, fp, tp / (tp + fp) AS "precision", tp / nullif(positive_weight, 0) AS recall,
       fp / nullif(negative_weight, 0) AS false_positive_rate
FROM ({_build_curve_sql(_SPLIT_KEYS)})
"""

THRESHOLD_CANDIDATES = f"""
WITH validation AS (
    SELECT *, row_number() OVER (PARTITION BY {_MODEL_KEYS} ORDER BY score) - 1 AS place
    FROM ({VALID_SCORES}) WHERE split_name = 'validation'
), places AS (
    SELECT *, (318 + 96 * step) * last_place // 15900 AS place,
           (318 + 96 * step) * last_place % 15900 / 15900 AS fraction
    FROM (SELECT {_MODEL_KEYS}, max(place) AS last_place, unnest(range(160)) AS step FROM validation GROUP BY {_MODEL_KEYS})
), neighbours AS (
    SELECT {_MODEL_KEYS}, place, score, lead(score, 1, score) OVER (PARTITION BY {_MODEL_KEYS} ORDER BY place) AS next_score
    FROM validation
), candidates AS (
    SELECT {_MODEL_KEYS}, min(step)::INT AS step, score + fraction * (next_score - score) AS threshold
    FROM places JOIN neighbours USING ({_MODEL_KEYS}, place) GROUP BY ALL
)
SELECT {_MODEL_KEYS}, step, threshold, f1, balanced_accuracy,
       row_number() OVER (PARTITION BY {_MODEL_KEYS} ORDER BY f1 DESC, threshold) = 1 AS best_f1,
       row_number() OVER (PARTITION BY {_MODEL_KEYS} ORDER BY balanced_accuracy DESC, threshold) = 1 AS best_balanced
FROM ({build_confusion_sql(f"FROM validation JOIN candidates USING ({_MODEL_KEYS})", f"{_MODEL_KEYS}, step, threshold", "threshold")})
"""

_TEST_SCORES = f"""
FROM ({VALID_SCORES}) JOIN ({THRESHOLD_CANDIDATES}) USING ({_MODEL_KEYS}) WHERE best_f1 AND split_name = 'test'
"""

HOLDOUT_RESULTS = f"""
SELECT {_MODEL_KEYS}, threshold, roc_auc, pr_auc, ranking.brier, "precision", recall, f1, balanced_accuracy
FROM ({build_confusion_sql(_TEST_SCORES, f"{_SPLIT_KEYS}, threshold", "threshold")}) JOIN ({_build_ranking_metrics_sql(_SPLIT_KEYS)}) ranking USING ({_SPLIT_KEYS})
"""

ALL_METRICS = f"""
SELECT 'count' AS question, * EXCLUDE (row_count) FROM ({FORECAST_ERRORS}) UNION ALL BY NAME FROM ({HOLDOUT_RESULTS})
"""

BEST_MODELS = f"""
WITH entrants (contest, question, model_name, place) AS (
    VALUES ('count', 'count', 'poisson', 1), ('count', 'count', 'random_forest', 2),
           ('high_demand', 'high_demand', 'logistic', 1), ('high_demand', 'high_demand', 'random_forest', 2),
           ('high_demand_weather_only', 'high_demand', 'logistic_weather_only', 1),
           ('high_demand_weather_only', 'high_demand', 'random_forest_weather_only', 2),
           ('slow_closure', 'slow_closure', 'logistic', 1), ('slow_closure', 'slow_closure', 'decision_tree', 2)
)
SELECT contest, model_name, if(contest = 'count', 'mae', 'pr_auc') AS metric, coalesce(mae, pr_auc) AS best_value,
       lead(best_value) OVER standings AS other_value
FROM entrants JOIN ({ALL_METRICS}) USING ({_MODEL_KEYS})
WINDOW standings AS (PARTITION BY contest ORDER BY coalesce(mae, -pr_auc), place)
QUALIFY row_number() OVER standings = 1
"""

ROC_AUC_INTERVALS = f"""
WITH errors AS (
    SELECT {_SPLIT_KEYS}, roc_auc,
           CASE WHEN least(sum(pos), sum(neg)) > 1 THEN sqrt(
               sum(pos * (1 - (fp - neg / 2) / negative_weight - roc_auc) ** 2) / (sum(pos) - 1) / sum(pos)
               + sum(neg * ((tp - pos / 2) / positive_weight - roc_auc) ** 2) / (sum(neg) - 1) / sum(neg)
           ) END AS standard_error
    FROM ({_build_curve_sql(_SPLIT_KEYS)}) JOIN (SELECT {_SPLIT_KEYS}, roc_auc FROM ({ROC_AUC_SCORES})) USING ({_SPLIT_KEYS})
    GROUP BY {_SPLIT_KEYS}, roc_auc
)
SELECT * REPLACE (if(lower_bound < 0, 0, lower_bound) AS lower_bound,
                  if(upper_bound > 1, 1, upper_bound) AS upper_bound)
FROM (
    SELECT *, roc_auc - 1.95996398454 * standard_error AS lower_bound,
           roc_auc + 1.95996398454 * standard_error AS upper_bound
    FROM errors
)
"""

SCORE_DRIFT = f"""
WITH scores AS (SELECT *, least(floor(score * 10), 9) AS band FROM ({VALID_SCORES})),
months AS (SELECT {_MODEL_KEYS}, month_start, sum(w) AS total_weight FROM scores GROUP BY ALL),
observed AS (SELECT {_MODEL_KEYS}, month_start, band, sum(w) AS band_weight FROM scores GROUP BY ALL),
validated AS (
    SELECT {_MODEL_KEYS}, band, sum(w) / sum(sum(w)) OVER (PARTITION BY {_MODEL_KEYS}) AS share
    FROM scores WHERE split_name = 'validation' GROUP BY {_MODEL_KEYS}, band
), shares AS (
    SELECT *, greatest(band_weight / total_weight, 1e-4) AS p, greatest(share, 1e-4) AS q
    FROM (SELECT *, unnest(range(10)) AS band FROM months)
    LEFT JOIN observed USING ({_MODEL_KEYS}, month_start, band) LEFT JOIN validated USING ({_MODEL_KEYS}, band)
)
SELECT {_MODEL_KEYS}, month_start, total_weight, if(count(share) > 0, sum((p - q) * ln(p / q)), NULL) AS stability_index,
       stability_index >= 0.25 AS drifted
FROM shares GROUP BY {_MODEL_KEYS}, month_start, total_weight
"""
