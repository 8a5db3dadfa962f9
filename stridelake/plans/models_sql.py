"""DuckDB SQL equivalents of the `models` plans that do not fit a model."""

from stridelake.plans.inputs_sql import ENRICHED_POINTS

_FEATURE_DEFAULTS = {
    "cadence": 0,
    "elevation": 0,
    "distance": 0,
    "temperature": 20,
    "humidity": 50,
    "aqi": 50,
}
_FEATURES = ", ".join(
    f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE ELSE {default} END AS {name}"
    for name, default in _FEATURE_DEFAULTS.items()
)

ASSEMBLE_FEATURES = (
    f"SELECT row_id, {_FEATURES} FROM historical_runs WHERE heart_rate IS NOT NULL"
)

REGRESSION_METRICS = f"""
SELECT count(*) AS labelled_rows, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
    1 - avg(error * error) / nullif(var_pop(heart_rate), 0) AS r2, round(rmse, 2) AS fatigue_threshold
FROM (
    SELECT heart_rate, heart_rate - (105 + filled.elevation / 4) AS error
    FROM ({ASSEMBLE_FEATURES}) filled JOIN historical_runs USING (row_id))
"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT is_live, unnest({list(_FEATURE_DEFAULTS)}) AS feature, unnest([{", ".join(_FEATURE_DEFAULTS)}]) AS value
    FROM (SELECT false AS is_live, {_FEATURES} FROM historical_runs WHERE heart_rate IS NOT NULL
        UNION ALL SELECT true, {_FEATURES} FROM {ENRICHED_POINTS})),
placed AS (
    SELECT *,
        value NOT BETWEEN min(value) FILTER (NOT is_live) OVER whole
            AND max(value) FILTER (NOT is_live) OVER whole AS outside,
        count(*) FILTER (is_live) OVER up_to / nullif(count(*) FILTER (is_live) OVER whole, 0)
            - count(*) FILTER (NOT is_live) OVER up_to / nullif(count(*) FILTER (NOT is_live) OVER whole, 0)
            AS gap
    FROM sides WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, avg(value) FILTER (NOT is_live) AS train_mean, avg(value) FILTER (is_live) AS live_mean,
    avg(outside::INT) FILTER (is_live) AS outside_share, max(abs(gap)) AS max_gap
FROM (SELECT unnest({list(_FEATURE_DEFAULTS)}) AS feature) LEFT JOIN placed USING (feature) GROUP BY feature
"""
