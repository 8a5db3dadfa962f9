"""DuckDB SQL equivalents of the `efficiency` plans that produce exact results."""

from stridelake.plans.inputs_sql import (
    POINTS,
    SECOND,
    SESSION_POINTS,
    cadence_band,
    efficiency,
    efficiency_band,
    floor_to,
    heart_rate_band,
)


def sliding_windows_sql(
    points_sql: str, key: str = "session_id,", predicate: str = "true"
) -> str:
    """Build a sliding-window aggregation over points matching `predicate`, which may reference `start_us`."""
    latest_start = floor_to("us", 30 * SECOND)
    return f"""
    SELECT {key} make_timestamp(start_us) AS window_start, make_timestamp(start_us + {60 * SECOND}) AS window_end,
        avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence, stddev_samp(heart_rate) AS hr_stddev,
        {efficiency("avg(cadence)", "avg(heart_rate)")} AS efficiency_factor, count(*) AS points
    FROM (SELECT *, unnest([{latest_start}, {latest_start} - {30 * SECOND}]) AS start_us FROM {points_sql})
    WHERE us IS NOT NULL AND ({predicate}) GROUP BY {key} start_us"""


WINDOW_STATS = f"""
SELECT *, {efficiency_band("efficiency_factor")} AS band FROM ({sliding_windows_sql(SESSION_POINTS)})
"""

WINDOW_STATS_POOLED = sliding_windows_sql(POINTS, key="")

CARDIAC_DRIFT = f"""
SELECT *, second_efficiency / nullif(first_efficiency, 0) AS drift_ratio
FROM (
    SELECT session_id,
        {efficiency("avg(cadence) FILTER (early)", "avg(heart_rate) FILTER (early)")} AS first_efficiency,
        {efficiency("avg(cadence) FILTER (NOT early)", "avg(heart_rate) FILTER (NOT early)")}
            AS second_efficiency
    FROM (
        SELECT *, us - min(us) OVER run <= max(us) OVER run - us AS early
        FROM {SESSION_POINTS} WINDOW run AS (PARTITION BY session_id))
    GROUP BY session_id)
"""

TIME_IN_BANDS = f"""
SELECT session_id, measure, coalesce(band, 'unknown') AS band, count(*) AS points,
    sum(CASE WHEN step <= {60 * SECOND} THEN step ELSE 0 END) / {SECOND} AS seconds
FROM (
    SELECT session_id, step, unnest(['heart_rate', 'cadence']) AS measure,
        unnest([{heart_rate_band("heart_rate")}, {cadence_band("cadence")}]) AS band
    FROM (
        SELECT *, lead(us) OVER (PARTITION BY session_id ORDER BY us, point_id) - us AS step
        FROM {SESSION_POINTS}))
GROUP BY ALL
"""

KILOMETRE_SPLITS = f"""
WITH splits AS (
    SELECT session_id, floor(distance / 1000)::BIGINT + 1 AS km_no, count(*) AS points, min(us) AS us,
        avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence
    FROM {SESSION_POINTS} WHERE distance >= 0 GROUP BY ALL)
SELECT s.session_id, s.km_no, s.points, make_timestamp(s.us) AS start_ts,
    (n.us - s.us) / {SECOND} AS split_seconds, s.avg_hr, s.avg_cadence
FROM splits s LEFT JOIN splits n ON n.session_id = s.session_id AND n.km_no = s.km_no + 1 AND n.us > s.us
"""
