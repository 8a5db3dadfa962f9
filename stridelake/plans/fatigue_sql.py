"""DuckDB SQL equivalents of the `fatigue` plans."""

from stridelake.plans.inputs_sql import (
    COMPLETE_POINTS,
    ENRICHED_POINTS,
    SCORED_POINTS,
    SECOND,
    floor_to,
)


def _evaluation_windows_sql(points_sql: str) -> str:
    """Build SQL that explodes each point into one row per evaluation `tick` whose lookback window contains it."""
    first_tick = f"{floor_to('us', 10 * SECOND)} + {10 * SECOND}"
    return f"""(SELECT * FROM (SELECT *, unnest([{first_tick}, {first_tick} + {10 * SECOND}]) AS tick FROM {points_sql})
        WHERE us >= tick - {15 * SECOND})"""


FATIGUE_SCORE = f"""
SELECT point_id, session_id, timestamp, heart_rate, expected_hr, 15::DOUBLE AS fatigue_threshold,
    delta AS fatigue_delta, delta - 15 AS fatigue_margin, flagged AS fatigue_alert,
    flagged::INT AS fatigue_alert_value, CASE WHEN flagged THEN 'AFFATICAMENTO' ELSE 'OK' END AS status
FROM {COMPLETE_POINTS}
"""

FALLBACK_SCORES = """heart_rate::DOUBLE AS expected_hr, 15::DOUBLE AS fatigue_threshold,
    0::DOUBLE AS fatigue_delta, -15::DOUBLE AS fatigue_margin, false AS fatigue_alert,
    0 AS fatigue_alert_value"""

FALLBACK_PREDICTION = (
    f"SELECT point_id, heart_rate, {FALLBACK_SCORES} FROM {COMPLETE_POINTS}"
)

ALERT_HISTOGRAM = f"""
SELECT make_timestamp({floor_to("us", 15 * SECOND)}) AS bucket_start, count(*) AS flagged_points
FROM {COMPLETE_POINTS} WHERE flagged AND us IS NOT NULL GROUP BY ALL
"""

CRITICAL_ALERTS = f"""
SELECT session_id, make_timestamp(tick) AS evaluated_at, count(*) AS flagged_points, 'critical' AS severity
FROM {_evaluation_windows_sql(SCORED_POINTS)} WHERE flagged GROUP BY session_id, tick HAVING count(*) > 8
"""

CRITICAL_ALERTS_POOLED = f"""
SELECT make_timestamp(tick) AS evaluated_at, count(*) AS flagged_points,
    count(DISTINCT session_id) AS sessions, 'critical' AS severity
FROM {_evaluation_windows_sql(COMPLETE_POINTS)} WHERE flagged GROUP BY tick HAVING count(*) > 8
"""

ALERT_INCIDENTS = f"""
SELECT session_id, min(evaluated_at) AS fired_at, max(evaluated_at) + INTERVAL 10 SECOND AS resolved_at,
    count(*) AS evaluations, max(flagged_points) AS peak_points
FROM (
    SELECT *, sum(fires::INT) OVER (PARTITION BY session_id ORDER BY evaluated_at) AS incident
    FROM (
        SELECT *, evaluated_at - INTERVAL 10 SECOND IS DISTINCT FROM
            lag(evaluated_at) OVER (PARTITION BY session_id ORDER BY evaluated_at) AS fires
        FROM ({CRITICAL_ALERTS})))
GROUP BY session_id, incident
"""

THRESHOLD_SWEEP = f"""
WITH thresholds AS (SELECT unnest([5, 10, 15, 20, 25, 30]) AS threshold),
flags AS (SELECT threshold, session_id, us FROM thresholds JOIN {SCORED_POINTS} ON delta > threshold),
alerts AS (
    SELECT threshold, session_id FROM {_evaluation_windows_sql("flags")}
    GROUP BY threshold, session_id, tick HAVING count(*) > 8)
SELECT threshold,
    (SELECT count(*) FROM flags WHERE threshold = t.threshold) AS flagged_points,
    (SELECT count(DISTINCT session_id) FROM flags WHERE threshold = t.threshold) AS flagged_sessions,
    (SELECT count(*) FROM alerts WHERE threshold = t.threshold) AS critical_alerts,
    (SELECT count(DISTINCT session_id) FROM alerts WHERE threshold = t.threshold) AS alerted_sessions
FROM thresholds t
"""

FATIGUE_EPISODES = f"""
SELECT session_id, episode_no::BIGINT AS episode_no, make_timestamp(min(us)) AS start_ts,
    make_timestamp(max(us)) AS end_ts, count(*) AS points, max(delta) AS max_delta
FROM (
    SELECT *, sum((continues IS NOT TRUE)::INT) OVER (PARTITION BY session_id ORDER BY us, point_id) AS episode_no
    FROM (
        SELECT *, lag(flagged) OVER run AND us - lag(us) OVER run <= {60 * SECOND} AS continues
        FROM {SCORED_POINTS} WINDOW run AS (PARTITION BY session_id ORDER BY us, point_id))
    WHERE flagged)
GROUP BY session_id, episode_no
"""

SESSION_FATIGUE_REPORT = f"""
SELECT session_id, count(*) AS points, count(*) FILTER (flagged) AS flagged_points,
    avg(flagged::INT) AS flagged_share, make_timestamp(min(us) FILTER (flagged)) AS onset_ts,
    first(distance ORDER BY us, point_id) FILTER (flagged) AS onset_distance,
    coalesce(any_value(alerts), 0) AS critical_alerts,
    max(temperature) AS max_temperature, avg(humidity) AS avg_humidity, avg(aqi) AS avg_aqi
FROM {ENRICHED_POINTS}
LEFT JOIN (SELECT session_id, count(*) AS alerts FROM ({CRITICAL_ALERTS}) GROUP BY ALL) USING (session_id)
WHERE session_id IS NOT NULL AND us IS NOT NULL GROUP BY session_id
"""

WEATHER_IMPACT = f"""
SELECT floor(temperature / 5)::BIGINT * 5 AS temperature_from, floor(aqi / 20)::BIGINT * 20 AS aqi_from,
    count(*) AS points, count(DISTINCT session_id) AS sessions, avg(heart_rate) AS avg_hr,
    avg(flagged::INT) AS flagged_share
FROM {ENRICHED_POINTS} GROUP BY ALL
"""
