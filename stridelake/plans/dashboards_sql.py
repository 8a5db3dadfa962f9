"""DuckDB SQL equivalents of the `dashboards` plans."""

from stridelake.plans.efficiency_sql import WINDOW_STATS
from stridelake.plans.inputs_sql import (
    DAY,
    NOW,
    POINTS,
    SCORED_POINTS,
    SECOND,
    SESSION_POINTS,
    cadence_band,
    date_of,
    floor_to,
    heart_rate_band,
)


def summaries(points_sql: str) -> str:
    return f"""
    SELECT session_id, avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence, count(*) AS points_count,
        make_timestamp(max(us)) AS last_ts
    FROM {points_sql} WHERE session_id IS NOT NULL GROUP BY session_id"""


def summary_records_sql(points_sql: str) -> str:
    return f"""
    SELECT 'session_summary_' || session_id AS document_id, * EXCLUDE (last_ts),
        strftime(last_ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp,
        'session_summary' AS event_type, 'running' AS session_status
    FROM ({summaries(points_sql)})"""


POINT_FEED = f"""(
    SELECT *, (row_number() OVER (PARTITION BY session_id ORDER BY us, point_id))::INT AS entry_no
    FROM (SELECT * FROM {SCORED_POINTS}
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY us DESC, point_id DESC) <= 1000))"""

METRICS_FEED = f"""
SELECT point_id, session_id, entry_no, heart_rate AS hr, cadence AS cad, expected_hr,
    flagged::VARCHAR AS fatigue_alert, delta AS fatigue_delta, 15::DOUBLE AS fatigue_threshold, timestamp
FROM {POINT_FEED}
"""

EFFICIENCY_FEED = f"""
SELECT session_id, window_start, window_end,
    (row_number() OVER (PARTITION BY session_id ORDER BY window_start))::INT AS entry_no, efficiency_factor
FROM (SELECT * FROM ({WINDOW_STATS}) WHERE efficiency_factor IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY window_start DESC) <= 100)
"""

FEED_RANGE = f"""
WITH feed AS (SELECT *, make_timestamp(us) AS ts FROM {POINT_FEED})
SELECT 'route' AS panel, session_id, entry_no, ts, distance AS reading FROM feed
UNION ALL SELECT 'heart_rate', session_id, entry_no, ts, heart_rate FROM feed WHERE entry_no <= 500
UNION ALL SELECT 'fatigue', session_id, entry_no, ts, flagged::INT FROM feed WHERE entry_no <= 100
UNION ALL SELECT 'efficiency', session_id, entry_no, window_start, efficiency_factor FROM ({EFFICIENCY_FEED})
"""

HEART_RATE_SERIES = f"""
SELECT point_id, session_id, make_timestamp(us) AS ts, heart_rate AS hr, expected_hr
FROM {SCORED_POINTS} WHERE us BETWEEN {NOW} - {300 * SECOND} AND {NOW}
"""

ACTIVE_SESSION_FEED = f"""
SELECT point_id, session_id, entry_no, make_timestamp(us) AS ts, latitude, longitude,
    distance AS dist, heart_rate AS hr, cadence AS cad
FROM {POINT_FEED}
WHERE session_id = (SELECT session_id FROM {SCORED_POINTS} ORDER BY arrival DESC, point_id DESC LIMIT 1)
"""

LIVE_DASHBOARD_JOB = f"""
SELECT session_id, make_timestamp(us) AS ts, latitude, longitude, distance, heart_rate, expected_hr,
    CASE WHEN flagged THEN 'AFFATICAMENTO' ELSE 'OK' END AS status, efficiency_factor, band AS efficiency_band
FROM (SELECT * FROM {SCORED_POINTS}
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY us DESC, point_id DESC) = 1)
LEFT JOIN (SELECT * FROM ({WINDOW_STATS}) WHERE efficiency_factor IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY window_start DESC) = 1) USING (session_id)
"""

SESSION_SUMMARY = summaries(POINTS)

SUMMARY_RECORD = summary_records_sql(POINTS)

SESSION_SUMMARY_MERGE = f"""
SELECT session_id, count(*) AS points_count, avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence,
    make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts,
    {heart_rate_band("avg_hr")} AS hr_band, {cadence_band("avg_cadence")} AS cadence_band
FROM {POINTS} WHERE session_id IS NOT NULL GROUP BY session_id
"""

HISTORY_FILTER = f"""
SELECT * FROM ({SESSION_SUMMARY}) WHERE epoch_us(last_ts) BETWEEN {NOW} - {30 * DAY} AND {NOW}
"""

_BUCKET = floor_to("epoch_us(last_ts)", 30 * DAY)

HISTORY_BUCKETS = f"""
WITH sessions AS (SELECT *, {_BUCKET} AS bucket FROM ({SESSION_SUMMARY}))
SELECT make_timestamp(bucket) AS bucket_start, count(session_id) AS sessions,
    avg(avg_hr) AS mean_hr, avg(avg_cadence) AS mean_cadence
FROM (SELECT unnest(generate_series(min(bucket), max(bucket), {30 * DAY})) AS bucket FROM sessions)
LEFT JOIN sessions USING (bucket) GROUP BY bucket
"""

HISTORY_DASHBOARD_JOB = f"""
WITH ranged AS (
    SELECT 'all' AS time_range, * FROM ({SESSION_SUMMARY}) WHERE last_ts IS NOT NULL
    UNION ALL SELECT 'last_30_days', * FROM ({HISTORY_FILTER})),
buckets AS (
    SELECT time_range, measure, count(mean) AS sessions, avg(mean) AS mean
    FROM (SELECT *, unnest(['avg_hr', 'avg_cadence']) AS measure, unnest([avg_hr, avg_cadence]) AS mean
        FROM ranged)
    GROUP BY time_range, measure, {_BUCKET})
SELECT time_range, measure, coalesce(sum(sessions), 0)::BIGINT AS sessions, count(mean) AS buckets,
    avg(mean) AS headline,
    CASE measure WHEN 'avg_hr' THEN {heart_rate_band("headline")} ELSE {cadence_band("headline")} END AS band
FROM (VALUES ('all', 'avg_hr'), ('all', 'avg_cadence'), ('last_30_days', 'avg_hr'),
    ('last_30_days', 'avg_cadence')) shown(time_range, measure)
LEFT JOIN buckets USING (time_range, measure) GROUP BY time_range, measure
"""

_SINCE, _UNTIL = (
    f"epoch_us(TIMESTAMP '{day}')" for day in ("2025-01-01", "2025-04-01")
)

HISTORY_SELECTION_JOB = f"""
WITH chosen AS (
    SELECT *, {_BUCKET} AS bucket FROM ({SESSION_SUMMARY}) WHERE epoch_us(last_ts) BETWEEN {_SINCE} AND {_UNTIL}),
shown AS (
    SELECT *, unnest(generate_series({floor_to(_SINCE, 30 * DAY)}, {_UNTIL}, {30 * DAY})) AS bucket
    FROM (SELECT 'session' AS scope, session_id FROM chosen UNION ALL SELECT 'all', NULL)),
trend AS (
    SELECT scope, s.session_id, make_timestamp(s.bucket) AS bucket_start, count(c.session_id) AS sessions,
        avg(avg_hr) AS mean_hr, avg(avg_cadence) AS mean_cadence
    FROM shown s LEFT JOIN chosen c ON c.bucket = s.bucket AND (scope = 'all' OR c.session_id = s.session_id)
    GROUP BY ALL)
SELECT *, {heart_rate_band("round(headline_hr, 9)")} AS hr_band,
    {cadence_band("round(headline_cadence, 9)")} AS cadence_band
FROM (
    SELECT *, avg(mean_hr) OVER choice AS headline_hr, avg(mean_cadence) OVER choice AS headline_cadence
    FROM trend WINDOW choice AS (PARTITION BY scope, session_id))
"""

SESSION_TERMS = """
SELECT session_id, (row_number() OVER (ORDER BY session_id))::INT AS list_no
FROM (SELECT DISTINCT session_id FROM run_points WHERE session_id IS NOT NULL) QUALIFY list_no <= 1000
"""

PLACE_MONTH_TOTALS = f"""
SELECT coalesce(nullif(regexp_extract(session_id, '(?s)^corsa_(.+)_[0-9]+$', 1), ''), 'sconosciuta') AS place,
    date_trunc('month', {date_of("us")})::DATE AS month_start, count(*) AS sessions,
    sum(points)::BIGINT AS points, sum(km) AS km, avg(avg_hr) AS mean_hr
FROM (
    SELECT session_id, min(us) AS us, count(*) AS points, coalesce(max(distance), 0) / 1000 AS km,
        avg(heart_rate) AS avg_hr
    FROM {SESSION_POINTS} GROUP BY session_id)
GROUP BY place, month_start
"""
