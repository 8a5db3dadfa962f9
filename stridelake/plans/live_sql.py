"""DuckDB SQL equivalents of the `live` plans that do not depend on a model or on timing."""

from stridelake.plans.dashboards_sql import POINT_FEED, summary_records_sql
from stridelake.plans.efficiency_sql import sliding_windows_sql
from stridelake.plans.events_sql import DECODE_EVENTS
from stridelake.plans.fatigue_sql import CRITICAL_ALERTS, FALLBACK_SCORES
from stridelake.plans.inputs_sql import (
    FILLED_COLUMNS,
    HOUR,
    IS_COMPLETE,
    POINT_FIELDS,
    READINGS,
    SCORED_POINTS,
    SECOND,
    SESSION_POINTS,
    last_values,
    micros,
)

_MESSAGES = f"""(
    SELECT decoded.*, epoch_us(received_at) AS arrival, {micros("timestamp")} AS us
    FROM ({DECODE_EVENTS}) decoded JOIN topic_messages USING (message_id))"""
_READING_MESSAGES = (
    f"(SELECT * FROM {_MESSAGES} WHERE topic IN ('weatherdata', 'airquality'))"
)
_POINT_MESSAGES = f"(SELECT * FROM {_MESSAGES} WHERE topic = 'running-live-data')"
SESSION_MESSAGES = (
    f"(SELECT * FROM {_POINT_MESSAGES} WHERE session_id IS NOT NULL AND us IS NOT NULL)"
)

ENVIRONMENT_CACHE_JOB = f"""
WITH r AS (SELECT * FROM {_READING_MESSAGES})
SELECT 'session' AS scope, session_id, {last_values("arrival, message_id")}
FROM r WHERE session_id IS NOT NULL GROUP BY session_id
UNION ALL
SELECT 'all', NULL, {last_values("arrival, message_id")} FROM r
"""

LIVE_SCORING_WITHOUT_MODEL = f"""
WITH points AS (SELECT {FILLED_COLUMNS} FROM {_POINT_MESSAGES} WHERE {IS_COMPLETE})
SELECT message_id, {POINT_FIELDS}, c.temperature, c.humidity, c.aqi, {FALLBACK_SCORES}
FROM points JOIN (
    SELECT p.message_id, {last_values("r.arrival, r.message_id")}
    FROM points p LEFT JOIN {_READING_MESSAGES} r
        ON r.session_id = p.session_id AND (r.arrival, r.message_id) < (p.arrival, p.message_id)
    GROUP BY p.message_id) c USING (message_id)
"""

LIVE_EFFICIENCY_JOB = (
    f"SELECT * EXCLUDE (points) FROM ({sliding_windows_sql(SESSION_MESSAGES)})"
)

SESSION_SUMMARY_JOB = summary_records_sql(_POINT_MESSAGES)

FATIGUE_ALERT_JOB = CRITICAL_ALERTS

STREAM_STATUS_CHANGES = f"""
WITH fresh AS (
    SELECT * FROM {SCORED_POINTS}
    QUALIFY (us <= max(us) OVER (PARTITION BY session_id ORDER BY arrival, point_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE),
flips AS (
    SELECT * FROM fresh QUALIFY flagged <> lag(flagged, 1, false) OVER (PARTITION BY session_id ORDER BY us))
SELECT point_id, session_id, row_number() OVER (PARTITION BY session_id ORDER BY us) AS change_no,
    make_timestamp(us) AS ts, CASE WHEN flagged THEN 'AFFATICAMENTO' ELSE 'OK' END AS status
FROM flips
"""

TRACKING_FEED = f"""
SELECT point_id, session_id, entry_no, latitude, longitude, distance AS dist, timestamp FROM {POINT_FEED}
"""

STREAM_ENRICH_ASOF = f"""
SELECT point_id, p.session_id, make_timestamp(p.us) AS ts, {last_values("r.us, r.arrival, r.reading_id")}
FROM {SCORED_POINTS} p
LEFT JOIN {READINGS} r ON r.session_id = p.session_id AND r.us > p.us - {HOUR} AND r.us <= p.us
GROUP BY point_id, p.session_id, p.us
"""

STREAM_DROP_RESENT_POINTS = f"""
SELECT point_id, make_timestamp(epoch_us(p.received_at)) AS received_at, {POINT_FIELDS} FROM run_points p
QUALIFY row_number() OVER (PARTITION BY {POINT_FIELDS} ORDER BY p.received_at, point_id) = 1
"""

STREAM_RUN_SEGMENTS = f"""
WITH steps AS (
    SELECT *, us - lag(us) OVER (PARTITION BY session_id ORDER BY us, point_id) AS step FROM {SESSION_POINTS})
SELECT session_id, make_timestamp(min(us)) AS start_ts, make_timestamp(max(us)) AS end_ts, count(*) AS points,
    avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence,
    CASE WHEN (SELECT max(us) FROM steps) - max(us) > {1800 * SECOND} THEN 'finished' ELSE 'running' END
        AS status
FROM (
    SELECT *, count(*) FILTER (step > {1800 * SECOND}) OVER (PARTITION BY session_id ORDER BY us) AS run_no
    FROM steps)
GROUP BY session_id, run_no
"""
