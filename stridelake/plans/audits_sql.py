"""DuckDB reference queries for the `audits` plans that produce exact results."""

from stridelake.plans.events_sql import DECODE_EVENTS, WIRE_EVENTS
from stridelake.plans.inputs_sql import (
    COMPLETE_POINTS,
    HOUR,
    IS_COMPLETE,
    POINT_FIELDS,
    POINTS,
    READINGS,
    SECOND,
    SESSION_POINTS,
    date_of,
)
from stridelake.schemas import CONDITIONS

POINT_QUALITY_REPORT = f"""
SELECT {date_of("arrival")} AS arrival_date, count(*) AS points,
    count(*) FILTER (NOT {IS_COMPLETE}) AS dropped,
    count(*) FILTER ({IS_COMPLETE} AND (cadence IS NULL OR elevation IS NULL OR distance IS NULL)) AS filled,
    count(*) FILTER (session_id IS NULL) AS no_session,
    count(*) FILTER (timestamp IS NOT NULL AND us IS NULL) AS bad_time,
    count(*) FILTER (latitude = 0 AND longitude = 0) AS no_fix,
    count(*) FILTER (heart_rate = 0) AS zero_hr, count(*) FILTER (copy_no > 1) AS resent
FROM (
    SELECT *, row_number() OVER (PARTITION BY {POINT_FIELDS} ORDER BY arrival, point_id) AS copy_no
    FROM {POINTS})
GROUP BY ALL
"""

REJECTED_MESSAGES = f"""
SELECT message_id, make_timestamp(epoch_us(m.received_at)) AS received_at, topic, session_id,
    CASE WHEN topic NOT IN ('running-live-data', 'weatherdata', 'airquality') THEN 'unknown_topic'
        WHEN coalesce(session_id, timestamp, ingestion_timestamp) IS NULL AND coalesce(latitude, longitude,
            elevation, heart_rate, cadence, distance, temperature, humidity, aqi) IS NULL THEN 'unreadable'
        WHEN topic <> 'running-live-data' THEN CASE WHEN coalesce(temperature, humidity, aqi) IS NULL THEN 'no_reading'
            WHEN session_id IS NULL THEN 'no_session' END
        WHEN heart_rate IS NULL THEN 'no_heart_rate' WHEN latitude IS NULL THEN 'no_latitude'
        WHEN longitude IS NULL THEN 'no_longitude' WHEN timestamp IS NULL THEN 'no_timestamp' END AS reason
FROM ({DECODE_EVENTS}) JOIN topic_messages m USING (message_id, topic) WHERE reason IS NOT NULL
"""


def _reading_ages_sql(matched_by: str, ts_col: str) -> str:
    age_exprs = ", ".join(
        f"p.{ts_col} - max(r.{ts_col}) FILTER ({name} IS NOT NULL)"
        for name in CONDITIONS
    )
    return f"""
    SELECT p.us, '{matched_by}' AS matched_by, unnest({list(CONDITIONS)}) AS condition, unnest([{age_exprs}]) AS age
    FROM {COMPLETE_POINTS} p LEFT JOIN {READINGS} r ON r.session_id = p.session_id AND r.{ts_col} <= p.{ts_col}
    GROUP BY point_id, p.us, p.arrival"""


READING_COVERAGE = f"""
SELECT {date_of("us")} AS event_date, matched_by, condition, count(*) AS points,
    count(*) FILTER (age IS NULL) AS defaulted, count(*) FILTER (age >= {HOUR}) AS stale
FROM ({_reading_ages_sql("arrival", "arrival")} UNION ALL {_reading_ages_sql("event_time", "us")}) GROUP BY ALL
"""

WIRE_FIELD_AUDIT = f"""
WITH events AS (SELECT * FROM {WIRE_EVENTS})
SELECT kind, field_name, json_type, count(*) AS events, min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM (
    SELECT received_at,
        CASE WHEN stream_type IN ('run', 'weather', 'airquality') THEN stream_type ELSE 'other' END AS kind,
        field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type
    FROM events, json_each(j) AS field
    QUALIFY row_number() OVER (PARTITION BY event_id, field.key ORDER BY field.id DESC) = 1
    UNION ALL
    SELECT received_at, 'unparsable', '', 'none' FROM events WHERE j IS NULL)
GROUP BY ALL
"""

LATE_ARRIVAL_AUDIT = f"""
SELECT session_id, count(*) AS points, count(*) FILTER (own_lag > 0) AS out_of_order,
    count(*) FILTER (own_lag > {30 * SECOND}) AS late_in_session,
    count(*) FILTER (any_lag > {30 * SECOND}) AS late_overall, max(own_lag) / {SECOND} AS max_lag_seconds
FROM (
    SELECT session_id, max(us) OVER (PARTITION BY session_id ORDER BY arrival, point_id) - us AS own_lag,
        max(us) OVER (ORDER BY arrival, point_id) - us AS any_lag
    FROM {SESSION_POINTS})
GROUP BY session_id
"""
