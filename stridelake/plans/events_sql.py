"""DuckDB SQL equivalents of the `events` plans."""

from stridelake.plans.inputs_sql import (
    COMPLETE_POINTS,
    FILLED_COLUMNS,
    IS_COMPLETE,
    POINT_FIELDS,
    POINTS,
    READINGS,
)


def json_object(expr: str) -> str:
    """Build SQL yielding `expr` if it is one valid JSON object, else NULL. Rejects NaN and `,}`, which DuckDB allows."""
    without_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\s*[{{]')
        AND NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]') THEN {expr} END"""


def _json_string(field: str) -> str:
    return f"CASE WHEN json_type(j, '{field}') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN j ->> '{field}' END"


def _json_double(field: str) -> str:
    value = f"TRY_CAST(j ->> '{field}' AS DOUBLE)"
    return f"CASE WHEN json_type(j, '{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {value} END"


def _json_integer(field: str) -> str:
    return f"CASE WHEN json_type(j, '{field}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '{field}' AS INT) END"


def _coerce_double(*fields: str) -> str:
    raw_value = "coalesce(" + ", ".join(f"j ->> '{field}'" for field in fields) + ")"
    return rf"""CASE WHEN regexp_full_match({raw_value}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({raw_value} AS DOUBLE)) THEN TRY_CAST({raw_value} AS DOUBLE) END"""


def _coerce_integer(*fields: str) -> str:
    return f"TRY_CAST(trunc({_coerce_double(*fields)}) AS INT)"


WIRE_EVENTS = f"""(
    SELECT *, j ->> 'stream_type' AS stream_type, {_json_string("session_id")} AS session_id
    FROM (SELECT event_id, make_timestamp(epoch_us(received_at)) AS received_at, {json_object("body")} AS j
        FROM wire_events))"""

_NORMALIZED_POINT = f"""{_coerce_double("lat", "latitude")} AS latitude,
    {_coerce_double("lon", "longitude")} AS longitude, {_coerce_double("ele", "elevation")} AS elevation,
    coalesce({_json_string("time")}, {_json_string("timestamp")}) AS timestamp, {_json_string("session_id")} AS session_id,
    {_json_string("ingestion_timestamp")} AS ingestion_timestamp, {_coerce_integer("hr", "heart_rate")} AS heart_rate,
    {_coerce_integer("cad", "cadence")} AS cadence, {_coerce_double("dist", "distance")} AS distance"""

NORMALIZE_POINTS = f"SELECT event_id, received_at, {_NORMALIZED_POINT} FROM {WIRE_EVENTS} WHERE stream_type = 'run'"

NORMALIZE_WEATHER = f"""
SELECT event_id, received_at, session_id, coalesce({_json_string("time")}, {_json_string("timestamp")}) AS timestamp,
    {_coerce_double("temp", "temperature")} AS temperature, {_coerce_double("hum", "humidity")} AS humidity
FROM {WIRE_EVENTS} WHERE stream_type = 'weather'
"""

NORMALIZE_AIR = f"""
SELECT event_id, received_at, session_id, {_json_string("time")} AS time, {_coerce_integer("aqi")} AS aqi
FROM {WIRE_EVENTS} WHERE stream_type = 'airquality'
"""

ROUTE_EVENTS = f"""
SELECT event_id, CASE stream_type WHEN 'weather' THEN 'weatherdata' WHEN 'airquality' THEN 'airquality'
    ELSE 'running-live-data' END AS topic
FROM {WIRE_EVENTS}
"""

EVENT_ROUTING_JOB = f"""
SELECT event_id, topic, e.session_id, coalesce(p.timestamp, w.timestamp) AS timestamp, a.time,
    latitude, longitude, elevation, heart_rate, cadence, distance, temperature, humidity, aqi
FROM ({ROUTE_EVENTS}) JOIN {WIRE_EVENTS} e USING (event_id)
LEFT JOIN ({NORMALIZE_POINTS}) p USING (event_id)
LEFT JOIN ({NORMALIZE_WEATHER}) w USING (event_id)
LEFT JOIN ({NORMALIZE_AIR}) a USING (event_id)
"""

_MESSAGES = f"""(
    SELECT message_id, topic, {json_object("body")} AS j
    FROM (SELECT *, try(decode(value)) AS body FROM topic_messages))"""

DECODE_EVENTS = f"""
WITH messages AS {_MESSAGES}
SELECT message_id, topic, {_json_double("latitude")} AS latitude, {_json_double("longitude")} AS longitude,
    {_json_double("elevation")} AS elevation, {_json_string("timestamp")} AS timestamp, {_json_string("session_id")} AS session_id,
    {_json_string("ingestion_timestamp")} AS ingestion_timestamp, {_json_integer("heart_rate")} AS heart_rate,
    {_json_integer("cadence")} AS cadence, {_json_double("distance")} AS distance
FROM messages WHERE topic = 'running-live-data'
UNION ALL BY NAME
SELECT message_id, topic, {_json_string("session_id")} AS session_id, {_json_string("timestamp")} AS timestamp,
    {_json_double("temperature")} AS temperature, {_json_double("humidity")} AS humidity
FROM messages WHERE topic = 'weatherdata'
UNION ALL BY NAME
SELECT message_id, topic, {_json_string("session_id")} AS session_id, {_json_string("time")} AS timestamp,
    {_json_integer("aqi")} AS aqi
FROM messages WHERE topic = 'airquality'
UNION ALL BY NAME
SELECT message_id, topic FROM messages WHERE topic NOT IN ('running-live-data', 'weatherdata', 'airquality')
"""

MESSAGE_REPAIR_JOB = f"""
WITH rejected AS (SELECT message_id FROM ({DECODE_EVENTS}) WHERE topic = 'running-live-data' AND NOT {IS_COMPLETE}),
repaired AS (SELECT * FROM (SELECT message_id, {_NORMALIZED_POINT} FROM {_MESSAGES}) WHERE {IS_COMPLETE})
SELECT message_id, if(heart_rate IS NULL, 'quarantined', 'repaired') AS outcome, {POINT_FIELDS}
FROM rejected LEFT JOIN repaired USING (message_id)
"""

DROP_INCOMPLETE = f"SELECT point_id, {POINT_FIELDS} FROM run_points WHERE {IS_COMPLETE}"

FILL_POINT_DEFAULTS = (
    f"SELECT point_id, {POINT_FIELDS} FROM (SELECT {FILLED_COLUMNS} FROM run_points)"
)

CLEAN_POINTS = f"SELECT point_id, {POINT_FIELDS} FROM {COMPLETE_POINTS}"

MERGE_EVENTS = f"""
SELECT stream_type, source_id, session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY us NULLS LAST,
        list_position(['weather', 'airquality', 'run'], stream_type), source_id) AS event_no,
    make_timestamp(us) AS ts, latitude, longitude, elevation, heart_rate, cadence, distance,
    temperature, humidity, aqi
FROM (
    SELECT *, 'run' AS stream_type, point_id AS source_id FROM {POINTS}
    UNION ALL BY NAME
    SELECT *, reading_id AS source_id FROM {READINGS})
"""
