"""Schema definitions, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from stridelake import rules

Fields = Mapping[str, str]

POINT = {
    "latitude": "double",
    "longitude": "double",
    "elevation": "double",
    "timestamp": "string",
    "session_id": "string",
    "ingestion_timestamp": "string",
    "heart_rate": "int",
    "cadence": "int",
    "distance": "double",
}
WEATHER = {
    "session_id": "string",
    "timestamp": "string",
    "temperature": "double",
    "humidity": "double",
}
AIR = {"session_id": "string", "time": "string", "aqi": "int"}
TOPIC_PAYLOADS = {
    rules.POINT_TOPIC: POINT,
    rules.WEATHER_TOPIC: WEATHER,
    rules.AIR_TOPIC: AIR,
}

CONDITIONS = {"temperature": "double", "humidity": "double", "aqi": "int"}
SCORES = {
    "expected_hr": "double",
    "fatigue_threshold": "double",
    "fatigue_delta": "double",
    "fatigue_margin": "double",
    "fatigue_alert": "boolean",
    "fatigue_alert_value": "int",
}

# The element type of each recorded channel.
CHANNELS = {
    "time": "int",
    "latlng": "array<double>",
    "altitude": "double",
    "heartrate": "int",
    "cadence": "int",
    "distance": "double",
}

TABLES = {
    "activities": {
        "id": "bigint",
        "athlete_id": "bigint",
        "fetched_at": "timestamp",
        "name": "string",
        "distance": "double",
        "start_date": "string",
    },
    "activity_channels": {
        "activity_id": "bigint",
        **{
            name: f"struct<data: array<{element_type}>>"
            for name, element_type in CHANNELS.items()
        },
    },
    "weather_days": {
        "activity_id": "bigint",
        "date": "date",
        "hourly": "struct<temperature_2m: array<double>, relative_humidity_2m: array<double>>",
    },
    "air_days": {
        "activity_id": "bigint",
        "date": "date",
        "hourly": "struct<european_aqi: array<double>>",
    },
    "places": {"name": "string", "longitude": "double", "latitude": "double"},
    "place_counters": {"place": "string", "last_number": "bigint"},
    "wire_events": {"event_id": "bigint", "received_at": "timestamp", "body": "string"},
    "topic_messages": {
        "message_id": "bigint",
        "received_at": "timestamp",
        "topic": "string",
        "value": "binary",
    },
    "run_points": {"point_id": "bigint", "received_at": "timestamp", **POINT},
    "weather_readings": {"reading_id": "bigint", "received_at": "timestamp", **WEATHER},
    "air_readings": {"reading_id": "bigint", "received_at": "timestamp", **AIR},
    "historical_runs": {
        "row_id": "bigint",
        "cadence": "int",
        "elevation": "double",
        "distance": "double",
        **CONDITIONS,
        "heart_rate": "int",
    },
}

# Unified schema for weather and air quality readings; `ts` is the parsed event time.
READINGS = {
    "reading_id": "bigint",
    "received_at": "timestamp",
    "session_id": "string",
    "ts": "timestamp",
    **CONDITIONS,
}
TIMED_POINTS = {**TABLES["run_points"], "ts": "timestamp"}
SCORED_POINTS = {**TIMED_POINTS, **CONDITIONS, **SCORES}
# The scorer used for a stored point, and whether its conditions came from the context shared by all sessions.
PROVENANCE = {"scored_by": "string", "shared_conditions": "boolean"}
HISTORY = {**SCORED_POINTS, **PROVENANCE}

# Optional tie-breaker for events and messages with the same arrival time whose ids do not reflect their order.
SEQUENCE_COLUMN = "sequence"


def to_ddl(schema: Fields) -> str:
    """Convert a schema to the DDL string accepted by Spark readers and `from_json`."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
