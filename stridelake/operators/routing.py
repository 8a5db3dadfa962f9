"""Normalise raw request bodies into messages and route them to the point, weather and air quality topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    try_validate_utf8,
    when,
)

from stridelake import rules, schemas
from stridelake.functions.json_text import (
    parse_converting,
    replace_fields,
    string_or_integer_field,
    top_level_fields,
)
from stridelake.functions.values import evaluate_once, finite_or_null
from stridelake.operators.decoding import decode_messages
from stridelake.operators.points import is_complete

_EVENT_SCHEMAS = {
    rules.POINT_EVENT: schemas.POINT,
    rules.WEATHER_EVENT: schemas.WEATHER,
    rules.AIR_EVENT: schemas.AIR,
}
# The fields that routing renames or casts for each event type. All other fields pass through unchanged.
_REWRITTEN_FIELDS = {
    event_type: [
        name
        for name, dtype in fields.items()
        if name in rules.FIELD_ALIASES or dtype != "string"
    ]
    for event_type, fields in _EVENT_SCHEMAS.items()
}


def get_topic(stream_type: Column) -> Column:
    """Map weather and air quality events to their own topics, and all other types, even unknown, to the point topic."""
    return (
        when(stream_type == rules.WEATHER_EVENT, rules.WEATHER_TOPIC)
        .when(stream_type == rules.AIR_EVENT, rules.AIR_TOPIC)
        .otherwise(rules.POINT_TOPIC)
    )


def _get_field_aliases(name: str) -> list[str]:
    """Return the accepted input names for a field, highest precedence first."""
    return [rules.FIELD_ALIASES[name], name] if name in rules.FIELD_ALIASES else [name]


def _with_raw_fields(events: DataFrame) -> DataFrame:
    raw_schema = {"stream_type": "string"}
    for name, dtype in (schemas.POINT | schemas.CONDITIONS).items():
        raw_schema |= dict.fromkeys(
            _get_field_aliases(name), "string" if dtype == "string" else "double"
        )
    return events.withColumn(
        "sent", evaluate_once(parse_converting(col("body"), raw_schema))
    )


def _normalize_fields(fields: schemas.Fields) -> list[Column]:
    """Apply canonical names and declared types. Integer casts truncate; invalid or overflowing values become null."""

    def normalize_field(name: str, dtype: str) -> Column:
        raw = {alias: col("sent")[alias] for alias in _get_field_aliases(name)}
        if dtype == "string":
            return coalesce(
                *(
                    string_or_integer_field(text, col("body"), alias)
                    for alias, text in raw.items()
                )
            )
        number = coalesce(*raw.values())
        return finite_or_null(number) if dtype == "double" else number.try_cast(dtype)

    return [normalize_field(name, dtype).alias(name) for name, dtype in fields.items()]


def normalize_events(events: DataFrame, stream_type: str) -> DataFrame:
    """Parse the events of one known stream type into typed columns."""
    matching_events = _with_raw_fields(events).where(
        col("sent.stream_type") == stream_type
    )
    return matching_events.select(
        "event_id", "received_at", *_normalize_fields(_EVENT_SCHEMAS[stream_type])
    )


def _get_rewritten_aliases(event_type: str) -> list[str]:
    return [
        alias
        for name in _REWRITTEN_FIELDS[event_type]
        for alias in _get_field_aliases(name)
    ]


def _rewrite_body(event_type: str) -> Column:
    """Serialise the event type's normalised columns to JSON, followed by the remaining fields of the body."""
    return replace_fields(
        col("body"),
        _get_rewritten_aliases(event_type),
        struct(*_REWRITTEN_FIELDS[event_type]),
    )


def to_messages(events: DataFrame) -> DataFrame:
    """Build one topic message per event. Known types are normalised, keeping extra fields; others pass through."""
    arrival_cols = [
        name
        for name in ("received_at", schemas.SEQUENCE_COLUMN)
        if name in events.columns
    ]
    typed_cols = _normalize_fields(schemas.POINT | schemas.CONDITIONS)
    normalized = _with_raw_fields(events).select(
        "event_id", *arrival_cols, "body", "sent.stream_type", *typed_cols
    )
    stream_type = col("stream_type")
    value = col("body")
    for event_type in _EVENT_SCHEMAS:
        value = when(stream_type == event_type, _rewrite_body(event_type)).otherwise(
            value
        )
    return normalized.select(
        col("event_id").alias("message_id"),
        *arrival_cols,
        get_topic(stream_type).alias("topic"),
        value.cast("binary").alias("value"),
    )


def with_repaired_value(messages: DataFrame) -> DataFrame:
    """Add `repaired`: the value normalised as a point regardless of stream type, or null if still incomplete."""
    parsed = _with_raw_fields(
        messages.withColumn("body", try_validate_utf8(col("value").cast("string")))
    )
    points = parsed.select(
        "*",
        *_normalize_fields(
            {name: schemas.POINT[name] for name in _REWRITTEN_FIELDS[rules.POINT_EVENT]}
        ),
    )
    repaired = when(is_complete(), _rewrite_body(rules.POINT_EVENT).cast("binary"))
    return points.select(*messages.columns, evaluate_once(repaired).alias("repaired"))


def extract_passthrough_fields(messages: DataFrame) -> DataFrame:
    """Return one row for each top-level field of a routed message that routing neither renames nor casts."""
    fields = col("fields")
    stream_type = get(
        F.filter(fields, lambda field: field["field_name"] == "stream_type"), 0
    )["text_value"]
    rewritten_names = coalesce(
        *(
            when(stream_type == event_type, lit(_get_rewritten_aliases(event_type)))
            for event_type in _EVENT_SCHEMAS
        ),
        array(),
    )
    return (
        messages.withColumn(
            "fields", evaluate_once(top_level_fields(col("value").cast("string")))
        )
        .withColumn("touched", evaluate_once(rewritten_names))
        .select(col("message_id").alias("event_id"), "topic", "touched", inline(fields))
        .where(~array_contains("touched", col("field_name")))
        .drop("touched")
    )


def extract_routed_fields(messages: DataFrame) -> DataFrame:
    """Return each message's topic and normalised fields. For unknown event types, only `session_id` is extracted."""
    stream_type = col("stream_type")
    is_air_event = stream_type == rules.AIR_EVENT
    is_known_type = stream_type.isin(*_EVENT_SCHEMAS)
    numeric_cols = [
        name
        for name, dtype in (schemas.POINT | schemas.CONDITIONS).items()
        if dtype != "string"
    ]
    return decode_messages(messages).select(
        col("message_id").alias("event_id"),
        "topic",
        "session_id",
        when(is_known_type & ~is_air_event, col("timestamp")).alias("timestamp"),
        when(is_air_event, col("timestamp")).alias("time"),
        *(when(is_known_type, col(name)).alias(name) for name in numeric_cols),
    )
