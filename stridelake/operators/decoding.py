"""Decode binary topic messages into typed points and readings."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_validate_utf8, when

from stridelake import rules
from stridelake.functions.json_text import string_or_integer_field, with_parsed_object
from stridelake.functions.values import finite_or_null
from stridelake.operators.points import with_event_time
from stridelake.schemas import (
    CONDITIONS,
    POINT,
    READINGS,
    SEQUENCE_COLUMN,
    TOPIC_PAYLOADS,
)

VITALS = ("session_id", "timestamp", "heart_rate", "cadence")


def decode_messages(
    messages: DataFrame,
    topics: Sequence[str] = rules.TOPICS,
    only: Collection[str] | None = None,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Decode `value` into `stream_type`, the point fields and the conditions, parsing each message once.

    A column is null unless the message is a complete JSON object from one of `topics`, that topic's schema declares
    the field, and the value has the declared type. The `time` field of air readings is returned as `timestamp`.
    Spark cannot apply column pruning to this parse, so pass `only` when just some fields are needed.
    Additional message columns listed in `keep` are passed through.
    """
    payload_schema = {"stream_type": "string"}
    for topic in topics:
        payload_schema |= {
            name: dtype
            for name, dtype in TOPIC_PAYLOADS[topic].items()
            if only is None or name in only
        }
    body = try_validate_utf8(col("value").cast("string"))
    payload = col("payload")

    def extract_field(name: str, dtype: str) -> Column:
        if name not in payload_schema:
            return lit(None).cast(dtype)
        value = payload[name]
        if dtype == "string":
            value = string_or_integer_field(value, body, name)
        elif dtype == "double":
            value = finite_or_null(value)
        return when(
            col("topic").isin(
                [topic for topic in topics if name in TOPIC_PAYLOADS[topic]]
            ),
            value,
        )

    columns = {
        name: extract_field(name, dtype) for name, dtype in (POINT | CONDITIONS).items()
    }
    columns["timestamp"] = coalesce(
        columns["timestamp"], extract_field("time", "string")
    )
    return with_parsed_object(messages, "payload", body, payload_schema).select(
        "message_id",
        "received_at",
        "topic",
        *keep,
        "payload.stream_type",
        *(value.alias(name) for name, value in columns.items()),
    )


def decode_topics(
    messages: DataFrame,
    *topics: str,
    only: Collection[str] | None = None,
    keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Decode messages from the given topics, filtering out the rest before parsing."""
    return decode_messages(
        messages.where(col("topic").isin(*topics)), topics, only, keep
    )


def decode_arrivals(messages: DataFrame, *topics: str) -> DataFrame:
    """Decode the given topics, including `sequence`: the arrival-time tiebreaker, which defaults to the message id."""
    sequence = coalesce(
        *(name for name in (SEQUENCE_COLUMN, "message_id") if name in messages.columns)
    )
    return decode_topics(
        messages, *topics, keep=[sequence.alias(SEQUENCE_COLUMN)]
    ).drop("stream_type")


def extract_points(arrivals: DataFrame) -> DataFrame:
    """Return point messages in the points table schema plus `sequence`, using the message id as `point_id`."""
    points = arrivals.where(col("topic") == rules.POINT_TOPIC)
    return points.select(
        col("message_id").alias("point_id"), "received_at", SEQUENCE_COLUMN, *POINT
    )


def extract_readings(arrivals: DataFrame) -> DataFrame:
    """Return weather and air messages as readings. `reading_id` is only a tiebreaker, so it is set to `sequence`."""
    readings = arrivals.where(col("topic").isin(rules.WEATHER_TOPIC, rules.AIR_TOPIC))
    return (
        with_event_time(readings)
        .withColumnRenamed(SEQUENCE_COLUMN, "reading_id")
        .select(*READINGS)
    )


def decode_vitals(messages: DataFrame) -> DataFrame:
    """Decode only the point fields that windows and summaries need: session, timestamp, heart rate and cadence."""
    return decode_topics(messages, rules.POINT_TOPIC, only=VITALS).select(*VITALS)
