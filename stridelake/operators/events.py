"""Combine points, weather and air readings into one ordered event sequence per session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from stridelake import rules
from stridelake.functions.times import format_iso_timestamp
from stridelake.operators.hourly import reading_fields, with_hourly_conditions
from stridelake.operators.ordered import OrderedRows, running_count
from stridelake.operators.points import with_event_time
from stridelake.operators.recordings import explode_samples, split_by_hour
from stridelake.schemas import CHANNELS, CONDITIONS

WIRE_EVENT_SCHEMA = {
    "activity_id": "bigint",
    "event_no": "int",
    "session_id": "string",
    "stream_type": "string",
    "time": "string",
    "lat": "double",
    "lon": "double",
    "ele": "double",
    "hr": "int",
    "cad": "int",
    "dist": "double",
    "temperature": "double",
    "humidity": "double",
    "aqi": "double",
}

# For equal timestamps, readings sort before the point they apply to.
_EVENT_TYPE_ORDER = [rules.WEATHER_EVENT, rules.AIR_EVENT, rules.POINT_EVENT]
_POINT_MEASURES = (
    "latitude",
    "longitude",
    "elevation",
    "heart_rate",
    "cadence",
    "distance",
)


def build_recording_events(recordings: DataFrame, days: DataFrame) -> DataFrame:
    """Build wire events from recordings that have a `session_id`, numbered from 1 in sample order.

    Each hourly segment adds two readings, so event numbers can be derived from sample positions without a sort.
    """
    samples = explode_samples(
        with_hourly_conditions(split_by_hour(recordings, list(CHANNELS)), days)
    )
    sample_no = col("offset") + col("sample_no")
    cumulative_readings = when(
        sample_no >= col("change_no"), 2 * (col("stretch_no") + 1)
    ).otherwise(0)
    event_types = when(sample_no == col("change_no"), lit(_EVENT_TYPE_ORDER)).otherwise(
        lit([rules.POINT_EVENT])
    )

    stream_type = col("stream_type")
    offset_from_point = len(_EVENT_TYPE_ORDER) - array_position(
        lit(_EVENT_TYPE_ORDER), stream_type
    )
    return samples.withColumn("stream_type", explode(event_types)).select(
        "activity_id",
        (sample_no + 1 + cumulative_readings - offset_from_point)
        .cast("int")
        .alias("event_no"),
        "session_id",
        stream_type,
        format_iso_timestamp("ts").alias("time"),
        *(
            when(stream_type == rules.POINT_EVENT, col(name)).alias(
                rules.FIELD_ALIASES[name]
            )
            for name in _POINT_MEASURES
        ),
        *reading_fields(stream_type),
    )


def event_lines(events: DataFrame, now: Column) -> DataFrame:
    """Serialize each event to a JSON line in `body`, omitting nulls. Points get `now` as `ingestion_timestamp`."""
    ingestion_ts = when(
        col("stream_type") == rules.POINT_EVENT, format_iso_timestamp(now, digits=6)
    )
    return events.select(
        to_json(
            struct(*WIRE_EVENT_SCHEMA, ingestion_ts.alias("ingestion_timestamp"))
        ).alias("body")
    )


def build_event_log(points: DataFrame, weather: DataFrame, air: DataFrame) -> DataFrame:
    """Union the three tables and number each session's events by event time, with unparseable timestamps last."""

    def to_events(
        df: DataFrame, event_type: str, id_column: str, time_column: str
    ) -> DataFrame:
        type_columns = {
            "stream_type": lit(event_type),
            "kind_no": lit(_EVENT_TYPE_ORDER.index(event_type)),
        }
        return (
            with_event_time(df, time_column)
            .withColumnRenamed(id_column, "source_id")
            .withColumns(type_columns)
        )

    all_events = (
        to_events(points, rules.POINT_EVENT, "point_id", "timestamp")
        .unionByName(
            to_events(weather, rules.WEATHER_EVENT, "reading_id", "timestamp"),
            allowMissingColumns=True,
        )
        .unionByName(
            to_events(air, rules.AIR_EVENT, "reading_id", "time"),
            allowMissingColumns=True,
        )
        .withColumn("untimed", col("ts").isNull())
    )
    ordered = OrderedRows.of(
        all_events, ["session_id"], ["untimed", "ts", "kind_no", "source_id"]
    )
    return ordered.running(event_no=running_count()).rows.select(
        "stream_type",
        "source_id",
        "session_id",
        "event_no",
        "ts",
        *_POINT_MEASURES,
        *CONDITIONS,
    )
