"""Event ingestion: normalising, routing, decoding, cleaning and merging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stridelake import rules
from stridelake.operators import points
from stridelake.operators.decoding import decode_messages, decode_topics
from stridelake.operators.events import build_event_log
from stridelake.operators.routing import (
    normalize_events,
    extract_passthrough_fields,
    extract_routed_fields,
    to_messages,
)
from stridelake.plans import inputs
from stridelake.schemas import POINT
from stridelake.sources.tables import read_table, stream_table
from stridelake.sources.topics import FolderTopics
from stridelake.streaming.repair import quarantine, run_repair
from stridelake.streaming.routing import start_routing
from stridelake.streaming.runtime import Deployment, run


def _run_routing(spark: SparkSession, folder: str) -> DataFrame:
    deployment = Deployment.one_off(spark, "routing")
    topics = FolderTopics(f"{deployment.output}/topics")
    run(start_routing(stream_table(spark, folder, "wire_events"), topics, deployment))
    return topics.read(spark)


def normalize_points(spark: SparkSession, folder: str) -> DataFrame:
    """Map point events to canonical field names and cast numeric values."""
    return normalize_events(read_table(spark, folder, "wire_events"), rules.POINT_EVENT)


def normalize_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Map weather events to canonical field names and cast numeric values."""
    return normalize_events(
        read_table(spark, folder, "wire_events"), rules.WEATHER_EVENT
    )


def normalize_air(spark: SparkSession, folder: str) -> DataFrame:
    """Return air quality events with the AQI truncated to an integer."""
    return normalize_events(read_table(spark, folder, "wire_events"), rules.AIR_EVENT)


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the destination topic for each raw event."""
    messages = to_messages(read_table(spark, folder, "wire_events"))
    return messages.select(col("message_id").alias("event_id"), "topic")


def event_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw events to the three topics and return the fields published for each event.

    No events are dropped: events of an unknown type and payloads that are not JSON objects are forwarded to the
    point topic unchanged.
    """
    return extract_routed_fields(_run_routing(spark, folder))


def routed_other_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Route raw events and return the passthrough fields, which are neither renamed nor cast.

    Producers add custom fields, such as a device or lap. Their names, types and values are preserved for consumers.
    """
    return extract_passthrough_fields(_run_routing(spark, folder))


def message_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and republish point messages rejected by live scoring, and quarantine unrecoverable ones.

    Field aliases and numeric strings can be repaired; missing values are never imputed. Returns one row per
    rejected message, with the republished point if it was repaired.
    """
    deployment = Deployment.one_off(spark, "repair")
    output_topics = FolderTopics(f"{deployment.output}/topics")
    run_repair(stream_table(spark, folder, "topic_messages"), output_topics, deployment)
    repaired = decode_topics(output_topics.read(spark), rules.POINT_TOPIC).withColumn(
        "outcome", lit("repaired")
    )
    quarantined = (
        quarantine(spark, deployment.output)
        .read()
        .withColumn("outcome", lit("quarantined"))
    )
    return repaired.unionByName(quarantined, allowMissingColumns=True).select(
        "message_id", "outcome", *POINT
    )


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decode binary topic messages into typed point, weather and air columns. Malformed input yields nulls.

    One row per message. Type coercion happens upstream in routing, so numeric strings decode to null here.
    """
    return decode_messages(read_table(spark, folder, "topic_messages")).drop(
        "received_at", "stream_type"
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop points with a null heart rate, position or timestamp string."""
    return points.drop_incomplete(inputs.points(spark, folder)).drop("received_at")


def fill_point_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return all points with null cadence, elevation and distance filled with 0."""
    return points.fill_defaults(inputs.points(spark, folder)).drop("received_at")


def clean_points(spark: SparkSession, folder: str) -> DataFrame:
    """Drop points that cannot be scored and fill optional measures with defaults.

    Only nulls in required fields reject a point. Duplicates, unparseable timestamps, (0, 0) coordinates and a
    heart rate of 0 are all retained.
    """
    return points.clean(inputs.points(spark, folder)).drop("received_at")


def merge_events(spark: SparkSession, folder: str) -> DataFrame:
    """Union points, weather readings and air readings into one ordered event log per session.

    Events are numbered in replay order: by event time, with readings before points when timestamps are
    equal.
    """
    table_names = ("run_points", "weather_readings", "air_readings")
    return build_event_log(*(read_table(spark, folder, name) for name in table_names))
