"""Data audits: point quality, sensor faults, field usage, late arrivals and active sessions."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators.audits import (
    arrival_lags,
    field_usage,
    point_quality,
    find_invalid_messages,
)
from stridelake.operators.decoding import decode_messages
from stridelake.operators.environment import compute_daily_coverage
from stridelake.operators.points import (
    clean,
    filter_session_points,
    filter_timed,
    with_event_time,
)
from stridelake.operators.sensors import count_faults, find_reused_ids
from stridelake.operators.sketches import (
    estimate_active_sessions,
    estimate_ingestion_lag_percentiles,
)
from stridelake.plans import inputs
from stridelake.sources.tables import read_table


def point_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points that cleaning drops, fills or keeps despite quality issues, per arrival date.

    The categories overlap. A duplicate counts as resent on its own arrival date.
    """
    return point_quality(inputs.points(spark, folder))


def sensor_fault_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each session's impossible heart rates, positions and distances, which can cause false alerts.

    A spike counts once. Sessions that contain multiple runs are flagged, and their jump and drop counts are null.
    """
    return count_faults(filter_session_points(inputs.points(spark, folder)))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic messages that live scoring silently skips, each with its rejection reason."""
    return find_invalid_messages(
        decode_messages(read_table(spark, folder, "topic_messages"))
    )


def reading_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points scored with a default or stale reading, per day and condition.

    Counts are reported for readings matched by arrival time (live scoring) and by event time (backfill).
    """
    return compute_daily_coverage(
        with_event_time(clean(inputs.points(spark, folder))),
        inputs.load_readings(spark, folder),
    )


def reused_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find session ids used for multiple runs, as happens when a producer's counter is reset.

    Reuse is detected by a distance reset after a pause, or by simultaneous GPS fixes at distant locations.
    """
    return find_reused_ids(filter_session_points(inputs.points(spark, folder)))


def wire_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, since the collector does not enforce a schema.

    Returns one row per event type, top-level field and JSON type. The first and last arrival times show when
    a producer's schema changed.
    """
    return field_usage(read_table(spark, folder, "wire_events"))


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far out of order points arrive, to evaluate the allowed lateness of the live windows.

    Returns one row per session. Lag is measured against earlier arrivals both within the session and across
    all sessions, since they share one watermark.
    """
    return arrival_lags(filter_session_points(inputs.points(spark, folder)))


def approx_ingestion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily percentiles of the lag between when a point is recorded and when it is sent.

    A negative lag means the producer's clock is behind. A very long lag indicates a replay of an old run.
    """
    return estimate_ingestion_lag_percentiles(
        filter_timed(inputs.points(spark, folder))
    )


def approx_active_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct sessions per day and over the trailing 30 days."""
    return estimate_active_sessions(filter_session_points(inputs.points(spark, folder)))
