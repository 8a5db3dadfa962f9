"""Fatigue flags, alerts and reports. Points are scored by the elevation rule, so no model is needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridelake.functions.measures import fatigue_status
from stridelake.jobs.history import load_archive, backfill_by_month
from stridelake.jobs.upkeep import compact_history
from stridelake.operators import alerts
from stridelake.operators.environment import enrich_by_event_time
from stridelake.operators.fatigue import (
    ELEVATION_RULE,
    NO_MODEL,
    aggregate_by_conditions,
    find_episodes,
    build_session_report,
)
from stridelake.operators.points import clean, filter_timed
from stridelake.plans import inputs
from stridelake.schemas import SCORES
from stridelake.scratch import new_scratch_path
from stridelake.sources.history import HistoryTable


def _score_session_points(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.score_session_points(inputs.points(spark, folder))


def _score_timed_points(spark: SparkSession, folder: str) -> DataFrame:
    return ELEVATION_RULE.score(filter_timed(clean(inputs.points(spark, folder))))


def fatigue_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score all complete points, append them to a history table and return its contents.

    One row per point, with its delta from the expected heart rate, its margin to the threshold and its status.
    """
    output_path = new_scratch_path(spark, "history")
    load_archive(inputs.points(spark, folder), "archive", output_path, ELEVATION_RULE)
    status = fatigue_status(col("fatigue_alert")).alias("status")
    return (
        HistoryTable(spark, output_path)
        .read()
        .select("point_id", "session_id", "timestamp", "heart_rate", *SCORES, status)
    )


def history_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append points to a history table in monthly loads, then compact small files in each event date partition.

    Late-arriving points land in older partitions, which accumulate files across loads. Returns one row per date,
    with its point count and file counts before and after compaction. Points without a parseable timestamp have a
    null date.
    """
    output_path = new_scratch_path(spark, "history")
    backfill_by_month(inputs.points(spark, folder), output_path, ELEVATION_RULE)
    return compact_history(spark, output_path)


def fallback_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fallback scores assigned to complete points when no model is available."""
    return NO_MODEL.score(clean(inputs.points(spark, folder))).select(
        "point_id", "heart_rate", *SCORES
    )


def alert_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count flagged points per 15-second bucket across all sessions."""
    return alerts.flagged_histogram(_score_timed_points(spark, folder))


def critical_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the critical fatigue rule over the full history for each session.

    The rule is evaluated every 10 seconds. Returns one row per session and evaluation with more than eight flagged
    points in the 15-second lookback window.
    """
    return alerts.critical_alerts(_score_session_points(spark, folder))


def critical_alerts_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the critical fatigue rule over the full history, counting flagged points across all sessions.

    With multiple runners, an alert can fire even if no single session exceeds the threshold; `sessions` is the
    number of contributing sessions.
    """
    return alerts.global_alerts(_score_timed_points(spark, folder))


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive critical alerts into incidents, from firing to resolution.

    Each incident corresponds to one coach notification, regardless of how many evaluations it spans.
    """
    return alerts.incidents(_score_session_points(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flags and critical alerts that each candidate fatigue threshold would have raised.

    One row per threshold, for assessing the trade-off between missed fatigue and false alarms before changing it.
    """
    return alerts.sweep_thresholds(_score_session_points(spark, folder))


def fatigue_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each session's consecutive flagged points into fatigue episodes.

    An episode ends at an unflagged point or a gap longer than a minute. Every flagged point belongs to exactly
    one episode.
    """
    return find_episodes(_score_session_points(spark, folder))


def session_fatigue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report fatigue counts, onset and environmental conditions per session."""
    scored = _score_session_points(spark, folder)
    return build_session_report(
        scored, enrich_by_event_time(scored, inputs.load_readings(spark, folder))
    )


def weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate heart rate and fatigue by temperature and air quality bucket.

    One row per observed bucket pair. Buckets span 5 degrees and 20 AQI points and are labelled by their lower bound.
    """
    return aggregate_by_conditions(
        ELEVATION_RULE.score(inputs.load_enriched_points(spark, folder))
    )
