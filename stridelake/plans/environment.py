"""Enrich points with weather and air quality readings using different join strategies."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.jobs.history import backfill, load_archive
from stridelake.operators.environment import (
    get_current_conditions,
    enrich_from_shared_cache,
    enrich_with_shared_conditions,
    fill_condition_defaults,
    get_latest_conditions,
)
from stridelake.operators.fatigue import NO_MODEL
from stridelake.operators.points import clean
from stridelake.plans import inputs
from stridelake.schemas import CONDITIONS
from stridelake.scratch import new_scratch_path


def fill_context_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill each reading's missing condition values with defaults."""
    return fill_condition_defaults(inputs.load_readings(spark, folder))


def latest_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's latest temperature, humidity and air quality by event time.

    Each value comes with the time at which it was read; that time is null where the default stands in.
    """
    return get_latest_conditions(inputs.load_readings(spark, folder))


def enrich_current(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich all complete points with the same current conditions. Suitable for a single runner."""
    conditions = get_current_conditions(inputs.load_readings(spark, folder))
    return enrich_with_shared_conditions(
        clean(inputs.points(spark, folder)).select(
            "point_id", "session_id", "heart_rate"
        ),
        conditions,
    )


def enrich_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each complete point to its session's latest readings at or before its event time.

    The result is reproducible: arrival time is only used to break ties between readings with the same event
    time.
    """
    return inputs.load_enriched_points(spark, folder).select(
        "point_id", "session_id", "ts", *CONDITIONS
    )


def enrich_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each complete point from a cache shared by all sessions, as of the point's arrival time.

    Shows how a shared cache leaks readings between runners: `own_temperature` is false when a point received
    another session's weather, or none.
    """
    points = clean(inputs.points(spark, folder)).select(
        "point_id", "session_id", "received_at"
    )
    return enrich_from_shared_cache(points, inputs.load_readings(spark, folder))


def late_reading_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history with arrival-time enrichment, backfill it by event time and return the corrections.

    Live scoring can only use readings that have already arrived. Returns one row per corrected point, with the
    previous and corrected conditions.
    """
    output_path = new_scratch_path(spark, "history")
    load_archive(
        inputs.points(spark, folder),
        "archive",
        output_path,
        NO_MODEL,
        inputs.load_readings(spark, folder),
    )
    corrections = backfill(spark, output_path)
    return corrections.select(
        "point_id",
        "session_id",
        "ts",
        *(f"old_{name}" for name in CONDITIONS),
        *CONDITIONS,
    )
