"""Queries over recorded activities: headers, samples, start places, session ids and hourly conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, posexplode

from stridelake.functions.geo import extract_coordinate
from stridelake.jobs.ingestion import SessionRegistry
from stridelake.operators.activities import list_recent_activities, weekly_volume
from stridelake.operators.efforts import fastest_efforts, with_personal_records
from stridelake.operators.hourly import build_hour_change_readings, enrich_samples
from stridelake.operators.places import with_nearest_place
from stridelake.operators.recordings import (
    explode_samples,
    get_first_points,
    get_ingestion_status,
)
from stridelake.plans import inputs
from stridelake.schemas import CHANNELS
from stridelake.scratch import new_scratch_path
from stridelake.sources.tables import read_table


def activity_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List each athlete's 50 most recent activities with rank, name, kilometres and date.

    These are the options shown in the ingestion picker. Activities are deduplicated to their latest version.
    """
    return list_recent_activities(inputs.load_headers(spark, folder))


def athlete_weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each athlete's weekly activity count and kilometres, with a four-week rolling total.

    Weeks start on Monday, UTC. A week with no activities has no row but still counts towards the rolling window.
    """
    return weekly_volume(inputs.load_headers(spark, folder))


def usable_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Report which landed activities can be ingested, and why the others cannot.

    Returns one row per activity that has a header or channels. Ingestion silently skips unusable activities,
    so use this report to investigate a missing run.
    """
    return get_ingestion_status(
        inputs.load_headers(spark, folder),
        read_table(spark, folder, "activity_channels"),
    )


def attach_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each usable activity with its start time and the number of samples in each channel."""
    sample_counts = (array_size(name).alias(f"{name}_samples") for name in CHANNELS)
    return inputs.load_recordings(spark, folder).select(
        "activity_id", "start_time", *sample_counts
    )


def unpack_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Explode recorded positions into latitude and longitude. Malformed pairs become (0, 0)."""
    channels = read_table(spark, folder, "activity_channels")
    pairs = channels.select(
        "activity_id", posexplode("latlng.data").alias("sample_no", "pair")
    )
    return pairs.select(
        "activity_id",
        "sample_no",
        extract_coordinate(col("pair"), 0).alias("latitude"),
        extract_coordinate(col("pair"), 1).alias("longitude"),
    )


def explode_points(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each activity's parallel channel arrays into timestamped points.

    Returns one row per element of the time channel. Missing or short channels are padded with nulls. Duplicate
    and out-of-order timestamps are preserved.
    """
    return explode_samples(inputs.load_recordings(spark, folder)).drop("start_time")


def first_point(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start time and position of each usable activity."""
    return get_first_points(inputs.load_recordings(spark, folder))


def nearest_place(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest named place within 100 km of each activity's first point.

    Returns one row per usable activity. If no place is in range or the position is missing, the place is unknown
    and `km` is null.
    """
    start_points = first_point(spark, folder).drop("start_time")
    return with_nearest_place(start_points, read_table(spark, folder, "places"))


def assign_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each usable activity a session id built from its start place and that place's stored counter.

    Within a place, sessions are numbered consecutively by start time. The updated counters are persisted so
    that numbers are never reused.
    """
    return SessionRegistry(spark, new_scratch_path(spark, "sessions")).enrol(
        inputs.load_recordings(spark, folder),
        read_table(spark, folder, "places"),
        read_table(spark, folder, "place_counters"),
        label="archive",
    )


def hourly_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample with the temperature, humidity and air quality of its hour.

    A run that passes midnight uses the next day's values. `defaults_used` counts the values that were not
    delivered.
    """
    return enrich_samples(
        inputs.load_recordings(spark, folder), inputs.days(spark, folder)
    )


def hour_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build a weather and an air quality event at each activity's first point and whenever the clock hour changes.

    Ingestion sends these readings ahead of the points, so that scoring always has current
    conditions.
    """
    return build_hour_change_readings(
        inputs.load_recordings(spark, folder), inputs.days(spark, folder)
    )


def best_efforts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each activity's fastest 1, 5 and 10 km segments, starting at any point, and flag personal records.

    An effort is a `personal_record` if it is faster than all of the athlete's earlier efforts over that distance.
    """
    efforts = fastest_efforts(explode_samples(inputs.load_recordings(spark, folder)))
    return with_personal_records(efforts, inputs.load_headers(spark, folder))
