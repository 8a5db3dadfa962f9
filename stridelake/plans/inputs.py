"""Input loading and preprocessing shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.jobs.training import train
from stridelake.operators.activities import latest_headers
from stridelake.operators.environment import union_readings, enrich_by_event_time
from stridelake.operators.fatigue import ELEVATION_RULE
from stridelake.operators.hourly import build_daily_conditions
from stridelake.operators.points import clean, filter_session_points, with_event_time
from stridelake.operators.recordings import join_start_time
from stridelake.scratch import new_scratch_path
from stridelake.sources.tables import read_table


def points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_points")


def score_session_points(raw_points: DataFrame) -> DataFrame:
    """Score complete points that have a session ID and event time using the elevation rule."""
    return ELEVATION_RULE.score(filter_session_points(clean(raw_points)))


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    return union_readings(
        read_table(spark, folder, "weather_readings"),
        read_table(spark, folder, "air_readings"),
    )


def load_enriched_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load all complete points, enriched with their session's conditions as of event time."""
    return enrich_by_event_time(
        with_event_time(clean(points(spark, folder))), load_readings(spark, folder)
    )


def load_headers(spark: SparkSession, folder: str) -> DataFrame:
    return latest_headers(read_table(spark, folder, "activities"))


def load_recordings(spark: SparkSession, folder: str) -> DataFrame:
    return join_start_time(
        read_table(spark, folder, "activity_channels"), load_headers(spark, folder)
    )


def days(spark: SparkSession, folder: str) -> DataFrame:
    return build_daily_conditions(
        read_table(spark, folder, "weather_days"), read_table(spark, folder, "air_days")
    )


def trained_model(spark: SparkSession, folder: str) -> str:
    """Train a model on `historical_runs`, save it to a new scratch directory and return the path."""
    model_path = new_scratch_path(spark, "model")
    train(read_table(spark, folder, "historical_runs"), model_path)
    return model_path
