"""Heart rate, cadence and efficiency aggregates by window, session half, band and kilometre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridelake.functions.measures import efficiency_band
from stridelake.operators.efficiency import (
    band_durations,
    drift_between_halves,
    sliding_stats,
    splits_by_kilometre,
)
from stridelake.operators.points import filter_session_points, filter_timed
from stridelake.operators.sketches import estimate_heart_rate_percentiles
from stridelake.plans import inputs


def window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute heart rate, cadence, efficiency and efficiency band per session over one-minute sliding windows.

    Efficiency is steps per heartbeat. Windows slide every 30 seconds, and incomplete points contribute their
    non-null values.
    """
    windows = sliding_stats(filter_session_points(inputs.points(spark, folder)))
    return windows.withColumn("band", efficiency_band(col("efficiency_factor")))


def window_stats_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Compute heart rate, cadence and efficiency across all runners over one-minute sliding windows."""
    return sliding_stats(filter_timed(inputs.points(spark, folder)), keys=())


def cardiac_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each session's ratio of second-half to first-half efficiency; below 1 indicates increased effort.

    Sessions are split in half by duration, not by point count.
    """
    return drift_between_halves(filter_session_points(inputs.points(spark, folder)))


def time_in_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time spent in each heart rate and cadence band per session.

    A point's duration is the interval to the next point; gaps longer than a minute are excluded. Null values are
    assigned to the 'unknown' band.
    """
    return band_durations(filter_session_points(inputs.points(spark, folder)))


def kilometre_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute duration, heart rate and cadence for each session's kilometre splits.

    A split ends at the first point of the next kilometre. Its duration is null if that point is missing or is not
    later than the start of the split.
    """
    return splits_by_kilometre(filter_session_points(inputs.points(spark, folder)))


def approx_heart_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper heart rate percentiles per session."""
    return estimate_heart_rate_percentiles(inputs.points(spark, folder))
