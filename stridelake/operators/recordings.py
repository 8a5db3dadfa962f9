"""Build recordings (an activity's start time and parallel channel arrays) and explode them into points.

Each recording is a single row, so all logic that depends on sample order operates on the arrays.
Joins run before the arrays are exploded, so individual samples are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
    zeroifnull,
)

from stridelake.functions.geo import extract_coordinate
from stridelake.functions.times import HOUR_SECONDS, period_number, add_seconds
from stridelake.functions.values import let
from stridelake.schemas import CHANNELS


def _select_start_times(headers: DataFrame) -> DataFrame:
    return headers.select(col("id").alias("activity_id"), "start_time")


def get_ingestion_status(headers: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the status of every activity in either table: 'usable', or the first reason it cannot be ingested."""
    channel_stats = channels.select(
        "activity_id",
        array_size("time.data").alias("samples"),
        col("latlng.data").isNotNull().alias("has_latlng"),
    )
    status = (
        when(col("has_latlng").isNull(), "no_channels")
        .when(col("has_header").isNull(), "no_header")
        .when(col("start_time").isNull(), "bad_start")
        .when(col("samples").isNull(), "no_time")
        .when(~col("has_latlng"), "no_latlng")
        .when(col("samples") == 0, "no_samples")
        .otherwise("usable")
    )
    return (
        _select_start_times(headers)
        .withColumn("has_header", lit(True))
        .join(channel_stats, "activity_id", "full")
        .select(
            "activity_id",
            status.alias("status"),
            zeroifnull("samples").alias("samples"),
        )
    )


def select_usable_channels(channels: DataFrame) -> DataFrame:
    """Keep activities with time and position data, flattening each channel to an array (empty if missing)."""
    usable = channels.where(
        (array_size("time.data") > 0) & col("latlng.data").isNotNull()
    )
    return usable.select(
        "activity_id",
        *(coalesce(f"{name}.data", array()).alias(name) for name in CHANNELS),
    )


def join_start_time(channels: DataFrame, headers: DataFrame) -> DataFrame:
    """Build recordings by joining usable channels to headers with a valid start time."""
    return select_usable_channels(channels).join(
        _select_start_times(headers).dropna(subset="start_time"), "activity_id"
    )


def get_first_points(recordings: DataFrame) -> DataFrame:
    """Return each recording's start point. Uses the first sample, even if a later one has an earlier time."""
    first_latlng = get("latlng", 0)
    return recordings.select(
        "activity_id",
        "start_time",
        extract_coordinate(first_latlng, 0).alias("latitude"),
        extract_coordinate(first_latlng, 1).alias("longitude"),
    )


def explode_samples(recordings: DataFrame) -> DataFrame:
    """Return one point per element of `time`. Shorter channels are padded with nulls; other columns pass through."""
    passthrough_cols = [name for name in recordings.columns if name not in CHANNELS]
    samples = F.slice(arrays_zip(*CHANNELS), 1, array_size("time"))
    sample = col("sample")
    return recordings.select(
        *passthrough_cols, posexplode(samples).alias("sample_no", "sample")
    ).select(
        *passthrough_cols,
        "sample_no",
        add_seconds(col("start_time"), sample["time"]).alias("ts"),
        extract_coordinate(sample["latlng"], 0).alias("latitude"),
        extract_coordinate(sample["latlng"], 1).alias("longitude"),
        sample["altitude"].alias("elevation"),
        sample["heartrate"].alias("heart_rate"),
        sample["cadence"].alias("cadence"),
        sample["distance"].alias("distance"),
    )


def _hour_change_indices() -> Column:
    """Return the indices of a recording's first timestamped sample and of each sample where the hour changes."""

    def with_hour(elapsed: Column, sample_no: Column) -> Column:
        hour = period_number(add_seconds(col("start_time"), elapsed), HOUR_SECONDS)
        return when(
            elapsed.isNotNull(),
            struct(sample_no.alias("sample_no"), hour.alias("hour")),
        )

    def filter_hour_changes(samples: Column) -> Column:
        return F.filter(
            samples,
            lambda sample, i: ~sample["hour"].eqNullSafe(get(samples, i - 1)["hour"]),
        )

    return let(array_compact(transform("time", with_hour)), filter_hour_changes)[
        "sample_no"
    ]


def split_by_hour(
    recordings: DataFrame, channel_names: Sequence[str] = ()
) -> DataFrame:
    """Split recordings at clock hour changes into one row per segment, slicing the given channels to match.

    `stretch_no` is the 0-based segment number and `offset` is the index of its first sample. `change_no` and
    `change_ts` are the index and time of the sample where the hour changed. Samples without a time stay in
    place; a recording with only such samples yields one segment with null `change_no` and `change_ts`.
    """
    change_indices = col("changes")
    segment_no = zeroifnull("stretch_no")
    change_no = col("change_no")
    offset = when(segment_no == 0, 0).otherwise(change_no)
    end = coalesce(get(change_indices, segment_no + 1), array_size("time"))
    passthrough_cols = [name for name in recordings.columns if name not in CHANNELS]
    # Slice after exploding: inside a lambda, each `slice` would copy the whole channel instead of just its segment.
    return (
        recordings.withColumn("changes", _hour_change_indices())
        .select("*", posexplode_outer(change_indices).alias("stretch_no", "change_no"))
        .select(
            *passthrough_cols,
            segment_no.alias("stretch_no"),
            offset.alias("offset"),
            change_no,
            add_seconds(col("start_time"), get("time", change_no)).alias("change_ts"),
            *(
                F.slice(name, offset + 1, end - offset).alias(name)
                for name in channel_names
            ),
        )
    )
