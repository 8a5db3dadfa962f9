"""Hourly weather and air quality at an activity's start location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from stridelake import rules
from stridelake.functions.times import (
    HOUR_SECONDS,
    add_seconds,
    utc_date,
    utc_hour,
    utc_midnight,
)
from stridelake.operators.recordings import split_by_hour
from stridelake.schemas import CONDITIONS


def build_daily_conditions(
    daily_weather: DataFrame, daily_air_quality: DataFrame
) -> DataFrame:
    """Return one row per activity and date, with `temperature`, `humidity` and `aqi` as arrays indexed by hour."""
    weather = daily_weather.select(
        "activity_id",
        "date",
        col("hourly.temperature_2m").alias("temperature"),
        col("hourly.relative_humidity_2m").alias("humidity"),
    )
    air_quality = daily_air_quality.select(
        "activity_id", "date", col("hourly.european_aqi").alias("aqi")
    )
    return (
        weather.unionByName(air_quality, allowMissingColumns=True)
        .groupBy("activity_id", "date")
        .agg(*(F.max(name).alias(name) for name in CONDITIONS))
    )


def explode_hourly_conditions(daily_conditions: DataFrame) -> DataFrame:
    """Explode each day into 24 hourly rows, with null for missing values."""
    hour = col("hour")
    return daily_conditions.withColumn(
        "hour", explode(sequence(lit(0), lit(23)))
    ).select(
        "activity_id",
        add_seconds(utc_midnight("date"), hour * HOUR_SECONDS).alias("hour_start"),
        *(get(name, hour).alias(name) for name in CONDITIONS),
    )


def with_hourly_conditions(
    segments: DataFrame, daily_conditions: DataFrame
) -> DataFrame:
    """Add the conditions for each segment's hour, or null where unavailable."""
    day = col("day")
    # Match the date with a non-equi predicate instead of a join key, so recordings stay partitioned by activity.
    join_condition = (col("activity_id") == col("day_activity")) & (
        datediff(day["date"], utc_date("change_ts")).between(0, 0)
    )
    lookup = daily_conditions.select(
        col("activity_id").alias("day_activity"),
        struct("date", *CONDITIONS).alias("day"),
    )
    return segments.join(lookup, join_condition, "left").select(
        *segments.columns,
        *(get(day[name], utc_hour("change_ts")).alias(name) for name in CONDITIONS),
    )


def enrich_samples(recordings: DataFrame, daily_conditions: DataFrame) -> DataFrame:
    """Return each sample with its hourly conditions and the number of values filled with defaults."""
    segments = with_hourly_conditions(
        split_by_hour(recordings, ["time"]), daily_conditions
    )
    samples = segments.select("*", posexplode("time").alias("position", "elapsed"))
    observed = {
        name: when(col("elapsed").isNotNull(), col(name)) for name in CONDITIONS
    }
    return samples.select(
        "activity_id",
        (col("offset") + col("position")).alias("sample_no"),
        add_seconds(col("start_time"), col("elapsed")).alias("ts"),
        *(
            coalesce(observed[name], lit(default)).alias(name)
            for name, default in rules.CONDITION_DEFAULTS.items()
        ),
        sum(value.isNull().cast("int") for value in observed.values()).alias(
            "defaults_used"
        ),
    )


def reading_fields(stream_type: Column) -> list[Column]:
    """Return the condition columns with defaults applied. Those not reported by `stream_type` are null."""
    reported_by = {
        "temperature": rules.WEATHER_EVENT,
        "humidity": rules.WEATHER_EVENT,
        "aqi": rules.AIR_EVENT,
    }
    return [
        when(stream_type == reported_by[name], coalesce(name, lit(default))).alias(name)
        for name, default in rules.CONDITION_DEFAULTS.items()
    ]


def build_hour_change_readings(
    recordings: DataFrame, daily_conditions: DataFrame
) -> DataFrame:
    """Emit a weather and an air quality event at each recording's first timestamped sample and each hour change."""
    hour_changes = with_hourly_conditions(
        split_by_hour(recordings).dropna(subset="change_ts"), daily_conditions
    )
    stream_types = explode(lit([rules.WEATHER_EVENT, rules.AIR_EVENT]))
    return hour_changes.withColumn("stream_type", stream_types).select(
        "activity_id",
        col("change_no").alias("sample_no"),
        "stream_type",
        col("change_ts").alias("ts"),
        *reading_fields(col("stream_type")),
    )
