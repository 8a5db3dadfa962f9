"""Approximate aggregates based on mergeable sketches, whose size does not grow with a group's row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from stridelake import rules
from stridelake.functions.times import micros_between, parse_instant, utc_date
from stridelake.functions.values import evaluate_once

_PERCENTILES = (50, 90, 95)
# Percentile rank error is at most 1/1000. With 2^14 HyperLogLog registers, session counts are within about 1%.
_RANK_ACCURACY = 1000
_REGISTER_BITS = 14


def _estimate_percentiles(
    df: DataFrame, key: Column, value: Column, max_alias: str, suffix: str = ""
) -> DataFrame:
    quantiles = [percent / 100 for percent in _PERCENTILES]
    grouped = df.groupBy(key).agg(
        count("*").alias("points"),
        F.max(value).alias(max_alias),
        percentile_approx(value, quantiles, _RANK_ACCURACY).alias("levels"),
    )
    percentile_cols = {
        f"p{percent}{suffix}": col("levels")[index]
        for index, percent in enumerate(_PERCENTILES)
    }
    return grouped.withColumns(percentile_cols).drop("levels")


def estimate_heart_rate_percentiles(points: DataFrame) -> DataFrame:
    """Estimate the median and upper heart rate percentiles for each session."""
    valid_points = points.where(
        col("session_id").isNotNull() & col("heart_rate").isNotNull()
    )
    return _estimate_percentiles(
        valid_points, col("session_id"), col("heart_rate"), "max_hr"
    )


def estimate_ingestion_lag_percentiles(points: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag from event time `ts` to ingestion time, in microseconds, per ingestion date."""
    parsed = points.withColumn(
        "sent_ts", evaluate_once(parse_instant(col("ingestion_timestamp")))
    )
    day = utc_date("sent_ts").alias("ingestion_date")
    return _estimate_percentiles(
        parsed.dropna(subset="sent_ts"),
        day,
        micros_between("ts", "sent_ts"),
        "max_lag_us",
        "_us",
    )


def estimate_active_sessions(
    points: DataFrame, window_days: int = rules.HISTORY_RANGE_DAYS
) -> DataFrame:
    """Estimate distinct sessions for each day with points, and for the trailing `window_days` ending on that day.

    Points are scanned once to build daily HyperLogLog sketches, which are merged for the trailing count.
    """
    # Hash the session ids because the sketch ignores the empty string, which is a valid id.
    daily_sketches = points.groupBy(utc_date("ts").alias("day")).agg(
        count("*").alias("points"),
        hll_sketch_agg(xxhash64("session_id"), _REGISTER_BITS).alias("sketch"),
    )
    is_event_date = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", "days_later").alias("event_date"))
        .agg(
            F.max(when(is_event_date, col("points"))).alias("points"),
            F.max(when(is_event_date, hll_sketch_estimate("sketch"))).alias("sessions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"sessions_{window_days}_days"
            ),
        )
        .dropna(subset="points")
    )
