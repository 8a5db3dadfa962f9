"""Heart rate, cadence and efficiency metrics per session. Input points must have a `ts` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    stddev_samp,
    try_add,
    try_divide,
    unix_micros,
    when,
    window,
)

from stridelake import rules
from stridelake.functions.measures import band, efficiency_factor
from stridelake.functions.times import MICROS_PER_SECOND, micros_between
from stridelake.operators.ordered import OrderedRows, last_before
from stridelake.operators.skew import lookup_join
from stridelake.scratch import materialize

WINDOW_STATS_SCHEMA = {
    "session_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "avg_hr": "double",
    "avg_cadence": "double",
    "hr_stddev": "double",
    "efficiency_factor": "double",
    "points": "bigint",
}

_MEASURE_BANDS = {"heart_rate": rules.HEART_RATE_BANDS, "cadence": rules.CADENCE_BANDS}


def sliding_stats(
    points: DataFrame,
    keys: Sequence[str] = ("session_id",),
    window_seconds: int = rules.WINDOW_SECONDS,
    slide_seconds: int = rules.WINDOW_SLIDE_SECONDS,
) -> DataFrame:
    """Aggregate metrics per key and sliding window, or across all runners if `keys` is empty. Supports streaming."""
    return (
        points.groupBy(
            *keys, window("ts", f"{window_seconds} seconds", f"{slide_seconds} seconds")
        )
        .agg(
            avg("heart_rate").alias("avg_hr"),
            avg("cadence").alias("avg_cadence"),
            stddev_samp("heart_rate").alias("hr_stddev"),
            count("*").alias("points"),
        )
        .select(
            *keys,
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "avg_hr",
            "avg_cadence",
            "hr_stddev",
            efficiency_factor(col("avg_cadence"), col("avg_hr")).alias(
                "efficiency_factor"
            ),
            "points",
        )
    )


def drift_between_halves(points: DataFrame) -> DataFrame:
    """Compute each session's efficiency in the first and second half of its duration, and their ratio."""
    session_bounds = points.groupBy("session_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    in_first_half = micros_between("first_ts", "ts") <= micros_between("ts", "last_ts")

    def compute_efficiency(predicate: Column) -> Column:
        return efficiency_factor(
            *(avg(when(predicate, col(name))) for name in ("cadence", "heart_rate"))
        )

    return (
        lookup_join(
            points, materialize(session_bounds, "spans"), ["session_id"], "point_id"
        )
        .groupBy("session_id")
        .agg(
            compute_efficiency(in_first_half).alias("first_efficiency"),
            compute_efficiency(~in_first_half).alias("second_efficiency"),
        )
        .withColumn("drift_ratio", try_divide("second_efficiency", "first_efficiency"))
    )


def band_durations(
    points: DataFrame, pause_seconds: int = rules.PAUSE_SECONDS
) -> DataFrame:
    """Compute the point count and seconds spent in each heart rate and cadence band per session.

    A point's duration is the time until the next point, or zero for the last point and any point before a pause.
    """
    # Bitwise NOT reverses the sort order, so looking up the previous row returns the next point.
    reverse_keys = {
        "ts_back": bitwise_not(unix_micros("ts")),
        "id_back": bitwise_not("point_id"),
    }
    ordered = OrderedRows.of(
        points.withColumns(reverse_keys), ["session_id"], list(reverse_keys)
    )
    gap_micros = col("ts_back") - col("next_back")
    bands = {
        name: coalesce(band(col(name), spec), lit("unknown"))
        for name, spec in _MEASURE_BANDS.items()
    }
    return (
        ordered.running(next_back=last_before(col("ts_back")))
        .rows.withColumns(
            {
                "micros": when(
                    gap_micros <= pause_seconds * MICROS_PER_SECOND, gap_micros
                ).otherwise(0),
                **bands,
            }
        )
        .unpivot(["session_id", "micros"], list(bands), "measure", "band")
        .groupBy("session_id", "measure", "band")
        .agg(
            count("*").alias("points"),
            (F.sum("micros") / MICROS_PER_SECOND).alias("seconds"),
        )
    )


def splits_by_kilometre(points: DataFrame) -> DataFrame:
    """Aggregate metrics per session and recorded kilometre, including the time until the next kilometre starts."""
    km_no = try_add(floor(col("distance") / 1000), lit(1))
    aggregations = {
        "points": count("*"),
        "start_ts": F.min("ts"),
        "avg_hr": avg("heart_rate"),
        "avg_cadence": avg("cadence"),
    }
    splits = (
        points.where(col("distance") >= 0)
        .groupBy("session_id", km_no.alias("km_no"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    # Duplicate each split into the previous kilometre's group. A self-join would scan all points twice.
    is_current_split = col("back") == 0
    split_micros = micros_between("start_ts", "next_ts")
    return (
        splits.withColumn("back", explode(lit([0, 1])))
        .groupBy("session_id", (col("km_no") - col("back")).alias("km_no"))
        .agg(
            *(
                F.max(when(is_current_split, col(name))).alias(name)
                for name in aggregations
            ),
            F.max(when(~is_current_split, col("start_ts"))).alias("next_ts"),
        )
        .dropna(subset="points")
        .withColumn(
            "split_seconds", when(split_micros > 0, split_micros / MICROS_PER_SECOND)
        )
        .select(
            "session_id",
            "km_no",
            "points",
            "start_ts",
            "split_seconds",
            "avg_hr",
            "avg_cadence",
        )
    )
