"""Detect sensor faults, and reused session ids whose points look faulty because they come from multiple runs.

Cleaning only rejects missing values, so both problems affect downstream scores and averages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    last,
    struct,
    when,
)

from stridelake import rules
from stridelake.functions.geo import great_circle_km, has_gps_fix
from stridelake.functions.times import MICROS_PER_SECOND, micros_between, period_number
from stridelake.functions.values import any_of
from stridelake.operators.ordered import OrderedRows, last_before
from stridelake.scratch import materialize_if_large

# Plausibility limits for a runner, in bpm and m/s. Two valid fixes may still differ by the position error.
MAX_HEART_RATE = 220
MAX_SPEED = 12.5
POSITION_ERROR_METRES = 100

# A runner is present in a ~1 km cell if it has fixes at three or more distinct timestamps in a two-minute window.
# GPS spikes scatter across cells, so they do not reach this threshold.
PRESENCE_SECONDS = 120
PRESENCE_CELLS_PER_DEGREE = 100
PRESENCE_INSTANTS = 3

_MEASURES = (
    "session_id",
    "point_id",
    "ts",
    "latitude",
    "longitude",
    "distance",
    "heart_rate",
)


def find_reused_ids(points: DataFrame) -> DataFrame:
    """Return the session ids whose timestamped points come from multiple runs, with supporting counts.

    `restarts` counts the pauses after which the cumulative distance resets instead of continuing.
    `overlaps` counts the two-minute windows in which the id is present at two distant locations at once.
    """
    return (
        _detect_id_reuse(materialize_if_large(points.select(*_MEASURES), "measures"))
        .where("blended")
        .drop("blended")
    )


def count_faults(points: DataFrame) -> DataFrame:
    """Count each session's faulty timestamped points, by fault type and overall.

    The return from a GPS spike is not counted as a second jump. In a `blended` session (a reused id), consecutive
    points may belong to different runners, so `position_jumps` and `distance_drops` are null.
    """
    points = materialize_if_large(points.select(*_MEASURES), "measures")
    fix = col("fix")
    last_fix = col("last_fix")
    jump_origin = col("left_at")
    point_faults = {
        "no_pulse": col("heart_rate") == 0,
        "pulse_spikes": col("heart_rate") > MAX_HEART_RATE,
        "lost_fixes": (col("latitude") == 0) & (col("longitude") == 0),
    }
    is_jump = _exceeds_max_speed(last_fix, fix, micros_between(last_fix["ts"], "ts"))
    gap_micros = micros_between(jump_origin["ts"], "ts")
    is_return = (
        gap_micros <= PRESENCE_SECONDS * MICROS_PER_SECOND
    ) & ~_exceeds_max_speed(jump_origin, fix, gap_micros)
    is_distance_drop = col("distance") < col("last_distance")
    candidates = (
        OrderedRows.of(
            points.withColumn("fix", _gps_fix()), ["session_id"], ["ts", "point_id"]
        )
        .running(last_fix=last_before(fix), last_distance=last_before(col("distance")))
        .where(any_of([*point_faults.values(), is_jump, is_distance_drop]))
        .stored()
        .running(left_at=last_before(when(is_jump, last_fix)))
    )
    sequence_faults = {
        "position_jumps": is_jump & ~is_return.eqNullSafe(True),
        "distance_drops": is_distance_drop,
    }
    fault_counts = candidates.rows.groupBy("session_id").agg(
        count_if(any_of(point_faults.values())).alias("faulty_alone"),
        count_if(any_of((point_faults | sequence_faults).values())).alias("faulty"),
        *(
            count_if(fault).alias(name)
            for name, fault in (point_faults | sequence_faults).items()
        ),
    )
    is_reused_id = col("blended")
    return (
        _detect_id_reuse(points)
        .join(fault_counts, "session_id", "left")
        .fillna(0)
        .select(
            "session_id",
            "points",
            when(is_reused_id, col("faulty_alone"))
            .otherwise(col("faulty"))
            .alias("faulty_points"),
            *point_faults,
            *(when(~is_reused_id, col(name)).alias(name) for name in sequence_faults),
            is_reused_id,
        )
    )


def _gps_fix() -> Column:
    return when(
        has_gps_fix(col("latitude"), col("longitude")),
        struct("latitude", "longitude", "ts"),
    )


def _exceeds_max_speed(start: Column, end: Column, elapsed_micros: Column) -> Column:
    metres = 1000 * great_circle_km(
        start["latitude"], start["longitude"], end["latitude"], end["longitude"]
    )
    return (
        metres > POSITION_ERROR_METRES + MAX_SPEED * elapsed_micros / MICROS_PER_SECOND
    )


def _detect_id_reuse(points: DataFrame) -> DataFrame:
    sessions = (
        _count_restarts(points)
        .join(_count_overlaps(points), "session_id", "left")
        .fillna(0, ["overlaps"])
    )
    return sessions.withColumn("blended", col("restarts") + col("overlaps") > 0)


def _count_restarts(points: DataFrame) -> DataFrame:
    """Count each session's distance resets after a pause. Ignores zeros, which are as often faults as real starts."""
    distance_reading = when(col("distance") > 0, struct("ts", "distance"))
    per_minute = points.groupBy(
        "session_id", period_number("ts", rules.PAUSE_SECONDS).alias("minute")
    ).agg(
        count("*").alias("points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(distance_reading).alias("opening"),
        F.max(distance_reading).alias("closing"),
    )
    # Pre-aggregation limits each window partition to one row per minute, however many points the session has.
    window = (
        Window.partitionBy("session_id")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    after_pause = (
        micros_between("before.ts", "opening.ts")
        > rules.PAUSE_SECONDS * MICROS_PER_SECOND
    )
    return (
        per_minute.withColumn("before", last("closing", ignorenulls=True).over(window))
        .groupBy("session_id")
        .agg(
            F.sum("points").alias("points"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            count_if(
                after_pause & (col("opening.distance") < col("before.distance") / 2)
            ).alias("restarts"),
        )
    )


def _count_overlaps(points: DataFrame) -> DataFrame:
    """Count the time windows in which each session is present in distant cells at once.

    Presence intervals overlap if their total duration exceeds their combined time span.
    """
    cell = struct(
        *(
            floor(col(name) * PRESENCE_CELLS_PER_DEGREE)
            for name in ("latitude", "longitude")
        )
    )
    presence_intervals = (
        points.where(_gps_fix().isNotNull())
        .groupBy(
            "session_id", period_number("ts", PRESENCE_SECONDS).alias("period"), cell
        )
        .agg(
            count_distinct("ts").alias("instants"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("latitude").alias("latitude"),
            F.min("longitude").alias("longitude"),
        )
        .where(col("instants") >= PRESENCE_INSTANTS)
    )
    span_micros = micros_between(F.min("first_ts"), F.max("last_ts"))
    sort_keys = (struct("latitude", "longitude"), struct("longitude", "latitude"))
    is_distant = any_of(
        _exceeds_max_speed(F.min(key), F.max(key), span_micros) for key in sort_keys
    )
    is_concurrent = F.sum(micros_between("first_ts", "last_ts")) > span_micros
    periods = presence_intervals.groupBy("session_id", "period").agg(
        (is_distant & is_concurrent).alias("overlaps")
    )
    return periods.groupBy("session_id").agg(count_if("overlaps").alias("overlaps"))
