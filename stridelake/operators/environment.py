"""Giving points the temperature, humidity and air quality that applied to them.

Each condition is looked up on its own, a null reading never hides an earlier value, and the default
stands in where there is no reading at all.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from stridelake import rules
from stridelake.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    utc_date,
)
from stridelake.functions.values import any_of, latest_non_null
from stridelake.operators.ordered import OrderedRows, latest
from stridelake.operators.points import (
    filter_with_session,
    filter_session_points,
    with_event_time,
)
from stridelake.operators.skew import HotKeys, HotKeyFinder
from stridelake.schemas import CONDITIONS, READINGS, SEQUENCE_COLUMN

ARRIVAL_ORDER = ("received_at", "reading_id")

_IS_POINT = "_is_point"
_ROW_ID = "_row_id"


def union_readings(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Union the weather and air readings, parsing their event times."""
    readings = with_event_time(weather).unionByName(
        with_event_time(air, "time"), allowMissingColumns=True
    )
    return readings.select(*READINGS)


def fill_condition_defaults(df: DataFrame) -> DataFrame:
    """Fill null or missing condition columns with their defaults."""
    return df.withColumns(
        {
            name: coalesce(name, lit(default)) if name in df.columns else lit(default)
            for name, default in rules.CONDITION_DEFAULTS.items()
        }
    )


def get_latest_conditions(readings: DataFrame) -> DataFrame:
    """Return each session's latest conditions by event time, with the timestamp of each reading."""
    latest_readings = (
        filter_session_points(readings)
        .groupBy("session_id")
        .agg(
            *(
                latest_non_null(name, "ts", *ARRIVAL_ORDER).alias(name)
                for name in CONDITIONS
            )
        )
    )
    values = [col(name)[name].alias(name) for name in CONDITIONS]
    timestamps = [col(name)["ts"].alias(f"{name}_ts") for name in CONDITIONS]
    return fill_condition_defaults(
        latest_readings.select("session_id", *values, *timestamps)
    )


def get_current_conditions(readings: DataFrame) -> DataFrame:
    """Return exactly one row with the latest conditions by arrival time across all sessions."""
    latest_values = (
        latest_non_null(name, *ARRIVAL_ORDER)[name].alias(name) for name in CONDITIONS
    )
    return fill_condition_defaults(readings.agg(*latest_values))


def get_updated_conditions(readings: DataFrame) -> DataFrame:
    """Return the latest conditions of sessions with new readings. Rows with a null `received_at` hold prior state."""
    latest_values = (
        latest_non_null(name, *ARRIVAL_ORDER)[name].alias(name) for name in CONDITIONS
    )
    sessions = readings.groupBy("session_id").agg(
        *latest_values, count("received_at").alias("new_readings")
    )
    return sessions.where(col("new_readings") > 0).drop("new_readings")


def enrich_with_shared_conditions(
    points: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Add the single row of `conditions` to every point without shuffling the points."""
    enriched = points.withColumn(
        "shared", conditions.select(struct(*CONDITIONS)).scalar()
    )
    return enriched.select(*points.columns, "shared.*")


def enrich_by_event_time(
    points: DataFrame, readings: DataFrame, max_age_seconds: int | None = None
) -> DataFrame:
    """Enrich each point with its session's latest readings at or before its `ts`, regardless of arrival time.

    Ties on event time go to the latest arrival. Readings that are at least `max_age_seconds` old
    are ignored.
    """
    if max_age_seconds is None:
        return fill_condition_defaults(_asof_join_by_event_time(points, readings))

    timestamped = {
        name: when(col(name).isNotNull(), struct("ts", name)) for name in CONDITIONS
    }
    cutoff_ts = add_seconds(col("ts"), -max_age_seconds)
    fresh_values = {
        name: when(col(name)["ts"] > cutoff_ts, col(name)[name]) for name in CONDITIONS
    }
    return fill_condition_defaults(
        _asof_join_by_event_time(points, readings.withColumns(timestamped)).withColumns(
            fresh_values
        )
    )


def compute_daily_coverage(
    points: DataFrame, readings: DataFrame, max_age_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Count the points that fall back to the default or use a stale reading, per event date and condition.

    Counts are reported for matching by arrival time (live scoring) and by event time (backfill). Reading age is
    measured on the time column used for matching. Points without a parseable timestamp count under a null date.
    """

    def compute_reading_ages(
        matched_by: str,
        time_column: str,
        asof_join: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        reading_times = {
            name: when(col(name).isNotNull(), col(time_column)) for name in CONDITIONS
        }
        ages = (micros_between(name, time_column).alias(name) for name in CONDITIONS)
        point_ages = asof_join(points, readings.withColumns(reading_times)).select(
            utc_date("ts").alias("event_date"), *ages
        )
        return point_ages.unpivot(
            "event_date", list(CONDITIONS), "condition", "age"
        ).withColumn("matched_by", lit(matched_by))

    return (
        compute_reading_ages("arrival", "received_at", _asof_join_by_arrival_time)
        .unionByName(compute_reading_ages("event_time", "ts", _asof_join_by_event_time))
        .groupBy("event_date", "matched_by", "condition")
        .agg(
            count("*").alias("points"),
            count_if(col("age").isNull()).alias("defaulted"),
            count_if(col("age") >= max_age_seconds * MICROS_PER_SECOND).alias("stale"),
        )
    )


def enrich_by_arrival_time(
    points: DataFrame,
    readings: DataFrame,
    in_sequence: bool = False,
    search: HotKeyFinder = HotKeys.find,
) -> DataFrame:
    """Enrich each point with its session's latest readings as of its arrival time, matching live scoring.

    A reading with the same `received_at` as a point sorts before it, and one with a null `received_at` sorts
    first. With `in_sequence`, ties are instead broken by comparing the reading's id with the point's `sequence`.
    """
    return fill_condition_defaults(
        _asof_join_by_arrival_time(points, readings, in_sequence, search)
    )


def enrich_from_shared_cache(points: DataFrame, readings: DataFrame) -> DataFrame:
    """Enrich points as of their arrival time, simulating a last-write-wins cache shared by all sessions.

    `own_temperature` indicates whether the temperature was reported by the point's own session.
    """
    source_session = when(col("temperature").isNotNull(), struct("session_id"))
    enriched = _asof_join(
        points,
        readings.withColumn("reporter", source_session),
        keys=[],
        order=["received_at", _IS_POINT, _ROW_ID],
        values=[*CONDITIONS, "reporter"],
    )
    is_same_session = coalesce(
        col("reporter.session_id") == col("session_id"), lit(False)
    )
    return (
        fill_condition_defaults(enriched)
        .withColumn("own_temperature", is_same_session)
        .drop("reporter")
    )


def with_conditions_by_event_time(history: DataFrame, readings: DataFrame) -> DataFrame:
    """Recompute the conditions of history rows by event time, keeping the stored values in `old_*` columns.

    A value from the shared context may come from any session. A reading overrides it, but a default does not.
    """
    stored = history.withColumnsRenamed({name: f"old_{name}" for name in CONDITIONS})
    resolved = {
        name: coalesce(name, when(col("shared_conditions"), col(f"old_{name}")))
        for name in CONDITIONS
    }
    return fill_condition_defaults(
        _asof_join_by_event_time(stored, readings).withColumns(resolved)
    )


def get_corrected_conditions(history: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the rows of `with_conditions_by_event_time` that have a session, an event time and changed conditions."""
    has_changed = any_of(col(name) != col(f"old_{name}") for name in CONDITIONS)
    return with_conditions_by_event_time(
        filter_session_points(history), readings
    ).where(has_changed)


def _asof_join_by_arrival_time(
    points: DataFrame,
    readings: DataFrame,
    in_sequence: bool = False,
    search: HotKeyFinder = HotKeys.find,
) -> DataFrame:
    order = [
        "received_at",
        *([SEQUENCE_COLUMN] if in_sequence else []),
        _IS_POINT,
        _ROW_ID,
    ]
    sequenced_readings = filter_with_session(readings).withColumn(
        SEQUENCE_COLUMN, col("reading_id")
    )
    return _asof_join(points, sequenced_readings, ["session_id"], order, search=search)


def _asof_join_by_event_time(points: DataFrame, readings: DataFrame) -> DataFrame:
    valid_readings = filter_session_points(readings).withColumnRenamed(
        "received_at", "read_arrival"
    )
    return _asof_join(
        points,
        valid_readings,
        ["session_id"],
        ["ts", _IS_POINT, "read_arrival", _ROW_ID],
    )


def _asof_join(
    points: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = tuple(CONDITIONS),
    search: HotKeyFinder = HotKeys.find,
) -> DataFrame:
    """Union points and readings, sort by `order` within `keys`, and forward-fill the readings' non-null `values`.

    Unlike a range join, this needs a single sort and never matches a point to multiple readings.
    """
    readings = readings.withColumns({_IS_POINT: lit(False), _ROW_ID: col("reading_id")})
    combined = (
        points.withColumn(_IS_POINT, lit(True))
        .withColumnRenamed("point_id", _ROW_ID)
        .unionByName(
            readings.select(*sorted({*keys, *order, _IS_POINT}), *values),
            allowMissingColumns=True,
        )
    )
    filled = OrderedRows.of(combined, keys, order, search).running(
        **{name: latest(col(name)) for name in values}
    )
    enriched = filled.rows.where(_IS_POINT).withColumnRenamed(_ROW_ID, "point_id")
    return enriched.select(*points.columns, *values)
