"""Filter, clean and deduplicate points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from stridelake import rules
from stridelake.functions.geo import has_gps_fix, grid_cell_index
from stridelake.functions.times import parse_instant
from stridelake.functions.values import all_of, evaluate_once
from stridelake.schemas import POINT


def with_event_time(df: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Add the parsed event time as `ts`, or null if it cannot be parsed."""
    return df.withColumn("ts", evaluate_once(parse_instant(col(timestamp_col))))


def filter_timed(points: DataFrame) -> DataFrame:
    """Keep points with a valid event time `ts`, parsing it only if the column does not exist yet."""
    parsed = points if "ts" in points.columns else with_event_time(points)
    return parsed.where(col("ts").isNotNull())


def filter_with_session(df: DataFrame) -> DataFrame:
    return df.where(col("session_id").isNotNull())


def filter_session_points(points: DataFrame) -> DataFrame:
    """Keep points with a session id and a valid event time, even if other fields are missing."""
    return filter_timed(filter_with_session(points))


def is_complete() -> Column:
    """Check that a point has every field required for scoring. Only nulls count as missing."""
    return all_of(col(name).isNotNull() for name in rules.REQUIRED_POINT_FIELDS)


def drop_incomplete(points: DataFrame) -> DataFrame:
    return points.where(is_complete())


def fill_defaults(points: DataFrame) -> DataFrame:
    """Fill missing optional measurements with their defaults."""
    return points.fillna(rules.POINT_DEFAULTS)


def clean(points: DataFrame) -> DataFrame:
    """Drop points that lack a field required for scoring, and fill missing optional measurements."""
    return fill_defaults(drop_incomplete(points))


def fixes(points: DataFrame) -> DataFrame:
    """Keep points with a GPS fix and add their grid cell as `cell_row` and `cell_col`."""
    latitude = col("latitude")
    longitude = col("longitude")
    return points.where(has_gps_fix(latitude, longitude)).withColumns(
        {"cell_row": grid_cell_index(latitude), "cell_col": grid_cell_index(longitude)}
    )


def deduplicate_points(points: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Deduplicate points, keeping the earliest arrival and computing `extra_aggs` over each group of duplicates.

    Duplicates are combined map-side before the shuffle, so a point can be resent any number of times.
    """
    # Grouping normalises -0.0 to 0.0, so read double columns from the selected row instead of the grouping key.
    double_cols = [name for name, dtype in POINT.items() if dtype == "double"]
    first_arrival = F.min(struct("received_at", "point_id", *double_cols)).alias(
        "first"
    )
    return (
        points.groupBy(*POINT)
        .agg(
            first_arrival,
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .select(
            "first.point_id",
            "first.received_at",
            *(f"first.{name}" if name in double_cols else name for name in POINT),
            *extra_aggs,
        )
    )


def get_last_arrival_time(df: DataFrame) -> Column:
    """Return the latest `received_at` ('now' for a static table) as a literal, so time filters can skip files."""
    (micros,) = df.agg(unix_micros(F.max("received_at"))).first()
    return timestamp_micros(lit(micros).cast("long"))
