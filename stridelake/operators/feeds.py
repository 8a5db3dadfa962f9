"""Live feeds of each session's latest entries by event time, and the dashboard panel queries over them.

Input points must be scored and have a `session_id` and `ts`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    max_by,
    row_number,
    struct,
)

from stridelake import rules
from stridelake.functions.measures import efficiency_band, fatigue_status
from stridelake.functions.times import time_range_prefilter, add_seconds
from stridelake.operators.skew import HotKeys, HotKeyFinder, top_n_per_key

POINT_ORDER = ("ts", "point_id")
WINDOW_ORDER = ("window_start",)


def newest_points(
    points: DataFrame,
    length: int = rules.POINT_FEED_LENGTH,
    search: HotKeyFinder = HotKeys.find,
) -> DataFrame:
    """Return each session's latest `length` points. Late-arriving points are ranked by event time."""
    newest_first = [desc(name) for name in POINT_ORDER]
    return top_n_per_key(
        points,
        ["session_id"],
        newest_first,
        length,
        spread_by="point_id",
        search=search,
    ).drop("rank")


def get_latest_efficiency_factors(
    windows: DataFrame, length: int = rules.EFFICIENCY_FEED_LENGTH
) -> DataFrame:
    """Return each session's latest `length` windows with a non-null efficiency factor."""
    factors = windows.dropna(subset="efficiency_factor").select(
        "session_id", "window_start", "window_end", "efficiency_factor"
    )
    return top_n_per_key(
        factors, ["session_id"], [desc(name) for name in WINDOW_ORDER], length
    ).drop("rank")


def with_entry_number(feed: DataFrame, order: Sequence[str] = POINT_ORDER) -> DataFrame:
    """Add `entry_no` to an already truncated feed, starting at 1 for each session's oldest entry."""
    return feed.withColumn(
        "entry_no", row_number().over(Window.partitionBy("session_id").orderBy(*order))
    )


def select_tracking_entries(feed: DataFrame) -> DataFrame:
    """Select the live map's columns from a numbered point feed."""
    distance = col("distance").alias("dist")
    return feed.select(
        "point_id",
        "session_id",
        "entry_no",
        "latitude",
        "longitude",
        distance,
        "timestamp",
    )


def select_metrics_entries(feed: DataFrame) -> DataFrame:
    """Select the heart rate and fatigue panels' columns from a numbered point feed."""
    return feed.select(
        "point_id",
        "session_id",
        "entry_no",
        col("heart_rate").alias("hr"),
        col("cadence").alias("cad"),
        "expected_hr",
        col("fatigue_alert").cast("string"),
        "fatigue_delta",
        "fatigue_threshold",
        "timestamp",
    )


def select_panel_ranges(point_feed: DataFrame, factor_feed: DataFrame) -> DataFrame:
    """Select each panel's rows from the numbered feeds, from the oldest entry up to the panel's row limit."""

    def select_panel_rows(
        feed: DataFrame, time_column: str, **panel_measures: str
    ) -> DataFrame:
        panel_structs = [
            struct(
                lit(panel).alias("panel"),
                lit(rules.PANEL_ROW_LIMITS[panel]).alias("length"),
                col(measure).cast("double").alias("reading"),
            )
            for panel, measure in panel_measures.items()
        ]
        return (
            feed.select(
                "session_id",
                "entry_no",
                col(time_column).alias("ts"),
                inline(array(*panel_structs)),
            )
            .where(col("entry_no") <= col("length"))
            .select("panel", "session_id", "entry_no", "ts", "reading")
        )

    point_rows = select_panel_rows(
        point_feed,
        "ts",
        route="distance",
        heart_rate="heart_rate",
        fatigue="fatigue_alert",
    )
    return point_rows.unionByName(
        select_panel_rows(factor_feed, "window_start", efficiency="efficiency_factor")
    )


def get_active_session_id(points: DataFrame) -> Column:
    """Return the session id of the most recently received point as a scalar subquery."""
    return (
        points.orderBy(desc("received_at"), desc("point_id"))
        .select("session_id")
        .limit(1)
        .scalar()
    )


def get_session_feed(
    points: DataFrame, session_id: Column, length: int = rules.POINT_FEED_LENGTH
) -> DataFrame:
    """Return the latest points of a single session without shuffling other sessions' data."""
    session_points = points.where(col("session_id") == session_id)
    return session_points.orderBy(*(desc(name) for name in POINT_ORDER)).limit(length)


def get_recent_heart_rates(
    points: DataFrame, now: Column, lookback_seconds: int = rules.LIVE_RANGE_SECONDS
) -> DataFrame:
    """Return actual and expected heart rates in the lookback window ending at `now`, with inclusive bounds."""
    start = add_seconds(now, -lookback_seconds)
    recent = points.where(
        time_range_prefilter(col("timestamp"), start, now)
        & col("ts").between(start, now)
    )
    return recent.select(
        "point_id", "session_id", "ts", col("heart_rate").alias("hr"), "expected_hr"
    )


def get_latest_state(points: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each session's latest point with its fatigue status and last known efficiency factor."""
    display_columns = [
        "ts",
        "latitude",
        "longitude",
        "distance",
        "heart_rate",
        "expected_hr",
    ]
    latest_point = max_by(
        struct(*display_columns, "fatigue_alert"), struct(*POINT_ORDER)
    )
    latest_factors = (
        windows.dropna(subset="efficiency_factor")
        .groupBy("session_id")
        .agg(max_by("efficiency_factor", "window_start").alias("efficiency_factor"))
    )
    return (
        points.groupBy("session_id")
        .agg(latest_point.alias("newest"))
        .join(latest_factors, "session_id", "left")
        .select(
            "session_id",
            *(f"newest.{name}" for name in display_columns),
            fatigue_status(col("newest.fatigue_alert")).alias("status"),
            "efficiency_factor",
            efficiency_band(col("efficiency_factor")).alias("efficiency_band"),
        )
    )
