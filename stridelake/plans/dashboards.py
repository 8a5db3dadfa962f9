"""Live and history dashboard queries over the points table. The latest arrival time is used as the current time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridelake import rules
from stridelake.jobs.summaries import merge_monthly_loads, read_summaries
from stridelake.operators import feeds, trends
from stridelake.operators.efficiency import sliding_stats
from stridelake.operators.points import get_last_arrival_time, filter_session_points
from stridelake.operators.summaries import (
    to_records,
    aggregate_by_place_and_month,
    summarize,
)
from stridelake.plans import inputs
from stridelake.scratch import new_scratch_path
from stridelake.streaming.sessions import summary_table

FIRST_QUARTER = trends.DashboardFilter(
    since=datetime(2025, 1, 1, tzinfo=UTC), until=datetime(2025, 4, 1, tzinfo=UTC)
)


def _build_point_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.with_entry_number(
        feeds.newest_points(inputs.score_session_points(inputs.points(spark, folder)))
    )


def metrics_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 1,000 heart rate and fatigue entries per session.

    Entries are ordered by event time, so a late-arriving point never evicts a newer one. Numbering starts at the
    oldest retained entry.
    """
    return feeds.select_metrics_entries(_build_point_feed(spark, folder))


def efficiency_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 100 efficiency factors per session."""
    windows = sliding_stats(filter_session_points(inputs.points(spark, folder)))
    entries = feeds.with_entry_number(
        feeds.get_latest_efficiency_factors(windows), feeds.WINDOW_ORDER
    )
    return entries.select(
        "session_id", "window_start", "window_end", "entry_no", "efficiency_factor"
    )


def feed_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range that each live panel reads from its capped feed, starting at the oldest entry.

    A panel that requests fewer entries than the feed contains misses the most recent ones; use
    `live_dashboard_job` for the latest values.
    """
    return feeds.select_panel_ranges(
        _build_point_feed(spark, folder), efficiency_feed(spark, folder)
    )


def heart_rate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and expected heart rate over the last five minutes for all sessions."""
    points = inputs.points(spark, folder)
    return feeds.get_recent_heart_rates(
        inputs.score_session_points(points), get_last_arrival_time(points)
    )


def active_session_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live feed for the active session, defined as the one with the latest arrival."""
    scored = inputs.score_session_points(inputs.points(spark, folder))
    entries = feeds.with_entry_number(
        feeds.get_session_feed(scored, feeds.get_active_session_id(scored))
    )
    measure_cols = (
        col(name).alias(rules.FIELD_ALIASES[name])
        for name in ("distance", "heart_rate", "cadence")
    )
    return entries.select(
        "point_id",
        "session_id",
        "entry_no",
        "ts",
        "latitude",
        "longitude",
        *measure_cols
    )


def live_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's latest position, actual and expected heart rate, fatigue status and efficiency.

    One row per session that has a complete point with a valid event time. Efficiency comes from the latest window
    with a non-null value.
    """
    points = inputs.points(spark, folder)
    return feeds.get_latest_state(
        inputs.score_session_points(points),
        sliding_stats(filter_session_points(points)),
    )


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean heart rate, mean cadence, point count and latest event time per session."""
    return summarize(inputs.points(spark, folder))


def summary_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session summaries as records keyed by document ID."""
    return to_records(session_summary(spark, folder)).drop("last_ts")


def session_summary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally merge monthly loads into the stored session summaries and return the summaries with bands.

    Each month is read once and stored as partial aggregates (sums and counts), so the result matches a full
    recompute regardless of load order.
    """
    output_path = new_scratch_path(spark, "summaries")
    merge_monthly_loads(inputs.points(spark, folder), output_path)
    return read_summaries(spark, output_path)


def history_filter(
    spark: SparkSession,
    folder: str,
    session_id: str | None = None,
    days: int = rules.HISTORY_RANGE_DAYS,
) -> DataFrame:
    """Return session summaries from the last `days` days, optionally filtered to one session.

    The time filter applies to each session's latest event time. Aggregates still cover all of its points.
    """
    points = inputs.points(spark, folder)
    return trends.filter_summaries(
        summarize(points), get_last_arrival_time(points), days, session_id
    )


def history_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Average session heart rate and cadence over 30-day buckets, including empty buckets.

    Sessions are weighted equally regardless of duration and bucketed by their latest event time.
    """
    return trends.compute_bucket_trend(session_summary(spark, folder))


def history_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the headline heart rate and cadence metrics with their colour bands.

    Returns four rows: both measures over the last 30 days and over all time. Each headline is the mean of the
    bucket means, so buckets are weighted equally regardless of session count.
    """
    points = inputs.points(spark, folder)
    return trends.headlines(summarize(points), get_last_arrival_time(points))


def history_selection_job(
    spark: SparkSession, folder: str, selection: trends.DashboardFilter = FIRST_QUARTER
) -> DataFrame:
    """Write the summaries and return the trend and headline metrics for a time range, overall and per session.

    The range defaults to the first quarter of 2025. Each trend has one row per 30-day bucket that overlaps the
    range, including empty buckets. The overall trend is omitted if `selection` specifies a session.
    """
    table = summary_table(spark, new_scratch_path(spark, "summaries"))
    table.add(to_records(session_summary(spark, folder)), "archive")
    session_trends = trends.compute_trend_with_headlines(
        table.read(), selection, each_session=True
    )
    if selection.session_id is not None:
        return session_trends
    return trends.compute_trend_with_headlines(table.read(), selection).unionByName(
        session_trends
    )


def session_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to 1,000 distinct session IDs for the session picker."""
    return trends.list_session_options(inputs.points(spark, folder))


def place_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate session count, distance and heart rate by place (parsed from the session ID) and month.

    Sessions are assigned to their start month. IDs that do not match the expected pattern are grouped under the
    unknown place.
    """
    return aggregate_by_place_and_month(
        filter_session_points(inputs.points(spark, folder))
    )
