"""Dashboard views over the streaming application's output folder.

Each view takes a Spark session and the output path. Time ranges end at the current wall-clock time
unless overridden by a `selection`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, now

from stridelake import rules
from stridelake.operators import alerts, feeds, trends
from stridelake.operators.environment import fill_condition_defaults
from stridelake.operators.points import filter_session_points
from stridelake.operators.trends import DashboardFilter
from stridelake.schemas import PROVENANCE
from stridelake.sources.history import HistoryTable
from stridelake.streaming.alerts import raised_alerts
from stridelake.streaming.context import read_context
from stridelake.streaming.feeds import scored_feed
from stridelake.streaming.repair import quarantine
from stridelake.streaming.sessions import summary_table
from stridelake.streaming.tail import tailed_messages
from stridelake.streaming.windows import read_factor_feed, revision_log, window_table


def scored_messages(spark: SparkSession, output: str) -> DataFrame:
    """Return the scored history, keyed by each point's source message ID."""
    history = HistoryTable(spark, output).read()
    return history.withColumnRenamed("point_id", "message_id").drop(
        "received_at", "ts", *PROVENANCE
    )


def tracking(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest positions for each session."""
    return feeds.select_tracking_entries(_read_point_feed(spark, output))


def metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest heart rates and fatigue flags for each session."""
    return feeds.select_metrics_entries(_read_point_feed(spark, output))


def efficiency(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest efficiency factors for each session."""
    return feeds.with_entry_number(read_factor_feed(spark, output), feeds.WINDOW_ORDER)


def revisions(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest efficiency factor revisions, if revision logging is enabled."""
    return revision_log(spark, output).read()


def panels(spark: SparkSession, output: str) -> DataFrame:
    """Return the range of each feed used by the live panels."""
    return feeds.select_panel_ranges(
        _read_point_feed(spark, output), efficiency(spark, output)
    )


def heart_rates(spark: SparkSession, output: str) -> DataFrame:
    """Return actual and expected heart rates for the last five minutes."""
    recent_points = HistoryTable(spark, output).read_recent(
        now(), rules.LIVE_RANGE_SECONDS
    )
    return feeds.get_recent_heart_rates(filter_session_points(recent_points), now())


def current_run(spark: SparkSession, output: str) -> DataFrame:
    """Return the feed for the most recently active session."""
    feed = scored_feed(spark, output).read()
    return feeds.with_entry_number(
        feeds.get_session_feed(feed, feeds.get_active_session_id(feed))
    )


def conditions(spark: SparkSession, output: str) -> DataFrame:
    """The temperature, humidity and air quality that were reported last, per session and overall."""
    return read_context(spark, output)


def tailed(spark: SparkSession, output: str) -> DataFrame:
    """Return the decoded messages stored by the tail query."""
    return tailed_messages(spark, output).read()


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    """Return the point messages that could not be repaired, with their failure reasons."""
    return quarantine(spark, output).read()


def runners(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest position, heart rate, status and efficiency for each session."""
    return feeds.get_latest_state(
        scored_feed(spark, output).read(), read_factor_feed(spark, output)
    )


def live_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the critical alerts raised by the scoring query, each with its triggering message."""
    return raised_alerts(spark, output).read()


def alert_evaluations(spark: SparkSession, output: str) -> DataFrame:
    """Return per-session metrics for each alert rule evaluation, joined to the resulting alert, if any."""
    evaluations = alerts.evaluation_figures(
        filter_session_points(HistoryTable(spark, output).read_uncorrected())
    )
    return evaluations.join(
        live_alerts(spark, output).drop("flagged_points"),
        ["session_id", "evaluated_at"],
        "left",
    )


def fired_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return critical alerts computed from the current history, including any corrections."""
    return alerts.critical_alerts(
        filter_session_points(HistoryTable(spark, output).read())
    )


def firing_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the sessions that are currently critical, for a notifier to poll."""
    recent_points = HistoryTable(spark, output).read_recent(
        now(), rules.ALERT_PERIOD_SECONDS + rules.ALERT_LOOKBACK_SECONDS
    )
    return alerts.firing_alerts(filter_session_points(recent_points), now())


def summaries(
    spark: SparkSession,
    output: str,
    session_id: str | None = None,
    days: int = rules.HISTORY_RANGE_DAYS,
) -> DataFrame:
    """Return summaries from the last `days` days, optionally filtered to one session."""
    return trends.filter_summaries(
        summary_table(spark, output).read(), now(), days, session_id
    )


def session_picker(spark: SparkSession, output: str) -> DataFrame:
    """Return the session IDs available in the session picker."""
    return trends.list_session_options(summary_table(spark, output).read())


def trend(
    spark: SparkSession, output: str, selection: DashboardFilter = DashboardFilter()
) -> DataFrame:
    """Return mean heart rate and cadence in 30-day buckets for the selected sessions."""
    return trends.compute_bucket_trend(summary_table(spark, output).read(), selection)


def headlines(
    spark: SparkSession, output: str, selection: DashboardFilter = DashboardFilter()
) -> DataFrame:
    """Return heart rate and cadence KPIs for the selected sessions, over the full range and its last 30 days."""
    _, end_time = selection.bounds()
    return trends.headlines(
        selection.of(summary_table(spark, output).read()), coalesce(end_time, now())
    )


def history_panel(
    spark: SparkSession, output: str, selection: DashboardFilter = DashboardFilter()
) -> DataFrame:
    """Return the trend for the selected sessions, along with the KPIs and their bands."""
    return trends.compute_trend_with_headlines(
        summary_table(spark, output).read(), selection
    )


def scored_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return session summaries joined to per-session aggregates from the scored history."""
    history_stats = (
        HistoryTable(spark, output)
        .read()
        .dropna(subset="session_id")
        .groupBy("session_id")
    )
    history_stats = history_stats.agg(
        count("*").alias("scored_points"),
        count_if("fatigue_alert").alias("flagged_points"),
        F.max("temperature").alias("max_temperature"),
        avg("aqi").alias("avg_aqi"),
    )
    summaries = summary_table(spark, output).read()
    return (
        summaries.select(
            "session_id", "points_count", "avg_hr", "avg_cadence", "last_ts"
        )
        .join(history_stats, "session_id", "left")
        .fillna(0, ["scored_points", "flagged_points"])
    )


def reconciliation(spark: SparkSession, output: str) -> DataFrame:
    """Join the streaming queries' outputs by session so that they can be checked for consistency."""
    window_counts = (
        window_table(spark, output)
        .read()
        .groupBy("session_id")
        .agg(count("*").alias("window_rows"))
    )
    sessions = scored_sessions(spark, output).select(
        "session_id",
        "points_count",
        "avg_hr",
        col("scored_points").alias("history_rows"),
    )
    return fill_condition_defaults(
        sessions.join(window_counts, "session_id", "left")
        .fillna(0, ["window_rows"])
        .join(read_context(spark, output).drop("scope"), "session_id", "left")
    )


def _read_point_feed(spark: SparkSession, output: str) -> DataFrame:
    return feeds.with_entry_number(scored_feed(spark, output).read())
