"""Compaction jobs for tables written by the streaming queries, run outside their micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from stridelake.functions.times import utc_date
from stridelake.sources.history import HistoryTable, readings_log
from stridelake.sources.stored import EVENT_DATE
from stridelake.streaming import alerts, enrichment, feeds, scoring, sessions, windows

_LIVE_TABLES = (
    readings_log,
    scoring.session_conditions,
    feeds.scored_feed,
    feeds.position_feed,
    alerts.raised_alerts,
    alerts.alert_table,
    alerts.status_table,
    windows.window_table,
    windows.factor_feed,
    sessions.summary_table,
    sessions.run_table,
    enrichment.enriched_points,
)


def compact_live_tables(spark: SparkSession, output_dir: str) -> None:
    """Fully compact each table, including large loads, dropping superseded rows and excess feed entries."""
    for table_factory in _LIVE_TABLES:
        table_factory(spark, output_dir).compact()


def compact_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the history table's small files by date in one commit, and return row and file counts per date."""
    history = HistoryTable(spark, output_dir)
    files_before = history.files_per_date()
    history.compact()
    report = history.read().groupBy(utc_date("ts").alias(EVENT_DATE))
    report = report.agg(
        count("*").alias("points"),
        count_distinct("session_id").alias("sessions"),
        count_if("fatigue_alert").alias("flagged_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    for name, file_counts in (
        ("files_before", files_before),
        ("files_after", history.files_per_date()),
    ):
        report = report.join(
            file_counts.toDF("day", name), col(EVENT_DATE).eqNullSafe(col("day"))
        ).drop("day")
    return report
