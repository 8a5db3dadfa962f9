"""Streaming efficiency metrics over sliding windows.

A window is re-emitted whenever a batch updates it. The watermark is shared across sessions: a window closes
and its state is evicted once any session reports an event time past the window end plus the allowed lateness.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from stridelake import rules
from stridelake.functions.times import DAY_SECONDS, add_seconds
from stridelake.operators.efficiency import WINDOW_STATS_SCHEMA, sliding_stats
from stridelake.operators.points import filter_session_points
from stridelake.operators.skew import top_n_per_key
from stridelake.sources.stored import StoredTable, keep_latest_by
from stridelake.streaming.runtime import MicroBatch, Deployment

_KEY_COLUMNS = ("session_id", "window_start")
_FACTOR_SCHEMA = {
    name: WINDOW_STATS_SCHEMA[name]
    for name in (*_KEY_COLUMNS, "window_end", "efficiency_factor")
}
_REVISION_SCHEMA = {"revision": "bigint", **_FACTOR_SCHEMA}

# Spark's initial watermark is the Unix epoch, which would drop points from a watch reset to 1970 in a time zone
# ahead of UTC. Event times are therefore shifted forward exactly 2,000 years in the query and its progress reports.
_CLOCK_SHIFT_SECONDS = 730_485 * DAY_SECONDS


def window_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table holding the latest revision of each window."""
    return StoredTable(
        spark,
        f"{output}/windows",
        WINDOW_STATS_SCHEMA,
        keep_latest_by(*_KEY_COLUMNS),
        dated_by="window_start",
    )


def factor_feed(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of latest windows per session, including those with a null efficiency factor."""

    def merge(df: DataFrame) -> DataFrame:
        return _keep_latest_windows(keep_latest_by(*_KEY_COLUMNS)(df))

    return StoredTable(spark, f"{output}/efficiency_feed", _FACTOR_SCHEMA, merge)


def read_factor_feed(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest non-null efficiency factors for each session."""
    return factor_feed(spark, output).read().dropna(subset="efficiency_factor")


def revision_log(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of latest efficiency factor revisions across all sessions. `revision` is the batch ID."""
    return StoredTable(
        spark,
        f"{output}/efficiency_revisions",
        _REVISION_SCHEMA,
        _keep_latest_revisions,
    )


def start_windows(
    points: DataFrame,
    deployment: Deployment,
    lateness_seconds: int = rules.LATENESS_SECONDS,
) -> StreamingQuery:
    """Start a query that upserts windows into the window table and the efficiency feed."""
    table = window_table(points.sparkSession, deployment.output)
    feed = factor_feed(points.sparkSession, deployment.output)

    def write_batch(batch: MicroBatch) -> None:
        with batch.cached() as updated_windows:
            batch.add_to(table)
            feed.add(_keep_latest_windows(updated_windows), batch.label)

    return deployment.start_aggregate(
        "windows", _aggregate_windows(points, lateness_seconds), write_batch
    )


def start_revision_log(
    points: DataFrame,
    deployment: Deployment,
    lateness_seconds: int = rules.LATENESS_SECONDS,
) -> StreamingQuery:
    """Start a query that appends efficiency factor revisions to a bounded log, to monitor convergence."""
    log_table = revision_log(points.sparkSession, deployment.output)

    def write_batch(batch: MicroBatch) -> None:
        batch.add_to(
            log_table,
            _keep_latest_revisions(
                batch.rows.withColumn("revision", lit(batch.number))
            ),
        )

    factors = _aggregate_windows(points, lateness_seconds).dropna(
        subset="efficiency_factor"
    )
    return deployment.start_aggregate("revision_log", factors, write_batch)


def get_event_time_stats(query: StreamingQuery) -> dict[str, datetime]:
    """Return the unshifted `watermark` and `min`, `avg` and `max` event times of a window query's last batch.

    Use these to monitor query lag. Values that are not yet available are omitted.
    """
    progress = query.lastProgress
    shifted_times = (
        {
            name: datetime.fromisoformat(text)
            for name, text in progress.eventTime.items()
        }
        if progress
        else {}
    )
    epoch = datetime.fromtimestamp(0, UTC)
    return {
        name: ts - timedelta(seconds=_CLOCK_SHIFT_SECONDS)
        for name, ts in shifted_times.items()
        if ts != epoch
    }


def _aggregate_windows(points: DataFrame, lateness_seconds: int) -> DataFrame:
    shifted_points = filter_session_points(points).withColumn(
        "ts", add_seconds(col("ts"), _CLOCK_SHIFT_SECONDS)
    )
    stats = sliding_stats(
        shifted_points.withWatermark("ts", f"{lateness_seconds} seconds")
    )
    boundary_columns = ("window_start", "window_end")
    return stats.withColumns(
        {
            name: add_seconds(col(name), -_CLOCK_SHIFT_SECONDS)
            for name in boundary_columns
        }
    )


def _keep_latest_windows(windows: DataFrame) -> DataFrame:
    # A revision can set a factor to null, so null-factor windows are retained too, under a separate limit.
    flagged = windows.withColumn("has_factor", col("efficiency_factor").isNotNull())
    latest = top_n_per_key(
        flagged,
        ["session_id", "has_factor"],
        [desc("window_start")],
        rules.EFFICIENCY_FEED_LENGTH,
    )
    return latest.drop("has_factor", "rank")


def _keep_latest_revisions(revisions: DataFrame) -> DataFrame:
    sort_order = [desc(name) for name in ("revision", "window_start", "session_id")]
    return revisions.orderBy(*sort_order).limit(rules.EFFICIENCY_FEED_LENGTH)
