"""Streaming fatigue alerts and status changes, derived from scored points with a `session_id` and `ts`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.alerts import AlertRule, alerts_with_causes, critical_alerts
from stridelake.operators.statuses import (
    SESSION_STATUS_SCHEMA,
    STATUS_CHANGE_SCHEMA,
    status_changes,
    update_statuses,
)
from stridelake.scratch import cached
from stridelake.sources.history import HistoryTable
from stridelake.sources.stored import StoredTable, keep_latest_by
from stridelake.streaming.ranges import TimeRanges
from stridelake.streaming.runtime import MicroBatch, Deployment

_KEY_COLUMNS = ["session_id", "evaluated_at"]
_ALERT_SCHEMA = {
    "session_id": "string",
    "evaluated_at": "timestamp",
    "flagged_points": "bigint",
    "severity": "string",
}


def alert_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the alert table, keyed by session and evaluation time."""
    return StoredTable(
        spark, f"{output}/alerts", _ALERT_SCHEMA, keep_latest_by(*_KEY_COLUMNS)
    )


def start_alerts(scored: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Start a query that writes an alert once its count exceeds the threshold and updates it as points arrive.

    There is no watermark, so replayed historical runs still trigger alerts.
    """
    table = alert_table(scored.sparkSession, deployment.output)
    return deployment.start_aggregate(
        "alerts", critical_alerts(scored), lambda batch: batch.add_to(table)
    )


def raised_alerts(spark: SparkSession, output: str) -> StoredTable:
    """Return the live scoring alert table: one row per session and evaluation, with the triggering message ID."""
    fields = _ALERT_SCHEMA | {"raised_by": "bigint"}
    return StoredTable(
        spark,
        f"{output}/raised_alerts",
        fields,
        keep_latest_by(*_KEY_COLUMNS),
        dated_by="evaluated_at",
    )


def raise_alerts(
    new_points: DataFrame, label: str, output: str, rule: AlertRule = AlertRule()
) -> None:
    """Upsert the alerts triggered or updated by a batch. Its points must already be in the history table.

    The history holds each flagged point exactly once, so affected evaluations are recomputed from the
    surrounding time range. This is stateless and stays correct across restarts and for arbitrarily late data.
    """
    history = HistoryTable(new_points.sparkSession, output)
    table = raised_alerts(new_points.sparkSession, output)
    with cached(_select_flagged_points(new_points)) as flagged:
        ranges = TimeRanges.around(
            flagged, rule.lookback_seconds, rule.lookback_seconds
        )
        if not ranges.bounds:
            return
        if history.holds_only(label, ranges.dates):
            table.add(alerts_with_causes(flagged, rule), label)
            return
        with cached(
            _select_flagged_points(
                history.read_uncorrected(ranges.narrow, ranges.dates)
            )
        ) as flagged_history:
            affected_keys = rule.evaluations(flagged).select(*_KEY_COLUMNS).distinct()
            table.add(
                alerts_with_causes(flagged_history, rule).join(
                    affected_keys, _KEY_COLUMNS, "left_semi"
                ),
                label,
            )


def _select_flagged_points(scored: DataFrame) -> DataFrame:
    """Filter to flagged points and select only the columns needed for alerting."""
    return scored.where("fatigue_alert").select(
        "session_id", "received_at", "point_id", "ts", "fatigue_alert"
    )


def status_change_log(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/status_changes", STATUS_CHANGE_SCHEMA)


def status_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/statuses", SESSION_STATUS_SCHEMA, keep_latest_by("session_id")
    )


def start_status_changes(scored: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Start a query that appends an event for each session status transition.

    State is kept in a table because a stateful function would process all of a session's points in one task.
    """
    spark = scored.sparkSession
    change_log = status_change_log(spark, deployment.output)
    statuses = status_table(spark, deployment.output)

    def write_batch(batch: MicroBatch) -> None:
        # Commit statuses last, so that a retry before that commit sees the same state as the first attempt.
        with batch.cached() as points, batch.of_its_sessions(
            statuses
        ) as previous_statuses:
            change_log.add(status_changes(points, previous_statuses), batch.label)
            statuses.add(
                update_statuses(
                    points, previous_statuses, change_log.read_load(batch.label)
                ),
                batch.label,
            )

    flags = scored.select(
        "session_id", "received_at", "point_id", "ts", "fatigue_alert"
    )
    return deployment.start("status_changes", flags, write_batch)
