"""Change detection for a session's live fatigue status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    struct,
    unix_micros,
    zeroifnull,
)

from stridelake.functions.measures import fatigue_status
from stridelake.operators.ordered import OrderedRows, max_before, running_sum

STATUS_CHANGE_SCHEMA = {
    "point_id": "bigint",
    "session_id": "string",
    "change_no": "bigint",
    "ts": "timestamp",
    "status": "string",
}
# Per-session state needed to process later points: latest event time, status at that time and change count.
SESSION_STATUS_SCHEMA = {
    "session_id": "string",
    "ts": "timestamp",
    "fatigue_alert": "boolean",
    "changes": "bigint",
}


def _union_previous_statuses(
    scored_points: DataFrame, prev_statuses: DataFrame
) -> DataFrame:
    """Union points with previous statuses, adding a `claim` priority whose maximum determines a session's status.

    Ties on event time go to the earliest arrival. A previous status counts as arriving before every point.
    """
    combined = scored_points.select(
        "session_id", "received_at", "point_id", "ts", "fatigue_alert"
    ).unionByName(prev_statuses, allowMissingColumns=True)
    priority = struct(
        "ts",
        col("changes").isNotNull().alias("is_known"),
        bitwise_not(unix_micros("received_at")).alias("earliness"),
        bitwise_not("point_id").alias("id_earliness"),
        "fatigue_alert",
    )
    return combined.withColumn("claim", priority)


def status_changes(scored_points: DataFrame, prev_statuses: DataFrame) -> DataFrame:
    """Return the points that change their session's status, continuing from `prev_statuses`.

    Points are processed in arrival order and only count if they advance the session's event time, so late
    points and duplicates are ignored. A session starts with no fatigue alert.
    """
    prev_state = col("standing")
    is_newer = prev_state.isNull() | (col("ts") > prev_state["ts"])
    is_change = is_newer & (
        col("fatigue_alert") != coalesce(prev_state["fatigue_alert"], lit(False))
    )
    is_state_row = col("changes").isNotNull()
    numbered = (
        OrderedRows.of(
            _union_previous_statuses(scored_points, prev_statuses),
            ["session_id"],
            ["received_at", "point_id"],
        )
        .running(standing=max_before(col("claim")))
        .where(is_state_row | is_change)
        .stored()
        .running(change_no=running_sum(coalesce("changes", lit(1))))
    )
    status = fatigue_status(col("fatigue_alert"))
    return (
        numbered.rows.where(~is_state_row)
        .withColumn("status", status)
        .select(*STATUS_CHANGE_SCHEMA)
    )


def update_statuses(
    scored_points: DataFrame, prev_statuses: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each session's status after applying `scored_points` and their `changes`."""
    change_counts = changes.select("session_id", col("change_no").alias("changes"))
    return (
        _union_previous_statuses(scored_points, prev_statuses)
        .unionByName(change_counts, allowMissingColumns=True)
        .groupBy("session_id")
        .agg(
            F.max("claim").alias("claim"), zeroifnull(F.max("changes")).alias("changes")
        )
        .select("session_id", "claim.ts", "claim.fatigue_alert", "changes")
    )
