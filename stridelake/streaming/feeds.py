"""Feed tables that serve each session's latest points to the live map and panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.feeds import newest_points
from stridelake.operators.points import clean, filter_session_points
from stridelake.schemas import SCORED_POINTS
from stridelake.sources.stored import StoredTable
from stridelake.streaming.runtime import MicroBatch, Deployment

_BASE_COLUMNS = ("point_id", "session_id", "ts", "timestamp")
_TRACKING_COLUMNS = (*_BASE_COLUMNS, "latitude", "longitude", "distance")
_METRIC_COLUMNS = (
    "heart_rate",
    "cadence",
    "expected_hr",
    "fatigue_alert",
    "fatigue_delta",
    "fatigue_threshold",
)


def _feed_table(spark: SparkSession, path: str, *columns: str) -> StoredTable:
    return StoredTable(
        spark, path, {name: SCORED_POINTS[name] for name in columns}, newest_points
    )


def position_feed(spark: SparkSession, output: str) -> StoredTable:
    """Return the standalone tracking feed table, which does not depend on scoring."""
    return _feed_table(spark, f"{output}/position_feed", *_TRACKING_COLUMNS)


def scored_feed(spark: SparkSession, output: str) -> StoredTable:
    """Return the table shared by live scoring's tracking and metrics feeds, which contain the same points."""
    return _feed_table(
        spark,
        f"{output}/scored_feed",
        *_TRACKING_COLUMNS,
        "received_at",
        *_METRIC_COLUMNS,
    )


def start_tracking(points: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Start a query that maintains the latest positions of each session."""
    feed = position_feed(points.sparkSession, deployment.output)

    def write_batch(batch: MicroBatch) -> None:
        feed.add(newest_points(filter_session_points(batch.rows)), batch.label)

    positions = clean(points).select(
        *(name for name in _TRACKING_COLUMNS if name != "ts")
    )
    return deployment.start("tracking", positions, write_batch)
