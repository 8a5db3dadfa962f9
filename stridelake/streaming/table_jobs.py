"""Streaming jobs that read from the decoded tables instead of the topics. Scoring uses the elevation rule."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.fatigue import ELEVATION_RULE
from stridelake.operators.feeds import with_entry_number, select_tracking_entries
from stridelake.operators.points import clean, filter_session_points
from stridelake.operators.summaries import run_statuses
from stridelake.schemas import CONDITIONS
from stridelake.sources.stored import Transform, StoredTable
from stridelake.sources.tables import stream_table
from stridelake.streaming import alerts, copies, enrichment, feeds, sessions, windows
from stridelake.streaming.runtime import Deployment, run


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _score_points(points: DataFrame) -> DataFrame:
    return ELEVATION_RULE.score(filter_session_points(clean(points)))


@dataclass(frozen=True)
class TableJob:
    """A job that streams the `inputs` tables, applies `prepare` to each and maintains the `stored` table."""

    start: Callable[..., StreamingQuery]
    stored: Callable[[SparkSession, str], StoredTable]
    inputs: tuple[str, ...] = ("run_points",)
    prepare: Transform = _identity
    present: Transform = _identity

    def run(
        self, spark: SparkSession, input_dir: str, deployment: Deployment
    ) -> DataFrame:
        """Stream the tables in `input_dir` until the query terminates, then return its stored output."""
        run(
            self.start(
                *(
                    self.prepare(stream_table(spark, input_dir, name))
                    for name in self.inputs
                ),
                deployment
            )
        )
        return self.present(self.stored(spark, deployment.output).read())


TABLE_JOBS = {
    "alerts": TableJob(alerts.start_alerts, alerts.alert_table, prepare=_score_points),
    "status_changes": TableJob(
        alerts.start_status_changes, alerts.status_change_log, prepare=_score_points
    ),
    "tracking": TableJob(
        feeds.start_tracking,
        feeds.position_feed,
        present=lambda feed: select_tracking_entries(with_entry_number(feed)),
    ),
    "enrichment": TableJob(
        enrichment.start_enrichment,
        enrichment.enriched_points,
        inputs=("run_points", "weather_readings", "air_readings"),
        present=lambda points: points.select(
            "point_id", "session_id", "ts", *CONDITIONS
        ),
    ),
    "unique_points": TableJob(copies.start_dropping_copies, copies.unique_points),
    "windows": TableJob(windows.start_windows, windows.window_table),
    "runs": TableJob(sessions.start_runs, sessions.run_table, present=run_statuses),
}
