"""Streaming aggregation of session summaries and run totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.points import filter_session_points
from stridelake.operators.summaries import (
    SUMMARY_RECORD_SCHEMA,
    TOTALS_SCHEMA,
    to_records,
    merge_runs,
    aggregate_run_totals,
    summarize,
)
from stridelake.sources.stored import StoredTable, keep_latest_by
from stridelake.streaming.runtime import Deployment


def summary_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the summary table, with one record per `document_id`.

    The key includes `session_id` so that filters on it are pushed down to the file scan.
    """
    return StoredTable(
        spark,
        f"{output}/summaries",
        SUMMARY_RECORD_SCHEMA,
        keep_latest_by("document_id", "session_id"),
    )


def start_summaries(points: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Start a query that upserts the summary of each session in a batch. Aggregation state never expires."""
    table = summary_table(points.sparkSession, deployment.output)
    return deployment.start_aggregate(
        "summaries", to_records(summarize(points)), lambda batch: batch.add_to(table)
    )


def run_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of totals per run, including runs still in progress."""
    return StoredTable(spark, f"{output}/runs", TOTALS_SCHEMA, merge_runs)


def start_runs(points: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Start a query that incrementally updates runs. Arbitrarily late points can extend a run or merge two runs.

    Spark's session windows only emit a run after it ends, so partial totals are merged instead.
    """
    table = run_table(points.sparkSession, deployment.output)
    measurements = filter_session_points(points).select(
        "session_id", "ts", "heart_rate", "cadence"
    )
    return deployment.start(
        "runs",
        measurements,
        lambda batch: batch.add_to(table, aggregate_run_totals(batch.rows)),
    )
