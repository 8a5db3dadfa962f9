"""Streaming job plans. Each processes an input table as a single backlog and returns the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.model.releases import load_scorer
from stridelake.operators.decoding import decode_vitals
from stridelake.plans import inputs
from stridelake.scratch import new_scratch_path
from stridelake.sources.tables import stream_table
from stridelake.streaming import context, scoring, sessions, views, windows
from stridelake.streaming.runtime import Deployment, run, await_queries
from stridelake.streaming.table_jobs import TABLE_JOBS


def _read_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "topic_messages")


def _run_table_job(spark: SparkSession, folder: str, job: str) -> DataFrame:
    return TABLE_JOBS[job].run(spark, folder, Deployment.one_off(spark, job))


def _run_live_scoring(spark: SparkSession, folder: str, model_folder: str) -> DataFrame:
    deployment = Deployment.one_off(spark, "scoring")
    run(
        scoring.start_scoring(
            _read_message_stream(spark, folder),
            load_scorer(spark, model_folder),
            deployment,
        )
    )
    return views.scored_messages(spark, deployment.output)


def environment_cache_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the current temperature, humidity and air quality up to date from the weather and air topics.

    The last value to arrive wins, each on its own. Returns a row per session that has reported, and one over
    all of them.
    """
    deployment = Deployment.one_off(spark, "context")
    messages = _read_message_stream(spark, folder)
    await_queries(
        context.start_context(messages, topic, deployment)
        for topic in context.CONTEXT_TOPICS
    )
    return context.read_context(spark, deployment.output)


def live_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, then score the point topic and write the results to the history and live feeds.

    Each point is scored using the readings from its own session that arrived before it. Returns the history.
    """
    return _run_live_scoring(spark, folder, inputs.trained_model(spark, folder))


def live_scoring_without_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run live scoring without a trained model. Points are stored but never flagged."""
    return _run_live_scoring(spark, folder, new_scratch_path(spark, "model"))


def live_efficiency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate heart rate, cadence and efficiency from the point topic over one-minute sliding windows.

    A window is written on its first point and upserted as more arrive. Returns the latest version of each window.
    """
    deployment = Deployment.one_off(spark, "windows")
    run(
        windows.start_windows(
            decode_vitals(_read_message_stream(spark, folder)), deployment
        )
    )
    return windows.window_table(spark, deployment.output).read().drop("points")


def session_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one summary record per session from the point topic.

    Incomplete, late and duplicate points are all included, and sessions never expire.
    """
    deployment = Deployment.one_off(spark, "summaries")
    run(
        sessions.start_summaries(
            decode_vitals(_read_message_stream(spark, folder)), deployment
        )
    )
    return sessions.summary_table(spark, deployment.output).read().drop("last_ts")


def fatigue_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raise a critical alert whenever a session has more than eight fatigued points within 15 seconds.

    Returns one alert per session and evaluation. Late points are always included.
    """
    return _run_table_job(spark, folder, "alerts")


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an event whenever a session's live fatigue status changes.

    A point can change the status only if its event time is later than any already received for its session.
    """
    return _run_table_job(spark, folder, "status_changes")


def tracking_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest 1,000 positions per session for the live map."""
    return _run_table_job(spark, folder, "tracking")


def stream_enrich_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the point stream with weather and air quality readings using an as-of join with a one-hour lookback.

    Each point is written immediately and updated if a matching reading arrives later.
    """
    return _run_table_job(spark, folder, "enrichment")


def stream_drop_resent_points(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate points that are redelivered by producers or retries.

    Duplicates match on all nine point fields. The first arrival is kept, with no time limit on deduplication.
    """
    return _run_table_job(spark, folder, "unique_points")


def stream_run_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Split each session into runs at inactivity gaps over 30 minutes, and mark each run as finished or running.

    Returns one row per run. A run is finished once the maximum event time across all sessions is more than
    30 minutes past its end.
    """
    return _run_table_job(spark, folder, "runs")
