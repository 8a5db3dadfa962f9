"""Job entry points. Each public function is a CLI command, and its parameters are that command's options."""

import inspect
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake import rules
from stridelake.jobs import (
    catalog,
    end_to_end,
    history,
    ingestion,
    summaries,
    training,
    upkeep,
)
from stridelake.model.releases import load_scorer
from stridelake.operators.decoding import decode_vitals
from stridelake.operators.fatigue import ELEVATION_RULE, Scorer
from stridelake.operators.trends import DashboardFilter
from stridelake.plans import inputs
from stridelake.plans.index import PLANS, get_public_functions
from stridelake.sources.history import HistoryTable, readings_log
from stridelake.sources.parts import PartStore
from stridelake.sources.payloads import stream_event_lines
from stridelake.sources.topics import FolderTopics, open_topics
from stridelake.streaming import views
from stridelake.streaming.application import run_application
from stridelake.streaming.context import start_contexts
from stridelake.streaming.repair import run_repair
from stridelake.streaming.routing import start_routing
from stridelake.streaming.runtime import (
    LIVE_TRIGGER_INTERVAL,
    Deployment,
    run,
    await_queries,
)
from stridelake.streaming.scoring import start_scoring, start_shared_scoring
from stridelake.streaming.table_jobs import TABLE_JOBS
from stridelake.streaming.tail import start_tail
from stridelake.streaming.windows import start_revision_log

VIEWS = get_public_functions(views)


def update_catalog(
    spark: SparkSession, landing: str, output: str, whole_files: bool = False
) -> DataFrame:
    """Upsert landed activity headers into the catalog, keeping the latest version of each activity."""
    catalog.update_catalog(spark, landing, output, whole_files)
    return catalog.read_catalog(spark, output)


def ingest(
    spark: SparkSession, landing: str, output: str, whole_files: bool = False
) -> None:
    """Assign session ids to newly landed activities and write their events to OUTPUT/events as JSON lines."""
    ingestion.ingest(spark, landing, output, whole_files)


def route(
    spark: SparkSession, events: str, topics: str, progress: str, once: bool = False
) -> None:
    """Normalise raw JSON events and route each to its topic."""
    run(
        start_routing(
            stream_event_lines(spark, events),
            open_topics(topics),
            _build_deployment(topics, progress, once),
        )
    )


def live(
    spark: SparkSession,
    topics: str,
    model: str,
    output: str,
    progress: str,
    once: bool = False,
    batch_limit: int | None = None,
) -> None:
    """Run the live application: weather and air context, scoring, alerts, efficiency windows and summaries."""
    deployment = _build_deployment(output, progress, once)
    run_application(
        spark, open_topics(topics, batch_limit), load_scorer(spark, model), deployment
    )


def score(
    spark: SparkSession,
    topics: str,
    model: str,
    output: str,
    progress: str,
    once: bool = False,
    batch_limit: int | None = None,
) -> None:
    """Run live scoring only, writing to the history table, live feeds and alerts."""
    messages = open_topics(topics, batch_limit).stream(spark, rules.TOPICS)
    run(
        start_scoring(
            messages,
            load_scorer(spark, model),
            _build_deployment(output, progress, once),
        )
    )


def score_shared(
    spark: SparkSession,
    topics: str,
    model: str,
    output: str,
    progress: str,
    once: bool = False,
) -> None:
    """Run live scoring for a single runner, using the most recently reported conditions."""
    source = open_topics(topics)
    deployment = _build_deployment(output, progress, once)

    def start_queries() -> Iterator[StreamingQuery]:
        yield from start_contexts(spark, source, deployment)
        yield start_shared_scoring(
            source.stream(spark, rules.TOPICS), model, deployment
        )

    await_queries(start_queries())


def repair(
    spark: SparkSession,
    topics: str,
    resend_to: str,
    output: str,
    progress: str,
    once: bool = False,
) -> None:
    """Repair and resend point messages that scoring skipped due to bad names or formats, and quarantine the rest."""
    source = open_topics(topics)
    target = open_topics(resend_to)
    if source == target and isinstance(target, FolderTopics):
        raise ValueError(
            "A topic folder takes only one writer, so resend to a folder of its own."
        )
    run_repair(
        source.stream(spark, [rules.POINT_TOPIC]),
        target,
        _build_deployment(output, progress, once),
    )


def log_revisions(
    spark: SparkSession, topics: str, output: str, progress: str, once: bool = False
) -> None:
    """Log every revision of each window's efficiency factor, keeping the latest 100."""
    points = decode_vitals(open_topics(topics).stream(spark, [rules.POINT_TOPIC]))
    run(start_revision_log(points, _build_deployment(output, progress, once)))


def tail(
    spark: SparkSession, topics: str, output: str, progress: str, once: bool = False
) -> None:
    """Decode and store messages published to the topics from now on."""
    run(
        start_tail(
            spark, open_topics(topics), _build_deployment(output, progress, once)
        )
    )


def follow(
    spark: SparkSession,
    job: str,
    tables: str,
    output: str,
    progress: str,
    once: bool = False,
) -> DataFrame:
    """Run a streaming job over the points table as files are added to it."""
    return TABLE_JOBS[job].run(spark, tables, _build_deployment(output, progress, once))


def ingest_to_history(
    spark: SparkSession,
    landing: str,
    output: str,
    progress: str,
    scorer: str,
    whole_files: bool = False,
) -> DataFrame:
    """Ingest, route, score and summarise newly landed activities in one run."""
    end_to_end.run_history_pipeline(
        spark, landing, output, progress, _resolve_scorer(spark, scorer), whole_files
    )
    return views.scored_sessions(spark, output)


def load_archive(
    spark: SparkSession, tables: str, label: str, output: str, scorer: str
) -> None:
    """Append the points table to the history table, matching the output of live scoring."""
    points = inputs.points(spark, tables)
    readings = inputs.load_readings(spark, tables)
    history.load_archive(
        points, label, output, _resolve_scorer(spark, scorer), readings
    )


def merge_summaries(
    spark: SparkSession, tables: str, label: str, output: str
) -> DataFrame:
    """Merge the points table into the stored session totals as a single load."""
    summaries.merge_load(inputs.points(spark, tables), label, output)
    return summaries.read_summaries(spark, output)


def backfill(spark: SparkSession, output: str) -> DataFrame:
    """Correct stored points that have the wrong conditions because events arrived out of order."""
    return history.backfill(spark, output)


def rescore(spark: SparkSession, output: str, model: str) -> None:
    """Recompute all stored scores with the saved model. Stop live scoring first."""
    history.rescore(spark, output, readings_log(spark, output).read(), model)


def compact(spark: SparkSession, output: str) -> DataFrame:
    """Compact the history table's small files by date, and the other live tables. Stop the streaming queries first."""
    upkeep.compact_live_tables(spark, output)
    return upkeep.compact_history(spark, output)


def train(spark: SparkSession, training_file: str, model: str) -> None:
    """Train the expected heart rate model, and save it with its holdout set and fatigue threshold."""
    training.train_from_csv(spark, training_file, model)


def retrain(spark: SparkSession, output: str, model: str) -> DataFrame:
    """Train and save a model on the history table, holding out whole sessions."""
    return training.train_from_sessions(HistoryTable(spark, output).read(), model)


def validate(spark: SparkSession, model: str) -> DataFrame:
    """Evaluate the saved model on its holdout set."""
    return training.validate(spark, model)


def show(
    spark: SparkSession,
    view: str,
    output: str,
    session_id: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Query a dashboard view over the live application's output tables."""
    selection = DashboardFilter(session_id, since, until)
    if selection == DashboardFilter():
        return VIEWS[view](spark, output)
    if "selection" not in inspect.signature(VIEWS[view]).parameters:
        raise ValueError(f"The view {view} takes no session and no range.")
    return VIEWS[view](spark, output, selection)


def find_sessions(
    spark: SparkSession,
    output: str,
    session_id: str | None = None,
    days: int = rules.HISTORY_RANGE_DAYS,
) -> DataFrame:
    """Read the stored summaries for a time range, optionally filtered to one session."""
    return views.summaries(spark, output, session_id, days)


def report(spark: SparkSession, plan: str, tables: str) -> DataFrame:
    """Run a predefined plan over a directory of input tables."""
    return PLANS[plan](spark, tables)


def list_unused(spark: SparkSession, stored: str) -> None:
    """Print the unused subdirectories of a stored table or model without deleting them."""
    for path in PartStore(spark, stored).unused():
        print(path)


def _build_deployment(output: str, progress: str, once: bool) -> Deployment:
    return Deployment(output, progress, None if once else LIVE_TRIGGER_INTERVAL)


def _resolve_scorer(spark: SparkSession, choice: str) -> Scorer:
    return (
        ELEVATION_RULE if choice == ELEVATION_RULE.name else load_scorer(spark, choice)
    )
