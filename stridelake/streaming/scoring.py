"""Streaming scoring: decode, clean, enrich and score points, then write the history, live feeds and alerts."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake import rules
from stridelake.model.releases import current_threshold, load_scorer
from stridelake.operators.decoding import (
    decode_arrivals,
    extract_points,
    extract_readings,
)
from stridelake.operators.environment import (
    get_updated_conditions,
    enrich_by_arrival_time,
    enrich_with_shared_conditions,
)
from stridelake.operators.fatigue import NO_MODEL, Scorer
from stridelake.operators.feeds import newest_points
from stridelake.operators.points import (
    clean,
    filter_with_session,
    filter_session_points,
)
from stridelake.operators.skew import HotKeys, HotKeyFinder, make_cached_hot_key_finder
from stridelake.schemas import CONDITIONS
from stridelake.sources.history import HistoryTable, readings_log
from stridelake.sources.stored import StoredTable, keep_latest_by
from stridelake.streaming.alerts import raise_alerts
from stridelake.streaming.context import read_shared_context
from stridelake.streaming.feeds import scored_feed
from stridelake.streaming.runtime import MicroBatch, Deployment


def session_conditions(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of latest conditions per session, the only state needed to score the next batch."""
    schema = {"session_id": "string", **CONDITIONS}
    return StoredTable(
        spark, f"{output}/session_conditions", schema, keep_latest_by("session_id")
    )


def start_scoring(
    messages: DataFrame, scorer: Scorer, deployment: Deployment
) -> StreamingQuery:
    """Start a query that scores each point using its session's conditions as of the point's arrival time.

    The query reads all three topics and tracks the conditions itself, so results are independent of
    other queries' progress, batch boundaries and restarts.
    """
    conditions_table = session_conditions(messages.sparkSession, deployment.output)

    def write_batch(batch: MicroBatch) -> None:
        with batch.cached(), batch.of_its_sessions(
            conditions_table
        ) as previous_conditions:
            readings = _log_readings(batch, deployment).unionByName(
                previous_conditions, allowMissingColumns=True
            )
            find_hot_keys = make_cached_hot_key_finder()

            def score(points: DataFrame) -> DataFrame:
                return scorer.for_history(
                    enrich_by_arrival_time(
                        points, readings, in_sequence=True, search=find_hot_keys
                    )
                )

            _publish(
                batch,
                deployment,
                score,
                may_flag=scorer != NO_MODEL,
                search=find_hot_keys,
            )
            # Write the conditions last so that a retry after an earlier failure starts from the same state.
            conditions_table.add(get_updated_conditions(readings), batch.label)

    return deployment.start(
        "scoring", decode_arrivals(messages, *rules.TOPICS), write_batch
    )


def start_shared_scoring(
    messages: DataFrame, model_folder: str, deployment: Deployment
) -> StreamingQuery:
    """Start a query that scores each batch using the shared context and saved threshold at processing time.

    Intended for a single runner: enrichment needs no shuffle, and threshold changes apply without a
    restart. The tradeoff is that scores depend on the progress of the context queries. Readings are
    only logged for backfills.
    """
    spark = messages.sparkSession
    scorer = load_scorer(spark, model_folder)

    def score(points: DataFrame) -> DataFrame:
        current_scorer = replace(
            scorer, threshold=current_threshold(spark, model_folder)
        )
        enriched = enrich_with_shared_conditions(
            points, read_shared_context(spark, deployment.output)
        )
        return current_scorer.for_history(enriched, shared_conditions=True)

    def write_batch(batch: MicroBatch) -> None:
        with batch.cached():
            _log_readings(batch, deployment)
            _publish(batch, deployment, score, may_flag=scorer != NO_MODEL)

    return deployment.start(
        "shared_scoring", decode_arrivals(messages, *rules.TOPICS), write_batch
    )


def _log_readings(batch: MicroBatch, deployment: Deployment) -> DataFrame:
    log_table = readings_log(batch.rows.sparkSession, deployment.output)
    log_table.add(filter_with_session(extract_readings(batch.rows)), batch.label)
    return log_table.read_load(batch.label)


def _publish(
    batch: MicroBatch,
    deployment: Deployment,
    score: Callable[[DataFrame], DataFrame],
    may_flag: bool,
    search: HotKeyFinder = HotKeys.find,
) -> None:
    """Append the batch's complete points to the history, then update alerts and feeds from the stored scores."""
    spark = batch.rows.sparkSession
    history = HistoryTable(spark, deployment.output)
    if not history.append(clean(extract_points(batch.rows)), batch.label, score):
        return
    scored_points = filter_session_points(history.read_batch(batch.label))
    if may_flag:
        raise_alerts(scored_points, batch.label, deployment.output)
    scored_feed(spark, deployment.output).add(
        newest_points(scored_points, search=search), batch.label
    )
