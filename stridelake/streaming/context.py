"""Streaming context: the most recently received weather and air conditions, per session and globally."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from stridelake import rules
from stridelake.functions.values import latest_non_null
from stridelake.operators.decoding import decode_arrivals
from stridelake.operators.environment import fill_condition_defaults
from stridelake.schemas import CONDITIONS, SEQUENCE_COLUMN, TOPIC_PAYLOADS
from stridelake.sources.literals import create_literal_df
from stridelake.sources.stored import StoredTable, keep_latest_by
from stridelake.sources.topics import Topics
from stridelake.streaming.runtime import Deployment

CONTEXT_TOPICS = (rules.WEATHER_TOPIC, rules.AIR_TOPIC)

_KEY_FIELDS = {"scope": "string", "session_id": "string"}
_SCOPE_ALL = "all"
_SCOPE_SESSION = "session"


def _get_condition_fields(topic: str) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in CONDITIONS.items()
        if name in TOPIC_PAYLOADS[topic]
    }


def _context_table(spark: SparkSession, output: str, topic: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{output}/context_{topic}",
        _KEY_FIELDS | _get_condition_fields(topic),
        keep_latest_by(*_KEY_FIELDS),
    )


def start_context(
    messages: DataFrame, topic: str, deployment: Deployment
) -> StreamingQuery:
    """Start a query that upserts the latest weather or air conditions into the topic's own context table."""
    null_session = lit(None).cast("string").alias("session_id")
    scopes = array(
        struct(lit(_SCOPE_ALL).alias("scope"), null_session),
        struct(lit(_SCOPE_SESSION).alias("scope"), "session_id"),
    )
    conditions = _get_condition_fields(topic)
    updates = (
        decode_arrivals(messages, topic)
        .select("received_at", SEQUENCE_COLUMN, *conditions, inline(scopes))
        .where((col("scope") == _SCOPE_ALL) | col("session_id").isNotNull())
        .groupBy(*_KEY_FIELDS)
        .agg(
            *(
                latest_non_null(name, "received_at", SEQUENCE_COLUMN)[name].alias(name)
                for name in conditions
            )
        )
    )
    table = _context_table(messages.sparkSession, deployment.output, topic)
    return deployment.start_aggregate(
        f"context_{topic}", updates, lambda batch: batch.add_to(table)
    )


def start_contexts(
    spark: SparkSession, topics: Topics, deployment: Deployment
) -> Iterator[StreamingQuery]:
    """Start the weather and air context queries, each subscribed only to its own topic."""
    return (
        start_context(topics.stream(spark, [topic]), topic, deployment)
        for topic in CONTEXT_TOPICS
    )


def read_context(spark: SparkSession, output: str) -> DataFrame:
    """Read the context with defaults filled in: one row per reporting session, plus one with scope 'all'."""
    df = create_literal_df(spark, _KEY_FIELDS, [(_SCOPE_ALL, None)])
    for topic in CONTEXT_TOPICS:
        df = df.unionByName(
            _context_table(spark, output, topic).read(), allowMissingColumns=True
        )
    return fill_condition_defaults(
        df.groupBy(*_KEY_FIELDS).agg(*(F.max(name).alias(name) for name in CONDITIONS))
    )


def read_shared_context(spark: SparkSession, output: str) -> DataFrame:
    """Return exactly one row with the latest conditions reported across all sessions."""
    return read_context(spark, output).where(col("scope") == _SCOPE_ALL)
