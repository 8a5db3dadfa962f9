"""Tail the topics from their latest position to inspect incoming messages."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.decoding import decode_messages
from stridelake.schemas import CONDITIONS, POINT
from stridelake.sources.stored import StoredTable
from stridelake.sources.topics import Topics
from stridelake.streaming.runtime import Deployment, run

_QUERY_NAME = "tail"
_MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "topic": "string",
    **POINT,
    **CONDITIONS,
}


def tailed_messages(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/tailed_messages", _MESSAGE_SCHEMA)


def start_tail(
    spark: SparkSession, topics: Topics, deployment: Deployment
) -> StreamingQuery:
    """Decode and store all messages that arrive after the query first starts, including during later downtime."""
    if not topics.starts_at_latest and not deployment.has_run(spark, _QUERY_NAME):
        # Advance the checkpoint past existing files without reading them.
        run(
            replace(deployment, interval=None).start(
                _QUERY_NAME, topics.stream(spark), lambda batch: None
            )
        )
    table = tailed_messages(spark, deployment.output)
    return deployment.start(
        _QUERY_NAME,
        decode_messages(topics.stream(spark)),
        lambda batch: batch.add_to(table),
    )
