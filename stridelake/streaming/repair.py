"""Repair and republish point messages that live scoring rejected for their field names or number formats."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stridelake import rules
from stridelake.operators.audits import find_invalid_messages
from stridelake.operators.decoding import decode_topics
from stridelake.operators.routing import with_repaired_value
from stridelake.schemas import TABLES
from stridelake.sources.stored import StoredTable
from stridelake.sources.topics import Topics
from stridelake.streaming.runtime import Deployment, await_queries


def quarantine(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of unrepairable point messages, with their original payloads and rejection reasons."""
    return StoredTable(
        spark, f"{output}/quarantine", TABLES["topic_messages"] | {"reason": "string"}
    )


def run_repair(
    messages: DataFrame, target_topics: Topics, deployment: Deployment
) -> None:
    """Renormalise each rejected point message, then republish it if complete or quarantine it otherwise.

    Both queries resume from their checkpoints, so a rerun does not reprocess messages.
    """
    spark = messages.sparkSession
    rejected = find_invalid_messages(
        decode_topics(messages, rules.POINT_TOPIC, keep=["value"]), keep=["value"]
    )
    results = with_repaired_value(rejected)
    repaired = col("repaired")
    table = quarantine(spark, deployment.output)

    def start_queries() -> Iterator[StreamingQuery]:
        recovered = (
            results.where(repaired.isNotNull())
            .withColumn("value", repaired)
            .select(*TABLES["topic_messages"])
        )
        yield deployment.launch(spark, "resending", target_topics.writer(recovered))
        yield deployment.start(
            "quarantine",
            results.where(repaired.isNull()),
            lambda batch: batch.add_to(table),
        )

    await_queries(start_queries())
