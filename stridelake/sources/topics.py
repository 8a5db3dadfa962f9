"""File and Kafka backends for the three topics.

Both read and write messages with `message_id`, `received_at`, `topic` and a binary `value`. `batch_limit`
rate-limits reads by spreading a backlog over several micro-batches, without dropping messages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get_json_object, lit
from pyspark.sql.streaming import DataStreamWriter

from stridelake import rules
from stridelake.schemas import SEQUENCE_COLUMN, TABLES, to_ddl
from stridelake.sources.files import Folder

_KAFKA_SCHEME = "kafka://"
_MAX_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet files partitioned by topic. A new reader starts at the earliest message.

    `batch_limit` caps the files per trigger, oldest first, so files written together may span several batches.
    """

    path: str
    batch_limit: int | None = None
    starts_at_latest = False

    def stream(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Stream the given topics (default: all in the directory), skipping files that expire before being read."""
        Folder(spark, self.path).create()
        fields = TABLES["topic_messages"] | {SEQUENCE_COLUMN: "bigint"}
        # Spark puts partition columns last, even if the directory is still empty.
        schema = to_ddl(
            dict(sorted(fields.items(), key=lambda field: field[0] == "topic"))
        )
        limit_options = (
            {"maxFilesPerTrigger": self.batch_limit} if self.batch_limit else {}
        )
        messages = (
            spark.readStream.schema(schema)
            .options(ignoreMissingFiles=True, **limit_options)
            .parquet(self.path)
        )
        return (
            messages.where(col("topic").isin(*topics)) if topics else messages
        ).select(*fields)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently stored messages as a batch DataFrame."""
        Folder(spark, self.path).create()
        return spark.read.schema(to_ddl(TABLES["topic_messages"])).parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer with exactly-once semantics."""
        return (
            messages.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka broker. Requires Spark's Kafka connector. A new reader starts at the latest offsets.

    `batch_limit` caps the messages per trigger.
    """

    servers: str
    batch_limit: int | None = None
    starts_at_latest = True

    def reader_options(self, topics: Sequence[str] | None = None) -> dict[str, str]:
        limit_options = (
            {"maxOffsetsPerTrigger": str(self.batch_limit)} if self.batch_limit else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics or rules.TOPICS),
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            **limit_options,
        }

    def stream(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Stream the given topics (default: all three), continuing even if the broker has expired unread messages."""
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.reader_options(topics))
            .load()
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer with at-least-once semantics, the connector's strongest guarantee."""
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
        )


Topics = FolderTopics | KafkaTopics


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique across topics and increase with the offset."""
    topic_index = array_position(lit(list(rules.TOPICS)), col("topic")) - 1
    message_id = (col("offset") * _MAX_PARTITIONS + col("partition")) * len(
        rules.TOPICS
    ) + topic_index
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").alias("received_at"),
        "topic",
        "value",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by session ID to keep each session ordered in one partition."""
    key = get_json_object(col("value").cast("string"), "$.session_id")
    return messages.select("topic", key.alias("key"), "value")


def open_topics(location: str, batch_limit: int | None = None) -> Topics:
    """Return the topic backend for a `kafka://host:port` URI or a directory path."""
    if location.startswith(_KAFKA_SCHEME):
        return KafkaTopics(location.removeprefix(_KAFKA_SCHEME), batch_limit)
    return FolderTopics(location, batch_limit)
