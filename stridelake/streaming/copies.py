"""Streaming deduplication of points redelivered by producers or retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.points import deduplicate_points
from stridelake.schemas import TABLES
from stridelake.sources.stored import StoredTable
from stridelake.streaming.runtime import Deployment


def unique_points(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/unique_points", TABLES["run_points"])


def start_dropping_copies(points: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Start a query that appends the first occurrence of each point and drops duplicates, however late.

    This uses an aggregation because `dropDuplicates` would keep an arbitrary row and shuffle all duplicates
    to one task. In a streaming query, `current_timestamp` is the batch timestamp, so a point is new if
    its earliest and latest batch timestamps are equal.
    """
    with_batch_time = points.withColumn("batch_time", current_timestamp())
    deduplicated = deduplicate_points(
        with_batch_time, is_new=F.min("batch_time") == F.max("batch_time")
    )
    table = unique_points(points.sparkSession, deployment.output)
    return deployment.start(
        "unique_points", deduplicated.where("is_new"), lambda batch: batch.add_to(table)
    )
