"""Readers for input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.limits import repartition_small_input
from stridelake.schemas import TABLES, to_ddl

# These tables contain JSON strings, which take far longer to parse than to read.
_JSON_TABLES = ("wire_events", "topic_messages")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = _scan(spark, folder, name)
    return repartition_small_input(df) if name in _JSON_TABLES else df


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table, reading existing files as a single backlog and new files as they arrive."""
    # Streaming file sources need a directory or glob. Use a glob, since the table may be a single file.
    df = spark.readStream.schema(to_ddl(TABLES[name])).parquet(
        f"{folder}/{{{name}.parquet}}"
    )
    return (
        repartition_small_input(df, sized_like=_scan(spark, folder, name))
        if name in _JSON_TABLES
        else df
    )


def _scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{folder}/{name}.parquet")
