"""Readers for landing zone JSON: activity and weather API payloads, and JSON Lines events."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    get_json_object,
    shiftleft,
    xxhash64,
    zeroifnull,
)

from stridelake import rules
from stridelake.functions.times import parse_instant, period_number
from stridelake.schemas import SEQUENCE_COLUMN, TABLES, to_ddl
from stridelake.sources.files import Folder
from stridelake.sources.literals import create_literal_df

# Columns that must be non-null to identify a payload.
_KEY_COLUMNS_BY_KIND = {
    "activities": ["id", "fetched_at"],
    "activity_channels": ["activity_id"],
    "weather_days": ["activity_id", "date"],
    "air_days": ["activity_id", "date"],
    "places": ["name", "latitude", "longitude"],
    "place_counters": ["place", "last_number"],
}
PAYLOAD_KINDS = tuple(_KEY_COLUMNS_BY_KIND)
_REQUIRED_KINDS = ("activities", "activity_channels")
_LINE_BITS = 24


def read_payloads(
    spark: SparkSession, folder: str, kind: str, whole_files: bool = False
) -> DataFrame:
    """Read `<folder>/<kind>` using the declared schema of table `kind`.

    Each line (or each file, with `whole_files`) holds one payload or an array of payloads. IDs and dates
    may also come from partition paths such as `activity_id=7/date=2025-03-01/`. Payloads with null keys,
    such as error responses and truncated downloads, are dropped. Only activity headers and channels
    are required; any other missing kind returns an empty DataFrame.
    """
    if kind not in _REQUIRED_KINDS and not Folder(spark, folder).has(kind):
        return create_literal_df(spark, TABLES[kind])
    payloads = spark.read.schema(to_ddl(TABLES[kind])).json(
        f"{folder}/{kind}", multiLine=whole_files
    )
    return payloads.dropna(subset=_KEY_COLUMNS_BY_KIND[kind]).select(*TABLES[kind])


def stream_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the JSON lines under `folder` as raw events: `event_id`, `received_at`, `sequence` and `body`.

    `event_id` is a 64-bit hash of the file path and line position, so a resent line gets a new ID while IDs stay
    stable across retries. `received_at` is the batch start time. Within a batch, `sequence` orders a session's
    events by the `event_no` assigned at ingestion (falling back to event time), then by line number.
    """

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number lines per split, as Spark cannot number streaming rows. Relies on tasks reading splits sequentially."""
        offsets: dict[int, int] = {}
        for batch in batches:
            line_numbers = [np.empty(0, np.int64)]
            for split, count in (
                entry.values() for entry in batch["split"].value_counts().to_pylist()
            ):
                line_numbers.append(offsets.get(split, 0) + np.arange(count))
                offsets[split] = offsets.get(split, 0) + count
            yield batch.append_column("line_no", pa.array(np.concatenate(line_numbers)))

    lines = spark.readStream.option("recursiveFileLookup", True).text(folder)
    with_split_id = lines.select(
        "value",
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
    )
    line = col("value")
    event_order = coalesce(
        get_json_object(line, "$.event_no").try_cast("long"), _event_time_sequence(line)
    )
    return with_split_id.mapInArrow(
        add_line_numbers, "value string, split bigint, line_no bigint"
    ).select(
        xxhash64("split", "line_no").alias("event_id"),
        current_timestamp().alias("received_at"),
        (shiftleft(event_order, _LINE_BITS) + col("line_no") % (1 << _LINE_BITS)).alias(
            SEQUENCE_COLUMN
        ),
        line.alias("body"),
    )


def _event_time_sequence(line: Column) -> Column:
    """Return a sort key that orders events by epoch second, with readings before points on ties."""
    epoch_second = period_number(parse_instant(get_json_object(line, "$.time")), 1)
    is_point = (
        get_json_object(line, "$.stream_type")
        .eqNullSafe(rules.POINT_EVENT)
        .cast("long")
    )
    return 2 * zeroifnull(epoch_second) + is_point
