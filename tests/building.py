"""Helpers for building small test inputs."""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.schemas import POINT, TABLES, to_ddl
from stridelake.sources.topics import FolderTopics

_BASE_TIME = datetime(2025, 3, 1, 8)


def timestamp_at(seconds: float) -> datetime:
    """Return the base time plus `seconds` as a naive UTC datetime, matching query results."""
    return _BASE_TIME + timedelta(seconds=seconds)


def iso_timestamp_at(seconds: float) -> str:
    return f"{timestamp_at(seconds).isoformat()}Z"


def make_point(point_id: int, seconds: float, **changes: object) -> dict:
    """Build a complete, non-fatigued point for session 'a'. Arrival time increases with `point_id`."""
    fields = {
        "latitude": 37.5,
        "longitude": 15.0,
        "elevation": 0.0,
        "heart_rate": 100,
        "cadence": 160,
        "distance": 0.0,
    }
    metadata = {
        "point_id": point_id,
        "received_at": timestamp_at(point_id).replace(tzinfo=UTC),
        "session_id": "a",
    }
    return metadata | fields | {"timestamp": iso_timestamp_at(seconds)} | changes


def make_message(message_id: int, topic: str, **fields: object) -> dict:
    received_at = timestamp_at(message_id).replace(tzinfo=UTC)
    return {
        "message_id": message_id,
        "received_at": received_at,
        "topic": topic,
        "value": json.dumps(fields).encode(),
    }


def make_point_message(message_id: int, seconds: float, **changes: object) -> dict:
    point = make_point(message_id, seconds, **changes)
    return make_message(
        message_id, "running-live-data", **{name: point.get(name) for name in POINT}
    )


def make_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or positional rows. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(to_ddl(TABLES[schema]) if schema in TABLES else schema)
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_input_file(folder: Path, table: str, rows: Iterable[dict]) -> Path:
    """Atomically add a Parquet file to an input table so that a running stream never reads a partial file."""
    temp_path = folder / f"{table}.parquet" / f"_{uuid.uuid4().hex}"
    temp_path.parent.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), temp_path)
    return temp_path.rename(temp_path.with_name(f"part{temp_path.name}.parquet"))


def publish(folder: Path, *messages: dict) -> FolderTopics:
    """Publish messages to the file-based topics in `folder`."""
    return FolderTopics(
        str(write_input_file(folder, "topic_messages", messages).parent)
    )


def split_by_arrival(
    rows: list[dict], table: str, num_batches: int
) -> Iterator[list[dict]]:
    """Split rows into batches in arrival order. Rows with the same arrival time may span batches."""
    id_column = next(iter(TABLES[table]))
    sorted_rows = sorted(rows, key=lambda row: (row["received_at"], row[id_column]))
    for i in range(num_batches):
        yield sorted_rows[
            i * len(rows) // num_batches : (i + 1) * len(rows) // num_batches
        ]


def write_payloads(folder: Path, **payloads: list[dict]) -> str:
    """Write a new JSON Lines file for each payload type."""
    for payload_type, rows in payloads.items():
        (folder / payload_type).mkdir(parents=True, exist_ok=True)
        lines = (
            json.dumps(row, default=lambda value: value.isoformat()) for row in rows
        )
        (folder / payload_type / f"{uuid.uuid4().hex}.json").write_text(
            "\n".join(lines)
        )
    return str(folder)


def write_activities(folder: Path, *ids: int, heart_rate: int = 100) -> str:
    """Write payloads for 12-second runs in 'lido' at 31.5 degrees. Start time increases with the activity ID."""
    samples = {
        "time": list(range(12)),
        "latlng": [[37.5, 15.0]] * 12,
        "heartrate": [heart_rate] * 12,
    }
    channels = {
        name: {"data": values}
        for name, values in (samples | {"cadence": [160] * 12}).items()
    }
    return write_payloads(
        folder,
        activities=[
            {
                "id": id_,
                "athlete_id": 1,
                "fetched_at": timestamp_at(0),
                "start_date": iso_timestamp_at(60 * id_),
            }
            for id_ in ids
        ],
        activity_channels=[{"activity_id": id_, **channels} for id_ in ids],
        weather_days=[
            {
                "activity_id": id_,
                "date": timestamp_at(0).date(),
                "hourly": {"temperature_2m": [31.5] * 24},
            }
            for id_ in ids
        ],
        places=[{"name": "lido", "latitude": 37.4, "longitude": 15.1}],
    )
