"""Helper for counting the rows that jobs read from stored tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from stridelake.sources.parts import Part
from stridelake.sources.stored import StoredTable


@contextmanager
def rows_read(spark: SparkSession, name: str) -> Iterator[Accumulator]:
    """Yield an accumulator that counts the rows scanned from the named stored table within the context."""
    original_scan = StoredTable._scan
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_count.add(batch.num_rows)
            yield batch

    def scan_and_count(table: StoredTable, parts: Sequence[Part]) -> DataFrame:
        df = original_scan(table, parts)
        return (
            df.mapInArrow(count_rows, df.schema)
            if parts and Path(table._path).name == name
            else df
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_scan", scan_and_count)
        yield row_count
