"""Running numpy and Arrow code over texts, in blocks small enough to bound the memory of a task."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.llm.columns import with_struct_fields
from stridelake.schemas import Fields, to_ddl

BLOCK_BYTES = 2 << 20

# Spark's default lets a batch of texts take 64 MiB, outside the heap and several times over.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

# Takes one Arrow array per input column, and gives an array or a list for each output field.
BlockFunction = Callable[..., Mapping[str, object]]


def add_columns(
    rows: DataFrame,
    function: BlockFunction,
    inputs: list[Column],
    fields: Fields,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace `fields` by a function that gives one value per row. The first input sizes the blocks."""
    schema = _prepare_arrow_execution(rows, fields)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _iter_blocks(batch.flatten(), block_bytes):
                yield _to_record_batch(function(*block), schema).to_struct_array()
        pa.default_memory_pool().release_unused()

    apply.__name__ = _get_function_name(function)
    # The results are repeatable. The mark only keeps Spark from computing them a second time for a filter.
    record = arrow_udf(apply, to_ddl(fields)).asNondeterministic()
    return with_struct_fields(rows, record(struct(*_alias_inputs(inputs))), fields)


def map_blocks(
    rows: DataFrame,
    function: BlockFunction,
    inputs: list[Column],
    fields: Fields,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Turn each block into any number of rows of `fields`, such as its partial counts."""
    schema = _prepare_arrow_execution(rows, fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _iter_blocks(batch.columns, block_bytes):
                yield _to_record_batch(function(*block), schema)
        pa.default_memory_pool().release_unused()

    apply.__name__ = _get_function_name(function)
    return rows.select(*_alias_inputs(inputs)).mapInArrow(apply, to_ddl(fields))


def _prepare_arrow_execution(rows: DataFrame, fields: Fields) -> pa.Schema:
    """The output's schema. Also limits the session's Arrow batches, unless it names a limit of its own."""
    if rows.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(to_ddl(fields)))


def _get_function_name(function: BlockFunction) -> str:
    """What a query plan calls the function, also if it is a `partial`."""
    return getattr(function, "func", function).__name__


def _alias_inputs(inputs: list[Column]) -> list[Column]:
    return [column.alias(f"input_{number}") for number, column in enumerate(inputs)]


def _iter_blocks(columns: list[pa.Array], block_bytes: int) -> Iterator[list[pa.Array]]:
    """Consecutive rows whose first column fills about `block_bytes`. No value is ever cut."""
    if not len(columns[0]):
        return
    measure = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    ends = np.cumsum(measure(columns[0]).fill_null(0).to_numpy())
    count = int(ends[-1]) // block_bytes + 1
    cuts = np.searchsorted(ends, np.arange(1, count) * (ends[-1] / count))
    for start, stop in pairwise(sorted({0, *cuts.tolist(), len(ends)})):
        yield [column[start:stop] for column in columns]


def _to_record_batch(values: Mapping[str, object], schema: pa.Schema) -> pa.RecordBatch:
    def column(field: pa.Field) -> pa.Array:
        given = values[field.name]
        return (
            given.cast(field.type)
            if isinstance(given, pa.Array)
            else pa.array(given, field.type)
        )

    return pa.record_batch(list(map(column, schema)), schema=schema)
