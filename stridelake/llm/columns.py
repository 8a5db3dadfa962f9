"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, from_json, lit


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Iterable[str]
) -> DataFrame:
    """Evaluate a struct once and add or replace a top-level column for each named field."""
    tmp_col = unique_column_name(df, "_record")
    return (
        df.withColumn(tmp_col, struct_col)
        .withColumns({name: col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )


def array_literal(values: list, data_type: str) -> Column:
    """Build a large array from a single literal, since `lit` would create one expression per element."""
    return from_json(lit(json.dumps(values)), data_type)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
