"""Build small DataFrames from Python literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from stridelake.schemas import Fields


def create_literal_df(
    spark: SparkSession, schema: Fields, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from literal expressions.

    Unlike with `createDataFrame`, the values are visible to the optimizer and need no Python worker to read them.
    """

    def to_struct(row: Sequence) -> Column:
        value_field_pairs = zip(row, schema.items(), strict=True)
        return struct(
            *(
                lit(value).cast(data_type).alias(name)
                for value, (name, data_type) in value_field_pairs
            )
        )

    rows = list(rows)
    row_structs = array(*map(to_struct, rows or [[None] * len(schema)]))
    return (
        spark.range(0, 1, numPartitions=1)
        .select(inline(row_structs))
        .where(lit(bool(rows)))
    )
