"""Read and write training and holdout datasets as CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, xxhash64

from stridelake import rules
from stridelake.functions.values import finite_or_null
from stridelake.schemas import TABLES

_TRAINING_SCHEMA = TABLES["historical_runs"]


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature and label columns by header name, in any order. Invalid values become null.

    A missing `row_id` defaults to a hash of the values, so duplicates fall in the same train/test split.
    """
    raw_df = spark.read.csv(path, header=True, enforceSchema=False)
    columns = [*rules.FEATURES, rules.LABEL]
    if missing := [name for name in columns if name not in raw_df.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}.")
    row_id = xxhash64(*columns)
    if "row_id" in raw_df.columns:
        row_id = coalesce(col("row_id").try_cast("long"), row_id)
    return raw_df.select(
        row_id.alias("row_id"),
        *(
            finite_or_null(col(name).try_cast("double"))
            .try_cast(_TRAINING_SCHEMA[name])
            .alias(name)
            for name in columns
        ),
    )


def write_training_csv(rows: DataFrame, path: str) -> None:
    rows.select(*_TRAINING_SCHEMA).write.csv(path, header=True)
