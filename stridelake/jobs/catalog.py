"""Maintain the activity catalog, which holds the latest version of every fetched header."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators.activities import latest_headers, merge_headers
from stridelake.schemas import TABLES
from stridelake.sources.payloads import read_payloads
from stridelake.sources.stored import StoredTable

_CATALOG_SCHEMA = {
    **TABLES["activities"],
    "start_time": "timestamp",
    "first_fetched_at": "timestamp",
}


def _catalog_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/catalog", _CATALOG_SCHEMA, merge_headers)


def update_catalog(
    spark: SparkSession, landing: str, output: str, whole_files: bool = False
) -> None:
    """Upsert the headers in `landing` into the catalog. Loads are idempotent and can run in any order."""
    headers = latest_headers(read_payloads(spark, landing, "activities", whole_files))
    _catalog_table(spark, output).add(headers, f"load_{uuid.uuid4().hex}")


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    columns = (
        "id",
        "athlete_id",
        "name",
        "distance",
        "start_time",
        "fetched_at",
        "first_fetched_at",
    )
    return _catalog_table(spark, output).read().select(*columns)
