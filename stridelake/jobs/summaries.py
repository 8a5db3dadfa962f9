"""Update session summaries incrementally, without rereading previously loaded points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from stridelake.functions.times import utc_date
from stridelake.operators.points import filter_with_session, with_event_time
from stridelake.operators.summaries import (
    TOTALS_SCHEMA,
    totals_to_summaries,
    merge_totals,
    aggregate_totals,
    with_bands,
)
from stridelake.scratch import materialize
from stridelake.sources.stored import StoredTable


def _session_totals_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/session_totals", TOTALS_SCHEMA, merge_totals)


def merge_load(points: DataFrame, label: str, output: str) -> None:
    """Merge newly arrived points into the stored session totals. Idempotent per `label`."""
    _session_totals_table(points.sparkSession, output).add(
        aggregate_totals(with_event_time(filter_with_session(points))), label
    )


def merge_monthly_loads(points: DataFrame, output: str) -> None:
    """Merge an archive as one load per UTC arrival month. An interrupted run resumes at the unfinished month.

    The points are aggregated into monthly totals in a single scan, regardless of how many months they span.
    """
    arrival_month = trunc(utc_date("received_at"), "month").alias("month")
    monthly_totals = materialize(
        aggregate_totals(with_event_time(filter_with_session(points)), arrival_month),
        "monthly-totals",
    )
    table = _session_totals_table(points.sparkSession, output)
    for (month,) in sorted(monthly_totals.select("month").distinct().collect()):
        table.add(monthly_totals.where(col("month") == month), f"month_{month:%Y_%m}")


def read_summaries(spark: SparkSession, output: str) -> DataFrame:
    return with_bands(totals_to_summaries(_session_totals_table(spark, output).read()))
