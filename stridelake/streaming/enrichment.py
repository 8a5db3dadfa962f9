"""Event-time join of the point stream with the weather and air streams."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.times import HOUR_SECONDS, period_number
from stridelake.operators.environment import union_readings, enrich_by_event_time
from stridelake.operators.points import clean, filter_session_points
from stridelake.operators.skew import lookup_join
from stridelake.schemas import CONDITIONS, READINGS, TIMED_POINTS
from stridelake.scratch import cached
from stridelake.sources.stored import StoredTable, keep_latest_by
from stridelake.streaming.ranges import TimeRanges
from stridelake.streaming.runtime import MicroBatch, Deployment


def enriched_points(spark: SparkSession, output: str) -> StoredTable:
    fields = TIMED_POINTS | CONDITIONS
    return StoredTable(
        spark,
        f"{output}/enriched_points",
        fields,
        keep_latest_by("point_id", "session_id"),
        dated_by="ts",
    )


def start_enrichment(
    points: DataFrame,
    weather: DataFrame,
    air: DataFrame,
    deployment: Deployment,
    max_age_seconds: int = HOUR_SECONDS,
) -> StreamingQuery:
    """Enrich each point on arrival with its session's recent readings, and upsert it if a reading arrives late.

    A stream-stream outer join would buffer each point until the watermark passed it, so the last points of
    a stream would never be emitted. Each batch scans only the dates and hours around its own events.
    """
    spark = points.sparkSession
    enriched_table = enriched_points(spark, deployment.output)
    readings_log = StoredTable(
        spark, f"{deployment.output}/enrichment_readings", READINGS, dated_by="ts"
    )

    def write_batch(batch: MicroBatch) -> None:
        with batch.cached() as events, ExitStack() as stack:
            new_readings = stack.enter_context(
                cached(events.dropna(subset="reading_id").select(*READINGS))
            )
            readings = new_readings
            if not readings_log.is_empty():
                # On retry, the log may already contain this batch's readings. Duplicates do not affect the result.
                ranges = TimeRanges.around(events, max_age_seconds, max_age_seconds)
                readings = new_readings.unionByName(
                    stack.enter_context(
                        cached(readings_log.read(ranges.narrow, ranges.dates))
                    )
                )
            readings_log.add(new_readings, batch.label)
            pending_points = events.dropna(subset="point_id").select(*TIMED_POINTS)
            if not enriched_table.is_empty():
                pending_points = pending_points.unionByName(
                    _find_affected_points(enriched_table, new_readings, max_age_seconds)
                )
            enriched_table.add(
                enrich_by_event_time(pending_points, readings, max_age_seconds),
                batch.label,
            )

    readings = filter_session_points(union_readings(weather, air))
    event_stream = filter_session_points(clean(points)).unionByName(
        readings, allowMissingColumns=True
    )
    return deployment.start("enrichment", event_stream, write_batch)


def _find_affected_points(
    enriched_table: StoredTable, readings: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Return the stored points that `readings` could apply to. On-time readings match none."""
    period = period_number("ts", max_age_seconds)
    earliest_readings = (
        readings.withColumn("period", explode(array(period, period + 1)))
        .groupBy("session_id", "period")
        .agg(F.min("ts").alias("read_ts"))
    )
    ranges = TimeRanges.around(readings, 0, max_age_seconds)

    def filter_affected(stored_points: DataFrame) -> DataFrame:
        candidates = ranges.narrow(stored_points).withColumn("period", period)
        joined = lookup_join(
            candidates, earliest_readings, ["session_id", "period"], "point_id"
        )
        return joined.where(col("ts") >= col("read_ts"))

    return enriched_table.read(filter_affected, ranges.dates).select(*TIMED_POINTS)
