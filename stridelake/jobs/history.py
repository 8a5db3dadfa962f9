"""Batch jobs that load, correct and rescore the history table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit, trunc

from stridelake.functions.times import utc_date, utc_midnight
from stridelake.limits import repartition_small_input
from stridelake.model.releases import load_release, load_scorer_by_name
from stridelake.operators.environment import (
    get_corrected_conditions,
    enrich_by_arrival_time,
    fill_condition_defaults,
    with_conditions_by_event_time,
)
from stridelake.operators.fatigue import Scorer
from stridelake.operators.points import clean, filter_with_session
from stridelake.scratch import materialize
from stridelake.sources.history import HistoryTable, readings_log


def load_archive(
    points: DataFrame,
    label: str,
    output: str,
    scorer: Scorer,
    readings: DataFrame | None = None,
) -> None:
    """Append archived points and readings, matching the output of live scoring. Idempotent per `label`."""
    spark = points.sparkSession

    def score(valid_points: DataFrame) -> DataFrame:
        enriched = (
            fill_condition_defaults(repartition_small_input(valid_points))
            if readings is None
            else enrich_by_arrival_time(valid_points, readings)
        )
        return scorer.for_history(enriched)

    if readings is not None:
        readings_log(spark, output).add(filter_with_session(readings), label)
    HistoryTable(spark, output).append(clean(points), label, score)


def backfill_by_month(points: DataFrame, output: str, scorer: Scorer) -> None:
    """Append an archive as one load per UTC arrival month. An interrupted run resumes at the unfinished month."""
    received_at = col("received_at")
    for (month,) in sorted(
        points.select(trunc(utc_date(received_at), "month")).distinct().collect()
    ):
        start, end = (utc_midnight(add_months(lit(month), offset)) for offset in (0, 1))
        load_archive(
            points.where((received_at >= start) & (received_at < end)),
            f"month_{month:%Y_%m}",
            output,
            scorer,
        )


def backfill(spark: SparkSession, output: str) -> DataFrame:
    """Correct stored points that have the wrong conditions because events arrived out of order.

    Only the affected points are written. Each is rescored with its original scorer and threshold, so points
    not scored by a model stay unflagged. Return the corrections, which are empty on a second run.
    """
    history = HistoryTable(spark, output)
    corrections = materialize(
        get_corrected_conditions(history.read(), readings_log(spark, output).read()),
        "corrections",
    )
    scorer_names = [
        name for (name,) in corrections.select("scored_by").distinct().collect()
    ]
    rescored = [
        load_scorer_by_name(spark, name).rescore(
            corrections.where(col("scored_by") == name)
        )
        for name in scorer_names
    ]
    return history.correct(
        reduce(DataFrame.unionByName, rescored, corrections.limit(0))
    )


def rescore(
    spark: SparkSession, output: str, readings: DataFrame, model_dir: str
) -> None:
    """Recompute all stored scores with the saved model, using conditions joined by event time."""
    scorer = load_release(spark, model_dir).scorer

    def score(stored_points: DataFrame) -> DataFrame:
        scored = scorer.score(with_conditions_by_event_time(stored_points, readings))
        return scored.withColumn("scored_by", lit(scorer.name))

    HistoryTable(spark, output).rewrite(score)
