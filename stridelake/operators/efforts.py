"""Best efforts (the fastest segment of a given distance in each activity) and athletes' personal records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, inline, lit, struct

from stridelake.functions.times import period_number
from stridelake.operators.ordered import OrderedRows, max_before
from stridelake.scratch import materialize

TARGET_METRES = (1_000, 5_000, 10_000)


def fastest_efforts(
    samples: DataFrame, targets: Sequence[int] = TARGET_METRES
) -> DataFrame:
    """For each activity and target distance, find the shortest time between two samples at least that far apart.

    Samples whose time or distance is lower than an earlier sample's are dropped. Pauses are included, nothing is
    interpolated, and ties go to the earliest effort. After filtering, time and distance are non-decreasing, so each
    sample's earliest end time is a running minimum in reverse order, which avoids a self-join.
    """
    activity_window = Window.partitionBy("activity_id")
    running_window = activity_window.orderBy("sample_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    second = col("second")
    distance = col("distance")
    monotonic_samples = (
        samples.dropna(subset=["ts", "distance"])
        .withColumn("second", period_number("ts", 1))
        .withColumn(
            "rises",
            (second == F.max(second).over(running_window))
            & (distance == F.max(distance).over(running_window)),
        )
        .where("rises")
    )

    def first_second_after(measure: Column, min_increase: int) -> Column:
        return F.min(second).over(
            activity_window.orderBy(measure.desc()).rangeBetween(
                Window.unboundedPreceding, -min_increase
            )
        )

    end_times = {metres: first_second_after(distance, metres) for metres in targets}
    target_ends = (
        struct(lit(metres).alias("target_m"), end.alias("end"))
        for metres, end in end_times.items()
    )
    efforts = (
        monotonic_samples.withColumns(
            {
                "next_second": first_second_after(second, 1),
                "reached": array(*target_ends),
            }
        )
        .select("*", inline("reached"))
        .dropna(subset=["end", "next_second"])
        .withColumn("seconds", greatest("end", "next_second") - second)
        .withColumnsRenamed({"sample_no": "start_sample_no", "ts": "start_ts"})
    )
    best_effort = F.min(struct("seconds", "start_sample_no", "start_ts")).alias("best")
    return (
        efforts.groupBy("activity_id", "target_m")
        .agg(best_effort)
        .select("activity_id", "target_m", "best.*")
    )


def with_personal_records(efforts: DataFrame, headers: DataFrame) -> DataFrame:
    """Add `athlete_id` and flag efforts faster than all of that athlete's earlier efforts at the same distance."""
    activity_athletes = headers.select(col("id").alias("activity_id"), "athlete_id")
    athlete_efforts = materialize(
        efforts.join(activity_athletes, "activity_id"), "efforts"
    )
    ordered = OrderedRows.of(
        athlete_efforts, ["athlete_id", "target_m"], ["start_ts", "activity_id"]
    )
    is_record = coalesce(-col("seconds") > col("to_beat"), lit(True)).alias(
        "personal_record"
    )
    return ordered.running(to_beat=max_before(-col("seconds"))).rows.select(
        "activity_id",
        "target_m",
        "athlete_id",
        "start_sample_no",
        "start_ts",
        "seconds",
        is_record,
    )
