"""Activity headers: deduplication, listings and weekly totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    trunc,
    unix_date,
)

from stridelake.functions.times import parse_instant, utc_date
from stridelake.operators.skew import top_n_per_key

LISTING_LENGTH = 50


def merge_headers(headers: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the latest fetch (including its nulls) and the earliest `first_fetched_at`."""
    fetch = struct("athlete_id", "name", "distance", "start_date", "fetched_at")
    return (
        headers.groupBy("id")
        .agg(
            max_by(fetch, "fetched_at").alias("fetch"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
        .select("id", "fetch.*", "first_fetched_at")
        .withColumn("start_time", parse_instant(col("start_date")))
    )


def latest_headers(activities: DataFrame) -> DataFrame:
    """Return the latest fetched header for each activity, with its parsed `start_time`."""
    return merge_headers(activities.withColumn("first_fetched_at", col("fetched_at")))


def list_recent_activities(
    headers: DataFrame, limit: int = LISTING_LENGTH
) -> DataFrame:
    """Return each athlete's most recent activities, ranked. Missing or unparsable start times sort last."""
    order = [col("start_time").desc_nulls_last(), col("id")]
    return top_n_per_key(headers, ["athlete_id"], order, limit).select(
        "athlete_id",
        col("rank").alias("list_no"),
        "id",
        "name",
        F.round(col("distance") / 1000, 2).alias("km"),
        "start_date",
    )


def weekly_volume(headers: DataFrame) -> DataFrame:
    """Aggregate activities and kilometres per athlete and week (starting Monday), with a four-week rolling total."""
    km = coalesce("distance", lit(0.0)) / 1000
    weekly_totals = (
        headers.where(col("start_time").isNotNull())
        .groupBy(
            "athlete_id", trunc(utc_date("start_time"), "week").alias("week_start")
        )
        .agg(
            count("*").alias("activities"),
            F.sum(km).alias("km"),
            F.max(km).alias("longest_km"),
        )
    )
    # Skew is not a concern for this window: even a club account has only one row per week.
    rolling_window = (
        Window.partitionBy("athlete_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    return weekly_totals.withColumn("km_4_weeks", F.sum("km").over(rolling_window))
