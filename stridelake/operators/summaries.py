"""Session summaries, computed in a single pass or merged from partial aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from stridelake import rules
from stridelake.functions.measures import band
from stridelake.functions.times import (
    MICROS_PER_SECOND,
    format_iso_timestamp,
    micros_between,
    period_number,
    utc_date,
)
from stridelake.operators.places import extract_session_place
from stridelake.operators.points import filter_with_session, with_event_time

SUMMARY_SCHEMA = {
    "session_id": "string",
    "avg_hr": "double",
    "avg_cadence": "double",
    "points_count": "bigint",
    "last_ts": "timestamp",
}
SUMMARY_RECORD_SCHEMA = {
    "document_id": "string",
    **SUMMARY_SCHEMA,
    "timestamp": "string",
    "event_type": "string",
    "session_status": "string",
}
# Store sums and counts because, unlike averages, they can be merged.
TOTALS_SCHEMA = {
    "session_id": "string",
    "first_ts": "timestamp",
    "last_ts": "timestamp",
    "points_count": "bigint",
    "hr_sum": "bigint",
    "hr_count": "bigint",
    "cadence_sum": "bigint",
    "cadence_count": "bigint",
}

_EVENT_TYPE = "session_summary"
_RUNNING = "running"
_FINISHED = "finished"


def summarize(points: DataFrame) -> DataFrame:
    """Aggregate points per session, including incomplete ones and those with no event time. Supports streaming."""
    return (
        with_event_time(filter_with_session(points))
        .groupBy("session_id")
        .agg(
            avg("heart_rate").alias("avg_hr"),
            avg("cadence").alias("avg_cadence"),
            count("*").alias("points_count"),
            F.max("ts").alias("last_ts"),
        )
    )


def to_records(summaries: DataFrame) -> DataFrame:
    """Convert summaries to self-describing documents, with `document_id` as the upsert key."""
    return summaries.withColumns(
        {
            "document_id": concat(lit(f"{_EVENT_TYPE}_"), "session_id"),
            "timestamp": format_iso_timestamp("last_ts", digits=3, zone="Z"),
            "event_type": lit(_EVENT_TYPE),
            "session_status": lit(_RUNNING),
        }
    ).select(*SUMMARY_RECORD_SCHEMA)


def with_bands(summaries: DataFrame) -> DataFrame:
    return summaries.withColumns(
        {
            "hr_band": band(col("avg_hr"), rules.HEART_RATE_BANDS),
            "cadence_band": band(col("avg_cadence"), rules.CADENCE_BANDS),
        }
    )


def aggregate_totals(points: DataFrame, *within: Column) -> DataFrame:
    """Aggregate points with a `ts` column into mergeable totals, grouped by session and any `within` columns."""
    return points.groupBy("session_id", *within).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("points_count"),
        F.sum("heart_rate").alias("hr_sum"),
        count("heart_rate").alias("hr_count"),
        F.sum("cadence").alias("cadence_sum"),
        count("cadence").alias("cadence_count"),
    )


def merge_totals(partial: DataFrame, *within: str) -> DataFrame:
    """Merge partial totals, grouped by session and any `within` columns."""
    sums = (
        F.sum(name).alias(name)
        for name, data_type in TOTALS_SCHEMA.items()
        if data_type == "bigint"
    )
    merged = partial.groupBy("session_id", *within).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), *sums
    )
    return merged.select(*TOTALS_SCHEMA)


def totals_to_summaries(totals: DataFrame) -> DataFrame:
    """Convert totals to summaries, deriving averages from the sums and counts."""
    return totals.select(
        "session_id",
        "points_count",
        try_divide("hr_sum", "hr_count").alias("avg_hr"),
        try_divide("cadence_sum", "cadence_count").alias("avg_cadence"),
        "first_ts",
        "last_ts",
    )


def aggregate_run_totals(
    points: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute totals per run, splitting a session's timestamped points at gaps longer than `gap_seconds`."""
    # Pre-aggregating is safe: points in the same `gap_seconds` time bucket always belong to the same run.
    return merge_runs(
        aggregate_totals(points, period_number("ts", gap_seconds)), gap_seconds
    )


def merge_runs(
    pieces: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a session's partial totals whose time ranges overlap or are at most `gap_seconds` apart.

    Each load adds at most one row per session and gap interval (48 a day by default), regardless of point count.
    """
    window = Window.partitionBy("session_id").orderBy("first_ts")
    prev_end = F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = pieces.withColumn(
        "after_gap",
        micros_between(prev_end, "first_ts") > gap_seconds * MICROS_PER_SECOND,
    )
    return merge_totals(
        flagged.withColumn("run_no", count_if("after_gap").over(window)), "run_no"
    )


def run_statuses(
    runs: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS
) -> DataFrame:
    """Summarize run totals. A run is finished once any run has a point more than `gap_seconds` after its end."""
    idle_micros = micros_between("last_ts", runs.select(F.max("last_ts")).scalar())
    return totals_to_summaries(runs).select(
        "session_id",
        col("first_ts").alias("start_ts"),
        col("last_ts").alias("end_ts"),
        col("points_count").alias("points"),
        "avg_hr",
        "avg_cadence",
        when(idle_micros > gap_seconds * MICROS_PER_SECOND, _FINISHED)
        .otherwise(_RUNNING)
        .alias("status"),
    )


def aggregate_by_place_and_month(points: DataFrame) -> DataFrame:
    """Aggregate sessions by the place in their session id and their start month."""
    sessions = points.groupBy("session_id").agg(
        F.min("ts").alias("first_ts"),
        count("*").alias("points"),
        zeroifnull(F.max("distance") / 1000).alias("km"),
        avg("heart_rate").alias("avg_hr"),
    )
    return sessions.groupBy(
        extract_session_place(col("session_id")).alias("place"),
        trunc(utc_date("first_ts"), "month").alias("month_start"),
    ).agg(
        count("*").alias("sessions"),
        F.sum("points").alias("points"),
        F.sum("km").alias("km"),
        avg("avg_hr").alias("mean_hr"),
    )
