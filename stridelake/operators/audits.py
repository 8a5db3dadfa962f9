"""Data quality reports on incoming payloads, the effects of cleaning and late-arriving points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    greatest,
    inline_outer,
    lit,
    when,
    zeroifnull,
)

from stridelake import rules
from stridelake.functions.json_text import layout, parse_object, top_level_fields
from stridelake.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    parse_instant,
    utc_date,
)
from stridelake.functions.values import all_of, any_of, evaluate_once
from stridelake.operators.ordered import OrderedRows, max_before
from stridelake.operators.points import is_complete
from stridelake.schemas import CONDITIONS, POINT
from stridelake.scratch import materialize_if_large


def point_quality(points: DataFrame) -> DataFrame:
    """Count, per arrival date, the points that cleaning drops or imputes and the quality issues it does not fix."""
    has_missing_measurement = any_of(
        col(name).isNull() for name in rules.POINT_DEFAULTS
    )
    quality_checks = {
        "dropped": ~is_complete(),
        "filled": is_complete() & has_missing_measurement,
        "no_session": col("session_id").isNull(),
        "bad_time": col("timestamp").isNotNull()
        & parse_instant(col("timestamp")).isNull(),
        "no_fix": (col("latitude") == 0) & (col("longitude") == 0),
        "zero_hr": col("heart_rate") == 0,
    }
    arrival_date = utc_date("received_at").alias("arrival_date")
    counts = points.groupBy(arrival_date).agg(
        count("*").alias("points"),
        *(
            count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
    )
    # A day's resent count is its total minus its first occurrences, which avoids ranking the duplicates.
    deduplicated_counts = (
        points.groupBy(*POINT)
        .agg(F.min("received_at").alias("received_at"))
        .groupBy(arrival_date)
        .agg(count("*").alias("originals"))
    )
    resent_count = col("points") - zeroifnull("originals")
    return counts.join(deduplicated_counts, "arrival_date", "left").select(
        *counts.columns, resent_count.alias("resent")
    )


def find_invalid_messages(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return decoded messages that yield neither a scored point nor a session reading, with the first failure reason."""

    def all_null(*names: str) -> Column:
        return all_of(col(name).isNull() for name in names)

    topic = col("topic")
    reading_reason = when(all_null(*CONDITIONS), "no_reading").when(
        all_null("session_id"), "no_session"
    )
    reason = (
        when(~topic.isin(*rules.TOPICS), "unknown_topic")
        .when(all_null(*POINT, *CONDITIONS), "unreadable")
        .when(topic != rules.POINT_TOPIC, reading_reason)
    )
    for name in rules.REQUIRED_POINT_FIELDS:
        reason = reason.when(all_null(name), f"no_{name}")
    output_cols = ("message_id", "received_at", "topic", "session_id", *keep)
    return decoded.select(*output_cols, evaluate_once(reason).alias("reason")).dropna(
        subset="reason"
    )


def field_usage(events: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types of each event kind, with first and last seen times.

    Producers use few distinct layouts, so events are grouped by layout and only one body per group is parsed.
    """
    body, fields = col("body"), col("fields")
    layouts = (
        events.withColumn("layout", evaluate_once(layout(body, tag="stream_type")))
        .groupBy("layout.types", "layout.tag")
        .agg(
            any_value("body").alias("body"),
            count("*").alias("events"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    stream_type = col("sent.stream_type")
    kind = (
        when(fields.isNull(), "unparsable")
        .when(
            stream_type.isin(rules.POINT_EVENT, rules.WEATHER_EVENT, rules.AIR_EVENT),
            stream_type,
        )
        .otherwise("other")
    )
    return (
        layouts.withColumn("fields", evaluate_once(top_level_fields(body)))
        .withColumn(
            "sent", evaluate_once(parse_object(body, {"stream_type": "string"}))
        )
        .select("*", kind.alias("kind"), inline_outer(fields))
        .where(fields.isNull() | col("field_name").isNotNull())
        .fillna({"field_name": "", "json_type": "none"})
        .groupBy("kind", "field_name", "json_type")
        .agg(
            F.sum("events").alias("events"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def arrival_lags(
    points: DataFrame, lateness_seconds: int = rules.LATENESS_SECONDS
) -> DataFrame:
    """Report per session how far timestamped points lag earlier arrivals, both within the session and globally.

    The global lag matters because all sessions share the watermark of a streaming window.
    """
    points = materialize_if_large(
        points.select("session_id", "received_at", "point_id", "ts"), "arrivals"
    )

    def compute_lags(*keys: str) -> DataFrame:
        ordered = OrderedRows.of(points, keys, ["received_at", "point_id"])
        with_max_ts = ordered.running(reached=max_before(col("ts"))).rows
        return with_max_ts.withColumn(
            "lag", greatest(micros_between("ts", "reached"), lit(0))
        )

    late_count = count_if(col("lag") > lateness_seconds * MICROS_PER_SECOND)
    session_lags = compute_lags("session_id").groupBy("session_id")
    session_lags = session_lags.agg(
        count("*").alias("points"),
        count_if(col("lag") > 0).alias("out_of_order"),
        late_count.alias("late_in_session"),
        (F.max("lag") / MICROS_PER_SECOND).alias("max_lag_seconds"),
    )
    global_lags = (
        compute_lags().groupBy("session_id").agg(late_count.alias("late_overall"))
    )
    return session_lags.join(global_lags, "session_id").select(
        "session_id",
        "points",
        "out_of_order",
        "late_in_session",
        "late_overall",
        "max_lag_seconds",
    )
