"""Test that sketch estimates stay within their error bounds and that the accompanying aggregates are exact."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import DataFrame

from stridelake.operators.sketches import (
    estimate_active_sessions,
    estimate_heart_rate_percentiles,
)
from stridelake.plans import audits, efficiency
from stridelake.plans.inputs_sql import POINTS, SESSION_POINTS, date_of, micros
from tests.comparing import collect_records, run_sql


def group_values_by_key(sql: str, folder: str) -> dict:
    """Run a two-column (key, value) query and return the list of values for each key."""
    grouped = run_sql(
        f"SELECT key, list(value) AS members FROM ({sql}) pairs(key, value) GROUP BY key",
        folder,
    )
    return {row["key"]: row["members"] for row in collect_records(grouped)}


def assert_percentiles(estimates: DataFrame, values_by_key: dict) -> None:
    rows = estimates.collect()
    assert sorted(row[0] for row in rows) == sorted(values_by_key)
    for key, point_count, maximum, *percentiles in rows:
        values = sorted(values_by_key[key])
        assert (point_count, maximum) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.95), percentiles, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) / point_count <= quantile + 0.01
            assert bisect_right(values, estimate) / point_count >= quantile - 0.01


def assert_session_counts(estimates: DataFrame, sessions_by_day: dict) -> None:
    rows = estimates.collect()
    assert sorted(row.event_date for row in rows) == sorted(sessions_by_day)
    for day, point_count, *session_counts in rows:
        assert point_count == len(sessions_by_day[day])
        for window_days, estimate in zip((1, 30), session_counts, strict=True):
            exact_count = len(
                {
                    session
                    for offset in range(window_days)
                    for session in sessions_by_day.get(day - timedelta(offset), [])
                }
            )
            assert estimate >= 1 and abs(estimate - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_heart_rate_percentiles(spark, awkward_folder):
    sql = "SELECT session_id, heart_rate FROM run_points WHERE session_id IS NOT NULL AND heart_rate IS NOT NULL"
    assert_percentiles(
        efficiency.approx_heart_rate_quantiles(spark, awkward_folder),
        group_values_by_key(sql, awkward_folder),
    )


def test_percentiles_when_input_exceeds_sketch_capacity(spark):
    points = spark.range(200_000).selectExpr(
        "'a' AS session_id", "int(id * id % 100003) AS heart_rate"
    )
    assert_percentiles(
        estimate_heart_rate_percentiles(points),
        {"a": [n * n % 100_003 for n in range(200_000)]},
    )


def test_ingestion_lag_percentiles(strained, awkward_folder):
    sql = f"""
        SELECT {date_of("sent")}, sent - us FROM (SELECT us, {micros("ingestion_timestamp")} AS sent FROM {POINTS})
        WHERE sent - us IS NOT NULL"""
    assert_percentiles(
        audits.approx_ingestion_lag(strained, awkward_folder),
        group_values_by_key(sql, awkward_folder),
    )


def test_active_sessions(strained, awkward_folder):
    sessions = group_values_by_key(
        f"SELECT {date_of('us')}, session_id FROM {SESSION_POINTS}", awkward_folder
    )
    assert_session_counts(
        audits.approx_active_sessions(strained, awkward_folder), sessions
    )


def test_high_cardinality_rolling_count_drops_sessions_after_30_days(spark):
    points = spark.range(90_000).selectExpr(
        "timestamp_seconds(array(0, 29, 30)[id % 3] * 86400) AS ts",
        "string(id DIV 2) AS session_id",
    )
    sessions = (
        points.selectExpr("date(ts) AS day", "session_id")
        .groupBy("day")
        .agg({"session_id": "collect_list"})
    )
    assert_session_counts(estimate_active_sessions(points), dict(sessions.collect()))
