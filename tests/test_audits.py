"""Tests for the audit reports, using handcrafted runs and messages."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stridelake import rules
from stridelake.plans import audits
from tests.awkward import write_tables
from tests.building import (
    timestamp_at,
    make_message,
    make_point,
    make_point_message,
    iso_timestamp_at,
)
from tests.comparing import assert_rows


def make_run(
    session_id: str, start: int = 0, latitude: float = 37.5, covered: float = 0.0
) -> list[dict]:
    """Generate a five-minute run heading north at 3 m/s, sampled every five seconds."""
    return [
        {"seconds": start + second, "session_id": session_id}
        | {
            "latitude": latitude + (covered + 3 * second) / 111_000,
            "distance": covered + 3 * second,
        }
        for second in range(0, 300, 5)
    ]


def override_samples(
    run: list[dict], indices: range, **overrides: object
) -> list[dict]:
    return [
        sample | overrides if index in indices else sample
        for index, sample in enumerate(run)
    ]


RUNS = [
    *make_run("paused"),
    *make_run("paused", start=7_200, covered=890),
    *make_run("twice"),
    *make_run("twice", start=600),
    *make_run("together"),
    *override_samples(
        make_run("together", start=2, latitude=38.0, covered=400),
        range(9, 10),
        heart_rate=0,
    ),
    *override_samples(make_run("spike"), range(20, 21), latitude=37.6),
    *override_samples(make_run("long spike"), range(20, 22), latitude=37.6),
    *override_samples(make_run("moved"), range(30, 60), longitude=15.2),
    *override_samples(make_run("glitch"), range(20, 23), distance=0.0),
]


@pytest.fixture(scope="module")
def runs(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    points = [make_point(point_id, **sample) for point_id, sample in enumerate(RUNS)]
    return write_tables(tmp_path_factory.mktemp("runs"), {"run_points": points})


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_detects_reused_session_ids_from_distance_resets_or_concurrent_locations(
    request, runs, session
):
    reused_df = audits.reused_session_ids(request.getfixturevalue(session), runs)
    assert_rows(
        reused_df,
        [
            ("twice", 120, timestamp_at(0), timestamp_at(895), 1, 0),
            ("together", 120, timestamp_at(0), timestamp_at(297), 0, 3),
        ],
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_fault_report_counts_spikes_once_and_ignores_jumps_between_runners(
    request, runs, session
):
    report_df = audits.sensor_fault_report(request.getfixturevalue(session), runs)
    expected = [
        ("paused", 0, 0, 0, False),
        ("twice", 0, None, None, True),
        ("together", 1, None, None, True),
        ("spike", 1, 1, 0, False),
        ("long spike", 1, 1, 0, False),
        ("moved", 1, 1, 0, False),
        ("glitch", 1, 0, 1, False),
    ]
    assert_rows(
        report_df.select(
            "session_id", "faulty_points", "position_jumps", "distance_drops", "blended"
        ),
        expected,
    )


def test_lists_all_messages_rejected_by_scoring(spark, tmp_path: Path):
    messages = [
        make_point_message(1, 0, session_id=None),
        make_message(2, rules.AIR_TOPIC, session_id="a", aqi=7),
        make_message(3, rules.WEATHER_TOPIC, temperature=30),
        make_message(4, rules.AIR_TOPIC, session_id="a", aqi="7"),
        make_point_message(5, 0, heart_rate=150.0),
        make_message(6, rules.POINT_TOPIC),
        make_message(7, "elsewhere", session_id="a"),
    ]
    rejected_df = audits.rejected_messages(
        spark, write_tables(tmp_path, {"topic_messages": messages})
    )
    reasons = [
        "no_session",
        "no_reading",
        "no_heart_rate",
        "unreadable",
        "unknown_topic",
    ]
    assert_rows(rejected_df.select("message_id", "reason"), list(enumerate(reasons, 3)))


def test_late_arriving_reading_covers_points_only_by_event_time(spark, tmp_path: Path):
    reading = {
        "reading_id": 1,
        "received_at": timestamp_at(50),
        "session_id": "a",
        "time": iso_timestamp_at(0),
        "aqi": 7,
    }
    points = [
        make_point(1, 10),
        make_point(2, 20),
        make_point(60, 3_600),
        make_point(61, 0, timestamp="soon"),
    ]
    coverage_df = audits.reading_coverage(
        spark, write_tables(tmp_path, {"run_points": points, "air_readings": [reading]})
    )
    day = timestamp_at(0).date()
    expected = [(day, "arrival", 3, 2, 0), (day, "event_time", 3, 0, 1)]
    expected += [(None, "arrival", 1, 0, 0), (None, "event_time", 1, 1, 0)]
    assert_rows(coverage_df.where("condition = 'aqi'").drop("condition"), expected)
