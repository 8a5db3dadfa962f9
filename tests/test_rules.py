"""Test business rules against hand-calculated examples."""

import math

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from stridelake.model.evaluation import compute_error_metrics
from stridelake.operators import alerts, feeds, trends
from stridelake.operators.efficiency import sliding_stats
from stridelake.operators.environment import union_readings, enrich_by_event_time
from stridelake.operators.fatigue import find_episodes
from stridelake.operators.points import filter_session_points
from stridelake.operators.routing import to_messages
from stridelake.operators.sensors import count_faults
from stridelake.operators.summaries import run_statuses, aggregate_run_totals
from stridelake.plans import inputs
from tests.building import timestamp_at, make_df, make_point, iso_timestamp_at
from tests.comparing import assert_rows

DAY_SECONDS = 86_400


def make_timed_points(spark: SparkSession, points: list[dict]) -> DataFrame:
    return filter_session_points(make_df(spark, "run_points", points))


def make_flagged_df(spark: SparkSession, *seconds: float) -> DataFrame:
    return inputs.score_session_points(
        make_timed_points(
            spark,
            [
                make_point(*id_and_offset, heart_rate=150)
                for id_and_offset in enumerate(seconds)
            ],
        )
    )


def test_fatigue_is_flagged_only_above_threshold(spark):
    points = [
        make_point(heart_rate, 0, heart_rate=heart_rate, elevation=180.0)
        for heart_rate in (165, 166, 120)
    ]
    scores = inputs.score_session_points(make_timed_points(spark, points)).select(
        "expected_hr", "fatigue_margin", "fatigue_alert"
    )
    assert_rows(
        scores, [(150.0, 0.0, False), (150.0, 1.0, True), (150.0, -45.0, False)]
    )


def test_each_point_falls_in_two_sliding_windows(spark):
    stats = sliding_stats(
        make_timed_points(
            spark,
            [
                make_point(1, 0, cadence=80),
                make_point(2, 30, heart_rate=140, cadence=None),
            ],
        )
    )
    expected = [
        (timestamp_at(-30), 100.0, None, 0.8),
        (timestamp_at(0), 120.0, math.sqrt(800), 2 / 3),
        (timestamp_at(30), 140.0, None, None),
    ]
    assert_rows(
        stats.select("window_start", "avg_hr", "hr_stddev", "efficiency_factor"),
        expected,
    )


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [
        (range(95, 103), []),
        (range(95, 104), [(timestamp_at(110), 9)]),
        (range(94, 103), []),
        (range(102, 111), []),
    ],
)
def test_alert_requires_nine_flags_in_preceding_fifteen_seconds(
    spark, seconds, expected
):
    assert_rows(
        alerts.critical_alerts(make_flagged_df(spark, *seconds)).select(
            "evaluated_at", "flagged_points"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("now", "expected"),
    [
        (9.9, []),
        (10, [(timestamp_at(10), 10)]),
        (29.9, [(timestamp_at(20), 15)]),
        (40, []),
    ],
)
def test_alert_keeps_firing_until_next_evaluation(spark, now, expected):
    firing = alerts.firing_alerts(
        make_flagged_df(spark, *range(25)), lit(iso_timestamp_at(now)).cast("timestamp")
    )
    assert_rows(firing.select("evaluated_at", "flagged_points"), expected)


def test_incident_ends_at_first_non_firing_evaluation(spark):
    incidents = alerts.incidents(make_flagged_df(spark, *range(25), *range(100, 110)))
    assert_rows(
        incidents,
        [
            ("a", timestamp_at(10), timestamp_at(40), 3, 15),
            ("a", timestamp_at(110), timestamp_at(120), 1, 10),
        ],
    )


def test_episode_ends_only_after_gap_over_one_minute(spark):
    assert_rows(
        find_episodes(make_flagged_df(spark, 0, 60, 120.5)).select(
            "episode_no", "points"
        ),
        [(1, 2), (2, 1)],
    )


def test_run_ends_only_after_gap_over_thirty_minutes(spark):
    runs = run_statuses(
        aggregate_run_totals(
            make_timed_points(
                spark, [make_point(1, 0), make_point(2, 1800), make_point(3, 3600.5)]
            )
        )
    )
    assert_rows(runs.select("points", "status"), [(2, "finished"), (1, "running")])


def test_null_reading_does_not_overwrite_earlier_value(spark):
    weather = [
        (1, timestamp_at(0), "a", iso_timestamp_at(10), 25.0, None),
        (2, timestamp_at(0), "a", iso_timestamp_at(20), None, 80.0),
    ]
    readings = union_readings(
        make_df(spark, "weather_readings", weather), make_df(spark, "air_readings", [])
    )
    enriched = enrich_by_event_time(
        make_timed_points(
            spark, [make_point(1, 5), make_point(2, 10), make_point(3, 25)]
        ),
        readings,
    )
    expected = [(1, 20.0, 50.0), (2, 25.0, 50.0), (3, 25.0, 80.0)]
    assert_rows(enriched.select("point_id", "temperature", "humidity"), expected)


def test_panels_read_full_feed_from_oldest_entry(spark):
    points = make_flagged_df(spark, *range(1, 1201))
    factors = feeds.with_entry_number(
        feeds.get_latest_efficiency_factors(sliding_stats(points)), feeds.WINDOW_ORDER
    )
    panels = feeds.select_panel_ranges(
        feeds.with_entry_number(feeds.newest_points(points)), factors
    )
    end_seconds = {"route": 1200, "heart_rate": 700, "fatigue": 300}
    expected = [
        *(
            (panel, timestamp_at(201), timestamp_at(end))
            for panel, end in end_seconds.items()
        ),
        ("efficiency", timestamp_at(-30), timestamp_at(1200)),
    ]
    assert_rows(panels.groupBy("panel").agg(F.min("ts"), F.max("ts")), expected)


def test_headline_metric_is_mean_of_non_empty_buckets(spark):
    sessions = [
        (timestamp_at(0), 100.0, None),
        (timestamp_at(1), 120.0, None),
        (timestamp_at(60 * DAY_SECONDS), 170.0, None),
    ]
    summaries = make_df(
        spark, "last_ts timestamp, avg_hr double, avg_cadence double", sessions
    )
    assert_rows(
        trends.compute_bucket_trend(summaries).select("sessions", "mean_hr"),
        [(2, 110.0), (0, None), (1, 170.0)],
    )
    overall = (
        trends.headlines(summaries, current_timestamp())
        .where("time_range = 'all'")
        .drop("time_range")
    )
    assert_rows(
        overall, [("avg_hr", 3, 2, 140.0, "yellow"), ("avg_cadence", 0, 0, None, None)]
    )


def test_session_options_list_first_ids_in_code_point_order(spark):
    sessions = make_df(
        spark, "session_id string", zip(["x_9", "x_10", "X", "", None, "x_10"])
    )
    assert_rows(
        trends.list_session_options(sessions, length=3),
        [("", 1), ("X", 2), ("x_10", 3)],
    )


def test_routing_normalizes_known_events_and_passes_others_through(spark):
    # These event bodies are synthetic.
    expected_by_body = {
        '{"stream_type": "run", "hr": "151.9", "heart_rate": 1, "ingestion_timestamp": "then"}': (
            "running-live-data",
            '{"heart_rate":151,"stream_type": "run", "ingestion_timestamp": "then"}',
        ),
        '{"stream_type": "weather", "temp": "n/a", "temperature": 3, "hum": null, "humidity": 70}': (
            "weatherdata",
            '{"humidity":70.0,"stream_type": "weather"}',
        ),
        '{"stream_type": "airquality", "aqi": 7.9, "ingestion_timestamp": "then", "hr": "x", "by": {"aqi": null}}': (
            "airquality",
            '{"aqi":7,"stream_type": "airquality", "ingestion_timestamp": "then", "hr": "x", "by": {"aqi": null}}',
        ),
        '{"stream_type": "weather"},"x":1': (
            "running-live-data",
            '{"stream_type": "weather"},"x":1',
        ),
        '{"stream_type": "Weather", "temp": 3}': (
            "running-live-data",
            '{"stream_type": "Weather", "temp": 3}',
        ),
        '{"stream_type": "weather"': ("running-live-data", '{"stream_type": "weather"'),
    }
    messages = to_messages(
        make_df(
            spark,
            "wire_events",
            [(1, timestamp_at(0), body) for body in expected_by_body],
        )
    )
    assert_rows(
        messages.selectExpr("topic", "string(value)"), list(expected_by_body.values())
    )


def test_sensor_fault_checks_compare_against_last_valid_value(spark):
    points = [
        make_point(1, 0, distance=500.0),
        make_point(2, 1, latitude=0.0, longitude=0.0, distance=None, heart_rate=0),
        make_point(3, 2, distance=0.0, heart_rate=220),
        make_point(4, 3, latitude=37.51, heart_rate=221),
        make_point(5, 300, latitude=37.52),
    ]
    assert_rows(
        count_faults(make_timed_points(spark, points)),
        [("a", 5, 3, 1, 1, 1, 1, 1, False)],
    )


def test_error_metrics(spark):
    predictions = make_df(
        spark,
        "heart_rate int, prediction double",
        [(100, 110.0), (120, 120.0), (140, 130.0)],
    )
    assert_rows(
        compute_error_metrics(predictions),
        [(3, 800 / 3, math.sqrt(200 / 3), 20 / 3, 0.75, 8.16)],
    )
