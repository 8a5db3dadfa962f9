"""Streaming query tests: results are stable across batching, restarts and retries, and closed windows ignore late data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from stridelake import limits, rules
from stridelake.operators.fatigue import ELEVATION_RULE, NO_MODEL, Scorer
from stridelake.operators.routing import extract_routed_fields
from stridelake.plans import dashboards_sql, events_sql, live_sql
from stridelake.session import configured
from stridelake.sources.history import HistoryTable
from stridelake.sources.parts import PartStore
from stridelake.sources.payloads import stream_event_lines
from stridelake.sources.stored import StoredTable
from stridelake.sources.tables import stream_table
from stridelake.sources.topics import FolderTopics
from stridelake.streaming import views, windows
from stridelake.streaming.application import run_application
from stridelake.streaming.context import start_context
from stridelake.streaming.routing import start_routing
from stridelake.streaming.runtime import MicroBatch, Deployment, run
from stridelake.streaming.scoring import (
    session_conditions,
    start_scoring,
    start_shared_scoring,
)
from stridelake.streaming.sessions import start_summaries, summary_table
from stridelake.streaming.table_jobs import TABLE_JOBS
from stridelake.streaming.tail import start_tail
from tests.building import (
    timestamp_at,
    write_input_file,
    split_by_arrival,
    write_payloads,
    make_message,
    make_point,
    make_point_message,
    publish,
    iso_timestamp_at,
)
from tests.comparing import assert_rows, assert_results_equal, run_sql

BATCH_INVARIANT_SQL = {
    "alerts": live_sql.FATIGUE_ALERT_JOB,
    "status_changes": live_sql.STREAM_STATUS_CHANGES,
    "tracking": live_sql.TRACKING_FEED,
    "enrichment": live_sql.STREAM_ENRICH_ASOF,
    "unique_points": live_sql.STREAM_DROP_RESENT_POINTS,
    "runs": live_sql.STREAM_RUN_SEGMENTS,
}


@pytest.fixture
def arrive(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a helper that appends rows to an input table and returns the table as a streaming DataFrame."""

    def append_and_stream(table: str, *rows: dict) -> DataFrame:
        write_input_file(tmp_path, table, rows)
        return stream_table(spark, str(tmp_path), table)

    return append_and_stream


@contextmanager
def crashing(after_writes: int) -> Iterator[None]:
    """Inject a failure after `after_writes` writes, before the checkpoint commit, and assert that the query fails."""
    original_add, labels = StoredTable.add, []

    def add_and_crash(table: StoredTable, rows: DataFrame, label: str) -> bool:
        added = original_add(table, rows, label)
        labels.append(label)
        if len(labels) == after_writes:
            raise OSError("power cut")
        return added

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "add", add_and_crash)
        yield


@contextmanager
def folders_read() -> Iterator[set[str]]:
    """Record the stored table directories scanned inside the `with` block."""
    original_path = PartStore.path
    scanned_paths = set()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            PartStore,
            "path",
            lambda store, part: scanned_paths.add(original_path(store, part))
            or original_path(store, part),
        )
        yield scanned_paths


@pytest.mark.parametrize("name", BATCH_INVARIANT_SQL)
def test_incremental_runs_with_crash_match_batch_result(
    spark, awkward, awkward_folder, deployment, tmp_path, name
):
    job = TABLE_JOBS[name]
    batches_by_table = {
        table: split_by_arrival(awkward[table], table, 3) for table in job.inputs
    }
    for batch_index in range(3):
        for table, batches in batches_by_table.items():
            write_input_file(tmp_path, table, next(batches))
        if batch_index == 1:
            with crashing(after_writes=1):
                job.run(spark, str(tmp_path), deployment)
        result_df = job.run(spark, str(tmp_path), deployment)
    assert_results_equal(result_df, run_sql(BATCH_INVARIANT_SQL[name], awkward_folder))


def test_crash_after_last_write_does_not_duplicate_status_change(
    spark, deployment, tmp_path
):
    job = TABLE_JOBS["status_changes"]
    write_input_file(tmp_path, "run_points", [make_point(1, 10, heart_rate=150)])
    with crashing(after_writes=2):
        job.run(spark, str(tmp_path), deployment)
    write_input_file(
        tmp_path, "run_points", [make_point(2, 5), make_point(3, 10), make_point(4, 11)]
    )
    changes_df = job.run(spark, str(tmp_path), deployment)
    assert_rows(
        changes_df.select("point_id", "change_no", "status"),
        [(1, 1, rules.FATIGUED), (4, 2, rules.RESTED)],
    )


def test_late_reading_updates_points_in_the_following_hour(
    strained, deployment, tmp_path
):
    job = TABLE_JOBS["enrichment"]
    write_input_file(
        tmp_path,
        "run_points",
        [
            make_point(1, 99),
            make_point(2, 100),
            make_point(3, 3699),
            make_point(4, 3700),
        ],
    )
    write_input_file(tmp_path, "weather_readings", [])
    write_input_file(tmp_path, "air_readings", [])
    job.run(strained, str(tmp_path), deployment)
    reading = {
        "reading_id": 1,
        "received_at": timestamp_at(9000),
        "session_id": "a",
        "time": iso_timestamp_at(100),
        "aqi": 7,
    }
    write_input_file(tmp_path, "air_readings", [reading])
    enriched_df = job.run(strained, str(tmp_path), deployment)
    assert_rows(
        enriched_df.select("point_id", "aqi"), [(1, 50), (2, 7), (3, 7), (4, 50)]
    )


def test_on_time_reading_does_not_rewrite_points(spark, deployment, tmp_path):
    write_input_file(tmp_path, "weather_readings", [])
    for second in (10, 20):
        reading = {
            "reading_id": second,
            "received_at": timestamp_at(second),
            "session_id": "a",
            "time": iso_timestamp_at(second),
        }
        write_input_file(tmp_path, "air_readings", [reading | {"aqi": second}])
        write_input_file(tmp_path, "run_points", [make_point(second, second)])
        TABLE_JOBS["enrichment"].run(spark, str(tmp_path), deployment)
    write_input_file(tmp_path, "run_points", [make_point(30, 30)])
    files = TABLE_JOBS["enrichment"].run(spark, str(tmp_path), deployment).inputFiles()
    assert_rows(
        spark.read.parquet(*files).select("point_id", "aqi"),
        [(10, 10), (20, 20), (30, 20)],
    )


def test_routing_resumes_from_checkpoint(
    spark, awkward, awkward_folder, arrive, deployment
):
    topics = FolderTopics(f"{deployment.output}/topics")
    for events in split_by_arrival(awkward["wire_events"], "wire_events", 2):
        run(start_routing(arrive("wire_events", *events), topics, deployment))
    assert_results_equal(
        extract_routed_fields(topics.read(spark)),
        run_sql(events_sql.EVENT_ROUTING_JOB, awkward_folder),
    )


def test_scoring_started_before_routing_receives_events_in_event_time_order(
    spark, deployment, tmp_path
):
    topics = FolderTopics(f"{deployment.output}/topics")
    readings = [
        {"stream_type": "weather", "time": iso_timestamp_at(second), "temp": second}
        for second in range(0, 10, 2)
    ]
    points = [
        {
            "stream_type": "run",
            "time": iso_timestamp_at(second),
            "lat": 1,
            "lon": 2,
            "hr": 90,
        }
        for second in range(10)
    ]
    write_payloads(
        tmp_path, events=[event | {"session_id": "a"} for event in points + readings]
    )
    scoring_query = start_scoring(
        topics.stream(spark), NO_MODEL, replace(deployment, interval="1 second")
    )
    try:
        run(
            start_routing(
                stream_event_lines(spark, str(tmp_path / "events")), topics, deployment
            )
        )
        scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()
    expected = [(timestamp_at(second), float(second // 2 * 2)) for second in range(10)]
    assert_rows(
        HistoryTable(spark, deployment.output).read().select("ts", "temperature"),
        expected,
    )


def test_application_resumes_from_checkpoint(
    strained, awkward, awkward_folder, deployment, tmp_path
):
    for messages in split_by_arrival(awkward["topic_messages"], "topic_messages", 3):
        run_application(strained, publish(tmp_path, *messages), NO_MODEL, deployment)
    results_by_sql = {
        live_sql.LIVE_SCORING_WITHOUT_MODEL: views.scored_messages(
            strained, deployment.output
        ),
        live_sql.ENVIRONMENT_CACHE_JOB: views.conditions(strained, deployment.output),
        live_sql.SESSION_SUMMARY_JOB: summary_table(strained, deployment.output)
        .read()
        .drop("last_ts"),
    }
    for sql, result_df in results_by_sql.items():
        assert_results_equal(result_df, run_sql(sql, awkward_folder))
    latest_points_sql = f"""
        SELECT message_id AS point_id FROM {live_sql.SESSION_MESSAGES}
        WHERE heart_rate IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY us DESC, message_id DESC) <= 1000"""
    assert_results_equal(
        views.metrics(strained, deployment.output).select("point_id"),
        run_sql(latest_points_sql, awkward_folder),
    )


def test_application_stops_when_one_query_fails(spark, deployment, tmp_path):
    def failing_predict(points: DataFrame) -> DataFrame:
        raise ValueError("no expectation")

    with pytest.raises(StreamingQueryException, match="no expectation"):
        long_running_deployment = replace(deployment, interval="1 second")
        run_application(
            spark,
            publish(tmp_path, make_point_message(1, 0)),
            Scorer(failing_predict),
            long_running_deployment,
        )
    assert not spark.streams.active


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_retried_batch_is_scored_exactly_once(spark, arrive, deployment, writes):
    reading = make_message(2, rules.WEATHER_TOPIC, session_id="a", temperature=30)
    messages_df = arrive(
        "topic_messages", make_point_message(1, 0), reading, make_point_message(3, 1)
    )
    with crashing(after_writes=writes):
        run(start_scoring(messages_df, NO_MODEL, deployment))
    run(start_scoring(messages_df, NO_MODEL, deployment))
    assert_rows(
        HistoryTable(spark, deployment.output).read().select("point_id", "temperature"),
        [(1, 20.0), (3, 30.0)],
    )
    assert_rows(
        views.tracking(spark, deployment.output).select("point_id", "entry_no"),
        [(1, 1), (3, 2)],
    )


def test_batch_without_complete_points_writes_no_history(arrive, deployment):
    run(
        start_scoring(
            arrive("topic_messages", make_point_message(1, 0, heart_rate=None)),
            ELEVATION_RULE,
            deployment,
        )
    )
    assert not Path(deployment.output, "history").exists()
    assert not Path(deployment.output, "scored_feed").exists()


def test_retried_batch_is_not_double_counted_in_summaries(spark, arrive, deployment):
    with crashing(after_writes=1):
        run(
            start_summaries(
                arrive(
                    "run_points", make_point(1, 5), make_point(2, 0, heart_rate=None)
                ),
                deployment,
            )
        )
    run(
        start_summaries(
            arrive("run_points", make_point(3, 0, heart_rate=140, timestamp="soon")),
            deployment,
        )
    )
    summaries_df = summary_table(spark, deployment.output).read()
    expected = ("session_summary_a", 120.0, 3, "2025-03-01T08:00:05.000Z")
    assert_rows(
        summaries_df.select("document_id", "avg_hr", "points_count", "timestamp"),
        [expected],
    )


def test_late_points_count_only_in_open_windows(spark, arrive, deployment):
    """A point at 90 s advances the watermark to 60 s for all sessions, closing the window that ends at 60 s."""
    batches = [
        [make_point(1, 10), make_point(2, 90)],
        [make_point(3, 59), make_point(4, 5), make_point(5, 59, session_id="b")],
    ]
    for points in batches:
        run(windows.start_windows(arrive("run_points", *points), deployment))
    windows_df = windows.window_table(spark, deployment.output).read()
    counts = {
        ("a", 30): 1,
        ("a", 60): 1,
        ("a", 90): 1,
        ("b", 90): 1,
        ("a", 120): 1,
        ("a", 150): 1,
    }
    expected = [
        (session_id, timestamp_at(end), count)
        for (session_id, end), count in counts.items()
    ]
    assert_rows(windows_df.select("session_id", "window_end", "points"), expected)

    state_df = spark.read.format("statestore").load(f"{deployment.progress}/windows")
    open_window_ends_df = state_df.selectExpr(
        "date_format(key.window.end, 'MM-dd HH:mm:ss')"
    ).distinct()
    assert_rows(
        open_window_ends_df,
        [(f"{timestamp_at(end):%m-%d %X}",) for end in (90, 120, 150)],
    )


def test_small_window_batch_writes_one_file_per_date_partition(
    spark, arrive, deployment
):
    points = [make_point(i, i % 2 * 86_400, session_id=str(i)) for i in range(40)]
    run(windows.start_windows(arrive("run_points", *points), deployment))
    files = windows.window_table(spark, deployment.output).read().inputFiles()
    assert sorted(Path(file).parent.name for file in files) == [
        "event_date=2025-03-01",
        "event_date=2025-03-02",
    ]


def test_first_batch_has_no_watermark(spark, arrive, deployment):
    run(
        windows.start_windows(
            arrive(
                "run_points", make_point(1, 0, timestamp="1970-01-01T00:00:10+01:00")
            ),
            deployment,
        )
    )
    window_starts_df = (
        windows.window_table(spark, deployment.output)
        .read()
        .selectExpr("string(window_start)")
    )
    assert_rows(window_starts_df, [("1969-12-31 22:59:30",), ("1969-12-31 23:00:00",)])


def test_window_revision_is_upserted_and_appended_to_log(spark, arrive, deployment):
    for point in (make_point(1, 10, cadence=100), make_point(2, 11, cadence=200)):
        points_df = arrive("run_points", point)
        run(windows.start_windows(points_df, deployment))
        run(windows.start_revision_log(points_df, deployment))
    feed_df = views.efficiency(spark, deployment.output)
    assert_rows(feed_df.select("entry_no", "efficiency_factor"), [(1, 1.5), (2, 1.5)])
    log_df = windows.revision_log(spark, deployment.output).read()
    assert_rows(
        log_df.select("revision", "efficiency_factor"),
        [(0, 1.0), (0, 1.0), (1, 1.5), (1, 1.5)],
    )


def test_efficiency_feed_keeps_latest_factors(spark, arrive, deployment, tmp_path):
    points = [
        make_point(minute, 60 * minute, cadence=None if minute % 9 == 0 else minute)
        for minute in range(120)
    ]
    for batch in (points[:70], points[70:]):
        run(windows.start_windows(arrive("run_points", *batch), deployment))
    expected = run_sql(dashboards_sql.EFFICIENCY_FEED, str(tmp_path))
    assert len(expected) == rules.EFFICIENCY_FEED_LENGTH
    assert_results_equal(
        views.efficiency(spark, deployment.output).select(*expected.column_names),
        expected,
    )


def test_shared_scoring_uses_currently_stored_context(
    spark, arrive, deployment, tmp_path
):
    missing_model_path = str(tmp_path / "model")
    messages_df = arrive(
        "topic_messages",
        make_message(1, rules.AIR_TOPIC, session_id="other", aqi=90),
        make_point_message(2, 0),
    )
    run(start_shared_scoring(messages_df, missing_model_path, deployment))
    run(start_context(messages_df, rules.AIR_TOPIC, deployment))
    run(
        start_shared_scoring(
            arrive("topic_messages", make_point_message(3, 1)),
            missing_model_path,
            deployment,
        )
    )
    assert_rows(
        HistoryTable(spark, deployment.output).read().select("point_id", "aqi"),
        [(2, 50), (3, 90)],
    )


def test_tail_skips_existing_messages_and_reads_all_new_ones(
    spark, deployment, tmp_path
):
    topics = FolderTopics(str(tmp_path / "topic_messages.parquet"))
    for message_id in (1, 2, 3):
        write_input_file(
            tmp_path, "topic_messages", [make_point_message(message_id, 0)]
        )
        run(start_tail(spark, topics, deployment))
    assert_rows(
        views.tailed(spark, deployment.output).select("message_id", "heart_rate"),
        [(2, 100), (3, 100)],
    )


def test_tail_resumes_after_unread_messages_expire(
    spark, deployment, tmp_path, monkeypatch
):
    topics = FolderTopics(str(tmp_path / "topic_messages.parquet"))
    run(start_tail(spark, topics, deployment))
    expiring_file = write_input_file(
        tmp_path, "topic_messages", [make_point_message(1, 0)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(StoredTable, "add")
        run(start_tail(spark, topics, deployment))
    expiring_file.unlink()
    write_input_file(tmp_path, "topic_messages", [make_point_message(2, 0)])
    run(start_tail(spark, topics, deployment))
    assert_rows(views.tailed(spark, deployment.output).select("message_id"), [(2,)])


@pytest.mark.parametrize("sessions", [1, 1_500])
def test_scoring_reads_only_one_row_per_session_from_previous_batches(
    spark, arrive, deployment, sessions
):
    weather_values = [
        {"temperature": 1, "humidity": 9},
        {"temperature": 2},
        {"temperature": None},
    ]
    readings = [
        make_message(n, rules.WEATHER_TOPIC, session_id=n // 3, **weather_values[n % 3])
        for n in range(3 * sessions)
    ]
    run(
        start_scoring(
            arrive("topic_messages", *readings, make_point_message(9_000, 0)),
            NO_MODEL,
            deployment,
        )
    )
    assert session_conditions(spark, deployment.output).read().count() == sessions
    points = [make_point_message(10_000 + n, 0, session_id=n) for n in range(sessions)]
    with folders_read() as scanned_paths:
        run(start_scoring(arrive("topic_messages", *points), NO_MODEL, deployment))
    first_batch_tables_read = {
        Path(path).relative_to(deployment.output).parts[0]
        for path in scanned_paths
        if "_0/1-" in path
    }
    assert first_batch_tables_read == {"session_conditions"}
    scored_df = HistoryTable(spark, deployment.output).read().where("point_id >= 10000")
    assert_rows(
        scored_df.groupBy("temperature", "humidity").count(), [(2.0, 9.0, sessions)]
    )


def test_enrichment_scans_only_affected_date_partitions_for_very_late_reading(
    spark, deployment, tmp_path
):
    job = TABLE_JOBS["enrichment"]
    month_seconds = 30 * 86_400
    write_input_file(
        tmp_path, "run_points", [make_point(i, i * month_seconds) for i in range(4)]
    )
    write_input_file(tmp_path, "weather_readings", [])
    write_input_file(tmp_path, "air_readings", [])
    job.run(spark, str(tmp_path), deployment)
    reading = {
        "received_at": timestamp_at(3 * month_seconds),
        "session_id": "a",
        "aqi": 7,
    }
    write_input_file(
        tmp_path,
        "air_readings",
        [
            reading | {"reading_id": n, "time": iso_timestamp_at(n * month_seconds)}
            for n in (0, 3)
        ],
    )
    with folders_read() as scanned_paths:
        run(
            job.start(
                *(stream_table(spark, str(tmp_path), name) for name in job.inputs),
                deployment,
            )
        )
    assert {Path(path).name for path in scanned_paths} == {
        "event_date=2025-03-01",
        "event_date=2025-05-30",
    }
    enriched_df = job.stored(spark, deployment.output).read()
    assert_rows(
        enriched_df.select("point_id", "aqi"), [(0, 7), (1, 50), (2, 50), (3, 7)]
    )


def test_alert_requires_nine_flagged_points_and_fires_once_across_restarts(
    spark, deployment, tmp_path
):
    def make_flagged_messages(session_id: str, ids: range) -> list[dict]:
        return [
            make_point_message(n, n % 10 / 2, session_id=session_id, heart_rate=150)
            for n in ids
        ]

    topics = publish(
        tmp_path,
        *make_flagged_messages("nine", range(10, 15)),
        *make_flagged_messages("eight", range(20, 25)),
    )
    run_application(spark, topics, ELEVATION_RULE, deployment)
    assert views.live_alerts(spark, deployment.output).isEmpty()
    publish(
        tmp_path,
        *make_flagged_messages("nine", range(30, 34)),
        *make_flagged_messages("eight", range(40, 43)),
        make_point_message(50, 0),
    )
    with crashing(after_writes=3):
        run(start_scoring(topics.stream(spark), ELEVATION_RULE, deployment))
    run_application(spark, topics, ELEVATION_RULE, deployment)
    assert_rows(
        views.live_alerts(spark, deployment.output),
        [("nine", timestamp_at(10), 9, "critical", 33)],
    )

    run(
        start_scoring(
            publish(tmp_path, *make_flagged_messages("nine", range(60, 61))).stream(
                spark
            ),
            ELEVATION_RULE,
            deployment,
        )
    )
    assert_rows(
        views.live_alerts(spark, deployment.output),
        [("nine", timestamp_at(10), 10, "critical", 33)],
    )


def test_each_streaming_query_subscribes_only_to_its_own_topics(
    spark, deployment, tmp_path, monkeypatch
):
    original_stream = FolderTopics.stream
    subscriptions = []
    monkeypatch.setattr(
        FolderTopics,
        "stream",
        lambda *args: subscriptions.append(list(args[2])) or original_stream(*args),
    )
    run_application(spark, FolderTopics(str(tmp_path / "topics")), NO_MODEL, deployment)
    assert subscriptions == [
        list(rules.TOPICS),
        [rules.POINT_TOPIC],
        [rules.WEATHER_TOPIC],
        [rules.AIR_TOPIC],
    ]


def count_state_partitions(deployment: Deployment) -> dict[str, int]:
    state_dirs = Path(deployment.progress).glob("*/state/0")
    return {
        state_dir.parents[1].name: len(list(state_dir.glob("[0-9]*")))
        for state_dir in state_dirs
    }


def test_state_store_does_not_inherit_high_shuffle_partition_count(
    spark, deployment, tmp_path
):
    topics = publish(
        tmp_path, *(make_point_message(n, n / 2, heart_rate=150) for n in range(9))
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "40"}):
        run_application(spark, topics, ELEVATION_RULE, deployment)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    stateful_queries = [
        "windows",
        "summaries",
        f"context_{rules.WEATHER_TOPIC}",
        f"context_{rules.AIR_TOPIC}",
    ]
    assert count_state_partitions(deployment) == dict.fromkeys(stateful_queries, 8)
    assert_rows(
        views.live_alerts(spark, deployment.output),
        [("a", timestamp_at(10), 9, "critical", 8)],
    )


def test_state_store_disables_disk_preallocation(arrive, deployment):
    fallocate_settings = []

    def record_fallocate_setting(batch: MicroBatch) -> None:
        fallocate_settings.append(
            batch.rows.sparkSession.conf.get(
                "spark.sql.streaming.stateStore.rocksdb.allowFAllocate", None
            )
        )
        batch.rows.collect()

    run(
        deployment.start_aggregate(
            "counts",
            arrive("run_points", make_point(1, 0)).groupBy("session_id").count(),
            record_fallocate_setting,
        )
    )
    assert fallocate_settings == ["false"]


def test_restart_preserves_original_state_partition_count_and_totals(
    spark, arrive, deployment
):
    def append_point_per_session(first_id: int) -> DataFrame:
        return arrive(
            "run_points",
            *(make_point(first_id + n, 0, session_id=str(n)) for n in range(30)),
        )

    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "40", limits.MIN_STATE_PARTITIONS.key: "12"},
    ):
        run(start_summaries(append_point_per_session(0), deployment))
    run(start_summaries(append_point_per_session(100), deployment))
    assert count_state_partitions(deployment) == {"summaries": 12}
    assert_rows(
        summary_table(spark, deployment.output).read().select("points_count"),
        [(2,)] * 30,
    )


def test_batch_limit_throttles_without_dropping_messages(spark, deployment, tmp_path):
    for message_id in range(3):
        topics = publish(tmp_path, make_point_message(message_id, 0))
    run(
        start_scoring(
            replace(topics, batch_limit=1).stream(spark), NO_MODEL, deployment
        )
    )
    assert len(list(Path(deployment.output, "history").glob("batch_*"))) == 3
    assert_rows(
        HistoryTable(spark, deployment.output).read().select("point_id"),
        [(0,), (1,), (2,)],
    )


def test_event_line_ids_are_unique_and_deterministic(spark, tmp_path):
    events = [
        {"stream_type": "run", "session_id": session_id, "event_no": 1}
        for session_id in "aab"
    ] * 5_000
    for _ in range(2):
        write_payloads(tmp_path, events=events)
    ids_per_attempt = []
    for attempt in ("first", "second"):
        topics = FolderTopics(str(tmp_path / attempt))
        deployment = Deployment.one_off(spark, attempt)
        run(
            start_routing(
                stream_event_lines(spark, str(tmp_path / "events")), topics, deployment
            )
        )
        ids_per_attempt.append(
            set(topics.read(spark).toArrow()["message_id"].to_pylist())
        )
    assert ids_per_attempt[0] == ids_per_attempt[1] and len(
        ids_per_attempt[0]
    ) == 2 * len(events)


def test_window_query_stats_report_actual_event_time(arrive, deployment):
    for seconds in (100, 200):
        run(
            query := windows.start_windows(
                arrive("run_points", make_point(seconds, seconds)), deployment
            )
        )
    stats = windows.get_event_time_stats(query)
    assert (stats["watermark"], stats["max"]) == (
        timestamp_at(70).replace(tzinfo=UTC),
        timestamp_at(200).replace(tzinfo=UTC),
    )


def test_running_query_processes_new_files_and_preserves_spark_conf(
    spark, arrive, tmp_path
):
    deployment = Deployment(str(tmp_path / "output"), str(tmp_path / "progress"))
    original_conf = spark.conf.getAll
    query = start_summaries(arrive("run_points", make_point(1, 0)), deployment)
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        arrive("run_points", make_point(2, 1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        summary_table(spark, deployment.output).read().select("points_count"), [(2,)]
    )
