"""Tests that batch jobs are idempotent, recover from interruptions and handle out-of-order loads."""

import json
from pathlib import Path

import pytest

from stridelake.jobs import ingestion
from stridelake.jobs.catalog import read_catalog, update_catalog
from stridelake.jobs.history import backfill, load_archive
from stridelake.jobs.summaries import merge_load, merge_monthly_loads, read_summaries
from stridelake.operators.fatigue import ELEVATION_RULE
from stridelake.plans import dashboards_sql, environment_sql, inputs
from stridelake.sources.files import Folder
from stridelake.sources.history import HistoryTable
from tests.building import (
    timestamp_at,
    make_df,
    write_payloads,
    write_activities,
    make_point,
    iso_timestamp_at,
)
from tests.comparing import assert_rows, assert_results_equal, run_sql


@pytest.mark.parametrize("loads", [("old", "new"), ("new", "old", "old")])
def test_catalog_upsert_keeps_latest_fetch_including_nulls(spark, tmp_path, loads):
    activity = {
        "id": 1,
        "athlete_id": 7,
        "fetched_at": iso_timestamp_at(0),
        "name": "run",
        "start_date": iso_timestamp_at(-60),
    }
    write_payloads(
        tmp_path / "old", activities=[activity, activity, activity | {"id": 2}]
    )
    write_payloads(
        tmp_path / "new",
        activities=[
            activity
            | {"fetched_at": iso_timestamp_at(9), "name": None, "start_date": "soon"}
        ],
    )
    for load in loads:
        update_catalog(spark, str(tmp_path / load), str(tmp_path / "output"))
    expected = [
        (1, 7, None, None, None, timestamp_at(9), timestamp_at(0)),
        (2, 7, "run", None, timestamp_at(-60), timestamp_at(0), timestamp_at(0)),
    ]
    assert_rows(read_catalog(spark, str(tmp_path / "output")), expected)


def test_ingestion_resumes_counters_and_deduplicates_activities(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    write_payloads(
        landing,
        place_counters=[
            {"place": "lido", "last_number": 4},
            {"place": "elsewhere", "last_number": 9},
        ],
    )
    for activity_ids in ((8, 7), (1, 7)):
        ingestion.ingest(spark, write_activities(landing, *activity_ids), output)
    event_counts = (
        ingestion.read_events(spark, output)
        .groupBy("activity_id", "session_id")
        .count()
    )
    assert_rows(
        event_counts,
        [(7, "corsa_lido_5", 14), (8, "corsa_lido_6", 14), (1, "corsa_lido_7", 14)],
    )
    assert_rows(
        ingestion.SessionRegistry(spark, output).counters.read(),
        [("lido", 7), ("elsewhere", 9)],
    )


def test_ingested_points_include_timestamps_and_omit_missing_measurements(
    spark, tmp_path
):
    ingestion.ingest(spark, write_activities(tmp_path / "landing", 0), str(tmp_path))
    files = Path(ingestion.events_folder(str(tmp_path))).glob("*/part-*")
    weather, air_quality, first_point, *_ = (
        json.loads(line) for file in files for line in file.read_text().splitlines()
    )
    assert (weather["temperature"], weather["humidity"], air_quality["aqi"]) == (
        31.5,
        50,
        50,
    )
    assert (
        weather["time"]
        == air_quality["time"]
        == first_point["time"]
        == "2025-03-01T08:00:00+00:00"
    )
    assert "ingestion_timestamp" in first_point and "dist" not in first_point


def test_interrupted_ingestion_resumes_on_next_run(spark, tmp_path, monkeypatch):
    def simulate_crash(*_: object) -> None:
        raise OSError("power cut")

    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(ingestion, "event_lines", simulate_crash)
        ingestion.ingest(spark, write_activities(landing, 5), output)
    with pytest.raises(ValueError, match="lacks its activities"):
        ingestion.ingest(spark, write_activities(tmp_path / "other", 2), output)
    ingestion.ingest(spark, write_activities(landing, 2), output)
    event_counts = (
        ingestion.read_events(spark, output)
        .groupBy("activity_id", "session_id")
        .count()
    )
    assert_rows(event_counts, [(5, "corsa_lido_1", 14), (2, "corsa_lido_2", 14)])


def test_retry_after_interrupted_publish_writes_events_exactly_once(
    spark, tmp_path, monkeypatch
):
    landing = write_activities(tmp_path / "landing", 5)
    output = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "move_files")
        ingestion.ingest(spark, landing, output)
    ingestion.ingest(spark, landing, output)
    assert_rows(
        ingestion.read_events(spark, output).groupBy("session_id").count(),
        [("corsa_lido_1", 14)],
    )


def test_summary_merge_is_idempotent_and_order_independent(
    spark, awkward_folder, tmp_path
):
    points = inputs.points(spark, awkward_folder)
    for bucket in (2, 0, 1, 0):
        merge_load(
            points.where(f"pmod(point_id, 3) = {bucket}"),
            f"third_{bucket}",
            str(tmp_path),
        )
    assert_results_equal(
        read_summaries(spark, str(tmp_path)),
        run_sql(dashboards_sql.SESSION_SUMMARY_MERGE, awkward_folder),
    )


def test_monthly_merge_skips_months_already_loaded(spark, awkward_folder, tmp_path):
    points = inputs.points(spark, awkward_folder)
    for archive in (points.where("received_at < '2025-04-01'"), points):
        merge_monthly_loads(archive, str(tmp_path))
    assert_results_equal(
        read_summaries(spark, str(tmp_path)),
        run_sql(dashboards_sql.SESSION_SUMMARY_MERGE, awkward_folder),
    )


def test_load_archive_skips_empty_and_duplicate_batches(spark, tmp_path):
    load_archive(
        make_df(spark, "run_points", [make_point(1, 0, latitude=None)]),
        "empty",
        str(tmp_path),
        ELEVATION_RULE,
    )
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        load_archive(
            make_df(spark, "run_points", [make_point(2, 0)]),
            "batch",
            str(tmp_path),
            ELEVATION_RULE,
        )
    assert_rows(HistoryTable(spark, str(tmp_path)).read().select("point_id"), [(2,)])


def test_backfill_corrects_only_stale_rows_and_is_idempotent(
    spark, awkward_folder, tmp_path
):
    output = str(tmp_path)
    readings = inputs.load_readings(spark, awkward_folder)
    load_archive(
        inputs.points(spark, awkward_folder),
        "archive",
        output,
        ELEVATION_RULE,
        readings,
    )
    before = HistoryTable(spark, output).read()
    corrections = backfill(spark, output)
    after = HistoryTable(spark, output).read()

    expected = run_sql(
        f"FROM ({environment_sql.ENRICH_ASOF}) WHERE ts IS NOT NULL", awkward_folder
    )
    assert_results_equal(
        after.dropna(subset="ts").select(*expected.column_names), expected
    )
    assert_results_equal(
        *(
            history.join(corrections, "point_id", "left_anti")
            for history in (after, before)
        )
    )
    assert not corrections.isEmpty()
    assert backfill(spark, output).isEmpty()
