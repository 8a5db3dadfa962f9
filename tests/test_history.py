"""Tests for the history table: event date partitioning, lossless compaction and backfills with the original scorer."""

import re
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stridelake.jobs.history import backfill, load_archive
from stridelake.jobs.training import train
from stridelake.jobs.upkeep import compact_history
from stridelake.model.releases import load_scorer
from stridelake.operators.fatigue import ELEVATION_RULE, NO_MODEL, Scorer
from stridelake.plans.fatigue import history_compaction_job
from stridelake.plans.inputs_sql import COMPLETE_POINTS, date_of
from stridelake.schemas import READINGS, to_ddl
from stridelake.sources.files import Folder
from stridelake.sources.history import HistoryTable, readings_log
from stridelake.sources.parts import PartStore
from stridelake.sources.tables import read_table
from stridelake.streaming import views
from tests.building import timestamp_at, make_df, make_point
from tests.comparing import (
    assert_rows,
    assert_results_equal,
    get_physical_plan,
    run_sql,
)

DAY_SECONDS = 86_400


def load(
    spark: SparkSession, output: Path, *points: dict, scorer: Scorer = ELEVATION_RULE
) -> None:
    load_archive(
        make_df(spark, "run_points", points),
        f"load_{points[0]['point_id']}",
        str(output),
        scorer,
    )


def backfill_late_reading(
    spark: SparkSession, output: Path, temperature: float
) -> DataFrame:
    """Append a late-arriving reading timestamped at or before every point, then run the backfill."""
    reading = {
        "reading_id": 1,
        "received_at": timestamp_at(DAY_SECONDS),
        "session_id": "a",
        "ts": timestamp_at(0),
        "temperature": temperature,
    }
    readings_log(spark, str(output)).add(
        make_df(spark, to_ddl(READINGS), [reading]), "late"
    )
    return backfill(spark, str(output))


def test_compaction_rewrites_only_multi_file_partitions_and_is_crash_safe(
    spark, tmp_path, monkeypatch
):
    load(
        spark,
        tmp_path,
        make_point(1, 0),
        make_point(2, DAY_SECONDS),
        make_point(3, 0, timestamp="soon"),
    )
    load(
        spark,
        tmp_path,
        make_point(4, 1, heart_rate=150),
        make_point(5, 0, timestamp="later"),
    )
    history = HistoryTable(spark, str(tmp_path))
    before = history.read()
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "write_text")
        history.compact()
    assert sorted(history.read().inputFiles()) == sorted(before.inputFiles())

    report = compact_history(spark, str(tmp_path)).select(
        "event_date", "flagged_points", "files_before", "files_after"
    )
    assert_rows(
        report,
        [
            (timestamp_at(0).date(), 1, 2, 1),
            (timestamp_at(DAY_SECONDS).date(), 0, 1, 1),
            (None, 0, 2, 1),
        ],
    )
    assert_results_equal(history.read(), before)
    files = set(history.read().inputFiles())
    assert [
        Path(file).parent.name for file in files.intersection(before.inputFiles())
    ] == ["event_date=2025-03-02"]
    history.compact()
    assert set(history.read().inputFiles()) == files
    unused_folders = PartStore(spark, str(tmp_path / "history")).unused()
    assert len(unused_folders) == 4 and not any(
        f"{folder}/" in file for folder in unused_folders for file in files
    )


def test_monthly_loads_and_compaction_preserve_all_points(strained, awkward_folder):
    expected_sql = f"""
        SELECT {date_of("us")} AS event_date, count(*) AS points, count(DISTINCT session_id) AS sessions,
            count(*) FILTER (flagged) AS flagged_points, make_timestamp(min(us)) AS first_ts,
            make_timestamp(max(us)) AS last_ts, 1::BIGINT AS files_after
        FROM {COMPLETE_POINTS} GROUP BY ALL"""
    report = history_compaction_job(strained, awkward_folder)
    assert_results_equal(
        report.drop("files_before"), run_sql(expected_sql, awkward_folder)
    )
    assert not report.where("files_before > 1").isEmpty()


def test_compacting_empty_history_returns_empty_report(spark, empty_folder):
    assert history_compaction_job(spark, empty_folder).isEmpty()


def test_time_range_prunes_point_and_correction_partitions(spark, tmp_path):
    load(
        spark,
        tmp_path,
        make_point(1, 0),
        make_point(2, DAY_SECONDS),
        make_point(3, DAY_SECONDS + 9),
        make_point(4, 0, timestamp="soon"),
    )
    assert backfill_late_reading(spark, tmp_path, 30.0).count() == 3
    for view in (views.firing_alerts, views.heart_rates):
        assert (
            len(
                re.findall(
                    r"PartitionFilters: .*event_date#\d+ >=",
                    get_physical_plan(view(spark, str(tmp_path))),
                )
            )
            == 2
        )
    recent = HistoryTable(spark, str(tmp_path)).read_recent(
        lit(timestamp_at(DAY_SECONDS + 5).replace(tzinfo=UTC)), 300
    )
    for file in tmp_path.rglob("event_date=2025-03-01/*.parquet"):
        file.write_bytes(b"damaged for the test")
    assert_rows(recent.select("point_id", "temperature"), [(2, 30.0)])


def test_backfill_corrects_duplicate_keys_without_join_fanout(spark, tmp_path):
    load(spark, tmp_path, make_point(1, 5), make_point(1, 5))
    backfill_late_reading(spark, tmp_path, 30.0)
    assert_rows(
        HistoryTable(spark, str(tmp_path)).read().select("point_id", "temperature"),
        [(1, 30.0)] * 2,
    )


def test_backfill_rescores_each_point_with_its_original_scorer(
    spark, awkward_folder, tmp_path
):
    training_df = read_table(spark, awkward_folder, "historical_runs")
    model_folder = str(tmp_path / "model")
    scorers = [NO_MODEL, ELEVATION_RULE]
    for offset in (0, 40):
        train(
            training_df.withColumn("heart_rate", col("heart_rate") + offset),
            model_folder,
        )
        scorers.append(load_scorer(spark, model_folder))
    for point_id, scorer in enumerate(scorers):
        load(spark, tmp_path, make_point(point_id, 5, heart_rate=150), scorer=scorer)
    before = HistoryTable(spark, str(tmp_path)).read()
    backfill_late_reading(spark, tmp_path, 95.0)
    after = HistoryTable(spark, str(tmp_path)).read()
    for point_id, scorer in enumerate(scorers):
        corrected_point = before.where(f"point_id = {point_id}").withColumn(
            "temperature", lit(95.0)
        )
        assert_results_equal(
            after.where(f"point_id = {point_id}"), scorer.score(corrected_point)
        )
    assert after.union(before).select("expected_hr").distinct().count() == 6


def test_backfill_raises_when_original_scorer_cannot_be_loaded(spark, tmp_path):
    load(spark, tmp_path, make_point(1, 5), scorer=Scorer(ELEVATION_RULE.expect))
    with pytest.raises(FileNotFoundError, match="no saved model"):
        backfill_late_reading(spark, tmp_path, 30.0)
