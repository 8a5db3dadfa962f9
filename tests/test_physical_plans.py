"""Physical plan checks for performance regressions that would go unnoticed on small test tables."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pytest

from stridelake.plans import inputs
from stridelake.plans.index import PLANS
from stridelake.session import configured
from tests.comparing import get_physical_plan


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("clean_points", 1, 0),
        ("decode_events", 1, 0),
        ("route_simplify", 1, 0),
        ("session_summary", 1, 1),
        ("window_stats", 1, 1),
        ("critical_alerts", 1, 1),
        ("metrics_feed", 1, 1),
        ("fatigue_episodes", 1, 1),
        ("route_summary", 1, 1),
        ("time_in_bands", 1, 2),
        ("threshold_sweep", 1, 3),
        ("explode_points", 2, 2),
        ("enrich_asof", 3, 1),
    ],
)
def test_scan_and_shuffle_counts(spark, sample_folder, name, scans, shuffles):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(PLANS[name](spark, sample_folder))
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (scans, shuffles)


@pytest.mark.parametrize(
    "name", ["enrich_asof", "enrich_by_arrival", "late_arrival_audit", "nearest_place"]
)
def test_no_cross_join_single_partition_or_python_udf(strained, awkward_folder, name):
    plan = get_physical_plan(PLANS[name](strained, awkward_folder))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)


@pytest.mark.parametrize(
    "name", ["fatigue_episodes", "late_arrival_audit", "sensor_fault_report"]
)
def test_points_are_scanned_at_most_twice_with_a_hot_key(
    strained, awkward, awkward_folder, monkeypatch, name
):
    rows_read = strained.sparkContext.accumulator(0)
    points = inputs.points(strained, awkward_folder)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        inputs, "points", lambda *_: points.mapInArrow(count_rows, points.schema)
    )
    assert PLANS[name](strained, awkward_folder).collect()
    assert 0 < rows_read.value <= 2 * len(awkward["run_points"])


def test_history_filter_uses_predicate_pushdown_and_column_pruning(
    spark, sample_folder
):
    plan = get_physical_plan(
        PLANS["history_filter"](spark, sample_folder, session_id="corsa_lido_1")
    )
    assert "EqualTo(session_id,corsa_lido_1)" in plan
    assert (
        "ReadSchema: struct<timestamp:string,session_id:string,heart_rate:int,cadence:int>"
        in plan
    )


def test_time_range_filter_is_pushed_down_for_string_timestamps(spark, sample_folder):
    assert "GreaterThanOrEqual(timestamp,2025-" in get_physical_plan(
        PLANS["heart_rate_series"](spark, sample_folder)
    )


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("decode_events", "from_json"),
        ("rejected_messages", "from_json"),
        ("critical_alerts", "RLIKE"),
    ],
)
def test_text_is_parsed_once(spark, sample_folder, name, parser):
    assert get_physical_plan(PLANS[name](spark, sample_folder)).count(f"{parser}(") == 1


def test_messages_are_decoded_without_an_interpreted_lambda(spark, awkward_folder):
    assert "lambdafunction" not in get_physical_plan(
        PLANS["decode_events"](spark, awkward_folder)
    )
