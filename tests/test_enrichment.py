"""Test that enrichment uses the current batch's readings directly and scans earlier readings only once."""

from pathlib import Path

from stridelake.streaming.table_jobs import TABLE_JOBS
from tests.building import timestamp_at, write_input_file, make_point, iso_timestamp_at
from tests.comparing import assert_rows
from tests.counting import rows_read

JOB = TABLE_JOBS["enrichment"]


def air(
    reading_id: int | None, seconds: float, aqi: int | None, **overrides: object
) -> dict:
    metadata = {
        "reading_id": reading_id,
        "received_at": timestamp_at(0),
        "session_id": "a",
    }
    return metadata | {"time": iso_timestamp_at(seconds), "aqi": aqi} | overrides


def write_input_files(input_dir: Path, points: list[dict], readings: list[dict]) -> str:
    for table, rows in zip(JOB.inputs, (points, [], readings), strict=True):
        write_input_file(input_dir, table, rows)
    return str(input_dir)


def test_only_readings_from_earlier_batches_are_read_from_log(
    strained, deployment, tmp_path
):
    row_counts = []
    for start_id, readings in (
        (0, [air(1, 0, 7), air(2, 150, 8)]),
        (100, [air(3, 180, 9)]),
    ):
        input_dir = write_input_files(
            tmp_path,
            [make_point(n, n) for n in range(start_id, start_id + 100)],
            readings,
        )
        with rows_read(strained, "enrichment_readings") as row_count:
            enriched_df = JOB.run(strained, input_dir, deployment)
        row_counts.append(row_count.value)
    assert_rows(enriched_df.groupBy("aqi").count(), [(7, 150), (8, 30), (9, 20)])
    assert row_counts == [0, 2]


def test_handles_empty_duplicate_and_null_input_consistently_between_batch_and_log(
    spark, deployment, tmp_path
):
    assert JOB.run(spark, write_input_files(tmp_path, [], []), deployment).isEmpty()
    invalid_readings = [
        air(None, 9, 1),
        air(4, 9, 2, session_id=None),
        air(5, 9, 3, time=None),
        air(6, 9, None),
    ]
    readings = [
        air(1, 5, 7),
        air(1, 5, 7),
        air(2, 5, 8, received_at=None),
        *invalid_readings,
    ]
    points = [
        make_point(1, 10),
        make_point(1, 10),
        make_point(2, 4),
        make_point(3, 10, session_id=None),
        make_point(4, 10, timestamp=""),
    ]
    enriched_df = JOB.run(
        spark, write_input_files(tmp_path, points, readings), deployment
    )
    assert_rows(enriched_df.select("point_id", "aqi"), [(1, 7), (1, 7), (2, 50)])
    enriched_df = JOB.run(
        spark, write_input_files(tmp_path, [make_point(5, 10)], []), deployment
    )
    assert_rows(enriched_df.where("point_id = 5").select("aqi"), [(7,)])
