"""Tests that raising alerts for a batch limits history scans and counts each stored flagged point exactly once."""

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from stridelake.jobs.history import load_archive
from stridelake.operators.fatigue import ELEVATION_RULE
from stridelake.operators.points import filter_session_points
from stridelake.sources.history import HistoryTable
from stridelake.streaming.alerts import raise_alerts, raised_alerts
from tests.building import timestamp_at, make_df, make_point
from tests.comparing import assert_rows
from tests.counting import rows_read


def make_flagged_points(
    point_ids: Iterable[int], seconds: float = 1, **overrides: object
) -> list[dict]:
    return [
        make_point(point_id, seconds, heart_rate=150, **overrides)
        for point_id in point_ids
    ]


def append(
    spark: SparkSession, output: str, batch_label: str, points: list[dict]
) -> None:
    load_archive(
        make_df(spark, "run_points", points), batch_label, output, ELEVATION_RULE
    )


def raise_alerts_and_count_reads(
    spark: SparkSession, output: str, batch_label: str
) -> int:
    """Raise alerts for a batch and return the number of history rows read."""
    with rows_read(spark, "history") as row_counter:
        raise_alerts(
            filter_session_points(HistoryTable(spark, output).read_batch(batch_label)),
            batch_label,
            output,
        )
    return row_counter.value


def test_batch_is_scanned_once_when_no_other_batch_shares_its_partitions(
    spark, tmp_path
):
    output = str(tmp_path)
    append(spark, output, "last_week", make_flagged_points(range(9), -7 * 86_400))
    invalid_points = [
        *make_flagged_points(range(20, 29), session_id=None),
        *make_flagged_points(range(30, 39), timestamp="soon"),
    ]
    points = [
        *make_flagged_points([*range(8), 7]),
        *make_flagged_points([8], received_at=None),
        make_point(9, 1),
        *invalid_points,
    ]
    append(spark, output, "batch", points)
    rows_scanned = raise_alerts_and_count_reads(spark, output, "batch")
    assert_rows(
        raised_alerts(spark, output).read(),
        [("a", timestamp_at(10), 10, "critical", 7)],
    )
    assert rows_scanned == len(points)


def test_earlier_batches_are_scanned_once_without_raising_unrelated_alerts(
    spark, tmp_path
):
    output = str(tmp_path)
    earlier_points = [
        *make_flagged_points(range(5)),
        *make_flagged_points(range(20, 29), session_id="b"),
    ]
    append(spark, output, "earlier", earlier_points)
    append(spark, output, "batch", points := make_flagged_points(range(5, 9)))
    rows_scanned = raise_alerts_and_count_reads(spark, output, "batch")
    assert_rows(
        raised_alerts(spark, output).read(), [("a", timestamp_at(10), 9, "critical", 8)]
    )
    assert rows_scanned == len(earlier_points) + 2 * len(points)


def test_first_batch_of_day_counts_flagged_points_before_midnight(spark, tmp_path):
    output, midnight = str(tmp_path), 16 * 3_600
    append(spark, output, "earlier", make_flagged_points(range(5), midnight - 1))
    append(spark, output, "batch", make_flagged_points(range(5, 9), midnight + 1))
    raise_alerts_and_count_reads(spark, output, "batch")
    assert_rows(
        raised_alerts(spark, output).read(),
        [("a", timestamp_at(midnight + 10), 9, "critical", 8)],
    )


def test_retry_after_history_rewrite_counts_current_flags(spark, tmp_path):
    output = str(tmp_path)
    append(spark, output, "batch", make_flagged_points(range(10)))
    HistoryTable(spark, output).rewrite(
        lambda points: points.withColumn("fatigue_alert", col("point_id") > 0)
    )
    raise_alerts_and_count_reads(spark, output, "batch")
    assert_rows(
        raised_alerts(spark, output).read(), [("a", timestamp_at(10), 9, "critical", 9)]
    )
