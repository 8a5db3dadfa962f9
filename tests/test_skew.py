"""Test that skew handling distributes hot keys across tasks without changing results."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    last,
    lit,
    raise_error,
    row_number,
    spark_partition_id,
)

from stridelake import limits
from stridelake.operators.ordered import (
    OrderedRows,
    max_before,
    latest,
    last_before,
    running_count,
    running_sum,
)
from stridelake.operators.skew import HotKeys, lookup_join, salted_join, top_n_per_key
from stridelake.session import configured
from tests.building import make_df
from tests.comparing import assert_rows, assert_results_equal, get_physical_plan

NUM_ROWS = 6000


@pytest.fixture
def rows(strained: SparkSession) -> DataFrame:
    """Return skewed rows: half share a key, a third have a null key, most share a time, and most values are null."""
    return strained.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN string(id % 101) END AS key",
        "CASE WHEN id % 5 > 1 THEN 7 WHEN id % 50 > 0 THEN hash(id) % 40 END AS time",
        "CASE WHEN id % 397 < 2 THEN hash(id) END AS value",
    )


@pytest.fixture
def fixed_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins, which would hide the partitioning."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, settings):
        yield


def max_rows_per_task(df: DataFrame) -> int:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_plain_window(rows, keys):
    value = col("value")
    actual = OrderedRows.of(rows, keys, ["time", "id"]).running(
        last=latest(value),
        before=last_before(value),
        peak=max_before(value),
        number=running_count(),
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = {
        "last": last(value, True).over(window),
        "before": last(value, True).over(preceding_window),
        "peak": F.max(value).over(preceding_window),
        "number": F.count("*").over(window),
    }
    assert_results_equal(actual.rows, rows.withColumns(expected))


def test_running_aggregates_carry_across_slices_emptied_by_filter(rows):
    has_value = col("value").isNotNull()
    numbered = OrderedRows.of(rows, ["key"], ["time", "id"]).running(
        number=running_count()
    )
    actual = numbered.where(has_value).running(total=running_sum(col("number")))
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = rows.withColumn("number", F.count("*").over(window)).where(has_value)
    assert_results_equal(
        actual.rows, expected.withColumn("total", F.sum("number").over(window))
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sort_distributes_hot_key_across_tasks(rows, fixed_tasks, keys):
    assert (
        max_rows_per_task(
            OrderedRows.of(rows, keys, ["time", "id"])
            .running(number=running_count())
            .rows
        )
        < NUM_ROWS / 5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, rows, how):
    lookup = make_df(
        strained,
        "key string, name string",
        [("hot", "x"), ("hot", "y"), ("7", "z"), (None, "none")],
    )
    assert_results_equal(
        salted_join(rows, lookup, ["key"], "id", how), rows.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_tasks(rows, fixed_tasks):
    assert (
        max_rows_per_task(
            salted_join(rows, rows.groupBy("key").count(), ["key"], "id", "left")
        )
        < NUM_ROWS / 5
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(2, True), (1, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    strained, rows, fixed_tasks, limit, broadcast
):
    lookup = make_df(strained, "key string", [("hot",), ("7",)])
    with configured(strained, {limits.MAX_BROADCAST_ROWS.key: str(limit)}):
        assert (
            "Broadcast" in get_physical_plan(lookup_join(rows, lookup, ["key"], "id"))
        ) == broadcast


def test_salted_top_n_per_key_matches_plain_window(rows):
    order = [desc("time"), asc("id")]
    expected = rows.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert_results_equal(
        top_n_per_key(rows, ["key"], order, 15, spread_by="id"),
        expected.where("rank <= 15"),
    )


def test_detects_null_as_hot_key(rows):
    hot_keys = HotKeys.find(rows, ["key"], ["id"])
    assert_rows(
        rows.where(hot_keys.holds_row).select("key").distinct(), [("hot",), (None,)]
    )


def test_uniform_input_has_no_hot_keys(rows):
    assert HotKeys.find(rows, ["id"], ["time"]) is None


def test_hot_key_detection_does_not_scan_small_input(spark):
    failing_df = spark.range(10).withColumn(
        "key", raise_error(lit("was read")).cast("string")
    )
    assert HotKeys.find(failing_df, ["key"], ["id"]) is None


@pytest.mark.parametrize(
    ("count", "shuffled"), [(100, False), (200_000, True), (10**9, False)]
)
def test_input_is_repartitioned_only_when_cores_would_be_idle(spark, count, shuffled):
    assert (
        "Exchange"
        in get_physical_plan(limits.repartition_small_input(spark.range(count)))
    ) == shuffled
