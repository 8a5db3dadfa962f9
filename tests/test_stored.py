"""Test idempotent loads, atomic writes and compaction for stored tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from stridelake import scratch
from stridelake.jobs.upkeep import compact_live_tables
from stridelake.operators.points import filter_timed
from stridelake.sources import stored
from stridelake.sources.parts import PartStore
from stridelake.sources.stored import StoredTable, keep_latest_by
from stridelake.streaming.feeds import position_feed
from tests.building import make_df, make_point
from tests.comparing import assert_rows

SCHEMA = {"key": "string", "value": "int"}


def load(spark: SparkSession, *rows: tuple):
    return make_df(spark, "key string, value int", rows)


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), SCHEMA, keep_latest_by("key"))


def test_new_table_is_empty_with_declared_schema(table):
    assert table.is_empty()
    assert table.read().dtypes == list(SCHEMA.items())
    assert_rows(table.read(), [])


def test_add_upserts_rows_and_skips_duplicate_label(spark, table):
    assert table.add(load(spark, ("a", 1), ("b", 1), (None, 1)), "first")
    assert table.add(load(spark, ("a", None), (None, 2)), "second")
    assert not table.add(load(spark, ("a", 9)), "first")
    assert_rows(table.read(), [("a", None), ("b", 1), (None, 2)])


def test_failed_load_is_not_committed_and_can_be_retried(spark, table):
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "1 DIV (7 - id) AS value"
    )
    with pytest.raises(PySparkException):
        table.add(failing_df, "first")
    assert table.is_empty()
    table.add(load(spark, ("a", 1)), "first")
    assert_rows(table.read(), [("a", 1)])


def test_reader_snapshot_is_isolated_from_rewrite(spark, table, tmp_path):
    table.add(load(spark, ("a", 1)), "first")
    snapshot = table.read()
    table.rewrite(lambda df: df.selectExpr("key", "value * 10 AS value"))
    assert_rows(snapshot, [("a", 1)])
    assert_rows(table.read(), [("a", 10)])
    assert table.has("first")
    assert [
        Path(path).parent.name for path in PartStore(spark, str(tmp_path)).unused()
    ] == ["first"]


@pytest.mark.parametrize("merge", [None, keep_latest_by("key")])
def test_compaction_preserves_rows_and_labels(spark, tmp_path, monkeypatch, merge):
    monkeypatch.setattr(stored, "MAX_SMALL_PARTS", 3)
    rows = [(str(i % 4), i) for i in range(9)]
    for key, i in rows:
        StoredTable(spark, str(tmp_path), SCHEMA, merge).add(
            load(spark, (key, i)), f"load_{i}"
        )
        assert len(PartStore(spark, str(tmp_path)).current()) <= 3
    table = StoredTable(spark, str(tmp_path), SCHEMA, merge)
    assert not table.add(load(spark, ("0", -1)), "load_0")
    assert_rows(table.read(), rows[-4:] if merge else rows)


def test_compaction_skips_large_parts(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_SMALL_PARTS", 2)
    monkeypatch.setattr(stored, "LARGE_PART_BYTES", 20_000)
    table.add(
        spark.range(10_000).selectExpr("string(id) AS key", "id AS value"), "backlog"
    )
    for i in range(4):
        table.add(load(spark, ("7", -i)), f"load_{i}")
    labels = [
        part.name.split("/")[0] for part in PartStore(spark, str(tmp_path)).current()
    ]
    assert labels == ["load_3", "compacted", "backlog"]
    assert_rows(table.read().where("key IN ('7', '8')"), [("7", -3), ("8", 8)])


def test_compacting_small_parts_older_than_large_part_preserves_precedence(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_SMALL_PARTS", 2)
    monkeypatch.setattr(stored, "LARGE_PART_BYTES", 20_000)
    table.add(load(spark, ("7", -1), ("early", 1)), "first")
    table.add(
        spark.range(10_000).selectExpr("string(id) AS key", "id AS value"), "backlog"
    )
    for i in range(2):
        table.add(load(spark, ("8", -i)), f"load_{i}")
    labels = [
        part.name.split("/")[0] for part in PartStore(spark, str(tmp_path)).current()
    ]
    assert labels == ["load_1", "compacted", "backlog"]
    expected = [("7", 7), ("8", -1), ("early", 1)]
    assert_rows(table.read().where("key IN ('7', '8', 'early')"), expected)

    table.compact()
    parquet_df = spark.read.parquet(*table.read().inputFiles()).select(*SCHEMA)
    assert_rows(parquet_df.where("key IN ('7', '8', 'early')"), expected)


def test_compaction_trims_feed_to_max_length(spark, tmp_path):
    feed = position_feed(spark, str(tmp_path))
    for start_id in range(0, 1_800, 600):
        feed.add(
            filter_timed(
                make_df(
                    spark,
                    "run_points",
                    [make_point(n, n) for n in range(start_id, start_id + 600)],
                )
            ),
            f"from_{start_id}",
        )
    compact_live_tables(spark, str(tmp_path))
    assert_rows(
        spark.read.parquet(*feed.read().inputFiles()).select("point_id"),
        list(zip(range(800, 1_800))),
    )


def test_empty_load_into_date_partitioned_table_is_committed(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), {"ts": "timestamp"}, dated_by="ts")
    assert table.add(make_df(spark, "ts timestamp", []), "nothing")
    assert (
        table.has("nothing")
        and table.is_empty()
        and table.read_load("nothing").isEmpty()
    )


def test_concurrent_write_conflict_fails_later_commit(spark, table, tmp_path):
    with pytest.raises(FileExistsError), PartStore(spark, str(tmp_path)).writing(
        "slow"
    ) as path:
        load(spark, ("a", 1)).write.parquet(path)
        table.add(load(spark, ("a", 2)), "fast")
    assert_rows(table.read(), [("a", 2)])
    assert not table.has("slow")


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.add(load(spark), "../elsewhere")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = scratch.materialize(load(spark, ("a", 1)), "example")
    assert_rows(df, [("a", 1)])
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR) in path for path in df.inputFiles()
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.new_scratch_path(spark, "example")
