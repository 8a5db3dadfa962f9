"""Test that shards are balanced and that rebalancing updates the stored slot map with little data movement."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stridelake.llm.sharding import (
    SlotLoads,
    SlotMap,
    assign_shards,
    with_virtual_slots,
    write_shards,
)
from tests.comparing import assert_results_equal


def slotted(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate records with virtual slots and widely varying sizes; a third of them have identical text."""
    text_expr = "repeat('é', int(if(id % 3 = 0, 50, pmod(hash(id), 400)))) AS text"
    return with_virtual_slots(
        spark.range(num_rows).selectExpr(
            "id AS doc_id", text_expr, "'mine' AS shard", "'mine' AS size"
        )
    )


def imbalance_ratio(assigned_df: DataFrame) -> float:
    sizes = [size for _, size in assigned_df.groupBy("shard").sum("size").collect()]
    return max(sizes) / min(sizes)


@pytest.mark.parametrize("shards", [9, 11])
def test_resharding_causes_near_minimal_data_movement(spark, tmp_path, shards):
    before_df, after_df = (
        assign_shards(slotted(spark, 20_000), num_shards, str(tmp_path))
        for num_shards in (10, shards)
    )
    assert imbalance_ratio(before_df) < 1.001 and imbalance_ratio(after_df) < 1.011
    old_map, new_map = (
        SlotMap.load(spark, str(tmp_path), version) for version in (1, None)
    )
    moved_size, total_size = after_df.agg(
        F.sum(when(old_map.shard() != new_map.shard(), col("size"))), F.sum("size")
    ).first()
    assert new_map.version == 2 and 0.08 < moved_size / total_size < 0.101


def test_slot_map_is_reused_when_balanced_and_updated_otherwise(spark, tmp_path):
    initial_df = assign_shards(slotted(spark, 2_000), 8, str(tmp_path))
    assert_results_equal(
        assign_shards(slotted(spark, 2_000).repartition(3), 8, str(tmp_path)),
        initial_df,
    )
    rebalanced_df = assign_shards(slotted(spark, 4_000), 8, str(tmp_path))
    assert (
        rebalanced_df.first().map_version == 2
        and imbalance_ratio(rebalanced_df) < 1.011
    )
    assert initial_df.join(rebalanced_df, ["doc_id", "shard"]).count() > 1_900


def test_saved_slot_map_version_cannot_be_overwritten(spark, tmp_path):
    slot_map = SlotMap.balanced(SlotLoads([1] * 4, [5, 4, 3, 2]), 2)
    slot_map.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        slot_map.save(spark, str(tmp_path))


def test_oversized_slot_does_not_prevent_rebalancing_other_slots():
    skewed_map = SlotMap(1, 3, [0] + [1] * 6)
    assert sorted(
        skewed_map.rebalanced(SlotLoads([1] * 7, [100] + [5] * 6), 3).shard_of
    ) == [0, 1, 1, 1, 2, 2, 2]


def test_write_shards_preserves_all_records(spark, tmp_path):
    assigned_df = assign_shards(slotted(spark, 300), 4, str(tmp_path / "map"))
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns),
        assigned_df,
    )
