"""Size-balanced sharding using fixed virtual slots.

Each record is permanently hashed by id to one of thousands of virtual slots. A small versioned map assigns slots
to shards. When the data or the number of shards changes, only the map is updated, and only the records in
reassigned slots move.

Null text counts as zero bytes. Rows with a null id are hashed by text. Duplicate rows are kept in the same shard,
while identical texts with different ids are spread across shards. Shards may be empty if the table is empty or has
fewer rows than shards.
"""

import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from heapq import heapreplace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from stridelake.llm.columns import array_literal, text_or_empty
from stridelake.sources.files import Folder

VIRTUAL_SLOTS = 8_192
RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SlotLoads:
    """Row count and size in bytes of each virtual slot."""

    rows: Sequence[int]
    sizes: Sequence[int]

    @classmethod
    def of(cls, slotted: DataFrame, slots: int = VIRTUAL_SLOTS) -> "SlotLoads":
        """Aggregate the output of `with_virtual_slots`. Collects one row per slot, regardless of table size."""
        rows, sizes = [0] * slots, [0] * slots
        for slot, count, size in (
            slotted.groupBy("virtual_slot").agg(F.count("*"), F.sum("size")).collect()
        ):
            rows[slot], sizes[slot] = count, size
        return cls(rows, sizes)


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping of virtual slots to shards 0 to `shards` - 1."""

    version: int
    shards: int
    shard_of: Sequence[int]

    @classmethod
    def balanced(cls, loads: SlotLoads, shards: int) -> "SlotMap":
        """Build the initial balanced map."""
        return cls(0, 0, [-1] * len(loads.sizes)).rebalanced(loads, shards)

    def rebalanced(
        self, loads: SlotLoads, shards: int, tolerance: float = 0.01
    ) -> "SlotMap":
        """Return the next, rebalanced version of the map, or this map if nothing changes.

        Slots from removed shards go to the least-loaded shards. Slots then move from heavily loaded shards to the
        least-loaded one until loads differ by at most `tolerance` times the mean, or no single move narrows a gap.
        """
        if not 0 < shards <= len(self.shard_of) == len(loads.sizes):
            raise ValueError(
                "The loads must be those of the map's slots, with at least one slot for each shard."
            )
        shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
        unassigned = []
        for size, slot in sorted((size, slot) for slot, size in enumerate(loads.sizes)):
            (
                shard_slots[self.shard_of[slot]]
                if 0 <= self.shard_of[slot] < shards
                else unassigned
            ).append((size, slot))
        _assign_slots(unassigned, shard_slots)
        _rebalance_slots(shard_slots, tolerance * sum(loads.sizes) / shards)
        assignments = {
            slot: shard for shard, slots in enumerate(shard_slots) for _, slot in slots
        }
        shard_of = [assignments[slot] for slot in range(len(assignments))]
        unchanged = shards == self.shards and shard_of == list(self.shard_of)
        return self if unchanged else SlotMap(self.version + 1, shards, shard_of)

    def shard(self) -> Column:
        """Look up each row's shard by `virtual_slot`. Rows whose shard differs between versions need to move."""
        return get(
            array_literal(list(self.shard_of), "array<int>"), col("virtual_slot")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version. Versions are never overwritten, so only one of two concurrent updates succeeds."""
        Folder(spark, folder).write_text(str(self.version), json.dumps(asdict(self)))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load a saved version, by default the latest. Return None if the folder contains no map."""
        map_folder = Folder(spark, folder)
        version = version or max(
            map(int, filter(str.isdigit, map_folder.names())), default=None
        )
        return (
            cls(**json.loads(map_folder.read_text(str(version)))) if version else None
        )


def with_virtual_slots(docs: DataFrame, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Add each record's `size` in bytes, its `text_crc32` and its `virtual_slot`."""
    record_hash = xxhash64(
        col("doc_id").cast("string"), when(col("doc_id").isNull(), text_or_empty())
    )
    return docs.withColumns(
        {
            "size": octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES,
            "text_crc32": crc32(text_or_empty()),
            "virtual_slot": pmod(record_hash, lit(slots)).cast("int"),
        }
    )


def assign_shards(
    slotted: DataFrame, shards: int, map_folder: str, slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Add `shard`, a contiguous 0-based `position` within it, and `map_version` to the output of `with_virtual_slots`.

    The map in `map_folder` is created if missing, or rebalanced and saved as a new version if needed.
    """
    spark = slotted.sparkSession
    loads = SlotLoads.of(slotted, slots)
    stored = SlotMap.load(spark, map_folder)
    current = (
        stored.rebalanced(loads, shards) if stored else SlotMap.balanced(loads, shards)
    )
    if current is not stored:
        current.save(spark, map_folder)

    # Number rows within each virtual slot so that no task has to sort a whole shard.
    shard_row_counts, slot_offsets = [0] * shards, []
    for shard, row_count in zip(current.shard_of, loads.rows):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    row_index = (
        row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
        )
        - 1
    )
    position = (
        get(array_literal(slot_offsets, "array<bigint>"), col("virtual_slot"))
        + row_index
    )
    return slotted.withColumns(
        {
            "shard": current.shard(),
            "position": position,
            "map_version": lit(current.version),
        }
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet files to a new folder, partitioned by shard."""
    assigned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _assign_slots(
    unassigned: list[tuple[int, int]], shard_slots: list[list[tuple[int, int]]]
) -> None:
    """Greedily assign slots, largest first, to the least-loaded shard. Empty slots are assigned round-robin."""
    load_heap = sorted(
        (sum(size for size, _ in slots), shard)
        for shard, slots in enumerate(shard_slots)
    )
    for size, slot in reversed(unassigned):
        load, shard = load_heap[0]
        heapreplace(load_heap, (load + size, shard))
        insort(shard_slots[shard if size else slot % len(shard_slots)], (size, slot))


def _rebalance_slots(shard_slots: list[list[tuple[int, int]]], max_gap: float) -> None:
    """Move slots to the least-loaded shard. Each move reduces the sum of squared loads, so the loop terminates."""
    loads = [sum(size for size, _ in slots) for slots in shard_slots]

    def try_move_slot(source: int, target: int) -> bool:
        gap = loads[source] - loads[target]
        index = bisect_left(shard_slots[source], (gap / 2, 0))
        candidates = [
            entry
            for entry in shard_slots[source][max(index - 1, 0) : index + 1]
            if 0 < entry[0] < gap
        ]
        if gap <= max_gap or not candidates:
            return False
        best = min(candidates, key=lambda entry: abs(entry[0] - gap / 2))
        shard_slots[source].remove(best)
        insort(shard_slots[target], best)
        loads[source] -= best[0]
        loads[target] += best[0]
        return True

    while True:
        least_loaded, *others = sorted(range(len(shard_slots)), key=loads.__getitem__)
        if not any(try_move_slot(source, least_loaded) for source in reversed(others)):
            return
