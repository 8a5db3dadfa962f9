"""Skew-aware joins and top-N selection for data with hot keys."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, TimestampType

from stridelake.limits import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS, fits_single_task

MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than an average shuffle partition, and the cut points that split them into even slices.

    Both are estimated from a sample. They only affect how work is distributed, never the results.
    There are fewer than `MAX_SLICES` cut points regardless of input size.
    """

    key_hash: Column
    position: Column
    position_type: DataType
    cuts: Sequence[str]
    cuts_per_key: Counter

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "HotKeys | None":
        """Detect hot keys in `df`, if any. The last `order_by` column should be unique within each key."""
        if fits_single_task(df):
            return None
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_hash = xxhash64(*keys)
        position = struct(
            key_hash.alias("key_hash"),
            *(_to_sortable_column(df, name) for name in order_by),
        )
        positions = df.select(
            position.alias("position"), xxhash64(*keys, order_by[-1]).alias("draw")
        )
        sample = _collect_sorted_sample(
            positions, min(_SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
        )

        cuts = []
        for _, group in groupby(sample, key=lambda row: row.key_hash):
            key_sample = list(group)
            if len(key_sample) * num_partitions >= len(sample):
                cuts += key_sample[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        if not cuts:
            return None
        position_type = positions.schema["position"].dataType
        return cls(
            key_hash,
            position,
            position_type,
            [cut.text for cut in cuts],
            Counter(cut.key_hash for cut in cuts),
        )

    @property
    def holds_row(self) -> Column:
        """Whether a row belongs to a hot key; never null."""
        return self.key_hash.isin(list(self.cuts_per_key))

    def cut_positions(self, first: int = 0, step: int = 1) -> Column:
        """Return every `step`-th cut point, starting at index `first`, as a sorted constant array."""
        cuts_json = ",".join(self.cuts[first::step])
        return from_json(
            lit(f"[{cuts_json}]"), f"array<{self.position_type.simpleString()}>"
        )

    @property
    def salts(self) -> Column:
        """The number of salt buckets for a row's key; 1 unless the key is hot."""
        return when(self.holds_row, max(self.cuts_per_key.values()) + 1).otherwise(1)


HotKeyFinder = Callable[[DataFrame, Sequence[str], Sequence[str]], HotKeys | None]


def make_cached_hot_key_finder() -> HotKeyFinder:
    """Return a `HotKeys.find` cached by key columns, so successive steps over the same rows sample only once.

    Cut points follow the first step's sort order, so later steps can use the result for salting but not slicing.
    """
    cache: dict[tuple[str, ...], HotKeys | None] = {}

    def find_hot_keys(
        df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> HotKeys | None:
        if tuple(keys) not in cache:
            cache[tuple(keys)] = HotKeys.find(df, keys, order_by)
        return cache[tuple(keys)]

    return find_hot_keys


def _collect_sorted_sample(positions: DataFrame, num_slices: int) -> list[Row]:
    """Collect enough sorted positions, as JSON `text`, for `num_slices` slices; fewer if slices would be too small."""
    sample_size = num_slices * _SAMPLES_PER_SLICE
    rows_per_sample = max(
        MIN_SLICE_ROWS.of(positions.sparkSession) // _SAMPLES_PER_SLICE, 1
    )
    secondary_hash = xxhash64("draw")
    return (
        positions.where(pmod("draw", lit(rows_per_sample)) == 0)
        .groupBy(pmod(secondary_hash, lit(sample_size)))
        .agg(min_by("position", secondary_hash).alias("position"))
        .orderBy("position")
        .select("position.key_hash", to_json("position").alias("text"))
        .take(sample_size)
    )


def _to_sortable_column(df: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
    return (unix_micros(name) if is_timestamp else col(name)).alias(name)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup`, salting hot keys to spread them across tasks.

    Supports inner, left, semi and anti joins. The salt is a hash of the `spread_by` column, and only
    the `lookup` rows for hot keys are replicated.
    """
    hot_keys = HotKeys.find(df, keys, [spread_by])
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    salted = df.withColumn(_SALT, pmod(F.hash(spread_by), hot_keys.salts))
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), hot_keys.salts - 1)))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join like `salted_join`, but avoid shuffling a large `df` by broadcasting `lookup` if its row count allows."""
    if not fits_single_task(df) and lookup.count() <= MAX_BROADCAST_ROWS.of(
        df.sparkSession
    ):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, spread_by, how)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    spread_by: str | None = None,
    search: HotKeyFinder = HotKeys.find,
) -> DataFrame:
    """Return the first `n` rows per key, ranked by `order_by`, with a 1-based `rank` column.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each task emits at most
    `n` rows per key. That is sufficient after an aggregation. For arbitrarily large scans, pass a
    row id column as `spread_by` to first reduce hot keys to the top `n` rows per salt bucket.
    """

    def select_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank", rank).where(col("rank") <= n)

    if spread_by and (hot_keys := search(df, keys, [spread_by])):
        partial_top_n = select_top_n(
            df.where(hot_keys.holds_row), *keys, pmod(F.hash(spread_by), hot_keys.salts)
        )
        df = df.where(~hot_keys.holds_row).unionByName(partial_top_n.drop("rank"))
    return select_top_n(df, *keys)
