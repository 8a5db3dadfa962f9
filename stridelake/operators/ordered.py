"""Skew-tolerant running aggregates over ordered rows.

A window partitioned by session sorts each session in one task, which fails when producers share an
id. `OrderedRows` range-partitions such hot keys into slices and evaluates the window per slice. Each
slice is then merged with a carry, the aggregate of all preceding slices, so the result matches a plain
window. Slice boundaries use the full sort key, so many duplicates of one timestamp are split as well.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    last,
    lead,
    lit,
    max_by,
    reverse,
    sequence,
    struct,
    when,
    zeroifnull,
)

from stridelake.functions.values import any_of
from stridelake.operators.skew import HotKeys, HotKeyFinder
from stridelake.scratch import materialize

_SLICE = "_slice"
_POSITION = "_position"
_SINGLE_KEY = "_single_key"
_CARRY = "_carry"


@dataclass(frozen=True)
class _Aggregator:
    """An associative aggregation, with functions to evaluate a window, reduce a slice and merge two partial results."""

    in_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    of_two: Callable[[Column, Column], Column]


_LAST = _Aggregator(
    lambda value: last(value, ignorenulls=True),
    lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
    lambda acc, value: coalesce(value, acc),
)
_SUM = _Aggregator(
    F.sum, lambda value, _: F.sum(value), lambda acc, value: zeroifnull(acc) + value
)
_MAX = _Aggregator(F.max, lambda value, _: F.max(value), greatest)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the ordered rows of a key. Create one with the factory functions below."""

    value: Column
    fold: _Aggregator
    includes_row: bool


def latest(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(value, _LAST, includes_row=True)


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(value, _LAST, includes_row=False)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum value before the current row."""
    return RunningAggregate(value, _MAX, includes_row=False)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of a non-null integer or boolean column, including the current row."""
    return RunningAggregate(value.cast("long"), _SUM, includes_row=True)


def running_count() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return running_sum(lit(1))


@dataclass(frozen=True)
class OrderedRows:
    """Rows sorted in ascending order within each key. Chained `running` calls share one shuffle."""

    _sliced: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _hot: HotKeys | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        search: HotKeyFinder = HotKeys.find,
    ) -> "OrderedRows":
        """Order `df`, nulls first. `order` must have no ties; if `keys` is empty, all rows form one group.

        The input is sampled eagerly and hot-key rows are read again, so materialize it if it is expensive.
        """
        if not keys:
            # Always 0. A literal cannot be used because the optimizer would remove it from the join keys below.
            df = df.withColumn(_SINGLE_KEY, F.hash(order[-1]) % 1)
            keys = [_SINGLE_KEY]
        hot_keys = search(df, keys, order)
        return cls(_with_slice(df, hot_keys) if hot_keys else df, keys, order, hot_keys)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE, _SINGLE_KEY)

    def where(self, condition: Column) -> "OrderedRows":
        return replace(self, _sliced=self._sliced.where(condition))

    def stored(self) -> "OrderedRows":
        """Materialize the rows if there are hot keys, so the next step does not recompute them for its carry."""
        return (
            replace(self, _sliced=materialize(self._sliced, "ordered"))
            if self._hot
            else self
        )

    def running(self, **values: RunningAggregate) -> "OrderedRows":
        """Add or replace one column for each running aggregate."""
        partition_cols = [*self._keys, _SLICE] if self._hot else self._keys
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._sliced.withColumns(
            {
                name: agg.fold.in_window(agg.value).over(
                    window.rowsBetween(
                        Window.unboundedPreceding, 0 if agg.includes_row else -1
                    )
                )
                for name, agg in values.items()
            }
        )
        if self._hot:
            carry = col(_CARRY)
            join_condition = [
                col(name).eqNullSafe(carry[name]) for name in partition_cols
            ]
            # The carry has one row per slice boundary, so fewer than `MAX_SLICES` rows are broadcast.
            df = (
                df.join(broadcast(self._carry(values)), join_condition, "left")
                .withColumns(
                    {
                        name: agg.fold.of_two(carry[name], col(name))
                        for name, agg in values.items()
                    }
                )
                .drop(_CARRY)
            )
        return replace(self, _sliced=df)

    def _carry(self, values: Mapping[str, RunningAggregate]) -> DataFrame:
        """For each slice of a hot key, aggregate the values over all preceding slices."""
        # Filtering out rows whose values are all null lets an as-of join read only its small side here.
        has_value = any_of(agg.value.isNotNull() for agg in values.values())
        sort_key = struct(*self._order)
        per_slice = (
            self._sliced.where(self._hot.holds_row & has_value)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(
                    agg.fold.over_slice(agg.value, sort_key).alias(name)
                    for name, agg in values.items()
                )
            )
        )

        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        reversed_hashes = reverse(self._hot.cut_positions()["key_hash"])
        last_slice = (
            len(self._hot.cuts)
            + 1
            - array_position(reversed_hashes, self._hot.key_hash)
        )
        cumulative = per_slice.select(
            *self._keys,
            *(
                agg.fold.in_window(col(name)).over(window).alias(name)
                for name, agg in values.items()
            ),
            (col(_SLICE) + 1).alias("_first"),
            coalesce(lead(_SLICE).over(window), last_slice.cast("int")).alias("_last"),
        )
        return (
            cumulative.where(col("_first") <= col("_last"))
            .withColumn(_SLICE, explode(sequence("_first", "_last")))
            .select(struct(*self._keys, _SLICE, *values).alias(_CARRY))
        )


def _with_slice(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add the slice index: the number of boundaries at or before each hot-key row, found by binary search."""
    df = df.withColumns(
        {_POSITION: when(hot_keys.holds_row, hot_keys.position), _SLICE: lit(0)}
    )
    for bit in reversed(range(len(hot_keys.cuts).bit_length())):
        # The search is unrolled into one projection per index bit, each embedding only the boundaries it can probe.
        boundaries = hot_keys.cut_positions(first=2**bit - 1, step=2 ** (bit + 1))
        in_upper_half = get(boundaries, col(_SLICE)) <= col(_POSITION)
        df = df.withColumn(
            _SLICE, 2 * col(_SLICE) + when(in_upper_half, 1).otherwise(0)
        )
    return df.drop(_POSITION)
