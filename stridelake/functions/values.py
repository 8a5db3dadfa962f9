"""General-purpose column helpers."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return when(F.abs(value.cast("double")) < float("inf"), value)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return transform(array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator, for use directly in `select` or `withColumn`.

    The optimizer inlines a plain expression into each filter that references it, so a parsed column
    would be reparsed for every predicate. A generator's output is computed once, and filters on other
    columns can still be pushed down past it.
    """
    return explode(array(expr))


def latest_non_null(col_name: str, *order_cols: str) -> Column:
    """Aggregate to a struct of `order_cols` and the latest non-null `col_name`, ordered by those columns."""
    return F.max(when(col(col_name).isNotNull(), struct(*order_cols, col_name)))


def uniform_draw(seed: int, *key_cols: str) -> Column:
    """Hash the seed and key columns to a deterministic value in [0, 1), independent of partitioning and row order."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(1 << 53)
