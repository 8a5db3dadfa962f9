"""Text spans as arrays of (`start`, `end`, `kind`). Offsets are in code points and `end` is exclusive."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stridelake.functions.values import let

_MATCHES_TYPE = "array<struct<start: int, end: int, match: string>>"
_SUM_BLOCK_SIZE = 128


def find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Return the `start`, `end` and `match` of the leftmost non-overlapping matches that satisfy `predicate`.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def build_spans(matches: Column, mask: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _running_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            matches, ends, lambda match, end: struct(end - length(match), end, match)
        )
        filtered_spans = F.filter(spans, lambda _, index: get(mask, index)).cast(
            _MATCHES_TYPE
        )
        return when(array_contains(mask, True), filtered_spans).otherwise(
            array().cast(_MATCHES_TYPE)
        )

    def filter_matches(matches: Column) -> Column:
        return let(
            transform(matches, predicate or (lambda _: lit(True))),
            lambda mask: build_spans(matches, mask),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), filter_matches)


def count_spans(spans: Column, kind: str) -> Column:
    return size(filter_spans(spans, [kind])).cast("long")


def filter_spans(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _running_sums(values: Column) -> Column:
    """Compute prefix sums in blocks, because each append copies the whole array."""

    def scan(numbers: Column, initial: Column) -> Column:
        return aggregate(
            numbers,
            array(initial).cast("array<int>"),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def split_into_blocks(numbers: Column) -> Column:
        starts = sequence(lit(1), size(numbers) + 1, lit(_SUM_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(numbers, start, _SUM_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset), 2, _SUM_BLOCK_SIZE),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)
