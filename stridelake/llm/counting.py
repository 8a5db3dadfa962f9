"""Bounded row selection from large tables, without merging every partition's top rows in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, log2, pmod, xxhash64

from stridelake.scratch import materialize


def frequency_bucket() -> Column:
    """Bucket `uses` on a log scale, which limits a histogram to about a thousand rows."""
    return floor(16 * log2("uses"))


def select_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest `uses`. The bucket that crosses the limit is dropped entirely."""
    counts_df = materialize(counts_df, "counts")
    cumulative_rows = 0
    for bucket, count in sorted(
        counts_df.groupBy(frequency_bucket()).count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + count) > limit:
            return counts_df.where(frequency_bucket() > bucket)
    return counts_df


def sample_predicate(sample_size: int, total: int, *key_cols: str) -> Column:
    """Return a deterministic filter matching about `sample_size` of `total` keys, or all if `total <= sample_size`."""
    return pmod(xxhash64(*key_cols), lit(max(total, 1))) < sample_size
