"""Event-time ranges covered by a batch, used to prune scans of date-partitioned tables."""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.times import DAY_SECONDS, HOUR_SECONDS, period_number

# The filter merges the closest ranges to stay within this limit. It may then match extra rows, but never fewer.
_MAX_RANGES = 16
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


@dataclass(frozen=True)
class TimeRanges:
    """Inclusive ranges of epoch seconds, sorted by start time."""

    bounds: list[tuple[int, int]]

    @classmethod
    def around(
        cls, df: DataFrame, seconds_before: int, seconds_after: int
    ) -> "TimeRanges":
        """Build padded ranges around the `ts` values in `df`. Collects one row per distinct hour to the driver."""
        epoch_second = period_number("ts", 1)
        hourly = (
            df.dropna(subset="ts")
            .groupBy(period_number("ts", HOUR_SECONDS))
            .agg(F.min(epoch_second), F.max(epoch_second))
        )
        return cls(
            sorted(
                (start - seconds_before, end + seconds_after + 1)
                for _, start, end in hourly.collect()
            )
        )

    @property
    def dates(self) -> set[date]:
        days = {
            day
            for start, end in self.bounds
            for day in range(start // DAY_SECONDS, end // DAY_SECONDS + 1)
        }
        return {
            date.fromordinal(_EPOCH_ORDINAL + day)
            for day in days
            if 1 <= _EPOCH_ORDINAL + day <= date.max.toordinal()
        }

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to a superset of the rows whose `ts` is in range, using predicate pushdown to skip Parquet pages."""
        starts = [start for start, _ in self.bounds]
        ends = list(accumulate((end for _, end in self.bounds), max))
        split_indices = sorted(
            range(1, len(starts)), key=lambda index: ends[index - 1] - starts[index]
        )[: _MAX_RANGES - 1]
        predicates = (
            f"ts BETWEEN timestamp_seconds({starts[index]}) AND timestamp_seconds({ends[next_index - 1]})"
            for index, next_index in pairwise(sorted({0, *split_indices, len(starts)}))
        )
        return df.where(" OR ".join(predicates) or "false")
