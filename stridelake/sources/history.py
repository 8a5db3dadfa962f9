"""The history table, which stores each scored point exactly once, and the associated readings log."""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from stridelake.functions.times import add_seconds, utc_date
from stridelake.schemas import CONDITIONS, HISTORY, READINGS, SCORES
from stridelake.sources.stored import EVENT_DATE, Transform, StoredTable, keep_latest_by

# Archives and topics assign point ids independently, so `point_id` alone is not a unique key.
_KEY_COLUMNS = ("point_id", "session_id", "ts")
_CORRECTED_FIELDS = CONDITIONS | SCORES
_CORRECTION_SCHEMA = {
    **{name: HISTORY[name] for name in _KEY_COLUMNS},
    **{f"old_{name}": data_type for name, data_type in CONDITIONS.items()},
    **_CORRECTED_FIELDS,
}


class HistoryTable:
    """Scored points with later corrections merged on read. Both are partitioned by event date.

    Corrections are stored separately, so an update writes only the affected rows and leaves an audit trail.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._points = StoredTable(spark, f"{output}/history", HISTORY, dated_by="ts")
        self._corrections = StoredTable(
            spark,
            f"{output}/history_corrections",
            _CORRECTION_SCHEMA,
            keep_latest_by(*_KEY_COLUMNS),
            "ts",
        )

    def append(self, points: DataFrame, batch_label: str, score_fn: Transform) -> bool:
        """Score and append a batch idempotently. Return False if it was skipped because it is empty."""
        if not self._points.has(batch_label):
            if points.isEmpty():
                return False
            self._points.add(score_fn(points), batch_label)
        return True

    def correct(self, corrections: DataFrame) -> DataFrame:
        """Override the conditions and scores of the given session points, and return the stored corrections."""
        batch_label = f"corrections_{uuid.uuid4().hex}"
        max_values = F.max(
            struct(*(name for name in _CORRECTION_SCHEMA if name not in _KEY_COLUMNS))
        ).alias("values")
        self._corrections.add(
            corrections.groupBy(*_KEY_COLUMNS)
            .agg(max_values)
            .select(*_KEY_COLUMNS, "values.*"),
            batch_label,
        )
        return self._corrections.read_load(batch_label)

    def rewrite(self, transform: Transform) -> None:
        """Apply `transform` to the whole history and overwrite it. Live scoring must be stopped while this runs."""
        self._points.rewrite(lambda points: transform(self._corrected(points)))
        if not self._corrections.is_empty():
            self._corrections.rewrite(lambda corrections: corrections.limit(0))

    def compact(self) -> None:
        """Compact small files per date partition without changing rows. Skip partitions with nothing to merge."""
        self._points.compact()
        self._corrections.compact()

    def read(self) -> DataFrame:
        return self._corrected(self._points.read())

    def read_recent(self, now: Column, lookback_seconds: int) -> DataFrame:
        """Read the points in the lookback window ending at `now`, scanning only the matching date partitions."""
        start = add_seconds(now, -lookback_seconds)

        def filter_time_range(df: DataFrame) -> DataFrame:
            pruned_df = df.where(
                col(EVENT_DATE).between(utc_date(start), utc_date(now))
            )
            return pruned_df.where(col("ts").between(start, now))

        return self._corrected(self._points.read(filter_time_range), filter_time_range)

    def read_batch(self, batch_label: str) -> DataFrame:
        """Read the points appended under `batch_label`."""
        return self._points.read_load(batch_label)

    def holds_only(self, batch_label: str, dates: Collection[date]) -> bool:
        """Return whether these date partitions contain only the given batch's points, as originally appended."""
        return self._points.holds_only(batch_label, dates)

    def read_uncorrected(
        self, filter_fn: Transform | None = None, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read the points without applying corrections. Arguments are passed to `StoredTable.read`."""
        return self._points.read(filter_fn, dates)

    def files_per_date(self) -> DataFrame:
        return self._points.files_per_date()

    def _corrected(
        self, points: DataFrame, filter_fn: Transform | None = None
    ) -> DataFrame:
        if self._corrections.is_empty():
            return points
        corrections = self._corrections.read(filter_fn).select(
            *_KEY_COLUMNS, struct(*_CORRECTED_FIELDS).alias("corrected")
        )
        corrected_cols = {
            name: coalesce(f"corrected.{name}", name) for name in _CORRECTED_FIELDS
        }
        return (
            points.join(corrections, list(_KEY_COLUMNS), "left")
            .withColumns(corrected_cols)
            .select(*HISTORY)
        )


def readings_log(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of all session readings processed by live scoring. Only backfills scan the full table."""
    return StoredTable(spark, f"{output}/readings", READINGS)
