"""Parquet tables maintained through incremental loads."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, input_file_name, max_by, struct

from stridelake.functions.times import utc_date
from stridelake.schemas import Fields, to_ddl
from stridelake.session import configured
from stridelake.sources.literals import create_literal_df
from stridelake.sources.parts import Part, PartStore

Transform = Callable[[DataFrame], DataFrame]

VERSION = "_version"
EVENT_DATE = "event_date"

# Auto-compaction runs once this many small parts accumulate. Large parts are left to `compact`, so that a
# micro-batch never has to rewrite a backlog.
MAX_SMALL_PARTS = 16
LARGE_PART_BYTES = 8 << 30
# Parts of at least this size do not suffer from the small files problem.
FULL_FILE_BYTES = 128 << 20

# AQE scales the file count to each date's size, but stateful queries disable it. Lower the minimum partition
# size too, or AQE would coalesce a small load into one task regardless of how many dates it writes.
_DATED_WRITE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


def keep_latest_by(*keys: str) -> Transform:
    """Return an upsert merge function that keeps the most recently written row per key."""

    def merge(df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in keys))
        return (
            df.groupBy(*keys)
            .agg(max_by(values, VERSION).alias("newest"))
            .select(*keys, "newest.*")
        )

    return merge


class StoredTable:
    """A table with exactly-once loads, using each load's label as the idempotency key.

    A load writes only its own rows. `merge` combines rows across loads, for example by upserting or
    summing. It runs on read and during compaction, and must preserve `VERSION` if it uses it. Without
    `merge`, the table is append-only. `dated_by` names a timestamp column whose UTC date partitions the
    table, with a separate partition for nulls. Rows must never require merging across date partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        merge: Transform | None = None,
        dated_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._parts = PartStore(spark, path)
        self._fields = fields
        self._merge = merge
        self._dated_by = dated_by

    def has(self, label: str) -> bool:
        return self._parts.labelled(label) is not None

    def is_empty(self) -> bool:
        """Return whether the table has no active parts."""
        return not self._parts.current()

    def holds_only(self, label: str, dates: Collection[date]) -> bool:
        """Return whether the given date partitions contain only parts originally written under `label`."""
        return set(self._parts_of(dates)) <= set(self._parts.labelled(label) or [])

    def add(self, df: DataFrame, label: str) -> bool:
        """Commit a load whose own rows are already merged. Return False if `label` was committed before."""
        if self.has(label):
            return False
        self._combine(_select_parts_to_compact)
        self._write(df.drop(VERSION), label)
        return True

    def compact(self) -> None:
        """Compact all parts of a keyed table, or the small parts of an append-only table, into one per partition."""
        self._combine(
            lambda parts: [
                part for part in parts if self._merge or part.size < FULL_FILE_BYTES
            ]
        )

    def rewrite(self, transform: Transform) -> None:
        """Apply `transform` to the table and overwrite it with the result in a single commit."""
        parts = self._parts.current()
        self._write(transform(self._read(parts)), "rewritten", parts)

    def read(
        self, prefilter: Transform | None = None, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read the current snapshot. If `dates` is given, other partitions are pruned without being listed.

        `prefilter` runs before the merge and must keep or drop all rows of a key together. In a date-partitioned
        table it may filter on `EVENT_DATE`.
        """
        return self._read(
            self._parts.current() if dates is None else self._parts_of(dates), prefilter
        )

    def read_load(self, label: str) -> DataFrame:
        """Read the rows committed under `label`, if any."""
        return self._read(self._parts.labelled(label) or [])

    def files_per_date(self) -> DataFrame:
        """Return the file count of each date partition in a `files` column."""
        files = self._scan(self._parts.current()).select(
            EVENT_DATE, input_file_name().alias("file")
        )
        return files.groupBy(EVENT_DATE).agg(count_distinct("file").alias("files"))

    def _parts_of(self, dates: Collection[date]) -> list[Part]:
        partitions = {f"{EVENT_DATE}={day}" for day in dates}
        return [part for part in self._parts.current() if part.partition in partitions]

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        fields = {**self._fields, VERSION: "bigint"} | (
            {EVENT_DATE: "date"} if self._dated_by else {}
        )
        if not parts:
            return create_literal_df(self._spark, fields)
        # Date partitions are nested under load directories, which Spark would otherwise treat as separate tables.
        reader = self._spark.read.schema(to_ddl(fields)).options(
            basePath=self._path, ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*map(self._parts.path, parts))

    def _merged(
        self, parts: Sequence[Part], prefilter: Transform | None = None
    ) -> DataFrame:
        df = prefilter(self._scan(parts)) if prefilter else self._scan(parts)
        has_overlap = len({part.partition for part in parts}) < len(parts)
        return self._merge(df) if self._merge and has_overlap else df

    def _read(
        self, parts: Sequence[Part], prefilter: Transform | None = None
    ) -> DataFrame:
        return self._merged(parts, prefilter).select(*self._fields)

    def _write(self, df: DataFrame, label: str, replaces: Sequence[Part] = ()) -> None:
        """Write and commit `df`, preserving existing row versions so that non-adjacent parts can be compacted."""
        version_expr = (
            VERSION
            if VERSION in df.columns
            else f"{self._parts.version() + 1}L AS {VERSION}"
        )
        df = df.selectExpr(
            *(f"CAST(`{name}` AS {dtype})" for name, dtype in self._fields.items()),
            version_expr,
        )
        with self._parts.writing(
            label, replaces, partitioned=bool(self._dated_by)
        ) as path:
            if not self._dated_by:
                df.write.parquet(path)
                return
            with configured(df.sparkSession, _DATED_WRITE):
                rebalanced = df.withColumn(EVENT_DATE, utc_date(self._dated_by)).hint(
                    "rebalance", EVENT_DATE
                )
                rebalanced.sortWithinPartitions(
                    EVENT_DATE, self._dated_by
                ).write.partitionBy(EVENT_DATE).parquet(path)

    def _combine(self, select_parts: Callable[[list[Part]], list[Part]]) -> None:
        """Compact the selected parts in one commit. `select_parts` receives each partition's parts, newest first."""
        sorted_parts = sorted(self._parts.current(), key=lambda part: part.partition)
        candidate_groups = (
            select_parts(list(parts))
            for _, parts in groupby(sorted_parts, lambda part: part.partition)
        )
        if parts_to_compact := [
            part for parts in candidate_groups if len(parts) > 1 for part in parts
        ]:
            self._write(self._merged(parts_to_compact), "compacted", parts_to_compact)


def _select_parts_to_compact(parts: list[Part]) -> list[Part]:
    """Select the newest small parts for compaction, whether or not they are adjacent.

    After the first two, stop at any part larger than the selection so far to limit write amplification.
    """
    small_parts = [part for part in parts if part.size < LARGE_PART_BYTES]
    if len(small_parts) < MAX_SMALL_PARTS:
        return []
    count = 2
    while count < len(small_parts) and small_parts[count].size <= sum(
        part.size for part in small_parts[:count]
    ):
        count += 1
    return small_parts[:count]
