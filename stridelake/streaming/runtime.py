"""Utilities for starting streaming queries, writing their micro-batches to tables and awaiting termination."""

import json
import time
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stridelake.limits import MIN_STATE_PARTITIONS
from stridelake.scratch import cached, new_scratch_path
from stridelake.session import configured, is_local
from stridelake.sources.files import Folder
from stridelake.sources.stored import StoredTable

LIVE_TRIGGER_INTERVAL = "1 second"

_POLL_SECONDS = 0.05
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Default settings for streaming queries. Values set on the Spark session take precedence.
_STREAMING_DEFAULTS = {
    # Session state never expires and would outgrow the heap, so use RocksDB to keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # RocksDB would otherwise preallocate megabytes of local disk per state partition, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # No query chains stateful operators. Allowing it would delay the late-event watermark by one batch.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Results are emitted as they change, so no-data micro-batches have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # With an isolated class loader, each query would recompile all of Spark's generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Batches are only cached until they are written, so compression costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def _get_streaming_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for settings the Spark session has not set.

    A query copies its configuration at startup, so these only need to be applied while it starts.
    """
    settings = dict(_STREAMING_DEFAULTS)
    if is_local(spark):
        # Stateful queries never coalesce partitions, and the default of 200 would overload a single machine.
        settings[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose `label` is stable across retries and unique across queries."""

    rows: DataFrame
    number: int
    label: str

    def add_to(self, table: StoredTable, df: DataFrame | None = None) -> None:
        """Idempotently write the batch, or a `df` derived from it, to `table`."""
        if not table.add(self.rows if df is None else df, self.label):
            # A retried batch must still be evaluated, or its state would not be committed.
            self.rows.write.format("noop").mode("append").save()

    def of_its_sessions(self, table: StoredTable) -> AbstractContextManager[DataFrame]:
        """Look up this batch's sessions in a table keyed by session, caching the result for the `with` block."""
        if table.is_empty():
            return nullcontext(table.read())
        session_ids = self.rows.select("session_id").distinct()
        return cached(
            table.read(lambda df: df.join(session_ids, "session_id", "left_semi"))
        )

    def cached(self) -> AbstractContextManager[DataFrame]:
        """Cache the batch for the `with` block so that it is read and parsed only once."""
        return cached(self.rows)


@dataclass(frozen=True)
class Deployment:
    """Output path, checkpoint path and trigger interval for streaming queries.

    If `interval` is None, queries process all available input and then stop.
    """

    output: str
    progress: str
    interval: str | None = LIVE_TRIGGER_INTERVAL

    @classmethod
    def one_off(cls, spark: SparkSession, purpose: str) -> "Deployment":
        """Create a deployment that processes a backlog once, using new scratch folders on shared storage."""
        scratch_path = new_scratch_path(spark, purpose)
        return cls(f"{scratch_path}/output", f"{scratch_path}/progress", interval=None)

    def start(
        self, name: str, stream: DataFrame, write_batch: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Start an update-mode query that passes each micro-batch to `write_batch`."""
        checkpoint_dir = Folder(stream.sparkSession, f"{self.progress}/{name}")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(checkpoint_dir.read_text("metadata"))["id"]
            write_batch(
                MicroBatch(batch_df, batch_id, f"batch_{query_id[:8]}_{batch_id}")
            )

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        return self.launch(stream.sparkSession, name, writer)

    def start_aggregate(
        self, name: str, stream: DataFrame, write_batch: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Start a per-session or per-window aggregation with a capped number of state partitions.

        The cap is the core count or `MIN_STATE_PARTITIONS`, whichever is larger. Every batch opens, commits
        and writes each partition regardless of its size. The Spark session's shuffle partition count is sized
        for shuffling all points, and those partitions would not be coalesced here.
        """
        spark = stream.sparkSession
        max_partitions = max(
            spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS.of(spark)
        )
        num_partitions = _get_streaming_settings(spark).get(
            _SHUFFLE_PARTITIONS_KEY
        ) or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        with configured(
            spark,
            {_SHUFFLE_PARTITIONS_KEY: str(min(int(num_partitions), max_partitions))},
        ):
            return self.start(name, stream, write_batch)

    def launch(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start `writer`, resuming from the checkpoint for `name` if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with configured(spark, _get_streaming_settings(spark)):
            return writer.trigger(**trigger).start(
                queryName=name, checkpointLocation=f"{self.progress}/{name}"
            )

    def has_run(self, spark: SparkSession, name: str) -> bool:
        return Folder(spark, self.progress).has(name)


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or cannot start, stop the others and raise."""
    with ExitStack() as stack:
        active_queries = []
        for query in queries:
            stack.callback(query.stop)
            active_queries.append(query)
        while active_queries:
            # Poll in Python instead of blocking in the JVM so that the wait can be interrupted.
            time.sleep(_POLL_SECONDS)
            for terminated_query in [
                query for query in active_queries if not query.isActive
            ]:
                terminated_query.awaitTermination()
                active_queries.remove(terminated_query)


def run(query: StreamingQuery) -> None:
    """Wait for the query to terminate, stopping it if the wait is interrupted."""
    await_queries([query])
