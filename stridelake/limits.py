"""Size thresholds that control how work is distributed across tasks. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum file split size is about 4 MiB. Parsing packed JSON is costly enough to justify a task per 128 KiB.
_SCAN_TASK_BYTES = 4 << 20
_PARSE_TASK_BYTES = 128 << 10


@dataclass(frozen=True)
class SessionSetting:
    """A Spark session config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs up to this size fit in a single task, so hot key detection is skipped.
SMALL_INPUT_BYTES = SessionSetting("spark.stridelake.smallInputBytes", 1 << 20)
# Minimum number of rows per task when splitting a hot key.
MIN_SLICE_ROWS = SessionSetting("spark.stridelake.minSliceRows", 32_768)
# Maximum number of lookup table rows to broadcast.
MAX_BROADCAST_ROWS = SessionSetting("spark.stridelake.maxBroadcastRows", 100_000)
# A graph is contracted until at most this many edges remain, then finished in a single task.
MAX_TASK_EDGES = SessionSetting("spark.stridelake.maxTaskEdges", 250_000)
# Streaming aggregations may use this many state partitions even if fewer cores are available when they first start.
MIN_STATE_PARTITIONS = SessionSetting("spark.stridelake.minStatePartitions", 8)


def fits_single_task(df: DataFrame) -> bool:
    """Return whether `df` fits in a single task. Triggers no Spark job, which matters in a micro-batch."""
    return _estimate_size_bytes(df) <= SMALL_INPUT_BYTES.of(df.sparkSession)


def repartition_small_input(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a compute-heavy input if its files are too small to use half of the cores.

    Larger inputs are not shuffled. A stream has no size estimate, so pass a comparable table as `sized_like`.
    """
    size_bytes = _estimate_size_bytes(df if sized_like is None else sized_like)
    num_partitions = min(
        size_bytes // _PARSE_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    num_scan_tasks = 1 + size_bytes // _SCAN_TASK_BYTES
    return (
        df.repartition(num_partitions) if num_partitions >= 2 * num_scan_tasks else df
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input files and cached data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
