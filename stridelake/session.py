"""SparkSession setup for the CLI and tests."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression dominates micro-batch planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together, the streaming queries use more generated classes per batch than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A single-user application does not need artifact isolation, which slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def build_session(
    app_name: str = "stridelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the launcher's setting applies.

    The library gives the same results in any other SparkSession, regardless of its time zone.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_LISTING_THRESHOLD, None) is None:
        # In local mode, listing a few years of date partitions is faster on the driver than with one task each.
        spark.conf.set(_LISTING_THRESHOLD, "2048")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, restoring the previous configuration on exit."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield
