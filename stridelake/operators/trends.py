"""History dashboard queries over session summaries: time range filters, bucketed trends and headline metrics."""

from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from stridelake import rules
from stridelake.functions.measures import band
from stridelake.functions.times import (
    DAY_SECONDS,
    period_number,
    period_start,
    add_seconds,
)
from stridelake.operators.points import filter_with_session
from stridelake.sources.literals import create_literal_df

_HEADLINE_BANDS = {"avg_hr": rules.HEART_RATE_BANDS, "avg_cadence": rules.CADENCE_BANDS}


@dataclass(frozen=True)
class DashboardFilter:
    """A dashboard filter on an optional session id and an inclusive range of session end times.

    Omitting a bound leaves that side of the range open. Naive datetimes are treated as UTC.
    """

    session_id: str | None = None
    since: datetime | None = None
    until: datetime | None = None

    def __post_init__(self) -> None:
        if (
            self.since
            and self.until
            and _default_to_utc(self.since) > _default_to_utc(self.until)
        ):
            raise ValueError("The range ends before it starts.")

    def bounds(self) -> tuple[Column, Column]:
        """Return the lower and upper bounds as timestamp columns, null where omitted."""
        return tuple(
            lit(bound and _default_to_utc(bound)).cast("timestamp")
            for bound in (self.since, self.until)
        )

    def of(self, summaries: DataFrame) -> DataFrame:
        """Return the matching summaries. Their metrics still include points outside the time range."""
        since, until = self.bounds()
        if self.session_id is not None:
            summaries = summaries.where(col("session_id") == self.session_id)
        if self.since:
            summaries = summaries.where(col("last_ts") >= since)
        return summaries.where(col("last_ts") <= until) if self.until else summaries


def _default_to_utc(dt: datetime) -> datetime:
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def _ended_within(now: Column, days: int) -> Column:
    return col("last_ts").between(add_seconds(now, -days * DAY_SECONDS), now)


def filter_summaries(
    summaries: DataFrame,
    now: Column,
    days: int = rules.HISTORY_RANGE_DAYS,
    session_id: str | None = None,
) -> DataFrame:
    """Return summaries last updated in the `days` days up to `now`, optionally for a single session."""
    if session_id is not None:
        summaries = summaries.where(col("session_id") == session_id)
    return summaries.where(_ended_within(now, days))


def compute_bucket_trend(
    summaries: DataFrame,
    filters: DashboardFilter = DashboardFilter(),
    *keys: str,
    bucket_days: int = rules.HISTORY_BUCKET_DAYS,
) -> DataFrame:
    """Compute mean heart rate and cadence of the matching sessions, grouped by time bucket and any `keys`.

    Empty buckets are filled in between populated ones and out to any bounds set in `filters`.
    """
    bucket_seconds = bucket_days * DAY_SECONDS
    bucket_metrics = (
        filters.of(summaries)
        .dropna(subset="last_ts")
        .groupBy(*keys, period_number("last_ts", bucket_seconds).alias("bucket"))
        .agg(
            struct(
                count("*").alias("sessions"),
                avg("avg_hr").alias("mean_hr"),
                avg("avg_cadence").alias("mean_cadence"),
            ).alias("figures")
        )
    )
    min_bucket, max_bucket = (
        period_number(bound, bucket_seconds) for bound in filters.bounds()
    )
    # There are about twelve buckets per year regardless of session count, so collecting them into one row is safe.
    calendar = bucket_metrics.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("bucket", "figures"))).alias("occupied"),
        sequence(
            coalesce(min_bucket, F.min("bucket")), coalesce(max_bucket, F.max("bucket"))
        ).alias("buckets"),
    )
    metrics = try_element_at("occupied", col("bucket"))
    return calendar.withColumn("bucket", explode("buckets")).select(
        *keys,
        period_start(col("bucket"), bucket_seconds).alias("bucket_start"),
        zeroifnull(metrics["sessions"]).alias("sessions"),
        metrics["mean_hr"].alias("mean_hr"),
        metrics["mean_cadence"].alias("mean_cadence"),
    )


def compute_trend_with_headlines(
    summaries: DataFrame, filters: DashboardFilter, each_session: bool = False
) -> DataFrame:
    """Compute the filtered trend and add the headline metrics (means of bucket means) and their bands to every row.

    `scope` is 'session' when filtering on one session or when `each_session` is set, and 'all' otherwise.
    """
    if each_session or filters.session_id is not None:
        trend = compute_bucket_trend(summaries, filters, "session_id").select(
            lit("session").alias("scope"), "*"
        )
    else:
        scope_cols = (
            lit("all").alias("scope"),
            lit(None).cast("string").alias("session_id"),
        )
        trend = compute_bucket_trend(summaries, filters).select(*scope_cols, "*")
    measures = {"hr": rules.HEART_RATE_BANDS, "cadence": rules.CADENCE_BANDS}
    mean_cols = {
        f"headline_{name}": avg(f"mean_{name}").over(Window.partitionBy("session_id"))
        for name in measures
    }
    band_cols = {
        f"{name}_band": band(F.round(f"headline_{name}", 9), bands)
        for name, bands in measures.items()
    }
    return trend.withColumns(mean_cols).withColumns(band_cols)


def headlines(
    summaries: DataFrame,
    now: Column,
    days: int = rules.HISTORY_RANGE_DAYS,
    bucket_days: int = rules.HISTORY_BUCKET_DAYS,
) -> DataFrame:
    """Compute headline heart rate and cadence (means of bucket means) and their bands for recent and all sessions."""
    time_ranges = ["all", f"last_{days}_days"]
    session_ranges = when(_ended_within(now, days), lit(time_ranges)).otherwise(
        lit(time_ranges[:1])
    )
    bucket_metrics = (
        summaries.dropna(subset="last_ts")
        .withColumn("ranges", session_ranges)
        .withColumn("time_range", explode("ranges"))
        .unpivot(["time_range", "last_ts"], list(_HEADLINE_BANDS), "measure", "mean")
        .groupBy(
            "time_range",
            "measure",
            period_number("last_ts", bucket_days * DAY_SECONDS).alias("bucket"),
        )
        .agg(count("mean").alias("sessions"), avg("mean").alias("mean"))
    )
    key_schema = {"time_range": "string", "measure": "string"}
    all_keys = create_literal_df(
        summaries.sparkSession, key_schema, product(time_ranges, _HEADLINE_BANDS)
    )
    band_cols = (
        when(col("measure") == name, band(col("headline"), bands))
        for name, bands in _HEADLINE_BANDS.items()
    )
    return (
        bucket_metrics.unionByName(all_keys, allowMissingColumns=True)
        .groupBy(*key_schema)
        .agg(
            zeroifnull(F.sum("sessions")).alias("sessions"),
            count("mean").alias("buckets"),
            avg("mean").alias("headline"),
        )
        .withColumn("band", coalesce(*band_cols))
    )


def list_session_options(
    df: DataFrame, length: int = rules.SESSION_PICKER_LIMIT
) -> DataFrame:
    """Return the first `length` distinct session ids in code point order, numbered for the session picker."""
    session_ids = (
        filter_with_session(df)
        .select("session_id")
        .distinct()
        .orderBy("session_id")
        .limit(length)
    )
    sorted_ids = session_ids.agg(sort_array(collect_list("session_id")).alias("ids"))
    return sorted_ids.select(posexplode("ids").alias("position", "session_id")).select(
        "session_id", (col("position") + 1).alias("list_no")
    )
