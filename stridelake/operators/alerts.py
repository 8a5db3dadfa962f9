"""Critical fatigue alerts, evaluated in event time over scored points with a `ts` column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from stridelake import rules
from stridelake.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    period_start,
    add_seconds,
)
from stridelake.operators.ordered import OrderedRows, running_count
from stridelake.operators.skew import top_n_per_key
from stridelake.scratch import materialize
from stridelake.sources.literals import create_literal_df

CANDIDATE_THRESHOLDS = (5, 10, 15, 20, 25, 30)


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires at each period boundary if the lookback window has more than `point_limit` flagged points."""

    period_seconds: int = rules.ALERT_PERIOD_SECONDS
    lookback_seconds: int = rules.ALERT_LOOKBACK_SECONDS
    point_limit: int = rules.ALERT_POINT_LIMIT

    def evaluations(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row per `evaluated_at` whose lookback window contains it."""
        first_period = period_number("ts", self.period_seconds) + 1
        last_period = period_number(
            add_seconds(col("ts"), self.lookback_seconds), self.period_seconds
        )
        exploded = points.withColumn(
            "evaluated_at",
            explode(
                when(first_period <= last_period, sequence(first_period, last_period))
            ),
        )
        return exploded.withColumn(
            "evaluated_at", period_start(col("evaluated_at"), self.period_seconds)
        )


def critical_alerts(scored: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return one row per session and evaluation that fires. Also supports streaming DataFrames."""
    grouped = rule.evaluations(scored.where("fatigue_alert")).groupBy(
        "session_id", "evaluated_at"
    )
    return _filter_fired_alerts(grouped.agg(count("*").alias("flagged_points")), rule)


def alerts_with_causes(scored: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return critical alerts with `raised_by`, the id of the flagged point whose arrival exceeded the limit."""
    key_cols = ["session_id", "evaluated_at"]
    arrival_order = [col("received_at"), col("point_id")]
    flagged_points = rule.evaluations(scored.where("fatigue_alert")).select(
        *key_cols, *arrival_order
    )
    trigger_points = top_n_per_key(
        flagged_points, key_cols, arrival_order, rule.point_limit + 1
    ).where(col("rank") > rule.point_limit)
    return critical_alerts(scored, rule).join(
        trigger_points.select(*key_cols, col("point_id").alias("raised_by")), key_cols
    )


def evaluation_figures(scored: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Aggregate metrics per session and evaluation, whether or not an alert fired."""
    return (
        rule.evaluations(scored)
        .groupBy("session_id", "evaluated_at")
        .agg(
            count("*").alias("points"),
            count_if("fatigue_alert").alias("flagged_points"),
            F.max("fatigue_delta").alias("max_delta"),
            F.max("fatigue_threshold").alias("fatigue_threshold"),
        )
    )


def firing_alerts(
    scored: DataFrame, now: Column, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Return alerts from the latest evaluation at or before `now`, reading only its lookback window."""
    last_evaluation = period_start(
        period_number(now, rule.period_seconds), rule.period_seconds
    )
    window_points = scored.where(
        col("ts").between(
            add_seconds(last_evaluation, -rule.lookback_seconds), last_evaluation
        )
    )
    return critical_alerts(window_points, rule).where(
        col("evaluated_at") == last_evaluation
    )


def global_alerts(scored: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return one row per evaluation that fires when flagged points are counted across all sessions."""
    counts = (
        rule.evaluations(scored.where("fatigue_alert"))
        .groupBy("evaluated_at")
        .agg(
            count("*").alias("flagged_points"),
            count_distinct("session_id").alias("sessions"),
        )
    )
    return _filter_fired_alerts(counts, rule)


def _filter_fired_alerts(counts: DataFrame, rule: AlertRule) -> DataFrame:
    fired = counts.where(col("flagged_points") > rule.point_limit)
    return fired.withColumn("severity", lit(rules.ALERT_SEVERITY))


def flagged_histogram(
    scored: DataFrame, bucket_seconds: int = rules.ALERT_LOOKBACK_SECONDS
) -> DataFrame:
    """Count flagged points per time bucket, omitting empty buckets."""
    bucket_start = period_start(
        period_number("ts", bucket_seconds), bucket_seconds
    ).alias("bucket_start")
    return (
        scored.where("fatigue_alert")
        .groupBy(bucket_start)
        .agg(count("*").alias("flagged_points"))
    )


def incidents(scored: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Group each session's consecutive alerts into incidents, resolved at the first evaluation that does not fire."""
    alerts = materialize(critical_alerts(scored, rule).drop("severity"), "alerts")
    numbered_alerts = (
        OrderedRows.of(alerts, ["session_id"], ["evaluated_at"])
        .running(alert_no=running_count())
        .rows
    )
    # Gaps and islands: the period number minus the alert number is constant only across consecutive alerts.
    island_id = period_number("evaluated_at", rule.period_seconds) - col("alert_no")
    return (
        numbered_alerts.groupBy("session_id", island_id.alias("missed"))
        .agg(
            F.min("evaluated_at").alias("fired_at"),
            add_seconds(F.max("evaluated_at"), rule.period_seconds).alias(
                "resolved_at"
            ),
            count("*").alias("evaluations"),
            F.max("flagged_points").alias("peak_points"),
        )
        .drop("missed")
    )


def sweep_thresholds(
    scored: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Count the flags and alerts each threshold would have raised, in a single pass over the points."""
    delta = col("fatigue_delta")
    # Lookback windows overlap, so count each flagged point only in the first window that contains it.
    is_first_window = (
        micros_between("ts", "evaluated_at") <= rule.period_seconds * MICROS_PER_SECOND
    )
    count_exprs, threshold_structs = [], []
    for index, threshold in enumerate(thresholds):
        count_exprs += [
            count_if(delta > threshold).alias(f"seen_{index}"),
            count_if((delta > threshold) & is_first_window).alias(f"flags_{index}"),
        ]
        threshold_structs.append(
            struct(
                lit(threshold).alias("threshold"),
                col(f"flags_{index}").alias("flags"),
                (col(f"seen_{index}") > rule.point_limit).alias("fires"),
            )
        )
    session_counts = (
        rule.evaluations(scored.where(delta > min(thresholds)))
        .groupBy("session_id", "evaluated_at")
        .agg(*count_exprs)
        .select("session_id", inline(array(*threshold_structs)))
        .groupBy("threshold", "session_id")
        .agg(F.sum("flags").alias("flags"), count_if("fires").alias("alerts"))
    )
    all_thresholds = create_literal_df(
        scored.sparkSession, {"threshold": "int"}, zip(thresholds)
    )
    return (
        session_counts.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            zeroifnull(F.sum("flags")).alias("flagged_points"),
            count_if(col("flags") > 0).alias("flagged_sessions"),
            zeroifnull(F.sum("alerts")).alias("critical_alerts"),
            count_if(col("alerts") > 0).alias("alerted_sessions"),
        )
    )
