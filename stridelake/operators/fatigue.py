"""Fatigue scoring: flag points whose heart rate exceeds the expected value by more than a threshold."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    struct,
    try_multiply,
    when,
    zeroifnull,
)

from stridelake import rules
from stridelake.functions.times import MICROS_PER_SECOND, micros_between
from stridelake.operators.alerts import critical_alerts
from stridelake.operators.ordered import OrderedRows, last_before, running_sum
from stridelake.operators.points import with_event_time

_TEMPERATURE_BIN_WIDTH = 5
_AQI_BIN_WIDTH = 20


@dataclass(frozen=True)
class Scorer:
    """A named fatigue scorer: a function that adds `expected_hr` to points, and a threshold on the excess over it."""

    expect: Callable[[DataFrame], DataFrame]
    threshold: float = rules.FATIGUE_THRESHOLD
    name: str = "custom"

    def score(self, points: DataFrame) -> DataFrame:
        """Add `expected_hr` and the fatigue columns. A delta exactly equal to the threshold is not flagged."""
        return self.rescore(
            points.withColumn("fatigue_threshold", lit(float(self.threshold)))
        )

    def rescore(self, points: DataFrame) -> DataFrame:
        """Like `score`, but use each point's existing `fatigue_threshold`."""
        threshold = col("fatigue_threshold")
        delta = col("heart_rate") - col("expected_hr")
        return self.expect(points).withColumns(
            {
                "fatigue_delta": delta,
                "fatigue_margin": delta - threshold,
                "fatigue_alert": delta > threshold,
                "fatigue_alert_value": (delta > threshold).cast("int"),
            }
        )

    def for_history(
        self, enriched: DataFrame, shared_conditions: bool = False
    ) -> DataFrame:
        """Score points and add their event time and the scoring provenance needed for backfills."""
        provenance = {
            "scored_by": lit(self.name),
            "shared_conditions": lit(shared_conditions),
        }
        return with_event_time(self.score(enriched)).withColumns(provenance)


def _predict_hr_from_elevation(points: DataFrame) -> DataFrame:
    return points.withColumn("expected_hr", 105 + coalesce("elevation", lit(0.0)) / 4)


def _predict_hr_as_measured(points: DataFrame) -> DataFrame:
    return points.withColumn("expected_hr", col("heart_rate").cast("double"))


# Heuristic that needs no training: 105 bpm plus 1 bpm for every 4 m of elevation.
ELEVATION_RULE = Scorer(_predict_hr_from_elevation, name="elevation-rule")
# Fallback when no model is available: predicts the measured heart rate, so nothing is flagged.
NO_MODEL = Scorer(_predict_hr_as_measured, name="no-model")


def find_episodes(
    scored: DataFrame, pause_seconds: int = rules.PAUSE_SECONDS
) -> DataFrame:
    """Group each session's consecutive flagged points into episodes. An unflagged point or a pause ends an episode."""
    is_flagged = col("fatigue_alert")
    previous = col("before")
    continues_episode = previous["fatigue_alert"] & (
        micros_between(previous["ts"], "ts") <= pause_seconds * MICROS_PER_SECOND
    )
    projected = scored.select(
        "session_id", "ts", "point_id", is_flagged, "fatigue_delta"
    )
    numbered = (
        OrderedRows.of(projected, ["session_id"], ["ts", "point_id"])
        .stored()
        .running(before=last_before(struct("ts", is_flagged)))
        .where(is_flagged)
        .stored()
        .running(episode_no=running_sum(~continues_episode.eqNullSafe(True)))
    )
    return numbered.rows.groupBy("session_id", "episode_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("points"),
        F.max("fatigue_delta").alias("max_delta"),
    )


def build_session_report(scored: DataFrame, enriched: DataFrame) -> DataFrame:
    """Summarise each session's flagged points, fatigue onset, critical alerts and conditions.

    `enriched` is `scored` with conditions added. Alerts do not need them, so they use `scored` to skip the enrichment.
    """
    onset = F.min(when(col("fatigue_alert"), struct("ts", "point_id", "distance")))
    session_stats = enriched.groupBy("session_id").agg(
        count("*").alias("points"),
        count_if("fatigue_alert").alias("flagged_points"),
        onset.alias("onset"),
        F.max("temperature").alias("max_temperature"),
        avg("humidity").alias("avg_humidity"),
        avg("aqi").alias("avg_aqi"),
    )
    alert_counts = (
        critical_alerts(scored)
        .groupBy("session_id")
        .agg(count("*").alias("critical_alerts"))
    )
    return session_stats.join(alert_counts, "session_id", "left").select(
        "session_id",
        "points",
        "flagged_points",
        (col("flagged_points") / col("points")).alias("flagged_share"),
        col("onset.ts").alias("onset_ts"),
        col("onset.distance").alias("onset_distance"),
        zeroifnull("critical_alerts").alias("critical_alerts"),
        "max_temperature",
        "avg_humidity",
        "avg_aqi",
    )


def aggregate_by_conditions(scored: DataFrame) -> DataFrame:
    """Aggregate heart rate and the share of flagged points by temperature and air quality bin."""
    bins = {
        "temperature_from": try_multiply(
            floor(col("temperature") / _TEMPERATURE_BIN_WIDTH),
            lit(_TEMPERATURE_BIN_WIDTH),
        ),
        "aqi_from": floor(col("aqi") / _AQI_BIN_WIDTH) * _AQI_BIN_WIDTH,
    }
    return (
        scored.withColumns(bins)
        .groupBy(*bins)
        .agg(
            count("*").alias("points"),
            count_distinct("session_id").alias("sessions"),
            avg("heart_rate").alias("avg_hr"),
            avg("fatigue_alert_value").alias("flagged_share"),
        )
    )
