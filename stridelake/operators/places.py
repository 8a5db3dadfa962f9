"""Generate session ids from the place nearest to each activity's start."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    regexp_extract,
    sequence,
    struct,
    when,
)

from stridelake import rules
from stridelake.functions.geo import great_circle_km, to_cartesian
from stridelake.operators.ordered import OrderedRows, running_sum
from stridelake.operators.recordings import get_first_points
from stridelake.operators.skew import lookup_join
from stridelake.scratch import materialize

SESSION_SCHEMA = {
    "activity_id": "bigint",
    "place": "string",
    "start_time": "timestamp",
    "session_no": "bigint",
    "session_id": "string",
}

_SESSION_ID_PATTERN = rf"(?s)\A{re.escape(rules.SESSION_PREFIX)}_(.+)_[0-9]+\z"


def with_nearest_place(
    start_points: DataFrame,
    places: DataFrame,
    radius_km: float = rules.MAX_PLACE_DISTANCE_KM,
) -> DataFrame:
    """Add the nearest `place` and its distance `km` to each start point, breaking ties by name.

    Uses a 3D grid as a spatial index. Each place is indexed under the eight cells that cover its search
    radius, so a start point is compared only with the places in its own cell.
    """
    cell_size_km = 2 * radius_km
    coords = to_cartesian(col("latitude"), col("longitude"))
    indexed_places = places
    for axis, km in coords.items():
        cell_indices = sequence(
            floor((km - radius_km) / cell_size_km),
            floor((km + radius_km) / cell_size_km),
        )
        indexed_places = indexed_places.withColumn(axis, explode(cell_indices))
    indexed_places = indexed_places.select(
        *coords, struct("name", "latitude", "longitude").alias("candidate")
    )

    indexed_starts = start_points.withColumns(
        {axis: floor(km / cell_size_km) for axis, km in coords.items()}
    )
    candidate = col("candidate")
    km = great_circle_km(
        col("latitude"), col("longitude"), candidate["latitude"], candidate["longitude"]
    )
    return (
        lookup_join(indexed_starts, indexed_places, list(coords), "activity_id", "left")
        .withColumn("km", km)
        .groupBy(*start_points.columns)
        .agg(
            F.min(when(col("km") <= radius_km, struct("km", "candidate.name"))).alias(
                "nearest"
            )
        )
        .select(
            *start_points.columns,
            coalesce("nearest.name", lit(rules.UNKNOWN_PLACE)).alias("place"),
            "nearest.km",
        )
    )


def number_sessions(activities: DataFrame, counters: DataFrame) -> DataFrame:
    """Number each place's activities by start time, continuing from its counter, and build the session ids."""
    increments = activities.select(
        "place", "start_time", "activity_id", lit(1).cast("long").alias("step")
    )
    # Counter rows have a null start time, so they sort first and seed the running sum.
    seeded_increments = increments.unionByName(
        counters.select("place", col("last_number").alias("step")),
        allowMissingColumns=True,
    )
    ordered = OrderedRows.of(
        seeded_increments, ["place"], ["start_time", "activity_id"]
    )
    numbered = ordered.running(session_no=running_sum(col("step"))).rows
    session_id = concat_ws("_", lit(rules.SESSION_PREFIX), "place", "session_no")
    return (
        numbered.dropna(subset="activity_id")
        .withColumn("session_id", session_id)
        .select(*SESSION_SCHEMA)
    )


def generate_session_ids(
    recordings: DataFrame, places: DataFrame, counters: DataFrame
) -> DataFrame:
    """Assign each recording the next session id for the place where it starts."""
    activities = with_nearest_place(get_first_points(recordings), places).select(
        "activity_id", "start_time", "place"
    )
    return number_sessions(materialize(activities, "starts"), counters)


def highest_counters(counters: DataFrame) -> DataFrame:
    """Keep the highest counter for each place, because session numbers are never reused."""
    return counters.groupBy("place").agg(F.max("last_number").alias("last_number"))


def update_counters(counters: DataFrame, sessions: DataFrame) -> DataFrame:
    """Upsert each place's highest session number into the counters, leaving other places unchanged."""
    updates = sessions.select("place", col("session_no").alias("last_number"))
    return highest_counters(counters.unionByName(updates))


def extract_session_place(session_id: Column) -> Column:
    """Extract the place from a session id, or return `UNKNOWN_PLACE` if the id does not match the format."""
    place = regexp_extract(session_id, _SESSION_ID_PATTERN, 1)
    return when(place != "", place).otherwise(rules.UNKNOWN_PLACE)
