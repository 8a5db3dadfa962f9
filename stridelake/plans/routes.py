"""Geospatial plans: route metrics, heatmap, route simplification, running areas and group runs."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators.fatigue import ELEVATION_RULE
from stridelake.operators.groups import find_session_groups
from stridelake.operators.points import fixes, filter_session_points
from stridelake.operators.routes import (
    find_connected_areas,
    build_heatmap,
    compute_route_metrics,
)
from stridelake.operators.simplify import simplify_routes
from stridelake.plans import inputs
from stridelake.sources.tables import read_table


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each session's route length, elevation gain and bounding box.

    GPS fixes are connected in event-time order. Position jumps are not filtered; `sensor_fault_report` counts
    them.
    """
    return compute_route_metrics(
        filter_session_points(fixes(inputs.points(spark, folder)))
    )


def route_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate running activity and fatigue on a grid with cells of about 100 metres."""
    return build_heatmap(ELEVATION_RULE.score(fixes(inputs.points(spark, folder))))


def route_simplify(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each activity's route to the points needed to draw it.

    Every dropped point is within 0.0001 degrees (about 11 metres) of the simplified polyline.
    """
    return simplify_routes(read_table(spark, folder, "activity_channels"))


def running_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of visited grid cells, as candidates for new named places.

    Returns one row per component of adjacent cells, identified by its southernmost cell.
    """
    return find_connected_areas(fixes(inputs.points(spark, folder)))


def group_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Group sessions that ran together, including those linked transitively.

    Two sessions ran together if they were in the same grid cell in the same minute, in at least two distinct
    minutes. A session with no matches forms its own group.
    """
    return find_session_groups(
        filter_session_points(fixes(inputs.points(spark, folder)))
    )
