"""Route metrics, heatmap and connected areas, computed from GPS fixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    try_add,
    zeroifnull,
)

from stridelake.functions.geo import great_circle_km
from stridelake.operators.components import connected_components
from stridelake.operators.ordered import OrderedRows, last_before
from stridelake.scratch import materialize

# (row, column) offsets to four of a cell's eight neighbours. Edges are undirected, so the other four are redundant.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def compute_route_metrics(fixes: DataFrame) -> DataFrame:
    """Compute length, climb and bounding box per session from timestamped fixes. Jumps and pauses are not filtered."""
    lagged = OrderedRows.of(fixes, ["session_id"], ["ts", "point_id"]).running(
        **{
            f"from_{name}": last_before(col(name))
            for name in ("latitude", "longitude", "elevation")
        }
    )
    step_km = great_circle_km(
        col("from_latitude"), col("from_longitude"), col("latitude"), col("longitude")
    )
    elevation_gain = greatest(col("elevation") - col("from_elevation"), lit(0.0))
    return lagged.rows.groupBy("session_id").agg(
        count("*").alias("fixes"),
        zeroifnull(F.sum(step_km)).alias("path_km"),
        F.sum(elevation_gain).alias("climb_m"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )


def build_heatmap(scored_fixes: DataFrame) -> DataFrame:
    """Aggregate fix and session counts, average heart rate and fatigue alerts per grid cell."""
    return scored_fixes.groupBy("cell_row", "cell_col").agg(
        count("*").alias("fixes"),
        count_distinct("session_id").alias("sessions"),
        avg("heart_rate").alias("avg_hr"),
        count_if("fatigue_alert").alias("flagged_points"),
    )


def find_connected_areas(fixes: DataFrame) -> DataFrame:
    """Find the 8-connected components of occupied cells, each identified by its minimum (row, column)."""

    def node_id(row_offset: int, col_offset: int) -> Column:
        return concat_ws(
            ":",
            try_add("cell_row", lit(row_offset)),
            try_add("cell_col", lit(col_offset)),
        )

    cell_counts = fixes.groupBy("cell_row", "cell_col").agg(count("*").alias("fixes"))
    cells = materialize(cell_counts, "cells").withColumn("node", node_id(0, 0))
    neighbours = explode(array(*(node_id(*offset) for offset in _NEIGHBOUR_OFFSETS)))
    edges = cells.select(col("node").alias("a"), neighbours.alias("b")).join(
        cells.select(col("node").alias("b")), "b", "left_semi"
    )
    return (
        cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(struct("cell_row", "cell_col")).alias("first"),
            count("*").alias("cells"),
            F.sum("fixes").alias("fixes"),
        )
        .select(
            col("first.cell_row").alias("area_row"),
            col("first.cell_col").alias("area_col"),
            "cells",
            "fixes",
        )
    )
