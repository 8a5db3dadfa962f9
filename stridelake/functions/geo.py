"""Geospatial helpers: distances, grid cells and Cartesian coordinates for range searches."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    atan2,
    cos,
    floor,
    get,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0088
CELLS_PER_DEGREE = 1000


def has_gps_fix(latitude: Column, longitude: Column) -> Column:
    """Check that the position is non-null and not (0, 0), which receivers report when they have no fix."""
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance using the mean Earth radius, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(to_lat - from_lat) / 2)
    sin_half_dlon = sin(radians(to_lon - from_lon) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(from_lat)) * cos(radians(to_lat)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def grid_cell_index(degrees: Column) -> Column:
    """Return a coordinate's row or column index on a grid of roughly 100-metre cells."""
    return floor(degrees * CELLS_PER_DEGREE)


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y, z in kilometres, which avoids special cases at the poles and the date line."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_KM * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }


def extract_coordinate(lat_lon: Column, index: int) -> Column:
    """Return the latitude (index 0) or longitude (index 1), or 0.0 (no GPS fix) if the array length is not 2."""
    return when(array_size(lat_lon) != 2, 0.0).otherwise(get(lat_lon, index))
