"""DuckDB SQL equivalents of the `routes` plans that can be expressed in SQL."""

from stridelake.plans.inputs_sql import (
    EXPECTED_HR,
    POINTS,
    SECOND,
    floor_to,
    great_circle_km,
)

_FIXES = f"""(
    SELECT *, floor(latitude * 1000)::BIGINT AS cell_row, floor(longitude * 1000)::BIGINT AS cell_col
    FROM {POINTS} WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0))"""
_SESSION_FIXES = (
    f"(SELECT * FROM {_FIXES} WHERE session_id IS NOT NULL AND us IS NOT NULL)"
)

ROUTE_SUMMARY = f"""
SELECT session_id, count(*) AS fixes,
    coalesce(sum({great_circle_km("last_lat", "last_lon", "latitude", "longitude")}), 0) AS path_km,
    coalesce(sum(elevation - last_elevation) FILTER (elevation > last_elevation), 0) AS climb_m,
    min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM (
    SELECT *, lag(latitude) OVER run AS last_lat, lag(longitude) OVER run AS last_lon,
        lag(elevation IGNORE NULLS) OVER run AS last_elevation
    FROM {_SESSION_FIXES} WINDOW run AS (PARTITION BY session_id ORDER BY us, point_id))
GROUP BY session_id
"""

ROUTE_HEATMAP = f"""
SELECT cell_row, cell_col, count(*) AS fixes, count(DISTINCT session_id) AS sessions,
    avg(heart_rate) AS avg_hr, count(*) FILTER (heart_rate - {EXPECTED_HR} > 15) AS flagged_points
FROM {_FIXES} GROUP BY ALL
"""

GROUP_RUNS = f"""
WITH RECURSIVE visits AS (
    SELECT DISTINCT session_id, {floor_to("us", 60 * SECOND)} AS minute_us, cell_row, cell_col
    FROM {_SESSION_FIXES}),
links AS (
    SELECT a.session_id AS a, b.session_id AS b
    FROM visits a JOIN visits b USING (minute_us, cell_row, cell_col)
    GROUP BY ALL HAVING count(DISTINCT minute_us) >= 2),
reach(session_id, other) AS (
    SELECT DISTINCT session_id, session_id FROM visits
    UNION SELECT session_id, b FROM reach JOIN links ON a = other)
SELECT session_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY session_id
"""
