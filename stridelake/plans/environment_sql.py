"""DuckDB SQL equivalents of the `environment` plans."""

from stridelake.plans.inputs_sql import (
    COMPLETE_POINTS,
    ENRICHED_POINTS,
    READINGS,
    last_values,
)

FILL_CONTEXT_DEFAULTS = f"""
SELECT reading_id, make_timestamp(arrival) AS received_at, session_id, make_timestamp(us) AS ts,
    coalesce(temperature, 20) AS temperature, coalesce(humidity, 50) AS humidity, coalesce(aqi, 50) AS aqi
FROM {READINGS}
"""

LATEST_ENVIRONMENT = f"""
SELECT session_id, {last_values("us, arrival, reading_id")},
    make_timestamp(max(us) FILTER (r.temperature IS NOT NULL)) AS temperature_ts,
    make_timestamp(max(us) FILTER (r.humidity IS NOT NULL)) AS humidity_ts,
    make_timestamp(max(us) FILTER (r.aqi IS NOT NULL)) AS aqi_ts
FROM {READINGS} r WHERE session_id IS NOT NULL AND us IS NOT NULL GROUP BY session_id
"""

ENRICH_CURRENT = f"""
WITH latest AS (SELECT {last_values("arrival, reading_id")} FROM {READINGS} r)
SELECT point_id, session_id, heart_rate, (SELECT temperature FROM latest) AS temperature,
    (SELECT humidity FROM latest) AS humidity, (SELECT aqi FROM latest) AS aqi
FROM {COMPLETE_POINTS}
"""

ENRICH_ASOF = f"""
SELECT point_id, session_id, make_timestamp(us) AS ts, temperature, humidity, aqi FROM {ENRICHED_POINTS}
"""


def _cache_writes_sql(column: str) -> str:
    return f"""(SELECT arrival, session_id, {column} FROM {READINGS} WHERE {column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY arrival ORDER BY reading_id DESC) = 1)"""


ENRICH_BY_ARRIVAL = f"""
SELECT point_id, p.session_id, make_timestamp(p.arrival) AS received_at,
    coalesce(temperature, 20) AS temperature, coalesce(humidity, 50) AS humidity, coalesce(aqi, 50) AS aqi,
    coalesce(t.session_id = p.session_id, false) AS own_temperature
FROM {COMPLETE_POINTS} p
ASOF LEFT JOIN {_cache_writes_sql("temperature")} t ON p.arrival >= t.arrival
ASOF LEFT JOIN {_cache_writes_sql("humidity")} h ON p.arrival >= h.arrival
ASOF LEFT JOIN {_cache_writes_sql("aqi")} a ON p.arrival >= a.arrival
"""

LATE_READING_BACKFILL = f"""
SELECT point_id, session_id, make_timestamp(us) AS ts, old_temperature, old_humidity, old_aqi,
    temperature, humidity, aqi
FROM {ENRICHED_POINTS} JOIN (
    SELECT point_id, {last_values("r.arrival, r.reading_id", prefix="old_")}
    FROM {COMPLETE_POINTS} p LEFT JOIN {READINGS} r ON r.session_id = p.session_id AND r.arrival <= p.arrival
    GROUP BY point_id) USING (point_id)
WHERE us IS NOT NULL AND (old_temperature <> temperature OR old_humidity <> humidity OR old_aqi <> aqi)
"""
