"""Shared SQL fragments. Timestamps are handled as epoch microseconds (`us`) and converted only on output."""

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"

POINT_FIELDS = (
    "latitude, longitude, elevation, timestamp, session_id, ingestion_timestamp, "
    "heart_rate, cadence, distance"
)


def micros(column: str) -> str:
    """Return SQL that parses an ISO-8601 string column to epoch microseconds, or NULL if it is invalid."""
    return f"""(CASE WHEN regexp_full_match({column}, '{_LOCAL_TIME_PATTERN}(?:Z|{_UTC_OFFSET_PATTERN})?') THEN
        epoch_us(TRY_CAST(regexp_extract({column}, '{_LOCAL_TIME_PATTERN}') AS TIMESTAMP))
        - CASE WHEN regexp_matches({column}, '{_UTC_OFFSET_PATTERN}$') THEN
            TRY_CAST(({column})[-6] || '1' AS BIGINT) * {60 * SECOND}
            * (TRY_CAST(({column})[-5:-4] AS BIGINT) * 60 + TRY_CAST(({column})[-2:] AS BIGINT))
          ELSE 0 END END)"""


def floor_to(expr: str, step: int) -> str:
    return f"({expr} - ((({expr}) % {step}) + {step}) % {step})"


def date_of(epoch_us: str) -> str:
    return f"CAST(make_timestamp({epoch_us}) AS DATE)"


def efficiency(cadence: str, heart_rate: str) -> str:
    return f"CASE WHEN {heart_rate} = 0 THEN 0.0 ELSE {cadence} / {heart_rate} END"


def _band(
    expr: str,
    low_band: str,
    mid_threshold: float,
    mid_band: str,
    high_threshold: float,
    high_band: str,
) -> str:
    return f"""CASE WHEN {expr} < {mid_threshold} THEN '{low_band}' WHEN {expr} < {high_threshold} THEN '{mid_band}'
        WHEN {expr} >= {high_threshold} THEN '{high_band}' END"""


def efficiency_band(factor: str) -> str:
    return _band(f"round({factor}, 9)", "red", 0.8, "amber", 1.2, "green")


def heart_rate_band(heart_rate: str) -> str:
    return _band(heart_rate, "green", 140, "yellow", 165, "red")


def cadence_band(cadence: str) -> str:
    return _band(cadence, "red", 150, "yellow", 165, "green")


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    haversine = f"""(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"""
    return f"2 * 6371.0088 * asin(CASE WHEN {haversine} > 1 THEN 1 ELSE sqrt(abs({haversine})) END)"


def last_values(order_by: str, prefix: str = "") -> str:
    """Return SQL aggregates over readings `r` for each condition's last non-null value by `order_by`, or its default."""
    return ", ".join(
        f"coalesce(last(r.{name} ORDER BY {order_by}) FILTER (r.{name} IS NOT NULL), {default}) AS {prefix}{name}"
        for name, default in (("temperature", 20), ("humidity", 50), ("aqi", 50))
    )


POINTS = f"(SELECT *, epoch_us(received_at) AS arrival, {micros('timestamp')} AS us FROM run_points)"
SESSION_POINTS = (
    f"(SELECT * FROM {POINTS} WHERE session_id IS NOT NULL AND us IS NOT NULL)"
)
NOW = "(SELECT epoch_us(max(received_at)) FROM run_points)"

IS_COMPLETE = "(heart_rate IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp IS NOT NULL)"
FILLED_COLUMNS = """* REPLACE (coalesce(cadence, 0) AS cadence, coalesce(elevation, 0) AS elevation,
    coalesce(distance, 0) AS distance)"""
EXPECTED_HR = "(105 + coalesce(elevation, 0) / 4)"

COMPLETE_POINTS = f"""(
    SELECT {FILLED_COLUMNS}, {EXPECTED_HR} AS expected_hr, heart_rate - {EXPECTED_HR} AS delta,
        heart_rate - {EXPECTED_HR} > 15 AS flagged
    FROM {POINTS} WHERE {IS_COMPLETE})"""
SCORED_POINTS = (
    f"(SELECT * FROM {COMPLETE_POINTS} WHERE session_id IS NOT NULL AND us IS NOT NULL)"
)

READINGS = f"""(
    SELECT reading_id, epoch_us(received_at) AS arrival, session_id, {micros("timestamp")} AS us,
        temperature, humidity, NULL::INT AS aqi, 'weather' AS stream_type
    FROM weather_readings
    UNION ALL
    SELECT reading_id, epoch_us(received_at), session_id, {micros("time")}, NULL, NULL, aqi, 'airquality'
    FROM air_readings)"""

ENRICHED_POINTS = f"""(
    SELECT * FROM {COMPLETE_POINTS} JOIN (
        SELECT p.point_id, {last_values("r.us, r.arrival, r.reading_id")}
        FROM {POINTS} p LEFT JOIN {READINGS} r ON r.session_id = p.session_id AND r.us <= p.us
        GROUP BY p.point_id) USING (point_id))"""

HEADERS = f"""(
    SELECT *, {micros("start_date")} AS start_us FROM activities
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"""
