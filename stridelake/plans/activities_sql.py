"""DuckDB reference queries for the `activities` plans."""

from stridelake.plans.inputs_sql import HEADERS, SECOND, date_of, great_circle_km

ACTIVITY_LISTING = f"""
SELECT athlete_id,
    (row_number() OVER (PARTITION BY athlete_id ORDER BY start_us DESC NULLS LAST, id))::INT AS list_no,
    id, name, round(distance / 10) / 100 AS km, start_date
FROM {HEADERS} QUALIFY list_no <= 50
"""

ATHLETE_WEEKLY_VOLUME = f"""
WITH weeks AS (
    SELECT athlete_id, date_trunc('week', {date_of("start_us")})::DATE AS week_start, count(*) AS activities,
        sum(coalesce(distance, 0) / 1000) AS km, max(coalesce(distance, 0) / 1000) AS longest_km
    FROM {HEADERS} WHERE start_us IS NOT NULL GROUP BY ALL)
SELECT *, (
    SELECT sum(km) FROM weeks e
    WHERE e.athlete_id = w.athlete_id AND w.week_start - e.week_start BETWEEN 0 AND 21) AS km_4_weeks
FROM weeks w
"""

USABLE_ACTIVITIES = f"""
SELECT coalesce(h.id, c.activity_id) AS activity_id,
    CASE WHEN c.activity_id IS NULL THEN 'no_channels' WHEN h.id IS NULL THEN 'no_header'
        WHEN h.start_us IS NULL THEN 'bad_start' WHEN c.time.data IS NULL THEN 'no_time'
        WHEN c.latlng.data IS NULL THEN 'no_latlng' WHEN len(c.time.data) = 0 THEN 'no_samples'
        ELSE 'usable' END AS status,
    coalesce(len(c.time.data), 0)::INT AS samples
FROM {HEADERS} h FULL JOIN activity_channels c ON c.activity_id = h.id
"""

_RECORDINGS_SUBQUERY = f"""(
    SELECT c.*, h.start_us FROM activity_channels c JOIN {HEADERS} h ON h.id = c.activity_id
    WHERE h.start_us IS NOT NULL AND len(c.time.data) > 0 AND c.latlng.data IS NOT NULL)"""

_POSITION_COLUMNS = """CASE WHEN len(pair) <> 2 THEN 0 ELSE pair[1] END AS latitude,
    CASE WHEN len(pair) <> 2 THEN 0 ELSE pair[2] END AS longitude"""

ATTACH_ACTIVITY = f"""
SELECT activity_id, make_timestamp(start_us) AS start_time,
    len(c.time.data)::INT AS time_samples, len(c.latlng.data)::INT AS latlng_samples,
    coalesce(len(c.altitude.data), 0)::INT AS altitude_samples,
    coalesce(len(c.heartrate.data), 0)::INT AS heartrate_samples,
    coalesce(len(c.cadence.data), 0)::INT AS cadence_samples,
    coalesce(len(c.distance.data), 0)::INT AS distance_samples
FROM {_RECORDINGS_SUBQUERY} c
"""

UNPACK_COORDINATES = f"""
SELECT activity_id, sample_no::INT AS sample_no, {_POSITION_COLUMNS}
FROM (
    SELECT activity_id, unnest(range(len(latlng.data))) AS sample_no, unnest(latlng.data) AS pair
    FROM activity_channels)
"""

EXPLODE_POINTS = f"""
SELECT activity_id, sample_no::INT AS sample_no, make_timestamp(start_us + elapsed::BIGINT * {SECOND}) AS ts,
    {_POSITION_COLUMNS}, elevation, heart_rate, cadence, distance
FROM (
    SELECT activity_id, start_us, unnest(range(len(c.time.data))) AS sample_no,
        unnest(c.time.data) AS elapsed, unnest(c.latlng.data) AS pair, unnest(c.altitude.data) AS elevation,
        unnest(c.heartrate.data) AS heart_rate, unnest(c.cadence.data) AS cadence,
        unnest(c.distance.data) AS distance
    FROM {_RECORDINGS_SUBQUERY} c)
WHERE sample_no IS NOT NULL
"""

FIRST_POINT = f"""
SELECT activity_id, make_timestamp(start_us) AS start_time, {_POSITION_COLUMNS}
FROM (SELECT activity_id, start_us, latlng.data[1] AS pair FROM {_RECORDINGS_SUBQUERY})
"""

_KM_TO_PLACE = great_circle_km("s.latitude", "s.longitude", "p.latitude", "p.longitude")

NEAREST_PLACE = f"""
SELECT activity_id, s.latitude, s.longitude, coalesce(p.name, 'sconosciuta') AS place, {_KM_TO_PLACE} AS km
FROM ({FIRST_POINT}) s LEFT JOIN places p ON {_KM_TO_PLACE} <= 100
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY km, p.name) = 1
"""

ASSIGN_SESSION_IDS = f"""
SELECT *, 'corsa_' || place || '_' || session_no AS session_id
FROM (
    SELECT activity_id, place, start_time, coalesce(last_number, 0)
        + row_number() OVER (PARTITION BY place ORDER BY start_time, activity_id) AS session_no
    FROM ({NEAREST_PLACE}) JOIN ({FIRST_POINT}) USING (activity_id) LEFT JOIN place_counters USING (place))
"""

HOURLY_LOOKUP = f"""
SELECT activity_id, sample_no, ts,
    coalesce(t, 20) AS temperature, coalesce(h, 50) AS humidity, coalesce(a, 50) AS aqi,
    (t IS NULL)::INT + (h IS NULL)::INT + (a IS NULL)::INT AS defaults_used
FROM (
    SELECT p.activity_id, sample_no, ts, w.hourly.temperature_2m[hour(ts) + 1] AS t,
        w.hourly.relative_humidity_2m[hour(ts) + 1] AS h, q.hourly.european_aqi[hour(ts) + 1] AS a
    FROM ({EXPLODE_POINTS}) p
    LEFT JOIN (SELECT DISTINCT * FROM weather_days) w ON w.activity_id = p.activity_id AND w.date = ts::DATE
    LEFT JOIN (SELECT DISTINCT * FROM air_days) q ON q.activity_id = p.activity_id AND q.date = ts::DATE)
"""

HOUR_CHANGE_EVENTS = f"""
WITH changes AS (
    SELECT * FROM ({HOURLY_LOOKUP}) WHERE ts IS NOT NULL
    QUALIFY date_trunc('hour', ts) IS DISTINCT FROM
        lag(date_trunc('hour', ts)) OVER (PARTITION BY activity_id ORDER BY sample_no))
SELECT activity_id, sample_no, 'weather' AS stream_type, ts, temperature, humidity, NULL::DOUBLE AS aqi
FROM changes
UNION ALL
SELECT activity_id, sample_no, 'airquality', ts, NULL, NULL, aqi FROM changes
"""

BEST_EFFORTS = f"""
WITH kept AS (
    SELECT * FROM ({EXPLODE_POINTS}) WHERE ts IS NOT NULL AND distance IS NOT NULL
    WINDOW so_far AS (PARTITION BY activity_id ORDER BY sample_no)
    QUALIFY ts = max(ts) OVER so_far AND distance = max(distance) OVER so_far),
best AS (
    SELECT a.activity_id, target_m, a.sample_no AS start_sample_no, a.ts AS start_ts,
        (epoch_us(b.ts) - epoch_us(a.ts)) // {SECOND} AS seconds
    FROM kept a JOIN kept b ON b.activity_id = a.activity_id AND b.ts > a.ts
    JOIN (VALUES (1000), (5000), (10000)) targets(target_m) ON b.distance >= a.distance + target_m
    QUALIFY row_number() OVER (PARTITION BY a.activity_id, target_m ORDER BY seconds, a.sample_no) = 1)
SELECT activity_id, target_m, athlete_id, start_sample_no, start_ts, seconds,
    coalesce(seconds < min(seconds) OVER (PARTITION BY athlete_id, target_m ORDER BY start_ts, activity_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS personal_record
FROM best JOIN {HEADERS} h ON h.id = activity_id
"""
