"""Small edge-case input tables covering ties, boundary values, malformed strings and hot keys.

All data here, including the malformed JSON, is synthetic.
"""

import json
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from stridelake.schemas import TABLES
from tests.building import make_arrow_table

HOT_SESSION = "corsa_hot_1"
SESSIONS = [
    *[HOT_SESSION] * 7,
    *[
        "corsa_lido_7_12",
        "corsa_hot_1 ",
        "Corsa_hot_1",
        "corsa__3",
        "corsa_é\n_4",
        "corsa_a_1\n",
        "x_10",
    ],
    *["x_9", "", "true", "1.5", "\U0001f3c3", "Ａ", None],
]
INVALID_TIMESTAMPS = [
    *[
        "",
        "soon",
        "31/03/2025 18.05",
        "2025-02-30T10:00:00Z",
        "2025-03-01",
        "2025-03-01 10:00:00",
    ],
    *["2025-03-01T24:00:00Z", "2025-03-01T10:00:00.1234567Z", " 2025-03-01T10:00:00Z"],
    *["2025-03-01T10:00:00Z\n", "2025-03-01T10:00:00+0200", "2025-03-01T10:00Z", None],
]
MALFORMED_BODIES = [
    *[
        None,
        "",
        "null",
        "7",
        '"run"',
        "{}",
        "<html>",
        '[{"session_id":"a"}]',
        '{"session_id":"a"',
    ],
    *[
        '{"session_id":"a"} x',
        '{"session_id":"a"}{"session_id":"b"}',
        '{"session_id":"a"}}',
    ],
    *["{'session_id':'a'}", '{"session_id":"a",}', '{"session_id":"a","aqi":NaN}'],
    '{"stream_type":"weather","session_id":"a","heart_rate":150,"temp":3},"x":1',
    '{"session_id":"a"},"whole":true} x',
    *[
        '{"session_id":"a"},{"session_id":"a"}',
        '{"session_id":"a"}],"x":[1',
        '{"session_id":"a","x":[1',
    ],
]
EDGE_CASE_VALUES = [
    *[
        None,
        "152",
        "-7.9",
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        " 5",
        True,
        [1],
        {"hr": 3},
    ],
    *[152.0, 151.9, -0.9, 7, 2147483648, 1e300],
]

# Start times near a month boundary, midnight and two daylight saving time transitions.
_START_TIMES = [
    datetime(2024, 11, 3, 5, 58, tzinfo=UTC),
    datetime(2025, 3, 9, 2, 28, tzinfo=UTC),
    datetime(2025, 3, 31, 23, 57, tzinfo=UTC),
    datetime(2025, 4, 1, 0, 0, tzinfo=UTC),
    datetime(2025, 5, 20, 9, 58, tzinfo=UTC),
]
_LAST_ARRIVAL = datetime(2025, 5, 20, 10, 4, tzinfo=UTC)
_PLACES = [
    ("twin b", 15.0, 37.5),
    ("twin a", 15.0, 37.5),
    ("é_2", 15.6, 38.2),
    ("date line", 179.9, -16.0),
    ("pole", 0.0, 89.9),
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    points = list(_points(rng))
    weather, air = (
        list(_generate_readings(rng, points, kind)) for kind in ("weather", "air")
    )
    activities, channels, weather_days, air_days = _generate_activities(rng)
    return {
        "run_points": _shuffle_and_assign_ids(rng, points, "point_id"),
        "weather_readings": _shuffle_and_assign_ids(rng, weather, "reading_id"),
        "air_readings": _shuffle_and_assign_ids(rng, air, "reading_id"),
        "wire_events": _shuffle_and_assign_ids(
            rng, list(_generate_wire_events(rng, points, weather, air)), "event_id"
        ),
        "topic_messages": _shuffle_and_assign_ids(
            rng, list(_generate_messages(rng, points, weather, air)), "message_id"
        ),
        "historical_runs": _shuffle_and_assign_ids(
            rng, list(_generate_training_rows(rng)), "row_id"
        ),
        "activities": activities,
        "activity_channels": channels,
        "weather_days": weather_days,
        "air_days": air_days,
        "places": [
            dict(zip(TABLES["places"], place, strict=True)) for place in _PLACES
        ],
        "place_counters": [
            {"place": "twin a", "last_number": 2**40},
            {"place": "gone", "last_number": 3},
        ],
    }


def _shuffle_and_assign_ids(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    ids = rng.sample(range(-len(rows), len(rows)), len(rows))
    return [
        {**row, id_column: row_id}
        for row, row_id in zip(rng.sample(rows, len(rows)), ids, strict=True)
    ]


def _maybe_replace(
    rng: random.Random, value: object, replacements: list, probability: float = 0.06
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_timestamp_string(rng: random.Random, ts: datetime) -> str | None:
    naive_iso = ts.replace(tzinfo=None).isoformat()
    offset_iso = ts.astimezone(
        timezone(timedelta(minutes=rng.choice([120, -210])))
    ).isoformat()
    return _maybe_replace(
        rng,
        rng.choice([naive_iso, f"{naive_iso}Z", ts.isoformat(), offset_iso]),
        INVALID_TIMESTAMPS,
        0.04,
    )


def _points(rng: random.Random) -> Iterator[dict]:
    for session_id in SESSIONS * 2:
        event_time = rng.choice(_START_TIMES)
        is_fatigued = False
        no_heart_rate = rng.random() < 0.1
        no_cadence = rng.random() < 0.15
        latitude = rng.choice([-0.003, 37.5, 37.501])
        for step in range(rng.choice([1, 2, 60, 90])):
            gap_seconds = _maybe_replace(
                rng,
                rng.choice([0, 0.25, 1, 1, 1, 5]),
                [60, 60.000001, 1800, 1800.5, 3600],
                0.03,
            )
            event_time += timedelta(seconds=gap_seconds)
            is_fatigued ^= rng.random() < 0.08
            arrival_time = event_time.replace(microsecond=0) + timedelta(
                seconds=_maybe_replace(rng, 0, [30, 31, 4e3, 5e6], 0.1)
            )
            point = {
                "received_at": min(arrival_time, _LAST_ARRIVAL),
                "latitude": _maybe_replace(
                    rng, latitude + step * 0.00007, [None, 0.0, 12.0]
                ),
                "longitude": _maybe_replace(
                    rng, rng.choice([0.0, 0.0, 0.0011, -0.0005]), [None, 179.9999]
                ),
                "elevation": _maybe_replace(rng, 40.0, [None, -0.0, -12.5, 41.3], 0.2),
                "timestamp": _generate_timestamp_string(rng, event_time),
                "session_id": session_id,
                "ingestion_timestamp": _generate_timestamp_string(
                    rng, event_time + timedelta(seconds=rng.uniform(-2, 9))
                ),
                "heart_rate": (
                    0
                    if no_heart_rate
                    else _maybe_replace(
                        rng, 165 if is_fatigued else 130, [None, 0, 131, 140], 0.15
                    )
                ),
                "cadence": (
                    None
                    if no_cadence
                    else _maybe_replace(rng, 156, [None, 0, 104, 150, 165], 0.2)
                ),
                "distance": _maybe_replace(rng, step * 50.0, [None, 0.0, -1.0, 9000.0]),
            }
            yield point
            if rng.random() < 0.05:
                yield {
                    **point,
                    "received_at": rng.choice([point["received_at"], _LAST_ARRIVAL]),
                }
    hot_key_point = {
        **point,
        "session_id": HOT_SESSION,
        "timestamp": "2025-04-01T00:00:20Z",
        "heart_rate": 170,
        "latitude": 37.5,
    }
    for _ in range(900):
        yield {
            **hot_key_point,
            "longitude": 0.0,
            "received_at": _START_TIMES[3] + timedelta(seconds=20),
        }


def _generate_readings(
    rng: random.Random, points: list[dict], kind: str
) -> Iterator[dict]:
    for point in rng.sample(points, 70):
        event_time = point["received_at"] - timedelta(
            seconds=rng.choice([0, 0, 1, 3599, 3600])
        )
        for _ in range(rng.choice([1, 2])):
            reading = {
                "received_at": point["received_at"]
                + timedelta(seconds=rng.choice([0, 0, -5, 90])),
                "session_id": _maybe_replace(
                    rng, point["session_id"], [None, "no points"]
                ),
            }
            if kind == "weather":
                reading["timestamp"] = _generate_timestamp_string(rng, event_time)
                reading["temperature"] = rng.choice([None, -0.1, 5.0, 20.0, 31.5])
                reading["humidity"] = rng.choice([None, 0.0, 50.0, 88.0])
            else:
                reading |= {
                    "time": _generate_timestamp_string(rng, event_time),
                    "aqi": rng.choice([None, -1, 19, 20, 50, 140]),
                }
            yield reading


def _generate_body(rng: random.Random, fields: dict) -> str | None:
    payload = {
        name: _maybe_replace(rng, value, EDGE_CASE_VALUES, 0.04)
        for name, value in fields.items()
        if name != "received_at"
    }
    extra_fields = [
        {"Heart_Rate": 1},
        {"device": {"session_id": "inner", "hr": 9}},
        {"note": 'a "b" \\ ,}'},
        {"": []},
    ]
    return _maybe_replace(
        rng,
        json.dumps(payload | _maybe_replace(rng, {}, extra_fields, 0.2)),
        MALFORMED_BODIES,
        0.08,
    )


def _generate_wire_events(
    rng: random.Random, points: list[dict], weather: list[dict], air: list[dict]
) -> Iterator[dict]:
    aliases = {
        "latitude": "lat",
        "timestamp": "time",
        "heart_rate": "hr",
        "temperature": "temp",
        "humidity": "hum",
    }
    for stream_type, rows in (
        ("run", points[:500]),
        ("weather", weather),
        ("airquality", air),
    ):
        for row in rows:
            renamed = {aliases.get(name, name): value for name, value in row.items()}
            fields = rng.choice([row, renamed, renamed, row | renamed])
            event_type = _maybe_replace(
                rng, stream_type, [None, "Run", "weather ", "ride"]
            )
            yield {
                "received_at": row["received_at"],
                "body": _generate_body(rng, {"stream_type": event_type, **fields}),
            }
    yield {
        "received_at": _LAST_ARRIVAL,
        "body": '{"stream_type":"run","lap":1,"lap":"two","x":{"a":1,"a":2}}',
    }


def _generate_messages(
    rng: random.Random, points: list[dict], weather: list[dict], air: list[dict]
) -> Iterator[dict]:
    for topic, rows in (
        ("running-live-data", points),
        ("weatherdata", weather),
        ("airquality", air),
    ):
        for row in rows:
            body = _generate_body(rng, row)
            yield {
                "received_at": row["received_at"],
                "topic": _maybe_replace(rng, topic, ["elsewhere", "weatherdata"], 0.01),
                "value": _maybe_replace(
                    rng,
                    None if body is None else body.encode(),
                    [b'{"session_id":"\xff"}'],
                    0.01,
                ),
            }


def _generate_training_rows(rng: random.Random) -> Iterator[dict]:
    for _ in range(600):
        int_features = {"cadence": rng.randint(140, 190), "aqi": rng.randint(5, 120)}
        float_features = {
            name: rng.uniform(0, 100)
            for name in ("elevation", "distance", "temperature", "humidity")
        }
        heart_rate = round(
            0.6 * int_features["cadence"]
            + 0.1 * int_features["aqi"]
            + 0.2 * sum(float_features.values())
            + rng.gauss(0, 2)
        )
        yield {
            **{
                name: _maybe_replace(rng, value, [None], 0.02)
                for name, value in (int_features | {"heart_rate": heart_rate}).items()
            },
            **{
                name: _maybe_replace(rng, value, [None, float("nan"), float("-inf")])
                for name, value in float_features.items()
            },
        }


def _generate_channel(rng: random.Random, values: list) -> dict | None:
    values = [_maybe_replace(rng, value, [None]) for value in values]
    edge_cases = [
        None,
        {"data": None},
        {"data": []},
        {"data": values[:2]},
        {"data": values * 2},
        {"data": [None, None]},
    ]
    return _maybe_replace(rng, {"data": values}, edge_cases, 0.12)


def _generate_activities(rng: random.Random) -> tuple[list[dict], ...]:
    headers = []
    channels = []
    weather_days = []
    air_days = []
    for activity_id in range(160):
        start = rng.choice(_START_TIMES) + timedelta(
            days=rng.choice([0, 0, 7, 21, 28]), seconds=rng.choice([0, 0.5])
        )
        for fetched_at in rng.sample(_START_TIMES, rng.choice([0, 1, 1, 1, 2, 3])):
            header = {
                "id": activity_id,
                "athlete_id": rng.choice([1, 1, 1, 2, 3]),
                "fetched_at": fetched_at + timedelta(microseconds=activity_id),
                "name": rng.choice([None, "", "two\nlines", "è"]),
                "distance": rng.choice([None, 0.0, 5005.0, 1005.0, 12344.9]),
                "start_date": _generate_timestamp_string(rng, start),
            }
            headers += [header] * rng.choice([1, 1, 2])
        if rng.random() < 0.8:
            times = [
                _maybe_replace(rng, 30 * step, [0, -4000, 90_000], 0.1)
                for step in range(rng.choice([1, 5, 14]))
            ]
            origin = rng.choice(
                [(37.51, 15.01)] * 5
                + [(38.0, 15.4), (-16.2, -179.8), (89.8, 170.0), (38.41, 14.0)]
            )
            coords = [
                [
                    origin[0] + rng.randint(0, 3) / 1e4,
                    origin[1] + rng.randint(0, 3) / 1e4,
                ]
                for _ in times
            ]
            edge_case_coords = [[], [1.0], [1.0, 2.0, 3.0], [None, 1.0], [0.0, 0.0]]
            samples = {
                "time": times,
                "latlng": [
                    _maybe_replace(rng, coord, edge_case_coords) for coord in coords
                ],
                "altitude": [rng.uniform(-5, 99) for _ in times],
                "heartrate": [rng.randint(100, 180) for _ in times],
                "cadence": [rng.randint(140, 180) for _ in times],
                "distance": [float(seconds) for seconds in times],
            }
            channels.append(
                {
                    "activity_id": activity_id,
                    **{
                        name: _generate_channel(rng, values)
                        for name, values in samples.items()
                    },
                }
            )
        for daily_rows, metric_names in (
            (weather_days, ["temperature_2m", "relative_humidity_2m"]),
            (air_days, ["european_aqi"]),
        ):
            for day_offset in rng.sample([0, 1], rng.choice([0, 1, 2, 2])):
                hourly_channels = {
                    name: _generate_channel(
                        rng, [rng.uniform(-9, 90) for _ in range(24)]
                    )
                    for name in metric_names
                }
                hourly = _maybe_replace(
                    rng,
                    {
                        name: channel and channel["data"]
                        for name, channel in hourly_channels.items()
                    },
                    [None],
                )
                row = {
                    "activity_id": activity_id,
                    "date": start.date() + timedelta(days=day_offset),
                    "hourly": hourly,
                }
                daily_rows += [row] * rng.choice([1, 1, 2])
    return headers, channels, weather_days, air_days
