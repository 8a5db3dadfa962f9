"""Tests that fields not normalized by routing pass through to the target topic unchanged."""

import json

import pyarrow.parquet as pq
import pytest

from stridelake.plans.events import routed_other_fields
from tests.comparing import collect_records

TOPICS = {"weather": "weatherdata", "airquality": "airquality"}
NORMALIZED_FIELDS = {
    "run": "lat lon ele time hr cad dist latitude longitude elevation timestamp heart_rate cadence distance".split(),
    "weather": "time temp hum timestamp temperature humidity".split(),
    "airquality": ["aqi"],
}
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
}
JSON_TYPES |= {list: "array", dict: "object"}


def parse_body_fields(body: str | None) -> dict:
    try:
        fields = json.loads(body or "", parse_constant=int)
    except ValueError:
        return {}
    return fields if isinstance(fields, dict) else {}


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder", "empty_folder"])
def test_passthrough_fields_match_raw_events(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = {}
    for event in pq.read_table(f"{folder}/wire_events.parquet").to_pylist():
        fields = parse_body_fields(event["body"])
        stream_type = str(fields.get("stream_type"))
        topic = TOPICS.get(stream_type, "running-live-data")
        for name in fields.keys() - set(NORMALIZED_FIELDS.get(stream_type, ())):
            expected[event["event_id"], name] = (
                topic,
                JSON_TYPES[type(fields[name])],
                fields[name],
            )

    rows = collect_records(routed_other_fields(spark, folder))
    actual = {}
    for event_id, topic, name, json_type, text, number, nested in (
        row.values() for row in rows
    ):
        assert sum(value is not None for value in (text, number, nested)) == (
            json_type != "null"
        )
        scalars_by_type = {"string": text, "number": number, "null": None}
        value = (
            scalars_by_type[json_type]
            if json_type in scalars_by_type
            else json.loads(text or nested)
        )
        actual[event_id, name] = topic, json_type, value
    assert actual == expected and len(rows) == len(actual)
