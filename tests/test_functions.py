"""Boundary-value tests for column functions. The malformed timestamps and JSON bodies are synthetic."""

import math
from collections.abc import Callable, Iterable
from datetime import date, datetime

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from stridelake import rules
from stridelake.functions import geo, json_text, measures, times
from tests.building import make_df
from tests.comparing import collect_records


def apply_to_values(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: str,
    values: Iterable,
) -> list:
    df = make_df(spark, f"value {data_type}", zip(values)).select(
        function(col("value")).alias("result")
    )
    return [row["result"] for row in collect_records(df)]


def assert_maps(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: str,
    expected: dict,
) -> None:
    assert (
        dict(
            zip(
                expected,
                apply_to_values(spark, function, data_type, expected),
                strict=True,
            )
        )
        == expected
    )


def test_parse_instant_returns_utc_regardless_of_session_timezone(strained):
    expected = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.25+00:00": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        "2025-03-09T02:30:00.000001-03:30": datetime(2025, 3, 9, 6, 0, 0, 1),
        "2024-03-01T00:10:00+02:00": datetime(2024, 2, 29, 22, 10),
    }
    assert_maps(strained, times.parse_instant, "string", expected)


def test_parse_instant_returns_null_for_invalid_timestamps(spark):
    invalid = [
        None,
        "",
        "now",
        "2025-03-01",
        "2025-03-01 10:00:00",
        "2025-02-29T10:00:00Z",
        "2025-03-01T24:00:00Z",
    ]
    invalid += [
        "2025-03-01T10:00:00.1234567Z",
        "2025-03-01T10:00:00+02:00+00:00",
        "2025-03-01T10:00:00Z\n",
    ]
    assert_maps(spark, times.parse_instant, "string", dict.fromkeys(invalid))


def test_format_iso_timestamp_uses_utc_and_truncates_fractional_seconds(strained):
    expected = {
        "2025-03-09T02:30:00.9999Z": "2025-03-09T02:30:00.999Z",
        "1969-12-31T23:59:59.05Z": "1969-12-31T23:59:59.050Z",
        None: None,
    }
    assert_maps(
        strained,
        lambda text: times.format_iso_timestamp(times.parse_instant(text), 3, "Z"),
        "string",
        expected,
    )


def test_utc_date_rounds_down_before_epoch(strained):
    expected = {
        "1969-12-31T23:59:59.999999Z": date(1969, 12, 31),
        "1970-01-01T00:00:00Z": date(1970, 1, 1),
    }
    assert_maps(
        strained,
        lambda text: times.utc_date(times.parse_instant(text)),
        "string",
        expected,
    )


def test_time_range_prefilter_allows_any_utc_offset(spark):
    def make_prefilter(instant: str) -> Callable[[Column], Column]:
        bound = times.parse_instant(lit(instant))
        return lambda text: times.time_range_prefilter(text, bound, bound)

    assert_maps(
        spark,
        make_prefilter("2025-03-01T00:00:00"),
        "string",
        {"2025-02-28T06:00:00-18:00": True, "2025-02-27": False},
    )
    assert_maps(
        spark,
        make_prefilter("2025-03-01T23:59:59"),
        "string",
        {"2025-03-02T17:59:59+18:00": True, "2025-03-03": False},
    )


def test_efficiency_factor_is_zero_when_heart_rate_is_zero(spark):
    means = [[160.0, 128.0], [160.0, 0.0], [None, 0.0], [None, 128.0], [160.0, None]]
    factors = apply_to_values(
        spark,
        lambda pair: measures.efficiency_factor(pair[0], pair[1]),
        "array<double>",
        means,
    )
    assert factors == [1.25, 0.0, 0.0, None, None]


def test_bands_include_their_lower_bound(spark):
    expected = {
        None: None,
        139.9: "green",
        140.0: "yellow",
        164.9: "yellow",
        165.0: "red",
    }
    assert_maps(
        spark,
        lambda value: measures.band(value, rules.HEART_RATE_BANDS),
        "double",
        expected,
    )
    assert_maps(
        spark,
        measures.efficiency_band,
        "double",
        {0.799: "red", 0.7999999999999999: "amber", 1.2: "green"},
    )


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    endpoints = [
        [0.0, 179.5, 0.0, -179.5],
        [10.0, 20.0, -10.0, -160.0],
        [5.0, 5.0, 5.0, 5.0],
    ]
    distances = apply_to_values(
        spark,
        lambda x: geo.great_circle_km(x[0], x[1], x[2], x[3]),
        "array<double>",
        endpoints,
    )
    assert distances == pytest.approx([111.19508, math.pi * geo.EARTH_RADIUS_KM, 0])


def test_extract_coordinate_returns_zero_for_wrong_length_arrays(spark):
    pairs = [[37.5, 15.0], [37.5, None], [], [37.5], [1.0, 2.0, 3.0], None]
    assert apply_to_values(
        spark, lambda pair: geo.extract_coordinate(pair, 1), "array<double>", pairs
    ) == [15, None, 0, 0, 0, None]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    expected = {
        '{"hr": 150, "km": 2}': {"hr": 150, "km": 2.0},
        '{"hr": "150", "km": 2}': {"hr": None, "km": 2.0},
        '{"hr": 150.0, "km": 2}': {"hr": None, "km": 2.0},
        '{"hr": 2147483648, "km": 2}': {"hr": None, "km": 2.0},
        '{"hr": {"km": 9}, "HR": 1}': {"hr": None, "km": None},
    }
    assert_maps(
        spark,
        lambda body: json_text.parse_object(body, {"hr": "int", "km": "double"}),
        "string",
        expected,
    )


@pytest.mark.parametrize("parse", [json_text.parse_object, json_text.parse_converting])
def test_parsers_return_null_unless_body_is_a_single_valid_object(spark, parse):
    bodies = [
        None,
        "",
        "7",
        '[{"km": 1}]',
        '{"km": 1',
        '{"km": 1} x',
        '{"km": 1}{"km": 2}',
        "{'km': 1}",
        '{"km": NaN}',
    ]
    bodies += [
        '{"km": 1},"x":1',
        '{"km": 1},"whole":true} x',
        '{"km": 1},{"km": 2}',
        '{"km": 1}],"x":[1',
        '{"km": 1},',
    ]
    assert_maps(
        spark,
        lambda body: parse(body, {"km": "double"}),
        "string",
        dict.fromkeys(bodies),
    )


def test_with_parsed_object_nulls_malformed_json_without_dropping_rows(spark):
    # These bodies are synthetic, and most are intentionally malformed.
    malformed = [
        None,
        "",
        "7",
        "null",
        '[{"km": 1}]',
        '{"km": 1',
        '{"km": 1} x',
        '{"km": 1}{"km": 2}',
        '{"km": NaN}',
    ]
    malformed += [
        '{"km": 1},{"km": 2}',
        '{"km": 1},null',
        '{"km": 1},',
        '{"km": 1}]}',
        '{"km": 1}],"x":null}',
    ]
    malformed += [
        '{"km": 1}],"x":[1',
        '{"km": 1}],"x":[',
        '{"km": 1}],"body":[{"km": 2}',
        "{'km': 1}",
    ]
    expected = dict.fromkeys(malformed) | {
        ' {"hr": 150, "km": 2} ': (150, 2.0),
        '{"hr": "150", "km": 2}': (None, 2.0),
        '{"hr": 150.0, "km": 2}': (None, 2.0),
        '{"hr": {"km": 9}, "body": [{"hr": 1}]}': (None, None),
        "{}": (None, None),
    }
    bodies = spark.createDataFrame(zip(expected), "body string")
    parsed = json_text.with_parsed_object(
        bodies, "read", bodies["body"], {"hr": "int", "km": "double"}
    )
    assert [tuple(row) for row in parsed.collect()] == list(expected.items())


def test_replace_fields_changes_only_top_level_keys_and_preserves_other_text(spark):
    def make_replacer(heart_rate: int | None) -> Callable[[Column], Column]:
        return lambda body: json_text.replace_fields(
            body, ["hr"], struct(lit(heart_rate).cast("int").alias("p"))
        )

    expected = {
        ' {"hr" : "a,}" , "x": 1.50e0, "hr":2 }': '{"p":9, "x": 1.50e0}',
        r'{"note": ",\"hr\":1,", "hr": null, "a": "hr"}': r'{"p":9,"note": ",\"hr\":1,", "a": "hr"}',
        '{"hr": [1, {"a": "]"}], "in": {"a": 1, "hr": 2}, "hr": 3} ': '{"p":9, "in": {"a": 1, "hr": 2}}',
        '{"\\u0068r": 1, "HR": 2}': '{"p":9, "HR": 2}',
        '{"hr": 1}': '{"p":9}',
    }
    assert_maps(spark, make_replacer(9), "string", expected)
    assert_maps(
        spark,
        make_replacer(None),
        "string",
        {'{"hr": 1}': "{}", '{"hr": 1,"a": [2]}': '{"a": [2]}'},
    )


def test_parse_converting_distinguishes_invalid_from_missing_numbers(spark):
    bodies = [
        '{"km": 2}',
        '{"km": "-7.5e1"}',
        '{"km": null}',
        "{}",
        '{"km": "1d"}',
        '{"km": ""}',
        '{"km": true}',
    ]
    actual = apply_to_values(
        spark,
        lambda body: json_text.parse_converting(body, {"km": "double"})["km"],
        "string",
        bodies,
    )
    assert actual[:4] == [2, -75, None, None]
    assert all(map(math.isnan, actual[4:]))


def test_string_or_integer_field_rejects_other_json_types(spark):
    def extract_id(body: Column) -> Column:
        return json_text.string_or_integer_field(
            json_text.parse_object(body, {"id": "string"})["id"], body, "id"
        )

    expected = {
        '{"id": "true"}': "true",
        '{"id": "1.5"}': "1.5",
        '{"id": "[a"}': "[a",
        '{"id": -17}': "-17",
    }
    assert_maps(
        spark,
        extract_id,
        "string",
        expected | dict.fromkeys(['{"id": true}', '{"id": 1.5}', '{"id": [1]}']),
    )


def test_layouts_match_only_when_field_names_types_and_tag_match(spark):
    matching = ['{"t": "run", "hr": 150}', '{"hr": 90, "t": "run"}']
    distinct = [
        '{"t": "air", "hr": 150}',
        '{"t": "run", "hr": "150"}',
        '{"t": "run", "HR": 150}',
    ]
    distinct += [
        '{"t": "run", "hr": 150}}',
        '{"t": "run", "hr": 150, "hr": null}',
        r'{"t": "run", "\ud83c": 1}',
        None,
    ]
    layouts = apply_to_values(
        spark,
        lambda body: to_json(json_text.layout(body, "t")),
        "string",
        matching + distinct,
    )
    assert layouts[0] == layouts[1]
    assert len(set(layouts)) == 1 + len(distinct)
