"""Strict JSON parsing. An invalid value affects only its field, and a malformed body affects only its row."""

import re
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    element_at,
    explode_outer,
    from_json,
    get,
    get_json_object,
    instr,
    left,
    length,
    lit,
    map_keys,
    map_values,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from stridelake.functions.values import evaluate_once, let
from stridelake.schemas import Fields, to_ddl

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_NOT_TEXT_OR_INTEGER = r"\A(?:[\[{]|true\z|false\z|-?\d++[.eE])"
_DECIMAL = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_STRING_MARKER = "s"
# Randomly generated so that producers cannot predict the field name.
_SENTINEL_KEY = f"z{uuid.uuid4().hex[:11]}"


def parse_object(body: Column, fields: Fields) -> Column:
    """Parse the given top-level fields into a struct. Return null unless `body` is one complete JSON object.

    A numeric field with a mismatched type becomes null. A string field accepts any value as JSON text.
    """
    return _parse_complete_object(body, fields)


def with_parsed_object(
    df: DataFrame, col_name: str, body: Column, fields: Fields
) -> DataFrame:
    """Add the equivalent of `parse_object` as column `col_name`, parsed once even if several filters reference it.

    Use this variant to parse every message in a topic. It avoids lambdas, which Spark runs in interpreted mode, and
    uses a map envelope, which parses faster than a struct. The sentinel is the second key only if the body does not
    break out of its enclosing array.
    """
    envelope = concat(lit('{"body":['), body, lit(f'],"{_SENTINEL_KEY}":null}}'))
    parsed = from_json(
        envelope, f"map<string, array<struct<{to_ddl(fields)}>>>", _OPTIONS
    )
    values = try_element_at(col_name, lit("body"))
    is_complete = (get(map_keys(col_name), 1) == _SENTINEL_KEY) & (size(values) == 1)
    return df.withColumn(col_name, evaluate_once(parsed)).withColumn(
        col_name, explode_outer(when(is_complete, values))
    )


def parse_converting(body: Column, fields: Fields) -> Column:
    """Parse string and double fields like `parse_object`, also coercing decimal strings in numeric fields.

    Any other non-numeric value in a numeric field becomes NaN, to distinguish invalid values from missing ones.
    """

    def parse_number(text: Column) -> Column:
        return when(text.rlike(_DECIMAL), text.cast("double")).when(
            text.isNotNull(), float("nan")
        )

    def cast_fields(raw: Column) -> Column:
        values = {
            name: raw[name] if dtype == "string" else parse_number(raw[name])
            for name, dtype in fields.items()
        }
        return when(
            raw.isNotNull(),
            struct(*(value.alias(name) for name, value in values.items())),
        )

    # Parsing numbers as strings takes twice as long, so fall back to it only for bodies with a type mismatch.
    well_typed = _parse_complete_object(body, fields, flawless=True)
    return coalesce(
        well_typed,
        let(parse_object(body, dict.fromkeys(fields, "string")), cast_fields),
    )


def string_or_integer_field(value: Column, body: Column, name: str) -> Column:
    """Return a string field from `parse_object` if its JSON value was a string or an integer, otherwise null.

    The body is reparsed only when the value's original type is ambiguous.
    """
    marked_value = get_json_object(
        _mark_string_literals(body), f"$.{_STRING_MARKER}{name}"
    )
    return when(
        value.rlike(_NOT_TEXT_OR_INTEGER),
        when(marked_value.startswith(_STRING_MARKER), value),
    ).otherwise(value)


def layout(body: Column, tag: str) -> Column:
    """Return a schema signature struct. Two bodies share it only if field names, types and the `tag` value match."""

    def build_signature(parsed: Column) -> Column:
        is_complete = try_variant_get(
            parsed, f"$.{_SENTINEL_KEY}[1].{_SENTINEL_KEY}", "string"
        ).isNotNull()
        value = when(
            is_complete, try_variant_get(parsed, f"$.{_SENTINEL_KEY}[0]", "variant")
        )
        schema = coalesce(schema_of_variant(value), _wrap_in_envelope(body))
        return struct(
            schema.alias("types"),
            try_variant_get(value, f"$.{tag}", "string").alias("tag"),
        )

    # A variant cannot hold duplicate keys or keys with unpaired surrogates. Such bodies use raw text as the signature.
    may_contain_surrogate = body.contains(r"\ud") | body.contains(r"\uD")
    return let(
        when(~may_contain_surrogate, try_parse_json(_wrap_in_envelope(body))),
        build_signature,
    )


def top_level_fields(body: Column) -> Column:
    """Return each top-level field's `field_name`, `json_type` and value, or null unless `body` is one complete object.

    The value is in `text_value` for strings and booleans, `number_value` for numbers, and `json_value` for
    arrays and objects. For duplicate keys, the last value is used.
    """

    def reverse_entries(fields: Column) -> Column:
        return struct(
            reverse(map_keys(fields)).alias("names"),
            reverse(map_values(fields)).alias("values"),
        )

    def describe_fields(fields: Column) -> Column:
        def describe_field(name: Column) -> Column:
            value = element_at(
                fields["values"], array_position(fields["names"], name).cast("int")
            )
            field_name = substr(name, lit(len(_STRING_MARKER) + 1))
            return let(
                value,
                lambda marked: struct(
                    field_name.alias("field_name"), *_typed_value_columns(marked)
                ),
            )

        return transform(array_distinct(fields["names"]), describe_field)

    return let(
        let(_parse_complete_object(_mark_string_literals(body)), reverse_entries),
        describe_fields,
    )


def replace_fields(body: Column, names: Collection[str], replacement: Column) -> Column:
    """Replace the named fields of a valid, non-empty JSON object with the fields of the `replacement` struct.

    Only top-level fields are removed. The rest are preserved verbatim, which parsing and reserialising cannot guarantee.
    """

    def drop_fields(fields_text: Column) -> Column:
        # Quotes inside strings are escaped, so in a flat object this pattern can only match an actual field.
        pattern = rf',\s*+"(?:{"|".join(map(re.escape, names))})"\s*+:\s*+(?:{_STRING_LITERAL})?+[^,}}]*+'
        needs_slow_path = (
            fields_text.contains("{")
            | fields_text.contains("[")
            | fields_text.contains(r"\u00")
        )
        return when(
            needs_slow_path, _remove_top_level_fields(fields_text, names)
        ).otherwise(regexp_replace(fields_text, pattern, ""))

    def merge_fields(new_json: Column, other_fields: Column) -> Column:
        other_json = concat(lit("{"), regexp_replace(other_fields, r"\A,", ""))
        return when(new_json == "{}", other_json).otherwise(
            concat(left(new_json, length(new_json) - 1), other_fields)
        )

    # Replace the opening brace with a comma so that every field starts with the same delimiter.
    remaining_fields = let(
        concat(lit(","), substr(body, instr(body, "{") + 1)), drop_fields
    )
    return let(
        array(to_json(replacement), remaining_fields),
        lambda parts: merge_fields(parts[0], parts[1]),
    )


def _remove_top_level_fields(fields_text: Column, names: Collection[str]) -> Column:
    """Remove the named top-level fields by scanning comma-delimited segments and tracking the nesting depth."""

    def scan_segment(acc: Column, segment: Column) -> Column:
        name = get_json_object(regexp_extract(segment, _STRING_LITERAL, 0), "$")
        should_skip = when(acc["depth"] == 0, name.isin(*names)).otherwise(acc["skips"])
        without_strings = regexp_replace(segment, _STRING_LITERAL, "")
        depth = (
            acc["depth"]
            + regexp_count(without_strings, lit(r"[\[{]"))
            - regexp_count(without_strings, lit(r"[\]}]"))
        )
        text = when(should_skip, acc["text"]).otherwise(concat(acc["text"], segment))
        return struct(
            text.alias("text"), depth.alias("depth"), should_skip.alias("skips")
        )

    without_closing_brace = regexp_replace(fields_text, r"\}\s*+\z", "")
    segments = regexp_extract_all(
        without_closing_brace, lit(rf',(?:{_STRING_LITERAL}|[^",]++)*+'), 0
    )
    initial = struct(lit(""), lit(0), lit(False)).cast(
        "struct<text: string, depth: int, skips: boolean>"
    )
    return concat(aggregate(segments, initial, scan_segment)["text"], lit("}"))


def _struct_type(fields: Fields) -> str:
    fields_ddl = ", ".join(
        f"`{name}`: {dtype}"
        for name, dtype in {**fields, _SENTINEL_KEY: "string"}.items()
    )
    return f"struct<{fields_ddl}>"


def _wrap_in_envelope(body: Column) -> Column:
    # Spark ignores trailing content after the first JSON value. The sentinel detects it: it is the array's second
    # element only if the body is exactly one value.
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['), body, lit(f',{{"{_SENTINEL_KEY}":"1"}}]}}')
    )


def _parse_complete_object(
    body: Column, fields: Fields | None = None, flawless: bool = False
) -> Column:
    """Parse `body` as a struct of `fields`, or as a map if no fields are given.

    Return null unless it is one complete object. With `flawless`, also return null on any type mismatch.
    """

    def unwrap(parsed: Column) -> Column:
        value = get(parsed[_SENTINEL_KEY], 0)
        is_complete = get(parsed[_SENTINEL_KEY], 1)[_SENTINEL_KEY].isNotNull()
        is_valid = is_complete & parsed["flawed"].isNull() if flawless else is_complete
        return when(
            is_valid,
            (
                let(value, lambda record: record.dropFields(_SENTINEL_KEY))
                if fields
                else value
            ),
        )

    dtype = _struct_type(fields) if fields else "map<string, string>"
    return let(
        from_json(
            _wrap_in_envelope(body),
            f"{_SENTINEL_KEY} array<{dtype}>, flawed string",
            _OPTIONS,
        ),
        unwrap,
    )


def _mark_string_literals(body: Column) -> Column:
    # `"true"` and `true` are identical when parsed as strings. Prefix every string literal to distinguish them.
    return regexp_replace(body, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')


def _typed_value_columns(marked_value: Column) -> list[Column]:
    json_type = _json_type(marked_value)
    text_value = when(
        json_type == "string", substr(marked_value, lit(len(_STRING_MARKER) + 1))
    ).when(json_type == "boolean", marked_value)
    json_value = regexp_replace(
        marked_value, f'"{_STRING_MARKER}{_STRING_LITERAL[1:]}', '"$1"'
    )
    return [
        json_type.alias("json_type"),
        text_value.alias("text_value"),
        when(json_type == "number", marked_value.try_cast("double")).alias(
            "number_value"
        ),
        when(json_type.isin("array", "object"), json_value).alias("json_value"),
    ]


def _json_type(marked_value: Column) -> Column:
    first_char = substring(marked_value, 1, 1)
    return (
        when(marked_value.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
