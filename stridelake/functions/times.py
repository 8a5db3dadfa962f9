"""Parse, format and bucket timestamps in UTC, regardless of the Spark session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_ISO_8601 = r"\A\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?+(?:[+-]\d\d:\d\d|Z)?+\z"
_UTC_OFFSET = "+00:00"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC. Return null for other formats and invalid dates."""
    # Most producers send `+00:00`, but Spark resolves the equivalent `Z` much faster.
    with_zone = (
        when(
            text.endswith(_UTC_OFFSET), concat(substring_index(text, "+", 1), lit("Z"))
        )
        .when(text.endswith("Z") | substring(text, -6, 1).isin("+", "-"), text)
        .otherwise(concat(text, lit("Z")))
    )
    return when(text.rlike(_ISO_8601), with_zone.try_cast("timestamp"))


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    period_micros = lit(period_seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp for a period index from `period_number`."""
    return timestamp_seconds(period_index * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    return period_start(unix_date(date).cast("long"), DAY_SECONDS)


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(period_number(timestamp, HOUR_SECONDS), lit(24)).cast("int")


def time_range_prefilter(text: Column, start: Column, end: Column) -> Column:
    """Match a superset of the timestamp strings from `start` to `end` without parsing, allowing predicate pushdown."""
    # UTC offsets are always under 24 hours, so one day of padding is enough.
    first_day = date_sub(utc_date(start), 1)
    last_day = date_add(utc_date(end), 1)
    return text.between(
        first_day.cast("string"), concat(last_day.cast("string"), lit("T24"))
    )


def format_iso_timestamp(
    timestamp: Column | str, digits: int = 0, zone: str = _UTC_OFFSET
) -> Column:
    """Format a timestamp as ISO-8601 in UTC, truncating fractional seconds to `digits` places."""
    timestamp_ntz = timestamp_add(
        "SECOND", period_number(timestamp, 1), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    parts = [replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))]
    if digits:
        fraction = lpad(
            pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
        )
        parts += [lit("."), substring(fraction, 1, digits)]
    return concat(*parts, lit(zone))
