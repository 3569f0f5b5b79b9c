"""Date and time expressions. All use ``timestamp_ntz``, so the session time zone never affects the result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    convert_timezone,
    expr,
    hour,
    length,
    lit,
    replace,
    rlike,
    struct,
    substring,
    substring_index,
    to_date,
    trunc,
    when,
)

from txlake.functions.text import strip

# Accepted formats. The patterns validate the syntax; the subsequent cast rejects invalid dates and times.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_YEAR_FIRST_DATE_PATTERN = rf"{_YEAR_PATTERN}([-/])\d\d?\1\d\d?"
_TIME_PATTERN = r"[T ]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR_FIRST_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"
_YEAR_FIRST_ZULU_PATTERN = rf"\A{_YEAR_FIRST_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)?\z"
_COMPACT_DATE_PATTERN = rf"\A{_YEAR_PATTERN}\d{{4}}\z"
_DAY_FIRST_PATTERN = rf"\A\d\d([-/])\d\d\1{_YEAR_PATTERN}\z"
_OFFSET_TIMESTAMP_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:Z|[-+](?:[01]\d|2[0-3])(?::[0-5]\d)?)\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-M-d`` or ``yyyy/M/d`` with an optional time of day. Return null for anything else.

    The formats are fixed rather than inferred from the data, so the result doesn't depend on row order.
    """
    normalized = replace(text, lit("/"), lit("-"))
    return when(
        rlike(text, lit(_YEAR_FIRST_PATTERN)), normalized.try_cast("timestamp_ntz")
    )


def parse_date(text: Column | str) -> Column:
    """Return the date part of ``parse_timestamp``."""
    return parse_timestamp(text).cast("date")


def year_first_text(text: Column | str) -> Column:
    """Normalize a whitespace-padded, compact, day-first or ``Z``-suffixed date string for ``parse_timestamp``.

    The date and time values are unchanged. Unrecognized formats return null; month-first is never tried.
    """
    text = strip(text)

    def to_iso_date(year: int, month: int, day: int) -> Column:
        return concat_ws(
            "-", text.substr(year, 4), text.substr(month, 2), text.substr(day, 2)
        )

    return (
        when(
            text.rlike(_YEAR_FIRST_ZULU_PATTERN),
            replace(substring_index(text, "Z", 1), lit("/"), lit("-")),
        )
        .when(text.rlike(_COMPACT_DATE_PATTERN), to_iso_date(year=1, month=5, day=7))
        .when(text.rlike(_DAY_FIRST_PATTERN), to_iso_date(year=7, month=4, day=1))
    )


def repair_date(text: Column | str) -> Column:
    """Parse a date in any supported format into a struct of ``date`` and the detected ``format``.

    The format is year_first, compact, day_first, missing or unreadable.
    """
    parsed_date = year_first_text(text).try_cast("timestamp_ntz").cast("date")
    text = strip(text)
    # For a successfully parsed string, the position of the first separator identifies the format.
    detected_format = (
        when(parsed_date.isNull(), when(text != "", "unreadable").otherwise("missing"))
        .when(text.substr(3, 1).isin("-", "/"), "day_first")
        .when(text.substr(5, 1).isin("-", "/"), "year_first")
        .otherwise("compact")
    )
    return struct(parsed_date.alias("date"), detected_format.alias("format"))


def offset_text_to_utc(text: Column | str) -> Column:
    """Convert ``yyyy-MM-dd HH:mm:ss`` followed by ``Z`` or an offset to UTC. Return null for anything else."""
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    sign = when(substring(text, 20, 1) == "-", -1).otherwise(1)
    # Don't cast missing offset parts: a failed ``try_cast`` throws internally, costing 10x the whole conversion.
    hours, minutes = (
        when(length(text) > pos, substring(text, pos, 2).try_cast("int")).otherwise(0)
        for pos in (21, 24)
    )
    offset = expr("INTERVAL 1 MINUTE") * (sign * (hours * 60 + minutes))
    return when(rlike(text, lit(_OFFSET_TIMESTAMP_PATTERN)), local_time - offset)


def local_time_to_utc(local_time: Column, time_zone: str) -> Column:
    """Convert a local time to UTC. Ambiguous or skipped times use the offset from before the DST transition."""
    return convert_timezone(lit(time_zone), lit("UTC"), local_time)


def classify_local_time(local_time: Column, time_zone: str) -> Column:
    """Return ``ambiguous`` for a time in a DST overlap, ``skipped`` for one in a DST gap, otherwise ``ok``."""

    def to_local_time(utc: Column) -> Column:
        return convert_timezone(lit("UTC"), lit(time_zone), utc)

    utc_time = local_time_to_utc(local_time, time_zone)
    next_day_utc = utc_time + expr("INTERVAL 1 DAY")
    utc_with_next_offset = local_time - (to_local_time(next_day_utc) - next_day_utc)
    return (
        when(to_local_time(utc_time) != local_time, "skipped")
        .when(
            (utc_with_next_offset != utc_time)
            & (to_local_time(utc_with_next_offset) == local_time),
            "ambiguous",
        )
        .otherwise("ok")
    )


def month_start(time: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(time), "month")


def month_index(date_col: Column | str) -> Column:
    """Return ``year * 12 + month``, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def hour_start(time: Column | str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which would apply the session time zone and its DST rules."""
    return to_date(time).cast("timestamp_ntz") + expr("INTERVAL 1 HOUR") * hour(time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def timestamp_ntz_literal(time: object) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive Python ``datetime`` or its ISO string."""
    return lit(str(time)).cast("timestamp_ntz")
