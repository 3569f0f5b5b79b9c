"""Parse CSV content stored in a string column.

``from_csv`` needs one schema for all rows and silently repairs bad quoting. Each incoming file has its
own header, and malformed lines must be detected, so these expressions implement RFC 4180 directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    when,
)

# Matches a field and its trailing comma: either quoted, with inner quotes doubled, or unquoted.
# Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",\r]*+),'


def split_lines(content: Column | str) -> Column:
    """Split file content into non-empty lines, removing trailing carriage returns."""
    return array_remove(split(content, r"\r*+(?:\n|\z)"), "")


def extract_first_line(content: Column | str) -> Column:
    """Return the first line of ``split_lines`` without splitting the whole file, or null if there is none."""
    line = regexp_extract(content, r"\A(?:\r*+\n)*+([^\n]*+)", 1)
    return nullif(rtrim(line, lit("\r")), lit(""))


def fields(line: Column | str) -> Column:
    """Split a line into raw fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    return when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        regexp_extract_all(terminated_line, lit(_FIELD_PATTERN), 1),
    )


def parse_field_value(field: Column) -> Column:
    """Unquote and unescape a raw field from ``fields``. An empty field is null unless it is quoted."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
