"""CSV readers, and CSV and JSON options that round-trip values losslessly."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    forall,
    from_csv,
    inline,
    lit,
    max_by,
    regexp_extract_all,
    split,
    transform,
    when,
)

from txlake.errors import MalformedFileError, SchemaError
from txlake.functions.csv_text import parse_field_value
from txlake.functions.text import WHITESPACE, strip
from txlake.sources.csv_records import (
    FIELD_PATTERN,
    OPEN_QUOTED_FIELD_PATTERN,
    assemble_records,
    validate_and_count_rows,
)

# Spark's default timestamp format truncates to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# RFC 4180: a quote is escaped by doubling it, no other character is special, and padding is part of the value.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# By default a quoted empty field is also read as null. A sentinel that can't occur in the data keeps the two distinct.
_NULL_SENTINEL = "\uffff\x01null\x01\uffff"

WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}
READ_OPTIONS = {
    "csv": {
        **WRITE_OPTIONS["csv"],
        "nullValue": _NULL_SENTINEL,
        "multiLine": "true",
        "mode": "FAILFAST",
    },
    "json": {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
    "parquet": {},
}


@contextmanager
def _translate_path_not_found(path: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No CSV file at {path}") from error
        raise


def _clean_column_names(df: DataFrame, path: str, required: Sequence[str]) -> DataFrame:
    df = rename_columns(df, lambda name: name.strip(WHITESPACE))
    missing_columns = [column for column in required if column not in df.columns]
    if missing_columns:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df


def _has_field_count(
    text: Column, num_fields: int, field_pattern: str = FIELD_PATTERN
) -> Column:
    return text.rlike(
        rf"\A{field_pattern}(?:,{field_pattern}){{{num_fields - 1}}}+\r*+\z"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with a header row, loading all columns as strings and trimming whitespace from their names.

    Strings keep invalid values countable and preserve leading zeros. The read fails on mismatched headers and on
    records with too few or too many fields. Use ``count_csv_lines`` to detect unclosed quotes.
    By default lines may end in any mix of CR and LF. Pass ``line_end="\\n"`` if quoted values contain carriage
    returns, and use ``read_multi_line_csv`` if they contain line feeds.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=_NULL_SENTINEL, enforceSchema=False
    )
    with _translate_path_not_found(path):
        # Disable column pruning, or the parser won't validate each record's field count.
        df = reader.option("columnPruning", False).csv(
            path, lineSep=line_end, mode="FAILFAST"
        )
    return _clean_column_names(df, path, required)


def count_csv_lines(
    spark: SparkSession, path: str, num_fields: int, line_end: str | None = None
) -> int:
    """Count the data lines of CSV files with one record per line, using a splittable text scan, not the CSV parser.

    Raises ``MalformedFileError``, naming a file, if a line has an unclosed quote or doesn't have ``num_fields`` fields.
    """
    non_blank_df = spark.read.text(path, lineSep=line_end).where(
        col("value").rlike("[^ ]")
    )
    aggregations = F.count("*").alias("lines"), count_if(
        ~_has_field_count(col("value"), num_fields)
    ).alias("bad")
    file_counts_df = non_blank_df.groupBy(col("_metadata.file_path").alias("file")).agg(
        *aggregations
    )
    line_count, malformed_count, worst_file = file_counts_df.agg(
        F.sum(col("lines") - 1), F.sum("bad"), max_by("file", "bad")
    ).first()
    if malformed_count:
        raise MalformedFileError(
            f"{malformed_count} lines don't hold {num_fields} whole fields, most of them in {worst_file}. "
            "If quoted values hold line breaks, read the files as multi-line."
        )
    return line_count or 0


def _parse_headers(headers_df: DataFrame) -> tuple[list[str], int]:
    """Return the column names and the number of files. Raises ``SchemaError`` if the headers differ."""
    fields = regexp_extract_all(concat("text", lit(",")), lit(f"({FIELD_PATTERN}),"), 1)
    column_names = transform(
        fields, lambda field: strip(coalesce(parse_field_value(field), lit("")))
    )
    distinct_headers = (
        headers_df.select(column_names.alias("names"), "file")
        .groupBy("names")
        .agg(F.count("*"), F.min("file"))
        .take(2)
    )
    if len(distinct_headers) > 1:
        raise SchemaError(
            f"The headers of {distinct_headers[0][2]} and {distinct_headers[1][2]} disagree"
        )
    return distinct_headers[0][:2] if distinct_headers else ([], 0)


def read_multi_line_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    trust_quotes: bool = False,
) -> tuple[DataFrame, int]:
    """Like ``read_csv``, but for files whose quoted values contain line feeds. Each file is split across tasks.

    Returns the DataFrame and a record count computed without the CSV parser. ``MalformedFileError`` reports the
    first line with a stray quote or the wrong number of fields. Two stray quotes can also pair up and look like one
    long value, so a multi-line record is rejected if each of its lines would be a complete record on its own. Set
    ``trust_quotes`` to skip this check when the producer is known to quote correctly.
    """
    with _translate_path_not_found(path):
        records_df = assemble_records(spark.read.text(path, lineSep="\n"))
    (column_names, file_count), text = _parse_headers(
        records_df.where("is_header")
    ), col("text")
    if not file_count:
        raise SchemaError(f"{path} has no header")

    def is_blank_or_complete_record(line: Column) -> Column:
        return ~line.rlike(r"[^ \r]") | _has_field_count(
            line,
            len(column_names),
            rf'(?>{OPEN_QUOTED_FIELD_PATTERN}"(?=,|\r*+\z)|[^,]*+)',
        )

    error_message = when(
        ~_has_field_count(text, len(column_names)),
        f"the record doesn't hold {len(column_names)} fields",
    )
    if not trust_quotes and len(column_names) > 1:
        has_merged_records = text.contains("\n") & forall(
            split(text, "\n"), is_blank_or_complete_record
        )
        error_message = error_message.when(
            has_merged_records,
            "a quoted value swallows lines that are whole records, so quotes are astray",
        )
    record_count = validate_and_count_rows(records_df, error_message) - file_count

    schema = ", ".join(f"_{index} string" for index in range(len(column_names)))
    options = {
        **_CSV_OPTIONS,
        "nullValue": _NULL_SENTINEL,
        "multiLine": "true",
        "mode": "FAILFAST",
    }
    parsed_df = records_df.where(~col("is_header")).select(
        inline(array(from_csv(text, schema, options)))
    )
    return (
        _clean_column_names(parsed_df.toDF(*column_names), path, required),
        record_count,
    )


def rename_columns(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column with ``rename_fn``. Raises ``SchemaError`` if this produces duplicate names."""
    new_names = [rename_fn(column) for column in df.columns]
    duplicates = sorted(name for name, count in Counter(new_names).items() if count > 1)
    if duplicates:
        raise SchemaError(f"Several columns would be named {', '.join(duplicates)}")
    return df.toDF(*new_names)


def snake_case(name: str) -> str:
    """Convert a name to snake case: ``Customer ID`` and ``customerId`` both become ``customer_id``."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    return re.sub(r"[\W_]+", "_", words).strip("_").lower()
