"""Parse and validate CSV files with per-file headers, from a drop folder or raw ``file_id`` and ``content`` rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    first,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    struct,
    substring_index,
    timestamp_add,
    transform,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from txlake.functions import csv_text
from txlake.functions.dates import parse_timestamp, timestamp_ntz_literal
from txlake.functions.money import parse_amount
from txlake.functions.text import strip
from txlake.operators.skew import HotKeys, lookup_join
from txlake.sources.alerts import write_alerts
from txlake.sources.files import file_key, is_in_files, input_file_path
from txlake.sources.parquet import replace_folder
from txlake.sources.tables import LANDING_COLUMNS, REQUIRED_LANDING_COLUMNS
from txlake.workspace import run_in_parallel, materialize

# Files larger than WHOLE_FILE_BYTES are read in splits and returned in parts of up to PART_LINES data lines.
WHOLE_FILE_BYTES = 16 << 20
PART_LINES = 2_048

_CSV_READ_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}
_SPLIT_KEY = ("path", "split")


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under a folder line by line with Spark's text source."""
    return spark.read.text(folder, lineSep="\n", **_CSV_READ_OPTIONS)


def paths_to_dataframe(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Convert a file listing to a DataFrame with a single ``path`` column."""
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


def _lines_and_splits(
    scan_df: DataFrame, paths_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty lines of a ``scan_folder`` result and a metadata row for each input split.

    The metadata holds the file's header (``content``) and the offset from line position to line number (``shift``).
    Each path in ``paths_df`` also gets a metadata row with a null split, so files without lines are represented.
    """
    line = rtrim(make_valid_utf8("value"), lit("\r"))
    split_start = col("_metadata.file_block_start")
    non_empty_df = scan_df.select(
        input_file_path().alias("path"), split_start.alias("split"), line.alias("line")
    ).where("line != ''")
    # Within a split, these IDs are consecutive and in file order.
    lines_df = materialize(
        non_empty_df.withColumn("position", monotonically_increasing_id()),
        "dropped-lines",
    )

    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"),
        F.min("position").alias("first"),
        min_by("line", "position").alias("first_line"),
    )
    file_window = Window.partitionBy("path").orderBy(asc_nulls_last("split"))
    return lines_df, splits_df.unionByName(paths_df, allowMissingColumns=True).select(
        *_SPLIT_KEY,
        (F.sum("lines").over(file_window) - col("lines") - col("first")).alias("shift"),
        first("first_line").over(file_window).alias("content"),
    )


def _with_line_numbers(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Join lines to their split metadata, add each line's ``line_number`` within its file, and drop header lines."""
    joined_df = lookup_join(
        lines_df, splits_df, _SPLIT_KEY, "inner", hot=HotKeys(_SPLIT_KEY)
    )
    return joined_df.withColumn("line_number", col("position") + col("shift")).where(
        "line_number > 0"
    )


def _split_files_into_parts(scan_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Split each file in ``files_df``, matched by ``path``, into a header-only row and parts that repeat the header."""
    lines_df, splits_df = _lines_and_splits(scan_df, files_df.select("path"))
    splits_df = materialize(splits_df.join(files_df, "path"), "dropped-headers")
    file_columns = files_df.drop("path").columns
    sorted_lines = sort_array(collect_list(struct("line_number", "line")))["line"]
    parts_df = (
        _with_line_numbers(lines_df, splits_df)
        .groupBy(*file_columns, expr(f"line_number DIV {PART_LINES}").alias("part"))
        .agg(
            concat_ws("\n", first("content"), sorted_lines).alias("content"),
            (F.min("line_number") - 1).alias("lines_before"),
        )
    )
    headers_df = splits_df.where(isnull("split")).select(*file_columns, "content")
    return headers_df.unionByName(parts_df.drop("part"), allowMissingColumns=True)


def read_folder(
    spark: SparkSession,
    folder: str,
    loaded_df: DataFrame | None = None,
    whole_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the CSV files under a folder in the ``landing_files`` format, skipping any ``file_id`` in ``loaded_df``.

    A file's ID is the hash of its path. Empty files have null ``content`` and ``landed_at``. Files larger than
    ``whole_bytes`` are read in parallel and produce multiple rows: one for the header, and one per part. Each part
    starts with the header and records the number of preceding data lines in ``lines_before``. The functions in this
    module return the same results for either representation.
    """
    scan_df = spark.read.load(folder, "binaryFile", **_CSV_READ_OPTIONS)
    modified_at_utc = timestamp_add(
        "MICROSECOND",
        unix_micros("modificationTime"),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )
    file_id = xxhash64("path").alias("file_id")
    is_large = col("_metadata.file_size") > whole_bytes
    metadata_columns = (
        file_id,
        col("_metadata.file_name").alias("file_name"),
        modified_at_utc.alias("landed_at"),
    )

    def exclude_loaded(files_df: DataFrame) -> DataFrame:
        return (
            files_df
            if loaded_df is None
            else files_df.join(loaded_df, "file_id", "left_anti")
        )

    content = regexp_replace(
        make_valid_utf8(col("content").cast("string")), "\\A\ufeff", ""
    ).alias("content")
    # Spark lists empty files but returns no rows for them.
    empty_files_df = paths_to_dataframe(
        spark, map(file_key, scan_df.inputFiles())
    ).subtract(scan_df.select(input_file_path()))
    empty_files_df = empty_files_df.select(
        file_id, substring_index("path", "/", -1).alias("file_name")
    )
    small_files_df = exclude_loaded(
        scan_df.where(~is_large)
        .select(*metadata_columns, content)
        .unionByName(empty_files_df, allowMissingColumns=True)
    )

    large_files_df = exclude_loaded(
        scan_df.where(is_large).select(
            *metadata_columns, input_file_path().alias("path")
        )
    )
    if not (large_paths := large_files_df.select("path").toArrow()["path"].to_pylist()):
        return small_files_df
    parts_df = _split_files_into_parts(
        scan_folder(spark, folder).where(is_in_files(large_paths)), large_files_df
    )
    return small_files_df.unionByName(
        materialize(parts_df, "dropped-parts"), allowMissingColumns=True
    )


def _line_offset(files_df: DataFrame) -> Column:
    """Return the line offset, which is null on exactly one row per file: its whole-file row or header-only row."""
    return (
        col("lines_before")
        if "lines_before" in files_df.columns
        else lit(None).cast("long")
    )


def _with_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's column ``names``, their drift from the expected schema, and a ``refusal`` reason if fatal."""
    header = transform(
        csv_text.fields(csv_text.extract_first_line("content")),
        lambda field: strip(coalesce(csv_text.parse_field_value(field), lit(""))),
    )
    actual_names = coalesce("names", array().cast("array<string>"))
    expected_names = lit(list(LANDING_COLUMNS))
    duplicate_names = F.filter(
        actual_names, lambda name, index: array_position(actual_names, name) <= index
    )
    schema_diff_df = files_df.withColumn("names", header).withColumns(
        {
            "missing_columns": sort_array(array_except(expected_names, actual_names)),
            "added_columns": sort_array(array_except(actual_names, expected_names)),
            "repeated_columns": sort_array(array_distinct(duplicate_names)),
        }
    )
    missing_required = array_intersect(
        "missing_columns", lit(list(REQUIRED_LANDING_COLUMNS))
    )
    rejection_reason = (
        when(isnull("names"), "no readable header")
        .when(
            size("repeated_columns") > 0,
            concat(lit("repeats "), array_join("repeated_columns", ", ")),
        )
        .when(
            size(missing_required) > 0,
            concat(lit("lacks "), array_join(missing_required, ", ")),
        )
    )
    return schema_diff_df.withColumn("refusal", rejection_reason)


def _data_lines() -> Column:
    lines = csv_text.split_lines(coalesce("content", lit("")))
    return F.slice(lines, 2, greatest(size(lines), lit(1)))


def _header_layout() -> dict[str, Column]:
    """Derive the expected field count and each landing column's position from the header ``names``."""
    positions = {
        f"_{column}_at": nullif(array_position("names", column), lit(0))
        for column in LANDING_COLUMNS
    }
    return {**positions, "_width": size("names")}


def _with_parsed_values(
    lines_df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Parse each ``line`` into the landing columns using its file's layout, setting ``problem`` if it is malformed."""
    parse_error = (
        when(isnull("line"), None)
        .when(isnull("_fields"), "broken quoting")
        .when(size("_fields") != col("_width"), "wrong number of fields")
    )
    value_columns = [
        csv_text.parse_field_value(
            try_element_at("_fields", col(f"_{column}_at").cast("int"))
        ).alias(column)
        for column in LANDING_COLUMNS
    ]
    tokenized_df = lines_df.withColumn("_fields", csv_text.fields("line"))
    return tokenized_df.select(
        *passthrough_columns,
        "line_number",
        "line",
        parse_error.alias("problem"),
        *value_columns,
    )


def _parse_lines(
    headers_df: DataFrame, passthrough_columns: list[str], every_file: bool = False
) -> DataFrame:
    """Return one row per data line, with its seven parsed values or its parse error in ``problem``.

    Rejected files produce no lines. With ``every_file``, a file without lines produces one row with a null ``line``.
    """
    layout = _header_layout()
    explode = posexplode_outer if every_file else posexplode
    data_lines = explode(when(isnull("refusal"), _data_lines())).alias("_index", "line")
    line_offset = coalesce(_line_offset(headers_df), lit(0)).alias("_before")
    lines_df = headers_df.withColumns(layout).select(
        *passthrough_columns, *layout, line_offset, data_lines
    )
    return _with_parsed_values(
        lines_df.withColumn("line_number", col("_before") + col("_index") + 1),
        passthrough_columns,
    )


def decode(scan_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Parse the files in ``paths_df`` from a ``scan_folder`` result into one table of file- and line-level results.

    Each ``path`` produces one row with a null ``line`` and any ``refusal`` reason. Accepted files also produce one row
    per data line, with its values or its ``problem``. Files of any size are read in parallel by input split: headers
    and line offsets are computed from one metadata row per split, which is then joined back to the lines.
    """
    (lines_df, splits_df), layout = (
        _lines_and_splits(scan_df, paths_df),
        _header_layout(),
    )
    headers_df = _with_headers(splits_df).withColumns(layout)
    headers_df = materialize(
        headers_df.select(*_SPLIT_KEY, "shift", "refusal", *layout), "dropped-headers"
    )
    data_lines_df = _with_line_numbers(lines_df, headers_df.where(isnull("refusal")))
    files_df = headers_df.where(isnull("split"))
    return _with_parsed_values(
        data_lines_df.unionByName(files_df, allowMissingColumns=True),
        ["path", "refusal"],
    )


def readable_rows(files_df: DataFrame) -> DataFrame:
    """Return the well-formed lines of accepted files as ``file_id`` and the landing columns."""
    lines_df = _parse_lines(_with_headers(files_df), ["file_id"])
    return lines_df.where(isnull("problem")).select("file_id", *LANDING_COLUMNS)


def malformed_lines(files_df: DataFrame) -> DataFrame:
    """Return the malformed lines of accepted files, with their data line number and parse error."""
    lines_df = _parse_lines(_with_headers(files_df), ["file_id"])
    return lines_df.dropna(subset="problem").select(
        "file_id", "line_number", "line", "problem"
    )


def refused_files(files_df: DataFrame) -> DataFrame:
    """Return the files rejected for an invalid header, with the reason."""
    headers_df = _with_headers(files_df.where(_line_offset(files_df).isNull()))
    return headers_df.dropna(subset="refusal").select(
        "file_id", col("refusal").alias("reason")
    )


@dataclass(frozen=True)
class IngestedFiles:
    rows: DataFrame
    malformed_lines: DataFrame
    refused_files: DataFrame


def ingest(files_df: DataFrame, folder: str) -> IngestedFiles:
    """Write the well-formed rows and quarantine malformed lines and rejected files. Parsing requires no shuffle."""
    written_dfs = run_in_parallel(
        files_df.sparkSession,
        lambda: replace_folder(readable_rows(files_df), f"{folder}/rows"),
        lambda: replace_folder(malformed_lines(files_df), f"{folder}/malformed_lines"),
        lambda: replace_folder(refused_files(files_df), f"{folder}/refused_files"),
    )
    return IngestedFiles(*written_dfs)


def check_against_feed(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its drift from the expected schema and its counts of bad lines and values.

    A file is critical if it would be rejected. Its fields can't be mapped to columns, so its error counts are null.
    """
    is_critical = isnotnull("refusal")
    unparsed_count = when(is_critical, size(_data_lines())).otherwise(0)
    headers_df = _with_headers(files_df).withColumns(
        {"critical": is_critical, "unparsed": unparsed_count}
    )
    file_columns = [
        "file_id",
        "missing_columns",
        "added_columns",
        "repeated_columns",
        "critical",
    ]
    is_well_formed = isnull("problem")
    error_conditions = {
        "malformed_lines": ~is_well_formed,
        "bad_dates": is_well_formed
        & isnotnull("created_at")
        & parse_timestamp("created_at").isNull(),
        "bad_amounts": is_well_formed
        & isnotnull("amount")
        & parse_amount("amount").isNull(),
    }
    error_counts = (
        when(~col("critical"), count_if(condition)).alias(name)
        for name, condition in error_conditions.items()
    )
    data_line_count = (count("line") + F.sum("unparsed")).alias("data_lines")
    return (
        _parse_lines(headers_df, [*file_columns, "unparsed"], every_file=True)
        .groupBy(*file_columns)
        .agg(data_line_count, *error_counts)
    )


def check_and_alert(
    files_df: DataFrame, report_path: str, alerts_path: str
) -> DataFrame:
    """Write the ``check_against_feed`` report and append an alert for each critical file."""
    report_df = replace_folder(check_against_feed(files_df), report_path)
    column_lists = (
        array_join(column, ", ") for column in ("missing_columns", "repeated_columns")
    )
    message = format_string(
        "File %d: missing [%s], repeated [%s]", "file_id", *column_lists
    )
    write_alerts(
        report_df.where("critical"),
        alerts_path,
        "landing_contract_check",
        "critical_file",
        message,
    )
    return report_df
