"""Find record boundaries in CSV files with multi-line quoted values, using multiple tasks per file.

Whether a line starts inside quotes depends on every preceding line, which is why Spark's multi-line reader uses one
task per file. However, a line can apply only four transitions to the quote state: keep it, toggle it, or set it to
either value. Transitions compose, so a prefix scan within each split, followed by a second scan over one row per split,
determines the state of every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    rtrim,
    sort_array,
    struct,
    when,
)

from txlake.errors import MalformedFileError
from txlake.operators.ordered import OrderedGroups
from txlake.operators.skew import HotKeys, lookup_join
from txlake.workspace import materialize

MAX_RECORD_BYTES = 64 << 20

# A quote opens a value only at the start of a field. Inner quotes are escaped by doubling; a lone one ends the field.
OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:{OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^,]*+)'
_OUTSIDE, _INSIDE = 0, 1
_SPLIT_KEY_COLUMNS = ("file", "split")


def _quote_state_after(line: Column, start_state: int) -> Column:
    """Return the quote state at the end of a line given its start state, or null if text follows a closing quote."""
    text = concat(lit('"'), line) if start_state == _INSIDE else line
    leading_fields = rf"\A(?:{FIELD_PATTERN},)*+"
    return (
        when(~line.contains('"'), start_state)
        .when(text.rlike(rf"{leading_fields}{FIELD_PATTERN}\r*+\z"), _OUTSIDE)
        .when(text.rlike(rf"{leading_fields}{OPEN_QUOTED_FIELD_PATTERN}\z"), _INSIDE)
    )


def _compose_state_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``so_far``, the running composition of ``outcomes``. Both arrays hold end states indexed by start state."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if_outside, if_inside = (
        coalesce(col("outcomes")[state], lit(_OUTSIDE)) for state in (_OUTSIDE, _INSIDE)
    )
    toggles = col("_swaps")
    # The state is the value from the last transition that set it, flipped once for each later toggle.
    last_set = last(
        when(if_outside == if_inside, if_outside + toggles), ignorenulls=True
    ).over(running_window)
    end_states = (
        ((coalesce("_set", lit(state)) + toggles) % 2).cast("int")
        for state in (_OUTSIDE, _INSIDE)
    )
    counted_df = transitions.withColumn(
        "_swaps", count_if(if_outside > if_inside).over(running_window)
    ).withColumn("_set", last_set)
    return counted_df.withColumn("so_far", array(*end_states)).drop("_swaps", "_set")


def _scan_quote_states(lines: DataFrame) -> DataFrame:
    """Annotate each line with its file, line number, start and end quote states, and header and last-line flags."""
    value = col("value")
    identity = lit([_OUTSIDE, _INSIDE])
    transitions = lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        # This ID follows file order within a split and is stable across task retries.
        monotonically_increasing_id().alias("position"),
        value,
        value.rlike(r"[^ \r]").alias("filled"),
        array(
            _quote_state_after(value, _OUTSIDE), _quote_state_after(value, _INSIDE)
        ).alias("outcomes"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("position")
    numbered_df = _compose_state_transitions(transitions, split_window).withColumns(
        {
            "number": row_number().over(split_window),
            "before": coalesce(lag("so_far").over(split_window), identity),
        }
    )
    numbered_df = materialize(numbered_df.drop("position"), "csv-lines")

    file_window = Window.partitionBy("file")
    ordered_file_window = file_window.orderBy("split")
    splits = numbered_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        max_by("so_far", "number").alias("outcomes"),
        F.count("*").alias("lines"),
        F.min(when(col("filled"), col("number"))).alias("first_filled"),
    )
    splits = _compose_state_transitions(splits, ordered_file_window).withColumn(
        "offset", F.sum("lines").over(ordered_file_window) - col("lines")
    )
    split_starts = splits.select(
        *_SPLIT_KEY_COLUMNS,
        "offset",
        lag(col("so_far")[_OUTSIDE], 1, _OUTSIDE)
        .over(ordered_file_window)
        .alias("start"),
        F.min(col("offset") + col("first_filled"))
        .over(file_window)
        .alias("header_line"),
        F.sum("lines").over(file_window).alias("last_line"),
    )
    line_number = col("offset") + col("number")
    start_state = col("before")[col("start")]
    return lookup_join(
        numbered_df,
        materialize(split_starts, "csv-splits"),
        _SPLIT_KEY_COLUMNS,
        "inner",
        hot=HotKeys(_SPLIT_KEY_COLUMNS),
    ).select(
        "file",
        line_number.alias("line"),
        value,
        "filled",
        start_state.alias("begins"),
        col("outcomes")[start_state].alias("ends"),
        (line_number == col("header_line")).alias("is_header"),
        (line_number == col("last_line")).alias("is_last"),
    )


def validate_and_count_rows(df: DataFrame, error_message: Column) -> int:
    """Return the row count, or raise ``MalformedFileError`` at the first ``file`` and ``line`` with an error message."""
    first_error_expr = F.min(
        when(error_message.isNotNull(), struct("file", "line", error_message))
    )
    count, first_error = df.agg(F.count("*"), first_error_expr).first()
    if first_error:
        raise MalformedFileError("{}, line {}: {}".format(*first_error))
    return count


def assemble_records(
    lines: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Assemble an LF-delimited text scan into records with ``file``, starting ``line``, ``text`` and ``is_header``.

    Blank lines between records and trailing CRs are dropped. Raises ``MalformedFileError`` with the line number if
    text follows a closing quote, a file ends inside quotes, or a record exceeds ``max_record_bytes``. All three checks
    run before any record is assembled, so an unbalanced quote can't pull a whole file into one task.
    """
    scanned_df = _scan_quote_states(lines)
    start_state = col("begins")
    end_state = col("ends")
    quote_error = when(
        end_state.isNull(),
        "text follows a closing quote, so this or an earlier quote is astray",
    )
    validate_and_count_rows(
        scanned_df,
        quote_error.when(
            col("is_last") & (end_state == _INSIDE), "the file ends inside quotes"
        ),
    )

    is_single_line = (start_state == _OUTSIDE) & (end_state == _OUTSIDE)
    fragments = OrderedGroups(scanned_df.where(~is_single_line), ["file"], ["line"])
    numbered_df = materialize(
        fragments.running_sum("record", (start_state == _OUTSIDE).cast("long")).rows,
        "csv-pieces",
    )
    by_record = numbered_df.groupBy("file", "record")
    first_line = F.min("line").alias("line")
    sizes_df = by_record.agg(
        first_line, F.sum(octet_length("value") + 1).alias("bytes")
    )
    validate_and_count_rows(
        sizes_df,
        when(
            col("bytes") > max_record_bytes,
            f"a record exceeds {max_record_bytes} bytes",
        ),
    )

    record_text = array_join(
        sort_array(collect_list(struct("line", "value")))["value"], "\n"
    ).alias("value")
    multiline_df = materialize(
        by_record.agg(first_line, record_text, bool_or("is_header").alias("is_header")),
        "csv-records",
    )
    columns = "file", "line", rtrim("value", lit("\r")).alias("text"), "is_header"
    return (
        scanned_df.where(is_single_line & col("filled"))
        .select(*columns)
        .unionByName(multiline_df.select(*columns))
    )
