"""Column functions for span arrays. A span has a 0-based ``begin`` and an exclusive ``end``, in words or bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<begin:bigint,end:bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def span(begin: Column, end: Column) -> Column:
    return struct(begin.cast("long").alias("begin"), end.cast("long").alias("end"))


def spans_or_empty(spans: Column | str) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent ``spans`` and return them in sorted order."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        begins, ends = bounds["begins"], bounds["ends"]
        merged_begins = F.filter(
            begins, lambda begin, i: coalesce(begin > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(begins, i + 1) > end, lit(True))
        )
        return zip_with(merged_begins, merged_ends, span)

    sorted_bounds = sort_array(spans["begin"]).alias("begins"), sort_array(
        spans["end"]
    ).alias("ends")
    return let(struct(*sorted_bounds), merge_sorted_bounds)


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["begin"]
    )


def _map_span_gaps(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(1-based start, count)`` to each gap that merged, sorted ``spans`` leave in a sequence."""
    return zip_with(
        array_prepend(spans["end"], lit(0).cast("long")),
        array_append(spans["begin"], length.cast("long")),
        lambda begin, end: slice_fn(
            (begin + 1).cast("int"), greatest(end - begin, lit(0)).cast("int")
        ),
    )


def remove_byte_spans(content: Column, spans: Column) -> Column:
    """Remove the bytes in ``spans`` from binary ``content``. The spans must be merged and sorted."""

    def concat_remaining_bytes(data: Column) -> Column:
        parts = _map_span_gaps(
            spans,
            F.length(data),
            lambda start, count: substr(data, start, count).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return let(content, concat_remaining_bytes)


def remove_word_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words in merged, sorted ``spans`` from ``text``. With no spans, ``text`` is returned unchanged.

    ``separators`` is the body of a regex character class. Each word is removed along with its trailing separators.
    """

    def concat_remaining_words(words: Column) -> Column:
        parts = _map_span_gaps(
            spans, size(words), lambda start, count: F.slice(words, start, count)
        )
        return array_join(flatten(parts), "")

    leading_separators = regexp_extract(text, f"^[{separators}]*", 0)
    words = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    return when(
        size(spans) > 0, concat(leading_separators, let(words, concat_remaining_words))
    ).otherwise(text)
