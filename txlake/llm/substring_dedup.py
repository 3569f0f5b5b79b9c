"""Remove repeated passages by counting the Rabin-Karp hashes of all sliding windows of words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count

from txlake.llm.scratch import stored
from txlake.llm.spans import total_span_length, spans_or_empty, remove_word_spans
from txlake.llm.tables import select_content_bytes, total_bytes, unwrap_rows, wrap_rows
from txlake.llm.windows import find_repeated_windows, word_symbols

# Word separators, as the body of a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

# Approximate bytes per word in prose. Only used to size the buckets.
BYTES_PER_WORD = 6


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    Returns each row with the deduplicated ``text``, the original ``n_words``, ``n_removed``, and ``spans`` (the
    merged removed intervals, in words). Input columns with those names are replaced and all others are kept.
    Duplicates are detected on the input, and every occurrence is removed. Remaining text keeps its whitespace.

    Null, empty and short texts are returned unchanged. Duplicate rows count as repeats, so their words are
    removed. Rows with the same ``doc_id``, including null, share their spans. Empty input gives empty output.
    Very long texts are hashed in full, in overlapping chunks.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    segments = select_content_bytes(documents).withColumn("start", lit(0))
    repeats = find_repeated_windows(
        segments, word_symbols, window, total_bytes(documents) // BYTES_PER_WORD
    )
    repeated_spans = stored(repeats.select("doc_id", "spans"), "repeated-passages")

    # Use a shuffle hash join, because sorting the texts would spill to disk.
    joined = wrap_rows(documents).join(
        repeated_spans.hint("shuffle_hash"), "doc_id", "left"
    )
    text = col("row.text")
    spans = spans_or_empty("spans")
    output_columns = {
        "text": remove_word_spans(text, spans, WHITESPACE),
        "n_words": coalesce(regexp_count(text, lit(f"[^{WHITESPACE}]+")), lit(0)).cast(
            "long"
        ),
        "n_removed": total_span_length(spans),
        "spans": spans,
    }
    return unwrap_rows(joined, output_columns)
