"""Finding and removing passages of evaluation items in training documents, with built-in functions only.

The items' normalised n-grams are broadcast as a hash table. Every window of every document probes it by hash
where the document is read, and a hit counts only if the words are equal too. Only hits are shuffled.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    translate,
    when,
    xxhash64,
)

from txlake.llm.scratch import join_on_doc_id, stored
from txlake.llm.spans import (
    total_span_length,
    merge_spans,
    spans_or_empty,
    span,
    remove_word_spans,
)
from txlake.llm.tables import document_key, unwrap_rows, wrap_rows

# What separates words in a text as written: all of ASCII but digits and letters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# The most bytes of n-grams in one broadcast table.
MAX_BROADCAST_BYTES = 128 << 20


def split_normalised_words(text: Column | str) -> Column:
    """The words of a text with A-Z in lower case. A null text has none."""
    lowered = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(f"[^{SEPARATORS}]+"), 0)


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        split_normalised_words("text").alias("words"),
    )
    firsts = sequence(lit(1), greatest(F.size("words") - window + 1, lit(1)))
    return (
        items.where(F.size("words") > 0)
        .withColumn("first", explode(firsts))
        .groupBy(F.slice("words", "first", window).alias("ngram"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("hash", xxhash64("ngram"))
    )


def _find_ngram_hits(
    documents: DataFrame, ngrams: DataFrame, widths: list[int]
) -> DataFrame:
    """A row for each verified hit, and one for the start of each document so that none goes unreported."""
    words = documents.select("doc_id", split_normalised_words("text").alias("words"))
    places = words.select("*", posexplode_outer("words").alias("begin", "word"))
    width = explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
    here = F.slice("words", col("begin") + 1, "width")
    probed = places.withColumn("width", width).join(
        broadcast(ngrams), xxhash64(here) == col("hash"), "left"
    )
    hit = col("hash").isNotNull() & (col("ngram") == here)
    return probed.where(hit | (coalesce("begin", lit(0)) == 0)).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        when(hit, span(col("begin"), col("begin") + F.size("ngram"))).alias("span"),
        when(hit, col("item_ids")).alias("item_ids"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """One row per ``doc_id``: ``n_words``, ``n_hit``, the maximal hit ``spans`` in words, and the ``item_ids`` met.

    A word is hit if it lies in ``window`` consecutive words of an item, or in the whole of a shorter item.
    ``item_ids`` are sorted strings. N-grams beyond ``broadcast_bytes`` are split over several scans. A very long
    text is scanned whole, by one task.

    Null and empty texts have no words, and such items hit nothing. An item without an id hits but isn't listed.
    Rows that share a ``doc_id``, null being one, are reported once with all their hits. Other columns are
    ignored. An empty benchmark leaves every document clean, and no documents give no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    ngrams = stored(_build_benchmark_ngrams(benchmark, window), "benchmark-ngrams")
    strings = concat("ngram", "item_ids")
    size = octet_length(array_join(strings, "")) + 16 * F.size(strings) + 64
    total, widths = ngrams.agg(
        F.sum(size), sort_array(collect_set(F.size("ngram")))
    ).first()
    parts = ceil((total or 1) / broadcast_bytes)
    tables = (ngrams.where(pmod("hash", lit(parts)) == part) for part in range(parts))
    *earlier, last = (
        _find_ngram_hits(documents, table, widths or [window]) for table in tables
    )
    # In one plan, all the parts would be broadcast at once.
    hits = reduce(
        DataFrame.unionByName,
        (stored(scan, "benchmark-hits") for scan in earlier),
        last,
    )
    report = hits.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        merge_spans(collect_list("span")).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return report.select(
        "doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_hit"),
        "spans",
        "item_ids",
    )


def _get_contaminated_spans(report: DataFrame) -> DataFrame:
    return stored(
        report.where("n_hit > 0").select(document_key().alias("doc_id"), "spans"),
        "contaminated",
    )


def drop_contaminated(documents: DataFrame, report: DataFrame) -> DataFrame:
    """The rows of ``documents``, unchanged, for which a ``find_contamination`` report has no hit."""
    return unwrap_rows(
        join_on_doc_id(
            wrap_rows(documents), _get_contaminated_spans(report), "left_anti"
        ),
        {},
    )


def remove_contaminated_spans(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Every row of ``documents``, with the hit words of a ``find_contamination`` report cut out of ``text``."""
    joined = join_on_doc_id(
        wrap_rows(documents), _get_contaminated_spans(report), "left"
    )
    return unwrap_rows(
        joined,
        {
            "text": remove_word_spans(
                col("row.text"), spans_or_empty("spans"), SEPARATORS
            )
        },
    )
