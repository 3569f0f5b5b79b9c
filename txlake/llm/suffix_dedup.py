"""Remove long repeated byte strings using a log-structured index of suffix arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from txlake.llm.scratch import compute_bucket_count, stored
from txlake.llm.spans import total_span_length, spans_or_empty, remove_byte_spans
from txlake.llm.suffix_blocks import SuffixBlocks
from txlake.llm.suffix_index import SuffixIndex
from txlake.llm.suffix_sampling import NO_SEEDS, find_hot_seeds
from txlake.llm.tables import text_bytes, total_bytes, unwrap_rows, wrap_rows

# Bytes of input text per index bucket. A bucket's blocks use about five times as much task memory.
BUCKET_BYTES = 4 << 20


def remove_repeated_bytes(
    documents: DataFrame, length: int = 200, batches: int = 4
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once, within or across documents.

    Documents are added to a ``SuffixIndex`` in ``batches`` batches; the count does not affect the result. Returns
    each row with ``kept``, ``n_bytes``, ``n_removed`` and ``spans`` (the merged removed ranges). ``kept`` is binary
    because a range may end mid-character. Input columns with those names are replaced and all others are kept.

    Null texts are treated as empty, and short texts are unchanged. Overlapping occurrences and duplicate rows
    count as repeats. Rows with the same ``doc_id``, including null, share their spans. Empty input gives empty
    output. Very long texts are indexed in full, in overlapping chunks.
    """
    if length < 1 or batches < 1:
        raise ValueError("length and batches must be positive")
    spark = documents.sparkSession
    corpus_bytes = total_bytes(documents)
    blocks = SuffixBlocks(length)
    buckets = compute_bucket_count(
        spark, corpus_bytes, least=200_000, most=BUCKET_BYTES
    )
    # On average 2 in every reach + 2 suffixes are sampled, so this threshold is half of a bucket's suffixes.
    hot_seed_threshold = corpus_bytes // buckets // (blocks.reach + 2)
    hot_seeds = (
        find_hot_seeds(documents, blocks, hot_seed_threshold)
        if buckets > 1
        else NO_SEEDS
    )
    with SuffixIndex(spark, length, buckets, hot_seeds) as index:
        for batch in range(batches):
            index.add(
                documents.where(pmod(xxhash64("doc_id"), lit(batches)) == batch),
                last=batch == batches - 1,
            )
        repeated_spans = stored(index.matches(), "repeated-bytes")

    # Use a shuffle hash join, because sorting the texts would spill to disk.
    joined = wrap_rows(documents).join(
        repeated_spans.hint("shuffle_hash"), "doc_id", "left"
    )
    content = text_bytes("row.text")
    spans = spans_or_empty("spans")
    output_columns = {
        "kept": remove_byte_spans(content, spans),
        "n_bytes": F.length(content).cast("long"),
        "n_removed": total_span_length(spans),
        "spans": spans,
    }
    return unwrap_rows(joined, output_columns)
