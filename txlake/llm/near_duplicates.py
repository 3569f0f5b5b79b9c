"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from txlake.llm.scratch import ScratchSpace, join_on_doc_id, stored
from txlake.llm.skip_join import find_spanning_edges
from txlake.llm.tables import (
    NULL_DOC_ID,
    select_content_bytes,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from txlake.llm.task_memory import releasing_memory
from txlake.llm.windows import (
    KEY_BASE,
    RollingHash,
    find_repeated_windows,
    iter_rows,
    word_symbols,
)
from txlake.operators.components import describe_components
from txlake.operators.skew import lookup_join


def _split_lowercase_words(content: bytes, width: int) -> np.ndarray:
    """Lowercase ASCII letters and split into words. Pad non-empty input shorter than ``width`` to one shingle."""
    words = word_symbols(content.lower())
    return np.pad(words, (0, width - len(words))) if 0 < len(words) < width else words


def _build_shingle_sets(texts: DataFrame, width: int, wanted: Column) -> DataFrame:
    """Compute each text's window count and the size and 128-bit digest of its shingle set.

    The set itself is returned in ``tokens`` only where the digest equals ``wanted``; otherwise ``tokens`` is null.
    """

    @releasing_memory
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling_hash = RollingHash(KEY_BASE)
        for rows in batched(iter_rows(batches), 512):
            window_hashes = [
                np.sort(
                    rolling_hash(_split_lowercase_words(content, width), width).view(
                        np.int64
                    )
                )
                for _, content, _ in rows
            ]
            shingle_sets = [
                (
                    hashes[np.r_[True, hashes[1:] != hashes[:-1]]]
                    if len(hashes)
                    else hashes
                )
                for hashes in window_hashes
            ]
            digests = [
                xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in shingle_sets
            ]
            selected_sets = [
                tokens if digest == row[2] else None
                for tokens, digest, row in zip(shingle_sets, digests, rows)
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array([row[0] for row in rows], pa.int64()),
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "n_windows": pa.array(map(len, window_hashes), pa.int64()),
                    "tokens": pa.array(selected_sets, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, n_windows long, tokens array<long>"
    return texts.select("doc_id", "content", wanted.cast("binary")).mapInArrow(
        shingle_batches, schema
    )


def find_near_duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Each document is represented by its distinct ``width``-word shingles, with ASCII letters lowercased; a shorter
    text is a single shingle. Two documents are connected if their Jaccard similarity is at least ``percent``
    percent, with no false negatives. Shingles are first counted across the corpus to prune documents that have
    too many unique ones. Identical sets are deduplicated before the join, so they are never expanded into pairs.

    A text that is null or has no words has no shingles and matches nothing. Rows sharing a ``doc_id`` count as
    one document, represented by the largest set. A null id sorts first. Other columns are ignored. Empty input
    yields empty output. Long texts are not truncated.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts_df = select_content_bytes(documents)
    with ScratchSpace(documents.sparkSession, "near-duplicates") as scratch:
        largest_set = F.max(struct("n_shingles", "digest", "n_windows")).alias("set")
        set_stats_df = (
            _build_shingle_sets(texts_df, width, wanted=lit(None))
            .groupBy("doc_id")
            .agg(largest_set)
        )
        set_stats_df = scratch.store(set_stats_df.select("doc_id", "set.*"))
        total_windows = set_stats_df.agg(F.sum("n_windows")).first()[0] or 0
        pieces_df = texts_df.withColumn("start", lit(0))
        repeats_df = find_repeated_windows(
            pieces_df,
            partial(_split_lowercase_words, width=width),
            width,
            total_windows,
        )

        max_shared_shingles = col("n_shingles") - col("n_windows") + col("n_repeated")
        candidates_df = set_stats_df.join(repeats_df, "doc_id").where(
            max_shared_shingles * 100 >= col("n_shingles") * percent
        )
        candidates_df = scratch.store(candidates_df.select("doc_id", "digest"))
        representatives_df = scratch.store(
            candidates_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )

        shingled_df = _build_shingle_sets(
            join_on_doc_id(texts_df, representatives_df, "inner"),
            width,
            wanted=col("digest"),
        )
        distinct_sets_df = shingled_df.select(
            col("doc_id").alias("set_id"), "tokens"
        ).where(col("tokens").isNotNull())
        edges_df = find_spanning_edges(
            scratch.store(distinct_sets_df), percent, scratch
        )

        components_df = describe_components(
            representatives_df.withColumnRenamed("doc_id", "vertex"), edges_df
        )
        membership_df = lookup_join(
            candidates_df,
            components_df.select("digest", "component"),
            ["digest"],
            "inner",
        ).drop("digest")
        groups_df = set_stats_df.join(membership_df, "doc_id", "left").select(
            nullif("doc_id", lit(NULL_DOC_ID)).alias("doc_id"),
            "n_shingles",
            nullif(coalesce("component", "doc_id"), lit(NULL_DOC_ID)).alias(
                "component_id"
            ),
        )
        return stored(groups_df, "near-duplicate-groups")


def keep_one_per_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``documents``, keeping the rows with the minimum id of each ``find_near_duplicate_groups`` group."""
    duplicate_ids_df = groups.where(
        document_key() != document_key("component_id")
    ).select(document_key().alias("doc_id"))
    return unwrap_rows(
        join_on_doc_id(wrap_rows(documents), duplicate_ids_df, "left_anti"), {}
    )
