"""Align the output of two tokenizers on the same texts, for cross-vocabulary distillation.

A text is split into groups at the byte offsets where both tokenizers end a token. A link is a pair of tokens, one
from each tokenizer, whose byte ranges overlap. Corpus-wide link counts give the best A token for each B token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from pyspark.sql.types import StructType

from txlake.llm.merge_path import STEPS_PER_SEGMENT, TokenOverlaps, align_token_ends
from txlake.llm.scratch import ScratchSpace, compute_bucket_count, stored
from txlake.llm.tables import text_bytes
from txlake.llm.vocabularies import (
    Vocabulary,
    load_byte_level_vocabulary,
    joined,
    load_sentencepiece_vocabulary,
)
from txlake.llm.windows import iter_rows
from txlake.operators.skew import lookup_join

# Chunk size: the number of bytes of text a task aligns at a time.
SLAB_BYTES = 1 << 20

_ID_BITS = 20
_ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, slab long, links binary"
# Delimiters after an id in ``groups``: between ids of one side, between sides, between groups, and at end of text.
_SEPARATORS = (",", "|", ";", "")


def _pack_pairs(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted pairs and compress them with their counts as byte planes, to about three bytes per pair."""
    return zstandard.compress(
        np.column_stack([np.diff(pairs, prepend=0), counts]).view(np.uint8).T.tobytes(),
        1,
    )


def _unpack_pairs(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(16, -1)
    deltas, counts = np.frombuffer(planes.T.tobytes(), np.int64).reshape(-1, 2).T
    return np.cumsum(deltas), counts


def _iter_chunks(
    rows: Iterator[tuple[int, bytes]],
) -> Iterator[list[tuple[int, bytes]]]:
    total_bytes = 0

    def assign_chunk_id(row: tuple[int, bytes]) -> int:
        nonlocal total_bytes
        total_bytes += len(row[1]) + 64
        return total_bytes // SLAB_BYTES

    return (list(chunk) for _, chunk in groupby(rows, assign_chunk_id))


class _Aligner:
    """Aligns a batch of texts in one merge. Both sides end a token where a text ends, so groups never span texts."""

    def __init__(self, a: Vocabulary, b: Vocabulary, piece_steps: int):
        self._sides = (a, b)
        self._piece_steps = piece_steps
        ids = range(max(len(a.spellings), len(b.spellings)))
        if len(ids) > 1 << _ID_BITS:
            raise ValueError(f"A vocabulary may have {1 << _ID_BITS} entries at most")
        self._written = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS]
        )

    def __call__(self, contents: Sequence[bytes]) -> dict[str, Sequence]:
        texts = [content.decode(errors="replace") for content in contents]
        encoded = [vocab.encode(texts) for vocab in self._sides]
        is_lossless = np.logical_and(
            *(
                vocab.reproduces(ids, contents)
                for vocab, ids in zip(self._sides, encoded)
            )
        )
        n_a, n_b = (
            np.array([*map(len, ids)], np.int64) * is_lossless for ids in encoded
        )
        ids_a, ids_b = (joined([*compress(ids, is_lossless)]) for ids in encoded)

        token_ends = (
            vocab.spell(ids)[1][1:] for vocab, ids in zip(self._sides, (ids_a, ids_b))
        )
        overlaps = align_token_ends(*token_ends, self._piece_steps)
        offsets_a = np.r_[0, np.cumsum(n_a)].astype(np.int32)
        n_links = np.diff(np.searchsorted(overlaps.link_a, offsets_a))
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(
                np.searchsorted(overlaps.through_a, offsets_a, "right")
            ),
            "n_links": n_links,
            "groups": self._groups(ids_a, ids_b, overlaps, n_a + n_b),
            "links": self._links(
                ids_a[overlaps.link_a], ids_b[overlaps.link_b], n_links
            ),
        }

    def _groups(
        self,
        ids_a: np.ndarray,
        ids_b: np.ndarray,
        overlaps: TokenOverlaps,
        tokens: np.ndarray,
    ) -> pa.Array:
        sizes = np.diff(
            np.column_stack([overlaps.through_a, overlaps.through_b]), axis=0, prepend=0
        ).ravel()
        from_a = np.repeat(np.tile([True, False], len(sizes) // 2), sizes)
        codes = np.empty(len(from_a), np.int32)
        codes[from_a], codes[~from_a] = ids_a * len(_SEPARATORS), ids_b * len(
            _SEPARATORS
        )
        last_indices = np.cumsum(sizes) - 1
        text_offsets = np.r_[0, np.cumsum(tokens)]
        codes[last_indices[0::2]] |= _SEPARATORS.index("|")
        codes[last_indices[1::2]] |= _SEPARATORS.index(";")
        codes[text_offsets[1:][tokens > 0] - 1] |= _SEPARATORS.index("")
        _, offset_buffer, data = self._written.take(codes).buffers()
        offsets = np.frombuffer(offset_buffer, np.int32, len(codes) + 1)[text_offsets]
        return pa.StringArray.from_buffers(
            len(tokens), pa.py_buffer(offsets), data or pa.py_buffer(b"")
        )

    @staticmethod
    def _links(
        ids_a: np.ndarray, ids_b: np.ndarray, n_links: np.ndarray
    ) -> list[bytes]:
        text_keys = np.arange(len(n_links) + 1) << 2 * _ID_BITS
        keys = (
            np.repeat(text_keys[:-1], n_links)
            | ids_a.astype(np.int64) << _ID_BITS
            | ids_b
        )
        distinct_keys, counts = np.unique(keys, return_counts=True)
        bounds = np.searchsorted(distinct_keys, text_keys).tolist()
        pairs = distinct_keys % (1 << 2 * _ID_BITS)
        return [
            _pack_pairs(pairs[begin:end], counts[begin:end])
            for begin, end in pairwise(bounds)
        ]


def align_tokens(
    documents: DataFrame,
    byte_tokenizer_path: str,
    sentencepiece_path: str,
    piece_steps: int = STEPS_PER_SEGMENT,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``.

    A is a byte-level ``tokenizers`` file and B is a SentencePiece model; both files are only needed on the driver.
    Both encode the full text with a leading space and no truncation, treating special tokens as ordinary text.
    ``groups`` lists the token ids in the format ``a1,a2|b1;a3|b2,b3``. Two more columns are inputs to
    ``count_pairs`` and ``score_links``: ``links`` holds the packed id pairs, and ``slab`` is the id of the chunk
    in which the row was aligned. No shuffle is required.

    A text that is null, empty or does not round-trip byte for byte through both tokenizers gets zero counts and
    empty ``groups``. Rows with a duplicate or null id are still aligned. Other columns are ignored, and empty
    input gives empty output.
    """
    if piece_steps < 1:
        raise ValueError("A piece needs at least one step")
    tokenizer_json = Path(byte_tokenizer_path).read_text(encoding="utf-8")
    model = Path(sentencepiece_path).read_bytes()
    column_names = StructType.fromDDL(_ALIGNMENT_SCHEMA).names

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for chunk_id, chunk in enumerate(
            _iter_chunks(iter_rows(batches)), TaskContext.get().partitionId() << 32
        ):
            aligner = aligner or _Aligner(
                load_byte_level_vocabulary(tokenizer_json),
                load_sentencepiece_vocabulary(model),
                piece_steps,
            )
            doc_ids, contents = zip(*chunk)
            columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "slab": np.full(len(chunk), chunk_id),
                **aligner(contents),
            }
            yield pa.record_batch({name: columns[name] for name in column_names})

    return documents.select(
        col("doc_id").cast("long"), text_bytes().alias("content")
    ).mapInArrow(align_partition, _ALIGNMENT_SCHEMA)


def _count_pairs_per_chunk(aligned: DataFrame) -> DataFrame:
    """Sum ``links`` per ``slab`` and ``pair``. Even the most frequent pair has at most one row per chunk."""

    def sum_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, rows in groupby(iter_rows(batches), itemgetter(0)):
            pairs, counts = map(
                np.concatenate, zip(*(_unpack_pairs(links) for _, links in rows))
            )
            encoded = pa.array(pairs).dictionary_encode()
            totals = np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "slab": np.full(len(totals), chunk_id),
                    "pair": encoded.dictionary,
                    "links": totals,
                }
            )

    return aligned.select("slab", "links").mapInArrow(
        sum_links, "slab long, pair long, links long"
    )


def _aggregate_corpus_counts(chunk_counts: DataFrame) -> DataFrame:
    """Sum links per pair and flag the best pairs per B id. A's vocabulary size bounds each window partition."""
    totals = chunk_counts.groupBy("pair").agg(F.sum("links").alias("links"))
    with_ids = totals.withColumns(
        {"a_id": shiftright("pair", _ID_BITS), "b_id": col("pair") % (1 << _ID_BITS)}
    )
    return with_ids.withColumn(
        "is_best", col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Build a translation table from ``align_tokens`` output, with the number of ``links`` per ``a_id`` and ``b_id``.

    ``is_best`` flags the highest count for each ``b_id``, including ties.
    """
    return _aggregate_corpus_counts(_count_pairs_per_chunk(aligned)).select(
        "a_id", "b_id", "links", "is_best"
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Score each ``align_tokens`` row by the corpus frequency of its links, replacing ``slab`` and ``links``.

    ``count_sum`` sums the corpus-wide count of each link's pair, and ``n_best`` counts the links whose pair is
    flagged ``is_best`` by ``count_pairs``. Duplicate rows are each counted, and rows without tokens get zeros.
    Other columns pass through one shuffle, so drop wide ones first. Each chunk receives only the counts of its
    own pairs, so the full pair table never has to fit in memory.
    """

    def score_chunk(rows: pa.Table, pair_counts: pa.Table) -> pa.Table:
        pair_counts = pair_counts.sort_by("pair")
        sorted_pairs, totals, is_best = (
            pair_counts[name].to_numpy() for name in ("pair", "links", "is_best")
        )
        n_best, count_sum = np.zeros((2, len(rows)), np.int64)
        for i, packed in enumerate(rows["links"].to_pylist()):
            pairs, counts = _unpack_pairs(packed)
            indices = np.searchsorted(sorted_pairs, pairs)
            n_best[i], count_sum[i] = (
                counts @ is_best[indices],
                counts @ totals[indices],
            )
        passthrough = rows.drop_columns(["slab", "links"])
        return passthrough.append_column("n_best", [n_best]).append_column(
            "count_sum", [count_sum]
        )

    spark = aligned.sparkSession
    output_schema = (
        StructType(list(aligned.drop("slab", "links").schema))
        .add("n_best", "long")
        .add("count_sum", "long")
    )
    with ScratchSpace(spark, "alignment") as scratch:
        rows = scratch.store(aligned)
        chunk_counts = scratch.store(_count_pairs_per_chunk(rows))
        corpus_counts = scratch.store(
            _aggregate_corpus_counts(chunk_counts).select("pair", "links", "is_best")
        )
        pair_counts = lookup_join(
            chunk_counts.drop("links"), corpus_counts, ["pair"], "inner"
        )
        num_partitions = compute_bucket_count(
            spark, chunk_counts.count(), least=50_000, most=1_000_000
        )
        grouped = [
            df.repartition(num_partitions, "slab").groupBy("slab")
            for df in (rows, pair_counts)
        ]
        return stored(
            grouped[0].cogroup(grouped[1]).applyInArrow(score_chunk, output_schema),
            "alignment",
        )
