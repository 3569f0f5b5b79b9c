"""Find fixed-length windows that occur more than once in a corpus by counting Rabin-Karp hashes.

Every window gets two independent 64-bit hashes: a routing hash that selects its bucket, and a key that is compared
within the bucket. Bucket size stays constant as the corpus grows, so a window's collision probability stays below
10^-13 at any scale. Windows are shuffled in packed blocks, at about ten bytes each, rather than one per row.
With very many buckets each block would hold only a window or two, so the shuffle then runs in two stages: first
to one of about sqrt(buckets) groups, and then to a bucket within that group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from txlake.llm.scratch import compute_bucket_count
from txlake.llm.spans import SPANS_TYPE
from txlake.llm.task_memory import releasing_memory

# Number of symbols a task hashes per chunk, and number of windows it compares per bucket.
SLAB_SYMBOLS = 1 << 19
BUCKET_WINDOWS = 1 << 20
# Maximum number of buckets for a single-stage shuffle.
MAX_FAN_OUT = 8192

# The multipliers are odd so that they are invertible modulo 2^64.
KEY_BASE = 0x9E3779B97F4A7C13
ROUTE_BASE = 0xC2B2AE3D27D4EB4B

SymbolEncoder = Callable[[bytes], np.ndarray]

_SHUFFLE_KEY_DTYPE = np.dtype([("key", np.uint64), ("in_group", np.uint16)])
_SHUFFLE_BLOCK_SCHEMA = "bucket int, places binary, keys binary"
_SHUFFLE_BLOCK_ARROW_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("places", pa.binary()), ("keys", pa.binary())]
)


def word_symbols(content: bytes) -> np.ndarray:
    """Split on ASCII whitespace and return a 64-bit hash of each word."""
    words = content.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def byte_symbols(content: bytes) -> np.ndarray:
    return np.frombuffer(content, np.uint8)


class RollingHash:
    """Vectorized polynomial hash of every window, computed from differences of prefix sums modulo 2^64."""

    def __init__(self, base: int):
        self._bases = base, pow(base, -1, 1 << 64)
        self._rising = self._falling = np.empty(0, np.uint64)

    def __call__(self, symbols: np.ndarray, width: int) -> np.ndarray:
        n_windows = len(symbols) - width + 1
        if n_windows <= 0:
            return np.empty(0, np.uint64)
        if len(self._rising) <= len(symbols):
            size = len(symbols) * 5 // 4 + 2
            self._rising, self._falling = (
                np.cumprod(np.full(size, base, np.uint64)) for base in self._bases
            )
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._rising[1 : len(symbols) + 1], out=prefix_sums[1:])
        return (prefix_sums[width:] - prefix_sums[:n_windows]) * self._falling[
            :n_windows
        ]


class TextChunk(NamedTuple):
    """Concatenated symbols of several texts, with each window's chunk offset, document id and document offset."""

    symbols: np.ndarray
    firsts: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray


def iter_rows(
    batches: Iterable[pa.RecordBatch], slice_size: int = 256
) -> Iterator[tuple]:
    """Yield rows as tuples, converting only ``slice_size`` rows to Python objects at a time."""
    for batch in batches:
        for offset in range(0, batch.num_rows, slice_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, slice_size).columns
                )
            )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def build_chunks(
    pieces: Iterable[tuple[int, int, bytes]], encode_symbols: SymbolEncoder, width: int
) -> Iterator[TextChunk]:
    """Batch (doc_id, start, content) pieces into chunks. Long pieces are split with overlap so no window is lost."""

    def build_chunk(parts: list[tuple[int, int, np.ndarray]]) -> TextChunk:
        doc_ids, starts, symbols = zip(*parts)
        lengths = np.array([len(part) for part in symbols])
        counts = lengths - width + 1
        offsets = concat_ranges(np.cumsum(lengths) - lengths, counts)
        return TextChunk(
            np.concatenate(symbols),
            offsets,
            np.repeat(doc_ids, counts),
            concat_ranges(np.array(starts), counts),
        )

    parts, n_symbols = [], 0
    for doc_id, start, content in pieces:
        symbols = encode_symbols(content)
        for offset in range(0, len(symbols) - width + 1, SLAB_SYMBOLS):
            parts.append(
                (
                    doc_id,
                    start + offset,
                    symbols[offset : offset + SLAB_SYMBOLS + width - 1],
                )
            )
            n_symbols += len(parts[-1][2])
            if n_symbols >= SLAB_SYMBOLS:
                yield build_chunk(parts)
                parts, n_symbols = [], 0
    if parts:
        yield build_chunk(parts)


def excess_duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for all but two occurrences of each key. Two are enough to detect a duplicate."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_excess = np.zeros(len(keys), bool)
    is_excess[order[2:]] = sorted_keys[2:] == sorted_keys[:-2]
    return is_excess


def _pack_positions(doc_ids: np.ndarray, starts: np.ndarray) -> bytes:
    """Compress id deltas and start offsets as byte planes. Most bytes are zero, so a position takes under two bytes."""
    values = np.column_stack([np.diff(doc_ids, prepend=0), starts])
    return zstandard.compress(values.view(np.uint8).T.tobytes(), 1)


def _unpack_positions(blocks: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = [np.empty(0, np.int64)]
    starts = [np.empty(0, np.int64)]
    for packed in blocks:
        planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(16, -1)
        values = np.ascontiguousarray(planes.T).view(np.int64)
        doc_ids.append(np.cumsum(values[:, 0]))
        starts.append(values[:, 1])
    return np.concatenate(doc_ids), np.concatenate(starts)


def _build_shuffle_blocks(
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    keys: np.ndarray | None,
) -> pa.Table:
    """Pack windows into one row per bucket. ``keys`` is None for windows already known to be duplicates."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    groups = (
        np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
        if len(order)
        else []
    )
    columns = [
        [int(buckets[group[0]]) for group in groups],
        [_pack_positions(doc_ids[group], starts[group]) for group in groups],
        [None if keys is None else keys[group].tobytes() for group in groups],
    ]
    return pa.table(columns, schema=_SHUFFLE_BLOCK_ARROW_SCHEMA)


def _bucket_for_hash(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int64
    )


def _bucket_for_document(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return _bucket_for_hash(doc_ids.view(np.uint64) * np.uint64(KEY_BASE), buckets)


class WindowPartitioner:
    """Partitions windows into ``buckets`` by hash for counting, and duplicates into as many buckets by document id."""

    def __init__(self, buckets: int):
        self._buckets = buckets
        self._group = 1 if buckets <= MAX_FAN_OUT else isqrt(buckets - 1) + 1

    def outward(
        self,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        keys: np.ndarray,
        route_hashes: np.ndarray,
    ) -> pa.Table:
        """Build first-stage shuffle blocks, partitioned by ``route_hashes``."""
        groups, in_group = np.divmod(
            _bucket_for_hash(route_hashes, self._buckets), self._group
        )
        shuffle_keys = (
            keys
            if self._group == 1
            else np.rec.fromarrays([keys, in_group], _SHUFFLE_KEY_DTYPE).view(
                np.ndarray
            )
        )
        return _build_shuffle_blocks(groups, doc_ids, starts, shuffle_keys)

    def homeward(self, doc_ids: np.ndarray, starts: np.ndarray) -> pa.Table:
        """Build first-stage shuffle blocks, partitioned by document id."""
        return _build_shuffle_blocks(
            _bucket_for_document(doc_ids, self._buckets) // self._group,
            doc_ids,
            starts,
            None,
        )

    def to_buckets(self, blocks: DataFrame) -> DataFrame:
        """Route ``outward`` blocks to their hash buckets, again forwarding at most two occurrences of each window."""

        def split_group(
            group: int, doc_ids: np.ndarray, starts: np.ndarray, keys: bytes
        ) -> Iterator[pa.Table]:
            shuffle_keys = np.frombuffer(keys, _SHUFFLE_KEY_DTYPE)
            is_excess = (
                excess_duplicate_mask(shuffle_keys["key"])
                if keys
                else np.ones(len(starts), bool)
            )
            yield self.homeward(doc_ids[is_excess], starts[is_excess])
            if keys:
                buckets = group * self._group + shuffle_keys["in_group"][
                    ~is_excess
                ].astype(np.int64)
                yield _build_shuffle_blocks(
                    buckets,
                    doc_ids[~is_excess],
                    starts[~is_excess],
                    shuffle_keys["key"][~is_excess],
                )

        return self._second_hop(blocks, split_group)

    def to_homes(self, blocks: DataFrame) -> DataFrame:
        """Route ``homeward`` blocks to their document buckets."""

        def split_group(
            _: int, doc_ids: np.ndarray, starts: np.ndarray, __: bytes
        ) -> Iterator[pa.Table]:
            yield _build_shuffle_blocks(
                _bucket_for_document(doc_ids, self._buckets), doc_ids, starts, None
            )

        return self._second_hop(blocks, split_group)

    def _second_hop(
        self, blocks: DataFrame, split_group: Callable[..., Iterator[pa.Table]]
    ) -> DataFrame:
        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (group, _), rows in groupby(
                iter_rows(batches), lambda row: (row[0], row[2] is None)
            ):
                # A chunk is split into about ``self._group`` blocks, so that many blocks hold about one chunk of windows.
                for _, positions, keys in (
                    zip(*row_batch) for row_batch in batched(rows, self._group)
                ):
                    for routed in split_group(
                        group,
                        *_unpack_positions(positions),
                        b"".join(filter(None, keys)),
                    ):
                        yield from routed.to_batches()

        if self._group == 1:
            return blocks
        # Salt each group across many tasks, and sort on every column so that a retried task produces the same blocks.
        salted = blocks.repartition(
            self._buckets, "bucket", pmod(xxhash64("places"), lit(self._group))
        )
        return salted.sortWithinPartitions("bucket", "keys", "places").mapInArrow(
            route_partition, _SHUFFLE_BLOCK_SCHEMA
        )


def find_repeated_windows(
    pieces: DataFrame, encode_symbols: SymbolEncoder, width: int, estimated_windows: int
) -> DataFrame:
    """Return ``doc_id``, ``n_repeated`` and ``spans`` for each document with a window that also occurs elsewhere.

    ``pieces`` has non-null ``doc_id``, ``start`` and binary ``content`` columns, and must be read from a table so
    that a retried task sees the same chunks. ``encode_symbols`` converts content to symbols, the unit of ``width``
    and ``start``. ``estimated_windows`` is the approximate total number of windows. ``spans`` are the maximal
    ranges covered by the ``n_repeated`` windows. Each chunk sends at most two occurrences of a window to be
    counted and marks the rest as duplicates directly, so even a passage found in every document causes no skew.
    """
    buckets = compute_bucket_count(
        pieces.sparkSession, estimated_windows, least=20_000, most=BUCKET_WINDOWS
    )
    partitioner = WindowPartitioner(buckets)

    @releasing_memory
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_hasher = RollingHash(KEY_BASE)
        route_hasher = RollingHash(ROUTE_BASE)
        for symbols, offsets, doc_ids, starts in build_chunks(
            iter_rows(batches), encode_symbols, width
        ):
            keys = key_hasher(symbols, width)[offsets]
            is_excess = excess_duplicate_mask(keys)
            route_hashes = route_hasher(symbols, width)[offsets[~is_excess]]
            yield from partitioner.outward(
                doc_ids[~is_excess], starts[~is_excess], keys[~is_excess], route_hashes
            ).to_batches()
            yield from partitioner.homeward(
                doc_ids[is_excess], starts[is_excess]
            ).to_batches()

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        candidates = bucket.filter(bucket["keys"].is_valid())
        confirmed = bucket.filter(bucket["keys"].is_null())
        keys = np.frombuffer(b"".join(candidates["keys"].to_pylist()), np.uint64)
        order = np.argsort(keys)
        equals_next = np.diff(keys[order]) == 0
        is_duplicate = np.zeros(len(keys), bool)
        is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = (
            True
        )
        doc_ids, starts = (
            column[is_duplicate]
            for column in _unpack_positions(candidates["places"].to_pylist())
        )
        return pa.concat_tables(
            [
                partitioner.homeward(doc_ids, starts),
                confirmed.cast(_SHUFFLE_BLOCK_ARROW_SCHEMA),
            ]
        )

    def merge_spans(bucket: pa.Table) -> pa.Table:
        doc_ids, starts = _unpack_positions(bucket["places"].to_pylist())
        order = np.lexsort((starts, doc_ids))
        doc_ids, starts = doc_ids[order], starts[order]
        is_new_document = np.r_[True, doc_ids[1:] != doc_ids[:-1]]
        span_start_indices = np.flatnonzero(
            is_new_document | np.r_[True, np.diff(starts) > width]
        )
        ends = starts[np.r_[span_start_indices[1:], len(starts)] - 1] + width
        spans = pa.StructArray.from_arrays(
            [starts[span_start_indices], ends], ["begin", "end"]
        )
        list_offsets = np.r_[
            np.flatnonzero(is_new_document[span_start_indices]), len(span_start_indices)
        ].astype(np.int32)
        return pa.table(
            {
                "doc_id": doc_ids[is_new_document],
                "n_repeated": np.diff(
                    np.flatnonzero(is_new_document), append=len(starts)
                ),
                "spans": pa.ListArray.from_arrays(list_offsets, spans),
            }
        )

    hashed = partitioner.to_buckets(
        pieces.select("doc_id", "start", "content").mapInArrow(
            hash_windows, _SHUFFLE_BLOCK_SCHEMA
        )
    )
    duplicates = partitioner.to_homes(
        hashed.repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_duplicates, _SHUFFLE_BLOCK_SCHEMA)
    )
    return duplicates.groupBy("bucket").applyInArrow(
        merge_spans, f"doc_id long, n_repeated long, spans {SPANS_TYPE}"
    )
