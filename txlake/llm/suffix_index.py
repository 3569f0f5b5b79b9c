"""An incremental corpus index of sparse suffix arrays, built with the logarithmic method (Bentley and Saxe 1980).

Each batch of documents gets a suffix array: a table of blocks, each sorted up to the full match length. It is
merge-scanned against the existing levels, block by block and without a shuffle. The common prefixes of adjacent
suffixes give the long matches, compared on the actual bytes. Levels with equal batch counts are then merged.
As a result, n batches produce at most log2(n) + 1 levels, each suffix is rewritten at most log2(n) times, and
earlier documents are never reread.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline

from txlake.llm.scratch import ScratchSpace, compute_bucket_count, shuffle_cleanup
from txlake.llm.spans import merge_spans, span
from txlake.llm.suffix_blocks import SuffixBlocks
from txlake.llm.suffix_sampling import SUFFIXES_PER_CHUNK, NO_SEEDS, sample_suffixes
from txlake.llm.tables import select_content_bytes
from txlake.llm.windows import ROUTE_BASE
from txlake.workspace import session_setting

BLOCKS_PER_FILE = 8
# Spark's default limit on the number of buckets in a table.
MAX_FILES = 100_000

_SPAN_SCHEMA = "doc_id long, begin long, end long"
_SPAN_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "begin", "end")]
)
# A row holds either ``suffixes`` or ``copies``: the spans of duplicate records, only one of which stays in the array.
_ROW_SCHEMA = f"bucket int, suffixes binary, copies array<struct<{_SPAN_SCHEMA}>>"
_ROW_ARROW_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        ("suffixes", pa.binary()),
        ("copies", pa.list_(_SPAN_ARROW_TYPE)),
    ]
)
# Blocks are large and already compressed.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def _merge_adjacent_spans(spans: np.ndarray) -> pa.StructArray:
    """Merge overlapping and adjacent (doc_id, begin, end) rows within each document."""
    doc_ids, begins = spans[np.lexsort((spans[:, 1], spans[:, 0])), :2].T
    ends = spans[np.lexsort((spans[:, 2], spans[:, 0])), 2]
    is_start = np.ones(len(spans), bool)
    is_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (begins[1:] > ends[:-1])
    return pa.StructArray.from_arrays(
        [doc_ids[is_start], begins[is_start], ends[np.roll(is_start, -1)]],
        _SPAN_ARROW_TYPE.names,
    )


def _build_duplicates_batch(bucket: int, duplicate_spans: np.ndarray) -> pa.RecordBatch:
    spans = _merge_adjacent_spans(duplicate_spans)
    row = pa.record_batch(
        [[bucket], [None], pa.ListArray.from_arrays([0, len(spans)], spans)],
        schema=_ROW_ARROW_SCHEMA,
    )
    return row[: len(spans)]


def build_suffix_rows(
    documents: DataFrame, blocks: SuffixBlocks, buckets: int, hot_seeds: np.ndarray
) -> DataFrame:
    """Return the sampled suffixes, each with its ``bucket``. Records are deduplicated per chunk before the shuffle."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, seeds in sample_suffixes(batches, blocks, hot_seeds):
            suffixes, duplicate_spans, source_indices = blocks.merge([chunk])
            bucket_ids = (
                seeds[source_indices] * np.uint64(ROUTE_BASE) >> np.uint64(32)
            ) % np.uint64(buckets)
            record_buffer = pa.py_buffer(suffixes.view(np.uint8))
            records = pa.Array.from_buffers(
                pa.binary(suffixes.itemsize), len(bucket_ids), [None, record_buffer]
            )
            columns = [
                bucket_ids.astype(np.int32),
                records.cast(pa.binary()),
                pa.nulls(len(bucket_ids), pa.list_(_SPAN_ARROW_TYPE)),
            ]
            yield pa.record_batch(columns, schema=_ROW_ARROW_SCHEMA)
            yield _build_duplicates_batch(
                int(chunk["doc_id"][0]) % buckets, duplicate_spans
            )

    return select_content_bytes(documents).mapInArrow(assign_buckets, _ROW_SCHEMA)


@dataclass(frozen=True)
class IndexLevel:
    """A suffix array covering ``batches`` document batches, registered in the catalog as ``table``."""

    batches: int
    table: str
    folder: ScratchSpace


class SuffixIndex:
    """The index levels and the long matches found so far. Its tables are dropped when the ``with`` block exits.

    ``length`` is the minimum match length in bytes. Each level has one block per bucket, and a task holds one bucket's
    blocks at a time. ``hot_seeds`` is the result of ``find_hot_seeds`` on the expected documents and limits skew in
    block sizes. Neither ``buckets`` nor ``hot_seeds`` affects the matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        length: int,
        buckets: int,
        hot_seeds: np.ndarray = NO_SEEDS,
    ):
        self._spark = spark
        self._blocks = SuffixBlocks(length)
        self._buckets = buckets
        self._crowded = hot_seeds
        self._files = min(
            compute_bucket_count(spark, buckets, least=1, most=BLOCKS_PER_FILE),
            MAX_FILES,
        )
        self._scratch = ScratchSpace(spark, "suffix-matches")
        self._found: list[DataFrame] = []
        self.levels: list[IndexLevel] = []

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *_: object) -> None:
        while self.levels:
            self._drop(self.levels.pop())
        self._scratch.remove()

    def add(self, documents: DataFrame, last: bool = False) -> None:
        """Index a batch and record the matches within it and against all earlier batches.

        Merging levels only benefits later batches, so ``last`` defers it until another batch is added.
        """
        with session_setting(
            self._spark,
            "spark.sql.parquet.columnarReaderBatchSize",
            str(BLOCKS_PER_FILE),
        ):
            self._merge_equal_levels()
            self.levels.append(self._write(self._sorted(documents), batches=1))
            *older_levels, new_level = self.levels
            duplicate_spans = self._spark.table(new_level.table).select(
                inline("copies")
            )
            self._found.append(
                self._scratch.store(
                    self._merge_scan(new_level, older_levels).unionByName(
                        duplicate_spans
                    )
                )
            )
            if not last:
                self._merge_equal_levels()

    def matches(self) -> DataFrame:
        """Return the merged ``spans`` that repeat in the batches added so far, for each ``doc_id`` that has any."""
        match_spans = reduce(
            DataFrame.unionByName,
            self._found or [self._spark.createDataFrame([], _SPAN_SCHEMA)],
        )
        return match_spans.groupBy("doc_id").agg(
            merge_spans(collect_list(span(col("begin"), col("end")))).alias("spans")
        )

    def _sorted(self, documents: DataFrame) -> DataFrame:
        blocks = self._blocks

        def sort_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            bucket = key[0].as_py()
            block = np.empty(0, blocks.record)
            pending = []
            for batch in batches:
                yield batch.filter(batch["copies"].is_valid()).cast(_ROW_ARROW_SCHEMA)
                pending.append(
                    np.frombuffer(
                        b"".join(batch["suffixes"].drop_null().to_pylist()),
                        blocks.record,
                    )
                )
                # Merge incrementally so each record is held in memory once, however many tasks send it.
                if sum(map(len, pending)) > max(len(block), SUFFIXES_PER_CHUNK):
                    (block, duplicate_spans, _), pending = (
                        blocks.merge([block, *pending]),
                        [],
                    )
                    yield _build_duplicates_batch(bucket, duplicate_spans)
            block, duplicate_spans, _ = blocks.merge([block, *pending])
            yield _build_duplicates_batch(bucket, duplicate_spans)
            yield pa.record_batch(
                [[bucket], [blocks.pack(block)], [None]], schema=_ROW_ARROW_SCHEMA
            )

        partitioned = build_suffix_rows(
            documents, blocks, self._buckets, self._crowded
        ).repartition(self._files, "bucket")
        return partitioned.groupBy("bucket").applyInArrow(sort_bucket, _ROW_SCHEMA)

    def _array(self, level: IndexLevel, name: str = "suffixes") -> DataFrame:
        return (
            self._spark.table(level.table)
            .select("bucket", col("suffixes").alias(name))
            .dropna()
        )

    def _merge_scan(
        self, new_level: IndexLevel, older_levels: Sequence[IndexLevel]
    ) -> DataFrame:
        blocks = self._blocks
        joined = self._array(new_level)
        for i, level in enumerate(older_levels):
            joined = joined.join(
                self._array(level, f"level_{i}").hint("merge"), "bucket", "left"
            )

        def scan_bucket(bucket: pa.Table) -> pa.Table:
            new_block, *older_blocks = (
                blocks.unpack(level[0].as_py())
                for level in bucket.columns[1:]
                if level[0].is_valid
            )
            return pa.Table.from_struct_array(
                _merge_adjacent_spans(blocks.scan(new_block, older_blocks))
            )

        return joined.groupBy("bucket").applyInArrow(scan_bucket, _SPAN_SCHEMA)

    def _merge_equal_levels(self) -> None:
        blocks = self._blocks

        def merge_bucket(older: pa.Table, newer: pa.Table) -> pa.Table:
            rows = older.to_pylist() + newer.to_pylist()
            block, _, _ = blocks.merge([blocks.unpack(row["suffixes"]) for row in rows])
            return pa.table(
                [[rows[0]["bucket"]], [blocks.pack(block)], [None]],
                schema=_ROW_ARROW_SCHEMA,
            )

        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            older, newer = self.levels[-2:]
            cogrouped = (
                self._array(older)
                .groupBy("bucket")
                .cogroup(self._array(newer).groupBy("bucket"))
            )
            self.levels[-2:] = [
                self._write(
                    cogrouped.applyInArrow(merge_bucket, _ROW_SCHEMA),
                    older.batches + newer.batches,
                )
            ]
            self._drop(older)
            self._drop(newer)

    def _write(self, suffix_array: DataFrame, batches: int) -> IndexLevel:
        level = IndexLevel(
            batches,
            f"suffix_level_{uuid.uuid4().hex}",
            ScratchSpace(self._spark, "suffix-level"),
        )
        writer = suffix_array.write.bucketBy(self._files, "bucket").options(
            **_BLOCK_WRITE_OPTIONS
        )
        with shuffle_cleanup(self._spark):
            writer.saveAsTable(level.table, "parquet", path=level.folder.new_path())
        return level

    def _drop(self, level: IndexLevel) -> None:
        self._spark.sql(f"DROP TABLE {level.table}")
        level.folder.remove()
