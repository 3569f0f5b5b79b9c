"""Parquet tables updated in atomic, named batches, for idempotent loads.

Each write attempt goes to a new folder and is committed once Spark writes its ``_SUCCESS`` marker there. An interrupted
write is therefore invisible, existing data stays readable throughout, and rewriting a committed batch is a no-op.
A table supports one writer at a time. Nothing is overwritten or deleted, including superseded folders.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, to_date, unix_date

from txlake.operators.dedup import latest_per_key
from txlake.operators.sieve import BloomFilter
from txlake.operators.skew import estimated_bytes, is_small, join_null_safe
from txlake.sources.files import glob_paths
from txlake.sources.parquet import writer_with_success_marker

_BATCH_NAME = r"[A-Za-z0-9_.-]+"
_COMMIT_PATH_PATTERN = re.compile(
    rf"/\d{{10}}-[0-9a-f]{{8}}-(full|added|merged)-({_BATCH_NAME})/_SUCCESS\Z"
)
_COMPACTION_PREFIX = "_compaction-"

# The number of delta folders allowed before compaction, and the number of key ranges used to prune a scan.
MAX_APPEND_BATCHES = 8
_NUM_KEY_RANGES = 32


class _Commit(NamedTuple):
    batch: str
    kind: str
    folder: str


class BatchTable:
    """A table of append or replace batches. An instance sees its own writes and those committed before its creation."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._schema = None
        matches = (
            _COMMIT_PATH_PATTERN.search(marker)
            for marker in glob_paths(spark, f"{self.path}/*/_SUCCESS")
        )
        self._commits = [
            _Commit(m[2], m[1], m.string.rpartition("/")[0]) for m in matches if m
        ]

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, in commit order."""
        return [
            commit.batch
            for commit in self._commits
            if not commit.batch.startswith(_COMPACTION_PREFIX)
        ]

    @property
    def folders(self) -> list[str]:
        """The folders in the current snapshot: the base, followed by any compacted or uncompacted deltas."""
        folders: list[str] = []
        for commit in self._commits:
            folders = [
                *folders[: {"full": 0, "merged": 1, "added": None}[commit.kind]],
                commit.folder,
            ]
        return folders

    def append(self, df: DataFrame, batch: str) -> DataFrame:
        """Append a batch unless it is already committed, and return the stored batch."""
        return self._write(df, batch, "added")

    def replace(self, df: DataFrame, batch: str) -> DataFrame:
        """Replace the table contents with ``df`` unless the batch is already committed, and return the stored batch."""
        return self._write(df, batch, "full")

    def compact(
        self,
        sort_columns: Sequence[str],
        max_deltas: int = MAX_APPEND_BATCHES,
        settle: Callable[..., DataFrame] | None = None,
    ) -> None:
        """Compact the delta folders into one, range-partitioned by ``sort_columns``, once they exceed ``max_deltas``.

        If the deltas have reached a quarter of the base's size, the base is rewritten with them, which keeps write cost
        proportional to the data loaded. The optional ``settle`` callback can drop superseded rows.
        """
        base, *deltas = self.folders
        if len(deltas) <= max_deltas:
            return
        full_rewrite = 4 * estimated_bytes(
            self.read_folders(deltas)
        ) >= estimated_bytes(self.read_folders([base]))
        df = self.read() if full_rewrite else self.read_folders(deltas)
        df = settle(df) if settle else df
        self._write(
            df.orderBy(*sort_columns),
            f"{_COMPACTION_PREFIX}{len(self._commits)}",
            "full" if full_rewrite else "merged",
        )

    def read(self) -> DataFrame:
        return self.read_folders(self.folders)

    def read_batch(self, batch: str) -> DataFrame:
        return self.read_folders(
            [commit.folder for commit in self._commits if commit.batch == batch]
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"No such batch has been stored in {self.path}")
        if self._schema is None:
            self._schema = self.spark.read.parquet(self._commits[-1].folder).schema
        return self.spark.read.schema(self._schema).parquet(*folders)

    def _write(self, df: DataFrame, batch: str, kind: str) -> DataFrame:
        if not re.fullmatch(_BATCH_NAME, batch):
            raise ValueError(
                f"A batch name may hold letters, digits, dots, dashes and underscores: {batch!r}"
            )
        if batch not in self.batches:
            folder = f"{self.path}/{len(self._commits):010d}-{uuid.uuid4().hex[:8]}-{kind}-{batch}"
            writer_with_success_marker(df).parquet(folder)
            self._commits.append(_Commit(batch, kind, folder))
            self._schema = df.schema
        return self.read_batch(batch)


def compute_key_ranges(df: DataFrame, column: str) -> list[tuple[Column, Column]]:
    """Return the (min, max) bounds of a few ranges that cover a column's values. An outlier gets its own range."""
    value = col(column)
    data_type = df.schema[column].dataType
    day = unix_date(to_date(value))
    ordinal = {"int": value, "bigint": value, "date": day, "timestamp_ntz": day}.get(
        data_type.simpleString(), lit(0)
    )
    low, high = (bound or 0 for bound in df.agg(F.min(ordinal), F.max(ordinal)).first())
    bucket = floor(
        (ordinal.cast("double") - low) * _NUM_KEY_RANGES / float(high - low + 1)
    ).alias("cell")
    bucket_bounds = (
        df.groupBy(bucket)
        .agg(F.min(value).cast("string"), F.max(value).cast("string"))
        .collect()
    )
    return [
        (lit(lower).cast(data_type), lit(upper).cast(data_type))
        for _, lower, upper in bucket_bounds
    ]


def filter_by_keys(
    stored_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large stored table whose keys appear in ``keys_df``.

    Range predicates on the leading key let the scan skip irrelevant files. A Bloom filter then drops most non-matching
    rows before the shuffle, even if ``keys_df`` is too large to broadcast. Unless ``keys_df`` has a null key, the join
    uses plain equality, so that grouping the result by the keys needs no second shuffle.
    """
    keys_df = keys_df.select(*keys)
    if is_small(stored_df):
        return join_null_safe(stored_df, keys_df, keys, "left_semi")
    leading_key = col(keys[0])
    range_filters = (
        leading_key.between(lower, upper)
        for lower, upper in compute_key_ranges(keys_df, keys[0])
    )
    stored_df = stored_df.where(reduce(or_, range_filters, leading_key.isNull()))
    cast_keys = (
        col(key).try_cast(stored_df.schema[key].dataType).alias(key) for key in keys
    )
    stored_df = BloomFilter.of(keys_df.select(*cast_keys)).passed(stored_df)
    if not keys_df.where(reduce(or_, map(isnull, keys))).isEmpty():
        return join_null_safe(stored_df, keys_df, keys, "left_semi")
    key_aliases = {key: f"_wanted_{key}" for key in keys}
    join_condition = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return stored_df.join(
        keys_df.withColumnsRenamed(key_aliases), join_condition, "left_semi"
    )


class UpsertTable:
    """A merge-on-read table that keeps the latest row per key by ``order_by``, regardless of batch arrival order.

    A merge writes only its own rows as a delta, and reads reconcile the deltas with the base without shuffling the base.
    Deltas are compacted once there are more than ``min_merges``. Deletes are stored as tombstone rows, so they take
    precedence over older versions that arrive late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        min_merges: int = MAX_APPEND_BATCHES,
    ):
        self._files = BatchTable(spark, path)
        self._keys = list(keys)
        self._order = list(order_by)
        self._min_merges = min_merges

    @property
    def batches(self) -> list[str]:
        return self._files.batches

    def merge(self, df: DataFrame, batch: str, one_per_key: bool = False) -> None:
        """Upsert a batch unless it is already committed. Set ``one_per_key`` to skip deduplication if keys are unique."""
        if batch in self.batches:
            return
        latest_df = df if one_per_key else self._latest(df)
        self._files.append(latest_df, batch)
        self._files.compact(self._keys, self._min_merges, self._latest)

    def merged_in(self, batch: str) -> DataFrame:
        """Return the rows written by a batch, including any that have since been superseded."""
        return self._files.read_batch(batch)

    def read(self) -> DataFrame:
        folders = self._files.folders
        base_df = self._files.read_folders(folders[:1])
        return (
            self._settle(base_df, self._files.read_folders(folders[1:]))
            if folders[1:]
            else base_df
        )

    def rows_for(self, keys_df: DataFrame, without: Sequence[str] = ()) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, dropping the ``without`` columns to shuffle less data."""
        return self._latest(
            filter_by_keys(self._files.read().drop(*without), keys_df, self._keys)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._order)

    def _settle(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        changed_keys = delta_df.select(self._keys).distinct()
        unchanged_df, matched_df = (
            join_null_safe(base_df, changed_keys, self._keys, how)
            for how in ("left_anti", "left_semi")
        )
        return unchanged_df.unionByName(self._latest(matched_df.unionByName(delta_df)))
