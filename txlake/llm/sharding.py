"""Range-partition records into shards of nearly equal byte size, using sampled splitters and built-in functions only.

Keys are sampled in proportion to record size, and the sample's quantiles split the key space into many more ranges
than shards. The ranges are then measured, and oversized ones are resampled and split again, this time also within
a heavy key. Each range is sorted in its own task, and a shard is a contiguous slice of the resulting order.

A heavy key that spans a shard boundary would either be split or unbalance both shards. Each heavy key that fits in
a shard is therefore pinned to a single shard, whose slice is reduced by the size of that key.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, count
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    lit,
    lpad,
    nvl2,
    pmod,
    row_number,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from txlake.llm.scratch import stored
from txlake.llm.spans import let
from txlake.llm.tables import NULL_DOC_ID, document_key, unwrap_rows

# Target number of ranges per shard, and the cap on the target range size. A range over twice its target is oversized.
RANGES_PER_SHARD = 64
RANGE_BYTES = 1 << 30
SAMPLES_PER_RANGE = 16

_Splitter = tuple[int, int]


@dataclass(frozen=True)
class _RangeStats:
    bytes: int
    unpinned_bytes: int
    divisible: bool


def _count_splitters_at_or_below(
    splitters: list[tuple[int, ...]], *columns: Column
) -> Column:
    """Count the sorted ``splitters`` at or below the row's ``columns``, by binary search over a single literal.

    Each value uses an order-preserving 8-byte encoding.
    """
    encoded_splitters = lit(
        b"".join(
            (value - NULL_DOC_ID).to_bytes(8)
            for splitter in splitters
            for value in splitter
        )
    )
    encoded_key = unhex(
        concat(
            *(
                lpad(F.hex(column.bitwiseXOR(NULL_DOC_ID)), 16, "0")
                for column in columns
            )
        )
    )
    steps = lit([1 << bit for bit in reversed(range(len(splitters).bit_length() + 1))])
    width = 8 * len(columns)

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            bound = substr(
                encoded_splitters, (index + step - 1) * width + 1, lit(width)
            )
            return when(
                (index + step <= len(splitters)) & (bound <= target), index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return let(encoded_key, binary_search)


def _create_range_lookup(spark: SparkSession, **columns: list[int]) -> DataFrame:
    """Create a lookup table with at most one row per range, which is small enough to broadcast."""
    return broadcast(
        spark.createDataFrame(
            pa.table({name: pa.array(v, pa.int64()) for name, v in columns.items()})
        )
    )


def _collect_range_stats(ranged_df: DataFrame) -> dict[int, _RangeStats]:
    divisible = (F.min("key") < F.max("key")) | (F.min("tie") < F.max("tie"))
    stats_df = ranged_df.groupBy("range").agg(
        F.sum("size"), F.sum("unpinned"), divisible
    )
    return {range_id: _RangeStats(*values) for range_id, *values in stats_df.collect()}


def _sample_quantile_splitters(
    oversized_df: DataFrame, target_bytes: float, attempt: int
) -> set[_Splitter]:
    """Return splitters at the size-weighted quantiles of a sample from each oversized range."""
    bytes_per_sample = target_bytes / SAMPLES_PER_RANGE
    uniform_hash = pmod(xxhash64(lit(attempt), "key", "id"), lit(1 << 40)) / (1 << 40)
    sampled_df = oversized_df.where(uniform_hash * bytes_per_sample < col("size"))
    weights_df = sampled_df.groupBy("range", "key", "tie").agg(
        F.sum(greatest(col("size"), lit(bytes_per_sample)))
    )

    splitters = set()
    running_bytes = defaultdict(float)
    for range_id, key, tiebreaker, weight in sorted(weights_df.collect()):
        if running_bytes[range_id] and running_bytes[range_id] + weight > target_bytes:
            splitters.add((key, tiebreaker))
            running_bytes[range_id] = 0
        running_bytes[range_id] += weight
    return splitters


def _isolate_largest_records(oversized_df: DataFrame) -> set[_Splitter]:
    """Return splitters that isolate each range's largest record, since sampling may miss its small neighbours."""
    largest_df = oversized_df.groupBy("range").agg(
        F.max(struct("size", "key", "tie")).alias("record")
    )
    largest_keys = largest_df.select("record.key", "record.tie").collect()
    return {
        (key, min(tiebreaker + offset, -NULL_DOC_ID - 1))
        for key, tiebreaker in largest_keys
        for offset in (0, 1)
    }


def _partition_into_ranges(
    records: DataFrame, target_bytes: float
) -> tuple[DataFrame, dict[int, _RangeStats]]:
    """Split ranges until no divisible one is oversized. Return the records with their range, and per-range stats."""
    splitters: set[_Splitter] = set()
    for attempt in count():
        ranged_df = records.withColumn(
            "range",
            _count_splitters_at_or_below(sorted(splitters), col("key"), col("tie")),
        )
        range_stats = _collect_range_stats(ranged_df)
        oversized_ids = [
            range_id
            for range_id, stats in range_stats.items()
            if stats.divisible and stats.bytes > 2 * target_bytes
        ]
        if not oversized_ids:
            return ranged_df, range_stats
        oversized_df = ranged_df.join(
            _create_range_lookup(records.sparkSession, range=oversized_ids),
            "range",
            "left_semi",
        )
        splitters |= _sample_quantile_splitters(oversized_df, target_bytes, attempt) | (
            _isolate_largest_records(oversized_df) if attempt else set()
        )


def _pin_heavy_keys(
    heavy_keys: dict[int, int], total_bytes: int, num_shards: int
) -> tuple[dict[int, int], list[int]]:
    """Return the shard of each heavy key that fits in one, and the shard boundaries as offsets in unpinned bytes."""
    loads = [(0, shard) for shard in range(num_shards)]
    pins = {}
    for size, key in sorted(
        (
            (size, key)
            for key, size in heavy_keys.items()
            if size * num_shards <= total_bytes
        ),
        reverse=True,
    ):
        load, pins[key] = loads[0]
        heapq.heapreplace(loads, (load + size, pins[key]))
    # Water-filling: unpinned bytes bring the shards up to a common target load, which some may already exceed.
    unpinned_bytes = total_bytes - sum(load for load, _ in loads)
    target_load = min(
        (unpinned_bytes + pinned_bytes) / n
        for n, pinned_bytes in enumerate(
            accumulate(load for load, _ in sorted(loads)), 1
        )
    )
    capacities = (
        max(target_load - load, 0)
        for load, _ in sorted(loads, key=lambda entry: entry[1])
    )
    return pins, [round(end) for end in accumulate(capacities)][:-1]


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "key", size: str = "size"
) -> DataFrame:
    """Add ``shard`` and a consecutive per-shard ``slot`` to rows with a ``doc_id``, an integer ``key`` and a ``size``.

    Rows with the same key go to the same shard, unless they alone exceed the target shard size. Slots are ordered by
    key and id, as are the shards except for their pinned keys. A shard deviates from the target size by at most about
    3% or one row, unless there is too little unpinned data to balance the shards. Only a bounded number of samples and
    statistics per range is collected to the driver. ``df`` is scanned several times, mostly just these three columns.

    Null keys and ids sort first, and a size that is null or below 1 is treated as 1. Duplicate rows each get a slot.
    Other columns are preserved, but existing ``shard`` and ``slot`` columns are replaced. Small inputs may leave some
    shards empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = df.sparkSession
    record_size = greatest(col(size).cast("long"), lit(1)).alias("size")
    sort_keys = document_key(key).alias("key"), document_key().alias("id")
    records = df.select(*sort_keys, record_size, struct("*").alias("row"))
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    target_bytes = total_bytes / max(
        num_shards * RANGES_PER_SHARD, ceil(total_bytes / RANGE_BYTES)
    )

    # A key is heavy if it has multiple rows that alone make a range oversized, so heavy keys are fewer than ranges.
    key_stats = records.groupBy("key").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    heavy_keys = dict(
        key_stats.where((col("rows") > 1) & (col("bytes") > 2 * target_bytes))
        .drop("rows")
        .collect()
    )
    pins, boundaries = _pin_heavy_keys(heavy_keys, total_bytes, num_shards)
    heavy_key_lookup = _create_range_lookup(
        spark,
        key=[*heavy_keys],
        heavy=[*heavy_keys.values()],
        pin=[*map(pins.get, heavy_keys)],
    )
    tiebreaker = nvl2("heavy", "id", lit(NULL_DOC_ID))
    unpinned_size = nvl2("pin", lit(0), "size")
    ranged_df, range_stats = _partition_into_ranges(
        records.join(heavy_key_lookup, "key", "left").withColumns(
            {"tie": tiebreaker, "unpinned": unpinned_size}
        ),
        target_bytes,
    )

    range_ids = sorted(range_stats)
    *bytes_before, _ = accumulate(
        (range_stats[range_id].unpinned_bytes for range_id in range_ids), initial=0
    )
    key_window = Window.partitionBy("range").orderBy("key")
    cumulative_bytes = F.sum("unpinned").over(key_window)
    key_bytes = F.sum("unpinned").over(key_window.rangeBetween(0, 0))
    key_midpoint = col("bytes_before") + cumulative_bytes - F.ceil(key_bytes / 2)
    assigned_df = (
        ranged_df.join(
            _create_range_lookup(spark, range=range_ids, bytes_before=bytes_before),
            "range",
        )
        .withColumn("middle", key_midpoint)
        .withColumn(
            "shard",
            coalesce(
                "pin", _count_splitters_at_or_below([*zip(boundaries)], col("middle"))
            ).cast("int"),
        )
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("range", "shard").orderBy("key", "id")
            ),
        )
    )
    assigned_df = stored(assigned_df.select("row", "shard", "range", "place"), "shards")
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("count")
    offsets = broadcast(
        assigned_df.groupBy("shard", "range").count().withColumn("before", rows_before)
    )
    added_columns = {"shard": col("shard"), "slot": col("before") + col("place") - 1}
    return unwrap_rows(assigned_df.join(offsets, ["shard", "range"]), added_columns)


def write_shards(assigned_df: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, where each file holds runs of slots in sorted order."""
    repartitioned_df = assigned_df.repartition(
        col("shard"), floor(col("slot") / file_rows)
    )
    repartitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
