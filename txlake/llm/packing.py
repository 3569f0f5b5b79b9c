"""Bin-pack tokenized pieces into training sequences without splitting them further.

Pieces of equal length are interchangeable, so the packing is planned once for the whole corpus from the length
histogram. The n-th piece of each length is then assigned to the plan's n-th slot for that length.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from txlake.llm.bin_plan import BinPattern, plan_bins
from txlake.llm.scratch import stored
from txlake.llm.tables import unwrap_rows
from txlake.operators.skew import task_count

_SLOT_RANGE_FIELDS = ("first_rank", "first_sequence", "first_offset", "copies")


def _build_slot_ranges_by_length(
    spark: SparkSession, plan: list[BinPattern]
) -> DataFrame:
    """Build a lookup table of each length's slot ranges, ordered by rank. A plan has only a few patterns per length."""
    ranges_by_length = defaultdict(list)
    next_rank = Counter()
    sequence_id = 0
    for items, num_bins in plan:
        offset = 0
        for length, copies in items:
            ranges_by_length[length].append(
                dict(
                    zip(
                        _SLOT_RANGE_FIELDS,
                        (next_rank[length], sequence_id, offset, copies),
                    )
                )
            )
            next_rank[length] += copies * num_bins
            offset += copies * length
        sequence_id += num_bins
    slot_ranges = pa.array(
        ranges_by_length.values(),
        pa.list_(pa.struct([(name, pa.int64()) for name in _SLOT_RANGE_FIELDS])),
    )
    return spark.createDataFrame(
        pa.table(
            {"length": pa.array(ranges_by_length, pa.int64()), "places": slot_ranges}
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` within it to rows with ``doc_id``, ``piece`` and ``length``.

    Combinations of pieces that provably dominate their alternatives are packed first, and the rest by best fit.
    Ranking within each length is salted, so the most common length does not skew a single task.

    Every row gets its own slot, including duplicates and rows with a null ``doc_id``; pieces of equal length are
    ordered by a hash of their ids. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns
    are overwritten. Empty input yields empty output. Raises ``ValueError`` if a length is null or doesn't fit.
    """
    spark = pieces.sparkSession
    salt = pmod(xxhash64("doc_id", "piece"), lit(task_count(spark))).alias("salt")
    salted_df = stored(
        pieces.select(col("length").cast("long"), salt, struct("*").alias("row")),
        "pieces",
    )
    plan = plan_bins(dict(salted_df.groupBy("length").count().collect()), capacity)

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("earlier"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    ranked_df = salted_df.join(rank_offsets_df, ["length", "salt"]).withColumn(
        "rank", col("earlier") + local_rank - 1
    )

    candidate_ranges = F.filter(
        "places", lambda slot_range: slot_range["first_rank"] <= col("rank")
    )
    assigned_df = (
        ranked_df.join(broadcast(_build_slot_ranges_by_length(spark, plan)), "length")
        .select(
            "row", "length", "rank", element_at(candidate_ranges, -1).alias("place")
        )
        .select(
            "row",
            "length",
            "place.*",
            (col("rank") - col("place.first_rank")).alias("nth"),
        )
    )
    sequence_id = expr("first_sequence + nth DIV copies")
    offset = expr("first_offset + nth % copies * length")
    return unwrap_rows(assigned_df, {"sequence_id": sequence_id, "offset": offset})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
