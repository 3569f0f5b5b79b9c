"""Deduplication operators, implemented as aggregations so that rows are combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

COPIES_PER_TASK = 100_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the full row with the greatest ``order`` for each key. Nulls sort lowest.

    ``aggregates`` are computed over all rows of the key and added as extra columns.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    latest = max_by(struct(*value_columns), struct(*order)).alias("_newest")
    grouped = rows.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(
        *(c if c in keys else f"_newest.{c}" for c in rows.columns), *aggregates
    )


def count_copies(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def expand_copies(counts: DataFrame, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Invert ``count_copies``, adding a 1-based ``copy_number``.

    To avoid skew, a row with more than ``per_task`` copies is split into chunks of that size, which are
    repartitioned before they are exploded. Both branches reuse the same shuffle of the input.
    """
    copies = col("copies")
    chunk_start = col("_first")
    single_chunk = counts.where(copies <= per_task).withColumn(
        "_first", lit(1).cast("long")
    )
    multi_chunk = (
        counts.where(copies > per_task)
        .withColumn(
            "_first", explode(sequence(lit(1).cast("long"), copies, lit(per_task)))
        )
        .repartition(counts.sparkSession.sparkContext.defaultParallelism, "_first")
    )
    copy_numbers = sequence(chunk_start, least(chunk_start + (per_task - 1), copies))
    return (
        single_chunk.unionByName(multi_chunk)
        .withColumn("copy_number", explode(copy_numbers))
        .drop("_first")
    )
