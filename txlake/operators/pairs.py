"""Skew-resistant pair generation that avoids a full self-join of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from txlake.operators.skew import is_small, lookup_join, task_count
from txlake.workspace import materialize

TILE_ROWS = 1024


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join, splitting each large key into tiles that are distributed across tasks.

    The tiles of a key form a grid. Each left row is hashed by id to one grid row, and each right row to one
    grid column. Both inputs are read more than once, so they should be materialized.
    """
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    is_left = col("_left")
    grid_sizes = (
        tagged_keys.groupBy(*keys)
        .agg(
            ceil(count_if(is_left) / tile_rows).alias("_lines"),
            ceil(count_if(~is_left) / tile_rows).alias("_columns"),
        )
        .where(col("_lines") * col("_columns") > 1)
    )
    grid_sizes = materialize(grid_sizes, "tiles")

    def assign_tiles(
        df: DataFrame, id_col: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        with_grid_size = lookup_join(df, grid_sizes, keys).fillna(
            1, [hash_axis, replicate_axis]
        )
        return (
            with_grid_size.withColumn(
                hash_axis, pmod(xxhash64(id_col), hash_axis)
            ).withColumn(
                replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
            )
            # Fix the partition count, because AQE would size partitions by join input rather than output.
            .repartition(task_count(df.sparkSession), *tile_keys)
        )

    tile_keys = [*keys, "_lines", "_columns"]
    left_tiled = assign_tiles(left, left_id, "_lines", "_columns")
    right_tiled = assign_tiles(right, right_id, "_columns", "_lines")
    return left_tiled.join(right_tiled, tile_keys).drop("_lines", "_columns")


def _materialize_unless_broadcast(pairs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Materialize ``pairs`` unless ``dimension`` is broadcast, so that hot key detection doesn't recompute them."""
    return pairs if is_small(dimension) else materialize(pairs, "pairs")


def enrich_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Join each pair to the columns of both its members, suffixed ``_a`` and ``_b``. Hot keys are salted.

    The first column of ``members`` is the join key, which ``pairs`` must contain with both suffixes.
    """
    enriched = pairs = _materialize_unless_broadcast(pairs, members)
    for side in "ab":
        side_members = members.toDF(*(f"{column}_{side}" for column in members.columns))
        enriched = lookup_join(
            enriched, side_members, side_members.columns[:1], "inner", hot=pairs
        )
    return enriched


def find_overlapping_pairs(
    memberships: DataFrame, distinct: Column | None = None, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all member pairs ``a`` < ``b`` that share at least two groups, with the exact count in ``shared``.

    ``memberships`` must be materialized and hold distinct, non-null ``member`` and ``group`` values. If ``distinct``
    is an expression over ``group``, its distinct values among the shared groups are counted as ``shared_distinct``.

    If two members share two groups, at least one of those is neither member's largest. Candidate generation can
    therefore skip each member's largest group (prefix filtering, Chaudhuri et al. 2006), and a lookup join corrects
    the count afterwards. The largest group overall is never self-joined, regardless of its size.
    """
    group_sizes = (
        memberships.groupBy("group")
        .agg(count("*").alias("size"))
        .where(col("size") > 1)
    )
    group_order = struct("size", "group")
    with_group_size = lookup_join(memberships, group_sizes, ["group"], "inner")
    largest_groups = with_group_size.groupBy("member").agg(
        F.max(group_order).alias("largest")
    )
    prefixes = lookup_join(with_group_size, largest_groups, ["member"], "inner").where(
        col("group") != col("largest.group")
    )
    prefixes = materialize(prefixes.select("member", "group", "largest"), "prefixes")

    def select_side(side: str) -> DataFrame:
        return prefixes.select(
            "group", col("member").alias(side), col("largest").alias(f"largest_{side}")
        )

    aggregations = [count("*").alias("shared")]
    if distinct is not None:
        aggregations.append(collect_set(distinct).alias("values"))
    candidates = (
        tiled_join(select_side("a"), select_side("b"), ["group"], "a", "b", tile_rows)
        .where(col("a") < col("b"))
        .groupBy("a", "b", "largest_a", "largest_b")
        .agg(*aggregations)
    )

    # Of the two skipped groups, only the smaller can be shared: the larger outranks all of the other member's groups.
    a_is_smaller = col("largest_a") <= col("largest_b")
    probes = candidates.withColumns(
        {
            "member": when(a_is_smaller, col("b")).otherwise(col("a")),
            "group": least("largest_a", "largest_b")["group"],
        }
    )
    membership_flags = memberships.withColumn("also", lit(1))
    probed = lookup_join(
        _materialize_unless_broadcast(probes, membership_flags),
        membership_flags,
        ["member", "group"],
    )
    count_cols = [(col("shared") + coalesce("also", lit(0))).alias("shared")]
    if distinct is not None:
        adds_new_value = col("also").isNotNull() & ~array_contains("values", distinct)
        count_cols.append(
            (size("values") + adds_new_value.cast("long")).alias("shared_distinct")
        )
    return probed.select("a", "b", *count_cols).where(col("shared") >= 2)
