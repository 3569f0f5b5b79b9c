"""Exact string similarity self-join by Levenshtein distance.

If a string is split into k+1 segments, k edits leave at least one segment intact, at nearly the same position in
the other string (Pass-Join, Li et al. 2011). Only strings that share a segment therefore need to be compared.
Names often share one, such as a common first word or legal form. With the shared segment removed, the remainders
are still within k edits, so an oversized bucket is split recursively on those remainders until it is small.
No pair is missed, regardless of string length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    reverse,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from txlake.operators.pairs import tiled_join
from txlake.operators.skew import lookup_join
from txlake.workspace import materialize

# Buckets needing at most this many comparisons per entry are compared directly; another split costs about as much.
COMPARISONS_PER_ENTRY = 64


def find_fuzzy_matches(
    texts: DataFrame,
    max_distance: int,
    within: Sequence[str] = (),
    comparisons_per_entry: int = COMPARISONS_PER_ENTRY,
) -> DataFrame:
    """Return all pairs ``text_a`` < ``text_b`` at most ``max_distance`` edits apart, with their ``distance``.

    ``texts`` must hold distinct, non-null values of ``text`` and the ``within`` columns. The ``within`` columns are
    blocking keys: both sides of a pair must match on them.
    """
    entries = build_initial_entries(texts.select(*within, "text"), max_distance, within)
    finalized = []
    while True:
        entries = materialize(entries, "segments")
        oversized = materialize(
            _find_oversized_buckets(entries, max_distance, comparisons_per_entry),
            "crowded",
        )
        if oversized.isEmpty():
            finalized.append(entries)
            break
        finalized.append(
            lookup_join(entries, oversized.select("bucket"), ["bucket"], "left_anti")
        )
        entries = split_buckets(
            lookup_join(entries, oversized, ["bucket"], "inner"), max_distance
        ).select(entries.columns)
    return _compare(reduce(DataFrame.unionByName, finalized), max_distance, within)


def build_initial_entries(
    texts: DataFrame, max_distance: int, within: Sequence[str] = ()
) -> DataFrame:
    """Assign texts to a ``bucket`` by length, with the full text as the initial remainder (``rest``).

    Each text is emitted once as the shorter side of a pair, with a null ``longer_by``, and once as the longer side
    for every possible length difference.
    """
    length_diffs = array(
        lit(None).cast("int"), *(lit(diff) for diff in range(max_distance + 1))
    )
    entries = texts.select(
        "*", explode(length_diffs).alias("longer_by"), col("text").alias("rest")
    )
    return entries.withColumn("bucket", xxhash64(*within, _shorter_length()))


def _shorter_length() -> Column:
    return length("rest") - coalesce("longer_by", lit(0))


def _common_prefix_length(left: Column, right: Column) -> Column:
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    return (
        when(left == right, length(left))
        .otherwise(array_position(char_matches, False) - 1)
        .cast("int")
    )


def remainder_bounds() -> list[Column]:
    """Return per-bucket aggregates: the minimum remainder length (``width``) and bounds for ``with_common_affixes``."""
    return [
        F.min(length("rest")).alias("width"),
        F.min("rest").alias("first"),
        F.max("rest").alias("last"),
        F.min(reverse("rest")).alias("first_reversed"),
        F.max(reverse("rest")).alias("last_reversed"),
    ]


def with_common_affixes(buckets: DataFrame) -> DataFrame:
    """Add the common ``prefix`` and ``suffix`` lengths of each bucket's remainders, given its ``remainder_bounds``."""
    prefix = _common_prefix_length(col("first"), col("last"))
    suffix = _common_prefix_length(col("first_reversed"), col("last_reversed"))
    return buckets.withColumn("prefix", prefix).withColumn(
        "suffix", least(suffix, col("width") - col("prefix"))
    )


def _find_oversized_buckets(
    entries: DataFrame, max_distance: int, comparisons_per_entry: int
) -> DataFrame:
    """Return the buckets worth splitting, with the common prefix and suffix lengths of their remainders.

    A bucket whose shortest remainder is no longer than ``max_distance`` is not split: its texts are similar anyway.
    """
    n_short = col("shorter")
    n_long = col("longer")
    width = col("width")
    buckets = entries.groupBy("bucket").agg(
        count_if(col("longer_by").isNull()).cast("double").alias("shorter"),
        count("longer_by").alias("longer"),
        *remainder_bounds(),
    )
    oversized = buckets.where(
        (n_short * n_long > comparisons_per_entry * (n_short + n_long))
        & (width > max_distance)
    )
    return with_common_affixes(oversized).select("bucket", "prefix", "suffix")


def split_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each entry to one sub-bucket per candidate segment, and remove that segment from its remainder."""
    remainder = col("rest")
    segment = col("part")
    shift = col("shift")
    length_diff = col("longer_by")
    trimmed = remainder.substr(
        col("prefix") + 1, length(remainder) - col("prefix") - col("suffix")
    )
    alignments = [
        struct(lit(index).alias("part"), lit(offset).alias("shift"))
        for index in range(max_distance + 1)
        for offset in range(-index, index + 1)
    ]
    # With at most `segment` edits before the intact segment, the rest must cover the remaining length difference.
    feasible = when(length_diff.isNull(), shift == 0).otherwise(
        F.abs(length_diff - shift) <= max_distance - segment
    )
    start, end = (
        floor(index * _shorter_length() / (max_distance + 1)).cast("int") + shift
        for index in (segment, segment + 1)
    )
    return (
        entries.withColumn("rest", trimmed)
        .select("*", inline(array(*alignments)))
        .where(feasible & (start >= 0) & (end <= length(remainder)))
        .withColumns(
            {
                "bucket": xxhash64(
                    "bucket", segment, remainder.substr(start + 1, end - start)
                ),
                "rest": concat(F.left(remainder, start), substr(remainder, end + 1)),
            }
        )
    )


def _compare(entries: DataFrame, max_distance: int, within: Sequence[str]) -> DataFrame:
    join_keys = [*within, "bucket"]
    shorter = entries.where(col("longer_by").isNull()).select(
        *join_keys, col("text").alias("shorter")
    )
    longer = entries.dropna(subset="longer_by").select(
        *join_keys, "longer_by", col("text").alias("longer")
    )
    return (
        tiled_join(shorter, longer, join_keys, "shorter", "longer")
        .where((col("longer_by") > 0) | (col("shorter") < col("longer")))
        .select(
            *within,
            least("shorter", "longer").alias("text_a"),
            greatest("shorter", "longer").alias("text_b"),
            levenshtein("shorter", "longer", max_distance).alias("distance"),
        )
        .where(col("distance") > 0)
        .distinct()
    )
