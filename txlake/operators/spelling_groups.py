"""Spanning edges for clustering strings by edit distance, without generating every matching pair.

Strings that are identical except for one gap of at most one character are all one edit apart, so linking each to
the minimum of them is enough. This connects most clusters of names, such as numbered branches. The segment search of
``edit_distance`` then finds the remaining edges, skipping pairs that are already connected. A bucket whose strings
all match each other is joined through the deletion neighbourhoods of the few positions in which they differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    isnull,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txlake.operators.components import connected_components, relabel
from txlake.operators.edit_distance import (
    COMPARISONS_PER_ENTRY,
    split_buckets,
    build_initial_entries,
    remainder_bounds,
    with_common_affixes,
)
from txlake.operators.pairs import tiled_join
from txlake.operators.skew import lookup_join
from txlake.workspace import materialize

# Longer strings skip the single-edit pass. The segment search handles them and is exact on its own.
_GAP_SEARCH_LENGTH = 80


def find_spanning_edges(
    texts: DataFrame,
    max_distance: int,
    comparisons_per_entry: int = COMPARISONS_PER_ENTRY,
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same components as all ``text`` pairs within ``max_distance`` edits.

    ``texts`` must be materialized and hold distinct, non-null values. ``max_distance`` must be at least 1.
    """
    initial_components = connected_components(_single_edit_edges(texts))
    labeled = relabel(
        texts.withColumn("group", col("text")), initial_components, "group"
    )
    entries, edge_dfs, compare_dfs = (
        build_initial_entries(labeled, max_distance),
        [initial_components.toDF("src", "dst")],
        [],
    )
    while True:
        entries = materialize(entries, "segments")
        buckets = materialize(
            _find_candidate_buckets(entries, max_distance, comparisons_per_entry),
            "open-buckets",
        )
        plans = {plan for plan, in buckets.select("plan").distinct().collect()}
        entries_by_plan = {
            plan: lookup_join(
                entries, buckets.where(col("plan") == plan), ["bucket"], "inner"
            )
            for plan in plans
        }
        if "compare" in plans:
            compare_dfs.append(
                entries_by_plan["compare"].select(
                    "bucket", "text", "group", "longer_by", "main"
                )
            )
        if "alike" in plans:
            edge_dfs.append(
                _clique_bucket_edges(entries_by_plan["alike"], max_distance)
            )
        if "cut" not in plans:
            break
        entries = split_buckets(entries_by_plan["cut"], max_distance).select(
            entries.columns
        )
    if compare_dfs:
        edge_dfs.append(
            _cross_group_edges(
                materialize(reduce(DataFrame.union, compare_dfs), "settled"),
                max_distance,
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def _within_edit_distance(
    left: Column | str, right: Column | str, max_distance: int
) -> Column:
    return levenshtein(left, right, max_distance) >= 0


def _single_edit_edges(texts: DataFrame) -> DataFrame:
    text = col("text")

    def hash_around_gap(gap: Column) -> Column:
        # An even gap index falls between two characters, and an odd one replaces a character.
        prefix_length = shiftright(gap, 1)
        return xxhash64(
            F.left(text, prefix_length), substr(text, gap - prefix_length + 1)
        )

    keys = explode(
        transform(sequence(lit(0), 2 * length(text)), hash_around_gap)
    ).alias("key")
    keyed = materialize(
        texts.where(length(text) <= _GAP_SEARCH_LENGTH).select(text.alias("src"), keys),
        "gaps",
    )
    representatives = (
        keyed.groupBy("key")
        .agg(F.min("src").alias("dst"), count("*").alias("texts"))
        .where("texts > 1")
    )
    return (
        lookup_join(keyed, representatives, ["key"], "inner")
        .where(_within_edit_distance("src", "dst", 1))
        .select("src", "dst")
    )


def _find_candidate_buckets(
    entries: DataFrame, max_distance: int, comparisons_per_entry: int
) -> DataFrame:
    """Return the buckets that may yield a new edge, each with its ``main`` group and processing ``plan``."""
    num_shorter = col("shorter")
    num_longer = col("longer")
    side_counts = count_if(isnull("longer_by")).cast("double").alias("shorter"), count(
        "longer_by"
    ).alias("longer")
    bucket_stats = (
        entries.groupBy("bucket", "group")
        .agg(*side_counts)
        .groupBy("bucket")
        .agg(
            F.max(struct(num_shorter * num_longer, "group"))["group"].alias("main"),
            (
                F.sum(num_shorter) * F.sum(num_longer) - F.max(num_shorter * num_longer)
            ).alias("comparisons"),
            F.sum(num_shorter + num_longer).alias("entries"),
        )
        .where("comparisons > 0")
    )
    within_budget = col("comparisons") <= comparisons_per_entry * col("entries")
    plan = (
        when(within_budget, "compare")
        .when(col("width") <= max_distance, "alike")
        .otherwise("cut")
    )
    with_affixes = with_common_affixes(
        bucket_stats.join(entries.groupBy("bucket").agg(*remainder_bounds()), "bucket")
    )
    return with_affixes.select("bucket", "main", "prefix", "suffix", plan.alias("plan"))


def _cross_group_edges(entries: DataFrame, max_distance: int) -> DataFrame:
    """Compare the entries of each bucket pairwise, skipping pairs within its main group."""
    is_main = col("group") == col("main")
    # The main group's shorter strings get their own sub-bucket, which joins only to other groups' longer strings.
    shorter = entries.where(isnull("longer_by")).select(
        "bucket", is_main, "text", "group"
    )
    sub_buckets = explode(when(is_main, lit([False])).otherwise(lit([False, True])))
    longer = entries.dropna(subset="longer_by").select(
        "bucket", sub_buckets, "text", "group"
    )
    join_sides = shorter.toDF("bucket", "half", "shorter", "src"), longer.toDF(
        "bucket", "half", "longer", "dst"
    )
    pairs = tiled_join(*join_sides, ["bucket", "half"], "shorter", "longer").where(
        col("src") != col("dst")
    )
    return pairs.where(_within_edit_distance("shorter", "longer", max_distance)).select(
        "src", "dst"
    )


def _clique_bucket_edges(entries: DataFrame, max_distance: int) -> DataFrame:
    """Return edges for buckets whose shorter strings differ in at most ``max_distance`` positions, forming a clique.

    At each such position, an alignment with a shorter string either matches its character or costs an edit, so it
    also holds for every other string with the same matched characters. One representative per combination of matched
    characters is therefore enough, and a longer string probes the combinations it can form from nearby characters.
    """
    is_shorter = isnull("longer_by")
    shorter = entries.where(is_shorter)
    reference_texts = shorter.groupBy("bucket").agg(F.min("text").alias("first"))
    mismatch_flags = posexplode(
        zip_with(
            split("text", ""),
            split("first", ""),
            lambda char, ref_char: char != ref_char,
        )
    )
    char_diffs = lookup_join(shorter, reference_texts, ["bucket"], "inner").select(
        "bucket", mismatch_flags.alias("place", "differs")
    )
    diff_positions = (
        char_diffs.where("differs")
        .groupBy("bucket")
        .agg(sort_array(collect_set("place")).alias("places"))
    )
    max_offset = when(is_shorter, 0).otherwise(max_distance)

    def extend_keys(keys: Column, position: Column) -> Column:
        nearby_positions = sequence(
            greatest(position - max_offset, lit(0)), position + max_offset
        )
        candidate_chars = array_union(
            transform(nearby_positions, lambda pos: substr("text", pos + 1, lit(1))),
            lit([""]),
        )
        return flatten(
            transform(
                candidate_chars,
                lambda char: transform(keys, lambda key: xxhash64(key, char)),
            )
        )

    keys = explode(
        aggregate(coalesce("places", array()), array("bucket"), extend_keys)
    ).alias("key")
    keyed = lookup_join(
        entries, materialize(diff_positions, "places"), ["bucket"]
    ).select(keys, "text", "group", "longer_by")
    keyed = materialize(keyed, "neighbourhoods")
    representatives = (
        keyed.where(is_shorter)
        .groupBy("key")
        .agg(F.min(struct("text", "group")).alias("chosen"))
    )
    matched = lookup_join(keyed, representatives, ["key"], "inner").where(
        _within_edit_distance("text", "chosen.text", max_distance)
    )
    return matched.select(col("group").alias("src"), col("chosen.group").alias("dst"))
