"""An exact Jaccard similarity self-join that exploits the relations between sets (Wang et al. 2017).

*Delta encoding.* A set that is similar to a central set, its pivot, is stored only as a delta from that pivot. Its
overlap with any other set is derived from the pivot's overlap and the delta. A pivot and its followers form a
*family*, which is known to be connected, so a group of near-duplicates needs no internal comparisons.

*Posting list skipping.* The posting lists of each set's rarest tokens are split into blocks by set size, and each
block is sorted by token position. A block scan stops at the first entry too late to reach the required overlap.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from txlake.llm.scratch import ScratchSpace
from txlake.llm.windows import iter_rows
from txlake.operators.skew import HotKeys, lookup_join, task_count

# Approximate number of index entries, and of delta tokens, that a task holds in memory at a time.
LIST_ENTRIES = 8_000
CHUNK_TOKENS = 100_000
# Minimum split size for either side (index or probe) of a posting list.
TILE_ENTRIES = 64

# Number of pivot assignment rounds. More rounds save comparisons but do not change the result.
PIVOT_ROUNDS = 2

_PAIR_SCHEMA = "src long, dst long"
_MEMBER_COLUMNS = ("set_id", "size", "tokens", "pivot", "added", "removed")


def _meets_jaccard_threshold(
    overlap: Column | int, total_size: Column | int, threshold_pct: int
) -> Column | bool:
    """Check whether two sets with combined size ``total_size`` and ``overlap`` shared tokens meet the threshold."""
    return overlap * (100 + threshold_pct) >= total_size * threshold_pct


def _join_on_set_id(sets: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on ``set_id``, which has no hot keys. The sets' tokens are not shuffled as long as ``ids`` is small."""
    return lookup_join(sets, ids, ["set_id"], how, hot=HotKeys(("set_id",)))


def _iter_pair_batches(pairs: Iterator[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    while unique_pairs := set(islice(pairs, 100_000)):
        yield pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*unique_pairs)],
            ["src", "dst"],
        )


def _sort_tokens_by_frequency(
    sets: DataFrame, threshold_pct: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the sets that could have a match, keeping only their shared ``tokens``, sorted rarest first."""
    set_tokens = sets.select(
        "set_id",
        F.size("tokens").cast("long").alias("size"),
        explode("tokens").alias("token"),
    )
    shared_tokens = scratch.store(
        set_tokens.groupBy("token").count().where("count > 1")
    )
    sorted_tokens = sort_array(collect_set(struct("count", "token")))["token"].alias(
        "tokens"
    )
    centrality = (F.sum(log("count")) / col("size")).cast("float").alias("centrality")
    sorted_sets = (
        lookup_join(set_tokens, shared_tokens, ["token"], "inner")
        .groupBy("set_id", "size")
        .agg(sorted_tokens, centrality)
    )
    return scratch.store(
        sorted_sets.where(
            F.size("tokens").cast("long") * 100 >= col("size") * threshold_pct
        )
    )


def _assign_pivots(
    sets: DataFrame, threshold_pct: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each set with its ``pivot`` (possibly itself) and the tokens ``added`` and ``removed`` relative to it.

    Sets are grouped by MinHash, and the most central set of each group is its candidate pivot.
    """
    followers, unassigned = [], sets
    for round_index in range(PIVOT_ROUNDS):
        keyed = unassigned.withColumn(
            "key",
            array_min(transform("tokens", lambda t: xxhash64(lit(round_index), t))),
        )
        most_central_id = max_by("set_id", struct("centrality", "set_id")).alias(
            "set_id"
        )
        pivot_ids = scratch.store(
            keyed.groupBy("key")
            .agg(most_central_id, count("*").alias("sets"))
            .where("sets > 1")
        )
        candidate_pivots = _join_on_set_id(sets, pivot_ids, "inner").select(
            "key", "set_id", "size", "tokens"
        )
        candidate_pivots = scratch.store(
            candidate_pivots.toDF("key", "pivot", "its_size", "its_tokens")
        )
        compared = lookup_join(keyed, candidate_pivots, ["key"], "inner").where(
            col("pivot") != col("set_id")
        )
        compared = compared.withColumns(
            {
                "added": array_except("tokens", "its_tokens"),
                "removed": array_except("its_tokens", "tokens"),
            }
        )
        is_similar = _meets_jaccard_threshold(
            (F.size("tokens") - F.size("added")).cast("long"),
            col("size") + col("its_size"),
            threshold_pct,
        )
        followers.append(
            scratch.store(compared.where(is_similar).select(*_MEMBER_COLUMNS))
        )
        assigned_ids = followers[-1].select(
            explode(array("set_id", "pivot")).alias("set_id")
        )
        unassigned = _join_on_set_id(
            unassigned, scratch.store(assigned_ids.distinct()), "left_anti"
        )

    followers = reduce(DataFrame.union, followers)
    empty_array = array().cast("array<long>")
    pivots = _join_on_set_id(sets, followers.select("set_id"), "left_anti")
    pivots = pivots.withColumns(
        {"pivot": col("set_id"), "added": empty_array, "removed": empty_array}
    )
    return followers.union(scratch.store(pivots.select(*_MEMBER_COLUMNS)))


def probe_posting_list(
    entries: Iterable[tuple[bool, int, int, int]], threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield candidate family pairs from one posting list of (is_probe, size, remaining, family) entries.

    ``remaining`` counts a set's tokens from this one onward, which bounds the overlap if this is the first shared
    token. Index entries must precede probes, sorted by size ascending and then by ``remaining`` descending.
    """
    blocks, block_sizes = defaultdict(list), None
    for is_probe, size, remaining, family in entries:
        if not is_probe:
            blocks[size].append((remaining, family))
            continue
        block_sizes = list(blocks) if block_sizes is None else block_sizes
        for other_size in islice(
            block_sizes, bisect_left(block_sizes, size * threshold_pct / 100), None
        ):
            if other_size > size or not _meets_jaccard_threshold(
                remaining, size + other_size, threshold_pct
            ):
                break
            for other_remaining, other_family in blocks[other_size]:
                if not _meets_jaccard_threshold(
                    other_remaining, size + other_size, threshold_pct
                ):
                    break
                if other_family != family:
                    yield min(family, other_family), max(family, other_family)


def _generate_candidate_pairs(
    members: DataFrame, threshold_pct: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the pivot pairs whose families pass the prefix filter and so may contain a similar pair of sets."""
    shared_count = F.size("tokens").cast("long")
    prefix = F.slice(
        "tokens",
        1,
        (shared_count - expr(f"(size * {threshold_pct} + 99) DIV 100") + 1).cast("int"),
    )
    entries = scratch.store(
        members.select(
            "pivot",
            "size",
            shared_count.alias("shared"),
            posexplode(prefix).alias("position", "token"),
        )
        .groupBy("token", "pivot", "size")
        .agg(F.max(col("shared") - col("position")).alias("rest"))
        .withColumn(
            "indexed",
            _meets_jaccard_threshold(col("rest"), 2 * col("size"), threshold_pct),
        )
    )

    def count_splits(length: Column) -> Column:
        parallel_splits = least(
            ceil(length / TILE_ENTRIES), lit(isqrt(task_count(members.sparkSession)))
        )
        return greatest(parallel_splits, ceil(length / LIST_ENTRIES)).cast("int")

    def assign_tiles(
        side: DataFrame, salt_col: str, replicate_col: str, is_probe: bool
    ) -> DataFrame:
        salted = side.withColumns(
            {
                salt_col: pmod(F.hash("pivot", "size"), salt_col),
                "is_probe": lit(is_probe),
            }
        )
        return salted.withColumn(
            replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
        )

    # A posting list costs index entries times probes, so split both sides and probe each tile independently.
    grid_dims = count_splits(count_if("indexed")).alias("line"), count_splits(
        count("*")
    ).alias("column")
    list_stats = entries.groupBy("token").agg(
        *grid_dims, (F.min("pivot") < F.max("pivot")).alias("mixed")
    )
    candidate_entries = lookup_join(
        entries,
        scratch.store(list_stats.where("mixed AND line > 0").drop("mixed")),
        ["token"],
        "inner",
    )
    tile_cols = "token", "line", "column"
    sorted_entries = (
        assign_tiles(candidate_entries.where("indexed"), "line", "column", False)
        .unionByName(assign_tiles(candidate_entries, "column", "line", True))
        .select(*tile_cols, "is_probe", "size", "rest", "pivot")
        .repartition(task_count(members.sparkSession), *tile_cols)
        .sortWithinPartitions(*tile_cols, "is_probe", "size", desc("rest"))
    )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_by_tile = groupby(iter_rows(batches, 8192), key=lambda row: row[:3])
        return _iter_pair_batches(
            pair
            for _, rows in rows_by_tile
            for pair in probe_posting_list((row[3:] for row in rows), threshold_pct)
        )

    return scratch.store(
        sorted_entries.mapInArrow(probe_partition, _PAIR_SCHEMA).distinct()
    )


def find_first_similar_pair(
    pivot: set[int],
    family: list[dict],
    other_pivot: set[int],
    other_family: list[dict],
    threshold_pct: int,
) -> tuple[int, int] | None:
    """Return the first similar pair across two families, or None. Overlaps are derived from the pivots' overlap."""

    def derive_overlap(overlap: int, member: dict, target_tokens: set[int]) -> int:
        return (
            overlap
            + len(target_tokens.intersection(member["added"]))
            - len(target_tokens.intersection(member["removed"]))
        )

    pivot_overlap = len(pivot & other_pivot)
    overlaps_with_pivot = [
        (derive_overlap(pivot_overlap, other, pivot), other) for other in other_family
    ]
    # Sort so a member's search can stop at the first set that misses the threshold even if all added tokens match.
    overlaps_with_pivot.sort(
        key=lambda entry: entry[1]["size"] * threshold_pct
        - entry[0] * (100 + threshold_pct)
    )
    for member in family:
        tokens = None
        for overlap, other in overlaps_with_pivot:
            total_size = member["size"] + other["size"]
            if not _meets_jaccard_threshold(
                overlap + len(member["added"]), total_size, threshold_pct
            ):
                break
            if tokens is None:
                tokens = pivot.difference(member["removed"]).union(member["added"])
                overlap_with_other_pivot = derive_overlap(
                    pivot_overlap, member, other_pivot
                )
            if _meets_jaccard_threshold(
                derive_overlap(overlap_with_other_pivot, other, tokens),
                total_size,
                threshold_pct,
            ):
                return member["set_id"], other["set_id"]
    return None


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold_pct: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges between candidate families: between their pivots if similar, otherwise between similar members."""
    candidate_ids = scratch.store(
        candidates.select(explode(array("src", "dst")).alias("set_id")).distinct()
    )
    pivots = scratch.store(
        _join_on_set_id(
            members.select("set_id", "size", "tokens"), candidate_ids, "left_semi"
        )
    )
    pairs = candidates
    for side in ("src", "dst"):
        pairs = lookup_join(
            pairs,
            pivots.toDF(side, f"{side}_size", f"{side}_tokens"),
            [side],
            "inner",
            hot=candidates,
        )
    overlap = F.size(array_intersect("src_tokens", "dst_tokens")).cast("long")
    pairs = scratch.store(
        pairs.withColumn(
            "linked",
            _meets_jaccard_threshold(
                overlap, col("src_size") + col("dst_size"), threshold_pct
            ),
        )
    )

    weight = F.sum(F.size("added") + F.size("removed") + 8)
    chunk_counts = members.groupBy("pivot").agg(
        ceil(weight / CHUNK_TOKENS).alias("chunks")
    )
    chunks = scratch.store(
        lookup_join(members.drop("tokens"), chunk_counts, ["pivot"], "inner")
        .groupBy("pivot", pmod(xxhash64("set_id"), "chunks"))
        .agg(
            sort_array(
                collect_list(struct("set_id", "size", "added", "removed"))
            ).alias("family")
        )
        .select("pivot", "family")
    )
    unresolved_pairs = pairs.where("NOT linked")
    for side in ("src", "dst"):
        unresolved_pairs = unresolved_pairs.join(
            chunks.toDF(side, f"{side}_family"), side
        )

    def find_member_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = (
            find_first_similar_pair(set(a), family, set(b), other_family, threshold_pct)
            for a, family, b, other_family in iter_rows(batches, 8)
        )
        return _iter_pair_batches(filter(None, edges))

    member_edges = unresolved_pairs.select(
        "src_tokens", "src_family", "dst_tokens", "dst_family"
    ).mapInArrow(find_member_edges, _PAIR_SCHEMA)
    return pairs.where("linked").select("src", "dst").unionByName(member_edges)


def find_spanning_edges(
    sets: DataFrame, threshold_pct: int, scratch: ScratchSpace
) -> DataFrame:
    """Return verified edges (``src``, ``dst``) with the same connected components as the full similarity graph.

    ``sets`` has ``set_id`` and distinct ``tokens``. Two sets are similar if their intersection is at least
    ``threshold_pct`` percent of their union. The result reads from tables in ``scratch``.
    """
    members = _assign_pivots(
        _sort_tokens_by_frequency(sets, threshold_pct, scratch), threshold_pct, scratch
    )
    family_edges = members.where("set_id != pivot").select(
        col("set_id").alias("src"), col("pivot").alias("dst")
    )
    return family_edges.unionByName(
        _verify_candidates(
            _generate_candidate_pairs(members, threshold_pct, scratch),
            members,
            threshold_pct,
            scratch,
        )
    )
