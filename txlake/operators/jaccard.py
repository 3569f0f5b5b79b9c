"""Approximate nearest-neighbour search over sets by Jaccard similarity, using MinHash LSH.

Two sets have the same MinHash with probability equal to their similarity. Each LSH *tree* starts by bucketing the
sets on one MinHash. Oversized buckets are never truncated; instead, their signature is repeatedly lengthened by
half until they are small enough. A set in a bucket with h hashes therefore collides with a neighbour of similarity
s with probability s^h. Trees are added until these probabilities show that the recall target is met, regardless
of the size and distribution of the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    product,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from txlake.operators.in_task import top_k_similar_sets
from txlake.operators.skew import lookup_join, task_count
from txlake.workspace import materialize

INITIAL_TREES = 12
BUCKET_SIZE = 256
# Buckets are sent to Python in batches of about this many sets, since most are too small to justify a UDF call.
_SETS_PER_BATCH = 50_000


@dataclass(frozen=True)
class RecallTarget:
    """Recall target for the nearest-neighbour search.

    Of the sets that have a neighbour with similarity at least ``close``, a fraction ``share`` should get a match
    whose similarity is at most ``within`` below that of their true nearest neighbour.
    """

    share: float = 0.95
    close: float = 0.5
    within: float = 0.1


def find_nearest_sets(
    sets: DataFrame,
    k: int,
    min_similarity: float,
    bucket_size: int = BUCKET_SIZE,
    recall: RecallTarget = RecallTarget(),
) -> DataFrame:
    """Return up to ``k`` rows per ``id``, each with a ``rank``, ``neighbour`` and exact ``similarity``.

    ``sets`` has one row per 64-bit ``id``, with ``items`` as a sorted, non-empty array without duplicates. Ties go to
    the lowest id. Identical sets are deduplicated under one ``kind`` key and searched once. Only their ``k + 1``
    lowest ids are kept as candidates, since the remaining ids can never outrank them.
    """
    sets = materialize(sets, "sets")
    row_number = F.row_number().over(Window.partitionBy("items").orderBy("id"))
    representatives = sets.withColumn("place", row_number).where(col("place") <= k + 1)
    unique_sets = representatives.groupBy("items").agg(
        F.min("id").alias("kind"), collect_list("id").alias("ids")
    )
    unique_sets = materialize(unique_sets, "distinct-sets")

    matches = _search(unique_sets, k, min_similarity, bucket_size, recall)
    self_matches = unique_sets.select(
        "kind", col("kind").alias("other"), lit(1.0).alias("similarity")
    )
    # Each set gets only a few matches per bucket, so the collected array stays small regardless of input size.
    by_similarity = sort_array(
        collect_set(struct((-col("similarity")).alias("order"), "other", "similarity"))
    )
    top_matches = (
        matches.unionByName(self_matches)
        .groupBy("kind")
        .agg(F.slice(by_similarity, 1, k + 1).alias("best"))
    )
    top_matches = materialize(
        top_matches.select("kind", inline("best")), "closest-sets"
    )
    candidates = (
        lookup_join(
            top_matches,
            unique_sets.select(col("kind").alias("other"), "ids"),
            ["other"],
            "inner",
        )
        .withColumn("neighbour", explode("ids"))
        .groupBy("kind")
        .agg(
            sort_array(collect_list(struct("order", "neighbour", "similarity"))).alias(
                "shortlist"
            )
        )
        .join(unique_sets.select("kind", "items"), "kind")
    )
    top_k = F.slice(
        F.filter("shortlist", lambda entry: entry["neighbour"] != col("id")), 1, k
    )
    ranked = lookup_join(sets, candidates, ["items"], "inner").select(
        "id", posexplode(top_k).alias("at", "entry")
    )
    return ranked.select(
        "id", (col("at") + 1).alias("rank"), "entry.neighbour", "entry.similarity"
    )


def _search(
    unique_sets: DataFrame,
    k: int,
    min_similarity: float,
    bucket_size: int,
    recall: RecallTarget,
) -> DataFrame:
    """Collect matches, doubling the number of trees each round until the recall target is met."""
    buckets = []
    matches = []
    trees = range(INITIAL_TREES)
    while True:
        buckets.append(_build_lsh_buckets(unique_sets.drop("ids"), trees, bucket_size))
        matches.append(
            materialize(
                _top_matches_per_bucket(buckets[-1], k, min_similarity), "matches"
            )
        )
        all_matches = reduce(DataFrame.union, matches)
        if _recall_is_reached(
            unique_sets, reduce(DataFrame.union, buckets), all_matches, recall
        ):
            return all_matches
        trees = range(trees.stop, 2 * trees.stop)


def _recall_is_reached(
    unique_sets: DataFrame, buckets: DataFrame, matches: DataFrame, recall: RecallTarget
) -> bool:
    """Return whether the expected number of misses is within the recall target.

    Assumes the worst case, where every set has an undiscovered neighbour just similar enough to count as a miss.
    """
    best_scores = matches.groupBy("kind").agg(F.max("similarity").alias("best"))
    best_with_duplicates = (
        when(size("ids") > 1, 1.0).otherwise(col("best")).alias("best")
    )
    best_scores = unique_sets.join(best_scores, "kind", "left").select(
        "kind", best_with_duplicates
    )
    miss_threshold = least(
        greatest(col("best") + recall.within, lit(recall.close)), lit(1.0)
    )
    miss_probability = product(1 - miss_threshold ** col("hashes")).alias("miss")
    misses = (
        buckets.join(best_scores, "kind").groupBy("kind", "best").agg(miss_probability)
    )
    expected_misses, num_close = misses.agg(
        F.sum("miss"), count_if(col("best") >= recall.close)
    ).first()
    return (expected_misses or 0) <= (1 - recall.share) * max(num_close, 1)


def _split_buckets(entries: DataFrame, num_hashes: int, num_new: int) -> DataFrame:
    """Split buckets built from ``num_hashes`` MinHashes by adding ``num_new`` more, seeded by the parent bucket."""

    def min_hash(hash_index: Column) -> Column:
        return array_min(
            transform("items", lambda item: xxhash64("bucket", hash_index, item))
        )

    bucket = xxhash64("bucket", transform(sequence(lit(1), lit(num_new)), min_hash))
    return entries.select(
        "kind",
        "items",
        bucket.alias("bucket"),
        lit(num_hashes + num_new).alias("hashes"),
    )


def _build_lsh_buckets(
    unique_sets: DataFrame, trees: range, bucket_size: int
) -> DataFrame:
    """Assign each set to one ``bucket`` per tree, recording the signature length in ``hashes``.

    No bucket holds more than ``bucket_size`` sets.
    """
    entries = unique_sets.withColumn(
        "bucket", explode(sequence(lit(trees[0]), lit(trees[-1])))
    )
    finalized, num_hashes = [], 0
    while True:
        num_new = max(ceil(num_hashes / 2), 1)
        entries = materialize(_split_buckets(entries, num_hashes, num_new), "buckets")
        num_hashes = num_hashes + num_new
        oversized = entries.groupBy("bucket").count().where(col("count") > bucket_size)
        oversized = materialize(oversized.drop("count"), "crowded")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, [entries, *finalized])
        finalized.append(lookup_join(entries, oversized, ["bucket"], "left_anti"))
        entries = lookup_join(entries, oversized, ["bucket"], "left_semi")


def _top_matches_per_bucket(
    entries: DataFrame, k: int, min_similarity: float
) -> DataFrame:
    """Return the top ``k`` matches (``other``) per set (``kind``) and bucket. Other pairs are dropped in the task."""

    def score_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("bucket", "ascending"), ("kind", "ascending")])
        ids = batch["kind"].to_numpy()
        buckets = batch["bucket"].to_numpy()
        sets = batch["items"].combine_chunks()
        items = sets.flatten().dictionary_encode().indices.to_numpy()
        sizes = sets.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        match_ids = np.zeros((len(ids), k), np.int64)
        similarities = np.full((len(ids), k), -1.0)
        for start, end in pairwise(
            [0, *np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, len(ids)]
        ):
            if end - start > 1:
                bucket_items = items[offsets[start] : offsets[end]]
                indices, similarities[start:end] = top_k_similar_sets(
                    sizes[start:end], bucket_items, k
                )
                match_ids[start:end] = ids[start + indices]
        mask = similarities >= min_similarity
        return pa.table(
            {
                "kind": ids[mask.nonzero()[0]],
                "other": match_ids[mask],
                "similarity": similarities[mask],
            }
        )

    num_tasks = task_count(entries.sparkSession)
    num_batches = max(entries.count() // _SETS_PER_BATCH, 4 * num_tasks)
    df = (
        entries.drop("hashes")
        .withColumn("pack", pmod("bucket", lit(num_batches)))
        .repartition(num_tasks, "pack")
    )
    return df.groupBy("pack").applyInArrow(
        score_batch, "kind long, other long, similarity double"
    )
