"""Approximate nearest-neighbour search by inner product using an LSH Forest (Bawa, Condie and Ganesan 2005).

Each tree is a sorted array of random-hyperplane hashes, so vectors that share a prefix of any length are contiguous.
A query starts at its longest matching prefix and shortens it one bit at a time, in all trees at once. It stops once
a vector as close as the current k-th best would have been found with the target probability (Aumüller et al. 2019),
so recall needs no dataset-specific tuning.

A separate short hash partitions the rows into cells, each indexed by forests of bounded size. A query searches its
own cell first. Its k-th score there gives the probability that a better row differs from it in each hash bit, and it
then probes only as many other cells as needed to reach the target recall (multi-probe LSH, Lv et al. 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from math import acos, erfc, inf, pi, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from txlake.llm.scratch import ScratchSpace, stored
from txlake.llm.threshold_search import split_batches_by_shard
from txlake.llm.windows import concat_ranges
from txlake.operators.skew import lookup_join, task_count

HASH_BITS = 32
# Fraction of the miss budget (1 - recall) allocated to cell pruning. The rest is allocated to the forest search.
ROUTING_MISS_SHARE = 0.2


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. ``recall`` is the minimum probability of finding each true neighbour; 1 means exact search."""

    neighbours: int = 20
    recall: float = 0.93
    trees: int = 64
    shard_rows: int = 32_768
    block_queries: int = 4_096
    seed: int = 0


class Forest:
    """An LSH Forest index over one shard's vectors, which must be sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig):
        self._ids = ids
        self._vectors = np.require(vectors, requirements="C")
        self._search = config
        norms = np.linalg.norm(vectors, axis=1)
        self._reach = norms.max()
        # An extra dimension maps all vectors onto the unit sphere, where maximum inner product means minimum angle.
        augmented = np.column_stack(
            [
                vectors / self._reach,
                np.sqrt(np.maximum(1 - (norms / self._reach) ** 2, 0)),
            ]
        )
        shape = config.trees, augmented.shape[1], HASH_BITS
        self._planes = np.random.default_rng(config.seed).standard_normal(
            shape, np.float32
        )
        # Each hash is prefixed with its tree index, so a single sorted array stores all trees consecutively.
        hashes = self._hash(augmented).ravel()
        order = np.argsort(hashes)
        self._sorted = hashes[order]
        self._rows = (order % len(ids)).astype(np.int32)

    def _hash(self, points: np.ndarray) -> np.ndarray:
        points = points.astype(np.float32)
        signatures = (
            np.packbits(points @ planes > 0, axis=1).view(">u4")[:, 0]
            for planes in self._planes
        )
        return np.stack(
            [
                bits.astype(np.int64) | tree_index << HASH_BITS
                for tree_index, bits in enumerate(signatures)
            ]
        )

    def hash_queries(self, queries: np.ndarray) -> np.ndarray:
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return self._hash(np.column_stack([unit_queries, np.zeros(len(queries))])).T

    def nearest(
        self, query_id: int, query: np.ndarray, hashes: np.ndarray, floor: float = -inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ids and scores, excluding ``query_id`` and scores below ``floor`` (with a small tolerance)."""
        k = self._search.neighbours
        max_score = self._reach * np.linalg.norm(query)
        low = high = np.searchsorted(self._sorted, hashes)
        adjacent_hashes = self._sorted[
            np.clip([low - 1, low], 0, len(self._sorted) - 1)
        ]
        max_depth = max(
            HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length(), 0
        )

        seen = self._ids == query_id
        rows, scores = np.empty(0, np.int64), np.empty(0)
        for depth in range(max_depth if self._search.recall < 1 else 0, -1, -1):
            is_candidate = np.full(len(seen), depth == 0)
            if depth:
                suffix_mask = (1 << HASH_BITS - depth) - 1
                start, end = np.searchsorted(
                    self._sorted, [hashes & ~suffix_mask, (hashes | suffix_mask) + 1]
                )
                is_candidate[
                    self._rows[
                        concat_ranges(
                            np.r_[start, high], np.r_[low - start, end - high]
                        )
                    ]
                ] = True
                low, high = start, end
            new_rows = np.flatnonzero(is_candidate & ~seen)
            seen |= is_candidate
            rows = np.r_[rows, new_rows]
            scores = np.r_[scores, self._vectors.take(new_rows, axis=0) @ query]
            kth_score = (
                max(floor, np.partition(scores, -k)[-k]) if len(rows) >= k else floor
            )
            if kth_score > -inf:
                meets_threshold = scores >= kth_score - 1e-9 * max_score
                rows = rows[meets_threshold]
                scores = scores[meets_threshold]
                bit_collision_prob = (
                    1 - acos(min(max(kth_score / max_score, -1), 1)) / pi
                )
                if (
                    1 - bit_collision_prob**depth
                ) ** self._search.trees <= 1 - self._search.recall:
                    break

        # Rescore with a fixed left-to-right summation order so identical vectors tie exactly, regardless of position.
        scores = np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]
        top_k = np.lexsort((rows, -scores))[:k]
        return self._ids[rows[top_k]], scores[top_k]


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_rows = rows.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and the embedding matrix, both sorted by id."""
    rows = rows.sort_by("vec_id")
    return rows["vec_id"].to_numpy(), rows[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


class HashPartitioner:
    """Partition vectors with norm up to ``max_norm`` by a ``num_bits``-bit hash. Each dimensionality has its own cells."""

    def __init__(self, num_bits: int, max_norm: float, config: SearchConfig):
        self._bits = num_bits
        self._reach = max_norm
        self._seed = config.seed
        self._misses_per_bit = (
            (1 - config.recall) * ROUTING_MISS_SHARE / max(num_bits, 1)
        )
        self._planes: dict[int, np.ndarray] = {}

    def of_row(self, vector: np.ndarray) -> int:
        extra_component = sqrt(max(self._reach**2 - vector @ vector, 0))
        return self._cell(len(vector), self._margins(np.r_[vector, extra_component]))

    def of_query(self, query: np.ndarray) -> int:
        return self._cell(len(query), self._margins(np.r_[query, 0]))

    def beyond(self, query: np.ndarray, floor: float) -> np.ndarray:
        """Return the additional cells to probe: those likely to contain a row that scores at least ``floor``."""
        margins = self._margins(np.r_[query, 0])
        cosine = floor / (self._reach * np.linalg.norm(query))
        if cosine <= 0 or not self._misses_per_bit:
            return self.of_query(query) ^ np.arange(1, 1 << self._bits)
        flip_masks = np.zeros(1, np.int64)
        probs = np.ones(1)
        for bit, margin in enumerate(margins):
            flip_prob = (
                erfc(abs(margin) * cosine / sqrt(2 * max(1 - cosine**2, 1e-12))) / 2
            )
            flip_masks = np.r_[flip_masks, flip_masks | 1 << bit]
            probs = np.r_[probs * (1 - flip_prob), probs * flip_prob]
            order = np.argsort(probs)
            likely_indices = order[np.cumsum(probs[order]) > self._misses_per_bit]
            flip_masks = flip_masks[likely_indices]
            probs = probs[likely_indices]
        return self.of_query(query) ^ flip_masks[flip_masks > 0]

    def _margins(self, point: np.ndarray) -> np.ndarray:
        if len(point) not in self._planes:
            self._planes[len(point)] = np.random.default_rng(
                [self._seed, 1]
            ).standard_normal((self._bits, len(point)))
        return self._planes[len(point)] @ point / np.linalg.norm(point)

    def _cell(self, length: int, margins: np.ndarray) -> int:
        return length << self._bits | sum(
            1 << bit for bit, margin in enumerate(margins) if margin > 0
        )


def _iter_embeddings(embeddings: pa.Array) -> Iterator[np.ndarray]:
    return (embedding.values.to_numpy() for embedding in embeddings)


def _search_cells(
    indexed: DataFrame,
    parts: DataFrame,
    queries: DataFrame,
    config: SearchConfig,
    num_partitions: int,
) -> DataFrame:
    """Search every shard of each query's cell (the ``family`` column). A shard's forest is shared by all its queries."""

    def search_block(forest: Forest, block: pa.Table) -> pa.RecordBatch:
        (query_ids, points), min_scores, results = (
            _to_numpy_arrays(block),
            block.sort_by("vec_id")["floor"].to_numpy(),
            [],
        )
        for query_id, *query_args in zip(
            query_ids, points, forest.hash_queries(points), min_scores
        ):
            ids, scores = forest.nearest(query_id, *query_args)
            results.append((np.full(len(ids), query_id), ids, scores))
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_key = None
        for (*shard_key, is_probe), group in groupby(
            split_batches_by_shard(batches), itemgetter(0)
        ):
            if not is_probe:
                loaded_key = shard_key
                shard = pa.Table.from_batches(batch for _, batch in group)
            elif shard_key == loaded_key:
                forest = Forest(*_to_numpy_arrays(shard), config)
                blocks = (
                    block
                    for _, batch in group
                    for block in pa.table(batch).to_batches(config.block_queries)
                )
                yield from (search_block(forest, pa.table(block)) for block in blocks)

    part_ids = explode(sequence(lit(0).cast("long"), col("parts") - 1))
    probes = lookup_join(queries, parts, ["family"], "inner").withColumn(
        "part", part_ids
    )
    rows = lookup_join(indexed, parts, ["family"], "inner").withColumn(
        "part", pmod(xxhash64("vec_id"), "parts")
    )
    combined = rows.unionByName(probes, allowMissingColumns=True).withColumn(
        "is_probe", isnotnull("floor")
    )
    partitioned = combined.repartition(
        num_partitions, "family", "part"
    ).sortWithinPartitions("family", "part", "is_probe")
    return partitioned.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's nearest ``vectors`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id, and ties are broken by
    the smaller id. If there are fewer candidates than requested, all are returned. Rows are dropped if the id or
    vector is null, or if the vector is empty, all zeros, or has a null or non-finite component. Only vectors of the
    same dimensionality are compared. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are ignored. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    cell_config = replace(
        config, recall=1 - (1 - config.recall) * (1 - ROUTING_MISS_SHARE)
    )
    with ScratchSpace(spark, "neighbours") as scratch:
        vectors, queries = scratch.store(_get_valid_vectors(vectors)), scratch.store(
            _get_valid_vectors(queries)
        )
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, value: acc + value * value
        )
        num_rows, max_norm = vectors.agg(
            count("*"), F.sqrt(F.max(squared_norm))
        ).first()
        num_bits = (num_rows // config.shard_rows).bit_length()
        partitioner = HashPartitioner(num_bits, max_norm or 1.0, config)
        num_partitions = max(task_count(spark), 1 << num_bits)

        @arrow_udf("long")
        def get_row_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                map(partitioner.of_row, _iter_embeddings(embeddings)), pa.int64()
            )

        @arrow_udf("long")
        def get_query_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                map(partitioner.of_query, _iter_embeddings(embeddings)), pa.int64()
            )

        @arrow_udf("array<long>")
        def get_extra_cells(embeddings: pa.Array, min_scores: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    partitioner.beyond,
                    _iter_embeddings(embeddings),
                    min_scores.to_pylist(),
                ),
                pa.list_(pa.int64()),
            )

        indexed = scratch.store(vectors.withColumn("family", get_row_cell("embedding")))
        parts = scratch.store(
            indexed.groupBy("family").agg(
                ceil(count("*") / config.shard_rows).alias("parts")
            )
        )
        initial_probes = queries.withColumns(
            {"family": get_query_cell("embedding"), "floor": lit(-inf)}
        )
        top_k = _select_top_k(
            _search_cells(indexed, parts, initial_probes, cell_config, num_partitions),
            config.neighbours,
        )
        if num_bits:
            top_k = scratch.store(top_k)
            kth_scores = (
                top_k.where(col("rank") == config.neighbours)
                .select("query_id", "score")
                .toDF("vec_id", "floor")
            )
            extra_probes = queries.join(kth_scores, "vec_id", "left").fillna(
                -inf, "floor"
            )
            extra_probes = scratch.store(
                extra_probes.withColumn("cells", get_extra_cells("embedding", "floor"))
            )
            extra_probes = extra_probes.withColumn("family", explode("cells")).drop(
                "cells"
            )
            extra_candidates = _search_cells(
                indexed, parts, extra_probes, cell_config, num_partitions
            )
            top_k = _select_top_k(
                top_k.drop("rank").union(extra_candidates), config.neighbours
            )
        return stored(top_k, "neighbours")


def measure_recall(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> float:
    """Return the recall of ``config`` against an exact brute-force search, or 1 if there are no true neighbours."""
    approximate = find_nearest_neighbours(vectors, queries, config).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    exact = find_nearest_neighbours(vectors, queries, replace(config, recall=1))
    num_found, total = (
        exact.join(approximate, ["query_id", "vec_id"], "left")
        .agg(count("found"), count("*"))
        .first()
    )
    return num_found / total if total else 1.0
