from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, records
from txlake.llm import forest as forest_module
from txlake.llm import queries
from txlake.llm.forest import (
    Forest,
    SearchConfig,
    measure_recall,
    find_nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def recall_against_brute_force(results: list[dict], vectors: np.ndarray) -> float:
    results_by_query, recalls = defaultdict(list), []
    for row in sorted(results, key=lambda row: row["rank"]):
        results_by_query[row["query_id"]].append(row)
    assert sorted(results_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in results_by_query.items():
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        scores[query_id] = -np.inf
        assert [row["rank"] for row in rows] == list(range(1, 21))
        assert [row["score"] for row in rows] == pytest.approx(
            sorted(scores[[row["vec_id"] for row in rows]])[::-1], abs=1e-12
        )
        recalls.append(
            len({row["vec_id"] for row in rows} & set(np.argsort(-scores)[:20])) / 20
        )
    return np.mean(recalls)


def test_recall_across_shards_and_blocks_with_unnormalized_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3_000, 16)) * rng.uniform(0.2, 2, (3_000, 1))).astype(
        np.float32
    )
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    config = SearchConfig(shard_rows=1_000, block_queries=60)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    recall = recall_against_brute_force(
        records(find_nearest_neighbours(vectors_df, queries_df, config)), vectors
    )
    assert recall >= 0.9
    assert measure_recall(vectors_df, queries_df, config) == pytest.approx(recall)


def test_search_scores_few_candidates_on_clustered_vectors():
    class CountingArray(np.ndarray):
        taken = 0

        def take(self, indices, axis):
            CountingArray.taken += len(indices)
            return np.asarray(self).take(indices, axis)

    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(100, 32)), 50, axis=0) + rng.normal(
        0, 0.1, (5_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest(np.arange(5_000), vectors.view(CountingArray), SearchConfig())
    ids, _ = forest.nearest(0, vectors[0], forest.hash_queries(vectors[:1])[0])
    assert len(ids) == 20 and ids.max() < 50 and CountingArray.taken < 250


def test_search_probes_few_cells_on_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    candidate_counts = []
    original_search_cells = forest_module._search_cells
    vectors = np.repeat(rng.normal(size=(64, 32)), 200, axis=0) + rng.normal(
        0, 0.1, (12_800, 32)
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )

    def search_cells_spy(indexed_df, parts, queries_df, *args):
        candidate_counts.append(
            queries_df.join(indexed_df.select("family"), "family").count()
        )
        return original_search_cells(indexed_df, parts, queries_df, *args)

    monkeypatch.setattr(forest_module, "_search_cells", search_cells_spy)
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    results = records(
        find_nearest_neighbours(
            vectors_df,
            vectors_df.where("vec_id % 20 = 0"),
            SearchConfig(shard_rows=200),
        )
    )
    assert recall_against_brute_force(results, vectors) >= 0.9
    assert sum(candidate_counts) < 0.15 * len(vectors) * len(vectors) / 20


def test_handles_invalid_vectors_ties_and_empty_tables(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
            VECTORS_SCHEMA,
        )
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 4")
    )
    assert_same_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])
    assert (
        records(find_nearest_neighbours(vectors_df, vectors_df.limit(0)))
        == records(find_nearest_neighbours(vectors_df.limit(0), vectors_df))
        == []
    )


def test_query_meets_recall_target(spark, tables):
    rows = sorted(read_table_rows(tables, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows], np.float32)
    assert (
        recall_against_brute_force(
            records(queries.nearest_neighbour_search(spark, tables)), vectors
        )
        >= 0.9
    )
