from __future__ import annotations

import math
import random
from pathlib import Path

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, records
from txlake.llm import queries
from txlake.llm.hard_negatives import MiningConfig, mine_hard_negatives
from txlake.llm.threshold_search import SortedLists
from txlake.plain_sql import load_statement

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triplets(rows: list[tuple], anchor_step: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % anchor_step == 0):
        scores = {
            other: sum(x * y for x, y in zip(vectors[anchor], vector))
            for other, vector in vectors.items()
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [other for other in ranked if labels[other] == labels[anchor]][
            :5
        ]:
            negatives = (other for other in ranked if labels[other] != labels[anchor])
            hard_negatives = [
                other
                for other in negatives
                if 50 * scores[positive] <= 100 * scores[other] <= 95 * scores[positive]
            ]
            triplets += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(hard_negatives[:3], 1)
            ]
    return triplets


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 10**6), st.integers(1, 300), st.integers(0, 4), st.integers(1, 6))
def test_search_matches_full_scan_with_ties(seed, n_vectors, dim, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (n_vectors, dim))
    query_vector = rng.integers(-2, 3, dim)
    score_ranges = np.sort(rng.integers(-12, 20, (3, 2))).tolist()
    excluded = rng.random(n_vectors) < 0.3
    result = SortedLists(vectors).search(query_vector, score_ranges, k, excluded)
    scores = vectors @ query_vector
    for (low, high), indices in zip(score_ranges, result.places):
        candidates = [
            i for i in range(n_vectors) if low <= scores[i] <= high and not excluded[i]
        ]
        assert indices.tolist() == sorted(candidates, key=lambda i: -scores[i])[:k]


def test_threshold_stops_search_early():
    vectors = np.random.default_rng(0).normal(0, 100, (50_000, 4)).astype(np.int64)
    query_vector = np.array([90, -70, 5, 0])
    excluded = np.zeros(len(vectors), bool)
    result = SortedLists(vectors).search(
        query_vector, [(0, 10**9), (10**8, 10**9)], 3, excluded
    )
    assert result.scores[0].tolist() == sorted(vectors @ query_vector)[
        :-4:-1
    ] and not len(result.scores[1])
    assert result.scored < len(vectors) / 20


def test_search_continues_when_threshold_equals_kth_score():
    # A negative query vector scans tied rows in reverse order, but ties must still resolve to the lowest index.
    result = SortedLists(np.full((100, 2), -1)).search(
        np.array([-1, -1]), [(0, 9)], 1, np.zeros(100, bool)
    )
    assert result.places[0].tolist() == [0]


def test_sharded_mining_handles_skewed_labels_duplicate_vectors_and_invalid_rows(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [
        (
            n,
            (
                [0.5, 0.25]
                if n % 3 == 0
                else [rng.randint(-4, 4) / 7 for _ in range(rng.choice([5, 5, 3]))]
            ),
            label,
        )
        for n in range(-20, 900)
        for label in [rng.choice([0, 0, 0, 1, 2, -5, n])]
    ]
    rows += [(1_000, [0.0] * 5, 1), (1_010, [], 2), (1_020, [-0.001, 9_000.0], 0)]
    invalid_rows = [
        (2_000, None, 1),
        (2_010, [1.0, None], 1),
        (2_020, [math.nan], 1),
        (2_030, [-math.inf], 1),
    ]
    invalid_rows += [
        (2_040, [1e300], 1),
        (2_050, [1.0], None),
        (None, [1.0], 1),
        (10, [1.0], 99_999),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, [*rows, *rows[:40], *invalid_rows], VECTORS_SCHEMA)
    ).withColumn("vector", lit(1))
    result_df = mine_hard_negatives(
        vectors_df, col("vec_id") % 10 == 0, MiningConfig(shard_rows=100)
    )
    expected = brute_force_triplets(rows, 10)
    assert len(expected) > 500
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [-1.0], 1), (2, [-0.7], 2)]]
)
def test_returns_no_triplets_for_empty_input_missing_positive_or_negative_score(
    spark, rows
):
    assert (
        records(
            mine_hard_negatives(
                create_df(spark, rows, VECTORS_SCHEMA), col("vec_id") == 0
            )
        )
        == []
    )


def test_query_matches_plain_sql(spark, tables):
    connection = duckdb.connect()
    connection.read_parquet(str(Path(tables) / "embeddings.parquet")).create_view(
        "embeddings"
    )
    expected = (
        connection.sql(load_statement("hard_negative_triples"))
        .to_arrow_table()
        .to_pylist()
    )
    assert len(expected) > 100
    assert_same_rows(queries.hard_negative_mining(spark, tables), expected)
