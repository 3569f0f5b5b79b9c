"""All names in these tests are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import create_df, collect_tuples
from txlake.operators import spelling_groups
from txlake.operators.spelling_groups import find_spanning_edges
from txlake.workspace import materialize


def partition(texts, edges) -> set[frozenset]:
    return set(map(frozenset, brute_force.components(texts, edges)))


@pytest.mark.parametrize("comparisons_per_entry", [0, 64])
def test_spanning_edges_give_same_components_as_brute_force(
    spark, comparisons_per_entry
):
    rng = random.Random(6)
    texts = {
        "".join(rng.choices("aabcdefg\U0001f600", k=rng.randint(5, 8)))
        for _ in range(350)
    }
    texts |= {"", "x", "xyz"}
    edges = collect_tuples(
        find_spanning_edges(
            create_df(spark, zip(texts), "text string"), 2, comparisons_per_entry
        ).distinct()
    )
    expected = partition(
        texts, [pair[:2] for pair in brute_force.find_similar_pairs(texts)]
    )
    assert (
        partition(texts, edges) == expected
        and sum(len(component) > 1 for component in expected) > 10
    )


def test_row_count_stays_linear_for_50k_mutually_similar_names(spark, monkeypatch):
    row_counts = defaultdict(int)

    def with_row_count(func):
        def wrapper(*args):
            result_df = func(*args)
            row_counts[func] += result_df.count()
            return result_df

        return wrapper

    for func_name in ("materialize", "tiled_join"):
        monkeypatch.setattr(
            spelling_groups,
            func_name,
            with_row_count(getattr(spelling_groups, func_name)),
        )
    # Every pair differs at the same two positions, so no pair is within edit distance 1.
    similar_names = [
        f"AB {chr(0x20000 + n)}-{chr(0x20000 + n)} SA" for n in range(50_000)
    ]
    longer_name = f"AB {similar_names[77][3]}-?? SA"
    isolated_name = "AB ???-? SA"
    texts_df = materialize(
        create_df(
            spark, zip([*similar_names, longer_name, isolated_name]), "text string"
        )
    )
    edges = collect_tuples(
        find_spanning_edges(texts_df, 2).where(col("src") != col("dst")).distinct()
    )
    assert partition([*similar_names, longer_name, isolated_name], edges) == {
        frozenset([*similar_names, longer_name]),
        frozenset([isolated_name]),
    }
    assert sum(row_counts.values()) < 200 * len(similar_names) and len(
        edges
    ) < 10 * len(similar_names)
