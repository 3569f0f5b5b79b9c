from __future__ import annotations

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest

from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    create_df,
    count_shuffled_rows,
    settings,
)
from txlake.plans.graph.link_prediction import recommend_products
from txlake.workspace import materialize, force_evaluation

PRODUCTS = [f"p{number:02d}" for number in range(40)]


def make_random_baskets(num_customers: int) -> dict[int, list[str]]:
    rng = random.Random(3)
    return {customer: rng.sample(PRODUCTS, 5) for customer in range(num_customers)}


def stored(spark, baskets: dict[int, list[str]]):
    rows = [
        (customer, product)
        for customer, basket in baskets.items()
        for product in basket
    ]
    return materialize(create_df(spark, rows, "customer_id long, product_id string"))


def expected_top_three(baskets: dict[int, list[str]]) -> list[tuple]:
    buyer_counts = Counter(product for basket in baskets.values() for product in basket)
    co_purchase_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    confidences = {
        pair: (Decimal(count) / buyer_counts[pair[0]]).quantize(
            Decimal("1e-7"), ROUND_HALF_UP
        )
        for pair, count in co_purchase_counts.items()
        if count >= 2
    }
    recommendations = []
    for customer, basket in baskets.items():
        scores = {
            candidate: sum(
                confidences.get((purchased, candidate), 0) for purchased in basket
            )
            for candidate in buyer_counts.keys() - basket
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :3
        ]
        recommendations += [
            (customer, product, float(scores[product]), rank)
            for rank, product in enumerate(top_products, 1)
        ]
    return recommendations


@pytest.mark.parametrize(
    "size", [{}, LARGE_INPUT_CONF], ids=["broadcast model", "shuffled model"]
)
def test_scores_are_aggregated_without_shuffling_candidates(spark, size):
    baskets = make_random_baskets(500)
    with settings(spark, size):
        recommendations_df = recommend_products(stored(spark, baskets), 3)
        assert count_shuffled_rows(
            spark, lambda: force_evaluation(recommendations_df)
        ) < len(baskets) * len(PRODUCTS)
        assert_same_rows(recommendations_df, expected_top_three(baskets))


def test_recommendations_are_correct_for_customer_with_large_basket(spark, as_if_large):
    baskets = {**make_random_baskets(30), -1: PRODUCTS[:36]}
    assert_same_rows(
        recommend_products(stored(spark, baskets), 3), expected_top_three(baskets)
    )
