from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    records,
    run_reference_sql,
    collect_tuples,
)
from txlake.plans.science import anomalies, inactivity, queries, segments
from txlake.plans.science.baskets import association_rules

BEHAVIOUR_SCHEMA = (
    "customer_id long, cutoff_date date, recency_days int, transactions_30d long, transactions_90d long, "
    "products_90d long, went_quiet int"
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.model_dataset, "behaviour_at_cutoffs"),
        (queries.product_association_rules, "association_rules"),
    ],
)
def test_matches_reference_sql(spark, odd_tables, query, statement):
    assert_matches_sql(query(spark, odd_tables), odd_tables, statement)


def test_basket_with_all_products_counts_once_per_rule(spark, as_if_large):
    baskets = {0: range(300), 1: (0, 7, 299), 2: (0, 7, 299), 3: (0, 7)}
    rows = [
        {"customer_id": customer_id, "product_id": f"P{product:03}"}
        for customer_id, products in baskets.items()
        for product in products
    ]
    rules = records(
        association_rules(create_df(spark, rows, "f2_transactions"), min_customers=2)
    )
    two_antecedent_rules = {
        (*rule["antecedent"], rule["consequent"]): rule
        for rule in rules
        if len(rule["antecedent"]) == 2
    }
    assert {
        items: (rule["customers"], rule["confidence"])
        for items, rule in two_antecedent_rules.items()
    } == {
        ("P000", "P007", "P299"): (3, 0.75),
        ("P000", "P299", "P007"): (3, 1.0),
        ("P007", "P299", "P000"): (3, 1.0),
    }


def test_features_are_stored_per_cutoff(spark, odd_tables, into):
    assert_matches_sql(
        queries.customer_features(spark, odd_tables, into),
        odd_tables,
        "customer_features",
    )
    queries.customer_features(spark, odd_tables, into, cutoff=date(2022, 6, 1))
    cutoffs_df = (
        spark.read.parquet(into.path("customer_features"))
        .select("cutoff_date")
        .distinct()
    )
    assert_same_rows(cutoffs_df, [(date(2022, 6, 1),), (date(2023, 1, 1),)])


@pytest.fixture(scope="module")
def points(tables) -> dict[int, np.ndarray]:
    customers = run_reference_sql(tables, "customer_features")
    log_features = np.log1p(
        np.maximum(
            [
                [float(row[name]) for name in segments.CLUSTERING_FEATURES]
                for row in customers
            ],
            0,
        )
    )
    return dict(
        zip(
            (row["global_customer_id"] for row in customers),
            (log_features - log_features.mean(axis=0)) / log_features.std(axis=0),
        )
    )


def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, tables, points):
    assignments = records(queries.cluster_customers(spark, tables))
    assert len(assignments) == len(points)
    features = np.array([points[row["global_customer_id"]] for row in assignments])
    np.testing.assert_allclose(
        [row["point"] for row in assignments], features, atol=1e-9
    )
    cluster_ids = np.array([row["cluster_id"] for row in assignments])
    assert set(cluster_ids) == set(range(5))
    distances = np.linalg.norm(
        features[:, None] - [features[cluster_ids == i].mean(axis=0) for i in range(5)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(assignments)), cluster_ids]
    np.testing.assert_allclose(
        [row["distance"] for row in assignments], assigned_distances, atol=1e-9
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() > 0.98
    assert (assigned_distances**2).sum() < 1.05 * brute_force.best_kmeans_cost(
        features, 5
    )


def test_cluster_count_search_reports_correct_sizes_and_costs(spark, tables, points):
    results = records(queries.cluster_count_search(spark, tables))
    features = np.array(list(points.values()))
    for k in range(2, 9):
        clusters = sorted(
            (row for row in results if row["k"] == k), key=lambda row: row["cluster_id"]
        )
        assert [row["cluster_id"] for row in clusters] == list(range(k))
        squared_distances = (
            (features[:, None] - [row["centre"] for row in clusters]) ** 2
        ).sum(axis=2)
        assert [row["customers"] for row in clusters] == list(
            np.bincount(squared_distances.argmin(axis=1))
        )
        np.testing.assert_allclose(
            [row["cost"] for row in clusters],
            np.bincount(
                squared_distances.argmin(axis=1), squared_distances.min(axis=1)
            ),
        )
        assert squared_distances.min(axis=1).sum() < 1.1 * brute_force.best_kmeans_cost(
            features, k
        )


def test_identical_customers_form_single_segment(spark, into):
    schema = "global_customer_id long, recency_days int, transactions long, spend decimal(38,2), products long"
    features_df = create_df(
        spark, [(i, 3, 7, Decimal(-5), 2) for i in range(3)], schema
    )
    assert_same_rows(
        segments.train_and_assign_segments(features_df, into.folder),
        [(i, [0.0] * 4, 0, 0.0) for i in range(3)],
    )
    assert segments.compare_cluster_counts(features_df).count() == 0


def test_inactivity_model_beats_baselines_on_holdout(spark, tables, into):
    dataset = run_reference_sql(tables, "behaviour_at_cutoffs")
    holdout = {
        row["customer_id"]: row
        for row in dataset
        if row["cutoff_date"] == date(2022, 11, 1)
    }
    base_rate = np.mean(
        [row["went_quiet"] for row in dataset if row["cutoff_date"] <= date(2022, 9, 1)]
    )
    customer_ids, labels, probabilities = map(
        np.array, zip(*collect_tuples(queries.inactivity_model(spark, tables, into)))
    )
    assert dict(zip(customer_ids, labels)) == {
        customer_id: row["went_quiet"] for customer_id, row in holdout.items()
    }

    auc = brute_force.area_under_roc(probabilities, labels)
    assert auc > brute_force.area_under_roc(
        (holdout[customer_id]["recency_days"] for customer_id in customer_ids), labels
    )
    assert np.mean((probabilities - labels) ** 2) < np.mean((base_rate - labels) ** 2)
    assert records(spark.read.parquet(into.path("inactivity/evaluation")))[0][
        "area_under_roc"
    ] == pytest.approx(auc)


@pytest.mark.parametrize("label", [0, 1])
def test_inactivity_model_handles_single_class(spark, into, label):
    rows = [(i, date(2022, 4, 1), 5 + i, 1, 2, 1, label) for i in range(3)] + [
        (1, date(2022, 11, 1), 9, 1, 1, 1, 1 - label)
    ]
    scored_df = inactivity.train_and_score(
        create_df(spark, rows, BEHAVIOUR_SCHEMA), date(2022, 11, 1), into.folder
    )
    assert collect_tuples(scored_df) == [(1, 1 - label, label)]


def test_train_overwrites_previous_model_but_not_unrelated_files(spark, tmp_path):
    def create_dataset(label: int):
        features = dict.fromkeys(inactivity.BEHAVIOUR_FEATURES, 1)
        return create_df(spark, [{**features, "went_quiet": label}], BEHAVIOUR_SCHEMA)

    for label in 0, 1:
        inactivity.train(create_dataset(label), str(tmp_path / "model"))
    assert (
        inactivity.score(create_dataset(0), str(tmp_path / "model")).first()[
            "probability"
        ]
        == 1
    )
    with pytest.raises(FileExistsError):
        inactivity.train(create_dataset(0), str(tmp_path))


def test_inactivity_model_handles_empty_input(spark, into):
    assert (
        collect_tuples(
            inactivity.train_and_score(
                create_df(spark, [], BEHAVIOUR_SCHEMA), date(2022, 11, 1), into.folder
            )
        )
        == []
    )


def test_similar_customers_have_exact_scores_and_high_recall(spark, tables):
    baskets = defaultdict(set)
    for row in run_reference_sql(tables, "purchase_counts"):
        baskets[row["customer_id"]].add(row["product_id"])
    baskets = {
        customer_id: items for customer_id, items in baskets.items() if len(items) >= 3
    }

    def jaccard_similarity(a, b):
        return len(baskets[a] & baskets[b]) / len(baskets[a] | baskets[b])

    neighbours = defaultdict(list)
    for customer_id, rank, neighbour, score in sorted(
        collect_tuples(queries.similar_customers(spark, tables))
    ):
        assert (
            customer_id != neighbour
            and score == jaccard_similarity(customer_id, neighbour) >= 0.3
        )
        assert rank == len(neighbours[customer_id]) + 1
        neighbours[customer_id].append((-score, neighbour))
    assert all(
        matches == sorted(set(matches)) and len(matches) <= 3
        for matches in neighbours.values()
    )
    best_scores = {
        a: max(jaccard_similarity(a, b) for b in baskets if b != a) for a in baskets
    }
    hits = [
        bool(neighbours[a]) and -neighbours[a][0][0] >= score - 0.1
        for a, score in best_scores.items()
        if score >= 0.5
    ]
    assert hits and np.mean(hits) >= 0.95


def test_injected_anomalies_score_highest(spark):
    rng = random.Random(2)
    rows = []
    expected_reasons = {}
    for customer_id in range(40):
        baseline = {
            "product_id": f"P{customer_id % 9}",
            "channel": "WEB" if customer_id % 2 else "ATM",
        }
        base_amount = 10 ** (1 + customer_id % 4)
        start_time = datetime(2022, 1, 1, 3 * (customer_id % 7))
        for day in range(30):
            amount = Decimal(round(base_amount * rng.uniform(0.8, 1.25)))
            rows.append(
                {
                    **baseline,
                    "amount": amount,
                    "transaction_date": start_time + timedelta(days=day),
                }
            )
            rows[-1].update(
                transaction_id=len(rows), customer_id=customer_id, currency="MXN"
            )
        reason, anomaly = [
            ("amount", {"amount": Decimal(base_amount * 300)}),
            ("product", {"product_id": f"P{(customer_id + 1) % 9}"}),
            ("channel", {"channel": " atm" if customer_id % 2 else "web"}),
            ("hour", {"transaction_date": start_time + timedelta(hours=9)}),
        ][customer_id % 4]
        rows[-1].update(anomaly)
        expected_reasons[len(rows)] = reason
    scored_rows = records(
        anomalies.score_transactions(create_df(spark, rows, "f2_transactions"))
    )
    top_rows = sorted(scored_rows, key=lambda row: -row["score"])[
        : len(expected_reasons)
    ]
    assert {
        row["transaction_id"]: row["main_reason"] for row in top_rows
    } == expected_reasons


def test_every_transaction_has_finite_anomaly_score(spark, odd_tables, as_if_large):
    scored_rows = records(queries.unusual_transactions(spark, odd_tables))
    num_transactions = len(run_reference_sql(odd_tables, "converted_amounts"))
    assert (
        len(scored_rows)
        == num_transactions
        == len({row["transaction_id"] for row in scored_rows})
    )
    assert all(math.isfinite(row["score"]) and row["score"] >= 0 for row in scored_rows)
