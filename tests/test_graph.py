from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
    records,
    run_reference_sql,
    collect_tuples,
)
from txlake.errors import ReconciliationError
from txlake.plans.graph import queries
from txlake.plans.graph.export import GraphTables
from txlake.plans.graph.link_prediction import recommend_products
from txlake.plans.graph.network import CustomerNetwork
from txlake.plans.graph.purchases import PurchaseGraph, StoredPurchaseEdges
from txlake.sources.batches import UpsertTable
from txlake.sources.tables import Sources
from txlake.workspace import get_shared_folder


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.transaction_graph, "transaction_graph_edges"),
        (queries.co_purchase_network, "product_network"),
        (queries.customer_network, "customer_links"),
        (queries.customer_components, "customer_components"),
    ],
)
def test_matches_reference_sql(spark, odd_tables, query, statement):
    assert_matches_sql(query(spark, odd_tables), odd_tables, statement)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.graph_search, "reach_of_blocked"),
        (queries.graph_pagerank, "weighted_pagerank"),
    ],
)
def test_matches_reference_sql_with_hub_vertex_splitting(
    spark, odd_tables, as_if_large, query, statement
):
    assert_matches_sql(query(spark, odd_tables), odd_tables, statement)


def test_rejects_dangling_edge(spark):
    graph = GraphTables(
        create_df(spark, [("a",)], "id string"),
        create_df(spark, [("a", "b")], "src string, dst string"),
    )
    with pytest.raises(ReconciliationError):
        graph.check()


def test_stored_edges_apply_change_feed_exactly_once(spark, odd_tables, into):
    assert_matches_sql(
        queries.graph_incremental_update(spark, odd_tables, into),
        odd_tables,
        "edge_updates",
    )
    sources = Sources(spark, odd_tables)
    stored_edges = StoredPurchaseEdges(
        spark, into.path("purchase_edges"), sources.read("f2_transactions")
    )
    assert stored_edges.apply(sources.read("f2_changes")).count() == 0
    weights = Counter(
        (row["customer_id"], row["product_id"])
        for row in run_reference_sql(odd_tables, "merged_transactions")
    )
    assert_same_rows(
        stored_edges.read(),
        [(*edge, weight) for edge, weight in weights.items() if None not in edge],
    )


def test_interrupted_edge_update_is_completed_by_next_update(
    spark, odd_tables, into, monkeypatch
):
    sources = Sources(spark, odd_tables)
    snapshot_df = sources.read("f2_transactions")
    changes_df = sources.read("f2_changes")

    def raise_interrupted(*_, **__):
        raise InterruptedError

    stored_edges = StoredPurchaseEdges(spark, into.folder, snapshot_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "merge", raise_interrupted)
        stored_edges.apply(changes_df.where("op = 'U'"))
    updates_df = StoredPurchaseEdges(spark, into.folder, snapshot_df).apply(
        changes_df.where("op != 'U'")
    )
    assert_matches_sql(updates_df, odd_tables, "edge_updates")


def test_connection_paths_are_shortest_paths_from_blocked_customers(spark, tables):
    adjacency = brute_force.neighbours(
        (row["customer_a"], row["customer_b"])
        for row in run_reference_sql(tables, "customer_links")
    )
    blocked_ids, personal_ids = (
        {row["customer_id"] for row in run_reference_sql(tables, name)}
        for name in ("blocked_accounts", "personal_accounts")
    )
    actual = collect_tuples(queries.connection_paths(spark, tables))
    distances = brute_force.shortest_path_lengths(adjacency, blocked_ids & personal_ids)
    assert_same_rows(
        [row[:2] for row in actual],
        [(customer, hops) for customer, hops in distances.items() if hops <= 6],
    )
    for customer, hops, path in actual:
        assert (len(path), path[-1]) == (hops + 1, customer) and path[0] in blocked_ids
        assert all(b in adjacency[a] for a, b in zip(path, path[1:]))


def test_components_and_degrees_match_reference_sql_with_low_pairing_limit(
    spark, odd_tables, as_if_large
):
    network = CustomerNetwork.build(Sources(spark, odd_tables).read("f2_transactions"))
    assert_matches_sql(
        network.components(max_paired=3), odd_tables, "customer_components"
    )


def test_large_clique_does_not_materialize_all_customer_pairs(spark):
    clique_size = 50_000
    clique_rows = [
        (i, 1, product)
        for i in range(clique_size)
        for product in ("a", "b", f"with-{i // 2}")
    ]
    peripheral_rows = [
        (0, 2, "x"),
        (-1, 2, "x"),
        (-1, 1, "a"),
        (-1, 3, "y"),
        (-1, 3, "z"),
        (-2, 3, "y"),
        (-2, 3, "z"),
        (-3, 1, "a"),
    ]
    scratch_dir = Path(get_shared_folder(spark))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    network = CustomerNetwork.build(
        create_df(
            spark,
            clique_rows + peripheral_rows,
            "customer_id long, branch_id long, product_id string",
        )
    )

    expected = [
        (i, -2, clique_size + 2, clique_size - 1 + (i == 0)) for i in range(clique_size)
    ]
    assert_same_rows(
        network.components(),
        [
            *expected,
            (-1, -2, clique_size + 2, 2),
            (-2, -2, clique_size + 2, 1),
            (-3, -3, 1, 0),
        ],
    )
    paths_df = network.paths_from(
        create_df(spark, [(-2,)], "customer_id long"), max_hops=6
    )
    expected = [(i, 3, [-2, -1, 0, i]) for i in range(1, clique_size)]
    assert_same_rows(
        paths_df, [*expected, (-2, 0, [-2]), (-1, 1, [-2, -1]), (0, 2, [-2, -1, 0])]
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(scratch_dir.rglob("*.parquet")) - existing_files
        )
        < 40 * clique_size
    )


def test_vertex_indices_do_not_depend_on_partitioning(spark):
    purchases = [(i, str((i + offset) % 12)) for i in range(12) for offset in (0, 1)]
    ring_df = create_df(spark, purchases, "customer_id long, product_id string")
    vertex_results = (
        records(PurchaseGraph.build(ring_df.repartition(num_partitions)).vertices)
        for num_partitions in (1, 5)
    )
    assert_same_rows(
        [tuple(row.values()) for row in next(vertex_results)], next(vertex_results)
    )


def test_community_modularity_is_comparable_to_product_type_baseline(spark, tables):
    communities = records(queries.graph_communities(spark, tables))
    labels = {row["vertex_id"]: row["community_id"] for row in communities}
    sizes = Counter(labels.values())
    assert all(
        row["community_size"] == sizes[row["community_id"]] for row in communities
    )

    edges = [
        (str(row["customer_id"]), row["product_id"], row["weight"])
        for row in run_reference_sql(tables, "purchase_counts")
    ]
    assert labels.keys() == {vertex for edge in edges for vertex in edge[:2]}
    baseline_labels = dict(
        collect_tuples(
            Sources(spark, tables)
            .read("f2_transactions")
            .groupBy("product_id")
            .agg({"product_type": "min"})
        )
    )
    product_type_counts = {customer: Counter() for customer, _, _ in edges}
    for customer, product, weight in edges:
        product_type_counts[customer][baseline_labels[product]] += weight
    baseline_labels.update(
        {
            customer: counts.most_common(1)[0][0]
            for customer, counts in product_type_counts.items()
        }
    )
    assert brute_force.modularity(edges, labels) > 0.9 * brute_force.modularity(
        edges, baseline_labels
    )


def test_recovers_planted_communities_and_keeps_disconnected_components_separate(spark):
    planted_edges = [
        (10 * community + c, f"{community}-{p}")
        for community in range(3)
        for c in range(6)
        for p in range(4)
    ]
    purchases = planted_edges * 3 + [(0, "1-0"), (10, "2-0"), (99, "alone")]
    communities = records(
        PurchaseGraph.build(
            create_df(spark, purchases, "customer_id long, product_id string")
        ).communities()
    )
    labels = {row["vertex_id"]: row["community_id"] for row in communities}
    assert all(
        labels[str(customer)] == labels[product]
        for customer, product in [*planted_edges, (99, "alone")]
    )
    assert all(
        labels[a] != labels[b] for a, b in combinations(["0", "10", "20", "99"], 2)
    )


def test_hub_customer_does_not_merge_communities(spark):
    rng, hub_customer = random.Random(5), -1
    product_groups = [[f"{group}-{i}" for i in range(8)] for group in range(4)]
    purchases = [
        (i, product)
        for i in range(800)
        for product in rng.sample(product_groups[i % 4], 3)
    ]
    purchases += [
        (hub_customer, product)
        for group in product_groups
        for product in group
        for _ in range(rng.randint(5, 40))
    ]
    communities = records(
        PurchaseGraph.build(
            create_df(spark, purchases, "customer_id long, product_id string")
        ).communities()
    )
    labels = {row["vertex_id"]: row["community_id"] for row in communities}
    edges = [
        (str(customer), product, weight)
        for (customer, product), weight in Counter(purchases).items()
    ]
    planted_labels = {
        **{str(i): str(i % 4) for i in range(hub_customer, 800)},
        **{p: p[0] for group in product_groups for p in group},
    }
    assert brute_force.modularity(edges, labels) > 0.9 * brute_force.modularity(
        edges, planted_labels
    )


def test_predicted_links_are_new_ranked_and_comparable_to_co_purchase_baseline(
    spark, tables
):
    not_null_filter = "customer_id IS NOT NULL AND product_id IS NOT NULL AND transaction_date IS NOT NULL"
    purchases_sql = f"SELECT customer_id, product_id, transaction_date < '2022-10-01' FROM f2_transactions WHERE {not_null_filter}"
    history = defaultdict(set)
    holdout = set()
    co_purchase_counts = defaultdict(Counter)
    for customer, product, is_history in (
        connect_duckdb(tables).sql(purchases_sql).fetchall()
    ):
        (
            history[customer].add(product)
            if is_history
            else holdout.add((customer, product))
        )
    for basket in history.values():
        for product in basket:
            co_purchase_counts[product].update(basket)

    predictions_by_customer = defaultdict(list)
    baseline_hits = 0
    for customer, *prediction in sorted(
        collect_tuples(queries.product_link_prediction(spark, tables))
    ):
        predictions_by_customer[customer].append(prediction)
    for customer, basket in history.items():
        scores, candidates = (
            sum(map(co_purchase_counts.get, basket), Counter()),
            co_purchase_counts.keys() - basket,
        )
        baseline_hits += sum(
            (customer, p) in holdout
            for p in sorted(candidates, key=lambda p: (-scores[p], p))[:10]
        )
        predictions = predictions_by_customer[customer]
        assert [rank for rank, *_ in predictions] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert predictions == sorted(
            predictions, key=lambda prediction: (-prediction[2], prediction[1])
        )
        assert all(
            product in candidates and is_hit == ((customer, product) in holdout)
            for _, product, _, is_hit in predictions
        )
    assert (
        sum(
            prediction[3]
            for predictions in predictions_by_customer.values()
            for prediction in predictions
        )
        >= 0.9 * baseline_hits
        > 50
    )


def test_recommendations_fall_back_to_best_sellers_without_co_purchases(
    spark, as_if_large
):
    rows = [*enumerate("abcc", 1), *((5, product) for product in "abcd")]
    purchases_df = create_df(spark, rows, "customer_id long, product_id string")
    recommendations_df = recommend_products(purchases_df, 5)
    expected = [
        (customer, product)
        for customer, purchased in enumerate("abcc", 1)
        for product in "abcd"
        if product != purchased
    ]
    assert_same_rows(recommendations_df.select("customer_id", "product_id"), expected)
