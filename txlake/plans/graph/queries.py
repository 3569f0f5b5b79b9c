"""Entry points for graph analytics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txlake.plans.graph.export import GraphTables
from txlake.plans.graph.link_prediction import predict_and_evaluate
from txlake.plans.graph.network import CustomerNetwork, blocked_customers
from txlake.plans.graph.purchases import (
    PurchaseGraph,
    StoredPurchaseEdges,
    product_network,
)
from txlake.plans.integration.canonical import silver
from txlake.plans.integration.codes import Mappings
from txlake.sources.tables import Sources
from txlake.workspace import Destination


def _read_f2_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("f2_transactions")


def _read_blocked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Sources(spark, data_dir)
    return blocked_customers(
        Mappings.read(sources, "customer"), sources.read("crm_customers")
    )


def transaction_graph(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    silver_table: str | None = None,
) -> DataFrame:
    """Write the vertices and edges of the customer-product-transaction graph, and return the edges."""
    destination = destination or Destination.scratch(spark)
    transactions = silver(Sources(spark, data_dir), silver_table)
    return (
        GraphTables.of_transactions(transactions)
        .store(destination.path("transaction_graph"))
        .edges
    )


def graph_incremental_update(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Apply F2's change feed to the stored customer-product edges, and return the edges that changed."""
    destination = destination or Destination.scratch(spark)
    edges = StoredPurchaseEdges(
        spark,
        destination.path("purchase_edges"),
        _read_f2_transactions(spark, data_dir),
    )
    return edges.apply(Sources(spark, data_dir).read("f2_changes"))


def co_purchase_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs co-purchased by at least two customers, with their customer overlap."""
    return product_network(_read_f2_transactions(spark, data_dir))


def customer_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer pairs that share at least two (branch, product) combinations."""
    return CustomerNetwork.build(_read_f2_transactions(spark, data_dir)).links()


def customer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the customer network."""
    return CustomerNetwork.build(_read_f2_transactions(spark, data_dir)).components()


def connection_paths(
    spark: SparkSession, data_dir: str, max_hops: int = 6
) -> DataFrame:
    """Return a shortest path from a blocked customer to each customer within ``max_hops``."""
    return CustomerNetwork.build(_read_f2_transactions(spark, data_dir)).paths_from(
        _read_blocked_customers(spark, data_dir), max_hops
    )


def graph_search(spark: SparkSession, data_dir: str, max_hops: int = 4) -> DataFrame:
    """Return customers and products within ``max_hops`` of a blocked customer, with the nearest one and its distance."""
    return PurchaseGraph.build(_read_f2_transactions(spark, data_dir)).search(
        _read_blocked_customers(spark, data_dir), max_hops
    )


def graph_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute the weighted PageRank of each customer and product."""
    return PurchaseGraph.build(_read_f2_transactions(spark, data_dir)).rank(iterations)


def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected customers and products in the purchase graph."""
    return PurchaseGraph.build(_read_f2_transactions(spark, data_dir)).communities()


def product_link_prediction(
    spark: SparkSession,
    data_dir: str,
    history_before: datetime = datetime(2022, 10, 1),
    top_k: int = 10,
) -> DataFrame:
    """Predict each customer's most likely first-time purchases, and evaluate them against later transactions."""
    return predict_and_evaluate(
        _read_f2_transactions(spark, data_dir), history_before, top_k
    )
