"""The bipartite F2 customer-product graph, with an edge for each product that a customer has bought."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    when,
    xxhash64,
)

from txlake.operators.communities import find_communities
from txlake.operators.components import symmetrize_edges
from txlake.operators.dedup import latest_per_key
from txlake.operators.pairs import enrich_pairs, find_overlapping_pairs
from txlake.operators.skew import lookup_join
from txlake.operators.traversal import breadth_first_search, pagerank
from txlake.plans.ingestion.changes import (
    get_latest_changes,
    drop_deleted,
    snapshot_versions,
)
from txlake.sources.batches import BatchTable, UpsertTable
from txlake.workspace import cached, materialize

EDGE_KEY = ["customer_id", "product_id"]
_NUMBERING_BUCKETS = 1 << 20


def purchase_counts(transactions: DataFrame) -> DataFrame:
    """Return one row per customer and product, with the transaction count as ``weight``."""
    return (
        transactions.dropna(subset=EDGE_KEY)
        .groupBy(EDGE_KEY)
        .agg(count("*").alias("weight"))
    )


def product_pairs(purchases: DataFrame) -> DataFrame:
    """Return product pairs ``a`` < ``b`` with at least two customers in common, with that count as ``shared``."""
    return find_overlapping_pairs(
        purchases.select(
            col("product_id").alias("member"), col("customer_id").alias("group")
        )
    )


def product_network(transactions: DataFrame) -> DataFrame:
    """Link products that have at least two customers in common, weighted by their Jaccard similarity."""
    purchases = materialize(purchase_counts(transactions), "purchases")
    buyer_counts = materialize(
        purchases.groupBy("product_id").count().toDF("product", "customers"), "buyers"
    )
    pairs = enrich_pairs(
        product_pairs(purchases).toDF("product_a", "product_b", "shared_customers"),
        buyer_counts,
    )
    union_size = col("customers_a") + col("customers_b") - col("shared_customers")
    jaccard = (col("shared_customers") / union_size).alias("jaccard")
    return pairs.select(
        "product_a",
        "product_b",
        "shared_customers",
        "customers_a",
        "customers_b",
        jaccard,
    )


@dataclass(frozen=True)
class PurchaseGraph:
    """The purchase graph with numeric vertex IDs (even for customers, odd for products) and bidirectional edges."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def build(cls, transactions: DataFrame) -> PurchaseGraph:
        purchases = materialize(purchase_counts(transactions), "purchases")
        vertex_sets = (
            purchases.groupBy(key_col).agg(count("*").alias("degree"))
            for key_col in EDGE_KEY
        )
        vertices = next(vertex_sets).unionByName(
            next(vertex_sets), allowMissingColumns=True
        )
        # Assign IDs within hash buckets so that tie-breaking between vertices does not depend on partitioning.
        bucket = pmod(xxhash64(*EDGE_KEY), lit(_NUMBERING_BUCKETS))
        row_number = (
            F.row_number()
            .over(Window.partitionBy(bucket).orderBy(*EDGE_KEY))
            .cast("long")
        )
        vertex_id = (row_number * _NUMBERING_BUCKETS + bucket) * 2 + isnull(
            "customer_id"
        ).cast("long")
        vertices = materialize(vertices.withColumn("vertex", vertex_id), "vertices")
        edges = purchases
        for key_col, endpoint in zip(EDGE_KEY, ("src", "dst")):
            id_lookup = vertices.dropna(subset=key_col).select(
                key_col, col("vertex").alias(endpoint)
            )
            edges = lookup_join(edges, id_lookup, [key_col], "inner", hot=purchases)
        return cls(
            vertices,
            materialize(
                symmetrize_edges(edges.select("src", "dst", "weight")), "edges"
            ),
        )

    def rank(self, iterations: int = 20) -> DataFrame:
        """Return each vertex's degree and weighted PageRank."""
        return self._named(pagerank(self.edges, iterations), "degree", "score")

    def search(self, seeds: DataFrame, max_hops: int) -> DataFrame:
        """Return the vertices within ``max_hops`` of any ``customer_id`` in ``seeds``, each with its nearest seed."""
        valid_seeds = self.vertices.join(seeds, "customer_id", "left_semi")
        initial_frontier = valid_seeds.select(
            "vertex", col("customer_id").alias("trail")
        )
        return self._named(
            breadth_first_search(self.edges, initial_frontier, max_hops),
            "hops",
            col("trail").alias("nearest_seed"),
        )

    def communities(self) -> DataFrame:
        """Return each vertex's community and that community's vertex count."""
        labels = find_communities(self.edges)
        community_sizes = labels.groupBy("label").agg(
            count("*").alias("community_size")
        )
        labels_with_size = lookup_join(labels, community_sizes, ["label"], "inner")
        return self._named(
            labels_with_size, col("label").alias("community_id"), "community_size"
        )

    def _named(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.join(self.vertices, "vertex").select(
            when(isnull("customer_id"), "product")
            .otherwise("customer")
            .alias("vertex_type"),
            coalesce("product_id", col("customer_id").cast("string")).alias(
                "vertex_id"
            ),
            *columns,
        )


def _edge_updates(
    edges: DataFrame, old_weight: Column, new_weight: Column
) -> DataFrame:
    action = (
        when(old_weight == 0, "add").when(new_weight == 0, "remove").otherwise("update")
    )
    return edges.where(old_weight != new_weight).select(
        *EDGE_KEY,
        old_weight.alias("old_weight"),
        new_weight.alias("new_weight"),
        action.alias("edge_action"),
    )


class StoredPurchaseEdges:
    """A persisted table of weighted edges, maintained incrementally from the CDC feed.

    Change events do not identify a transaction's previous edge, so each transaction's current endpoints are stored too.
    An update writes its changes first and the new endpoints last, so the next call can complete an interrupted update.
    """

    _COLUMNS = ["transaction_id", *EDGE_KEY]

    def __init__(self, spark: SparkSession, folder: str, snapshot: DataFrame):
        self._ends = UpsertTable(
            spark, f"{folder}/transaction_ends", ["transaction_id"], ["last_change_seq"]
        )
        self._edges = UpsertTable(spark, f"{folder}/edges", EDGE_KEY, ["revision"])
        self._changes = BatchTable(spark, f"{folder}/changes")
        self._updates = BatchTable(spark, f"{folder}/updates")
        self._edges.merge(
            purchase_counts(snapshot).withColumn("revision", lit(0)),
            "snapshot",
            one_per_key=True,
        )
        self._ends.merge(
            snapshot_versions(snapshot.select(self._COLUMNS)),
            "snapshot",
            one_per_key=True,
        )

    def read(self) -> DataFrame:
        return self._edges.read().where(col("weight") > 0).drop("revision")

    def apply(self, changes: DataFrame) -> DataFrame:
        """Apply changes idempotently and return the edges that a graph store must add, update or remove."""
        is_resuming = f"update-{len(self._ends.batches)}" in self._changes.batches
        updates = self._next_update(changes)
        if not is_resuming:
            return updates
        # The call above completed an interrupted update from its stored changes, so ``changes`` still needs applying.
        combined_updates = updates.withColumn("turn", lit(1)).union(
            self._next_update(changes).withColumn("turn", lit(2))
        )
        net_updates = combined_updates.groupBy(EDGE_KEY).agg(
            min_by("old_weight", "turn").alias("first"),
            max_by("new_weight", "turn").alias("last"),
        )
        return _edge_updates(net_updates, col("first"), col("last"))

    def _next_update(self, changes: DataFrame) -> DataFrame:
        revision = len(self._ends.batches)
        batch_id = f"update-{revision}"
        latest_changes = self._changes.append(
            get_latest_changes(changes, self._COLUMNS), batch_id
        )
        with cached(self._ends.rows_for(latest_changes)) as before:
            after = latest_per_key(
                before.unionByName(latest_changes),
                ["transaction_id"],
                ["last_change_seq"],
            )
            deltas = (
                drop_deleted(after)
                .select(*EDGE_KEY, lit(1).alias("step"))
                .union(drop_deleted(before).select(*EDGE_KEY, lit(-1)))
            )
            net_deltas = (
                deltas.dropna()
                .groupBy(EDGE_KEY)
                .agg(F.sum("step").alias("step"))
                .where(col("step") != 0)
            )
            changed_edges = net_deltas.join(
                self._edges.rows_for(net_deltas), EDGE_KEY, "left"
            )
            old_weight = coalesce("weight", lit(0))
            updates = self._updates.append(
                _edge_updates(changed_edges, old_weight, old_weight + col("step")),
                batch_id,
            )
        new_weights = updates.select(
            *EDGE_KEY,
            col("new_weight").alias("weight"),
            lit(revision).alias("revision"),
        )
        self._edges.merge(new_weights, batch_id, one_per_key=True)
        self._ends.merge(latest_changes, batch_id, one_per_key=True)
        return updates
