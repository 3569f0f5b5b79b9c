"""The F2 co-purchase network, linking customers who buy the same products at the same branches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from txlake.functions.text import normalize_code
from txlake.operators.components import symmetrize_edges, describe_components
from txlake.operators.pairs import find_overlapping_pairs
from txlake.operators.skew import lookup_join
from txlake.operators.traversal import breadth_first_search
from txlake.plans.customers.records import current
from txlake.plans.integration.codes import Mappings
from txlake.workspace import materialize

# An account with more than this share of all transactions is a point-of-sale walk-in account, not an individual.
MAX_PERSONAL_SHARE = 0.05
# Places (branch-product pairs) with more customers than this skip the self-join. Affects the plan, not the result.
MAX_PAIRED_CUSTOMERS = 128


def blocked_customers(mappings: Mappings, exports: DataFrame) -> DataFrame:
    """Return the F2 ``customer_id`` of every account whose owner is currently blocked in the CRM."""
    blocked = current(exports, "customer_status").where(
        normalize_code("customer_status") == "BLOCKED"
    )
    accounts = mappings.in_force("customer").where(col("source_system") == "F2")
    blocked_ids = blocked.select(col("customer_id").alias("global_customer_id"))
    return lookup_join(
        accounts, blocked_ids, ["global_customer_id"], "left_semi"
    ).select(col("_code").alias("customer_id"))


@dataclass(frozen=True)
class _CompactLinks:
    """A compact edge representation that scales with the number of customers instead of customer pairs.

    A place (branch-product pair) is hot if it has more than ``max_paired`` customers. Customers who share two hot
    places are linked, so each pair of hot places defines a clique. ``busy`` lists the hot ``places`` of every ``vertex``
    with at least two. All other links involve a place small enough to self-join and are listed explicitly in ``edges``.
    """

    busy: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, places: DataFrame, max_paired: int) -> _CompactLinks:
        place_sizes = places.groupBy("group").count().where("count > 1")
        shared_places = materialize(
            lookup_join(places, place_sizes, ["group"], "inner"), "shared-places"
        )
        is_hot = col("count") > max_paired
        hot_places = shared_places.where(is_hot).groupBy(col("member").alias("vertex"))
        hot_places = materialize(
            hot_places.agg(sort_array(collect_list("group")).alias("places")),
            "busy-places",
        )

        small_places = shared_places.where(~is_hot).select("group", "member")
        co_occurrences = (
            small_places.toDF("group", "src")
            .join(small_places.toDF("group", "dst"), "group")
            .where("src < dst")
        )
        pairs = co_occurrences.groupBy("src", "dst").count()
        for endpoint in ("src", "dst"):
            pairs = pairs.join(
                hot_places.toDF(endpoint, f"{endpoint}_places"), endpoint, "left"
            )
        shared_hot_count = greatest(
            array_size(array_intersect("src_places", "dst_places")), lit(0)
        )
        edges = pairs.where(
            (shared_hot_count < 2) & (col("count") + shared_hot_count >= 2)
        ).select("src", "dst")
        return cls(
            hot_places.where(size("places") > 1), materialize(edges, "customer-links")
        )

    def cliques(self) -> DataFrame:
        exploded = self.busy.select(
            "vertex", "places", posexplode("places").alias("at", "first")
        )
        place_pairs = exploded.withColumn(
            "second", explode(F.slice("places", col("at") + 2, size("places")))
        )
        return materialize(
            place_pairs.select("vertex", struct("first", "second").alias("clique")),
            "cliques",
        )

    def spanning_edges(self) -> DataFrame:
        """Return edges that preserve the graph's connected components, replacing each clique with a star."""
        cliques = self.cliques()
        centres = cliques.groupBy("clique").agg(F.min("vertex").alias("dst"))
        star_edges = lookup_join(cliques, centres, ["clique"], "inner").select(
            col("vertex").alias("src"), "dst"
        )
        return self.edges.unionByName(star_edges)

    def degrees(self) -> DataFrame:
        """Compute vertex degrees, counting clique edges by the sizes of equivalence classes with identical hot places."""
        classes = self.busy.groupBy("places").agg(
            F.min("vertex").alias("member"), count("*").alias("size")
        )
        classes = materialize(classes, "place-classes")
        class_edges = find_overlapping_pairs(
            materialize(
                classes.select("member", explode("places").alias("group")), "places"
            )
        )
        class_edges = symmetrize_edges(
            class_edges.select(col("a").alias("src"), col("b").alias("dst"))
        )
        neighbours = class_edges.join(
            classes.select(col("member").alias("dst"), "size"), "dst"
        )
        neighbour_counts = neighbours.groupBy(col("src").alias("member")).agg(
            F.sum("size").alias("others")
        )
        degree = (col("size") - 1 + coalesce("others", lit(0))).alias("degree")
        class_degrees = classes.join(neighbour_counts, "member", "left").select(
            "places", degree
        )
        clique_degrees = lookup_join(
            self.busy, class_degrees, ["places"], "inner"
        ).select("vertex", "degree")
        edge_degrees = symmetrize_edges(self.edges).select("src", lit(1))
        return (
            clique_degrees.union(edge_degrees)
            .groupBy("vertex")
            .agg(F.sum("degree").alias("degree"))
        )


@dataclass(frozen=True)
class CustomerNetwork:
    """A graph that links any two customers who share at least two places (branch-product pairs)."""

    customers: DataFrame
    places: DataFrame

    @classmethod
    def build(
        cls, transactions: DataFrame, max_share: float = MAX_PERSONAL_SHARE
    ) -> CustomerNetwork:
        account_counts = materialize(
            transactions.groupBy("customer_id").count(), "accounts"
        )
        is_personal = (
            col("count") / account_counts.agg(F.sum("count")).scalar() <= max_share
        )
        # Safe to broadcast: fewer than 1 / max_share accounts can exceed that share.
        walk_in_accounts = broadcast(
            account_counts.where(~is_personal).select("customer_id")
        )
        places = (
            transactions.dropna(subset=["customer_id", "branch_id", "product_id"])
            .join(walk_in_accounts, "customer_id", "left_anti")
            .select(
                col("customer_id").alias("member"),
                struct("branch_id", "product_id").alias("group"),
            )
        )
        customers = account_counts.where(is_personal).select("customer_id").dropna()
        return cls(customers, materialize(places.distinct(), "places"))

    def links(self) -> DataFrame:
        """Return every linked pair with its shared place and branch counts. Quadratic if many share two hot places."""
        pairs = find_overlapping_pairs(self.places, distinct=col("group.branch_id"))
        return pairs.toDF(
            "customer_a", "customer_b", "shared_places", "shared_branches"
        )

    def components(self, max_paired: int = MAX_PAIRED_CUSTOMERS) -> DataFrame:
        """Return each customer's connected component, component size and degree."""
        links = _CompactLinks.of(self.places, max_paired)
        components = describe_components(
            self.customers.toDF("vertex"), links.spanning_edges()
        )
        return components.join(links.degrees(), "vertex", "left").select(
            col("vertex").alias("customer_id"),
            col("component").alias("component_id"),
            "component_size",
            coalesce("degree", lit(0)).alias("degree"),
        )

    def paths_from(
        self, seeds: DataFrame, max_hops: int, max_paired: int = MAX_PAIRED_CUSTOMERS
    ) -> DataFrame:
        """Return a shortest path from any ``customer_id`` in ``seeds`` to each customer within ``max_hops``."""
        valid_seeds = self.customers.join(seeds, "customer_id", "left_semi")
        initial_frontier = valid_seeds.toDF("vertex").withColumn(
            "trail", array("vertex")
        )
        links = _CompactLinks.of(self.places, max_paired)
        paths = breadth_first_search(
            symmetrize_edges(links.edges),
            initial_frontier,
            max_hops,
            array_append,
            links.cliques(),
        )
        return paths.toDF("customer_id", "hops", "path")
