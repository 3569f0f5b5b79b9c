"""Market basket analysis of each customer's purchased products. Basket size is bounded by the product catalog."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
)

from txlake.operators.jaccard import find_nearest_sets
from txlake.operators.skew import lookup_join, task_count
from txlake.plans.graph.purchases import EDGE_KEY, product_pairs, purchase_counts
from txlake.workspace import materialize


def _build_baskets(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(
        sort_array(collect_set("product_id")).alias("items")
    )


def find_similar_customers(
    transactions: DataFrame,
    neighbours: int = 3,
    min_similarity: float = 0.3,
    min_products: int = 3,
) -> DataFrame:
    """Find each customer's approximate nearest neighbours by basket Jaccard similarity. A few may be missed."""
    baskets = (
        _build_baskets(transactions.dropna(subset=EDGE_KEY))
        .where(size("items") >= min_products)
        .toDF("id", "items")
    )
    neighbours_df = find_nearest_sets(baskets, neighbours, min_similarity)
    return neighbours_df.toDF(
        "customer_id", "neighbour_rank", "neighbour_id", "similarity"
    )


def _explode_with_remaining_items(
    baskets: DataFrame, item_col: str, least: int
) -> DataFrame:
    """Explode the sorted ``items`` into ``item_col``, keeping the items after each one as ``items``.

    Items followed by fewer than ``least`` others are skipped.
    """
    exploded_df = baskets.select(
        "*", posexplode(F.slice("items", 1, greatest(size("items") - least, lit(0))))
    )
    remaining_items = F.slice("items", col("pos") + 2, size("items"))
    return (
        exploded_df.withColumn("items", remaining_items)
        .withColumnRenamed("col", item_col)
        .drop("pos")
    )


def _count_frequent_triples(
    purchases: DataFrame, pairs: DataFrame, min_count: int
) -> DataFrame:
    """Count frequent triples ``a`` < ``b`` < ``c``, pruning candidates that contain an infrequent pair (Apriori)."""
    adjacency = materialize(
        pairs.groupBy("a").agg(collect_set("b").alias("seconds")), "partners"
    )
    candidates = (
        pairs.join(adjacency, "a")
        .join(adjacency.toDF("b", "of_second"), "b")
        .select("a", "b", array_intersect("seconds", "of_second").alias("thirds"))
    )
    candidates = materialize(candidates.where(size("thirds") > 0), "triple-candidates")

    item_prefixes = lookup_join(
        _explode_with_remaining_items(_build_baskets(purchases), "a", least=2),
        adjacency,
        ["a"],
        "inner",
    )
    item_prefixes = item_prefixes.select(
        "customer_id",
        "a",
        sort_array(array_intersect("items", "seconds")).alias("items"),
    )
    # Repartition before the next explode to avoid skew: a very large basket's triples are spread across many tasks.
    item_prefixes = item_prefixes.where(size("items") > 1).repartition(
        task_count(purchases.sparkSession), "customer_id", "a"
    )
    pair_prefixes = _explode_with_remaining_items(item_prefixes, "b", least=1)
    triples = lookup_join(pair_prefixes, candidates, ["a", "b"], "inner").select(
        "a", "b", explode(array_intersect("thirds", "items")).alias("c")
    )
    return (
        triples.groupBy("a", "b", "c")
        .agg(count("*").alias("shared"))
        .where(col("shared") >= min_count)
    )


def association_rules(
    transactions: DataFrame,
    min_support: float = 0.002,
    min_customers: int = 3,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules with one or two antecedent products that meet the support and confidence thresholds.

    FP-growth is avoided because it has no itemset length limit: one account with every product would make it
    enumerate all their subsets.
    """
    if min_customers < 2:
        raise ValueError("A rule needs at least two customers")
    purchases = materialize(purchase_counts(transactions), "purchases")
    basket_count = purchases.select("customer_id").distinct().count()
    min_count = max(min_customers, math.ceil(Fraction(str(min_support)) * basket_count))

    frequent_items = (
        purchases.groupBy("product_id")
        .agg(count("*").alias("shared"))
        .where(col("shared") >= min_count)
    )
    frequent_items = materialize(frequent_items, "frequent-products")
    purchases = lookup_join(
        purchases, frequent_items.select("product_id"), ["product_id"], "left_semi"
    )
    frequent_pairs = materialize(
        product_pairs(purchases).where(col("shared") >= min_count), "frequent-pairs"
    )
    frequent_triples = _count_frequent_triples(purchases, frequent_pairs, min_count)

    def to_itemsets(df: DataFrame) -> DataFrame:
        return df.select(array(*df.columns[:-1]).alias("items"), "shared")

    rules = (
        to_itemsets(frequent_pairs)
        .union(to_itemsets(frequent_triples))
        .select(
            "items",
            explode("items").alias("consequent"),
            col("shared").alias("customers"),
        )
        .withColumn("antecedent", array_remove("items", col("consequent")))
        .join(
            to_itemsets(frequent_items)
            .union(to_itemsets(frequent_pairs))
            .toDF("antecedent", "with_antecedent"),
            "antecedent",
        )
        .join(frequent_items.toDF("consequent", "with_consequent"), "consequent")
    )
    confidence = col("customers") / col("with_antecedent")
    lift = confidence * basket_count / col("with_consequent")
    return rules.where(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "customers",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )
