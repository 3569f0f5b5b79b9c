"""Predict each customer's next products from co-purchases, using item-based collaborative filtering."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    when,
)

from txlake.functions.dates import timestamp_ntz_literal
from txlake.operators.ordered import OrderedGroups
from txlake.operators.skew import find_hot_keys, is_small, lookup_join, task_count
from txlake.plans.graph.purchases import EDGE_KEY, product_pairs
from txlake.workspace import materialize

# Number of nearest neighbours the model keeps per product.
NEIGHBOURS = 100
# Approximate maximum number of score contributions per task, so that the aggregation fits in memory.
_VOTES_PER_TASK = 1_000_000
# Decimal sums do not depend on row order, so tied scores are deterministic.
_SHARE_TYPE = "decimal(8,7)"


def _top_n_per_group(
    df: DataFrame, group_col: str, order_col: Column, top_n: int, rank_col: str
) -> DataFrame:
    window = Window.partitionBy(group_col).orderBy(order_col.desc(), "product_id")
    return df.withColumn(rank_col, row_number().over(window)).where(
        col(rank_col) <= top_n
    )


def _find_product_neighbours(
    purchases: DataFrame, buyer_counts: DataFrame, num_neighbours: int
) -> DataFrame:
    """Return each ``owned`` product's nearest neighbours, with the ``share`` of its buyers who also bought each."""
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("owned", "product_id")
    pairs = product_pairs(purchases).select(both_directions, "shared")
    top_neighbours = _top_n_per_group(
        pairs, "owned", col("shared"), num_neighbours, "rank"
    ).join(buyer_counts.toDF("owned", "buyers"), "owned")
    share = (col("shared") / col("buyers")).cast(_SHARE_TYPE)
    return top_neighbours.select("owned", "product_id", share.alias("share"))


def _best_seller_candidates(
    purchases: DataFrame, buyer_counts: DataFrame, top_n: int
) -> DataFrame:
    """Return enough best sellers per customer to include ``top_n`` unpurchased products, if that many exist."""
    with_sort_keys = buyer_counts.withColumns(
        {"catalogue": lit(0), "rarity": -col("buyers")}
    )
    popularity_ranks = (
        OrderedGroups(with_sort_keys, ["catalogue"], ["rarity", "product_id"])
        .running_sum("place", lit(1))
        .rows
    )
    candidate_rank = explode(sequence(lit(1), col("count") + top_n)).alias("place")
    customer_ranks = (
        purchases.groupBy("customer_id").count().select("customer_id", candidate_rank)
    )
    return lookup_join(
        customer_ranks,
        materialize(popularity_ranks.select("place", "product_id"), "best-sellers"),
        ["place"],
        "inner",
    )


def _rank_candidates(scoring_input: DataFrame, top_n: int) -> DataFrame:
    """Rank each customer's candidates. Each input row has a product and, if ``owned``, its neighbours in ``close``.

    A single aggregation sums the scores and identifies already purchased products, which are excluded by a null share.
    """
    self_contribution = struct(
        "product_id", when(isnull("owned"), lit(0)).cast(_SHARE_TYPE).alias("share")
    )
    contributions = scoring_input.select(
        "customer_id",
        inline(array_append(coalesce("close", array()), self_contribution)),
    )
    score = F.sum("share").cast("double").alias("score")
    is_new = every(isnotnull("share")).alias("is_new")
    candidates = (
        contributions.groupBy(EDGE_KEY)
        .agg(score, is_new)
        .where("is_new")
        .drop("is_new")
    )
    return _top_n_per_group(
        candidates, "customer_id", col("score"), top_n, "product_rank"
    )


def recommend_products(
    purchases: DataFrame, top_n: int, num_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Rank each customer's ``top_n`` unpurchased products, given materialized, distinct customer-product pairs.

    Uses item-based nearest neighbours (Deshpande and Karypis 2004): a candidate's ``score`` is the sum, over the
    customer's products, of the share of their buyers who also bought the candidate. Remaining slots are filled with
    best sellers scored zero. Cost per customer scales with their products times ``num_neighbours``, not catalogue size.

    Purchases are repartitioned by customer before being exploded into score contributions, so aggregation and ranking
    need no further shuffle. Contributions are shuffled only for hot-key customers with too many products for one task.
    """
    buyer_counts = materialize(
        purchases.groupBy("product_id").agg(count("*").alias("buyers")), "buyers"
    )
    neighbour_list = collect_list(struct("product_id", "share")).alias("close")
    model = materialize(
        _find_product_neighbours(purchases, buyer_counts, num_neighbours)
        .groupBy("owned")
        .agg(neighbour_list),
        "product-neighbours",
    )
    fallback_candidates = _best_seller_candidates(
        purchases, buyer_counts, top_n
    ).select(EDGE_KEY)
    owned_products = purchases.withColumn("owned", col("product_id"))
    num_partitions = max(
        task_count(purchases.sparkSession),
        purchases.count() * num_neighbours // _VOTES_PER_TASK,
    )
    hot_keys = find_hot_keys(purchases, ["customer_id"])

    def with_neighbours(df: DataFrame) -> DataFrame:
        return lookup_join(df, model, ["owned"])

    def with_fallbacks(df: DataFrame) -> DataFrame:
        return df.unionByName(fallback_candidates, allowMissingColumns=True)

    def repartition_non_hot_keys(df: DataFrame) -> DataFrame:
        # Use a fixed partition count, because AQE would size partitions by purchases, not by the exploded rows.
        return df.where(~hot_keys.matches()).repartition(num_partitions, "customer_id")

    # If the model can be broadcast, join it after repartitioning to keep the neighbour lists out of the shuffle.
    scoring_input = with_fallbacks(with_neighbours(owned_products))
    partitioned_input = (
        with_neighbours(repartition_non_hot_keys(with_fallbacks(owned_products)))
        if is_small(model)
        else repartition_non_hot_keys(scoring_input)
    )
    recommendations = _rank_candidates(partitioned_input, top_n)
    return (
        recommendations.unionByName(
            _rank_candidates(scoring_input.where(hot_keys.matches()), top_n)
        )
        if hot_keys
        else recommendations
    )


def predict_and_evaluate(
    transactions: DataFrame, cutoff: datetime, top_n: int
) -> DataFrame:
    """Run ``recommend_products`` on transactions before ``cutoff`` and flag whether each result was ``bought_later``."""
    valid_transactions = transactions.dropna(subset=[*EDGE_KEY, "transaction_date"])
    is_training = col("transaction_date") < timestamp_ntz_literal(cutoff)
    predictions = recommend_products(
        materialize(
            valid_transactions.where(is_training).select(EDGE_KEY).distinct(),
            "purchases",
        ),
        top_n,
    )
    holdout = (
        valid_transactions.where(~is_training)
        .select(*EDGE_KEY, lit(True).alias("bought_later"))
        .distinct()
    )
    evaluated = predictions.join(holdout, EDGE_KEY, "left").fillna(
        False, "bought_later"
    )
    return evaluated.select(
        "customer_id", "product_rank", "product_id", "score", "bought_later"
    )
