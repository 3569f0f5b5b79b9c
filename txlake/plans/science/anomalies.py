"""Anomaly scoring of transactions against each customer's behavioral profile.

Each score component is a surprisal in bits: the negative log-likelihood of the transaction's product, channel, time
of day or amount, given the customer's other transactions. Estimates are leave-one-out, so a transaction can't bias
its own customer baseline. Profiles are smoothed with a global prior to avoid overfitting short histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    log1p,
    log2,
    map_from_entries,
    signum,
    struct,
    try_element_at,
    when,
)

from txlake.functions.text import normalize_code
from txlake.operators.skew import lookup_join
from txlake.workspace import materialize

# Weight of the global prior, as an equivalent number of the customer's own transactions.
PRIOR_WEIGHT = 3
HOURS_PER_PERIOD = 3
# Variance floor for log amounts, so that a fixed fee changing by a few cents isn't flagged as anomalous.
MIN_VARIANCE = 0.01
_CATEGORICAL_FEATURES = ("product", "channel", "hour")


def _extract_features(transactions: DataFrame) -> DataFrame:
    """Encode each feature as ``name:value``, or null if unknown. Amounts are compared within their currency."""
    feature_values = {
        "product": col("product_id"),
        "channel": normalize_code("channel"),
        "hour": floor(hour("transaction_date") / HOURS_PER_PERIOD).cast("string"),
        "amount": when(isnotnull("amount"), normalize_code("currency")),
    }
    log_amount = (signum("amount") * log1p(F.abs("amount"))).alias("size")
    feature_cols = (
        concat(lit(f"{feature}:"), value).alias(feature)
        for feature, value in feature_values.items()
    )
    return transactions.select(
        "transaction_id", "customer_id", log_amount, *feature_cols
    )


def _category_surprisal(feature: str) -> Column:
    match_count = (
        col("same_product")
        if feature == "product"
        else try_element_at("habits", feature)["n"]
    )
    other_match_count = coalesce(match_count - 1, lit(0))
    prior_prob = col(f"usual_{feature}.n") / col("everyone")
    return -log2(
        (other_match_count + PRIOR_WEIGHT * prior_prob)
        / (col("history") + PRIOR_WEIGHT)
    )


def _amount_surprisal() -> Column:
    """Score the log amount with a Student's t around the customer's mean, since amounts are heavy-tailed."""
    log_amount = col("size")
    customer_stats = try_element_at("habits", "amount")
    global_stats = col("usual_amount")
    global_mean = global_stats["total"] / global_stats["n"]
    global_variance = global_stats["squares"] / global_stats["n"] - global_mean**2
    n = coalesce(customer_stats["n"] - 1, lit(0))
    total = coalesce(customer_stats["total"] - log_amount, lit(0))
    sum_squares = coalesce(customer_stats["squares"] - log_amount**2, lit(0))
    mean = (total + global_mean) / (n + 1)
    sum_squared_deviations = sum_squares - 2 * mean * total + n * mean**2
    degrees_of_freedom = least(n + PRIOR_WEIGHT, lit(30))
    variance = greatest(
        (sum_squared_deviations + PRIOR_WEIGHT * global_variance) / (n + PRIOR_WEIGHT),
        lit(MIN_VARIANCE),
    )
    return (
        (degrees_of_freedom + 1)
        / 2
        * log2(1 + (log_amount - mean) ** 2 / (variance * degrees_of_freedom))
    )


def score_transactions(transactions: DataFrame) -> DataFrame:
    """Return each transaction's four surprisals, their sum as ``score``, and the top feature as ``main_reason``.

    ``history`` is the number of the customer's other transactions. Unknown values score zero, and transactions
    without a customer are scored against the global prior. Low-cardinality features (channel, hour, currency) are
    collected into one row per customer. Products are joined separately, since a walk-in account spans the catalog.
    """
    features_df = _extract_features(transactions)
    feature_names = (*_CATEGORICAL_FEATURES, "amount")
    exploded_df = features_df.select(
        "customer_id", "size", explode(array(lit("all"), *feature_names)).alias("trait")
    )
    feature_stats = (
        exploded_df.dropna(subset="trait")
        .groupBy("customer_id", "trait")
        .agg(
            count("*").alias("n"),
            F.sum("size").alias("total"),
            F.sum(col("size") ** 2).alias("squares"),
        )
    )
    feature_stats = materialize(feature_stats, "habits")
    stat_cols = ("n", "total", "squares")
    global_stats = materialize(
        feature_stats.groupBy("trait").agg(
            struct(*(F.sum(c).alias(c) for c in stat_cols))
        ),
        "usual-habits",
    )
    customer_stats = feature_stats.dropna(subset="customer_id")
    is_product = col("trait").startswith("product:")
    product_counts = (
        customer_stats.where(is_product)
        .select("customer_id", "trait", "n")
        .toDF("customer_id", "product", "same_product")
    )
    profile_map = map_from_entries(
        collect_list(struct("trait", struct(*stat_cols)))
    ).alias("habits")
    profiles = customer_stats.where(~is_product).groupBy("customer_id").agg(profile_map)

    enriched_df = lookup_join(features_df, product_counts, ["customer_id", "product"])
    for feature in feature_names:
        enriched_df = lookup_join(
            enriched_df,
            global_stats.toDF(feature, f"usual_{feature}"),
            [feature],
            hot=features_df,
        )
    enriched_df = lookup_join(
        enriched_df, profiles, ["customer_id"], hot=features_df
    ).withColumns(
        {
            "everyone": feature_stats.where(col("trait") == "all")
            .agg(F.sum("n"))
            .scalar(),
            "history": coalesce(try_element_at("habits", lit("all"))["n"] - 1, lit(0)),
        }
    )
    surprisals = {
        "amount": _amount_surprisal(),
        **{feature: _category_surprisal(feature) for feature in _CATEGORICAL_FEATURES},
    }
    surprisal_cols = (
        greatest(surprisal, lit(0.0)).alias(f"{feature}_surprise")
        for feature, surprisal in surprisals.items()
    )
    scored_df = enriched_df.select(
        "transaction_id", "customer_id", "history", *surprisal_cols
    )
    components = {feature: col(f"{feature}_surprise") for feature in feature_names}
    top_component = greatest(
        *(
            struct(components[feature].alias("bits"), lit(feature).alias("kind"))
            for feature in feature_names
        )
    )
    return scored_df.withColumns(
        {
            "score": sum(components.values(), lit(0.0)),
            "main_reason": top_component["kind"],
        }
    )
