"""Point-in-time customer features, computed only from transactions before a cutoff date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    to_date,
    when,
)

from txlake.functions.money import sum_or_zero
from txlake.plans.integration.canonical import filter_completed
from txlake.sources.parquet import replace_folder

DIGITAL_CHANNELS = ("web", "mobile")
# A customer with no transactions for this many days is considered inactive.
INACTIVITY_DAYS = 60


def customer_features(silver: DataFrame, cutoff: date) -> DataFrame:
    """Compute recency, frequency, spend, distinct products and digital channel share from completed transactions."""
    day = to_date("transaction_date")
    return (
        filter_completed(silver)
        .where(isnotnull("global_customer_id") & (day < lit(cutoff)))
        .groupBy("global_customer_id")
        .agg(
            datediff(lit(cutoff), F.max(day)).alias("recency_days"),
            count("*").alias("transactions"),
            sum_or_zero("amount").alias("spend"),
            count_distinct("product_id").alias("products"),
            (count_if(col("channel").isin(*DIGITAL_CHANNELS)) / count("*")).alias(
                "digital_share"
            ),
        )
    )


def write_customer_features(silver: DataFrame, cutoff: date, path: str) -> DataFrame:
    """Compute customer features and overwrite only the matching ``cutoff_date`` partition of the feature table."""
    return replace_folder(
        customer_features(silver, cutoff), f"{path}/cutoff_date={cutoff.isoformat()}"
    )


def behaviour_at_cutoffs(transactions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build 90-day lookback features and an inactivity label per cutoff, for customers active in that lookback.

    Transactions are pre-aggregated by day, and each day contributes only to the few cutoffs whose lookback or label
    window contains it.
    """
    daily_counts = (
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id", "product_id", to_date("transaction_date").alias("day"))
        .count()
    )
    days_before_cutoff = col("age")
    in_window_df = (
        daily_counts.withColumn("cutoff_date", explode(lit(list(cutoffs))))
        .withColumn("age", datediff("cutoff_date", "day"))
        .where(days_before_cutoff.between(1 - INACTIVITY_DAYS, 90))
    )

    def within_lookback(lookback_days: int, column: str) -> Column:
        return when(days_before_cutoff.between(1, lookback_days), col(column))

    features_df = in_window_df.groupBy("customer_id", "cutoff_date").agg(
        F.min(within_lookback(90, "age")).alias("recency_days"),
        coalesce(F.sum(within_lookback(30, "count")), lit(0)).alias("transactions_30d"),
        F.sum(within_lookback(90, "count")).alias("transactions_90d"),
        count_distinct(within_lookback(90, "product_id")).alias("products_90d"),
        (F.min(days_before_cutoff) > 0).cast("int").alias("went_quiet"),
    )
    return features_df.dropna(subset="recency_days")
