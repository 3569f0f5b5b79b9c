"""Entry points for data science jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txlake.plans.integration.canonical import silver
from txlake.plans.science import anomalies, baskets, features, inactivity, segments
from txlake.sources.parquet import write_partitioned
from txlake.sources.tables import Sources
from txlake.workspace import Destination

FEATURE_CUTOFF = date(2023, 1, 1)
MODEL_CUTOFFS = tuple(date(2022, month, 1) for month in range(4, 12))


def _read_f2_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("f2_transactions")


def customer_features(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    cutoff: date = FEATURE_CUTOFF,
    silver_table: str | None = None,
) -> DataFrame:
    """Write each customer's clustering features as of a cut-off date, using both sources."""
    destination = destination or Destination.scratch(spark)
    transactions = silver(Sources(spark, data_dir), silver_table)
    return features.write_customer_features(
        transactions, cutoff, destination.path("customer_features")
    )


def cluster_customers(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    cutoff: date = FEATURE_CUTOFF,
    seed: int = 7,
    silver_table: str | None = None,
) -> DataFrame:
    """Cluster customers into five segments, and save the model and the assignments."""
    features_df = features.customer_features(
        silver(Sources(spark, data_dir), silver_table), cutoff
    )
    return segments.train_and_assign_segments(
        features_df,
        (destination or Destination.scratch(spark)).path("segments"),
        seed=seed,
    )


def cluster_count_search(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FEATURE_CUTOFF,
    seed: int = 7,
    silver_table: str | None = None,
) -> DataFrame:
    """Summarise k-means models with two to eight clusters, to help choose k."""
    features_df = features.customer_features(
        silver(Sources(spark, data_dir), silver_table), cutoff
    )
    return segments.compare_cluster_counts(features_df, seed=seed)


def model_dataset(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    cutoffs: Sequence[date] = MODEL_CUTOFFS,
) -> DataFrame:
    """Write each F2 customer's behaviour features and inactivity label at monthly cut-offs."""
    destination = destination or Destination.scratch(spark)
    dataset = features.behaviour_at_cutoffs(
        _read_f2_transactions(spark, data_dir), cutoffs
    )
    return write_partitioned(dataset, destination.path("model_dataset"), "cutoff_date")


def inactivity_model(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    cutoffs: Sequence[date] = MODEL_CUTOFFS,
) -> DataFrame:
    """Train on the earlier cut-offs, and predict each customer's inactivity probability at the latest one."""
    destination = destination or Destination.scratch(spark)
    dataset = features.behaviour_at_cutoffs(
        _read_f2_transactions(spark, data_dir), cutoffs
    )
    return inactivity.train_and_score(
        dataset, max(cutoffs), destination.path("inactivity")
    )


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product association rules with one or two products in the antecedent."""
    return baskets.association_rules(_read_f2_transactions(spark, data_dir))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's three approximate nearest neighbours by products purchased."""
    return baskets.find_similar_customers(_read_f2_transactions(spark, data_dir))


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each F2 transaction for anomalies against its customer's usual amount, product, channel and hour."""
    return anomalies.score_transactions(_read_f2_transactions(spark, data_dir))
