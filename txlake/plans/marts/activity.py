"""Metrics computed directly from F2 transactions, the only source that records a transaction's branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
)

from txlake.functions.dates import month_index, month_start
from txlake.functions.text import normalize_code
from txlake.operators.skew import lookup_join
from txlake.workspace import materialize

# F2 status codes for approved and rejected transactions.
APPROVED, REJECTED = "AP", "RE"


def branch_months(transactions_df: DataFrame) -> DataFrame:
    """Compute volume, distinct customers, rejection rate, month-over-month growth and rank per branch and month."""
    monthly_df = (
        transactions_df.dropna(subset=["branch_id", "transaction_date"])
        .groupBy("branch_id", month_start("transaction_date").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
            (
                count_if(normalize_code("transaction_status") == REJECTED) / count("*")
            ).alias("rejection_rate"),
        )
    )
    previous_month_window = (
        Window.partitionBy("branch_id")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    growth = col("transactions") / F.max("transactions").over(previous_month_window) - 1
    monthly_df = materialize(monthly_df.withColumn("growth", growth), "branch-months")

    # Rank distinct volumes to keep window partitions small: n transactions yield fewer than sqrt(2n) distinct volumes.
    volume_desc_window = Window.partitionBy("month_start").orderBy(desc("transactions"))
    higher_volume_window = volume_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    rank = (coalesce(F.sum("count").over(higher_volume_window), lit(0)) + 1).cast("int")
    ranks_df = (
        monthly_df.groupBy("month_start", "transactions")
        .count()
        .withColumn("branch_rank", rank)
    )
    return lookup_join(
        monthly_df, ranks_df, ["month_start", "transactions"], "inner"
    ).select(*monthly_df.columns, "branch_rank")


def compute_cohort_retention(transactions_df: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by the month of the first approved transaction."""
    active_months_df = (
        transactions_df.where(normalize_code("transaction_status") == APPROVED)
        .select("customer_id", month_start("transaction_date").alias("month"))
        .dropna()
        .groupBy("customer_id")
        .agg(collect_set("month").alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    counts_df = active_months_df.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers")
    )
    # Every customer is active in their cohort's first month, so the maximum count is the cohort size.
    cohorts_df = counts_df.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts_df.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )
