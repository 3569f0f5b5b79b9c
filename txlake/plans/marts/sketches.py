"""Approximate aggregations using mergeable sketches, for metrics whose exact values would need every row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
    when,
)

from txlake.functions.dates import month_start
from txlake.functions.text import normalize_code
from txlake.operators.skew import join_null_safe
from txlake.operators.subtotals import with_subtotals

# 2^14 registers: a standard error of about 0.8%, in 8 KB per sketch.
SKETCH_PRECISION = 14
# The maximum rank error of a percentile is the group size divided by this value.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# A double has 15 significant digits, so four-decimal amounts round-trip exactly only below this limit.
_MAX_EXACT_DOUBLE_AMOUNT = 10**11


def build_daily_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of customer IDs per day and channel."""
    return (
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .groupBy(
            to_date("transaction_date").alias("day"),
            normalize_code("channel").alias("channel"),
        )
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
    )


def estimate_monthly_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers by month and channel, by month, and overall."""
    return with_subtotals(
        sketches.withColumn("month_start", month_start("day")),
        ["month_start", "channel"],
        count="transactions",
        active_customers=hll_sketch_estimate(hll_union_agg("customers")),
    )


def estimate_amount_percentiles(
    transactions: DataFrame, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Compute the exact count, min and max, and approximate amount percentiles per product type and currency.

    Every estimate is an amount present in the data. The sketch uses doubles, so estimates that lose precision are
    mapped back to the original amount. Parquet statistics let that second scan skip data in the normal range.
    """
    group_cols = ["product_type", "currency"]
    amount = col("amount")
    amounts_df = transactions.dropna(subset="amount").select(
        *(normalize_code(c).alias(c) for c in group_cols), amount
    )
    amount_type = amounts_df.schema["amount"].dataType
    estimates = amounts_df.groupBy(group_cols).agg(
        count("*").alias("transactions"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        percentile_approx(
            amount.cast("double"), list(percentiles.values()), PERCENTILE_ACCURACY
        ).alias("estimates"),
    )
    large_amounts_df = amounts_df.where(
        (amount >= _MAX_EXACT_DOUBLE_AMOUNT) | (amount <= -_MAX_EXACT_DOUBLE_AMOUNT)
    ).distinct()

    def resolve_percentile(index: int) -> Column:
        estimate = col("estimates")[index]
        original_amount = F.min(when(amount.cast("double") == estimate, amount))
        return coalesce(original_amount, F.min(estimate).try_cast(amount_type))

    return (
        join_null_safe(estimates, large_amounts_df, group_cols, "left")
        .groupBy(*group_cols, "transactions", "min_amount", "max_amount")
        .agg(
            *(
                resolve_percentile(index).alias(name)
                for index, name in enumerate(percentiles)
            )
        )
        .select(*group_cols, "transactions", "min_amount", *percentiles, "max_amount")
    )
