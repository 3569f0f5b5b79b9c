"""KPIs over canonical transactions. Each pre-aggregates to one row per group and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from txlake.functions.dates import month_start
from txlake.functions.money import total, sum_or_zero
from txlake.operators.skew import find_hot_keys, salted_lookup_join
from txlake.operators.subtotals import with_subtotals


def monthly_kpis(transactions_df: DataFrame) -> DataFrame:
    """Compute count, total, mean and active customers by month, source and channel, with subtotals and a grand total.

    A customer is counted on their first row in each group and subtotal, which avoids shuffling every row once per
    rollup level.
    """
    group_keys = ["month_start", "source_system", "channel"]
    per_customer_df = (
        transactions_df.withColumn("month_start", month_start("transaction_date"))
        .groupBy(*group_keys, "global_customer_id")
        .agg(
            count("*").alias("transactions"),
            total("amount").alias("amount"),
            count("amount").alias("amounts"),
        )
    )
    previous_group = lag(struct(*group_keys)).over(
        Window.partitionBy("global_customer_id").orderBy(*group_keys)
    )

    def count_distinct_customers(level: int) -> Column:
        is_same_group = isnotnull("previous")
        for key in group_keys[: len(group_keys) - level]:
            is_same_group &= col(key).eqNullSafe(col("previous")[key])
        return count(when(~is_same_group, col("global_customer_id")))

    counts_by_level = {
        f"customers_{level}": count_distinct_customers(level)
        for level in range(len(group_keys) + 1)
    }
    rollup_df = with_subtotals(
        per_customer_df.withColumn("previous", previous_group),
        group_keys,
        count="transactions",
        total_amount=total("amount"),
        mean_amount=try_divide(total("amount").cast("double"), F.sum("amounts")),
        **counts_by_level,
    )
    return rollup_df.withColumn(
        "active_customers", array(*counts_by_level)[col("rollup_level")]
    ).drop(*counts_by_level)


def monthly_people(transactions_df: DataFrame, identity_map_df: DataFrame) -> DataFrame:
    """Compute monthly count, total, active CRM ids, active unified customers, and how many used multiple ids.

    ``identity_map_df`` maps each ``customer_id`` to its ``unified_customer_id``. An unmapped id counts as a
    separate unified customer.
    """
    per_crm_id_df = transactions_df.groupBy(
        month_start("transaction_date").alias("month_start"), "global_customer_id"
    ).agg(count("*").alias("transactions"), total("amount").alias("amount"))
    id_lookup_df = identity_map_df.select(
        col("customer_id").alias("global_customer_id"), "unified_customer_id"
    )
    per_unified_customer_df = (
        per_crm_id_df.join(id_lookup_df, "global_customer_id", "left")
        .groupBy(
            "month_start",
            coalesce("unified_customer_id", "global_customer_id").alias("person"),
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            total("amount").alias("amount"),
            count("global_customer_id").alias("ids"),
        )
    )
    return per_unified_customer_df.groupBy("month_start").agg(
        F.sum("transactions").alias("transactions"),
        total("amount").alias("total_amount"),
        F.sum("ids").alias("active_customers"),
        count("person").alias("active_people"),
        count_if(col("ids") > 1).alias("people_with_several_ids"),
    )


def daily_operations(transactions_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Compute count, active customers and total by day, source, current customer segment and status.

    The segment join co-locates each customer's rows, so they are aggregated without another shuffle.
    Only the few hot keys, which salting spreads across tasks, need a distinct count afterwards.
    """
    customer_key = "global_customer_id"
    group_keys = ["business_date", "source_system", "customer_segment", "status"]
    segments_df = segments_df.select(
        col("customer_id").alias(customer_key), "customer_segment"
    )
    hot_keys = find_hot_keys(transactions_df, [customer_key])
    dated_df = transactions_df.withColumn("business_date", to_date("transaction_date"))
    joined_df, partition_keys = salted_lookup_join(
        dated_df, segments_df, [customer_key], hot=hot_keys
    )
    per_customer_df = joined_df.groupBy(*partition_keys, *group_keys).agg(
        count("*").alias("rows"), total("amount").alias("amount")
    )
    unsalted_id, salted_id = (
        when(condition, col(customer_key))
        for condition in (~hot_keys.matches(), hot_keys.matches())
    )
    return per_customer_df.groupBy(group_keys).agg(
        F.sum("rows").alias("transactions"),
        (count(unsalted_id) + count_distinct(salted_id)).alias("active_customers"),
        total("amount").alias("total_amount"),
    )


def compute_customer_activity(
    transactions_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Enrich every customer with transaction counts, total amount, first and last timestamps, and most used channel."""
    per_channel_df = transactions_df.groupBy(
        col("global_customer_id").alias("customer_id"), "channel"
    ).agg(
        count_if(col("source_system") == "F2").alias("f2_count"),
        count_if(col("source_system") == "F3").alias("f3_count"),
        total("amount").alias("amount"),
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
    )
    channel_sort_key = struct(-(col("f2_count") + col("f3_count")), "channel")
    activity_df = per_channel_df.groupBy("customer_id").agg(
        F.sum("f2_count").alias("f2_count"),
        F.sum("f3_count").alias("f3_count"),
        total("amount").alias("total_amount"),
        F.min("first").alias("first_transaction"),
        F.max("last").alias("last_transaction"),
        F.min(when(isnotnull("channel"), channel_sort_key))["channel"].alias(
            "main_channel"
        ),
    )
    return customers_df.join(activity_df, "customer_id", "left").fillna(
        0, ["f2_count", "f3_count", "total_amount"]
    )


def daily_trend(
    transactions_df: DataFrame,
    amount_window_days: int = 7,
    active_window_days: int = 30,
) -> DataFrame:
    """Compute daily volume, the rolling total amount, and the exact rolling count of active customers.

    Each day a customer is active starts an interval that lasts ``active_window_days`` or until their next active
    day, whichever comes first. Intervals are aggregated by start date and length before being exploded into days,
    which avoids both replicating each customer for every day of the period and using an unpartitioned window.
    """
    day = col("day")
    customer_id = col("global_customer_id")
    daily_activity_df = (
        transactions_df.dropna(subset="transaction_date")
        .groupBy(customer_id, to_date("transaction_date").alias("day"))
        .agg(count("*").alias("rows"), total("amount").alias("amount"))
    )
    customer_window = Window.partitionBy(customer_id).orderBy(day)
    intervals_df = (
        daily_activity_df.withColumns(
            {
                "length": least(
                    datediff(lead(day).over(customer_window), day),
                    lit(active_window_days),
                ),
                "is_first": lag(day).over(customer_window).isNull(),
            }
        )
        .groupBy("day", "length")
        .agg(
            F.sum("rows").alias("rows"),
            total("amount").alias("amount"),
            count(customer_id).alias("customers"),
            count_if(col("is_first") & customer_id.isNotNull()).alias("new_customers"),
        )
    )
    day_offset = col("ahead")
    exploded_df = intervals_df.withColumn(
        "ahead",
        explode(sequence(lit(0), lit(max(amount_window_days, active_window_days) - 1))),
    )

    def value_in_window(days: int | Column, column: str) -> Column:
        return when(day_offset < days, col(column))

    trend_df = exploded_df.groupBy(
        date_add(day, day_offset).alias("business_date")
    ).agg(
        F.sum(value_in_window(1, "rows")).alias("transactions"),
        sum_or_zero(value_in_window(1, "amount")).alias("total_amount"),
        sum_or_zero(value_in_window(amount_window_days, "amount")).alias(
            f"amount_{amount_window_days}d"
        ),
        F.sum(value_in_window(col("length"), "customers")).alias(
            f"active_customers_{active_window_days}d"
        ),
        F.sum(value_in_window(1, "new_customers")).alias("new_customers"),
    )
    return trend_df.dropna(subset="transactions")


def best_sellers(transactions_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by total amount per month and channel, breaking ties by lowest product id."""
    sales_df = (
        transactions_df.dropna(subset=["transaction_date", "product_id", "amount"])
        .groupBy(
            month_start("transaction_date").alias("month_start"),
            "channel",
            "product_id",
        )
        .agg(
            total("amount").alias("total_amount"),
            count("*").alias("transactions"),
            count_distinct("global_customer_id").alias("customers"),
        )
    )
    rank_window = Window.partitionBy("month_start", "channel").orderBy(
        desc("total_amount"), "product_id"
    )
    rank = row_number().over(rank_window).alias("product_rank")
    ranked_df = sales_df.select("month_start", "channel", rank, *sales_df.columns[2:])
    return ranked_df.where(col("product_rank") <= top_n)
