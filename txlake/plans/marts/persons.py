"""Unified customer KPIs that count each person once across their CRM registrations and source accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    struct,
    when,
)

from txlake.errors import require_equal
from txlake.functions.dates import month_start
from txlake.functions.money import total
from txlake.functions.text import clean_label
from txlake.operators.skew import lookup_join
from txlake.plans.customers.identity import resolve_identities
from txlake.plans.customers.records import current
from txlake.sources.catalog import publish
from txlake.workspace import Destination, run_in_parallel, materialize


def build_unified_customers(crm_exports_df: DataFrame) -> DataFrame:
    """Map each CRM id (``global_customer_id``) to its unified customer (``person``) and their latest non-null segment."""
    identities_df = resolve_identities(
        current(crm_exports_df, "email", "phone")
    ).withColumnRenamed("unified_customer_id", "person")
    segments_df = current(crm_exports_df, "customer_segment").withColumn(
        "customer_segment", clean_label("customer_segment")
    )
    members_df = materialize(identities_df.join(segments_df, "customer_id"), "persons")
    recency_key = when(
        isnotnull("customer_segment"), struct("extracted_at", "customer_id")
    )
    latest_segments_df = members_df.groupBy("person").agg(
        max_by("customer_segment", recency_key).alias("customer_segment")
    )
    return lookup_join(
        members_df.select(col("customer_id").alias("global_customer_id"), "person"),
        latest_segments_df,
        ["person"],
    )


def aggregate_by_month_and_crm_id(transactions_df: DataFrame) -> DataFrame:
    """Aggregate transactions to one row per month and CRM id, dropping those with a null date or id."""
    return (
        transactions_df.dropna(subset=["global_customer_id", "transaction_date"])
        .groupBy(
            month_start("transaction_date").alias("month_start"), "global_customer_id"
        )
        .agg(
            count("*").alias("transactions"),
            total("amount").alias("total_amount"),
            *(
                bool_or(col("source_system") == system).alias(system)
                for system in ("F2", "F3")
            ),
        )
    )


def person_indicators(
    monthly_df: DataFrame, unified_customers_df: DataFrame
) -> DataFrame:
    """Compute unified customer KPIs per month and segment.

    Expects the outputs of ``aggregate_by_month_and_crm_id`` and ``build_unified_customers``. An unmapped CRM id
    counts as a separate unified customer.
    """
    sum_exprs = F.sum("transactions").alias("transactions"), total(
        "total_amount"
    ).alias("total_amount")
    per_unified_customer_df = (
        monthly_df.join(unified_customers_df, "global_customer_id", "left")
        .groupBy(
            coalesce("person", "global_customer_id").alias("person"),
            "month_start",
            "customer_segment",
        )
        .agg(
            *sum_exprs,
            count("*").alias("registrations"),
            (bool_or("F2") & bool_or("F3")).alias("in_both"),
        )
    )
    # Each window partition holds only one row per month for a single unified customer.
    is_new = col("month_start") == F.min("month_start").over(
        Window.partitionBy("person")
    )
    return (
        per_unified_customer_df.withColumn("is_new", is_new)
        .groupBy("month_start", "customer_segment")
        .agg(
            *sum_exprs,
            F.sum("registrations").alias("active_registrations"),
            count("*").alias("active_persons"),
            count_if("is_new").alias("new_persons"),
            count_if("in_both").alias("both_source_persons"),
        )
    )


def publish_unified_customer_mart(
    transactions_df: DataFrame, crm_exports_df: DataFrame, destination: Destination
) -> DataFrame:
    """Publish the output of ``person_indicators`` if it reconciles with the transaction totals.

    No names or contact details are written, even to intermediate outputs.
    """
    tasks = (
        lambda: materialize(
            aggregate_by_month_and_crm_id(transactions_df), "registration-months"
        )
    ), (lambda: build_unified_customers(crm_exports_df))
    monthly_df, unified_customers_df = run_in_parallel(
        transactions_df.sparkSession, *tasks
    )

    def compute_control_totals(df: DataFrame) -> tuple:
        return tuple(df.agg(F.sum("transactions"), total("total_amount")).first())

    def reconcile_totals(mart_df: DataFrame) -> None:
        require_equal(
            "Count and total of the person mart",
            compute_control_totals(monthly_df),
            compute_control_totals(mart_df),
        )

    return publish(
        person_indicators(monthly_df, unified_customers_df),
        destination,
        "unified_customer_mart",
        reconcile_totals,
    )
