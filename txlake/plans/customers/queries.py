"""Entry points for the customer pipelines."""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from txlake.functions.dates import timestamp_ntz_literal
from txlake.plans.customers import identity, records
from txlake.plans.customers.api_merge import MergedCustomers
from txlake.plans.customers.identity_store import IdentityStore
from txlake.plans.integration.codes import Mappings
from txlake.sources.catalog import publish
from txlake.sources.extracts import (
    ExtractLedger,
    compute_run_upper_bounds,
    parse_run_number,
)
from txlake.sources.tables import Sources
from txlake.workspace import Destination


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("crm_customers")


def silver_customers(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Upsert pending CRM exports into the silver table of cleaned, current customer records."""
    destination = destination or Destination.scratch(spark)
    table = records.SilverCustomers(spark, destination.path("silver_customers/rows"))
    ledger = ExtractLedger(spark, destination.path("silver_customers/loaded_extracts"))
    ledger.load_pending(_exports(spark, data_dir), table.load)
    return table.read()


def crm_api_customer_merge(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    num_runs: int = 2,
) -> DataFrame:
    """Publish customer records merged with the CRM API updates reported after each customer's latest export."""
    customers = MergedCustomers(spark, destination or Destination.scratch(spark))
    customers.load_exports(_exports(spark, data_dir))
    pages = Sources(spark, data_dir).read("crm_api_pages")
    for upper_bound in compute_run_upper_bounds(pages.select("fetched_at"), num_runs):
        customers.load_pages(
            pages.where(col("fetched_at") <= timestamp_ntz_literal(upper_bound))
        )
    return customers.publish()


def crm_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new and changed customers by diffing exports, because the CRM's update timestamp is unreliable."""
    return records.export_differences(_exports(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's segment and status, with one row per validity period."""
    return records.segment_periods(_exports(spark, data_dir))


def segment_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every F2 transaction with its customer's CRM segment and status as of the transaction date."""
    sources = Sources(spark, data_dir)
    transactions = sources.read("f2_transactions").select(
        "transaction_id",
        lit("F2").alias("source_system"),
        col("customer_id").alias("source_customer_id"),
        to_date("transaction_date").alias("day"),
    )
    mapped = Mappings.read(sources, "customer").translate(transactions)
    mapped = mapped.select("transaction_id", "global_customer_id", "day")
    return records.segments_as_known(mapped, sources.read("crm_customers")).drop("day")


def unify_customers(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Publish the cross-reference from CRM IDs to one unified ID per person, matching on shared emails and phones."""
    cross_reference = identity.resolve_identities(
        records.current(_exports(spark, data_dir), "email", "phone")
    )
    return publish(
        cross_reference, destination or Destination.scratch(spark), "unified_customers"
    )


def customer_identity_update(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    secret: str = "",
    run_cutoffs: tuple[datetime, ...] = (datetime(2022, 2, 1), datetime(2022, 12, 1)),
) -> DataFrame:
    """Incrementally update the stored unified IDs from new exports and return the log of merges and splits.

    Exports are loaded in one run per timestamp in ``run_cutoffs``, plus a final run for the remainder. Reusing a
    destination requires the same ``secret``, because contacts are stored only as hashes keyed with it.
    """
    destination, secret = (
        (destination, secret)
        if destination
        else (Destination.scratch(spark), secrets.token_hex())
    )
    store = IdentityStore(spark, destination.path("customer_identity"), secret)
    ledger = ExtractLedger(spark, destination.path("customer_identity/loaded_extracts"))
    exports = _exports(spark, data_dir)
    ledger.load_in_runs(
        exports,
        lambda df, batch_id: store.run(df, parse_run_number(batch_id)),
        run_cutoffs,
    )
    return store.log()


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per person, using the latest known value of each attribute."""
    return identity.build_golden_records(_exports(spark, data_dir))


def similar_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of CRM records with the same birth date and a fuzzy name match."""
    return identity.find_similar_records(_exports(spark, data_dir))
