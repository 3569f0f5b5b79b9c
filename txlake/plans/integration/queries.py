"""Entry points for integrating the two transaction sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from txlake.functions.text import normalize_code
from txlake.plans.integration import canonical, duplicates
from txlake.plans.integration.canonical import Transactions
from txlake.plans.integration.codes import (
    CODE_TABLES,
    SOURCE_CODE_COLUMNS,
    Mappings,
    unmapped_kinds,
)
from txlake.plans.integration.currency import to_home_currency, with_rates
from txlake.plans.integration.lineage import ReferenceData, build_lineage
from txlake.sources.catalog import publish
from txlake.sources.tables import Sources
from txlake.workspace import Destination


def silver_transactions(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Publish both sources' transactions in the canonical model after validating completeness."""
    sources = Sources(spark, data_dir)
    sources.check(*canonical.SOURCE_TABLES)
    destination = destination or Destination.scratch(spark)
    validate = Transactions.read(sources).check_each_once
    return publish(
        canonical.silver(sources), destination, "silver_transactions", validate
    )


def transaction_lineage(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Publish the source version, mapping rows and exchange rate that produced each silver transaction."""
    sources = Sources(spark, data_dir)
    destination = destination or Destination.scratch(spark)
    transactions = Transactions.read(sources)
    lineage = build_lineage(transactions, ReferenceData.read(sources))
    return publish(
        lineage, destination, "transaction_lineage", transactions.check_each_once
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source row counts and amounts against the canonical model, per source and currency."""
    sources = Sources(spark, data_dir)
    return Transactions.read(sources).reconcile(
        canonical.conformed_transactions(sources)
    )


def map_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each transaction's customer, product, status and channel to canonical values, listing any unmapped."""
    sources = Sources(spark, data_dir)
    transactions = Transactions.read(sources)
    current = transactions.current(*SOURCE_CODE_COLUMNS.values())
    return (
        Mappings.read(sources)
        .translate(current, transactions.all_versions())
        .select(
            "source_system",
            col("source_transaction_id").alias("transaction_id"),
            *(spec.result for spec in CODE_TABLES.values()),
            unmapped_kinds().alias("unmapped"),
        )
    )


def unexpected_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status values missing from the catalog, with their share of each source's rows."""
    sources = Sources(spark, data_dir)
    status_columns = (
        ("LANDING", "landing_transactions", "status"),
        ("F2", "f2_transactions", "transaction_status"),
        ("F3", "f3_transactions", "transaction_status"),
    )
    statuses = (
        sources.read(table).select(
            lit(system).alias("source_system"), col(column).alias("source_status")
        )
        for system, table, column in status_columns
    )
    return Mappings.read(sources, "status").unknown_statuses(
        reduce(DataFrame.unionByName, statuses)
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer IDs and product codes in use that are unmapped or map to a customer not in the CRM."""
    sources = Sources(spark, data_dir)
    current = Transactions.read(sources).current(
        "source_customer_id", "source_product_id"
    )
    return Mappings.read(sources, "customer", "product").broken_references(
        current, sources.read("crm_customers")
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each mapping table."""
    return Mappings.read(Sources(spark, data_dir)).conflicts()


def normalize_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction's timestamp to UTC and flag missing, invalid or ambiguous values."""
    return Transactions.read(Sources(spark, data_dir)).utc_times()


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert F2 amounts to MXN at the latest rate as of each transaction's local date."""
    sources = Sources(spark, data_dir)
    f2 = sources.read("f2_transactions").withColumn(
        "currency", normalize_code("currency")
    )
    return with_rates(f2, sources.read("fx_rates"), to_date("transaction_date")).select(
        "transaction_id",
        "amount",
        "currency",
        "rate",
        "rate_date",
        to_home_currency("amount", 24).alias("amount_mxn"),
    )


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate F3 extracts to the latest row per transaction, with a count of dropped rows."""
    return duplicates.latest_versions(Sources(spark, data_dir).read("f3_transactions"))


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate F2 transactions, re-entered under a different ID within two minutes."""
    return duplicates.double_entries(Sources(spark, data_dir).read("f2_transactions"))
