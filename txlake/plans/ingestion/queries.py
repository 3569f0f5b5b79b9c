"""Entry points for ingestion, change data capture and run metadata."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txlake.plans.ingestion import bronze, changes, crm_api, profiling
from txlake.plans.ingestion.audit import AuditLog
from txlake.plans.ingestion.batch_checks import audited_sources
from txlake.plans.ingestion.drift import SourceReplica
from txlake.sources.batches import BatchTable, UpsertTable
from txlake.sources.extracts import ExtractLedger
from txlake.sources.tables import Sources
from txlake.workspace import Destination, run_in_parallel

# File format of each source's raw exports.
RAW_FORMATS = {
    "crm_customers": "json",
    "f3_transactions": "csv",
    "f2_transactions": "parquet",
}
PROFILED_TABLES = (
    "landing_transactions",
    "crm_customers",
    "f2_transactions",
    "f3_transactions",
)
# Retention cutoff: F2 has purged rows last updated before this time.
F2_EXPIRY = datetime(2022, 3, 1)


def incremental_upsert_load(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    num_runs: int = 3,
) -> DataFrame:
    """Upsert F3's pending extracts, period by period, into a table of each transaction's latest version."""
    destination = destination or Destination.scratch(spark)
    table = UpsertTable(
        spark, destination.path("f3_current/rows"), ["transaction_id"], ["updated_at"]
    )
    ledger = ExtractLedger(spark, destination.path("f3_current/loaded_extracts"))
    ledger.backfill(
        Sources(spark, data_dir).read("f3_transactions"), table.merge, num_runs
    )
    return table.read()


def bronze_standardize(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Write F3's extracts to a bronze table with typed columns, trimmed strings and lineage metadata."""
    destination = destination or Destination.scratch(spark)
    return bronze.load_f3(
        Sources(spark, data_dir).read("f3_transactions"), destination.path("bronze_f3")
    )


def crm_api_ingest(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Flatten the CRM's API responses into a bronze table of customer records."""
    destination = destination or Destination.scratch(spark)
    return crm_api.ingest(
        Sources(spark, data_dir).read("crm_api_pages"),
        destination.path("bronze_crm_api"),
    ).records


def crm_schema_changes(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Log schema drift in the CRM's API responses, and alert on breaking changes."""
    destination = destination or Destination.scratch(spark)
    pages = Sources(spark, data_dir).read("crm_api_pages")
    return crm_api.log_schema_changes(
        pages, destination.path("crm_schema_log"), destination.path("alerts")
    )


def run_audit(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    owner: str = "data-engineering",
) -> DataFrame:
    """Record read, processed and rejected row counts for every CRM and F3 extract, and return the audit table."""
    destination = destination or Destination.scratch(spark)
    audit_log = AuditLog(spark, destination.path("extract_audit"), owner)
    for table in ("crm_customers", "f3_transactions"):
        audit_log.audit_extracts(
            Sources(spark, data_dir).read(table), audited_sources()[table]
        )
    return audit_log.read()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data catalogue statistics for every column of the large source tables."""
    sources = Sources(spark, data_dir)
    profiles = (
        profiling.estimate_column_stats(sources.read(table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in PROFILED_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def apply_changes(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Merge F2's change feed into its snapshot and write a new table version, retaining the previous one."""
    destination = destination or Destination.scratch(spark)
    sources = Sources(spark, data_dir)
    table = BatchTable(spark, destination.path("f2_merged"))
    merged = changes.merge(sources.read("f2_transactions"), sources.read("f2_changes"))
    return table.replace(merged, f"version-{len(table.batches) + 1}")


def source_drift_repair(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    expired_before: datetime = F2_EXPIRY,
) -> DataFrame:
    """Reconcile the lake's F2 replica with the source by content hash, and report the drift that was repaired."""
    destination = destination or Destination.scratch(spark)
    sources = Sources(spark, data_dir)
    source = changes.merge(
        sources.read("f2_transactions"), sources.read("f2_changes")
    ).drop("last_change_seq")
    return SourceReplica(spark, destination.path("f2_copy")).repair(
        source, expired_before
    )


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every F2 transaction with its validity interval (SCD Type 2)."""
    sources = Sources(spark, data_dir)
    return changes.build_version_history(
        sources.read("f2_transactions"), sources.read("f2_changes")
    )


def change_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, redeliveries, capture lag and out-of-order counts for F2's change feed."""
    return changes.compute_freshness_metrics(
        Sources(spark, data_dir).read("f2_changes")
    )
