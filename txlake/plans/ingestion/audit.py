"""Audit log of each batch's row counts (read, processed and rejected), duration and owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, to_date, when

from txlake.operators.skew import join_null_safe
from txlake.plans.ingestion.batch_checks import AuditedSource, check_batches
from txlake.sources.batches import UpsertTable
from txlake.sources.extracts import batch_id
from txlake.workspace import materialize

# Soft-delete status for an unreadable-files record, set once the files have been fixed or removed.
_WITHDRAWN_STATUS = "Withdrawn"


def build_audit_records(
    counts: DataFrame, source: AuditedSource, status: Column | str, seconds: Column
) -> DataFrame:
    """Build audit records from ``counts``: ``extracted_at``, ``rows_read``, ``rows_rejected``, optional ``error``."""
    rows_read = col("rows_read").cast("long")
    rows_rejected = col("rows_rejected").cast("long")
    return counts.select(
        lit(source.system).alias("source_system"),
        "extracted_at",
        lit(source.table).alias("source_table"),
        to_date("extracted_at").alias("ingestion_date"),
        coalesce(batch_id(source.system), lit(f"{source.system}-unreadable")).alias(
            "batch_id"
        ),
        rows_read.alias("rows_read"),
        (rows_read - rows_rejected).alias("rows_processed"),
        rows_rejected.alias("rows_rejected"),
        lit(status).alias("status"),
        seconds.cast("double").alias("duration_s"),
        (
            "error"
            if "error" in counts.columns
            else lit(None).cast("string").alias("error")
        ),
    )


class AuditLog:
    """Audit table with one record per source table and batch. A Failed record remains until a retry replaces it."""

    def __init__(self, spark: SparkSession, path: str, owner: str):
        if not owner.strip():
            raise ValueError("An audit record needs an owner")
        self._owner = owner
        self._table = UpsertTable(
            spark, path, ["source_table", "extracted_at"], ["attempt"]
        )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .where(col("status") != _WITHDRAWN_STATUS)
            .drop("attempt", "error")
        )

    def failures(self) -> DataFrame:
        """Return the records whose current status is Failed, including the ``error`` column."""
        return self._table.read().where(col("status") == "Failed").drop("attempt")

    def has(self, batch_name: str) -> bool:
        """Return whether records have already been committed under ``batch_name``."""
        return batch_name in self._table.batches

    def add(self, records: DataFrame, batch_name: str | None = None) -> None:
        """Upsert records from ``build_audit_records``. No-op if ``batch_name`` has already been committed."""
        attempt = len(self._table.batches)
        records_with_metadata = records.withColumns(
            {"owner": lit(self._owner), "attempt": lit(attempt)}
        )
        self._table.merge(
            records_with_metadata, batch_name or f"attempt-{attempt}", one_per_key=True
        )

    def audit_extracts(self, df: DataFrame, source: AuditedSource) -> None:
        """Run ``check_batches`` on a source's extracts and upsert the new or changed results.

        A Success record is replaced only if its row count has grown, so it is unaffected by source retention. A Failed
        record is replaced by any different outcome. The unreadable-files record is withdrawn once no such files remain.
        """
        status = when(isnull("error"), "Success").otherwise("Failed")
        current = build_audit_records(
            check_batches(df, source), source, status, col("seconds")
        )
        if not self._table.batches:
            self.add(current)
            return
        existing = self._table.read().where(
            (col("source_table") == source.table) & (col("status") != _WITHDRAWN_STATUS)
        )
        outcome = struct("status", "rows_read")
        previous_outcome = col("earlier")
        existing_outcomes = existing.select("extracted_at", outcome.alias("earlier"))
        joined = join_null_safe(current, existing_outcomes, ["extracted_at"], "left")
        has_more_rows = col("rows_read") > previous_outcome["rows_read"]
        updates = joined.where(
            when(previous_outcome["status"] == "Success", has_more_rows).otherwise(
                ~outcome.eqNullSafe(previous_outcome)
            )
        )
        resolved = existing.where(isnull("rows_read") & isnull("extracted_at")).join(
            current, "batch_id", "left_anti"
        )
        withdrawn = resolved.withColumn("status", lit(_WITHDRAWN_STATUS))
        records = materialize(
            updates.select(current.columns).union(withdrawn.select(current.columns)),
            "audit-records",
        )
        if not records.isEmpty():
            self.add(records)
