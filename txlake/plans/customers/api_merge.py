"""The silver customer table, merged from the nightly CRM exports and later updates from the CRM API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from txlake.operators.dedup import latest_per_key
from txlake.plans.customers.records import ATTRIBUTES, clean_exports
from txlake.plans.ingestion import crm_api
from txlake.sources.batches import BatchTable
from txlake.sources.catalog import switch_to
from txlake.sources.extracts import ExtractLedger
from txlake.sources.parquet import Version
from txlake.workspace import Destination, materialize

TABLE = "merged_customers"
PUBLISHED_COLUMNS = ("customer_id", *ATTRIBUTES, "origin", "as_of")
# The latest timestamp wins. Export rows have a null page_id, which sorts lowest, so API records win ties.
_VERSION_ORDER = ("as_of", "page_id", "record_number")


def _versions(rows: DataFrame, origin: str, *rank: Column) -> DataFrame:
    """Return each customer's latest record, cleaned. ``rows`` needs ``extracted_at`` to validate birth dates."""
    ranked = rows.select(
        "customer_id",
        *ATTRIBUTES,
        "extracted_at",
        *(c.alias(n) for c, n in zip(rank, _VERSION_ORDER)),
    )
    latest = clean_exports(latest_per_key(ranked, ["customer_id"], _VERSION_ORDER))
    return latest.withColumn("origin", lit(origin)).drop("extracted_at")


class MergedCustomers:
    """A table with one cleaned record per customer, independent of load order and the number of runs.

    Each upsert publishes a complete new version of the table, but shuffles only the affected customers.
    """

    def __init__(self, spark: SparkSession, into: Destination):
        self._spark = spark
        self._path = into.path(f"{TABLE}/rows")
        self._table = into.table(TABLE)
        self._exports = ExtractLedger(spark, into.path(f"{TABLE}/loaded_exports"))
        self._parsed = BatchTable(spark, into.path(f"{TABLE}/parsed_pages"))
        self._loaded = BatchTable(spark, into.path(f"{TABLE}/loaded_pages"))

    def publish(self) -> DataFrame:
        """Register the current table version in the catalog and return it."""
        return switch_to(
            Version.current(self._spark, self._path), self._table, PUBLISHED_COLUMNS
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined pages and records from all runs, with the rejection ``reason``."""
        return (
            self._parsed.read()
            .dropna(subset="reason")
            .select("page_id", "record_number", "reason", "record_json")
        )

    def load_exports(self, exports: DataFrame) -> None:
        """Upsert the exports that haven't been loaded yet."""
        rank = col("extracted_at"), lit(None).cast("long"), lit(None).cast("int")
        self._exports.load_pending(
            exports, lambda rows, _: self._upsert(_versions(rows, "export", *rank))
        )

    def load_pages(self, pages: DataFrame) -> None:
        """Upsert the records from API pages that haven't been loaded yet, regardless of when they were fetched."""
        self._finish_runs()
        pending = (
            pages.join(self._loaded.read(), "page_id", "left_anti")
            if self._loaded.batches
            else pages
        )
        if not (self._loaded.batches and pending.isEmpty()):
            with crm_api.allow_duplicate_json_keys(self._spark):
                self._parsed.append(
                    crm_api.parse_pages(pending, "gender", "address"),
                    f"run-{len(self._parsed.batches)}",
                )
            self._finish_runs()

    def _finish_runs(self) -> None:
        for batch in self._parsed.batches[len(self._loaded.batches) :]:
            parsed = self._parsed.read_batch(batch)
            records = parsed.where(col("outcome") == "record").withColumnRenamed(
                "fetched_at", "extracted_at"
            )
            as_of = coalesce("updated_at", "extracted_at")
            self._upsert(
                _versions(records, "api", as_of, col("page_id"), col("record_number"))
            )
            self._loaded.append(parsed.select("page_id").distinct(), batch)
            self._loaded.compact(["page_id"])

    def _upsert(self, versions: DataFrame) -> None:
        if previous := Version.current(self._spark, self._path):
            existing = previous.rows
            incoming = materialize(versions, "customers")
            unchanged, matched = (
                existing.join(incoming, "customer_id", how)
                for how in ("left_anti", "left_semi")
            )
            versions = unchanged.unionByName(
                latest_per_key(
                    matched.unionByName(incoming), ["customer_id"], _VERSION_ORDER
                )
            )
        switch_to(Version.write(versions, self._path), self._table, PUBLISHED_COLUMNS)
