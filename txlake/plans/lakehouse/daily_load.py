"""Daily load of the raw, bronze, silver, gold, feature and graph layers, plus run metrics.

Each layer stores one named batch per run and processes any upstream batches it is missing, so an interrupted run
resumes on the next call and reruns are idempotent. New rows are detected by comparing the sources with the raw
layer's digests rather than by a time watermark, so late-arriving rows need no special handling. From silver onward,
a run processes only the changed transactions and the dates and customers they affect.
"""

from __future__ import annotations

import time
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date

from txlake.functions.dates import timestamp_ntz_literal
from txlake.plans.customers.records import SilverCustomers
from txlake.plans.graph.export import StoredGraph
from txlake.plans.ingestion.audit import AuditLog, build_audit_records
from txlake.plans.ingestion.batch_checks import audited_sources
from txlake.plans.ingestion.bronze import with_lineage
from txlake.plans.integration.lineage import ReferenceData
from txlake.plans.integration.store import SILVER_TABLE, SilverTable, source_versions
from txlake.plans.marts.gold import DatePartitionedMart
from txlake.plans.marts.indicators import daily_operations
from txlake.plans.science.feature_store import FeatureStore
from txlake.sources.alerts import alert_on_failure
from txlake.sources.batches import BatchTable
from txlake.sources.extracts import PeriodDigestStore
from txlake.sources.parquet import replace_folder
from txlake.sources.tables import Sources, check_schema
from txlake.sources.tallies import IncrementalSumTable
from txlake.workspace import Destination, run_in_parallel, materialize

# Per feed, the column recording when a row became available. The F2 snapshot has none and is loaded only once.
FEED_TIME_COLUMNS = {
    "crm_customers": "extracted_at",
    "f2_changes": "captured_at",
    "f3_transactions": "extracted_at",
}
SNAPSHOT_TABLE = "f2_transactions"
MART_TABLE = "daily_operations"
_MART_SCHEMA = (
    "source_system string, customer_segment string, status string, transactions bigint, active_customers bigint, "
    "total_amount decimal(38,2)"
)


def _batch_name(through: datetime) -> str:
    return through.isoformat(timespec="microseconds").replace("-", "").replace(":", "")


class Lakehouse:
    """Manages the lakehouse layers under a destination and loads them incrementally."""

    def __init__(self, spark: SparkSession, destination: Destination, owner: str):
        self._spark, self._into = spark, destination
        tables = (*FEED_TIME_COLUMNS, SNAPSHOT_TABLE)
        self.raw = {
            table: BatchTable(spark, destination.path(f"raw/{table}"))
            for table in tables
        }
        self._periods = {
            table: PeriodDigestStore(
                self.raw[table], destination.path(f"raw_digests/{table}"), time_column
            )
            for table, time_column in FEED_TIME_COLUMNS.items()
        }
        self.bronze = {
            table: BatchTable(spark, destination.path(f"bronze/{table}"))
            for table in tables
        }
        self.customers = SilverCustomers(spark, destination.path("silver/customers"))
        self.silver = SilverTable(spark, destination.path("silver"))
        self._customer_days = IncrementalSumTable(
            spark,
            destination.path("silver/customer_days"),
            ["global_customer_id", "day"],
        )
        self._mart = DatePartitionedMart(
            spark, destination.path(f"gold/{MART_TABLE}"), _MART_SCHEMA
        )
        self.features = FeatureStore(spark, destination.path("features/store"))
        self.graph = StoredGraph(spark, destination.path("graph"))
        self.audit = AuditLog(spark, destination.path("run_audit"), owner)

    def run(self, sources: Sources, through: datetime) -> DataFrame:
        """Load new rows with timestamps up to ``through`` and return the published operations mart.

        The cutoff never moves backward: a ``through`` earlier than the latest run's is raised to match it. If the
        mappings or rates have changed, the affected stored transactions are conformed again.
        """
        batch_times = [
            datetime.fromisoformat(batch)
            for table in self.raw.values()
            for batch in table.batches
        ]
        through, start_time = max([through, *batch_times]), time.monotonic()
        with alert_on_failure(
            self._spark, self._into.path("alerts"), "daily_lakehouse_load"
        ):
            try:
                extract_tasks = (
                    partial(self._new_rows, sources, table, through)
                    for table in self.raw
                )
                reference_data, *new_rows = run_in_parallel(
                    self._spark, partial(ReferenceData.read, sources), *extract_tasks
                )
                has_work = any(
                    rows is not None for rows in new_rows
                ) or self.silver.store.outdated_by(reference_data)
                if has_work and through in batch_times:
                    # Another run with the same cutoff needs a unique batch name.
                    through += timedelta(microseconds=1)
                batch = _batch_name(through)
                if self.audit.has(batch):
                    return self._publish()
                ingest_tasks = (
                    partial(self._ingest, table, rows, batch)
                    for table, rows in zip(self.raw, new_rows)
                )
                run_in_parallel(self._spark, *ingest_tasks)
                run_in_parallel(
                    self._spark,
                    self._merge_customers,
                    partial(self._merge_transactions, reference_data),
                )
                self._build_gold(through.date(), batch)
                mart_df = self._publish()
            except Exception:
                self.audit.add(
                    self._failure_records(through, time.monotonic() - start_time)
                )
                raise
            self.audit.add(self._success_records(time.monotonic() - start_time), batch)
            return mart_df

    def _new_rows(
        self, sources: Sources, table: str, through: datetime
    ) -> DataFrame | None:
        """Return the source rows missing from the raw layer, or None if there are none."""
        source_df = sources.read_as_stored(table)
        raw = self.raw[table]
        check_schema(table, source_df)
        if table not in FEED_TIME_COLUMNS:
            return None if raw.batches else source_df
        eligible_df = source_df.where(
            coalesce(
                col(FEED_TIME_COLUMNS[table]) <= timestamp_ntz_literal(through),
                lit(True),
            )
        )
        return self._periods[table].undelivered(eligible_df)

    def _ingest(self, table: str, rows: DataFrame | None, batch: str) -> None:
        """Append new rows to the raw layer unmodified, then load them into bronze, flagging validation failures."""
        raw = self.raw[table]
        bronze = self.bronze[table]
        source = audited_sources()[table]
        if rows is not None or table in FEED_TIME_COLUMNS:
            raw.append(raw.read().limit(0) if rows is None else rows, batch)
        if table in FEED_TIME_COLUMNS:
            self._periods[table].record()
        for raw_batch in raw.batches:
            if raw_batch not in bronze.batches:
                flagged_df = raw.read_batch(raw_batch).withColumn(
                    "failed_validation", source.rejected
                )
                bronze.append(
                    with_lineage(
                        flagged_df,
                        source.system,
                        timestamp_ntz_literal(datetime.fromisoformat(raw_batch)),
                    ),
                    raw_batch,
                )

    def _merge_customers(self) -> None:
        crm_table = self.bronze["crm_customers"]
        for batch in crm_table.batches:
            if batch not in self.customers.batches:
                self.customers.load(crm_table.read_batch(batch), batch)

    def _merge_transactions(self, reference_data: ReferenceData) -> None:
        bronze_tables = {
            name: table
            for name, table in self.bronze.items()
            if name != "crm_customers"
        }
        bronze_batches = {
            batch for table in bronze_tables.values() for batch in table.batches
        }
        for batch in sorted(bronze_batches.difference(self.silver.store.batches)):
            batch_dfs = {
                name: table.read_batch(batch)
                for name, table in bronze_tables.items()
                if batch in table.batches
            }
            versions_df = reduce(
                DataFrame.unionByName,
                (source_versions(name, df) for name, df in batch_dfs.items()),
            )
            self.silver.store.load(versions_df, reference_data, batch)

    def _build_gold(self, day: date, batch: str) -> None:
        tasks = partial(self._restate_mart, batch), partial(self._refresh_features, day)
        run_in_parallel(
            self._spark, *tasks, partial(self.graph.catch_up, self.silver.store)
        )

    def _refresh_features(self, day: date) -> None:
        self.features.catch_up(
            self.silver.store, day, len(self.raw["f2_changes"].batches)
        )
        replace_folder(
            self.features.read(),
            self._into.path(f"features/customers/cutoff_date={day}"),
        )

    def _count_customer_days(self) -> None:
        for batch in self.silver.store.batches_after(self._customer_days.batches):
            signed_df = self.silver.store.signed_rows(batch).withColumn(
                "day", to_date("transaction_date")
            )
            self._customer_days.add(
                signed_df.select("global_customer_id", "day", "sign"), batch
            )

    def _restate_mart(self, batch: str) -> None:
        """Restate silver and the mart for dates with changed transactions.

        The mart is also restated for dates on which updated customers have transactions.
        """
        run_in_parallel(self._spark, self.silver.catch_up, self._count_customer_days)
        processed_batches = self._mart.batches
        affected_dates = None
        if batch in processed_batches:
            return
        if processed_batches:
            crm_table = self.bronze["crm_customers"]
            updated_customers_df = reduce(
                DataFrame.union,
                (
                    crm_table.read_batch(name)
                    for name in crm_table.batches
                    if name > processed_batches[-1]
                ),
            )
            customer_days_df = self._customer_days.read(
                updated_customers_df.select(
                    col("customer_id").alias("global_customer_id")
                )
            )
            affected_dates = self.silver.touched_dates(
                self.silver.store.batches_after(processed_batches)
            )
            affected_dates |= {
                day for day, in customer_days_df.select("day").distinct().collect()
            }
        restated_df = materialize(
            daily_operations(self.silver.read(affected_dates), self.customers.read()),
            MART_TABLE,
        )
        self._mart.restate(restated_df, affected_dates or (), batch)

    def _publish(self) -> DataFrame:
        self.silver.register(self._into.table(SILVER_TABLE))
        return self._mart.register(self._into.table(MART_TABLE))

    def _success_records(self, seconds: float) -> DataFrame:
        """Build an audit record for each bronze batch since the last completed run."""
        sources, records = audited_sources(), []
        last_completed_batch = max(
            (batch for batch in self._mart.batches if self.audit.has(batch)), default=""
        )
        for name, table in self.bronze.items():
            for batch in (
                batch for batch in table.batches if batch > last_completed_batch
            ):
                counts_df = table.read_batch(batch).agg(
                    timestamp_ntz_literal(datetime.fromisoformat(batch)).alias(
                        "extracted_at"
                    ),
                    count("*").alias("rows_read"),
                    count_if("failed_validation").alias("rows_rejected"),
                )
                records.append(
                    build_audit_records(
                        counts_df, sources[name], "Success", lit(seconds)
                    )
                )
        return reduce(DataFrame.unionByName, records)

    def _failure_records(self, through: datetime, seconds: float) -> DataFrame:
        null_counts_df = self._spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(through).alias("extracted_at"),
            lit(None).alias("rows_read"),
            lit(None).alias("rows_rejected"),
        )
        records = (
            build_audit_records(
                null_counts_df, audited_sources()[table], "Failed", lit(seconds)
            )
            for table in FEED_TIME_COLUMNS
        )
        return reduce(DataFrame.unionByName, records)
