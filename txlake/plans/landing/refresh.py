"""Incremental refresh of the date-partitioned summary as new files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.errors import require_equal
from txlake.plans.landing import drops, summary
from txlake.sources.batches import BatchTable, filter_by_keys
from txlake.sources.parquet import write_partitioned
from txlake.workspace import cached

_HISTORY = "history"


class IncrementalSummary:
    """A persisted summary that loads each file exactly once and overwrites only the affected date partitions.

    Each batch's ``company_days`` aggregates are stored alongside the summary, so distinct company counts can be
    recomputed without the raw rows. A refresh records its claimed files first and marks them as loaded last.
    If it is interrupted in between, the next call resumes the batch with the same files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._summary_path = f"{folder}/summary"
        self._days = BatchTable(spark, f"{folder}/company_days")
        self._claimed = BatchTable(spark, f"{folder}/claimed_files")
        self._loaded = BatchTable(spark, f"{folder}/loaded_files")

    def initialize(self, history: DataFrame) -> None:
        """Backfill the summary from historical landing rows. No-op if already initialized."""
        if _HISTORY not in self._loaded.batches:
            self._add(history, _HISTORY)
            self._loaded.append(history.sparkSession.range(0).toDF("file_id"), _HISTORY)

    def loaded_files(self) -> DataFrame:
        """Return the ``file_id`` of every file already loaded into the summary."""
        return self._loaded.read()

    def refresh(self, files_df: DataFrame) -> None:
        """Load the files whose ``file_id`` has not been loaded yet."""
        if not self._loaded.batches:
            raise RuntimeError("Initialize the summary before refreshing it")
        while True:
            batch_id = f"drops-{len(self._loaded.batches)}"
            is_resuming = batch_id in self._claimed.batches
            pending_df = (
                files_df.select("file_id")
                .join(self.loaded_files(), "file_id", "left_anti")
                .distinct()
            )
            if not is_resuming and pending_df.isEmpty():
                return
            claimed_df = self._claimed.append(pending_df, batch_id)
            self._add(
                drops.readable_rows(files_df.join(claimed_df, "file_id", "left_semi")),
                batch_id,
            )
            self._loaded.append(claimed_df, batch_id)
            if not is_resuming:
                return

    def read(self) -> DataFrame:
        schema = summary.summarize_company_days(self._days.read()).schema
        return (
            self._days.spark.read.schema(schema)
            .parquet(self._summary_path)
            .select(schema.names)
        )

    def _add(self, rows: DataFrame, batch_id: str) -> None:
        # Sort by date so that later refreshes can skip Parquet row groups for unaffected dates.
        new_days_df = self._days.append(
            summary.company_days(rows).sortWithinPartitions("created_date"), batch_id
        )
        affected_dates_df = new_days_df.select("created_date").distinct()
        previous_folders = [
            folder
            for folder in self._days.folders
            if not folder.endswith(f"-{batch_id}")
        ]
        affected_days_df = new_days_df
        expected_count = rows.count()
        if previous_folders:
            existing_days_df = filter_by_keys(
                self._days.read_folders(previous_folders),
                affected_dates_df,
                ["created_date"],
            )
            expected_count += existing_days_df.agg(F.sum("records")).first()[0] or 0
            affected_days_df = (
                existing_days_df.unionByName(new_days_df)
                .groupBy(*summary.GROUP_KEYS, "company_id")
                .agg(
                    F.sum("records").alias("records"),
                    F.sum("ids_nulls").alias("ids_nulls"),
                )
            )
        with cached(summary.summarize_company_days(affected_days_df)) as recomputed_df:
            require_equal(
                "Rows on the refreshed dates",
                expected_count,
                summary.defect_totals(recomputed_df)["rows"],
            )
            write_partitioned(recomputed_df, self._summary_path, "created_date")
