"""Unattended job that ingests CSV files from a drop folder and publishes their summary."""

from __future__ import annotations

import logging
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    try_divide,
    when,
    xxhash64,
)

from txlake.plans.landing import drops, summary
from txlake.plans.landing.cleaning import clean
from txlake.sources.alerts import alert_on_failure, write_alerts
from txlake.sources.batches import BatchTable
from txlake.sources.catalog import count_with_sql, register_table
from txlake.sources.files import (
    exists,
    file_key,
    is_in_files,
    require_non_overlapping_paths,
)
from txlake.sources.parquet import Version
from txlake.workspace import run_in_parallel, materialize

log = logging.getLogger(__name__)

JOB_NAME = "drop_folder_etl"
MAX_INVALID_SHARE = 0.2
# A backlog is parsed in batches of this many files, so an interruption loses at most one batch of work.
FILES_PER_LOAD = 20_000
_DEFECT_FLAGS = (
    "id_is_null",
    "name_is_invalid",
    "company_id_is_invalid",
    "created_at_is_invalid",
)


def _sum_company_days(days: DataFrame) -> DataFrame:
    return days.groupBy(*summary.GROUP_KEYS, "company_id").agg(
        *(F.sum(c).alias(c) for c in ("records", "ids_nulls"))
    )


class DropFolderJob:
    """Incrementally loads CSV files from a drop folder into the tables under ``output``.

    Each batch first persists its parsed lines, which marks its files as claimed. All other outputs are derived from
    those lines and the load log is written last, so the next run resumes any interrupted batch. Files are identified
    by path and must not change after arrival: upload under a name that starts with a dot or doesn't end in ``.csv``,
    then rename.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        table: str,
        max_invalid_share: float = MAX_INVALID_SHARE,
    ):
        self._spark = spark
        self._output = output.rstrip("/")
        self._table = table
        self._limit = max_invalid_share
        subdirs = (
            "decoded",
            "company_days",
            "rejected/malformed_lines",
            "rejected/refused_files",
            "load_log",
        )
        (
            self._decoded,
            self._days,
            self.malformed_lines,
            self.refused_files,
            self._log,
        ) = (BatchTable(spark, f"{self._output}/{subdir}") for subdir in subdirs)
        self._summary, self._alerts = (
            f"{self._output}/summary",
            f"{self._output}/alerts",
        )

    def run(self, folder: str) -> DataFrame:
        """Load the new files under ``folder``, publish the summary of all loaded rows, and return the load log.

        The log has one row per file with its ``file_id`` (the file name if numeric, otherwise a hash of the path),
        ``status``, counts of loaded, quarantined and invalid lines, any ``alert``, and ``published_groups``.
        """
        require_non_overlapping_paths(self._spark, folder, self._output)
        with alert_on_failure(self._spark, self._alerts, JOB_NAME):
            if not exists(self._spark, folder):
                raise FileNotFoundError(f"No drop folder at {folder}")
            self._claim_new_files(folder)
            pending_batches = [
                batch
                for batch in self._decoded.batches
                if batch not in self._log.batches
            ]
            for batch in pending_batches:
                self._finish(batch)
            if not pending_batches:
                current_version = Version.current(self._spark, self._summary)
                schema = current_version.rows.select(*summary.PUBLISHED_COLUMNS).schema
                register_table(self._spark, self._table, current_version.folder, schema)
            group_count = lit(count_with_sql(self._spark, self._table)).cast("long")
        return self._log.read().drop("path").withColumn("published_groups", group_count)

    def _claim_new_files(self, folder: str) -> None:
        scan_df = drops.scan_folder(self._spark, folder)
        # Spark lists empty files but returns no rows for them, so detect new files from the listing.
        paths_df = drops.paths_to_dataframe(
            self._spark, map(file_key, scan_df.inputFiles())
        )
        pending_dfs = [
            self._decoded.read_batch(batch)
            for batch in self._decoded.batches
            if batch not in self._log.batches
        ]
        for seen_df in (
            [*pending_dfs, self._log.read()] if self._log.batches else pending_dfs
        ):
            paths_df = paths_df.join(
                seen_df.select("path").distinct(), "path", "left_anti"
            )
        path_batches = list(
            batched(sorted(paths_df.toArrow()["path"].to_pylist()), FILES_PER_LOAD)
        )
        # The first run creates the tables even if there are no files.
        for batch_paths in (
            path_batches if path_batches or self._decoded.batches else [()]
        ):
            decoded_df = drops.decode(
                scan_df.where(is_in_files(batch_paths)),
                drops.paths_to_dataframe(self._spark, batch_paths),
            )
            file_number = regexp_extract("path", r"/(-?\d+)\.\w+\z", 1).try_cast("long")
            batch_df = decoded_df.withColumn(
                "file_id", coalesce(file_number, xxhash64("path"))
            )
            self._decoded.append(batch_df, f"load-{len(self._decoded.batches)}")

    def _finish(self, batch: str) -> None:
        lines_df = self._decoded.read_batch(batch)
        well_formed_df = lines_df.where(isnotnull("line") & isnull("problem"))
        malformed_df = lines_df.dropna(subset="problem").select(
            "path", "file_id", "line_number", "line", "problem"
        )
        rejected_files_df = lines_df.dropna(subset="refusal").select(
            "path", "file_id", col("refusal").alias("reason")
        )
        batch_log_df, *_ = run_in_parallel(
            self._spark,
            lambda: materialize(self._log_entries(lines_df), "load-log"),
            lambda: self._days.append(summary.company_days(well_formed_df), batch),
            lambda: self.malformed_lines.append(malformed_df, batch),
            lambda: self.refused_files.append(rejected_files_df, batch),
        )
        self._days.compact(summary.SORT_COLUMNS, settle=_sum_company_days)
        full_log_df = (
            batch_log_df.unionByName(self._log.read())
            if self._log.batches
            else batch_log_df
        )
        rows_loaded = full_log_df.agg(F.sum("rows_loaded")).first()[0] or 0
        summary_df = summary.summarize_company_days(
            _sum_company_days(self._days.read())
        )
        summary.publish_summary(summary_df, rows_loaded, self._summary, self._table)

        message_columns = "path", "rows_loaded", "invalid_rows", "lines_set_aside"
        message = format_string(
            "/%s: %d rows loaded, %d of them invalid, and %d lines set aside",
            *message_columns,
        )
        write_alerts(
            batch_log_df.dropna(subset="alert"),
            self._alerts,
            JOB_NAME,
            col("alert"),
            message,
            once=True,
        )
        self._log.append(batch_log_df, batch)
        self._log.compact(["path"])
        log.info("Finished %s; %d rows are loaded in all", batch, rows_loaded)

    def _log_entries(self, lines_df: DataFrame) -> DataFrame:
        is_loaded = isnotnull("line") & isnull("problem")
        counts_df = (
            clean(lines_df)
            .groupBy("path", "file_id", isnotnull("refusal").alias("refused"))
            .agg(
                count_if(is_loaded).alias("rows_loaded"),
                count("problem").alias("lines_set_aside"),
                count_if(is_loaded & greatest(*_DEFECT_FLAGS)).alias("invalid_rows"),
            )
        )
        is_rejected = col("refused")
        malformed_count = col("lines_set_aside")
        error_rate = try_divide(
            malformed_count + col("invalid_rows"), malformed_count + col("rows_loaded")
        )
        return counts_df.select(
            "path",
            "file_id",
            when(is_rejected, "Failed").otherwise("Success").alias("status"),
            "rows_loaded",
            malformed_count,
            "invalid_rows",
            when(is_rejected, "file_refused")
            .when(error_rate > self._limit, "too_many_invalid")
            .alias("alert"),
        )
