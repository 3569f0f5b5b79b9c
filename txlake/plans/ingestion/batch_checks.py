"""Per-batch counts of read and rejected rows, with failure isolation for bad batches and unreadable files."""

from __future__ import annotations

import logging
import time
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, isnull, lit

from txlake.functions.text import is_blank
from txlake.operators.faults import SPARK_ERRORS, summarize_error, isolate_failures
from txlake.sources.files import file_key, is_in_files, input_file_path
from txlake.sources.parquet import write_partitioned
from txlake.workspace import materialize, force_evaluation, new_scratch_path

log = logging.getLogger(__name__)

_CHECK_RESULT_TYPES = {
    "extracted_at": "timestamp_ntz",
    "rows_read": "long",
    "rows_rejected": "long",
    "seconds": "double",
    "error": "string",
}


@dataclass(frozen=True)
class AuditedSource:
    """A source table, its row rejection predicate, and the columns that predicate reads (empty means all)."""

    system: str
    table: str
    rejected: Column
    columns: Sequence[str] = ()


def audited_sources() -> dict[str, AuditedSource]:
    """Return the audit rules by table. Customers require a name; transactions a customer, product and amount."""
    required_columns = "customer_id", "product_id", "amount"
    is_incomplete = greatest(*map(isnull, required_columns))
    sources = (
        AuditedSource("F1", "crm_customers", is_blank("name"), ["name"]),
        AuditedSource("F2", "f2_transactions", is_incomplete, required_columns),
        AuditedSource(
            "F2",
            "f2_changes",
            is_incomplete & (col("op") != "D"),
            [*required_columns, "op"],
        ),
        AuditedSource("F3", "f3_transactions", is_incomplete, required_columns),
    )
    return {source.table: source for source in sources}


def check_batches(rows: DataFrame, source: AuditedSource) -> DataFrame:
    """Return ``rows_read``, ``rows_rejected``, ``seconds`` and any ``error`` for each ``extracted_at``.

    All batches are checked in a single pass, with the elapsed time prorated by row count. Failure isolation runs only
    if that pass raises. A batch has an error if and only if its own rows raise it or it has rows in an unreadable
    file. Files whose batches can't be identified are reported together in one row with a null ``extracted_at``.
    """
    start_time = time.monotonic()
    try:
        counts = materialize(
            rows.groupBy("extracted_at").agg(*_row_count_aggregates(source)), "audit"
        )
    except SPARK_ERRORS as error:
        log.warning(
            "Checking %s failed, so its faults are being isolated: %s",
            source.table,
            summarize_error(error),
        )
        return _BatchFailureIsolator(rows, source).run()
    row_fraction = col("rows_read") / counts.agg(F.sum("rows_read")).scalar()
    return counts.withColumns(
        {
            "seconds": row_fraction * (time.monotonic() - start_time),
            "error": lit(None).cast("string"),
        }
    )


def _row_count_aggregates(source: AuditedSource) -> tuple[Column, Column]:
    return count("*").alias("rows_read"), count_if(source.rejected).alias(
        "rows_rejected"
    )


def _batch_key() -> Column:
    return col("extracted_at").cast("string").alias("_stamp")


@dataclass
class _BatchResult:
    rows_read: int | None = 0
    rows_rejected: int | None = None
    seconds: float = 0.0
    error: str | None = None


class _BatchFailureIsolator:
    """Excludes unreadable files, partitions the remaining rows by batch, and checks the partitions in groups.

    Each attempt scans only its own files or partitions, so a row is read only a few times regardless of the number
    of failures. Only a few metrics per batch are collected to the driver.
    """

    def __init__(self, rows: DataFrame, source: AuditedSource):
        self._spark = rows.sparkSession
        self._rows = rows
        self._source = source
        self._needed = (
            ["extracted_at", *source.columns] if source.columns else rows.columns
        )
        self._findings: dict[str | None, _BatchResult] = defaultdict(_BatchResult)

    def run(self) -> DataFrame:
        try:
            readable_df, file_errors = self._by_batch(self._rows), {}
        except SPARK_ERRORS as error:
            _, file_errors = isolate_failures(
                self._spark,
                sorted(map(file_key, self._rows.inputFiles())),
                self._read_through,
            )
            if not file_errors:
                self._findings[None] = _BatchResult(
                    rows_read=None, error=summarize_error(error)
                )
                return self._report()
            readable_df = self._by_batch(self._rows.where(~is_in_files(file_errors)))
        self._check(readable_df)
        self._blame(file_errors)
        return self._report()

    def _by_batch(self, rows: DataFrame) -> DataFrame:
        return write_partitioned(
            rows.select(*self._needed, _batch_key()),
            new_scratch_path(self._spark, "batches"),
            "_stamp",
        )

    def _read_through(self, files: Sequence[str]) -> None:
        force_evaluation(self._rows.where(is_in_files(files)).select(self._needed))

    def _check(self, readable_df: DataFrame) -> None:
        row_counts = dict(readable_df.groupBy("_stamp").count().collect())
        self._findings.update(
            {
                batch_key: _BatchResult(row_count)
                for batch_key, row_count in row_counts.items()
            }
        )

        def check_group(batch_keys: Sequence[str | None]) -> None:
            start_time = time.monotonic()
            total_rows = sum(map(row_counts.get, batch_keys))
            group_df = readable_df.where(
                coalesce(
                    col("_stamp").isin([*filter(None, batch_keys)]),
                    lit(None in batch_keys),
                )
            )
            try:
                for batch_key, _, rows_rejected in (
                    group_df.groupBy("_stamp")
                    .agg(*_row_count_aggregates(self._source))
                    .collect()
                ):
                    self._findings[batch_key].rows_rejected = rows_rejected
            finally:
                for batch_key in batch_keys:
                    self._findings[batch_key].seconds = (
                        (time.monotonic() - start_time)
                        * row_counts[batch_key]
                        / total_rows
                    )

        for batch_key, error in isolate_failures(
            self._spark, sorted(row_counts, key=str), check_group
        )[1].items():
            self._findings[batch_key].error = error

    def _blame(self, file_errors: dict[str, str]) -> None:
        """Mark batches with rows in unreadable files as failed, where ``extracted_at`` can still be read."""

        def count_rows_by_batch(files: Sequence[str]) -> list[Row]:
            batch_files = self._rows.where(is_in_files(files)).select(
                _batch_key(), input_file_path().alias("file")
            )
            return (
                batch_files.groupBy("_stamp").agg(count("*"), F.min("file")).collect()
            )

        group_counts, open_errors = isolate_failures(
            self._spark, sorted(file_errors), count_rows_by_batch
        )
        for batch_key, row_count, file in (
            row for group in group_counts for row in group
        ):
            result = self._findings[batch_key]
            result.rows_read, result.rows_rejected, result.error = (
                result.rows_read + row_count,
                None,
                file_errors[file],
            )
        for file, error in file_errors.items():
            log.error("/%s can't be read: %s", file, error)
        if open_errors:
            error = f"Files that can't be opened: {len(open_errors)}. The first: {open_errors[min(open_errors)]}"
            self._findings[None] = _BatchResult(rows_read=None, error=error)

    def _report(self) -> DataFrame:
        rows = [
            {"extracted_at": batch_key, **asdict(result)}
            for batch_key, result in self._findings.items()
        ]
        string_arrays = {
            name: pa.array(row[name] for row in rows).cast(pa.string())
            for name in _CHECK_RESULT_TYPES
        }
        typed_columns = (
            col(name).cast(data_type) for name, data_type in _CHECK_RESULT_TYPES.items()
        )
        return self._spark.createDataFrame(pa.table(string_arrays)).select(
            *typed_columns
        )
