"""Daily summary per company name, and the batch job that builds it from CSV and publishes it as a SQL table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    row_number,
    when,
)

from txlake.errors import require_equal
from txlake.plans.landing.cleaning import clean
from txlake.sources.alerts import alert_on_failure
from txlake.sources.catalog import count_with_sql, switch_to
from txlake.sources.files import require_non_overlapping_paths
from txlake.sources.parquet import Version
from txlake.sources.tables import REQUIRED_LANDING_COLUMNS
from txlake.sources.text_formats import count_csv_lines, read_csv, read_multi_line_csv
from txlake.workspace import cached

log = logging.getLogger(__name__)

GROUP_KEYS = ("name", "created_date")
SORT_COLUMNS = ("created_date", "name")
# Columns exposed to SQL users. The two invalid-value counts are kept only in the files, for the data team.
PUBLISHED_COLUMNS = (*GROUP_KEYS, "total_records", "ids_nulls", "companies_distinct")


def company_days(landing_df: DataFrame) -> DataFrame:
    """Count records and null ids per cleaned name, day and company id.

    Distinct counts are not additive across batches. These partial aggregates are, and the summary derives from them.
    """
    return (
        clean(landing_df)
        .groupBy(
            col("name_clean").alias("name"),
            "created_date",
            col("company_id_clean").alias("company_id"),
        )
        .agg(count("*").alias("records"), count_if("id_is_null").alias("ids_nulls"))
    )


def summarize_company_days(days: DataFrame) -> DataFrame:
    """Roll up ``company_days`` rows to one row per name and day. The input must have one row per key."""

    def count_null_records(column: str) -> Column:
        return F.sum(when(isnull(column), col("records")).otherwise(0))

    return days.groupBy(*GROUP_KEYS).agg(
        F.sum("records").alias("total_records"),
        F.sum("ids_nulls").alias("ids_nulls"),
        count("company_id").alias("companies_distinct"),
        count_null_records("company_id").alias("company_id_invalids"),
        count_null_records("created_date").alias("created_at_invalids"),
    )


def summarize(landing_df: DataFrame) -> DataFrame:
    """Count transactions, distinct companies and invalid values per cleaned name and day, including null keys."""
    return summarize_company_days(company_days(landing_df))


def preview(summary_df: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first rows in storage order, with row numbers. A per-task top-N avoids a global sort."""
    top_rows_df = summary_df.orderBy(*SORT_COLUMNS).limit(rows)
    return top_rows_df.select(
        row_number().over(Window.orderBy(*SORT_COLUMNS)).alias("row_position"), "*"
    )


def defect_totals(summary_df: DataFrame) -> dict[str, int]:
    """Compute the total number of groups, rows and each basic data quality issue from the summary."""
    metrics = {
        "groups": lit(1),
        "rows": col("total_records"),
        "null_ids": col("ids_nulls"),
        "blank_names": when(isnull("name"), col("total_records")),
        "blank_company_ids": col("company_id_invalids"),
        "invalid_dates": col("created_at_invalids"),
    }
    totals_df = summary_df.agg(
        *(coalesce(F.sum(value), lit(0)).alias(name) for name, value in metrics.items())
    )
    return totals_df.first().asDict()


@dataclass(frozen=True)
class SummaryRun:
    """The stored and published outputs of a summary run, with its ``defect_totals``."""

    stored: DataFrame
    published: DataFrame
    totals: dict[str, int]


def summarize_and_publish(
    landing_df: DataFrame,
    output_path: str,
    table_name: str,
    input_count: int | None = None,
) -> SummaryRun:
    """Aggregate the landing rows, replace the stored summary and publish it as ``table_name``.

    The summary is reconciled against the input row count before anything is written; pass ``input_count`` to use
    an independent count. A failed check or write leaves the previous result in place.
    """
    expected_count = landing_df.count() if input_count is None else input_count
    return publish_summary(
        summarize(landing_df), expected_count, output_path, table_name
    )


def publish_summary(
    summary_df: DataFrame, input_count: int, output_path: str, table_name: str
) -> SummaryRun:
    """Reconcile the summary against ``input_count``, write it as a new version, and point ``table_name`` at it."""
    spark = summary_df.sparkSession
    with cached(summary_df):
        totals = defect_totals(summary_df)
        log.info("Daily summary: %s", totals)
        require_equal("Rows accounted for by the summary", input_count, totals["rows"])
        if log.isEnabledFor(logging.INFO):
            log.info("First groups: %s", preview(summary_df).collect())
        version = Version.write(summary_df.orderBy(*SORT_COLUMNS), output_path)

    published_df = switch_to(version, table_name, PUBLISHED_COLUMNS)
    published_count = count_with_sql(spark, table_name)
    log.info("%s holds %d rows", table_name, published_count)
    require_equal(f"Rows of {table_name}", totals["groups"], published_count)
    return SummaryRun(version.rows, published_df, totals)


def run_summary_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    table_name: str,
    line_end: str | None = None,
    multi_line: bool = False,
    alerts_path: str | None = None,
    trust_quotes: bool = False,
) -> SummaryRun:
    """Read the landing CSV, write the reconciled summary as Parquet, and publish it as a SQL table.

    ``line_end`` is passed to ``read_csv``. If ``multi_line`` is set, ``read_multi_line_csv`` is used instead, with
    ``trust_quotes``. Malformed files are rejected. Each run writes a new ``Version`` under ``output_path``.
    A failed run writes an alert to ``alerts_path``, which defaults to ``<output_path>_alerts``.
    """
    alerts_path = alerts_path or f"{output_path.rstrip('/')}_alerts"
    require_non_overlapping_paths(spark, input_path, output_path, alerts_path)
    with alert_on_failure(spark, alerts_path, "daily_summary_etl"):
        if multi_line:
            landing_df, input_count = read_multi_line_csv(
                spark, input_path, REQUIRED_LANDING_COLUMNS, trust_quotes
            )
        else:
            landing_df = read_csv(spark, input_path, REQUIRED_LANDING_COLUMNS, line_end)
            input_count = count_csv_lines(
                spark, input_path, len(landing_df.columns), line_end
            )
        log.info("Columns of %s: %s", input_path, landing_df.columns)
        return summarize_and_publish(landing_df, output_path, table_name, input_count)
