"""Entry points for the landing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlake.plans.landing import cleaning, companies, drops, quality, summary
from txlake.plans.landing.refresh import IncrementalSummary
from txlake.sources.catalog import publish, register_table
from txlake.sources.parquet import write_partitioned
from txlake.sources.tables import Sources
from txlake.workspace import Destination


def _read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("landing_transactions")


def _files(
    spark: SparkSession,
    data_dir: str,
    drop_folder: str | None,
    loaded_files_df: DataFrame | None = None,
) -> DataFrame:
    """Read the CSV files in ``drop_folder`` not in ``loaded_files_df``, or ``landing_files`` if no folder is given."""
    if drop_folder:
        return drops.read_folder(spark, drop_folder, loaded_files_df)
    return Sources(spark, data_dir).read("landing_files")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landing row with its normalised name, company id and creation time, plus data quality flags."""
    return cleaning.clean(_read_landing(spark, data_dir))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landing rows, null ids, blank names, blank company ids and invalid dates."""
    return cleaning.profile_defects(_read_landing(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions, distinct companies and invalid values per company name and day, without writing output."""
    return summary.summarize(_read_landing(spark, data_dir))


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the daily summary, ordered by date and name."""
    return summary.preview(daily_summary(spark, data_dir))


def publish_summary_table(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Write the daily summary and return the five-column external table that SQL users query."""
    destination = destination or Destination.scratch(spark)
    result = summary.summarize_and_publish(
        _read_landing(spark, data_dir),
        destination.path("daily_summary"),
        destination.table("tbl_data"),
    )
    return result.published


def partitioned_summary_write(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Write and register the daily summary, partitioned by date so that date filters can prune partitions."""
    destination = destination or Destination.scratch(spark)
    table_name = "summary_by_date"
    summary_df = daily_summary(spark, data_dir)
    write_partitioned(summary_df, destination.path(table_name), "created_date")
    return register_table(
        spark,
        destination.table(table_name),
        destination.path(table_name),
        summary_df.schema,
        partitioned_by="created_date",
    )


def incremental_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Merge unprocessed landing files into the stored summary and return the updated summary."""
    destination = destination or Destination.scratch(spark)
    incremental_summary = IncrementalSummary(
        spark, destination.path("incremental_summary")
    )
    incremental_summary.initialize(_read_landing(spark, data_dir))
    incremental_summary.refresh(
        _files(spark, data_dir, drop_folder, incremental_summary.loaded_files())
    )
    return incremental_summary.read()


def landing_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Parse incoming files into landing rows, quarantining rejected files and malformed lines."""
    destination = destination or Destination.scratch(spark)
    return drops.ingest(
        _files(spark, data_dir, drop_folder), destination.path("drops")
    ).rows


def landing_contract_check(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Validate each incoming file against the feed's schema contract, and alert on unusable files."""
    destination = destination or Destination.scratch(spark)
    return drops.check_and_alert(
        _files(spark, data_dir, drop_folder),
        destination.path("file_checks"),
        destination.path("alerts"),
    )


def landing_silver_etl(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Load the accepted landing rows into a typed silver table, partitioned by date."""
    destination = destination or Destination.scratch(spark)
    output_paths = (
        destination.path("landing_silver"),
        destination.path("landing_rejected"),
        destination.path("alerts"),
    )
    return quality.run_silver_job(
        spark, Sources(spark, data_dir).path("landing_transactions"), *output_paths
    ).accepted


def quarantine_rejects(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Quarantine rows with an unparseable date or amount, and return them with their rejection reasons."""
    destination = destination or Destination.scratch(spark)
    return quality.quarantine_invalid_rows(
        _read_landing(spark, data_dir),
        destination.path("accepted"),
        destination.path("rejected"),
    ).rejected


def mend_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected landing rows with known date and amount formats normalised, so most can be reprocessed."""
    return quality.repair_rejected_rows(
        quality.get_rejected_rows(_read_landing(spark, data_dir))
    )


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landing rows that fail each quality rule."""
    return quality.build_quality_report(_read_landing(spark, data_dir))


def triage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every landing row as valid, warning, review or rejected, and list the rules it fails."""
    return quality.label_rows(_read_landing(spark, data_dir))


def quality_alerts(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Publish the days on which a rule exceeded its failure rate threshold, for a downstream notifier to read."""
    destination = destination or Destination.scratch(spark)
    return publish(
        quality.find_daily_breaches(_read_landing(spark, data_dir)),
        destination,
        "quality_alerts",
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing rows whose amount is missing, unparseable, negative or an outlier for their company."""
    return quality.flag_amount_anomalies(_read_landing(spark, data_dir))


def repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse creation and payment dates from mixed formats, and report the detected format of each."""
    return cleaning.with_repaired_dates(
        _read_landing(spark, data_dir).select("id", "created_at", "paid_at")
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a unique, deterministic surrogate key to every landing row."""
    return cleaning.with_surrogate_keys(_read_landing(spark, data_dir))


def company_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company ids that appear under more than one name."""
    return companies.find_name_conflicts(_read_landing(spark, data_dir))


def canonical_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landing row with the most frequent name for its company id."""
    return companies.with_canonical_names(
        _read_landing(spark, data_dir).select("id", "name", "company_id", "created_at")
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of company names that differ by one or two characters."""
    return companies.find_similar_names(_read_landing(spark, data_dir))


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every company name to the canonical spelling of its cluster of similar names."""
    return companies.cluster_similar_names(_read_landing(spark, data_dir))


def company_payment_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid volume and days to payment per company and month."""
    return companies.compute_payment_metrics(_read_landing(spark, data_dir))
