"""Data quality rules for the landing feed, and the jobs that apply them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, isnull, size, to_date, when

from txlake.errors import require_equal
from txlake.functions.dates import parse_date, parse_timestamp, year_first_text
from txlake.functions.money import parse_amount, plain_amount_text
from txlake.functions.text import clean_label, clean_name, clean_text, is_blank
from txlake.operators.dedup import count_copies, expand_copies
from txlake.operators.quantiles import exact_quartiles
from txlake.operators.rules import (
    Rule,
    count_violations,
    failed_rules,
    threshold_breaches,
    with_verdict,
)
from txlake.operators.skew import lookup_join
from txlake.sources.alerts import alert_on_failure, write_alert
from txlake.sources.files import require_non_overlapping_paths
from txlake.sources.parquet import StagedWrite, rebalance_for_write
from txlake.sources.tables import check_schema
from txlake.workspace import run_in_parallel, materialize

log = logging.getLogger(__name__)

# Allowed status values and the maximum plausible amount.
STATUSES = ("paid", "pending", "voided", "refunded", "expired")
MAX_AMOUNT = 1_000_000
# Maximum daily failure rate per rule before an alert is raised.
DAILY_LIMITS = {
    "id_missing": 0.02,
    "name_missing": 0.05,
    "company_id_missing": 0.05,
    "amount_unreadable": 0.05,
    "status_unexpected": 0.05,
}


def value_rules() -> list[Rule]:
    """Return the row-level validation rules, which depend only on a row's own values."""
    amount = parse_amount("amount")
    return [
        Rule("created_at_invalid", "rejected", parse_timestamp("created_at").isNull()),
        Rule("amount_unreadable", "rejected", amount.isNull()),
        Rule("name_missing", "review", is_blank("name")),
        Rule("company_id_missing", "review", is_blank("company_id")),
        Rule("amount_out_of_range", "review", ~amount.between(0, MAX_AMOUNT)),
        Rule("id_missing", "warning", isnull("id")),
        Rule(
            "paid_at_invalid",
            "warning",
            ~is_blank("paid_at") & parse_timestamp("paid_at").isNull(),
        ),
        Rule(
            "status_unexpected",
            "warning",
            isnull("status") | ~col("status").isin(*STATUSES),
        ),
    ]


def _all_rules() -> list[Rule]:
    """Return ``value_rules`` plus the duplicate-row rule, which requires the output of ``count_copies``."""
    return [*value_rules(), Rule("duplicate_row", "warning", col("copies") > 1)]


def build_quality_report(landing_df: DataFrame) -> DataFrame:
    """Return the violation count and failure rate per rule.

    Duplicates are collapsed first, so each distinct row is validated once.
    """
    return count_violations(
        count_copies(landing_df), _all_rules(), weight=col("copies")
    )


def label_rows(landing_df: DataFrame) -> DataFrame:
    """Add the ``verdict`` and ``failed_rules`` columns to every row."""
    labelled_df = with_verdict(count_copies(landing_df), _all_rules())
    return expand_copies(labelled_df).select(
        *landing_df.columns, "verdict", "failed_rules"
    )


def find_daily_breaches(
    landing_df: DataFrame, thresholds: Mapping[str, float] = DAILY_LIMITS
) -> DataFrame:
    """Return the days and rules whose failure rate exceeds its threshold, which can indicate an upstream fault."""
    dated_df = landing_df.withColumn("created_date", parse_date("created_at"))
    rules = [rule for rule in value_rules() if rule.name in thresholds]
    return threshold_breaches(
        count_violations(dated_df, rules, by=["created_date"]), thresholds
    )


def flag_amount_anomalies(landing_df: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return rows whose amount is missing, unparseable, negative, or an outlier for their company.

    An outlier is more than ``iqr_multiplier`` interquartile ranges above the company's third quartile.
    """
    parsed_df = landing_df.withColumns(
        {"company_id": clean_text("company_id"), "value": parse_amount("amount")}
    )
    quartiles_df = exact_quartiles(
        parsed_df, ["company_id"], "value", {"q1": 1, "q3": 3}
    )
    upper_bound = (col("q3") + (col("q3") - col("q1")) * iqr_multiplier).cast(
        "decimal(24,4)"
    )
    bounds_df = materialize(
        quartiles_df.select("company_id", upper_bound.alias("upper_bound")),
        "amount-bounds",
    )
    reason = (
        when(is_blank("amount"), "missing")
        .when(isnull("value"), "unreadable")
        .when(col("value") < 0, "negative")
        .when(col("value") > col("upper_bound"), "extreme")
    )
    flagged_df = lookup_join(
        parsed_df, bounds_df, ["company_id"], null_safe=True
    ).withColumn("reason", reason)
    return flagged_df.dropna(subset="reason").select(
        "id", "company_id", "amount", "created_at", "reason", "upper_bound"
    )


@dataclass(frozen=True)
class QuarantineResult:
    """The persisted accepted and rejected rows, with their row counts."""

    accepted: DataFrame
    rejected: DataFrame
    accepted_rows: int
    rejected_rows: int


def _failed_rejection_rules() -> Column:
    return failed_rules([rule for rule in value_rules() if rule.severity == "rejected"])


def get_rejected_rows(landing_df: DataFrame) -> DataFrame:
    """Return the rows that fail a rejection rule, unchanged, with the failed rules in ``reasons``."""
    return landing_df.withColumn("reasons", _failed_rejection_rules()).where(
        size("reasons") > 0
    )


def _write_quarantine(
    landing_df: DataFrame,
    stage_accepted: Callable[[DataFrame], StagedWrite],
    rejected_path: str,
) -> QuarantineResult:
    def with_row_count(staged_write: StagedWrite) -> tuple[StagedWrite, int]:
        return staged_write, staged_write.rows.count()

    (accepted_write, accepted_count), (rejected_write, rejected_count), input_count = (
        run_in_parallel(
            landing_df.sparkSession,
            lambda: with_row_count(
                stage_accepted(landing_df.where(size(_failed_rejection_rules()) == 0))
            ),
            lambda: with_row_count(
                StagedWrite.write(get_rejected_rows(landing_df), rejected_path)
            ),
            landing_df.count,
        )
    )
    log.info(
        "Accepted %d and rejected %d of %d rows",
        accepted_count,
        rejected_count,
        input_count,
    )
    require_equal(
        "Accepted and rejected rows", input_count, accepted_count + rejected_count
    )
    return QuarantineResult(
        accepted_write.commit(), rejected_write.commit(), accepted_count, rejected_count
    )


def quarantine_invalid_rows(
    landing_df: DataFrame, accepted_path: str, rejected_path: str
) -> QuarantineResult:
    """Write accepted and rejected rows to separate paths, unchanged, adding ``reasons`` to the rejected rows."""
    require_non_overlapping_paths(landing_df.sparkSession, accepted_path, rejected_path)
    return _write_quarantine(
        landing_df, lambda df: StagedWrite.write(df, accepted_path), rejected_path
    )


def repair_rejected_rows(rejected_df: DataFrame) -> DataFrame:
    """Normalise dates and amounts in known alternative formats, keeping the raw values in ``original_*`` columns.

    Expects the output of ``get_rejected_rows``. Rows flagged ``acceptable`` can be reprocessed as new landing rows.
    Values in unrecognised formats are left unchanged.
    """
    repairs_by_column = {
        "created_at": ("created_at_invalid", year_first_text, parse_timestamp),
        "amount": ("amount_unreadable", plain_amount_text, parse_amount),
    }
    df = rejected_df
    for column, (rule_name, normalize, parse) in repairs_by_column.items():
        df = df.withColumn(
            "_attempt", when(array_contains("reasons", rule_name), normalize(column))
        )
        repaired_value = when(parse("_attempt").isNotNull(), col("_attempt")).otherwise(
            col(column)
        )
        df = df.withColumns(
            {column: repaired_value, f"original_{column}": col(column)}
        ).drop("_attempt")
    return df.withColumn("acceptable", size(_failed_rejection_rules()) == 0)


def cast_to_silver_schema(accepted_df: DataFrame) -> DataFrame:
    """Clean accepted landing rows and cast them to the silver schema."""
    return accepted_df.select(
        "id",
        isnull("id").alias("id_is_null"),
        clean_name("name").alias("name"),
        clean_text("company_id").alias("company_id"),
        parse_amount("amount").alias("amount"),
        clean_label("status").alias("status"),
        parse_timestamp("created_at").alias("created_at"),
    ).withColumn("created_date", to_date("created_at"))


def run_silver_job(
    spark: SparkSession,
    input_path: str,
    silver_path: str,
    rejected_path: str,
    alerts_path: str,
    max_rejection_rate: float = 0.05,
) -> QuarantineResult:
    """Overwrite the date-partitioned silver table with the typed accepted rows, and quarantine the rest.

    The input is the parsed feed in Parquet. An alert is written if the run fails or the fraction of
    rejected rows exceeds ``max_rejection_rate``.
    """
    job_name = "landing_silver_etl"

    def stage_silver(accepted_df: DataFrame) -> StagedWrite:
        return StagedWrite.write(
            rebalance_for_write(cast_to_silver_schema(accepted_df), "created_date"),
            silver_path,
            "created_date",
        )

    require_non_overlapping_paths(
        spark, input_path, silver_path, rejected_path, alerts_path
    )
    with alert_on_failure(spark, alerts_path, job_name):
        landing_df = spark.read.parquet(input_path)
        check_schema("landing_transactions", landing_df)
        result = _write_quarantine(landing_df, stage_silver, rejected_path)
    input_count = result.accepted_rows + result.rejected_rows
    if result.rejected_rows > max_rejection_rate * input_count:
        write_alert(
            spark,
            alerts_path,
            job_name,
            "too_many_rejects",
            f"Rejected {result.rejected_rows} of {input_count} rows",
        )
    return result
