"""Current customer records, change detection and history derived from CRM exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnull,
    lit,
    size,
    struct,
    to_date,
    upper,
    when,
)

from txlake.functions.contacts import clean_birth_date, normalize_email, normalize_phone
from txlake.functions.text import (
    clean_label,
    clean_name,
    clean_text,
    collapse_whitespace,
)
from txlake.operators.dedup import latest_per_key
from txlake.operators.ordered import OrderedGroups, as_of_join
from txlake.operators.skew import find_hot_keys
from txlake.sources.batches import UpsertTable

# Business attributes of a customer, excluding the CRM's audit timestamps.
ATTRIBUTES = (
    "name",
    "birth_date",
    "gender",
    "customer_segment",
    "email",
    "phone",
    "address",
    "customer_status",
)
_TRACKED_COLUMNS = ("customer_segment", "customer_status")


def current(exports: DataFrame, *columns: str) -> DataFrame:
    """Return the latest export row for each customer. Pass only the required ``columns`` to reduce shuffle size."""
    projected = (
        exports.select("customer_id", "extracted_at", *columns) if columns else exports
    )
    return latest_per_key(projected, ["customer_id"], ["extracted_at"])


def get_current_labels(exports: DataFrame, *columns: str) -> DataFrame:
    """Return each customer's latest cleaned values for categorical columns such as the segment."""
    return current(exports, *columns).select(
        "customer_id", *(clean_label(c).alias(c) for c in columns)
    )


def clean_exports(exports: DataFrame) -> DataFrame:
    """Normalize text columns and set malformed contacts and invalid birth dates to null."""
    return exports.withColumns(
        {
            "name": clean_name("name"),
            "birth_date": clean_birth_date(col("birth_date"), to_date("extracted_at")),
            "gender": upper(clean_text("gender")),
            "customer_segment": clean_label("customer_segment"),
            "email": normalize_email("email"),
            "phone": normalize_phone("phone"),
            "address": collapse_whitespace("address"),
            "customer_status": clean_label("customer_status"),
        }
    )


class SilverCustomers:
    """Silver table of cleaned, current customer records. Loads are idempotent and accept exports in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ["customer_id"], ["extracted_at"])

    @property
    def batches(self) -> list[str]:
        return self._table.batches

    def load(self, exports: DataFrame, batch_id: str) -> None:
        latest_records = current(exports, *ATTRIBUTES, "created_at", "updated_at")
        self._table.merge(clean_exports(latest_records), batch_id, one_per_key=True)

    def read(self) -> DataFrame:
        return self._table.read().drop("extracted_at")


def _group_exports_by_customer(df: DataFrame, exports: DataFrame) -> OrderedGroups:
    return OrderedGroups(
        df, ["customer_id"], ["extracted_at"], find_hot_keys(exports, ["customer_id"])
    )


def export_differences(exports: DataFrame) -> DataFrame:
    """Return each customer's first export and every export whose attribute values differ from the previous one."""
    snapshots = exports.select("customer_id", "extracted_at", *ATTRIBUTES).distinct()
    with_previous = (
        _group_exports_by_customer(snapshots, exports)
        .previous("before", ["extracted_at", *ATTRIBUTES])
        .rows
    )
    is_new = isnull("before")
    changed_columns = (
        when(~is_new & ~col(c).eqNullSafe(col("before")[c]), c)
        for c in sorted(ATTRIBUTES)
    )
    changes = with_previous.select(
        "customer_id",
        "extracted_at",
        when(is_new, "new").otherwise("changed").alias("change_type"),
        array_compact(array(*changed_columns)).alias("changed_columns"),
        col("before.extracted_at").alias("previous_extracted_at"),
    )
    return changes.where(
        isnull("previous_extracted_at") | (size("changed_columns") > 0)
    )


def _tracked_states(exports: DataFrame) -> DataFrame:
    return exports.select(
        "customer_id",
        "extracted_at",
        *(clean_label(c).alias(c) for c in _TRACKED_COLUMNS),
    )


def segment_periods(exports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period of unchanged customer segment and status."""
    with_previous = (
        _group_exports_by_customer(_tracked_states(exports).distinct(), exports)
        .previous("before", _TRACKED_COLUMNS)
        .rows
    )
    period_starts = with_previous.where(
        ~struct(*_TRACKED_COLUMNS).eqNullSafe(col("before"))
    ).drop("before")
    periods = (
        _group_exports_by_customer(period_starts, exports)
        .running_sum("version", lit(1))
        .following("next", ["extracted_at"])
    )
    return periods.rows.select(
        "customer_id",
        col("version").cast("int").alias("version"),
        *_TRACKED_COLUMNS,
        col("extracted_at").alias("valid_from"),
        col("next.extracted_at").alias("valid_to"),
        isnull("next").alias("is_current"),
    )


def segments_as_known(transactions: DataFrame, exports: DataFrame) -> DataFrame:
    """Add ``known_at``, ``segment_then`` and ``status_then`` from the latest export as of each transaction's day.

    ``transactions`` must have ``transaction_id``, ``global_customer_id`` and ``day``. Later exports are never used,
    which prevents data leakage in models trained on the result.
    """
    snapshots = _tracked_states(exports).select(
        col("customer_id").alias("global_customer_id"),
        to_date("extracted_at").alias("day"),
        col("extracted_at").alias("known_at"),
        col("customer_segment").alias("segment_then"),
        col("customer_status").alias("status_then"),
    )
    daily_snapshots = latest_per_key(
        snapshots, ["global_customer_id", "day"], ["known_at"]
    )
    return as_of_join(
        transactions, daily_snapshots, "global_customer_id", "day", "transaction_id"
    )
