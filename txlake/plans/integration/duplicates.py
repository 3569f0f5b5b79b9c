"""Deduplicate transaction versions and detect duplicate entries in a source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from txlake.functions.dates import seconds_between
from txlake.operators.dedup import latest_per_key
from txlake.operators.ordered import OrderedGroups

_DUPLICATE_MATCH_COLUMNS = ["customer_id", "product_id", "amount", "currency"]


def latest_versions(extracts: DataFrame) -> DataFrame:
    """Return the latest row for each transaction, with its ``versions`` and ``rows_dropped`` counts."""
    versions = latest_per_key(
        extracts, ["transaction_id", "updated_at"], ["updated_at"], _copies=count("*")
    )
    aggregations = {
        "versions": count("updated_at"),
        "rows_dropped": F.sum("_copies") - 1,
    }
    return latest_per_key(
        versions, ["transaction_id"], ["updated_at"], **aggregations
    ).drop("_copies")


def double_entries(transactions: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Find transactions that repeat the same customer, product, amount and currency within ``within_seconds``.

    Each result includes the IDs of the previous matching transaction and of the first one in the chain.
    """
    order_by = ["transaction_date", "transaction_id"]
    gap_seconds = seconds_between(
        col("before.transaction_date"), col("transaction_date")
    )
    is_duplicate = coalesce(gap_seconds <= within_seconds, lit(False))
    chains = (
        OrderedGroups(
            transactions.select(*_DUPLICATE_MATCH_COLUMNS, *order_by).dropna(),
            _DUPLICATE_MATCH_COLUMNS,
            order_by,
        )
        .previous("before", order_by)
        .last_known(
            "original_transaction_id", when(~is_duplicate, col("transaction_id"))
        )
    )
    return chains.rows.where(is_duplicate).select(
        "transaction_id",
        "customer_id",
        "amount",
        col("before.transaction_id").alias("previous_transaction_id"),
        gap_seconds.cast("double").alias("gap_seconds"),
        "original_transaction_id",
    )
