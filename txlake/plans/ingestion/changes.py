"""Change data capture for F2. The highest ``change_seq`` wins, regardless of timestamps or delivery order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    isnull,
    lit,
    to_date,
)

from txlake.functions.dates import seconds_between
from txlake.operators.dedup import latest_per_key
from txlake.operators.ordered import OrderedGroups
from txlake.operators.quantiles import exact_quartiles
from txlake.operators.skew import find_hot_keys
from txlake.workspace import materialize

# A change captured more than this many seconds after its commit is late.
LATE_AFTER_SECONDS = 3600


def is_delete() -> Column:
    return col("op") == "D"


def snapshot_versions(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to versioned rows. Their null ``last_change_seq`` ranks below every change."""
    return snapshot.withColumns(
        {"last_change_seq": lit(None).cast("long"), "deleted": lit(False)}
    )


def change_versions(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Convert change events to versioned rows with the given snapshot columns."""
    return changes.select(
        *columns,
        col("change_seq").alias("last_change_seq"),
        is_delete().alias("deleted"),
    )


def get_latest_changes(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Return the latest version of each changed transaction, including deletes."""
    return latest_per_key(
        change_versions(changes, columns), ["transaction_id"], ["last_change_seq"]
    )


def drop_deleted(versions: DataFrame) -> DataFrame:
    return versions.where(~col("deleted")).drop("deleted")


def merge(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes to the snapshot, adding each row's ``last_change_seq``.

    The snapshot is only anti-joined with the changed IDs, so it isn't shuffled as long as those can be broadcast.
    """
    unchanged = snapshot.join(
        changes.select("transaction_id").distinct(), "transaction_id", "left_anti"
    )
    return drop_deleted(
        snapshot_versions(unchanged).unionByName(
            get_latest_changes(changes, snapshot.columns)
        )
    )


def build_version_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each transaction. A delete closes the previous version without adding a row."""
    tracked_columns = ["customer_id", "amount", "transaction_status"]
    snapshot_rows = snapshot.select(
        "transaction_id",
        *tracked_columns,
        col("updated_at").alias("valid_from"),
        lit(False).alias("deleted"),
    )
    change_rows = changes.select(
        "transaction_id",
        "change_seq",
        *tracked_columns,
        col("committed_at").alias("valid_from"),
        is_delete().alias("deleted"),
    )
    events = snapshot_rows.unionByName(change_rows.distinct(), allowMissingColumns=True)
    versions = (
        OrderedGroups(
            events,
            ["transaction_id"],
            ["change_seq"],
            find_hot_keys(changes, ["transaction_id"]),
        )
        .running_sum("version", (~col("deleted")).cast("long"))
        .following("next", ["valid_from"])
    )
    return drop_deleted(versions.rows).select(
        "transaction_id",
        col("version").cast("int").alias("version"),
        "change_seq",
        *tracked_columns,
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        isnull("next").alias("is_current"),
    )


def compute_freshness_metrics(changes: DataFrame) -> DataFrame:
    """Compute deliveries, distinct changes, capture lag, and late and out-of-order counts per commit date."""
    deduplicated = changes.groupBy(
        "change_seq", "transaction_id", "committed_at", "captured_at"
    ).agg(count("*").alias("deliveries"))
    with_sort_key = deduplicated.withColumn("age", bitwise_not("change_seq"))
    newest_first = OrderedGroups(
        with_sort_key,
        ["transaction_id"],
        ["age"],
        find_hot_keys(changes, ["transaction_id"]),
    )
    change_lags = newest_first.least_before(
        "first_successor", col("captured_at")
    ).rows.select(
        to_date("committed_at").alias("commit_date"),
        "deliveries",
        seconds_between(col("committed_at"), col("captured_at")).alias("lag"),
        (col("first_successor") < col("captured_at")).alias("overtaken"),
    )
    change_lags = materialize(change_lags, "change-lags")
    daily_metrics = change_lags.groupBy("commit_date").agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("changes"),
        count_if(col("lag") > LATE_AFTER_SECONDS).alias("late_changes"),
        count_if("overtaken").alias("overtaken_changes"),
        F.max("lag").alias("max_lag"),
    )
    return daily_metrics.join(
        exact_quartiles(change_lags, ["commit_date"], "lag", {"median_lag": 2}),
        "commit_date",
    ).select(
        *daily_metrics.columns[:-1],
        col("median_lag").cast("double").alias("median_lag_s"),
        col("max_lag").cast("double").alias("max_lag_s"),
    )
