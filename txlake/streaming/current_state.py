"""Streaming jobs that track the latest version of every F2 transaction, starting from the initial snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, to_date, when

from txlake.functions.money import apply_sign
from txlake.functions.text import normalize_code
from txlake.plans.ingestion.changes import (
    change_versions,
    get_latest_changes,
    drop_deleted,
    snapshot_versions,
)
from txlake.streaming.job import UpsertJob
from txlake.streaming.state import to_retract_stream


class TransactionReplica(UpsertJob):
    """Replicates the transaction table. State keeps the latest change per key, so an older one can't undo a delete."""

    def __init__(self, spark: SparkSession, folder: str, snapshot_df: DataFrame):
        super().__init__(spark, folder, ["transaction_id"])
        self._columns = snapshot_df.columns
        self.apply(snapshot_versions(snapshot_df), "snapshot")

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_changes(stream_df, self._columns)

    def read(self) -> DataFrame:
        return drop_deleted(super().read())


class StatusTotals(UpsertJob):
    """Aggregates count and amount by day, status and currency. A change retracts its transaction from the old group.

    ``snapshot_df`` is also a stream, so its rows are loaded into state once, over as many micro-batches as needed.
    """

    _GROUP = ("business_date", "transaction_status", "currency")

    def __init__(self, spark: SparkSession, folder: str, snapshot_df: DataFrame):
        super().__init__(spark, folder, self._GROUP)
        self._snapshot = snapshot_df

    def updates(self, stream_df: DataFrame) -> DataFrame:
        versions_df = snapshot_versions(self._snapshot).unionByName(
            change_versions(stream_df, self._snapshot.columns)
        )
        group_exprs = (
            to_date("transaction_date"),
            normalize_code("transaction_status"),
            normalize_code("currency"),
        )
        keyed_df = versions_df.withColumns(dict(zip(self._GROUP, group_exprs)))
        projected_df = keyed_df.select(
            "transaction_id", "last_change_seq", "deleted", "amount", *self._GROUP
        )
        sign = col("sign")
        return (
            drop_deleted(
                to_retract_stream(projected_df, "transaction_id", "last_change_seq")
            )
            .groupBy(*self._GROUP)
            .agg(
                F.sum(sign).alias("transactions"),
                F.sum(when(isnotnull("amount"), sign)).alias("amounts"),
                F.sum(apply_sign("amount", scale=4)).alias("amount"),
            )
        )

    def read(self) -> DataFrame:
        total_amount = when(col("amounts") > 0, col("amount")).alias("total_amount")
        return (
            super()
            .read()
            .where(col("transactions") > 0)
            .select(*self._GROUP, "transactions", total_amount)
        )
