"""Customer features maintained incrementally as transactions are inserted, updated and deleted.

Max and distinct count aggregates don't support retraction, so the store also keeps additive counts per customer,
day and product. When a count drops to zero, that day and product pair no longer contributes to the features.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from txlake.functions.money import apply_sign, sum_or_zero
from txlake.plans.integration.canonical import filter_completed
from txlake.plans.integration.store import TransactionStore
from txlake.plans.science.features import DIGITAL_CHANNELS
from txlake.sources.batches import BatchTable, UpsertTable
from txlake.sources.tallies import IncrementalSumTable
from txlake.workspace import materialize

_CUSTOMER_KEY = "global_customer_id"
_FEATURE_COLUMNS = ("transactions", "spend", "products", "digital_share")


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def _recency_days(cutoff: date) -> Column:
    return datediff(_date_literal(cutoff), "last_day").alias("recency_days")


class FeatureStore:
    """Persisted equivalent of ``customer_features`` for a transaction store, with a change log."""

    def __init__(self, spark: SparkSession, folder: str):
        self._counts = IncrementalSumTable(
            spark, f"{folder}/counts", [_CUSTOMER_KEY, "day", "product_id"]
        )
        self._features = UpsertTable(
            spark, f"{folder}/features", [_CUSTOMER_KEY], ["revision"]
        )
        self._log = BatchTable(spark, f"{folder}/log")

    @property
    def cutoff(self) -> date:
        """The exclusive cutoff date for transactions included in the stored features."""
        return date.fromisoformat(self._features.batches[-1].rpartition("_")[2])

    def read(self) -> DataFrame:
        return (
            self._features.read()
            .dropna(subset="transactions")
            .select(_CUSTOMER_KEY, _recency_days(self.cutoff), *_FEATURE_COLUMNS)
        )

    def log(self) -> DataFrame:
        """Return added, updated and removed customers with their new values, per ``run_number`` after the first load.

        Advancing the cutoff increases every customer's recency equally, which is not logged as a change.
        """
        return self._log.read()

    def catch_up(self, store: TransactionStore, cutoff: date, run_number: int) -> None:
        """Apply the store's pending batches, recomputing features only for the affected customers.

        Each batch's features are committed in a single write and its change log is derived from that write, so the
        next call resumes an interrupted run.
        """
        self._log_batches()
        for batch_id in store.batches[len(self._features.batches) :]:
            increments = self._counts.add(
                self._increments(store.signed_rows(batch_id)), batch_id
            )
            if self._features.batches:
                changes = self._changed(increments, cutoff)
            else:
                changes = self._computed(increments, cutoff).withColumn(
                    "change_type", lit(None).cast("string")
                )
            metadata_cols = {
                "run_number": lit(run_number),
                "revision": lit(len(self._features.batches)),
            }
            self._features.merge(
                changes.withColumns(metadata_cols),
                f"{batch_id}_{cutoff}",
                one_per_key=True,
            )
            self._log_batches()

    @staticmethod
    def _increments(signed_df: DataFrame) -> DataFrame:
        return filter_completed(
            signed_df.dropna(subset=[_CUSTOMER_KEY, "transaction_date"])
        ).select(
            _CUSTOMER_KEY,
            to_date("transaction_date").alias("day"),
            "product_id",
            col("sign").alias("transactions"),
            apply_sign("amount").alias("spend"),
            when(col("channel").isin(*DIGITAL_CHANNELS), col("sign"))
            .otherwise(0)
            .alias("digital"),
        )

    @staticmethod
    def _computed(counts: DataFrame, cutoff: date) -> DataFrame:
        return (
            counts.where(col("day") < _date_literal(cutoff))
            .groupBy(_CUSTOMER_KEY)
            .agg(
                F.max("day").alias("last_day"),
                F.sum("transactions").alias("transactions"),
                sum_or_zero("spend").alias("spend"),
                count_distinct("product_id").alias("products"),
                (F.sum("digital") / F.sum("transactions")).alias("digital_share"),
            )
        )

    def _changed(self, increments: DataFrame, cutoff: date) -> DataFrame:
        affected_customers = increments.select(_CUSTOMER_KEY)
        if cutoff != self.cutoff:
            start_date, end_date = map(_date_literal, sorted((self.cutoff, cutoff)))
            counts_between_cutoffs = self._counts.read().where(
                (col("day") >= start_date) & (col("day") < end_date)
            )
            affected_customers = affected_customers.union(
                counts_between_cutoffs.select(_CUSTOMER_KEY)
            )
        affected_customers = materialize(
            affected_customers.distinct(), "touched-customers"
        )
        feature_struct = struct("last_day", *_FEATURE_COLUMNS)
        stored_df = self._features.rows_for(affected_customers).dropna(
            subset="transactions"
        )
        before_df = stored_df.select(_CUSTOMER_KEY, feature_struct.alias("before"))
        after_df = self._computed(self._counts.read(affected_customers), cutoff).select(
            _CUSTOMER_KEY, feature_struct.alias("after")
        )
        change_type = (
            when(isnull("before"), "add")
            .when(isnull("after"), "remove")
            .otherwise("update")
        )
        diff_df = before_df.join(after_df, _CUSTOMER_KEY, "full").where(
            ~col("before").eqNullSafe(col("after"))
        )
        return diff_df.select(
            _CUSTOMER_KEY, "after.*", change_type.alias("change_type")
        )

    def _log_batches(self) -> None:
        for batch_id in self._features.batches[len(self._log.batches) :]:
            changes = self._features.merged_in(batch_id).dropna(subset="change_type")
            log_entries = changes.select(
                "run_number",
                _CUSTOMER_KEY,
                "change_type",
                _recency_days(self.cutoff),
                *_FEATURE_COLUMNS,
            )
            self._log.append(log_entries, batch_id)
            self._log.compact(["run_number", _CUSTOMER_KEY])
