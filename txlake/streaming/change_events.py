"""Streaming jobs over F2's CDC events. Each event is counted once, even if it is delivered multiple times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from txlake.functions.dates import hour_start, seconds_between
from txlake.functions.money import total
from txlake.functions.text import normalize_code
from txlake.operators.skew import join_null_safe, lookup_join
from txlake.plans.ingestion.changes import is_delete
from txlake.plans.integration.codes import CODE_TABLES, SOURCE_CODE_COLUMNS, Mappings
from txlake.sources.batches import BatchTable, UpsertTable
from txlake.streaming.job import StreamJob, UpsertJob
from txlake.streaming.state import deduplicate_stream

# F2's status code for a pending transaction.
PENDING_STATUS = "PE"
# Columns that must be non-null for a transaction to be valid.
REQUIRED_COLUMNS = (
    "customer_id",
    "product_id",
    "amount",
    "currency",
    "transaction_date",
)


class HourlyActivity(UpsertJob):
    """Aggregates the count and total amount of new transactions by hour, channel and currency."""

    _GROUP = ("hour_start", "channel", "currency")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, self._GROUP)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        group_exprs = (
            hour_start("committed_at"),
            normalize_code("channel"),
            normalize_code("currency"),
        )
        inserts_df = stream_df.where(col("op") == "I").withColumns(
            dict(zip(self._GROUP, group_exprs))
        )
        deduplicated_df = deduplicate_stream(
            inserts_df.select("change_seq", "amount", *self._GROUP), ["change_seq"]
        )
        return deduplicated_df.groupBy(*self._GROUP).agg(
            count("*").alias("inserts"), total("amount", 4).alias("total_amount")
        )


class QualityAlerts(StreamJob):
    """Flags hours in which the share of changes with a null required column or a negative amount exceeds a threshold.

    Counts are kept for every hour, so an alert is cleared when late data brings its hour back within the threshold.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_invalid_share: float = 0.1
    ):
        super().__init__(spark, folder)
        self._limit = max_invalid_share
        self._alerts = BatchTable(spark, f"{folder}/alerts")

    def updates(self, stream_df: DataFrame) -> DataFrame:
        is_invalid = greatest(*map(isnull, REQUIRED_COLUMNS), col("amount") < 0).alias(
            "invalid"
        )
        hour = hour_start("committed_at").alias("hour_start")
        flagged_df = stream_df.where(~is_delete()).select(
            "change_seq", hour, is_invalid
        )
        grouped_by_hour = deduplicate_stream(flagged_df, ["change_seq"]).groupBy(
            "hour_start"
        )
        counts_df = grouped_by_hour.agg(
            count("*").alias("changes"), count_if("invalid").alias("invalid_changes")
        )
        return counts_df.withColumn(
            "failure_rate", col("invalid_changes") / col("changes")
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        alerts_df = batch_df.where(col("failure_rate") > self._limit)
        if self._alerts.batches:
            unchanged_alerts_df = join_null_safe(
                self.read(), batch_df.select("hour_start"), ["hour_start"], "left_anti"
            )
            alerts_df = alerts_df.unionByName(unchanged_alerts_df)
        self._alerts.replace(alerts_df, batch_name)

    def read(self) -> DataFrame:
        return self._alerts.read()


class CanonicalChangeLog(StreamJob):
    """Logs deduplicated changes, with canonical codes from the mappings in effect when each change first arrived."""

    _KEPT = ("change_seq", "op", "committed_at", "transaction_id")

    def __init__(
        self, spark: SparkSession, folder: str, load_mappings: Callable[[], Mappings]
    ):
        super().__init__(spark, folder)
        self._mappings = load_mappings
        self._log = BatchTable(spark, f"{folder}/log")

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select(*self._KEPT, *SOURCE_CODE_COLUMNS), ["change_seq"]
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        source_codes_df = batch_df.withColumnsRenamed(SOURCE_CODE_COLUMNS).withColumn(
            "source_system", lit("F2")
        )
        mapped_df = self._mappings().translate(source_codes_df)
        self._log.append(
            mapped_df.select(
                *self._KEPT, *(spec.result for spec in CODE_TABLES.values())
            ),
            batch_name,
        )
        self._log.compact(["change_seq"])

    def read(self) -> DataFrame:
        return self._log.read()


def resolve_pending_transactions(
    openings_df: DataFrame, endings_df: DataFrame
) -> DataFrame:
    """Match each transaction's ``opening`` event to the first ``ending`` after it, and flag whether it was pending.

    Among results for one transaction, the earliest opening has the highest ``precedence``, with ties broken by the
    earliest ending.
    """
    is_after_opening = col("ending.change_seq") > col("opening.change_seq")
    later_endings_df = lookup_join(
        endings_df, openings_df, ["transaction_id"], "inner"
    ).where(is_after_opening)
    candidates_df = later_endings_df.unionByName(openings_df, allowMissingColumns=True)
    first_endings_df = candidates_df.groupBy("transaction_id", "opening").agg(
        F.min("ending").alias("closing")
    )
    opened_at = col("opening.committed_at")
    resolved_at = col("closing.committed_at")
    is_deleted = col("closing.op") == "D"
    precedence_fields = (
        bitwise_not(f"{event}.change_seq").alias(event)
        for event in ("opening", "closing")
    )
    return first_endings_df.select(
        "transaction_id",
        col("opening.status").eqNullSafe(PENDING_STATUS).alias("was_pending"),
        opened_at.alias("opened_at"),
        when(isnull("closing"), "open")
        .when(is_deleted, "deleted")
        .otherwise("resolved")
        .alias("outcome"),
        when(~is_deleted, col("closing.status")).alias("new_status"),
        resolved_at.alias("resolved_at"),
        seconds_between(opened_at, resolved_at).cast("double").alias("wait_seconds"),
        struct(*precedence_fields).alias("precedence"),
    )


class PendingResolution(StreamJob):
    """Tracks how and when each transaction inserted as pending was resolved, or whether it is still open.

    An *ending* is a delete or a change with a non-pending status. State is bounded to three values per transaction:
    its first insert, and its first and last ending. These are unaffected by duplicates and out-of-order delivery, and
    together with the current batch they resolve every case except a late insert sequenced between two endings.
    For that case endings are also logged in ``change_seq`` order, and only the log entries after the insert are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._endings = BatchTable(spark, f"{folder}/endings")
        self._outcomes = UpsertTable(
            spark, f"{folder}/outcomes", ["transaction_id"], ["precedence"]
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Return each incoming ``insert`` or ``ending`` event, plus separate rows with their transactions' state."""
        status = normalize_code("transaction_status")
        event = struct("change_seq", "committed_at", "op", status.alias("status"))
        is_insert = col("op") == "I"
        is_ending = is_delete() | ~status.eqNullSafe(PENDING_STATUS)
        events_df = stream_df.where(is_insert | is_ending).select(
            "transaction_id",
            when(is_insert, event).alias("insert"),
            when(is_ending, event).alias("ending"),
        )
        state_df = events_df.groupBy("transaction_id").agg(
            F.min("insert").alias("opening"),
            F.min("ending").alias("first_ending"),
            F.max("ending.change_seq").alias("last_ending_seq"),
        )
        return events_df.unionByName(
            state_df.where(isnotnull("opening")), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        new_endings_df = batch_df.where(isnotnull("ending"))
        state_df = batch_df.where(isnotnull("opening"))
        self._endings.append(
            new_endings_df.select("transaction_id", "ending", "ending.change_seq"),
            batch_name,
        )
        self._endings.compact(["change_seq"])
        endings_df = new_endings_df.select("transaction_id", "ending").union(
            state_df.select("transaction_id", "first_ending")
        )

        opening_seq = col("opening.change_seq")
        is_between_endings = opening_seq.between(
            col("first_ending.change_seq"), col("last_ending_seq")
        )
        late_inserts_df = (
            state_df.where(
                is_between_endings & (col("opening.status") == PENDING_STATUS)
            )
            .select("transaction_id", opening_seq)
            .join(
                batch_df.select("insert.change_seq").dropna().distinct(),
                "change_seq",
                "left_semi",
            )
        )
        if (
            min_insert_seq := late_inserts_df.agg(F.min("change_seq")).first()[0]
        ) is not None:
            log_tail_df = self._endings.read().where(col("change_seq") > min_insert_seq)
            logged_endings_df = lookup_join(
                log_tail_df,
                late_inserts_df.select("transaction_id"),
                ["transaction_id"],
                "left_semi",
            )
            endings_df = endings_df.union(
                logged_endings_df.select("transaction_id", "ending")
            )
        self._outcomes.merge(
            resolve_pending_transactions(
                state_df.select("transaction_id", "opening"), endings_df
            ),
            batch_name,
            one_per_key=True,
        )

    def read(self) -> DataFrame:
        return (
            self._outcomes.read().where("was_pending").drop("was_pending", "precedence")
        )
