"""Detect and repair changes missed by incremental loads by reconciling the lake's replica with its source table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from txlake.errors import require_equal
from txlake.functions.dates import hour_start, timestamp_ntz_literal
from txlake.operators.digests import (
    differing_columns,
    compute_digests,
    row_hash,
    find_mismatched_rows,
)
from txlake.sources.alerts import write_alerts
from txlake.sources.batches import BatchTable, UpsertTable, filter_by_keys
from txlake.sources.extracts import PERIOD_COLUMN, filter_by_hours
from txlake.workspace import materialize

_DRIFT_TYPES = ("missing", "stale", "deleted")


def _is_expired(timestamp: Column, cutoff: datetime) -> Column:
    return coalesce(timestamp < timestamp_ntz_literal(cutoff), lit(False))


class SourceReplica:
    """A replica of a source table with one row per ``key``. It retains rows the source expires by ``time_column``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str = "transaction_id",
        time_column: str = "updated_at",
    ):
        self._key = key
        self._time = time_column
        self._alerts = f"{folder}/alerts"
        self._rows = UpsertTable(spark, f"{folder}/rows", [key], ["_revision"])
        self._differences = BatchTable(spark, f"{folder}/differences")

    def initialize(self, df: DataFrame) -> None:
        """Seed the replica with ``df``. No-op if it is already initialized."""
        self._rows.merge(self._versions(df, lit(False)), "start", one_per_key=True)

    def read(self) -> DataFrame:
        return self._rows.read().where(~col("_deleted")).drop("_deleted", "_revision")

    def differences(self) -> DataFrame:
        """Return the audit trail of differences from all repairs, with the full ``lake`` and ``source`` rows."""
        return self._differences.read()

    def repair(self, source: DataFrame, expired_before: datetime) -> DataFrame:
        """Reconcile the replica with ``source``, and report each key that was ``missing``, ``stale`` or ``deleted``.

        A row found only in the replica is retained if its timestamp is before ``expired_before``. Both sides are
        aggregated into hourly digests, and rows are compared only in mismatched hours. The repair is validated,
        persisted as a diff, and then applied in one batch, so the next call can resume an interrupted repair.
        """
        self.initialize(source.limit(0))
        self._apply_stored()
        lake = self.read()
        drift_df = materialize(
            self._compare(lake, source.select(lake.columns), expired_before), "drift"
        )
        if not drift_df.isEmpty():
            replacements = drift_df.where("source IS NOT NULL").select("source.*")
            repaired = lake.join(drift_df, self._key, "left_anti").unionByName(
                replacements
            )
            mismatch_count = (
                self._suspects(repaired, source.select(lake.columns), expired_before)
                .where("in_source")
                .count()
            )
            require_equal(
                "Source rows that the repaired copy doesn't hold exactly once",
                0,
                mismatch_count,
            )
            self._differences.append(
                drift_df, f"repair-{len(self._differences.batches) + 1}"
            )
            self._apply_stored()
        changed_columns = differing_columns(col("lake"), col("source"), lake.columns)
        return drift_df.select(
            self._key,
            "drift",
            when(col("drift") == "stale", changed_columns)
            .otherwise(array())
            .alias("changed_columns"),
            *(
                col(side)[self._time].alias(f"{side}_{self._time}")
                for side in ("lake", "source")
            ),
        )

    def _suspects(
        self, lake: DataFrame, source: DataFrame, expired_before: datetime
    ) -> DataFrame:
        """Return the keys of rows whose occurrence counts differ between lake and source, with an ``in_source`` flag."""
        hour = hour_start(self._time).alias(PERIOD_COLUMN)
        source_digests = materialize(compute_digests(source, hour), "source-digests")
        # Skip fully expired hours, unless the source still has rows in them.
        hour_end = col(PERIOD_COLUMN) + expr("INTERVAL '59:59.999999' MINUTE TO SECOND")
        mismatched_hours = (
            find_mismatched_rows(compute_digests(lake, hour), source_digests)
            .select(PERIOD_COLUMN)
            .distinct()
            .join(source_digests, PERIOD_COLUMN, "left")
        )
        mismatched_hours = materialize(
            mismatched_hours.where(
                isnotnull("rows") | ~_is_expired(hour_end, expired_before)
            ),
            "hours",
        )

        def hash_rows(df: DataFrame, in_source: bool) -> DataFrame:
            hash_columns = row_hash(df.columns).alias("hash"), lit(in_source).alias(
                "in_source"
            )
            return filter_by_hours(df, self._time, mismatched_hours).select(
                self._key, *hash_columns
            )

        side_counts = count_if("in_source"), count_if(~col("in_source"))
        grouped_hashes = (
            hash_rows(lake, False)
            .union(hash_rows(source, True))
            .groupBy(self._key, "hash")
        )
        comparison = grouped_hashes.agg(
            (side_counts[0] > 0).alias("in_source"),
            (side_counts[0] != side_counts[1]).alias("differs"),
        )
        return comparison.where("differs").select(self._key, "in_source")

    def _compare(
        self, lake: DataFrame, source: DataFrame, expired_before: datetime
    ) -> DataFrame:
        mismatched_keys = materialize(
            self._suspects(lake, source, expired_before).select(self._key).distinct(),
            "suspects",
        )
        lake_rows, source_rows = (
            filter_by_keys(df, mismatched_keys, [self._key]).select(
                self._key, struct(*lake.columns).alias(side)
            )
            for side, df in (("lake", lake), ("source", source))
        )
        drift_type = (
            when(isnull("lake"), "missing")
            .when(isnotnull("source"), "stale")
            .when(~_is_expired(col("lake")[self._time], expired_before), "deleted")
        )
        # Duplicate source keys are deduplicated to one row here, which then fails the validation in repair().
        joined = lake_rows.join(
            source_rows.dropDuplicates([self._key]), self._key, "full"
        )
        return joined.withColumn("drift", drift_type).dropna(subset="drift")

    def _versions(self, df: DataFrame, is_deleted: Column) -> DataFrame:
        return df.withColumns(
            {"_deleted": is_deleted, "_revision": lit(len(self._rows.batches))}
        )

    def _apply_stored(self) -> None:
        for batch in [
            name for name in self._differences.batches if name not in self._rows.batches
        ]:
            drift_df = self._differences.read_batch(batch)
            counts = drift_df.agg(
                *(
                    count_if(col("drift") == drift_type).alias(drift_type)
                    for drift_type in _DRIFT_TYPES
                )
            )
            message = format_string(
                f"{batch}: "
                + ", ".join(f"%d {drift_type}" for drift_type in _DRIFT_TYPES),
                *_DRIFT_TYPES,
            )
            write_alerts(
                counts, self._alerts, "source_drift_repair", "drift", message, once=True
            )
            updates = drift_df.select(
                coalesce("source", "lake").alias("row"),
                isnull("source").alias("_deleted"),
            )
            self._rows.merge(
                self._versions(updates.select("row.*", "_deleted"), col("_deleted")),
                batch,
                True,
            )
