"""Transaction state store whose change feed incrementally updates the silver table and everything downstream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lead,
    lit,
    stack,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from txlake.errors import require_equal
from txlake.functions.dates import offset_text_to_utc
from txlake.operators.dedup import latest_per_key
from txlake.operators.digests import find_mismatched_rows
from txlake.operators.skew import estimated_bytes, is_small
from txlake.plans.ingestion.changes import (
    change_versions,
    drop_deleted,
    snapshot_versions,
)
from txlake.plans.integration.canonical import (
    COLUMNS,
    DERIVED_COLUMNS,
    KEY,
    SCHEMA,
    Transactions,
    align_schema,
    f2_utc_time,
    global_id,
)
from txlake.plans.integration.lineage import (
    PROVENANCE_COLUMNS,
    ReferenceData,
    ReferenceIndex,
    diff_reference_data,
)
from txlake.sources.batches import BatchTable, UpsertTable
from txlake.sources.dated import (
    PARTITION_COLUMN,
    TASK_COLUMN,
    DatePartitionedTable,
    Dates,
    repartition_by_date_and_key,
)
from txlake.sources.parquet import rebalance_for_write
from txlake.workspace import run_in_parallel, materialize

SILVER_TABLE = "silver_transactions"

_VERSION_COLUMNS = ["last_change_seq", "updated_at"]
# File skipping uses the leading key column, and the ID is far more selective than the source system.
_ID_FIRST_KEY = KEY[::-1]
_DATE_COLUMN = "transaction_date"
# Derivable from the key, so it is dropped before shuffles.
_GLOBAL_ID = "global_transaction_id"
# Stored columns that don't come from the source.
_DERIVED_COLUMNS = {
    _GLOBAL_ID,
    *DERIVED_COLUMNS,
    *PROVENANCE_COLUMNS,
    "before",
    "revision",
}
# Version ordering columns, the delete flag, and source columns passed through to the canonical row unchanged.
_SOURCE_COLUMNS = [
    *_VERSION_COLUMNS,
    "deleted",
    *(name for name in COLUMNS if name not in {*_DERIVED_COLUMNS, *KEY}),
]


def _canonical_row(**overrides: Column) -> Column:
    """Return the canonical columns as a struct, or null for a delete. ``overrides`` replaces columns by name."""
    is_deleted, *values = (
        overrides.get(name, col(name)) for name in ("deleted", *COLUMNS)
    )
    return when(~is_deleted, struct(*values)).cast(StructType.fromDDL(SCHEMA))


def _has_duplicate_keys(versions: DataFrame) -> bool:
    return not versions.groupBy(*KEY).count().where("count > 1").isEmpty()


def _latest_versions(versions: DataFrame) -> DataFrame:
    """Return each transaction's latest version. If F2's keys are unique, as in a snapshot, only they are shuffled.

    F3 has one row per version, so it is always deduplicated without a check. F2's snapshot is checked for
    duplicates only if its CDC records contain none.
    """
    is_f2 = col("source_system") == "F2"
    f2 = versions.where(is_f2)
    if (
        is_small(versions)
        or _has_duplicate_keys(f2.where(isnotnull("last_change_seq")))
        or _has_duplicate_keys(f2)
    ):
        return latest_per_key(versions, KEY, _VERSION_COLUMNS)
    return latest_per_key(versions.where(~is_f2), KEY, _VERSION_COLUMNS).unionByName(f2)


def source_versions(table: str, df: DataFrame) -> DataFrame:
    """Align a source table's schema, including its version ordering: F2's log position or F3's update time."""
    cdc_columns = "last_change_seq", "deleted"
    if table == "f3_transactions":
        return align_schema(
            snapshot_versions(df),
            "F3",
            offset_text_to_utc("transaction_date"),
            *cdc_columns,
        )
    versions = (
        change_versions(df, df.columns)
        if table == "f2_changes"
        else snapshot_versions(df)
    )
    return align_schema(versions, "F2", f2_utc_time(), *cdc_columns)


class TransactionStore:
    """Stores each transaction's latest version with its bronze values, canonical values and lineage IDs.

    A batch conforms only its incoming transactions and those affected by mapping or rate changes. Each upserted row
    includes the before image of its canonical row, so a single write commits both the state and the change log.
    Deletes are kept as tombstones, and versions may arrive out of order or more than once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._rows = UpsertTable(
            spark, f"{folder}/versions", _ID_FIRST_KEY, ["revision"]
        )
        self._index = ReferenceIndex(spark, f"{folder}/reference_index")
        self._in_force = BatchTable(spark, f"{folder}/conversions_in_force")

    @property
    def batches(self) -> list[str]:
        return self._rows.batches

    def batches_after(self, processed: Sequence[str]) -> list[str]:
        """Return the batches after the last one in ``processed``, or all batches if it is empty."""
        return (
            self.batches[self.batches.index(processed[-1]) + 1 :]
            if processed
            else self.batches
        )

    def lineage(self) -> DataFrame:
        """Return each non-deleted transaction's key, source update time, and mapping and rate IDs."""
        return drop_deleted(self._rows.read()).select(
            *KEY, col("updated_at").alias("source_updated_at"), *PROVENANCE_COLUMNS
        )

    def changes(self, batch_id: str) -> DataFrame:
        """Return the key and ``before`` and ``after`` images (null if absent) of each canonical row a batch changed."""
        images = self._rows.merged_in(batch_id).select(
            *KEY, "before", _canonical_row().alias("after")
        )
        return images.where(~col("before").eqNullSafe(col("after")))

    def signed_rows(self, batch_id: str) -> DataFrame:
        """Return ``changes`` as canonical rows, with ``sign`` -1 for a retraction and 1 for an insertion."""
        if batch_id in self.batches[:1]:
            # The first batch is insert-only. Skipping the before/after comparison allows column pruning.
            columns = (
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(SCHEMA)
            )
            return drop_deleted(self._rows.merged_in(batch_id)).select(
                *columns, lit(1).alias("sign")
            )
        signed_images = stack(lit(2), lit(-1), "before", lit(1), "after").alias(
            "sign", "row"
        )
        return (
            self.changes(batch_id)
            .select(signed_images)
            .dropna(subset="row")
            .select("row.*", "sign")
        )

    def outdated_by(self, reference_data: ReferenceData) -> bool:
        """Return whether the stored transactions may have been conformed with different mappings or rates."""
        revisions = [name.rpartition("_")[2] for name in self._in_force.batches[-1:]]
        return bool(self.batches) and revisions != [reference_data.revision]

    def initialize(
        self,
        sources: Transactions,
        reference_data: ReferenceData,
        changes: DataFrame | None = None,
    ) -> None:
        """Load the initial snapshot of both sources, applying F2's CDC ``changes`` if given."""
        tables = {
            "f2_transactions": sources.f2,
            "f3_transactions": sources.f3,
            "f2_changes": changes,
        }
        versions = (
            source_versions(table, df) for table, df in tables.items() if df is not None
        )
        self.load(reduce(DataFrame.unionByName, versions), reference_data, "snapshot")

    def load(
        self, versions: DataFrame | None, reference_data: ReferenceData, batch_id: str
    ) -> None:
        """Upsert any ``source_versions`` rows and apply changes in ``reference_data``. Idempotent per batch."""
        self._index_batches()
        if batch_id in self.batches:
            return
        is_initial_load = not self.batches
        is_outdated = self.outdated_by(reference_data)
        if is_initial_load:
            null_row = lit(None).cast(StructType.fromDDL(SCHEMA))
            latest = _latest_versions(versions).withColumn("before", null_row)
            conformed = reference_data.conform(latest, versions)
        else:
            affected_keys = self._reached_by(reference_data) if is_outdated else []
            conformed = self._conform_again(versions, affected_keys, reference_data)
        self._rows.merge(
            conformed.withColumn("revision", lit(len(self.batches))),
            batch_id,
            one_per_key=True,
        )
        if versions is None:
            # Reference data changes don't alter source codes, currencies or dates, so there are no new index entries.
            self._index.add(self._rows.merged_in(batch_id).limit(0), batch_id)

        def save_reference_snapshot() -> None:
            if is_initial_load or is_outdated:
                self._in_force.replace(
                    reference_data.in_force(), f"{batch_id}_{reference_data.revision}"
                )

        run_in_parallel(
            conformed.sparkSession, self._index_batches, save_reference_snapshot
        )

    def _index_batches(self) -> None:
        for batch_id in self.batches[len(self._index.batches) :]:
            self._index.add(drop_deleted(self._rows.merged_in(batch_id)), batch_id)

    def _reached_by(self, reference_data: ReferenceData) -> list[DataFrame]:
        current = reference_data.in_force()
        previous = self._in_force.read() if self._in_force.batches else current.limit(0)
        return list(
            self._index.reached_by(
                materialize(diff_reference_data(previous, current), "corrections")
            )
        )

    def _conform_again(
        self,
        versions: DataFrame | None,
        affected_keys: list[DataFrame],
        reference_data: ReferenceData,
    ) -> DataFrame:
        """Reprocess the transactions in ``versions`` or ``affected_keys`` and return the changed rows to upsert.

        The before image is built last, so shuffles carry old and new values only for columns that may change.
        """
        empty_df = self._rows.read().limit(0)
        bronze_columns = [
            name for name in empty_df.columns if name not in _DERIVED_COLUMNS
        ]
        incoming_keys = (empty_df if versions is None else versions).select(*KEY)
        keys = materialize(
            reduce(DataFrame.union, affected_keys, incoming_keys).distinct(),
            "touched-keys",
        )
        derived, old_source = struct(*DERIVED_COLUMNS, *PROVENANCE_COLUMNS), struct(
            *_SOURCE_COLUMNS
        )
        latest = self._rows.rows_for(keys, without=[_GLOBAL_ID, "before"]).select(
            *bronze_columns, derived.alias("_held")
        )
        if versions is not None:
            candidates = latest.withColumn("_origin", old_source).unionByName(
                versions, allowMissingColumns=True
            )
            latest = latest_per_key(
                candidates,
                KEY,
                _VERSION_COLUMNS,
                _derived=F.max("_held"),
                _was=F.max("_origin"),
            )
            latest, old_source = latest.select(
                *bronze_columns, col("_derived").alias("_held"), "_was"
            ), col("_was")
        latest = materialize(latest, "deciding")
        conformed = materialize(
            reference_data.conform(latest, latest).drop(_GLOBAL_ID), "conformed"
        )
        require_equal(
            "Transactions lost or multiplied",
            0,
            find_mismatched_rows(keys, conformed.select(*KEY)).count(),
        )

        old_derived = col("_held")
        version_matches = (
            col(name).eqNullSafe(old_source[name]) for name in _VERSION_COLUMNS
        )
        changed = conformed.where(
            ~reduce(and_, version_matches, derived.eqNullSafe(old_derived))
        ).withColumn(_GLOBAL_ID, global_id())
        before = _canonical_row(
            **{name: old_source[name] for name in _SOURCE_COLUMNS},
            **{name: old_derived[name] for name in DERIVED_COLUMNS},
        )
        return changed.withColumn("before", before).drop("_held", "_was")


class SilverTable:
    """Canonical transactions partitioned by UTC date. Only partitions affected by the store's changes are rewritten."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = TransactionStore(spark, folder)
        self._dated = DatePartitionedTable(
            spark, f"{folder}/transactions", _DATE_COLUMN, StructType.fromDDL(SCHEMA)
        )
        self._counted: dict[str, dict[date | None, int]] = {}

    def read(self, dates: Dates | None = None) -> DataFrame:
        return self._dated.read(dates)

    def register(self, name: str) -> DataFrame:
        return self._dated.register(name)

    def touched_dates(self, batch_ids: Sequence[str]) -> set[date | None]:
        """Return the old and new dates of transactions changed by these batches. None is the null-date partition."""
        return {
            day for batch_id in batch_ids for day in self._changes_by_date(batch_id)
        }

    def catch_up(self) -> None:
        """Apply the store's pending batches to the partitioned table."""
        for batch_id in self.store.batches[len(self._dated.batches) :]:
            dates = self.touched_dates([batch_id]) if self._dated.batches else ()
            df = (
                self._amended(dates, batch_id)
                if self._dated.batches
                else self._first_rows(batch_id)
            )
            self._dated.restate_arranged(
                df.withColumn(_GLOBAL_ID, global_id()), dates, batch_id
            )

    def _changes_by_date(self, batch_id: str) -> dict[date | None, int]:
        """Count a batch's insertions and retractions per date. Cached, since committed batches are immutable."""
        if batch_id not in self._counted:
            self._counted[batch_id] = self._dated.dates_of(
                self.store.signed_rows(batch_id)
            )
        return self._counted[batch_id]

    def _first_rows(self, batch_id: str) -> DataFrame:
        """Repartition and sort the first batch for writing. It has one row per transaction and no retractions."""
        df = (
            self.store.signed_rows(batch_id)
            .drop(_GLOBAL_ID, "sign")
            .withColumn(PARTITION_COLUMN, to_date(_DATE_COLUMN))
        )
        return rebalance_for_write(df, PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, *_ID_FIRST_KEY
        )

    def _amended(self, dates: Dates, batch_id: str) -> DataFrame:
        """Merge a batch into the ``dates`` partitions, using a single shuffle for both the merge and the write.

        Within a date, each transaction's rows are ordered existing, delete, insert. The last is kept unless it is a delete.
        """
        existing_op, delete_op, insert_op = map(lit, range(3))
        is_insert = col("sign") > 0
        # A delete needs only its key and timestamp.
        columns = (
            (
                name
                if name in (*KEY, _DATE_COLUMN)
                else when(is_insert, col(name)).alias(name)
            )
            for name in COLUMNS
        )
        changes = self.store.signed_rows(batch_id).select(
            *columns, when(is_insert, insert_op).otherwise(delete_op).alias("_step")
        )
        combined = (
            self._dated.read(dates)
            .withColumn("_step", existing_op)
            .unionByName(changes)
            .drop(_GLOBAL_ID)
        )

        existing_sizes = self._dated.sizes(dates)
        change_counts = self._changes_by_date(batch_id)
        bytes_per_row = estimated_bytes(changes) / max(sum(change_counts.values()), 1)
        sizes = {
            day: existing_sizes.get(day, 0) + count * bytes_per_row
            for day, count in change_counts.items()
        }
        repartitioned = repartition_by_date_and_key(
            combined.withColumn(PARTITION_COLUMN, to_date(_DATE_COLUMN)),
            _ID_FIRST_KEY,
            sizes,
        )
        next_op = lead("_step").over(
            Window.partitionBy(PARTITION_COLUMN, *_ID_FIRST_KEY, TASK_COLUMN).orderBy(
                "_step"
            )
        )
        return repartitioned.withColumn("_next", next_op).where(
            isnull("_next") & (col("_step") != delete_op)
        )
