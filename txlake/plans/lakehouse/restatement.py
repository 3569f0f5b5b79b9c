"""Restatement of the silver table and its downstream KPIs after corrected or late-arriving mappings or rates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, min_by, struct

from txlake.operators.digests import differing_columns
from txlake.operators.sieve import BloomFilter
from txlake.plans.integration.canonical import DERIVED_COLUMNS, KEY
from txlake.plans.integration.lineage import ReferenceData
from txlake.plans.integration.store import SILVER_TABLE, SilverTable
from txlake.plans.marts.gold import KPI_MART, write_kpis
from txlake.sources.batches import BatchTable
from txlake.sources.catalog import switch_to
from txlake.sources.parquet import Version
from txlake.workspace import Destination

_RESTATEMENT_PREFIX = "restatement-"


class Restatements:
    """Restates a destination's silver table and keeps an audit trail of the changes."""

    def __init__(self, spark: SparkSession, destination: Destination):
        self._spark, self._into = spark, destination
        self.silver = SilverTable(spark, destination.path("silver"))
        self._audit = BatchTable(spark, destination.path("silver/restatements"))

    def audit_trail(self) -> DataFrame:
        """Return each restated transaction's key, ``before`` and ``after`` values, and ``restatement`` number."""
        return self._audit.read()

    def restate(self, reference_data: ReferenceData) -> DataFrame:
        """Reprocess stored transactions affected by ``reference_data`` changes and return the published silver table.

        Source transactions are not read. Silver and the KPI mart are both written before either is published.
        """
        store = self.silver.store
        kpi_path = self._into.path(KPI_MART)
        if store.outdated_by(reference_data):
            store.load(
                None, reference_data, f"{_RESTATEMENT_PREFIX}{len(store.batches)}"
            )
        self.silver.catch_up()
        # The audit trail is written last, so a batch missing from it may not be reflected in the KPIs yet.
        if pending_batches := store.batches_after(self._audit.batches):
            write_kpis(self.silver.read(), self._into).accept()
            self._audit.append(
                reduce(DataFrame.union, map(self._restated_in, pending_batches)),
                pending_batches[-1],
            )
        switch_to(Version.current(self._spark, kpi_path), self._into.table(KPI_MART))
        return self.silver.register(self._into.table(SILVER_TABLE))

    def with_first_values(self, silver_df: DataFrame) -> DataFrame:
        """Return silver's derived values with ``previous_amount`` (before any restatement) and ``changed_columns``."""
        audit_df = self.audit_trail()
        originals_df = audit_df.groupBy(*KEY).agg(
            min_by("before", "restatement").alias("first")
        )
        current_values = struct(*DERIVED_COLUMNS)
        original_values = coalesce("first", current_values)
        changed_columns = differing_columns(
            original_values, current_values, DERIVED_COLUMNS
        ).alias("changed_columns")
        bloom_filter = BloomFilter.of(audit_df.select(*KEY))
        result_df = bloom_filter.passed(silver_df).join(originals_df, list(KEY), "left")
        result_df = result_df.unionByName(
            bloom_filter.stopped(silver_df), allowMissingColumns=True
        )
        return result_df.select(
            *KEY,
            *DERIVED_COLUMNS,
            original_values["amount"].alias("previous_amount"),
            changed_columns,
        )

    def _restated_in(self, batch: str) -> DataFrame:
        store = self.silver.store
        before_after_columns = (
            struct(*(f"{side}.{name}" for name in DERIVED_COLUMNS)).alias(side)
            for side in ("before", "after")
        )
        changes_df = store.changes(batch).where(
            lit(batch.startswith(_RESTATEMENT_PREFIX))
        )
        return changes_df.select(
            lit(store.batches.index(batch)).alias("restatement"),
            *KEY,
            *before_after_columns,
        )
