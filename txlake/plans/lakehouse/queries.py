"""Entry points for the daily load and for jobs that incrementally refresh individual layers."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from txlake.plans.integration.canonical import Transactions
from txlake.plans.integration.lineage import ReferenceData
from txlake.plans.integration.store import (
    SILVER_TABLE,
    SilverTable,
    TransactionStore,
    source_versions,
)
from txlake.plans.lakehouse.daily_load import FEED_TIME_COLUMNS, Lakehouse
from txlake.plans.lakehouse.restatement import Restatements
from txlake.plans.marts.gold import GoldMarts
from txlake.plans.science.feature_store import FeatureStore
from txlake.sources.extracts import (
    ExtractLedger,
    BatchLoader,
    compute_run_upper_bounds,
    parse_run_number,
)
from txlake.sources.tables import Sources
from txlake.workspace import Destination

# Default split point: changes captured before this time are loaded in one run, and the rest in another.
LAST_DAY = datetime(2023, 2, 28)


def _load_changes(
    sources: Sources, ledger_path: str, load_batch: BatchLoader, split_at: datetime
) -> None:
    ledger = ExtractLedger(sources.spark, ledger_path, "captured_at", hourly=True)
    ledger.load_in_runs(sources.read("f2_changes"), load_batch, [split_at])


def daily_lakehouse_load(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    through: datetime | None = None,
    owner: str = "data-engineering",
    runs: int = 2,
) -> DataFrame:
    """Run the daily load up to ``through`` and return the published daily operations mart.

    If ``through`` is omitted, load all available source data in ``runs`` runs.
    """
    sources = Sources(spark, data_dir)
    lakehouse = Lakehouse(spark, destination or Destination.scratch(spark), owner)
    timestamps_df = reduce(
        DataFrame.union,
        (
            sources.read(table).select(column)
            for table, column in FEED_TIME_COLUMNS.items()
        ),
    )
    marts = [
        lakehouse.run(sources, cutoff)
        for cutoff in (
            [through] if through else compute_run_upper_bounds(timestamps_df, runs)
        )
    ]
    return marts[-1]


def silver_restatement(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Restate silver and its KPIs using the current mappings and rates, and return silver annotated with the changes.

    Source transactions are read only for the initial load, when the destination has no silver data yet.
    """
    sources = Sources(spark, data_dir)
    restatements = Restatements(spark, destination or Destination.scratch(spark))
    reference_data = ReferenceData.read(sources)
    store = restatements.silver.store
    if not store.batches:
        store.initialize(Transactions.read(sources), reference_data)
    return restatements.with_first_values(restatements.restate(reference_data))


def gold_from_stored_silver(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    split_at: datetime = LAST_DAY,
) -> DataFrame:
    """Apply new F2 changes to silver, refresh the marts for the affected dates, and return the product mart.

    An empty destination is first initialized from the sources and the changes captured before ``split_at``.
    """
    sources, destination = Sources(spark, data_dir), destination or Destination.scratch(
        spark
    )
    silver = SilverTable(spark, destination.path("silver"))
    gold = GoldMarts(spark, destination)
    reference_data = ReferenceData.read(sources)

    def refresh_marts() -> DataFrame:
        silver.catch_up()
        silver.register(destination.table(SILVER_TABLE))
        affected_dates = (
            silver.touched_dates(silver.store.batches_after(gold.batches))
            if gold.batches
            else ()
        )
        return gold.refresh(
            destination.table(SILVER_TABLE), affected_dates, silver.store.batches[-1]
        )

    def load_batch(changes_df: DataFrame, batch: str) -> None:
        if silver.store.batches:
            # Publish the previous batch first so its dates are not counted as affected by this one.
            refresh_marts()
            silver.store.load(
                source_versions("f2_changes", changes_df), reference_data, batch
            )
        else:
            silver.store.initialize(
                Transactions.read(sources), reference_data, changes_df
            )

    _load_changes(
        sources, destination.path("silver/loaded_changes"), load_batch, split_at
    )
    return refresh_marts()


def feature_store_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    cutoff: date = date(2023, 3, 1),
    split_at: datetime = LAST_DAY,
) -> DataFrame:
    """Apply new F2 changes to the stored customer features and return the change log for a feature store to apply.

    Changes captured before ``split_at`` are loaded in one run, and the rest in another.
    """
    sources = Sources(spark, data_dir)
    destination = destination or Destination.scratch(spark)
    store = TransactionStore(spark, destination.path("silver"))
    features = FeatureStore(spark, destination.path("features/store"))
    reference_data = ReferenceData.read(sources)
    if not store.batches:
        store.initialize(Transactions.read(sources), reference_data)

    def load_batch(changes_df: DataFrame, batch: str) -> None:
        store.load(source_versions("f2_changes", changes_df), reference_data, batch)
        features.catch_up(store, cutoff, parse_run_number(batch))

    _load_changes(
        sources, destination.path("features/loaded_changes"), load_batch, split_at
    )
    return features.log()
