"""Gold marts refreshed incrementally from the silver table, overwriting only the dates that changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by, to_date
from pyspark.sql.types import StructType

from txlake.errors import require_equal
from txlake.functions.money import total
from txlake.plans.integration.canonical import filter_completed
from txlake.plans.marts.indicators import monthly_kpis
from txlake.sources.catalog import switch_to
from txlake.sources.dated import (
    PARTITION_COLUMN,
    DatePartitionedTable,
    Dates,
    is_in_dates,
)
from txlake.sources.parquet import Version
from txlake.workspace import Destination, run_in_parallel, materialize

KPI_MART = "kpi_mart"
PRODUCT_MART = "product_mart"


class DatePartitionedMart:
    """A mart with ``business_date`` plus the given ``columns``, in which each batch overwrites selected dates."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self._columns = StructType.fromDDL(columns).names
        self._table = DatePartitionedTable(
            spark, path, "_day", StructType.fromDDL(f"_day date, {columns}, _batch int")
        )

    @property
    def batches(self) -> list[str]:
        return self._table.batches

    def restate(
        self,
        rows: DataFrame,
        dates: Dates,
        batch_id: str,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite ``dates`` with ``rows``. If given, ``check`` validates the full resulting mart before the write."""
        rows = rows.select(
            col(PARTITION_COLUMN).alias("_day"),
            *self._columns,
            lit(len(self.batches)).alias("_batch"),
        )
        if check:
            check(
                self._table.read().where(~is_in_dates(col("_day"), dates)).union(rows)
            )
        self._table.restate(rows, dates, batch_id)

    def register(self, name: str, mark_touched: bool = False) -> DataFrame:
        """Publish the mart. With ``mark_touched``, ``date_touched`` flags the dates overwritten by the last refresh."""
        last_batch_index = len(self.batches) - 1
        flag_exprs = (
            [f"_batch > 0 AND _batch = {last_batch_index} AS date_touched"]
            if mark_touched
            else []
        )
        return self._table.register(
            name, [PARTITION_COLUMN, *self._columns, *flag_exprs]
        )


def daily_products(transactions: DataFrame) -> DataFrame:
    """Compute transaction count, distinct customers and total amount by day and canonical product."""
    return transactions.groupBy(
        to_date("transaction_date").alias(PARTITION_COLUMN), "product_id"
    ).agg(
        F.count("*").alias("transactions"),
        count_distinct("global_customer_id").alias("customers"),
        total("amount").alias("total_amount"),
    )


def write_kpis(silver_df: DataFrame, destination: Destination) -> Version:
    """Write a new version of the KPI mart. Scans all dates because the grand total counts distinct customers."""
    return Version.write(
        monthly_kpis(filter_completed(silver_df)), destination.path(KPI_MART)
    )


class GoldMarts:
    """Manages the product and KPI marts in a destination."""

    def __init__(self, spark: SparkSession, destination: Destination):
        self._spark, self._into = spark, destination
        columns = "product_id string, transactions bigint, customers bigint, total_amount decimal(38,2)"
        self._products = DatePartitionedMart(
            spark, destination.path(PRODUCT_MART), columns
        )

    @property
    def batches(self) -> list[str]:
        return self._products.batches

    def refresh(
        self, silver_table: str, affected_dates: Dates, batch_id: str
    ) -> DataFrame:
        """Build both marts using only the published silver table, publish them, and return the product mart.

        The first batch builds all dates; later batches rebuild only ``affected_dates``. Idempotent per ``batch_id``.
        Nothing is published unless the product mart's count and total reconcile with the completed rows in silver.
        """
        if batch_id not in self.batches:
            silver_df = self._spark.table(silver_table)
            date_col = (
                col(PARTITION_COLUMN)
                if PARTITION_COLUMN in silver_df.columns
                else to_date("transaction_date")
            )
            recomputed_df = daily_products(
                filter_completed(
                    silver_df.where(is_in_dates(date_col, affected_dates))
                    if self.batches
                    else silver_df
                )
            )
            tasks = (lambda: write_kpis(silver_df, self._into)), (
                lambda: materialize(recomputed_df, PRODUCT_MART)
            )
            kpi_version, products_df = run_in_parallel(self._spark, *tasks)

            def reconcile_and_accept(mart_df: DataFrame) -> None:
                grand_total = kpi_version.rows.agg(
                    F.max("transactions"), max_by("total_amount", "transactions")
                ).first()
                actual = mart_df.agg(
                    F.sum("transactions"), total("total_amount")
                ).first()
                expected, actual = (
                    (count or 0, amount) for count, amount in (grand_total, actual)
                )
                require_equal("Count and total of the product mart", expected, actual)
                kpi_version.accept()

            self._products.restate(
                products_df, affected_dates, batch_id, reconcile_and_accept
            )
        switch_to(
            Version.current(self._spark, self._into.path(KPI_MART)),
            self._into.table(KPI_MART),
        )
        return self._products.register(
            self._into.table(PRODUCT_MART), mark_touched=True
        )
