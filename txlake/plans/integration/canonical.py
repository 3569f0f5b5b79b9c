"""Canonical transaction model: one row per source transaction, with global codes, UTC times and home currency."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    nvl2,
    to_date,
    when,
)

from txlake.errors import require_equal
from txlake.functions.dates import (
    offset_text_to_utc,
    classify_local_time,
    local_time_to_utc,
)
from txlake.functions.money import total
from txlake.functions.text import normalize_code
from txlake.operators.dedup import latest_per_key
from txlake.plans.integration.codes import CODE_TABLES, SOURCE_CODE_COLUMNS, Mappings
from txlake.plans.integration.currency import to_home_currency, with_rates
from txlake.sources.tables import Sources
from txlake.workspace import materialize

# F2 stores timestamps as local time in this time zone.
F2_TIME_ZONE = "America/Mexico_City"
KEY = ("source_system", "source_transaction_id")
SCHEMA = (
    "global_transaction_id string, source_transaction_id bigint, global_customer_id bigint, "
    "source_customer_id bigint, product_id string, source_product_id string, source_system string, "
    "transaction_date timestamp_ntz, amount decimal(18,2), currency string, status string, channel string"
)
COLUMNS = tuple(field.split()[0] for field in SCHEMA.split(", "))
# Columns derived from the mapping tables and exchange rates.
DERIVED_COLUMNS = ("global_customer_id", "product_id", "status", "channel", "amount")
REFERENCE_TABLES = ("fx_rates", *(spec.name for spec in CODE_TABLES.values()))
SOURCE_TABLES = ("f2_transactions", "f3_transactions", *REFERENCE_TABLES)


def align_schema(
    df: DataFrame, source_system: str, utc_time: Column, *extra_columns: Column | str
) -> DataFrame:
    """Rename and cast a source's columns to the schema shared by both sources, leaving its codes unmapped."""
    return df.select(
        lit(source_system).alias("source_system"),
        col("transaction_id").alias("source_transaction_id"),
        *(
            col(source_name).alias(aligned_name)
            for source_name, aligned_name in SOURCE_CODE_COLUMNS.items()
        ),
        col("amount").cast("decimal(20,4)").alias("source_amount"),
        normalize_code("currency").alias("currency"),
        utc_time.alias("transaction_date"),
        "updated_at",
        *extra_columns,
    )


def f2_utc_time() -> Column:
    return local_time_to_utc(col("transaction_date"), F2_TIME_ZONE)


def global_id() -> Column:
    return concat_ws(":", *KEY)


def conform(
    aligned: DataFrame, mappings: Mappings, rates: DataFrame, all_versions: DataFrame
) -> DataFrame:
    """Add the canonical columns to schema-aligned rows. Only the customer lookup may need a shuffle.

    ``all_versions`` holds the rows before deduplication, where skewed customer keys are cheaper to detect.
    """
    enriched = with_rates(
        mappings.translate(aligned, all_versions), rates, to_date("transaction_date")
    )
    new_columns = {
        "global_transaction_id": global_id(),
        "amount": to_home_currency("source_amount", 18),
    }
    return enriched.withColumns(new_columns).drop("rate", "rate_date")


@dataclass(frozen=True)
class Transactions:
    """The two transaction sources. F2 has one row per transaction; F3 has one row per version."""

    f2: DataFrame
    f3: DataFrame

    @classmethod
    def read(cls, sources: Sources) -> Transactions:
        return cls(sources.read("f2_transactions"), sources.read("f3_transactions"))

    def all_versions(self) -> DataFrame:
        """Return all rows from both sources in the aligned schema, without deduplication."""
        return align_schema(self.f2, "F2", f2_utc_time()).unionByName(
            self._f3_versions()
        )

    def current(self, *columns: str) -> DataFrame:
        """Return each transaction's latest version in the aligned schema. Pass ``columns`` to shuffle less data."""
        f2 = align_schema(self.f2, "F2", f2_utc_time())
        f3 = self._f3_versions()
        if columns:
            required_columns = list(dict.fromkeys([*KEY, "updated_at", *columns]))
            f2 = f2.select(required_columns)
            f3 = f3.select(required_columns)
        return f2.unionByName(latest_per_key(f3, KEY, ["updated_at"]))

    def utc_times(self) -> DataFrame:
        """Return each transaction's UTC time and a quality flag: ok, missing, unreadable, ambiguous or skipped."""
        raw_ts = col("transaction_date")
        is_missing = isnull("transaction_date")
        f3 = latest_per_key(
            self.f3.select("transaction_id", raw_ts, "updated_at"),
            ["transaction_id"],
            ["updated_at"],
        )
        f3_time = offset_text_to_utc(raw_ts)

        def select_times(
            df: DataFrame, source_system: str, utc_time: Column, quality: Column
        ) -> DataFrame:
            return df.select(
                lit(source_system).alias("source_system"),
                "transaction_id",
                utc_time.alias("utc_time"),
                when(is_missing, "missing").otherwise(quality).alias("time_quality"),
            )

        return select_times(
            self.f2, "F2", f2_utc_time(), classify_local_time(raw_ts, F2_TIME_ZONE)
        ).unionByName(
            select_times(f3, "F3", f3_time, nvl2(f3_time, lit("ok"), lit("unreadable")))
        )

    def check_each_once(self, silver_df: DataFrame) -> None:
        """Raise unless ``silver_df`` contains every source transaction exactly once and no other rows."""
        keys = (
            self.all_versions()
            .select(*KEY, lit(False).alias("kept"))
            .union(silver_df.select(*KEY, lit(True)))
        )
        is_valid = (count_if("kept") == 1) & (count("*") > 1)
        invalid_count = (
            keys.groupBy(*KEY).agg(is_valid.alias("right")).where(~col("right")).count()
        )
        require_equal("Transactions lost, multiplied or invented", 0, invalid_count)

    def reconcile(self, conformed: DataFrame) -> DataFrame:
        """Compare row counts and amounts per source and currency, before and after integration.

        Raises unless each source's conformed row count equals its number of distinct transaction IDs.
        """
        group_keys = ["source_system", "currency"]
        source_stats = (
            self.all_versions().groupBy(group_keys).agg(count("*").alias("source_rows"))
        )
        silver_stats = conformed.groupBy(group_keys).agg(
            count("*").alias("silver_rows"),
            total("source_amount", scale=4).alias("source_amount"),
            total("amount").alias("silver_amount"),
            count_if(isnotnull("source_amount") & isnull("amount")).alias(
                "unconverted_rows"
            ),
            count_if(isnull("global_customer_id")).alias("unmapped_customer_rows"),
        )

        def sum_or_zero(column: str) -> Column:
            return coalesce(F.sum(column), lit(0))

        report = (
            source_stats.unionByName(silver_stats, allowMissingColumns=True)
            .groupBy(group_keys)
            .agg(
                sum_or_zero("source_rows").alias("source_rows"),
                sum_or_zero("silver_rows").alias("silver_rows"),
                (sum_or_zero("source_rows") - sum_or_zero("silver_rows")).alias(
                    "dropped_rows"
                ),
                F.sum("source_amount").alias("source_amount"),
                F.sum("silver_amount").alias("silver_amount"),
                sum_or_zero("unconverted_rows").alias("unconverted_rows"),
                sum_or_zero("unmapped_customer_rows").alias("unmapped_customer_rows"),
            )
        )
        report = materialize(report, "reconciliation")
        expected_counts = (
            self.all_versions()
            .groupBy("source_system")
            .agg(count_distinct("source_transaction_id"))
        )
        actual_counts = report.groupBy("source_system").agg(F.sum("silver_rows"))
        require_equal(
            "Silver rows per source",
            dict(expected_counts.collect()),
            dict(actual_counts.collect()),
        )
        return report

    def _f3_versions(self) -> DataFrame:
        return align_schema(self.f3, "F3", offset_text_to_utc("transaction_date"))


def conformed_transactions(sources: Sources) -> DataFrame:
    """Return the latest transactions from both sources, with their source codes and canonical values."""
    transactions = Transactions.read(sources)
    rates = sources.read("fx_rates")
    return conform(
        transactions.current(),
        Mappings.read(sources),
        rates,
        transactions.all_versions(),
    )


def silver(sources: Sources, table: str | None = None) -> DataFrame:
    """Return the twelve-column canonical model, read from ``table`` if given or else computed from the sources.

    When computed from the sources, lookup joins that a query doesn't use are pruned from the plan.
    """
    return (
        sources.spark.table(table) if table else conformed_transactions(sources)
    ).select(*COLUMNS)


def filter_completed(transactions: DataFrame) -> DataFrame:
    """Keep only completed canonical transactions, which are the ones included in metrics."""
    return transactions.where(col("status") == "completed")
