"""Map source customer, product, status and channel codes to canonical values, and validate the mapping tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from txlake.functions.text import normalize_code
from txlake.operators.skew import lookup_join
from txlake.sources.tables import Sources


@dataclass(frozen=True)
class CodeTable:
    """Mapping table spec: its ``source`` and ``target`` columns, and the ``result`` column added to transactions."""

    name: str
    source: str
    target: str
    result: str
    is_text: bool = True

    def code(self) -> Column:
        """Return the source code as a join key, normalized if it is text."""
        return normalize_code(self.source) if self.is_text else col(self.source)


CODE_TABLES = {
    "customer": CodeTable(
        "dim_customer_cross_reference",
        "source_customer_id",
        "customer_id",
        "global_customer_id",
        is_text=False,
    ),
    "product": CodeTable(
        "dim_product_cross_reference", "source_product_id", "product_id", "product_id"
    ),
    "status": CodeTable("dim_status_catalog", "source_status", "status", "status"),
    "channel": CodeTable("dim_channel_catalog", "source_channel", "channel", "channel"),
}
# Maps the code column names used by both transaction sources to their names in the mapping tables.
SOURCE_CODE_COLUMNS = {
    "customer_id": "source_customer_id",
    "product_id": "source_product_id",
    "transaction_status": "source_status",
    "channel": "source_channel",
}
_JOIN_KEYS = ["source_system", "_code"]


def mapping_id(kind: str) -> str:
    """Return the name of the lineage column that identifies the mapping row used for ``kind``."""
    return f"{kind}_mapping_id"


@dataclass(frozen=True)
class Mappings:
    """The raw mapping tables, keyed by kind as in ``CODE_TABLES``."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def read(cls, sources: Sources, *kinds: str) -> Mappings:
        """Read the mapping tables for the given kinds, or all four by default."""
        return cls(
            {
                kind: sources.read(CODE_TABLES[kind].name)
                for kind in kinds or CODE_TABLES
            }
        )

    def in_force(self, kind: str) -> DataFrame:
        """Return the latest mapping per ``source_system`` and ``_code``, so joins can't fan out and inflate amounts."""
        spec = CODE_TABLES[kind]
        grouped = self.tables[kind].groupBy("source_system", spec.code().alias("_code"))
        target = max_by(spec.target, "mapping_id").alias(spec.result)
        return grouped.agg(target, F.max("mapping_id").alias(mapping_id(kind)))

    def translate(
        self, df: DataFrame, all_versions: DataFrame | None = None
    ) -> DataFrame:
        """Add each kind's canonical value and ``mapping_id`` to rows with ``source_system`` and the source codes.

        Unmapped codes yield null. ``all_versions`` may hold the same columns before deduplication, where hot keys,
        such as a walk-in account, are cheaper to detect.
        """
        skew_sample = df if all_versions is None else all_versions
        for kind in self.tables:
            code = CODE_TABLES[kind].code()
            keyed_df = df.withColumn("_code", code)
            keyed_sample = skew_sample.withColumn("_code", code)
            df = lookup_join(
                keyed_df, self.in_force(kind), _JOIN_KEYS, hot=keyed_sample
            ).drop("_code")
        return df

    def conflicts(self) -> DataFrame:
        """Return the duplicate keys in each mapping table, with the target that takes precedence."""

        def select_mappings(kind: str) -> DataFrame:
            spec = CODE_TABLES[kind]
            return self.tables[kind].select(
                lit(spec.name).alias("mapping_table"),
                "source_system",
                spec.code().cast("string").alias("source_value"),
                col(spec.target).cast("string").alias("target"),
                "mapping_id",
            )

        return (
            reduce(DataFrame.unionByName, map(select_mappings, self.tables))
            .groupBy("mapping_table", "source_system", "source_value")
            .agg(
                count("*").alias("mappings"),
                count_distinct("target").alias("distinct_targets"),
                (count_distinct("target") > 1).alias("conflicting"),
                max_by("target", "mapping_id").alias("winning_target"),
            )
            .where(col("mappings") > 1)
        )

    def unknown_statuses(self, statuses: DataFrame) -> DataFrame:
        """Count rows per ``source_system`` and raw ``source_status`` for statuses missing from the catalog."""
        counts = statuses.groupBy("source_system", "source_status").agg(
            count("*").alias("records")
        )
        totals = counts.groupBy("source_system").agg(
            F.sum("records").alias("all_records")
        )
        keyed_counts = counts.withColumn("_code", CODE_TABLES["status"].code())
        unknown = keyed_counts.join(self.in_force("status"), _JOIN_KEYS, "left_anti")
        return unknown.join(totals, "source_system").select(
            "source_system",
            "source_status",
            "records",
            (col("records") / col("all_records")).alias("share"),
        )

    def broken_references(self, transactions: DataFrame, crm: DataFrame) -> DataFrame:
        """Return orphaned customer and product references, with the transaction count for each.

        Transactions are aggregated per reference before any join, so a high-volume account can't cause skew.
        """
        usage = transactions.groupBy(
            "source_system", "source_customer_id", "source_product_id"
        ).agg(
            count("*").alias("transactions"),
            F.max("updated_at").alias("last_updated_at"),
        )

        def resolve_references(kind: str) -> DataFrame:
            return (
                usage.groupBy("source_system", CODE_TABLES[kind].code().alias("_code"))
                .agg(
                    F.sum("transactions").alias("transactions"),
                    F.max("last_updated_at").alias("last_updated_at"),
                )
                .dropna(subset="_code")
                .join(self.in_force(kind), _JOIN_KEYS, "left")
            )

        def build_report(df: DataFrame, problem: Column) -> DataFrame:
            value = col("_code").cast("string").alias("source_value")
            return df.select(
                "source_system",
                problem.alias("problem"),
                value,
                "transactions",
                "last_updated_at",
            )

        crm_ids = crm.select(col("customer_id").alias("global_customer_id")).distinct()
        customers = lookup_join(
            resolve_references("customer"), crm_ids, ["global_customer_id"], "left_anti"
        )
        problem = when(isnull("global_customer_id"), "customer_unmapped").otherwise(
            "customer_not_in_crm"
        )
        products = resolve_references("product").where(isnull("product_id"))
        return build_report(customers, problem).unionByName(
            build_report(products, lit("product_unmapped"))
        )


def unmapped_kinds() -> Column:
    """Return a sorted array of the kinds whose source code is non-null but unmapped. Expects translated rows."""
    unmapped = (
        when(isnotnull(spec.source) & isnull(spec.result), kind)
        for kind, spec in sorted(CODE_TABLES.items())
    )
    return array_compact(array(*unmapped))
