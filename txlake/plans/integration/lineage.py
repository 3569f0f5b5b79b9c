"""Track the lineage of canonical transactions and find those affected by reference data changes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    crc32,
    expr,
    lit,
    lower,
    stack,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from txlake.functions.dates import offset_text_to_utc
from txlake.operators.dedup import latest_per_key
from txlake.operators.skew import is_small
from txlake.plans.integration.canonical import (
    KEY,
    REFERENCE_TABLES,
    Transactions,
    align_schema,
    conform,
    f2_utc_time,
)
from txlake.plans.integration.codes import CODE_TABLES, Mappings, mapping_id
from txlake.plans.integration.currency import HOME_CURRENCY, rate_periods
from txlake.sources.batches import BatchTable, filter_by_keys
from txlake.sources.tables import Sources
from txlake.workspace import materialize

PROVENANCE_COLUMNS = (*map(mapping_id, CODE_TABLES), "rate_id")

# A reference key identifies a lookup: a source system's code in a mapping table, or a currency's rate on a date.
# ``code`` is numeric so that range filters can skip files: a customer ID, an epoch day, or the CRC32 of a text code.
_REFERENCE_KEY = ("kind", "scope", "code")
_RATE_KIND = "rate"


def _code_number(kind: str, code: Column) -> Column:
    return crc32(code) if CODE_TABLES[kind].is_text else code


@dataclass(frozen=True)
class ReferenceData:
    """The mapping tables and exchange rates used by a single run."""

    mappings: Mappings
    rates: DataFrame

    @classmethod
    def read(cls, sources: Sources) -> ReferenceData:
        sources.check(*REFERENCE_TABLES)
        return cls(Mappings.read(sources), sources.read("fx_rates"))

    @cached_property
    def revision(self) -> str:
        """A content hash that changes whenever any reference table changes."""
        tables = (self.rates, *self.mappings.tables.values())
        hashes = reduce(
            DataFrame.union,
            (table.select(xxhash64("*").alias("hash")) for table in tables),
        )
        return str(hashes.agg(F.sum(col("hash").cast("decimal(38,0)"))).first()[0])

    def conform(self, aligned: DataFrame, all_versions: DataFrame) -> DataFrame:
        return conform(aligned, self.mappings, self.rates, all_versions)

    def in_force(self) -> DataFrame:
        """Return each reference key with a hash of its active ``entry``. ``until`` is a rate's exclusive end date."""
        rates = rate_periods(self.rates).select(
            lit(_RATE_KIND),
            "_currency",
            unix_date("rate_date"),
            xxhash64("rate_id", "rate"),
            unix_date("_until"),
        )

        def hash_mappings(kind: str) -> DataFrame:
            code = _code_number(kind, col("_code"))
            row_hash = xxhash64(mapping_id(kind), CODE_TABLES[kind].result)
            return self.mappings.in_force(kind).select(
                lit(kind), "source_system", code, row_hash, lit(None)
            )

        return reduce(DataFrame.union, map(hash_mappings, CODE_TABLES), rates).toDF(
            *_REFERENCE_KEY, "entry", "until"
        )


def diff_reference_data(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that were added, updated or removed between two ``in_force`` snapshots."""
    grouped = before.union(after).groupBy(*_REFERENCE_KEY, "entry")
    return grouped.agg(count("*").alias("sides"), F.max("until").alias("until")).where(
        "sides = 1"
    )


class ReferenceIndex:
    """Inverted index from each reference key, mapped or not, to the transactions that have used it, sorted by key.

    The index is append-only. Stale entries and checksum collisions are harmless: they only cause a transaction
    to be reprocessed unnecessarily.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = BatchTable(spark, path)

    @property
    def batches(self) -> list[str]:
        return self._entries.batches

    def add(self, aligned: DataFrame, batch_id: str) -> None:
        foreign_currency = when(col("currency") != HOME_CURRENCY, col("currency"))
        refs = {
            kind: (col("source_system"), _code_number(kind, spec.code()))
            for kind, spec in CODE_TABLES.items()
        }
        refs[_RATE_KIND] = foreign_currency, unix_date(
            to_date("transaction_date")
        ).cast("long")
        stack_args = (
            column for kind, ref in refs.items() for column in (lit(kind), *ref)
        )
        entries = aligned.select(
            stack(lit(len(refs)), *stack_args).alias(*_REFERENCE_KEY), *KEY
        ).dropna()
        self._entries.append(entries.sortWithinPartitions("kind", "code"), batch_id)
        self._entries.compact(["kind", "code", KEY[1]])

    def reached_by(self, diff: DataFrame) -> Iterator[DataFrame]:
        """Yield the keys of possibly affected transactions per kind in a materialized ``diff_reference_data`` result."""
        for kind, min_code in diff.groupBy("kind").agg(F.min("code")).collect():
            predicate = (col("kind") == kind) & (col("code") >= min_code)
            entries = self._entries.read().where(predicate)
            changed_refs = diff.where(predicate)
            if kind == _RATE_KIND:
                periods = materialize(
                    changed_refs.select("scope", "code", "until").toDF(
                        "currency", "first", "until"
                    )
                )
                in_period = expr(
                    "scope = currency AND code >= first AND coalesce(code < until, true)"
                )
                affected = entries.join(
                    broadcast(periods) if is_small(periods) else periods,
                    in_period,
                    "left_semi",
                )
            else:
                affected = filter_by_keys(entries, changed_refs, ["code", "scope"])
            yield affected.select(*KEY)


def build_lineage(
    transactions: Transactions, reference_data: ReferenceData
) -> DataFrame:
    """Return each canonical transaction's source version and the IDs of the mapping rows and rate applied to it."""
    f2_defaults = lit(None).cast("timestamp_ntz").alias("extracted_at"), lit(0).alias(
        "superseded_versions"
    )
    f2 = align_schema(transactions.f2, "F2", f2_utc_time(), *f2_defaults)
    f3_versions = align_schema(
        transactions.f3, "F3", offset_text_to_utc("transaction_date"), "extracted_at"
    )
    f3 = latest_per_key(
        f3_versions,
        KEY,
        ["updated_at"],
        superseded_versions=count_distinct("updated_at") - 1,
    )
    return reference_data.conform(
        f2.unionByName(f3), transactions.all_versions()
    ).select(
        *KEY,
        concat(lower("source_system"), lit("_transactions")).alias("source_table"),
        col("updated_at").alias("source_updated_at"),
        "extracted_at",
        "superseded_versions",
        *PROVENANCE_COLUMNS,
    )
