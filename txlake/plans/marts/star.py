"""Star schema: a transaction fact table with customer, product and date dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    lit,
    month,
    to_date,
    weekday,
    xxhash64,
    year,
)

from txlake.errors import require_equal
from txlake.functions.dates import month_start
from txlake.functions.money import total
from txlake.operators.skew import lookup_join
from txlake.sources.catalog import switch_to
from txlake.sources.parquet import Version
from txlake.workspace import Destination, run_in_parallel, materialize

# Surrogate keys for the unknown dimension members. No ID or hash in use equals the minimum 64-bit integer.
UNKNOWN_KEY = -(2**63)
UNKNOWN_DATE_KEY = -1
_DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_date": "date_key",
}


def _date_key(day: Column) -> Column:
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def _add_unknown_member(
    dimension: DataFrame, key_col: str, unknown_key: int
) -> DataFrame:
    unknown_member = dimension.sparkSession.range(1, numPartitions=1).select(
        lit(unknown_key).alias(key_col)
    )
    return dimension.unionByName(unknown_member, allowMissingColumns=True)


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimensions by name. Surrogate keys derive from natural keys, so are stable across runs."""

    fact: DataFrame
    dimensions: dict[str, DataFrame]

    @classmethod
    def build(
        cls, silver: DataFrame, customers: DataFrame, products: DataFrame
    ) -> StarSchema:
        """Build the fact and dimension tables.

        ``customers`` must have one row per ``customer_id``, and ``products`` must list every canonical ``product_id``.
        """
        day = to_date("transaction_date")
        dim_customer = customers.select(col("customer_id").alias("customer_key"), "*")
        dim_product = products.select(
            xxhash64("product_id").alias("product_key"), "product_id"
        ).distinct()
        dim_date = (
            silver.select(day.alias("date"))
            .dropna()
            .distinct()
            .select(
                _date_key(col("date")).alias("date_key"),
                "date",
                month_start("date").alias("month_start"),
                year("date").alias("year"),
                (weekday("date") + 1).alias("iso_weekday"),
            )
        )
        customer_keys = dim_customer.select(
            col("customer_id").alias("global_customer_id"), "customer_key"
        )
        keyed_df = lookup_join(
            lookup_join(silver, customer_keys, ["global_customer_id"]),
            dim_product,
            ["product_id"],
        )
        fact = keyed_df.select(
            "source_system",
            "source_transaction_id",
            coalesce("customer_key", lit(UNKNOWN_KEY)).alias("customer_key"),
            coalesce("product_key", lit(UNKNOWN_KEY)).alias("product_key"),
            coalesce(_date_key(day), lit(UNKNOWN_DATE_KEY)).alias("date_key"),
            "transaction_date",
            "status",
            "channel",
            "currency",
            "amount",
        )
        dimensions = {
            "dim_customer": _add_unknown_member(
                dim_customer, "customer_key", UNKNOWN_KEY
            ),
            "dim_product": _add_unknown_member(dim_product, "product_key", UNKNOWN_KEY),
            "dim_date": _add_unknown_member(dim_date, "date_key", UNKNOWN_DATE_KEY),
        }
        return cls(fact, dimensions)

    def joined(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        df = self.fact
        for name, key in _DIMENSION_KEYS.items():
            df = lookup_join(df, self.dimensions[name], [key], "inner", hot=self.fact)
        return df

    def check(self, silver: DataFrame) -> None:
        """Raise on duplicate dimension keys, orphaned fact keys, or a count or total that differs from ``silver``."""

        def find_invalid_keys(name: str, key: str) -> DataFrame:
            members = self.dimensions[name].select(
                col(key).cast("long").alias("key"), lit(1).alias("members")
            )
            key_counts = (
                members.union(self.fact.select(key, lit(0)))
                .groupBy("key")
                .agg(F.sum("members").alias("members"))
            )
            return key_counts.where(col("members") != 1)

        def compute_control_totals(df: DataFrame) -> tuple:
            return tuple(df.agg(count("*"), total("amount")).first())

        invalid_keys = reduce(
            DataFrame.union,
            (find_invalid_keys(name, key) for name, key in _DIMENSION_KEYS.items()),
        )
        invalid_key_count, expected, actual = run_in_parallel(
            silver.sparkSession,
            invalid_keys.count,
            partial(compute_control_totals, silver),
            partial(compute_control_totals, self.fact),
        )
        require_equal("Keys with no dimension member or several", 0, invalid_key_count)
        require_equal("Count and total of the fact", expected, actual)


def publish_star_schema(
    silver: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    destination: Destination,
) -> StarSchema:
    """Write the four tables, validate them, and only then publish them to the catalog (write-audit-publish)."""
    spark = silver.sparkSession
    silver = materialize(silver, "silver")
    star = StarSchema.build(silver, customers, products)
    tables = {"fact_transaction": star.fact, **star.dimensions}
    versions = run_in_parallel(
        spark,
        *(
            partial(Version.write, df, destination.path(name))
            for name, df in tables.items()
        ),
    )

    def to_star_schema(fact: DataFrame, *dimensions: DataFrame) -> StarSchema:
        return StarSchema(fact, dict(zip(star.dimensions, dimensions)))

    to_star_schema(*(version.rows for version in versions)).check(silver)
    # Publish the fact table last so it never references dimension members that aren't visible yet.
    for name, version in reversed([*zip(tables, versions)]):
        switch_to(version, destination.table(name))
    return to_star_schema(*(version.rows for version in versions))
