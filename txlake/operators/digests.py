"""Order-independent row checksums. Digests count duplicates and are additive, so stored ones can be combined."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, lit, when, xxhash64

DIGEST_COLUMNS = ("rows", "digest")


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of a row's exact values.

    Each non-null value is hashed with its column name, so adding an all-null column does not change the hash.
    """
    values = {name: col(f"`{name}`") for name in sorted(columns)}
    return xxhash64(
        *(
            part
            for name, value in values.items()
            for part in (when(value.isNotNull(), name), value)
        )
    )


def compute_digests(df: DataFrame, group_key: Column) -> DataFrame:
    """Return each group's row count (``rows``) and ``digest``. Only one row per group and task is shuffled."""
    hash_sum = F.sum(row_hash(df.columns).cast("decimal(38,0)"))
    return df.groupBy(group_key).agg(count("*").alias("rows"), hash_sum.alias("digest"))


def find_mismatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    combined = left.withColumn("_side", lit(1)).unionByName(
        right.withColumn("_side", lit(-1))
    )
    return (
        combined.groupBy(left.columns)
        .agg(F.sum("_side").alias("_side"))
        .where("_side != 0")
        .drop("_side")
    )


def differing_columns(left: Column, right: Column, columns: Iterable[str]) -> Column:
    """Return the sorted names of the fields that differ between two structs, using null-safe equality."""
    return array_compact(
        array(
            *(
                when(~left[name].eqNullSafe(right[name]), name)
                for name in sorted(columns)
            )
        )
    )
