"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle. Most lookups
here join to an aggregate, such as the currently effective mapping, so hot keys are salted explicitly instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Session config keys and their defaults. Inputs up to SMALL_BYTES_CONF bytes fit in one task regardless of skew,
# and keys with up to HOT_ROWS_CONF rows aren't worth salting.
SMALL_BYTES_CONF = "spark.txlake.skew.smallBytes"
HOT_ROWS_CONF = "spark.txlake.skew.hotRows"
_DEFAULTS = {SMALL_BYTES_CONF: 4 << 20, HOT_ROWS_CONF: 20_000}

MAX_HOT_KEYS = 1024
SALT = "_salt"


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the size shown by ``explain("cost")``: the file size for a scan, an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that skew doesn't matter. Doesn't trigger a Spark job."""
    return estimated_bytes(df) <= _get_int_conf(df.sparkSession, SMALL_BYTES_CONF)


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot values of ``keys``, and the number of salt buckets for each."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    salts: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        return xxhash64(*self.keys).isin(list(self.hashes))

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes the rows of hot keys across tasks.

        The input partition id separates exact duplicates, and a hash of the first non-key integer column, usually
        the row id, separates rows within a partition. Unlike a random salt, both are deterministic on task retry.
        """
        integer_cols = [
            name
            for name, dtype in df.dtypes
            if dtype in ("int", "bigint") and name not in self.keys
        ]
        salt = pmod(
            spark_partition_id() + F.hash(lit(0), *integer_cols[:1]).cast("long"),
            lit(self.salts),
        )
        return df.withColumn(SALT, when(self.matches(), salt.cast("int")).otherwise(0))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate the row of each hot key once for every salt value that ``spread`` can assign."""
        max_salt = when(self.matches(), self.salts - 1).otherwise(0)
        return dimension.withColumn(SALT, explode(sequence(lit(0), max_salt)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys, including null, whose row count exceeds half the average rows per task.

    Builds a frequent-items sketch in one pass over the key columns. The rows aren't shuffled, and at most
    ``MAX_HOT_KEYS`` hashes are collected to the driver.
    """
    spark = df.sparkSession
    if is_small(df):
        return HotKeys(tuple(keys))
    num_tasks = task_count(spark)
    top_k = min(2 * num_tasks, MAX_HOT_KEYS)
    sketch = call_function("approx_top_k", xxhash64(*keys), lit(top_k), lit(8 * top_k))
    total_rows, frequent_items = (
        df.coalesce(num_tasks).agg(F.count("*"), sketch).first()
    )
    threshold = max(total_rows / top_k, _get_int_conf(spark, HOT_ROWS_CONF))
    return HotKeys(
        tuple(keys),
        tuple(item for item, count in frequent_items or () if count > threshold),
        num_tasks,
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named columns using null-safe equality. Keeps the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    hot: HotKeys | DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``dimension`` that has one row per key and matching key types.

    A small dimension is broadcast. Otherwise both sides are shuffled, with the hot keys of ``df`` salted.
    ``hot`` may supply precomputed hot keys, or a DataFrame with the same key columns that is cheaper to scan for them.
    ``how`` is inner, left, left_semi or left_anti.
    """
    return salted_lookup_join(df, dimension, keys, how, null_safe, hot)[0].drop(SALT)


def salted_lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    hot: HotKeys | DataFrame | None = None,
) -> tuple[DataFrame, list[str]]:
    """Like ``lookup_join``, but keep any salt and also return the join keys. Grouping by them reuses the shuffle."""
    join_keys = list(keys)
    if is_small(dimension):
        dimension = broadcast(dimension)
    else:
        if not isinstance(hot, HotKeys):
            hot = find_hot_keys(df if hot is None else hot, keys)
        if hot:
            df = hot.spread(df)
            dimension = hot.replicate(dimension)
            join_keys = [*keys, SALT]
    joined = (
        join_null_safe(df, dimension, join_keys, how)
        if null_safe
        else df.join(dimension, join_keys, how)
    )
    return joined, join_keys
