"""Incrementally maintained sums that support both additions and retractions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from txlake.sources.batches import BatchTable, filter_by_keys


class IncrementalSumTable:
    """Stores the sums of all non-key columns, grouped by ``keys``. Groups whose sums all net to zero are dropped.

    Each batch appends only its own signed increments, without reading existing data. Increments are aggregated on
    read and during compaction, and are stored sorted by the first key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._increments = BatchTable(spark, path)
        self._keys = list(keys)

    @property
    def batches(self) -> list[str]:
        return self._increments.batches

    def add(self, increments_df: DataFrame, batch_name: str) -> DataFrame:
        """Append a batch idempotently and return its net increments. Decimal columns must have full precision."""
        appended_df = self._increments.append(
            self._net(increments_df).sortWithinPartitions(*self._keys), batch_name
        )
        self._increments.compact(self._keys, settle=self._net)
        return appended_df

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return all sums, or only those whose first key appears in ``keys_df``."""
        increments_df = self._increments.read()
        return self._net(
            increments_df
            if keys_df is None
            else filter_by_keys(increments_df, keys_df, self._keys[:1])
        )

    def _net(self, increments_df: DataFrame) -> DataFrame:
        measure_columns = [
            name for name in increments_df.columns if name not in self._keys
        ]
        sums_df = increments_df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in measure_columns)
        )
        return sums_df.where(
            greatest(lit(False), *(col(name) != 0 for name in measure_columns))
        )
