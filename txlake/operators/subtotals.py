"""Rollup aggregations with subtotals and a grand total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, grouping_id, lit


def with_subtotals(
    rows: DataFrame, keys: Sequence[str], count: str, **metrics: Column
) -> DataFrame:
    """Sum the ``count`` column and compute ``metrics``, grouped by ``keys`` and by every shorter prefix of them.

    ``rollup_level`` is the number of keys rolled up in a row, which distinguishes a subtotal from a null key. Unlike
    plain ``rollup``, this returns a grand total row even for empty input.
    """
    placeholder_row = rows.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias(count)
    )
    rolled_up = (
        rows.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            bit_count(grouping_id()).alias("rollup_level"),
            F.sum(count).alias(count),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    is_nonempty_or_grand_total = (col(count) > 0) | (col("rollup_level") == len(keys))
    return rolled_up.where(is_nonempty_or_grand_total).select(
        "rollup_level", *keys, count, *metrics
    )
