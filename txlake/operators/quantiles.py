"""Exact quantiles that, unlike ``percentile``, don't buffer a group's values in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, when

from txlake.operators.ordered import OrderedGroups
from txlake.operators.skew import is_small
from txlake.workspace import materialize


def exact_quartiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quartiles: Mapping[str, int]
) -> DataFrame:
    """Return the requested quartiles, with one row for each group that has non-null values.

    ``quartiles`` maps output column names to quartile numbers, such as ``{"median": 2}``. Each quartile is
    interpolated at position p(n-1) of the sorted non-null values. Rows are first counted per distinct value,
    and a cumulative count gives the range of positions each value covers. The result is exact for decimals.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    if not is_small(value_counts):
        # Detecting and splitting skewed groups reads the counts several times.
        value_counts = materialize(value_counts, "value-counts")
    count = col("_count")
    groups = OrderedGroups(value_counts.dropna(subset=value_col), keys, [value_col])
    ranked = groups.running_sum("_end", count).total("_size", count).rows

    quartile_cols, is_needed = [], lit(False)
    for name, quartile in quartiles.items():
        scaled_pos = (col("_size") - 1) * quartile
        lower_pos, remainder = shiftright(scaled_pos, 2), (scaled_pos % 4).cast(
            "decimal(1,0)"
        )
        is_lower, is_upper = (
            (col("_end") - count <= pos) & (pos < col("_end"))
            for pos in (lower_pos, lower_pos + 1)
        )
        lower = F.max(when(is_lower, col(value_col)))
        upper = coalesce(F.max(when(is_upper, col(value_col))), lower)
        fraction = F.max(remainder) * lit("0.25").cast("decimal(2,2)")
        quartile_cols.append((lower + (upper - lower) * fraction).alias(name))
        is_needed |= is_lower | is_upper
    return ranked.where(is_needed).groupBy(*keys).agg(*quartile_cols)
