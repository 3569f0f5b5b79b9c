"""Column statistics for the data catalogue and for validating table copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from txlake.functions.text import is_blank

# 2^14 HyperLogLog registers give a standard error of about 0.8% at 8 KB per sketch.
SKETCH_PRECISION = 14


def estimate_column_stats(df: DataFrame) -> DataFrame:
    """Compute null and blank counts, max length and approximate cardinality per column, in one pass with no row shuffle."""

    def build_stats_struct(name: str, is_string: bool) -> Column:
        value = col(name)
        # Hash first, because the HLL sketch supports few input types and ignores empty strings.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION
        )
        blank_count = (
            count_if(value.isNotNull() & is_blank(value))
            if is_string
            else lit(None).cast("long")
        )
        max_length = F.max(length(value)) if is_string else lit(None).cast("int")
        return struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            blank_count.alias("blank_count"),
            max_length.alias("max_length"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    column_stats = array(
        *(
            build_stats_struct(name, data_type == "string")
            for name, data_type in df.dtypes
        )
    )
    return df.agg(column_stats.alias("columns")).select(inline("columns"))


def compute_exact_column_stats(df: DataFrame) -> DataFrame:
    """Compute exact null count, distinct count and total string length per column, pre-aggregating before the shuffle."""
    values_by_column = create_map(
        *(item for name in df.columns for item in (lit(name), col(name).cast("string")))
    )
    value_counts = (
        df.select(explode(values_by_column).alias("column_name", "value"))
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count per column so that an empty table still yields a row for each column.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    count = col("count")
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    total_length = coalesce(F.sum(length("value") * count), lit(0))
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(isnull("value"), count).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            when(col("column_name").isin(string_columns), total_length).alias(
                "total_length"
            ),
        )
    )
