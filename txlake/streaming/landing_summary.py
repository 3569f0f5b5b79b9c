"""Incrementally maintain the daily summary from a stream of landing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from txlake.plans.landing.cleaning import clean
from txlake.plans.landing.summary import GROUP_KEYS, SORT_COLUMNS
from txlake.streaming.job import UpsertJob
from txlake.streaming.state import deduplicate_stream


class StreamingSummary(UpsertJob):
    """Aggregate landing rows into the daily summary.

    Four of the metrics are additive across micro-batches. The distinct company count is not, so companies are
    deduplicated within each group and counted only on their first occurrence.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, SORT_COLUMNS)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        dedup_keys = [*GROUP_KEYS, "company_id"]
        cleaned_df = clean(stream_df).select(
            "name_clean", "created_date", "company_id_clean", "id_is_null", lit(True)
        )
        cleaned_df = cleaned_df.toDF(*dedup_keys, "id_is_null", "is_row")
        distinct_companies_df = deduplicate_stream(
            cleaned_df.select(dedup_keys).dropna(subset="company_id"), dedup_keys
        )
        return (
            cleaned_df.unionByName(distinct_companies_df, allowMissingColumns=True)
            .groupBy(*GROUP_KEYS)
            .agg(
                count("is_row").alias("total_records"),
                count_if("id_is_null").alias("ids_nulls"),
                count_if(isnull("is_row")).alias("companies_distinct"),
                count_if(isnull("company_id")).alias("company_id_invalids"),
                count_if(col("is_row") & isnull("created_date")).alias(
                    "created_at_invalids"
                ),
            )
        )
