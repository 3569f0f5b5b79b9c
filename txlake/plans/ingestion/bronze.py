"""Bronze layer: raw rows with typed columns, standardized column names and lineage metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, to_date

from txlake.functions.dates import offset_text_to_utc
from txlake.functions.text import clean_text
from txlake.sources.extracts import batch_id
from txlake.sources.parquet import write_partitioned
from txlake.sources.text_formats import rename_columns, snake_case


def with_lineage(df: DataFrame, source_system: str, ingested_at: Column) -> DataFrame:
    """Add ``source_system``, ``ingestion_date`` and ``batch_id``. None of them depends on wall-clock time."""
    return df.withColumns(
        {
            "source_system": lit(source_system),
            "ingestion_date": to_date(ingested_at),
            "batch_id": batch_id(source_system, ingested_at),
        }
    )


def standardize_f3(extracts: DataFrame) -> DataFrame:
    """Trim F3's string columns and convert timestamps to UTC. Unparseable timestamps become null and are flagged."""
    renamed_df = rename_columns(extracts, snake_case)
    trimmed_columns = {
        c: clean_text(c)
        for c in (
            "product_id",
            "product_type",
            "currency",
            "transaction_status",
            "channel",
        )
    }
    utc_time = offset_text_to_utc("transaction_date")
    conversion_failed = isnotnull("transaction_date") & utc_time.isNull()
    typed_df = renamed_df.withColumns(
        {
            **trimmed_columns,
            "transaction_date": utc_time,
            "conversion_failed": conversion_failed,
        }
    )
    return with_lineage(
        typed_df.withColumnRenamed("transaction_status", "status"),
        "F3",
        col("extracted_at"),
    )


def load_f3(extracts: DataFrame, path: str) -> DataFrame:
    """Write the extracts to the bronze table, partitioned by batch so that a reload overwrites only that partition."""
    return write_partitioned(standardize_f3(extracts), path, "batch_id")
