"""Row-level cleaning of the landing feed. Defects are flagged; no rows are dropped and no values are imputed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, isnull, to_date

from txlake.functions.dates import parse_timestamp, repair_date
from txlake.functions.hashing import fingerprint
from txlake.functions.text import clean_name, clean_text, is_blank
from txlake.operators.dedup import count_copies, expand_copies


def clean(landing_df: DataFrame) -> DataFrame:
    """Add the normalized name, company ID and creation time, and a flag for each basic defect."""
    normalized_df = landing_df.withColumns(
        {
            "name_clean": clean_name(col("name").cast("string")),
            "company_id_clean": clean_text(col("company_id").cast("string")),
            "created_at_datetime": parse_timestamp(col("created_at").cast("string")),
        }
    )
    return normalized_df.withColumns(
        {
            "created_date": to_date("created_at_datetime"),
            "id_is_null": isnull("id"),
            "name_is_invalid": isnull("name_clean"),
            "company_id_is_invalid": isnull("company_id_clean"),
            "created_at_is_invalid": isnull("created_at_datetime"),
        }
    )


def profile_defects(landing_df: DataFrame) -> DataFrame:
    """Return one row with the total row count and a count per basic defect, in one pass without shuffling input rows."""
    return landing_df.agg(
        count("*").alias("total_records"),
        count_if(isnull("id")).alias("ids_null"),
        count_if(is_blank("name")).alias("names_blank"),
        count_if(is_blank("company_id")).alias("company_ids_blank"),
        count_if(parse_timestamp("created_at").isNull()).alias("created_at_invalid"),
    )


def with_surrogate_keys(landing_df: DataFrame) -> DataFrame:
    """Add a surrogate key built from each row's content hash and its sequence number among exact duplicates.

    The feed has no natural key. The surrogate key does not depend on row order, partitioning or other rows.
    """
    hashed_df = count_copies(landing_df).withColumn(
        "content_hash", fingerprint(landing_df.columns)
    )
    return expand_copies(hashed_df).select(
        concat_ws("-", "content_hash", "copy_number").alias("surrogate_key"),
        *landing_df.columns,
        isnull("id").alias("id_is_null"),
        "copy_number",
    )


def with_repaired_dates(landing_df: DataFrame) -> DataFrame:
    """Add the creation and payment dates, parsed from any supported format, and the format detected for each."""
    parsed_df = landing_df.withColumns(
        {"_created": repair_date("created_at"), "_paid": repair_date("paid_at")}
    )
    return parsed_df.select(
        *landing_df.columns,
        col("_created.date").alias("created_date"),
        col("_created.format").alias("created_format"),
        col("_paid.date").alias("paid_date"),
        col("_paid.format").alias("paid_format"),
    )
