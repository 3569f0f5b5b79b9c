"""Corpus table schemas and shared helpers that operators use to read documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Sentinel for a null doc_id in joins and arrays, so that those rows are processed like any other.
NULL_DOC_ID = -(1 << 63)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{folder.rstrip('/')}/{name}.parquet"
    )


def document_key(id_col: str = "doc_id") -> Column:
    return coalesce(col(id_col).cast("long"), lit(NULL_DOC_ID))


def text_bytes(text_col: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text_col, lit("")).cast("binary")


def select_content_bytes(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the text bytes as ``content``, both non-null."""
    return documents.select(
        document_key().alias("doc_id"), text_bytes().alias("content")
    )


def total_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Select the join key as ``doc_id`` and nest all columns in ``row`` to avoid clashes with intermediate columns."""
    return documents.select(document_key().alias("doc_id"), struct("*").alias("row"))


def unwrap_rows(
    wrapped_df: DataFrame, output_columns: Mapping[str, Column]
) -> DataFrame:
    """Flatten the ``row`` struct. ``output_columns`` replace columns of the same name and are otherwise appended."""
    names = wrapped_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name: value.alias(name) for name, value in output_columns.items()}
    return wrapped_df.select(*columns.values())
