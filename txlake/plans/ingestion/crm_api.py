"""Ingestion and schema drift detection for the CRM's paginated API responses.

Response bodies are parsed as variants rather than with a fixed schema, which preserves each value's JSON type and
exposes undeclared fields.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    map_concat,
    map_from_arrays,
    map_keys,
    posexplode_outer,
    regexp_extract,
    schema_of_variant,
    size,
    to_json,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from txlake.sources.alerts import write_alerts
from txlake.sources.parquet import replace_folder
from txlake.workspace import session_setting

# The CRM's documented customer schema: field name to JSON type.
EXPECTED_FIELDS = {
    "customer_id": "number",
    "name": "string",
    "birth_date": "string",
    "gender": "string",
    "customer_segment": "string",
    "email": "string",
    "phone": "string",
    "address": "string",
    "customer_status": "string",
    "created_at": "string",
    "updated_at": "string",
}
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_END_OF_BODY = "end of body"


def _explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode each page's ``data`` array. An empty or invalid page yields one row, with ``problem`` set if invalid."""
    # The parser stops after the first value, so wrap the body in an array with a sentinel to detect trailing content.
    parsed_df = pages.withColumn(
        "json", try_parse_json(concat(lit("["), "body", lit(f',"{_END_OF_BODY}"]')))
    )
    is_complete = (try_variant_get("json", "$[1]", "string") == _END_OF_BODY) & isnull(
        _variant_field(col("json"), "[2]")
    )
    extracted_df = parsed_df.withColumns(
        {
            "whole": is_complete,
            "data": try_variant_get("json", "$[0].data", "array<variant>"),
        }
    )
    page_error = (
        when(isnull("http_status"), "no answer")
        .when(col("http_status") != 200, concat(lit("HTTP status "), "http_status"))
        .when(~coalesce("whole", lit(False)), "body is not one complete JSON value")
        .when(isnull("data"), "body has no data array")
    )
    return extracted_df.withColumn("problem", page_error).select(
        "page_id",
        "fetched_at",
        "problem",
        posexplode_outer(when(isnull("problem"), col("data"))).alias("index", "record"),
    )


def _variant_field(value: Column, path: str) -> Column:
    return try_variant_get(value, f"${path}", "variant")


def _json_type(value: Column) -> Column:
    variant_type = regexp_extract(
        coalesce(schema_of_variant(value), lit("VOID")), "^[A-Z]+", 0
    )
    return (
        when(variant_type == "VOID", "null")
        .when(
            variant_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"),
            lower(variant_type),
        )
        .otherwise("number")
    )


def _first_string_field(*paths: str) -> Column:
    """Return the first string value found at the given paths in the record."""
    values = (_variant_field(col("record"), f".{path}") for path in paths)
    return coalesce(
        *(when(schema_of_variant(v) == "STRING", v.cast("string")) for v in values)
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _customer_fields() -> dict[str, Column]:
    """Return the extraction expression for each customer field, trying its known JSON paths from oldest to newest."""
    raw_id = _variant_field(col("record"), ".customer_id")
    numeric_id = when(schema_of_variant(raw_id) == "BIGINT", raw_id.try_cast("bigint"))
    return {
        "customer_id": coalesce(
            numeric_id,
            _cast_if_matches(_first_string_field("customer_id"), r"\d+", "bigint"),
        ),
        "name": _first_string_field("name"),
        "birth_date": _cast_if_matches(
            _first_string_field("birth_date"), _DATE_PATTERN, "date"
        ),
        "customer_segment": _first_string_field("customer_segment", "segment"),
        "email": _first_string_field("email", "contact.email"),
        "phone": _first_string_field("phone", "contact.phone"),
        "customer_status": _first_string_field("customer_status"),
        "updated_at": _cast_if_matches(
            _first_string_field("updated_at"),
            rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d",
            "timestamp_ntz",
        ),
    }


@dataclass(frozen=True)
class IngestedPages:
    records: DataFrame
    unusable_records: DataFrame
    unusable_pages: DataFrame


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which a duplicate JSON key doesn't fail the whole page. The last value wins."""
    return session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def parse_pages(pages: DataFrame, *extra_string_fields: str) -> DataFrame:
    """Return one row per record, or per page with no records, with its ``outcome`` and any rejection ``reason``.

    ``extra_string_fields`` lists additional fields to extract. Build and execute the DataFrame inside
    ``allow_duplicate_json_keys``.
    """
    fields = _customer_fields() | {
        name: _first_string_field(name) for name in extra_string_fields
    }
    typed_df = _explode_page_records(pages).withColumns(
        {"record_number": col("index") + 1, **fields}
    )
    is_missing_id = isnotnull("index") & isnull("customer_id")
    outcome = (
        when(isnotnull("problem"), "unusable_page")
        .when(is_missing_id, "unusable_record")
        .when(isnull("index"), "empty_page")
        .otherwise("record")
    )
    return typed_df.select(
        "page_id",
        "fetched_at",
        "record_number",
        *fields,
        when(is_missing_id, "no usable customer_id")
        .otherwise(col("problem"))
        .alias("reason"),
        when(is_missing_id, to_json("record")).alias("record_json"),
        outcome.alias("outcome"),
    )


def ingest(pages: DataFrame, path: str) -> IngestedPages:
    """Flatten the pages into typed customer records, quarantining invalid records and pages in separate partitions.

    All three outputs are written in a single pass, so each body is parsed only once.
    """
    with allow_duplicate_json_keys(pages.sparkSession):
        stored_df = replace_folder(parse_pages(pages), path, partitioned_by="outcome")

    def read_partition(outcome: str, *columns: str) -> DataFrame:
        return stored_df.where(col("outcome") == outcome).select("page_id", *columns)

    return IngestedPages(
        records=read_partition("record", "record_number", *_customer_fields()),
        unusable_records=read_partition(
            "unusable_record", "record_number", "reason", "record_json"
        ),
        unusable_pages=read_partition("unusable_page", "reason"),
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Return each observed field and JSON type, when it was first and last seen, and any drift from the expected schema."""
    records = _explode_page_records(pages).select(
        "fetched_at", col("record").try_cast("map<string,variant>").alias("fields")
    )
    present_types = transform_values("fields", lambda _, value: _json_type(value))
    missing_fields = array_except(lit(list(EXPECTED_FIELDS)), map_keys("fields"))
    absent_types = map_from_arrays(
        missing_fields, array_repeat(lit("absent"), size(missing_fields))
    )
    field_stats = (
        records.select(
            "fetched_at",
            explode(map_concat(present_types, absent_types)).alias(
                "field_name", "json_type"
            ),
        )
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    expected_types = create_map(
        *(lit(item) for field in EXPECTED_FIELDS.items() for item in field)
    )
    expected_type = try_element_at(expected_types, "field_name")
    actual_type = col("json_type")
    finding = (
        when(expected_type.isNull(), "added")
        .when(actual_type == "absent", "missing")
        .when((actual_type == "null") | (actual_type == expected_type), "expected")
        .otherwise("retyped")
    )
    return field_stats.withColumn("finding", finding)


def log_schema_changes(pages: DataFrame, log_path: str, alerts_path: str) -> DataFrame:
    """Write the output of ``profile_fields``, and alert on breaking schema changes: missing and retyped fields."""
    with allow_duplicate_json_keys(pages.sparkSession):
        findings = replace_folder(profile_fields(pages), log_path)
    first_seen = col("first_seen").cast("string")
    message = format_string(
        "Field %s is %s (%s) since %s", "field_name", "finding", "json_type", first_seen
    )
    breaking_changes = findings.where(col("finding").isin("missing", "retyped"))
    write_alerts(
        breaking_changes, alerts_path, "crm_schema_changes", "schema_change", message
    )
    return findings
