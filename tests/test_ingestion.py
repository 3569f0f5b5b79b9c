from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    append_source_file,
    create_df,
    get_physical_plan,
    records,
    collect_tuples,
)
from txlake.functions.text import WHITESPACE
from txlake.plans.customers.queries import silver_customers
from txlake.plans.ingestion import bronze, changes, crm_api, queries
from txlake.plans.ingestion.audit import AuditLog
from txlake.plans.ingestion.batch_checks import AuditedSource, audited_sources
from txlake.plans.privacy.queries import tokenize_pii
from txlake.sources.tables import Sources


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.incremental_upsert_load, "f3_current"),
        (queries.bronze_standardize, "bronze_f3"),
        (queries.crm_api_ingest, "crm_api_records"),
        (queries.crm_schema_changes, "crm_observed_fields"),
        (queries.apply_changes, "merged_transactions"),
    ],
)
def test_matches_reference_sql(spark, odd_tables, query, statement):
    assert_matches_sql(query(spark, odd_tables), odd_tables, statement)


@pytest.mark.parametrize(
    "query", [queries.transaction_history, queries.change_feed_freshness]
)
def test_matches_reference_sql_with_skewed_transaction_key(
    spark, odd_tables, as_if_large, query
):
    assert_matches_sql(query(spark, odd_tables), odd_tables, query.__name__)


def test_change_feed_merge_is_idempotent(spark, odd_tables):
    snapshot_df, changes_df = (
        Sources(spark, odd_tables).read(name)
        for name in ("f2_transactions", "f2_changes")
    )
    merged_df = changes.merge(snapshot_df, changes_df).drop("last_change_seq")
    assert_matches_sql(
        changes.merge(merged_df, changes_df), odd_tables, "merged_transactions"
    )


def test_bronze_reload_overwrites_only_its_batch_partition(spark, into):
    def make_extract(day, *transaction_ids):
        return create_df(
            spark,
            [
                {"transaction_id": txn_id, "extracted_at": datetime(2022, 1, day)}
                for txn_id in transaction_ids
            ],
            "f3_transactions",
        )

    bronze.load_f3(make_extract(1, 1, 2).union(make_extract(2, 3)), into.folder)
    bronze_df = bronze.load_f3(
        make_extract(1, 4).withColumnRenamed("transaction_id", "Transaction ID"),
        into.folder,
    )
    assert_same_rows(
        bronze_df.select("transaction_id", "batch_id"),
        [(4, "F3-20220101000000"), (3, "F3-20220102000000")],
    )
    assert "PartitionFilters: [isnotnull(batch_id" in get_physical_plan(
        bronze_df.where("batch_id = 'F3-20220101000000'")
    )


def test_invalid_pages_and_records_are_quarantined_with_reasons(spark, into):
    responses = [
        (200, '{"data": [{"customer_id": 1}, {"name": "x"}]}'),
        (200, '{"data": ['),
        (200, "{}"),
        (429, "{}"),
        (None, None),
    ]
    pages_df = create_df(
        spark,
        [(i, datetime(2023, 1, 1), *response) for i, response in enumerate(responses)],
        "crm_api_pages",
    )
    ingested = crm_api.ingest(pages_df, into.path("records"))
    assert collect_tuples(ingested.unusable_records) == [
        (0, 2, "no usable customer_id", '{"name":"x"}')
    ]
    reasons = [
        "body is not one complete JSON value",
        "body has no data array",
        "HTTP status 429",
        "no answer",
    ]
    assert_same_rows(ingested.unusable_pages, enumerate(reasons, 1))

    crm_api.log_schema_changes(pages_df, into.path("log"), into.path("alerts"))
    assert spark.read.parquet(into.path("alerts")).count() == len(
        crm_api.EXPECTED_FIELDS
    )


def test_audit_counts_every_batch_once(spark, odd_tables, into):
    db = connect_duckdb(odd_tables)
    read_counts = Counter()
    rejected_counts = Counter()
    for extracted_at, name in db.sql(
        "SELECT extracted_at, name FROM crm_customers"
    ).fetchall():
        read_counts["F1", extracted_at] += 1
        rejected_counts["F1", extracted_at] += not (name or "").strip(WHITESPACE)
    transactions = db.sql(
        "SELECT extracted_at, customer_id, product_id, amount FROM f3_transactions"
    ).fetchall()
    for extracted_at, *required_values in transactions:
        read_counts["F3", extracted_at] += 1
        rejected_counts["F3", extracted_at] += None in required_values

    first_run = records(queries.run_audit(spark, odd_tables, into, owner="team"))
    columns = (
        "source_system",
        "extracted_at",
        "rows_read",
        "rows_processed",
        "rows_rejected",
        "status",
        "owner",
    )
    expected = [
        (
            *batch,
            count,
            count - rejected_counts[batch],
            rejected_counts[batch],
            "Success",
            "team",
        )
        for batch, count in read_counts.items()
    ]
    assert_same_rows([[row[name] for name in columns] for row in first_run], expected)
    assert (
        len({row["batch_id"] for row in first_run}) == len(first_run)
        and min(row["duration_s"] for row in first_run) >= 0
    )
    assert_same_rows(
        queries.run_audit(spark, odd_tables, into, owner="someone else"), first_run
    )


def test_audit_isolates_and_retries_failed_batch(spark, into):
    df = create_df(
        spark,
        [(datetime(2022, 1, day), day) for day in (1, 2, 2)],
        "extracted_at timestamp_ntz, v int",
    )
    audit = AuditLog(spark, into.folder, "team")
    audit.audit_extracts(
        df,
        AuditedSource(
            "S", "t", when(col("v") == 2, raise_error("bad")).otherwise(False)
        ),
    )
    assert_same_rows(
        audit.read().select("status", "rows_read", "rows_processed"),
        [("Success", 1, 1), ("Failed", 2, None)],
    )
    audit.audit_extracts(df, AuditedSource("S", "t", lit(True)))
    assert_same_rows(
        audit.read().select("status", "rows_read", "rows_processed"),
        [("Success", 1, 1), ("Success", 2, 0)],
    )


def test_audit_records_truncated_file_as_failed(spark, tmp_path, into):
    for table in ("crm_customers", "f3_transactions", "f3_transactions"):
        append_source_file(tmp_path, table, [{"extracted_at": datetime(2022, 1, 1)}])
    # Deliberately corrupt one Parquet file by truncating it.
    file = tmp_path / "f3_transactions.parquet" / "part-1.parquet"
    file.write_bytes(file.read_bytes()[:100])
    audit_df = queries.run_audit(spark, str(tmp_path), into).select(
        "batch_id", "status", "rows_read"
    )
    successful_batches = [
        (f"{system}-20220101000000", "Success", 1) for system in ("F1", "F3")
    ]
    assert_same_rows(audit_df, [*successful_batches, ("F3-unreadable", "Failed", None)])


def test_audit_fails_all_batches_in_file_at_once_on_schema_mismatch(
    spark, tmp_path, into, caplog
):
    mismatched_df = create_df(
        spark,
        [(datetime(2022, 1, day), "text") for day in range(1, 31)],
        "extracted_at timestamp_ntz, amount string",
    )
    append_source_file(tmp_path, "f3_transactions", mismatched_df.toArrow())
    audit = AuditLog(spark, into.folder, "team")
    audit.audit_extracts(
        Sources(spark, str(tmp_path)).read("f3_transactions"),
        audited_sources()["f3_transactions"],
    )
    assert collect_tuples(audit.read().groupBy("status", "rows_read").count()) == [
        ("Failed", 1, 30)
    ]
    assert caplog.text.count("part-0.parquet can't be read") == 1


def test_duplicate_json_key_does_not_drop_records(spark, into):
    body = '{"data": [{"customer_id": 1, "x": 1, "x": 2}, {"customer_id": 2}]}'
    pages_df = create_df(spark, [(1, datetime(2023, 1, 1), 200, body)], "crm_api_pages")
    assert_same_rows(
        crm_api.ingest(pages_df, into.path("records")).records.select("customer_id"),
        [(1,), (2,)],
    )
    fields_df = crm_api.log_schema_changes(
        pages_df, into.path("log"), into.path("alerts")
    )
    assert collect_tuples(
        fields_df.where("field_name = 'customer_id'").select("records")
    ) == [(2,)]


@pytest.mark.parametrize(
    ("load", "table", "key"),
    [
        (queries.incremental_upsert_load, "f3_transactions", "transaction_id"),
        (silver_customers, "crm_customers", "customer_id"),
        (tokenize_pii, "crm_customers", "customer_id"),
    ],
)
def test_late_rows_and_backdated_extracts_are_loaded_exactly_once(
    spark, tmp_path, into, load, table, key
):
    append_source_file(
        tmp_path, table, [{key: 1, "extracted_at": datetime(2022, 1, 2)}]
    )
    load(spark, str(tmp_path), into)
    append_source_file(
        tmp_path,
        table,
        [
            {key: record_id, "extracted_at": datetime(2022, 1, day)}
            for record_id, day in ((2, 2), (3, 1))
        ],
    )
    assert_same_rows(load(spark, str(tmp_path), into).select(key), [(1,), (2,), (3,)])


def test_column_profile(spark, odd_tables):
    tables = {
        name: connect_duckdb(odd_tables).table(name).to_arrow_table()
        for name in queries.PROFILED_TABLES
    }
    profile = records(queries.column_profile(spark, odd_tables))
    assert len(profile) == sum(table.num_columns for table in tables.values())
    for row in profile:
        column = tables[row["table_name"]][row["column_name"]]
        values = column.drop_null().to_pylist()
        string_stats = None, None
        if column.type == "string":
            string_stats = sum(not v.strip(WHITESPACE) for v in values), max(
                map(len, values)
            )
        assert (row["row_count"], row["null_count"]) == (len(column), column.null_count)
        assert (row["blank_count"], row["max_length"]) == string_stats
        assert abs(row["distinct_estimate"] - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )
