from __future__ import annotations

import json
from datetime import date, datetime
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import month

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    run_reference_sql,
    collect_tuples,
)
from txlake.plans.customers import api_merge, identity, queries, records
from txlake.plans.customers.api_merge import MergedCustomers
from txlake.sources.tables import Sources
from txlake.workspace import get_shared_folder


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.silver_customers, "silver_customers"),
        (queries.unify_customers, "unified_customers"),
        (queries.golden_customers, "golden_customers"),
    ],
)
def test_matches_reference_sql(spark, odd_tables, query, statement):
    assert_matches_sql(query(spark, odd_tables), odd_tables, statement)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.crm_export_diff, "export_differences"),
        (queries.customer_history, "segment_periods"),
        (queries.segment_at_transaction, "segments_as_known"),
    ],
)
def test_matches_reference_sql_with_hot_key_splitting(
    spark, odd_tables, as_if_large, query, statement
):
    assert_matches_sql(query(spark, odd_tables), odd_tables, statement)


def test_exports_can_be_loaded_in_any_order(spark, odd_tables, into):
    exports_df = Sources(spark, odd_tables).read("crm_customers")
    silver_table = records.SilverCustomers(spark, into.folder)
    silver_table.load(exports_df.where(month("extracted_at") > 3), "late")
    silver_table.load(exports_df.where(month("extracted_at") < 6), "early")
    assert_matches_sql(silver_table.read(), odd_tables, "silver_customers")


def test_shared_contact_links_at_most_ten_customers(spark):
    # Synthetic contact details.
    customers = [
        (i, "ten@a.test" if i < 10 else "eleven@a.test", None) for i in range(21)
    ]
    unified_df = identity.resolve_identities(
        create_df(spark, customers, "customer_id long, email string, phone string")
    )
    expected = [(i, 0, 10) if i < 10 else (i, i, 1) for i in range(21)]
    assert_same_rows(
        unified_df.select("customer_id", "unified_customer_id", "group_size"), expected
    )


def test_contact_details_are_not_written_to_scratch_folder(spark):
    # Synthetic contact details.
    contacts = [(1, "ana@a.test", "5512345678"), (2, "ana@a.test", None)]
    customers_df = create_df(
        spark, contacts, "customer_id long, email string, phone string"
    )
    existing_files = set(Path(get_shared_folder(spark)).rglob("*.parquet"))
    assert_same_rows(identity.resolve_identities(customers_df), [(1, 1, 2), (2, 1, 2)])
    written_data = str(
        [
            pq.read_table(file).to_pylist()
            for file in set(Path(get_shared_folder(spark)).rglob("*.parquet"))
            - existing_files
        ]
    )
    assert (
        "customer_id" in written_data
        and "ana@" not in written_data
        and "5512345678" not in written_data
    )


def test_find_similar_records_matches_brute_force(spark, odd_tables):
    current_rows = [
        row for row in run_reference_sql(odd_tables, "crm_values") if row["is_current"]
    ]
    customers = [
        (row["customer_id"], row["birth_date"], row["name_clean"])
        for row in current_rows
    ]
    similar_customers = [
        (9000 + i, date(1990, 1, 1), name)
        for i, name in enumerate(["ANA RUIZ"] * 5 + ["ANA RUÍS"] * 3 + ["ANA"])
    ]
    extra_rows = [
        {
            "customer_id": customer_id,
            "birth_date": birth_date,
            "name": name,
            "extracted_at": datetime(2022, 1, 1),
        }
        for customer_id, birth_date, name in similar_customers
    ]
    candidates = sorted(
        customer
        for customer in customers + similar_customers
        if None not in customer and customer[1] > date(1900, 1, 1)
    )
    expected = [
        (id_a, id_b, birth_date_a, distance)
        for (id_a, birth_date_a, name_a), (id_b, birth_date_b, name_b) in combinations(
            candidates, 2
        )
        if birth_date_a == birth_date_b
        and (distance := brute_force.levenshtein(name_a, name_b)) <= 2
    ]
    exports_df = (
        Sources(spark, odd_tables)
        .read("crm_customers")
        .union(create_df(spark, extra_rows, "crm_customers"))
    )
    assert_same_rows(identity.find_similar_records(exports_df), expected)


def test_api_merge_handles_out_of_order_pages_and_interrupted_loads(
    spark, odd_tables, into, monkeypatch
):
    sources = Sources(spark, odd_tables)
    pages_df = sources.read("crm_api_pages")
    table_name = into.table(api_merge.TABLE)
    MergedCustomers(spark, into).load_pages(
        pages_df.where("fetched_at >= '2023-02-01'")
    )
    rows_before = collect_tuples(spark.table(table_name))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(api_merge, "switch_to", lambda *_: 1 / 0)
        MergedCustomers(spark, into).load_pages(pages_df.where("page_id % 2 = 0"))
    assert_same_rows(spark.table(table_name), rows_before)

    assert_matches_sql(
        queries.crm_api_customer_merge(spark, odd_tables, into),
        odd_tables,
        "merged_customers",
    )
    files_before = set(Path(into.folder).rglob("*"))
    queries.crm_api_customer_merge(spark, odd_tables, into)
    quarantined_rows = collect_tuples(MergedCustomers(spark, into).set_aside())
    assert set(Path(into.folder).rglob("*")) == files_before and len(
        set(quarantined_rows)
    ) == len(quarantined_rows)
    assert {"no usable customer_id", "HTTP status 500"} <= {
        reason for _, _, reason, _ in quarantined_rows
    }


def test_merge_keeps_latest_record_and_prefers_api_on_ties(spark, into):
    noon = datetime(2023, 1, 1, 12)
    customers = MergedCustomers(spark, into)
    exports = [
        {"customer_id": i, "name": "export", "gender": "f", "extracted_at": noon}
        for i in (1, 2, 3)
    ]
    api_updates = [
        {"customer_id": 1, "name": "older", "updated_at": "2023-01-01T11:59:59"},
        {"customer_id": 2, "name": "tied", "updated_at": "2023-01-01T12:00:00"},
        *(
            {"customer_id": 3, "name": name, "gender": " m"}
            for name in ("first", "second")
        ),
    ]
    customers.load_exports(create_df(spark, exports, "crm_customers"))
    customers.load_pages(
        create_df(
            spark,
            [(1, datetime(2023, 1, 2), 200, json.dumps({"data": api_updates}))],
            "crm_api_pages",
        )
    )
    merged_df = customers.publish().select("name", "gender", "origin")
    assert_same_rows(
        merged_df,
        [("EXPORT", "F", "export"), ("TIED", None, "api"), ("SECOND", "M", "api")],
    )
