from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    records,
    collect_tuples,
)
from txlake.plans.graph.export import GraphTables
from txlake.plans.integration.lineage import ReferenceData
from txlake.plans.lakehouse import daily_load, queries
from txlake.plans.lakehouse.daily_load import Lakehouse
from txlake.plans.marts.queries import kpi_mart
from txlake.plans.science.features import customer_features
from txlake.sources.tables import SCHEMAS, Sources


def test_daily_load_resumes_after_failure_and_is_idempotent(
    spark, odd_tables, into, monkeypatch
):
    sources = Sources(spark, odd_tables)
    failed_run_time = datetime(2022, 4, 4)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily_load, "daily_operations", lambda *_: 1 / 0)
        Lakehouse(spark, into, "team").run(sources, failed_run_time)
    assert [
        row["kind"] for row in records(spark.read.parquet(into.path("alerts")))
    ] == ["run_failed"]
    assert {
        row["status"] for row in records(Lakehouse(spark, into, "team").audit.read())
    } == {"Failed"}

    assert_matches_sql(
        queries.daily_lakehouse_load(spark, odd_tables, into),
        odd_tables,
        "daily_operations",
    )
    files_before = set(Path(into.folder).rglob("*"))
    lakehouse = Lakehouse(spark, into, "team")
    lakehouse.run(sources, failed_run_time)
    assert set(Path(into.folder).rglob("*")) == files_before
    assert_matches_sql(
        spark.table(into.table(daily_load.MART_TABLE)), odd_tables, "daily_operations"
    )

    audit_totals_df = (
        lakehouse.audit.read().groupBy("source_table", "status").agg(F.sum("rows_read"))
    )
    assert_same_rows(
        audit_totals_df,
        [(table, "Success", sources.read(table).count()) for table in lakehouse.raw],
    )
    assert_same_rows(
        lakehouse.raw["f2_changes"].read(), records(sources.read("f2_changes"))
    )
    published_df = spark.table(into.table(daily_load.SILVER_TABLE)).drop(
        "business_date"
    )
    assert_same_rows(published_df, records(lakehouse.silver.read()))
    assert_matches_sql(lakehouse.customers.read(), odd_tables, "silver_customers")
    graph = lakehouse.graph.read()
    expected_graph = GraphTables.of_purchases(published_df)
    cutoff = lakehouse.features.cutoff
    graph.check()
    assert_same_rows(graph.vertices, records(expected_graph.vertices))
    assert_same_rows(graph.edges, records(expected_graph.edges))
    features_df = spark.read.parquet(
        into.path(f"features/customers/cutoff_date={cutoff}")
    )
    assert_same_rows(features_df, records(customer_features(published_df, cutoff)))


def january_timestamp(day: int, hour: int = 12) -> datetime:
    return datetime(2022, 1, day, hour)


def make_f3_sale(
    transaction_id: int, day: int, extracted_at: datetime, currency: str = "MXN"
) -> dict:
    values = {
        "customer_id": 1,
        "amount": Decimal(10),
        "currency": currency,
        "transaction_status": "settled",
    }
    timestamps = {
        "transaction_date": f"2022-01-{day:02d} 12:00:00Z",
        "updated_at": january_timestamp(day),
    }
    return {
        "transaction_id": transaction_id,
        "extracted_at": extracted_at,
        **values,
        **timestamps,
    }


def make_f2_change(change_seq: int, op: str, day: int, captured_at: datetime) -> dict:
    values = {
        "amount": Decimal(5),
        "currency": "MXN",
        "transaction_date": january_timestamp(day),
    }
    return {
        "change_seq": change_seq,
        "op": op,
        "captured_at": captured_at,
        "transaction_id": 9,
        **values,
    }


def test_late_rows_and_corrected_mappings_rewrite_only_affected_partitions(
    spark, tmp_path, into, monkeypatch
):
    source_dir = tmp_path / "sources"
    for table in SCHEMAS:
        append_source_file(source_dir, table, [])

    def run_load(cutoff: datetime) -> list[tuple]:
        mart_df = Lakehouse(spark, into, "team").run(
            Sources(spark, str(source_dir)), cutoff
        )
        assert_matches_sql(mart_df, source_dir, "daily_operations")
        return sorted(
            (row[0].day, *row[1:5], row[6]) for row in collect_tuples(mart_df)
        )

    def list_silver_files() -> set[str]:
        return set(Lakehouse(spark, into, "team").silver.read().inputFiles())

    initial_sales = [
        make_f3_sale(1, 1, january_timestamp(2, 2)),
        make_f3_sale(2, 2, january_timestamp(3, 2), "USD"),
    ]
    append_source_file(source_dir, "f3_transactions", initial_sales)
    append_source_file(
        source_dir, "f2_changes", [make_f2_change(1, "I", 3, january_timestamp(3, 1))]
    )
    append_source_file(
        source_dir, "dim_status_catalog", [(1, "F3", "settled", "pending")]
    )
    append_source_file(source_dir, "dim_customer_cross_reference", [(1, "F3", 1, 100)])
    assert run_load(january_timestamp(3, 6)) == [
        (1, "F3", None, "pending", 1, 10),
        (2, "F3", None, "pending", 1, None),
        (3, "F2", None, None, 1, 5),
    ]

    # Rerun with the same cutoff after late data arrives: the rest of an extract (with a duplicate row), a backdated
    # extract, and a backdated change that moves a transaction to another date.
    paths_before = list_silver_files()
    append_source_file(
        source_dir,
        "f3_transactions",
        [
            make_f3_sale(3, 1, january_timestamp(2, 2)),
            initial_sales[0],
            make_f3_sale(4, 1, january_timestamp(1, 23)),
        ],
    )
    append_source_file(
        source_dir, "f2_changes", [make_f2_change(2, "U", 1, january_timestamp(3, 0))]
    )
    assert run_load(january_timestamp(3, 6)) == [
        (1, "F2", None, None, 1, 5),
        (1, "F3", None, "pending", 3, 30),
        (2, "F3", None, "pending", 1, None),
    ]
    assert [Path(file).parent.name for file in paths_before & list_silver_files()] == [
        "business_date=2022-01-02"
    ]

    append_source_file(
        source_dir, "dim_status_catalog", [(2, "F3", "settled", "completed")]
    )
    append_source_file(
        source_dir, "fx_rates", [(1, "USD", date(2022, 1, 1), Decimal(20))]
    )
    assert run_load(january_timestamp(4))[1:] == [
        (1, "F3", None, "completed", 3, 30),
        (2, "F3", None, "completed", 1, 200),
    ]

    paths_before = list_silver_files()
    append_source_file(
        source_dir,
        "crm_customers",
        [
            {
                "customer_id": 100,
                "customer_segment": "Retail",
                "extracted_at": january_timestamp(2),
            }
        ],
    )
    assert run_load(january_timestamp(5))[1:] == [
        (1, "F3", "retail", "completed", 3, 30),
        (2, "F3", "retail", "completed", 1, 200),
    ]
    assert list_silver_files() == paths_before

    # Loading a new customer's sale and mapping conforms one transaction and writes one partition each in silver and gold.
    paths_before, conformed_counts, original_conform = (
        set(Path(into.folder).rglob("business_date=*")),
        [],
        ReferenceData.conform,
    )
    monkeypatch.setattr(
        ReferenceData,
        "conform",
        lambda *args: conformed_counts.append(args[1].count())
        or original_conform(*args),
    )
    append_source_file(
        source_dir,
        "f3_transactions",
        [{**make_f3_sale(5, 5, january_timestamp(6, 2)), "customer_id": 2}],
    )
    append_source_file(source_dir, "dim_customer_cross_reference", [(2, "F3", 2, 200)])
    assert run_load(january_timestamp(6))[-1] == (
        5,
        "F3",
        None,
        "completed",
        1,
        10,
    ) and conformed_counts == [1]
    new_partitions = set(Path(into.folder).rglob("business_date=*")) - paths_before
    assert [path.name for path in new_partitions] == ["business_date=2022-01-05"] * 2

    for table in daily_load.FEED_TIME_COLUMNS:
        assert_same_rows(
            Lakehouse(spark, into, "team").raw[table].read(),
            records(Sources(spark, str(source_dir)).read(table)),
        )
    silver_table = into.table(daily_load.SILVER_TABLE)
    assert collect_tuples(
        spark.sql(
            f"SELECT amount FROM {silver_table} WHERE business_date = '2022-01-02'"
        )
    ) == [(200,)]
    assert_matches_sql(
        kpi_mart(spark, "unused", into, silver_table), source_dir, "monthly_kpis"
    )
