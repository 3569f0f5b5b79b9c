"""Test that restatement steps shuffle each stored row at most once and still produce correct results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import size, to_date

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    create_df,
    count_shuffled_rows,
    collect_tuples,
)
from txlake.operators.sieve import BloomFilter
from txlake.plans.integration.canonical import Transactions
from txlake.plans.integration.lineage import ReferenceData
from txlake.plans.integration.store import source_versions
from txlake.plans.lakehouse.restatement import Restatements
from txlake.plans.marts.indicators import monthly_kpis
from txlake.sources.batches import UpsertTable
from txlake.sources.tables import SCHEMAS, Sources
from txlake.workspace import materialize, force_evaluation

NUM_SALES = 3000


def sale(number: int) -> dict:
    timestamp = datetime(2022, 1, 1, 12) + timedelta(days=number % 3)
    attributes = {
        "customer_id": number % 50,
        "currency": "MXN",
        "channel": "WEB",
        "transaction_status": "AP",
    }
    return dict(
        attributes,
        transaction_id=number,
        amount=Decimal(number),
        transaction_date=timestamp,
        updated_at=timestamp,
    )


def write_sources(folder: Path) -> None:
    for table in SCHEMAS:
        append_source_file(folder, table, [])
    append_source_file(folder, "f2_transactions", map(sale, range(NUM_SALES)))
    f3_row = {
        "transaction_id": 1,
        "transaction_date": "2022-01-02 12:00:00Z",
        "currency": "MXN",
    }
    versions = [
        dict(f3_row, amount=Decimal(day), updated_at=datetime(2022, 1, day))
        for day in (3, 5, 4)
    ]
    append_source_file(folder, "f3_transactions", versions)
    append_source_file(
        folder,
        "dim_customer_cross_reference",
        [(i, "F2", i, 100 + i) for i in range(50)],
    )


def test_correction_shuffles_silver_table_once(spark, as_if_large, tmp_path, into):
    folder = tmp_path / "sources"
    restatements = Restatements(spark, into)
    write_sources(folder)
    sources = Sources(spark, str(folder))
    silver = restatements.silver
    silver.store.initialize(Transactions.read(sources), ReferenceData.read(sources))
    restatements.restate(ReferenceData.read(sources))

    append_source_file(folder, "dim_customer_cross_reference", [(50, "F2", 7, 1)])
    reference_data = ReferenceData.read(sources)
    assert (
        count_shuffled_rows(
            spark, lambda: silver.store.load(None, reference_data, "restatement-1")
        )
        < NUM_SALES / 2
    )
    assert count_shuffled_rows(spark, silver.catch_up) < 1.2 * NUM_SALES
    published_df = restatements.restate(reference_data)
    assert_matches_sql(
        published_df.drop("business_date"), folder, "silver_transactions"
    )
    report_df = restatements.with_first_values(published_df)
    assert (
        count_shuffled_rows(spark, lambda: force_evaluation(report_df)) < NUM_SALES / 4
    )
    changed_df = report_df.where(size("changed_columns") > 0).select(
        "source_transaction_id", "changed_columns"
    )
    assert_same_rows(
        changed_df,
        [
            (transaction_id, ["global_customer_id"])
            for transaction_id in range(7, NUM_SALES, 50)
        ],
    )
    assert report_df.count() == NUM_SALES + 1

    # A date change and a delete leave no stale rows, and the change log keeps their before images.
    date_update = dict(
        sale(3),
        change_seq=1,
        op="U",
        customer_id=9,
        transaction_date=datetime(2022, 2, 1, 12),
    )
    changes_df = create_df(
        spark,
        [date_update, {"change_seq": 2, "op": "D", "transaction_id": 4}],
        "f2_changes",
    )
    affected_filter = "source_system = 'F2' AND source_transaction_id IN (3, 4)"
    before_rows = collect_tuples(silver.read().where(affected_filter))
    silver.store.load(
        source_versions("f2_changes", changes_df), reference_data, "changes"
    )
    silver.catch_up()
    assert_same_rows(silver.store.changes("changes").select("before.*"), before_rows)
    after_df = (
        silver.read()
        .where(affected_filter)
        .select(
            "global_transaction_id", "global_customer_id", to_date("transaction_date")
        )
    )
    assert (
        collect_tuples(after_df) == [("F2:3", 109, date(2022, 2, 1))]
        and silver.read().count() == NUM_SALES
    )


@pytest.mark.parametrize("null_key", [[], [(None,)]])
def test_sparse_key_lookup_avoids_full_table_shuffle(
    spark, as_if_large, tmp_path, null_key
):
    table = UpsertTable(spark, str(tmp_path / "table"), ["key"], ["version"])
    table.merge(
        create_df(
            spark,
            [(key, 1) for key in (None, *range(NUM_SALES))],
            "key long, version int",
        ),
        "all",
    )
    table.merge(create_df(spark, [(0, 2), (1, 2)], "key long, version int"), "some")
    keys = [(key,) for key in range(0, NUM_SALES, 25)] + null_key
    matched_df = table.rows_for(create_df(spark, keys, "key int"))
    assert (
        count_shuffled_rows(spark, lambda: force_evaluation(matched_df)) < NUM_SALES / 4
    )
    assert_same_rows(matched_df, [(key, 2 if key == 0 else 1) for key, in keys])


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(NUM_SALES)
    bloom_filter = BloomFilter.of(df.where("id % 5 = 0"), most_words=16)
    candidates = collect_tuples(bloom_filter.passed(df))
    rejected = collect_tuples(bloom_filter.stopped(df))
    assert (
        bloom_filter.masks.count() == 16
        and rejected
        and all(row_id % 5 for row_id, in rejected)
    )
    assert_same_rows(candidates + rejected, collect_tuples(df))


def test_subtotals_count_distinct_customers_without_shuffling_rows_per_level(spark):
    schema = "transaction_date timestamp_ntz, source_system string, channel string, global_customer_id long, amount int"
    group_keys = [
        (datetime(2022, 1, 1), "F2", "web"),
        (datetime(2022, 1, 1), "F2", None),
        (None, "F3", "web"),
    ]
    rows = [
        (*group_key, customer_id, 1)
        for customer_id in range(1000)
        for group_key in group_keys[: 1 + customer_id % 3]
    ]
    kpis_df = monthly_kpis(
        materialize(create_df(spark, [*rows, (*group_keys[0], None, 1)], schema))
    )
    assert count_shuffled_rows(spark, lambda: force_evaluation(kpis_df)) < 2.2 * len(
        rows
    )
    january = date(2022, 1, 1)
    expected = [
        (0, january, "F2", "web", 1000),
        (0, january, "F2", None, 666),
        (0, None, "F3", "web", 333),
        (1, january, "F2", None, 1000),
        (1, None, "F3", None, 333),
        (2, january, None, None, 1000),
        (2, None, None, None, 333),
        (3, None, None, None, 1000),
    ]
    assert_same_rows(
        kpis_df.drop("transactions", "total_amount", "mean_amount"), expected
    )
