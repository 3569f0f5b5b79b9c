"""Silver refreshes avoid redundant scans and return correct rows for edge-case input."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    append_source_file,
    create_df,
    rows_read,
    settings,
    collect_tuples,
)
from txlake.plans.integration.canonical import Transactions
from txlake.plans.integration.lineage import ReferenceData, ReferenceIndex
from txlake.plans.integration.store import (
    SilverTable,
    _latest_versions,
    source_versions,
)
from txlake.sources.tables import SCHEMAS, Sources

NUM_SALES = 2000


def make_sale(
    transaction_id: int | None, day: int | None, amount: int = 1, **overrides: object
) -> dict:
    values = {
        "transaction_date": day and datetime(2022, 1, day, 12),
        "amount": Decimal(amount),
        "currency": "MXN",
    }
    return {
        "transaction_id": transaction_id,
        "updated_at": datetime(2022, 2, 1),
        **values,
        **overrides,
    }


def create_sources(spark, base_dir: Path, **rows_by_table: list) -> Sources:
    for table in SCHEMAS:
        append_source_file(base_dir / "sources", table, rows_by_table.get(table, []))
    return Sources(spark, str(base_dir / "sources"))


def init_silver_table(sources: Sources, base_dir: Path) -> SilverTable:
    silver = SilverTable(sources.spark, str(base_dir / "silver"))
    silver.store.initialize(Transactions.read(sources), ReferenceData.read(sources))
    return silver


def load(
    silver: SilverTable, sources: Sources, changes: list[dict], batch_id: str
) -> None:
    versions_df = source_versions(
        "f2_changes", create_df(sources.spark, changes, "f2_changes")
    )
    silver.store.load(versions_df, ReferenceData.read(sources), batch_id)


def read_silver_rows(silver: SilverTable) -> list[tuple]:
    silver.catch_up()
    return collect_tuples(
        silver.read().select(
            "global_transaction_id", F.day("transaction_date"), "amount"
        )
    )


@pytest.mark.parametrize("busy_day", [1, None])
def test_writes_date_partitions_in_one_scan_and_splits_skewed_partition(
    spark, as_if_large, tmp_path, busy_day
):
    sales = [
        make_sale(txn_id, busy_day if txn_id % 10 else 2, txn_id)
        for txn_id in range(NUM_SALES)
    ]
    sources = create_sources(spark, tmp_path, f2_transactions=sales)
    silver = init_silver_table(sources, tmp_path)
    assert rows_read(spark, silver.catch_up) == NUM_SALES

    updates = [
        dict(row, amount=Decimal(-1), op="U", change_seq=i)
        for i, row in enumerate(sales[:100])
    ]
    load(silver, sources, updates, "edits")
    assert rows_read(spark, silver.catch_up) == NUM_SALES + 2 * len(updates)
    assert rows_read(spark, lambda: silver.touched_dates(["edits"])) == 0
    assert silver.touched_dates(["edits"]) == {
        busy_day and date(2022, 1, busy_day),
        date(2022, 1, 2),
    }
    expected = [
        (f"F2:{i}", busy_day if i % 10 else 2, -1 if i < len(updates) else i)
        for i in range(NUM_SALES)
    ]
    assert_same_rows(read_silver_rows(silver), expected)
    assert (
        max(
            row_count
            for _, row_count in collect_tuples(
                silver.read().groupBy("_metadata.file_path").count()
            )
        )
        < 0.4 * NUM_SALES
    )


@pytest.mark.parametrize("size", [{}, LARGE_INPUT_CONF], ids=["small", "large"])
def test_handles_null_keys_null_dates_duplicates_and_empty_batches(
    spark, tmp_path, size
):
    sales = [
        make_sale(None, 1),
        make_sale(1, None),
        make_sale(2, 2),
        make_sale(2, 2),
        make_sale(3, 3),
        make_sale(4, 1),
    ]
    date_updates = [
        make_sale(None, 4, op="U", change_seq=1),
        make_sale(1, 1, op="U", change_seq=2),
        make_sale(2, None, op="U", change_seq=3),
    ]
    deletes = [
        {"transaction_id": txn_id, "op": "D", "change_seq": 10 + txn_id}
        for txn_id in (3, 9)
    ]
    with settings(spark, size):
        sources = create_sources(spark, tmp_path, f2_transactions=sales)
        silver = init_silver_table(sources, tmp_path)
        initial_rows = [
            ("F2", 1, 1),
            ("F2:1", None, 1),
            ("F2:2", 2, 1),
            ("F2:3", 3, 1),
            ("F2:4", 1, 1),
        ]
        assert_same_rows(read_silver_rows(silver), initial_rows)
        load(silver, sources, [], "nothing")
        load(silver, sources, 2 * date_updates + deletes, "moves")
        assert_same_rows(
            read_silver_rows(silver),
            [("F2", 4, 1), ("F2:1", 1, 1), ("F2:2", None, 1), ("F2:4", 1, 1)],
        )
        assert silver.touched_dates(["nothing"]) == set()


def test_successive_corrections_restate_rows_without_growing_index(spark, tmp_path):
    sales = [
        make_sale(txn_id, day, currency="USD")
        for txn_id, day in [(None, 1), (1, None), (2, 2), (2, 2)]
    ]
    sources = create_sources(spark, tmp_path, f2_transactions=sales)
    silver = init_silver_table(sources, tmp_path)
    index_glob = str(tmp_path / "silver" / "reference_index" / "*")
    initial_entries = collect_tuples(spark.read.parquet(index_glob))
    for rate in (20, 21):
        append_source_file(
            tmp_path / "sources",
            "fx_rates",
            [(rate, "USD", date(2022, 1, 1), Decimal(rate))],
        )
        silver.store.load(None, ReferenceData.read(sources), f"rate-{rate}")
        restated_df = silver.store.changes(f"rate-{rate}").select(
            "source_transaction_id", "after.amount"
        )
        # A sale with a null ID isn't indexed, and a sale with a null date has no FX rate.
        assert_same_rows(restated_df, [(2, rate)])
    assert_same_rows(spark.read.parquet(index_glob), initial_entries)


def test_corrected_rate_lookup_scans_index_once(spark, as_if_large, tmp_path):
    sales = [
        make_sale(txn_id, 1 + txn_id % 5, currency="USD") for txn_id in range(NUM_SALES)
    ]
    edge_cases = [
        make_sale(None, 2, currency="USD"),
        make_sale(-1, None, currency="USD"),
        make_sale(-2, 2, currency=None),
        make_sale(-3, 2),
    ]
    index = ReferenceIndex(spark, str(tmp_path / "index"))
    index.add(
        source_versions(
            "f2_transactions", create_df(spark, sales + edge_cases, "f2_transactions")
        ),
        "all",
    )
    # Two USD rates for January 2, an open-ended one from January 5, and one for another currency.
    jan_2_epoch_day = (date(2022, 1, 2) - date(1970, 1, 1)).days
    periods = [
        *2 * [("USD", jan_2_epoch_day, jan_2_epoch_day + 1)],
        ("USD", jan_2_epoch_day + 3, None),
        ("EUR", jan_2_epoch_day - 1, None),
    ]
    corrections_df = create_df(
        spark,
        [("rate", *row) for row in periods],
        "kind string, scope string, code long, until int",
    )
    affected_keys = []
    assert (
        rows_read(
            spark,
            lambda: affected_keys.extend(
                collect_tuples(*index.reached_by(corrections_df))
            ),
        )
        < 1.1 * NUM_SALES
    )
    assert_same_rows(
        affected_keys,
        [("F2", txn_id) for txn_id in range(NUM_SALES) if txn_id % 5 in (1, 4)],
    )


def get_latest_amounts(sources: Sources) -> list[tuple]:
    tables = "f2_transactions", "f2_changes", "f3_transactions"
    versions_df = reduce(
        DataFrame.unionByName,
        (source_versions(table, sources.read(table)) for table in tables),
    )
    return collect_tuples(
        _latest_versions(versions_df).select(
            "source_system", "source_transaction_id", "source_amount"
        )
    )


def test_initial_load_with_updates_scans_snapshot_and_extracts_once(
    spark, as_if_large, tmp_path
):
    sales = [make_sale(txn_id, None) for txn_id in range(NUM_SALES)]
    updates = [
        make_sale(0, None, amount, op="U", change_seq=amount) for amount in (3, 2)
    ]
    sources = create_sources(
        spark,
        tmp_path,
        f2_transactions=sales,
        f3_transactions=sales,
        f2_changes=updates,
    )
    actual = []
    assert rows_read(
        spark, lambda: actual.extend(get_latest_amounts(sources))
    ) == 2 * NUM_SALES + 2 * len(updates)
    expected_f2 = [("F2", i, 1 if i else 3) for i in range(NUM_SALES)]
    expected_f3 = [("F3", i, 1) for i in range(NUM_SALES)]
    assert_same_rows(actual, expected_f2 + expected_f3)


@pytest.mark.parametrize(
    "snapshot, changes, expected",
    [
        ([], [], []),
        ([None, 1], [], [(None, 1), (1, 1)]),
        ([None, None, 1], [], [(None, 1), (1, 1)]),
        ([1, 1], [2], [(1, 1), (2, 5)]),
        ([1, 2], [2], [(1, 1), (2, 5)]),
        ([1], [2], [(1, 1), (2, 5)]),
    ],
)
def test_deduplicates_repeated_and_null_ids_in_every_source(
    spark, as_if_large, tmp_path, snapshot, changes, expected
):
    sources = create_sources(
        spark,
        tmp_path,
        f2_transactions=[make_sale(txn_id, 1) for txn_id in snapshot],
        f2_changes=[
            make_sale(txn_id, 1, 5, op="U", change_seq=1) for txn_id in changes
        ],
        f3_transactions=[
            make_sale(None, None),
            make_sale(None, None, 7, updated_at=datetime(2022, 3, 1)),
        ],
    )
    assert_same_rows(
        get_latest_amounts(sources),
        [("F3", None, 7), *(("F2", *row) for row in expected)],
    )
