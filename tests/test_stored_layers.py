"""Check incremental refreshes of silver, the marts and the features against full rebuilds or hand-computed rows."""

from __future__ import annotations

import shutil
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import isnotnull, lit

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    append_source_file,
    create_df,
    run_reference_sql,
    collect_tuples,
)
from txlake.errors import ReconciliationError
from txlake.plain_sql import load_statement
from txlake.plans.integration import canonical
from txlake.plans.integration.lineage import ReferenceData
from txlake.plans.lakehouse import queries, restatement
from txlake.plans.lakehouse.restatement import Restatements
from txlake.plans.marts import gold
from txlake.plans.science.feature_store import FeatureStore
from txlake.sources.batches import BatchTable
from txlake.sources.tables import SCHEMAS


def run_reference_sql_as_of(
    tables_dir: str,
    statement_name: str,
    captured_before: datetime,
    cutoff: date | None = None,
) -> list[dict]:
    """Run a reference SQL statement, applying only the F2 changes captured before ``captured_before``."""
    db = connect_duckdb(tables_dir)
    db.register(
        "f2_changes",
        db.sql(
            f"FROM f2_changes WHERE captured_at < '{captured_before}'"
        ).to_arrow_table(),
    )
    db.register(
        "f2_transactions",
        db.sql(load_statement("merged_transactions")).to_arrow_table(),
    )
    return (
        db.sql(load_statement(statement_name).replace("2023-01-01", str(cutoff)))
        .to_arrow_table()
        .to_pylist()
    )


def get_written_dates_by_batch(table_path: str) -> list[set[str]]:
    """Return the date partitions written by each batch of a table, oldest batch first."""
    batch_dirs = sorted(
        Path(table_path, "rows").iterdir(),
        key=lambda batch_dir: batch_dir.stat().st_mtime,
    )
    return [
        {
            partition_dir.name.partition("=")[2]
            for partition_dir in batch_dir.glob("business_date=*")
        }
        for batch_dir in batch_dirs
    ]


@pytest.fixture(scope="module")
def winter_tables(odd_tables, tmp_path_factory) -> str:
    """Limit ``odd_tables`` to a few weeks of transactions, since each date adds a partition directory to write."""
    tables_dir = tmp_path_factory.mktemp("winter")
    db = connect_duckdb(odd_tables)
    date_filter = "coalesce(regexp_matches(CAST(transaction_date AS VARCHAR), '^2022-12-[23]|^2023-02-[12]'), true)"
    for table in SCHEMAS:
        predicate = date_filter if "transaction_date" in SCHEMAS[table] else "true"
        append_source_file(
            tables_dir, table, db.sql(f"FROM {table} WHERE {predicate}").fetchall()
        )
    return str(tables_dir)


def make_sale(
    transaction_id: int,
    day: int,
    customer_id: int,
    currency: str = "MXN",
    channel: str = "WEB",
) -> dict:
    timestamp = datetime(2022, 1, day, 12)
    codes = {
        "customer_id": customer_id,
        "currency": currency,
        "channel": channel,
        "transaction_status": "AP",
    }
    return dict(
        codes,
        transaction_id=transaction_id,
        amount=Decimal(10),
        transaction_date=timestamp,
        updated_at=timestamp,
    )


def test_correction_conforms_only_affected_rows_without_reading_source_transactions(
    spark, tmp_path, into, monkeypatch
):
    source_dir = tmp_path / "sources"
    reference_dir = tmp_path / "references"
    for table in SCHEMAS:
        append_source_file(source_dir, table, [])
    sales = [
        make_sale(1, 1, 7),
        make_sale(2, 2, 8),
        make_sale(3, 3, 9),
        make_sale(4, 4, 7, channel=" atm"),
    ]
    append_source_file(
        source_dir,
        "f2_transactions",
        [*sales, *(make_sale(day, day, 7, "USD") for day in (5, 6, 7, 8))],
    )
    append_source_file(
        source_dir,
        "dim_customer_cross_reference",
        [(1, "F2", 7, 70), (2, "F2", 8, 80), (3, "F2", 9, 90)],
    )
    append_source_file(source_dir, "dim_status_catalog", [(1, "F2", "AP", "completed")])
    append_source_file(
        source_dir,
        "fx_rates",
        [
            (1, "USD", date(2022, 1, 5), Decimal(20)),
            (2, "USD", date(2022, 1, 8), Decimal(22)),
        ],
    )
    queries.silver_restatement(spark, str(source_dir), into)

    # Add a corrected and a duplicate customer mapping, a customer ID from another source system,
    # the first channel mapping, and an FX rate dated between two existing rates.
    append_source_file(
        source_dir,
        "dim_customer_cross_reference",
        [(4, "F2", 8, 81), (5, "F2", 9, 90), (6, "F3", 7, 71)],
    )
    append_source_file(source_dir, "dim_channel_catalog", [(1, "F2", "ATM", "atm")])
    append_source_file(
        source_dir, "fx_rates", [(3, "usd", date(2022, 1, 6), Decimal(21))]
    )
    shutil.copytree(source_dir, reference_dir, ignore=shutil.ignore_patterns("f[23]_*"))
    totals_sql_prefix = f"SELECT (SELECT sum(amount) FROM {into.table('silver_transactions')}), max(total_amount) FROM "
    conform_inputs = []
    original_conform = ReferenceData.conform

    with monkeypatch.context() as patch, pytest.raises(
        ReconciliationError, match="lost or multiplied"
    ):
        patch.setattr(
            ReferenceData,
            "conform",
            lambda *args: original_conform(*args).union(
                original_conform(*args).limit(1)
            ),
        )
        queries.silver_restatement(spark, str(reference_dir), into)
    monkeypatch.setattr(
        ReferenceData,
        "conform",
        lambda *args: conform_inputs.append(args[1]) or original_conform(*args),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(restatement, "write_kpis", lambda *_: 1 / 0)
        queries.silver_restatement(spark, str(reference_dir), into)
    assert collect_tuples(spark.sql(totals_sql_prefix + into.table("kpi_mart"))) == [
        (860, 860)
    ]

    expected = [
        (1, 70, None, 10, 10, []),
        (2, 81, None, 10, 10, ["global_customer_id"]),
        (3, 90, None, 10, 10, []),
        (4, 70, "atm", 10, 10, ["channel"]),
        (5, 70, None, 200, 200, []),
        (6, 70, None, 210, 200, ["amount"]),
        (7, 70, None, 210, 200, ["amount"]),
        (8, 70, None, 220, 220, []),
    ]
    file_listings = []
    for _ in range(2):
        restated_df = queries.silver_restatement(spark, str(reference_dir), into)
        assert_same_rows(
            restated_df.drop("source_system", "product_id", "status"), expected
        )
        file_listings.append(set(Path(into.folder).rglob("*")))
    assert file_listings[0] == file_listings[1]
    assert [
        sorted(row.source_transaction_id for row in df.collect())
        for df in conform_inputs
    ] == [[2, 3, 4, 6, 7]]
    assert get_written_dates_by_batch(into.path("silver/transactions"))[1] == {
        f"2022-01-0{day}" for day in (2, 4, 6, 7)
    }
    assert_matches_sql(spark.table(into.table("kpi_mart")), source_dir, "monthly_kpis")

    restatements = Restatements(spark, into)
    audit_df = restatements.audit_trail().where("source_transaction_id = 2")
    assert [
        (row.before.global_customer_id, row.after.global_customer_id)
        for row in audit_df.collect()
    ] == [(80, 81)]
    lineage_df = restatements.silver.store.lineage()
    assert_same_rows(
        lineage_df,
        [
            [row[c] for c in lineage_df.columns]
            for row in run_reference_sql(source_dir, "transaction_lineage")
        ],
    )


def test_gold_matches_full_rebuild_and_rewrites_only_affected_partitions(
    spark, winter_tables, into
):
    old_rows, new_rows = (
        run_reference_sql_as_of(winter_tables, "silver_transactions", as_of)
        for as_of in (queries.LAST_DAY, datetime.max)
    )
    changed_rows = {tuple(row.items()) for row in old_rows} ^ {
        tuple(row.items()) for row in new_rows
    }
    affected_dates = {
        (timestamp := dict(row)["transaction_date"]) and timestamp.date()
        for row in changed_rows
    }
    groups = defaultdict(list)
    for row in (row for row in new_rows if row["status"] == "completed"):
        groups[
            row["transaction_date"] and row["transaction_date"].date(),
            row["product_id"],
        ].append(row)
    expected = []
    for group_key, rows in groups.items():
        amounts, customer_ids = (
            [r[c] for r in rows if r[c] is not None]
            for c in ("amount", "global_customer_id")
        )
        expected.append(
            (
                *group_key,
                len(rows),
                len({*customer_ids}),
                sum(amounts) if amounts else None,
                group_key[0] in affected_dates,
            )
        )
    assert {row[-1] for row in expected} == {True, False}

    file_listings = []
    for _ in range(2):
        assert_same_rows(
            queries.gold_from_stored_silver(spark, winter_tables, into), expected
        )
        file_listings.append(set(Path(into.folder).rglob("*")))
    assert file_listings[0] == file_listings[1]
    for table in ("silver/transactions", "product_mart"):
        _, refreshed_dates = get_written_dates_by_batch(into.path(table))
        assert refreshed_dates <= {
            str(day or "__HIVE_DEFAULT_PARTITION__") for day in affected_dates
        }
    assert_same_rows(
        spark.table(into.table("silver_transactions")).drop("business_date"), new_rows
    )
    assert_same_rows(
        spark.table(into.table("kpi_mart")),
        run_reference_sql_as_of(winter_tables, "monthly_kpis", datetime.max),
    )


def test_mart_with_missing_rows_is_not_published(spark, into, monkeypatch):
    rows = [
        {"status": "completed", "product_id": product_id, "amount": Decimal(1)}
        for product_id in ("a", None)
    ]
    create_df(spark, rows, canonical.SCHEMA).createOrReplaceTempView("any_silver")
    original_daily_products = gold.daily_products
    with monkeypatch.context() as patch, pytest.raises(
        ReconciliationError, match="product mart"
    ):
        patch.setattr(
            gold,
            "daily_products",
            lambda silver_df: original_daily_products(
                silver_df.where(isnotnull("product_id"))
            ),
        )
        gold.GoldMarts(spark, into).refresh("any_silver", (), "first")
    assert not spark.catalog.tableExists(into.table("kpi_mart"))
    assert gold.GoldMarts(spark, into).refresh("any_silver", (), "first").count() == 2


def test_features_and_change_log_match_full_rebuilds_after_crash(
    spark, odd_tables, into, monkeypatch
):
    cutoff = date(2023, 3, 1)
    original_append = BatchTable.append
    as_of_times = datetime(2000, 1, 1), queries.LAST_DAY, datetime.max
    rebuilds = (
        run_reference_sql_as_of(odd_tables, "customer_features", as_of, cutoff)
        for as_of in as_of_times
    )
    snapshots = [
        {row.pop("global_customer_id"): tuple(row.values()) for row in rows}
        for rows in rebuilds
    ]
    expected = [
        (
            run,
            customer_id,
            "remove" if not new else "update" if old else "add",
            *(new or [None] * 5),
        )
        for run in (1, 2)
        for customer_id in snapshots[run - 1].keys() | snapshots[run].keys()
        if (old := snapshots[run - 1].get(customer_id))
        != (new := snapshots[run].get(customer_id))
    ]

    def crash_before_logging(table, df, batch_id):
        return (
            1 / 0
            if table.path.endswith("/log") and batch_id.startswith("1-")
            else original_append(table, df, batch_id)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTable, "append", crash_before_logging)
        queries.feature_store_refresh(spark, odd_tables, into)
    for _ in range(2):
        assert_same_rows(
            queries.feature_store_refresh(spark, odd_tables, into), expected
        )
    features_df = FeatureStore(spark, into.path("features/store")).read()
    assert_same_rows(
        features_df,
        [(customer_id, *values) for customer_id, values in snapshots[2].items()],
    )


class StubTransactionStore:
    """Transaction store stub holding batches of (customer ID, day of January, product ID, sign) rows."""

    def __init__(self, spark):
        self._spark = spark
        self._rows = {}
        self.batches = []

    def add(self, *rows: tuple) -> StubTransactionStore:
        self.batches.append(f"batch-{len(self.batches)}")
        self._rows[self.batches[-1]] = [
            (customer_id, datetime(2022, 1, day), *rest, Decimal(5))
            for customer_id, day, *rest in rows
        ]
        return self

    def signed_rows(self, batch_id: str):
        schema = "global_customer_id long, transaction_date timestamp_ntz, product_id string, sign int, amount decimal"
        df = create_df(self._spark, self._rows[batch_id], schema)
        return df.withColumns({"status": lit("completed"), "channel": lit("web")})


def test_retractions_recompute_max_and_distinct_count_for_affected_customers_only(
    spark, into, monkeypatch
):
    feature_store = FeatureStore(spark, into.folder)
    transaction_store = StubTransactionStore(spark)
    history = [
        (1, 1, "a", 1),
        (1, 2, "a", 1),
        (1, 8, "b", 1),
        (2, 3, "a", 1),
        (3, 3, "a", 1),
        (4, 11, "a", 1),
    ]
    feature_store.catch_up(transaction_store.add(*history), date(2022, 1, 10), 0)
    compute_inputs = []
    original_compute = FeatureStore._computed
    monkeypatch.setattr(
        feature_store,
        "_computed",
        lambda counts_df, cutoff: compute_inputs.append(counts_df)
        or original_compute(counts_df, cutoff),
    )
    feature_store.catch_up(
        transaction_store.add((1, 8, "b", -1), (1, 1, "a", -1), (2, 3, "a", -1)),
        date(2022, 1, 12),
        1,
    )

    expected_features = {
        1: (10, 1, 5, 1, 1.0),
        3: (9, 1, 5, 1, 1.0),
        4: (1, 1, 5, 1, 1.0),
    }
    assert_same_rows(
        feature_store.read(),
        [(customer_id, *values) for customer_id, values in expected_features.items()],
    )
    expected_log = [
        (1, 1, "update", *expected_features[1]),
        (1, 2, "remove", *[None] * 5),
        (1, 4, "add", *expected_features[4]),
    ]
    assert_same_rows(feature_store.log(), expected_log)
    assert sorted(collect_tuples(compute_inputs[0].select("global_customer_id"))) == [
        (1,),
        (4,),
    ]
