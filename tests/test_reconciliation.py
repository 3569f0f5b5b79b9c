"""Test reconciliation of the lake against sources with late-arriving, updated and expired rows."""

from __future__ import annotations

import shutil
import uuid
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, create_df, collect_tuples
from txlake.errors import ReconciliationError
from txlake.operators.digests import compute_digests
from txlake.plans.ingestion.drift import SourceReplica
from txlake.sources.batches import BatchTable, UpsertTable
from txlake.sources.extracts import ExtractLedger, PeriodDigestStore

EXTRACT_SCHEMA = "id int, extracted_at timestamp_ntz"
TRANSACTIONS_SCHEMA = (
    "transaction_id bigint, channel string, currency string, updated_at timestamp_ntz"
)


def day(day_of_month: int, minute: int = 0) -> datetime:
    return datetime(2022, 1, day_of_month, 8, minute)


def test_digest_ignores_row_order_but_not_duplicates_or_null_position(spark):
    datasets = [
        [("a", None), ("b", "")],
        [("b", ""), ("a", None)],
        [(None, "a"), ("b", "")],
        [("a", None), ("b", None)],
    ]
    datasets += [[("a", None)] * 2, [("b", "")] * 2]
    digests = [
        collect_tuples(
            compute_digests(create_df(spark, rows, "x string, y string"), lit("all"))
        )
        for rows in datasets
    ]
    assert (
        digests[0] == digests[1]
        and len({digest[0] for digest in digests}) == len(datasets) - 1
    )


def test_late_rows_from_expiring_source_are_ingested_once_without_scanning_history(
    spark, into
):
    raw_table = BatchTable(spark, into.path("raw"))

    def ingest(*rows: tuple) -> list[int] | None:
        digest_store = PeriodDigestStore(
            raw_table, into.path("digests"), "extracted_at"
        )
        if (
            new_df := digest_store.undelivered(create_df(spark, rows, EXTRACT_SCHEMA))
        ) is None:
            return None
        appended_df = raw_table.append(new_df, f"run-{len(raw_table.batches)}")
        digest_store.record()
        return sorted(row_id for row_id, _ in collect_tuples(appended_df))

    def corrupt_batches(*batches: int) -> None:
        """Corrupt the given raw batches so that any attempt to read them fails."""
        for batch in batches:
            for file in raw_table.read_batch(f"run-{batch}").inputFiles():
                Path(urlparse(file).path).write_text("no Parquet")

    assert ingest((0, day(1))) == [0]
    corrupt_batches(0)
    assert ingest((0, day(1)), (1, day(2)), (2, day(2)), (9, None)) == [1, 2, 9]
    # Same timestamp and row count as the previous extract, but different rows.
    assert ingest((0, day(1)), (3, day(2)), (4, day(2)), (9, None)) == [3, 4]
    assert ingest((3, day(2)), (4, day(2)), (4, day(2)), (9, None), (9, None)) == [4, 9]
    assert ingest((4, day(2))) is None
    corrupt_batches(1, 2, 3)
    assert ingest((4, day(2)), (5, day(3))) == [5]


def test_extract_with_same_count_but_different_rows_is_reloaded(spark, into):
    ledger = ExtractLedger(spark, into.folder)
    loaded_ids = []
    for ids in ((1, 2), (2, 1), (3, 4)):
        extract_df = create_df(
            spark, [(row_id, day(1)) for row_id in ids], EXTRACT_SCHEMA
        )
        ledger.load_pending(
            extract_df,
            lambda pending_df, _: loaded_ids.append(
                sorted(row_id for row_id, _ in collect_tuples(pending_df))
            ),
        )
    assert loaded_ids == [[1, 2], [3, 4]]


def test_drift_is_reported_and_repaired_exactly_once_despite_crash(
    spark, into, monkeypatch, as_if_large
):
    unchanged = [
        (1, "WEB", "MXN", day(9)),
        (2, None, None, None),
        (3, "ATM", "MXN", day(1)),
    ]
    retention_cutoff = day(5, 30)
    expired = [(4, "WEB", "MXN", day(2)), (5, "WEB", "MXN", day(5, 29))]
    deleted = [(6, "WEB", "MXN", retention_cutoff), (7, "WEB", "MXN", None)]
    stale = [
        (8, "WEB", "MXN", day(6)),
        (9, "X", None, day(7)),
        (10, "WEB", "MXN", day(3)),
    ]
    current = [
        (8, "web", "MXN ", day(6)),
        (9, None, "X", day(7)),
        (10, "WEB", "MXN", day(8)),
        (11, "", "", day(5, 40)),
    ]
    replica = SourceReplica(spark, into.folder)
    source_df = create_df(spark, [*unchanged, *current], TRANSACTIONS_SCHEMA)
    replica.initialize(
        create_df(spark, [*unchanged, *expired, *deleted, *stale], TRANSACTIONS_SCHEMA)
    )
    crashed_folder = shutil.copytree(into.folder, f"{into.folder}-stopped")

    expected_report = [
        (6, "deleted", [], retention_cutoff, None),
        (7, "deleted", [], None, None),
        (8, "stale", ["channel", "currency"], day(6), day(6)),
        (9, "stale", ["channel", "currency"], day(7), day(7)),
        (10, "stale", ["updated_at"], day(3), day(8)),
        (11, "missing", [], None, day(5, 40)),
    ]
    assert_same_rows(replica.repair(source_df, retention_cutoff), expected_report)
    files_before = set(Path(into.folder).rglob("*"))
    assert (
        replica.repair(source_df, retention_cutoff).isEmpty()
        and set(Path(into.folder).rglob("*")) == files_before
    )
    with pytest.raises(ReconciliationError, match="exactly once"):
        replica.repair(source_df.union(source_df.limit(1)), retention_cutoff)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            UpsertTable,
            "merge",
            lambda table, rows, batch, *_, **__: batch == "start" or 1 / 0,
        )
        SourceReplica(spark, crashed_folder).repair(source_df, retention_cutoff)
    assert_same_rows(
        SourceReplica(spark, crashed_folder).read(),
        [*unchanged, *expired, *deleted, *stale],
    )
    SourceReplica(spark, crashed_folder).repair(source_df, retention_cutoff)
    for folder in (into.folder, crashed_folder):
        assert_same_rows(
            SourceReplica(spark, folder).read(), [*unchanged, *expired, *current]
        )
        assert SourceReplica(spark, folder).differences().count() == len(
            expected_report
        )
        alerts_df = spark.read.parquet(f"{folder}/alerts").select("message")
        assert collect_tuples(alerts_df) == [
            ("repair-1: 1 missing, 3 stale, 2 deleted",)
        ]
