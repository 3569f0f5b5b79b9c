"""Each job receives its input out of order across several files, and crashes once before Spark commits a micro-batch."""

from __future__ import annotations

import random
import shutil
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    append_source_file,
    get_input_rows_by_stage,
    collect_tuples,
)
from txlake.sources.batches import MAX_APPEND_BATCHES, BatchTable
from txlake.sources.tables import SCHEMAS, Sources
from txlake.streaming import queries
from txlake.streaming.change_events import HourlyActivity, PendingResolution
from txlake.streaming.current_state import StatusTotals


@pytest.mark.parametrize(
    ("query", "feed", "statement"),
    [
        (queries.stream_daily_summary, "landing_transactions", "daily_summary"),
        (queries.stream_changes, "f2_changes", "merged_transactions"),
        (queries.stream_status_totals, "f2_changes", "status_totals"),
        (queries.stream_hourly_activity, "f2_changes", "hourly_activity"),
        (queries.stream_quality_alerts, "f2_changes", "hourly_quality_alerts"),
        (queries.stream_code_mapping, "f2_changes", "canonical_change_log"),
        (queries.stream_pending_resolution, "f2_changes", "pending_resolution"),
    ],
)
def test_stream_matches_batch_after_crash(
    spark, odd_tables, tmp_path, into, monkeypatch, query, feed, statement
):
    source_dir = tmp_path / "sources"
    for table in SCHEMAS.keys() - {feed}:
        shutil.copytree(
            Path(odd_tables, f"{table}.parquet"), source_dir / f"{table}.parquet"
        )
    feed_rows = connect_duckdb(odd_tables).table(feed).to_arrow_table()
    shuffled_indices = random.Random(4).sample(
        range(feed_rows.num_rows), feed_rows.num_rows
    )

    append_source_file(source_dir, feed, feed_rows.take(shuffled_indices[0::3]))
    query(spark, str(source_dir), into)

    original_write = BatchTable._write

    def crash_after_writing(table, df, batch_id, kind):
        written = original_write(table, df, batch_id, kind)
        if batch_id == "batch-1":
            raise InterruptedError
        return written

    append_source_file(source_dir, feed, feed_rows.take(shuffled_indices[1::3]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(BatchTable, "_write", crash_after_writing)
        query(spark, str(source_dir), into)

    append_source_file(source_dir, feed, feed_rows.take(shuffled_indices[2::3]))
    assert_matches_sql(query(spark, str(source_dir), into), odd_tables, statement)


@pytest.mark.parametrize(
    "query", [queries.stream_hourly_activity, queries.stream_pending_resolution]
)
def test_source_without_files_returns_empty_table(spark, tmp_path, into, query):
    (tmp_path / "f2_changes.parquet").mkdir()
    result_df = query(spark, str(tmp_path), into)
    assert result_df.count() == 0 and len(result_df.columns) > 4


def test_results_are_compacted_and_late_rows_counted_once(spark, tmp_path, into):
    num_batches = MAX_APPEND_BATCHES + 4
    for batch in range(num_batches):
        change_seqs = batch, batch // 2, 0
        inserts = [
            {"change_seq": n, "op": "I", "committed_at": datetime(2022, 1, 1, n % 2)}
            for n in change_seqs
        ]
        append_source_file(tmp_path, "f2_changes", inserts)
    file_per_batch_stream = Sources(spark, str(tmp_path)).stream(
        "f2_changes", batch_bytes=1
    )
    hourly_df = HourlyActivity(spark, into.folder).catch_up(file_per_batch_stream)
    assert sorted((row[0].hour, row[3]) for row in collect_tuples(hourly_df)) == [
        (0, num_batches // 2),
        (1, num_batches // 2),
    ]
    results_table = BatchTable(spark, into.path("results"))
    assert (
        len(results_table.batches) == num_batches
        and len(results_table.folders) <= MAX_APPEND_BATCHES + 1
    )


def test_rows_read_per_batch_are_independent_of_state_size(spark, tmp_path):
    metrics = []
    for size in (20_000, 200_000):
        base_dir = tmp_path / str(size)
        sources = Sources(spark, str(tmp_path / str(size)))
        append_source_file(
            base_dir,
            "f2_transactions",
            spark.range(size).toDF("transaction_id").toArrow(),
        )
        append_source_file(base_dir, "f2_changes", [])
        job = StatusTotals(
            spark, str(base_dir / "totals"), sources.stream("f2_transactions")
        )
        job.catch_up(sources.stream("f2_changes"))

        deleted_ids = range(0, size, size // 100)
        append_source_file(
            base_dir,
            "f2_changes",
            [
                {"change_seq": txn_id, "op": "D", "transaction_id": txn_id}
                for txn_id in deleted_ids
            ],
        )
        prior_stages, query = get_input_rows_by_stage(spark), job.start(
            sources.stream("f2_changes")
        )
        query.awaitTermination()
        state_rows_updated = sum(
            operator.numRowsUpdated for operator in query.lastProgress.stateOperators
        )
        metrics.append(
            (
                sum(
                    num_rows
                    for stage, num_rows in get_input_rows_by_stage(spark).items()
                    if stage > max(prior_stages)
                ),
                state_rows_updated,
            )
        )
        assert collect_tuples(job.read()) == [(None, None, None, size - 100, None)]
    assert metrics[0] == metrics[1] and 100 <= metrics[0][0] < 200


def change(seq: int, transaction_id: int, op: str, status: str | None) -> dict:
    """Build a CDC event committed ``seq`` seconds after the start of 2023."""
    commit_fields = {
        "change_seq": seq,
        "committed_at": datetime(2023, 1, 1) + timedelta(seconds=seq),
    }
    return {
        **commit_fields,
        "op": op,
        "transaction_id": transaction_id,
        "transaction_status": status,
    }


def test_resolution_is_independent_of_how_changes_are_batched(spark, tmp_path, into):
    history = [
        ("D", None),
        ("I", "PE"),
        ("U", "ap "),
        ("D", None),
        ("I", "PE"),
        ("U", "RE"),
    ]
    batch_assignments = list(product(range(3), repeat=len(history)))
    for batch in range(3):
        batch_events = (
            (n, step)
            for n, assignment in enumerate(batch_assignments)
            for step in range(len(history))
            if assignment[step] == batch
        )
        append_source_file(
            tmp_path,
            "f2_changes",
            [change(10 * n + step, n, *history[step]) for n, step in batch_events],
        )
        result_df = queries.stream_pending_resolution(spark, str(tmp_path), into)
    actual = collect_tuples(
        result_df.select("transaction_id", "outcome", "new_status", "wait_seconds")
    )
    assert sorted(actual) == [
        (n, "resolved", "AP", 1.0) for n in range(len(batch_assignments))
    ]


def test_resolution_rows_read_are_independent_of_transaction_count(spark, tmp_path):
    input_row_counts = []
    for size in (5_000, 50_000):
        base_dir = tmp_path / str(size)
        sources = Sources(spark, str(tmp_path / str(size)))
        job, next_seq = PendingResolution(spark, str(base_dir / "pending")), 2 * size
        inserts = [change(2 * n, n, "I", "PE") for n in range(size)]
        approvals = [change(2 * n + 1, n, "U", "AP") for n in range(1, size, 2)]
        changes_around_late_insert = [
            change(next_seq, -1, "D", None),
            change(next_seq + 2, -1, "U", "CA"),
            change(next_seq + 3, -1, "D", None),
        ]
        for changes in inserts + approvals, changes_around_late_insert:
            append_source_file(base_dir, "f2_changes", changes)
            job.catch_up(sources.stream("f2_changes"))

        sparse_updates = [
            change(next_seq + 4 + n, n, "U", "RE") for n in range(0, size, size // 100)
        ]
        append_source_file(
            base_dir,
            "f2_changes",
            [*sparse_updates, change(next_seq + 1, -1, "I", "PE")],
        )
        prior_stages = get_input_rows_by_stage(spark)
        job.start(sources.stream("f2_changes")).awaitTermination()
        input_row_counts.append(
            sum(
                num_rows
                for stage, num_rows in get_input_rows_by_stage(spark, 200).items()
                if stage > max(prior_stages)
            )
        )
        status_counts = dict(collect_tuples(job.read().groupBy("new_status").count()))
        assert status_counts == {
            "AP": size // 2,
            "RE": 100,
            "CA": 1,
            None: size // 2 - 100,
        }
    assert (
        input_row_counts[0] == input_row_counts[1] and 100 <= input_row_counts[0] < 500
    )
