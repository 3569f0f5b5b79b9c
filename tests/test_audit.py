from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    append_source_file,
    create_df,
    records,
    collect_tuples,
)
from txlake.operators.faults import isolate_failures
from txlake.plans.ingestion.audit import AuditLog
from txlake.plans.ingestion.batch_checks import AuditedSource, audited_sources
from txlake.sources.tables import Sources

ROWS_SCHEMA = "extracted_at timestamp_ntz, v int"
AUDIT_COLUMNS = ("extracted_at", "status", "rows_read", "rows_rejected")


def nightly_extract_time(day_offset: int) -> datetime:
    return datetime(2022, 1, 1, 2, 30) + timedelta(days=day_offset)


def test_isolate_failures_finds_all_failures_with_at_most_two_attempts_per_item(spark):
    for failing_items in (set(), {0, 17, 364}, set(range(0, 365, 2)), set(range(365))):
        attempted_items = []

        def process_group(group):
            attempted_items.extend(group)
            if failing_items.intersection(group):
                raise PySparkException("[BAD_INPUT] made up\nstack")
            return group

        successful_groups, errors = isolate_failures(spark, range(365), process_group)
        assert (
            errors == dict.fromkeys(failing_items, "[BAD_INPUT] made up")
            and max(Counter(attempted_items).values()) <= 2
        )
        assert sorted(item for group in successful_groups for item in group) == sorted(
            set(range(365)) - failing_items
        )


def test_only_bad_batches_are_marked_failed(spark, into):
    bad_batches = {3, 92, 300}
    df = create_df(
        spark,
        [
            (nightly_extract_time(n), v)
            for n in range(365)
            for v in (0, -1 if n in bad_batches else 1)
        ],
        ROWS_SCHEMA,
    )
    audit = AuditLog(spark, into.folder, "team")
    is_rejected = when(col("v") < 0, raise_error("negative")).otherwise(col("v") == 0)
    audit.audit_extracts(df, AuditedSource("S", "t", is_rejected))
    expected = [
        (
            (nightly_extract_time(n), "Failed", 2, None)
            if n in bad_batches
            else (nightly_extract_time(n), "Success", 2, 1)
        )
        for n in range(365)
    ]
    assert_same_rows(audit.read().select(*AUDIT_COLUMNS), expected)
    assert ["negative" in row["error"] for row in records(audit.failures())] == [
        True
    ] * 3


def test_recounts_batches_with_new_rows_and_keeps_records_of_expired_batches(
    spark, into
):
    audit = AuditLog(spark, into.folder, "team")
    source = AuditedSource("S", "t", col("v") == 0)
    audit.audit_extracts(
        create_df(
            spark,
            [
                (nightly_extract_time(0), 1),
                (nightly_extract_time(1), 1),
                (nightly_extract_time(1), 0),
                (nightly_extract_time(2), 1),
            ],
            ROWS_SCHEMA,
        ),
        source,
    )
    audit.audit_extracts(
        create_df(
            spark,
            [
                (nightly_extract_time(1), 1),
                (nightly_extract_time(2), 1),
                (nightly_extract_time(2), 1),
                (nightly_extract_time(2), 0),
            ],
            ROWS_SCHEMA,
        ),
        source,
    )
    expected = [
        (nightly_extract_time(0), "Success", 1, 0),
        (nightly_extract_time(1), "Success", 2, 1),
        (nightly_extract_time(2), "Success", 3, 1),
    ]
    assert_same_rows(audit.read().select(*AUDIT_COLUMNS), expected)


def test_corrupt_files_fail_only_their_own_batches_until_repaired(
    spark, tmp_path, into
):
    data_dir = tmp_path / "it's 100% odd"
    table = "f3_transactions"
    for day_offsets in ([0, 1], [1, 2], [3]):
        append_source_file(
            data_dir,
            table,
            [{"extracted_at": nightly_extract_time(n)} for n in day_offsets],
        )
    wrong_schema_file, truncated_file = (
        data_dir / f"{table}.parquet" / f"part-{n}.parquet" for n in (1, 2)
    )
    original_bytes = {
        file: file.read_bytes() for file in (wrong_schema_file, truncated_file)
    }
    # Deliberately corrupt both files.
    pq.write_table(
        create_arrow_table(
            [(nightly_extract_time(n), "x") for n in (1, 2)],
            "extracted_at timestamp_ntz, amount string",
        ),
        wrong_schema_file,
    )
    truncated_file.write_bytes(original_bytes[truncated_file][:100])

    audit = AuditLog(spark, into.folder, "team")
    audit.audit_extracts(
        Sources(spark, str(data_dir)).read(table), audited_sources()[table]
    )
    expected_failures = [
        (nightly_extract_time(1), "Failed", 2, None),
        (nightly_extract_time(2), "Failed", 1, None),
        (None, "Failed", None, None),
    ]
    assert_same_rows(
        audit.read().select(*AUDIT_COLUMNS),
        [(nightly_extract_time(0), "Success", 1, 1), *expected_failures],
    )
    errors = dict(collect_tuples(audit.failures().select("extracted_at", "error")))
    assert (
        wrong_schema_file.name in errors[nightly_extract_time(1)]
        and truncated_file.name in errors[None]
    )

    for file, content in original_bytes.items():
        file.write_bytes(content)
    audit.audit_extracts(
        Sources(spark, str(data_dir)).read(table), audited_sources()[table]
    )
    expected = [
        (nightly_extract_time(n), "Success", row_count, row_count)
        for n, row_count in enumerate([1, 2, 1, 1])
    ]
    assert_same_rows(audit.read().select(*AUDIT_COLUMNS), expected)
