from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import compress
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    append_source_file,
    create_df,
    get_physical_plan,
    records,
    settings,
    run_reference_sql,
    collect_tuples,
)
from txlake.errors import MalformedFileError, ReconciliationError
from txlake.functions.text import WHITESPACE
from txlake.plans.landing import cleaning, drops, quality, queries, refresh, summary
from txlake.sources.parquet import Version
from txlake.sources.tables import LANDING_COLUMNS, REQUIRED_LANDING_COLUMNS, Sources
from txlake.sources.text_formats import WRITE_OPTIONS, read_csv

# Synthetic (id, name, company_id, created_at) rows, followed by their hand-computed summary.
FEED_ROWS = [
    ("u1", "Acme Sur", "c1", "2019-03-16"),
    ("u2", "  acme   sur ", " c1\t", "2019-03-16T23:59:59"),
    (None, "\tACME Sur", "C1", "2019-03-16 08:00:00"),
    (" ", "Acme Sur", "  ", "2019/03/16"),
    ("u3", "Acme Sur", None, "2019-03-17"),
    ("u4", "Acme Sur", "c1", "2019-02-30"),
    ("u5", "acme sur", "c2", None),
    ("u6", None, "c3", "2019-03-16"),
    ("", " \t", "c3", "2019-03-16"),
    ("u7", "peña", "c 4", "2019-03-17"),
    ("u7", "PEÑA", "c  4", "2019-03-17"),
    (None, "", "", "not a date"),
]
EXPECTED_SUMMARY = [
    (None, None, 1, 1, 0, 1, 1),
    ("ACME SUR", None, 2, 0, 2, 0, 2),
    (None, date(2019, 3, 16), 2, 0, 1, 0, 0),
    ("ACME SUR", date(2019, 3, 16), 4, 1, 2, 1, 0),
    ("ACME SUR", date(2019, 3, 17), 1, 0, 0, 1, 0),
    ("PEÑA", date(2019, 3, 17), 2, 0, 2, 0, 0),
]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.clean_transactions, "clean_transactions"),
        (queries.quality_profile, "quality_profile"),
        (queries.daily_summary, "daily_summary"),
        (queries.summary_preview, "summary_preview"),
        (queries.publish_summary_table, "published_summary"),
        (queries.partitioned_summary_write, "daily_summary"),
        (queries.landing_silver_etl, "silver_landing_rows"),
        (queries.quarantine_rejects, "rejected_rows"),
        (queries.mend_rejected_rows, "mended_rejects"),
        (queries.rule_report, "rule_report"),
        (queries.triage_rows, "triage_rows"),
        (queries.quality_alerts, "quality_alerts"),
        (queries.amount_outliers, "amount_outliers"),
        (queries.repair_dates, "repaired_dates"),
        (queries.company_name_conflicts, "company_name_conflicts"),
        (queries.canonical_company_names, "canonical_company_names"),
        (queries.company_payment_indicators, "company_payment_indicators"),
    ],
)
def test_matches_reference_sql(spark, odd_tables, query, statement):
    assert_matches_sql(query(spark, odd_tables), odd_tables, statement)


@pytest.mark.parametrize(
    "query", [queries.amount_outliers, queries.canonical_company_names]
)
def test_matches_reference_sql_with_skewed_company_keys(
    spark, odd_tables, as_if_large, query
):
    assert_matches_sql(query(spark, odd_tables), odd_tables, query.__name__)


def test_summary_prunes_columns_and_avoids_python_udfs(spark, tables):
    plan = get_physical_plan(queries.daily_summary(spark, tables))
    assert "struct<id:string,name:string,company_id:string,created_at:string>" in plan
    assert "Python" not in plan and plan.count("Exchange") == 2


def write_feed(folder: Path, rows) -> str:
    with open(folder / "feed.csv", "w", newline="", encoding="utf-8") as file:
        file.write("id, name ,company_id,created_at\r\n")
        for row in rows:
            file.write(
                ",".join("" if value is None else f'"{value}"' for value in row)
                + "\r\n"
            )
    return str(folder / "feed.csv")


def test_summary_job_writes_publishes_and_overwrites_output(spark, tmp_path, into):
    job_args = (
        spark,
        str(tmp_path / "feed.csv"),
        into.path("summary"),
        into.table("tbl_data"),
    )
    with pytest.raises(FileNotFoundError, match="feed.csv"):
        summary.run_summary_job(*job_args)
    write_feed(tmp_path, [])
    assert set(summary.run_summary_job(*job_args).totals.values()) == {0}

    write_feed(tmp_path, FEED_ROWS)
    result = summary.run_summary_job(*job_args)
    assert result.totals == dict(
        groups=6,
        rows=12,
        null_ids=2,
        blank_names=3,
        blank_company_ids=3,
        invalid_dates=3,
    )
    assert collect_tuples(result.stored) == EXPECTED_SUMMARY
    assert_same_rows(
        spark.sql(f"SELECT * FROM {into.table('tbl_data')}"),
        [row[:5] for row in EXPECTED_SUMMARY],
    )


def test_summary_job_keeps_previous_output_when_reconciliation_fails(
    spark, tmp_path, into, monkeypatch
):
    job_args = (
        spark,
        write_feed(tmp_path, FEED_ROWS),
        into.path("summary"),
        into.table("tbl_data"),
    )
    summary.run_summary_job(*job_args)
    monkeypatch.setattr(
        summary, "clean", lambda df: cleaning.clean(df.dropna(subset="id"))
    )
    with pytest.raises(ReconciliationError, match="expected 12, found 10"):
        summary.run_summary_job(*job_args)
    assert_same_rows(
        Version.current(spark, into.path("summary")).rows, EXPECTED_SUMMARY
    )
    assert_same_rows(
        spark.table(into.table("tbl_data")), [row[:5] for row in EXPECTED_SUMMARY]
    )


@pytest.mark.parametrize(
    ("lines", "multi_line"),
    [
        ('u1,"Acme\nSur",c1,2019-03-16', False),
        ('u1,Acme,c1,"2019\nu2,Acme,C1,x"', False),
        ("u1,Acme,Sur,c1,2019-03-16", False),
        ("u1,Acme", False),
        ("u1,Acme,Sur,c1,2019-03-16", True),
        ('u1,Acme,c1,"2019-03-16\nu2,Acme,c1,2019-03-16', True),
    ],
)
def test_summary_job_rejects_malformed_file_and_alerts(
    spark, tmp_path, into, lines, multi_line
):
    # One valid row followed by deliberately malformed lines.
    (tmp_path / "feed.csv").write_text(
        f"id,name,company_id,created_at\nu0,Acme,c0,2019-03-16\n\n{lines}\n"
    )
    with pytest.raises(MalformedFileError, match="feed.csv") as exc_info:
        summary.run_summary_job(
            spark,
            str(tmp_path / "feed.csv"),
            into.path("summary"),
            into.table("t"),
            None,
            multi_line,
        )
    assert multi_line or "lines don't hold 4 whole fields" in str(exc_info.value)
    assert not Path(into.path("summary")).exists()
    assert collect_tuples(
        spark.read.parquet(into.path("summary_alerts")).select("kind")
    ) == [("run_failed",)]


def test_landing_files_are_ingested_from_directory(spark, tmp_path, into):
    (tmp_path / "drops" / "monday").mkdir(parents=True)
    header = "\ufeffid,name,company_id,created_at\r\n"
    (tmp_path / "drops" / "monday" / "a.CSV").write_text(
        f"{header}u1,Peña,c1,2019-03-16\r\nu2,short\r\n", "utf-8"
    )
    (tmp_path / "drops" / "b.csv").write_text("id\nu3\n")
    (tmp_path / "drops" / "notes.txt").write_text("no drop")
    ingested_df = queries.landing_csv_ingest(
        spark, "unused", into, str(tmp_path / "drops")
    )
    assert collect_tuples(ingested_df.select("id", "name")) == [("u1", "Peña")]
    assert [
        spark.read.parquet(into.path(f"drops/{name}")).count()
        for name in ("malformed_lines", "refused_files")
    ] == [1, 1]


def test_single_line_csv_is_read_in_multiple_partitions(spark, tmp_path, into):
    (tmp_path / "feed.csv").write_text(
        "id,name,company_id,created_at\r\r\n" + 'u1,5" disks,"c,1",\r\r\n' * 1_000
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert read_csv(spark, str(tmp_path / "feed.csv")).rdd.getNumPartitions() > 4
        result = summary.run_summary_job(
            spark, str(tmp_path / "feed.csv"), into.path("summary"), into.table("t")
        )
    assert collect_tuples(result.stored) == [('5" DISKS', None, 1_000, 0, 1, 0, 1_000)]


def test_summary_job_reads_edge_case_values_from_csv(spark, odd_tables, into):
    Sources(spark, odd_tables).read("landing_transactions").write.options(
        **WRITE_OPTIONS["csv"]
    ).csv(into.path("feed"))
    result = summary.run_summary_job(
        spark,
        into.path("feed"),
        into.path("summary"),
        into.table("t"),
        "\n",
        multi_line=True,
    )
    assert_matches_sql(result.stored, odd_tables, "daily_summary")


def test_silver_job_alerts_on_failure_and_high_reject_rate(spark, tmp_path, into):
    output_paths = into.path("silver"), into.path("rejected"), into.path("alerts")
    source_path = Sources(spark, str(tmp_path / "in")).path("landing_transactions")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        quality.run_silver_job(spark, source_path, *output_paths)
    append_source_file(
        tmp_path / "in",
        "landing_transactions",
        [{"amount": "1", "created_at": "2022-01-01"}] * 9 + [{}],
    )
    for _ in range(2):
        result = quality.run_silver_job(spark, source_path, *output_paths)
        assert (result.accepted_rows, result.rejected_rows) == (9, 1)
    assert (Path(output_paths[0]) / "created_date=2022-01-01").is_dir()
    alerts = records(spark.read.parquet(output_paths[2]))
    assert Counter(row["kind"] for row in alerts) == {
        "run_failed": 1,
        "too_many_rejects": 2,
    }


def test_surrogate_keys_are_unique_and_independent_of_other_rows(spark, odd_tables):
    keyed_rows = collect_tuples(queries.surrogate_keys(spark, odd_tables))
    row_counts = Counter(
        connect_duckdb(odd_tables).sql("FROM landing_transactions").fetchall()
    )
    expected = [
        (*row, row[0] is None, occurrence)
        for row, count in row_counts.items()
        for occurrence in range(1, count + 1)
    ]
    assert_same_rows([row[1:] for row in keyed_rows], expected)
    assert len({row[0] for row in keyed_rows}) == len(keyed_rows)
    subset_df = (
        Sources(spark, odd_tables)
        .read("landing_transactions")
        .where(col("status") == "paid")
        .repartition(3)
    )
    assert set(collect_tuples(cleaning.with_surrogate_keys(subset_df))) < set(
        keyed_rows
    )


def test_similar_company_names_and_groups_match_brute_force(spark, odd_tables):
    counts = Counter(
        row["name_clean"]
        for row in run_reference_sql(odd_tables, "clean_transactions")
        if row["name_clean"]
    )
    pairs = brute_force.find_similar_pairs(counts)
    assert_same_rows(
        queries.similar_company_names(spark, odd_tables),
        [(a, b, d, counts[a], counts[b]) for a, b, d in pairs],
    )
    expected = [
        (
            name,
            counts[name],
            min(group, key=lambda n: (-counts[n], n)),
            len(group),
            sum(counts[n] for n in group),
        )
        for group in brute_force.components(counts, [pair[:2] for pair in pairs])
        for name in group
    ]
    assert_same_rows(queries.company_name_groups(spark, odd_tables), expected)


def decode(content: str | None) -> tuple[list[str], bool, list[dict | None]]:
    """Parse CSV content into (column names, whether the file is rejected, rows), with None for each malformed row."""
    lines = [
        line
        for line in (line.rstrip("\r") for line in (content or "").split("\n"))
        if line
    ]
    columns = [
        (name or "").strip(WHITESPACE)
        for name in (lines and brute_force.csv_fields(lines[0]) or [])
    ]
    is_rejected = len(set(columns)) < len(columns) or not set(
        REQUIRED_LANDING_COLUMNS
    ) <= set(columns)
    parsed_rows = map(brute_force.csv_fields, lines[1:])
    return (
        columns,
        is_rejected,
        [
            dict(zip(columns, row)) if row and len(row) == len(columns) else None
            for row in parsed_rows
        ],
    )


@pytest.fixture(scope="module")
def decoded(odd_tables):
    return {
        file_id: decode(content)
        for file_id, content in connect_duckdb(odd_tables)
        .sql("SELECT file_id, content FROM landing_files")
        .fetchall()
    }


@pytest.fixture(scope="module")
def dropped_rows(decoded):
    accepted_files = (
        (file_id, lines)
        for file_id, (_, is_rejected, lines) in decoded.items()
        if not is_rejected
    )
    return [
        (file_id, *map(line.get, LANDING_COLUMNS))
        for file_id, lines in accepted_files
        for line in lines
        if line
    ]


def test_landing_files_are_parsed_or_quarantined(
    spark, odd_tables, into, decoded, dropped_rows
):
    ingested = drops.ingest(
        Sources(spark, odd_tables).read("landing_files"), into.folder
    )
    assert_same_rows(ingested.rows, dropped_rows)
    assert_same_rows(
        ingested.refused_files.select("file_id"),
        [(file_id,) for file_id, file in decoded.items() if file[1]],
    )
    malformed = [
        (file_id, line_number)
        for file_id, file in decoded.items()
        for line_number, line in enumerate(file[2], 1)
        if not line and not file[1]
    ]
    assert_same_rows(
        ingested.malformed_lines.select("file_id", "line_number"), malformed
    )


def test_contract_check_reports_violations_and_alerts_on_critical_files(
    spark, odd_tables, into, decoded, dropped_rows, tmp_path
):
    append_source_file(
        tmp_path,
        "landing_transactions",
        [(str(row[0]), *row[2:]) for row in dropped_rows],
    )
    parsed_rows = run_reference_sql(tmp_path, "landing_values")
    invalid_dates = Counter(
        int(row["id"])
        for row in parsed_rows
        if row["created_at"] is not None and row["created_time"] is None
    )
    invalid_amounts = Counter(
        int(row["id"])
        for row in parsed_rows
        if row["amount"] is not None and row["amount_value"] is None
    )
    expected = []
    for file_id, (columns, is_rejected, lines) in decoded.items():
        header_violations = (
            {*LANDING_COLUMNS} - {*columns},
            {*columns} - {*LANDING_COLUMNS},
            {c for c in columns if columns.count(c) > 1},
        )
        error_counts = (
            [None] * 3
            if is_rejected
            else [lines.count(None), invalid_dates[file_id], invalid_amounts[file_id]]
        )
        expected.append(
            (
                file_id,
                *map(sorted, header_violations),
                is_rejected,
                len(lines),
                *error_counts,
            )
        )
    assert_same_rows(queries.landing_contract_check(spark, odd_tables, into), expected)
    assert spark.read.parquet(into.path("alerts")).count() == sum(
        file[1] for file in decoded.values()
    )


def test_incremental_refresh_matches_full_recompute(
    spark, odd_tables, dropped_rows, tmp_path
):
    append_source_file(
        tmp_path,
        "landing_transactions",
        connect_duckdb(odd_tables).sql("FROM landing_transactions").fetchall(),
    )
    append_source_file(
        tmp_path, "landing_transactions", [row[1:] for row in dropped_rows]
    )
    assert_matches_sql(
        queries.incremental_summary_refresh(spark, odd_tables),
        tmp_path,
        "daily_summary",
    )


def test_refresh_resumes_after_failure_and_rewrites_only_affected_partitions(
    spark, into, monkeypatch
):
    def make_landing_files(*days):
        return create_df(
            spark,
            [
                (d, f"id,name,company_id,created_at\nu,peña,c 4,2019-03-{d}")
                for d in days
            ],
            "file_id long, content string",
        )

    def list_summary_files():
        return {path for path in Path(into.folder, "summary").rglob("*.parquet")}

    refresh.IncrementalSummary(spark, into.folder).initialize(
        create_df(
            spark,
            FEED_ROWS,
            "id string, name string, company_id string, created_at string",
        )
    )
    files_before = list_summary_files()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "write_partitioned", lambda *_: 1 / 0)
        refresh.IncrementalSummary(spark, into.folder).refresh(make_landing_files(17))
    incremental_summary = refresh.IncrementalSummary(spark, into.folder)
    incremental_summary.refresh(make_landing_files(17, 18))
    files_after = list_summary_files()
    incremental_summary.refresh(make_landing_files(17, 18))

    assert list_summary_files() == files_after
    assert {path.parent.name for path in files_before ^ files_after} == {
        "created_date=2019-03-17",
        "created_date=2019-03-18",
    }
    upserted_rows = [
        ("PEÑA", date(2019, 3, 17), 3, 0, 2, 0, 0),
        ("PEÑA", date(2019, 3, 18), 1, 0, 1, 0, 0),
    ]
    assert_same_rows(incremental_summary.read(), EXPECTED_SUMMARY[:-1] + upserted_rows)
