"""Tests for reading drop-folder files in input splits."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    lit,
    regexp_extract,
    size,
    spark_partition_id,
    split,
)

from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    append_source_file,
    create_df,
    settings,
    collect_tuples,
)
from txlake.plans.landing import drops, queries
from txlake.sources.files import file_key
from txlake.sources.tables import LANDING_COLUMNS

HEADER = b"id,name,company_id,created_at"
# Synthetic files, most of them deliberately malformed.
LINES = [
    b'1,"Sol, ""SA""",c1,2022-01-01',
    b"",
    b'2,"open,c2,2022',
    b"3,short",
    b'4,\xc3\xb1\xff,"",',
    b'5,"a\rb",c,\r',
]
FILES = [
    b"\n".join([HEADER, *LINES * 40]),
    b"\xef\xbb\xbf"
    + b"\r\n".join(
        [
            b' created_at ,extra,"company_id\r",name,id',
            *[b"2022-02-02,x,c3,Luna,6"] * 30,
            b"",
        ]
    ),
    b"\r\n" * 300 + HEADER + b"\n7," + b"long" * 200 + b",c4,2022-03-03\n8,last,c5,",
    b"id,name\n" + b"9,refused\n" * 60,
    HEADER + b",id\n1,2,3,4,5\n",
    b'"id,name\n1,2\n',
    HEADER,
    b"\r\n\n",
    b"",
]


@pytest.mark.parametrize(
    ("split_bytes", "plan"), [(1 << 20, {}), (97, LARGE_INPUT_CONF)]
)
def test_split_read_matches_whole_file_read(spark, tmp_path: Path, split_bytes, plan):
    for file_id, content in enumerate(FILES):
        (tmp_path / f"{file_id}.csv").write_bytes(content)
    whole_files_df = drops.read_folder(spark, str(tmp_path)).withColumn(
        "file_id", left("file_name", lit(1))
    )

    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes), **plan}
    ):
        scan_df = drops.scan_folder(spark, str(tmp_path))
        num_partitions = (
            scan_df.where(col("_metadata.file_name") == "0.csv")
            .select(spark_partition_id())
            .distinct()
            .count()
        )
        paths_df = create_df(
            spark, [(file_key(uri),) for uri in scan_df.inputFiles()], "path string"
        )
        decoded_df = drops.decode(scan_df, paths_df).withColumn(
            "file_id", regexp_extract("path", r"(\d)\.csv\z", 1)
        )
        decoded_df = spark.createDataFrame(decoded_df.toArrow())

    assert num_partitions >= len(FILES[0]) // split_bytes
    valid_df = decoded_df.where("line IS NOT NULL AND problem IS NULL").select(
        "file_id", *LANDING_COLUMNS
    )
    malformed_df = decoded_df.dropna(subset="problem").select(
        "file_id", "line_number", "line", "problem"
    )
    assert (
        valid_df.count(),
        malformed_df.count(),
        decoded_df.where("line IS NULL").count(),
    ) == (152, 80, len(FILES))
    assert_same_rows(valid_df, collect_tuples(drops.readable_rows(whole_files_df)))
    assert_same_rows(
        malformed_df, collect_tuples(drops.malformed_lines(whole_files_df))
    )
    rejected_df = decoded_df.dropna(subset="refusal").select("file_id", "refusal")
    assert_same_rows(rejected_df, collect_tuples(drops.refused_files(whole_files_df)))
    assert ("8", "no readable header") in collect_tuples(rejected_df)


def test_large_files_are_read_in_bounded_chunks_with_same_results(
    spark, tmp_path: Path, monkeypatch
):
    for file_id, content in enumerate(FILES):
        (tmp_path / f"drop {file_id}.csv").write_bytes(content)
    monkeypatch.setattr(drops, "PART_LINES", 7)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        chunked_df = drops.read_folder(spark, str(tmp_path), whole_bytes=2)
    whole_files_df = drops.read_folder(spark, str(tmp_path))

    assert chunked_df.agg(F.max(size(split("content", "\n")))).first()[0] == 1 + 7
    assert drops.check_against_feed(chunked_df).count() == len(FILES)
    for transform in (
        drops.readable_rows,
        drops.malformed_lines,
        drops.refused_files,
        drops.check_against_feed,
    ):
        assert_same_rows(
            transform(chunked_df), collect_tuples(transform(whole_files_df))
        )


def test_incremental_refresh_does_not_reprocess_large_file(
    spark, tmp_path: Path, into, monkeypatch
):
    drop_dir = tmp_path / "drops"
    drop_dir.mkdir()
    (drop_dir / "large.csv").write_bytes(HEADER + b"\n1,Sol,c1,2022-01-01" * 5_000)
    append_source_file(
        tmp_path,
        "landing_transactions",
        [{"id": "0", "name": "Sol", "created_at": "2022-01-01"}],
    )
    monkeypatch.setattr(
        drops, "read_folder", partial(drops.read_folder, whole_bytes=100)
    )

    def refresh_totals() -> list[tuple]:
        summary_df = queries.incremental_summary_refresh(
            spark, str(tmp_path), into, str(drop_dir)
        )
        return collect_tuples(summary_df.select("total_records"))

    assert refresh_totals() == [(5_001,)]
    (drop_dir / "small.csv").write_bytes(HEADER + b"\n2,Sol,c1,2022-01-01")
    monkeypatch.setattr(
        drops, "scan_folder", lambda *_: pytest.fail("The large file was read again")
    )
    assert refresh_totals() == [(5_002,)]
