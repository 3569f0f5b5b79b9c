from __future__ import annotations

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_physical_plan, collect_tuples
from txlake.sources import parquet
from txlake.sources.catalog import publish, register_table
from txlake.sources.dated import DatePartitionedTable
from txlake.sources.parquet import (
    StagedWrite,
    Version,
    resolve_current_folder,
    replace_folder,
    write_partitioned,
)


@pytest.fixture
def watch(spark, monkeypatch):
    """Snapshot a table's IDs after each subsequent SQL statement to show the state a crash there would leave."""

    def start_recording(table: str) -> list[list]:
        snapshots, original_sql = [], SparkSession.sql

        def run_and_snapshot(session, statement):
            result = original_sql(session, statement)
            snapshots.append(
                sorted(
                    row[0]
                    for row in original_sql(
                        session, f"SELECT id FROM {table}"
                    ).collect()
                )
            )
            return result

        monkeypatch.setattr(SparkSession, "sql", run_and_snapshot)
        return snapshots

    return start_recording


def test_publish_is_atomic_for_sql_readers(spark, into, watch):
    previous_df = publish(spark.range(2), into, "numbers")
    files_before = set(Path(into.folder).rglob("*"))
    snapshots = watch(into.table("numbers"))
    assert publish(
        spark.range(5, 8).withColumn("added", lit(1)), into, "numbers"
    ).columns == ["id", "added"]
    assert snapshots == [[0, 1]] * (len(snapshots) - 1) + [[5, 6, 7]]
    assert files_before < set(Path(into.folder).rglob("*")) and previous_df.count() == 2


def test_date_partitions_are_published_atomically(spark, into, watch):
    dates = [date(2022, 1, 1), date(2022, 1, 2), None]
    table_name = into.table("dated")
    df = create_df(spark, enumerate(dates), "id int, day date")
    table = DatePartitionedTable(spark, into.folder, "day", df.schema)
    table.restate(df, dates, "first")
    table.register(table_name)
    snapshots = watch(table_name)
    for batch, (old_ids, new_ids) in enumerate(
        [([0, 1, 2], [0, 11]), ([0, 11], [0, 12])]
    ):
        table.restate(
            create_df(spark, [(new_ids[1], dates[1])], "id int, day date"),
            dates[1:],
            f"batch-{batch}",
        )
        snapshots.clear()
        published_df = table.register(table_name)
        assert snapshots == [old_ids] * (len(snapshots) - 1) + [new_ids]
    single_day_df = published_df.where("business_date = '2022-01-01'")
    assert "PartitionFilters: [isnotnull(business_date" in get_physical_plan(
        single_day_df
    )


def test_register_table_adds_partitions_without_dropping_table(spark, into, watch):
    def write_partition(value: int) -> None:
        written_df = write_partitioned(
            create_df(spark, [(value, value)], "part int, id int"), into.folder, "part"
        )
        register_table(
            spark, into.table("parts"), into.folder, written_df.schema, "part"
        )

    write_partition(1)
    snapshots = watch(into.table("parts"))
    write_partition(2)
    assert snapshots[0] == [1] and snapshots[-1] == [1, 2]


def test_only_committed_version_is_current(spark, into):
    assert Version.current(spark, into.folder) is None
    Version.write(spark.range(1), into.folder).accept()
    Version.write(spark.range(2), into.folder)
    assert collect_tuples(Version.current(spark, into.folder).rows) == [(0,)]
    Path(into.folder, "notes.txt").touch()
    with pytest.raises(FileExistsError):
        Version.write(spark.range(3), into.folder)


def test_replace_folder_rolls_back_when_move_fails(spark, into, monkeypatch):
    replace_folder(spark.range(1), into.folder)
    call_counter = count()
    original_move = parquet.move
    monkeypatch.setattr(
        parquet,
        "move",
        lambda *paths: 1 / 0 if next(call_counter) == 1 else original_move(*paths),
    )
    with pytest.raises(ZeroDivisionError):
        replace_folder(spark.range(2), into.folder)
    assert collect_tuples(spark.read.parquet(into.folder)) == [(0,)]


def test_swap_interrupted_between_renames_stays_readable_and_completes_on_next_write(
    spark, into, monkeypatch
):
    path = into.path("day=1")
    original_move = parquet.move
    for num_rows in 1, 2:
        replace_folder(spark.range(num_rows), path)
    StagedWrite.write(spark.range(9), path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            parquet,
            "move",
            lambda *paths: 1 / 0 if paths[-1] == path else original_move(*paths),
        )
        replace_folder(spark.range(3), path)

    assert (
        not Path(path).exists()
        and spark.read.parquet(resolve_current_folder(spark, path)).count() == 3
    )
    assert resolve_current_folder(spark, into.path("day")) == into.path("day")
    StagedWrite.write(spark.range(4), path)
    assert spark.read.parquet(path).count() == 3
