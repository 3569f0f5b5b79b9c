from __future__ import annotations

import os
import random
import uuid
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    assert_same_rows,
    append_source_file,
    create_df,
    get_physical_plan,
    collect_tuples,
)
from txlake.errors import SchemaError
from txlake.sources.batches import BatchTable, UpsertTable, filter_by_keys
from txlake.sources.catalog import publish, register_table
from txlake.sources.extracts import ExtractLedger
from txlake.sources.files import require_non_overlapping_paths
from txlake.sources.parquet import replace_folder, write_partitioned
from txlake.sources.tables import Sources
from txlake.sources.text_formats import read_csv, rename_columns, snake_case
from txlake.workspace import Destination, get_shared_folder


def write_csv_file(folder: Path, content: str) -> str:
    (folder / "feed.csv").write_bytes(content.encode())
    return str(folder / "feed.csv")


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r\r\n"])
def test_csv_headers_and_line_endings(spark, tmp_path, line_end):
    df = read_csv(
        spark,
        write_csv_file(
            tmp_path,
            line_end.join(
                [" id ,paid_at ", "007, x ", '"",', '"say ""hi"", ok",""', ""]
            ),
        ),
    )
    assert df.columns == ["id", "paid_at"]
    assert collect_tuples(df) == [("007", " x "), ("", None), ('say "hi", ok', "")]


def test_csv_with_quoted_carriage_returns(spark, tmp_path):
    df = read_csv(
        spark, write_csv_file(tmp_path, 'id,"paid_at\r"\n1,"a\r"\n'), line_end="\n"
    )
    assert (df.columns, collect_tuples(df)) == (["id", "paid_at"], [("1", "a\r")])


def test_read_csv_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        read_csv(spark, str(tmp_path / "nowhere.csv"))
    with pytest.raises(SchemaError, match="named a"):
        read_csv(spark, write_csv_file(tmp_path, "a,a \n1,2\n"))
    with pytest.raises(SchemaError, match="lacks the columns name"):
        read_csv(spark, write_csv_file(tmp_path, "id\n1\n"), required=["id", "name"])


def test_converts_column_names_to_snake_case(spark):
    names = (" Customer ID\r", "customerId", "a--b")
    assert [snake_case(name) for name in names] == ["customer_id", "customer_id", "a_b"]
    with pytest.raises(SchemaError):
        rename_columns(
            spark.range(1).select(lit(1).alias("A b"), lit(2).alias("a_b")), snake_case
        )


def test_schema_check_detects_missing_columns_and_type_mismatches(spark, tmp_path):
    append_source_file(
        tmp_path,
        "fx_rates",
        create_df(spark, [("1", "USD")], "rate_id string, currency string").toArrow(),
    )
    with pytest.raises(SchemaError, match="rate_id is string.*rate is missing"):
        Sources(spark, str(tmp_path)).check("fx_rates")


def test_dynamic_partition_overwrite_and_partition_pruning(spark, into):
    path = into.path("it's here")
    schema = "v int, part string"
    write_partitioned(
        create_df(spark, [(1, "a"), (2, "b"), (3, None)], schema), path, "part"
    )
    rewritten_df = write_partitioned(create_df(spark, [(4, "b")], schema), path, "part")
    table_df = register_table(
        spark, into.table("parts"), path, rewritten_df.schema, partitioned_by="part"
    )
    assert_same_rows(table_df, [(1, "a"), (4, "b"), (3, None)])
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
        table_df.where("part = 'a'")
    )


def test_publishes_table_to_relative_path(spark, into):
    relative_destination = Destination(
        os.path.relpath(into.path("the lake's 100%")), into.schema
    )
    assert publish(spark.range(3), relative_destination, "numbers").count() == 3


def test_register_table_does_not_drop_managed_table(spark, into):
    table_name = f"managed_{uuid.uuid4().hex}"
    spark.range(1).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, table_name, into.path("other"), spark.range(1).schema)
    assert spark.table(table_name).count() == 1


def test_replace_folder_does_not_overwrite_data_not_written_by_a_job(spark, tmp_path):
    csv_path = write_csv_file(tmp_path, "id\n1\n")
    for path in (csv_path, str(tmp_path)):
        with pytest.raises(FileExistsError):
            replace_folder(spark.range(1), path)
    assert Path(csv_path).read_text() == "id\n1\n"
    (tmp_path / "empty").mkdir()
    for num_rows in (2, 1):
        assert (
            replace_folder(spark.range(num_rows), str(tmp_path / "empty")).count()
            == num_rows
        )


def test_failed_write_or_check_leaves_published_table_unchanged(spark, into):
    publish(spark.range(2), into, "numbers")
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(5).where(
                when(col("id") < 4, True).otherwise(raise_error("stopped"))
            ),
            into,
            "numbers",
        )
    with pytest.raises(ZeroDivisionError):
        publish(spark.range(5), into, "numbers", check=lambda df: 1 / (df.count() - 5))
    assert_same_rows(spark.sql(f"SELECT * FROM {into.table('numbers')}"), [(0,), (1,)])
    assert publish(spark.range(3), into, "numbers").count() == 3


def test_late_arriving_key_does_not_widen_scan_range(spark, into, as_if_large):
    stored_df = BatchTable(spark, into.folder).append(spark.range(1_000), "all")
    matched_df = filter_by_keys(
        stored_df, create_df(spark, [(3,), (990,), (995,)], "id long"), ["id"]
    )
    assert_same_rows(matched_df, [(3,), (990,), (995,)])
    assert ">= 990" in matched_df._jdf.queryExecution().optimizedPlan().toString()


def test_rejects_input_path_inside_output_path(spark):
    require_non_overlapping_paths(spark, "/data/in", "/data/input")
    with pytest.raises(ValueError, match="lies within"):
        require_non_overlapping_paths(
            spark, "/data/out/feed.csv", "/data/out-2", "file:/data/out/"
        )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_batch_writes_are_atomic_and_idempotent(spark, into):
    table = BatchTable(spark, into.folder)
    table.replace(spark.range(2), "first")
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(5).where(
                when(col("id") < 4, True).otherwise(raise_error("stopped"))
            ),
            "second",
        )
    reopened_table = BatchTable(spark, into.folder)
    assert_same_rows(reopened_table.read(), [(0,), (1,)])
    reopened_table.append(spark.range(7, 8), "second")
    reopened_table.append(spark.range(8, 9), "second")
    assert_same_rows(BatchTable(spark, into.folder).read(), [(0,), (1,), (7,)])


def test_upsert_table_keeps_latest_version_after_compaction(spark, into, as_if_large):
    rng, latest_by_key = random.Random(8), {}
    versions = rng.sample(range(999), 120)
    for batch in range(4):
        rows = [(rng.choice([None, *range(25)]), versions.pop()) for _ in range(30)]
        reopened_table = UpsertTable(spark, into.folder, ["key"], ["v"], min_merges=1)
        reopened_table.merge(create_df(spark, rows, "key int, v int"), f"b{batch}")
        for key, version in rows:
            latest_by_key[key] = max(version, latest_by_key.get(key, -1))
    table = UpsertTable(spark, into.folder, ["key"], ["v"])
    assert len(BatchTable(spark, into.folder).folders) == 2 and table.batches == [
        "b0",
        "b1",
        "b2",
        "b3",
    ]
    assert_same_rows(table.read(), latest_by_key.items())
    assert_same_rows(
        table.rows_for(create_df(spark, [(None,), (3,), (77,)], "key int")),
        [(k, latest_by_key[k]) for k in (None, 3)],
    )


def test_ledger_loads_interrupted_and_late_arriving_extracts(spark, into):
    loaded_days = []

    def record_load(df, batch_id):
        loaded_days.append(
            sorted(extracted_at.day for extracted_at, in collect_tuples(df))
        )

    def fail_load(df, batch_id):
        raise InterruptedError

    def make_extracts(*days):
        return create_df(
            spark,
            [(datetime(2022, 1, day),) for day in days],
            "extracted_at timestamp_ntz",
        )

    ledger = ExtractLedger(spark, into.folder)
    ledger.load_pending(
        make_extracts(2, 2, 3), record_load, through=datetime(2022, 1, 2)
    )
    with pytest.raises(InterruptedError):
        ledger.load_pending(make_extracts(2, 2, 3), fail_load)
    assert ExtractLedger(spark, into.folder).load_pending(
        make_extracts(1, 2, 2, 3), record_load
    )
    assert not ExtractLedger(spark, into.folder).load_pending(
        make_extracts(1, 2, 2, 3), record_load
    )
    assert ExtractLedger(spark, into.folder).load_pending(
        make_extracts(1, 2, 2, 3, 3), record_load
    )
    assert loaded_days == [[2, 2], [1, 3], [3, 3]]
