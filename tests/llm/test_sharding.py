from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, records
from txlake.llm import queries
from txlake.llm.sharding import assign_shards, write_shards

RECORDS_SCHEMA = "doc_id bigint, key bigint, size bigint"


def group_by_shard(rows: list[dict]) -> list[list[dict]]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return list(shards.values())


def test_shards_are_balanced_and_sorted_despite_key_skew(spark, tmp_path):
    rng = random.Random(0)
    input_rows = [
        (n, 7 if n % 3 == 0 else rng.randrange(-3_000, 3_000), rng.randint(1, 200))
        for n in range(30_000)
    ]
    assigned_df = assign_shards(
        with_conflicting_columns(create_df(spark, input_rows, RECORDS_SCHEMA)), 8
    )
    shards = group_by_shard(records(assigned_df))
    ordered_rows = [
        (row["key"], row["doc_id"], row["size"]) for shard in shards for row in shard
    ]
    assert ordered_rows == sorted(
        (key, doc_id, size) for doc_id, key, size in input_rows
    )
    target_size = sum(size for *_, size in input_rows) / 8
    assert (
        all(
            abs(sum(row["size"] for row in shard) / target_size - 1) < 0.035
            for shard in shards
        )
        and len(shards) == 8
    )

    write_shards(assigned_df, str(tmp_path / "shards"), file_rows=1_000)
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in (tmp_path / "shards" / "shard=3").glob("*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file) and sum(
        map(len, slots_per_file)
    ) == len(shards[3])


@pytest.mark.parametrize(
    ("groups", "singles", "tolerance"), [(100, 0, 0.25), (30, 7_000, 0.035)]
)
def test_key_that_fits_in_one_shard_is_not_split(spark, groups, singles, tolerance):
    input_rows = [(n, n % groups, 10) for n in range(100 * groups)] + [
        (-n, -n, 10) for n in range(1, singles)
    ]
    shards = group_by_shard(
        records(assign_shards(create_df(spark, input_rows, RECORDS_SCHEMA), 24))
    )
    assert sum(len({row["key"] for row in shard}) for shard in shards) == len(
        {key for _, key, _ in input_rows}
    )
    assert (
        all(abs(len(shard) * 24 / len(input_rows) - 1) < tolerance for shard in shards)
        and len(shards) == 24
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    input_rows = [
        (None, None, None),
        (1, 5, 0),
        (2, 5, 10**9),
        (3, -(1 << 63), 4),
        ((1 << 63) - 1, 9, 10**9),
    ]
    input_rows += [(4, 6, 10**7)] * 50
    df = create_df(spark, input_rows, RECORDS_SCHEMA)
    assigned_df = assign_shards(df.withColumn("shard", df["key"]), 3)
    assert_same_rows(assigned_df.select(df.columns), input_rows)
    assert len(group_by_shard(records(assigned_df))) == 3
    assert records(assign_shards(df.limit(0), 3)) == []


def test_query_balances_bytes_and_colocates_identical_texts(spark, tables):
    result_df = queries.splitter_sharding(spark, tables)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(tables, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result_df.drop("shard", "slot"), expected)
    shards = group_by_shard(records(result_df))
    assert (
        sum(len({texts[row["doc_id"]] for row in shard}) for shard in shards)
        == len({*texts.values()})
        < len(texts)
    )
    shard_sizes = [sum(row["size"] for row in shard) for shard in shards]
    max_text_bytes = max(map(len, texts.values()))
    assert len(shard_sizes) == 24 and all(
        abs(size - sum(shard_sizes) / 24) <= max_text_bytes + 8 for size in shard_sizes
    )
