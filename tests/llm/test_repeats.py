"""Tests for word-level and byte-level substring deduplication."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    make_mixed_texts,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    records,
    settings,
)
from txlake.llm import queries, windows
from txlake.llm.substring_dedup import remove_repeated_passages
from txlake.llm.suffix_blocks import SuffixBlocks
from txlake.llm.suffix_dedup import remove_repeated_bytes
from txlake.llm.suffix_index import SuffixIndex, build_suffix_rows
from txlake.llm.suffix_sampling import NO_SEEDS, sample_suffixes, find_hot_seeds
from txlake.workspace import get_shared_folder


def collect_sorted_by_id(df) -> list[dict]:
    return sorted(
        records(df), key=lambda row: (row["doc_id"] is not None, row["doc_id"])
    )


def drop_masked_items(items, mask) -> list:
    return [item for item, removed in zip(items, mask) if not removed]


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    symbols = np.random.default_rng(0).integers(0, 1 << 63, 50).astype(np.uint64)
    base = windows.KEY_BASE
    expected = [
        sum(int(symbols[i + j]) * base ** (j + 1) for j in range(7)) % (1 << 64)
        for i in range(44)
    ]
    assert windows.RollingHash(base)(symbols, 7).tolist() == expected


@pytest.mark.parametrize("buckets", [8_000, 160_000, 16_000_000])
def test_partitioner_fan_out_is_bounded_for_any_bucket_count(buckets):
    keys, routing_keys = np.random.default_rng(0).integers(
        0, 1 << 64, (2, 100_000), np.uint64
    )
    doc_ids = np.arange(len(keys))
    partitioner = windows.WindowPartitioner(buckets)
    shuffle_batches = partitioner.outward(
        doc_ids, doc_ids, keys, routing_keys
    ), partitioner.homeward(doc_ids, doc_ids)
    assert max(map(len, shuffle_batches)) <= windows.MAX_FAN_OUT


@pytest.mark.parametrize(
    ("slab_symbols", "fan_out"), [(windows.SLAB_SYMBOLS, 99), (700, 99), (700, 2)]
)
def test_passage_dedup_matches_brute_force(spark, monkeypatch, slab_symbols, fan_out):
    monkeypatch.setattr(windows, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(windows, "SLAB_SYMBOLS", slab_symbols)
    monkeypatch.setattr(windows, "BUCKET_WINDOWS", 5_000)
    texts = make_mixed_texts()
    words_per_doc = [brute_force.split_words(text) for text in texts]
    result = collect_sorted_by_id(
        remove_repeated_passages(
            with_conflicting_columns(create_documents_df(spark, texts))
        )
    )
    for row, text, words, mask in zip(
        result,
        texts,
        words_per_doc,
        brute_force.repeated_window_masks(words_per_doc, 35),
        strict=True,
    ):
        assert (row["n_words"], row["n_removed"], row["spans"]) == (
            len(words),
            sum(mask),
            brute_force.mask_to_spans(mask),
        )
        assert list(brute_force.split_words(row["text"])) == drop_masked_items(
            words, mask
        )
        assert any(mask) or row["text"] == text
        assert row["row"] == row["content"] == "extra"


def test_preserves_whitespace_in_remaining_text(spark):
    result = collect_sorted_by_id(
        remove_repeated_passages(
            create_documents_df(spark, [" a\nb  x y z\tc\n", "x y z"]), window=3
        )
    )
    assert [row["text"] for row in result] == [" a\nb  c\n", ""]


@pytest.mark.parametrize(
    ("length", "batches", "slab_symbols"),
    [(200, 4, windows.SLAB_SYMBOLS), (40, 3, 3_000)],
)
def test_byte_dedup_matches_brute_force(
    spark, monkeypatch, length, batches, slab_symbols
):
    monkeypatch.setattr(windows, "SLAB_SYMBOLS", slab_symbols)
    rng = random.Random(0)
    texts = [
        *make_mixed_texts(),
        *("".join(rng.choices(["ab" * 9, "é" * 11, "abc"], k=30)) for _ in range(20)),
    ]
    contents = [(text or "").encode() for text in texts]
    result = collect_sorted_by_id(
        remove_repeated_bytes(
            with_conflicting_columns(create_documents_df(spark, texts)), length, batches
        )
    )
    for row, content, mask in zip(
        result,
        contents,
        brute_force.repeated_window_masks(contents, length),
        strict=True,
    ):
        assert (row["n_bytes"], row["n_removed"], row["spans"]) == (
            len(content),
            sum(mask),
            brute_force.mask_to_spans(mask),
        )
        assert row["kept"] == bytes(drop_masked_items(content, mask))
        assert row["row"] == "extra"


@pytest.mark.parametrize("length", [1, 2, 5, 12, 70])
@pytest.mark.parametrize("crowded_steps", [0, 1, 2])
def test_common_prefix_scan_finds_exactly_the_repeated_substrings(
    length, crowded_steps
):
    rng = random.Random(length)
    blocks = SuffixBlocks(length)
    hot_seeds = NO_SEEDS
    # Synthetic bytes, including the zero byte used for record padding.
    fragments = [
        bytes(rng.choices(b"\x00\x00a\xff", k=length // 6 + 1)) for _ in range(6)
    ]
    contents = [
        b"".join(rng.choices(fragments, k=rng.randrange(40))) + bytes([n])
        for n in range(60)
    ]
    batch = pa.record_batch({"doc_id": range(len(contents)), "content": contents})
    for _ in range(crowded_steps + 1):
        [(suffixes, seeds)] = sample_suffixes([batch], blocks, hot_seeds)
        hot_seeds = np.union1d(hot_seeds, np.unique(seeds)[::2])

    masks = [[False] * len(content) for content in contents]
    for bucket in range(3):
        block, duplicate_spans, _ = blocks.merge([suffixes[seeds % 3 == bucket]])
        assert block["text"].tolist() == sorted(block["text"].tolist())
        for doc_id, begin, end in [
            *duplicate_spans,
            *blocks.scan(blocks.unpack(blocks.pack(block)), []),
        ]:
            masks[doc_id][begin:end] = [True] * (end - begin)
    assert masks == [
        list(mask) for mask in brute_force.repeated_window_masks(contents, length)
    ]


def test_spans_match_brute_force_after_every_batch(spark):
    rows, indexed_rows = list(enumerate(make_mixed_texts())), []
    with SuffixIndex(spark, 200, buckets=5) as index:
        assert records(index.matches()) == []
        for batch in rows[::3], [], rows[1::3], rows[2::3]:
            index.add(create_df(spark, batch, DOCUMENTS_SCHEMA), last=True)
            indexed_rows += batch
            masks = brute_force.repeated_window_masks(
                [(text or "").encode() for _, text in indexed_rows], 200
            )
            expected = {
                doc_id: brute_force.mask_to_spans(mask)
                for (doc_id, _), mask in zip(indexed_rows, masks)
                if any(mask)
            }
            assert {
                row["doc_id"]: row["spans"] for row in records(index.matches())
            } == expected
        assert [level.batches for level in index.levels] == [2, 1, 1]


def test_boilerplate_in_every_document_does_not_skew_buckets(spark):
    boilerplate = " ".join(prose(0, 60))[:198]
    blocks = SuffixBlocks(200)
    texts = [
        " ".join(prose(seed, 8)) + boilerplate + " ".join(prose(seed + 1_000, 8))
        for seed in range(1, 601)
    ]
    docs_df = create_documents_df(spark, texts)
    hot_seeds = find_hot_seeds(docs_df, blocks, limit=40)

    def get_max_bucket_size(seeds) -> int:
        return max(
            row["count"]
            for row in records(
                build_suffix_rows(docs_df, blocks, 2_000, seeds)
                .groupBy("bucket")
                .count()
            )
        )

    assert get_max_bucket_size(NO_SEEDS) > 500 and get_max_bucket_size(hot_seeds) < 100
    with SuffixIndex(spark, 200, 4, hot_seeds) as index:
        index.add(docs_df)
        masks = brute_force.repeated_window_masks(
            [text.encode() for text in texts], 200
        )
        assert [row["spans"] for row in collect_sorted_by_id(index.matches())] == [
            brute_force.mask_to_spans(m) for m in masks if any(m)
        ]


def test_equal_sized_levels_are_compacted_and_scanned_without_shuffle(spark):
    passage = " ".join(prose(0, 80))
    with SuffixIndex(spark, 200, buckets=2) as index, settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        level_sizes = []
        for batch_id in range(5):
            text = passage if batch_id in (0, 4) else " ".join(prose(batch_id, 80))
            index.add(create_df(spark, [(batch_id, text)], DOCUMENTS_SCHEMA))
            level_sizes.append([level.batches for level in index.levels])
        assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
        assert {row["doc_id"] for row in records(index.matches())} == {0, 4}
        plan = get_physical_plan(index._merge_scan(index.levels[-1], index.levels[:-1]))
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("suffix_level")
    ]
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).rglob("suffix-level-*")
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_duplicate_rows_null_ids_and_empty_tables(spark, remove):
    duplicated, shared, unique = (" ".join(prose(seed, 80)) for seed in range(3))
    result = collect_sorted_by_id(
        remove(
            create_df(
                spark,
                [
                    (None, shared),
                    (1, duplicated),
                    (1, duplicated),
                    (2, shared),
                    (3, unique),
                ],
                DOCUMENTS_SCHEMA,
            )
        )
    )
    assert [(row["doc_id"], row["n_removed"] > 0) for row in result] == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    assert records(remove(create_df(spark, [], DOCUMENTS_SCHEMA))) == []


def test_queries_match_brute_force(spark, tables):
    rows = read_table_rows(tables, "documents")
    words_per_doc = [brute_force.split_words(row["text"]) for row in rows]
    expected = [
        (
            row["doc_id"],
            len(words),
            sum(mask),
            digest(" ".join(drop_masked_items(words, mask))),
        )
        for row, words, mask in zip(
            rows, words_per_doc, brute_force.repeated_window_masks(words_per_doc, 35)
        )
    ]
    assert_same_rows(queries.substring_dedup(spark, tables), expected)

    contents = [row["text"].encode() for row in rows]
    expected = [
        (
            row["doc_id"],
            len(content),
            sum(mask),
            len(brute_force.mask_to_spans(mask)),
            digest(bytes(drop_masked_items(content, mask))),
        )
        for row, content, mask in zip(
            rows, contents, brute_force.repeated_window_masks(contents, 200)
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, tables), expected)
