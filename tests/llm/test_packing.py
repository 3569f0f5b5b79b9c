from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    make_mixed_texts,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, records
from txlake.llm import queries
from txlake.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from txlake.llm.packing import assemble_sequences, pack_pieces
from txlake.llm.tokens import Encoder, tokenize_pieces


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)


def count_planned_items(plan) -> Counter:
    return sum(
        (
            Counter({length: count * n_bins})
            for items, n_bins in plan
            for length, count in items
        ),
        Counter(),
    )


def assert_contiguous_offsets(rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(7, 15), max_size=8))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining = reduce_by_dominance(Counter(lengths), 30)
    assert count_planned_items(fixed_bins) + Counter(remaining) == Counter(lengths)
    optimum = brute_force.min_bin_count(lengths, 30)
    assert (
        sum(n_bins for _, n_bins in fixed_bins)
        + brute_force.min_bin_count(list(Counter(remaining).elements()), 30)
        == optimum
    )


def test_dominance_reduction_uses_fewer_bins_than_best_fit_alone():
    lengths = Counter([20, 24, 31, 34, 42, 43])
    assert [
        sum(n_bins for _, n_bins in pack(lengths, 100))
        for pack in (plan_bins, best_fit_decreasing)
    ] == [2, 3]
    assert reduce_by_dominance({70: 5, 30: 3, 100: 2}, 100)[1] == {}


@given(st.lists(st.integers(1, 50), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 50), default=None)
        loads = [*loads, length] if best_load is None else loads
        if best_load is not None:
            loads[loads.index(best_load)] += length
    plan = best_fit_decreasing(Counter(lengths), 50)
    assert count_planned_items(plan) == Counter(lengths)
    assert sorted(
        sum(a * b for a, b in items) for items, n_bins in plan for _ in range(n_bins)
    ) == sorted(loads)


def test_plan_size_is_bounded_for_billions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**7) for length in range(1, 2049)}
    plan = plan_bins(histogram, 2048)
    assert len(plan) < 4 * 2048
    assert (
        sum(n_bins for _, n_bins in plan)
        < 1.02 * sum(length * count for length, count in histogram.items()) / 2048
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "\x1c",
        "\x85",
        "a",
        "It",
        "'s",
        "'",
        "é",
        "12",
        "?!",
        "<|endoftext|>",
    ]
    fragments += [",", ".", "\U0001f600"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Encoder(path.read_text(encoding="utf-8")).encode(
        [text.encode() for text in texts]
    )
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("added", [[], ["ab"]])
def test_encoder_matches_tokenizer_across_unicode_scripts_and_added_tokens(
    tokenizer_path, added
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.add_tokens(added)
    texts = [f"{c}{c} ab{c}\n{c}about \n\nx{c}" for c in map(chr, range(0x600))]
    actual = Encoder(tokenizer.to_str()).encode([text.encode() for text in texts])
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_path):
    texts = make_mixed_texts()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces_df = tokenize_pieces(
        with_conflicting_columns(create_documents_df(spark, texts)), tokenizer_path, 256
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 256)
    rows = sorted(records(packed_df), key=lambda row: row["piece"])
    assert_contiguous_offsets(rows, 256)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(assemble_sequences(packed_df))
    }
    restored = defaultdict(list)
    for row in rows:
        assert row["start"] == len(restored[row["doc_id"]]) and (
            row["piece"] == 0 or row["length"] == 256
        )
        restored[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ].tolist()
    assert restored == {
        i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for i, text in enumerate(texts)
    }


def test_handles_duplicate_rows_null_ids_empty_tables_and_oversized_pieces(
    spark, tokenizer_path
):
    docs_df = create_df(
        spark, [(1, "same text")] * 5 + [(None, None)], DOCUMENTS_SCHEMA
    )
    packed_rows = records(pack_pieces(tokenize_pieces(docs_df, tokenizer_path, 8), 8))
    assert len(packed_rows) == 6 and assert_contiguous_offsets(packed_rows, 8) == 3
    assert records(pack_pieces(queries.tokenize_into_pieces(docs_df.limit(0)))) == []
    with pytest.raises(ValueError):
        pack_pieces(tokenize_pieces(docs_df, tokenizer_path, 8), 2)


def test_query_packing_is_near_optimal(spark, tables, tokenizer_path):
    input_rows = read_table_rows(tables, "documents")
    packed_rows = records(queries.best_fit_packing(spark, tables))
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [row["text"] for row in input_rows], add_special_tokens=False
    )
    token_ids = {
        row["doc_id"]: np.array([*encoding.ids, 0], "<u4")
        for row, encoding in zip(input_rows, encodings)
    }
    for row in packed_rows:
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["doc_id"]][row["start"] :][: row["length"]].tobytes()
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row["length"] for row in packed_rows) == total_tokens
    assert assert_contiguous_offsets(packed_rows, 2048) <= ceil(
        1.005 * total_tokens / 2048
    )
