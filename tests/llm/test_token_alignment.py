"""Tests for cross-tokenizer alignment. All texts are synthetic."""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    records,
    collect_tuples,
)
from txlake.llm import queries, token_alignment
from txlake.llm.merge_path import find_diagonal_splits, align_token_ends
from txlake.llm.token_alignment import align_tokens, count_pairs, score_links

COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)


@pytest.fixture(scope="module")
def paths() -> list[str]:
    folder = os.environ["TOKENIZER_DIR"]
    return [
        os.path.join(folder, name)
        for name in (queries.TOKENIZER_FILE, queries.PIECE_MODEL_FILE)
    ]


def brute_force_alignment(
    rows: list[tuple], paths: list[str]
) -> tuple[list[tuple], list[tuple]]:
    """Compute per-document statistics and token pair counts by mapping each byte to the token that contains it."""
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def align(text: str | None) -> tuple[list, list, list, list]:
        a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b = tokenizer_b.encode(text or "")
        pieces = [
            (
                bytes.fromhex(piece[3:5])
                if re.fullmatch("<0x..>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in tokenizer_b.id_to_piece(b)
        ]
        if not text or b"".join(pieces) != f" {text}".encode():
            return [], [], [], []
        byte_to_token = (
            [n for n, token in enumerate(side) for _ in token]
            for side in (a.tokens, pieces)
        )
        links = [
            (a_ids[i], b[j])
            for a_ids in [a.ids]
            for i, j in set(zip(*byte_to_token, strict=True))
        ]
        sides = [
            (ids, [*accumulate(map(len, tokens))])
            for ids, tokens in ((a.ids, a.tokens), (b, pieces))
        ]
        groups = [
            "|".join(
                ",".join(map(str, ids[bisect_right(ends, lo) : bisect_right(ends, hi)]))
                for ids, ends in sides
            )
            for lo, hi in pairwise([0, *sorted({*sides[0][1]} & {*sides[1][1]})])
        ]
        return a.ids, b, groups, links

    alignments = [align(text) for _, text in rows]
    counts = Counter(link for *_, links in alignments for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    is_best = {link: count == max_counts[link[1]] for link, count in counts.items()}
    doc_stats = [
        (
            doc_id,
            *map(len, alignment),
            sum(map(is_best.get, alignment[3])),
            sum(map(counts.get, alignment[3])),
            ";".join(alignment[2]),
        )
        for (doc_id, _), alignment in zip(rows, alignments)
    ]
    return doc_stats, [(*link, count, is_best[link]) for link, count in counts.items()]


token_ends_strategy = st.sets(st.integers(1, 39)).map(
    lambda inner_ends: [*sorted(inner_ends), 40]
)


@settings(deadline=None)
@given(token_ends_strategy, token_ends_strategy, st.integers(1, 90))
def test_links_and_groups_match_brute_force_for_any_segment_length(
    ends_a, ends_b, piece_steps
):
    alignment = align_token_ends(np.array(ends_a), np.array(ends_b), piece_steps)
    expected_links = sorted(
        {
            (bisect_left(ends_a, byte), bisect_left(ends_b, byte))
            for byte in range(1, 41)
        }
    )
    assert list(zip(alignment.link_a, alignment.link_b)) == expected_links
    shared_ends = sorted({*ends_a} & {*ends_b})
    assert list(zip(alignment.through_a, alignment.through_b)) == [
        (ends_a.index(n) + 1, ends_b.index(n) + 1) for n in shared_ends
    ]


@settings(deadline=None)
@given(token_ends_strategy, token_ends_strategy)
def test_diagonal_splits_match_sequential_merge(ends_a, ends_b):
    sides = [
        side
        for _, side in sorted(
            [*((n, "a") for n in ends_a), *((n, "b") for n in ends_b)]
        )
    ]
    splits = find_diagonal_splits(
        np.array(ends_a), np.array(ends_b), np.arange(len(sides) + 1)
    )
    assert splits.tolist() == [
        sides[:diagonal].count("a") for diagonal in range(len(sides) + 1)
    ]


def test_edge_case_texts_match_brute_force_across_batches(
    spark, paths, as_if_large, monkeypatch
):
    monkeypatch.setattr(token_alignment, "SLAB_BYTES", 2_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        "<|endoftext|> <s></s><unk> <0x41>",
        "  two  spaces ",
        "漢字かな it's\n\nfin.",
    ]
    texts += [" ".join(prose(1, 30_000)), *["the same words"] * 40, *[None] * 70]
    rows = [*enumerate(texts), (3, "an id again"), (None, "no id")]
    aligned_df = align_tokens(
        with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)).coalesce(2),
        *paths,
        piece_steps=3,
    )
    doc_stats, pair_counts = brute_force_alignment(rows, paths)
    assert "Exchange" not in get_physical_plan(aligned_df)
    assert_same_rows(score_links(aligned_df).select(*COLUMNS), doc_stats)
    assert_same_rows(count_pairs(aligned_df), pair_counts)


def test_handles_invalid_utf8_and_empty_tables(spark, paths):
    # Deliberately corrupted UTF-8.
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"ab\xff").cast("string").alias("text")
    )
    assert collect_tuples(
        score_links(align_tokens(invalid_df, *paths)).select(*COLUMNS)
    ) == [(0, 0, 0, 0, 0, 0, 0, "")]
    assert records(score_links(align_tokens(invalid_df.limit(0), *paths))) == []


def test_query_matches_brute_force(spark, tables, paths):
    doc_stats, _ = brute_force_alignment(
        [(row["doc_id"], row["text"]) for row in read_table_rows(tables, "documents")],
        paths,
    )
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in doc_stats
    ]
    assert_same_rows(queries.cross_tokenizer_alignment(spark, tables), expected)
