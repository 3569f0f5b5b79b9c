from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    apply_random_edits,
    make_mixed_texts,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, records
from txlake.llm import queries, skip_join
from txlake.llm.near_duplicates import keep_one_per_group, find_near_duplicate_groups


def expected_groups(
    texts: dict, width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = {
        doc_id: brute_force.shingles(text, width) for doc_id, text in texts.items()
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id)
        for doc_id, group_id in brute_force.components(
            shingle_sets, threshold_pct
        ).items()
    ]


def test_groups_match_brute_force(spark):
    edit_chain = [prose(7, 300)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 5, step))
    texts = [
        *make_mixed_texts(),
        *map(" ".join, edit_chain),
        "Two Words",
        "two  words",
        "two words more",
        "É",
        "é",
        " \n",
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    groups_df = find_near_duplicate_groups(docs_df)
    expected = expected_groups(dict(enumerate(texts)))
    assert_same_rows(groups_df, expected)

    deduplicated_df = keep_one_per_group(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in records(deduplicated_df)) == sorted(
        {group_id for _, _, group_id in expected}
    )


def test_groups_near_threshold_with_split_posting_lists_and_families(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skip_join, "LIST_ENTRIES", 3)
    monkeypatch.setattr(skip_join, "CHUNK_TOKENS", 25)
    rng, texts = random.Random(0), []
    for group in range(12):
        vocabulary = [f"g{group}w{number}" for number in range(16)] + [
            "common",
            "words",
        ]
        texts += [
            " ".join(rng.sample(vocabulary, rng.randint(9, 15))) for _ in range(30)
        ]
    expected = expected_groups(dict(enumerate(texts)), width=1)
    assert 40 < len({group_id for _, _, group_id in expected}) < 320
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, texts), width=1), expected
    )


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    text = " ".join(prose(0, 30))
    other_text = " ".join(prose(1, 20))
    docs_df = create_df(
        spark,
        [
            (None, text),
            (4, text),
            (5, other_text),
            (5, other_text),
            (5, "short"),
            (6, other_text),
            (7, "short"),
        ],
        DOCUMENTS_SCHEMA,
    )
    assert_same_rows(
        find_near_duplicate_groups(docs_df),
        [(None, 26, None), (4, 26, None), (5, 16, 5), (6, 16, 5), (7, 1, 7)],
    )
    assert records(find_near_duplicate_groups(docs_df.limit(0))) == []


_TOKEN_SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=5
)


@given(_TOKEN_SETS_STRATEGY, _TOKEN_SETS_STRATEGY, st.sampled_from([50, 80, 100]))
def test_delta_encoded_search_finds_similar_pair_iff_one_exists(
    left_sets, right_sets, threshold_pct
):
    def delta_encode(sets: list[set]) -> list[dict]:
        return [
            {"set_id": i, "size": len(s), "added": s - sets[0], "removed": sets[0] - s}
            for i, s in enumerate(sets)
        ]

    pair = skip_join.find_first_similar_pair(
        left_sets[0],
        delta_encode(left_sets),
        right_sets[0],
        delta_encode(right_sets),
        threshold_pct,
    )
    similar_pairs = {
        (i, j)
        for i, a in enumerate(left_sets)
        for j, b in enumerate(right_sets)
        if brute_force.meets_jaccard_threshold(a, b, threshold_pct)
    }
    assert pair in similar_pairs if similar_pairs else pair is None


def test_probe_skips_rest_of_block_when_position_filter_fails():
    postings = [
        (False, 90, 90, 1),
        (False, 90, 84, 2),
        (False, 90, 83, 3),
        (False, 100, 95, 4),
        (False, 101, 101, 5),
    ]
    assert list(skip_join.probe_posting_list([*postings, (True, 100, 100, 9)], 80)) == [
        (1, 9),
        (4, 9),
    ]


def test_query_matches_brute_force(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(tables, "documents")}
    assert_same_rows(queries.ngram_jaccard_join(spark, tables), expected_groups(texts))
