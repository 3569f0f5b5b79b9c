from __future__ import annotations

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, records
from txlake.llm import queries
from txlake.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = " ".join(prose(0, 25))
BENCHMARK = [
    (2, QUESTION),
    (10, QUESTION.replace(" ", ", ")),
    (10, QUESTION),
    (3, "Short_item: Élan!"),
    (None, "no id"),
    (4, None),
    (5, "?!"),
]


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 3_000])
def test_hits_match_brute_force(spark, broadcast_bytes):
    words = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:9]),
        "\n".join(words[3:13]),
        f"before {QUESTION} {QUESTION} between SHORT item Élan",
        "short item élan, no ID",
        " ".join([*prose(1, 30_000), *words[-10:]]),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    benchmark_df = with_conflicting_columns(
        create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    report_df = find_contamination(
        docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
    )
    actual = sorted(records(report_df), key=lambda row: row["doc_id"])
    for row, (mask, item_ids) in zip(
        actual, brute_force.find_contamination_hits(texts, BENCHMARK, 10), strict=True
    ):
        assert list(row.values())[1:] == [
            len(mask),
            sum(mask),
            brute_force.mask_to_spans(mask),
            item_ids,
        ]
    plan = get_physical_plan(report_df)
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "Python" not in plan
    )


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = create_df(
        spark,
        [
            (1, "(Keep) short item Élan; this.\n"),
            (2, "clean  text"),
            (3, None),
            (None, "no id"),
        ],
        DOCUMENTS_SCHEMA,
    )
    docs_df = with_conflicting_columns(docs_df)
    report_df = find_contamination(
        docs_df, create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    cleaned_df = remove_contaminated_spans(docs_df, report_df)
    filtered_df = drop_contaminated(docs_df, report_df)
    assert cleaned_df.columns == filtered_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "(Keep) this.\n"), (2, "clean  text"), (3, None), (None, "")],
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [(2, "clean  text"), (3, None)]
    )


def test_handles_duplicate_rows_and_empty_tables(spark):
    docs_df = create_df(spark, [(1, QUESTION), (1, QUESTION)], DOCUMENTS_SCHEMA)
    benchmark_df = create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).select("doc_id", "n_words", "n_hit"),
        [(1, 25, 25)],
    )
    assert_same_rows(
        find_contamination(docs_df, benchmark_df.limit(0)), [(1, 25, 0, [], [])]
    )
    assert records(find_contamination(docs_df.limit(0), benchmark_df)) == []


def test_query_matches_brute_force(spark, tables):
    rows = read_table_rows(tables, "documents")
    benchmark_items = [
        tuple(row.values()) for row in read_table_rows(tables, "benchmark")
    ]
    expected = [
        (
            row["doc_id"],
            len(mask),
            sum(mask),
            len(item_ids),
            brute_force.digest(",".join(item_ids)),
            any(mask),
        )
        for row, (mask, item_ids) in zip(
            rows,
            brute_force.find_contamination_hits(
                [row["text"] for row in rows], benchmark_items, 10
            ),
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_decontamination(spark, tables), expected)
