from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    append_source_file,
    create_df,
    records,
)
from txlake.llm.tables import SCHEMAS, read_table

QUESTION, PASSAGE = prose(900, 15), prose(901, 60)


def write_test_tables(folder: Path) -> str:
    """Write synthetic tables: documents 0-39 are clean, 40-59 are deliberately corrupted, and the rest target specific stages."""
    texts = [" ".join(prose(n, 200)) for n in range(40)] + [
        "$$$ ".join(prose(n, 200)) for n in range(40, 60)
    ]
    cases = (
        prose(0, 200),
        apply_random_edits(prose(1, 200), 2, 0),
        [*prose(62, 90), *PASSAGE],
        [*PASSAGE, *prose(63, 90)],
        PASSAGE,
    )
    texts += [*map(" ".join, cases), " ".join([*prose(65, 90), *QUESTION])]
    tables = {
        "documents": [
            (n, text, "en", "web", len(text)) for n, text in enumerate(texts)
        ],
        "labels": [(n, int(n < 40), 0) for n in range(55)],
        "benchmark": [(1, " ".join(QUESTION))],
    }
    for name, rows in tables.items():
        append_source_file(folder, name, create_arrow_table(rows, SCHEMAS[name]))
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    folder = write_test_tables(tmp_path)
    docs_df, removed_ids = read_table(spark, folder, "documents"), []
    original = before = {row["doc_id"]: row for row in records(docs_df)}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        after = {row["doc_id"]: row for row in records(docs_df)}
        removed_ids.append(sorted(before.keys() - after.keys()))
        before = after
    assert removed_ids == [list(range(40, 60)), [60, 61], [64], [65]]
    assert all(after[n] == original[n] for n in range(40))
    assert after[63]["text"] == " ".join(prose(63, 90)) and after[63]["n_chars"] == len(
        after[63]["text"]
    )
    packed = records(corpus_pipeline.run(spark, folder))
    assert {row["doc_id"] for row in packed} == after.keys()
    assert all(len(row["ids"]) == 4 * row["length"] for row in packed)


def test_stages_handle_edge_case_rows_and_empty_tables(spark, tmp_path):
    folder = write_test_tables(tmp_path)
    rows = [
        *({"doc_id": 100 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)),
        {"text": "no id"},
    ]
    long_doc = {"doc_id": 200, "text": " ".join(prose(200, 60_000))}
    edge_case_df = with_conflicting_columns(
        create_df(spark, [*rows, rows[3], long_doc], SCHEMAS["documents"])
    )
    *filtered, packed = (
        records(stage(spark, edge_case_df, folder))
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        records(stage(spark, edge_case_df.limit(0), folder)) == []
        for _, stage in corpus_pipeline.STAGES
    )
    # Deduplication drops the duplicate row; repeated-passage removal drops the text that repeats a single word.
    for stage_rows, dropped_index in zip(filtered, [None, 3, 5, None], strict=True):
        assert_same_rows(
            [row.values() for row in stage_rows],
            [row for n, row in enumerate(records(edge_case_df)) if n != dropped_index],
        )
        assert list(stage_rows[0]) == edge_case_df.columns
    lengths = sorted(
        (row["piece"], row["length"])
        for row in packed
        if row["doc_id"] == long_doc["doc_id"]
    )
    assert len(packed) == 10 + len(lengths) and {
        length for _, length in lengths[1:]
    } == {2048}


def test_cli_writes_packed_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    corpus_pipeline.main([write_test_tables(tmp_path), str(tmp_path / "sequences")])
    sequences = records(spark.read.parquet(str(tmp_path / "sequences")))
    assert sorted(doc_id for row in sequences for doc_id in row["doc_ids"]) == list(
        range(65)
    )
    assert all(
        len(row["ids"]) == 4 * sum(row["lengths"]) <= 4 * 2048 for row in sequences
    )
