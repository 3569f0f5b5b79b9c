from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, records
from txlake.llm import quality, queries
from txlake.llm.quality import (
    TrainingConfig,
    extract_subword_features,
    train_classifier,
)
from txlake.llm.scratch import ScratchSpace

LABELS_SCHEMA = "doc_id bigint, label int"


def make_synthetic_text(doc_id: int) -> str:
    """Return clean text for an odd ID and deliberately corrupted text for an even ID."""
    return (" " if doc_id % 2 else "$$$ ").join(prose(doc_id, 10 + doc_id))


def test_features_include_words_bigrams_and_character_ngrams():
    assert len(extract_subword_features("ab é".encode(), 18, 3)) == 2 + 1 + (6 + 5 + 4)
    assert len(extract_subword_features(b"", 18, 4)) > 0


def test_repetition_detection_generalizes_to_unseen_text():
    def make_repetitive_text(seed: int) -> bytes:
        return " ".join(word for word in prose(seed, 10) for _ in range(8)).encode()

    texts = [
        *(" ".join(prose(seed, 80)).encode() for seed in range(30)),
        *map(make_repetitive_text, range(30, 40)),
    ]
    model = quality.fit(texts, [1] * 30 + [0] * 10)
    for text, label in (
        (make_repetitive_text(99), 0),
        (" ".join(prose(99, 80)).encode(), 1),
    ):
        assert (
            model.embeddings[extract_subword_features(text, 18, 4)].mean(axis=0)
            @ model.output
        ).argmax() == label


def test_classifies_unseen_texts_despite_edge_case_rows(spark):
    docs_df = create_df(
        spark,
        [
            *((n, make_synthetic_text(n)) for n in range(100)),
            (1, make_synthetic_text(1)),
            (None, "x"),
            (100, None),
        ],
        DOCUMENTS_SCHEMA,
    )
    labels = [
        *((n, n % 2) for n in range(60)),
        (1, 1),
        (3, 0),
        (5, None),
        (7, 9),
        (None, 1),
        (100, 0),
        (999, 1),
    ]
    model = train_classifier(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
    )
    scored = records(
        docs_df.where("doc_id BETWEEN 60 AND 99").withColumn("score", model.score())
    )
    assert all((row["score"] > 0.5) == row["doc_id"] % 2 for row in scored)

    edge_case_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, make_synthetic_text(200_001)]
    ).withColumn("score", model.score())
    scores = [
        row["score"]
        for row in sorted(records(edge_case_df), key=lambda row: row["doc_id"])
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] > 0.5
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = create_documents_df(spark, ["text", None])
    model = train_classifier(docs_df, create_df(spark, [], LABELS_SCHEMA))
    assert [
        row["score"] for row in records(docs_df.select(model.score().alias("score")))
    ] == [0.5, 0.5]
    assert records(docs_df.limit(0).select(model.score())) == []


def test_training_sample_respects_limits_without_truncating_texts(spark):
    docs_df = create_documents_df(spark, ["x" * 100] * 50)
    labels_df = create_df(spark, [(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    with ScratchSpace(spark, "test") as scratch:
        for config, expected_count in (
            (TrainingConfig(max_rows=20), 20),
            (TrainingConfig(max_bytes=750), 7),
        ):
            sample = records(
                quality.sample_training_data(docs_df, labels_df, config, scratch)
            )
            assert [row["content"] for row in sample] == [b"x" * 100] * expected_count


def test_query_is_accurate_on_held_out_labels(spark, tables):
    scored = {
        row["doc_id"]: row for row in records(queries.quality_classifier(spark, tables))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert len(scored) == len(read_table_rows(tables, "documents"))
    held_out = [
        row
        for row in read_table_rows(tables, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [scored[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        >= 0.95
    )


def test_score_is_softmax_of_mean_embedding(spark):
    texts = [make_synthetic_text(doc_id) for doc_id in range(12)]
    model = quality.fit([text.encode() for text in texts[:8]], [0, 1] * 4)
    expected = []
    for doc_id, text in enumerate(texts):
        feature_ids = extract_subword_features(text.encode(), 18, 4).tolist()
        exp_logits = np.exp(
            sum(
                model.embeddings[feature_id].astype(float) for feature_id in feature_ids
            )
            / len(feature_ids)
            @ model.output
        )
        expected.append(
            {
                "doc_id": doc_id,
                "score": pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5),
            }
        )
    assert (
        records(
            create_documents_df(spark, texts)
            .select("doc_id", model.score().alias("score"))
            .sort("doc_id")
        )
        == expected
    )


def test_held_out_labels_do_not_affect_weights(spark):
    docs_df = create_documents_df(
        spark, [make_synthetic_text(doc_id) for doc_id in range(30)]
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(30)]
    label_sets = (
        [(n, (n + (flip and held_out[n])) % 2) for n in range(30)]
        for flip in (False, True)
    )
    baseline, flipped = (
        queries.train_quality_model(
            docs_df, create_df(spark, labels, "doc_id bigint, quality int")
        )
        for labels in label_sets
    )
    assert any(held_out) and baseline.embeddings.any()
    assert np.array_equal(baseline.embeddings, flipped.embeddings) and np.array_equal(
        baseline.output, flipped.output
    )
