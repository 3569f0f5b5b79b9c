"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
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
from txlake.llm import queries
from txlake.llm.boosting import BoostedTrees, FeatureCounts, find_best_threshold
from txlake.llm.pii import detect_pii, redact_spans, train_detector
from txlake.llm.pii_candidates import PII_KINDS
from txlake.llm.pii_examples import generate_synthetic_examples
from txlake.llm.tables import read_table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def reference_base_matches(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind in PII_KINDS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ),
        key=lambda s: s[1],
    )


def places(spans: list[dict]) -> list[tuple]:
    return [(span["kind"], span["begin"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def detector(spark, tables):
    return train_detector(
        generate_synthetic_examples(read_table(spark, tables, "documents"))
    )


def test_base_spans_match_reference_patterns(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"..@@-+_ ()\né\U0001f600",
        "a",
        "b.c",
        "1",
        "25",
        "0256",
        "000255",
        "1.2.3",
        "+52 55",
    ]
    fragments += ["4111 1111 ", "11111111"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4@5.6.7.8",
        "4111-1111-1111-1111@x.y",
        "1.2.3.999.1.2.3.4",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "x@y.z")]
    detected_df = detect_pii(
        with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)), detector
    )
    result = records(detected_df)
    base_spans = [
        (row["doc_id"], places([span for span in row["spans"] if span["is_base"]]))
        for row in result
    ]
    assert_same_rows(
        base_spans, [(doc_id, reference_base_matches(text)) for doc_id, text in rows]
    )
    assert {kind for _, spans in base_spans for kind, *_ in spans} == set(PII_KINDS)
    assert {row["row"] for row in result} == {"extra"}
    for row in result:
        assert row["spans"] == sorted(
            row["spans"],
            key=lambda span: (span["begin"], PII_KINDS.index(span["kind"])),
        )


def test_model_detects_obfuscated_pii_without_false_positives(spark, detector):
    expected = {
        "reach jo.doe [at] mailbox [dot] org today": "reach [EMAIL] today",
        "\U0001f600 José@example.com, or ana@example.org": "\U0001f600 [EMAIL], or [EMAIL]",
        "beacon to 203[.]0[.]113[.]7 and 2001:db8::8a2e:370": "beacon to [IP] and [IP]",
        "paid with 4111 1111 1111 1112 twice": "paid with [CARD] twice",
        "ring (212) 555-0147 or Tel: 2125550147.": "ring [PHONE] or Tel: [PHONE].",
        "+1 (212) 555-0147 198.51.100.204 both": "[PHONE] [IP] both",
        "+1.2.3.4 555 0147 overlaps": "[PHONE] overlaps",
        "a standard form stays: leftpad@1.12.3": "a standard form stays: [EMAIL]",
    }
    non_pii_texts = [
        None,
        "",
        "Order 4111111111111112 has shipped",
        "on 2021-03-14 at 10:42:07",
        "pi is 3.1415926535897932 or so",
        "look at this dot here",
        "seen 1616161616 in the log",
        "from 1990-2010",
        "about 12 345 678 people",
    ]
    expected |= {text: text for text in non_pii_texts}
    detected_df = detect_pii(create_documents_df(spark, list(expected)), detector)
    assert (
        dict(
            collect_tuples(
                detected_df.select(
                    "text", redact_spans(col("text"), col("spans")).alias("clean")
                )
            )
        )
        == expected
    )


def test_held_out_accuracy_exceeds_base_patterns(spark, tables, detector):
    held_out_df = generate_synthetic_examples(
        read_table(spark, tables, "documents"), 1_000, seed=1
    ).withColumnRenamed("spans", "true")
    rows = records(detect_pii(held_out_df.repartition(4), detector))

    def get_spans(column: str, **filters: bool) -> set:
        return {
            (n, span["kind"], span["begin"], span["end"])
            for n, row in enumerate(rows)
            for span in row[column]
            if filters.items() <= span.items()
        }

    true_spans = get_spans("true")
    base_spans = get_spans("spans", is_base=True)
    added_spans = get_spans("spans", is_base=False)
    assert len(base_spans & true_spans) < 0.5 * len(true_spans) and len(
        (base_spans | added_spans) & true_spans
    ) > 0.95 * len(true_spans)
    assert len(added_spans & true_spans) > 0.95 * len(added_spans)


def test_long_runs_and_many_matches_scale_linearly(spark, detector):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "x" * 200_000 + " @",
        "a@b" + ".c" * 50_000,
        "é a@b.c" * 3_000,
    ]
    detected_df = detect_pii(create_documents_df(spark, texts), detector)
    redacted = dict(
        collect_tuples(
            detected_df.select(
                "doc_id", redact_spans(col("text"), col("spans")).alias("clean")
            )
        )
    )
    assert redacted == dict(enumerate([*texts[:3], "[EMAIL]", "é [EMAIL]" * 3_000]))


def test_untrained_detector_returns_only_base_spans(spark):
    empty_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    examples_df = generate_synthetic_examples(empty_df, 50)
    untrained_detector = train_detector(examples_df.limit(0))
    [row] = records(
        detect_pii(
            create_documents_df(spark, ["a@b.c or (212) 555-0147"]), untrained_detector
        )
    )
    assert places(row["spans"]) == [("email", 0, 5)] and examples_df.count() == 50
    assert records(detect_pii(empty_df, untrained_detector)) == []


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities(spark):
    rng = np.random.default_rng(0)
    features = np.array(
        [(a, b, c) for a in range(6) for b in range(6) for c in (0, 1, 500)]
    )
    true_probs = np.where((features[:, 0] > 1) ^ (features[:, 1] > 3), 0.9, 0.2)
    train, held_out = (
        FeatureCounts(features, positives, 2_000 - positives)
        for positives in rng.binomial(2_000, true_probs, (2, len(true_probs)))
    )
    uncalibrated = BoostedTrees.fit(train, trees=3, depth=3, rate=0.1)
    model = uncalibrated.calibrated(held_out)
    probabilities = model.probabilities(features)
    assert (
        np.abs(probabilities - true_probs).max()
        < 0.03
        < np.abs(uncalibrated.probabilities(features) - true_probs).min()
    )
    assert (
        0.3 < find_best_threshold(probabilities, held_out, 0.5) < 0.8
        and find_best_threshold(probabilities, held_out, 9) < 0.2
    )

    features_df = create_df(
        spark, enumerate(features.tolist()), "id int, features array<int>"
    )
    scored_df = features_df.select(
        "id", model.probability(col("features")).alias("probability")
    )
    assert_same_rows(scored_df, enumerate(probabilities.tolist()))


def test_query_keeps_every_base_span_and_uses_no_python_worker(spark, tables):
    detected_df = queries.pii_detection(spark, tables)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(detected_df))
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(tables, "documents")}
    result = records(detected_df)
    assert len(result) == len(texts) and sum(row["n_added"] for row in result) > 0
    for row in result:
        base_spans = [
            ":".join(map(str, span))
            for span in reference_base_matches(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span.startswith(kind) for span in base_spans) for kind in PII_KINDS
        ]
        assert [
            span for span in row["spans"].split(",") if span in base_spans
        ] == base_spans
        assert re.search("[0-9@]", texts[row["doc_id"]]) or not row["spans"]
