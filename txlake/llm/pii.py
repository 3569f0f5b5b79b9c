"""Detect and redact PII using only built-in Spark functions and no shuffle.

Standard-format matches that pass validation are always reported. In addition, permissive patterns generate
overlapping candidates, which boosted trees score on format and context and a calibrated per-kind threshold filters.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    exists,
    get,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from txlake.llm.boosting import BoostedTrees, FeatureCounts, find_best_threshold
from txlake.llm.pii_candidates import (
    PII_KINDS,
    find_base_matches,
    find_candidates,
    features,
    prefix_scan,
)
from txlake.llm.spans import let
from txlake.llm.tables import unwrap_rows


@dataclass(frozen=True)
class TrainingConfig:
    """Detector training settings. At most ``max_candidates`` labelled candidates are sampled, with a quarter held out.

    The holdout set is used to calibrate probabilities and choose thresholds, weighting a false negative
    ``recall_weight`` times as much as a false positive.
    """

    max_candidates: int = 50_000
    trees: int = 50
    depth: int = 5
    rate: float = 0.3
    recall_weight: float = 2.0


@dataclass(frozen=True)
class PiiDetector:
    """A boosted tree model and, for each PII kind, the minimum probability at which a candidate is redacted."""

    model: BoostedTrees
    thresholds: Mapping[str, float]

    def spans(self, text: Column) -> Column:
        """Return the text's PII spans, each with ``begin``, ``end``, ``kind``, ``is_base`` and ``probability``.

        Spans are sorted by ``begin``, then in ``PII_KINDS`` order. Base spans are always kept. A candidate that
        meets its threshold is kept unless another span contains it.
        """
        kinds = lit([*PII_KINDS])

        def to_sortable_span(
            match: Column, is_base: bool, probability: Column
        ) -> Column:
            # This field order sorts a span after all spans that contain it, breaking ties by descending confidence.
            return struct(
                match["begin"].alias("begin"),
                (-match["end"]).alias("minus_end"),
                lit(not is_base).alias("added"),
                (1 - probability).alias("doubt"),
                (array_position(kinds, match["kind"]) - 1).cast("int").alias("kind"),
            )

        def drop_nested_candidates(spans: Column) -> Column:
            def filter_spans(running_min: Column) -> Column:
                return F.filter(
                    spans,
                    lambda s, i: ~s["added"]
                    | ~get(running_min, i - 1).eqNullSafe(running_min[i]),
                )

            return let(prefix_scan(spans["minus_end"], least), filter_spans)

        def to_output_span(span: Column) -> Column:
            output = struct(
                span["begin"].alias("begin"),
                (-span["minus_end"]).alias("end"),
                kinds[span["kind"]].alias("kind"),
                (~span["added"]).alias("is_base"),
                (1 - span["doubt"]).alias("probability"),
            )
            return struct(
                span["begin"].alias("begin"),
                span["kind"].alias("kind"),
                output.alias("shown"),
            )

        base_spans = transform(
            find_base_matches(text),
            lambda match: to_sortable_span(match, True, lit(1.0)),
        )
        scored_spans = transform(
            find_candidates(text),
            lambda candidate: to_sortable_span(
                candidate, False, self.model.probability(features(candidate))
            ),
        )
        thresholds = lit([self.thresholds[kind] for kind in PII_KINDS])
        selected_spans = F.filter(
            scored_spans, lambda span: 1 - span["doubt"] >= thresholds[span["kind"]]
        )
        return sort_array(
            transform(
                let(
                    sort_array(concat(base_spans, selected_spans)),
                    drop_nested_candidates,
                ),
                to_output_span,
            )
        )["shown"]


def _sanitise_text(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _label_candidates(annotated: DataFrame) -> DataFrame:
    """Label a candidate positive if an annotated span has the same offsets and kind. The holdout split is by text."""
    texts_df = annotated.select(_sanitise_text(col("text")).alias("text"), "spans")
    texts_df = texts_df.repartition(
        annotated.sparkSession.sparkContext.defaultParallelism
    )

    def label_candidate(candidate: Column) -> Column:
        def is_exact_match(span: Column) -> Column:
            same_begin, same_end, same_kind = (
                span[name] == candidate[name] for name in ("begin", "end", "kind")
            )
            return same_begin & same_end & same_kind

        return struct(
            xxhash64(candidate).alias("draw"),
            candidate["kind"].alias("kind"),
            features(candidate).alias("features"),
            coalesce(exists("spans", is_exact_match), lit(False)).alias("right"),
        )

    is_held_out = (pmod(xxhash64("text"), lit(4)) == 0).alias("held_out")
    return texts_df.select(
        is_held_out, inline(transform(find_candidates(col("text")), label_candidate))
    )


def train_detector(
    annotated: DataFrame, config: TrainingConfig = TrainingConfig()
) -> PiiDetector:
    """Train a detector on rows of ``text`` and ``spans``, an array of PII annotations (``begin``, ``end``, ``kind``).

    Candidates are generated, labelled, sampled and aggregated in Spark. Only counts per distinct feature vector
    are collected to the driver, never any text. The model adds no spans for a kind with no holdout examples,
    and none at all if the training data is empty.
    """
    sample_df = (
        _label_candidates(annotated)
        .orderBy("draw", "held_out", "right")
        .limit(config.max_candidates)
    )
    counts_df = sample_df.groupBy("held_out", "kind", "features").agg(
        count_if("right"), count_if(~col("right"))
    )
    rows = sorted(counts_df.collect())
    if not rows:
        return PiiDetector(BoostedTrees(()), dict.fromkeys(PII_KINDS, float("inf")))
    is_held_out, kinds, *columns = map(np.array, zip(*rows))
    counts = FeatureCounts(*columns)
    trees = BoostedTrees.fit(
        counts.where(~is_held_out), config.trees, config.depth, config.rate
    )
    model = trees.calibrated(counts.where(is_held_out))

    def select_threshold(kind: str) -> float:
        holdout_counts = counts.where(is_held_out & (kinds == kind))
        return find_best_threshold(
            model.probabilities(holdout_counts.features),
            holdout_counts,
            config.recall_weight,
        )

    return PiiDetector(model, {kind: select_threshold(kind) for kind in PII_KINDS})


def detect_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a ``spans`` column with the PII in each ``text`` (see ``PiiDetector.spans``). Offsets are in code points.

    Null or empty text has no spans, and invalid UTF-8 is treated as replacement characters. Texts are scanned in
    full, in time proportional to their length. Rows are processed independently, including duplicates and rows
    without an id. Other columns are preserved, but an existing ``spans`` column is overwritten. Empty input yields
    empty output. Streaming DataFrames are supported.
    """
    wrapped_df = documents.select(
        struct("*").alias("row"), _sanitise_text(col("text")).alias("text")
    )
    return unwrap_rows(wrapped_df, {"spans": let(col("text"), detector.spans)})


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Text with no spans is returned unchanged.
    """

    def build_redacted_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        running_max_end = inputs["reach"]

        def slice_text(begin: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, (begin + 1).cast("int"), (end - begin).cast("int")),
                "",
            )

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(running_max_end, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["begin"] >= prev_end,
                concat(slice_text(prev_end, span["begin"]), placeholder),
            )

        trailing_text = slice_text(element_at(running_max_end, -1), size(characters))
        return concat(array_join(transform(spans, render_segment), ""), trailing_text)

    characters = split(_sanitise_text(text), "").alias("characters")
    inputs = struct(characters, prefix_scan(spans["end"], greatest).alias("reach"))
    return when(size(spans) > 0, let(inputs, build_redacted_text)).otherwise(text)
