"""Formatting pairs of a chosen and a rejected conversation for preference training, with built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from txlake.llm.scratch import stored
from txlake.llm.spans import SPANS_TYPE, span
from txlake.operators.ordered import OrderedGroups
from txlake.operators.skew import lookup_join

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, its role, ``after_role``, its text, ``closing`` and ``after_turn``. By default ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))

    def render(self, turns: Column) -> Column:
        rendered = transform(
            turns,
            lambda turn: concat(
                self.header(turn), self.body(turn), lit(self.after_turn)
            ),
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """The spans of the rendered turns that the loss applies to: the trained role's texts and closings."""

        def advance(state: Column, turn: Column) -> Column:
            begin = state["length"] + length(self.header(turn))
            end = begin + length(self.body(turn))
            longer = array_append(state["spans"], span(begin, end))
            spans = when(turn["role"] == self.trained_role, longer).otherwise(
                state["spans"]
            )
            return struct(
                (end + len(self.after_turn)).alias("length"), spans.alias("spans")
            )

        start = struct(
            lit(0).cast("long").alias("length"), array().cast(SPANS_TYPE).alias("spans")
        )
        return aggregate(turns, start, advance)["spans"]


def _aggregate_pairs(turns: DataFrame, trained_role: str) -> DataFrame:
    """Pairs of a bounded number of rows, each gathered into one and cut into ``common`` turns and the sides' own."""

    def in_order(side: str) -> Column:
        numbered = struct(
            col("turn").isNull().alias("unnumbered"),
            "turn",
            struct("role", "text").alias("said"),
        )
        return sort_array(collect_set(when(col("side") == side, numbered)))[
            "said"
        ].alias(side)

    agreeing = zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    pairs = turns.groupBy("pair_id").agg(*map(in_order, SIDES))
    pairs = pairs.withColumn(
        "prompt_turns", array_position(array_append(agreeing, False), False) - 1
    )
    fork = col("prompt_turns").cast("int")
    completions = {side: F.slice(side, fork + 1, size(side)) for side in SIDES}
    chosen_trains, rejected_trains = (
        array_contains(own["role"], trained_role) for own in completions.values()
    )
    return pairs.select(
        "pair_id",
        F.slice("chosen", 1, fork).alias("common"),
        *(own.alias(side) for side, own in completions.items()),
        "prompt_turns",
        (chosen_trains & rejected_trains).alias("usable"),
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """One row for each pair and ``position``, with the turn that either side has there."""
    distinct = stored(
        turns.distinct().withColumn("unnumbered", col("turn").isNull()), "turns"
    )
    in_order = OrderedGroups(
        distinct, ["pair_id", "side"], ["unnumbered", "turn", "role", "text"]
    )
    numbered = in_order.running_sum("count", lit(1)).rows
    at = (
        F.max(when(col("side") == side, struct("role", "text"))).alias(side)
        for side in SIDES
    )
    return stored(
        numbered.groupBy("pair_id", (col("count") - 1).alias("position")).agg(*at),
        "aligned-turns",
    )


def _aggregate_pairs_in_chunks(
    turns: DataFrame, trained_role: str, part_turns: int
) -> DataFrame:
    """The columns of ``_whole_pairs`` for pairs of any length, with ``part_turns`` positions to a row."""
    aligned = _align_turns(turns)
    fork = F.min(when(~col("chosen").eqNullSafe(col("rejected")), col("position")))
    last_trained = (
        F.max(when(col(side)["role"] == trained_role, col("position")))
        for side in SIDES
    )
    chosen_trains, rejected_trains = (
        coalesce(last >= fork, lit(False)) for last in last_trained
    )
    forks = aligned.groupBy("pair_id").agg(
        coalesce(fork, count("*")).alias("prompt_turns"),
        (chosen_trains & rejected_trains).alias("usable"),
    )
    parts = (
        lookup_join(aligned, forks, ["pair_id"], "inner", null_safe=True)
        .groupBy(
            "pair_id",
            floor(col("position") / part_turns).cast("int").alias("part"),
            "prompt_turns",
            "usable",
        )
        .agg(sort_array(collect_list(struct("position", *SIDES))).alias("turns"))
    )
    common = F.filter("turns", lambda both: both["position"] < col("prompt_turns"))[
        "chosen"
    ].alias("common")
    later = F.filter("turns", lambda both: both["position"] >= col("prompt_turns"))
    completions = (array_compact(later[side]).alias(side) for side in SIDES)
    return parts.select(
        "pair_id", "part", common, *completions, "prompt_turns", "usable"
    )


def _render_pairs(pairs: DataFrame, template: ChatTemplate, *keep: str) -> DataFrame:
    return pairs.select(
        "pair_id",
        template.render(col("common")).alias("prompt"),
        *(template.render(col(side)).alias(side) for side in SIDES),
        *(template.mask(col(side)).alias(f"{side}_mask") for side in SIDES),
        "prompt_turns",
        "usable",
        *keep,
    )


def _concat_chunks(parts: DataFrame) -> DataFrame:
    """Lay each pair's rendered parts end to end. All that meets in one task is the pair's own result."""
    earlier = (
        Window.partitionBy("pair_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def moved(side: str) -> Column:
        before = coalesce(f"before_{side}", lit(0))
        return transform(
            f"{side}_mask", lambda one: span(before + one["begin"], before + one["end"])
        )

    def gathered(name: str) -> Column:
        return sort_array(collect_list(struct("part", name)))[name]

    placed = parts.withColumns(
        {f"before_{side}": F.sum(length(side)).over(earlier) for side in SIDES}
    )
    placed = placed.withColumns({f"{side}_mask": moved(side) for side in SIDES})
    return placed.groupBy("pair_id", "prompt_turns", "usable").agg(
        *(array_join(gathered(text), "").alias(text) for text in ("prompt", *SIDES)),
        *(flatten(gathered(f"{side}_mask")).alias(f"{side}_mask") for side in SIDES),
    )


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 512
) -> DataFrame:
    """From rows of ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``, one row per pair.

    The turns on which both sides agree from the start are rendered once as ``prompt``, and the rest as
    ``chosen`` and ``rejected``. ``chosen_mask`` and ``rejected_mask`` are the spans of those two, in code points,
    to train on. ``prompt_turns`` counts the common turns, and ``usable`` says that both sides have something to
    train on. A pair of over ``part_turns`` turns is aligned and rendered by many tasks, in parts of that length, and
    all shorter ones take a single shuffle. The result is the same either way.

    A null role or text is empty. Repeated rows count once. Turns of equal number go by role and text, and those
    without one go last. Equal sides are all prompt, and a missing side is empty; neither is usable. A null
    ``pair_id`` is an id like any other. Other sides and other columns are ignored. No rows give no rows.
    """
    if part_turns < 1:
        raise ValueError("A part needs at least one turn")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    known = turns.where(col("side").isin(*SIDES)).select(
        "pair_id", "side", "turn", role, text
    )
    long_ids = stored(
        known.groupBy("pair_id").count().where(col("count") > part_turns).drop("count"),
        "long-pairs",
    )
    if long_ids.isEmpty():
        return _render_pairs(_aggregate_pairs(known, template.trained_role), template)
    short, long = (
        lookup_join(known, long_ids, ["pair_id"], how, null_safe=True)
        for how in ("left_anti", "left_semi")
    )
    parts = _render_pairs(
        _aggregate_pairs_in_chunks(long, template.trained_role, part_turns),
        template,
        "part",
    )
    return _render_pairs(
        _aggregate_pairs(short, template.trained_role), template
    ).unionByName(_concat_chunks(parts))
