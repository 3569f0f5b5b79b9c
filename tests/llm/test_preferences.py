"""Tests for preference pair formatting. All conversations are synthetic."""

from __future__ import annotations

import random

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, get_physical_plan, records
from txlake.llm.preferences import SIDES, format_preferences

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"


def make_pair_rows(
    pair_id: int | None, chosen: list[tuple], rejected: list[tuple]
) -> list[tuple]:
    return [
        (pair_id, side, 10 * n, *turn)
        for side, turns in zip(SIDES, (chosen, rejected))
        for n, turn in enumerate(turns)
    ]


def render_chatml(turns: list[tuple]) -> str:
    return "".join(
        f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in turns
    )


def get_loss_mask_texts(row: dict, side: str) -> list[str]:
    return [row[side][span["begin"] : span["end"]] for span in row[f"{side}_mask"]]


def test_formats_single_pair(spark):
    prompt = [("system", "Be brief."), ("user", "Hi \U0001f600")]
    chosen = [*prompt, ("assistant", "Hé"), ("user", "More"), ("assistant", "No")]
    formatted_df = format_preferences(
        create_df(
            spark,
            make_pair_rows(1, chosen, [*prompt, ("assistant", "Go")]),
            TURNS_SCHEMA,
        )
    )
    [row] = records(formatted_df)
    assert (
        row["prompt"]
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi \U0001f600<|im_end|>\n"
    )
    assert (row["rejected"], row["rejected_mask"]) == (
        "<|im_start|>assistant\nGo<|im_end|>\n",
        [{"begin": 22, "end": 34}],
    )
    assert get_loss_mask_texts(row, "chosen") == ["Hé<|im_end|>", "No<|im_end|>"]
    assert (row["prompt_turns"], row["usable"]) == (2, True)
    assert "Python" not in get_physical_plan(formatted_df)


def test_random_pairs_match_brute_force_and_skewed_pair_yields_one_row(
    spark, as_if_large
):
    rng = random.Random(0)

    def make_random_turns(count: int) -> list[tuple]:
        return [
            (rng.choice(["user", "assistant", None]), rng.choice(["a", "é\n", None]))
            for _ in range(count)
        ]

    pairs = {}
    for pair_id, max_turns in [(None, 3), *((n, 4) for n in range(60)), (60, 600)]:
        prompt = make_random_turns(rng.randrange(max_turns // 2, max_turns))
        pairs[pair_id] = [
            [*prompt, *make_random_turns(rng.randrange(max_turns))] for _ in SIDES
        ]
    pairs[61] = [[("user", "q"), ("assistant", "x" * 200_000)], []]
    rows = [
        row
        for pair_id, sides in pairs.items()
        for row in make_pair_rows(pair_id, *sides)
    ]
    turns_df = create_df(
        spark,
        [*rows, *rows[:50], (1, "other", 0, "user", "?"), (1, None, 0, "user", "?")],
        TURNS_SCHEMA,
    )

    formatted = records(
        format_preferences(with_conflicting_columns(turns_df), part_turns=64)
    )
    assert len(formatted) == len({row["pair_id"] for row in formatted}) == len(pairs)
    for row in formatted:
        sides = pairs[row["pair_id"]]
        prefix_len = next(
            (n for n, (a, b) in enumerate(zip(*sides)) if a != b), min(map(len, sides))
        )
        responses = [
            [
                f"{text or ''}<|im_end|>"
                for role, text in side[prefix_len:]
                if role == "assistant"
            ]
            for side in sides
        ]
        assert row["prompt"] == render_chatml(sides[0][:prefix_len])
        assert (row["prompt_turns"], row["usable"]) == (prefix_len, all(responses))
        for name, side, side_responses in zip(SIDES, sides, responses):
            assert (row[name], get_loss_mask_texts(row, name)) == (
                render_chatml(side[prefix_len:]),
                side_responses,
            )


def test_handles_tied_and_null_turn_numbers_and_empty_tables(spark):
    rows = [
        (1, "chosen", None, "user", "last"),
        (1, "chosen", 0, "user", "b"),
        (1, "chosen", 0, "user", "a"),
    ]
    [row] = records(format_preferences(create_df(spark, rows, TURNS_SCHEMA)))
    assert row["chosen"] == render_chatml(
        [("user", "a"), ("user", "b"), ("user", "last")]
    )
    assert records(format_preferences(create_df(spark, [], TURNS_SCHEMA))) == []


def test_grouped_and_position_aligned_paths_produce_same_output(spark):
    question = ("user", "q")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    rows = [
        *make_pair_rows(None, [question, yes], [question, no]),
        *make_pair_rows(1, [question, yes], [question, yes]),
        *make_pair_rows(2, [question], [question, no]),
        *make_pair_rows(3, [], [yes]),
        *(
            (4, "chosen", turn, "assistant", text)
            for turn, text in [(None, "last"), (0, "b"), (0, None)]
        ),
    ]
    grouped_df, aligned_df = (
        format_preferences(create_df(spark, rows * copies, TURNS_SCHEMA), part_turns=4)
        for copies in (1, 5)
    )
    assert "aligned-turns" not in str(
        grouped_df.inputFiles()
    ) and "aligned-turns" in str(aligned_df.inputFiles())
    by_id = [
        {row["pair_id"]: row for row in records(formatted_df)}
        for formatted_df in (grouped_df, aligned_df)
    ]
    assert by_id[0] == by_id[1] and [
        pair_id for pair_id, row in by_id[0].items() if row["usable"]
    ] == [None]
