"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from tests.shop import make_df
from tillwise.llm.preferences import ChatTemplate, format_preferences

TEMPLATE = ChatTemplate(header="[%s]", footer="/")


def make_turns_df(spark, rows):
    extra_columns = dict.fromkeys(
        ["side", "segment", "pair", "chosen", "message"], lit(1)
    )
    return make_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).withColumns(extra_columns)


def test_formats_prompt_completions_and_masks(spark):
    prompt_turns = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *prompt_turns,
        (1, 3, "assistant", "4 \U0001f9ee"),
        (1, 4, "user", "ta"),
        (1, 5, "assistant", "bye"),
    ]
    rejected = [
        *prompt_turns,
        prompt_turns[0],
        (1, 7, "assistant", "5"),
        (1, 8, "user", "ta"),
    ]
    (pair,) = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), TEMPLATE
    ).collect()
    assert pair.prompt == "[user]hi/[assistant]hello/[user]2+2?/"
    assert pair.chosen == "[assistant]4 \U0001f9ee/[user]ta/[assistant]bye/"
    assert pair.rejected == "[assistant]5/[user]ta/"
    assert (pair.chosen_mask, pair.rejected_mask) == ([(11, 15), (35, 39)], [(11, 13)])
    assert (
        pair.n_prompt_turns,
        pair.n_chosen_turns,
        pair.n_rejected_turns,
        pair.trainable,
    ) == (3, 3, 2, True)


def test_handles_edge_case_pairs(spark):
    shared_turns = [
        (1, 0, "user", "same"),
        (None, None, None, None),
        (4, 0, "user", "b"),
        (4, 0, "user", "a"),
    ]
    chosen = [
        *shared_turns,
        (2, 0, "assistant", "alone"),
        (None, 0, "assistant", "x" * 300_000),
    ]
    rejected = [*shared_turns, (None, 0, "assistant", None)]
    pairs = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), TEMPLATE
    ).collect()
    assert {
        pair.conv_id: (pair.prompt, pair.chosen, pair.rejected, pair.trainable)
        for pair in pairs
    } == {
        1: ("[user]same/", "", "", False),
        2: ("", "[assistant]alone/", "", False),
        4: ("[user]a/[user]b/", "", "", False),
        None: ("[unknown]/", f"[assistant]{'x' * 300_000}/", "[assistant]/", True),
    }
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize("turns_per_row", [3, 1024])
def test_concatenated_segments_match_reference_rendering(spark, turns_per_row):
    rng = random.Random(1)
    sides = [
        {
            conv_id: [
                ("user assistant".split()[turn % 2], "ab"[rng.random() < 0.1])
                for turn in range(rng.randint(1, 12))
            ]
            for conv_id in range(60)
        }
        for _ in range(2)
    ]
    rows_per_side = (
        [
            (conv_id, i, *turn)
            for conv_id in side
            for i, turn in enumerate(side[conv_id])
        ]
        for side in sides
    )
    turn_dfs = [make_turns_df(spark, rows) for rows in rows_per_side]
    actual = (
        format_preferences(*turn_dfs, TEMPLATE, turns_per_row)
        .orderBy("segment")
        .collect()
    )

    def render(messages) -> str:
        return "".join(f"[{role}]{text}/" for role, text in messages)

    for conv_id in range(60):
        segments = [segment for segment in actual if segment.conv_id == conv_id]
        common_prefix = [
            turn
            for turn, _ in takewhile(
                lambda pair: pair[0] == pair[1], zip(*(side[conv_id] for side in sides))
            )
        ]
        assert "".join(segment.prompt for segment in segments) == render(common_prefix)
        for name, side in zip(("chosen", "rejected"), sides):
            completion = side[conv_id][len(common_prefix) :]
            assert "".join(segment[name] for segment in segments) == render(completion)
            masked = [
                segment[name][start:end]
                for segment in segments
                for start, end in segment[f"{name}_mask"]
            ]
            assert masked == [
                f"{text}/" for role, text in completion if role == "assistant"
            ]
