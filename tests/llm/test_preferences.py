"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
import re
from os.path import commonprefix

import pytest

from roamledger.llm.preferences import ChatTemplate, format_pairs, format_sides
from roamledger.operators.reshape import create_literal_df
from tests.compare import get_physical_plan, values

MINIMAL_TEMPLATE = ChatTemplate(
    opening="<", after_role=":", closing=">", trained_role="bot"
)


def make_turns_df(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr("*", "0 AS part", "0 AS chosen", "0 AS side", "0 AS prompt")


def test_shared_prefix_becomes_prompt_and_loss_mask_covers_only_replies(spark):
    prefix = [(1, 0, "user", "Hi 😀"), (1, 1, "assistant", "Yes?")]
    chosen = [
        *prefix,
        (1, 2, "assistant", "Å"),
        (1, 3, "user", "Ok"),
        (1, 4, "assistant", "Bye"),
    ]
    pairs_df = format_pairs(
        make_turns_df(spark, chosen),
        make_turns_df(spark, [*prefix, (1, 2, "assistant", "No")]),
    )
    (pair,) = pairs_df.collect()
    format_reply = "<|im_start|>assistant\n{}<|im_end|>\n".format
    assert pair.prompt == "<|im_start|>user\nHi 😀<|im_end|>\n" + format_reply("Yes?")
    assert (pair.rejected, pair.rejected_mask) == (format_reply("No"), [(22, 35)])
    assert [pair.chosen[start:end] for start, end in pair.chosen_mask] == [
        "Å<|im_end|>\n",
        "Bye<|im_end|>\n",
    ]
    assert pair[-4:] == (2, 3, 1, True)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(pairs_df))


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_concatenated_parts_reconstruct_full_pair(spark, turns_per_part):
    rng = random.Random(1)

    def generate_turns():
        candidates = [(role, text) for role in ("bot", "man") for text in ("a", "é😀")]
        return rng.choices(candidates, k=rng.randint(0, 7))

    def render(conversation):
        return "".join(f"<{role}:{text}>" for role, text in conversation)

    prefixes = [generate_turns() for _ in range(80)]
    pairs = [
        (prefix + generate_turns(), prefix + generate_turns()) for prefix in prefixes
    ]
    side_dfs = (
        make_turns_df(
            spark,
            [
                (n, i, *turn)
                for n, turns in enumerate(side)
                for i, turn in enumerate(turns)
            ],
        )
        for side in zip(*pairs)
    )
    result_rows = (
        format_pairs(*side_dfs, MINIMAL_TEMPLATE, turns_per_part)
        .orderBy("part")
        .collect()
    )
    for conv_id, pair in enumerate(pairs):
        parts, shared_prefix = [
            row for row in result_rows if row.conv_id == conv_id
        ], commonprefix(pair)
        assert "".join(row.prompt for row in parts) == render(shared_prefix)
        for side, conversation in zip(("chosen", "rejected"), pair):
            suffix = conversation[len(shared_prefix) :]
            assert "".join(row[side] for row in parts) == render(suffix)
            target_texts = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert target_texts == [
                f"{text}>" for role, text in suffix if role == "bot"
            ]


def test_format_sides_scans_text_column_once(spark, tmp_path, as_if_huge):
    text_by_side = {"chosen": "a", "rejected": "b", "draft": "c", None: "d"}
    rows = [(1, 1, "bot", text, side) for side, text in text_by_side.items()]
    rows += [(1, 0, "man", "q", side) for side in text_by_side]
    schema = "conv_id long, turn long, role string, text string, side string"
    create_literal_df(spark, rows, schema).write.parquet(str(tmp_path / "turns"))
    pairs_df = format_sides(
        spark.read.parquet(str(tmp_path / "turns")), MINIMAL_TEMPLATE
    )
    (pair,) = pairs_df.collect()
    assert (pair.prompt, pair.chosen, pair.rejected) == (
        "<man:q>",
        "<bot:a>",
        "<bot:b>",
    )
    final_plan = get_physical_plan(pairs_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", final_plan)) == 1


def test_format_pairs_handles_edge_cases_and_empty_input(spark):
    long_text = "x" * 1_000_000
    shared_rows = [
        (1, 0, None, None),
        (1, None, "man", "a"),
        (2, 0, "bot", "a"),
        (None, 0, "bot", "z"),
    ]
    chosen_df = make_turns_df(
        spark,
        [*shared_rows, *shared_rows, (2, 0, "bot", "b"), (3, 0, "bot", long_text)],
    )
    pairs_df = format_pairs(
        chosen_df, make_turns_df(spark, shared_rows), MINIMAL_TEMPLATE
    )
    assert values(pairs_df, "conv_id", "prompt", "chosen", "rejected", "diverges") == [
        (1, "<man:a><unknown:>", "", "", False),
        (2, "<bot:a>", "<bot:b>", "", True),
        (3, "", f"<bot:{long_text}>", "", True),
    ]
    assert format_pairs(make_turns_df(spark, []), make_turns_df(spark, [])).isEmpty()
