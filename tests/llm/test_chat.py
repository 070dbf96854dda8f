"""Tests for chat formatting and lossless round-trip parsing. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from mailweave.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
OTHER_TEMPLATE = ChatTemplate("[INST]", "[/INST] ", "</s>", trained_role="user")


def test_format_turn_order_and_loss_spans(spark):
    turns = [
        (1, 2, "assistant", "Sí 😀 </s>"),
        (1, 1, "user", "¿b?"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, None, None, None),
        (None, 0, "assistant", None),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(turns, TURNS_SCHEMA), "formatted"
    )
    rows = {row.conv_id: row for row in format_conversations(turns_df).collect()}
    assert rows[1].formatted == (
        "<||>\n</s>\n<|user|>\na</s>\n<|user|>\na</s>\n<|user|>\n¿b?</s>\n"
        "<|assistant|>\nSí 😀 <\\/s></s>\n"
    )
    assert [rows[1].formatted[start:end] for start, end in rows[1].loss_spans] == [
        "Sí 😀 <\\/s>"
    ]
    assert rows[None][1:] == (0, 1, "<|assistant|>\n</s>\n", [(14, 14)])
    assert not format_conversations(turns_df.limit(0)).collect()


@pytest.mark.parametrize("template", [ChatTemplate(), OTHER_TEMPLATE])
def test_adversarial_turns_round_trip_across_parts(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *"<|>\\/s[]\n é", "<\\|", "<\\\\/s>", "<|user|>\n"]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(900)]
    texts += [*EDGE_CASE_TEXTS, random_text(1, 400_000)]
    roles = ["user", "assistant", "assistant", "<", "|", "|>\n", "[/INST] "]
    turns = [(i % 30, i // 30, rng.choice(roles), text) for i, text in enumerate(texts)]

    formatted = format_conversations(
        spark.createDataFrame(turns[::-1], TURNS_SCHEMA), template, 7
    )
    parts = formatted.select(
        "conv_id",
        "part",
        template.read_turns(F.col("formatted")).alias("turns"),
        template.read_spans(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    ).collect()
    expected = [(role, text or "") for _, _, role, text in sorted(turns)]
    assert [turn for part in sorted(parts) for turn in part.turns] == expected
    expected_loss_texts = [
        text for role, text in expected if role == template.trained_role
    ]
    assert [text for part in sorted(parts) for text in part.loss] == expected_loss_texts
    assert max(len(part.turns) for part in parts) == 7


def test_short_conversation_with_sparse_turn_numbers_is_not_split(spark):
    turns = [
        (1, -1, "system", "a"),
        (1, 5_000, "user", "b"),
        (1, 1 << 60, "assistant", "c"),
    ]
    [row] = format_conversations(spark.createDataFrame(turns, TURNS_SCHEMA)).collect()
    assert row.formatted == "<|system|>\na</s>\n<|user|>\nb</s>\n<|assistant|>\nc</s>\n"


def test_part_size_is_bounded_with_duplicate_turn_numbers(spark, like_a_cluster):
    conversations = {
        None: [f"{i:03d}" for i in range(130)],
        1: ["again"] * 120,
        2: ["short"] * 50,
    }
    turns = [
        (conv_id, 0, "user", text)
        for conv_id, texts in conversations.items()
        for text in texts
    ]
    turns_df = spark.createDataFrame(turns[::-1], TURNS_SCHEMA)
    rows = format_conversations(turns_df, turns_per_part=50).orderBy("part").collect()
    for conv_id, texts in conversations.items():
        lines = [f"<|user|>\n{text}</s>\n" for text in texts]
        parts = [
            "".join(lines[start : start + 50]) for start in range(0, len(lines), 50)
        ]
        expected = [(i, len(parts), part) for i, part in enumerate(parts)]
        assert [row[1:4] for row in rows if row.conv_id == conv_id] == expected
    with pytest.raises(ValueError):
        format_conversations(turns_df, turns_per_part=0)


@pytest.mark.parametrize(
    "settings", [{"turn_end": "\n"}, {"controls": ("<|", "|>", "</s>", "##")}]
)
def test_rejects_templates_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
