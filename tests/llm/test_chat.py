"""Test that chat formatting is exact, reversible and uses no Python UDFs. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from martloom.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_masked_text,
    parse_turns,
)
from tests.llm.support import table, with_clashing_columns
from tests.support import get_final_plan, records, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def read_conversations(parts) -> dict:
    """Return the parsed turns and the text covered by the loss mask for each conversation."""
    text, conversations = F.col("text"), {}
    parsed = parts.withColumns(
        {
            "turns": parse_turns(text),
            "learned": extract_masked_text(text, F.col("loss_mask")),
        }
    )
    for part in sorted(records(parsed), key=lambda part: part["part"]):
        turns, masked_text = conversations.get(part["conv_id"], ([], ""))
        conversations[part["conv_id"]] = (
            turns + [tuple(turn.values()) for turn in part["turns"]],
            masked_text + part["learned"],
        )
    return conversations


def test_merges_consecutive_same_role_turns_and_masks_only_replies(spark):
    turns = [
        (1, 3, "assistant", "é😀"),
        (1, 1, "user", "Hi"),
        (1, 0, "system", "Be brief"),
        (1, 2, "user", "a[0] < b"),
    ]
    parts = format_conversations(
        table(
            spark,
            TURNS_SCHEMA,
            [*turns, (1, 4, "assistant", "</s>"), (1, 5, "tool", "42")],
        )
    )
    text = r"<s>[SYS]Be brief[/SYS][INST]Hi[MORE]a[0] < b[/INST][REPLY]é😀[MORE]<\/s></s>[ROLE]tool[SAYS]42[/ROLE]"
    mask = [{"start": 58, "end": 60}, {"start": 66, "end": 71}]
    assert records(parts) == [
        {"conv_id": 1, "part": 0, "text": text, "loss_mask": mask}
    ]
    assert not any(
        keyword in get_final_plan(parts) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_texts_and_roles_containing_markers_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "[",
        "<",
        "\\",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "ü",
        "",
    ]

    def random_string() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def random_turn() -> tuple[str, str]:
        return (
            rng.choice(["user", "assistant", "assistant", random_string()]),
            random_string(),
        )

    conversations = {
        conv_id: [random_turn() for _ in range(conv_id % 9 + 1)]
        for conv_id in range(200)
    }
    turns = [
        (conv_id, i, *turn)
        for conv_id, conv_turns in conversations.items()
        for i, turn in enumerate(conv_turns)
    ]
    rng.shuffle(turns)
    replies = {
        conv_id: "".join(text for role, text in conv_turns if role == "assistant")
        for conv_id, conv_turns in conversations.items()
    }
    parts = format_conversations(table(spark, TURNS_SCHEMA, turns), turns_per_part=4)
    assert read_conversations(parts) == {
        conv_id: (conv_turns, replies[conv_id])
        for conv_id, conv_turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "\\" * 50_000 + "x" * 500_000
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    turns += [
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", None),
    ]
    assert read_conversations(
        format_conversations(
            with_clashing_columns(table(spark, TURNS_SCHEMA, turns)).withColumn(
                "part", F.lit(9)
            )
        )
    ) == {
        1: (
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
            "",
        ),
        None: ([("assistant", long_text), ("assistant", "")], long_text),
    }


def test_splits_skewed_conversation_into_ordered_parts(spark, many_partitions):
    turns = spark.range(12_000).selectExpr(
        "7 AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    parts = format_conversations(turns, turns_per_part=100)
    assert rows(parts, "part") == [(i,) for i in range(120)]
    assert read_conversations(parts)[7][1] == "".join(map(str, range(12_000)))


def test_empty_input_returns_no_transcripts(spark):
    assert format_conversations(table(spark, TURNS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("separator", ["<s>", "\n", "[A[B]"])
def test_rejects_ambiguous_markers(separator):
    with pytest.raises(ValueError):
        ChatTemplate(
            INSTRUCT_TEMPLATE.start,
            INSTRUCT_TEMPLATE.roles,
            INSTRUCT_TEMPLATE.other_role,
            separator,
        )
