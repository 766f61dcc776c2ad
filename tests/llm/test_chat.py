"""Round-trip tests for chat formatting and parsing. All conversations are synthetic."""

import random

import pytest

from tests.llm.support import SCHEMAS, with_conflicting_columns
from tests.support import create_df
from wardstar.errors import ConfigError
from wardstar.llm.chat import (
    CHATML,
    BOS_EOS_TEMPLATE,
    ChatTemplate,
    format_chats,
    extract_loss_text,
    parse_chat,
)

# These delimiters can overlap each other and the end of a turn's content.
OVERLAPPING_TEMPLATE = ChatTemplate("==", "::", "===")


def formatted(spark, rows, template=BOS_EOS_TEMPLATE, **options):
    parts_df = format_chats(
        with_conflicting_columns(create_df(spark, SCHEMAS["conversations"], rows)),
        template,
        **options,
    )
    parsed_columns = {
        "turns": parse_chat("text", template),
        "loss": extract_loss_text("text", "loss_spans", template),
    }
    return parts_df.withColumns(parsed_columns).orderBy("conv_id", "part").collect()


@pytest.mark.parametrize("template", [BOS_EOS_TEMPLATE, CHATML, OVERLAPPING_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.role_controls,
        *"<[&#;=:/s> 😀\\",
        "&#60;",
        "&#38;",
        "&#10;",
        "&#38;#60;",
        "&#61;",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (role, make_adversarial_text())
            for role in ("assistant", make_adversarial_text(), "assistant")
        ]
        for _ in range(500)
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(chats)
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    for turns, actual in zip(chats, formatted(spark, rows, template), strict=True):
        assert actual.turns == turns
        assert actual.loss == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_content_is_minimally_escaped(spark):
    texts = ["a < b & [c]", "a < b </s>[INST]", "a < b &#60;"]
    actual = formatted(
        spark, [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)]
    )
    assert [part.text for part in actual] == [
        "<s>assistant\na < b & [c]</s>",
        "<s>assistant\na < b &#60;/s>&#91;INST]</s>",
        "<s>assistant\na &#60; b &#38;#60;</s>",
    ]
    assert actual[0].loss_spans == [(13, 11)]


def test_edge_case_rows(spark):
    long_text = "<x> [y] " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (1, -1, None, "no role"),
        (1, 0, "assistant", None),
        (2, 0, "assistant", long_text),
        (None, None, None, None),
    ]
    null_chat, edge_case_chat, long_chat = formatted(spark, rows)
    assert (null_chat.conv_id, null_chat.turns, null_chat.loss) == (
        None,
        [("", "")],
        "",
    )
    assert [turn.text for turn in edge_case_chat.turns] == [
        "no role",
        "",
        "twice",
        "twice",
        "a",
        "b",
        "last",
    ]
    assert (edge_case_chat.turns[0].role, edge_case_chat.loss, long_chat.loss) == (
        "",
        "twicetwice",
        long_text,
    )
    assert formatted(spark, []) == []


def test_splits_long_conversation_at_turn_boundaries(any_session):
    turns = [
        (("user", "assistant")[index % 2], f"turn {index}") for index in range(120)
    ]
    parts = formatted(
        any_session,
        [(1, index, *turn) for index, turn in enumerate(turns)],
        part_chars=200,
    )
    assert max(len(part.text) for part in parts) < 230
    assert [turn for part in parts for turn in part.turns] == turns
    assert "".join(part.loss for part in parts) == "".join(
        text for _, text in turns[1::2]
    )


def test_parser_stops_at_first_error(spark):
    texts = [
        "<s>a\n1</s>stray<s>b\n2</s>",
        "<s>a\n1</s><s>b\n[INST]</s>",
        "<s>a\n1</s><s>b\nunfinished",
    ]
    parsed_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        parse_chat("text")
    )
    assert [turns for (turns,) in parsed_df.collect()] == [[("a", "1")]] * 3


@pytest.mark.parametrize("start", ["", "&go", "### "])
def test_rejects_delimiters_that_conflict_with_escape_sequences(start):
    with pytest.raises(ConfigError):
        ChatTemplate(start, "\n", "</s>")
