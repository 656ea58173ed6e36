"""Tests for chat parsing and formatting. All conversations are synthetic."""

import itertools
import json
import re

import pytest

from tallyfold.llm.chat import ChatTemplate, format_chats
from tallyfold.llm.chat_layouts import (
    ChatLayout,
    FixedRoleTurn,
    normalize_turns,
    with_turns,
)
from tests.llm.corpus import LONG_TEXT, assert_passed_through, with_conflicting_columns
from tests.support import get_executed_plan, make_df, collect_sorted_tuples

EXCHANGE = [(0, "user", "Hi"), (1, "assistant", "Hello")]
EQUIVALENT_CHATS = [
    {"prompt": "Hi", "response": "Hello"},
    {"response": "Hello", "meta": {"prompt": 1, "tags": ["x"]}, "prompt": "Hi"},
    {"prompt": "Hi", "completion": "Hello"},
    {"instruction": "Hi", "input": "", "output": "Hello"},
    {"question": "Hi", "answer": "Hello", "prompt": None},
    {"messages": [{"role": role, "content": text} for _, role, text in EXCHANGE]},
    {
        "messages": [
            {"author": {"role": r}, "content": {"text": t}} for _, r, t in EXCHANGE
        ]
    },
    {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ]
    },
]


def records(spark, bodies):
    serialized = [
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    ]
    return make_df(spark, list(enumerate(serialized)), conv_id="bigint", body="string")


def make_turns_df(spark, rows):
    return make_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )


def round_trip_turns(turns_df, template=ChatTemplate()):
    chats_df = format_chats(turns_df, template)
    masked_text = template.masked_text("formatted", "loss_spans")
    return collect_sorted_tuples(
        chats_df.select("conv_id", template.turns("formatted"), masked_text)
    )


def test_all_layouts_parse_to_same_turns(spark):
    actual = collect_sorted_tuples(
        with_turns(records(spark, EQUIVALENT_CHATS), "body").drop("body")
    )
    assert [turns for *_, turns in actual] == [EXCHANGE] * len(EQUIVALENT_CHATS)
    fingerprints = [fingerprint for _, fingerprint, _, _ in actual]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == len(EQUIVALENT_CHATS) - 1
    )


def test_normalizes_typed_table_with_mixed_layouts(spark):
    rows = [
        (0, None, None, None, None, [("user", "Hi"), ("assistant", "Hello")]),
        (1, "Be brief", "Add", "1 and 2", "3", None),
    ]
    text_fields = "system string, instruction string, input string, output string"
    messages_field = "messages array<struct<role string, content string>>"
    df = spark.createDataFrame(rows, f"conv_id int, {text_fields}, {messages_field}")
    assert collect_sorted_tuples(normalize_turns(df)) == [
        *[(0, *turn) for turn in EXCHANGE],
        *[
            (1, 0, "system", "Be brief"),
            (1, 1, "user", "Add\n\n1 and 2"),
            (1, 2, "assistant", "3"),
        ],
    ]


def test_unknown_layouts_yield_nulls_unless_declared(spark):
    df = records(
        spark, [{"q": {"text": "Hi"}, "a": "Hello"}, '{"prompt": "cut', "[1]", None]
    )
    assert (
        collect_sorted_tuples(with_turns(df, "body").select("layout", "turns"))
        == [(None, None)] * 4
    )
    custom_layouts = [
        ChatLayout(
            "short",
            (FixedRoleTurn("user", ("q.text",)), FixedRoleTurn("assistant", ("a",))),
        )
    ]
    assert (
        collect_sorted_tuples(
            normalize_turns(df, body="body", layouts=custom_layouts).drop("conv_id")
        )
        == EXCHANGE
    )


def test_formatted_text_and_loss_spans(spark):
    turns_df = make_turns_df(
        spark, [(1, 0, "user", "é"), (1, 1, "assistant", "a</turn>")]
    )
    [chat] = format_chats(turns_df).collect()
    assert chat.formatted == "<turn>user<says>é</turn><turn>assistant<says>a␛3</turn>"
    [(start, end)] = chat.loss_spans
    assert chat.formatted.encode()[start:end].decode() == "a␛3"


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[|a.*", "[|b", "$end", "\\")]
)
def test_text_round_trips_and_loss_mask_covers_only_assistant_turns(spark, template):
    fragments = [
        "",
        "0",
        "1",
        "3",
        "\n",
        "🛫",
        template.closing[:2],
        *vars(template).values(),
    ]
    texts = ["".join(parts) for parts in itertools.product(fragments, repeat=3)]
    chats = [
        [(text, text), ("assistant", text), ("assistant", text[::-1])] for text in texts
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    expected = [
        (conv_id, chats[conv_id], text + text[::-1])
        for conv_id, text in enumerate(texts)
    ]
    assert (
        round_trip_turns(normalize_turns(make_turns_df(spark, rows[::-1])), template)
        == expected
    )


def test_handles_edge_case_rows(spark, as_if_large):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "a"),
    ]
    rows += [
        (1, 5, "assistant", "a"),
        (1, 2, None, None),
        (None, 0, "assistant", LONG_TEXT),
    ]
    df = with_conflicting_columns(make_turns_df(spark, [*rows, (2, None, None, None)]))
    assistant_turns = [("assistant", text) for text in "aab"]
    expected = [
        (None, [("assistant", LONG_TEXT)], LONG_TEXT),
        (1, [("", ""), *assistant_turns, ("user", "last")], "aab"),
        (2, [("", "")], ""),
    ]
    assert round_trip_turns(normalize_turns(df)) == round_trip_turns(df) == expected
    assert_passed_through(with_turns(df), "fingerprint", "layout", "turns")
    assert round_trip_turns(normalize_turns(make_turns_df(spark, []))) == []


def test_long_conversation_uses_one_shuffle_and_no_python_udfs(spark):
    turns_df = spark.range(30_000).selectExpr(
        "int(id < 0) AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "concat('é', id) AS text",
    )
    plan = get_executed_plan(format_chats(normalize_turns(turns_df)))
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas|RDD", plan
    )
    assert round_trip_turns(turns_df)[0][2] == "".join(f"é{n}" for n in range(30_000))


@pytest.mark.parametrize(
    "change", [{"opening": "###"}, {"closing": "<turn>x"}, {"escape": "t"}]
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(**change)
