"""Tests for chat layouts and templates. All conversations are synthetic."""

import json
import random

from pyspark.sql.functions import col, lit

from spokehouse.llm.chat_layouts import (
    ChatLayout,
    MessageListSpec,
    normalize_turns,
    field_paths,
    count_records_by_schema,
)
from spokehouse.llm.chat_template import format_chat, parse_chat, extract_loss_texts
from tests.llm.made_up import EDGE_CASE_TEXTS, table

TURNS_SCHEMA = "turns ARRAY<STRUCT<role: STRING, text: STRING>>"
EXCHANGE = [("user", "q"), ("assistant", "a")]
PARTS = [{"text": "q"}, {"image": "x.png"}, {"text": "r"}]
RECORDS = [
    (
        "messages",
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        EXCHANGE,
    ),
    (
        "messages",
        {"messages": [{"role": None, "content": [1]}, {"role": "x"}]},
        [("", "[1]"), ("x", "")],
    ),
    (
        "message_parts",
        {
            "messages": [
                {"role": "user", "content": PARTS},
                {"role": "assistant", "content": "a"},
            ]
        },
        [("user", "qr"), ("assistant", "a")],
    ),
    (
        "from_value",
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        EXCHANGE,
    ),
    (
        "contents",
        {"contents": [{"role": "model", "parts": PARTS}]},
        [("assistant", "qr")],
    ),
    ("instruction", {"instruction": "q", "input": "", "output": "a"}, EXCHANGE),
    (
        "instruction",
        {"instruction": "q", "input": "r", "output": 7},
        [("user", "q\n\nr"), ("assistant", "7")],
    ),
    ("instruction_context", {"instruction": "q", "response": "a"}, EXCHANGE),
    (
        "prompt_completion",
        {"system": "s", "prompt": "q", "completion": "a"},
        [("system", "s"), *EXCHANGE],
    ),
    (
        "prompt_response",
        {"prompt": "\ud800", "response": None},
        [("user", "?"), ("assistant", "")],
    ),
    ("question_answer", {"question": "q", "answer": "a", "meta": {"id": 1}}, EXCHANGE),
    (None, {"dialogue": {"lines": [{"who": "user", "said": "q"}]}}, None),
]


def test_field_paths_include_nested_fields_regardless_of_value():
    record = {"a": [{"b": 1}, {"b": None, "c": {"d": []}}], "e": "text"}
    assert field_paths(record) == {"a", "a[].b", "a[].c", "a[].c.d", "e"}


def test_normalizes_all_layouts_to_common_turn_schema(spark):
    malformed = [None, "", "{", "[1]", "[" * 100_000]
    records_df = table(
        spark,
        enumerate([*(json.dumps(record) for _, record, _ in RECORDS), *malformed]),
    )
    actual = [
        row[1]
        for row in sorted(
            records_df.select("doc_id", normalize_turns("text")).collect()
        )
    ]
    assert [row[1:] for row in actual[: len(RECORDS)]] == [
        (name, turns) for name, _, turns in RECORDS
    ]
    assert actual[len(RECORDS) :] == [(None, None, None)] * len(malformed)

    schema_counts = count_records_by_schema(records_df, "text").collect()
    assert [row.records for row in schema_counts if row.layout == "instruction"] == [2]
    assert sorted(row.records for row in schema_counts if row.layout is None) == [
        1,
        len(malformed),
    ]


def test_normalizes_custom_layout(spark):
    custom_layouts = [
        ChatLayout("dialogue", (MessageListSpec("dialogue.lines", "who", "said"),))
    ]
    actual = (
        spark.range(1)
        .select(normalize_turns(lit(json.dumps(RECORDS[-1][1])), custom_layouts))
        .first()[0]
    )
    assert (actual.layout, actual.turns) == ("dialogue", [("user", "q")])


def test_template_delimits_turns_and_masks_non_assistant_text(spark):
    chats_df = spark.createDataFrame(
        [([("user", "😀<|im_end|>"), ("assistant", "ok")],), ([],), (None,)],
        TURNS_SCHEMA,
    )
    text = "<|im_start|>user\n😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    start = text.index("ok")
    assert [row[0] for row in chats_df.select(format_chat("turns")).collect()] == [
        (text, [(start, start + 2)]),
        ("", []),
        None,
    ]
    assert chats_df.select(
        extract_loss_texts(format_chat("turns", train_on_end=True))
    ).first()[0] == ["ok<|im_end|>"]


def test_template_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "%",
        "+",
        " ",
        "$1",
        "😀",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def generate_turn():
        return (
            rng.choice(["assistant", None, generate_adversarial_text()]),
            generate_adversarial_text(),
        )

    chats = [[generate_turn() for _ in range(rng.randrange(6))] for _ in range(400)]
    chats += [[("assistant", text)] * 2 for text in [*EDGE_CASE_TEXTS, "<\\" * 300_000]]
    formatted_df = spark.createDataFrame(zip(chats), TURNS_SCHEMA).select(
        format_chat("turns").alias("chat")
    )
    actual = formatted_df.select(
        "chat.text", parse_chat("chat.text"), extract_loss_texts(col("chat"))
    ).collect()
    for turns, (text, parsed, loss_texts) in zip(chats, actual, strict=True):
        assert text.count("<|") == 2 * len(turns)
        assert parsed == [(role or "", content or "") for role, content in turns]
        assert loss_texts == [
            content or "" for role, content in turns if role == "assistant"
        ]


def test_empty_input_returns_no_chats(spark):
    assert (
        table(spark, []).select(format_chat(normalize_turns("text").turns)).collect()
        == []
    )
