"""Tests for chat formatting, round-tripped through an independent parser. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from bayflow.llm.chat import ChatTemplate, format_conversations
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import PYTHON_OPERATOR_PATTERN, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def unescape_text(text: str, template: ChatTemplate) -> str:
    codepoint_pattern = "|".join(
        str(ord(token[0]))
        for token in ["&", "\n", template.start, template.end, *template.reserved]
    )
    return re.sub(f"&#({codepoint_pattern});", lambda match: chr(int(match[1])), text)


def parse_rendered_chat(
    text: str, template: ChatTemplate = ChatTemplate()
) -> list[tuple[str, str]]:
    prefix, *chunks = text.split(template.start)
    assert prefix == "" and text.count(template.end) == len(chunks)
    assert not any(token in text for token in template.reserved)
    turns = [chunk.removesuffix(f"{template.end}\n").split("\n", 1) for chunk in chunks]
    return [
        (unescape_text(role, template), unescape_text(content, template))
        for role, content in turns
    ]


def test_only_conflicting_content_is_escaped(spark):
    texts = ["a < b && c", "<|im_end|> & <b>", "&#60; <b>"]
    formatted_df = format_conversations(
        table(
            spark,
            [(1, n, "assistant", text) for n, text in enumerate(texts)],
            TURNS_SCHEMA,
        )
    )
    row = formatted_df.first()
    assert row.text.startswith(
        "<|im_start|>assistant\na < b && c<|im_end|>\n<|im_start|>"
    )
    loss_span_texts = [
        row.text[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_span_texts == [
        "a < b && c",
        "&#60;|im_end|> & <b>",
        "&#38;#60; &#60;b>",
    ]
    assert not PYTHON_OPERATOR_PATTERN.search(get_physical_plan(formatted_df))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("***", "[end]", ["**$"])]
)
def test_adversarial_turns_round_trip_and_loss_spans_cover_assistant_content(
    spark, template
):
    rng = random.Random(6)
    fragments = [
        template.start,
        template.end,
        *template.reserved,
        *"<|*[&\n😀\\",
        "&#60;",
        "&#38;",
        "&#10;",
        "#38;",
        "a",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA), template
    )
    for row, turns in zip(
        formatted_df.orderBy("conv_id").collect(), conversations, strict=True
    ):
        assert parse_rendered_chat(row.text, template) == turns
        loss_span_texts = [
            unescape_text(row.text[start : start + length], template)
            for start, length in row.loss_spans
        ]
        assert loss_span_texts == [text for role, text in turns if role == "assistant"]


def test_parser_rejects_malformed_text(spark):
    valid_text = "<|im_start|>user\nhi<|im_end|>\n"
    texts = [
        valid_text,
        "x" + valid_text,
        valid_text + "x",
        valid_text[:-1],
        valid_text.replace("\nhi", ""),
        valid_text.replace("hi", "<|endoftext|>"),
    ]
    parsed_df = table(spark, enumerate(texts)).select(
        "doc_id", F.get(ChatTemplate().parse(F.col("text")), 0)["content"]
    )
    assert collect_sorted_rows(parsed_df) == list(
        enumerate(["hi", None, None, None, None, None])
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = "long " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(
            table(spark, [*rows, (None, 0, "user", long_text)], TURNS_SCHEMA)
        )
    )
    assert [
        (conv_id, parse_rendered_chat(text))
        for conv_id, text in collect_sorted_rows(formatted_df.select("conv_id", "text"))
    ] == [
        (None, [("user", long_text)]),
        (1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]),
    ]


def test_splits_long_conversations_at_max_turns(spark):
    rows = [
        (conv_id, n // 30, "user", f"{n:03}")
        for conv_id, num_turns in [(None, 95), (1, 10), (2, 11)]
        for n in range(num_turns)
    ]
    parts = (
        format_conversations(table(spark, rows, TURNS_SCHEMA), max_turns=10)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [len(parse_rendered_chat(row.text)) for row in parts] == [10] * 9 + [
        5,
        10,
        10,
        1,
    ]
    assert parse_rendered_chat("".join(row.text for row in parts)) == [
        row[2:] for row in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_rejects_marker_that_conflicts_with_escape_sequences():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(start="###")
