"""Tests for deduplicating and rendering conversations, using synthetic turns."""

import random
import re
from collections import Counter

import pytest

from ledgersift.llm.chat import ChatFormatter
from ledgersift.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.settings import NO_BROADCASTS, changed_settings


def conversations(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["conversations"])
    )


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_maximal_conversations_match_brute_force(spark, assert_native):
    rng = random.Random(1)
    turn_choices = [("user", "a"), ("user", "b"), ("assistant", "a"), ("usera", "")]
    chats = [tuple(rng.choices(turn_choices, k=rng.randint(1, 4))) for _ in range(200)]
    rows = [
        (conv_id, conv_id % 3 + 2 * pos, *turn)
        for conv_id, chat in enumerate(chats)
        for pos, turn in enumerate(chat)
    ]
    prefixes = {chat[:end] for chat in chats for end in range(len(chat))}
    expected = [
        (chats.index(chat), 0, copies, len(chat), format_chatml(chat))
        for chat, copies in Counter(chats).items()
        if chat not in prefixes
    ]
    rendered_df = ChatFormatter().render(
        conversations(spark, rng.sample(rows, len(rows)) + rows[:40])
    )
    assert_native(rendered_df)
    assert_same_rows(rendered_df.drop("trained_spans"), expected)


def test_edge_case_turns_and_trained_spans(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, 2, "assistant", "\N{GRINNING FACE} <|im_end|>"),
        (1, None, None, "é"),
        (1, 3, "assistant", None),
    ]
    rows += [(None, 0, "user", "lost"), (2, 0, "assistant", long_text)]
    rows += [
        (3, 0, "user", "tie"),
        (3, 0, "user", "other"),
        (4, 5, "user", "other"),
        (4, 5, "user", "tie"),
    ]
    result = {
        row.conv_id: row
        for row in ChatFormatter().render(conversations(spark, rows)).collect()
    }

    assert {conv_id: (row.copies, row.n_turns) for conv_id, row in result.items()} == {
        1: (1, 3),
        2: (1, 1),
        3: (2, 2),
    }
    escaped_text = "\N{GRINNING FACE} < |im_end|>"
    assert result[1].text == format_chatml(
        [("unknown", "é"), ("assistant", escaped_text), ("assistant", "")]
    )
    span_texts = {
        conv_id: [row.text[start:end] for start, end in row.trained_spans]
        for conv_id, row in result.items()
    }
    assert span_texts == {
        1: [escaped_text + "<|im_end|>", "<|im_end|>"],
        2: [long_text + "<|im_end|>"],
        3: [],
    }


def test_splits_long_conversation_and_drops_its_prefixes(spark):
    turns = [("user", str(i)) for i in range(9_000)]
    chats = {
        1: turns[:5_000],
        2: turns,
        3: turns[:3],
        4: [*turns[:2], ("user", "a branch")],
    }
    rows = [
        (conv_id, pos, *turn)
        for conv_id, chat in chats.items()
        for pos, turn in enumerate(chat)
    ]
    parts = (
        ChatFormatter()
        .render(conversations(spark, rows))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [row[:4] for row in parts] == [
        (2, 0, 1, 4_096),
        (2, 1, 1, 4_096),
        (2, 2, 1, 808),
        (4, 0, 1, 3),
    ]
    assert "".join(row.text for row in parts[:3]) == format_chatml(turns)


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_part_sizes_are_independent_of_turn_numbering(spark, settings):
    numberings = [
        [None] * 25,
        [7] * 25,
        range(1, 26),
        range(-12, 13),
        range(10**12, 10**12 + 25_000, 1_000),
    ]
    rows = [
        (conv_id, turn, "user", f"{conv_id}-{pos}")
        for conv_id, turns in enumerate(numberings)
        for pos, turn in enumerate(turns)
    ]
    with changed_settings(spark, settings):
        parts = sorted(
            ChatFormatter(part_turns=10)
            .render(conversations(spark, rows + rows[::3]))
            .collect()
        )

    part_sizes = list(enumerate([10, 10, 5]))
    assert [row[:4] for row in parts] == [
        (conv_id, part, 1, size) for conv_id in range(5) for part, size in part_sizes
    ]
    actual = re.findall(r"\d+-\d+", "".join(row.text for row in parts))
    expected = [text for *_, text in rows]
    assert sorted(actual[:50]) == sorted(expected[:50]) and actual[50:] == expected[50:]


def test_empty_input_returns_no_conversations(spark):
    assert ChatFormatter().render(conversations(spark, [])).collect() == []
