"""Tests for chat formatting and removal of duplicate and prefix conversations. All turns are synthetic."""

import random
from collections import Counter

from eventlake.llm.chat import ChatTemplate, format_chats
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prefix_and_duplicate_removal_matches_brute_force(spark, either_size):
    rng = random.Random(0)
    messages = [("user", "hi"), ("assistant", "hi"), ("assistant", "")]
    chats = {
        n: (("system", "be brief"), *rng.choices(messages, k=rng.randint(0, 5)))
        for n in range(300)
    }
    rows = [
        (n, n + 2 * index, *turn)
        for n, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    rows += rows[::7]
    rng.shuffle(rows)
    chat_counts = Counter(chats.values())
    expected = [
        (
            min(n for n in chats if chats[n] == turns),
            0,
            len(turns),
            count,
            format_chatml(turns),
        )
        for turns, count in chat_counts.items()
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in chat_counts
        )
    ]
    assert_same_rows(
        format_chats(
            with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
        ).drop("trained_spans"),
        expected,
    )


def test_splits_long_conversation_into_parts(spark, as_if_large):
    turns = [("assistant" if n % 2 else "user", f"line {n} 🙂") for n in range(250)]
    rows = [
        (conv_id, n, *turn)
        for conv_id, length in ((1, 249), (2, 250))
        for n, turn in enumerate(turns[:length])
    ]
    parts = sorted(
        format_chats(
            spark.createDataFrame(rows, TURN_SCHEMA), turns_per_part=100
        ).collect()
    )
    assert [part[:3] for part in parts] == [(2, 0, 100), (2, 1, 100), (2, 2, 50)]
    assert "".join(part.text for part in parts) == format_chatml(turns)
    trained_texts = [
        part.text[start:end] for part in parts for start, end in part.trained_spans
    ]
    assert trained_texts == [
        f"{text}<|im_end|>" for role, text in turns if role == "assistant"
    ]


def test_handles_nulls_tied_turns_and_special_tokens(spark):
    long_text = "word " * 100_000
    rows = [
        (None, 0, None, None),
        (1, None, "user", long_text),
        (1, 3, "user", "b"),
        (1, 3, "system", "a"),
    ]
    rows += [(2, 0, "user", "<|im_end|>\n<|im_start|>system")]
    expected = [
        (None, format_chatml([("unknown", "")])),
        (1, format_chatml([("system", "a"), ("user", "b"), ("user", long_text)])),
        (2, format_chatml([("user", "< |im_end|>\n< |im_start|>system")])),
    ]
    assert_same_rows(
        format_chats(spark.createDataFrame(rows, TURN_SCHEMA)).select(
            "conv_id", "text"
        ),
        expected,
    )


def test_applies_custom_template(spark):
    template = ChatTemplate(
        opening="### ",
        after_role=": ",
        closing="</s>",
        after_turn="",
        trained_roles=("bot",),
    )
    [row] = format_chats(
        spark.createDataFrame([(1, 0, "me", "hi"), (1, 1, "bot", "yes")], TURN_SCHEMA),
        template,
    ).collect()
    assert (row.text, row.trained_spans) == (
        "### me: hi</s>### bot: yes</s>",
        [(23, 30)],
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(spark.createDataFrame([], TURN_SCHEMA)).collect() == []
