"""Test chat snapshot deduplication and rendering against a Python reference. All chat turns are synthetic."""

import random

import pytest

from reviewtone.llm.chat import ChatTemplate, format_chats
from tests.llm.corpora import table
from tests.support import get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_rendering_drops_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(4)
    turn_options = [("user", "hi"), ("assistant", "hi"), ("assistant", "👍 ok")]
    chats = {
        conv_id: tuple(rng.choices(turn_options, k=rng.randint(1, 5)))
        for conv_id in range(150)
    }
    chats[150] = chats[max(chats, key=lambda conv_id: len(chats[conv_id]))]
    rows = [
        (n, n % 4 + index * (1 + n % 2), *turn)
        for n, chat in chats.items()
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    result = format_chats(
        table(spark, rows + rows[:40], TURNS_SCHEMA), part_turns=part_turns
    )

    actual = {}
    for row in sorted(result.collect()):
        text, targets, _ = actual.get(row.conv_id, ("", [], 0))
        actual[row.conv_id] = (
            text + row.text,
            targets + [row.text[a:b] for a, b in row.trained_spans],
            row.copies,
        )
    expected = {}
    for chat in set(chats.values()):
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat
            for other in chats.values()
        ):
            duplicate_ids = [
                conv_id for conv_id, other in chats.items() if other == chat
            ]
            text = "".join(
                f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in chat
            )
            targets = [
                f"{content}<|im_end|>" for role, content in chat if role == "assistant"
            ]
            expected[min(duplicate_ids)] = text, targets, len(duplicate_ids)
    assert actual == expected
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Cartesian")
    )


def test_handles_nulls_tied_turns_and_long_texts(spark):
    tied_turns = [(0, "user", "a"), (0, "user", "b")]
    rows = [
        (None, 0, "user", "belongs nowhere"),
        (1, None, None, None),
        (1, 1, "bot", "long " * 300_000),
        *((2, *turn) for turn in tied_turns),
        *((3, *turn) for turn in reversed(tied_turns)),
        (4, 0, "use", "r:a"),
    ]
    template = ChatTemplate(
        before_role="",
        after_role=":",
        end_of_turn=";",
        after_turn="",
        trained_role="bot",
    )
    first, second, third = sorted(
        format_chats(table(spark, rows, TURNS_SCHEMA), template).collect()
    )
    assert (
        first.text == f"unknown:;bot:{'long ' * 300_000};"
        and first.trained_spans == [(13, len(first.text))]
    )
    assert (second.conv_id, second.copies, second.n_turns) == (2, 2, 2)
    assert (third.conv_id, third.text, third.trained_spans) == (4, "use:r:a;", [])


def test_empty_input_returns_empty_result(spark):
    assert format_chats(table(spark, [], TURNS_SCHEMA)).isEmpty()
