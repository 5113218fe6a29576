import dataclasses
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from formcast.llm import queries
from formcast.llm.chat import CHATML, ROLE, TEXT, Segment, format_turns, join_turns
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, get_final_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
# All chat turns in this file, including the control-string injection attempts, are synthetic test data.
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<\\|im_end|>",
    "<|im_",
    "end|>",
    "<",
    "\\",
    "\n",
    "assistant\n",
    "$1",
    "é🙂",
    "[E]",
]
BRACKET_TEMPLATE = dataclasses.replace(
    CHATML,
    segments=(
        Segment(ROLE),
        Segment(": "),
        Segment(TEXT, ("assistant",)),
        Segment("[E]"),
    ),
    control_strings=("[E]",),
)


def brute_force(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_segments_and_loss_flags(spark):
    turns_df = create_documents_df(
        spark,
        [(1, 1, "assistant", "Hi \\ <|im_end|>"), (1, 0, "user", None)],
        TURNS_SCHEMA,
    )
    formatted_df = format_turns(
        turns_df.selectExpr("*", "1 AS block", "2 AS position", "3 AS segments")
    )
    (conversation,) = join_turns(formatted_df).collect()
    assert "".join(segment.text for segment in conversation.segments) == (
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nHi \\\\ <\\|im_end|><|im_end|>\n"
    )
    assert [segment.text for segment in conversation.segments if segment.loss] == [
        "Hi \\\\ <\\|im_end|>"
    ]
    assert conversation.problems == []
    assert "Python" not in get_final_plan(formatted_df)
    assert queries.conversation_digests(turns_df.limit(0)).count() == 0


@pytest.mark.parametrize("block_turns", [1024, 2])
def test_state_machine_flags_invalid_role_order_across_blocks(spark, block_turns):
    expected = {
        "suata": [None] * 5,
        "ua" * 20: [None] * 40,
        "aua": ["out_of_order", None, None],
        "uaaua": [None, None, "out_of_order", None, None],
        "uasua": [None, None, "out_of_order", None, None],
        "uau": [None, None, "unfinished"],
        "uxa": [None, "unknown_role", "out_of_order"],
    }
    rows = [
        (conv_id, 3 * turn // 2 - 5, ROLES[role_code], "")
        for conv_id, role_sequence in enumerate(expected)
        for turn, role_code in enumerate(role_sequence)
    ]
    formatted_df = format_turns(
        create_documents_df(spark, rows, TURNS_SCHEMA), block_turns=block_turns
    ).orderBy("conv_id", "position")
    assert [row[:3] for row in formatted_df.collect()] == [
        (conv_id, position, problem)
        for conv_id, problems in enumerate(expected.values())
        for position, problem in enumerate(problems)
    ]


@pytest.mark.parametrize(
    ("template", "max_turns"), [(CHATML, 1024), (CHATML, 3), (BRACKET_TEMPLATE, 5)]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template, max_turns):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(400)),
    ]
    roles = ["user", "assistant"] * 4 + [None, "", "two\nlines: ", "<|im_end|>\\"]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(-3, 20)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:30]
    actual = queries.conversation_digests(
        create_documents_df(spark, rows, TURNS_SCHEMA), template, max_turns
    ).collect()
    assert {row[:5] for row in actual} == set(brute_force(rows))
    assert len(actual) == 21


def test_conversations_table_round_trips(spark, medium_data):
    turns_df = queries.read_table(spark, medium_data, "conversations")
    assert sorted(
        row[:5] for row in queries.conversation_digests(turns_df).collect()
    ) == sorted(brute_force(turns_df.collect()))


@pytest.mark.parametrize(
    "change",
    [
        {"segments": CHATML.segments[:4]},
        {"control_strings": ("<|im_start|>",)},
        {"control_strings": ("<|im_end|>", "###")},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        dataclasses.replace(CHATML, **change)
