"""Test quote-based reply linking and quote removal. All chat messages are synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from textwrap import wrap

from skyledger.llm.quotations import (
    SHORT_CONVERSATION_LIMIT,
    format_chats,
    link_replies,
)
from skyledger.sources.values import literal_rows
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    LONG_TEXT,
    sort_rows,
    make_random_text,
    with_clashing_columns,
)

QUESTION = "Which gate does the flight leave from? It isn't on my ticket."


def make_messages_df(spark, rows):
    return literal_rows(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def traverse_depth_first(children):
    """Return each message's (position, turn, depth) in preorder; children[-1] lists the roots."""
    visited = []
    stack = [(turn, 0) for turn in reversed(children[-1])]
    while stack:
        turn, depth = stack.pop()
        visited.append((len(visited), turn, depth))
        stack += [(child, depth + 1) for child in reversed(children[turn])]
    return visited


def test_threads_replies_with_nested_partial_and_rewrapped_quotes(spark):
    rows = [
        (1, 0, "user", QUESTION),
        (1, 1, "user", "Also, is there a lounge?"),
        (
            1,
            2,
            "agent",
            "Jo wrote:\n> WHICH gate does the\n> flight leave from\n\nGate nine now.",
        ),
        (
            1,
            3,
            "agent",
            "> Also, is there a lounge?\r\nYes, upstairs.\n> unknown\n2 > 1",
        ),
        (1, 4, "user", f">> {QUESTION}\n > Gate nine now.\nThanks!"),
        (1, 5, "user", "> Something that only a later message says.\nOdd."),
        (1, 6, None, "Something that only a later message says."),
        (2, 9, "user", f"> {QUESTION}"),
    ]
    threaded_df = link_replies(make_messages_df(spark, rows))
    columns = "position", "turn", "depth", "reply_to", "quoted_turns", "text"
    assert collect_sorted_rows(threaded_df.where("conv_id = 1").select(*columns)) == [
        (0, 0, 0, None, None, QUESTION),
        (1, 2, 1, 0, [0], "Gate nine now."),
        (2, 4, 2, 2, [2, 0], "Thanks!"),
        (3, 1, 0, None, None, "Also, is there a lounge?"),
        (4, 3, 1, 1, [1], "Yes, upstairs.\n2 > 1"),
        (5, 5, 0, None, None, "Odd."),
        (6, 6, 0, None, None, rows[6][3]),
    ]
    chats = collect_sorted_rows(format_chats(threaded_df, messages_per_part=2))
    expected_first_part = (
        f"<|user|>\n{QUESTION}<|end|>\n<|agent|>\nGate nine now.<|end|>"
    )
    assert chats[0] == (1, 0, [0, 2], [None, 0], expected_first_part)
    assert chats[3:] == [
        (1, 3, [6], [None], f"<|unknown|>\n{rows[6][3]}<|end|>"),
        (2, 0, [9], [None], ""),
    ]


def test_full_message_match_takes_precedence_over_earlier_partial_matches(spark):
    def make_rewrapped_reply(text):
        return "".join(f"> {line}\n" for line in wrap(text, 25)) + "Noted."

    sentences = [f"{make_random_text(seed, 1)}." for seed in range(6)]
    shared_sentence = sentences[0]
    combined_text = " ".join(sentences)
    chats = [
        [
            f"{shared_sentence} A.",
            f"{shared_sentence} B.",
            make_rewrapped_reply(f"{shared_sentence} B."),
        ],
        [*sentences, combined_text, make_rewrapped_reply(combined_text)],
        [
            f"{shared_sentence} A.",
            make_rewrapped_reply(shared_sentence),
            shared_sentence,
        ],
    ]
    rows = [
        (conv_id, *turn)
        for conv_id, chat in enumerate(chats)
        for turn in enumerate(chat)
    ]
    threaded_df = link_replies(
        make_messages_df(
            spark, [(conv_id, turn, "user", text) for conv_id, turn, text in rows]
        )
    )
    replies_df = threaded_df.where("text = 'Noted.'").select("conv_id", "reply_to")
    assert collect_sorted_rows(replies_df) == [(0, 1), (1, 6), (2, 0)]


def test_threads_large_conversation_with_deep_chain_and_high_fan_out(
    spark, tiny_slices
):
    rng = Random(0)
    rows, children = [], defaultdict(list)
    for turn in range(1_500):
        candidate_parents = [turn - 1] if turn < 400 else [0, rng.randrange(turn), -1]
        children[parent := rng.choice(candidate_parents)].append(turn)
        rows.append(
            (
                1,
                turn,
                "user",
                f"> {make_random_text(parent + 1, 1)}\n{make_random_text(turn + 1, 1)}",
            )
        )
    threaded_df = link_replies(make_messages_df(spark, rows))
    assert collect_sorted_rows(
        threaded_df.select("position", "turn", "depth")
    ) == traverse_depth_first(children)


def test_ordering_is_consistent_across_short_conversation_limit(spark):
    rng, rows, expected = Random(1), [], []
    for size in (
        1,
        SHORT_CONVERSATION_LIMIT - 1,
        SHORT_CONVERSATION_LIMIT,
        SHORT_CONVERSATION_LIMIT + 1,
    ):
        children = defaultdict(list)
        for turn in range(size):
            children[parent := rng.randrange(-1, turn)].append(turn)
            rows.append(
                (
                    size,
                    turn,
                    "user",
                    f"> {make_random_text(parent + 1, 1)}\n{make_random_text(turn + 1, 1)}",
                )
            )
        expected += [(size, *node) for node in traverse_depth_first(children)]
    threaded_df = link_replies(make_messages_df(spark, rows))
    assert (
        collect_sorted_rows(threaded_df.select("conv_id", "position", "turn", "depth"))
        == expected
    )


def test_link_replies_handles_nulls_duplicates_and_long_text(spark):
    rows = [
        (None, 0, "user", "Hello there"),
        (None, 0, "user", "Hello there"),
        (None, 1, "user", "Hello there"),
        (None, None, None, "> hello, there!\nLast"),
        (1, 0, "user", None),
        (1, 1, "user", LONG_TEXT),
        (1, 2, "user", "> " + LONG_TEXT.replace("\n", "\n> ") + "\nToo long"),
        (2, 0, "user", ""),
        (2, 0, "agent", ""),
    ]
    input_df = with_clashing_columns(
        make_messages_df(spark, rows), "number", "conversation", "position"
    )
    result_df = link_replies(input_df).select(
        "conv_id", "position", "turn", "reply_to", "text"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        [
            (None, 0, 0, None, "Hello there"),
            (None, 1, None, 0, "Last"),
            (None, 2, 1, None, "Hello there"),
            (1, 0, 0, None, ""),
            (1, 1, 1, None, LONG_TEXT),
            (1, 2, 2, 1, "Too long"),
            (2, 0, 0, None, ""),
            (2, 1, 0, None, ""),
        ]
    )


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_replies(make_messages_df(spark, []))).count() == 0
