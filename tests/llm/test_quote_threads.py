"""Tests for threading messages by their quoted text. All messages are synthetic."""

from __future__ import annotations

from orderloom.llm.quote_threads import format_conversations, thread_messages
from tests.comparing import collect_as_dict, records
from tests.llm import corpora
from tests.llm.corpora import prose, table

MESSAGE_SCHEMA = (
    "message_id bigint, sent_at bigint, role string, text string, forum string"
)
QUESTION = "Which train goes to the coast?\nI would rather leave in the morning."


def test_resolves_parent_for_each_quote_style(spark):
    # Input text, then the expected parent, quote level, conversation, turn and unquoted text.
    cases = {
        1: (QUESTION, (None, None, 1, 0, QUESTION)),
        2: (
            "On Monday, Ana wrote:\n> which TRAIN goes to\n> the coast?  I would\r\n"
            "> rather leave in the morning.\n\nThe 8:15.",
            (1, 1, 1, 1, "The 8:15."),
        ),
        3: ("Is there a ferry too?", (None, None, 3, 0, "Is there a ferry too?")),
        4: ("> Is there a ferry too?\nThe 8:15.", (3, 1, 3, 1, "The 8:15.")),
        5: (
            "Thanks!\n> The 8:15.\n"
            + "\n".join(f">> {line}" for line in QUESTION.split("\n")),
            (2, 1, 1, 2, "Thanks!"),
        ),
        6: (
            "> Which train goes to the coast?\nNone.\n"
            "> I would rather leave in the morning.\nPity.",
            (1, 1, 6, 0, "None.\nPity."),
        ),
        7: ("> a lost message\n> > Thanks!\nWelcome.", (5, 2, 1, 3, "Welcome.")),
        8: ("> said only later\nOdd.", (None, None, 8, 0, "Odd.")),
        9: (
            "said only later\n> said only later",
            (None, None, 9, 0, "said only later"),
        ),
    }
    rows = [(n, 10 * n, "user", text) for n, (text, _) in cases.items()]
    result = thread_messages(table(spark, rows, MESSAGE_SCHEMA))
    output_cols = ["parent_id", "quote_level", "conversation_id", "turn", "text"]
    actual = {
        row["message_id"]: tuple(row[name] for name in output_cols)
        for row in records(result)
    }
    assert actual == {n: expected for n, (_, expected) in cases.items()}
    corpora.assert_no_python_udfs_or_cross_joins(result)


def test_matches_rewrapped_paragraph_regardless_of_whitespace(spark):
    rows = [
        (
            1,
            1,
            "user",
            "Hello all.\n \n\nThe ferry leaves\nat noon on Sundays.\n\nBye.",
        ),
        (
            2,
            2,
            "user",
            " >\tTHE\u00a0ferry\n>leaves at \u2003 noon\n> on Sundays. \nNot in May.",
        ),
    ]
    result = thread_messages(table(spark, rows, MESSAGE_SCHEMA))
    assert collect_as_dict(result, "message_id", "parent_id") == {1: None, 2: 1}
    assert collect_as_dict(result, "message_id", "text") == {
        1: rows[0][3],
        2: "Not in May.",
    }


def test_handles_long_reply_chains_and_frequent_passages(spark):
    chain_rows = [(n, n, "user", f"step {n}\n> step {n - 1}", "a") for n in range(150)]
    greeting_rows = [
        (n, n, "user", "> hello" if n % 3 else "hello", "a") for n in range(300, 600)
    ]
    other_forum_rows = [(900, 900, "user", "> hello", "b")]
    messages_df = table(
        spark, chain_rows + greeting_rows + other_forum_rows, MESSAGE_SCHEMA
    )
    result = thread_messages(messages_df, scope_col="forum")
    assert collect_as_dict(result, "message_id", "parent_id") == (
        {n: n - 1 if n else None for n in range(150)}
        | {n: n - n % 3 if n % 3 else None for n in range(300, 600)}
        | {900: None}
    )
    parts = (
        format_conversations(result)
        .filter("conversation_id = 0")
        .orderBy("part")
        .collect()
    )
    assert [part.n_turns for part in parts] == [64, 64, 22]
    transcript = "".join(f"<|user|>\nstep {n}<|end|>\n" for n in range(150))
    assert "".join(part.text for part in parts) == transcript


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 50_000)
    reply = (2, 5, "user", f"> {long_text}\nyes")
    rows = [
        (None, None, None, long_text),
        reply,
        reply,
        (3, 5, None, "> yes"),
        (4, 6, "user", None),
    ]
    messages_df = corpora.with_conflicting_columns(table(spark, rows, MESSAGE_SCHEMA))
    assert collect_as_dict(
        format_conversations(thread_messages(messages_df)), "conversation_id", "text"
    ) == {
        None: f"<|unknown|>\n{long_text}<|end|>\n<|user|>\nyes<|end|>\n<|unknown|>\n<|end|>\n",
        4: "<|user|>\n<|end|>\n",
    }


def test_handles_empty_input(spark):
    assert format_conversations(
        thread_messages(table(spark, [], MESSAGE_SCHEMA))
    ).isEmpty()
