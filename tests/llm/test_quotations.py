"""Tests for reconstructing threads from quoted replies. All messages are synthetic."""

import random
import textwrap

from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose
from tests.support.compare import assert_rows
from zonepress.llm.quotations import build_chats, link_replies, parse_quotes

MESSAGES_SCHEMA = "message_id long, sent long, role string, text string"
QUESTION = "Where is the new zoning plan? I could not find it online."
ANSWER = "It hangs in the town hall."


def quote_text(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_parses_nested_quote_marker_variants(table):
    text = "Thanks!\r\n\r\nOn Monday, Kim wrote:\n> Yes.\n>\n> Alex schrieb:\n>> Really?\n > > Truly?\n\nBye\n  a > b"
    blocks = [
        (0, "Thanks!\n"),
        (1, "Yes.\n"),
        (2, "Really?\nTruly?"),
        (0, "Bye\n  a > b"),
    ]
    assert (
        parse_quotes(table([(1, 1, "user", text)], MESSAGES_SCHEMA)).first().blocks
        == blocks
    )


def test_builds_chats_with_trimmed_quotes_branch_and_missing_message(table):
    rows = [
        (10, 1, "user", QUESTION),
        (11, 2, "assistant", f"> i could NOT find\n> it online\n\n{ANSWER}"),
        (12, 3, "user", f"Thanks.\n{quote_text(f'{ANSWER}\n{quote_text(QUESTION)}')}"),
        (13, 4, "assistant", f"{quote_text(QUESTION)}\nAsk the clerk."),
        (
            14,
            5,
            "user",
            f"{quote_text(f'This message was never archived.\n{quote_text("Ask the clerk.")}')}\nI will.",
        ),
        (15, 6, "user", "> Something that nobody here has said.\nHello?"),
    ]
    main_branch = [
        (10, "user", QUESTION),
        (11, "assistant", ANSWER),
        (12, "user", "Thanks."),
    ]
    side_branch = [(13, "assistant", "Ask the clerk."), (14, "user", "I will.")]
    chats = [
        (10, 10, 0, None, main_branch),
        (10, 13, 1, 10, side_branch),
        (15, 15, 0, None, [(15, "user", rows[-1][-1])]),
    ]
    assert (
        sorted(build_chats(link_replies(table(rows[::-1], MESSAGES_SCHEMA))).collect())
        == chats
    )


def test_reconstructs_random_deep_reply_trees(table):
    rng, rows, expected = random.Random(1), [], []
    ids = rng.sample(range(10_000), 300)
    for sent, message_id in enumerate(ids):
        content = f"{generate_prose(12, sent)}. Kind regards from the planning office."
        parent = (
            None
            if sent % 100 == 0
            else expected[-1] if rng.random() < 0.9 else rng.choice(expected)
        )
        quote = (
            quote_text(textwrap.fill(parent[-1], rng.randint(20, 70))) if parent else ""
        )
        rows.append(
            (
                message_id,
                sent,
                None,
                f"{content}\n\n{quote}" if sent % 2 else f"{quote}\n{content}",
            )
        )
        thread_position = (
            (parent[0], parent[2], parent[3] + 1) if parent else (None, message_id, 0)
        )
        expected.append((message_id, *thread_position, content))
    linked_df = link_replies(table(rows, MESSAGES_SCHEMA))
    assert_rows(
        linked_df.select(
            "message_id", "parent_id", "conversation_id", "turn", "content"
        ),
        expected,
    )

    parents = {message_id: parent for message_id, parent, *_ in expected}
    chats = [
        (row.replies_to, [msg.message_id for msg in row.messages])
        for row in build_chats(linked_df, 4).collect()
    ]
    assert sorted(
        message_id for _, msg_ids in chats for message_id in msg_ids
    ) == sorted(ids)
    assert all(
        len(msg_ids) <= 4
        and [parents[msg_id] for msg_id in msg_ids] == [replies_to, *msg_ids[:-1]]
        for replies_to, msg_ids in chats
    )


def test_handles_ties_nulls_duplicates_and_mutual_quotes(table):
    long_text = generate_prose(40_000, 1).replace(". ", ".\n")
    rows = [
        (1, None, None, f"{QUESTION}\n{quote_text(ANSWER)}"),
        (2, None, "b", f"{ANSWER}\n{quote_text(QUESTION)}"),
    ] * 2
    rows += [
        (None, 0, "a", QUESTION),
        (3, 5, "a", long_text),
        (4, 5, "b", quote_text(long_text.rpartition("\n")[2])),
    ]
    rows += [(100 + n, 9, "a", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    linked_df = link_replies(
        table([(*row, 0, 0) for row in rows], f"{MESSAGES_SCHEMA}, turn int, lines int")
    )
    expected = [
        (1, None),
        (2, 1),
        (3, None),
        (4, 3),
        *((100 + n, None) for n in range(len(EDGE_CASE_TEXTS))),
    ]
    assert_rows(linked_df.select("message_id", "parent_id"), expected)


def test_empty_input_yields_no_chats(table):
    assert build_chats(link_replies(table([], MESSAGES_SCHEMA))).collect() == []


def make_email(*turns):
    """Build an email with the last turn as its body, followed by the earlier turns as nested quotes."""
    return (
        f"{turns[-1]}\n{quote_text(make_email(*turns[:-1]))}" if turns[1:] else turns[0]
    )


def collect_parent_ids(table, texts):
    linked_df = link_replies(
        table([(n, n, None, text) for n, text in enumerate(texts)], MESSAGES_SCHEMA)
    )
    return [row.parent_id for row in linked_df.orderBy("message_id").collect()]


def test_shared_system_prompt_and_duplicate_conversations_are_not_merged(
    table, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts, expected = [], []
    for n in range(40):
        turns = [
            "You are a helpful assistant.",
            QUESTION if n % 2 else generate_prose(9, n),
            ANSWER,
            "Continue.",
            "Done.",
        ]
        expected += [None, *range(len(texts), len(texts) + 4)]
        texts += [make_email(*turns[:end][-3:]) for end in range(1, 6)]
    # Add enough replies to the last prompt that some range partitions contain only quotes and no source message.
    texts += [make_email(turns[0], f"Reply {n}") for n in range(600)]
    assert collect_parent_ids(table, texts) == expected + [195] * 600


def test_nested_quotes_disambiguate_parents_with_identical_text(table):
    thread_a = [QUESTION, "Continue.", "Go on.", "Fine."]
    thread_b = [generate_prose(20, 1), "Continue.", "Go on.", "Good."]
    texts = [
        make_email(*turns[:end])
        for end in range(1, 5)
        for turns in (thread_a, thread_b)
    ]
    trimmed = make_email("I could not find it online.", "Continue.", "Gladly.")
    parent_missing = [ANSWER, make_email(ANSWER, "Continue.", "Upstairs.")]
    assert collect_parent_ids(table, [*texts, trimmed, *parent_missing]) == [
        None,
        None,
        0,
        1,
        2,
        3,
        4,
        5,
        2,
        None,
        9,
    ]


def test_shared_sentence_counts_toward_every_candidate_parent(table):
    footer = "This message is confidential and meant for its addressee alone."
    texts = [
        f"Hello. {footer}",
        f"{QUESTION} {ANSWER} {footer}",
        f"Bye. {footer}",
        make_email(f"{ANSWER} {footer}", "Ok."),
    ]
    assert collect_parent_ids(table, texts) == [None, None, None, 1]


def test_preserves_quote_like_lines_and_links_replies_to_emoji_only_turns(table):
    python_snippet = "Like this:\n>>> 1 + 1\n2"
    shell_snippet = "Then:\n\n> ls\n\nand look."
    turns = [QUESTION, python_snippet, "👍", "Glad to help."]
    texts = [
        *(make_email(*turns[:end]) for end in range(1, 5)),
        f"{quote_text(QUESTION)}\n{shell_snippet}",
        "Kim wrote:\n> Lost.\nWhy?",
    ]
    linked_df = link_replies(
        table([(n, n, None, text) for n, text in enumerate(texts)], MESSAGES_SCHEMA)
    )
    expected = zip(
        [None, 0, 1, 2, 0, None], [0, 0, 0, 0, 4, 5], [*turns, shell_snippet, "Why?"]
    )
    assert_rows(linked_df.select("parent_id", "branch_id", "content"), expected)


def test_links_match_brute_force_search(table):
    rng = random.Random(2)
    history = []
    texts = []
    expected = []
    for n in range(150):
        body, unmatched = [generate_prose(7, 10 * n + k) for k in range(3)], [
            generate_prose(7, 10 * n + 5)
        ]
        levels = [
            rng.sample(unmatched * 3 + sum(history[-5:], []), rng.randint(1, 3))
            for _ in range(2)
        ]
        texts.append(
            make_email(*(". ".join(sentences) for sentences in (*levels, body)))
        )
        candidates = [
            (
                priority,
                sum(
                    len(sentence.replace(" ", ""))
                    for sentence in set(quote) & set(source_body)
                ),
                source_id,
            )
            for priority, quote in enumerate(levels)
            for source_id, source_body in enumerate(history)
        ]
        expected.append(
            max(
                (candidate for candidate in candidates if candidate[1]), default=[None]
            )[-1]
        )
        history.append(body)
    assert collect_parent_ids(table, texts) == expected
