from indexframe.llm.quotations import format_chats, link_replies
from indexframe.llm.tables import SCHEMAS
from tests.helpers import make_df, rows
from tests.llm.samples import random_text

CONVERSATIONS_SCHEMA = SCHEMAS["conversations"]

# Synthetic email thread.
THREAD = [
    "Shall we paint the shed green? The tin is already open.\nI could start on Monday morning.",
    "A quite different matter: who has the ladder?",
    "On Monday, Ann wrote:\n\n> shall we   paint the\r\n> shed GREEN?\n\n"
    "Blue would be nicer, I think.",
    "> > Shall we paint the shed green? The tin is already open.\n"
    "> Blue would be nicer, I think.\nAgreed.",
    ">I could start on Monday morning.\nToo early.\n\n>> Never said by anyone here.\n\nSorry.",
    "> Words from a book that nobody posted.\nAs the poet said:",
    "> Agreed.\nGood, so 2 > 1.",
]


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    other_conv_row = (2, 0, "user", "> Shall we paint the shed green?\nWrong thread.")
    df = make_df(
        spark,
        CONVERSATIONS_SCHEMA,
        [*((1, i, "user", t) for i, t in enumerate(THREAD)), other_conv_row],
    )
    columns = (
        "conv_id",
        "position",
        "turn",
        "reply_to",
        "thread",
        "depth",
        "quote_levels",
        "text",
    )
    assert rows(link_replies(df), *columns) == [
        (1, 0, 0, None, 0, 0, 0, THREAD[0]),
        (1, 1, 2, 0, 0, 1, 1, "Blue would be nicer, I think."),
        (1, 2, 4, 0, 0, 1, 2, "Too early.\n\nSorry."),
        (1, 3, 3, 2, 0, 2, 2, "Agreed."),
        (1, 4, 6, 3, 0, 3, 1, "Good, so 2 > 1."),
        (1, 5, 1, None, 1, 0, 0, THREAD[1]),
        (1, 6, 5, None, 5, 0, 1, "As the poet said:"),
        (2, 0, 0, None, 0, 0, 1, "Wrong thread."),
    ]


def test_links_short_quoted_sentence_or_line_to_source_message(spark):
    # Synthetic email thread.
    thread = [
        "I have lost my diary. Is it Friday? Sorry.",
        "Things to bring\nthe ladder\nand two brushes",
        "> Is it Friday?\nIt is.",
        "> the ladder\nSorry.",
        "> Sorry.\nNever mind the ladder.",
    ]
    linked_df = link_replies(
        make_df(
            spark,
            CONVERSATIONS_SCHEMA,
            [(1, i, "user", t) for i, t in enumerate(thread)],
        )
    )
    assert rows(linked_df, "turn", "reply_to") == [
        (0, None),
        (1, None),
        (2, 0),
        (3, 1),
        (4, 3),
    ]


def test_splits_long_conversation_into_segments(spark):
    reply_chain = [
        (7, i, "user", f"> {random_text(i - 1, 5)}\n{random_text(i, 5)}")
        for i in range(1, 26)
    ]
    chats = rows(
        format_chats(
            link_replies(make_df(spark, CONVERSATIONS_SCHEMA, reply_chain)),
            max_messages=10,
        )
    )
    assert [(segment, turns) for _, segment, turns, _, _ in chats] == [
        (0, [*range(1, 11)]),
        (1, [*range(11, 21)]),
        (2, [*range(21, 26)]),
    ]
    expected_text = "".join(
        f"<|user|>\n{random_text(i, 5)}<|end|>\n" for i in range(21, 26)
    )
    assert chats[2][3:] == ([*range(20, 25)], expected_text)


def test_handles_nulls_ties_duplicate_rows_long_texts_and_column_collisions(spark):
    long_text = "\n".join(random_text(i, 12) for i in range(4000))
    quoted_text = "> " + long_text.replace("\n", "\n> ")
    input_rows = [
        (None, 0, "b", "tie"),
        (None, 0, "a", long_text),
        (None, 0, "a", long_text),
        (None, None, None, quoted_text),
        (None, 1, "a", None),
        (3, 0, "a", "> Quoted before it was said."),
        (3, 1, "a", "Quoted before it was said."),
    ]
    linked_df = link_replies(
        make_df(spark, CONVERSATIONS_SCHEMA, input_rows).selectExpr(
            "*", "0 AS node", "0 AS lines"
        )
    )
    assert rows(
        linked_df, "conv_id", "position", "turn", "role", "reply_to", "text"
    ) == [
        (None, 0, 0, "a", None, long_text),
        (None, 1, None, None, 0, ""),
        (None, 2, 0, "b", None, "tie"),
        (None, 3, 1, "a", None, ""),
        (3, 0, 0, "a", None, ""),
        (3, 1, 1, "a", None, "Quoted before it was said."),
    ]
    assert (
        "<|unknown|>\n<|end|>" in rows(format_chats(linked_df), "conv_id", "text")[0][1]
    )


def test_empty_input(spark):
    assert (
        rows(format_chats(link_replies(make_df(spark, CONVERSATIONS_SCHEMA, [])))) == []
    )
