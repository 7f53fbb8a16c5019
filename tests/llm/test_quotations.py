"""Conversations rebuilt from quotes. All messages here are made up for the tests."""

from answerscope.llm.quotations import passages, reply_conversations, thread_places

MESSAGES = [
    (1, 30, "user", "Which index fits?\n\nWe have ten tables."),
    (1, 10, "assistant", "user wrote:\n> which index\n> fits\n\nA sorted one."),
    (1, 20, "user", "> > Which index fits?\n> A sorted one!\n\nThanks, and for text?"),
    (1, 5, "assistant", "> Thanks, and\n> for text?\nAn inverted one.\n> unknown words"),
    (2, 40, "user", "> Which index fits?\nAnother conversation."),
    (1, 50, "user", None),
    (None, 60, "user", "> Which index fits?\nNo conversation."),
    (1, None, "user", "nobody can answer this"),
]


def test_levels():
    text = "a\nb\n\n> c\n>> d\n> > e\n>\n> f\ng"
    assert list(passages(text)) == [(0, "a\nb"), (1, "c"), (2, "d\ne"), (1, "f"), (0, "g")]


def test_reply_order(spark):
    rows = [(*m, 0) for m in MESSAGES + MESSAGES[:2]]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, role string, text string, position int")
    found = sorted(map(tuple, reply_conversations(messages).collect()), key=str)
    assert found == sorted([
        (1, 30, 0, 30, None, "user", "Which index fits?\n\nWe have ten tables."),
        (1, 30, 1, 10, 30, "assistant", "A sorted one."),
        (1, 30, 2, 20, 10, "user", "Thanks, and for text?"),
        (1, 30, 3, 5, 20, "assistant", "An inverted one."),
        (2, 40, 0, 40, None, "user", "Another conversation."),
        (1, 50, 0, 50, None, "user", ""),
        (None, 60, 0, 60, None, "user", "No conversation."),
    ], key=str)
    assert reply_conversations(messages.limit(0)).count() == 0


def test_frequent_passages_do_not_hide_the_writer(spark):
    texts = {1: "Thanks", 2: "Thanks\n\nUse a sorted index", 3: "> Thanks\n>\n> Use a sorted index\n\nDone",
             **{i: "Regards" for i in range(10, 40)}, 40: "Regards\n\nIt works", 41: "Regards\n\nBye",
             50: "> Regards\n>\n> It works\n\nGood", 51: "> Regards\n\nSame", 10: "> Regards\n\nRegards",
             **{i: "Hello\n\nCheers" if i == 80 else "Hello" if i % 2 else "Cheers" for i in range(60, 100)},
             101: "> Hello\n>\n> Cheers\n\nYes"}
    messages = spark.createDataFrame([(1, i, "user", text) for i, text in texts.items()],
                                     "conv_id long, message_id long, role string, text string")
    found = {r["message_id"]: r["parent_id"] for r in reply_conversations(messages).collect()}
    answers = {3: 2, 50: 40, 51: 10, 10: 11, 101: 80}
    assert found == {i: answers.get(i) for i in texts}


def test_long_threads_and_circles(spark):
    parents = [(i, i - 1 if i else None) for i in range(70)] + [(100, 101), (101, 100), (102, 100)]
    found = {r[0]: tuple(r)[1:] for r in thread_places(
        spark.createDataFrame(parents, "message_id long, parent_id long")).collect()}
    assert found == {**{i: (i - 1 if i else None, 0, i) for i in range(70)},
                     **{i: (None, i, 0) for i in (100, 101, 102)}}
