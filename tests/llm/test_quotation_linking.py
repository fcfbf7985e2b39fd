from fleetscope.llm.quotation_linking import link_conversations

SCHEMA = "id long, channel string, sent long, role string, text string, depth string"


def test_replies_are_linked_and_quotes_removed(spark):
    # Invented messages.
    rows = [
        (1, "a", 10, "user", "Where is the  key?\n\nI looked everywhere.", "x"),
        (2, "a", 20, "assistant", "On Monday, Ann wrote:\n> where is the key?\n\nUnder the mat.", "x"),
        (3, "a", 30, "user", "> Under the mat.\n> > Where is the key?\nThanks", "x"),
        (4, "a", 40, "user", "> I looked everywhere.\r\nHere too?", None),
        (5, "b", 50, "user", "> Under the mat.\nAnother channel.", None),
        (6, "a", 5, "user", ">> Thanks\nSent before it was written", None),
        (7, "a", 60, None, None, None), (None, "a", 70, "user", "> Thanks", None), (8, None, None, "user", "> Thanks", None),
        (4, "a", 40, "user", "> I looked everywhere.\r\nHere too?", None),
    ]
    got = link_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.id: (r.answers, r.conversation, r.depth) for r in got} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (1, 1, 1), 5: (None, 5, 0), 6: (None, 6, 0), 7: (None, 7, 0),
        None: (None, None, 0), 8: (None, 8, 0)}
    texts = {r.id: r.own_text for r in got}
    assert texts[1] == rows[0][4] and texts[2] == "Under the mat." and texts[3] == "Thanks" and texts[4] == "Here too?" and texts[7] == ""
    assert next(r.chat_turn for r in got if r.id == 3) == "<|user|>\nThanks\n<|end|>\n"


def test_long_chain_and_crowded_paragraph(spark):
    rows = [(0, "c", 0, "user", "number 0", "")] + [(i, "c", i, "user", f"number {i}\n> number {i - 1}", "") for i in range(1, 150)]
    rows += [(1000 + i, "c", 1000 + i, "user", f"> number 3\nreply {i}", "") for i in range(300)]
    got = {r.id: (r.conversation, r.depth) for r in link_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (0, i) for i in range(150)} | {1000 + i: (0, 4) for i in range(300)}
    assert link_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
