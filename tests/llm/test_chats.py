"""Chat records of several layouts; all dialogues here are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from sightline.llm import chats

RECORDS = """id long, system string, instruction string, input string, output string, prompt string,
    response string, completion string, messages array<struct<role string, content string, name string>>,
    conversations array<struct<`from` string, value string>>, text string, layout int, turns string, `a.b` string"""
TRICKY = ["</turn>", "<turn user>", r"<\turn", r"<\\/turn>x", "<", "\\", "</turn>\n</turn>\n", "", "ends in <",
          "é\n你 %2B+", r"\### Assistant: </turn> ok"]


def record(i, **fields):
    names = [part.split()[0].strip("`") for part in
             ("id l|system s|instruction s|input s|output s|prompt s|response s|completion s|messages a|"
              "conversations a|text s|layout i|turns s|a.b s").split("|")]
    return tuple(i if n == "id" else fields.get(n) for n in names)


def formatted(spark, rows):
    done = chats.format_chats(spark.createDataFrame(rows, RECORDS))
    return {r.id: r for r in done.select(
        "id", "layout", "text", "mask", chats.read_turns(F.col("text")).alias("turns"),
        chats.read_learned(F.col("text"), F.col("mask")).alias("learned")).collect()}


def test_layouts_give_the_same_turns(spark):
    rows = [
        record(1, messages=[("user", "Hi", None), ("assistant", "Yes?", "bot")], text="other", layout=3, turns="t"),
        record(2, conversations=[("human", "Hi"), ("gpt", "Yes?")], **{"a.b": "x"}),
        record(3, instruction="Hi", output="Yes?"), record(4, prompt="Hi", response="Yes?"),
        record(5, prompt="Hi", completion="Yes?"),
        record(6, system="Be kind", instruction="Add", input="1 2", output="3"),
        record(7, prompt="Hi"), record(8, response="Yes?"), record(9), record(10, messages=[]),
        record(11, messages=[(None, None, None)]), record(12, prompt="a", instruction="b"),
    ]
    got = formatted(spark, rows)
    plain = "<turn user>Hi</turn>\n<turn assistant>Yes?</turn>\n"
    assert [got[i].text for i in range(1, 6)] == [plain] * 5
    assert [got[i].layout for i in range(1, 13)] == [
        "messages", "conversations", "instruction", "prompt", "completion", "instruction", "prompt",
        None, None, "messages", "messages", None]
    assert [tuple(t) for t in got[6].turns] == [("system", "Be kind"), ("user", "Add\n\n1 2"), ("assistant", "3")]
    assert got[7].learned == [] and got[8].text is None and got[9].mask is None
    assert got[10].text == "" and [tuple(t) for t in got[11].turns] == [("", "")]


def test_marks_inside_texts_survive(spark):
    dialogues = [[(role, a, None), ("assistant", b, None), ("assistant", a, None)]
                 for role in ("user", "a>\n b") for a in TRICKY for b in TRICKY]
    got = formatted(spark, [record(i, messages=m) for i, m in enumerate(dialogues)])
    for i, messages in enumerate(dialogues):
        assert [tuple(t) for t in got[i].turns] == [(role, text) for role, text, _ in messages]
        assert "".join(got[i].learned) == "".join(text for role, text, _ in messages if role == "assistant")
        at, under = 0, ""
        for skip, learn in got[i].mask:
            under, at = under + got[i].text[at + skip:at + skip + learn], at + skip + learn
        assert under == "".join(re.sub(r"<(\\*/?turn)", r"<\\\1", text)
                                for role, text, _ in messages if role == "assistant")


def test_messages_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c", 0), (1, 1, "user", "b", 0), (1, None, None, "a", 0), (1, 2, "user", "c", 0),
            (2, 1, "x", None, 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, messages int")
    got = {r.id: [tuple(m) for m in r.messages] for r in chats.gather_messages(frame).collect()}
    assert got == {1: [(None, "a"), ("user", "b"), ("user", "c"), ("user", "c")], 2: [("x", None)]}
    assert chats.format_chats(chats.gather_messages(frame.limit(0))).count() == 0


def test_layouts_that_claim_the_same_fields_are_refused():
    twin = chats.Layout("twin", ("prompt",), (chats.Turn("user", ("prompt",)),))
    with pytest.raises(ValueError, match="prompt and twin"):
        chats.layout_fingerprints([*chats.LAYOUTS, twin])
