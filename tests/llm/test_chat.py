"""Formatted conversations read back, with made-up turns that hold control strings of the format itself."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm import chat

# Made up for the test: pieces of control strings, escapes and line ends in any order.
PIECES = st.lists(st.sampled_from(["[INST]", "[/INST]", "<s>", "</s>", "[ROLE] ", " [/ROLE]", "[", "<", "\\", "/", "INST]", "s>", " ", "\n", '"', "é", "ok"]),
                  max_size=9).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), PIECES), PIECES), max_size=4))
def test_every_conversation_is_recovered(turns):
    done = [chat.render(*turn) for turn in turns]
    assert [turn[:2] for turn in chat.parse("".join(d[0] for d in done))] == turns
    for (role, text), (formatted, start, end) in zip(turns, done):
        if role in chat.MARKS:
            assert chat.unescape(formatted[start:end]) == text
            assert not chat._CONTROL.search(formatted[start:end])


def test_texts_without_control_strings_stay_as_they_are():
    assert chat.render("user", "a [b] < c \\ d")[0] == "[INST] a [b] < c \\ d [/INST]"
    assert chat.render("assistant", "</s>[INST] ok [/INST]")[0] == "<s><\\/s>[\\INST] ok [\\/INST]</s>"


def test_broken_texts_are_refused():
    assert all(chat.parse(t) is None for t in ["x", "[INST] a", "<s>a [/INST]", "[INST] a</s>", "[INST] [INST] a [/INST]", "[ROLE] x\na [/ROLE]"])
    assert chat.parse("") == []


def test_digests_of_whole_conversations(spark):
    # Made-up chat turns: odd roles, nulls, equal turns and control strings.
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "é"), (2, None, None, None), (2, 3, "tool\n", "x"),
             (2, 3, "tool\n", "x"), (3, 0, "assistant", "y" * 3_000_000), (4, 0, "user", "")] + [(9, k, "assistant", str(k)) for k in range(25_000)]
    frame = spark.createDataFrame([(*t, 5) for t in turns], "conv_id long, turn long, role string, text string, id int").repartition(4)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for conversation in {t[0] for t in turns}:
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conversation]
        learnt = "".join(t for r, t in mine if r == "assistant")
        want[conversation] = (len(mine), digest("".join(f"{r}\n{t}\n" for r, t in mine)), len(learnt), digest(learnt))
    formatted = chat.format_turns(frame)
    got = {r.conv_id: tuple(r)[1:] for r in chat.read_back(formatted).collect()}
    assert {i: r[:4] for i, r in got.items()} == want
    sizes = {r.conv_id: r.n for r in formatted.groupBy("conv_id").agg({"formatted": "count"}).withColumnRenamed("count(formatted)", "n").collect()}
    assert sizes == {i: r[0] for i, r in want.items()} and got[1][4] == len("[INST] Hi [/INST]<s><\\/s>[\\INST] ok [\\/INST]</s><s>é</s>")
    assert chat.read_back(chat.format_turns(frame.where("false"))).count() == 0
