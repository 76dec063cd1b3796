"""Conversations come back whole from shared, packed tokens."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import chat, queries

# Made-up chat turns, some posing as control strings.
TURNS = [("system", "Be kind."), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|>\n<|user|>\\ no \\\\"), ("user", ""),
         ("assistant", "Yes."), ("<|x|>", "odd role")]


@given(st.text(alphabet="<|>\\/sINST[] a", max_size=30))
@settings(max_examples=300, deadline=None)
def test_escaping(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in chat.CONTROL)


def test_round_trip_and_sharing(spark, tokenizer_dir):
    path = queries.vocabulary("byte_bpe_50k.json")
    talks = {i: [TURNS[(i >> s) % len(TURNS)] for s in range(i % 5 + 1)] for i in range(60)} | {100: TURNS, 101: TURNS, 102: TURNS[:2]}
    rows = [(i, t, role, text, "x") for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    # Made-up turns with equal numbers, without one, and with nothing in them; and a conversation of many turns.
    rows += [(200, None, None, None, "x"), (200, 1, "assistant", "two", "x"), (200, 1, "assistant", "one", "x"), (200, 1, "assistant", "one", "x")]
    talks[201] = [("user" if i % 2 else "assistant", f"turn {i}") for i in range(400)]
    rows += [(201, t, role, text, "x") for t, (role, text) in enumerate(talks[201])]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string").repartition(3)
    members, distinct = chat.distinct_conversations(frame)
    segments = chat.token_trees(distinct, path, 200).checkpoint()
    key = {r["conv_id"]: r["conversation"] for r in members.collect()}
    found = {r["conversation"]: r for r in chat.read_conversations(segments, path).collect()}
    talks[200] = [("", ""), ("assistant", "one"), ("assistant", "one"), ("assistant", "two")]
    for i, talk in talks.items():
        got = found[key[i]]
        assert [(t["role"], t["text"]) for t in got["turns"]] == talk
        assert got["learned"] == "".join(text for role, text in talk if role == "assistant")
    assert segments.count() < distinct.selectExpr("sum(size(turns)) n").first()["n"]  # shared turns are emitted once
    for r in segments.collect():
        assert r["position"] == sum(a["end"] - a["start"] for a in r["attends"])
    digests = {r["conv_id"]: tuple(r)[1:] for r in chat.chat_digests(frame, path, 200).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, talk in talks.items():
        learned = "".join(text for role, text in talk if role == "assistant")
        formatted = "".join(f"<|{chat.escape(role)}|>{chat.escape(text)}<|end|>\n" for role, text in talk)
        assert digests.pop(i) == (len(talk), sha("".join(f"{role}\n{text}\n" for role, text in talk)),
                                  len(learned), sha(learned), len(formatted))
    assert not digests
    assert chat.chat_digests(frame.limit(0), path, 200).count() == 0
