"""Window matches against a plain scan of every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sluice.llm import decontaminate as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(docs, items, length):
    out = []
    for doc_id, text in docs:
        have, hit, found = words(text), set(), set()
        for item_id, passage in items:
            tokens = words(passage)
            size = min(length, len(tokens))
            windows = {tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1)} if size else set()
            for i in range(len(have) - size + 1):
                if tuple(have[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item_id))
        out.append((doc_id, len(have), len(hit), sorted(found)))
    return sorted(out, key=repr)


def made_up(seed):
    pick = random.Random(seed)
    vocabulary = ["a", "B", "é", "É", "c3", "dd", "e"]
    text = lambda n: "".join(pick.choice(vocabulary) + pick.choice([" ", ", ", "\n", ".\x00"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 2, 3, 4, 5, 7, 10, 11, 30])][seed % 4:]
    docs = [(i, text(pick.randint(0, 60))) for i in range(60)]
    docs += [(100 + i, text(9) + passage + text(i)) for i, (_, passage) in enumerate(items)]
    return docs + [(200, None), (201, ""), (1, "the same id, other text"), (None, items[-1][1])], [*items, (77, None), (77, items[-1][1])]


def test_equals_a_plain_scan(spark):
    for seed in range(4):
        docs, items = made_up(seed)
        frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_hit", F.lit("clash")).repartition(3)
        bench = spark.createDataFrame(items, "item_id long, text string")
        got = D.contamination(frame, bench, 6)
        assert sorted(map(tuple, got.collect()), key=repr) == scan(docs, items, 6)


def test_a_giant_word_takes_no_longer_than_its_length(spark):
    docs = spark.createDataFrame([(1, "x" * 2_000_000 + " one two three")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert D.contamination(docs, bench, 10).collect()[0]["n_hit"] == 3


def test_removing_documents_and_spans(spark):
    docs = spark.createDataFrame([(1, "Keep this. One, two three! And this."), (2, "clean"), (3, None), (None, "one two three")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert {r["doc_id"] for r in D.remove_documents(docs, bench, 3).collect()} == {1, 2, 3} - {1}
    assert {(r["doc_id"], r["text"]) for r in D.remove_spans(docs, bench, 3).collect()} == {
        (1, "Keep this! And this."), (2, "clean"), (3, None), (None, "")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in D.contamination(docs, bench, 10).collect()] == [(1, 2, 0, [])]
    assert D.contamination(docs.limit(0), docs.select(F.col("doc_id").alias("item_id"), "text"), 10).count() == 0
