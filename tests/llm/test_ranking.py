"""Ranked documents against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re

import pytest

from sluice.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, query string, score int", "item_id string, text string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    held = [(i, terms(t)) for i, t in docs if terms(t)]
    total = sum(len(t) for _, t in held)
    rows = []
    for item, text in {(i, t) for i, t in items}:
        scores = []
        for i, words in held:
            m, score = 50 + 50 * len(words) * len(held) // total, 0
            for term in set(terms(text)):
                df = sum(term in w for _, w in held)
                tf = words.count(term)
                score += math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        rows += [(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("cells", [1, ranking.CELLS])
def test_equals_scoring_everything(spark, monkeypatch, cells):
    monkeypatch.setattr(ranking, "CELLS", cells)
    monkeypatch.setattr(ranking, "QUERY_BYTES", 400 if cells == 1 else ranking.QUERY_BYTES)
    rng = random.Random(5)
    words = ["a", "The", "ÉTÉ", "über", "x1", "日本", *(f"w{i}" for i in range(30))]
    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_", ". "]) for _ in range(n))
    docs = [(i, text(rng.randrange(40))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "..."), (None, docs[3][1]), (903, docs[3][1]), docs[7], (904, text(5000))]
    items = [(f"i{i}", text(rng.randrange(1, 25))) for i in range(20)]
    items += [(None, "w1 w2"), ("none", None), ("empty", ""), items[0], ("i1", "w3 w3 w4"), ("odd", "nowhere")]
    found = ranking.rank_documents(spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(5),
                                   spark.createDataFrame(items, ITEMS), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([("a", "b c")], ITEMS)
    assert ranking.rank_documents(docs, items, 5).count() == 0
    assert ranking.rank_documents(docs, some, 5).count() == 0


def test_shared_terms_are_summed_once():
    queries = [[0, 1, 2, 3, 4], [0, 1, 2, 5], [0, 1, 2, 3, 6], [7]]
    sums = ranking.share_terms(queries, 8)
    terms_of = [{t for t in range(8) if sums.group_of[t] == g} for g in range(sums.groups)]
    for a, b in sums.joined:
        terms_of.append(terms_of[a] | terms_of[b])
    assert [sorted(set().union(*(terms_of[n] for n in nodes))) for nodes in sums.queries] == queries
    assert {0, 1, 2, 3} in terms_of  # used by two queries
