"""Phrases against counting every one of them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from sluice.llm import phrases

DOCS = "doc_id long, text string, lang string, part string, phrase string"


def plain(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        explained = {q for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                     if (q := p[i:j]) != p and 100 * a >= 80 * frequent[q]}
        kept = []
        for p, a in frequent.items():
            if p not in explained:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(lang, rank, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("shards, block, slots", [(1, 1 << 22, 1 << 20), (2, 300, 1 << 20), (3, 50, 1 << 12)])
def test_equals_counting_everything(spark, monkeypatch, shards, block, slots):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    monkeypatch.setattr(phrases, "COUNTED_WORDS", block)
    monkeypatch.setattr(phrases, "MERGED", block)
    monkeypatch.setattr(phrases, "LEAST_SLOTS", slots)
    rng = random.Random(shards)
    words = ["New", "new", "york", "ÉTÉ", "city", "(of", "a-b", "x\x00y", "\x1c", "日本", *(f"w{i}" for i in range(12))]
    fixed = ["new york city", "the United States of america", "a a a a a", "b\tb  b", "one, two"]
    def text():
        return "".join(rng.choice(words + fixed) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", "!"]) for _ in range(rng.randrange(40)))
    rows = [(text(), rng.choice(["en", "en", "de", None, "und"])) for _ in range(250)]
    rows += [(None, "en"), ("", None), (".", "fr"), rows[0], rows[0], (" ".join(text() for _ in range(100)), "en")]
    docs = spark.createDataFrame([(i, t, lang, "x", "x") for i, (t, lang) in enumerate(rows)], DOCS).repartition(5)
    found = phrases.collocations(docs, least=5, top=60, shards=shards)
    assert found.columns == ["part", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 5, 60)


def test_without_words(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, None, None, "", "")], DOCS)).count() == 0


def test_looks_each_word_up_once(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 20)
    docs = spark.createDataFrame([(i, "one two three", "en", "", "") for i in range(40)], DOCS)
    join, looked_up = type(docs).join, []

    def counted(self, other, on=None, how=None):
        if (on, how) == ("word", "left_semi"):
            looked_up.append(self.count())
        return join(self, other, on, how)

    monkeypatch.setattr(type(docs), "join", counted)
    assert phrases.collocations(docs, least=5, top=10).count() == 1
    assert looked_up == [3]
