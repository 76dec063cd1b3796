"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import queries
from sluice.llm import token_counts as T


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return queries.vocabulary("word_bpe_49k.json")


def odd_texts():
    # Made-up texts with contractions, marks, control characters and special strings.
    pick = random.Random(3)
    letters = "aabcdeeiorstné  \n\t'’.,!1234567ßİΣσς<|>x́ \x1c\x00漢字ק😀‍"
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 50))) for _ in range(3000)]
    return texts + ["", " ", "don't we'll 'tis", "a<|endoftext|>b <|startoftext|> c", "a" * 3000]


def test_counts_equal_the_library(spark, path):
    texts = odd_texts()
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = T.token_counts(docs, path, 10).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got] == want
    assert [r["n_bytes"] for r in got] == [len(t.encode()) for t in texts]
    assert [r["over_limit"] for r in got] == [n > 10 for n in want]


def test_chunks_compose(path, monkeypatch):
    counter = T.TokenCounter(open(path, encoding="utf-8").read())
    text = "No wonder, that it's split anywhere: unbelievably longwordwithoutspaces " * 5
    whole = counter.count(text)
    for size in (1, 2, 7, 50):
        monkeypatch.setattr(T, "CHUNK_CHARS", size)
        assert counter.count(text) == whole


def test_nulls_repeats_and_clashing_columns(spark, path):
    docs = spark.createDataFrame([(1, None, 9), (1, None, 9), (None, "two words", 8)], "doc_id long, text string, n_tokens int")
    got = T.token_counts(docs, path, 1)
    assert sorted(map(tuple, got.select(F.coalesce("doc_id", F.lit(0)), "n_bytes", "n_tokens", "over_limit").collect())) == [
        (0, 9, 2, True), (1, 0, 0, False), (1, 0, 0, False)]
    assert T.token_counts(docs.limit(0), path, 1).count() == 0


def test_bounded_memory_changes_no_count(path, monkeypatch):
    counter = T.TokenCounter(open(path, encoding="utf-8").read())
    texts = odd_texts()[:300]
    want = [counter.count(text) for text in texts]
    monkeypatch.setattr(T, "REMEMBERED", 20)
    small = T.TokenCounter(open(path, encoding="utf-8").read())
    assert [small.count(text) for text in texts] == want
    assert len(small) <= 20 and len(small.transducer.edges) < 200
