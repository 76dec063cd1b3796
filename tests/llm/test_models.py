"""Held-out accuracy of the trained classifiers, and their handling of odd rows."""

from __future__ import annotations

import math
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from sluice.llm import language, quality

WORDS = {"x": ["lorem", "ipsum", "dolor", "amet", "sit"], "y": ["żółw", "gęś", "jaźń", "łódź", "chrząszcz"]}


def made_up(kind, pick, n):
    return " ".join(pick.choice(WORDS[kind]) + pick.choice(["", "", "um", "ę"]) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    # Two made-up languages; bad text is a word repeated.
    pick, rows = random.Random(8), []
    for i in range(600):
        kind = pick.choice("xy")
        good = pick.random() < 0.7
        n = pick.randint(20, 300)
        rows.append((i, made_up(kind, pick, n) if good else "### spam $$$ " * n, kind if good else None, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").repartition(4).cache()


def odd_rows(spark):
    return spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "", "b"), (3, "12 ½ ²", "c"), (None, "lorem " * 60_000, "d")],
                                 "doc_id long, text string, score string")


def test_quality(spark, documents):
    model = quality.train_quality(documents.where("doc_id % 4 > 0"))
    held = quality.score_quality(documents.where("doc_id % 4 = 0"), model)
    wrong = held.where((F.col("score") > 0.5).cast("int") != F.col("quality")).count()
    assert wrong <= 0.05 * held.count()
    odd = quality.score_quality(odd_rows(spark), model)
    assert odd.count() == 5 and odd.where("score is null or score not between 0 and 1").count() == 0
    assert quality.score_quality(documents.limit(0), model).count() == 0


def test_quality_dictionaries_of_different_texts(spark, monkeypatch):
    # Made-up texts; whichever of them has the lowest hash is copied more often than texts are drawn.
    monkeypatch.setattr(quality, "DICTIONARY_DOCS", 20)
    samples = []

    def train(size, parts):
        samples.append(parts)
        raise quality.zstandard.ZstdError

    monkeypatch.setattr(quality.zstandard, "train_dictionary", train)
    texts = spark.createDataFrame([(f"text {i} " * 5, i % 2) for i in range(200)], "text string, quality int")
    lowest = texts.groupBy("quality").agg(F.min_by("text", F.xxhash64("text")).alias("text")).select("text", "quality")
    quality.train_quality(texts.union(lowest.crossJoin(spark.range(50)).drop("id")))
    assert [(len(parts), len(set(parts))) for parts in samples] == [(20, 20), (20, 20)]


def test_quality_score_follows_from_the_saved_bytes(spark, documents):
    model = quality.train_quality(documents)
    rows = quality.score_quality(documents.where("doc_id < 40"), model).collect()
    good, bad = (quality.zstandard.ZstdCompressor(level=3, dict_data=quality.zstandard.ZstdCompressionDict(d), write_content_size=False,
                                                  write_dict_id=False) for d in (model.good, model.bad))
    for r in rows:
        data = r["text"].encode()
        saved = sum(len(bad.compress(data[i:i + 1024])) - len(good.compress(data[i:i + 1024])) for i in range(0, len(data), 1024))
        odds = saved / len(data) * model.curve[0] + 64 / (64 + len(data)) * model.curve[1] + model.curve[2]
        assert r["score"] == pytest.approx(1 / (1 + 2.718281828459045 ** -odds))


def test_quality_labels_in_their_own_table(spark, documents):
    labels = documents.select("doc_id", "quality")
    assert quality.train_quality(documents.drop("quality"), labels) == quality.train_quality(documents)


def test_quality_without_examples(spark, documents):
    model = quality.train_quality(documents.where("quality = 1"))
    assert {r["score"] for r in quality.score_quality(odd_rows(spark), model).collect()} == {0.5}


def test_language(spark, documents):
    model = language.train_language(documents.where("doc_id % 4 > 0"))
    assert model.languages == ["x", "y"]
    assert (model.weights == 0).mean() > 0.5  # sparse
    held = language.identify_languages(documents.where("doc_id % 4 = 0 and lang is not null"), model)
    assert held.where("lang != lang_pred").count() <= 0.02 * held.count()
    odd = {(r["doc_id"], r["lang_pred"], r["score"] == 0) for r in language.identify_languages(odd_rows(spark), model).collect()}
    assert odd == {(1, "und", True), (2, "und", True), (3, "und", True), (None, "x", False)}


def test_language_score_follows_from_the_weights_of_all_grams(spark, documents):
    model = language.train_language(documents)
    rows = language.identify_languages(documents.where("doc_id < 40 and lang is not null"), model).collect()
    for r in rows:
        text, grams = r["text"].lower(), []
        for size in (1, 2, 3):
            for at in range(len(text) - size + 1):
                code = 0
                for c, factor in zip(text[at:at + size], (2654435761, 2246822519, 3266489917)):
                    code = (code ^ ord(c)) * factor % 2**32
                grams.append(code >> 17)
        odds = [sum(float(model.weights[g, i]) for g in grams) / len(grams) + model.bias[i] for i in range(2)]
        chance = 1 / (1 + math.exp(min(odds) - max(odds)))
        assert (r["lang_pred"], r["score"]) == (model.languages[odds.index(max(odds))], pytest.approx(chance, abs=1e-6))


def test_language_rare_among_many_and_among_copies(spark, monkeypatch):
    # Made-up texts: two common languages, one with few texts, and one text copied over and over.
    monkeypatch.setattr(language, "TRAINING_DOCS", 200)
    monkeypatch.setattr(language, "LEAST_DOCS", 20)
    pick = random.Random(3)
    rows = [(made_up("xy"[i % 2], pick, 30), "xy"[i % 2]) for i in range(6000)]
    rare = [(" ".join(pick.choice(["ψυχή", "λόγος", "θάλασσα", "ήλιος"]) for _ in range(30)), "z") for _ in range(12)]
    docs = spark.createDataFrame(rows + rare + rows[:1] * 3000, "text string, lang string").repartition(4)
    model = language.train_language(docs)
    assert model.languages == ["x", "y", "z"]
    found = language.identify_languages(spark.createDataFrame(rare + rows[:100], docs.schema), model)
    assert found.where("lang != lang_pred").count() == 0


def test_language_learns_without_all_vectors_at_once(spark):
    # Made-up texts of random characters: some 2.4 million n-grams to learn from, 8 bytes each as counts and 16 as vectors.
    pick = random.Random(5)
    rows = [("".join(chr(pick.randrange(0x4E00, 0x9FFF)) for _ in range(6000)), "xy"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "text string, lang string").cache()
    docs.count()
    tracemalloc.start()
    try:
        model = language.train_language(docs)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.languages == ["x", "y"]
    assert most < 33e6


def test_texts_per_language():
    assert language.docs_per_language([10**6] * 4) == language.TRAINING_DOCS // 4
    assert language.docs_per_language([10**6, 2_000, 10**6]) == (language.TRAINING_DOCS - 2_000) // 2
    assert language.docs_per_language([10**6] * 1000) == language.LEAST_DOCS
    assert language.docs_per_language([5, 7]) >= 7


def test_language_without_examples(spark, documents):
    model = language.train_language(documents.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(documents, model).collect()} == {"und"}
