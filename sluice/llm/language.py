"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters:
an n-gram's share of the text times how rare it is among documents.  Document
frequencies are counted over all documents that may be learned from.  A
multinomial logistic regression is trained on a sample of every language by
follow-the-regularised-leader steps; its elastic-net penalty sets most weights
to exactly zero.  Last, one temperature is fitted on held-back documents of the
sample, each language weighted by its share of all texts, so that a score is
the share of such predictions that are right.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
#: Characters whose n-grams are looked up at once.
CHUNK_CHARS = 1 << 16
#: Different texts that are learned from, shared among the languages; and how many of each language are drawn
#: even if that makes more in all.
TRAINING_DOCS = 8_000
LEAST_DOCS = 200
#: Step size, its smoothing, and the two elastic-net penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.01
EPOCHS = 2
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # bucket x language, with the rarity of each bucket multiplied in
    bias: np.ndarray


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """The hash buckets of all n-grams, chunk by chunk; chunks overlap by two characters."""
    for at in range(0, len(text), CHUNK_CHARS):
        chunk = text[max(at - 2, 0):at + CHUNK_CHARS].lower()
        codes = np.frombuffer(chunk.encode("utf-32-le", "surrogatepass"), np.uint32)
        one = codes * np.uint32(2654435761)
        two = (one[:-1] ^ codes[1:]) * np.uint32(2246822519)
        three = (two[:-1] ^ codes[2:]) * np.uint32(3266489917)
        yield np.concatenate([one, two, three]) >> np.uint32(17)


def has_letter(text: str) -> bool:
    return next(filter(str.isalpha, text), None) is not None


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[int, np.ndarray]:
    """Documents, and documents with each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                present = np.zeros(BUCKETS, bool)
                for buckets in gram_buckets(str(value)):
                    present[buckets] = True
                found += present
                total += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.r_[-1, used]), "n": pa.array(np.r_[total, found[used]])})

    sums = docs.where(F.col(text).isNotNull()).select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n"))
    found = np.zeros(BUCKETS + 1, np.int64)
    for row in sums.collect():  # at most one number a bucket
        found[row["bucket"]] = row["n"]
    return int(found[-1]), found[:-1]


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lot, lang and text: lot, lang, and how often the whole text has each of its buckets; none without letters."""
    for batch in batches:
        for lot, lang, text in zip(*batch.columns):
            if has_letter(str(text)):
                found = sum(np.bincount(buckets, minlength=BUCKETS) for buckets in gram_buckets(str(text)))
                used = np.flatnonzero(found)
                yield pa.RecordBatch.from_pydict({
                    "lot": pa.array([lot.as_py()], pa.int64()), "lang": pa.array([lang.as_py()], pa.string()),
                    "buckets": pa.array([used], pa.list_(pa.int32())), "counts": pa.array([found[used]], pa.list_(pa.int32()))})


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def docs_per_language(counts: Iterable[int]) -> int:
    """The most texts to take of each language; what small languages leave of ``TRAINING_DOCS`` goes to larger ones."""
    counts, left = sorted(counts), TRAINING_DOCS
    for i, count in enumerate(counts):
        share = left // (len(counts) - i)
        if count > share:
            return max(share, LEAST_DOCS)
        left -= count
    return max(TRAINING_DOCS, LEAST_DOCS)


def train_language(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model to the rows that have a language and a text with letters.

    Frequencies cover all rows with a text; weights are fitted on the driver to
    the n-gram counts of whole texts in a sample.
    The sample has all different texts of a language or, of larger ones, about
    `docs_per_language`, drawn by the hash of the text.  Without such rows the
    model knows no language and leaves every text undetermined.
    """
    total, found = document_frequencies(docs, text)
    rarity = np.log((1 + total) / (1 + found)) + 1
    rows = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where(
        "length(text) > 0 and lang is not null").withColumn("draw", F.xxhash64("text"))
    texts = {r["lang"]: r["count"] for r in rows.select("lang", "draw").distinct().groupBy("lang").count().collect()}
    most = docs_per_language(texts.values())
    # Hashes are spread evenly, so a language's share of their range holds that share of its texts.
    last = docs.sparkSession.createDataFrame(
        [(language, 2**64 * min(most, n) // n - 2**63 - 1) for language, n in texts.items()], "lang string, last long")
    lot = F.xxhash64("draw")
    drawn = (rows.join(F.broadcast(last), "lang").where("draw <= last").select(lot.alias("lot"), "lang", "text")
             .dropDuplicates(["lot", "lang"]).mapInArrow(gram_counts, "lot long, lang string, buckets array<int>, counts array<int>")
             .toArrow())
    # Languages mixed, and the same order in every run.
    order = pc.sort_indices(drawn, [("lot", "ascending"), ("lang", "ascending")]).to_pylist()
    language_of = drawn["lang"].to_pylist()
    if not order:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    languages = sorted(set(language_of))
    index = {language: i for i, language in enumerate(languages)}
    learned, held_back, seen = [], [], Counter()
    for row in order:
        seen[language_of[row]] += 1  # every fifth of each language is held back, so none is left out of learning
        (learned if seen[language_of[row]] % 5 else held_back).append(row)
    if len(held_back) < 10:
        learned = held_back = learned + held_back

    def vector(row: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Language, buckets and values of a text; made when needed, since all at once take several times the counts' memory."""
        buckets, counts = (drawn[name][row].values.to_numpy() for name in ("buckets", "counts"))
        return index[language_of[row]], np.r_[buckets, BUCKETS], np.r_[counts / counts.sum() * rarity[buckets], 1.0]

    # Per weight: the leader's sum of adjusted gradients and the sum of their squares.
    z, squares = np.zeros((2, BUCKETS + 1, len(languages)))

    def leader(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for truth, at, x in map(vector, learned):
            weights = leader(at)
            error = softmax(np.einsum("i,ij->j", x, weights))  # in this thread: threaded products can block beside the JVM
            error[truth] -= 1
            gradient = x[:, None] * error
            after = squares[at] + gradient**2
            z[at] += gradient - (np.sqrt(after) - np.sqrt(squares[at])) / ALPHA * weights
            squares[at] = after
    weights = leader(np.arange(BUCKETS + 1))
    scores = np.stack([np.einsum("i,ij->j", x, weights[at]) for _, at, x in map(vector, held_back)])
    truths = np.array([index[language_of[row]] for row in held_back])
    shares = np.array([texts[language] for language in languages])[truths] / np.bincount(truths)[truths]
    sharpness = np.geomspace(0.1, 30, 200)  # one over the temperature
    losses = [-np.average(np.log(softmax(scores * s)[np.arange(len(truths)), truths] + 1e-12), weights=shares)
              for s in sharpness]
    weights *= sharpness[int(np.argmin(losses))]
    return LanguageModel(languages, (weights[:-1] * rarity[:, None]).astype(np.float32), weights[-1])


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of the most likely language and its probability."""
    languages, bias = model.languages, model.bias
    planes = [np.ascontiguousarray(model.weights[:, i]) for i in range(len(languages))]

    def one(text: str) -> tuple[str, float]:
        if not languages or not has_letter(text):
            return UNDETERMINED, 0.0
        total, grams = np.zeros(len(languages)), 0
        for buckets in gram_buckets(text):
            total += [plane[buckets].sum(dtype=np.float64) for plane in planes]
            grams += len(buckets)
        chances = softmax(total / grams + bias)
        best = int(chances.argmax())
        return languages[best], float(chances[best])

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [one(str(t)) if t.is_valid else (UNDETERMINED, 0.0) for t in texts]
        return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())], names=["lang", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every whole text.

    A text that is null or has no letter is ``und`` with score 0.  Columns of
    the same names are replaced.
    """
    found = predicted_language(F.col(text), model)
    return docs.withColumns({"lang_pred": found["lang"], "score": found["score"]})
