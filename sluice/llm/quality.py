"""Text quality by how well dictionaries of good and of bad text compress it.

Two Zstandard dictionaries are trained, one on labelled good text and one on
bad.  A text resembles the good one as far as the good dictionary saves more:
the feature is the difference of the two compressed sizes over the text's
size.  Texts are compressed block by block, so that the dictionaries, not what
a long text repeats of itself, decide at its end as at its start.  A logistic
curve, fitted to the features of labelled documents, turns the difference into
the probability that a document is good.  No dictionary has much to save on a
few words, so the curve also learns how far a short text may lack a difference.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import checkpoint_dir

#: Bytes compressed at once.
BLOCK = 1024
DICTIONARY_BYTES = 1 << 16
#: Length at which a text counts as half short.
SHORT_BYTES = 64
#: Different texts of each class that train a dictionary, their bytes together, and different texts that fit the curve.
DICTIONARY_DOCS = 10_000
SAMPLE_BYTES = 16 << 20
CURVE_DOCS = 20_000


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    curve: tuple[float, float, float] = (1.0, 0.0, 0.0)  # for the difference, for shortness, for any text


@lru_cache(maxsize=2)
def compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                     write_dict_id=False) for d in (good, bad)]


def saved_by_good(text: Column, model: QualityModel) -> Column:
    """Bytes that the good dictionary saves over the bad one, per byte of text; 0 for an empty or null text."""
    good_words, bad_words = model.good, model.bad

    def one(data: bytes) -> float:
        good, bad = compressors(good_words, bad_words)
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        return sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks) / max(len(data), 1)

    @F.arrow_udf("double")
    def saved(texts: pa.Array) -> pa.Array:
        return pa.array([one(str(t).encode()) if t.is_valid else 0.0 for t in texts], pa.float64())

    return saved(text)


def shortness(text: Column) -> Column:
    return SHORT_BYTES / (SHORT_BYTES + F.coalesce(F.octet_length(text), F.lit(0)))


def fit_curve(features: np.ndarray, label: np.ndarray) -> tuple[float, ...]:
    """Weights of the features and an offset, by Newton steps with a slight pull of the weights towards zero."""
    scale = np.r_[features.std(axis=0), 1.0]
    scale[scale == 0] = 1.0
    x = np.column_stack([features, np.ones(len(features))]) / scale
    weights, pull = np.zeros(len(scale)), np.r_[np.full(len(scale) - 1, 1e-2), 1e-6]
    for _ in range(50):  # einsum stays in this thread: threaded products can block beside the JVM
        p = 1 / (1 + np.exp(-np.clip(np.einsum("ni,i->n", x, weights), -30, 30)))
        bend = np.einsum("n,ni,nj->ij", p * (1 - p), x, x) + np.diag(pull)
        step = np.linalg.solve(bend, np.einsum("ni,n->i", x, label - p) - pull * weights)
        weights += step
        if abs(step).max() < 1e-8:
            break
    return tuple((weights / scale).tolist())


def train_quality(docs: DataFrame, labels: DataFrame | None = None, text: str = "text", label: str = "quality",
                  doc_id: str = "doc_id") -> QualityModel:
    """Fit a model to texts labelled 0 or 1; other rows are ignored.

    The labels are a column of ``docs`` or, with ``doc_id``, of ``labels``.  The
    model is fitted on the driver to a sample of whole texts, drawn by their
    hashes: up to ``DICTIONARY_DOCS`` different ones a class, of ``SAMPLE_BYTES``
    together, train a dictionary, and the features of up to ``CURVE_DOCS`` others
    fit the curve.  A class with too few texts for both uses them twice.
    Without examples of both classes the model gives every text a score of one half.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.length(text) > 0)
    draw, size = F.xxhash64(text).alias("draw"), F.octet_length(text).alias("size")
    # Only hashes and labels are joined and drawn from; no text is moved before it is chosen.
    if labels is None:
        known = texts.select(draw, size, F.col(label).cast("int").alias("label"))
    else:
        known = texts.select(F.col(doc_id).alias("_id"), draw, size).join(
            labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label")), "_id").drop("_id")
    known = known.where("label in (0, 1)").groupBy("draw", "label").agg(F.max("size").alias("size")).checkpoint()
    for_curve = F.pmod("draw", F.lit(2)) == 1

    chosen: dict[int, list[int]] = {}
    for wanted in (1, 0):
        rows = known.where(F.col("label") == wanted)
        drawn = (rows.where(~for_curve).orderBy("draw").limit(DICTIONARY_DOCS).collect()
                 or rows.orderBy("draw").limit(DICTIONARY_DOCS).collect())
        if not drawn:
            return QualityModel(b" " * 8, b" " * 8, (0.0, 0.0, 0.0))
        upto = accumulate(r["size"] for r in drawn)
        chosen[wanted] = [r["draw"] for r, total in zip(drawn, upto) if total <= SAMPLE_BYTES] or [drawn[0]["draw"]]

    def drawn_texts(draws: DataFrame) -> DataFrame:
        return texts.select(draw, F.col(text).alias("text")).join(F.broadcast(draws), "draw")

    draws = docs.sparkSession.createDataFrame([(d, c) for c, ds in chosen.items() for d in ds], "draw long, label int")
    sample = sorted(drawn_texts(draws).dropDuplicates(["draw", "label"]).collect(), key=lambda r: r["draw"])
    dictionaries = []
    for wanted in (1, 0):
        parts = [data[i:i + BLOCK] for r in sample if r["label"] == wanted
                 for data in [r["text"].encode()] for i in range(0, len(data), BLOCK)]
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes())
        except zstandard.ZstdError:  # too few samples to choose from: all of them are the dictionary
            dictionaries.append(b"".join(parts)[:DICTIONARY_BYTES].ljust(8, b" "))
    model = QualityModel(*dictionaries)

    if known.where(for_curve).select("label").distinct().count() < 2:
        for_curve = F.lit(True)
    lot = F.xxhash64("draw")
    draws = known.where(for_curve).select("draw", "label").orderBy(lot, "label").limit(CURVE_DOCS)
    features = drawn_texts(draws).dropDuplicates(["draw", "label"]).select(
        saved_by_good(F.col("text"), model), shortness(F.col("text")), "label")
    values = np.array(features.collect(), float)
    values = values[np.lexsort(values.T)]  # the same sums in every run
    return model._replace(curve=fit_curve(values[:, :2], values[:, 2]))


def good_probability(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good.

    Whole texts are scored.  An empty or null text gets the score of the
    shortest texts that both dictionaries compress alike.
    """
    difference, short, offset = model.curve
    odds = saved_by_good(text, model) * difference + shortness(text) * short + offset
    return 1 / (1 + F.exp(-odds))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with `good_probability` of each text; a column of the same name is replaced."""
    return docs.withColumn(score, good_probability(F.col(text), model))
