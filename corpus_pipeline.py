"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the stage before
it kept, written as Parquet and read again.  The filters return the columns of
``docs``; the last stage returns pieces of documents with their places in
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontaminate, language, packing, quality, queries, simhash
from sluice.session import scratch_root

#: Probability below which a text's language counts as unknown.
LEAST_CERTAINTY = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are probably good text, judged by the labelled ones among them.

    Equal texts have equal scores, so copies stay or go together; null and
    empty texts are scored like very short ones.
    """
    model = queries.quality_model(docs, queries.table(spark, tables_dir, "labels"))
    return docs.where(quality.good_probability(F.col("text"), model) >= queries.LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; all, if no document names its language.

    Texts that are null, empty or without a letter have no language and go.
    """
    model = queries.language_model(docs)
    if not model.languages:
        return docs
    return docs.where(language.predicted_language(F.col("text"), model)["score"] >= LEAST_CERTAINTY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Texts without words are duplicates of each other.
    """
    return simhash.keep_first_of_each(docs, words=3, distance=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without ten words in a row of a benchmark item; null and empty texts have none."""
    return decontaminate.remove_documents(docs, queries.table(spark, tables_dir, "benchmark"), length=10)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training sequences; a null or empty text is its end mark alone."""
    return packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.json"), queries.SEQUENCE_TOKENS, end_id=1)


STAGES = [
    ("quality classifier", keep_good_text),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; what each kept is in a folder of this run."""
    folder = scratch_root(spark, "pipeline")
    docs = queries.table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, tables_dir)
        kept.write.parquet(f"{folder}/{i}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{i}")
    return docs
