"""The operators applied to whole tables of a folder, as functions of (spark, tables_dir).

A folder holds ``documents.parquet``, ``benchmark.parquet`` and so on.
Vocabulary files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    chat, decontaminate, language, maintext, packing, phrases, quality, ranking, simhash, topk, urls, warc,
)
from sluice.llm import token_counts as counts
from sluice.session import checkpoint_dir, scratch_root

#: Token budget of one training sequence.
SEQUENCE_TOKENS = 2048
#: Score from which a document counts as good.
LEAST_QUALITY = 0.3
#: URL rules of the crawl, longest fitting one first: where pages are taken from and where not.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bucket_of(doc_id: Column, buckets: int) -> Column:
    """A fixed part of the documents, to hold some back from training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(buckets))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return counts.token_counts(docs, vocabulary("word_bpe_49k.json"), SEQUENCE_TOKENS).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth vector."""
    vectors = topk.fixed_point(table(spark, tables_dir, "embeddings"), scale=1024)
    return topk.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document holds ten words in a row of, and how many of its words are theirs."""
    found = decontaminate.contamination(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), length=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"),
                                  SEQUENCE_TOKENS, end_id=1)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A model of the labelled documents, without the fifth of them that is held back."""
    return quality.train_quality(docs, labels.where(bucket_of(F.col("doc_id"), 5) != 0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is good text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (bucket_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def language_model(docs: DataFrame) -> language.LanguageModel:
    """A model of the documents with a known language, without the third of them that is held back."""
    return language.train_language(docs.where(bucket_of(F.col("doc_id"), 3) != 1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely language of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs.drop("lang"), language_model(docs))
    return found.select("doc_id", (bucket_of(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell what each record holds."""
    folder = scratch_root(spark, "archives")
    store, path = warc.filesystem(folder)
    store.create_dir(path)
    index = warc.write_bundles(table(spark, tables_dir, "pages"), folder).checkpoint()
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def chat_training_digests(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """What training sees of each conversation, read back from the formatted tokens."""
    return chat.chat_digests(conversations, vocabulary("byte_bpe_50k.json"), 4 * SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take each page, by the crawl's rules or, where none fits, by what they have in common."""
    checkpoint_dir(spark)
    pages = table(spark, tables_dir, "pages")
    titles = urls.word_counts(pages, F.regexp_extract("html", "(?i)<title[^>]*+>([^<]*+)", 1))
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return urls.judge_urls(pages.select("page_id", "url"), rules, titles).select("page_id", "host", "path", "rule", "verdict")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    found = phrases.collocations(table(spark, tables_dir, "documents"), least=30, top=2000)
    return found.withColumnRenamed("part", "lang")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices and the like."""
    found = maintext.main_texts(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best."""
    return ranking.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=50)
