"""Benchmark passages in training documents, by word windows.

Both sides are reduced to lower-cased words.  A *window* is a run of
``length`` words of a benchmark item; an item with fewer words is one window
of its own length.  Looking up every run of every document would take as many
look-ups as the corpus has words.  But a run of L words always contains one of
the blocks of b = L/2 words that start at every b-th word of the document, at
one of b places.  So a document is cut into strips that start every b words
and are long enough for any window starting there, only the strip's second
block is looked up among the benchmark's blocks, and a block that is found is
verified against the whole window.

Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.dropping import split_by_marks
from sluice.session import checkpoint_dir

UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
#: ASCII characters that separate words: all but digits and letters.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: Blocks of benchmark windows up to which they are broadcast; more are shuffled. About 200 bytes each.
BROADCAST_BLOCKS = 1_000_000


def words_text(text: Column) -> Column:
    """The text's words, lower-cased (A-Z) and each followed by one space."""
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.ltrim(F.regexp_replace(F.concat(spaced, F.lit(" ")), "  +", " "))


def word_count(words: Column) -> Column:
    return (F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))).cast("long")


def run_of(words: Column, start: Column | int, count: int) -> Column:
    """``count`` words from word ``start`` on; the text must have that many."""
    upto = F.call_function("substring_index", words, F.lit(" "), F.lit(start) + F.lit(count))
    return F.substring_index(upto, " ", -count)


def benchmark_windows(benchmark: DataFrame, length: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, window, size) for every window of every item; items without words have none."""
    words = benchmark.select(F.col(item_id).alias("item_id"), F.filter(F.split(words_text(F.col(text)), " "), lambda w: w != "").alias("_w"))
    size = F.least(F.size("_w"), F.lit(length))
    return (words.where(F.size("_w") > 0)
            .select("item_id", "_w", size.alias("size"), F.explode(F.sequence(F.lit(1), F.size("_w") - size + 1)).alias("_at"))
            .select("item_id", F.array_join(F.slice("_w", F.col("_at"), F.col("size")), " ").alias("window"), "size").distinct())


def window_hits(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Where windows of ``size`` words occur: (_id, _text, start, size, item_id); ``docs`` has _id, _text, _words."""
    block = max(size // 2, 1)
    offset = block if size > 1 else 0
    # \G goes on where the last strip's first block ended; possessive quantifiers never try a word twice.
    strip = rf"\G(?=((?:[^ ]++ ){{{size},{size + block - 1}}}+))(?:[^ ]++ ){{{block}}}"
    strips = docs.select("_id", "_text", F.posexplode(F.regexp_extract_all("_words", F.lit(strip), F.lit(1))).alias("_k", "_strip"))
    strips = strips.withColumn("_block", F.xxhash64(run_of(F.col("_strip"), offset, block)))
    # The same block sits at another place in the window for each place where the window can start in the strip.
    places = windows.where(F.col("size") == size).withColumn("_shift", F.explode(F.sequence(F.lit(0), F.lit(block - 1))))
    padded = F.concat("window", F.lit(" "))
    places = places.select("item_id", "window", "_shift",
                           F.xxhash64(run_of(padded, F.lit(offset) - F.col("_shift"), block)).alias("_block"))
    if places.count() <= BROADCAST_BLOCKS:
        places = F.broadcast(places)
    found = strips.join(places, "_block").where(run_of(F.col("_strip"), F.col("_shift"), size) == F.col("window"))
    return found.select("_id", "_text", (F.col("_k") * block + F.col("_shift")).alias("start"), F.lit(size).alias("size"), "item_id")


def contamination(docs: DataFrame, benchmark: DataFrame, length: int, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", positions: bool = False) -> DataFrame:
    """How much of each document is benchmark text.

    Returns a row for each row of ``docs``: doc_id, n_words, n_hit (words
    inside an occurrence of any window), items (ids of the items with such
    windows, as text and sorted) and, with ``positions``, the hit words'
    positions from 0.  A null or empty text has no words; a repeated id stands
    for itself with each of its texts, and so does a null id.  Other columns take
    no part.
    """
    # An id may repeat with another text: rows are told apart by both.
    keyed = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_text"), words_text(F.col(text)).alias("_words"))
    windows = benchmark_windows(benchmark, length, item_id, item_text)
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())  # at most ``length``
    result = keyed.select("_id", "_text", word_count(F.col("_words")).alias("n_words"))
    none = F.array().cast("array<string>")
    if not sizes:
        found = result.withColumns({"n_hit": F.lit(0).cast("long"), "items": none, "positions": F.array().cast("array<int>")})
    else:
        hits = None
        for size in sizes:
            some = window_hits(keyed, windows, size)
            hits = some if hits is None else hits.union(some)
        hits = hits.distinct()
        by_doc = ["_id", "_text"]
        words = hits.select(*by_doc, F.explode(F.sequence("start", F.expr("start + size - 1"))).alias("_at")).distinct()
        hit = words.groupBy(by_doc).agg(F.count("*").alias("n_hit"), *[F.collect_list("_at").alias("positions")] * positions)
        items = hits.select(*by_doc, F.col("item_id").cast("string").alias("_item")).distinct().groupBy(by_doc).agg(
            F.sort_array(F.collect_list("_item")).alias("items"))
        both = hit.join(items, hit["_id"].eqNullSafe(items["_id"]) & (hit["_text"] == items["_text"])).select(
            hit["_id"].alias("_i"), hit["_text"].alias("_t"), "n_hit", "items", *["positions"] * positions)
        found = result.join(both, F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_text") == F.col("_t")), "left").withColumns(
            {"n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", none)})
    return found.select(F.col("_id").alias("doc_id"), "n_words", "n_hit", "items", *["positions", "_text"] * positions)


def remove_documents(docs: DataFrame, benchmark: DataFrame, length: int, share: float = 0.0, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``docs`` without those of which more than ``share`` of the words are benchmark text."""
    checkpoint_dir(docs.sparkSession)
    bad = contamination(docs, benchmark, length, doc_id, text, positions=True).where(
        F.col("n_hit") > F.col("n_words") * share).select(F.col("doc_id").alias("_id"), "_text").checkpoint()
    clean, others = split_by_marks(docs, F.xxhash64(text), bad.select(F.col("_text").alias("_key")))
    same = others[doc_id].eqNullSafe(bad["_id"]) & (F.xxhash64(others[text]) == bad["_text"])
    return clean.union(others.join(bad, same, "left_anti"))


def remove_spans(docs: DataFrame, benchmark: DataFrame, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the benchmark words, and the separators before them, cut out of the texts."""
    bad = (contamination(docs, benchmark, length, doc_id, text, positions=True).where("n_hit > 0")
           .select(F.col("doc_id").alias("_id"), "_text", "positions").dropDuplicates(["_id", "_text"]))
    gap = "[" + r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F" + "]"
    parts = F.regexp_extract_all(docs[text], F.lit(rf"(?s){gap}*+(?:(?!{gap}).)++|{gap}++$"), F.lit(0))
    cut = F.array_join(F.filter(parts, lambda _, i: ~F.array_contains("positions", i)), "")
    return (docs.join(bad, docs[doc_id].eqNullSafe(bad["_id"]) & (F.xxhash64(docs[text]) == bad["_text"]), "left")
            .select(*(F.when(F.col("positions").isNull(), docs[c]).otherwise(cut).alias(c) if c == text else docs[c]
                      for c in docs.columns)))
