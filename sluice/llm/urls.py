"""URL filter: rules for hosts and paths, and a classifier for the rest.

Host names run words together ("bestcheapshoes"), so they are split into words
first: of all ways to split a label, a Viterbi search takes the one whose words
are most probable under the word counts of page titles.  A multinomial naive
Bayes model over the words of host and path, learned from the URLs that rules
decide, then judges the URLs that no rule fits.

The counts stay distributed: every host label is joined with the counts of its
own substrings, never with a whole dictionary.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A host label has at most 63 characters, so no word in one is longer.
LONGEST_WORD = 63
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; empty without it."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, UPPER, UPPER.lower())


def path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def word_counts(texts: DataFrame, text: Column) -> DataFrame:
    """(word, n) over all rows: runs of letters, lower-cased."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))
    return texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def split_labels(labels: DataFrame, counts: DataFrame) -> DataFrame:
    """``labels`` (distinct, column label) with their most probable ``words``.

    A word that never occurred is the less probable the longer it is.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(1)).alias("total"))
    spans = F.expr(f"""flatten(transform(sequence(1, length(label)),
        i -> transform(sequence(1, least({LONGEST_WORD}, length(label) - i + 1)), n -> substring(label, i, n))))""")
    parts = labels.where("label != ''").select("label", F.explode(F.array_distinct(spans)).alias("word"))
    known = parts.join(counts, "word").groupBy("label").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))

    @F.arrow_udf("array<string>")
    def viterbi(labels: pa.Array, known: pa.Array, totals: pa.Array) -> pa.Array:
        out = []
        for label, counts, total in zip(labels.to_pylist(), known.to_pylist(), totals.to_pylist()):
            counts, best = dict(counts or ()), [(0.0, 0)]
            for end in range(1, len(label) + 1):
                best.append(max(
                    (best[start][0] + math.log(counts.get(label[start:end], 10.0 ** (start - end)) / total), start)
                    for start in range(max(0, end - LONGEST_WORD), end)))
            words, end = [], len(label)
            while end:
                start = best[end][1]
                words.append(label[start:end])
                end = start
            out.append(words[::-1])
        return pa.array(out, pa.list_(pa.string()))

    return labels.join(known, "label", "left").join(F.broadcast(total)).select(  # one row
        "label", viterbi("label", "known", "total").alias("words"))


def url_tokens(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``urls`` (distinct host and path) with an array of ``tokens``.

    Host labels are split into words and marked as such; the path's words are
    taken as they are, numbers only by their length.
    """
    labels = urls.select("host").distinct().select("host", F.posexplode(F.split("host", "[^\\p{L}]+")).alias("at", "label"))
    words = split_labels(labels.select("label").distinct(), counts)
    hosts = (labels.join(words, "label").groupBy("host").agg(F.sort_array(F.collect_list(F.struct("at", "words"))).alias("_w"))
             .select("host", F.transform(F.flatten("_w.words"), lambda w: F.concat(F.lit("host:"), w)).alias("_host")))
    found = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+|\p{N}+"), F.lit(0))
    tokens = F.transform(found, lambda w: F.when(w.rlike(r"^\p{N}"), F.concat(F.lit("digits:"), F.length(w))).otherwise(w))
    return urls.join(hosts, "host", "left").withColumn(
        "tokens", F.concat(F.coalesce("_host", F.array().cast("array<string>")), tokens)).drop("_host")


def rule_for(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (distinct host and path) with the longest fitting ``rule`` and its ``verdict``, or nulls.

    ``rules`` has rule (a host, a slash and how a path starts) and verdict.  A
    rule fits its host and all its subdomains.
    """
    parts = rules.select("rule", F.col("verdict").alias("_verdict"), F.substring_index("rule", "/", 1).alias("_suffix"),
                         F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("_path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    by_host = (urls.select("host").distinct().select("host", F.explode(suffixes).alias("_suffix")).join(parts, "_suffix")
               .groupBy("host").agg(F.collect_set(F.struct(F.length("rule").alias("size"), "rule", "_verdict", "_path")).alias("_rules")))
    fitting = F.array_max(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["_path"])))
    return (urls.join(by_host, "host", "left").withColumn("_best", fitting)
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.col("_best._verdict")}).drop("_rules", "_best"))


def token_odds(labelled: DataFrame) -> tuple[DataFrame, float]:
    """Naive Bayes with add-one smoothing from ``tokens``, ``blocked`` and ``n`` (how many pages).

    Returns (token, odds), the log-odds of blocked, and the log-odds of a URL without tokens.
    """
    sums = lambda blocked: F.sum(F.when(F.col("blocked") == blocked, F.col("n")).otherwise(0))
    tokens = labelled.select("blocked", "n", F.explode("tokens").alias("token")).groupBy("token").agg(
        sums(True).alias("bad"), sums(False).alias("good"))
    of = tokens.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    bad, good, kinds = (x or 0 for x in of)
    odds = F.log((F.col("bad") + 1) / (bad + kinds + 1)) - F.log((F.col("good") + 1) / (good + kinds + 1))
    pages = labelled.agg(sums(True), sums(False)).first()
    return tokens.select("token", odds.alias("odds")), math.log(((pages[0] or 0) + 1) / ((pages[1] or 0) + 1))


def judge_urls(pages: DataFrame, rules: DataFrame, counts: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block) of each URL.

    ``counts`` are word counts (see `word_counts`).  Where no rule fits, the
    classifier learned from the URLs with a rule decides; a tie allows.  A null
    URL or one without ``://`` has an empty host and path and is judged alike.
    Every row is kept; columns of the four names are replaced.
    """
    parts = {"host": host(F.col(url)), "path": path(F.col(url))}
    distinct = pages.select(*(c.alias(name) for name, c in parts.items())).groupBy("host", "path").agg(F.count("*").alias("n"))
    judged = url_tokens(rule_for(distinct, rules), counts).checkpoint()
    odds, prior = token_odds(judged.where("verdict is not null").select("tokens", "n", (F.col("verdict") == "block").alias("blocked")))
    open_ones = judged.where("verdict is null")
    scored = (open_ones.select("host", "path", F.explode("tokens").alias("token")).join(odds, "token")
              .groupBy("host", "path").agg(F.sum("odds").alias("odds")))
    decided = open_ones.select("host", "path").join(scored, ["host", "path"], "left").select(
        "host", "path", F.lit(None).cast("string").alias("rule"),
        F.when(F.coalesce("odds", F.lit(0.0)) + prior > 0, "block").otherwise("allow").alias("verdict"))
    verdicts = judged.where("verdict is not null").select("host", "path", "rule", "verdict").unionByName(decided)
    clean = pages.drop("host", "path", "rule", "verdict").withColumns(parts)
    return clean.join(verdicts, ["host", "path"])
