"""The best documents for many text queries at once, ranked by their shared terms.

All queries are answered in one pass.  Their term sets are mined for what they
share: terms of the same queries form one group, and groups that follow each
other in several queries are joined, again and again, into larger ones.  This
gives a graph in which a node is the sum of two others and a query the sum of a
few nodes.  For each document a partial score is computed once for each node,
however many queries share it, and combined along the graph.

The first pass over the documents finds how often each holds the queries'
terms, and from that the statistics of the whole corpus; the second ranks these
short lists.  A task returns its best documents for each query only.  Queries
whose texts exceed ``QUERY_BYTES`` together are answered in several parts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import scratch_root

#: Bytes of query text answered in one pass.
QUERY_BYTES = 16 << 20
#: Scores held at once by a task.
CELLS = 1 << 22
#: A-Z in lower case and a space for every ASCII character that is no letter or digit.
FOLD = bytes.maketrans(bytes(range(65, 91)) + bytes(c for c in range(128) if not chr(c).isalnum()),
                       bytes(range(97, 123)) + b" " * 66)


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class SharedSums(NamedTuple):
    """Queries as sums: nodes 0..n-1 are groups of terms, each later one is the sum of two before it."""

    group_of: np.ndarray  # the group of each term
    groups: int
    joined: list[tuple[int, int]]
    queries: list[list[int]]  # the nodes whose sum is a query's score


def share_terms(queries: list[list[int]], terms: int) -> SharedSums:
    """Mine the term sets of ``queries`` (term numbers below ``terms``) for sets that several share."""
    holders: dict[int, list[int]] = defaultdict(list)
    for q, wanted in enumerate(queries):
        for term in wanted:
            holders[term].append(q)
    groups: dict[tuple[int, ...], int] = {}
    # Groups of many queries come first in each, so that those queries begin alike.
    for key in sorted({tuple(h) for h in holders.values()}, key=lambda h: (-len(h), h)):
        groups[key] = len(groups)
    group_of = np.array([groups[tuple(holders[t])] for t in range(terms)], np.int64)
    rest = [sorted({int(group_of[t]) for t in wanted}) for wanted in queries]
    joined: dict[tuple[int, int], int] = {}
    while True:
        pairs = Counter(pair for nodes in rest for pair in zip(nodes, nodes[1:]))
        common = {pair for pair, n in pairs.items() if n > 1}
        if not common:
            return SharedSums(group_of, len(groups), list(joined), rest)
        for q, nodes in enumerate(rest):
            kept, at = [], 0
            while at < len(nodes):
                pair = tuple(nodes[at:at + 2])
                if pair in common:
                    kept.append(joined.setdefault(pair, len(groups) + len(joined)))
                    at += 2
                else:
                    kept.append(nodes[at])
                    at += 1
            rest[q] = kept


def query_scores(sums: SharedSums, term: np.ndarray, doc: np.ndarray, part: np.ndarray, docs: int) -> np.ndarray:
    """Scores of ``docs`` documents for every query, from what each term adds to each document."""
    nodes = np.zeros((sums.groups + len(sums.joined), docs), np.int64)
    np.add.at(nodes, (sums.group_of[term], doc), part)
    for i, (a, b) in enumerate(sums.joined, sums.groups):
        np.add(nodes[a], nodes[b], out=nodes[i])
    return np.stack([nodes[q].sum(axis=0) for q in sums.queries])


def best_of_each(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best of each query; ``found`` has rows query, score, id is null, id."""
    found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < k]


def term_lists(docs: DataFrame, numbers: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """Every document with terms: its id, n (its terms with repeats) and the queries' terms in it with their counts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n, held, counts = [], [], [], []
            for i, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(value.as_py())
                if words:
                    found = Counter(map(numbers.get, words))
                    found.pop(None, None)
                    ids.append(i), n.append(len(words)), held.append(list(found)), counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        read, "doc_id long, n long, terms array<int>, counts array<int>")


def rank_part(docs: DataFrame, queries: list[list[bytes]], k: int, doc_id: str, text: str) -> DataFrame:
    """(query, rank, doc_id, score) of the ``k`` best documents for each of ``queries``, by its place in the list."""
    spark = docs.sparkSession
    numbers: dict[bytes, int] = {}
    wanted = [[numbers.setdefault(t, len(numbers)) for t in dict.fromkeys(terms)] for terms in queries]
    folder = scratch_root(spark, "term-lists")
    term_lists(docs, numbers, doc_id, text).write.parquet(folder)
    lists = spark.read.schema("doc_id long, n long, terms array<int>, counts array<int>").parquet(folder)
    total = lists.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_docs, n_terms = int(total["docs"]), int(total["terms"])
    held = np.zeros(len(numbers), np.int64)
    for row in lists.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    sums = share_terms(wanted, len(numbers))
    at_once = max(1, CELLS // (sums.groups + len(sums.joined) + len(queries)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((4, 0), np.int64)
        least = np.ones(len(queries), np.int64)  # the score that a document needs to be among a query's best
        for whole in batches:
            for at in range(0, whole.num_rows, at_once):
                batch = whole.slice(at, at_once)
                ids, terms, counts = batch.column(0), batch.column(2), batch.column(3)
                doc = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy())
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                # The product can pass 64 bits; Python's numbers have no such limit.
                size = np.array([50 + 50 * n * n_docs // n_terms for n in batch.column(1).to_pylist()], np.int64)
                part = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * size[doc]))
                scores = query_scores(sums, term, doc, part, batch.num_rows)
                query, row = np.nonzero(scores >= least[:, None])
                none = ids.is_null().to_numpy(zero_copy_only=False)
                ids = ids.fill_null(0).to_numpy()
                best = best_of_each(np.concatenate(
                    [best, np.stack([query, scores[query, row], none[row], ids[row]])], axis=1), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
                least[full] = best[1, np.searchsorted(best[0], full, side="right") - 1]
        query, score, none, ids = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(ids, mask=none.astype(bool)), pa.array(score)], ["query", "doc_id", "score"])

    found = lists.mapInArrow(rank, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank from 1, doc_id (a whole number) and score.

    Only documents with a score above 0 are ranked; ties go to the smaller
    id, and a document without an id comes last among its equals.  Null and
    empty texts have no terms: such a document is not counted and such a query
    finds nothing.  Repeated document rows are ranked each for itself.  Query
    rows equal in id and text are one query; an id with several texts gets a
    ranking for each.  Other columns take no part.
    """
    spark = docs.sparkSession
    items = queries.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = int(size) // QUERY_BYTES + 1
    ranked = []
    for part in range(parts):
        rows = [(r["item_id"], terms) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
                if (terms := terms_of(r["text"]))]
        if rows:
            names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(rows)],
                                          f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
            ranked.append(rank_part(docs, [terms for _, terms in rows], k, doc_id, text).join(names, "query"))
    if not ranked:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).where("false")
    return reduce(DataFrame.union, ranked).select("item_id", "rank", "doc_id", "score")
