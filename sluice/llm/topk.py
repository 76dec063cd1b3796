"""Exact top-k inner products by sorted lists without random access.

Vectors hold integers, so scores are exact and ties are real.  A block of
vectors is turned into one sorted list for each dimension.  For a query, all
lists are read in step from the end that adds most to its score.  What a
vector can still reach lies between two bounds: the part already read plus, for
its unread dimensions, the lists' last values or the values just read.  Vectors
whose upper bound falls below the k-th best lower bound are out; reading stops
when few are left, at the latest at the lists' ends, and only their scores are
worked out.  The k-th best score
of earlier blocks counts for the next ones too.

Queries are taken in slices of bounded size, each sent to all tasks, and every
task returns its k best for each query.  Where there are several slices, the
results of one are written before the next is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import checkpoint_dir

#: Queries compared with all vectors in one pass; a slice is sent to every executor.
QUERIES_AT_ONCE = 20_000
#: Vectors whose lists are sorted and read together.
BLOCK = 8192
#: Parts of a list after which the bounds are compared; at its end they are the score itself.
STOPS = (1 / 64, 1 / 16, 1 / 4, 1 / 2, 3 / 4, 7 / 8, 1)


def fixed_point(vectors: DataFrame, scale: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, v): components times ``scale``, rounded down; without ids or vectors that are null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull()).where(finite)
            .select(F.col(vec_id).cast("long").alias("vec_id"),
                    F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class SortedLists:
    """A block of vectors with the order of its rows in each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors, self.order.T, axis=0).T.copy()

    def candidates(self, query: np.ndarray, k: int, known_best: int | None) -> np.ndarray:
        """Rows that may be among the k best, given the k-th best score known from elsewhere."""
        n = len(self.vectors)
        dims = np.flatnonzero(query)
        score, seen, read = np.zeros(n, np.int64), np.zeros((n, len(dims)), bool), 0
        lists = [(self.order[d], self.values[d] * query[d]) if query[d] < 0 else
                 (self.order[d][::-1], self.values[d][::-1] * query[d]) for d in dims]
        lowest = np.array([gains[-1] for _, gains in lists], np.int64)
        for stop in STOPS:
            upto = int(n * stop)
            if upto <= max(read, k):
                continue
            for i, (rows, gains) in enumerate(lists):
                score[rows[read:upto]] += gains[read:upto]
                seen[rows[read:upto], i] = True
            read = upto
            frontier = np.array([gains[upto - 1] for _, gains in lists], np.int64)
            lower = score + lowest.sum() - seen @ lowest
            upper = score + frontier.sum() - seen @ frontier
            bar = int(np.partition(lower, n - k)[n - k])
            if known_best is not None:
                bar = max(bar, known_best)
            left = np.flatnonzero(upper >= bar)
            if len(left) <= max(4 * k, n // 16):
                return left
        return np.arange(n)


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both sides have vec_id and v (see `fixed_point`).  Returns query_id, rank
    from 1, vec_id and score; ties go to the smaller vec_id, and a vector never
    finds its own id.  Vectors of different lengths are compared as if zeros
    followed the shorter one.  Repeated query rows count once, repeated vectors
    each.  Scores are exact as long as they fit 64 bits.
    """
    spark = queries.sparkSession
    queries = queries.dropDuplicates(["vec_id"])
    slices = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    best = None
    for i in range(slices):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == i).toArrow()
        found, sent = _nearest(spark, asked, vectors, k)
        if slices > 1:
            checkpoint_dir(spark)
            found = found.checkpoint()
            sent.destroy()
        best = found if best is None else best.union(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _nearest(spark: SparkSession, asked: pa.Table, vectors: DataFrame, k: int) -> tuple[DataFrame, Broadcast]:
    """Each task's k best vectors for each query, and the queries as sent to the tasks."""
    ids = asked.column("vec_id").to_numpy()
    column = asked.column("v").combine_chunks()
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    width = int(max([0, *column.value_lengths().to_pylist()]))
    sent = spark.sparkContext.broadcast((ids, matrix(column, width)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, asked = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]  # scores and ids, best first
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                own, vectors = part.column(0).to_numpy(), matrix(part.column(1), asked.shape[1])
                lists = SortedLists(vectors)
                for q, (query_id, query) in enumerate(zip(query_ids, asked)):
                    scores, found = best[q]
                    # One more than k, as the query's own row may be among them.
                    rows = lists.candidates(query, k + 1, int(scores[-1]) if len(scores) == k else None)
                    rows = rows[own[rows] != query_id]
                    scores, found = np.r_[scores, vectors[rows] @ query], np.r_[found, own[rows]]
                    keep = np.lexsort((found, -scores))[:k]
                    best[q] = scores[keep], found[keep]
        sizes = [len(found) for _, found in best]
        if sum(sizes):
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(query_ids, sizes), "vec_id": np.concatenate([found for _, found in best]),
                "score": np.concatenate([scores for scores, _ in best])})

    # Longer vectors than every query's only add zeros.
    cut = vectors.select("vec_id", F.slice("v", 1, max(width, 1)).alias("v")) if width else vectors.select(
        "vec_id", F.array().cast("array<long>").alias("v"))
    return cut.mapInArrow(search, "query_id long, vec_id long, score long"), sent
