"""Near-duplicate texts by SimHash fingerprints and a binary trie self-join.

A fingerprint has one bit for each bit position of the 64-bit hashes of a
text's word shingles: the majority.  Equal fingerprints are merged first, so
exact copies cost nothing further.  Two different fingerprints within d bits
agree on at least two of any d + 2 blocks of bits, so each is sent to one
bucket for every pair of blocks, and only buckets are searched.

A bucket is searched as a binary trie, which its sorted fingerprints already
are: a node is a range of them.  Pairs of nodes are walked down together from
the root, the bits in which they differ are added up, and a pair is dropped as
soon as it has more than d.  Many buckets are walked at once, one level at a
time.  A task returns a spanning forest of the links that it finds, never all
pairs of a large group; the components of all forests are the components of
all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sluice.llm.dropping import split_by_marks
from sluice.operators.components import connected_components
from sluice.session import checkpoint_dir

HASH_SEED = 42
#: Pairs of trie nodes walked at once.
FRONTIER = 1 << 20


def fingerprint(text: Column, words: int) -> Column:
    """The SimHash of ``words``-word shingles as a long holding the 64 bits.

    A-Z count as lower case and ASCII white space separates words.  A shorter
    text is one shingle; a text without words, or a null, has fingerprint 0.
    """

    def one(text: str) -> int:
        tokens = text.encode().lower().split()  # on bytes, both touch ASCII only
        if not tokens:
            return 0
        width = min(words, len(tokens))
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(width))))
        count, votes = len(tokens) - width + 1, np.zeros(64, np.int64)
        hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), ">u8", count)
        for at in range(0, count, 1 << 16):
            votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([one(str(t)) if t.is_valid else 0 for t in texts], pa.int64())

    return fingerprints(text)


def trie_pairs(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Index pairs (2 x n) of fingerprints within ``distance`` bits of each other in the same bucket.

    ``prints`` holds unsigned fingerprints, ascending and distinct in each
    bucket ``starts[i]:ends[i]``.
    """
    many = ends - starts > 1
    roots = np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64)])
    stack = [(63, roots)]
    while stack:
        bit, pairs = stack.pop()
        if bit < 0:
            yield pairs[[0, 2]]
            continue
        if pairs.shape[1] > FRONTIER:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        a, a_end, b, b_end, differ = pairs
        a_mid, b_mid = a_end - ones[a_end] + ones[a], b_end - ones[b_end] + ones[b]
        same = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ]), np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same]], axis=1)
        a, a_end, b, b_end, differ = below
        alive = (a < a_end) & (b < b_end) & (differ <= distance) & ((a != b) | (a_end - a > 1))
        stack.append((bit - 1, below[:, alive]))


def spanning_forest(pairs: np.ndarray, parent: dict[int, int]) -> list[tuple[int, int]]:
    """The pairs that join two trees of ``parent``, which is updated."""

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    joined = []
    for a, b in pairs.T.tolist():
        if (ra := root(a)) != (rb := root(b)):
            parent[ra] = rb
            joined.append((a, b))
    return joined


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) that connect the distinct fingerprints (column ``print``) within ``distance`` bits."""
    bounds = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(bounds, bounds[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = np.zeros((3, 0), np.int64)
        while True:
            batch = next(batches, None)
            rows = carried
            if batch is not None:
                rows = np.concatenate([carried, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
            table, key, values = rows
            first = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (key[1:] != key[:-1])][:len(table)])
            if batch is not None:  # the last bucket may go on
                cut = int(first[-1]) if len(first) else 0
                carried, values, first = rows[:, cut:], values[:cut], first[:-1]
            if len(values):
                # Within a bucket the order is by signed value; a set top bit comes first, so turn it over.
                turned = values.view(np.uint64) ^ np.uint64(1 << 63)
                ends, parent = np.r_[first[1:], len(values)].astype(np.int64), {}
                for pairs in trie_pairs(turned, first.astype(np.int64), ends, distance):
                    if kept := spanning_forest(values[pairs], parent):
                        yield pa.RecordBatch.from_pydict(dict(zip(("src", "dst"), map(pa.array, zip(*kept)))))
            if batch is None:
                return

    buckets = prints.select(
        F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in signed))).alias("table", "key"), "print")
    return (buckets.select(F.col("table").cast("long"), "key", "print").repartition("table", "key")
            .sortWithinPartitions("table", "key", "print").mapInArrow(search, "src long, dst long"))


def near_duplicates(docs: DataFrame, words: int, distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's fingerprint and component of linked documents.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits.  Returns a row for each row of ``docs``: doc_id,
    fingerprint (a long) and component_id, the smallest id that links lead
    to.  Repeated rows and ids are rows like any other; a component in which
    all ids are null has a null name.  Texts without words all have
    fingerprint 0.  Columns other than the id and the text take no part.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words).alias("fingerprint")).checkpoint()
    prints = rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(fingerprint_links(prints.select("print"), distance))
    linked = prints.join(labels.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "label", F.coalesce("label", "print"))
    names = linked.groupBy("label").agg(F.min("first_id").alias("component_id"))
    by_print = linked.join(names, "label").select(F.col("print").alias("fingerprint"), "component_id")
    return rows.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame, words: int, distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Of rows that repeat an id, equal ones count as one document and stay once.
    A document without an id stays, as no component can be named after it.
    """
    found = near_duplicates(docs, words, distance, doc_id, text).where("doc_id is not null")
    marks = (found.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_rows"),
                                                           F.min(F.col("doc_id") > F.col("component_id")).alias("_drop"))
             .where("_drop or _rows > 1").checkpoint())
    unmarked, others = split_by_marks(docs, F.xxhash64(doc_id), marks.select(F.xxhash64("_id").alias("_key")))
    once = others.join(marks, others[doc_id].eqNullSafe(marks["_id"]), "left_anti")
    first = marks.where("not _drop")
    repeated = others.join(first, others[doc_id] == first["_id"], "left_semi")
    return unmarked.union(once).union(repeated.dropDuplicates())
