"""Packing of tokenized documents into training sequences by column generation.

Every document becomes its token ids and an end mark.  What fills whole
sequences is cut off first, and a rest of over half a sequence is cut once
more at the half: rests between a half and a whole sequence would leave gaps
that no other document fits.  The rests are packed as a cutting-stock problem.  Only a histogram of rest
lengths reaches the driver, at most ``CLASSES`` numbers however many
documents there are.  There a linear program picks how often to use each
*pattern* (a multiset of length classes that fits one sequence): the simplex
method starts from one-class patterns, a knapsack dynamic program prices the
next column from the dual values, and the program stops when the dual bound
shows that little is left to gain.  Rounded-down patterns, and greedy ones for
the few documents that rounding leaves over, become ranges of ranks, and each
document finds its sequence by its rank among the documents of its class.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.session import checkpoint_dir

#: Length classes of the histogram; a sequence wastes less than one class width for each piece in it.
CLASSES = 256
#: Relative distance to the dual bound at which column generation stops.
GAP = 0.001
#: Distinct space-separated units whose ids a worker remembers before it starts afresh, and their greatest length.
REMEMBERED = 300_000
REMEMBERED_CHARS = 64


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenEncoder(dict):
    """Token ids as little-endian unsigned 32-bit bytes; as a dict, of units after a space.

    Latin-1 texts go through a second library that knows the same merges and
    is several times faster; its split into words is the same for them.  In
    other texts, a byte-level vocabulary starts a new word at every single
    space between two characters that are no white space, so the units between
    such spaces are encoded, and remembered, one by one.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.library = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        self.special = [t["content"] for t in spec["added_tokens"]]
        symbols = byte_symbols()
        ranks = {bytes(map(symbols.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding(
            "latin", mergeable_ranks=ranks, special_tokens={},
            pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def encode(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, unit: str) -> bytes:
        ids = self.encode(" " + unit)
        if len(unit) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[unit] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if not any(s in text for s in self.special):
            try:
                text.encode("latin-1")
                return self.fast.encode_to_numpy(text).astype("<u4", copy=False).tobytes()
            except UnicodeEncodeError:
                pass
        first, *rest = re.split(r"(?<=\S) (?=\S)", text)
        return b"".join([self.encode(first), *map(self.__getitem__, rest)])


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TokenEncoder:
    """One encoder for each vocabulary and Python worker."""
    return TokenEncoder(vocabulary)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int,
                 doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Each document's token ids in pieces of ``length``, then one of half of it if that fits, then the rest.

    Returns doc_id, start, length, ids_crc32 and doc_tokens, with ``keep_ids``
    also ``ids``.  A null text is an empty one: its only id is the end mark.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]
    fields += [("ids", pa.list_(pa.int64()))] * keep_ids
    end = array("I", [end_id]).tobytes()

    @F.arrow_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long"
                 + ",ids:array<long>" * keep_ids + ">>")
    def cut(texts: pa.Array) -> pa.Array:
        half = 4 * (length // 2)
        encode, pieces, ends = encoder(vocabulary).ids, [], [0]
        for value in texts:
            ids = (encode(str(value)) if value.is_valid else b"") + end
            cuts = [*range(0, len(ids), 4 * length), len(ids)]
            if half < cuts[-1] - cuts[-2] < 4 * length:
                cuts.insert(-1, cuts[-2] + half)
            for at, to in pairwise(cuts):
                piece = ids[at:to]
                pieces.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                               *[np.frombuffer(piece, "<u4")] * keep_ids))
            ends.append(len(pieces))
        columns = list(zip(*pieces)) or [()] * len(fields)
        rows = pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)],
                                          names=[name for name, _ in fields])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return docs.select(F.col(doc_id).alias("doc_id"), F.inline(cut(F.col(text))))


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items of sizes 1, 2, .. that fits, by dynamic programming."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        n = min(room, len(values))
        gains = values[:n] + best[room - n:room][::-1]
        take = int(gains.argmax())
        best[room] = best[room - 1]
        if gains[take] > best[room] + 1e-12:
            best[room], chosen[room] = gains[take], take
    pattern, room = np.zeros(len(values), int), capacity
    while room > 0:
        if (take := chosen[room]) >= 0:
            pattern[take] += 1
        room -= max(take + 1, 1)
    return best[capacity], pattern


def solve_patterns(demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """How often to cut which pattern so that each item is in exactly one: (times, items of each size).

    ``demand[i]`` items have size i + 1.  Their number doesn't change the work.
    """
    sizes = np.flatnonzero(demand)
    plan: list[tuple[int, np.ndarray]] = []
    left = demand.astype(np.int64).copy()
    if len(sizes):
        need = demand[sizes].astype(float)
        basis = np.diag(capacity // (sizes + 1)).astype(float)
        inverse = np.diag(1 / np.diag(basis))
        # einsum runs in this thread alone; a threaded matrix product can block in a process that has started a JVM.
        apply = lambda vector: np.einsum("ij,j->i", inverse, vector)
        times = apply(need)
        for _ in range(40 * len(sizes)):
            duals = inverse.sum(axis=0)
            priced = np.full(len(demand), -1.0)
            priced[sizes] = duals
            worth, pattern = best_pattern(priced, capacity)
            if worth <= 1 + GAP:  # duals / worth are feasible, so no plan is shorter than this one / worth
                break
            column = pattern[sizes].astype(float)
            move = apply(column)
            ratio = np.where(move > 1e-7, times / np.where(move > 1e-7, move, 1), np.inf)
            out = int(ratio.argmin())
            basis[:, out] = column
            row = inverse[out] / move[out]
            inverse -= np.outer(move, row)
            inverse[out] = row
            times = np.maximum(apply(need), 0)
        for k in np.argsort(-times, kind="stable"):
            pattern = np.zeros(len(demand), np.int64)
            pattern[sizes] = np.rint(basis[:, k])
            used = pattern > 0
            if n := min(int(times[k] + 1e-6), int((left[used] // pattern[used]).min())):
                plan.append((n, pattern))
                left -= n * pattern
    while left.any():  # what rounding left over: the largest that still fits, again and again
        pattern, room = np.zeros(len(demand), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // (i + 1))
            room -= pattern[i] * (i + 1)
        used = pattern > 0
        n = int((left[used] // pattern[used]).min())
        plan.append((n, pattern))
        left -= n * pattern
    return plan


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int, end_id: int,
                   doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row for each piece of a document, with its sequence and its offset there.

    Returns doc_id, start, length, ids_crc32, doc_tokens (with ``keep_ids``
    also ids), sequence_id and offset.  Pieces of a sequence follow each other
    without a gap from offset 0 and hold at most ``length`` ids.  Each row of
    ``docs`` is packed for itself, so repeated rows and repeated or null ids
    are all kept; a null or empty text has its end mark as only id.  Columns
    other than the id and the text take no part.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    width = -(-length // CLASSES)
    capacity = length // width
    pieces = (token_pieces(docs, tokenizer_path, length, end_id, doc_id, text, keep_ids)
              .withColumns({"_row": F.monotonically_increasing_id(), "_part": F.spark_partition_id(),
                            "_class": F.ceil(F.col("length") / width).cast("int")}).checkpoint())
    whole, rests = pieces.where(F.col("_class") > capacity - 1), pieces.where(F.col("_class") <= capacity - 1)

    demand = np.zeros(capacity, np.int64)
    per_part = rests.groupBy("_class", "_part").agg(F.count("*").alias("_n"))
    for row in per_part.groupBy("_class").agg(F.sum("_n").alias("n")).collect():
        demand[row["_class"] - 1] = row["n"]
    plan = solve_patterns(demand, capacity)
    first_sequence = [0, *accumulate(n for n, _ in plan)]
    slots, filled = [], np.zeros(capacity, np.int64)
    for (n, pattern), sequence in zip(plan, first_sequence):
        for i in map(int, np.flatnonzero(pattern)):
            each = int(pattern[i])
            slots.append((i + 1, int(filled[i]), int(filled[i]) + n * each, each, sequence))
            filled[i] += n * each
    # At most CLASSES patterns from the program and few greedy ones: small however large the input.
    slots = F.broadcast(spark.createDataFrame(
        slots, "_class int, _from long, _to long, _each long, _sequence long"))

    # Ranks within a class: within its partition first, then shifted by the partitions before.
    by_part = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_part.withColumn("_shift", F.coalesce(F.sum("_n").over(by_part), F.lit(0))).drop("_n")
    here = Window.partitionBy("_class", "_part").orderBy("_row")
    ranked = rests.withColumn("_at", F.row_number().over(here) - 1).join(shifts, ["_class", "_part"])
    rank = F.col("_at") + F.col("_shift")
    placed = (ranked.withColumn("_rank", rank)
              .join(slots, "_class").where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
              .withColumn("sequence_id", F.col("_sequence") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))))
    before = Window.partitionBy("sequence_id").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids, "sequence_id", "offset"]
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    alone = whole.withColumns({"sequence_id": F.col("_row") + first_sequence[-1], "offset": F.lit(0).cast("long")})
    return placed.select(columns).unionByName(alone.select(columns))
