"""Frequent phrases and how closely their words belong together, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in a cycle.  Phrases of all
lengths are counted side by side: single words from the start, and a longer
phrase from the scan after both its subphrases (without its last and without
its first word) have reached the threshold.  Every phrase is counted for one
full cycle, which makes its count exact, wherever in the cycle it started.  A
phrase that reaches the threshold has subphrases that do, so none is missed.

Which phrases have reached the threshold is kept in a table of at most
``MOST_SLOTS`` bytes that holds the scan after which the first phrase of each slot
did.  A shared slot only starts a phrase too early that would never reach the
threshold.

Texts are read once: they are stored as blocks of word numbers, each with its
own list of words.  During the cycles a phrase is a 64-bit key, and keys and
counts travel packed, many to a row, as most phrases are rare.  A last scan
counts those that reached the threshold by their words, which makes up for any
two phrases with one key.  The driver holds only the slots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sluice.session import scratch_root

LONGEST = 4
SHARDS = 2
LEAST_SLOTS, MOST_SLOTS = 1 << 20, 1 << 27
NEVER = 255
#: Bytes of text in a block, and words counted at once; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
COUNTED_WORDS = 1 << 20
#: Phrases that a task merges before it passes them on, and those in a bucket, about.
MERGED = 1 << 22
#: No byte of UTF-8 text: it stands between pieces.
GAP = b"\xff"
#: A-Z in lower case, a space for a tab, and a gap for each character that ends a piece.
FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + b" " + 10 * GAP)
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
BLOCKS = "shard int, part string, codes binary, words array<string>, size long"
COUNTS = ", ".join(f"{w} long" for w in WORDS) + ", n long"
PACKED = "bucket long, start int, longest boolean, keys binary, counts binary"


def word_blocks(docs: DataFrame, text: str, part: Column, shards: int) -> DataFrame:
    """The texts as blocks of one part each: numbers into the block's words from 1 on, and 0 between pieces."""
    enough = BLOCK_BYTES

    def block(shard: int, name: str, texts: list[bytes]) -> tuple:
        tokens = (GAP + GAP.join(texts)).translate(FOLD).replace(GAP, b" " + GAP + b" ").split()
        numbers = {word: i for i, word in enumerate(dict.fromkeys(tokens))}  # the gap comes first
        codes = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
        return shard, name, codes.tobytes(), [w.decode() for w in list(numbers)[1:]], int(np.count_nonzero(codes))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting = TaskContext.get().partitionId(), {}

        def full(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal shard
            for name in [n for n, (_, size) in waiting.items() if size >= least]:
                shard += 1
                row = block(shard % shards, name, waiting.pop(name)[0])
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        names = ["shard", "part", "codes", "words", "size"]
        types = [pa.int32(), pa.string(), pa.binary(), pa.list_(pa.string()), pa.int64()]
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (value.as_py() or "").encode()
                texts, size = waiting.get(name, ([], 0))
                texts.append(data)
                waiting[name] = texts, size + len(data) + 1
                if size + len(data) >= enough:
                    yield from full(enough)
        yield from full(0)

    return docs.select(part.alias("part"), F.col(text)).mapInArrow(read, BLOCKS)


def joined_key(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The keys of phrases with one more word each."""
    mixed = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    return mixed ^ (mixed >> np.uint64(32))


def slot(key: np.ndarray, slots: int) -> np.ndarray:
    return (key % np.uint64(slots)).astype(np.int64)


def phrase_keys(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the keys of the phrases that start at each word, and whether they have no gap."""
    key, whole = words, words != 0
    for length in range(1, LONGEST + 1):
        if length > 1:
            last = words[length - 1:]
            key, whole = joined_key(key[:-1], last), whole[:-1] & (last != 0)
        yield length, key, whole


def active_phrases(words: np.ndarray, reached: np.ndarray, scan: int, shards: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """The phrases to count in one scan: their length, the scan since which they are counted, and their keys."""
    level = None  # the scan after which the phrases one word shorter had reached the threshold
    for length, key, whole in phrase_keys(words):
        since = np.zeros(len(key), np.int16) if level is None else np.maximum(level[:-1], level[1:]) + np.int16(1)
        for start in range(max(scan - shards + 1, 0), scan + 1):
            if len(found := key[whole & (since == start)]):
                yield length, start, found
        level = np.where(whole, reached[slot(key, len(reached))], NEVER).astype(np.int16)


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, ascending, with the sum of its counts."""
    key, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, n = key[order], n[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    return key[first], np.add.reduceat(n, first) if len(first) else n


def block_words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The word hashes of each block."""
    for part, codes, words in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
        hashes = np.array([0, *(word_hash(part, w) for w in words.as_py())], np.uint64)
        yield hashes[np.frombuffer(codes.as_buffer(), np.int32)]


def lines(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[np.ndarray]:
    """The words of all blocks in arrays of about ``enough``, with gaps at the end."""
    held, size = [], 0
    for batch in batches:
        for words in block_words(batch):
            held.append(words)
            size += len(words)
            if size >= enough:
                yield np.concatenate([*held, np.zeros(LONGEST, np.uint64)])
                held, size = [], 0
    if held:
        yield np.concatenate([*held, np.zeros(LONGEST, np.uint64)])


def count_scan(blocks: DataFrame, reached: np.ndarray, scan: int, shards: int, bucket_bits: int) -> DataFrame:
    """Packed counts of the phrases that are active in this scan, by task."""
    levels, enough, most = blocks.sparkSession.sparkContext.broadcast(reached), COUNTED_WORDS, MERGED

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for (start, longest), parts in held.items():
            keys, counts = merged(*zip(*parts))
            buckets = (keys >> np.uint64(64 - bucket_bits)).astype(np.int64) if bucket_bits else np.zeros(len(keys), np.int64)
            cuts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            for lo, hi in zip(cuts, np.r_[cuts[1:], len(keys)]):
                yield packed_row(int(buckets[lo]), start, longest, keys[lo:hi], counts[lo:hi])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for line in lines(batches, enough):
            for length, start, keys in active_phrases(line, levels.value, scan, shards):
                keys, counts = np.unique(keys, return_counts=True)
                held.setdefault((start, length == LONGEST), []).append((keys, counts))
                size += len(keys)
            if size >= most:
                yield from rows(held)
                held, size = {}, 0
        yield from rows(held)

    return blocks.where(F.col("shard") == scan % shards).select("part", "codes", "words").mapInArrow(read, PACKED)


def packed_row(bucket: int, start: int, longest: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int64()), pa.array([start], pa.int32()), pa.array([longest]),
         pa.array([keys.tobytes()], pa.binary()), pa.array([counts.astype(np.int64).tobytes()], pa.binary())],
        ["bucket", "start", "longest", "keys", "counts"])


def unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), kind) for v in column]


def merge_counts(counts: DataFrame, least: int, scan: int, shards: int) -> DataFrame:
    """One packed row for each bucket; of phrases that end their cycle with this scan, only the frequent ones stay."""

    def merge(group: pa.Table) -> pa.Table:
        keys, n = merged(unpacked(group["keys"], np.uint64), unpacked(group["counts"], np.int64))
        start = group["start"][0].as_py()
        if start + shards - 1 == scan:
            keys, n = keys[n >= least], n[n >= least]
        return pa.Table.from_batches([packed_row(group["bucket"][0].as_py(), start, group["longest"][0].as_py(), keys, n)])

    return counts.groupBy("bucket", "start", "longest").applyInArrow(merge, PACKED)


def word_hash(part: str, word: str) -> int:
    """The number of a word of one part of the corpus, as `word_number` gives it; 0 is a gap."""
    return xxh64_intdigest(f"{part}\0{word}", 42) or 1


def word_number(part: Column, word: Column) -> Column:
    number = F.xxhash64(F.concat(part, F.lit("\0"), word))
    return F.when(number == 0, 1).otherwise(number)


def frequent_slots(counts: DataFrame, least: int, slots: int) -> np.ndarray:
    """The slots of the frequent phrases among packed counts, gathered as bitmaps of a fixed size."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(unpacked(batch.column(0), np.uint64), unpacked(batch.column(1), np.int64)):
                # Bitmaps count from 1.
                yield pa.RecordBatch.from_arrays([pa.array(slot(keys[n >= least], slots) + 1)], ["slot"])

    maps = counts.select("keys", "counts").mapInArrow(read, "slot long").groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    found = [np.flatnonzero(np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")) + (r["bucket"] - 1) * 32768
             for r in maps]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def candidate_slots(blocks: DataFrame, least: int, shards: int, folder: str) -> np.ndarray:
    """Marks the slots of all phrases of up to four words that occur at least ``least`` times in their part."""
    spark = blocks.sparkSession
    words = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    slots = min(max(1 << (int(words) // 8).bit_length(), LEAST_SLOTS), MOST_SLOTS)
    bucket_bits = (int(words) // MERGED).bit_length()
    reached, longest = np.full(slots, NEVER, np.uint8), np.zeros(slots, bool)
    carried, scan, quiet = None, 0, 0
    while quiet < shards or scan < shards:
        counts = count_scan(blocks, reached, scan, shards, bucket_bits)
        if carried is not None:
            counts = counts.unionByName(carried)
        target = f"{folder}/scan-{scan}"
        merge_counts(counts, least, scan, shards).write.parquet(target)
        counts = spark.read.schema(PACKED).parquet(target)
        found = frequent_slots(counts.where("not longest"), least, slots)
        new = found[reached[found] == NEVER]
        reached[new] = scan
        longest[frequent_slots(counts.where("longest"), least, slots)] = True
        quiet = 0 if len(new) else quiet + 1
        carried = counts.where(F.col("start") + shards - 1 > scan)
        scan += 1
    return (reached != NEVER) | longest


def frequent_phrases(blocks: DataFrame, least: int, shards: int, folder: str) -> DataFrame:
    """(w1..w4, n) of every phrase of up to four words that occurs at least ``least`` times in its part."""
    marked = blocks.sparkSession.sparkContext.broadcast(np.packbits(candidate_slots(blocks, least, shards, folder)))
    enough = COUNTED_WORDS

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(marked.value).astype(bool)
        for line in lines(batches, enough):
            for length, key, whole in phrase_keys(line):
                at = np.flatnonzero(whole)
                at = at[wanted[slot(key[at], len(wanted))]]
                _, first, n = np.unique(key[at], return_index=True, return_counts=True)
                at = at[first]
                columns = [line[at + i].view(np.int64) if i < length else np.zeros(len(at), np.int64) for i in range(LONGEST)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(n.astype(np.int64))], [*WORDS, "n"])

    counts = blocks.select("part", "codes", "words").mapInArrow(read, COUNTS)
    return counts.groupBy(*WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def part_of(words: list[Column], start: int, end: int) -> list[Column]:
    """The words ``start`` to ``end`` as the key of a phrase."""
    inside = words[start:end]
    return [*inside, *[F.lit(0).cast("long")] * (LONGEST - len(inside))]


def scored_phrases(frequent: DataFrame) -> DataFrame:
    """Candidates of two words and more with a, l, r and score of their weakest cut, without those that a longer one explains."""
    words = [F.col(w) for w in WORDS]
    size = sum((w != 0).cast("int") for w in words)
    longer = frequent.where("w2 != 0").withColumnRenamed("n", "a").withColumn("size", size)
    counts = {side: frequent.select(*[F.col(w).alias(f"{side}{w}") for w in WORDS], F.col("n").alias(side)) for side in "lr"}

    def keys(side: str, spans: list[tuple[int, int, int]]) -> Column:
        return F.array(*[F.when(F.col("size") == n, F.struct(F.lit(start or end).alias("cut"), *[
            c.alias(f"{side}_{w}") for c, w in zip(part_of(words, start, end), WORDS)])) for n, start, end in spans])

    cuts = longer
    left = [(n, 0, k) for n in range(2, LONGEST + 1) for k in range(1, n)]
    right = [(n, k, n) for n, _, k in left]
    cuts = (longer.withColumn("_c", F.explode(F.arrays_zip(keys("l", left).alias("x"), keys("r", right).alias("y"))))
            .where("_c.x is not null").select(*WORDS, "a", "_c.x.*", *[f"_c.y.r_{w}" for w in WORDS]))
    for side in "lr":
        same = [F.col(f"{side}_{w}") == F.col(f"{side}{w}") for w in WORDS]
        cuts = cuts.join(counts[side], same).drop(*[f"{side}_{w}" for w in WORDS], *[f"{side}{w}" for w in WORDS])
    # Decimals: the product can pass 64 bits.
    score = F.expr("cast(cast(2000000 as decimal(20, 0)) * cast(a as decimal(18, 0)) div (l + r) as long)")
    weakest = cuts.groupBy(*WORDS, "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("_m"))
    spans = [(n, start, end) for n in range(3, LONGEST + 1) for start in range(n) for end in range(start + 2, n + 1) if end - start < n]
    inner = (longer.select("a", F.explode(F.array_compact(keys("i", spans))).alias("_i")).select("_i.*", "a")
             .groupBy(*[f"i_{w}" for w in WORDS]).agg(F.max("a").alias("_longer")))
    same = [F.col(w) == F.col(f"i_{w}") for w in WORDS]
    explained = F.expr("cast(_longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * 80")
    return weakest.join(inner, same, "left").where(F.coalesce(~explained, F.lit(True))).select(
        *WORDS, "a", "_m.l", "_m.r", "_m.score")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, text: str = "text", part: str = "lang",
                 unknown: str = "und", shards: int = SHARDS) -> DataFrame:
    """The phrases of two to four words that are most often more than their words, for each part of the corpus.

    Returns part, rank from 1, phrase, a (its occurrences), l and r (those of
    both sides of its weakest cut), n (all words of the part) and score.  Words
    are what white space separates, in lower case (A-Z); phrases do not cross
    punctuation or line ends.  Null texts have no words, a null part is
    ``unknown``, and repeated rows count each.  Other columns take no part.
    """
    spark = docs.sparkSession
    folder = scratch_root(spark, "phrases")
    name = F.coalesce(F.col(part).cast("string"), F.lit(unknown))
    (word_blocks(docs, text, name, shards).write.option("compression", "zstd").partitionBy("shard").parquet(f"{folder}/blocks"))
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    frequent_phrases(blocks, least, shards, folder).write.parquet(f"{folder}/frequent")
    scored_phrases(spark.read.schema(COUNTS).parquet(f"{folder}/frequent")).write.parquet(f"{folder}/scored")
    scored = spark.read.schema(", ".join(f"{w} long" for w in WORDS) + ", a long, l long, r long, score long").parquet(f"{folder}/scored")

    wanted = scored.select(F.explode(F.array(*WORDS)).alias("word")).where("word != 0").distinct()
    # Blocks share most of their words: each is looked up once.
    names = blocks.select("part", F.explode("words").alias("text")).distinct().withColumn("word", word_number(F.col("part"), F.col("text")))
    names.join(wanted, "word", "left_semi").select("word", "part", "text").write.parquet(f"{folder}/names")
    names = spark.read.schema("word long, part string, text string").parquet(f"{folder}/names")
    phrases = scored
    for i, w in enumerate(WORDS):
        own = names.select(F.col("word").alias(w), F.col("text").alias(f"t{i}"), *[F.col("part")] * (i == 0))
        phrases = phrases.join(own, w, "left")
    phrases = phrases.select("part", F.concat_ws(" ", *[f"t{i}" for i in range(LONGEST)]).alias("phrase"), "a", "l", "r", "score")
    order = Window.partitionBy("part").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = blocks.groupBy("part").agg(F.sum("size").alias("n"))
    return ranked.join(sizes, "part").select("part", "rank", "phrase", "a", "l", "r", "n", "score")
