"""Exact token counts of texts without producing tokens.

A byte-pair vocabulary with word-end marks is compiled into a deterministic
transducer: reading one symbol of a word moves it to another state and emits
how much the number of tokens changes.  Only counts come out, so a word costs
one table lookup per symbol.  States and transitions are compiled when a text
first needs them and are kept by each Python worker.

Why finitely many states do: the tokens of a prefix never change because of
what follows, except those that a longer token could still swallow.  A longer
token must start inside the longest suffix of the prefix that begins some
token, so a state is that suffix with the last token and the token count at
each position in it.  Which token ends a prefix is decided pairwise: tokens
``a b`` stand side by side in a tokenization exactly if merging the text of
both by rank leaves the border between them.

Long texts are cut into chunks that are evaluated independently.  A space
returns the transducer to its start, so whatever state a chunk is entered in,
it is left in the same one after the chunk's first space; its state map is the
text before that space, the count between, and the text after the last one
(`ChunkMap`).  These maps compose associatively and are combined by a
prefix-scan tree.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
NEVER = 1 << 60
#: Characters of a text that one chunk holds.
CHUNK_CHARS = 1 << 16
#: Distinct units, words and states that a worker remembers before it starts afresh, and the greatest length of a unit or word.
REMEMBERED = 300_000
REMEMBERED_CHARS = 64


class WordTransducer:
    """Counts the tokens of one word, given as byte-level symbols."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.vocab = vocab
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.openings = {token[:n] for token in vocab for n in range(1, len(token) + 1)}
        self.restart()

    def restart(self) -> None:
        """Forget all compiled states."""
        self.edges: dict[tuple, dict] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.start = self.state(("", (None,), (0,)))

    def state(self, key: tuple) -> dict:
        """The transitions out of a state, compiled so far; ``None`` leads to the state's own key."""
        if key not in self.edges:
            self.edges[key] = {None: key}
        return self.edges[key]

    @lru_cache(maxsize=None)
    def spine(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces that bound ``token`` on one side as it is merged, each with the rank that ends it."""
        steps, until = [], NEVER
        while True:
            steps.append((token, until))
            if token not in self.parts:
                return steps[::-1]
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging by rank keeps the border between two neighbouring tokens."""
        known = self.apart.get((left, right))
        if known is None:
            ends, begins, i, j = self.spine(left, 1), self.spine(right, 0), 0, 0
            while True:
                (a, a_until), (b, b_until) = ends[i], begins[j]
                across = self.rank.get((a, b), NEVER)
                if across < a_until and across <= b_until:
                    known = False
                elif a_until == b_until == NEVER:
                    known = True
                else:
                    i, j = (i + 1, j) if a_until <= b_until else (i, j + 1)
                    continue
                break
            self.apart[left, right] = known
        return known

    def compile(self, edges: dict, symbol: str) -> tuple[dict, int]:
        """The transition for ``symbol``: the next state and the change in the token count."""
        seen, last, counts = edges[None]
        text = seen + symbol
        at = next(i for i in range(len(last))
                  if text[i:] in self.vocab and (last[i] is None or self.stay_apart(last[i], text[i:])))
        total = counts[at] + 1
        if symbol.endswith(WORD_END):
            step = (self.start, total)
        else:
            keep = next(i for i in range(len(last) + 1) if i == len(text) or text[i:] in self.openings)
            step = (self.state((text[keep:], (*last, text[at:])[keep:],
                                tuple(c - total for c in (*counts, total)[keep:]))), total)
        edges[symbol] = step
        return step

    def count(self, word: str) -> int:
        edges, total = self.start, 0
        for symbol in word[:-1]:
            edges, emitted = edges.get(symbol) or self.compile(edges, symbol)
            total += emitted
        return total + (edges.get(end := word[-1] + WORD_END) or self.compile(edges, end))[1]


class ChunkMap(NamedTuple):
    """What a chunk does to a count: ``tail`` is None for a chunk without a space."""

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter(dict):
    """Token counts of texts; as a dict, of the space-free units met so far."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("not a byte-pair vocabulary with word ends")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.transducer = WordTransducer(model["vocab"], merges)
        self.library = Tokenizer.from_str(vocabulary)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        # The vocabulary's own split of lower-cased text, for units that are ASCII throughout.
        self.ascii_words = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
        self.words: dict[str, int] = {}

    def __missing__(self, unit: str) -> int:
        """Tokens of text without spaces around it; a special string counts one."""
        total = len(self.special.findall(unit)) if "<" in unit else 0
        for piece in self.special.split(unit) if total else (unit,):
            if piece.isascii() and piece.isprintable():
                words = self.ascii_words.findall(piece.lower())
            else:
                text = self.library.normalizer.normalize_str(piece)
                words = [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
            for word in words:
                known = self.words.get(word)
                if known is None:
                    known = self.transducer.count(word)
                    if len(word) <= REMEMBERED_CHARS:
                        self.words[word] = known
                total += known
        if len(self) >= REMEMBERED:
            self.clear()
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        if len(self.transducer.edges) >= REMEMBERED:
            self.transducer.restart()
        if len(unit) <= REMEMBERED_CHARS:
            self[unit] = total
        return total

    def chunk(self, text: str) -> ChunkMap:
        head, *middle = text.split(" ")
        if not middle:
            return ChunkMap(head)
        tail = middle.pop()
        return ChunkMap(head, sum(map(self.__getitem__, middle)), tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self[a.tail + b.head] + b.count, b.tail)

    def count(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return sum(map(self.__getitem__, text.split(" ")))
        maps = [self.chunk(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self[whole.head] + (0 if whole.tail is None else whole.count + self[whole.tail])


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> TokenCounter:
    """One counter for each vocabulary and Python worker."""
    return TokenCounter(vocabulary)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of each text (null: of the empty text) as a long column."""
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        one = counter(vocabulary).count
        return pa.array([one(str(t)) if t.is_valid else 0 for t in texts], pa.int64())

    return count(text)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every text.

    A null text counts as empty.  Every row is kept, repeated ones included,
    and every other column; a column that has one of the three names is
    replaced.  ``tokenizer_path`` names a file on the driver.
    """
    tokens = token_count(F.col(text), tokenizer_path)
    counted = docs.withColumns({"n_bytes": F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long"),
                                "n_tokens": tokens})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
