"""Chat conversations as prefix trees of tokens for training.

Conversations that begin with the same turns share them: the turns become a
tree in which every different continuation is a branch.  A tree is written
depth first, so each shared turn is emitted once.  A segment (one turn) comes
with the position of its first token, counted along its own conversation, and
with the intervals of earlier tokens that it may attend to, which are its
ancestors; a model then sees every conversation as if it stood alone.

Sorting conversations by their turns puts shared beginnings next to each other
and is already the depth-first order, so a task only keeps the path of the
current conversation.  Trees fill sequences one after another; when a sequence
is full, the next one starts with the path again.

A turn is ``<|role|>``, its text and ``<|end|>``.  Strings in CONTROL are
escaped inside roles and texts, so that no text can pose as a turn, and
escaping can be undone exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.packing import encoder

#: Strings with a meaning in common chat formats.
CONTROL = ["<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
LEARNED_ROLE = "assistant"
SEGMENTS = ("sequence string, start long, position long, ids array<int>, loss_from int, loss_to int, "
            "attends array<struct<start:long,end:long>>, conversation string")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Double backslashes, and one after the first character of each control string."""
    text = text.replace("\\", "\\\\")
    while (escaped := _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)) != text:
        text = escaped
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the text and what stands after it."""
    return f"<|{escape(role)}|>", escape(text), "<|end|>\n"


def distinct_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conv_id, conversation) for every conversation, and (conversation, turns) once for each content."""
    turn = F.struct(F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    turns = F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    keyed = whole.select("conv_id", turns.alias("turns")).withColumn("conversation", F.sha2(F.to_json("turns").cast("binary"), 256))
    return keyed.select("conv_id", "conversation"), keyed.select("conversation", "turns").dropDuplicates(["conversation"])


def token_trees(conversations: DataFrame, tokenizer_path: str, length: int) -> DataFrame:
    """Segments (see ``SEGMENTS``) of the prefix trees of distinct conversations.

    ``start`` counts tokens in the sequence.  Tokens from ``loss_from`` up to
    ``loss_to`` of a segment are learned.  ``conversation`` is set where one
    ends.  A sequence is closed after ``length`` tokens; only a conversation
    that is longer by itself makes a longer one.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).ids
        path: list[tuple] = []  # (role, text), start and end of the current conversation's segments
        sequence, end = "", length
        for batch in batches:
            out = []
            for key, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                turns = [(t["role"], t["text"]) for t in turns]
                if end >= length:
                    sequence, end, path = key, 0, []
                shared = 0
                while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
                    shared += 1
                del path[shared:]
                for role, text in turns[shared:]:
                    before, body, after = (np.frombuffer(encode(part), "<u4") for part in format_turn(role, text))
                    ids = np.concatenate([before, body, after])
                    learned = (len(before), len(before) + len(body)) if role == LEARNED_ROLE else (0, 0)
                    out.append([sequence, end, sum(e - s for _, s, e in path), ids.astype(np.int32), *learned,
                                [{"start": s, "end": e} for _, s, e in path], None])
                    path.append(((role, text), end, end + len(ids)))
                    end += len(ids)
                out[-1][-1] = key  # distinct and sorted: a conversation always adds its last turn
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.list_(span), pa.string()]
    names = ["sequence", "start", "position", "ids", "loss_from", "loss_to", "attends", "conversation"]
    # Hashes keep the sort key small; equal turns have equal ones, which is all that sharing needs.
    order = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = conversations.withColumn("_order", order).repartitionByRange("_order").sortWithinPartitions("_order")
    return ordered.select("conversation", "turns").mapInArrow(build, SEGMENTS)


def read_conversations(segments: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every conversation as its last segment sees it.

    Returns conversation, turns, learned (the unescaped texts under the loss
    mask, joined) and formatted (the whole text).
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = [pa.string(), pa.list_(turn), pa.string(), pa.string()]

    def read(sequence: pa.Table) -> pa.Table:
        library, rows = encoder(vocabulary).library, sequence.sort_by("start").to_pylist()
        decode = lambda ids: library.decode(ids, skip_special_tokens=False)
        at, out = {r["start"]: r for r in rows}, []
        for r in rows:
            text = decode(r["ids"])
            r["texts"] = text, unescape(decode(r["ids"][r["loss_from"]:r["loss_to"]]))
            if r["conversation"] is not None:
                seen = [*(at[a["start"]] for a in r["attends"]), r]
                formatted = "".join(s["texts"][0] for s in seen)
                turns = [{"role": unescape(role), "text": unescape(text)} for role, text in _TURN.findall(formatted)]
                out.append((r["conversation"], turns, "".join(s["texts"][1] for s in seen), formatted))
        columns = list(zip(*out)) or [()] * 4
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                    names=["conversation", "turns", "learned", "formatted"])

    return segments.groupBy("sequence").applyInArrow(
        read, "conversation string, turns array<struct<role:string,text:string>>, learned string, formatted string")


def chat_digests(rows: DataFrame, tokenizer_path: str, length: int) -> DataFrame:
    """Format ``rows`` (conv_id, turn, role, text), read the result back and describe each conversation.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a
    newline after both), loss_chars and loss_sha256 (learned texts, joined) and
    formatted_chars.  Null roles and texts are empty ones; turns with equal
    numbers are ordered by role and text and all kept; a null conv_id is a
    conversation as well.  Other columns take no part.
    """
    members, distinct = distinct_conversations(rows)
    found = read_conversations(token_trees(distinct, tokenizer_path, length), tokenizer_path)
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digests = found.select(
        "conversation", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    return members.join(digests, "conversation").drop("conversation")
