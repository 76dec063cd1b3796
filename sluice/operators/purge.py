"""Cutting a member out of landed payloads, and leaving every other character as it was."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import jsontext

JSON_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"|[{}\[\],:]|[^\s"{}\[\],:]+', re.DOTALL)


def without_member(data: str, name: str) -> str:
    """The text of a JSON object without its member ``name``.

    The cut goes from the end of the value before to the end of the member's
    own value; that of a first member, from its name to the next one's.
    """
    depth, end, start, members = 0, 0, None, []
    for token in JSON_TOKEN.finditer(data):
        text = token[0]
        if depth == 1 and text in (",", "}"):
            if start:
                members.append((start[0], start.start(), end))
            start = None
        elif depth == 1 and not start:
            start = token
        depth += (text in ("{", "[")) - (text in ("}", "]"))
        end = token.end()
    at = next((i for i, (key, _, _) in enumerate(members) if json.loads(key, strict=False) == name), None)
    if at is None:
        return data
    if at:
        return data[:members[at - 1][2]] + data[members[at][2]:]
    return data[:members[0][1]] + data[members[1][1] if len(members) > 1 else members[0][2]:]


def purge_member(envelopes: DataFrame, name: str) -> DataFrame:
    """``envelopes`` without the top-level member ``name`` in any payload, plus ``old_hash``.

    A payload that had it gets the content hash of what is left, and
    ``old_hash`` is the hash stored before; elsewhere that is null.  Text that is no JSON
    object but holds the name can't be cut safely, so its rows go.  All other
    rows stay as they are, repeats, nulls and wrong hashes included.
    """
    data = F.col("data")
    # Escapes can hide the name, so text with any is parsed as well.
    suspect = F.when(data.contains(name) | data.contains("\\u"), data)
    parsed = envelopes.withColumn("_text", suspect).withColumns(
        {"_v": jsontext.parse_variant("_text"), "_keys": jsontext.top_level_keys("_text"), "_guard": jsontext.single_value_guard("_text")})
    is_object = F.col("_v").isNotNull() & F.col("_guard") & F.col("_keys").isNotNull()
    kept = parsed.where(~F.coalesce(data.contains(name), F.lit(False)) | is_object)

    @F.arrow_udf("string")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([without_member(str(t), name) if t.is_valid else None for t in texts], pa.string())

    has_it = is_object & jsontext.member_variant(F.col("_v"), name).isNotNull()
    found = kept.withColumn("_left", cut(F.when(has_it, data)))
    changed = F.col("_left").isNotNull()
    new = {"data": F.coalesce("_left", "data"), "old_hash": F.when(changed, F.col("hashed_json")),
           "hashed_json": F.when(changed, jsontext.content_hash("_left")).otherwise(F.col("hashed_json"))}
    return found.select(*[new.get(c, F.col(c)).alias(c) for c in envelopes.columns], new["old_hash"].alias("old_hash"))
