"""Undoing the defects of rejected payloads whose right value is still known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import jsontext
from sluice.functions.timestamps import iso_utc_column


def undo_defects(envelopes: DataFrame) -> DataFrame:
    """Add ``mended``, the payload to validate instead of ``data``, and ``repairs``, what was done.

    An absent ``event_type`` is taken from a member ``type``, and an absent
    ``event_ts`` from the load time, which a load stamps on both alike.
    ``repairs`` names the members, joined by ``,``; it is empty for payloads
    without these defects and for text that isn't one JSON object.
    """
    parsed = envelopes.withColumns({"_v": jsontext.parse_variant("data"), "_keys": jsontext.top_level_keys("data"),
                                    "_guard": jsontext.single_value_guard("data")})

    def absent(name: str):
        return jsontext.member_variant(F.col("_v"), name).isNull()

    is_object = F.col("_v").isNotNull() & F.col("_guard") & F.col("_keys").isNotNull()
    event_type = F.when(is_object & absent("event_type") & ~absent("type"),
                        F.to_json(jsontext.member_variant(F.col("_v"), "type")))
    event_ts = F.when(is_object & absent("event_ts"), jsontext.json_string(iso_utc_column("loaded_at")))
    found = parsed.withColumns({"_type": event_type, "_ts": event_ts})
    added = F.concat_ws(", ", jsontext.member("event_type", F.col("_type")), jsontext.member("event_ts", F.col("_ts")))
    # The new members go in front of the others, right after the opening brace.
    comma = F.when(F.size("_keys") > 0, ", ").otherwise("")
    others = F.substr(F.col("data"), F.instr("data", "{") + 1)
    repairs = F.concat_ws(",", F.when(F.col("_type").isNotNull(), "event_type"), F.when(F.col("_ts").isNotNull(), "event_ts"))
    return found.withColumn("repairs", repairs).select(
        *envelopes.columns, "repairs",
        F.when(F.col("repairs") == "", F.col("data")).otherwise(F.concat(F.lit("{"), added, comma, others)).alias("mended"))
