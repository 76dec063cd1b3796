"""Removing a member that sources sent against the contract from everything a warehouse holds.

The purge writes a new warehouse, in which no file has ever held the old text,
and leaves the old one as it is.  So a purge that stops loses nothing: it is run again
into another new folder.  When it is through, point jobs and readers to the new
warehouse and have the old folder destroyed, its ``_replaced`` files and backups
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import jsontext
from sluice.operators import runlog as RL
from sluice.operators import validation as V
from sluice.operators.purge import purge_member
from sluice.plans import land
from sluice.sources.warehouse import Warehouse

PAYLOAD = V.EVENTS_V1.names


def renewed_hashes(purged: DataFrame) -> DataFrame:
    """What staged rows of changed payloads look like, each with the payload's new hash.

    Rows are told apart by their payloads' values as well, since a stored hash may be wrong.
    """
    types = {V.INTEGER: "bigint", V.STRING: "string"}
    payload = jsontext.parse_variant("data")
    values = [F.try_variant_get(payload, jsontext.member_path(f.name), types[f.json_type]).alias(f"_{f.name}") for f in V.EVENTS_V1.fields]
    return purged.where("old_hash is not null").select(
        F.col("old_hash").alias("_hashed_json"), F.col("batch_id").alias("_batch_id"), F.col("loaded_at").alias("_source_loaded_at"),
        *values, "hashed_json").groupBy("_hashed_json", "_batch_id", "_source_loaded_at", *[f"_{c}" for c in PAYLOAD]).agg(
        F.min("hashed_json").alias("_new_hash"))


def purge_warehouse(wh: Warehouse, new_root: str, name: str) -> Warehouse:
    """A new warehouse at ``new_root`` with the tables of ``wh``, in which no payload has the member ``name``.

    Landed and quarantined payloads are cut by `purge_member`; staged and
    published rows get the new hashes of the payloads that they came from.  Released
    versions of windows become plain ones, so earlier versions don't come along.
    """
    new = Warehouse.create(wh.spark, new_root)
    new.ensure_tables(("raw_events", "staging", "quarantine", "production", "summaries", "run_stats", "load_ledger"))
    purged = purge_member(wh.read("raw_events"), name)
    new.append_raw(purged, land.DEFAULT_CHUNK_ROWS)
    hashes = renewed_hashes(purged).checkpoint()  # of changed payloads only; both tables need them
    for table in ("staging", "production"):
        rows = wh.read(table)
        same = [rows[c].eqNullSafe(hashes[f"_{c}"]) for c in ("hashed_json", "batch_id", "source_loaded_at", *PAYLOAD)]
        new.import_table(table, rows.join(hashes, same, "left").withColumn("hashed_json", F.coalesce("_new_hash", "hashed_json")))
    # Payloads that differed only in the member are one quarantined payload now.
    new.import_table("quarantine", RL.latest_quarantine_rows(purge_member(wh.read("quarantine"), name).drop("old_hash")))
    new.import_table("summaries", wh.read("summaries"))
    new.import_ledger(wh.read("load_ledger"))
    new.append_stats(wh.read("run_stats"))
    return new
