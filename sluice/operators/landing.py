"""Landing: shaping rows into event records, ids, serialization and envelopes.

Ids are gapless and follow a fixed order whatever the input's split.  A
global rank is computed without sending every row to one task: rows are
range-partitioned on the order (made unique with a tie-breaker), sorted
within each partition and numbered locally; per-partition counts, one row
per partition, then give each partition its offset.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import jsontext as J
from sluice.functions.timestamps import iso_utc_text
from sluice.session import checkpoint_dir

RECORD_COLUMNS = ["id", "event_type", "event_ts", "message"]


def global_rank(df: DataFrame, order: list[str | Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n following ``order`` ascending.

    Rows that tie on ``order`` get consecutive ranks in an unspecified
    order, so ``order`` should separate every pair of rows that can be told
    apart.  The ranked rows are checkpointed, so the numbering survives lost
    executors without being recomputed differently.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = (keyed.repartitionByRange(n, *order_cols, F.col("_tie"))
              .sortWithinPartitions(*order_cols, F.col("_tie"))
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())
    # One row per partition: bounded by the partition count, so it is broadcast.
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    ranked = ranged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    rank = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return ranked.withColumn(rank_col, rank.cast("bigint")).drop("_tie", "_part", "_pos", "_first", "_offset")


def sequential_ids(df: DataFrame, order: list[str], start: int, id_col: str = "id") -> DataFrame:
    """Ids ``start+1 .. start+n`` in ``order``; identical rows take consecutive ids."""
    ranked = global_rank(df, order + [c for c in df.columns if c not in order], "_rank")
    return ranked.withColumn(id_col, (F.col("_rank") + F.lit(start)).cast("bigint")).drop("_rank")


def distinct_outbox(outbox: DataFrame) -> DataFrame:
    """Outbox rows once per ``outbox_id``; repeated deliveries are identical copies."""
    return outbox.dropDuplicates(["outbox_id"])


def event_records(outbox: DataFrame, start_id: int, run_time: dt.datetime,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Outbox rows as event records with ids ``start_id+1..`` in (created_at, outbox_id) order.

    ``event_type`` and ``message`` are copied unchanged; ``event_ts`` is the
    run time as ISO text, the same for every record.
    """
    rows = distinct_outbox(outbox)
    ranked = global_rank(rows, ["created_at", "outbox_id"], "_rank")
    return ranked.select(
        (F.col("_rank") + F.lit(start_id)).cast("bigint").alias("id"), "event_type",
        F.lit(iso_utc_text(run_time)).alias("event_ts"), "message", *keep)


def high_water_mark(ledger: DataFrame) -> DataFrame:
    """Greatest ``last_id`` of committed load runs; 0 without any."""
    return ledger.where(F.col("status") == "committed").agg(
        F.coalesce(F.max("last_id"), F.lit(0)).cast("bigint").alias("high_water_mark"))


def record_json(id_value: Column, event_type: Column, event_ts: Column, message: Column,
                null_message: Column | None = None, missing_event_ts: Column | None = None,
                renamed: Column | None = None, user_id: Column | None = None) -> Column:
    """A record in the loader's JSON text, with optional defects.

    Members are ``id, event_type, event_ts, message, type, user_id``;
    ``renamed`` moves ``event_type`` to ``type`` after ``message``, a
    missing ``event_ts`` is left out (not null), a null message is written
    ``null`` and ``user_id`` (when not null) is added last.
    """
    false = F.lit(False)
    renamed = renamed if renamed is not None else false
    missing_event_ts = missing_event_ts if missing_event_ts is not None else false
    null_message = null_message if null_message is not None else false
    type_text = J.json_string_or_null(event_type)
    members = [
        J.member("id", J.json_integer_or_null(id_value)),
        F.when(~renamed, J.member("event_type", type_text)),
        F.when(~missing_event_ts, J.member("event_ts", J.json_string_or_null(event_ts))),
        J.member("message", F.when(null_message, F.lit("null")).otherwise(J.json_string_or_null(message))),
        F.when(renamed, J.member("type", type_text)),
    ]
    if user_id is not None:
        members.append(J.member("user_id", user_id.cast("bigint").cast("string")))
    return J.json_object(*members)


def serialize_records(records: DataFrame) -> DataFrame:
    """``id`` and ``data``: each record as the loader's JSON text."""
    return records.select("id", record_json(F.col("id"), F.col("event_type"), F.col("event_ts"),
                                            F.col("message")).alias("data"))


def pack_envelope(serialized: DataFrame, batch_id: str, loaded_at: dt.datetime) -> DataFrame:
    """The four-column envelope: one batch id and one load time for the whole call."""
    if len(batch_id) != 32 or any(c not in "0123456789abcdef" for c in batch_id):
        raise ValueError("batch_id must be 32 lower-case hex digits")
    if loaded_at.tzinfo is None:
        raise ValueError("loaded_at must be timezone-aware")
    return serialized.select(F.lit(batch_id).alias("batch_id"), "data",
                             J.content_hash("data").alias("hashed_json"), F.lit(loaded_at).alias("loaded_at"))


def default_batch_id(loaded_at: dt.datetime, label: str = "outbox") -> str:
    """A deterministic 32-hex batch id for a load at ``loaded_at``."""
    return hashlib.md5(f"{label} {iso_utc_text(loaded_at)}".encode()).hexdigest()
