"""Landing a batch: reserve ids in the ledger, append envelopes, record the load.

The ledger is the id sequence: the next load's ids start after the greatest
``last_id`` of committed runs.  A run first appends its reservation (status
``reserved``), then appends its envelopes to its own folder of the raw
table, then appends its final entry, ``committed`` with the commit time, or
``failed`` if the append raised; the final entry supersedes the
reservation.  A failed run never moves the mark,
so the next run hands its ids out again.  Runs are expected to come from one
loader at a time, as with the single id sequence they share.
"""

from __future__ import annotations

import datetime as dt
import socket
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions import jsontext, windows
from sluice.operators import defects as D
from sluice.operators import landing as L
from sluice.sources.schemas import ENVELOPE_COLUMNS, LOAD_LEDGER
from sluice.sources.warehouse import Warehouse

DEFAULT_CHUNK_ROWS = 50_000


@dataclass(frozen=True)
class LandedBatch:
    """What a landing wrote: its ledger entry, the rows written and the envelopes, read back."""

    load_id: int
    batch_id: str
    first_id: int
    last_id: int
    rows_written: int
    envelopes: DataFrame


def _ledger_row(spark: SparkSession, **values) -> DataFrame:
    row = tuple(values.get(f.name) for f in LOAD_LEDGER.fields)
    return spark.createDataFrame([row], LOAD_LEDGER)


def next_load(wh: Warehouse) -> tuple[int, int]:
    """(high-water mark, next load id) from the warehouse ledger's current state."""
    ledger = wh.ledger_state()
    row = ledger.agg(
        F.coalesce(F.max(F.when(F.col("status") == "committed", F.col("last_id"))), F.lit(0)).alias("mark"),
        F.coalesce(F.max("load_id"), F.lit(0)).alias("last_load")).collect()[0]
    return int(row["mark"]), int(row["last_load"]) + 1


def land_outbox(spark: SparkSession, wh: Warehouse, outbox: DataFrame, batch_id: str, loaded_at: dt.datetime,
                defect_counts: dict[str, int | str] | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                salt: str = "defects") -> LandedBatch:
    """Land distinct outbox rows as one batch; returns the ledger range, row count and envelopes."""
    if chunk_rows <= 0:
        raise ValueError("chunk size must be positive")
    wh.require_root()
    mark, load_id = next_load(wh)
    records = L.event_records(outbox, mark, loaded_at)
    n = records.count()
    common = dict(load_id=load_id, batch_id=batch_id, first_id=mark + 1, last_id=mark + n, rows_requested=n,
                  chunk_size=chunk_rows, loaded_at=loaded_at, attempts=1, loader_host=socket.gethostname())
    wh.write_ledger_rows(_ledger_row(spark, **common, status="reserved"))
    if defect_counts:
        serialized = D.inject_defects(records, defect_counts, salt=salt, start_id=mark, n=n).select("id", "data")
    else:
        serialized = L.serialize_records(records)
    envelopes = L.pack_envelope(serialized, batch_id, loaded_at)
    try:
        wh.append_raw_batch(envelopes, batch_id, chunk_rows)
    except Exception:
        wh.write_ledger_rows(_ledger_row(spark, **common, status="failed"))
        raise
    committed = dt.datetime.now(dt.timezone.utc)
    wh.write_ledger_rows(_ledger_row(spark, **common, status="committed", committed_at=committed))
    landed = wh.read("raw_events").where((F.col("batch_id") == batch_id) & (F.col("loaded_at") == F.lit(loaded_at)))
    return LandedBatch(load_id, batch_id, mark + 1, mark + n, n, landed.select(*ENVELOPE_COLUMNS))


def land_schedule(spark: SparkSession, wh: Warehouse, outbox: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Land the outbox as one load for each window in which rows were created, at that window's end.

    Equals landing the loads one after the other with `land_outbox`: as their
    windows follow each other in time, ids in order of creation continue from
    load to load.  So all loads are numbered, written and recorded together,
    however many there are.  Returns outbox_id, id, batch_id, data, hashed_json
    and loaded_at of every distinct outbox row.
    """
    wh.require_root()
    mark, load_id = next_load(wh)
    ranked = L.global_rank(L.distinct_outbox(outbox), ["created_at", "outbox_id"], "_rank")
    loaded_at = windows.window_end(windows.window_start("created_at"))
    event_ts = F.date_format(loaded_at, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")  # windows end on whole seconds
    data = L.record_json(F.col("_rank") + mark, F.col("event_type"), event_ts, F.col("message"))
    landed = ranked.select("outbox_id", (F.col("_rank") + mark).alias("id"), F.md5(F.concat(F.lit("outbox "), event_ts)).alias("batch_id"),
                           data.alias("data"), loaded_at.alias("loaded_at")).withColumn(
        "hashed_json", jsontext.content_hash("data")).checkpoint()
    loads = landed.groupBy("batch_id", "loaded_at").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("rows_requested"))
    loads = L.global_rank(loads, ["loaded_at"], "_load").withColumns({
        "load_id": F.col("_load") + (load_id - 1), "chunk_size": F.lit(chunk_rows), "attempts": F.lit(1),
        "loader_host": F.lit(socket.gethostname())}).checkpoint()

    def record(status: str, committed_at: dt.datetime | None = None) -> None:
        entries = loads.withColumns({"status": F.lit(status), "committed_at": F.lit(committed_at).cast("timestamp")})
        wh.import_ledger(entries.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_LEDGER]))

    record("reserved")
    try:
        wh.append_raw(landed, chunk_rows)
    except Exception:
        record("failed")
        raise
    record("committed", dt.datetime.now(dt.timezone.utc))
    return landed


def append_envelopes(wh: Warehouse, envelopes: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> int:
    """Append an envelope batch (files of at most ``chunk_rows``); returns rows appended.

    Creates the raw table if absent and never deduplicates.
    """
    if chunk_rows <= 0:
        raise ValueError("chunk size must be positive")
    wh.require_root()
    seen = Observation("appended")
    wh.append_raw(envelopes.observe(seen, F.count(F.lit(1)).alias("rows")), chunk_rows)
    return int(seen.get["rows"])
