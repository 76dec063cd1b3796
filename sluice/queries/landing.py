"""Landing queries over the outbox and the load ledger.

Defaults: run time 2026-01-01 12:00 UTC, ids after 0, and defect counts of
50 null messages, 10 duplicate ids, 37 extra user ids, 23 missing event
times and 29 renamed event types.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import defects as D
from sluice.operators import landing as L
from sluice.plans import land
from sluice.queries.jobs import new_warehouse
from sluice.session import use_utc
from sluice.sources import tables

UTC = dt.timezone.utc
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, 12, 0, tzinfo=UTC)
DEFAULT_LOAD_TIME = dt.datetime(2026, 4, 1, 0, 0, tzinfo=UTC)
DEFAULT_DEFECTS = {"null_message": 50, "duplicate_id": 10, "extra_user_id": 37,
                   "missing_event_ts": 23, "rename_event_type": 29}


def _outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.outbox(spark, tables_dir)


def event_records(spark: SparkSession, tables_dir: str, start_id: int = 0,
                  run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Distinct outbox rows as records with gapless ids in (created_at, outbox_id) order."""
    return L.event_records(_outbox(spark, tables_dir), start_id, run_time)


def sequential_ids(spark: SparkSession, tables_dir: str, start: int = 1000) -> DataFrame:
    """Every stored outbox row with ids start+1 .. start+n in (created_at, outbox_id) order."""
    return L.sequential_ids(_outbox(spark, tables_dir), ["created_at", "outbox_id"], start)


def id_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last id handed out by committed loads; zero without history."""
    use_utc(spark)
    return L.high_water_mark(tables.load_ledger(spark, tables_dir))


def exact_count_sample(spark: SparkSession, tables_dir: str, k: int | str = 100,
                       salt: str = "seed-1") -> DataFrame:
    """Exactly ``min(k, n)`` stored outbox rows, reproducibly for a salt."""
    return D.exact_count_sample(_outbox(spark, tables_dir), k, salt)


def json_serialize(spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Records over the outbox (ids from 1) as the loader's JSON text."""
    return L.serialize_records(L.event_records(_outbox(spark, tables_dir), 0, run_time))


def pack_envelope(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
                  loaded_at: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Serialized outbox records wrapped with one batch id and one load time."""
    serialized = json_serialize(spark, tables_dir, loaded_at)
    return L.pack_envelope(serialized, batch_id or L.default_batch_id(loaded_at), loaded_at)


def _defected(spark, tables_dir, counts, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    records = L.event_records(_outbox(spark, tables_dir), 0, run_time)
    return D.inject_defects(records, counts, salt="defects", start_id=0)


def _one_defect(spark, tables_dir, name, k, run_time) -> DataFrame:
    return _defected(spark, tables_dir, {name: k}, run_time).select(
        "id", "data", F.col(name).alias("defected"))


def defect_null_message(spark: SparkSession, tables_dir: str, k: int | str = 50,
                        run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Outbox records serialized with ``message`` null on exactly ``k`` of them."""
    return _one_defect(spark, tables_dir, "null_message", k, run_time)


def defect_duplicate_id(spark: SparkSession, tables_dir: str, k: int | str = 10,
                        run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Outbox records serialized with exactly ``k`` of them carrying the first record's id."""
    return _one_defect(spark, tables_dir, "duplicate_id", k, run_time)


def defect_extra_user_id(spark: SparkSession, tables_dir: str, k: int | str = 37,
                         run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Outbox records serialized with an extra ``user_id`` member on exactly ``k`` of them."""
    return _one_defect(spark, tables_dir, "extra_user_id", k, run_time)


def defect_missing_event_ts(spark: SparkSession, tables_dir: str, k: int | str = 23,
                            run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Outbox records serialized without ``event_ts`` on exactly ``k`` of them."""
    return _one_defect(spark, tables_dir, "missing_event_ts", k, run_time)


def defect_rename_event_type(spark: SparkSession, tables_dir: str, k: int | str = 29,
                             run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Outbox records serialized with ``event_type`` renamed to ``type`` on exactly ``k``."""
    return _one_defect(spark, tables_dir, "rename_event_type", k, run_time)


def defect_mix(spark: SparkSession, tables_dir: str, counts: dict | None = None,
               run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Outbox records serialized with all five defects at independent exact counts."""
    return _defected(spark, tables_dir, counts or DEFAULT_DEFECTS, run_time)


def land_outbox_batch(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
                      loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Land the outbox as one batch after the ledger's mark, into a fresh warehouse."""
    wh = new_warehouse(spark, "land")
    wh.import_ledger(tables.load_ledger(spark, tables_dir))
    bid = batch_id or L.default_batch_id(loaded_at)
    return land.land_outbox(spark, wh, _outbox(spark, tables_dir), bid, loaded_at).envelopes


def land_with_defects(spark: SparkSession, tables_dir: str, counts: dict | None = None,
                      batch_id: str | None = None, loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """As land_outbox_batch, with exact counts of the five defects."""
    wh = new_warehouse(spark, "land-defects")
    wh.import_ledger(tables.load_ledger(spark, tables_dir))
    bid = batch_id or L.default_batch_id(loaded_at, "defects")
    return land.land_outbox(spark, wh, _outbox(spark, tables_dir), bid, loaded_at,
                            defect_counts=counts or DEFAULT_DEFECTS).envelopes


def append_raw(spark: SparkSession, tables_dir: str, chunk_rows: int = land.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Append the packed outbox to a copy of raw_events; returns rows appended and rows after."""
    if chunk_rows <= 0:
        raise ValueError("chunk size must be positive")
    wh = new_warehouse(spark, "append-raw")
    land.append_envelopes(wh, tables.raw_events(spark, tables_dir), chunk_rows)
    appended = land.append_envelopes(wh, pack_envelope(spark, tables_dir), chunk_rows)
    total = wh.read("raw_events").count()
    return spark.createDataFrame([(appended, total)], "rows_appended bigint, rows_in_table bigint")
