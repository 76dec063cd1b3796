"""Staging, backfill and lifecycle jobs run against a fresh warehouse.

Each function reads the given folder of tables and runs the job into a new
warehouse under the session's checkpoint folder (a shared folder on a
cluster), then returns what the job produced, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.windows import window_run_id
from sluice.operators import monitoring as M
from sluice.operators import reports as R
from sluice.operators import runlog as RL
from sluice.plans import land, lifecycle, stage
from sluice.plans.event_table import EventTable
from sluice.plans.purge import purge_warehouse
from sluice.queries.reports import DEFAULT_AS_OF, DEFAULT_WINDOW_START, staged_rows
from sluice.session import scratch_root, use_utc
from sluice.sources import tables
from sluice.sources.schemas import RUN_RESULT_COLUMNS, STAGED_COLUMNS
from sluice.sources.warehouse import MONTH_OF, SQL_NAMES, Warehouse

log = logging.getLogger(__name__)
ROLLBACK_SINCE = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse of this run under the checkpoint folder."""
    use_utc(spark)
    return Warehouse.create(spark, scratch_root(spark, label))


def _job(spark: SparkSession, tables_dir: str, wh: Warehouse) -> stage.StagingJob:
    return stage.StagingJob(spark, tables.spread(tables.raw_events(spark, tables_dir)), wh)


def stage_window(spark: SparkSession, tables_dir: str,
                 window_start: dt.datetime = DEFAULT_WINDOW_START) -> DataFrame:
    """Stage one window of raw_events; returns its statistics row."""
    wh = new_warehouse(spark, "stage-window")
    return _job(spark, tables_dir, wh).run([stage.window_spec(window_start)])


def backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every window the orchestrator's valid requests ask for, once each."""
    wh = new_warehouse(spark, "backfill")
    requests = tables.run_requests(spark, tables_dir)
    rejected = RL.invalid_requests(requests).groupBy("reason").count().collect()
    for r in rejected:
        log.warning("backfill: %d requests rejected as %s and not staged", r["count"], r["reason"])
    requested = RL.request_windows(requests)
    specs = stage.specs_from_frame(requested)
    return _job(spark, tables_dir, wh).run(specs)


def restage_late_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun the windows whose recorded run failed, never ran or missed late rows."""
    wh = new_warehouse(spark, "restage")
    use_utc(spark)
    stale = RL.stale_windows(tables.run_log(spark, tables_dir), tables.raw_events(spark, tables_dir))
    starts = lifecycle.window_starts_of(stale)
    return _job(spark, tables_dir, wh).run(stage.specs_from_frame(starts))


def append_stats(spark: SparkSession, tables_dir: str,
                 window_start: dt.datetime = DEFAULT_WINDOW_START) -> DataFrame:
    """Stage one window twice; the statistics table keeps both attempts."""
    wh = new_warehouse(spark, "append-stats")
    job = _job(spark, tables_dir, wh)
    job.stage_window(window_start)
    job.stage_window(window_start)
    run_id = stage.window_spec(window_start).job_run_id
    cols = [c for c in RUN_RESULT_COLUMNS if c != "error_message"]
    return wh.read("run_stats").where(F.col("job_run_id") == run_id).select(*cols)


def swap_partition(spark: SparkSession, tables_dir: str,
                   window_start: dt.datetime = DEFAULT_WINDOW_START) -> DataFrame:
    """Restage one window's staging partition through a scratch location.

    The window is staged normally, then its accepted rows are written again
    to a per-run folder and swapped in through the catalog; readers of the
    catalog table see either the old or the new partition.  Returns the
    partition's rows afterwards, read through the catalog table.
    """
    wh = new_warehouse(spark, "swap")
    job = _job(spark, tables_dir, wh)
    spec = stage.window_spec(window_start)
    job.stage_window(window_start)
    fresh = lifecycle.staged_rows_of_window(spark, tables.raw_events(spark, tables_dir), spec)
    name = lifecycle.swap_partition(wh, "staging", spec.job_run_id, fresh, sort_by="id")
    return spark.table(name).where(F.col("job_run_id") == spec.job_run_id).select(*STAGED_COLUMNS)


def _stage_everything(spark: SparkSession, tables_dir: str, wh: Warehouse) -> None:
    """Stage every window that holds raw rows (the staging state promotion starts from)."""
    raw = tables.spread(tables.raw_events(spark, tables_dir))
    starts = lifecycle.window_starts_of(RL.window_row_counts(raw))
    stage.StagingJob(spark, raw, wh).run(stage.specs_from_frame(starts))


def promote_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish windows whose latest run succeeded and whose audit passed.

    Staging starts with every window staged; the decision uses the run log
    and the audit of the staged rows.  Returns production rows of the
    promoted windows.
    """
    wh = new_warehouse(spark, "promote")
    _stage_everything(spark, tables_dir, wh)
    lifecycle.promote(spark, wh, tables.run_log(spark, tables_dir))
    return wh.read("production").select(*STAGED_COLUMNS)


def drop_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promote what may be published and drop it from staging; returns what stays staged."""
    wh = new_warehouse(spark, "drop-staged")
    _stage_everything(spark, tables_dir, wh)
    lifecycle.promote(spark, wh, tables.run_log(spark, tables_dir))
    return wh.read("staging").select(*STAGED_COLUMNS)


def expire_quarantine(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Expire quarantine partitions 14 days after their latest write."""
    wh = new_warehouse(spark, "expire")
    wh.import_table("quarantine", tables.quarantine_events(spark, tables_dir))
    return lifecycle.expire_quarantine(spark, wh, as_of)


def redrive_quarantine(spark: SparkSession, tables_dir: str, contract_id: str = "events_v2") -> DataFrame:
    """Validate quarantined envelopes again under a corrected contract."""
    wh = new_warehouse(spark, "redrive")
    wh.import_table("quarantine", tables.quarantine_events(spark, tables_dir))
    contract = lifecycle.contract(tables.event_contracts(spark, tables_dir), contract_id)
    return lifecycle.redrive(spark, wh, contract)


def repair_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undo the known defects of quarantined payloads and stage those that then pass."""
    wh = new_warehouse(spark, "repair")
    wh.import_table("quarantine", tables.quarantine_events(spark, tables_dir))
    return lifecycle.repair_quarantine(spark, wh)


def _publish_everything(spark: SparkSession, tables_dir: str, wh: Warehouse) -> None:
    """Stage every window and promote those that pass the audit."""
    _stage_everything(spark, tables_dir, wh)
    lifecycle.promote(spark, wh, wh.read("run_stats"))


def roll_out_contract(spark: SparkSession, tables_dir: str, contract_id: str = "events_v2") -> DataFrame:
    """Publish all windows, then what a corrected contract accepts besides; returns production."""
    wh = new_warehouse(spark, "rollout")
    _publish_everything(spark, tables_dir, wh)
    lifecycle.roll_out_contract(spark, wh, lifecycle.contract(tables.event_contracts(spark, tables_dir), contract_id))
    return wh.read("production").select(*STAGED_COLUMNS)


def rollback_publication(spark: SparkSession, tables_dir: str, since: dt.datetime = ROLLBACK_SINCE,
                         contract_id: str = "events_v2") -> DataFrame:
    """Publish all windows, roll out a corrected contract and take it back from ``since`` on; returns production."""
    wh = new_warehouse(spark, "rollback")
    _publish_everything(spark, tables_dir, wh)
    contract = lifecycle.contract(tables.event_contracts(spark, tables_dir), contract_id)
    lifecycle.roll_out_contract(spark, wh, contract, release=contract_id)
    lifecycle.roll_back(spark, wh, tables.spread(tables.raw_events(spark, tables_dir)), contract_id, since)
    return wh.read("production").select(*STAGED_COLUMNS)


def recall_failed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all windows, then take out the rows of loads that never committed; returns production."""
    wh = new_warehouse(spark, "recall")
    _publish_everything(spark, tables_dir, wh)
    report = f"{wh.root}/recalled_batches"
    lifecycle.recall_failed_loads(wh, tables.load_ledger(spark, tables_dir)).write.parquet(report)
    log.info("rows recalled from each batch that never committed: %s", report)
    return wh.read("production").select(*STAGED_COLUMNS)


def publish_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the outbox through scheduled loads, staging and audit into production; returns what became of each row."""
    wh = new_warehouse(spark, "publish")
    wh.import_ledger(tables.load_ledger(spark, tables_dir))
    return lifecycle.publish_outbox(spark, wh, tables.outbox(spark, tables_dir))


def maintain_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one row per event id while late batches arrive and failed loads are recalled; returns the final table.

    First all windows are published without their late batches, then those
    windows again with them, then all windows that hold recalled rows.
    """
    folder, ledger = scratch_root(spark, "event-table"), tables.load_ledger(spark, tables_dir)
    late, recalled = R.late_loads(ledger).select("batch_id").distinct(), lifecycle.uncommitted_batches(ledger)
    # Rows meet the ledger once and keep what it says of their batch.
    marks = late.withColumn("late", F.lit(True)).join(recalled.withColumn("recalled", F.lit(True)), "batch_id", "full")
    staged_rows(spark, tables_dir).join(marks, "batch_id", "left").fillna(False, ["late", "recalled"]).write.parquet(f"{folder}/staged")
    staged = spark.read.parquet(f"{folder}/staged")
    table = EventTable(spark, folder)
    table.update("published", staged.select("job_run_id"), staged.where("not late"))
    for name, rows in (("late", staged), ("recalled", staged.where("not recalled"))):
        table.update(name, staged.where(name).select("job_run_id"), rows)
    return table.read()


def audit_backfill_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every requested range of windows as one dataset, from stored summaries of its windows."""
    wh = new_warehouse(spark, "ranges")
    wh.replace_partitions("summaries", M.window_summaries(staged_rows(spark, tables_dir)), [], "job_run_id")
    return M.audit_ranges(wh.read("summaries"), RL.request_ranges(tables.run_requests(spark, tables_dir)))


def message_length_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's message lengths moved from the day before, from stored summaries of the days."""
    folder = scratch_root(spark, "lengths")
    M.message_lengths(staged_rows(spark, tables_dir)).write.partitionBy("day").parquet(folder)
    return M.length_drift(spark.read.schema("day date, length int, n long").parquet(folder))


def compact_storage(spark: SparkSession, tables_dir: str, writers: int = 16) -> DataFrame:
    """Merge what many writers appended to the landed rows, the ledger and the statistics; returns rows and files a month.

    The tables are first filled by ``writers`` appends each, dealt by load or run.
    """
    wh = new_warehouse(spark, "compact")
    raw, ledger, runs = (read(spark, tables_dir) for read in (tables.raw_events, tables.load_ledger, tables.run_log))
    for i in range(writers):
        def part(name: str) -> Column:
            return F.pmod(F.xxhash64(name), F.lit(writers)) == i
        wh.append_raw(raw.where(part("batch_id")), land.DEFAULT_CHUNK_ROWS)
        wh.import_ledger(ledger.where(part("load_id")))
        wh.append_stats(runs.where(part("job_run_id")))
    for table in MONTH_OF:
        wh.compact(table)
    named = {"run_stats": "run_log"}
    return reduce(DataFrame.unionByName, [
        wh.stored_files(t).withColumn("table_name", F.lit(named.get(t, t))) for t in MONTH_OF])


def purge_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, stage and publish all windows, then take user ids out of every table; returns the landed rows."""
    wh = new_warehouse(spark, "purge")
    wh.append_raw(tables.raw_events(spark, tables_dir), land.DEFAULT_CHUNK_ROWS)
    _publish_everything(spark, tables_dir, wh)
    return purge_warehouse(wh, scratch_root(spark, "purged"), "user_id").read("raw_events")


def register_tables(spark: SparkSession, tables_dir: str, window_start: dt.datetime = DEFAULT_WINDOW_START) -> DataFrame:
    """Land, stage and publish all windows, stage one again, and count what SQL users see by table and window."""
    wh = new_warehouse(spark, "sql")
    wh.register_tables()
    wh.append_raw(tables.raw_events(spark, tables_dir), land.DEFAULT_CHUNK_ROWS)
    raw = wh.raw_envelopes()
    job = stage.StagingJob(spark, raw, wh)
    job.run(stage.specs_from_frame(lifecycle.window_starts_of(RL.window_row_counts(raw))))
    lifecycle.promote(spark, wh, wh.read("run_stats"))
    job.run([stage.window_spec(window_start)])
    counts = []
    for table, name in SQL_NAMES.items():
        rows = spark.table(name)
        run_id = window_run_id("loaded_at") if table == "raw_events" else F.col("job_run_id")
        counts.append(rows.groupBy(run_id.alias("job_run_id")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("production" if table == "production" else name).alias("table_name"), "job_run_id", "rows"))
    return reduce(DataFrame.unionByName, counts)
