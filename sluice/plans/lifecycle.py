"""After staging: promotion, dropping staged windows, swaps, expiry and redrive.

Promotion takes a window's staged rows out of staging and into production.  A
window that is no longer staged is skipped, so promoting twice changes nothing
and never clears production.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import windows
from sluice.operators import runlog as RL
from sluice.operators import staging as S
from sluice.operators import validation as V
from sluice.operators.repairs import undo_defects
from sluice.plans import land, stage
from sluice.sources.schemas import STAGED_COLUMNS, STAGING_TABLE
from sluice.sources.warehouse import TABLE_SCHEMAS, Warehouse, by_window, checked_run_id

AUDIT_DEFAULTS = {"min_rows": 1, "min_distinct_id_ratio": 0.9, "max_message_null_ratio": 0.0}


def window_starts_of(df: DataFrame) -> DataFrame:
    """``window_start`` of each distinct ``job_run_id`` (the inverse of the run id)."""
    return df.select(F.to_timestamp(F.substring("job_run_id", 2, 12), windows.RUN_ID_FORMAT)
                     .alias("window_start")).distinct()


def contract(contracts: DataFrame, contract_id: str) -> V.Contract:
    return V.contract_from_table(contracts, contract_id)


def staged_rows_of_window(spark: SparkSession, raw: DataFrame, spec) -> DataFrame:
    """Accepted rows of one window, as the staging job writes them."""
    rows = raw.where((F.col("loaded_at") >= F.lit(spec.window_start)) & (F.col("loaded_at") < F.lit(spec.window_end)))
    staged = S.flatten_staging(S.validated_envelopes(rows))
    return staged.withColumn("processed_at", F.current_timestamp())


def audit_staged(staged: DataFrame, min_rows: int = 1, min_distinct_id_ratio: float = 0.9,
                 max_message_null_ratio: float = 0.0) -> DataFrame:
    """The dataset audit over rows already in the staging table."""
    agg = staged.groupBy("job_run_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("message").isNull()).alias("null_messages"))
    rc = F.col("row_count")
    ratio = F.when(rc > 0, F.col("distinct_ids") / rc)
    null_ratio = F.when(rc > 0, F.col("null_messages") / rc)
    passed = F.coalesce((rc >= min_rows) & (ratio >= min_distinct_id_ratio) & (null_ratio <= max_message_null_ratio),
                        F.lit(False))
    return agg.select("job_run_id", passed.alias("passed"))


def promote(spark: SparkSession, wh: Warehouse, run_log: DataFrame, release: str | None = None, **audit) -> list[str]:
    """Publish staged windows whose latest run succeeded and whose audit passed.

    Their staged partitions move into production and replace those windows'
    partitions there.  As a named ``release`` their rows are copied instead, the
    versions before stay for a rollback, and then the windows are dropped from
    staging.  Returns the run ids promoted.  The list of promoted run ids is control data (one short
    string per window) and comes to the driver to drive the partition drops.
    """
    thresholds = {**AUDIT_DEFAULTS, **audit}
    staged = wh.read("staging")
    decisions = RL.publish_decisions(run_log, audit_staged(staged, **thresholds))
    published = decisions.where(F.col("published")).select("job_run_id")
    staged_ids = set(wh.window_partitions("staging"))
    promoted = sorted(r["job_run_id"] for r in published.collect() if r["job_run_id"] in staged_ids)
    if not promoted:
        return []
    wh.ensure_tables(("production",))
    if release:
        wanted = spark.createDataFrame([(j,) for j in promoted], "job_run_id string")
        # One short row for each window, so no staged row moves to be copied.
        wh.publish_release(release, staged.join(F.broadcast(wanted), "job_run_id", "left_semi"))
        wh.drop_partitions("staging", promoted)
    else:
        wh.move_partitions("staging", "production", promoted)
    return promoted


def drop_staged(wh: Warehouse, run_ids: list[str]) -> None:
    """Drop staged windows; windows already gone are ignored and production is untouched."""
    wh.drop_partitions("staging", run_ids)


def swap_partition(wh: Warehouse, table: str, run_id: str, rows: DataFrame, sort_by: str,
                   catalog_table: str | None = None) -> str:
    """Replace one window partition with no empty gap visible to catalog readers.

    The new rows are written completely to a per-run scratch folder, and the
    catalog entry of the partition is pointed there in one metadata operation.
    While catalog readers see these rows, the partition's own folder is
    replaced by them; then the entry points to that folder again, so the catalog
    and the warehouse's own readers hold the same rows.  Returns the catalog
    table's name; it has all windows of ``table``.
    """
    spark = wh.spark
    run_id = checked_run_id(run_id)
    cols = [c for c in TABLE_SCHEMAS[table].fieldNames() if c != "job_run_id"]
    fresh_dir = f"{wh.root}/_swap/{table}/job_run_id={run_id}/{uuid.uuid4().hex}"
    rows.select(*cols).sortWithinPartitions(sort_by).write.mode("errorifexists").parquet(fresh_dir)
    name = catalog_table or f"sluice_{table}_{uuid.uuid5(uuid.NAMESPACE_URL, wh.root).hex}"
    ddl_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[table].fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_cols}) USING parquet "
              f"PARTITIONED BY (job_run_id) LOCATION '{wh.path(table)}'")
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (job_run_id='{run_id}')")

    def point_to(folder: str) -> None:
        spark.sql(f"ALTER TABLE {name} PARTITION (job_run_id='{run_id}') SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)

    point_to(fresh_dir)
    fresh = spark.read.schema(wh.schema(table)).parquet(fresh_dir)
    wh.replace_partition(table, run_id, fresh, sort_by)
    point_to(wh.partition_path(table, run_id))
    return name


def expire_quarantine(spark: SparkSession, wh: Warehouse, as_of: dt.datetime,
                      retention_days: int = RL.QUARANTINE_RETENTION_DAYS) -> DataFrame:
    """Drop quarantine partitions whose last write is ``retention_days`` old at ``as_of``.

    The per-partition result is checkpointed before any partition is
    dropped, so it reports the state the decision was made on.
    """
    expiry = RL.quarantine_expiry(wh.read("quarantine"), windows.utc_instant(as_of), retention_days).checkpoint()
    expired = [r["job_run_id"] for r in expiry.where(F.col("expired")).select("job_run_id").collect()]
    wh.drop_partitions("quarantine", expired)
    return expiry


def row_digest() -> Column:
    """What tells a staged row from all others, in 32 bytes."""
    values = [F.unix_micros(c).alias(c) if c == "source_loaded_at" else F.col(c) for c in STAGED_COLUMNS]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))  # null members are left out


def settle_quarantine(spark: SparkSession, wh: Warehouse, validated: DataFrame, contract_: V.Contract) -> None:
    """Move quarantined envelopes that now pass to staging and keep the others with their new errors.

    The staging partition of a window with envelopes that now pass is
    replaced by the rows it had and these.  A window that was promoted, and so
    is no longer staged, starts from its production rows, so the next promotion
    adds to production and takes nothing away.  A row that is already there is
    not added again, so a run that broke off can be repeated.  Each affected
    window's quarantine partition is replaced by the envelopes that still fail.
    """
    now = F.current_timestamp()
    passed = S.flatten_staging(validated, contract_).withColumn("processed_at", now).select(*STAGING_TABLE.fieldNames())
    wh.ensure_tables(("staging", "production"))
    # Both have one short row for each window.
    gaining = F.broadcast(passed.select("job_run_id").distinct())
    live = F.broadcast(spark.createDataFrame([(r,) for r in wh.window_partitions("staging")], "job_run_id string"))
    before = wh.read("staging").select(*passed.columns).unionByName(
        wh.read("production").select(*passed.columns).join(live, "job_run_id", "left_anti")).join(
        gaining, "job_run_id", "left_semi")
    added = passed.withColumn("_row", row_digest()).join(before.select(row_digest().alias("_row")), "_row", "left_anti")
    # Rows that a window had are written by the tasks that read them; only the added ones move.
    wh.replace_partitions("staging", before.unionByName(by_window(added.drop("_row"))), [], "id", gathered=True)
    still_bad = S.quarantine_rows(validated).withColumn("quarantined_at", now)
    windows_all = {r["job_run_id"] for r in validated.select("job_run_id").distinct().collect()}
    windows_bad = {r["job_run_id"] for r in still_bad.select("job_run_id").distinct().collect()}
    wh.replace_partitions("quarantine", still_bad, sorted(windows_all - windows_bad), "hashed_json")


def quarantined_envelopes(wh: Warehouse) -> DataFrame:
    """Each quarantined (job_run_id, hashed_json) once, as its latest row has it."""
    return RL.latest_quarantine_rows(wh.read("quarantine")).select(
        "batch_id", "data", "hashed_json", "loaded_at", "job_run_id")


def outcome_columns() -> list[Column]:
    outcome = F.when(F.col("ok"), "staged").otherwise("quarantined").alias("outcome")
    return [outcome, F.col("error_count").cast("int")]


def redrive(spark: SparkSession, wh: Warehouse, contract_: V.Contract) -> DataFrame:
    """Validate quarantined envelopes again under ``contract_`` and settle them.

    Returns one outcome row per envelope, checkpointed before the writes.
    """
    validated = V.validate(quarantined_envelopes(wh), contract_).checkpoint()
    settle_quarantine(spark, wh, validated, contract_)
    return validated.select("job_run_id", "hashed_json", "batch_id", "loaded_at", *outcome_columns())


def repair_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Undo the known defects of quarantined payloads, validate them again and settle them.

    Envelopes that still fail stay as they were landed.  Returns one outcome
    row per envelope, with the repairs and, if it is now staged, its values.
    """
    validated = V.validate(undo_defects(quarantined_envelopes(wh)), data_col="mended").checkpoint()
    settle_quarantine(spark, wh, validated, V.EVENTS_V1)
    types = {V.INTEGER: "bigint", V.STRING: "string"}
    values = [F.when(F.col("ok"), F.try_variant_get("payload", f"$.{f.name}", types[f.json_type])).alias(f.name)
              for f in V.EVENTS_V1.fields]
    return validated.select("job_run_id", "hashed_json", "batch_id", "loaded_at", "repairs",
                            *outcome_columns(), *values)


def roll_out_contract(spark: SparkSession, wh: Warehouse, contract_: V.Contract, release: str | None = None) -> None:
    """Apply a corrected contract to what is quarantined, and publish the windows that gain rows.

    A gaining window is published whole, with the rows it had.  If the gained
    rows repeat too many ids it waits in staging, and production keeps what it
    has.  Whether messages may be null is the contract's matter, not the audit's.
    Under the name of a ``release`` it can be rolled back.
    """
    redrive(spark, wh, contract_)
    promote(spark, wh, wh.read("run_stats"), release, max_message_null_ratio=1.0)


def roll_back(spark: SparkSession, wh: Warehouse, raw: DataFrame, release: str, since: dt.datetime,
              contract_: V.Contract = V.EVENTS_V1) -> None:
    """Show production's windows from ``since`` on as they were before ``release``.

    The windows are staged again from ``raw`` under the contract from before, which
    puts the rows that leave production back into quarantine.  Those that have an
    earlier version to show are not left in staging; the others wait there
    again.  Readers see the change last and at once, so a rollback that stopped
    can be repeated, and repeating a whole one changes nothing.
    """
    first = windows.derive_run_id(since)
    released = {w: earlier for w, earlier in wh.released_windows(release).items() if w >= first}
    if released:
        starts = window_starts_of(spark.createDataFrame([(w,) for w in released], "job_run_id string"))
        stage.StagingJob(spark, raw, wh, contract_).run(stage.specs_from_frame(starts))
        wh.drop_partitions("staging", [w for w, earlier in released.items() if earlier])
        wh.withdraw_release(release, list(released))


def publish_outbox(spark: SparkSession, wh: Warehouse, outbox: DataFrame) -> DataFrame:
    """Land, stage, audit and publish the outbox; returns one row for each distinct outbox row with its outcome.

    ``outcome`` is published, quarantined (``errors`` tells why) or, for a
    window that failed its audit, staged.
    """
    landed = land.land_schedule(spark, wh, outbox).withColumn("job_run_id", windows.window_run_id("loaded_at"))
    specs = stage.specs_from_frame(window_starts_of(landed))
    stage.StagingJob(spark, wh.raw_envelopes(), wh).run(specs)
    promote(spark, wh, wh.read("run_stats"))
    key = ["job_run_id", "hashed_json"]
    errors = F.from_json("validation_errors", "array<struct<type:string,loc:string>>")
    found = [wh.read(table).select(*key, F.lit(outcome).alias("outcome"), text.alias("errors")).distinct() for table, outcome, text in (
        ("production", "published", F.lit("")), ("staging", "staged", F.lit("")),
        ("quarantine", "quarantined", F.array_join(F.transform(errors, lambda e: F.concat_ws(":", e["type"], e["loc"])), ",")))]
    return landed.join(reduce(DataFrame.unionByName, found), key, "left").select(
        "outbox_id", "id", "hashed_json", "job_run_id", "outcome", "errors")


def uncommitted_batches(ledger: DataFrame) -> DataFrame:
    """Batches that the ledger knows and of which no entry is committed."""
    return ledger.groupBy("batch_id").agg(F.max(F.col("status") == "committed").alias("committed")).where(
        "not committed").select("batch_id")


def recall_failed_loads(wh: Warehouse, ledger: DataFrame) -> DataFrame:
    """Take the rows of loads that never committed out of production.

    A batch is recalled when the ledger knows it and none of its entries is
    committed.  Only partitions that hold such rows are replaced; one left
    without rows is dropped.  Returns the rows recalled from each batch.
    """
    never = uncommitted_batches(ledger)
    production = wh.read("production")
    recalled = production.join(never, "batch_id").groupBy("job_run_id", "batch_id").agg(
        F.count(F.lit(1)).alias("rows")).checkpoint()
    touched = recalled.select("job_run_id").distinct()
    kept = production.join(touched, "job_run_id", "left_semi").join(never, "batch_id", "left_anti").checkpoint()
    emptied = [r["job_run_id"] for r in touched.join(kept, "job_run_id", "left_anti").collect()]
    wh.replace_partitions("production", kept, emptied, sort_by="id")
    return recalled.groupBy("batch_id").agg(F.sum("rows").alias("rows"))
