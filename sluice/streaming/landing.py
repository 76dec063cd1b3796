"""Structured Streaming over the landing table.

New envelope files are picked up as they are appended.  Every query keeps
its progress in a checkpoint folder, and every sink write is keyed by the
micro-batch id, so a restart replays an unfinished batch without losing or
repeating work.

* :func:`window_counts` - a stateful aggregation of read, accepted and
  rejected rows per window, in update mode.  Windows are never closed by a
  watermark, because a late row still belongs to the window of its
  ``loaded_at``; the state holds one small row per window.  Each batch's
  updated windows are written under the batch id, and the latest write per
  window is its current count.
* :func:`quarantine_alerts` - the same counts, flagged when a window's
  rejected share exceeds a threshold.
* :func:`dedup_envelopes` - each distinct stored row once: a streaming
  ``dropDuplicates`` on all four columns into a Parquet sink, whose commit
  log makes the output exactly-once.
* :func:`stage_windows` - restage every window a micro-batch touches, from
  the whole landing table, with the batch staging job.  Late rows restage
  their window; replaying a batch restages the same windows with the same
  result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import runlog as RL
from sluice.operators import staging as S
from sluice.operators import validation as V
from sluice.plans import stage
from sluice.sources.folders import Folders
from sluice.sources.schemas import ENVELOPE, ENVELOPE_COLUMNS
from sluice.sources.warehouse import Warehouse


def envelope_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope files appended under ``folder`` as a stream, with the fixed schema."""
    reader = spark.readStream.schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*ENVELOPE_COLUMNS)


def envelope_table(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """The same files read as a batch table."""
    reader = spark.read.schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder).select(*ENVELOPE_COLUMNS)


def _counts(stream: DataFrame, contract: V.Contract) -> DataFrame:
    validated = V.validate(S.with_window(stream), contract)
    return validated.groupBy("job_run_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("ok")).alias("rows_accepted"),
        F.count_if(~F.col("ok")).alias("rows_rejected"))


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    Folders(df.sparkSession, folder).replace_folder(folder, f"batch={batch_id}", df.write)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def window_counts(stream: DataFrame, out_dir: str, checkpoint: str, contract: V.Contract = V.EVENTS_V1,
                  alert_share: float | None = None, available_now: bool = True) -> StreamingQuery:
    """Running per-window counts; with ``alert_share``, also the windows above it."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
        if alert_share is not None:
            share = F.col("rows_rejected") / F.col("rows_read")
            rows = rows.withColumn("alert", share > F.lit(alert_share))
        _write_batch(rows, out_dir, batch_id)

    writer = _counts(stream, contract).writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, checkpoint, available_now)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest counts per window written by :func:`window_counts`."""
    log = spark.read.parquet(out_dir)
    return RL.latest_per_key(log, ["job_run_id"], ["batch"])


def read_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_counts(spark, out_dir).select(
        "job_run_id", *[F.col(c).cast("bigint").alias(c) for c in ("rows_read", "rows_accepted", "rows_rejected")])


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    current = current_counts(spark, out_dir).where(F.col("alert"))
    return current.select("job_run_id", F.col("rows_read").cast("bigint"), F.col("rows_rejected").cast("bigint"),
                          (F.col("rows_rejected") / F.col("rows_read")).alias("rejected_share"))


def dedup_envelopes(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each distinct stored row once, however late its copies arrive."""
    # The state holds a 32-byte digest of each row, not its payload; lengths keep the columns apart.
    # Each part of a value starts with a digit or a minus sign, so none looks like a null.
    parts = [F.concat(F.length(c), F.lit(":"), c) for c in ("batch_id", "hashed_json", "data")]
    text = F.concat(*(F.coalesce(p, F.lit("null")) for p in (*parts, F.unix_micros("loaded_at").cast("string"))))
    once = stream.withColumn("_digest", F.unhex(F.sha2(text.cast("binary"), 256))).dropDuplicates(["_digest"])
    writer = once.drop("_digest").writeStream.format("parquet").option("path", out_dir)
    # The digests of all rows ever seen must not have to fit in memory; a query keeps the store it started with.
    conf, key = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(key)
    conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return _start(writer.outputMode("append"), checkpoint, available_now)
    finally:
        conf.set(key, before)


def stage_windows(stream: DataFrame, read_raw: Callable[[], DataFrame], warehouse: Warehouse, checkpoint: str,
                  contract: V.Contract = V.EVENTS_V1, available_now: bool = True) -> StreamingQuery:
    """Restage each window a micro-batch touches, from the whole landing table.

    ``read_raw`` reads that table; it is called for every micro-batch, so that
    files landed since the start are seen.
    """
    spark = stream.sparkSession
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def sink(batch: DataFrame, batch_id: int) -> None:
        touched = S.with_window(batch).select(F.unix_micros("window_start").alias("us")).distinct().collect()
        specs = [stage.window_spec(epoch + dt.timedelta(microseconds=r["us"])) for r in touched]
        stage.StagingJob(spark, read_raw(), warehouse, contract).run(specs)

    writer = stream.writeStream.foreachBatch(sink)
    return _start(writer, checkpoint, available_now)


def staged_window_stats(warehouse: Warehouse) -> DataFrame:
    """The latest statistics row of every staged window (status included)."""
    cols = ["job_run_id", "window_start", "window_end", "rows_read", "rows_written_staging", "rows_quarantined",
            "unexpected_columns", "status"]
    return RL.latest_run_stats(warehouse.read("run_stats")).select(*cols)
