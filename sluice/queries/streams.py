"""Streaming queries over the landed rows and the load ledger, run until the available input is done.

Each function streams one table from the folder of tables (only that
table's files), processes everything available, stops, and returns the
final result read back from the sink.  Checkpoints and sinks live in a new
folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.queries.jobs import new_warehouse
from sluice.session import scratch_root, use_utc
from sluice.sources.tables import table_path
from sluice.streaming import landing as ST
from sluice.streaming import overdue


def _source(spark: SparkSession, tables_dir: str, table: str = "raw_events") -> tuple[str, str | None]:
    """The folder to stream and, where the table is one file in it, that file's name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, table))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (path.toString(), None) if status.isDirectory() else (path.getParent().toString(), path.getName())


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return ST.envelope_stream(spark, *_source(spark, tables_dir))


def stream_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-window counts of read, accepted and rejected rows over the landing stream."""
    root = scratch_root(spark, "stream-counts")
    ST.window_counts(_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return ST.read_window_counts(spark, f"{root}/out")


def stream_quarantine_alerts(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """Windows whose rejected share exceeds ``share``, as the landing stream fills them."""
    root = scratch_root(spark, "stream-alerts")
    ST.window_counts(_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint",
                     alert_share=share).awaitTermination()
    return ST.read_alerts(spark, f"{root}/out")


def stream_dedup_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed row once from the stream, retried copies dropped."""
    root = scratch_root(spark, "stream-dedup")
    ST.dedup_envelopes(_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/out")


def stream_stage_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage windows continuously as envelopes arrive; returns the latest statistics per window."""
    wh = new_warehouse(spark, "stream-stage")
    source = _source(spark, tables_dir)
    ST.stage_windows(_stream(spark, tables_dir), lambda: ST.envelope_table(spark, *source), wh, f"{wh.root}/_checkpoint").awaitTermination()
    return ST.staged_window_stats(wh).where(F.col("rows_read") > 0)


def stream_overdue_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed loads whose host committed nothing within the hour after them, from the ledger as a stream."""
    use_utc(spark)
    root = scratch_root(spark, "stream-overdue")
    overdue.watch_loads(overdue.ledger_stream(spark, *_source(spark, tables_dir, "load_ledger")), root).awaitTermination()
    return overdue.read_alerts(spark, root)
