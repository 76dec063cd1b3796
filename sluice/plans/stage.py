"""The staging job: validate windows of raw envelopes and replace their partitions.

One run stages one window or many (a backfill) with the same plan:

1. ``ensure_tables`` - create missing target tables under an existing root.
2. ``read`` - scan only the requested windows' rows, with the fixed
   envelope schema and a ``loaded_at`` range that reaches the Parquet scan.
3. ``validation`` - validate every row once; the result is persisted and
   the per-window statistics are computed from it.
4. ``staging_write`` - replace each window's staging partition with its
   accepted rows, clearing windows that have none.
5. ``quarantine_write`` - the same for the deduplicated rejected rows.
6. ``stats_write`` - append one statistics row per window.

Each step is materialized under its own label.  When a step fails, a
``failed`` statistics row with that label and zero written counts is
appended for each window, and the original error is raised again; a
failure while writing that row never hides the first error.  Nothing is
rolled back: a rerun of the same windows heals partial writes, because
every write replaces whole window partitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import windows
from sluice.operators import staging as S
from sluice.operators import validation as V
from sluice.session import use_utc
from sluice.sources.schemas import ENVELOPE_COLUMNS, RUN_RESULT_COLUMNS, RUN_STATS
from sluice.sources.warehouse import Warehouse

FAILURE_LABELS = (
    "ensure_tables_failed", "read_failed", "validation_failed", "staging_write_failed",
    "quarantine_write_failed", "stats_write_failed", "unknown",
)
STAGES = ("ensure_tables", "read", "validation", "staging_write", "quarantine_write", "stats_write")
# A run works through its windows in slices of at most a month of windows.
SLICE_WINDOWS = 4_320
# A slice's scan is narrowed to at most so many load-time ranges.
SCAN_RANGES = 64


def range_months(start: dt.datetime, end: dt.datetime) -> list[int]:
    """``yyyyMM`` of every month that ``[start, end)`` touches."""
    months, y, m = [], start.year, start.month
    last = (end - dt.timedelta(microseconds=1))
    while (y, m) <= (last.year, last.month):
        months.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def failure_label(stage: str | None) -> str:
    return f"{stage}_failed" if stage in STAGES else "unknown"


@dataclass(frozen=True)
class WindowSpec:
    job_run_id: str
    window_start: dt.datetime
    window_end: dt.datetime


def window_spec(window_start: dt.datetime) -> WindowSpec:
    """The window starting at ``window_start``, which must lie on the 10-minute grid."""
    start = windows.require_on_grid(window_start)
    return WindowSpec(windows.derive_run_id(start), start, start + windows.WINDOW)


def slices(specs: list[WindowSpec]) -> list[list[WindowSpec]]:
    """``specs`` in parts that one persisted result can hold."""
    return [specs[i:i + SLICE_WINDOWS] for i in range(0, len(specs), SLICE_WINDOWS)]


def scan_ranges(specs: list[WindowSpec]) -> list[tuple[dt.datetime, dt.datetime]]:
    """At most ``SCAN_RANGES`` load-time ranges that cover ``specs`` (in time order), parted at their widest gaps."""
    gaps = [(b.window_start - a.window_end, i) for i, (a, b) in enumerate(zip(specs, specs[1:]), 1)
            if b.window_start > a.window_end]
    cuts = [0, *sorted(i for _, i in sorted(gaps, reverse=True)[:SCAN_RANGES - 1]), len(specs)]
    return [(specs[i].window_start, specs[j - 1].window_end) for i, j in zip(cuts, cuts[1:])]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class StagingJob:
    """Stages windows of ``raw`` (an envelope DataFrame) into ``warehouse``."""

    def __init__(self, spark: SparkSession, raw: DataFrame, warehouse: Warehouse,
                 contract: V.Contract = V.EVENTS_V1, source_table: str = "raw_events", clock=utc_now):
        self.spark = spark
        self.raw = raw
        self.warehouse = warehouse
        self.contract = contract
        self.source_table = source_table
        self.clock = clock
        use_utc(spark)

    # ------------------------------------------------------------ steps
    def _windows_frame(self, specs: list[WindowSpec]) -> DataFrame:
        rows = [(s.job_run_id, s.window_start, s.window_end) for s in specs]
        return self.spark.createDataFrame(rows, "job_run_id string, window_start timestamp, window_end timestamp")

    def _read(self, specs: list[WindowSpec]) -> DataFrame:
        """The envelope rows of ``specs``, tagged with their window.

        Load-time ranges around the windows become predicates that reach the
        Parquet scan, so a restage of scattered windows reads only their row
        groups.  A raw table that carries its ``load_month`` partition column
        is also pruned by month.  Where the ranges hold windows that were not
        asked for, a join with the slice's windows drops their rows.
        """
        ranges = scan_ranges(specs)
        ts = F.col("loaded_at")
        rows = self.raw.where(reduce(or_, [(ts >= F.lit(lo)) & (ts < F.lit(hi)) for lo, hi in ranges]))
        if "load_month" in self.raw.columns:
            months = sorted({m for lo, hi in ranges for m in range_months(lo, hi)})
            rows = rows.where(F.col("load_month").isin(months))
        tagged = S.with_window(rows.select(*ENVELOPE_COLUMNS))
        if sum((hi - lo for lo, hi in ranges), dt.timedelta()) == len(specs) * windows.WINDOW:
            return tagged
        # At most SLICE_WINDOWS short rows.
        wanted = F.broadcast(self._windows_frame(specs).select("window_start"))
        return tagged.join(wanted, "window_start", "left_semi")

    def _window_stats(self, windows_df: DataFrame, per_window: DataFrame) -> DataFrame:
        """One statistics row per requested window; windows without rows get zeros."""
        counts = ["rows_read", "rows_written_staging", "rows_quarantined"]
        joined = windows_df.join(per_window.select("job_run_id", *counts, "unexpected_columns"), "job_run_id", "left")
        empty = F.array().cast("array<string>")
        return joined.select(
            "job_run_id", "window_start", "window_end",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
            F.coalesce(F.col("unexpected_columns"), empty).alias("unexpected_columns"))

    def _with_clocks(self, stats: DataFrame, status: str, error: str | None, started: dt.datetime) -> DataFrame:
        completed = self.clock()
        failed = status == "failed"
        zero = F.lit(0).cast("bigint")
        return stats.select(
            "job_run_id", F.lit(self.source_table).alias("source_table"), "window_start", "window_end",
            F.lit(started).alias("run_started_at"), F.lit(completed).alias("run_completed_at"),
            F.lit((completed - started).total_seconds()).alias("latency_seconds"),
            F.col("rows_read").cast("bigint"),
            zero.alias("rows_written_staging") if failed else F.col("rows_written_staging"),
            zero.alias("rows_quarantined") if failed else F.col("rows_quarantined"),
            F.array().cast("array<string>").alias("unexpected_columns") if failed else F.col("unexpected_columns"),
            F.lit(status).alias("status"), F.lit(error).cast("string").alias("error_message"),
            F.lit(self.clock()).alias("created_at"))

    # ------------------------------------------------------------ run
    def run(self, specs: list[WindowSpec]) -> DataFrame:
        """Stage ``specs``; returns the run's statistics as written, one row per window (no clock columns).

        Per-window statistics stay in DataFrames: they are computed and kept
        (one small row per window) to materialize each step under its label,
        and appended to the statistics table as they are.  Only the run ids of windows left without staged
        or quarantined rows reach the driver, to clear those partitions.
        """
        if not specs:
            return results_frame(self.spark, [])
        specs = sorted({s.job_run_id: s for s in specs}.values(), key=lambda s: s.window_start)
        return self.warehouse.read_attempts([self._run_slice(part) for part in slices(specs)]).select(*RUN_RESULT_COLUMNS)

    def _run_slice(self, specs: list[WindowSpec]) -> str:
        """Stage one slice of a run; returns the id of its statistics attempt."""
        started = self.clock()
        self._kept: list[DataFrame] = []
        stage = None
        windows_df = self._windows_frame(specs)
        # Zero counts until the read step has counted the windows' rows.
        stats = self._window_stats(windows_df, self._counts_only(self._windows_frame([]), "rows_read"))
        validated = None
        try:
            stage = "ensure_tables"
            self.warehouse.ensure_tables()

            stage = "read"
            # Rows per window from the pruned scan (only loaded_at is read).
            rows = self._read(specs)
            read = rows.groupBy("job_run_id").agg(F.count(F.lit(1)).alias("rows_read"))
            stats = self._materialize(self._window_stats(windows_df, self._counts_only(read, "rows_read")))

            stage = "validation"
            validated = S.kept_payloads(V.validate(rows, self.contract)).persist(StorageLevel.MEMORY_AND_DISK)
            stats = self._materialize(self._window_stats(windows_df, S.run_stats(validated)))

            processed_at = self.clock()
            stage = "staging_write"
            staged = S.flatten_staging(validated, self.contract).withColumn("processed_at", F.lit(processed_at))
            self._replace("staging", staged, specs, self._empty(stats, "rows_written_staging", specs), "id")

            stage = "quarantine_write"
            bad = S.quarantine_dedup(S.quarantine_rows(validated)).withColumn(
                "quarantined_at", F.lit(self.clock()))
            self._replace("quarantine", bad, specs, self._empty(stats, "rows_quarantined", specs), "hashed_json")

            stage = "stats_write"
            attempt = self.warehouse.append_stats(self._with_clocks(stats, "success", None, started))
        except Exception:
            label = failure_label(stage)
            try:
                self.warehouse.append_stats(self._with_clocks(stats, "failed", label, started))
            except Exception:
                pass
            raise
        finally:
            for df in [validated, *self._kept]:
                if df is not None:
                    df.unpersist()
        return attempt

    def _materialize(self, stats: DataFrame) -> DataFrame:
        """Compute a small per-window frame now (so a failure gets this step's label) and keep it."""
        kept = stats.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        self._kept.append(kept)
        return kept

    @staticmethod
    def _counts_only(df: DataFrame, known: str) -> DataFrame:
        """``df`` with its ``known`` count column and zeros for the other statistics."""
        others = [c for c in ("rows_read", "rows_written_staging", "rows_quarantined") if c != known]
        return df.select("job_run_id", F.col(known).cast("bigint").alias(known) if known in df.columns
                         else F.lit(0).cast("bigint").alias(known),
                         *[F.lit(0).cast("bigint").alias(c) for c in others],
                         F.array().cast("array<string>").alias("unexpected_columns"))

    @staticmethod
    def _empty(stats: DataFrame, column: str, specs: list[WindowSpec]) -> list[str]:
        """Run ids of this run's windows with no rows for a table (only needed for many windows)."""
        if len(specs) == 1:
            return []
        return [r["job_run_id"] for r in stats.where(F.col(column) == 0).select("job_run_id").collect()]

    def _replace(self, table: str, rows: DataFrame, specs: list[WindowSpec], empty: list[str], sort_by: str):
        if len(specs) == 1:
            self.warehouse.replace_partition(table, specs[0].job_run_id, rows, sort_by)
        else:
            self.warehouse.replace_partitions(table, rows, empty, sort_by)

    def stage_window(self, window_start: dt.datetime) -> dict:
        """Stage one window; returns its statistics as a dict (one row)."""
        return self.run([window_spec(window_start)]).collect()[0].asDict()


def results_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    """Statistics dicts of a run as a DataFrame with the run-result columns."""
    schema = "job_run_id string, window_start timestamp, window_end timestamp, rows_read bigint, " \
             "rows_written_staging bigint, rows_quarantined bigint, unexpected_columns array<string>, " \
             "status string, error_message string"
    rows = [tuple(r[c] for c in RUN_RESULT_COLUMNS) for r in results]
    return spark.createDataFrame(rows, schema)


def specs_from_frame(windows_df: DataFrame) -> list[WindowSpec]:
    """Window specs from a DataFrame of aligned ``window_start`` values (run ids only)."""
    micros = windows_df.select(F.unix_micros("window_start").alias("us")).distinct().collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return [window_spec(epoch + dt.timedelta(microseconds=r["us"])) for r in micros]
