"""Reading the statistics log, quarantine history and orchestrator requests.

The statistics log is append-only: one row per staging attempt, and the row
with the latest ``created_at`` is a window's current state (latest wins,
whatever its status).  "Latest per key" is an aggregation of ``max`` over a
struct that leads with the ordering columns, which combines partially on the
map side instead of sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import windows
from sluice.sources.schemas import QUARANTINE_TABLE, RUN_STATS_COLUMNS

QUARANTINE_RETENTION_DAYS = 14


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The row with the greatest ``order`` tuple per ``keys``, all columns kept.

    Remaining columns follow in the struct, so the pick is deterministic
    even when the ordering columns tie.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *rest)
    best = df.groupBy(*keys).agg(F.max(packed).alias("_b"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_b.{c}").alias(c) for c in df.columns])


def latest_run_stats(run_log: DataFrame) -> DataFrame:
    """Current state of each window: its latest statistics row.

    Ties on ``created_at`` go to the later ``run_completed_at``, then to
    'failed' over 'success'.
    """
    failed_first = (F.col("status") == "failed").cast("int")
    return latest_per_key(run_log.dropDuplicates(), ["job_run_id"],
                          ["created_at", "run_completed_at", failed_first]).select(*RUN_STATS_COLUMNS)


def run_history_summary(run_log: DataFrame) -> DataFrame:
    """Attempts, failures, first start, last write and current status per window."""
    distinct = run_log.dropDuplicates()
    history = distinct.groupBy("job_run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.min("run_started_at").alias("first_started_at"),
        F.max("created_at").alias("last_created_at"))
    current = latest_run_stats(distinct).select("job_run_id", F.col("status").alias("current_status"))
    return history.join(current, "job_run_id").select(
        "job_run_id", F.col("attempts").cast("bigint"), F.col("failures").cast("bigint"),
        "first_started_at", "last_created_at", "current_status")


def failure_label_daily(run_log: DataFrame) -> DataFrame:
    """Failed attempts and distinct windows per UTC day and stage label."""
    failed = run_log.dropDuplicates().where(F.col("status") == "failed")
    return failed.groupBy(F.to_date("window_start").alias("day"), F.col("error_message").alias("label")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("job_run_id").alias("windows"))


def approx_latency_percentiles(run_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: exact attempts and approximate p50/p90/p99 latency."""
    q = F.percentile_approx("latency_seconds", [0.5, 0.9, 0.99], accuracy)
    agg = run_log.dropDuplicates().groupBy(F.to_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), q.alias("q"))
    return agg.select("day", F.col("attempts").cast("bigint"),
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def window_row_counts(raw: DataFrame) -> DataFrame:
    """Stored rows per window of ``loaded_at``."""
    return raw.groupBy(windows.window_run_id("loaded_at").alias("job_run_id")).agg(
        F.count(F.lit(1)).alias("current_rows"))


def stale_windows(run_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Windows that need restaging: never run, latest failed, or counts moved since.

    ``stale`` also covers logged windows that no longer hold raw rows.
    """
    latest = latest_run_stats(run_log).select(
        "job_run_id", F.col("rows_read").alias("logged_rows"), F.col("status").alias("latest_status"),
        "window_start")
    current = window_row_counts(raw)
    both = current.join(latest, "job_run_id", "full_outer")
    cur = F.coalesce(F.col("current_rows"), F.lit(0)).cast("bigint")
    state = (F.when(F.col("latest_status").isNull(), F.lit("never_run"))
             .when(F.col("latest_status") == "failed", F.lit("failed"))
             .when((F.col("latest_status") == "success") & (F.col("logged_rows") != cur), F.lit("stale")))
    return both.select("job_run_id", cur.alias("current_rows"), F.col("logged_rows").cast("bigint"),
                       state.alias("state")).where(F.col("state").isNotNull())


def publish_decisions(run_log: DataFrame, audit: DataFrame) -> DataFrame:
    """Per window in the log or with raw rows: latest status, audit result, published."""
    latest = latest_run_stats(run_log).select("job_run_id", F.col("status").alias("latest_status"))
    audited = audit.select("job_run_id", F.col("passed").alias("audit_passed"))
    both = latest.join(audited, "job_run_id", "full_outer")
    passed = F.coalesce(F.col("audit_passed"), F.lit(False))
    published = F.coalesce((F.col("latest_status") == "success") & passed, F.lit(False))
    return both.select("job_run_id", "latest_status", passed.alias("audit_passed"), published.alias("published"))


# ------------------------------------------------------------- quarantine

def latest_quarantine_rows(quarantine: DataFrame) -> DataFrame:
    """The latest row per (job_run_id, hashed_json), as a replacing store keeps it."""
    cols = [f.name for f in QUARANTINE_TABLE.fields]
    return latest_per_key(quarantine.select(*cols), ["job_run_id", "hashed_json"], ["quarantined_at"])


# ``loc`` is read as text, since it is one name in some records and a list of parts in others.
STORED_ERRORS = "array<struct<type:string,loc:string,msg:string>>"


def quarantine_error_fields(latest_rows: DataFrame) -> DataFrame:
    """Stored quarantine errors by type and location (loc parts joined by '.')."""
    errs = latest_rows.select(
        "job_run_id", "hashed_json",
        F.explode(F.from_json("validation_errors", STORED_ERRORS)).alias("e"))
    parts = F.from_json("e.loc", "array<string>")
    loc = F.when(F.startswith("e.loc", F.lit("[")), F.array_join(parts, ".")).otherwise(F.col("e.loc"))
    pairs = errs.select(
        "job_run_id", "hashed_json", F.col("e.type").alias("error_type"),
        F.coalesce(loc, F.lit("")).alias("loc")).dropDuplicates()
    return pairs.groupBy("error_type", "loc").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("job_run_id").alias("windows"))


def quarantine_expiry(quarantine: DataFrame, as_of, retention_days: int = QUARANTINE_RETENTION_DAYS) -> DataFrame:
    """Per quarantine partition: last write, expiry instant and whether it has expired."""
    last = quarantine.groupBy("job_run_id").agg(F.max("quarantined_at").alias("last_quarantined_at"))
    expires = F.col("last_quarantined_at") + F.expr(f"INTERVAL {retention_days} DAYS")
    return last.select("job_run_id", "last_quarantined_at", expires.alias("expires_at"),
                       (F.lit(as_of) >= expires).alias("expired"))


# ------------------------------------------------------------- requests

def _request_checks(requests: DataFrame) -> DataFrame:
    start, end = F.col("window_start"), F.col("window_end")
    reason = (F.when(end.isNull(), F.lit("missing_end"))
              .when(end <= start, F.lit("empty_range"))
              .when(~(windows.on_grid(start) & windows.on_grid(end)), F.lit("off_grid")))
    return requests.withColumn("reason", reason)


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests with a missing end, an empty range or bounds off the 10-minute grid."""
    return _request_checks(requests).where(F.col("reason").isNotNull()).select(
        "request_id", windows.run_id("window_start").alias("job_run_id"), "reason")


def request_ranges(requests: DataFrame) -> DataFrame:
    """Each distinct range of windows that valid requests name, with the number of requests for it."""
    return _request_checks(requests).where(F.col("reason").isNull()).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("requests"))


def request_windows(requests: DataFrame) -> DataFrame:
    """Distinct aligned windows that valid requests cover, with demand per window."""
    valid = _request_checks(requests).where(F.col("reason").isNull())
    starts = F.sequence(F.col("window_start"), F.col("window_end") - F.expr("INTERVAL 10 MINUTES"),
                        F.expr("INTERVAL 10 MINUTES"))
    covered = valid.select(F.explode(starts).alias("window_start"), "requested_at")
    agg = covered.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("request_count"), F.max("requested_at").alias("last_requested_at"))
    return agg.select(windows.run_id("window_start").alias("job_run_id"), "window_start",
                      windows.window_end("window_start").alias("window_end"),
                      F.col("request_count").cast("bigint"), "last_requested_at")


def staging_freshness(run_log: DataFrame) -> DataFrame:
    """How soon after each window closed a staging attempt first succeeded.

    One row per window with at least one successful attempt: the window's
    end, the completion of its first and latest successful attempts, the
    delay from window end to the first success in seconds, and how many
    attempts were created before that first success.  A row stored twice
    counts once.
    """
    runs = run_log.dropDuplicates()
    ok = F.col("status") == "success"
    first_ok = runs.where(ok).groupBy("job_run_id").agg(
        F.min(F.struct("created_at", "run_completed_at")).alias("_first"),
        F.max("run_completed_at").alias("latest_success_at"),
        F.max("window_end").alias("window_end"))
    joined = runs.select("job_run_id", F.col("created_at").alias("_created")).join(first_ok, "job_run_id")
    agg = joined.groupBy("job_run_id", "window_end", "_first", "latest_success_at").agg(
        F.count_if(F.col("_created") < F.col("_first.created_at")).alias("attempts_before_success"))
    first_at = F.col("_first.run_completed_at")
    delay = (F.unix_micros(first_at) - F.unix_micros("window_end")) / F.lit(1_000_000.0)
    return agg.select("job_run_id", "window_end", first_at.alias("first_success_at"), "latest_success_at",
                      delay.alias("seconds_to_first_success"),
                      F.col("attempts_before_success").cast("bigint"))


def redrive_candidates(latest_rows: DataFrame, validated_under_new: DataFrame) -> DataFrame:
    """Per quarantine window: envelopes that a corrected contract would now accept.

    ``latest_rows`` are the latest quarantine rows per (window, hash);
    ``validated_under_new`` is the same rows validated under the new contract.
    """
    return validated_under_new.groupBy("job_run_id").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if(F.col("ok")).alias("would_stage"),
        F.count_if(~F.col("ok")).alias("still_rejected"))
