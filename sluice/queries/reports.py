"""Read-only reports over a folder of tables.

Each function takes a session and the folder that holds the tables
(``raw_events.parquet``, ``run_log.parquet``, ...) and returns a lazy
DataFrame.  Defaults for parameters are the ones the operators document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import windows
from sluice.operators import components as C
from sluice.operators import monitoring as M
from sluice.operators import reports as R
from sluice.operators import runlog as RL
from sluice.operators import staging as S
from sluice.operators import validation as V
from sluice.session import checkpoint_dir, use_utc
from sluice.sources import tables

UTC = dt.timezone.utc
DEFAULT_WINDOW_START = dt.datetime(2026, 3, 17, 2, 0, tzinfo=UTC)
DEFAULT_AS_OF = dt.datetime(2026, 4, 10, 0, 0, tzinfo=UTC)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.raw_events(spark, tables_dir)


def _validated(spark: SparkSession, tables_dir: str, contract: V.Contract = V.EVENTS_V1) -> DataFrame:
    """Every stored row validated; a scan in fewer splits than cores is spread first."""
    return S.validated_envelopes(tables.spread(_raw(spark, tables_dir)), contract)


def _distinct_payloads(spark: SparkSession, tables_dir: str, contract: V.Contract = V.EVENTS_V1) -> DataFrame:
    """Each distinct payload once, validated: repeats are dropped before parsing."""
    return V.validate(_raw(spark, tables_dir).select("data").distinct(), contract)


def staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.flatten_staging(_validated(spark, tables_dir))


# ------------------------------------------------------------- parsing, contract

def json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct payload: is it exactly one JSON value, and is it an object."""
    return _distinct_payloads(spark, tables_dir).select("data", "parse_ok", "is_object")


def _errors_without_msg(col: str = "errors"):
    return F.transform(col, lambda e: F.struct(e["type"].alias("type"), e["loc"].alias("loc")))


def contract_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct payload: the strict four-field contract's verdict and errors."""
    return _distinct_payloads(spark, tables_dir).select(
        "data", "ok", "error_count", _errors_without_msg().alias("errors"))


def contract_validate_by_table(spark: SparkSession, tables_dir: str, contract_id: str = "events_v1") -> DataFrame:
    """As ``contract_validate``, with the contract read from ``event_contracts``."""
    contract = V.contract_from_table(tables.event_contracts(spark, tables_dir), contract_id)
    return _distinct_payloads(spark, tables_dir, contract).select(
        "data", "ok", "error_count", _errors_without_msg().alias("errors"))


def contract_outcome_diff(spark: SparkSession, tables_dir: str, contract_a: str = "events_v1",
                          contract_b: str = "events_v2") -> DataFrame:
    """Payloads whose outcome changes between two contract versions."""
    contracts = tables.event_contracts(spark, tables_dir)
    a = V.contract_from_table(contracts, contract_a)
    b = V.contract_from_table(contracts, contract_b)
    distinct = _raw(spark, tables_dir).select("data").distinct()
    under_a = V.validate(distinct, a).select(
        "data", F.col("ok").alias("ok_a"), V.error_types().alias("error_types_a"))
    under_b = V.validate(under_a, b)
    return under_b.where(F.col("ok_a") != F.col("ok")).select(
        "data", "ok_a", F.col("ok").alias("ok_b"), "error_types_a", V.error_types().alias("error_types_b"))


def validation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct rejected payload: its errors as JSON text, and their count."""
    return _distinct_payloads(spark, tables_dir).where(~F.col("ok")).select(
        "data", V.errors_json("errors").alias("validation_errors"), "error_count")


def extra_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct accepted payload: its sorted member names outside the contract."""
    return _distinct_payloads(spark, tables_dir).where(F.col("ok")).select("data", "extra_keys")


def content_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct payload: SHA-256 of its UTF-8 bytes."""
    return R.content_hashes(_raw(spark, tables_dir))


def route_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its window and side."""
    return S.route_rows(_validated(spark, tables_dir))


def flatten_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted stored rows as typed staging rows."""
    return staged_rows(spark, tables_dir)


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected stored rows, verbatim, with window and errors."""
    return S.quarantine_rows(_validated(spark, tables_dir))


def quarantine_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rejected row per window and stored hash."""
    return S.quarantine_dedup(S.quarantine_rows(_validated(spark, tables_dir)))


def unexpected_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: sorted distinct extra keys of accepted rows."""
    return S.unexpected_columns(_validated(spark, tables_dir))


def run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window statistics over every non-empty window of raw_events."""
    return S.run_stats(_validated(spark, tables_dir))


def window_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run id of each orchestrator request's window start."""
    use_utc(spark)
    return tables.run_requests(spark, tables_dir).select(
        "request_id", windows.run_id("window_start").alias("job_run_id"))


def window_scan(spark: SparkSession, tables_dir: str, start: dt.datetime = DEFAULT_WINDOW_START,
                end: dt.datetime | None = None) -> DataFrame:
    """Raw rows of one half-open load-time range."""
    end = end or start + windows.WINDOW
    if not start < end:
        raise ValueError("window_scan needs start < end")
    return R.window_scan(_raw(spark, tables_dir), windows.utc_instant(start), windows.utc_instant(end))


def parse_event_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct staged event_ts: the UTC instant, or null when not strict ISO."""
    return R.event_ts_parsed(staged_rows(spark, tables_dir))


# ------------------------------------------------------------- landed data

def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed batch: stored rows (repeats included) and earliest load time, in load order."""
    return R.batch_summary(_raw(spark, tables_dir))


def raw_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw rows in (loaded_at, batch_id, hashed_json, data) order, for inspection."""
    return R.raw_preview(_raw(spark, tables_dir), n)


def verify_content_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose stored hash is not the SHA-256 of their payload, with copy counts."""
    return R.verify_content_hash(_raw(spark, tables_dir))


def retry_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that occur more than once, the traces of retried insert chunks."""
    return R.retry_duplicate_rows(_raw(spark, tables_dir))


def cross_batch_payload_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hashes landed under two or more batches: re-landed data and shared junk."""
    return R.cross_batch_payload_repeats(_raw(spark, tables_dir))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger runs against landed rows per batch, exposing partial failures and retried chunks."""
    use_utc(spark)
    return R.ledger_reconciliation(tables.load_ledger(spark, tables_dir), _raw(spark, tables_dir))


def heaviest_windows(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` windows with the most stored rows and their share of all rows."""
    return R.heaviest_windows(_raw(spark, tables_dir), k)


def late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed loads whose commit came at or after their window closed."""
    use_utc(spark)
    return R.late_loads(tables.load_ledger(spark, tables_dir))


def id_reuse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of load runs whose reserved id ranges overlap (a failed load's ids handed out again)."""
    use_utc(spark)
    return R.id_reuse_report(tables.load_ledger(spark, tables_dir))


def relanded_batch_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches connected through shared payload hashes, grouped into components."""
    return C.relanded_batch_groups(_raw(spark, tables_dir))


def error_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation errors of rejected stored rows, counted by window, error type and field."""
    return R.error_type_summary(_validated(spark, tables_dir).where(~F.col("ok")))


def unexpected_key_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each extra key appears in accepted rows, in how many windows, and since when."""
    return R.unexpected_key_frequency(_validated(spark, tables_dir))


def contract_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the share of accepted rows carrying each extra key, to time a contract change."""
    return R.contract_drift_by_day(_validated(spark, tables_dir))


def defect_profile_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: parse errors, non-objects and the known defect kinds, repeats counted."""
    return R.defect_profile_by_batch(_validated(spark, tables_dir))


def daily_quality_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of window start, plus a grand total with a null day."""
    stats = S.run_stats(_validated(spark, tables_dir))
    agg = stats.rollup(F.to_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("rows_read").alias("rows_read"),
        F.sum("rows_written_staging").alias("rows_written_staging"),
        F.sum("rows_quarantined").alias("rows_quarantined"))
    return agg.select("day", F.col("windows").cast("bigint"), F.col("rows_read").cast("bigint"),
                      F.col("rows_written_staging").cast("bigint"), F.col("rows_quarantined").cast("bigint"),
                      (F.col("rows_quarantined") / F.col("rows_read")).alias("quarantine_share"))


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids staged more than once in a window, with their number of distinct payloads."""
    return R.duplicate_id_report(staged_rows(spark, tables_dir))


def event_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of load: how far event time trails load time in staged rows."""
    return R.event_lag_profile(staged_rows(spark, tables_dir))


def dedup_downstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows without retry copies and with one row per id (the latest load wins)."""
    return R.dedup_downstream(staged_rows(spark, tables_dir))


def audit_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset audit of each window's staged rows: count, distinct-id ratio, null ratio, pass flag."""
    return R.audit_window(_validated(spark, tables_dir))


def approx_distinct_ids_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows and a sketch estimate of distinct ids per window."""
    return R.approx_distinct_ids_per_window(staged_rows(spark, tables_dir))


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th-percentile message length per event type in staged rows."""
    return R.approx_message_length_quantiles(staged_rows(spark, tables_dir))


# ------------------------------------------------------------- run log, requests

def _run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.run_log(spark, tables_dir)


def latest_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each window: its latest statistics row, whatever its status."""
    return RL.latest_run_stats(_run_log(spark, tables_dir))


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: attempts, failures, first start, last write and current status."""
    return RL.run_history_summary(_run_log(spark, tables_dir))


def failure_label_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed staging attempts per UTC day and stage label, with distinct windows."""
    return RL.failure_label_daily(_run_log(spark, tables_dir))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: attempts and approximate p50, p90 and p99 of run latency."""
    return RL.approx_latency_percentiles(_run_log(spark, tables_dir))


def stale_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that need restaging: never run, latest attempt failed, or rows changed since."""
    return RL.stale_windows(_run_log(spark, tables_dir), _raw(spark, tables_dir))


def publish_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which windows may be published: latest run succeeded and audit passed."""
    audit = R.audit_window(_validated(spark, tables_dir))
    return RL.publish_decisions(_run_log(spark, tables_dir), audit)


def latest_quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored quarantine row per window and payload hash."""
    use_utc(spark)
    return RL.latest_quarantine_rows(tables.quarantine_events(spark, tables_dir))


def quarantine_error_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored quarantine errors of the latest rows, by type and location."""
    use_utc(spark)
    return RL.quarantine_error_fields(RL.latest_quarantine_rows(tables.quarantine_events(spark, tables_dir)))


def staging_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from each window's end to its first successful staging."""
    return RL.staging_freshness(_run_log(spark, tables_dir))


def payload_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payload volume and size extremes of the landed rows."""
    return R.payload_size_profile(_raw(spark, tables_dir))


def error_type_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and error type: rejected rows and their share of the day's stored rows."""
    return R.error_type_trend(_validated(spark, tables_dir))


def batch_window_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose rows fall into more than one window."""
    return R.batch_window_spread(_raw(spark, tables_dir))


def late_rows_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: stored rows from loads committed after the window closed."""
    use_utc(spark)
    return R.late_rows_by_window(_raw(spark, tables_dir), tables.load_ledger(spark, tables_dir))


def redrive_candidates(spark: SparkSession, tables_dir: str, contract_id: str = "events_v2") -> DataFrame:
    """Per quarantine window: latest envelopes that the corrected contract would accept."""
    use_utc(spark)
    latest = RL.latest_quarantine_rows(tables.quarantine_events(spark, tables_dir))
    contract = V.contract_from_table(tables.event_contracts(spark, tables_dir), contract_id)
    validated = V.validate(latest.select("job_run_id", "hashed_json", "data"), contract)
    return RL.redrive_candidates(latest, validated).select(
        "job_run_id", *[F.col(c).cast("bigint").alias(c) for c in ("envelopes", "would_stage", "still_rejected")])


def payload_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which members landed payloads carry, and with which JSON types."""
    return R.payload_type_profile(_validated(spark, tables_dir))


def missing_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that committed loads reserved and no readable landed payload carries."""
    return R.missing_event_ids(_validated(spark, tables_dir), tables.load_ledger(spark, tables_dir))


def request_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct aligned windows that valid orchestrator requests cover, with demand per window."""
    use_utc(spark)
    return RL.request_windows(tables.run_requests(spark, tables_dir))


def invalid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orchestrator requests with a missing end, an empty range or bounds off the grid."""
    use_utc(spark)
    return RL.invalid_requests(tables.run_requests(spark, tables_dir))


# ------------------------------------------------------------- landing and staging over time

def trace_load_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and batch, the last staging run that missed it and the first that read it."""
    return M.load_pickup(_raw(spark, tables_dir), tables.load_ledger(spark, tables_dir), tables.run_log(spark, tables_dir))


def loader_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of work of each loader host and the idle time before them."""
    use_utc(spark)
    return M.loader_sessions(tables.load_ledger(spark, tables_dir))


def unusual_window_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows beside the week before them, flagged if they hold far more or fewer rows."""
    return M.unusual_volumes(_raw(spark, tables_dir))


def defect_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defects that occur together in one payload more often than by chance."""
    checkpoint_dir(spark)
    return M.defect_combinations(_validated(spark, tables_dir))
