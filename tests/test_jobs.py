"""Write jobs end to end: redrive, defect landing, chunked appends, registered job queries."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import hashlib
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.operators import defects as D
from sluice.plans import land, lifecycle
from sluice.queries import jobs, reports
from sluice.sources import tables
from sluice.sources.schemas import QUARANTINE_TABLE
from sluice.sources.warehouse import Warehouse

import python_oracle as ref

UTC = dt.timezone.utc


def test_redrive_under_relaxed_contract(spark, scratch, sf001):
    t0 = dt.datetime(2026, 3, 5, 10, 0, tzinfo=UTC)
    # Quarantined payloads made up for the test.
    payloads = [
        ('{"id": 1, "event_type": "a", "event_ts": "t", "message": null}', "w202603051000"),
        ('{"id": 2, "event_type": "a", "event_ts": "t", "message": "m", "user_id": 5}', "w202603051000"),
        ('{"id": 3, "event_type": "a", "message": "m"}', "w202603051000"),
        ('{"id": "4", "event_type": "a", "event_ts": "t", "message": "m"}', "w202603051010"),
        ('{"id": 5, "event_type": "a", "event_ts": "t", "message": "m", "user_id": "x"}', "w202603051010"),
    ]
    rows = []
    for i, (data, run_id) in enumerate(payloads):
        h = hashlib.sha256(data.encode()).hexdigest()
        rows.append(("b" * 32, data, h, t0, run_id, "[]", 1, t0 + dt.timedelta(hours=1)))
        rows.append(("b" * 32, data, h, t0, run_id, "[]", 1, t0))
    wh = Warehouse(spark, scratch)
    wh.import_table("quarantine", spark.createDataFrame(rows, QUARANTINE_TABLE))
    contract = lifecycle.contract(tables.event_contracts(spark, sf001), "events_v2")
    outcome = {r["hashed_json"]: (r["outcome"], r["error_count"]) for r in lifecycle.redrive(spark, wh, contract).collect()}
    assert len(outcome) == len(payloads)
    for data, _ in payloads:
        ok, errors, _ = ref.validate(data, ref.EVENTS_V2)
        assert outcome[hashlib.sha256(data.encode()).hexdigest()] == ("staged" if ok else "quarantined", len(errors))
    staged = wh.read("staging").collect()
    assert sorted(r["id"] for r in staged) == [1, 2]
    assert {r["job_run_id"] for r in staged} == {"w202603051000"}
    left = wh.read("quarantine").collect()
    assert sorted(str(json.loads(r["data"])["id"]) for r in left) == ["3", "4", "5"]
    assert all(r["error_count"] >= 1 for r in left)


def test_redrive_after_promotion_only_adds_to_production(spark, scratch, sf001):
    t0, window = dt.datetime(2026, 3, 5, 10, 0, tzinfo=UTC), "w202603051000"
    # A promoted window of three rows and one quarantined payload, made up for the test.
    wh = Warehouse(spark, scratch)
    wh.ensure_tables(("staging", "production", "quarantine"))
    good = [(i, "a", "t", "m", f"h{i}", "b" * 32, t0, window, t0) for i in (1, 2, 3)]
    fields = ["id", "event_type", "event_ts", "message", "hashed_json", "batch_id", "source_loaded_at", "job_run_id", "processed_at"]
    published = spark.createDataFrame(good, fields)
    schema = wh.read("production").schema
    published = published.select(*(F.col(f.name).cast(f.dataType) for f in schema))
    wh.import_table("production", published)
    data = '{"id": 4, "event_type": "a", "event_ts": "t", "message": null}'
    bad = spark.createDataFrame([("b" * 32, data, "h4", t0, window, "[]", 1, t0)], QUARANTINE_TABLE)
    wh.import_table("quarantine", bad)
    contract = lifecycle.contract(tables.event_contracts(spark, sf001), "events_v2")
    log = spark.createDataFrame([(window, "success", t0)], "job_run_id string, status string, created_at timestamp")
    ids = lambda table: sorted(r["id"] for r in wh.read(table).collect())
    lifecycle.redrive(spark, wh, contract)
    wh.import_table("quarantine", bad)  # as if the run had broken off before it cleared the quarantine
    lifecycle.redrive(spark, wh, contract)
    assert ids("staging") == [1, 2, 3, 4]
    run_log = tables.read_table(spark, sf001, "run_log").limit(0).unionByName(log, allowMissingColumns=True)
    assert lifecycle.promote(spark, wh, run_log, max_message_null_ratio=1.0) == [window]
    assert ids("production") == [1, 2, 3, 4] and ids("staging") == []


def test_land_with_defects_counts(spark, scratch, sf001):
    wh = Warehouse(spark, scratch)
    outbox = tables.outbox(spark, sf001)
    n = outbox.dropDuplicates(["outbox_id"]).count()
    counts = {"null_message": 50, "duplicate_id": 10, "extra_user_id": 37, "missing_event_ts": 23,
              "rename_event_type": "ALL"}
    rows = land.land_outbox(spark, wh, outbox, "c" * 32, dt.datetime(2026, 4, 1, tzinfo=UTC),
                            defect_counts=counts).envelopes.collect()
    parsed = [json.loads(r["data"]) for r in rows]
    assert len(parsed) == n
    assert sum(1 for p in parsed if "message" in p and p["message"] is None) >= 50
    assert sum(1 for p in parsed if "user_id" in p) == 37
    assert sum(1 for p in parsed if "event_ts" not in p) == 23
    assert sum(1 for p in parsed if "type" in p) == n
    ids = collections.Counter(p["id"] for p in parsed)
    assert ids[1] == 11 and len(ids) == n - 10
    assert all(hashlib.sha256(r["data"].encode()).hexdigest() == r["hashed_json"] for r in rows)
    ledger = wh.ledger_state().collect()
    assert ledger[0]["status"] == "committed" and ledger[0]["last_id"] == n


def test_append_writes_bounded_chunks(spark, scratch, sf001):
    wh = Warehouse(spark, scratch)
    raw = tables.raw_events(spark, sf001).limit(200)
    with pytest.raises(ValueError):
        land.append_envelopes(wh, raw, 0)
    assert not wh.exists(wh.path("raw_events"))
    assert land.append_envelopes(wh, raw, 7) == 200
    assert land.append_envelopes(wh, raw, 7) == 200
    files = glob.glob(f"{scratch}/raw_events/**/*.parquet", recursive=True)
    assert files and max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 7
    assert wh.read("raw_events").count() == 400


def test_append_raw_query_counts(spark, sf001):
    row = __import__("sluice.queries.landing", fromlist=["append_raw"]).append_raw(spark, sf001).collect()[0]
    outbox_records = tables.outbox(spark, sf001).dropDuplicates(["outbox_id"]).count()
    assert row["rows_appended"] == outbox_records
    assert row["rows_in_table"] == tables.raw_events(spark, sf001).count() + outbox_records


def test_stage_window_query_matches_run_stats(spark, sf001):
    got = jobs.stage_window(spark, sf001).collect()[0]
    want = reports.run_stats(spark, sf001).where(F.col("job_run_id") == "w202603170200").collect()[0]
    for c in ("job_run_id", "rows_read", "rows_written_staging", "rows_quarantined", "unexpected_columns", "status"):
        assert got[c] == want[c]
    assert got["error_message"] is None


def test_backfill_covers_requested_windows(spark, sf001):
    got = {r["job_run_id"]: r for r in jobs.backfill_requests(spark, sf001).collect()}
    requested = {r["job_run_id"] for r in reports.request_windows(spark, sf001).collect()}
    assert set(got) == requested
    stats = {r["job_run_id"]: r for r in reports.run_stats(spark, sf001).collect()}
    for run_id, r in got.items():
        s = stats.get(run_id)
        assert r["rows_read"] == (s["rows_read"] if s else 0)
        assert r["rows_quarantined"] == (s["rows_quarantined"] if s else 0)
        assert r["status"] == "success"


def test_restage_heals_stale_windows(spark, sf001):
    got = {r["job_run_id"]: r for r in jobs.restage_late_windows(spark, sf001).collect()}
    stale = {r["job_run_id"]: r for r in reports.stale_windows(spark, sf001).collect()}
    assert set(got) == set(stale)
    for run_id, r in got.items():
        assert r["status"] == "success" and r["rows_read"] == stale[run_id]["current_rows"]


def test_promote_and_drop_partition_staging(spark, sf001):
    published = {r["job_run_id"] for r in reports.publish_window(spark, sf001).where("published").collect()}
    staged = reports.flatten_staging(spark, sf001)
    prod = jobs.promote_window(spark, sf001)
    assert {r["job_run_id"] for r in prod.select("job_run_id").distinct().collect()} <= published
    want_prod = staged.where(F.col("job_run_id").isin(list(published)))
    assert sorted(map(tuple, prod.collect())) == sorted(map(tuple, want_prod.collect()))
    rest = jobs.drop_staged(spark, sf001)
    want_rest = staged.where(~F.col("job_run_id").isin(list(published)))
    assert sorted(map(tuple, rest.collect())) == sorted(map(tuple, want_rest.collect()))


def test_exact_count_sample_default_query(spark, sf001):
    from sluice.queries import landing as Q
    rows = Q.exact_count_sample(spark, sf001).collect()
    assert len(rows) == min(100, tables.outbox(spark, sf001).count())
    assert D.resolve_count("ALL", 5) == 5 and D.resolve_count(-2, 5) == 0
