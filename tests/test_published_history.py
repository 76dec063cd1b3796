"""Repairs, contract roll-outs, recalls and the reports on landed members and ids, against plain-Python versions."""

from __future__ import annotations

import collections
import dataclasses
import datetime as dt
import json

import pytest

from sluice.operators import reports as R
from sluice.operators import staging as S
from sluice.operators import validation as V
from sluice.plans import lifecycle, stage
from sluice.queries import jobs, reports
from sluice.sources import tables
from sluice.sources.schemas import ENVELOPE, LOAD_LEDGER, STAGED_COLUMNS
from sluice.sources.warehouse import Warehouse

import python_oracle as ref

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 5, 10, 0, tzinfo=UTC)


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_type_profile(spark, data_root, folder):
    path = f"{data_root}/{folder}"

    def json_type(v) -> str:
        if isinstance(v, int) and not isinstance(v, bool):
            return "integer" if ref.INT64_MIN <= v <= ref.INT64_MAX else "number"
        return {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object", float: "number"}[type(v)]

    want, batches, objects = collections.Counter(), collections.defaultdict(set), 0
    for r in tables.raw_events(spark, path).collect():
        ok, is_object, value = ref.parse(r["data"])
        if ok and is_object:
            objects += 1
            for name, v in value.items():
                want[name, json_type(v)] += 1
                batches[name, json_type(v)].add(r["batch_id"])
    got = reports.payload_type_profile(spark, path).collect()
    assert {(r["member"], r["json_type"]): (r["rows"], r["batches"]) for r in got} == {
        k: (n, len(batches[k])) for k, n in want.items()}
    assert all(r["row_share"] == pytest.approx(r["rows"] / objects) for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_event_ids(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    landed = collections.defaultdict(set)
    for r in tables.raw_events(spark, path).collect():
        ok, is_object, value = ref.parse(r["data"])
        if ok and is_object and type(value.get("id")) is int:
            landed[r["batch_id"]].add(value["id"])
    want = set()
    for load in tables.load_ledger(spark, path).where("status = 'committed'").collect():
        start = None
        for i in range(load["first_id"], load["last_id"] + 2):
            missing = i <= load["last_id"] and i not in landed[load["batch_id"]]
            if missing and start is None:
                start = i
            if not missing and start is not None:
                want.add((load["load_id"], load["batch_id"], start, i - 1, i - start))
                start = None
    got = [tuple(r) for r in reports.missing_event_ids(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_missing_ids_are_found_across_blocks(spark):
    # One load of 200,000 ids of which three have landed; made up for the test.
    raw = spark.createDataFrame([("b", json.dumps({"id": i}), "h", T0) for i in (5, 70_000, 70_001)], ENVELOPE)
    ledger = spark.createDataFrame([(1, "b", 1, 200_000, 200_000, 1, T0, T0, 1, "committed", "x"),
                                    (2, "none", 1, 10, 10, 1, T0, T0, 1, "committed", "x"),
                                    (3, "b", 1, 10, 10, 1, T0, None, 1, "failed", "x")], LOAD_LEDGER)
    got = R.missing_event_ids(S.validated_envelopes(raw), ledger).drop("batch_id", "missing").collect()
    assert bag(got) == bag([(1, 1, 4), (1, 6, 69_999), (1, 70_002, 200_000), (2, 1, 10)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_quarantine(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    latest = reports.latest_quarantine_rows(spark, path).select("job_run_id", "hashed_json").collect()
    data = {(r["job_run_id"], r["hashed_json"], r["batch_id"], r["loaded_at"]): r["data"]
            for r in tables.quarantine_events(spark, path).collect()}
    got = jobs.repair_quarantine(spark, path).collect()
    assert bag((r["job_run_id"], r["hashed_json"]) for r in got) == bag(latest)
    for r in got:
        text, repairs = data[r["job_run_id"], r["hashed_json"], r["batch_id"], r["loaded_at"]], []
        ok, is_object, value = ref.parse(text)
        if ok and is_object:
            if "event_type" not in value and "type" in value:
                value["event_type"] = value.pop("type")
                repairs.append("event_type")
            if "event_ts" not in value:
                value["event_ts"] = r["loaded_at"].replace(tzinfo=UTC).isoformat()
                repairs.append("event_ts")
            if repairs:
                text = json.dumps(value)
        accepted, errors, _ = ref.validate(text)
        assert (r["repairs"], r["outcome"], r["error_count"]) == (
            ",".join(repairs), "staged" if accepted else "quarantined", len(errors))
        assert (r["id"], r["event_type"], r["event_ts"], r["message"]) == tuple(
            value[k] if accepted else None for k in ("id", "event_type", "event_ts", "message"))


def published_at_first(spark, path):
    """Accepted rows by window, and the windows whose rows pass the audit."""
    rows = collections.defaultdict(list)
    for r in reports.flatten_staging(spark, path).select(*STAGED_COLUMNS).collect():
        rows[r["job_run_id"]].append(tuple(r))
    passed = {r["job_run_id"] for r in reports.audit_window(spark, path).where("passed").collect()}
    return rows, passed


def test_recall_failed_loads(spark, odd):
    rows, passed = published_at_first(spark, odd)
    states = collections.defaultdict(set)
    for r in tables.load_ledger(spark, odd).collect():
        states[r["batch_id"]].add(r["status"])
    batch = STAGED_COLUMNS.index("batch_id")
    want = [r for w in passed for r in rows[w] if not states[r[batch]] or "committed" in states[r[batch]]]
    assert bag(jobs.recall_failed_loads(spark, odd).collect()) == bag(want)


def rolled_out(spark, path):
    """Published rows by window before a roll-out of the second contract, and after it."""
    rows, passed = published_at_first(spark, path)
    gained = collections.defaultdict(list)
    for r in reports.quarantine_dedup(spark, path).collect():
        if ref.validate(r["data"], ref.EVENTS_V2)[0]:
            v = json.loads(r["data"])
            gained[r["job_run_id"]].append((v["id"], v["event_type"], v["event_ts"], v["message"], r["hashed_json"],
                                            r["batch_id"], r["loaded_at"], r["job_run_id"]))
    assert gained
    after = {}
    for window in rows.keys() | gained.keys():
        both = rows[window] + gained[window]
        if len({r[0] for r in both}) >= 0.9 * len(both):
            after[window] = both
        elif window in passed:
            after[window] = rows[window]
    return {w: rows[w] for w in passed}, after


def test_roll_out_contract(spark, odd):
    _, after = rolled_out(spark, odd)
    assert bag(jobs.roll_out_contract(spark, odd).collect()) == bag(sum(after.values(), []))


def test_rollback_publication(spark, odd):
    before, after = rolled_out(spark, odd)
    first = stage.window_spec(jobs.ROLLBACK_SINCE).job_run_id
    assert any(w >= first and w not in before for w in after) and any(w < first and before.get(w) != after[w] for w in after)
    want = [r for w in before.keys() | after.keys() for r in (before if w >= first else after).get(w, [])]
    assert bag(jobs.rollback_publication(spark, odd).collect()) == bag(want)


def test_rollbacks_can_be_repeated_and_rolled_out_again(spark, tmp_path):
    # Made-up windows: one gains a row, one has only rows that the first contract rejects, one is older than the rollback.
    starts = [T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)]
    event = lambda i, message: json.dumps({"id": i, "event_type": "a", "event_ts": "t", "message": message})
    payloads = [(event(1, "m"), starts[0]), (event(2, None), starts[0]), (event(3, "m"), starts[1]), (event(4, None), starts[1]),
                (event(5, None), starts[2])]
    raw = spark.createDataFrame([("b", d, f"h{i}", t) for i, (d, t) in enumerate(payloads)], ENVELOPE)
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    stage.StagingJob(spark, raw, wh).run([stage.window_spec(t) for t in starts])
    lifecycle.promote(spark, wh, wh.read("run_stats"))
    ids = lambda table, column="hashed_json": sorted(r[column] for r in wh.read(table).collect())
    contract = V.Contract("second", tuple(dataclasses.replace(f, nullable=f.name == "message") for f in V.EVENTS_V1.fields))
    assert ids("production", "id") == [1, 3]
    for _ in range(2):
        lifecycle.roll_out_contract(spark, wh, contract, release="second")
        assert ids("production", "id") == [1, 2, 3, 4, 5] and ids("quarantine") == []
        for _ in range(2):
            lifecycle.roll_back(spark, wh, raw, "second", starts[1])
            assert ids("production", "id") == [1, 2, 3] and ids("quarantine") == ["h3", "h4"] and ids("staging") == []
    # A window that is published anew shows its new rows, not a release.
    wh.replace_partitions("production", wh.read("production").where("id = 1").checkpoint(), [], "id")
    assert ids("production", "id") == [1, 3]


def test_registered_tables_show_what_the_jobs_left(spark, odd):
    rows, passed = published_at_first(spark, odd)
    again = stage.window_spec(reports.DEFAULT_WINDOW_START).job_run_id
    stats = {r["job_run_id"]: r for r in reports.run_stats(spark, odd).collect()}
    want = {("raw.raw_events", w): r["rows_read"] for w, r in stats.items()}
    want |= {("statistics.stg_events", w): 1 for w in stats}
    want["statistics.stg_events", again] = 1 + (again in stats)
    want |= {("quarantine.raw_events", w): r["rows_quarantined"] for w, r in stats.items() if r["rows_quarantined"]}
    want |= {("production", w): len(rows[w]) for w in passed}
    want |= {("raw.stg_events", w): len(r) for w, r in rows.items() if r and (w not in passed or w == again)}
    got = jobs.register_tables(spark, odd).collect()
    assert bag(got) == bag((*k, n) for k, n in want.items())
