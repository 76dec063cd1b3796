"""Reports without reference SQL, checked against plain-Python versions over collected rows."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import re

import pytest

from sluice.queries import reports
from sluice.sources import tables

import python_oracle as ref

UTC = dt.timezone.utc
FOLDERS = ["sf0.01", "odd"]


def window_id(ts: dt.datetime) -> str:
    ts = ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    start = epoch + ((ts - epoch) // dt.timedelta(minutes=10)) * dt.timedelta(minutes=10)
    return "w" + start.strftime("%Y%m%d%H%M")


@pytest.fixture(scope="module")
def landed(spark, data_root):
    out = {}
    for folder in FOLDERS:
        rows = tables.raw_events(spark, f"{data_root}/{folder}").collect()
        verdicts = {}
        for r in rows:
            if r["data"] not in verdicts:
                verdicts[r["data"]] = ref.validate(r["data"])
        out[folder] = (rows, verdicts)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_stats(spark, data_root, landed, folder):
    rows, verdicts = landed[folder]
    read = collections.Counter()
    staged = collections.Counter()
    bad_hashes = collections.defaultdict(set)
    extra = collections.defaultdict(set)
    for r in rows:
        w = window_id(r["loaded_at"])
        ok, _, keys = verdicts[r["data"]]
        read[w] += 1
        if ok:
            staged[w] += 1
            extra[w].update(keys)
        else:
            bad_hashes[w].add(r["hashed_json"])
    want = {w: (read[w], staged[w], len(bad_hashes[w]), sorted(extra[w])) for w in read}
    got = {r["job_run_id"]: (r["rows_read"], r["rows_written_staging"], r["rows_quarantined"],
                             list(r["unexpected_columns"]))
           for r in reports.run_stats(spark, f"{data_root}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_dedup_keeps_smallest_row(spark, data_root, landed, folder):
    rows, verdicts = landed[folder]
    best = {}
    for r in rows:
        if verdicts[r["data"]][0]:
            continue
        key = (window_id(r["loaded_at"]), r["hashed_json"])
        cand = (r["loaded_at"], r["batch_id"], r["data"])
        if key not in best or cand < best[key]:
            best[key] = cand
    got = {(r["job_run_id"], r["hashed_json"]): (r["loaded_at"], r["batch_id"], r["data"])
           for r in reports.quarantine_dedup(spark, f"{data_root}/{folder}").collect()}
    assert got == best


@pytest.mark.parametrize("folder", FOLDERS)
def test_defect_profile_by_batch(spark, data_root, landed, folder):
    rows, _ = landed[folder]
    prof = collections.defaultdict(lambda: collections.Counter())
    ids = collections.defaultdict(lambda: collections.defaultdict(set))
    parsed_rows = []
    for r in rows:
        b = r["batch_id"]
        p = prof[b]
        p["rows"] += 1
        ok, is_obj, value = ref.parse(r["data"])
        if not ok:
            p["parse_errors"] += 1
            continue
        if not is_obj:
            p["not_objects"] += 1
            continue
        p["null_message"] += "message" in value and value["message"] is None
        p["missing_event_ts"] += "event_ts" not in value
        p["renamed_event_type"] += "type" in value and "event_type" not in value
        p["extra_user_id"] += "user_id" in value
        v = value.get("id")
        if isinstance(v, int) and not isinstance(v, bool) and ref.INT64_MIN <= v <= ref.INT64_MAX:
            ids[b][v].add(r["data"])
            parsed_rows.append((b, v))
    for b, v in parsed_rows:
        if len(ids[b][v]) >= 2:
            prof[b]["repeated_ids"] += 1
    cols = ["rows", "parse_errors", "not_objects", "null_message", "missing_event_ts", "renamed_event_type",
            "extra_user_id", "repeated_ids"]
    want = {b: tuple(p[c] for c in cols) for b, p in prof.items()}
    got = {r["batch_id"]: tuple(r[c] for c in cols)
           for r in reports.defect_profile_by_batch(spark, f"{data_root}/{folder}").collect()}
    assert got == want


def _staged(rows, verdicts):
    out = []
    for r in rows:
        if verdicts[r["data"]][0]:
            v = ref.strict_loads(r["data"])
            out.append({"id": v["id"], "event_type": v["event_type"], "event_ts": v["event_ts"],
                        "message": v["message"], "hashed_json": r["hashed_json"], "batch_id": r["batch_id"],
                        "source_loaded_at": r["loaded_at"], "job_run_id": window_id(r["loaded_at"])})
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_staging_decodes_values(spark, data_root, landed, folder):
    want = sorted(tuple(d.values()) for d in _staged(*landed[folder]))
    got = sorted(tuple(r) for r in reports.flatten_staging(spark, f"{data_root}/{folder}").collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_downstream(spark, data_root, landed, folder):
    staged = {tuple(d.values()): d for d in _staged(*landed[folder])}
    best = {}
    for d in staged.values():
        key = (d["source_loaded_at"], d["batch_id"], d["hashed_json"])
        if d["id"] not in best or key > best[d["id"]][0] or (key == best[d["id"]][0] and
                                                            tuple(d.values()) > tuple(best[d["id"]][1].values())):
            best[d["id"]] = (key, d)
    want = sorted(tuple(d.values()) for _, d in best.values())
    got = sorted(tuple(r) for r in reports.dedup_downstream(spark, f"{data_root}/{folder}").collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_id_report_and_audit(spark, data_root, landed, folder):
    staged = _staged(*landed[folder])
    occ = collections.Counter((d["job_run_id"], d["id"]) for d in staged)
    payloads = collections.defaultdict(set)
    for d in staged:
        payloads[(d["job_run_id"], d["id"])].add(d["hashed_json"])
    want = {k: (n, len(payloads[k])) for k, n in occ.items() if n > 1}
    got = {(r["job_run_id"], r["id"]): (r["occurrences"], r["distinct_payloads"])
           for r in reports.duplicate_id_report(spark, f"{data_root}/{folder}").collect()}
    assert got == want
    rows, _ = landed[folder]
    windows = {window_id(r["loaded_at"]) for r in rows}
    count = collections.Counter(d["job_run_id"] for d in staged)
    distinct = collections.defaultdict(set)
    for d in staged:
        distinct[d["job_run_id"]].add(d["id"])
    audit = {r["job_run_id"]: r for r in reports.audit_window(spark, f"{data_root}/{folder}").collect()}
    assert set(audit) == windows
    for w in windows:
        a = audit[w]
        assert a["row_count"] == count[w] and a["distinct_ids"] == len(distinct[w])
        if count[w]:
            ratio = len(distinct[w]) / count[w]
            assert math.isclose(a["distinct_id_ratio"], ratio)
            assert a["passed"] == (ratio >= 0.9)
        else:
            assert a["distinct_id_ratio"] is None and a["passed"] is False


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")


def parse_iso(text):
    if not ISO.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(UTC).replace(tzinfo=None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_event_ts(spark, data_root, landed, folder):
    want = {d["event_ts"]: parse_iso(d["event_ts"]) for d in _staged(*landed[folder])}
    got = {r["event_ts"]: r["event_ts_utc"] for r in reports.parse_event_ts(spark, f"{data_root}/{folder}").collect()}
    assert got == want


def test_parse_event_ts_edges(spark):
    from sluice.functions.timestamps import parse_iso_instant
    # Timestamp texts made up for the test.
    texts = ["2026-03-05T10:00:00+00:00", "2026-03-05T10:00:00.123456+00:00", "2026-03-05T10:00:00.1Z",
             "2026-03-05T12:30:00+02:30", "2026-03-05T10:00:00-05:00", "2026-02-30T10:00:00Z",
             "2026-03-05T25:00:00Z", "2026-03-05 10:00:00Z", " 2026-03-05T10:00:00Z", "1772700000",
             "yesterday", "2026-03-05T10:00:00", "2026-03-05t10:00:00Z", "2026-03-05T10:00:00.1234567Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["u"] for r in df.select("t", parse_iso_instant("t").alias("u")).collect()}
    for t in texts:
        assert got[t] == parse_iso(t), t


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_reports_within_bounds(spark, data_root, landed, folder):
    staged = _staged(*landed[folder])
    distinct = collections.defaultdict(set)
    count = collections.Counter()
    for d in staged:
        distinct[d["job_run_id"]].add(d["id"])
        count[d["job_run_id"]] += 1
    est = reports.approx_distinct_ids_per_window(spark, f"{data_root}/{folder}").collect()
    assert {r["job_run_id"] for r in est} == set(count)
    close = sum(abs(r["approx_distinct_ids"] - len(distinct[r["job_run_id"]])) <= 0.05 * len(distinct[r["job_run_id"]])
                for r in est)
    assert close >= 0.99 * len(est)
    assert all(1 <= r["approx_distinct_ids"] <= r["rows"] == count[r["job_run_id"]] for r in est)
    lengths = collections.defaultdict(list)
    for d in staged:
        lengths[d["event_type"]].append(len(d["message"]))
    for r in reports.approx_message_length_quantiles(spark, f"{data_root}/{folder}").collect():
        values = sorted(lengths[r["event_type"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["median_length"]), (0.99, r["p99_length"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_unexpected_key_frequency_and_error_summary(spark, data_root, landed, folder):
    rows, verdicts = landed[folder]
    keys = collections.defaultdict(lambda: [0, set(), None])
    errs = collections.Counter()
    for r in rows:
        ok, errors, extra = verdicts[r["data"]]
        w = window_id(r["loaded_at"])
        if ok:
            for k in extra:
                entry = keys[k]
                entry[0] += 1
                entry[1].add(w)
                entry[2] = r["loaded_at"] if entry[2] is None else min(entry[2], r["loaded_at"])
        else:
            for t, loc in errors:
                errs[(w, t, loc)] += 1
    want = {k: (v[0], len(v[1]), v[2]) for k, v in keys.items()}
    got = {r["key_name"]: (r["rows"], r["windows"], r["first_seen"])
           for r in reports.unexpected_key_frequency(spark, f"{data_root}/{folder}").collect()}
    assert got == want
    got_errs = {(r["job_run_id"], r["error_type"], r["field"]): r["rows"]
                for r in reports.error_type_summary(spark, f"{data_root}/{folder}").collect()}
    assert got_errs == dict(errs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_contract_outcome_diff(spark, data_root, landed, folder):
    _, verdicts = landed[folder]
    want = {}
    for data in verdicts:
        a = ref.validate(data, ref.EVENTS_V1)
        b = ref.validate(data, ref.EVENTS_V2)
        if a[0] != b[0]:
            want[data] = (a[0], b[0], ",".join(t for t, _ in a[1]), ",".join(t for t, _ in b[1]))
    got = {r["data"]: (r["ok_a"], r["ok_b"], r["error_types_a"], r["error_types_b"])
           for r in reports.contract_outcome_diff(spark, f"{data_root}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_rollup_and_publish(spark, data_root, folder):
    stats = reports.run_stats(spark, f"{data_root}/{folder}").collect()
    daily = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in stats:
        for key in (r["window_start"].date(), None):
            d = daily[key]
            d[0] += 1
            d[1] += r["rows_read"]
            d[2] += r["rows_written_staging"]
            d[3] += r["rows_quarantined"]
    got = {r["day"]: (r["windows"], r["rows_read"], r["rows_written_staging"], r["rows_quarantined"],
                      r["quarantine_share"]) for r in reports.daily_quality_rollup(spark, f"{data_root}/{folder}").collect()}
    assert got == {k: (*v, v[3] / v[1]) for k, v in daily.items()}
    latest = {r["job_run_id"]: r["status"] for r in reports.latest_run_stats(spark, f"{data_root}/{folder}").collect()}
    audit = {r["job_run_id"]: r["passed"] for r in reports.audit_window(spark, f"{data_root}/{folder}").collect()}
    got = {r["job_run_id"]: (r["latest_status"], r["audit_passed"], r["published"])
           for r in reports.publish_window(spark, f"{data_root}/{folder}").collect()}
    want = {w: (latest.get(w), bool(audit.get(w, False)), latest.get(w) == "success" and bool(audit.get(w, False)))
            for w in set(latest) | set(audit)}
    assert got == want


@pytest.mark.parametrize("stretch", [1, 3, 1 << 16, 1 << 50])
def test_id_reuse_report_matches_all_pairs(spark, stretch):
    from sluice.operators import reports as R
    from sluice.sources.schemas import LOAD_LEDGER
    # Ledger rows made up for the test: chained, nested, touching, empty and reused ranges.
    ranges = [(1, 1, 100), (2, 50, 60), (3, 100, 100), (4, 101, 200), (5, 150, 149), (6, 1, 300),
              (7, 300, 310), (8, 311, 400), (9, 90, 120), (10, 120, 120)]
    ranges = [(i, f * stretch, l * stretch) for i, f, l in ranges] + [(11, 0, 2**62), (12, 5, 6)]
    rows = [(i, "b", f, l, l - f + 1, 10, None, None, 1, "failed" if i % 3 == 0 else "committed", "h")
            for i, f, l in ranges]
    got = {(r["load_id_a"], r["load_id_b"]): (r["overlap_first"], r["overlap_last"])
           for r in R.id_reuse_report(spark.createDataFrame(rows, LOAD_LEDGER)).collect()}
    want = {}
    for i, fa, la in ranges:
        for j, fb, lb in ranges:
            if i < j and fa <= la and fb <= lb and fa <= lb and fb <= la:
                want[(i, j)] = (max(fa, fb), min(la, lb))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_redrive_candidates(spark, data_root, folder):
    q = tables.quarantine_events(spark, f"{data_root}/{folder}").collect()
    latest = {}
    for r in q:
        key = (r["job_run_id"], r["hashed_json"])
        if key not in latest or r["quarantined_at"] > latest[key]["quarantined_at"]:
            latest[key] = r
    want = collections.defaultdict(lambda: [0, 0, 0])
    for (run_id, _), r in latest.items():
        ok = ref.validate(r["data"], ref.EVENTS_V2)[0]
        w = want[run_id]
        w[0] += 1
        w[1 if ok else 2] += 1
    got = {r["job_run_id"]: [r["envelopes"], r["would_stage"], r["still_rejected"]]
           for r in reports.redrive_candidates(spark, f"{data_root}/{folder}").collect()}
    assert got == dict(want)


def test_batch_window_spread(spark):
    from sluice.operators import reports as R
    from sluice.sources.schemas import ENVELOPE
    t = dt.datetime(2026, 3, 1, 0, 9, 59, tzinfo=UTC)
    # Envelopes made up for the test: batch a straddles a window boundary, b does not.
    rows = [("a", "{}", "h", t), ("a", "{}", "h", t + dt.timedelta(seconds=1)), ("a", "{}", "h", t),
            ("b", "{}", "h", t), ("b", "{}", "h", t)]
    got = [tuple(r) for r in R.batch_window_spread(spark.createDataFrame(rows, ENVELOPE)).collect()]
    assert got == [("a", 3, 2, "w202603010000", "w202603010010")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_error_type_trend(spark, data_root, landed, folder):
    rows, verdicts = landed[folder]
    day_rows = collections.Counter()
    typed = collections.Counter()
    for r in rows:
        day = r["loaded_at"].date()
        day_rows[day] += 1
        ok, errors, _ = verdicts[r["data"]]
        if not ok:
            for t in {t for t, _ in errors}:
                typed[(day, t)] += 1
    want = {k: (n, n / day_rows[k[0]]) for k, n in typed.items()}
    got = {(r["day"], r["error_type"]): (r["rows"], r["share"])
           for r in reports.error_type_trend(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1])


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_level_queries(spark, data_root, landed, folder):
    rows, verdicts = landed[folder]
    tdir = f"{data_root}/{folder}"
    by_table = {r["data"]: (r["ok"], [tuple(e) for e in r["errors"]])
                for r in reports.contract_validate_by_table(spark, tdir, "events_v1").collect()}
    builtin = {r["data"]: (r["ok"], [tuple(e) for e in r["errors"]]) for r in reports.contract_validate(spark, tdir).collect()}
    assert by_table == builtin
    assert builtin == {d: (v[0], v[1]) for d, v in verdicts.items()}
    rendered = {r["data"]: (json.loads(r["validation_errors"]), r["error_count"])
                for r in reports.validation_errors(spark, tdir).collect()}
    assert set(rendered) == {d for d, v in verdicts.items() if not v[0]}
    for d, (errs, count) in rendered.items():
        assert [(e["type"], e["loc"]) for e in errs] == verdicts[d][1] and count == len(errs)
        assert all(isinstance(e["msg"], str) and e["msg"] for e in errs)
    extra = {r["data"]: list(r["extra_keys"]) for r in reports.extra_keys(spark, tdir).collect()}
    assert extra == {d: v[2] for d, v in verdicts.items() if v[0]}
    sides = collections.Counter((r["data"], r["side"]) for r in reports.route_rows(spark, tdir).collect())
    want = collections.Counter((r["data"], "staging" if verdicts[r["data"]][0] else "quarantine") for r in rows)
    assert sides == want
    parsed = {r["data"]: (r["parse_ok"], r["is_object"]) for r in reports.json_parse(spark, tdir).collect()}
    for d, (ok, is_obj) in parsed.items():
        p_ok, p_obj, _ = ref.parse(d)
        assert (ok, is_obj) == (p_ok, p_obj if p_ok else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_latency_percentiles_within_rank_error(spark, data_root, folder):
    log = tables.run_log(spark, f"{data_root}/{folder}").distinct().collect()
    by_day = collections.defaultdict(list)
    for r in log:
        by_day[r["window_start"].date()].append(r["latency_seconds"])
    got = {r["day"]: r for r in reports.approx_latency_percentiles(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day]["attempts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[day][col]]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
