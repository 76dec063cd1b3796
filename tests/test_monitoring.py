"""Reports over time against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict
from statistics import median

import pytest

from sluice.functions.windows import derive_run_id
from sluice.queries import jobs, reports
from sluice.sources import tables

import python_oracle as ref

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1)
WINDOW = dt.timedelta(minutes=10)
pytestmark = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def start_of(t):
    return t - (t - EPOCH) % WINDOW


def run_id(t):
    return derive_run_id(start_of(t).replace(tzinfo=UTC))


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return {f: tables.raw_events(spark, f"{data_root}/{f}").collect() for f in ("sf0.01", "odd")}


def test_load_pickup(spark, data_root, raw, folder):
    tdir, commits, runs = f"{data_root}/{folder}", {}, defaultdict(list)
    for r in tables.load_ledger(spark, tdir).where("status = 'committed'").collect():
        if r["committed_at"]:
            commits[r["batch_id"]] = max(r["committed_at"], commits.get(r["batch_id"], r["committed_at"]))
    for r in tables.run_log(spark, tdir).where("status = 'success'").collect():
        runs[r["job_run_id"]].append(r["run_started_at"])
    want = set()
    for (window, batch), n in Counter((run_id(r["loaded_at"]), r["batch_id"]) for r in raw[folder]).items():
        if at := commits.get(batch):
            want.add((window, batch, n, at, max((t for t in runs[window] if t < at), default=None),
                      min((t for t in runs[window] if t >= at), default=None)))
    found = reports.trace_load_pickup(spark, tdir).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_loader_sessions(spark, data_root, folder):
    tdir, hosts, want = f"{data_root}/{folder}", defaultdict(list), set()
    for r in tables.load_ledger(spark, tdir).collect():
        hosts[r["loader_host"]].append(r)
    for host, loads in hosts.items():
        sessions = []
        for r in sorted(loads, key=lambda r: r["loaded_at"]):
            if not sessions or r["loaded_at"] - sessions[-1][1] > dt.timedelta(hours=1):
                sessions.append([r["loaded_at"], r["loaded_at"], 0, 0, 0])
            s = sessions[-1]
            s[1] = max(s[1], r["loaded_at"], r["committed_at"] or r["loaded_at"])
            s[2:] = s[2] + 1, s[3] + (r["status"] == "failed"), s[4] + r["rows_requested"]
        for before, s in zip([None, *sessions], sessions):
            want.add((host, *s, before and (s[0] - before[1]).total_seconds()))
    found = reports.loader_sessions(spark, tdir).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_unusual_volumes(spark, data_root, raw, folder):
    counts, want = Counter(start_of(r["loaded_at"]) for r in raw[folder]), set()
    for at, n in counts.items():
        base = [m for t, m in counts.items() if at - dt.timedelta(days=7) <= t < at]
        mid = median(base) if base else None
        off = median(abs(m - mid) for m in base) if base else None
        want.add((run_id(at), n, len(base), mid, off, abs(n - mid) > 10 * off if base else None))
    assert set(map(tuple, reports.unusual_window_volumes(spark, f"{data_root}/{folder}").collect())) == want


def test_message_length_drift(spark, data_root, folder):
    days = defaultdict(list)
    for r in reports.flatten_staging(spark, f"{data_root}/{folder}").select("source_loaded_at", "message").collect():
        days[r[0].date()].append(len(r[1]))
    found = {r["day"]: tuple(r)[1:] for r in jobs.message_length_drift(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == days.keys()
    for before, day in zip([None, *sorted(days)], sorted(days)):
        n, previous, distance = found[day]
        assert (n, previous) == (len(days[day]), before)
        if before:
            a, b = days[before], days[day]
            exact = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})
            assert distance == pytest.approx(exact, abs=1e-9)
        else:
            assert distance is None


def test_defect_combinations(spark, data_root, raw, folder):
    sets, verdicts = Counter(), {}
    for r in raw[folder]:
        if r["data"] not in verdicts:
            _, errors, extra = ref.validate(r["data"], ref.EVENTS_V1)
            verdicts[r["data"]] = frozenset([":".join(e) for e in errors] + [f"extra:{k}" for k in extra])
        sets[verdicts[r["data"]]] += 1
    total, counts = len(raw[folder]), Counter()
    for items, n in sets.items():
        for size in range(1, len(items) + 1):
            for some in itertools.combinations(sorted(items), size):
                counts[some] += n
    want = {}
    for items, n in counts.items():
        closed = not any(counts[tuple(sorted({*items, i}))] == n for i, in (k for k in counts if len(k) == 1) if i not in items)
        if len(items) > 1 and 10_000 * n >= total and closed:
            want[items] = (n, n / total / math.prod(counts[(i,)] / total for i in items))
    found = reports.defect_combinations(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r["items"]): r["row_count"] for r in found} == {k: n for k, (n, _) in want.items()}
    assert all(r["lift"] == pytest.approx(want[tuple(r["items"])][1]) and r["share"] == r["row_count"] / total for r in found)
