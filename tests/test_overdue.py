"""Alerts for hosts that commit nothing in time after a failed load, against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sluice.queries import streams
from sluice.sources import tables
from sluice.sources.schemas import LOAD_LEDGER
from sluice.streaming import overdue

T0 = dt.datetime(2026, 3, 5, 10, 0)
HOUR = dt.timedelta(hours=1)


def entry(load_id, host, loaded_at, committed_at=None):
    """A made-up ledger entry; one without a commit failed."""
    return (load_id, f"b{load_id}", 1, 1, 1, 1, loaded_at, committed_at, 1, "committed" if committed_at else "failed", host)


def expected(rows) -> list[tuple]:
    """Overdue loads of ledger rows, each failed load compared with all commits."""
    rows = [r if isinstance(r, dict) else dict(zip(LOAD_LEDGER.fieldNames(), r)) for r in rows]
    now = max(r["loaded_at"] for r in rows)
    commits = [(r["loader_host"], r["committed_at"]) for r in rows if r["status"] == "committed" and r["committed_at"]]
    return sorted({(r["load_id"], r["batch_id"], r["loader_host"], r["loaded_at"], r["loaded_at"] + HOUR) for r in rows
                   if r["status"] == "failed" and r["loaded_at"] + HOUR <= now and not any(
                      h == r["loader_host"] and r["loaded_at"] < c <= r["loaded_at"] + HOUR for h, c in commits)})


def stored(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_overdue_loads_of_the_ledger(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want = expected([r.asDict() for r in tables.load_ledger(spark, path).collect()])
    assert stored(streams.stream_overdue_loads(spark, path)) == want


def test_commits_on_the_edges_of_the_delay(spark):
    tick = dt.timedelta(microseconds=1)
    times = [T0 - tick, T0, T0 + tick, T0 + HOUR / 2]
    # Each host has one failed load and one commit: at the same time, just after, just in time and just too late.
    rows = [entry(10 * i + j, f"h{i}{j}", t) for i, t in enumerate(times) for j in range(4)]
    rows += [entry(100 + 10 * i + j, f"h{i}{j}", t, t + d) for i, t in enumerate(times)
             for j, d in enumerate((0 * HOUR, tick, HOUR, HOUR + tick))]
    random.seed(3)
    span = lambda: dt.timedelta(seconds=random.randrange(0, 40_000, 600))
    rows += [entry(1000 + i, f"r{i % 3}", T0 + span(), T0 + span() if i % 4 else None) for i in range(120)]
    ledger = spark.createDataFrame(rows, LOAD_LEDGER)
    got = overdue.overdue_loads(overdue.failed_loads(ledger), overdue.commits_by_stretch(ledger))
    assert stored(got) == expected(rows) != []


def test_alerts_are_raised_once_and_withdrawn(spark, tmp_path):
    parts = [
        [entry(1, "a", T0), entry(2, "b", T0)],
        [entry(3, "c", T0 + 3 * HOUR, T0 + 3 * HOUR)],  # time passes: both are overdue
        [entry(4, "a", T0, T0 + HOUR / 2)],  # a commit that was in time arrives late
        [entry(5, "a", T0 + HOUR / 4), entry(2, "b", T0)],  # saved by it; and a repeated entry
    ]
    landed, folder = str(tmp_path / "ledger"), str(tmp_path / "alerts")
    for i, part in enumerate(parts):  # the stream stops and starts again for each
        spark.createDataFrame(part, LOAD_LEDGER).coalesce(1).write.mode("append").parquet(landed)
        overdue.watch_loads(overdue.ledger_stream(spark, landed), folder).awaitTermination()
        assert stored(overdue.read_alerts(spark, folder)) == expected(sum(parts[:i + 1], []))
    log = spark.read.schema(overdue.LOG).parquet(f"{folder}/alerts")
    assert sorted((r["batch"], r["load_id"], r["raised"]) for r in log.collect()) == [(1, 1, True), (1, 2, True), (2, 1, False)]
    # A batch that is repeated because the stream stopped before noting its end; the alerts stay as they are.
    last = max(int(p.name) for p in (tmp_path / "alerts/checkpoint/commits").iterdir() if p.name.isdigit())
    (tmp_path / f"alerts/checkpoint/commits/{last}").unlink()
    (tmp_path / f"alerts/checkpoint/commits/.{last}.crc").unlink(missing_ok=True)
    overdue.watch_loads(overdue.ledger_stream(spark, landed), folder).awaitTermination()
    assert spark.read.schema(overdue.LOG).parquet(f"{folder}/alerts").count() == 3


def test_an_empty_ledger_has_no_alerts(spark):
    ledger = spark.createDataFrame([], LOAD_LEDGER)
    assert overdue.overdue_loads(overdue.failed_loads(ledger), overdue.commits_by_stretch(ledger)).count() == 0
