"""The staging job on real files: windows, reruns, failures, backfills, lifecycle."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

import pytest
from pyspark.sql import functions as F

from sluice.operators import runlog as RL
from sluice.operators import staging as S
from sluice.plans import lifecycle, stage
from sluice.sources.schemas import ENVELOPE, RUN_STATS
from sluice.sources.warehouse import StorageRootMissing, Warehouse

UTC = dt.timezone.utc
W1150 = dt.datetime(2026, 6, 5, 11, 50, tzinfo=UTC)
W1220 = dt.datetime(2026, 6, 5, 12, 20, tzinfo=UTC)


# Records and envelopes below are made up for the test.
def record(i, **over):
    rec = {"id": i, "event_type": "event_one", "event_ts": "2026-06-05T11:50:00+00:00", "message": f"hello {i}"}
    rec.update(over)
    return {k: v for k, v in rec.items() if v is not ...}


def envelope(payload, loaded_at, batch="batch-test"):
    data = payload if isinstance(payload, str) else json.dumps(payload)
    return (batch, data, hashlib.sha256(data.encode()).hexdigest(), loaded_at)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)


def at(window_start, minutes=5):
    return window_start + dt.timedelta(minutes=minutes)


def window_rows(good, bad, start, batch="batch-test"):
    rows = [envelope(record(i), at(start), batch) for i in range(1, good + 1)]
    rows += [envelope(record(100 + i, message=None), at(start), batch) for i in range(bad)]
    return rows


def test_only_rows_inside_the_half_open_window_are_read(spark, scratch):
    rows = [envelope(record(1), W1150), envelope(record(2), W1150 + dt.timedelta(minutes=10)),
            envelope(record(3), W1150 - dt.timedelta(microseconds=1))]
    job = stage.StagingJob(spark, raw_frame(spark, rows), Warehouse(spark, scratch))
    result = job.stage_window(W1150)
    assert result["job_run_id"] == "w202606051150"
    assert result["rows_read"] == 1 and result["rows_written_staging"] == 1


def test_rerun_is_idempotent_and_keeps_every_attempt(spark, scratch):
    rows = window_rows(9, 1, W1150) + [envelope(record(100, message=None), at(W1150))]
    wh = Warehouse(spark, scratch)
    job = stage.StagingJob(spark, raw_frame(spark, rows), wh)
    first = job.stage_window(W1150)
    staged_once = sorted(tuple(r) for r in wh.read("staging").drop("processed_at").collect())
    second = job.stage_window(W1150)
    staged_twice = sorted(tuple(r) for r in wh.read("staging").drop("processed_at").collect())
    assert first == second and staged_once == staged_twice
    assert first["rows_read"] == 11 and first["rows_written_staging"] == 9 and first["rows_quarantined"] == 1
    stats = wh.read("run_stats")
    assert stats.count() == 2
    assert RL.latest_run_stats(stats).count() == 1


def test_rerun_without_bad_rows_clears_quarantine(spark, scratch):
    wh = Warehouse(spark, scratch)
    stage.StagingJob(spark, raw_frame(spark, window_rows(3, 2, W1150)), wh).stage_window(W1150)
    assert wh.read("quarantine").count() == 2
    stage.StagingJob(spark, raw_frame(spark, window_rows(3, 0, W1150)), wh).stage_window(W1150)
    assert wh.read("quarantine").count() == 0
    assert wh.read("staging").count() == 3


def test_empty_window_clears_both_partitions_and_logs_zeros(spark, scratch):
    wh = Warehouse(spark, scratch)
    stage.StagingJob(spark, raw_frame(spark, window_rows(3, 2, W1150)), wh).stage_window(W1150)
    result = stage.StagingJob(spark, raw_frame(spark, []), wh).stage_window(W1150)
    assert (result["rows_read"], result["rows_written_staging"], result["rows_quarantined"]) == (0, 0, 0)
    assert result["unexpected_columns"] == [] and result["status"] == "success"
    assert wh.read("staging").count() == 0 and wh.read("quarantine").count() == 0


def test_missing_root_is_a_clear_error_and_creates_nothing(spark, scratch):
    root = f"{scratch}/absent"
    wh = Warehouse(spark, root)
    with pytest.raises(StorageRootMissing):
        stage.StagingJob(spark, raw_frame(spark, window_rows(1, 0, W1150)), wh).stage_window(W1150)
    assert not wh.exists(root)


def test_off_grid_start_fails_before_writing(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(ValueError):
        stage.StagingJob(spark, raw_frame(spark, []), wh).stage_window(W1150 + dt.timedelta(minutes=3))
    with pytest.raises(ValueError):
        stage.StagingJob(spark, raw_frame(spark, []), wh).stage_window(W1150.replace(tzinfo=None))
    assert not wh.exists(wh.path("staging"))


class FailingWarehouse(Warehouse):
    """A warehouse whose chosen writes raise, to exercise failure labels."""

    def __init__(self, spark, root, fail=()):
        super().__init__(spark, root)
        self.fail = set(fail)

    def replace_partition(self, table, job_run_id, rows, sort_by):
        if table in self.fail:
            raise OSError(f"{table} write refused")
        return super().replace_partition(table, job_run_id, rows, sort_by)

    def replace_partitions(self, table, rows, empty_run_ids, sort_by):
        if table in self.fail:
            raise OSError(f"{table} write refused")
        return super().replace_partitions(table, rows, empty_run_ids, sort_by)

    def append_stats(self, rows):
        if "run_stats" in self.fail:
            raise OSError("stats write refused")
        return super().append_stats(rows)


@pytest.mark.parametrize("table,label", [("staging", "staging_write_failed"),
                                         ("quarantine", "quarantine_write_failed")])
def test_failed_write_records_label_and_reraises(spark, scratch, table, label):
    wh = FailingWarehouse(spark, scratch, fail=[table])
    with pytest.raises(OSError, match=table):
        stage.StagingJob(spark, raw_frame(spark, window_rows(4, 1, W1150)), wh).stage_window(W1150)
    row = wh.read("run_stats").collect()
    assert len(row) == 1 and row[0]["status"] == "failed" and row[0]["error_message"] == label
    assert row[0]["rows_written_staging"] == 0 and row[0]["rows_quarantined"] == 0


def test_read_failure_is_labelled(spark, scratch):
    raw = raw_frame(spark, window_rows(2, 0, W1150)).withColumn(
        "loaded_at", F.when(F.col("batch_id").isNotNull(), F.raise_error(F.lit("unreadable"))).cast("timestamp"))
    wh = Warehouse(spark, scratch)
    with pytest.raises(Exception, match="unreadable"):
        stage.StagingJob(spark, raw, wh).stage_window(W1150)
    assert [r["error_message"] for r in wh.read("run_stats").collect()] == ["read_failed"]


def test_staging_error_wins_over_stats_error(spark, scratch):
    wh = FailingWarehouse(spark, scratch, fail=["staging", "run_stats"])
    with pytest.raises(OSError, match="staging"):
        stage.StagingJob(spark, raw_frame(spark, window_rows(2, 0, W1150)), wh).stage_window(W1150)


def test_crash_then_rerun_alongside_another_window_heals(spark, scratch):
    rows = window_rows(9, 1, W1150) + window_rows(8, 0, W1220)
    raw = raw_frame(spark, rows)
    crashing = FailingWarehouse(spark, scratch, fail=["quarantine"])
    with pytest.raises(OSError):
        stage.StagingJob(spark, raw, crashing).stage_window(W1150)
    wh = Warehouse(spark, scratch)
    results = stage.StagingJob(spark, raw, wh).run([stage.window_spec(W1150), stage.window_spec(W1220)]).collect()
    assert [r["status"] for r in results] == ["success", "success"]
    counts = {r["job_run_id"]: r["count"] for r in wh.read("staging").groupBy("job_run_id").count().collect()}
    assert counts == {"w202606051150": 9, "w202606051220": 8}
    assert wh.read("quarantine").count() == 1
    latest = RL.latest_run_stats(wh.read("run_stats")).collect()
    assert {r["status"] for r in latest} == {"success"}


def test_backfill_equals_windows_one_by_one(spark, scratch, sf001):
    from sluice.sources import tables
    raw = tables.raw_events(spark, sf001)
    starts = [dt.datetime(2026, 3, 17, 1, 50, tzinfo=UTC) + dt.timedelta(minutes=10 * i) for i in range(4)]
    specs = [stage.window_spec(s) for s in starts]
    together = Warehouse.create(spark, f"{scratch}/a")
    apart = Warehouse.create(spark, f"{scratch}/b")
    r_all = [r.asDict() for r in stage.StagingJob(spark, raw, together).run(specs).collect()]
    r_one = [stage.StagingJob(spark, raw, apart).stage_window(s) for s in reversed(starts)]
    assert sorted(r_all, key=lambda r: r["job_run_id"]) == sorted(r_one, key=lambda r: r["job_run_id"])
    for table in ("staging", "quarantine"):
        drop = "processed_at" if table == "staging" else "quarantined_at"
        a = sorted(tuple(r) for r in together.read(table).drop(drop).collect())
        b = sorted(tuple(r) for r in apart.read(table).drop(drop).collect())
        assert a == b


def test_expiry_is_by_whole_partition(spark, scratch):
    wh = Warehouse(spark, scratch)
    as_of = dt.datetime(2026, 4, 10, tzinfo=UTC)
    old = as_of - dt.timedelta(days=14, seconds=1)
    young = as_of - dt.timedelta(days=13)
    rows = [("b", "x", "h1", old, "w202603010000", "[]", 1, old),
            ("b", "y", "h2", old, "w202603010010", "[]", 1, old - dt.timedelta(days=20)),
            ("b", "z", "h3", old, "w202603010010", "[]", 1, young)]
    wh.import_table("quarantine", spark.createDataFrame(rows, wh.schema("quarantine").fieldNames()[:8] and
                                                        "batch_id string, data string, hashed_json string, "
                                                        "loaded_at timestamp, job_run_id string, "
                                                        "validation_errors string, error_count int, "
                                                        "quarantined_at timestamp"))
    result = {r["job_run_id"]: r["expired"] for r in lifecycle.expire_quarantine(spark, wh, as_of).collect()}
    assert result == {"w202603010000": True, "w202603010010": False}
    assert wh.window_partitions("quarantine") == ["w202603010010"]
    assert wh.read("quarantine").count() == 2


def _run_log_row(run_id, start, status, created):
    return (run_id, "raw_events", start, start + dt.timedelta(minutes=10), created, created, 1.0, 1, 1, 0, [],
            status, None if status == "success" else "unknown", created)


def test_promotion_respects_latest_status_and_is_repeatable(spark, scratch):
    rows = window_rows(5, 0, W1150) + window_rows(5, 0, W1220)
    wh = Warehouse(spark, scratch)
    stage.StagingJob(spark, raw_frame(spark, rows), wh).run([stage.window_spec(W1150), stage.window_spec(W1220)])
    t = dt.datetime(2026, 6, 5, 13, tzinfo=UTC)
    log = spark.createDataFrame([
        _run_log_row("w202606051150", W1150, "success", t),
        _run_log_row("w202606051220", W1220, "success", t),
        _run_log_row("w202606051220", W1220, "failed", t + dt.timedelta(minutes=1)),
    ], RUN_STATS)
    assert lifecycle.promote(spark, wh, log) == ["w202606051150"]
    prod = sorted(tuple(r) for r in wh.read("production").drop("processed_at").collect())
    assert len(prod) == 5
    assert wh.window_partitions("staging") == ["w202606051220"]
    assert lifecycle.promote(spark, wh, log) == []
    assert sorted(tuple(r) for r in wh.read("production").drop("processed_at").collect()) == prod


def test_promotion_copies_each_window_where_it_is_read(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    stage.StagingJob(spark, raw_frame(spark, window_rows(5, 0, W1150) + window_rows(4, 0, W1220)), wh).run(
        [stage.window_spec(W1150), stage.window_spec(W1220)])
    t = dt.datetime(2026, 6, 5, 13, tzinfo=UTC)
    log = spark.createDataFrame([_run_log_row("w202606051150", W1150, "success", t), _run_log_row("w202606051220", W1220, "success", t)], RUN_STATS)
    monkeypatch.setattr("sluice.sources.warehouse.by_window", lambda rows: pytest.fail("rows that lie by window are moved"))
    assert lifecycle.promote(spark, wh, log) == ["w202606051150", "w202606051220"]
    assert wh.read("production").count() == 9


def test_promotion_moves_files_instead_of_writing_them_again(spark, scratch):
    wh = Warehouse(spark, scratch)
    log = spark.createDataFrame([_run_log_row("w202606051150", W1150, "success", dt.datetime(2026, 6, 5, 13, tzinfo=UTC))], RUN_STATS)

    def files(table):
        return {r["name"] for r in wh._stored(table).select("_metadata.file_name").toDF("name").collect()}

    for rows in (5, 3):  # the second time, production has the window already
        stage.StagingJob(spark, raw_frame(spark, window_rows(rows, 0, W1150)), wh).run([stage.window_spec(W1150)])
        staged = files("staging")
        assert lifecycle.promote(spark, wh, log) == ["w202606051150"]
        assert files("production") == staged
        assert wh.read("production").count() == rows
        assert wh.window_partitions("staging") == []


def test_each_payload_is_kept_in_one_form(spark):
    validated = S.validated_envelopes(raw_frame(spark, window_rows(3, 2, W1150)))
    kept = S.kept_payloads(validated)
    assert kept.where("ok").count() == 3 and kept.where("not ok").count() == 2
    assert kept.where("(data is null) = (payload is null) or ok = (payload is null)").count() == 0
    for rows in (S.flatten_staging, S.quarantine_rows):
        assert sorted(map(str, rows(kept).collect())) == sorted(map(str, rows(validated).collect()))


def test_swap_partition_replaces_rows_through_the_catalog(spark, scratch):
    wh = Warehouse(spark, scratch)
    stage.StagingJob(spark, raw_frame(spark, window_rows(5, 0, W1150)), wh).stage_window(W1150)
    fresh = wh.read("staging").where(F.col("id") <= 2)
    name = lifecycle.swap_partition(wh, "staging", "w202606051150", fresh, "id")
    assert spark.table(name).where(F.col("job_run_id") == "w202606051150").count() == 2
    assert wh.read("staging").count() == spark.table(name).count() == 2


def test_windows_staged_side_by_side_lose_nothing(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor
    starts = [W1150 + dt.timedelta(minutes=10 * i) for i in range(6)]
    rows = []
    for i, s in enumerate(starts):
        rows += window_rows(20 + i, 2, s, batch=f"batch-{i}")
    raw = raw_frame(spark, rows)
    wh = Warehouse(spark, scratch)
    wh.ensure_tables()

    def run(start):
        return stage.StagingJob(spark, raw, wh).stage_window(start)

    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(run, starts))
    assert [r["rows_written_staging"] for r in results] == [20 + i for i in range(6)]
    counts = {r["job_run_id"]: r["count"] for r in wh.read("staging").groupBy("job_run_id").count().collect()}
    assert counts == {stage.window_spec(s).job_run_id: 20 + i for i, s in enumerate(starts)}
    assert wh.read("quarantine").count() == 6 * 2
    assert wh.read("run_stats").count() == 6


def test_scattered_windows_push_interval_ranges(spark, scratch):
    starts = [W1150, W1150 + dt.timedelta(minutes=10), W1150 + dt.timedelta(hours=5)]
    rows = []
    for s in starts + [W1150 + dt.timedelta(hours=2)]:
        rows += window_rows(3, 1, s)
    job = stage.StagingJob(spark, raw_frame(spark, rows), Warehouse(spark, scratch))
    read = job._read([stage.window_spec(s) for s in starts])
    assert {r["job_run_id"] for r in read.select("job_run_id").distinct().collect()} == {
        stage.window_spec(s).job_run_id for s in starts}
    assert read.count() == 12
    assert stage.range_months(dt.datetime(2026, 12, 31, 23, 50, tzinfo=UTC),
                              dt.datetime(2027, 1, 1, 0, 0, tzinfo=UTC)) == [202612]
    assert stage.range_months(dt.datetime(2026, 11, 30, tzinfo=UTC),
                              dt.datetime(2027, 2, 1, 0, 10, tzinfo=UTC)) == [202611, 202612, 202701, 202702]


def test_staging_from_the_warehouse_raw_table_prunes_by_month(spark, scratch, sf001):
    from sluice.plans import land
    from sluice.sources import tables
    wh = Warehouse(spark, scratch)
    land.append_envelopes(wh, tables.raw_events(spark, sf001), 1000)
    job = stage.StagingJob(spark, wh.raw_envelopes(), wh)
    spec = stage.window_spec(dt.datetime(2026, 3, 17, 2, 0, tzinfo=UTC))
    plan = job._read([spec])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*load_month#\d+ = 202603", plan)
    got = job.stage_window(spec.window_start)
    from sluice.queries import reports
    want = reports.run_stats(spark, sf001).where(F.col("job_run_id") == spec.job_run_id).collect()[0]
    assert (got["rows_read"], got["rows_written_staging"], got["rows_quarantined"]) == (
        want["rows_read"], want["rows_written_staging"], want["rows_quarantined"])


def test_partition_paths_accept_only_window_run_ids(spark, scratch):
    from sluice.sources.warehouse import checked_run_id
    wh = Warehouse.create(spark, f"{scratch}/wh")
    for bad in ["../staging", "w2026", "w202606051150/..", "", None, "x202606051150"]:
        with pytest.raises(ValueError):
            checked_run_id(bad)
    with pytest.raises(ValueError):
        wh.drop_partitions("staging", ["../../etc"])
    with pytest.raises(ValueError):
        wh.drop_partitions("run_stats", ["w202606051150"])
    assert wh.drop_partitions("staging", ["w202606051150"]) == []


def test_a_run_in_slices_equals_staging_one_by_one(spark, tmp_path, monkeypatch):
    starts = [W1150 + dt.timedelta(minutes=10 * i) for i in (0, 1, 2, 5, 9, 10)]
    rows = [r for i, s in enumerate(starts) for r in window_rows(i, 6 - i, s)]
    # Windows between those asked for, whose rows must not be staged.
    rows += [r for i in (3, 7) for r in window_rows(2, 2, W1150 + dt.timedelta(minutes=10 * i))]
    raw = raw_frame(spark, rows)
    single, sliced = [Warehouse.create(spark, str(tmp_path / name)) for name in ("single", "sliced")]
    want = [stage.StagingJob(spark, raw, single).stage_window(s) for s in starts]
    monkeypatch.setattr(stage, "SLICE_WINDOWS", 4)
    monkeypatch.setattr(stage, "SCAN_RANGES", 1)
    got = stage.StagingJob(spark, raw, sliced).run([stage.window_spec(s) for s in starts]).collect()
    assert sorted(map(tuple, got)) == sorted(tuple(r.values()) for r in want)
    assert sliced.read("run_stats").count() == len(starts)
    for table in ("staging", "quarantine"):
        assert len(set(sliced.window_partitions(table))) >= 5
        columns = [c for c in single.read(table).columns if c not in ("processed_at", "quarantined_at")]
        rows_of = [sorted(map(repr, wh.read(table).select(*columns).collect())) for wh in (single, sliced)]
        assert rows_of[0] == rows_of[1]
