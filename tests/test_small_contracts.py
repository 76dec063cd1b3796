"""Single values that once slipped through: line ends, quotes, both forms of an error's location."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.functions import jsontext
from sluice.functions.timestamps import parse_iso_instant
from sluice.operators import reports, runlog, staging, validation
from sluice.plans import stage
from sluice.queries import reports as queries
from sluice.sources import tables

import python_oracle as ref


def test_timestamp_with_a_newline_is_none(spark):
    rows = spark.createDataFrame([("2026-03-05T10:00:00Z",), ("2026-03-05T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_iso_instant("t")).collect()] == [False, True]


def test_member_names_with_quotes(spark):
    rows = spark.createDataFrame([('{"it\'s": 1, "a b": 2}',)], "j string").select(F.parse_json("j").alias("v"))
    for name, want in (("it's", "1"), ("a b", "2")):
        assert rows.select(jsontext.member_variant(F.col("v"), name).cast("string")).first()[0] == want


def test_batches_without_a_message_count_no_null_messages(spark):
    raw = spark.createDataFrame([("b", '{"id": 1}', "h", dt.datetime(2026, 3, 1))],
                                "batch_id string, data string, hashed_json string, loaded_at timestamp")
    assert reports.defect_profile_by_batch(staging.validated_envelopes(raw)).first()["null_message"] == 0


def test_error_locations_as_text_or_list(spark):
    errors = ['[{"type": "missing", "loc": "id", "msg": ""}]', '[{"type": "missing", "loc": ["a", 0], "msg": ""}]',
              '[{"type": "x", "loc": [], "msg": ""}]', '[{"type": "y", "msg": ""}]']
    rows = spark.createDataFrame([("w", str(i), e) for i, e in enumerate(errors)],
                                 "job_run_id string, hashed_json string, validation_errors string")
    assert {(r["error_type"], r["loc"]) for r in runlog.quarantine_error_fields(rows).collect()} == {
        ("missing", "id"), ("missing", "a.0"), ("x", ""), ("y", "")}


def test_slices_hold_every_window_once(monkeypatch):
    monkeypatch.setattr(stage, "SLICE_WINDOWS", 5)
    monkeypatch.setattr(stage, "SCAN_RANGES", 3)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    specs = [stage.window_spec(start + dt.timedelta(minutes=10 * i)) for i in [*range(12), 20, 30, 40, 41, 50]]
    parts = stage.slices(specs)
    assert [s for part in parts for s in part] == specs
    assert [len(p) for p in parts] == [5, 5, 5, 2]
    for part in [*parts, specs]:
        ranges = stage.scan_ranges(part)
        assert len(ranges) <= 3 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
        assert all(any(lo <= s.window_start and s.window_end <= hi for lo, hi in ranges) for s in part)
    assert stage.scan_ranges(parts[0]) == [(specs[0].window_start, specs[4].window_end)]


def test_large_contracts_are_read_whole(spark):
    rows = [("big", i, f"f{i}", "string", True, False) for i in range(1200)]
    table = spark.createDataFrame(rows, "contract_id string, ordinal int, field string, json_type string, required boolean, nullable boolean")
    assert len(validation.contract_from_table(table, "big").fields) == 1200


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_by_day_counts_every_accepted_row(spark, data_root, folder):
    accepted, carrying = Counter(), Counter()
    for r in tables.raw_events(spark, f"{data_root}/{folder}").select("data", F.to_date("loaded_at").alias("day")).collect():
        ok, _, extra = ref.validate(r["data"], ref.EVENTS_V1)
        if ok:
            accepted[r["day"]] += 1
            carrying.update((r["day"], key) for key in extra)
    want = {(day, key, n, accepted[day], n / accepted[day]) for (day, key), n in carrying.items()}
    assert {tuple(r) for r in queries.contract_drift_by_day(spark, f"{data_root}/{folder}").collect()} == want
