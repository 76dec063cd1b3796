"""No payload keeps a purged member, and nothing else changes."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.operators.purge import purge_member, without_member
from sluice.plans import lifecycle, stage
from sluice.plans.purge import purge_warehouse
from sluice.queries import jobs
from sluice.sources import tables
from sluice.sources.schemas import ENVELOPE, STAGED_COLUMNS
from sluice.sources.warehouse import Warehouse

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
# Made-up payloads, and what is left of them; None where the row goes.
CASES = {
    '{"id": 1, "user_id": 5}': '{"id": 1}',
    '{"user_id": 5, "id": 1}': '{"id": 1}',
    ' { "user_id" : [1, {"user_id": 2}] } ': ' {  } ',
    '{"a": 1 , "user\\u005fid": "x, }\\"" , "b": 2}': '{"a": 1 , "b": 2}',
    '{"a": {"user_id": 5}}': '{"a": {"user_id": 5}}',
    '{"message": "user_id"}': '{"message": "user_id"}',
    '{"a": "\\u00e9"}': '{"a": "\\u00e9"}',
    '{"id": 1, "user_id": null}': '{"id": 1}',
    '["user_id"]': None, '{"user_id": 5': None, "user_id": None, "junk": "junk", "": "", "[1]": "[1]",
}

values = st.recursive(st.none() | st.integers() | st.text(max_size=5), lambda v: st.lists(v, max_size=3) | st.dictionaries(st.text(max_size=3), v, max_size=3))


@given(st.dictionaries(st.sampled_from(["a", "user_id", "b", '"', "é"]), values), st.sampled_from([(",", ":"), (" , ", " : "), (",\n", ":")]), st.booleans())
@settings(max_examples=300, deadline=None)
def test_the_rest_of_an_object_stays(record, separators, ascii_only):
    text = json.dumps(record, separators=separators, ensure_ascii=ascii_only)
    left = without_member(text, "user_id")
    assert json.loads(left) == {k: v for k, v in record.items() if k != "user_id"}
    assert without_member(left, "user_id") == left


def test_payloads(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("b", text, "wrong", at) for text in [*CASES, *CASES, None]]
    once = purge_member(spark.createDataFrame(rows, ENVELOPE), "user_id")
    want = [(left, "wrong" if left == text else sha(left), None if left == text else "wrong") for text, left in CASES.items() if left is not None]
    assert Counter(map(tuple, once.select("data", "hashed_json", "old_hash").collect())) == Counter(want * 2 + [(None, "wrong", None)])
    again = purge_member(once.drop("old_hash"), "user_id")
    assert again.where("old_hash is not null").count() == 0 and again.count() == once.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_tables(spark, data_root, folder, tmp_path):
    raw = tables.raw_events(spark, f"{data_root}/{folder}")
    old = Warehouse.create(spark, str(tmp_path / "old"))
    old.append_raw(raw, 1000)
    starts = lifecycle.window_starts_of(old.read("raw_events").select(jobs.window_run_id("loaded_at").alias("job_run_id")))
    stage.StagingJob(spark, old.raw_envelopes(), old).run(stage.specs_from_frame(starts))
    lifecycle.promote(spark, old, old.read("run_stats"))
    new = purge_warehouse(old, str(tmp_path / "new"), "user_id")
    landed = {r["hashed_json"] for r in new.read("raw_events").collect()}
    for table in ("staging", "production"):
        before, after = (wh.read(table).select(*STAGED_COLUMNS) for wh in (old, new))
        rows = after.collect()
        assert {r["hashed_json"] for r in rows} <= landed
        plain = lambda df: Counter(map(tuple, df.drop("hashed_json").collect()))
        assert plain(before) == plain(after)
    assert new.read("production").count() > 0
    for table in ("raw_events", "quarantine"):
        payloads = [r["data"] for r in new.read(table).collect()]
        assert payloads and not any('"user_id"' in p for p in payloads)
    assert new.read("run_stats").count() == old.read("run_stats").count()


def test_new_hashes_are_made_once_for_all_tables(spark, tmp_path, monkeypatch):
    old, plans = Warehouse.create(spark, str(tmp_path / "old")), {}
    old.append_raw(spark.createDataFrame([("b", '{"id": 1, "user_id": 5}', "h", dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc))], ENVELOPE), 10)
    write = Warehouse.import_table

    def noted(wh, table, rows):
        plans[table] = rows._jdf.queryExecution().optimizedPlan().toString()
        write(wh, table, rows)

    monkeypatch.setattr(Warehouse, "import_table", noted)
    purge_warehouse(old, str(tmp_path / "new"), "user_id")
    assert "cut(" in plans["quarantine"]
    assert not any("cut(" in plans[table] for table in ("staging", "production"))
