"""Landing: serialization bytes, gapless ids, exact samples and defect counts."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from sluice.functions import jsontext as J
from sluice.operators import defects as D
from sluice.operators import landing as L
from sluice.plans import land
from sluice.queries import landing as Q
from sluice.sources import tables
from sluice.sources.schemas import LOAD_LEDGER
from sluice.sources.warehouse import Warehouse

UTC = dt.timezone.utc

# Strings made up for the test: escapes, control characters, non-ASCII, astral plane.
TRICKY = ['hello world', 'quote " and \\ backslash', 'tab\tnew\nline\rcr\x08bs\x0cff', '\x00\x01\x1f\x7f',
          'café 中文   ﻿', 'emoji \U0001F600 and \U0010FFFF', '', '/slash/ <html> &amp;',
          '  padded  ', 'a' * 5000 + 'é']


def test_json_string_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in TRICKY] + [(None,)], "s string")
    got = {r["s"]: r["j"] for r in df.select("s", J.json_string_or_null("s").alias("j")).collect()}
    for s in TRICKY:
        assert got[s] == json.dumps(s), s
    assert got[None] == "null"


def test_clean_record_bytes_and_hash(spark):
    df = spark.createDataFrame([(1, "event_one", "2026-06-05T11:50:00+00:00", "hello world")],
                               "id bigint, event_type string, event_ts string, message string")
    row = L.serialize_records(df).select("data", J.content_hash("data").alias("h")).collect()[0]
    assert row["data"] == ('{"id": 1, "event_type": "event_one", "event_ts": "2026-06-05T11:50:00+00:00", '
                           '"message": "hello world"}')
    assert row["h"] == "ee03f6bf130a63f7caeab552b72a92a6021def65a33a7c0cdea7dca54d19f0f8"


def test_empty_text_hash(spark):
    h = spark.createDataFrame([("",)], "d string").select(J.content_hash("d")).collect()[0][0]
    assert h == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_serialize_matches_python_over_outbox(spark, data_root, folder):
    run_time = dt.datetime(2026, 1, 1, 12, 0, tzinfo=UTC)
    tdir = f"{data_root}/{folder}"
    records = Q.event_records(spark, tdir, 0, run_time).collect()
    serialized = {r["id"]: r["data"] for r in Q.json_serialize(spark, tdir, run_time).collect()}
    assert len(serialized) == len(records)
    for r in records:
        expected = json.dumps({"id": r["id"], "event_type": r["event_type"], "event_ts": r["event_ts"],
                               "message": r["message"]})
        assert serialized[r["id"]] == expected
        assert r["event_ts"] == "2026-01-01T12:00:00+00:00"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_record_ids_are_gapless_and_ordered(spark, data_root, folder):
    outbox = tables.outbox(spark, f"{data_root}/{folder}")
    distinct = outbox.dropDuplicates(["outbox_id"]).collect()
    expected = sorted(distinct, key=lambda r: (r["created_at"], r["outbox_id"]))
    for split in (1, 7):
        got = L.event_records(outbox.repartition(split), 0, dt.datetime(2026, 1, 1, tzinfo=UTC),
                              keep=("outbox_id",)).orderBy("id").collect()
        assert [r["id"] for r in got] == list(range(1, len(expected) + 1))
        assert [r["outbox_id"] for r in got] == [r["outbox_id"] for r in expected]


def test_sequential_ids_start_after_s(spark):
    rows = [(i, "t", "m", dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=25 - i), None)
            for i in range(25)]
    df = spark.createDataFrame(rows, "outbox_id bigint, event_type string, message string, "
                                     "created_at timestamp, user_id bigint")
    got = L.sequential_ids(df.repartition(5), ["created_at", "outbox_id"], 1000).orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(1001, 1026))
    assert [r["outbox_id"] for r in got] == list(range(24, -1, -1))


def test_sequential_ids_keep_repeated_deliveries(spark, odd):
    outbox = tables.outbox(spark, odd)
    n = outbox.count()
    ids = [r["id"] for r in L.sequential_ids(outbox, ["created_at", "outbox_id"], 0).select("id").collect()]
    assert sorted(ids) == list(range(1, n + 1))


def _records(spark, n):
    """Records made up for the test."""
    return spark.range(1, n + 1).select(
        F.col("id"), F.lit("event_one").alias("event_type"), F.lit("2026-01-01T12:00:00+00:00").alias("event_ts"),
        F.concat(F.lit("m"), F.col("id").cast("string")).alias("message"))


@pytest.mark.parametrize("n,counts", [
    (1000, {"null_message": 50, "extra_user_id": 37, "missing_event_ts": 23, "rename_event_type": 29}),
    (1000, {"duplicate_id": 10}),
    (10, {"duplicate_id": 1000, "null_message": 1000}),
    (7, {"null_message": "ALL", "duplicate_id": "ALL", "extra_user_id": 0, "missing_event_ts": -3}),
])
def test_defect_counts_are_exact(spark, n, counts):
    out = D.inject_defects(_records(spark, n).repartition(3), counts, salt="t").collect()
    assert len(out) == n
    for name in D.DEFECTS:
        cap = n - 1 if name == "duplicate_id" else n
        assert sum(r[name] for r in out) == D.resolve_count(counts.get(name, 0), cap), name
    parsed = [json.loads(r["data"]) for r in out]
    flags = {r["id"]: r for r in out}
    for r, p in zip(out, parsed):
        assert (p.get("message", "x") is None) == r["null_message"]
        assert ("event_ts" not in p) == r["missing_event_ts"]
        assert ("type" in p and "event_type" not in p) == r["rename_event_type"]
        assert ("user_id" in p) == r["extra_user_id"]
        if "user_id" in p:
            assert 1 <= p["user_id"] <= 10_000_000 and list(p)[-1] == "user_id"
        if r["rename_event_type"]:
            keys = list(p)
            assert keys.index("type") > keys.index("message")
        assert p["id"] == (1 if r["duplicate_id"] else r["id"])
    assert not flags[1]["duplicate_id"]
    k_dup = D.resolve_count(counts.get("duplicate_id", 0), n - 1)
    assert sum(1 for p in parsed if p["id"] == 1) == k_dup + 1
    assert len({p["id"] for p in parsed}) == n - k_dup


def test_defect_picks_do_not_depend_on_split(spark):
    counts = {"null_message": 13, "duplicate_id": 5}
    a = {r["id"]: r["data"] for r in D.inject_defects(_records(spark, 200).repartition(1), counts).collect()}
    b = {r["id"]: r["data"] for r in D.inject_defects(_records(spark, 200).repartition(9), counts).collect()}
    assert a == b


@pytest.mark.parametrize("k", [0, -1, 5, 402, 10_000, "ALL"])
def test_exact_count_sample(spark, odd, k):
    outbox = tables.outbox(spark, odd)
    stored = [tuple(r) for r in outbox.collect()]
    n = len(stored)
    expected = D.resolve_count(k, n)
    one = sorted((tuple(r) for r in D.exact_count_sample(outbox.repartition(1), k).collect()), key=repr)
    many = sorted((tuple(r) for r in D.exact_count_sample(outbox.repartition(6), k).collect()), key=repr)
    assert len(one) == expected and one == many
    pool = list(stored)
    for row in one:
        pool.remove(row)


def test_high_water_mark(spark):
    schema = LOAD_LEDGER
    empty = spark.createDataFrame([], schema)
    assert L.high_water_mark(empty).collect()[0][0] == 0
    rows = [(1, "a" * 32, 1, 100, 100, 10, None, None, 1, "committed", "h"),
            (2, "b" * 32, 101, 200, 100, 10, None, None, 1, "failed", "h")]
    assert L.high_water_mark(spark.createDataFrame(rows, schema)).collect()[0][0] == 100


def test_two_landings_continue_the_sequence(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    outbox = tables.outbox(spark, sf001)
    n = outbox.dropDuplicates(["outbox_id"]).count()
    t1 = dt.datetime(2026, 4, 1, tzinfo=UTC)
    first_batch = land.land_outbox(spark, wh, outbox, "a" * 32, t1)
    assert (first_batch.rows_written, first_batch.first_id, first_batch.last_id) == (n, 1, n)
    first = first_batch.envelopes
    second = land.land_outbox(spark, wh, outbox, "b" * 32, t1 + dt.timedelta(hours=1)).envelopes
    ids1 = sorted(json.loads(r["data"])["id"] for r in first.collect())
    ids2 = sorted(json.loads(r["data"])["id"] for r in second.collect())
    assert ids1 == list(range(1, n + 1)) and ids2 == list(range(n + 1, 2 * n + 1))
    ledger = wh.ledger_state().orderBy("load_id").collect()
    assert [r["status"] for r in ledger] == ["committed", "committed"]
    assert ledger[1]["last_id"] == 2 * n
    for r in first.collect():
        assert hashlib.sha256(r["data"].encode()).hexdigest() == r["hashed_json"]


def test_landing_rejects_bad_chunk_size(spark, scratch):
    with pytest.raises(ValueError):
        land.land_outbox(spark, Warehouse(spark, scratch), None, "a" * 32, dt.datetime(2026, 4, 1, tzinfo=UTC),
                         chunk_rows=0)


def test_imported_ledger_keeps_its_partitions(spark, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    ledger = spark.range(40, numPartitions=4).select(
        *[(F.col("id") if f.name == "load_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in LOAD_LEDGER])
    wh.import_ledger(ledger)
    assert len(list((tmp_path / "wh/load_ledger").glob("loaded_month=*/*/*.parquet"))) == 4
    wh.write_ledger_rows(ledger)
    assert len(list((tmp_path / "wh/load_ledger").glob("loaded_month=*/*/*.parquet"))) == 5
    assert wh.read("load_ledger").count() == 80


def test_failed_landing_keeps_the_mark(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    outbox = tables.outbox(spark, sf001)

    class Refusing(Warehouse):
        def append_raw_batch(self, *args, **kwargs):
            raise OSError("append refused")

    refusing = Refusing(spark, scratch)
    with pytest.raises(OSError):
        land.land_outbox(spark, refusing, outbox, "d" * 32, dt.datetime(2026, 4, 1, tzinfo=UTC))
    state = wh.ledger_state().collect()
    assert [r["status"] for r in state] == ["failed"]
    assert land.next_load(wh) == (0, 2)
    rows = land.land_outbox(spark, wh, outbox, "e" * 32, dt.datetime(2026, 4, 1, 1, tzinfo=UTC)).envelopes.collect()
    assert min(json.loads(r["data"])["id"] for r in rows) == 1
