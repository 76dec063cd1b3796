"""Streaming queries: the final result equals the batch result, across a restart."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from sluice.operators import staging as S
from sluice.queries import reports
from sluice.sources import tables
from sluice.sources.schemas import ENVELOPE
from sluice.sources.warehouse import Warehouse
from sluice.streaming import landing as ST

PARTS = 4


def _publish(spark, landing_dir, parts):
    """Copy part files into the watched folder, as a loader committing new files would."""
    import glob
    import os
    import shutil
    target = f"{landing_dir}/watched"
    os.makedirs(target, exist_ok=True)
    for p in parts:
        for i, f in enumerate(sorted(glob.glob(f"{landing_dir}/staging_area/part{p}/*.parquet"))):
            shutil.copy(f, f"{target}/part{p}-{i}.parquet")
    return target


def _two_runs(spark, landing_dir, start_query):
    watched = _publish(spark, landing_dir, [0, 1])
    start_query(ST.envelope_stream(spark, watched, "*.parquet", max_files_per_trigger=1)).awaitTermination()
    _publish(spark, landing_dir, [2, 3])
    start_query(ST.envelope_stream(spark, watched, "*.parquet", max_files_per_trigger=1)).awaitTermination()
    return watched


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_window_counts_and_alerts_survive_restart(spark, sf001, tmp_path):
    landing = str(tmp_path / "l1")
    _split(spark, sf001, landing)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _two_runs(spark, landing, lambda s: ST.window_counts(s, out, ckpt, alert_share=0.2))
    validated = S.validated_envelopes(tables.raw_events(spark, sf001))
    want = validated.groupBy("job_run_id").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if("ok").alias("rows_accepted"),
        F.count_if(~F.col("ok")).alias("rows_rejected"))
    assert _rows(ST.read_window_counts(spark, out)) == _rows(want)
    alerts = want.where(F.col("rows_rejected") / F.col("rows_read") > 0.2).select(
        "job_run_id", "rows_read", "rows_rejected", (F.col("rows_rejected") / F.col("rows_read")).alias("s"))
    assert _rows(ST.read_alerts(spark, out)) == _rows(alerts)


def test_dedup_survives_restart(spark, sf001, tmp_path):
    landing = str(tmp_path / "l2")
    _split(spark, sf001, landing)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _two_runs(spark, landing, lambda s: ST.dedup_envelopes(s, out, ckpt))
    got = spark.read.parquet(out)
    assert got.count() == got.distinct().count()
    assert _rows(got) == _rows(tables.raw_events(spark, sf001).distinct())


def test_dedup_keeps_different_rows_with_nulls(spark, tmp_path):
    # Made-up envelopes: every mix of nulls and values, each row twice.
    choices = [(None, "null", ""), (None, "h"), (None, "{}"), (None, dt.datetime(2024, 1, 1))]
    values = dict(zip(("batch_id", "hashed_json", "data", "loaded_at"), choices))
    rows = list(itertools.product(*(values[c] for c in ENVELOPE.fieldNames())))
    spark.createDataFrame(rows * 2, ENVELOPE).write.parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    ST.dedup_envelopes(ST.envelope_stream(spark, str(tmp_path / "in")), out, str(tmp_path / "ckpt")).awaitTermination()
    assert _rows(spark.read.parquet(out)) == _rows(spark.createDataFrame(rows, ENVELOPE))


def test_stream_staging_equals_batch_staging(spark, sf001, tmp_path):
    landing = str(tmp_path / "l3")
    _split(spark, sf001, landing)
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    ckpt = str(tmp_path / "ckpt")
    watched = f"{landing}/watched"

    def start(stream):
        return ST.stage_windows(stream, lambda: ST.envelope_table(spark, watched, "*.parquet"), wh, ckpt)

    _two_runs(spark, landing, start)
    want = reports.run_stats(spark, sf001)
    got = ST.staged_window_stats(wh)
    assert _rows(got) == _rows(want)
    staged = reports.flatten_staging(spark, sf001)
    assert _rows(wh.read("staging").drop("processed_at")) == _rows(staged)
    assert _rows(wh.read("quarantine").drop("quarantined_at")) == _rows(reports.quarantine_dedup(spark, sf001))


def _split(spark, sf001, landing):
    raw = tables.raw_events(spark, sf001).withColumn("part", F.pmod(F.xxhash64("data", "batch_id"), F.lit(PARTS)))
    for p in range(PARTS):
        raw.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{landing}/staging_area/part{p}")


def test_alerts_skip_windows_exactly_at_the_threshold(spark, tmp_path):
    import datetime as dt
    import hashlib
    from sluice.sources.schemas import ENVELOPE
    utc = dt.timezone.utc
    t1 = dt.datetime(2026, 3, 1, 0, 5, tzinfo=utc)
    t2 = dt.datetime(2026, 3, 1, 0, 15, tzinfo=utc)
    good = '{"id": 1, "event_type": "a", "event_ts": "t", "message": "m"}'
    bad = '{"id": 1}'
    # Envelopes made up for the test: window 1 is half rejected, window 2 two thirds.
    rows = [(good, t1), (bad, t1), (good, t2), (bad, t2), (bad, t2)]
    df = spark.createDataFrame([("b" * 32, d, hashlib.sha256(d.encode()).hexdigest(), t) for d, t in rows], ENVELOPE)
    df.coalesce(1).write.parquet(str(tmp_path / "in"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ST.window_counts(ST.envelope_stream(spark, str(tmp_path / "in"), "*.parquet"), out, ckpt,
                     alert_share=0.5).awaitTermination()
    alerts = [tuple(r) for r in ST.read_alerts(spark, out).collect()]
    assert alerts == [("w202603010010", 3, 2, 2 / 3)]


def test_a_table_of_part_files_streams_like_one_file(spark, sf001, tmp_path):
    from sluice.queries import streams
    tables.raw_events(spark, sf001).repartition(3).write.parquet(str(tmp_path / "raw_events.parquet"))
    assert _rows(streams.stream_window_counts(spark, str(tmp_path))) == _rows(streams.stream_window_counts(spark, sf001))
    assert _rows(streams.stream_dedup_envelopes(spark, str(tmp_path))) == _rows(tables.raw_events(spark, sf001).distinct())
