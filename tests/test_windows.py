"""Window bounds and run ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions import windows

UTC = dt.timezone.utc


def test_run_id_is_utc_minutes_of_the_start():
    assert windows.derive_run_id(dt.datetime(2026, 6, 5, 11, 50, tzinfo=UTC)) == "w202606051150"
    ist = dt.timezone(dt.timedelta(hours=5, minutes=30))
    assert windows.derive_run_id(dt.datetime(2026, 6, 5, 17, 20, tzinfo=ist)) == "w202606051150"
    assert windows.derive_run_id(dt.datetime(2026, 6, 5, 12, 0, tzinfo=UTC)) == "w202606051200"


def test_naive_and_off_grid_starts_are_rejected():
    with pytest.raises(ValueError, match="timezone-aware"):
        windows.derive_run_id(dt.datetime(2026, 6, 5, 11, 50))
    with pytest.raises(ValueError):
        windows.require_on_grid(dt.datetime(2026, 6, 5, 11, 55, tzinfo=UTC))
    with pytest.raises(ValueError):
        windows.require_on_grid(dt.datetime(2026, 6, 5, 11, 50, 0, 1, tzinfo=UTC))
    assert windows.require_on_grid(dt.datetime(2026, 6, 5, 11, 50, tzinfo=UTC)).tzinfo == UTC


def test_window_columns_follow_the_half_open_grid(spark):
    t = dt.datetime(2026, 6, 5, 11, 50, tzinfo=UTC)
    # Load times made up for the test: on the boundary, just before and just after it.
    stamps = [t, t - dt.timedelta(microseconds=1), t + dt.timedelta(minutes=9, seconds=59, microseconds=999999),
              t + dt.timedelta(minutes=10), dt.datetime(1969, 12, 31, 23, 55, tzinfo=UTC)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    got = [r["id"] for r in df.select(windows.window_run_id("ts").alias("id")).collect()]
    assert got == ["w202606051150", "w202606051140", "w202606051150", "w202606051200", "w196912312350"]
    grid = [r["g"] for r in df.select(windows.on_grid("ts").alias("g")).collect()]
    assert grid == [True, False, False, True, False]
    end = df.select(windows.window_end(windows.window_start("ts")).alias("e")).collect()[0]["e"]
    assert end == dt.datetime(2026, 6, 5, 12, 0)
    assert df.select(F.count("*")).collect()[0][0] == 5
