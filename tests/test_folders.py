"""Replaced and dropped files leave their table but are never lost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.sources.folders import Folders


def kept(spark, root):
    """All values ever put aside."""
    return sorted(r["v"] for path in root.glob("_replaced/*/t/*") for r in spark.read.parquet(str(path)).collect())


def test_folder(spark, tmp_path):
    folders, table = Folders(spark, f"{tmp_path}/"), f"{tmp_path}/t"
    read = lambda: sorted(r["v"] for r in spark.read.schema("v long").parquet(table).collect())
    folders.replace_folder(table, "k=1", spark.createDataFrame([(1,)], "v long").write)
    # Rows may come from the folder that they replace.
    folders.replace_folder(table, "k=1", spark.read.parquet(f"{table}/k=1").select((F.col("v") + 1).alias("v")).write)
    assert read() == [2] and kept(spark, tmp_path) == [1]
    with pytest.raises(Exception):  # a write that fails changes nothing
        folders.replace_folder(table, "k=1", spark.range(3).select(F.raise_error(F.lit("made-up failure")).alias("v")).write)
    assert read() == [2]
    folders.put_aside(table, ["k=1"])
    folders.put_aside(table, [])
    assert folders._children(table) == [] and kept(spark, tmp_path) == [1, 2]


def test_partitions(spark, tmp_path):
    folders, table = Folders(spark, str(tmp_path)), f"{tmp_path}/t"
    rows = lambda *pairs: spark.createDataFrame(pairs, "k long, v long").write
    assert sorted(folders.replace_partitions_of(table, "k", rows((1, 10), (2, 20)))) == ["k=1", "k=2"]
    assert folders.replace_partitions_of(table, "k", rows((2, 21), (2, 22))) == ["k=2"]
    assert {tuple(r) for r in spark.read.parquet(table).select("k", "v").collect()} == {(1, 10), (2, 21), (2, 22)}
    assert kept(spark, tmp_path) == [20]
    assert not list(tmp_path.glob("_incoming/*"))
