"""A consumer table with one row per event id, kept current as windows are published, restaged or recalled.

All published rows are stored by range of ids, as neighbouring ids arrive
together.  An update names windows and their rows as published now.  It
rewrites only the ranges that these windows' rows, old or new, lie in: there
the windows' old rows give way to the new ones.  Consumers read the best row of
each id, so an id whose row is withdrawn falls back to its next best one.

An update is safe to repeat, also after it stopped halfway, as it always
replaces the same windows.  What it changed is written under its name before
the first range is replaced, and a repeated update keeps that list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.reports import dedup_downstream
from sluice.sources.folders import Folders
from sluice.sources.schemas import STAGED_COLUMNS, STAGING_TABLE

#: Ids in a range: 2 to the power of this.
RANGE_BITS = 16
CHANGES = "id long, change string"


class EventTable(Folders):
    """The table under ``root``, an existing folder of its own."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.rows, self.change_lists = f"{self.root}/rows", f"{self.root}/changes"

    def _stored(self) -> DataFrame:
        fields = ", ".join(f"{c} {STAGING_TABLE[c].dataType.simpleString()}" for c in STAGED_COLUMNS)
        schema = f"{fields}, id_range long"
        return self.spark.read.schema(schema).parquet(self.rows) if self.exists(self.rows) else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """One row for each event id."""
        return dedup_downstream(self._stored().where("id is not null").select(*STAGED_COLUMNS))

    def changes(self, update: str) -> DataFrame:
        """The ids that an update added, changed or removed."""
        return self.spark.read.schema(CHANGES).parquet(f"{self.change_lists}/{update}")

    def update(self, name: str, windows: DataFrame, published: DataFrame) -> None:
        """Make ``published`` the rows of ``windows`` (column job_run_id), which may have none left."""
        stored = self._stored()
        windows = F.broadcast(windows.distinct())  # one short row for each
        new = published.select(*STAGED_COLUMNS).join(windows, "job_run_id", "left_semi").withColumn(
            "id_range", F.shiftright("id", RANGE_BITS))
        touched = (stored.join(windows, "job_run_id", "left_semi").select("id_range")
                   .union(new.select("id_range")).distinct().checkpoint())
        # A range stands for many thousand rows, so the stored rows stay where they are for this, too.
        before = stored.join(F.broadcast(touched), "id_range", "left_semi").where("id is not null")
        after = before.join(windows, "job_run_id", "left_anti").unionByName(new)
        done = f"{self.change_lists}/{name}/_SUCCESS"
        if not self.exists(done):
            self.replace_folder(self.change_lists, name, self._changed_ids(before, after).write)
        # A row without an id stands in every range, so that a range left empty is replaced like the others.
        marks = touched.select(*[F.lit(None).cast(STAGING_TABLE[c].dataType).alias(c) for c in STAGED_COLUMNS], "id_range")
        self.replace_partitions_of(self.rows, "id_range", after.unionByName(marks).hint("rebalance", "id_range").write)

    @staticmethod
    def _changed_ids(before: DataFrame, after: DataFrame) -> DataFrame:
        old, new = (dedup_downstream(rows.select(*STAGED_COLUMNS)).select("id", F.struct(*STAGED_COLUMNS).alias(side))
                    for rows, side in ((before, "old"), (after, "new")))
        change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                  .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
        return old.join(new, "id", "full").select("id", change.alias("change")).where("change is not null")
