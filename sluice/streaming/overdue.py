"""Alerts for loader hosts that commit nothing in time after a failed load.

A failed load is overdue when its host commits nothing within the delay after
it.  Ledger entries may arrive in any order and commits however late, so an
alert can be withdrawn again.

Time is cut into stretches as long as the delay.  A commit can only save failed
loads of its own stretch (those before it) and of the stretch before (those at
most the delay earlier).  The last commit in a stretch and the first one in the next
therefore decide every failed load, and a host with any number of commits
leaves one small row per stretch.

Each micro-batch adds its failed loads and its commits to what is stored and then
appends to the log of alerts what differs from it.  Storing a failed load or a
commit twice changes nothing, so a batch that is repeated after a restart, even
one that had stored only a part, neither loses an alert nor raises it twice.
Nothing stored is ever replaced or removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.sources.schemas import LOAD_LEDGER

DELAY = dt.timedelta(minutes=60)
ALERT = ["load_id", "batch_id", "loader_host", "loaded_at", "due_at"]
COMMITS = "loader_host string, stretch bigint, last_commit timestamp, next_commit timestamp, newest_load timestamp"
LOADS = "load_id bigint, batch_id string, loader_host string, loaded_at timestamp, due_at timestamp, stretch bigint"
LOG = "load_id bigint, batch_id string, loader_host string, loaded_at timestamp, due_at timestamp, raised boolean, batch bigint"


def failed_loads(ledger: DataFrame, delay: dt.timedelta = DELAY) -> DataFrame:
    """Each failed load once, with the time by which its host must have committed something."""
    return ledger.where("status = 'failed' and loaded_at is not null").select(
        *ALERT[:4], (F.col("loaded_at") + F.lit(delay)).alias("due_at"),
        _stretch("loaded_at", delay).alias("stretch")).distinct()


def commits_by_stretch(ledger: DataFrame, delay: dt.timedelta = DELAY) -> DataFrame:
    """For each host and stretch: its last commit, the first of the next stretch, and the newest load seen.

    Rows of parts of a ledger can be combined by greatest, least and greatest value.
    """
    commit = F.when(F.col("status") == "committed", F.col("committed_at"))
    at, none = _stretch("committed_at", delay), F.lit(None).cast("timestamp")
    marks = F.array(F.struct(at.alias("stretch"), commit.alias("last_commit"), none.alias("next_commit")),
                    F.struct((at - 1).alias("stretch"), none.alias("last_commit"), commit.alias("next_commit")))
    return _combined(ledger.select("loader_host", F.col("loaded_at").alias("newest_load"), F.inline(marks)))


def _stretch(column: str, delay: dt.timedelta):
    return F.floor(F.unix_micros(column) / F.lit(delay // dt.timedelta(microseconds=1)))


def _combined(commits: DataFrame) -> DataFrame:
    return commits.groupBy("loader_host", "stretch").agg(
        F.max("last_commit").alias("last_commit"), F.min("next_commit").alias("next_commit"),
        F.max("newest_load").alias("newest_load"))


def overdue_loads(failed: DataFrame, commits: DataFrame) -> DataFrame:
    """The failed loads that were due by the newest load of any host and that no commit saved."""
    now = commits.agg(F.max("newest_load").alias("now"))
    saved = F.coalesce(F.col("loaded_at") < F.col("last_commit"), F.lit(False)) | F.coalesce(
        F.col("next_commit") <= F.col("due_at"), F.lit(False))
    return (failed.join(F.broadcast(now), F.col("due_at") <= F.col("now"))  # one row
            .join(_combined(commits).drop("newest_load"), ["loader_host", "stretch"], "left")
            .where(~saved).select(*ALERT).distinct())


def current_alerts(log: DataFrame) -> DataFrame:
    """The alerts that were raised and not withdrawn since."""
    latest = log.groupBy(*ALERT).agg(F.max_by("raised", "batch").alias("raised"))
    return latest.where("raised").select(*ALERT)


def watch_loads(stream: DataFrame, folder: str, delay: dt.timedelta = DELAY, available_now: bool = True) -> StreamingQuery:
    """Keep the log of alerts in ``folder`` up to date with a stream of ledger entries.

    Each batch reads the failed loads and the commits by stretch again, which are
    a small part of the ledger, and never the ledger itself.
    """
    spark = stream.sparkSession

    def add(name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{folder}/{name}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        add("loads", failed_loads(batch, delay))
        add("commits", commits_by_stretch(batch, delay))
        loads, commits = (spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in (("loads", LOADS), ("commits", COMMITS)))
        both = overdue_loads(loads, commits).withColumn("now", F.lit(True)).unionByName(
            read_alerts(spark, folder).withColumn("now", F.lit(False)))
        changed = both.groupBy(*ALERT).agg(F.bool_or("now").alias("raised"), F.count("*").alias("n")).where("n = 1")
        add("alerts", changed.drop("n").withColumn("batch", F.lit(batch_id).cast("bigint")))

    add("alerts", spark.createDataFrame([], LOG))  # a log to read before the first alert
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that stand now."""
    return current_alerts(spark.read.schema(LOG).parquet(f"{folder}/alerts"))


def ledger_stream(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """Ledger files appended under ``folder`` as a stream, with the fixed schema."""
    reader = spark.readStream.schema(LOAD_LEDGER)
    return (reader.option("pathGlobFilter", file_glob) if file_glob else reader).parquet(folder)
