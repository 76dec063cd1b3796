"""The partitioned Parquet warehouse the jobs write to.

A warehouse is a root folder that must already exist (it stands for the
database; a missing root is an error, never created).  Tables are folders
under it:

=================  ==========================================  ==============
table              layout                                      write mode
=================  ==========================================  ==============
raw_events         ``load_month=<yyyyMM>/<load>/``             append
staging            ``job_run_id=<J>/``                         replace window
quarantine         ``job_run_id=<J>/``                         replace window
production         ``job_run_id=<J>/``                         replace window
releases           ``version=<V>/job_run_id=<J>/``             new version
summaries          ``job_run_id=<J>/``                         replace window
run_stats          ``window_month=<yyyyMM>/<attempt>/``        append
load_ledger        ``loaded_month=<yyyyMM>/<entry>/``          append, latest
                                                               state per load
=================  ==========================================  ==============

Every write goes to a folder of its own (a window's partition, a load's
batch, an attempt), so writers running side by side never share Spark's
temporary output folder and lose nothing.  A window's partition is replaced
as a whole, also by a run that has no rows for it.  Files that are replaced or
dropped leave their table and are kept under ``_replaced`` (see `Folders`).

Appends are written to a hidden folder first and moved under their months when
complete.  `Warehouse.compact` merges a month's appends into few files: it
writes them to a hidden folder of the month and then adds a numbered note to the
table's ``_merges`` folder that says which appends they stand for.  Readers follow
the latest note, so they see either the old files or the new ones, and appends
that the note doesn't name are read beside them.  The merged appends stay where
they are, for readers that had already begun; SQL names, which stand for the
plain folders, read the same rows from them.

Windows of production can also be published as a named release.  Its rows are
written beside what readers see, and one note then shows all its windows at
once.  The versions below stay, so `Warehouse.withdraw_release` can show them
again.  Replacing or dropping a window in production itself ends its releases.
SQL names don't show releases.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import list_folders_in_few_tasks
from sluice.sources.folders import Folders
from sluice.sources.schemas import (
    ENVELOPE, LOAD_LEDGER, QUARANTINE_TABLE, RUN_STATS, STAGING_TABLE, WINDOW_SUMMARIES,
)

WINDOW_TABLES = ("staging", "quarantine", "production", "summaries")
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "raw_events": ENVELOPE,
    "staging": STAGING_TABLE,
    "quarantine": QUARANTINE_TABLE,
    "production": STAGING_TABLE,
    "releases": STAGING_TABLE,
    "summaries": WINDOW_SUMMARIES,
    "run_stats": RUN_STATS,
    "load_ledger": LOAD_LEDGER,
}
# Folder-level partition columns of each table, outermost first.
PARTITIONS: dict[str, list[tuple[str, T.DataType]]] = {
    "raw_events": [("load_month", T.IntegerType())],
    "staging": [("job_run_id", T.StringType())],
    "quarantine": [("job_run_id", T.StringType())],
    "production": [("job_run_id", T.StringType())],
    "releases": [("version", T.StringType()), ("job_run_id", T.StringType())],
    "summaries": [("job_run_id", T.StringType())],
    "run_stats": [("window_month", T.IntegerType())],
    "load_ledger": [("loaded_month", T.IntegerType())],
}
# The time that decides the month of a row of an appended table.
MONTH_OF = {"raw_events": "loaded_at", "run_stats": "window_start", "load_ledger": "loaded_at"}
# Rows of a merged file, about.
MERGED_FILE_ROWS = 200_000


# Names under which SQL users find the tables.
SQL_NAMES = {
    "raw_events": "raw.raw_events",
    "staging": "raw.stg_events",
    "quarantine": "quarantine.raw_events",
    "run_stats": "statistics.stg_events",
    "production": "production.stg_events",
}


RUN_ID_PATTERN = re.compile(r"^w\d{12}$")


def checked_run_id(job_run_id: str) -> str:
    """A window run id (``w`` + 12 digits); anything else is refused before touching storage."""
    if not isinstance(job_run_id, str) or not RUN_ID_PATTERN.match(job_run_id):
        raise ValueError(f"not a window run id: {job_run_id!r}")
    return job_run_id


def by_window(rows: DataFrame) -> DataFrame:
    """``rows`` with those of a window brought together.

    REBALANCE lets adaptive execution split a hot window over several tasks and
    files instead of sending it to one task.
    """
    return rows.hint("rebalance", "job_run_id")


class StorageRootMissing(FileNotFoundError):
    """The warehouse root does not exist; it is never created implicitly."""


class Warehouse(Folders):
    """Tables of one write-audit-publish deployment under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        list_folders_in_few_tasks(spark)
        self._sql_names: dict[str, str] = {}

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A warehouse whose root is created now, explicitly (for a new deployment or a scratch run)."""
        wh = cls(spark, root)
        wh._mkdirs(wh.root)
        return wh

    # ------------------------------------------------------------ tables
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def partition_path(self, table: str, job_run_id: str) -> str:
        return f"{self.path(table)}/job_run_id={checked_run_id(job_run_id)}"

    def require_root(self) -> None:
        if not self.exists(self.root):
            raise StorageRootMissing(f"storage root {self.root} does not exist; create it first")

    def ensure_tables(self, names=("staging", "quarantine", "run_stats")) -> None:
        """Create missing table folders under an existing root."""
        self.require_root()
        for name in names:
            if not self.exists(self.path(name)):
                self._mkdirs(self.path(name))

    def schema(self, table: str) -> T.StructType:
        fields = list(TABLE_SCHEMAS[table].fields)
        names = {f.name for f in fields}
        fields += [T.StructField(n, t, True) for n, t in PARTITIONS[table] if n not in names]
        return T.StructType(fields)

    def read(self, table: str, keep_partition_columns: bool = False) -> DataFrame:
        """The table with its fixed schema; an absent or empty table has no rows."""
        schema = self.schema(table)
        cols = schema.fieldNames() if keep_partition_columns else TABLE_SCHEMAS[table].fieldNames()
        if not self.exists(self.path(table)):
            return self.spark.createDataFrame([], schema).select(*cols)
        rows = self._stored(table).select(*cols)
        return self._with_releases(rows) if table == "production" else rows

    def _stored(self, table: str) -> DataFrame:
        """The files that readers of an existing table see."""
        return self.spark.read.schema(self.schema(table)).option("basePath", self.path(table)).parquet(*self._folders(table))

    def raw_envelopes(self) -> DataFrame:
        """The raw table with its ``load_month`` partition column, so window reads prune by month."""
        return self.read("raw_events", keep_partition_columns=True).select(*ENVELOPE.fieldNames(), "load_month")

    def read_partition(self, table: str, job_run_id: str) -> DataFrame:
        return self.read(table).where(F.col("job_run_id") == job_run_id)

    def window_partitions(self, table: str) -> list[str]:
        """Run ids with a partition folder in ``table``."""
        prefix = "job_run_id="
        return sorted(n[len(prefix):] for n in self._children(self.path(table)) if n.startswith(prefix))

    # ------------------------------------------------------------ SQL
    def register_tables(self, names: dict[str, str] = SQL_NAMES) -> None:
        """Let SQL users read this warehouse's tables as ``database.table``.

        The names stand for the folders that `read` reads, so both always hold
        the same rows.  A name that another warehouse had moves here; its
        files stay.  This object refreshes a name after each of its writes.  Other
        sessions keep a table's file list for ``spark.sql.metadataCacheTTLSeconds``.
        """
        self.ensure_tables(tuple(names))
        for table, name in names.items():
            database = name.split(".")[0]
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_databases/{database}'")
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[table].fields)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{self.path(table)}'")
        self._sql_names = dict(names)

    def _written(self, table: str) -> None:
        """Show a write to SQL readers of this session.

        The session only forgets the table's files here and lists them when it is read:
        with thousands of windows, a list after each write takes longer than the write.
        """
        if table in self._sql_names:
            self.spark.sql(f"ALTER TABLE {self._sql_names[table]} SET LOCATION '{self.path(table)}'")
            self.spark.catalog.refreshByPath(self.path(table))  # tables that were cached

    # ------------------------------------------------------------ writes
    def replace_partition(self, table: str, job_run_id: str, rows: DataFrame, sort_by: str) -> None:
        """Make partition ``job_run_id`` of ``table`` hold exactly ``rows``.

        The partition ends empty when ``rows`` is empty.  Other partitions are not touched.
        """
        cols = [c for c in TABLE_SCHEMAS[table].fieldNames() if c != "job_run_id"]
        self.replace_folder(self.path(table), f"job_run_id={checked_run_id(job_run_id)}",
                            rows.select(*cols).sortWithinPartitions(sort_by).write)
        self._end_releases(table, [job_run_id])
        self._written(table)

    def replace_partitions(self, table: str, rows: DataFrame, empty_run_ids: list[str], sort_by: str,
                           gathered: bool = False) -> None:
        """Replace many window partitions in one job.

        ``empty_run_ids`` are windows of this run without rows for ``table``;
        they are dropped.  ``gathered`` rows come window by window from another
        table's partitions, so they are written by the tasks that read them.
        """
        rows = rows.select(*TABLE_SCHEMAS[table].fieldNames())
        replaced = self.replace_partitions_of(self.path(table), "job_run_id", (
            (rows if gathered else by_window(rows)).sortWithinPartitions("job_run_id", sort_by).write))
        self._end_releases(table, [name.removeprefix("job_run_id=") for name in replaced])
        self.drop_partitions(table, empty_run_ids)

    def move_partitions(self, source: str, target: str, run_ids: list[str]) -> None:
        """Take these windows' partitions out of ``source`` and make them those of ``target``, which has the same columns.

        Only folders move, however many rows they hold.  A move that stopped can be
        repeated for the windows that ``source`` still has.
        """
        names, present = [f"job_run_id={checked_run_id(r)}" for r in run_ids], set(self._children(self.path(target)))
        self.put_aside(self.path(target), [n for n in names if n in present])
        self._move_all(self.path(source), self.path(target), names)
        self._end_releases(target, run_ids)
        self._written(source)
        self._written(target)

    def drop_partitions(self, table: str, run_ids: list[str]) -> list[str]:
        """Take the listed window partitions that exist out of their table; returns their run ids."""
        if table not in WINDOW_TABLES:
            raise ValueError(f"{table} is not a window-partitioned table")
        run_ids = [checked_run_id(r) for r in run_ids]
        present = set(self.window_partitions(table))
        dropped = [r for r in run_ids if r in present]
        self.put_aside(self.path(table), [f"job_run_id={r}" for r in dropped])
        self._end_releases(table, run_ids)
        self._written(table)
        return dropped

    def drop_partition(self, table: str, job_run_id: str) -> bool:
        """Drop one window partition; an absent partition is not an error."""
        return bool(self.drop_partitions(table, [job_run_id]))

    # ------------------------------------------------------------ releases
    def publish_release(self, release: str, rows: DataFrame) -> None:
        """Show ``rows`` as the new version of their windows in production, all at once, and keep the versions before.

        The rows come window by window from another table's partitions.
        """
        self.ensure_tables(("production",))
        version = uuid.uuid4().hex
        (rows.select(*STAGING_TABLE.fieldNames()).sortWithinPartitions("job_run_id", "id")
         .write.partitionBy("job_run_id").parquet(f"{self.path('releases')}/version={version}"))
        windows = [n.removeprefix("job_run_id=") for n in self._children(f"{self.path('releases')}/version={version}")]
        versions = self._merges("releases")
        self._note_merges("releases", versions | {w: [*versions.get(w, []), [release, version]] for w in windows})

    def released_windows(self, release: str) -> dict[str, bool]:
        """The windows that have a version of ``release``, and whether production has another version of each."""
        plain = set(self.window_partitions("production"))
        return {w: w in plain or any(name != release for name, _ in versions)
                for w, versions in self._merges("releases").items() if any(name == release for name, _ in versions)}

    def withdraw_release(self, release: str, run_ids: list[str]) -> None:
        """Show the versions that these windows had without ``release``, all at once; a window without one disappears."""
        versions = self._merges("releases")
        left = {w: [v for v in versions[w] if v[0] != release] for w in run_ids if w in versions}
        if left:
            self._note_merges("releases", {w: v for w, v in (versions | left).items() if v})

    def _end_releases(self, table: str, run_ids: list[str]) -> None:
        """Let readers see these windows' own partitions in production again."""
        versions = self._merges("releases") if table == "production" and run_ids else {}
        if versions.keys() & set(run_ids):
            self._note_merges("releases", {w: v for w, v in versions.items() if w not in run_ids})

    def _with_releases(self, rows: DataFrame) -> DataFrame:
        """Rows of production, with the latest released version of each window in place of its own partition."""
        latest = [(w, v[-1][1]) for w, v in self._merges("releases").items()]
        if not latest:
            return rows
        # One short row for each window: some 50,000 a year.
        shown = F.broadcast(self.spark.createDataFrame(latest, "job_run_id string, version string"))
        released = self.spark.read.schema(self.schema("releases")).parquet(self.path("releases"))
        return rows.join(shown, "job_run_id", "left_anti").select(*rows.columns).unionByName(
            released.join(shown, ["job_run_id", "version"], "left_semi").select(*rows.columns))

    # ------------------------------------------------------------ appends
    def _append(self, table: str, rows: DataFrame, key: str, file_rows: int = 0) -> None:
        """Append rows as folder ``key`` under their months; each month's rows appear at once, when all are written."""
        self.require_root()
        month, incoming = PARTITIONS[table][0][0], self.new_incoming(self.path(table))
        (rows.select(*TABLE_SCHEMAS[table].fieldNames(), F.date_format(MONTH_OF[table], "yyyyMM").cast("int").alias(month))
         .write.option("maxRecordsPerFile", file_rows).partitionBy(month).parquet(incoming))
        for name in self._children(incoming):
            target = f"{self.path(table)}/{name}/{key}"
            if self.exists(target):  # a load that is repeated under its own name
                target = f"{self.path(table)}/{name}/{key}-{uuid.uuid4().hex}"
            self._mkdirs(f"{self.path(table)}/{name}")
            self._move(f"{incoming}/{name}", target)
        self._remove_incoming(incoming)
        self._written(table)

    def append_stats(self, rows: DataFrame) -> str:
        """Append statistics rows under a folder of their own; returns the attempt id."""
        attempt = uuid.uuid4().hex
        self._append("run_stats", rows.coalesce(1), attempt)
        return attempt

    def read_attempts(self, attempts: list[str]) -> DataFrame:
        """The statistics rows of some attempts, read from their own folders only."""
        folders = [f"{self.path('run_stats')}/window_month=*/{a}" for a in attempts]
        return (self.spark.read.schema(self.schema("run_stats")).option("basePath", self.path("run_stats")).parquet(*folders)
                .select(*RUN_STATS.fieldNames()))

    def append_raw(self, envelopes: DataFrame, chunk_rows: int, load: str | None = None) -> str:
        """Append envelopes under folder ``load`` (a new name when not given), in files of at most ``chunk_rows``.

        Returns the folder's name.
        """
        if chunk_rows <= 0:
            raise ValueError("chunk size must be positive")
        key = load or f"append-{uuid.uuid4().hex}"
        rows = envelopes.withColumn("_month", F.date_format("loaded_at", "yyyyMM")).hint("rebalance", "_month")
        self._append("raw_events", rows.sortWithinPartitions("_month", "loaded_at", "batch_id"), key, chunk_rows)
        return key

    def append_raw_batch(self, envelopes: DataFrame, batch_id: str, chunk_rows: int) -> None:
        """Append one load's envelopes into that load's own folder."""
        if chunk_rows <= 0:
            raise ValueError("chunk size must be positive")
        self._append("raw_events", envelopes, batch_id, chunk_rows)

    def write_ledger_rows(self, rows: DataFrame) -> None:
        """Append a load's ledger entry (a reservation or a final state) as one file in a new entry folder."""
        self.import_ledger(rows.coalesce(1))

    def import_ledger(self, rows: DataFrame) -> None:
        """Append an existing ledger as one new entry folder, written by as many tasks as ``rows`` has partitions."""
        self._append("load_ledger", rows, uuid.uuid4().hex)

    # ------------------------------------------------------------ merged appends
    def _merges(self, table: str) -> dict:
        """The latest note of a table.

        For an appended table: for each merged month folder, the hidden folder that
        holds its merged rows, and the appends it stands for.  For releases: for
        each window, the name and version of its releases, the latest last.
        """
        notes = f"{self.path(table)}/_merges"
        fs, p = self._fs_path(notes)
        versions = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
        versions = [v for v in versions if v.endswith(".json") and not v.startswith((".", "_"))]
        if not versions:
            return {}
        return json.loads("".join(r[0] for r in self.spark.read.text(f"{notes}/{versions[-1]}", wholetext=True).collect()))

    def _folders(self, table: str) -> list[str]:
        """The folders that readers of a table read."""
        merges = self._merges(table) if table in MONTH_OF else {}
        if not merges:
            return [self.path(table)]
        folders = []
        for month in self._children(self.path(table)):
            folder = f"{self.path(table)}/{month}"
            if month in merges:
                names = set(merges[month]["appends"])
                folders.append(f"{folder}/{merges[month]['folder']}")
                folders += [f"{folder}/{n}" for n in self._children(folder) if not n.startswith("_") and n not in names]
            elif not month.startswith("_"):
                folders.append(folder)
        return folders

    def compact(self, table: str, file_rows: int = MERGED_FILE_ROWS) -> list[str]:
        """Merge each month's appends into files of about ``file_rows`` rows; returns the month folders merged.

        No row changes.  A run that stops before its note leaves only a hidden
        folder behind, and the next run starts that month anew.  One run at a
        time may compact a table; appends and readers may go on meanwhile.
        """
        merged = []
        for month in sorted(m for m in self._children(self.path(table)) if not m.startswith("_")):
            merges, folder = self._merges(table), f"{self.path(table)}/{month}"
            appends = sorted(n for n in self._children(folder) if not n.startswith("_"))
            before = merges.get(month, {"folder": None, "appends": []})
            added = sorted(set(appends) - set(before["appends"]))
            if not added:
                continue
            source = [f"{folder}/{n}" for n in [*[before["folder"]] * bool(before["folder"]), *added]]
            rows = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(*source)
            files, target = -(-rows.count() // file_rows), f"_merged-{uuid.uuid4().hex}"
            # Ranges of time keep window reads to few files; the other columns split a time that many rows share.
            order = [MONTH_OF[table], *[c for c in ("hashed_json", "load_id", "created_at") if c in rows.columns]]
            rows.repartitionByRange(max(files, 1), *order).sortWithinPartitions(*order).write.parquet(f"{folder}/{target}")
            merges[month] = {"folder": target, "appends": appends}
            self._note_merges(table, merges)
            merged.append(month)
        return merged

    def _note_merges(self, table: str, merges: dict[str, dict]) -> None:
        """Make readers follow ``merges`` from now on: the note is written under a hidden name and then renamed."""
        notes = f"{self.path(table)}/_merges"
        fs, p = self._fs_path(notes)
        fs.mkdirs(p)
        version = len([s for s in fs.listStatus(p) if s.getPath().getName().endswith(".json")])
        hidden, final = f"{notes}/_{uuid.uuid4().hex}", f"{notes}/{version:010d}.json"
        stream = fs.create(self._fs_path(hidden)[1])
        stream.write(bytearray(json.dumps(merges).encode()))
        stream.close()
        self._move(hidden, final)

    def stored_files(self, table: str) -> DataFrame:
        """table_name, month (its first day), rows and files that hold them, for each month of an appended table."""
        rows = self._stored(table).select(F.trunc(MONTH_OF[table], "month").alias("month"), F.col("_metadata.file_path").alias("file"))
        return rows.groupBy("month", "file").agg(F.count("*").alias("n")).groupBy("month").agg(
            F.sum("n").alias("rows"), F.count("*").alias("files")).select(F.lit(table).alias("table_name"), "month", "rows", "files")

    def ledger_state(self) -> DataFrame:
        """The current entry of every load run: a final status wins over its reservation."""
        entries = self.read("load_ledger")
        final = (F.col("status") != "reserved").cast("int")
        rest = [c for c in LOAD_LEDGER.fieldNames() if c != "load_id"]
        best = entries.groupBy("load_id").agg(F.max(F.struct(final.alias("_final"), *rest)).alias("_b"))
        return best.select(*[F.col("load_id") if c == "load_id" else F.col(f"_b.{c}").alias(c)
                             for c in LOAD_LEDGER.fieldNames()])

    def import_table(self, table: str, rows: DataFrame) -> None:
        """Load existing rows into a window-partitioned table in one job."""
        cols = TABLE_SCHEMAS[table].fieldNames()
        (rows.select(*cols).hint("rebalance", "job_run_id")
         .write.mode("append").partitionBy("job_run_id").parquet(self.path(table)))
        self._written(table)
