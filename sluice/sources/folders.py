"""Tables' folders: listing, moving and replacing them in any store that Spark reaches.

A folder that gives way to another, or leaves its table, is not deleted: it moves
below ``_replaced`` under the root, where its owner can look at it and clear it.
New files are written completely to a hidden folder before they take their place,
so a write that fails changes nothing, and rows may be read from the very folder
that they replace.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrameWriter, SparkSession

#: Folders that move side by side; a table can have tens of thousands.
MOVES_AT_ONCE = 16


class Folders:
    """Folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def _fs_path(self, path: str):
        p = self._path_class(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _mkdirs(self, path: str) -> None:
        fs, p = self._fs_path(path)
        fs.mkdirs(p)

    def _move(self, source: str, target: str) -> None:
        fs, p = self._fs_path(source)
        to = self._path_class(target)
        if fs.exists(to) or not fs.rename(p, to):
            raise FileExistsError(f"cannot move {source} to {target}")

    def _move_all(self, source: str, target: str, names: list[str]) -> None:
        """Move folders from ``source`` to ``target``, where none of these names may exist."""
        fs, p = self._fs_path(source)
        there, to = set(self._children(target)), self._path_class(target)

        def move(name: str) -> None:
            if name in there or not fs.rename(self._path_class(p, name), self._path_class(to, name)):
                raise FileExistsError(f"cannot move {source}/{name} to {target}/{name}")

        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            list(pool.map(move, names))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def new_incoming(self, parent: str | None = None) -> str:
        """The name of a hidden folder for files on their way into a table."""
        return f"{parent or self.root}/_incoming/{uuid.uuid4().hex}"

    def _remove_incoming(self, incoming: str) -> None:
        """Delete what is left of a folder from `new_incoming` when its files have moved on."""
        fs, p = self._fs_path(incoming)
        fs.delete(p, True)

    def put_aside(self, parent: str, names: list[str]) -> None:
        """Take folders out of ``parent``, a folder below the root, and keep them under ``_replaced``."""
        if names:
            aside = f"{self.root}/_replaced/{uuid.uuid4().hex}{parent.removeprefix(self.root)}"
            self._mkdirs(aside)
            self._move_all(parent, aside, names)

    def replace_folder(self, parent: str, name: str, rows: DataFrameWriter) -> None:
        """Make ``rows`` the content of one folder."""
        incoming = self.new_incoming()
        rows.parquet(incoming)
        self._mkdirs(parent)
        self.put_aside(parent, [name] if self.exists(f"{parent}/{name}") else [])
        self._move(incoming, f"{parent}/{name}")

    def replace_partitions_of(self, parent: str, column: str, rows: DataFrameWriter) -> list[str]:
        """Replace the partitions of ``parent`` that have ``rows``, and no others; returns their folders' names."""
        incoming = self.new_incoming()
        rows.partitionBy(column).parquet(incoming)
        self._mkdirs(parent)
        names, present = self._children(incoming), set(self._children(parent))
        self.put_aside(parent, [n for n in names if n in present])
        self._move_all(incoming, parent, names)
        self._remove_incoming(incoming)
        return names
