"""Folders of column-oriented JSON tabs on any Hadoop file system.

Layout: ``<root>/v=<number>/folder=<folder>/title=<title>/part-*.txt``.  Each
line of a part file is one shard of the tab: a column-oriented JSON object
``{"column": {"label": value, ...}, ...}`` whose labels are global row numbers,
so shards can be written by different tasks and read in any order.  Shards
hold a bounded number of rows, so no task ever builds a whole tab in memory.

Writing tabs commits a new version that holds only those tabs and a small list
of them; a tab is read from the newest version that lists it.  So earlier files
of a written tab are no longer part of the folder, a failed write leaves the old
tab whole, and nothing is ever copied or deleted.  A tab has as many files as its
size needs, however many tasks rendered its shards.

JSON has one kind of number, so a version also keeps the column types of tabs
that were written with them, in ``_columns``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.sources.json_tabs import column_oriented_body, json_string
from sheetflow.sources.store import Versions

_LINES_SCHEMA = "value string, folder string, title string"
_COLUMNS_SCHEMA = "folder string, title string, position bigint, column_name string, type string"

DEFAULT_SHARD_ROWS = 2000


def json_text_of_typed(cell: Column) -> Column:
    """JSON text of a typed cell ``struct<long_value, double_value, text_value, ...>``; NULL for null.

    JSON has no infinity; a number beyond the range of a double reads back as one.
    """
    number = cell["double_value"].cast("string")
    return (F.when(cell["long_value"].isNotNull(), cell["long_value"].cast("string"))
            .when(cell["double_value"].isNotNull(), F.replace(number, F.lit("Infinity"), F.lit("1e999")))
            .when(cell["text_value"].isNotNull(), json_string(cell["text_value"])))


def shard_bodies(rows: DataFrame, keys: list[str], columns: Column | list[str], label: str,
                 json_values: str, shard_rows: int = DEFAULT_SHARD_ROWS) -> DataFrame:
    """Group labelled rows into bounded shards and render each as a column-oriented object.

    ``rows`` holds ``keys``, an integer ``label`` and ``json_values``
    (``array<string>``: JSON text per column).  ``columns`` is a list of names
    or an ``array<string>`` column shared by the rows of a key.
    """
    shared = isinstance(columns, list)
    shard = F.floor(F.col(label) / F.lit(shard_rows)).cast("long")
    staged = rows.withColumn("_names", F.lit(None) if shared else columns).withColumn("shard", shard)
    grouped = staged.groupBy(*keys, "shard").agg(
        F.array(*[F.lit(c) for c in columns]).alias("_names") if shared else F.first("_names").alias("_names"),
        F.array_sort(F.collect_list(F.struct(F.col(label).cast("long").alias("l"),
                                             F.col(json_values).alias("v")))).alias("_entries"))
    body = column_oriented_body(F.transform("_entries", lambda e: e["l"]), F.col("_names"),
                                F.transform("_entries", lambda e: e["v"]))
    return grouped.select(*keys, "shard", body.alias("body"))


def empty_tab_body(columns: Column) -> Column:
    """A column-oriented object with the given columns and no rows."""
    return F.concat(F.lit("{"), F.array_join(F.transform(columns, lambda c: F.concat(json_string(c), F.lit(":{}"))),
                                            ","), F.lit("}"))


# Characters that Spark encodes in the folder names of partition values.
_ENCODED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _partition_folder(column: str, value: str) -> str:
    return f"{column}=" + (_ENCODED.sub(lambda c: f"%{ord(c[0]):02X}", value) or "__HIVE_DEFAULT_PARTITION__")


def _write_files(lines: DataFrame, top: str) -> None:
    """Write sorted ``(value, folder, title)`` lines below the mounted folder ``top``, as Spark's partitioned text.

    Spark takes several milliseconds for each of a write's files, and there is at least one for every tab.  A file
    gets its name once it is whole, so a task that runs again replaces its own files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, hidden = f"part-{task.partitionId():05d}.txt", f".part-{task.taskAttemptId()}"
        tab, at, out = None, None, None
        for batch in batches:
            for value, *names in zip(*batch.columns, strict=True):
                names = [n.as_py() for n in names]
                if names != tab:
                    if out:
                        out.close()
                        os.replace(f"{at}/{hidden}", f"{at}/{name}")
                    tab, at = names, "/".join([top, *map(_partition_folder, ("folder", "title"), names)])
                    os.makedirs(at, exist_ok=True)
                    out = open(f"{at}/{hidden}", "wb")
                out.write(value.as_buffer())
                out.write(b"\n")
        if out:
            out.close()
            os.replace(f"{at}/{hidden}", f"{at}/{name}")
        yield from ()

    lines.mapInArrow(write, "done boolean").collect()


class JsonFolder:
    """Column-oriented JSON tabs under a root; see the module notes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = Versions(spark, self.root)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` whose version ``v`` is the newest one of their tab."""
        tabs = self._paths("_tabs")
        if len(tabs) == 1:
            return rows.drop("v")
        newest = self.spark.read.option("basePath", self.root).parquet(*tabs).groupBy("folder", "title") \
            .agg(F.max("v").alias("_newest"))
        older = [rows["folder"] == newest["folder"], rows["title"] == newest["title"], F.col("v") < F.col("_newest")]
        return rows.join(newest, older, "left_anti").drop("v")

    def _paths(self, part: str = "") -> list[str]:
        return [f"{self._versions.path(v)}/{part}" for v in self._versions.committed()]

    def _lines(self) -> DataFrame:
        paths = self._paths()
        if not paths:
            return self.spark.createDataFrame([], _LINES_SCHEMA)
        return self._newest(self.spark.read.schema(f"{_LINES_SCHEMA}, v bigint").option("basePath", self.root).text(paths))

    def columns(self) -> DataFrame:
        """``(folder, title, position, column_name, type)`` of the tabs written with their types."""
        paths = self._paths("_columns")
        if not paths:
            return self.spark.createDataFrame([], _COLUMNS_SCHEMA)
        return self._newest(self.spark.read.schema(f"{_COLUMNS_SCHEMA}, v bigint").option("basePath", self.root).parquet(*paths))

    def write(self, shards: DataFrame, tabs: DataFrame | None = None, columns: DataFrame | None = None,
              one_tab: bool = False) -> int:
        """Commit ``(folder, title, body)`` shards as whole tabs, replacing those tabs; returns the version.

        ``tabs`` may give the written ``(folder, title)`` pairs, so that tabs without shards are replaced too.
        ``columns`` gives the written tabs' types, as ``columns()`` returns them.  Shards of ``one_tab`` stay in
        the tasks that made them.
        """
        version = self._versions.next_version()
        path = self._versions.path(version)
        lines = shards.select(F.col("body").alias("value"), "folder", "title")
        if not one_tab:
            lines = lines.hint("rebalance", F.col("folder"), F.col("title"))
        mounted = self._versions.mounted(path)
        if mounted:
            os.makedirs(mounted)
            _write_files(lines.sortWithinPartitions("folder", "title"), mounted)
        else:
            lines.write.mode("errorifexists").partitionBy("folder", "title").text(path)
        written = self.spark.read.schema(_LINES_SCHEMA).text(path) if tabs is None else tabs
        written.select("folder", "title").distinct().write.parquet(f"{path}/_tabs")
        types = self.spark.createDataFrame([], _COLUMNS_SCHEMA) if columns is None else columns
        types.write.parquet(f"{path}/_columns")
        self._versions.mark(version)
        return version

    def read(self) -> DataFrame:
        """All shards as ``(folder, title, shard, body)``; shard numbers are unique, not ordered."""
        return self._lines().select("folder", "title", F.monotonically_increasing_id().alias("shard"),
                                    F.col("value").alias("body"))
