"""Durable homes for workbooks and ingested tables.

``WorkbookStore``
    A collection of workbooks as grid rows (``workbook, tab, row_no, cells``).
    A version holds either every tab or only the tabs that it replaces, with a
    small list of them; a tab is read from the newest version that holds it.
    A version is marked committed only after every file is in place, so a
    failed write leaves the old tabs whole, and a job may read the store while
    writing to it (which a plain Parquet overwrite of its own input cannot do).

``TableCatalog``
    Typed tables created from tabs or JSON files, one namespace per workbook
    or folder.  Tables are stored as rows of typed cells plus a column list,
    so tables of any shape share one dataset, with one folder per table name.
    Creation is append-only: a commit adds a version holding only the new
    tables, and an existing name is never replaced.

Both keep their versions under ``<root>/v=<number>``; a version counts once it
holds a ``_COMMITTED`` marker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sheetflow.functions.text import ascii_lower
from sheetflow.sources.tabs import CELL_SCHEMA, TAB_KEYS

_MARKER = "_COMMITTED"

TYPED_CELL = "struct<long_value: bigint, double_value: double, text_value: string, time_value: timestamp_ntz>"
TABLE_ROWS_SCHEMA = f"namespace string, row_no bigint, values array<{TYPED_CELL}>"
TABLE_COLUMNS_SCHEMA = "namespace string, table_name string, position bigint, column_name string, type string"

_REPLACED_SCHEMA = "workbook string, tab string, version bigint"

_VALUE_FIELD = {"BIGINT": "long_value", "DOUBLE": "double_value", "STRING": "text_value",
                "TIMESTAMP": "time_value"}


class Versions:
    """Numbered version folders under a root on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self) -> list[int]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
                if self._fs.exists(self._Path(status.getPath(), _MARKER)):
                    found.append(int(name[2:]))
        return sorted(found)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def next_version(self) -> int:
        root = self._Path(self.root)
        taken = [0]
        if self._fs.exists(root):
            for status in self._fs.listStatus(root):
                name = status.getPath().getName()
                if name.startswith("v=") and name[2:].isdigit():
                    taken.append(int(name[2:]))
        return max(taken) + 1

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def mounted(self, path: str) -> str | None:
        """``path`` as tasks can open it themselves, if its file system is mounted."""
        address = self._fs.makeQualified(self._Path(path)).toUri()
        return address.getPath() if address.getScheme() == "file" else None

    def mark(self, version: int) -> None:
        self._fs.create(self._Path(self.path(version), _MARKER), True).close()

    def latest(self) -> str | None:
        """Path of the newest committed version, if any."""
        versions = self.committed()
        return self.path(versions[-1]) if versions else None


class WorkbookStore:
    """Workbooks as versioned grid rows; see the module notes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = Versions(spark, root)
        self.root = self._versions.root

    def current_version(self) -> int | None:
        versions = self._versions.committed()
        return versions[-1] if versions else None

    def next_version(self) -> int:
        """A number for ``replace_tabs``, for callers that first put something of their own beside the version."""
        return self._versions.next_version()

    def cells(self, version: int | None = None) -> DataFrame:
        """Grid rows of a version (the current one by default); empty if nothing was committed.

        Spark broadcasts the list of tabs replaced since the last whole version while it is small.  After very
        many replacements, ``commit(cells())`` makes one whole version again.
        """
        held = [v for v in self._versions.committed() if version is None or v <= version]
        whole = [v for v in held if self._versions.exists(f"{self._versions.path(v)}/cells")]
        changes = [self._versions.path(v) for v in held
                   if v >= (whole or [0])[-1] and self._versions.exists(f"{self._versions.path(v)}/changes")]
        rows = self.spark.createDataFrame([], CELL_SCHEMA)
        if whole:
            rows = self.spark.read.schema(CELL_SCHEMA).parquet(f"{self._versions.path(whole[-1])}/cells")
        if not changes:
            return rows
        replaced = self.spark.read.schema(_REPLACED_SCHEMA).parquet(*[f"{path}/replaced" for path in changes]) \
            .groupBy(*TAB_KEYS).agg(F.max("version").alias("_newest"))
        changed = self.spark.read.schema(f"{CELL_SCHEMA}, version bigint").parquet(*[f"{path}/changes" for path in changes])
        rows = changed if not whole else rows.withColumn("version", F.lit(0).cast("long")).unionByName(changed)
        if not whole and len(changes) == 1:
            return rows.drop("version")
        keys = [rows[k] == replaced[k] for k in TAB_KEYS]
        return rows.join(replaced, [*keys, F.col("version") < F.col("_newest")], "left_anti").drop("version")

    def replaced(self, version: int) -> DataFrame:
        """The grid rows that ``replace_tabs`` wrote as ``version``."""
        return self.spark.read.schema(CELL_SCHEMA).parquet(f"{self._versions.path(version)}/changes")

    def _write(self, cells: DataFrame, path: str, *more: Column) -> None:
        rows = cells.select("workbook", "tab", F.col("row_no").cast("long"), "cells", *more)
        rows.sortWithinPartitions(*TAB_KEYS, "row_no").write.mode("errorifexists").parquet(path)

    def commit(self, cells: DataFrame) -> int:
        """Write ``cells`` as the next whole version and make it current."""
        version = self._versions.next_version()
        self._write(cells, f"{self._versions.path(version)}/cells")
        self._versions.mark(version)
        return version

    def replace_tabs(self, new_tabs: DataFrame, base: DataFrame | None = None,
                     measure: Sequence[tuple[str, str]] = (), version: int | None = None) -> int | tuple[int, dict]:
        """Commit whole tabs, each replacing the one of its name; all other tabs stay as they are.

        Only the new tabs are written.  ``base`` gives other contents to replace them in, which are then copied.
        With ``measure``, the grid rows and header length of those (workbook, tab) pairs are counted while the
        version is written (``df.observe``, no second scan) and returned as ``{(workbook, tab): (rows, columns)}``.
        """
        version = self._versions.next_version() if version is None else version
        path = self._versions.path(version)
        if base is not None:
            self._write(base, f"{path}/cells")
        observation = Observation("tab_extent")
        metrics = []
        for i, (workbook, tab) in enumerate(measure):
            in_tab = (F.col("workbook") == workbook) & (F.col("tab") == tab)
            metrics += [F.sum(F.when(in_tab & (F.col("row_no") > 0), 1).otherwise(0)).alias(f"rows_{i}"),
                        F.max(F.when(in_tab & (F.col("row_no") == 0), F.size("cells"))).alias(f"cols_{i}")]
        number = F.lit(version).cast("long").alias("version")
        self._write(new_tabs.observe(observation, *metrics) if metrics else new_tabs, f"{path}/changes", number)
        self.spark.read.schema(_REPLACED_SCHEMA).parquet(f"{path}/changes").distinct().write.parquet(f"{path}/replaced")
        self._versions.mark(version)
        if not metrics:
            return version
        found = observation.get
        return version, {pair: (found[f"rows_{i}"], found[f"cols_{i}"]) for i, pair in enumerate(measure)}

    def tables(self, version: int) -> TableCatalog:
        """The typed tables loaded from a version's tabs."""
        return TableCatalog(self.spark, f"{self._versions.path(version)}/tables")

    def tab(self, workbook: str, tab: str, version: int | None = None) -> DataFrame:
        """One tab's grid rows."""
        return self.cells(version).where((F.col("workbook") == workbook) & (F.col("tab") == tab))


class TableCatalog:
    """Typed tables per namespace, append-only; see the module notes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = Versions(spark, root)
        self.root = self._versions.root

    def _parts(self, part: str) -> list[str]:
        return [f"{self._versions.path(v)}/{part}" for v in self._versions.committed()]

    def rows(self, table_name: str) -> DataFrame:
        """The rows of that table in every namespace, read from its own folders."""
        escaped = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils \
            .escapePathName(table_name)
        paths = [p for p in self._parts(f"rows/table_name={escaped}") if self._versions.exists(p)]
        if not paths:
            return self.spark.createDataFrame([], TABLE_ROWS_SCHEMA)
        return self.spark.read.schema(TABLE_ROWS_SCHEMA).parquet(*paths)

    def columns(self) -> DataFrame:
        paths = self._parts("columns")
        if not paths:
            return self.spark.createDataFrame([], TABLE_COLUMNS_SCHEMA)
        return self.spark.read.schema(TABLE_COLUMNS_SCHEMA).parquet(*paths)

    def names(self) -> DataFrame:
        """``(namespace, table_name)`` of every table."""
        return self.columns().select("namespace", "table_name").distinct()

    def taken(self, offered: DataFrame) -> DataFrame:
        """Those of the ``(namespace, table_name)`` rows whose name a table already has, ignoring ASCII case."""
        held = self.names().select("namespace", ascii_lower("table_name").alias("_fold"))
        return offered.select("namespace", "table_name").distinct().withColumn("_fold", ascii_lower("table_name")) \
            .join(held, ["namespace", "_fold"], "left_semi").select("namespace", "table_name")

    def append(self, rows: DataFrame, columns: DataFrame) -> None:
        """Add tables under names that are not ``taken``."""
        version = self._versions.next_version()
        path = self._versions.path(version)
        columns.select("namespace", "table_name", F.col("position").cast("long"), "column_name", "type") \
            .write.mode("errorifexists").parquet(f"{path}/columns")
        # Rebalancing gives a table name as many files as its size needs, however many tasks computed its rows.
        rows.select("namespace", "table_name", F.col("row_no").cast("long"),
                    F.col("values").cast(f"array<{TYPED_CELL}>")) \
            .hint("rebalance", F.col("table_name")).sortWithinPartitions("table_name", "namespace", "row_no") \
            .write.mode("errorifexists").partitionBy("table_name").parquet(f"{path}/rows")
        self._versions.mark(version)

    def table(self, namespace: str, table_name: str) -> DataFrame:
        """One table as a typed DataFrame, rows in their original order."""
        cols = (self.columns().where((F.col("namespace") == namespace) & (F.col("table_name") == table_name))
                .orderBy("position").collect())
        if not cols:
            raise KeyError(f"no table {table_name!r} in {namespace!r}")
        rows = self.rows(table_name).where(F.col("namespace") == namespace)
        picked = [F.get("values", int(c.position) - 1)[_VALUE_FIELD[c.type]].alias(c.column_name) for c in cols]
        return rows.orderBy("row_no").select(*picked)

    def register_views(self, namespace: str, table_names: Sequence[str] | None = None) -> list[str]:
        """Register each table of a namespace as a temporary view named after the table."""
        names = table_names or [r.table_name for r in
                                self.names().where(F.col("namespace") == namespace).collect()]
        for name in names:
            self.table(namespace, name).createOrReplaceTempView(name)
        return list(names)
