"""Workbooks kept as folders of header-first CSV tabs, the form a spreadsheet exports.

Layout: ``<root>/<title>/v=<number>/part-*.csv``.  Writing a tab sorts the
rows, writes every part with a header line and every field quoted (so blank
cells, NULLs and one-column tabs survive), never trims spaces, and commits the
version only when all parts are in place; the newest committed version is the
tab.  A failed write therefore leaves the old tab whole.

Reading returns text exactly as stored: blanks are ``""``, cells may hold
quotes, commas and newlines (parts are read whole, ``multiLine``), and
``row_no`` gives sheet order: part files are numbered in write order and rows
keep their order inside each file.  A header that repeats a name is refused.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators.numbering import number_rows
from sheetflow.sources.store import Versions
from sheetflow.sources.tabs import CELL_SCHEMA

# The number that Spark gives a part file; it has five digits or more.
_PART_NUMBER = r"part-([0-9]+)[^/]*$"

_CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def title_folder(title: str) -> str:
    """The folder name of a tab: the title percent-encoded, so glob characters and ``/`` are safe.

    Spark treats read paths as globs, so a raw ``Meet Log [1]`` could be
    written but not read back.
    """
    return quote(title, safe=" ")


class CsvWorkbook:
    """One workbook of CSV tabs under a root folder; see the module notes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, title: str) -> Versions:
        if not title:
            raise ValueError("a tab needs a title")
        return Versions(self.spark, f"{self.root}/{title_folder(title)}")

    def write_tab(self, title: str, df: DataFrame, order: Sequence | None = None) -> int:
        """Create or replace a tab with a table, header first; returns the committed version."""
        if len(set(df.columns)) != len(df.columns):
            raise ValueError(f"tab {title!r} would repeat a header name: {df.columns}")
        versions = self._versions(title)
        version = versions.next_version()
        ordered = df.orderBy(*order) if order else df
        text = ordered.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
        (text.write.mode("errorifexists").options(quoteAll="true", **_CSV_OPTIONS)
         .csv(versions.path(version)))
        versions.mark(version)
        return version

    def tabs(self) -> list[str]:
        """Titles of the tabs that have a committed version."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        titles = [unquote(s.getPath().getName()) for s in fs.listStatus(path) if s.isDirectory()]
        return sorted(t for t in titles if self._versions(t).committed())

    def _latest(self, title: str) -> str:
        latest = self._versions(title).latest()
        if latest is None:
            raise KeyError(f"no tab {title!r} in {self.root}")
        return latest

    def _parts(self, title: str) -> list[str]:
        latest = self._latest(title)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(latest)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        parts = [str(s.getPath()) for s in fs.listStatus(path)]
        return sorted((p for p in parts if re.search(_PART_NUMBER, p)),
                      key=lambda p: int(re.search(_PART_NUMBER, p)[1]))

    def header(self, title: str) -> list[str]:
        """The raw header cells of a tab: the first line of its first part."""
        parts = self._parts(title)
        if not parts:
            return []
        first = self.spark.read.options(**{**_CSV_OPTIONS, "header": "false"}).csv(parts[0]).first()
        return [] if first is None else ["" if c is None else c for c in first]

    def _cells(self, title: str, width: int) -> DataFrame:
        """Data rows as ``row_no`` and ``c0..c{width-1}`` text columns, blanks as ``""``."""
        data = self.spark.read.options(**_CSV_OPTIONS).schema(
            ", ".join(f"`c{i}` string" for i in range(max(width, 1)))).csv(self._latest(title))
        part = F.regexp_extract(F.input_file_name(), _PART_NUMBER, 1).cast("long")
        placed = data.withColumn("_part", part).withColumn("_seq", F.monotonically_increasing_id())
        numbered = number_rows(placed, ["_part", "_seq"], name="row_no")
        return numbered.select("row_no", *[F.coalesce(F.col(f"c{i}"), F.lit("")).alias(f"c{i}")
                                           for i in range(width)])

    def read_tab(self, title: str) -> DataFrame:
        """The tab as text: ``row_no`` (1-based sheet order) and one STRING column per header cell."""
        names = self.header(title)
        if len(set(names)) != len(names):
            raise ValueError(f"tab {title!r} repeats a header name: {names}")
        return self._cells(title, len(names)).select(
            "row_no", *[F.col(f"c{i}").alias(n) for i, n in enumerate(names)])

    def to_grid(self, workbook: str) -> DataFrame:
        """Every tab as grid rows ``(workbook, tab, row_no, cells)``, header as row 0."""
        grid = self.spark.createDataFrame([], CELL_SCHEMA)
        for title in self.tabs():
            names = self.header(title)
            header = self.spark.createDataFrame([(workbook, title, 0, names)], CELL_SCHEMA)
            body = self._cells(title, len(names)).select(
                F.lit(workbook).alias("workbook"), F.lit(title).alias("tab"), "row_no",
                F.array(*[F.col(f"c{i}") for i in range(len(names))]).alias("cells"))
            grid = grid.unionByName(header).unionByName(body)
        return grid
