"""Tabs that other programs left as plain files: ``<workbook>/<tab>.csv`` and ``<folder>/<title>.json``.

One task reads a whole file.  A file is bounded by what a spreadsheet can hold,
so Spark spreads files over tasks, not parts of a file.  There may be very many
small files: on a file system that is mounted, tasks list the folders and open
the files themselves, at a small part of what Spark's reader takes for each.
"""

from __future__ import annotations

import csv
import io
import os
import sys
from collections.abc import Callable, Iterator
from itertools import batched
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetflow.sources.tabs import CELL_SCHEMA

#: Rows of a file that leave a task at once.
BATCH_ROWS = 2000


def _mounted_files(spark: SparkSession, top: str) -> DataFrame:
    """``(names, body)`` per file below the mounted folder ``top``, listed by tasks; ``body`` is NULL."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("name").to_pylist():
                # A checksum beside a file, as Hadoop leaves them, is no file of its own.
                found = [os.path.relpath(os.path.join(at, file), top).split("/")
                         for at, _, files in os.walk(os.path.join(top, name)) for file in files
                         if not (file.startswith(".") and file.endswith(".crc"))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["names"])

    tasks = 4 * spark.sparkContext.defaultParallelism
    folders = spark.createDataFrame([(entry.name,) for entry in os.scandir(top) if entry.is_dir()], "name string")
    return folders.repartition(tasks).mapInArrow(walk, "names array<string>").repartition(tasks) \
        .withColumn("body", F.lit(None).cast("string"))


def _listed_files(spark: SparkSession, root: str, depth: int) -> DataFrame:
    """``(names, body)`` per file below ``root``, which has ``depth`` names, on any Hadoop file system.

    Spark's reader leaves out files and folders whose names begin with a dot or an underscore.
    """
    # Spark gives paths as addresses, with special characters encoded.
    names = F.udf(lambda address: [unquote(name) for name in urlsplit(address).path.split("/")[depth + 1:]], "array<string>")
    return spark.read.text(root, wholetext=True, recursiveFileLookup=True).select(
        names("_metadata.file_path").alias("names"), F.col("value").alias("body"))


def _read(spark: SparkSession, root: str, rows: Callable[[list[str], str], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``rows`` makes of every file below ``root``, given the names of its path there and its whole text."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    path = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    top = path.toUri().getPath()
    mounted = path.toUri().getScheme() == "file"
    files = _mounted_files(spark, top) if mounted else _listed_files(spark, root, path.depth())
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for batch in batches:
                for names, body in zip(batch.column("names"), batch.column("body"), strict=True):
                    names, body = names.as_py(), body.as_py()
                    if mounted:
                        with open(os.path.join(top, *names), encoding="utf-8", errors="replace", newline="") as file:
                            body = file.read()
                    yield from rows(names, body)

        for some in batched(found(), BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), fields, strict=True)],
                                             schema=fields)

    return files.mapInArrow(run, schema)


def read_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Every ``<workbook>/<tab>.csv`` as grid rows ``(workbook, tab, row_no, cells)``, cells exactly as written.

    Rows of blanks and repeated header names stay; ``row_no`` counts from 0 in file order.
    """
    def rows(names: list[str], body: str) -> Iterator[tuple]:
        if len(names) == 2 and names[1].endswith(".csv"):
            csv.field_size_limit(sys.maxsize)
            for i, row in enumerate(csv.reader(io.StringIO(body, newline=""))):
                # A line without text is a row with one blank cell.
                yield names[0], names[1].removesuffix(".csv"), i, row or [""]

    return _read(spark, root, rows, CELL_SCHEMA)


def read_json_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``<folder>/<title>.json`` as ``(folder, title, shard, body)``.

    A title may be a directory of that name with one file per shard; ``shard`` is then the file's name,
    and shards follow each other in name order.
    """
    def rows(names: list[str], body: str) -> Iterator[tuple]:
        if len(names) > 1:
            yield names[0], names[1].removesuffix(".json"), names[2] if len(names) > 2 else "", body

    return _read(spark, root, rows, "folder string, title string, shard string, body string")
