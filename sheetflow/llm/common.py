"""Helpers shared by the corpus operators: stored intermediates, bounded samples, Arrow column functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sheetflow.session import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later readers all see the same rows, whatever executors are lost, and
    Spark knows the stored size when it plans joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, chosen by a hash of ``keys``.

    The choice depends on the keys alone, not on how rows are partitioned.
    """
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(1_000_000)) < int(1_000_000 * size / total))


def without(df: DataFrame, names) -> list[str]:
    """Columns of ``df`` that none of ``names`` would replace, compared as Spark does, without case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def add_columns(df: DataFrame, fields: list[T.StructField],
                make: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """Add columns computed from Arrow batches; a column of the same name is replaced.

    ``make`` runs once in each task and returns a function from a batch to one
    list of values per field.  All other columns pass through untouched.
    """
    names = [f.name for f in fields]
    kept = without(df, names)
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            new = [pa.array(v, type=t) for v, t in zip(compute(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + new, names=kept + names)

    return df.mapInArrow(run, T.StructType([df.schema[c] for c in kept] + fields))


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = 256) -> Iterator[tuple[int, list]]:
    """The values of a column as Python objects, a few rows at a time, with the first row's position."""
    values = batch.column(column)
    for start in range(0, len(values), size):
        yield start, values.slice(start, size).to_pylist()


def in_blocks(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Deal rows (key, row, members) so that any two of a key's ``members`` rows meet in some (key, p, q).

    Keys of up to ``size`` members stay whole.  ``block`` tells the two sides of p != q apart.
    """
    blocks = F.ceil(F.col("members") / size).cast("int")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("row"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.withColumns({"p": F.least("block", "other"), "q": F.greatest("block", "other")}).drop("other", "members")
    return rows.repartition(shuffle_width(rows.sparkSession), key, "p", "q").sortWithinPartitions(key, "p", "q")


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each (key, p, q) of sorted batches."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        marks = np.stack([table[c].to_numpy() for c in (key, "p", "q")])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist()]
        for a, b in pairwise(cuts):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1]) if table.num_rows else None
    if rest is not None:
        yield rest
