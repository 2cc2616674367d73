"""Consecutive row numbers in a sort order, without funnelling rows through one task.

A window with no partition (``row_number() OVER (ORDER BY ...)``) runs in a
single task.  Here the rows are range-partitioned on the sort keys (plus a
unique tie-break so that equal keys can still be split across partitions),
sorted inside each partition, and numbered locally; each partition's offset is
the total of the partitions before it.  Only one count per partition reaches
the Spark driver side of the plan, so the offsets table is bounded by the partition
count and is safe to broadcast.  The staged rows are checkpointed so the count
pass and the numbering pass see the same partition contents even if a task is
retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.session import ensure_checkpoint_dir

_PID = "__nr_pid"
_LOCAL = "__nr_local"
_TIE = "__nr_tie"
_OFFSET = "__nr_offset"


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def _restart_per_group(staged: DataFrame, offsets: DataFrame, within: Sequence[str], name: str) -> DataFrame:
    """Positions counted from each group's first row.

    A group's rows are contiguous in the range-partitioned order and may span
    several partitions.  Its rows are numbered within each partition, so no
    window holds more than one partition's share of a group.  Only the first
    group of a partition can have begun earlier: where such groups begin is
    aggregated first, so what is carried over is one row per partition.
    """
    keys = [f"__nr_w{i}" for i in range(len(within))]
    placed = staged.select(_PID, _LOCAL, *[F.col(c).alias(k) for c, k in zip(within, keys, strict=True)]) \
        .join(F.broadcast(offsets), _PID).withColumn("__nr_at", F.col(_OFFSET) + F.col(_LOCAL))
    heads = placed.where(F.col(_LOCAL) == 0).select(F.col(_PID).alias("__nr_hpid"), F.col("__nr_at").alias("__nr_hat"),
                                                   *[F.col(k).alias(k + "h") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(k + "h")) for k in keys]
    begun = placed.join(F.broadcast(heads), same, "left_semi").groupBy(*keys).agg(F.min("__nr_at").alias("__nr_from"))
    carried = begun.join(F.broadcast(heads), same).select(
        "__nr_hpid", *[k + "h" for k in keys], (F.col("__nr_hat") - F.col("__nr_from")).alias("__nr_carried"))
    rank = F.row_number().over(Window.partitionBy(_PID, *within).orderBy(_LOCAL)) - 1
    of_head = [F.col(_PID) == F.col("__nr_hpid")] + [
        F.col(c).eqNullSafe(F.col(k + "h")) for c, k in zip(within, keys, strict=True)]
    return staged.withColumn(name, rank).join(F.broadcast(carried), of_head, "left") \
        .withColumn(name, F.col(name) + F.coalesce("__nr_carried", F.lit(0))) \
        .drop("__nr_hpid", "__nr_carried", *[k + "h" for k in keys])


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "position", start: int = 1,
                within: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in the given order.

    ``order`` holds column names (ascending, NULLs last) or sort expressions.
    Rows that tie on every sort key take their numbers in an unspecified order.
    With ``within``, numbering restarts at ``start`` for each group of those
    columns; groups come first in the range-partitioned order and are split
    across tasks, so no group is ever gathered into one.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(c).asc_nulls_last() for c in within] + _sort_cols(order)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    staged = (
        tied.repartitionByRange(max(1, partitions), *keys, F.col(_TIE))
        .sortWithinPartitions(*keys, F.col(_TIE))
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    offsets = (
        staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(_OFFSET, F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select(_PID, _OFFSET)
    )
    if within:
        numbered = _restart_per_group(staged, offsets, within, name)
    else:
        numbered = staged.join(F.broadcast(offsets), _PID).withColumn(name, F.col(_OFFSET) + F.col(_LOCAL))
    return numbered.withColumn(name, (F.col(name) + F.lit(start)).cast("long")).drop(_PID, _LOCAL, _TIE, _OFFSET)
