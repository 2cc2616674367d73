"""Deal documents to shards of nearly equal bytes; documents with equal texts stay together.

Karmarkar-Karp differencing balances the shards: of all partial partitions, the
two whose fullest and emptiest shards differ most are combined, the fullest
shard of one with the emptiest of the other, until one partition is left.

The table itself is only aggregated.  A group of equal texts that holds more
than 1/ITEMS of all bytes is an item of its own; the others are put together by
hash into ITEMS bundles.  So differencing sees at most 2 * ITEMS items however
large the table is, and its result is small enough to be broadcast.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.llm.common import shuffle_width, store, without
from sheetflow.operators.numbering import number_rows

#: Bundles of small groups, and the most items of large ones.
ITEMS = 40_000


def difference(sizes: list[int], shards: int) -> np.ndarray:
    """The shard of every item by differencing; sums of ``sizes`` must fit in 64 bits."""
    heap = [(-size, item) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    partitions: dict[int, np.ndarray] = {}
    merges = []

    def most_uneven() -> tuple[int, np.ndarray]:
        spread, node = heapq.heappop(heap)
        if node in partitions:
            return node, partitions.pop(node)
        alone = np.zeros(shards, dtype=np.int64)
        alone[0] = -spread
        return node, alone

    while len(heap) > 1:
        (first, falling), (second, other) = most_uneven(), most_uneven()
        sums = falling + other[::-1]
        order = np.argsort(-sums, kind="stable")
        node = len(sizes) + len(merges)
        merges.append((first, second, order))
        partitions[node] = sums[order] - sums[order[-1]]
        heapq.heappush(heap, (-int(partitions[node][0]), node))
    shard_of = {len(sizes) + len(merges) - 1: np.arange(shards)}  # by place in a partition, from the last one back
    for node in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        first, second, order = merges[node - len(sizes)]
        places = np.empty(shards, dtype=np.int64)
        places[order] = shard_of.pop(node)
        shard_of[first], shard_of[second] = places, places[::-1]
    return np.array([shard_of[item][0] for item in range(len(sizes))], dtype=np.int32)


def _place_items(items: DataFrame, shards: int) -> DataFrame:
    """Add every item's shard; all items meet in one task, which their number allows."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=schema).sort_by([("large", "ascending"), ("item", "ascending")])
        found = table.append_column("shard", pa.array(difference(table["bytes"].to_pylist(), shards), type=pa.int32()))
        yield from found.drop_columns("bytes").to_batches()

    schema = pa.schema([("large", pa.bool_()), ("item", pa.int64()), ("bytes", pa.int64())])
    return items.repartition(1).mapInArrow(place, "large boolean, item long, shard int")


def assign_shards(docs: DataFrame, shards: int, overhead: int = 16, keep_text: bool = False) -> DataFrame:
    """Add size, shard (0 to ``shards`` - 1) and slot (from 0 within the shard, in order of doc_id).

    ``docs`` has doc_id and text.  A document's size is its text's UTF-8 bytes and ``overhead``.
    Null and empty texts have no bytes and form one group.  Repeated rows have equal texts, so they
    stay together, each with a slot of its own.  A group larger than a shard's share has a shard to itself,
    as far as possible.  An empty table gives no rows.  Other columns pass through, except
    that columns named size, shard or slot are replaced; the text is left out unless ``keep_text``.
    """
    text = F.coalesce("text", F.lit(""))
    kept = without(docs, ["size", "shard", "slot"] if keep_text else ["size", "shard", "slot", "text"])
    rows = docs.select(F.struct(*kept).alias("row"), (F.octet_length(text) + overhead).cast("long").alias("size"),
                       F.xxhash64(text).alias("key"))
    groups = store(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "text-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large, bundle = F.col("bytes") > total / ITEMS, F.pmod("key", F.lit(ITEMS))
    items = groups.groupBy(large.alias("large"), F.when(large, F.col("key")).otherwise(bundle).alias("item")) \
        .agg(F.sum("bytes").alias("bytes"))
    placed = store(_place_items(items, shards), "shard-items")
    alone = placed.where("large").select(F.col("item").alias("key"), F.col("shard").alias("own_shard"))
    bundled = placed.where("NOT large").select(F.col("item").alias("bundle"), F.col("shard").alias("bundle_shard"))
    dealt = rows.join(F.broadcast(alone), "key", "left").withColumn("bundle", bundle) \
        .join(F.broadcast(bundled), "bundle", "left") \
        .select("row", "size", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    numbered = number_rows(dealt, [F.col("row.doc_id").asc_nulls_last()], name="slot", start=0, within=["shard"])
    return numbered.select("row.*", "size", "shard", "slot")


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write the rows of ``assign_shards`` as Parquet, one folder ``shard=N`` each, in order of slot."""
    tasks = shuffle_width(dealt.sparkSession)
    dealt.repartitionByRange(tasks, "shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
