"""Connected components of large graphs, as rounds of joins over a stored edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.llm.common import store


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of ``edges`` (a, b: long); component is the lowest node reached.

    Each round links every node's larger neighbours to its lowest one, then its smaller ones, so the number
    of rounds grows with the logarithm of the longest path.  Loops and repeated edges do no harm.
    """
    now = store(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = now.union(now.select("v", "u"))
        low = _lowest(both).withColumn("low", F.least("u", "low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        loops = now.where("u = v")
        low = _lowest(large)
        small = large.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        now = store(small.union(low.select("u", "low")).union(loops).distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v"))
    return nodes.groupBy("node").agg(F.min("component").alias("component"))
