"""Standings and detail maintained from a stream of placement files.

Placements arrive as Parquet files in a folder; houses and races are fixed
tables.  Both jobs keep their progress in a checkpoint folder, so a stopped
and restarted query neither skips nor repeats a file.  Late and repeated rows
count like any other row: there is no watermark and nothing is dropped.

``run_standings_stream``
    Running points and joined-row counts per house id live in the state store
    (one row per house id, however many placements arrive).  Each micro-batch
    weights its placements by the number of race rows per race id, and after
    each update the full standings (state joined to the house rows) are
    published as a new committed version of a table, replacing the previous one.

``run_detail_stream``
    Each arriving placement yields one scored row per matching (race, house)
    pair, appended through the file sink, whose commit log makes every row
    appear exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.functions.scoring import place_points
from sheetflow.operators import scoring
from sheetflow.operators.joins import salted_inner_join
from sheetflow.sources.store import Versions

PLACEMENTS_SCHEMA = "race_id bigint, house_id bigint, place bigint"


def placement_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Placement files at ``source``, a folder or a path pattern, as a stream.

    A batch takes every file that has arrived, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(PLACEMENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _house_totals(stream: DataFrame, races: DataFrame) -> DataFrame:
    weights = races.groupBy(F.col("id").alias("race_id")).agg(F.count(F.lit(1)).alias("_w"))
    scored = stream.where(F.col("house_id").isNotNull()).select(
        "race_id", "house_id", place_points("place").alias("_points"))
    return scored.join(weights, "race_id").groupBy("house_id").agg(
        F.sum(F.col("_points") * F.col("_w")).alias("_pts"), F.sum("_w").alias("_n"))


def published_standings(spark: SparkSession, output: str) -> DataFrame:
    """The most recently published standings, best first."""
    latest = Versions(spark, output).latest()
    if latest is None:
        return spark.createDataFrame([], "house_id bigint, house_name string, total_points bigint, "
                                         "races_participated bigint")
    return spark.read.parquet(f"{latest}/standings").orderBy(*scoring.standings_order())


def run_standings_stream(spark: SparkSession, source: str, houses: DataFrame, races: DataFrame,
                         checkpoint: str, output: str, available_now: bool = True,
                         files_per_batch: int | None = None):
    """Start (and with ``available_now`` run to the end of the available files) the standings query."""
    totals = _house_totals(placement_stream(spark, source, files_per_batch), races)
    versions = Versions(spark, output)

    def publish(batch: DataFrame, epoch: int) -> None:
        # Every publish takes a fresh version, so a replayed batch never touches earlier files.
        standings = scoring.apply_house_rows(batch, houses, ())
        version = versions.next_version()
        standings.write.mode("errorifexists").parquet(f"{versions.path(version)}/standings")
        versions.mark(version)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def scored_detail(stream: DataFrame, races: DataFrame, houses: DataFrame, salt_buckets: int = 8) -> DataFrame:
    """Each placement joined to every race row and house row of its ids, with points.

    The house join is salted: streaming micro-batches run without adaptive skew
    handling, and one house may enter a large share of all races.
    """
    r = races.select(F.col("id").alias("_rid"), "name")
    h = houses.select(F.col("id").alias("_hid"), "house_name")
    with_race = stream.join(r, stream["race_id"] == r["_rid"], "inner")
    both = salted_inner_join(with_race, h, "house_id", "_hid", salt_buckets, ["race_id"])
    return both.select(F.col("_rid").alias("race_id"), "name", F.col("_hid").alias("house_id"), "house_name",
                       "place", place_points("place").alias("points"))


def run_detail_stream(spark: SparkSession, source: str, races: DataFrame, houses: DataFrame, checkpoint: str,
                      output: str, available_now: bool = True, files_per_batch: int | None = None,
                      salt_buckets: int = 8):
    """Start (and with ``available_now`` run to the end of the available files) the detail query."""
    stream = placement_stream(spark, source, files_per_batch)
    detail = scored_detail(stream, races, houses, salt_buckets)
    writer = (detail.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
