"""The course of the competition: running totals and the leader after each race.

Running values over all races are taken in two steps, within blocks of race ids
and then over one row per block, so that neither a house that enters a third of
all races nor the race list as a whole has to pass through one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.functions.scoring import POINTS_BY_PLACE, place_points
from sheetflow.session import stored

HOUSE = ["house_id", "house_name"]

#: Race ids in a block.
BLOCK = 100_000


def _running(rows: DataFrame, value: str, fold: Callable[[str], Column], combine: Callable[[Column, Column], Column],
             within: Sequence[str] = (), details: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``running``: ``value`` folded over the races so far, per group of ``within`` (never NULL).

    ``fold`` is an aggregate; ``combine`` joins its results for earlier blocks (NULL if none) and for this one.
    ``details`` are rows to join to each group; they meet the few block totals first, and not every row.
    """
    blocks = rows.withColumn("_block", F.expr(f"race_id DIV {BLOCK}"))
    totals = blocks.groupBy(*within, "_block").agg(fold(value).alias("_total"))
    before = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*within, "_block", fold("_total").over(before).alias("_before"))
    if details is not None:
        earlier = earlier.join(details, list(within))
    own = fold(value).over(Window.partitionBy(*within, "_block").orderBy("race_id"))
    return blocks.withColumn("_own", own).join(earlier, [*within, "_block"]) \
        .withColumn("running", combine(F.col("_before"), F.col("_own"))).drop("_block", "_before", "_own")


def standings_history(placements: DataFrame, houses: DataFrame, races: DataFrame,
                      scale: Sequence[int] = POINTS_BY_PLACE) -> DataFrame:
    """Every house's points and running total after each race it entered, and whether it then led.

    Houses, points and repeated rows count as in ``scoring.house_standings``.
    The leader has the highest total of all houses placed so far; ties go to the
    smaller house id, then name (NULL last).
    """
    race_rows = races.groupBy(F.col("id").alias("race_id")).agg(F.count(F.lit(1)).alias("_races"))
    house_rows = houses.groupBy(F.col("id").alias("house_id"), "house_name").agg(F.count(F.lit(1)).alias("_houses"))
    # Joined before they are summed, entries are moved by race only once.
    points = placements.where("house_id IS NOT NULL").join(race_rows, "race_id").groupBy("race_id", "house_id").agg(
        F.sum(place_points("place", scale) * F.col("_races")).alias("_points"))
    totals = _running(stored(points, "points"), "_points", F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + own,
                      within=["house_id"], details=house_rows)
    history = stored(totals.select(*HOUSE, "race_id", (F.col("_points") * F.col("_houses")).cast("long").alias("race_points"),
                                   (F.col("running") * F.col("_houses")).cast("long").alias("total_points")), "history")
    # Totals never fall, so the least standing over all rows so far is the present leader's.
    standing = F.struct((-F.col("total_points")).alias("behind"), "house_id", F.col("house_name").isNull().alias("unnamed"),
                        "house_name")
    return _running(history.withColumn("_standing", standing), "_standing", F.min, F.least).select(
        *HOUSE, "race_id", "race_points", "total_points", F.col("_standing").eqNullSafe(F.col("running")).alias("leads"))
