"""Data-quality report over the placement facts: what the standings drop or cannot score.

The standings are inner joins, so orphan and NULL keys vanish silently, and a
place outside the points scale scores 0 without complaint.  This report lists
each such placement with its issue, plus every race whose places are not
exactly 1..k each once.  Placements move once by race, for unknown races and for
the places of each race, and once spread by house, for unknown houses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.functions.scoring import POINTS_BY_PLACE
from sheetflow.operators.joins import salted_join
from sheetflow.session import tasks_for


def placement_anomalies(placements: DataFrame, races: DataFrame, houses: DataFrame,
                        scale: Sequence[int] = POINTS_BY_PLACE) -> DataFrame:
    """One row per problem: ``race_id, house_id, place, issue``.

    Row issues (one row per placement row, repeats kept): ``unknown_race``,
    ``null_house``, ``unknown_house``, ``null_place``, ``off_scale`` (a place
    that scores 0).  Race issues (house_id and place NULL, or place set for a
    repeated place): ``repeated_place`` once per place used more than once in a
    race, ``place_gap`` when a race's distinct places are not 1..k.
    """
    p = placements.select("race_id", "house_id", "place")
    tasks = tasks_for(p)
    # Known ids are looked up in hash tables, so a house with very many placements needs no more memory than others.
    known_races = races.select(F.col("id").alias("race_id")).repartition(tasks, "race_id").hint("shuffle_hash")
    unknown_races = p.join(known_races, "race_id", "left_anti")
    unknown_houses = salted_join(p.where("house_id IS NOT NULL"), houses.select("id").hint("shuffle_hash"),
                                 "house_id", "id", "left_anti", ["race_id"])
    flags = {
        "null_house": F.col("house_id").isNull(),
        "null_place": F.col("place").isNull(),
        "off_scale": ~F.col("place").between(1, len(scale)),
    }
    issues = F.array_compact(F.array(*[F.when(found, F.lit(issue)) for issue, found in flags.items()]))
    columns = ["race_id", "house_id", "place"]
    row_issues = p.select(*columns, F.explode(issues).alias("issue")) \
        .unionByName(unknown_races.select(*columns, F.lit("unknown_race").alias("issue"))) \
        .unionByName(unknown_houses.select(*columns, F.lit("unknown_house").alias("issue")))

    none = F.lit(None).cast("long")
    places = p.where(F.col("place").isNotNull()).repartition(tasks, "race_id") \
        .groupBy("race_id", "place").agg(F.count(F.lit(1)).alias("_n"))
    repeated = places.where("_n > 1").select("race_id", none.alias("house_id"), "place",
                                             F.lit("repeated_place").alias("issue"))
    races_run = places.groupBy("race_id").agg(F.count(F.lit(1)).alias("_places"), F.min("place").alias("_low"),
                                              F.max("place").alias("_top"))
    gaps = races_run.where("_low != 1 OR _top != _places").select(
        "race_id", none.alias("house_id"), none.alias("place"), F.lit("place_gap").alias("issue"))
    return row_issues.unionByName(repeated).unionByName(gaps)


# Reference SQL (DuckDB dialect) over tables named placements, races and houses.
PLACEMENT_ANOMALIES_SQL = """
SELECT race_id, house_id, place, 'unknown_race' AS issue FROM placements
WHERE race_id NOT IN (SELECT id FROM races WHERE id IS NOT NULL)
UNION ALL
SELECT race_id, house_id, place, 'null_house' FROM placements WHERE house_id IS NULL
UNION ALL
SELECT race_id, house_id, place, 'unknown_house' FROM placements
WHERE house_id IS NOT NULL AND house_id NOT IN (SELECT id FROM houses WHERE id IS NOT NULL)
UNION ALL
SELECT race_id, house_id, place, 'null_place' FROM placements WHERE place IS NULL
UNION ALL
SELECT race_id, house_id, place, 'off_scale' FROM placements WHERE place IS NOT NULL AND place NOT BETWEEN 1 AND 6
UNION ALL
SELECT race_id, NULL, place, 'repeated_place' FROM placements WHERE place IS NOT NULL
GROUP BY race_id, place HAVING count(*) > 1
UNION ALL
SELECT race_id, NULL, NULL, 'place_gap' FROM placements WHERE place IS NOT NULL
GROUP BY race_id HAVING min(place) <> 1 OR max(place) <> count(DISTINCT place)
"""
