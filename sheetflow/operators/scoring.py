"""Scoring the competition over typed tables: joins, points, standings, detail.

Tables and columns:

* ``placements(race_id, house_id, place)``: the fact table, one row per entry.
* ``houses(id, house_name, ...)`` and ``races(id, name)``: dimensions whose ids
  may repeat; a repeated id multiplies the joined rows, as an inner join does.

Every function takes optional ``by`` columns (for example ``workbook``) that
all inputs share; they become part of every join key and group, so many
independent competitions are scored in one job.

Standings never join the full fact table to the house dimension.  Placements
are first weighted by how many race rows carry their race id and summed per
house id (partial aggregation happens before the shuffle, so a house that enters
a tenth of all races costs no more than any other), and only the per-house
totals meet the house rows.  The result is exactly that of the three-way inner
join followed by ``GROUP BY house_id, house_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.functions.scoring import POINTS_BY_PLACE, place_points
from sheetflow.operators.joins import salted_join
from sheetflow.operators.numbering import number_rows
from sheetflow.session import tasks_for


def _keys(left: DataFrame, right: DataFrame, by: Sequence[str], pairs: Sequence[tuple[str, str]]):
    cond = [left[c] == right[c] for c in by]
    cond += [left[a] == right[b] for a, b in pairs]
    return cond


def project_rename(houses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """House columns as the standings name them, repeated rows kept."""
    return houses.select(*by, F.col("id").alias("house_id"), F.col("house_name"))


def score_placements(placements: DataFrame, scale: Sequence[int] = POINTS_BY_PLACE) -> DataFrame:
    """Every placement with its points (0 for places off the scale and NULL)."""
    return placements.withColumn("points", place_points("place", scale))


def join_dimension(placements: DataFrame, houses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Placements paired with each house row of the same id; NULL and unknown ids drop out."""
    h = houses.select(*by, F.col("id").alias("_hid"), "house_name")
    p = placements.select(*by, "race_id", "house_id", "place")
    joined = p.join(h, _keys(p, h, by, [("house_id", "_hid")]), "inner")
    return joined.select(*[p[c] for c in by], p["race_id"], p["house_id"], p["place"], h["house_name"])


def join_key_only(placements: DataFrame, races: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Placements whose race exists, one row per matching race row, taking no race column.

    A true inner join, not an existence test: a race id listed twice gives the
    placement twice.
    """
    r = races.select(*by, F.col("id").alias("_rid"))
    p = placements.select(*by, "race_id", "house_id", "place")
    joined = p.join(r, _keys(p, r, by, [("race_id", "_rid")]), "inner")
    return joined.select(*[p[c] for c in by], p["race_id"], p["house_id"], p["place"])


def join_star(placements: DataFrame, races: DataFrame, houses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The fact table joined to both dimensions, attributes taken from each."""
    p = placements.select(*by, "race_id", "house_id", "place")
    r = races.select(*[F.col(c).alias("_r_" + c) for c in by], F.col("id").alias("_rid"), F.col("name"))
    h = houses.select(*[F.col(c).alias("_h_" + c) for c in by], F.col("id").alias("_hid"), F.col("house_name"))
    pr = p.join(r, [p[c] == r["_r_" + c] for c in by] + [p["race_id"] == r["_rid"]], "inner")
    prh = pr.join(h, [pr[c] == h["_h_" + c] for c in by] + [pr["house_id"] == h["_hid"]], "inner")
    return prh.select(*by, F.col("_rid").alias("race_id"), "name", F.col("_hid").alias("house_id"),
                      "house_name", "place")


def placements_denormalized(placements: DataFrame, races: DataFrame, houses: DataFrame,
                            by: Sequence[str] = (), scale: Sequence[int] = POINTS_BY_PLACE,
                            ordered: bool = True) -> DataFrame:
    """Each placement with race name, house name and points, by race then place (NULL last)."""
    detail = join_star(placements, races, houses, by).withColumn("points", place_points("place", scale))
    if not ordered:
        return detail
    return detail.orderBy(*[F.col(c).asc_nulls_last() for c in by], F.col("race_id").asc_nulls_last(),
                          F.col("place").asc_nulls_last(), F.col("house_id").asc_nulls_last(),
                          F.col("name").asc_nulls_last(), F.col("house_name").asc_nulls_last())


def _race_weights(races: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per race id with the number of race rows that carry it."""
    return races.groupBy(*by, F.col("id").alias("race_id")).agg(F.count(F.lit(1)).alias("_race_rows"))


def _house_rows(houses: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per (house id, name) with the number of house rows that carry it."""
    return houses.groupBy(*by, F.col("id").alias("house_id"), F.col("house_name")) \
        .agg(F.count(F.lit(1)).alias("_house_rows"))


def _per_house(placements: DataFrame, races: DataFrame | None, by: Sequence[str],
               scale: Sequence[int]) -> DataFrame:
    """Points and joined-row counts per house id, before the house dimension is applied."""
    p = placements.select(*by, "race_id", "house_id", place_points("place", scale).alias("_points")) \
        .where(F.col("house_id").isNotNull())
    if races is None:
        weighted = p.withColumn("_w", F.lit(1).cast("long"))
    else:
        w = _race_weights(races, by)
        weighted = p.join(w, list(by) + ["race_id"], "inner").withColumnRenamed("_race_rows", "_w")
    return weighted.groupBy(*by, "house_id").agg(
        F.sum(F.col("_points") * F.col("_w")).alias("_pts"), F.sum("_w").alias("_n"))


def apply_house_rows(per_house: DataFrame, houses: DataFrame, by: Sequence[str]) -> DataFrame:
    """Standings from per-house-id totals (``_pts``, ``_n``): one row per matching house row group."""
    hr = _house_rows(houses, by)
    joined = per_house.join(hr, list(by) + ["house_id"], "inner")
    return joined.select(
        *by, "house_id", "house_name",
        (F.col("_pts") * F.col("_house_rows")).cast("long").alias("total_points"),
        (F.col("_n") * F.col("_house_rows")).cast("long").alias("races_participated"),
    )


def group_sum(placements: DataFrame, houses: DataFrame, by: Sequence[str] = (),
              scale: Sequence[int] = POINTS_BY_PLACE) -> DataFrame:
    """Total points per (house id, house name) over placements joined to houses."""
    return apply_house_rows(_per_house(placements, None, by, scale), houses, by) \
        .select(*by, "house_id", "house_name", "total_points")


def group_count(placements: DataFrame, houses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Joined placement rows per (house id, house name): rows, not distinct races."""
    return apply_house_rows(_per_house(placements, None, by, POINTS_BY_PLACE), houses, by) \
        .select(*by, "house_id", "house_name", "races_participated")


def standings_unordered(placements: DataFrame, houses: DataFrame, races: DataFrame,
                        by: Sequence[str] = (), scale: Sequence[int] = POINTS_BY_PLACE) -> DataFrame:
    """House standings without the final sort."""
    return apply_house_rows(_per_house(placements, races, by, scale), houses, by)


def standings_order(by: Sequence[str] = ()):
    """Sort order of the standings: best total first, then house id, then name (NULL last)."""
    return [*[F.col(c).asc_nulls_last() for c in by], F.col("total_points").desc(),
            F.col("house_id").asc_nulls_last(), F.col("house_name").asc_nulls_last()]


def house_standings(placements: DataFrame, houses: DataFrame, races: DataFrame, by: Sequence[str] = (),
                    scale: Sequence[int] = POINTS_BY_PLACE) -> DataFrame:
    """Total points and placement count per house, best first.

    Houses with no kept placement are absent; ``races_participated`` counts
    joined rows, so a house placing twice in one race counts twice.
    """
    return standings_unordered(placements, houses, races, by, scale).orderBy(*standings_order(by))


def ranked_standings(placements: DataFrame, houses: DataFrame, races: DataFrame,
                     scale: Sequence[int] = POINTS_BY_PLACE) -> DataFrame:
    """Standings with a 1-based ``position`` in the standings order, no gaps or repeats."""
    s = standings_unordered(placements, houses, races, (), scale)
    numbered = number_rows(s, standings_order(()), name="position")
    return numbered.select("position", "house_id", "house_name", "total_points")


def ranked_detail(placements: DataFrame, races: DataFrame, houses: DataFrame,
                  scale: Sequence[int] = POINTS_BY_PLACE) -> DataFrame:
    """Detail rows with a 1-based ``position`` in race, place (NULL last), house order."""
    d = placements_denormalized(placements, races, houses, (), scale, ordered=False)
    numbered = number_rows(d, ["race_id", "place", "house_id", "name", "house_name"], name="position")
    return numbered.select("position", "race_id", "name", "house_id", "house_name", "place", "points")


def head_to_head(placements: DataFrame, houses: DataFrame, races: DataFrame) -> DataFrame:
    """How often each of two houses that met in a race finished ahead of the other.

    A house's result in a race is its best place of 1 or more; placements of
    unknown races and houses do not count.  One row per pair that met, with
    ``house_id`` below ``other_id``: ``races_met, wins, losses, ties``.
    """
    # Known ids are looked up in hash tables, so a house with very many placements needs no more memory than others.
    tasks = tasks_for(placements)
    known = salted_join(placements.select("race_id", "house_id", "place").where("place >= 1"),
                        houses.select("id").hint("shuffle_hash"), "house_id", "id", "left_semi", ["race_id"])
    run = races.select(F.col("id").alias("race_id")).repartition(tasks, "race_id").hint("shuffle_hash")
    entries = known.join(run, "race_id", "left_semi")
    results = entries.groupBy("race_id", "house_id").agg(F.min("place").alias("result"))
    others = results.select("race_id", F.col("house_id").alias("other_id"), F.col("result").alias("other_result"))
    pairs = results.join(others, "race_id").where("house_id < other_id") \
        .select("house_id", "other_id", F.signum(F.col("other_result") - F.col("result")).cast("byte").alias("ahead"))
    return pairs.repartition(tasks, "house_id", "other_id").groupBy("house_id", "other_id").agg(
        F.count(F.lit(1)).alias("races_met"), F.count_if(F.col("ahead") > 0).alias("wins"),
        F.count_if(F.col("ahead") < 0).alias("losses"), F.count_if(F.col("ahead") == 0).alias("ties"))


def student_house_roster(students: DataFrame, memberships: DataFrame, houses: DataFrame,
                         placements: DataFrame, races: DataFrame) -> DataFrame:
    """Each student with each house they belong to and that house's standing.

    Students are taken once per id (repeated ids are copies); a membership is a
    distinct (student id, house id) pair, so a student listed in two houses
    appears twice.  Memberships whose student or house is unknown drop out; a
    house id with two names gives a row per name.  ``total_points`` is the
    house's standing total, NULL when the house has no scored placement.
    """
    s = students.dropDuplicates(["id"]).select("id", "student_id", "first_name", "last_name", "grade")
    m = memberships.select("id", "house_id").where(F.col("house_id").isNotNull()).distinct()
    h = houses.select(F.col("id").alias("house_id"), "house_name").distinct()
    standing = standings_unordered(placements, houses, races).select("house_id", "house_name", "total_points")
    joined = s.join(m, "id").join(h, "house_id")
    with_points = joined.join(standing, [joined["house_id"] == standing["house_id"],
                                         joined["house_name"].eqNullSafe(standing["house_name"])], "left")
    return with_points.select(s["id"], "student_id", "first_name", "last_name", "grade", joined["house_id"],
                              joined["house_name"], "total_points")


# Reference SQL (DuckDB dialect) over tables named placements, houses and races.


def points_case_sql(place: str = "place") -> str:
    """The points of a place column, in SQL."""
    return f"CASE WHEN {place} BETWEEN 1 AND {len(POINTS_BY_PLACE)} THEN {list(POINTS_BY_PLACE)}[{place}] ELSE 0 END"


PROJECT_RENAME_SQL = "SELECT id AS house_id, house_name FROM houses"

PLACE_POINTS_SQL = f"""
SELECT race_id, house_id, place, CAST({points_case_sql()} AS BIGINT) AS points FROM placements
"""

JOIN_DIMENSION_SQL = """
SELECT p.race_id, p.house_id, p.place, h.house_name
FROM placements AS p JOIN houses AS h ON p.house_id = h.id
"""

JOIN_KEY_ONLY_SQL = """
SELECT p.race_id, p.house_id, p.place
FROM placements AS p JOIN races AS r ON p.race_id = r.id
"""

JOIN_STAR_SQL = """
SELECT r.id AS race_id, r.name, h.id AS house_id, h.house_name, p.place
FROM placements AS p JOIN races AS r ON p.race_id = r.id JOIN houses AS h ON p.house_id = h.id
"""

GROUP_SUM_SQL = f"""
SELECT h.id AS house_id, h.house_name,
       CAST(SUM({points_case_sql('p.place')}) AS BIGINT) AS total_points
FROM placements AS p JOIN houses AS h ON p.house_id = h.id
GROUP BY h.id, h.house_name
"""

GROUP_COUNT_SQL = """
SELECT h.id AS house_id, h.house_name, CAST(COUNT(*) AS BIGINT) AS races_participated
FROM placements AS p JOIN houses AS h ON p.house_id = h.id
GROUP BY h.id, h.house_name
"""

HEAD_TO_HEAD_SQL = """
WITH result AS (
    SELECT race_id, house_id, min(place) AS best FROM placements
    WHERE place > 0 AND race_id IN (SELECT id FROM races) AND house_id IN (SELECT id FROM houses)
    GROUP BY ALL
)
SELECT a.house_id, b.house_id AS other_id, count(*) AS races_met, count(*) FILTER (a.best < b.best) AS wins,
       count(*) FILTER (a.best > b.best) AS losses, count(*) FILTER (a.best = b.best) AS ties
FROM result AS a JOIN result AS b ON a.race_id = b.race_id AND a.house_id < b.house_id
GROUP BY ALL
"""
