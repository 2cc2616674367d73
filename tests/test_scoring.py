"""Scoring joins, points, standings and detail: a hand-worked case and reference SQL."""

from __future__ import annotations

from collections import defaultdict

import pytest

from conftest import duck_rows, same_bag
from sheetflow.operators import scoring as sc
from sheetflow.operators.quality import placement_anomalies


@pytest.fixture(scope="module")
def worked(spark):
    houses = spark.createDataFrame(
        [(10, "North"), (11, "South"), (12, "East"), (13, "West"), (14, "Idle")], "id bigint, house_name string")
    races = spark.createDataFrame(
        [(1, "Relay"), (2, "Relay"), (3, "Hurdles"), (4, "Unrun")], "id bigint, name string")
    placements = spark.createDataFrame(
        [(1, 10, 1), (1, 11, 2), (1, 10, 3), (2, 12, 1), (2, 10, 4), (2, 11, 6), (3, 13, 0), (3, 10, 5),
         (3, 13, 7), (3, 13, None), (9, 11, 1), (1, 99, 4), (None, 12, 1)],
        "race_id bigint, house_id bigint, place bigint")
    return placements, houses, races


def test_standings_hand_worked(worked):
    placements, houses, races = worked
    got = [tuple(r) for r in sc.house_standings(placements, houses, races).collect()]
    assert got == [(10, "North", 15, 4), (11, "South", 6, 2), (12, "East", 6, 1), (13, "West", 0, 3)]


def test_standings_repeated_race(spark, worked):
    placements, houses, races = worked
    races2 = races.union(spark.createDataFrame([(2, "Relay")], races.schema))
    got = [tuple(r) for r in sc.house_standings(placements, houses, races2).collect()]
    assert got == [(10, "North", 18, 5), (12, "East", 12, 2), (11, "South", 7, 3), (13, "West", 0, 3)]


def test_standings_repeated_house_and_null_name(spark, worked):
    placements, houses, races = worked
    extra = spark.createDataFrame([(10, "North"), (11, None), (11, "south")], houses.schema)
    got = [tuple(r) for r in sc.house_standings(placements, houses.union(extra), races).collect()]
    assert same_bag(got, [(10, "North", 30, 8), (11, "South", 6, 2), (11, None, 6, 2), (11, "south", 6, 2),
                          (12, "East", 6, 1), (13, "West", 0, 3)])


def test_detail_order_and_points(worked):
    placements, houses, races = worked
    got = [tuple(r) for r in sc.placements_denormalized(placements, races, houses).collect()]
    assert [(r[0], r[2], r[4], r[5]) for r in got] == [
        (1, 10, 1, 6), (1, 11, 2, 5), (1, 10, 3, 4), (2, 12, 1, 6), (2, 10, 4, 3), (2, 11, 6, 1),
        (3, 13, 0, 0), (3, 10, 5, 2), (3, 13, 7, 0), (3, 13, None, 0)]
    assert got[0][1] == "Relay" and got[0][3] == "North"


def test_standings_law(worked):
    placements, houses, races = worked
    total = sum(r.races_participated for r in sc.house_standings(placements, houses, races).collect())
    assert total == sc.placements_denormalized(placements, races, houses).count()


def test_ranked_positions_gapless(worked):
    placements, houses, races = worked
    got = [tuple(r) for r in sc.ranked_standings(placements, houses, races).orderBy("position").collect()]
    assert [r[0] for r in got] == [1, 2, 3, 4]
    assert [r[1] for r in got] == [10, 11, 12, 13]
    detail = sc.ranked_detail(placements, races, houses).orderBy("position").collect()
    assert [r.position for r in detail] == list(range(1, 11))
    assert detail[-1].place is None


def _load(spark, folder):
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("placements", "houses", "races")]


def _last(value):
    """Sorts None after everything else."""
    return value is None, value


def _paired(placements, houses, races):
    """Every placement with each race row and each house row of its ids, scored, in plain Python."""
    race_rows, house_rows = defaultdict(list), defaultdict(list)
    for r in races.select("id", "name").collect():
        race_rows[r.id].append(r.name)
    for r in houses.select("id", "house_name").collect():
        house_rows[r.id].append(r.house_name)
    return [(p.race_id, race, p.house_id, house, p.place, 7 - p.place if p.place in range(1, 7) else 0)
            for p in placements.select("race_id", "house_id", "place").collect()
            for race in race_rows.get(p.race_id, []) for house in house_rows.get(p.house_id, [])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_standings_and_detail_match_plain_python(spark, data_root, folder):
    p, h, r = _load(spark, f"{data_root}/{folder}")
    paired = _paired(p, h, r)
    totals = defaultdict(lambda: [0, 0])
    for _, _, house_id, house, _, points in paired:
        totals[house_id, house][0] += points
        totals[house_id, house][1] += 1
    standings = sorted([(*k, *v) for k, v in totals.items()], key=lambda x: (-x[2], x[0], _last(x[1])))
    assert [tuple(x) for x in sc.house_standings(p, h, r).collect()] == standings
    ranked = [tuple(x) for x in sc.ranked_standings(p, h, r).orderBy("position").collect()]
    assert ranked == [(i, *x[:3]) for i, x in enumerate(standings, start=1)]

    detail = sorted(paired, key=lambda x: (x[0], _last(x[4]), x[2], _last(x[1]), _last(x[3])))
    assert [tuple(x) for x in sc.placements_denormalized(p, r, h).collect()] == detail
    numbered = [tuple(x) for x in sc.ranked_detail(p, r, h).orderBy("position").collect()]
    assert numbered == [(i, *x) for i, x in enumerate(detail, start=1)]


def test_roster_hand_worked(spark, worked):
    placements, houses, races = worked
    # Made-up students: one in two houses, one listed twice, one in an unknown house, one in none.
    students = spark.createDataFrame([(1, "S1", "Ana", "Lee", 3), (1, "S1", "Ana", "Lee", 3), (2, "S2", "Bo", "Ng", 4),
                                      (3, "S3", "Cy", "Ode", 5), (4, "S4", "Di", "Poe", 6)],
                                     "id bigint, student_id string, first_name string, last_name string, grade bigint")
    memberships = spark.createDataFrame([(1, 10), (1, 10), (1, 14), (2, 11), (3, 99), (4, None), (8, 10)],
                                        "id bigint, house_id bigint")
    got = sc.student_house_roster(students, memberships, houses, placements, races)
    assert same_bag([(r.id, r.house_id, r.house_name, r.total_points) for r in got.collect()],
                    [(1, 10, "North", 15), (1, 14, "Idle", None), (2, 11, "South", 6)])


def test_anomalies_hand_worked(worked):
    placements, houses, races = worked
    got = [tuple(r) for r in placement_anomalies(placements, races, houses).collect()]
    assert same_bag(got, [
        (9, 11, 1, "unknown_race"), (None, 12, 1, "unknown_race"), (1, 99, 4, "unknown_house"),
        (3, 13, None, "null_place"), (3, 13, 0, "off_scale"), (3, 13, 7, "off_scale"),
        (2, None, None, "place_gap"), (3, None, None, "place_gap")])


@pytest.mark.parametrize("report", [sc.head_to_head, lambda p, h, r: placement_anomalies(p, r, h)])
def test_placements_of_one_house_are_spread_and_not_sorted(worked, report):
    plan = report(*worked)._jdf.queryExecution().toString()
    assert "ShuffledHashJoin [house_id" in plan and "__salt" in plan
    assert "SortMergeJoin [house_id" not in plan


@pytest.mark.parametrize("name", ["project_rename", "place_points", "join_dimension", "join_key_only",
                                  "join_star", "group_sum", "group_count"])
def test_unordered_queries_match_sql(spark, sf001, name):
    p, h, r = _load(spark, sf001)
    df = {
        "project_rename": lambda: sc.project_rename(h),
        "place_points": lambda: sc.score_placements(p),
        "join_dimension": lambda: sc.join_dimension(p, h),
        "join_key_only": lambda: sc.join_key_only(p, r),
        "join_star": lambda: sc.join_star(p, r, h),
        "group_sum": lambda: sc.group_sum(p, h),
        "group_count": lambda: sc.group_count(p, h),
    }[name]()
    sql = getattr(sc, name.upper() + "_SQL")
    assert same_bag([tuple(x) for x in df.collect()], duck_rows(sql, sf001))
