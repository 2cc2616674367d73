"""Running standings against a plain replay of the races."""

from __future__ import annotations

import random

from sheetflow.operators import history, scoring


def test_history_equals_a_replay(spark, monkeypatch):
    monkeypatch.setattr(history, "BLOCK", 4)
    draw = random.Random(3)
    entries = [(draw.randrange(-3, 30), draw.choice([1, 1, 2, 3, 4, None]), draw.choice([1, 2, 3, 9, None]))
               for _ in range(120)]
    houses = [(1, "North"), (1, None), (2, "South"), (2, "South"), (3, "Elm")]
    races = [(i,) for i in range(-3, 28)] + [(5,)]
    tables = (spark.createDataFrame(entries, "race_id long, house_id long, place long"),
              spark.createDataFrame(houses, "id long, house_name string"), spark.createDataFrame(races, "id long"))
    want, totals = [], {}
    for race in sorted({r for r, in races}):
        gained = {}
        for r, house, place in entries:
            for h in houses:
                if r == race and h[0] == house:
                    points = (7 - place if place and place <= 6 else 0) * races.count((race,))
                    gained[h] = gained.get(h, 0) + points
        for h, points in gained.items():
            totals[h] = totals.get(h, 0) + points
        if totals:
            leader = min(totals, key=lambda h: (-totals[h], h[0], h[1] is None, h[1] or ""))
        want += [(*h, race, points, totals[h], h == leader) for h, points in gained.items()]
    got = [tuple(r) for r in history.standings_history(*tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    final = {(r.house_id, r.house_name): r.total_points for r in scoring.house_standings(*tables).collect()}
    assert final == totals


def test_rows_are_not_moved_by_race_to_find_the_leaders(spark):
    placements = spark.createDataFrame([(1, 7, 1), (1, 8, 2), (2, 8, 1)], "race_id long, house_id long, place long")
    houses = spark.createDataFrame([(7, "Ash"), (8, "Elm")], "id long, house_name string")
    races = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    found = history.standings_history(placements, houses, races)
    assert "hashpartitioning(race_id" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.house_id, r.race_id, r.total_points, r.leads) for r in found.collect()} == {
        (7, 1, 6, True), (8, 1, 5, False), (8, 2, 11, True)}
