"""Generators: ranges, uniqueness, valid keys, gapless places, partition independence, uniformity."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from sheetflow.operators import generators as gen
from sheetflow.plans import generator_jobs as jobs


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sequence_ids_edges(spark):
    assert rows(gen.sequence_ids(spark, 0, 5)) == []
    assert sorted(rows(gen.sequence_ids(spark, 4, 1250))) == [(1250,), (1251,), (1252,), (1253,)]
    top = (1 << 63) - 3
    assert sorted(r[0] for r in rows(gen.sequence_ids(spark, 3, top))) == [top, top + 1, top + 2]
    with pytest.raises(ValueError):
        gen.sequence_ids(spark, 4, top)


def test_random_int_range_and_partition_independence(spark):
    keys = spark.range(0, 60000)
    a = gen.random_ints(keys, 1, 12, seed=3)
    b = gen.random_ints(keys.repartition(7), 1, 12, seed=3)
    c = gen.random_ints(keys, 1, 12, seed=4)
    got_a = dict(rows(a))
    assert got_a == dict(rows(b))
    assert got_a != dict(rows(c))
    counts = collections.Counter(got_a.values())
    assert set(counts) == set(range(1, 13))
    for v in counts.values():
        assert abs(v / 60000 - 1 / 12) < 0.1 / 12
    excl = collections.Counter(r[1] for r in rows(gen.random_ints(keys, 1, 6, seed=3, inclusive=False)))
    assert set(excl) == {1, 2, 3, 4, 5}


def test_random_pick_list_and_frame(spark):
    keys = spark.range(0, 20000)
    vocab = ["Ada", "Bő", "İlker", "O'Neil"]
    got = collections.Counter(r[1] for r in rows(gen.random_picks(keys, vocab, seed=1)))
    assert set(got) == set(vocab)
    assert all(abs(v / 20000 - 0.25) < 0.025 for v in got.values())
    frame = spark.createDataFrame([(w,) for w in vocab], "first_name string")
    got2 = collections.Counter(r[1] for r in rows(gen.random_picks(keys, frame, seed=1)))
    assert set(got2) == set(vocab)


def test_unique_codes_distinct_and_bounded(spark):
    keys = spark.createDataFrame([(i * 7 + 3,) for i in range(5000)] + [(3,)], "id bigint")
    got = rows(gen.unique_codes(keys, seed=9, digits=4))
    assert len(got) == 5000
    codes = [c for _, c in got]
    assert len(set(codes)) == 5000
    assert all(c.startswith("S") and (c == "S0" or not c[1:].startswith("0")) and int(c[1:]) < 10 ** 4
               for c in codes)
    with pytest.raises(ValueError):
        gen.unique_codes(keys, seed=9, digits=3)


def test_unique_codes_wide(spark):
    got = rows(gen.unique_codes(spark.range(0, 1000), seed=9, digits=12))
    assert len({c for _, c in got}) == 1000


def test_emails_unicode_lower(spark):
    # Made-up student rows for the test.
    students = spark.createDataFrame(
        [(1, "İlker", "Øster", 3), (1, "İlker", "Øster", 3), (2, " Ana", "de la Cruz ", 4), (3, None, "X", 1)],
        "id bigint, first_name string, last_name string, grade bigint")
    got = dict(rows(gen.student_emails(students)))
    assert got == {1: "İlker".lower() + "." + "øster@example.edu", 2: " ana.de la cruz @example.edu", 3: None}


def test_lookup_colours_fails_on_unknown(spark):
    houses = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "id bigint, house_name string")
    got = rows(gen.lookup_colours(houses, {"A": ["red", "gold"], "B": ["blue"]}))
    assert sorted(got) == [(1, "A", "red, gold"), (2, "B", "blue"), (3, "A", "red, gold")]
    with pytest.raises(Exception):
        gen.lookup_colours(houses, {"A": ["red"]}).collect()
    frame = spark.createDataFrame([("A", ["red"]), ("B", ["x", "y"])], "name string, colours array<string>")
    assert sorted(rows(gen.lookup_colours(houses, frame)))[1] == (2, "B", "x, y")


def test_rank_shuffled_gapless_and_fair(spark):
    # Two entrants of different houses per race: the smaller id should win about half the time.
    entrants = spark.range(0, 20000).select(F.col("id").alias("race_id"), F.lit(5).cast("long").alias("house_id")) \
        .union(spark.range(0, 20000).select(F.col("id").alias("race_id"), F.lit(9).cast("long").alias("house_id")))
    ranked = gen.rank_shuffled(entrants, seed=11)
    wins = ranked.where((F.col("place") == 1) & (F.col("house_id") == 5)).count()
    assert abs(wins / 20000 - 0.5) < 0.02
    dup = spark.createDataFrame([(1, 4), (1, 4), (1, 5), (2, 4)], "race_id bigint, house_id bigint")
    got = rows(gen.rank_shuffled(dup, seed=1))
    assert sorted(p for r, h, p in got if r == 1) == [1, 2, 3]
    assert sorted((r, h) for r, h, _ in got) == [(1, 4), (1, 4), (1, 5), (2, 4)]


def test_placements_properties(spark):
    races = gen.generate_races(spark, 12000, seed=5)
    houses = spark.createDataFrame([(2300 + 3 * i,) for i in range(4)] + [(2300,)], "id bigint")
    placements = gen.generate_placements(races, houses, seed=5)
    got = rows(placements)
    per_race = collections.defaultdict(list)
    for r, h, p in got:
        per_race[r].append(p)
        assert h in {2300, 2303, 2306, 2309}
    assert all(sorted(v) == list(range(1, len(v) + 1)) and 1 <= len(v) <= 5 for v in per_race.values())
    assert abs(len(got) / 12000 - 3) < 0.06
    shares = collections.Counter(h for _, h, _ in got)
    assert all(abs(v / len(got) - 0.25) < 0.025 for v in shares.values())
    again = rows(gen.generate_placements(races.repartition(3), houses.repartition(2), seed=5))
    assert sorted(got) == sorted(again)


def test_entrants_zero_low_bound(spark):
    races = spark.createDataFrame([(i,) for i in range(1, 400)], "id bigint")
    houses = spark.createDataFrame([(1,)], "id bigint")
    ent = rows(gen.generate_entrants(races, houses, seed=2, low=0, high_exclusive=3))
    counts = collections.Counter(r for r, _, _ in ent)
    assert set(counts.values()) <= {1, 2}
    assert len(counts) < 399


def test_students_generation(spark):
    last_names = spark.createDataFrame([("Lee",), ("Ng",)], "last_name string")
    df = gen.generate_students(spark, 3000, ["Ana", "Bo"], last_names, seed=8)
    got = df.collect()
    assert [r.id for r in sorted(got)] == list(range(1250, 4250))
    assert len({r.student_id for r in got}) == 3000
    assert all(1 <= r.grade <= 12 and r.email == f"{r.first_name.lower()}.{r.last_name.lower()}@example.edu"
               for r in got)
    assert df.columns == ["id", "student_id", "first_name", "last_name", "grade", "email"]


def test_houses_generation(spark):
    stored = spark.createDataFrame(
        [(5, "Oak", "red, gold", 2001), (3, "Oak", "blue", 2002), (4, "Ash", None, 2003), (6, None, "x", 1),
         (7, "Elm", "green", None), (7, "Elm", "green", None)],
        "id bigint, house_name string, colors string, founder_year bigint")
    got = rows(gen.generate_houses(gen.house_names(stored), gen.colour_map(stored), seed=1).orderBy("id"))
    assert [(i, n, c) for i, n, c, _ in got] == [(2300, "Elm", "green"), (2301, "Oak", "blue")]
    assert all(2000 <= y <= 2025 for *_, y in got)


@pytest.mark.parametrize("job", ["gen_students_job", "gen_houses_job", "gen_races_job", "gen_memberships_job",
                                 "gen_entrants_job", "gen_placements_job", "random_phrase_job",
                                 "rank_shuffled_job", "unique_code_job", "random_pick_job", "sequence_id_job"])
def test_jobs_run_on_tables(spark, sf0001, job):
    df = getattr(jobs, job)(spark, sf0001)
    assert df.count() > 0


def test_emails_match_full_unicode_lowercase(spark, sf001):
    path = os.path.join(sf001, "students.parquet")
    stored = duckdb.connect().execute(f"SELECT DISTINCT id, first_name, last_name FROM '{path}'").fetchall()
    want = {i: (None if f is None or last is None else f"{f.lower()}.{last.lower()}@example.edu")
            for i, f, last in stored}
    assert dict(rows(gen.student_emails(spark.read.parquet(path)))) == want


def test_generator_statistics_on_tables(spark, sf001):
    placements = jobs.gen_placements_job(spark, sf001, seed=17)
    races = spark.read.parquet(os.path.join(sf001, "races.parquet"))
    houses = spark.read.parquet(os.path.join(sf001, "houses.parquet"))
    race_count = races.select("id").distinct().count()
    per_race = placements.groupBy("race_id").agg(F.count(F.lit(1)).alias("n"), F.max("place").alias("top"),
                                                 F.countDistinct("place").alias("d"))
    assert per_race.where("n <> top OR n <> d OR n > 5").count() == 0
    assert abs(placements.count() / race_count - 3) < 0.06
    house_ids = houses.select(F.col("id").alias("house_id")).distinct()
    race_ids = races.select(F.col("id").alias("race_id")).distinct()
    assert placements.join(house_ids, "house_id", "left_anti").count() == 0
    assert placements.join(race_ids, "race_id", "left_anti").count() == 0
    names = collections.Counter(r.name for r in jobs.gen_races_job(spark, sf001, seed=17).collect())
    assert len(names) == 36 and all(abs(v / sum(names.values()) - 1 / 36) < 0.1 / 36 for v in names.values())
    grades = collections.Counter(r.value for r in jobs.random_int_job(spark, sf001, seed=17).collect())
    assert set(grades) == set(range(1, 13))
    assert all(abs(v / sum(grades.values()) - 1 / 12) < 0.1 / 12 for v in grades.values())


def test_vocabulary_frame_and_list_pick_the_same(spark):
    keys = spark.range(0, 3000)
    words = [f"w{i:03d}" for i in range(40)]
    vocabulary = spark.createDataFrame([(w,) for w in words] + [(None,), ("w005",)], "word string")
    from_frame = dict(rows(gen.random_picks(keys, vocabulary, seed=4, word_column="word")))
    assert from_frame == dict(rows(gen.random_picks(keys, words, seed=4))) and len(set(from_frame.values())) == 40


def test_rank_shuffled_with_one_entrant_repeated(spark, monkeypatch):
    monkeypatch.setattr(gen, "_COPIES", 7)
    entrants = spark.range(0, 500).selectExpr("1L AS race_id", "IF(id < 450, 4L, id) AS house_id")
    got = rows(gen.rank_shuffled(entrants, seed=3))
    assert sorted(place for *_, place in got) == list(range(1, 501))
    assert sum(house == 4 for _, house, _ in got) == 450


def test_rows_that_draw_are_never_broadcast(spark, sf0001, capsys):
    for job in (jobs.gen_entrants_job, jobs.random_pick_job):
        drawn = job(spark, sf0001)
        drawn.collect()
        drawn.explain()
        assert "isFinalPlan=true" in (plan := capsys.readouterr().out)
        assert "BuildLeft" not in plan


def test_codes_take_more_digits_when_asked(spark, tmp_path):
    spark.range(0, 30).selectExpr("id", "'Ana' AS first_name", "'Lee' AS last_name").write.parquet(
        str(tmp_path / "students.parquet"))
    for job in (jobs.gen_students_job, jobs.unique_code_job):
        with pytest.raises(ValueError):
            job(spark, str(tmp_path), digits=1)
        assert job(spark, str(tmp_path), digits=2).count() == 30


def test_memberships_fill_houses_evenly(spark):
    students = spark.range(0, 20000).union(spark.range(0, 50))
    houses = spark.createDataFrame([(7,), (7,), (9,), (12,), (30,)], "id bigint")
    got = rows(gen.generate_memberships(students, houses, seed=6))
    assert sorted(i for i, _ in got) == list(range(20000))
    shares = collections.Counter(h for _, h in got)
    assert set(shares) == {7, 9, 12, 30} and all(abs(n / 20000 - 0.25) < 0.02 for n in shares.values())


def test_fill_memberships_evens_out_houses(spark, monkeypatch):
    monkeypatch.setattr(gen, "_COPIES", 3)
    students = spark.range(0, 60).union(spark.range(0, 5))
    houses = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,)], "id bigint")
    # House 1 has 30 members, house 2 has 2 and one that is no student; 40 and 41 are in no known house.
    stored = [(i, 1) for i in range(30)] + [(30, 2), (31, 2), (31, 2), (99, 2), (40, 77), (41, None)]
    memberships = spark.createDataFrame(stored, "id bigint, house_id bigint")
    got = rows(gen.fill_memberships(students, memberships, houses))
    assert sorted(i for i, _ in got) == list(range(32, 60))
    assert collections.Counter(h for _, h in got) == {2: 8, 3: 10, 4: 10}
    assert sorted(got) == sorted(rows(gen.fill_memberships(students.repartition(5), memberships, houses)))
    assert rows(gen.fill_memberships(students.where("id < 30"), memberships, houses)) == []
    with pytest.raises(ValueError):
        gen.fill_memberships(students, memberships, houses.limit(0))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filled_houses_on_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    students, houses, stored = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("students", "houses", "students_houses"))
    known, ids = {r.id for r in houses.collect()}, {r.id for r in students.collect()}
    members = {(r.id, r.house_id) for r in stored.collect() if r.house_id in known and r.id in ids}
    new = rows(jobs.memberships_fill_job(spark, path))
    assert sorted(i for i, _ in new) == sorted(ids - {i for i, _ in members})
    sizes = collections.Counter(dict.fromkeys(known, 0))
    sizes.update(h for _, h in [*members, *new])
    assert all(sizes[h] <= min(sizes.values()) + 1 for _, h in new)
