"""Reproducible synthetic competitions, generated as distributed jobs.

Nothing loops over rows in Python.  Tables grow from ``spark.range`` or from
the distinct keys of existing tables; every random choice is a seeded hash of
the row's keys (see ``functions.random``), so output does not depend on
partitioning and a retried task redraws the same values.  Choosing a value from
a large vocabulary or a house key from the house table is an equi-join on a
drawn 0-based index, so neither list ever passes through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetflow.functions.random import draw, random_int, random_phrase, random_pick, unique_code
from sheetflow.functions.text import derive_email
from sheetflow.operators.numbering import number_rows
from sheetflow.session import stored

# First ids of the generated tables.
STUDENT_ID_OFFSET = 1250
HOUSE_ID_OFFSET = 2300
RACE_ID_OFFSET = 1

# Default words for race names: an adjective and a noun, six of each (36 names).
RACE_ADJECTIVES = ["Amber", "Brisk", "Coastal", "Daring", "Early", "Final"]
RACE_NOUNS = ["Relay", "Mile", "Hurdles", "Derby", "Steeplechase", "Shuttle"]

_IDX = "_idx"
# Copies of one row that a task writes out at a time.
_COPIES = 10_000


def sequence_ids(spark: SparkSession, count: int, offset: int) -> DataFrame:
    """Exactly the ids ``offset .. offset + count - 1``, each once, as ``id BIGINT``."""
    if count < 0:
        raise ValueError("count must be zero or more")
    if count and offset + count - 1 > (1 << 63) - 1:
        raise ValueError("the last id does not fit in 64 bits")
    return spark.range(0, count).select((F.col("id") + F.lit(offset).cast("long")).alias("id"))


def distinct_keys(df: DataFrame, column: str = "id") -> DataFrame:
    """The distinct non-NULL values of a key column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def indexed(values: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Distinct non-NULL values numbered 0.. in ascending order, and how many there are.

    They are stored, so that Spark knows how few they are beside the rows that draw from them.
    """
    keys = distinct_keys(values, column)
    numbered = stored(number_rows(keys, [column], name=_IDX, start=0), "choices")
    return numbered, numbered.count()


def count_out(df: DataFrame, low: Column, high: Column, out: str) -> DataFrame:
    """Each row once for every whole number ``out`` from ``low`` to ``high`` (no fewer), a block of them per task."""
    blocks = df.withColumn("_from", F.explode(F.sequence(low.cast("long"), high.cast("long"), F.lit(_COPIES).cast("long"))))
    blocks = blocks.repartition(*df.columns, "_from")
    last = F.least(high.cast("long"), F.col("_from") + (_COPIES - 1))
    return blocks.withColumn(out, F.explode(F.sequence("_from", last))).drop("_from")


def pick_from(df: DataFrame, vocabulary: Sequence[str] | DataFrame, out: str, seed: int, tag: str,
              *keys: Column | str, word_column: str | None = None) -> DataFrame:
    """Add ``out``: a uniform pick from a vocabulary, drawn from the row keys.

    A Python list becomes a literal array; a DataFrame vocabulary (one word per
    distinct value of ``word_column``, taken in ascending order) is numbered and
    joined on the drawn position.
    """
    if not isinstance(vocabulary, DataFrame):
        return df.withColumn(out, random_pick(list(vocabulary), seed, tag, *keys))
    word_column = word_column or vocabulary.columns[0]
    numbered, size = indexed(vocabulary, word_column)
    if size == 0:
        raise ValueError("vocabulary must not be empty")
    words = numbered.select(F.col(_IDX).alias(f"_{out}_idx"), F.col(word_column).alias(out))
    drawn = df.withColumn(f"_{out}_idx", F.pmod(draw(seed, tag, *keys), F.lit(size)))
    # Every position is in the list.  A left join never broadcasts the rows that draw, however few Spark takes them for.
    return drawn.join(words, f"_{out}_idx", "left").drop(f"_{out}_idx")


def draw_house(df: DataFrame, houses: DataFrame | tuple[int, int], seed: int, tag: str,
               *keys: Column | str) -> DataFrame:
    """Add ``house_id``, drawn uniformly with replacement from the distinct ``houses.id`` values.

    ``houses`` may instead be ``(first_id, count)`` when the ids are known to be
    exactly ``first_id .. first_id + count - 1`` (as generated houses are); the
    draw is then plain arithmetic with no join.
    """
    if isinstance(houses, tuple):
        first_id, count = houses
        if count <= 0:
            raise ValueError("there are no houses to draw from")
        return df.withColumn("house_id", (F.lit(first_id) + F.pmod(draw(seed, tag, *keys), F.lit(count))).cast("long"))
    numbered, size = indexed(houses, "id")
    if size == 0:
        raise ValueError("there are no houses to draw from")
    choices = numbered.select(F.col(_IDX).alias("_house_idx"), F.col("id").alias("house_id"))
    drawn = df.withColumn("_house_idx", F.pmod(draw(seed, tag, *keys), F.lit(size)))
    # A left join for the same reason as in pick_from.
    return drawn.join(choices, "_house_idx", "left").drop("_house_idx")


def random_ints(keys: DataFrame, low: int, high: int, seed: int, inclusive: bool = True,
                tag: str = "value") -> DataFrame:
    """One uniform integer per distinct ``id``."""
    return distinct_keys(keys, "id").select(
        "id", random_int(low, high, seed, tag, "id", inclusive=inclusive).alias("value"))


def random_picks(keys: DataFrame, vocabulary: Sequence[str] | DataFrame, seed: int,
                 word_column: str | None = None) -> DataFrame:
    """One uniform vocabulary pick per distinct ``id``."""
    return pick_from(distinct_keys(keys, "id"), vocabulary, "value", seed, "pick", "id",
                     word_column=word_column)


def unique_codes(keys: DataFrame, seed: int, digits: int = 6, prefix: str = "S") -> DataFrame:
    """A distinct code per distinct ``id``: prefix and a number below 10^digits, no zero padding."""
    numbered = number_rows(distinct_keys(keys, "id"), ["id"], name=_IDX, start=0)
    count = numbered.count()
    if count > 10 ** digits:
        raise ValueError(f"{count} ids need more than {digits} digits of codes")
    return numbered.select("id", unique_code(_IDX, digits, seed, prefix).alias("code"))


def student_emails(students: DataFrame) -> DataFrame:
    """``first.last@example.edu`` per distinct student id (repeated ids are whole-row copies)."""
    return students.dropDuplicates(["id"]).select("id", derive_email("first_name", "last_name").alias("email"))


def colour_map(houses: DataFrame) -> DataFrame:
    """House name to colour list, from the smallest-id row with colours (ties: smallest text)."""
    rows = houses.where(F.col("house_name").isNotNull() & F.col("colors").isNotNull())
    best = rows.groupBy("house_name").agg(F.min(F.struct("id", "colors")).alias("_best"))
    return best.select(F.col("house_name").alias("name"),
                       F.split(F.col("_best.colors"), ", ").alias("colours"))


def lookup_colours(houses: DataFrame, colours: DataFrame | dict) -> DataFrame:
    """Each house row with its colour list joined by ", "; an unknown or NULL name fails the job.

    ``colours`` is a ``(name, colours array<string>)`` DataFrame or a small dict.
    """
    if isinstance(colours, dict):
        pairs = []
        for name, words in colours.items():
            pairs += [F.lit(name), F.array(*[F.lit(w) for w in words])]
        looked = houses.withColumn("_colours", F.element_at(F.create_map(*pairs), F.col("house_name"))
                                   if pairs else F.lit(None).cast("array<string>"))
    else:
        m = colours.select(F.col("name").alias("_name"), F.col("colours").alias("_colours"))
        looked = houses.join(m, houses["house_name"] == m["_name"], "left").drop("_name")
    text = F.when(F.col("_colours").isNull(),
                  F.raise_error(F.concat(F.lit("house name without colours: "),
                                         F.coalesce(F.col("house_name"), F.lit("NULL"))))) \
        .otherwise(F.array_join("_colours", ", "))
    return looked.select("id", "house_name", text.cast("string").alias("colors_text"))


def race_names(races: DataFrame, seed: int, adjectives: Sequence[str] = RACE_ADJECTIVES,
               nouns: Sequence[str] = RACE_NOUNS) -> DataFrame:
    """A two-word name per distinct race id."""
    return distinct_keys(races, "id").select("id", random_phrase(adjectives, nouns, seed, "id").alias("name"))


def rank_shuffled(entrants: DataFrame, seed: int, group: str = "race_id", member: str = "house_id") -> DataFrame:
    """Number the entrants of each group 1..n in a uniformly random order.

    Identical rows are separate entrants.  Each (group, member) pair is counted
    (partial aggregation, so a hot pair costs nothing) and expanded into
    occurrences 1..m, a block of them per task; the shuffle key is a hash of
    (group, member, occurrence), so the result is reproducible and independent
    of partitioning.  Places are numbered per group with ``number_rows``, which
    splits even a group holding a third of all rows across tasks.
    """
    counts = entrants.groupBy(group, member).agg(F.count(F.lit(1)).alias("_m"))
    expanded = count_out(counts, F.lit(1), F.col("_m"), "_occ").drop("_m")
    keyed = expanded.withColumn("_key", draw(seed, "shuffle", group, member, "_occ"))
    ranked = number_rows(keyed, ["_key", member, "_occ"], name="place", within=[group])
    return ranked.select(group, member, "place")


def generate_students(spark: SparkSession, count: int, first_names: Sequence[str] | DataFrame,
                      last_names: Sequence[str] | DataFrame, seed: int, digits: int = 6) -> DataFrame:
    """Students with id from 1250, a distinct code, names, a grade 1..12 and an e-mail."""
    if count > 10 ** digits:
        raise ValueError(f"{count} students need more than {digits} digits of codes")
    base = spark.range(0, count).withColumnRenamed("id", "_i")
    base = base.withColumn("id", (F.col("_i") + F.lit(STUDENT_ID_OFFSET)).cast("long"))
    base = pick_from(base, first_names, "first_name", seed, "first_name", "id", word_column="first_name")
    base = pick_from(base, last_names, "last_name", seed, "last_name", "id", word_column="last_name")
    return base.select(
        "id",
        unique_code("_i", digits, seed).alias("student_id"),
        "first_name", "last_name",
        random_int(1, 12, seed, "grade", "id").alias("grade"),
        derive_email("first_name", "last_name").alias("email"),
    )


def house_names(houses: DataFrame) -> DataFrame:
    """Default house list: distinct stored names that have a colour row, in code-point order."""
    return colour_map(houses).select(F.col("name").alias("house_name"))


def generate_houses(names: DataFrame, colours: DataFrame | dict, seed: int) -> DataFrame:
    """One house per name in ascending name order: id 2300 + position, colours, founding year."""
    numbered = number_rows(names.select("house_name").distinct(), ["house_name"], name=_IDX, start=0)
    houses = numbered.select((F.col(_IDX) + F.lit(HOUSE_ID_OFFSET)).cast("long").alias("id"), "house_name")
    with_colours = lookup_colours(houses, colours)
    return with_colours.select(
        "id", "house_name", F.col("colors_text").alias("colors"),
        random_int(2000, 2025, seed, "founder_year", "id").alias("founder_year"))


def generate_races(spark: SparkSession, count: int, seed: int, adjectives: Sequence[str] = RACE_ADJECTIVES,
                   nouns: Sequence[str] = RACE_NOUNS) -> DataFrame:
    """Races with ids 1..count, each named by an adjective and a noun."""
    ids = sequence_ids(spark, count, RACE_ID_OFFSET)
    return ids.select("id", random_phrase(adjectives, nouns, seed, "id").alias("name"))


def generate_memberships(students: DataFrame, houses: DataFrame | tuple[int, int], seed: int) -> DataFrame:
    """Each distinct student id with one house id drawn uniformly from the distinct house ids."""
    return draw_house(distinct_keys(students, "id"), houses, seed, "membership", "id").select("id", "house_id")


def fill_memberships(students: DataFrame, memberships: DataFrame, houses: DataFrame) -> DataFrame:
    """A house for every student without one, the smallest houses filled first.

    Returns ``id, house_id`` per student id that no membership pairs with a
    known house.  Afterwards a house that received a student has at most one
    member more than any other.  Free places are ordered by how many members a
    house has when they are taken, then by house id; students take them in id order.
    """
    ids, house_ids = distinct_keys(students, "id"), distinct_keys(houses, "id").withColumnRenamed("id", "house_id")
    members = memberships.select("id", "house_id").distinct().join(ids, "id", "left_semi").join(
        house_ids, "house_id", "left_semi")
    waiting = number_rows(ids.join(members, "id", "left_anti"), ["id"], name="_place")
    count = waiting.count()
    sizes = house_ids.join(members.groupBy("house_id").agg(F.count(F.lit(1)).alias("_n")), "house_id", "left") \
        .select("house_id", F.coalesce("_n", F.lit(0)).alias("_size")).checkpoint(eager=True)
    # Filling the h smallest houses, with m members, up to a level of l members each takes h * l - m students.
    # Houses of d different sizes have over d * d / 2 members, so there are few sizes.
    smaller = Window.orderBy("_size")
    levels = sizes.groupBy("_size").agg(F.count(F.lit(1)).alias("_h")).select(
        F.sum("_h").over(smaller).alias("_h"), F.sum(F.col("_h") * F.col("_size")).over(smaller).alias("_m"))
    level = levels.agg(F.min(F.ceil((F.lit(count) + F.col("_m")) / F.col("_h")))).first()[0]
    if level is None and count:
        raise ValueError(f"{count} students need a house and there is none")
    free = count_out(sizes.where(F.col("_size") < F.lit(level)), F.col("_size"), F.lit(level) - 1, "_level")
    places = number_rows(free, ["_level", "house_id"], name="_place")
    return waiting.join(places, "_place").select("id", "house_id")


def generate_entrants(races: DataFrame, houses: DataFrame | tuple[int, int], seed: int, low: int = 1,
                      high_exclusive: int = 6) -> DataFrame:
    """Each distinct race expanded into ``low``..``high_exclusive - 1`` entrants drawn from the houses."""
    race_ids = distinct_keys(races, "id").withColumnRenamed("id", "race_id")
    counted = race_ids.withColumn("_k", random_int(low, high_exclusive, seed, "entrants", "race_id",
                                                   inclusive=False))
    # sequence(1, 0) would count down, so races drawing no entrants are removed first.
    slots = counted.where(F.col("_k") > 0).select(
        "race_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_k").cast("long"))).alias("slot"))
    return draw_house(slots, houses, seed, "entrant", "race_id", "slot").select("race_id", "slot", "house_id")


def generate_placements(races: DataFrame, houses: DataFrame | tuple[int, int], seed: int, low: int = 1,
                        high_exclusive: int = 6) -> DataFrame:
    """Entrants per race with places 1..k in a random order per race."""
    entrants = generate_entrants(races, houses, seed, low, high_exclusive)
    order = Window.partitionBy("race_id").orderBy(draw(seed, "finish", "race_id", "slot"), "slot")
    return entrants.select("race_id", "house_id", F.row_number().over(order).cast("long").alias("place"))


# Reference SQL (DuckDB dialect): dense student keys from 1250, one per distinct stored id.
STUDENT_SEQUENCE_SQL = """
SELECT CAST(1250 + range AS BIGINT) AS id
FROM range((SELECT count(DISTINCT id) FROM students WHERE id IS NOT NULL))
"""
