"""Generator jobs whose sizes and vocabularies come from a folder of tables.

Defaults follow the competition tables: as many students, races and house
names as the tables hold, and name vocabularies taken from the stored names,
so the generated competition grows with its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators import generators as gen
from sheetflow.plans import read_table

DEFAULT_SEED = 20240901


def distinct_count(df: DataFrame, column: str = "id") -> int:
    """How many distinct non-NULL values a key column holds."""
    return gen.distinct_keys(df, column).count()


def name_vocabulary(students: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL stored values of a name column, as a one-column vocabulary."""
    return students.select(column).where(F.col(column).isNotNull()).distinct()


def sequence_id_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Dense student keys from 1250, one per distinct stored student id."""
    students = read_table(spark, tables_dir, "students")
    return gen.sequence_ids(spark, distinct_count(students), gen.STUDENT_ID_OFFSET)


def random_int_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A grade-like draw from 1 to 12 inclusive per student id."""
    return gen.random_ints(read_table(spark, tables_dir, "students"), 1, 12, seed)


def random_pick_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A first name per student id, picked from the stored first names."""
    students = read_table(spark, tables_dir, "students")
    return gen.random_picks(students, name_vocabulary(students, "first_name"), seed, word_column="first_name")


def unique_code_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, digits: int = 6) -> DataFrame:
    """A distinct ``S`` code of up to six digits per student id; more students need more ``digits``."""
    return gen.unique_codes(read_table(spark, tables_dir, "students"), seed, digits)


def derive_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derived school e-mail address of every student."""
    return gen.student_emails(read_table(spark, tables_dir, "students"))


def random_phrase_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A two-word name per race id."""
    return gen.race_names(read_table(spark, tables_dir, "races"), seed)


def rank_shuffled_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The entrants of every race, renumbered 1..n in a random order."""
    return gen.rank_shuffled(read_table(spark, tables_dir, "placements"), seed)


def gen_students_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, digits: int = 6) -> DataFrame:
    """As many generated students as there are stored ones, named from the stored names.

    Their codes have up to ``digits`` digits, which must suffice for all of them.
    """
    students = read_table(spark, tables_dir, "students")
    return gen.generate_students(spark, distinct_count(students), name_vocabulary(students, "first_name"),
                                 name_vocabulary(students, "last_name"), seed, digits)


def gen_houses_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One generated house per stored house name that has colours."""
    houses = read_table(spark, tables_dir, "houses")
    return gen.generate_houses(gen.house_names(houses), gen.colour_map(houses), seed)


def gen_races_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many generated races as there are distinct stored race ids."""
    races = read_table(spark, tables_dir, "races")
    return gen.generate_races(spark, distinct_count(races), seed)


def gen_memberships_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A house for every stored student, drawn from the stored house ids."""
    return gen.generate_memberships(read_table(spark, tables_dir, "students"),
                                    read_table(spark, tables_dir, "houses"), seed)


def memberships_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A house for every stored student without one, so that house sizes even out."""
    return gen.fill_memberships(read_table(spark, tables_dir, "students"),
                                read_table(spark, tables_dir, "students_houses"),
                                read_table(spark, tables_dir, "houses"))


def gen_entrants_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One to five entrants for every stored race, drawn from the stored houses."""
    return gen.generate_entrants(read_table(spark, tables_dir, "races"),
                                 read_table(spark, tables_dir, "houses"), seed)


def gen_placements_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generated placement facts for every stored race."""
    return gen.generate_placements(read_table(spark, tables_dir, "races"),
                                   read_table(spark, tables_dir, "houses"), seed)
