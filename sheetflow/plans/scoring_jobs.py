"""Scoring jobs over the typed competition tables of a folder.

Each job reads ``placements``, ``houses`` and ``races`` (whichever it needs)
from ``<tables_dir>/<name>.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetflow.operators import history, quality, scoring, strength
from sheetflow.plans import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def house_standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The competition's standings: points and placement rows per house, best first."""
    p, h, r = _tables(spark, tables_dir, "placements", "houses", "races")
    return scoring.house_standings(p, h, r)


def placements_denormalized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every placement with race name, house name and points, by race then place."""
    p, r, h = _tables(spark, tables_dir, "placements", "races", "houses")
    return scoring.placements_denormalized(p, r, h)


def project_rename_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House id and name as the standings name them."""
    (h,) = _tables(spark, tables_dir, "houses")
    return scoring.project_rename(h)


def place_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every placement with its points."""
    (p,) = _tables(spark, tables_dir, "placements")
    return scoring.score_placements(p)


def join_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placements with house names attached."""
    p, h = _tables(spark, tables_dir, "placements", "houses")
    return scoring.join_dimension(p, h)


def join_key_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placements whose race exists, multiplied by repeated race ids."""
    p, r = _tables(spark, tables_dir, "placements", "races")
    return scoring.join_key_only(p, r)


def join_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placements joined to both races and houses."""
    p, r, h = _tables(spark, tables_dir, "placements", "races", "houses")
    return scoring.join_star(p, r, h)


def group_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total points per house id and name (races not consulted)."""
    p, h = _tables(spark, tables_dir, "placements", "houses")
    return scoring.group_sum(p, h)


def group_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined placement rows per house id and name (races not consulted)."""
    p, h = _tables(spark, tables_dir, "placements", "houses")
    return scoring.group_count(p, h)


def sort_descending_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings with their 1-based rank."""
    p, h, r = _tables(spark, tables_dir, "placements", "houses", "races")
    return scoring.ranked_standings(p, h, r)


def sort_multi_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows with their 1-based position in race, place, house order."""
    p, r, h = _tables(spark, tables_dir, "placements", "races", "houses")
    return scoring.ranked_detail(p, r, h)


def placement_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placements the standings drop or score 0, and races whose places are not 1..k."""
    p, r, h = _tables(spark, tables_dir, "placements", "races", "houses")
    return quality.placement_anomalies(p, r, h)


def student_house_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student with their houses and each house's standing total."""
    s, m, h, p, r = _tables(spark, tables_dir, "students", "students_houses", "houses", "placements", "races")
    return scoring.student_house_roster(s, m, h, p, r)


def head_to_head_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of every two houses that met in a race."""
    p, h, r = _tables(spark, tables_dir, "placements", "houses", "races")
    return scoring.head_to_head(p, h, r)


def house_strength_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strength of every house that met another, from whom it beat."""
    p, h, r = _tables(spark, tables_dir, "placements", "houses", "races")
    return strength.house_strength(scoring.head_to_head(p, h, r))


def standings_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of every house after each race it entered, and who led."""
    p, h, r = _tables(spark, tables_dir, "placements", "houses", "races")
    return history.standings_history(p, h, r)
