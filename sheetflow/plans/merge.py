"""Merge the competitions of many workbooks into one database of typed tables.

Every workbook numbers its houses, races and students from the same starts, so
all keys are renumbered: one new key per workbook and old id, in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.functions.cells import parse_whole
from sheetflow.operators import generators as gen
from sheetflow.operators.numbering import number_rows
from sheetflow.plans import read_table
from sheetflow.plans.housepoints import STAGED_TABLES
from sheetflow.session import ensure_checkpoint_dir, scratch_path
from sheetflow.sources import tabs

WHOLE_COLUMNS = {"id", "house_id", "race_id", "place", "grade", "founder_year"}

#: First new key of each table that others refer to.
FIRST_KEYS = {"students": gen.STUDENT_ID_OFFSET, "houses": gen.HOUSE_ID_OFFSET, "races": gen.RACE_ID_OFFSET}

#: The table whose keys a column holds.
KEY_COLUMNS = {
    "students": {"id": "students"},
    "houses": {"id": "houses"},
    "students_houses": {"id": "students", "house_id": "houses"},
    "races": {"id": "races"},
    "placements": {"race_id": "races", "house_id": "houses"},
}


def merge_checks(cells: DataFrame) -> DataFrame:
    """``(workbook, reason)``: NULL if it can be merged, else missing_tab, missing_column or bad_header."""
    found = []
    for title, columns in STAGED_TABLES.items():
        lacks = F.size(F.array_except(F.array(*map(F.lit, columns)), "cells")) > 0
        repeats = F.size(F.array_distinct("cells")) < F.size("cells")
        state = F.when(lacks, "missing_column").when(repeats, "bad_header").otherwise("usable")
        header = (F.col("tab") == title) & (F.col("row_no") == 0)
        found.append(F.coalesce(F.max(F.when(header, state)), F.lit("missing_tab")))
    reason = F.coalesce(*[F.when(F.array_contains("_found", r), r) for r in ("missing_tab", "missing_column", "bad_header")])
    return cells.groupBy("workbook").agg(F.array(*found).alias("_found")).select("workbook", reason.alias("reason"))


def merge_workbooks(cells: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the merged tables as ``<target>/<name>.parquet``; return the placements and the workbooks left out.

    Rows that repeat an id share its new key; a reference to no row becomes NULL, as does a cell that is not
    a whole number in a number column.  The returned placements also have ``workbook`` and ``row_no``.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    checks = merge_checks(cells).checkpoint(eager=True)
    # Data rows meet only the headers of usable workbooks, so the others drop out in the same join.
    headers = cells.where("row_no = 0").join(checks.where("reason IS NULL"), "workbook", "left_semi")
    usable = tabs.data_rows(cells).unionByName(headers)
    tables = {title: tabs.tab_text_columns(usable, title, columns).select("workbook", "row_no", *[
        parse_whole(c).alias(c) if c in WHOLE_COLUMNS else F.col(c) for c in columns])
        for title, columns in STAGED_TABLES.items()}
    keys = {title: number_rows(tables[title].where("id IS NOT NULL").select("workbook", "id").distinct(),
                               ["workbook", "id"], name="_key", start=first) for title, first in FIRST_KEYS.items()}
    for title, columns in STAGED_TABLES.items():
        merged = tables[title]
        for column, of in KEY_COLUMNS[title].items():
            merged = merged.join(keys[of].withColumnRenamed("id", column), ["workbook", column], "left") \
                .withColumn(column, F.col("_key")).drop("_key")
        tables[title] = merged.checkpoint(eager=True) if title == "placements" else merged
        tables[title].select(*columns).write.parquet(f"{target}/{title}.parquet")
    placements = tables["placements"].select("workbook", "row_no", *STAGED_TABLES["placements"])
    return placements, checks.where("reason IS NOT NULL")


def workbooks_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All workbooks merged into fresh typed tables; the merged placements."""
    placements, _ = merge_workbooks(read_table(spark, tables_dir, "tab_cells"), scratch_path(spark, "merged"))
    return placements
