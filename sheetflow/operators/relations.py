"""Find which columns link the tabs of each workbook.

Ingested tabs declare no keys, yet whoever queries them must know what joins.
Values are grouped by the set of columns that hold them, and pairs of columns
are formed only from these few sets, never from the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.session import tasks_for
from sheetflow.sources import tabs

#: Parts into which the values of each workbook are dealt.
VALUE_PARTS = 4


def column_values(cells: DataFrame) -> DataFrame:
    """The different values of each column of every loadable tab, with their type and whether they repeat.

    Numbers are compared by value and text exactly; cells that are empty or only spaces have no value.
    """
    # A tab's rows meet in one task, which a spreadsheet's own size limit bounds.
    cells = cells.repartition(tasks_for(cells), *tabs.TAB_KEYS)
    profiles = tabs.tab_profiles(cells)
    loaded = tabs.ingest_status(profiles).where("status = 'loaded'").select(*tabs.TAB_KEYS)
    schemas = profiles.join(loaded, tabs.TAB_KEYS, "left_semi").select(*tabs.TAB_KEYS, "header", "types")
    typed = tabs.tab_scan_typed(cells, schemas.hint("shuffle_hash"))
    # Adding zero turns -0.0 into 0.0.
    value = (F.when(F.col("long_value").isNotNull(), F.struct(
                 F.lit("BIGINT").alias("type"), F.col("long_value").cast("string").alias("value")))
             .when(F.col("double_value").isNotNull(), F.struct(
                 F.lit("DOUBLE").alias("type"), (F.col("double_value") + F.lit(0.0)).cast("string").alias("value")))
             .when(F.trim("text_value") != "", F.struct(F.lit("STRING").alias("type"), F.col("text_value").alias("value"))))
    return typed.select(*tabs.TAB_KEYS, "column_name", value.alias("value")).where("value IS NOT NULL").groupBy(
        *tabs.TAB_KEYS, "column_name", "value").agg((F.count(F.lit(1)) > 1).alias("repeats"))


def workbook_relations(cells: DataFrame) -> DataFrame:
    """Ordered pairs of columns in different tabs of a workbook that have one type and share a value.

    ``distinct_values`` counts the first column's values, ``matched`` those that the second also has, and
    ``repeated`` those of them that stand in several rows of the second.  An inner join from the first to the
    second loses rows if matched is below distinct_values, and multiplies rows if repeated is above 0.
    """
    holder = F.struct("tab", "column_name", "repeats")
    # A workbook's values are dealt into a few parts, so that most of its equal sets are counted where they are found.
    values = column_values(cells).withColumn("part", F.pmod(F.xxhash64("value"), F.lit(VALUE_PARTS)))
    held = values.repartition(tasks_for(cells), "workbook", "part").groupBy("workbook", "part", "value").agg(
        F.array_sort(F.collect_list(holder)).alias("columns"))
    sets = held.groupBy("workbook", "columns").agg(F.count(F.lit(1)).alias("n"))
    ones = sets.select("workbook", "n", "columns", F.explode("columns").alias("one"))
    keys = ["workbook", F.col("one.tab").alias("tab"), F.col("one.column_name").alias("column_name")]
    sizes = ones.groupBy(*keys).agg(F.sum("n").alias("distinct_values"))
    pairs = ones.select(*keys, "n", F.explode("columns").alias("other")).where("other.tab != tab").groupBy(
        "workbook", "tab", "column_name", F.col("other.tab").alias("ref_tab"), F.col("other.column_name").alias("ref_column")).agg(
        F.sum("n").alias("matched"), F.sum(F.when(F.col("other.repeats"), F.col("n")).otherwise(0)).alias("repeated"))
    return pairs.join(sizes, ["workbook", "tab", "column_name"]).select(
        "workbook", "tab", "column_name", "ref_tab", "ref_column", "distinct_values", "matched", "repeated")


# Reference SQL (DuckDB dialect) over tab_cells: every two columns joined on their values.
WORKBOOK_RELATIONS_SQL = f"""
WITH typed AS ({tabs.TAB_SCAN_TYPED_SQL}), report AS ({tabs.WORKBOOK_INGEST_SQL}),
found AS (
    SELECT t.workbook, t.tab, t.column_name, long_value AS l, double_value AS d, text_value AS s, count(*) AS n
    FROM typed t JOIN report r ON r.workbook = t.workbook AND r.tab = t.tab AND r.status = 'loaded'
    WHERE long_value IS NOT NULL OR double_value IS NOT NULL OR trim(text_value, ' ') <> '' GROUP BY ALL),
sizes AS (SELECT workbook, tab, column_name, count(*) AS distinct_values FROM found GROUP BY ALL)
SELECT a.workbook, a.tab, a.column_name, b.tab AS ref_tab, b.column_name AS ref_column, any_value(distinct_values) AS distinct_values,
    count(*) AS matched, count(*) FILTER (b.n > 1) AS repeated
FROM found a JOIN found b ON a.workbook = b.workbook AND a.tab <> b.tab AND (a.l = b.l OR a.d = b.d OR a.s = b.s)
JOIN sizes z ON z.workbook = a.workbook AND z.tab = a.tab AND z.column_name = a.column_name
GROUP BY a.workbook, a.tab, a.column_name, b.tab, b.column_name
"""
