"""Jobs over the exported spreadsheet tabs of many workbooks (the ``tab_cells`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators import relations
from sheetflow.plans import ingest, read_table
from sheetflow.session import scratch_path
from sheetflow.sources import tabs
from sheetflow.sources.csv_tabs import CsvWorkbook
from sheetflow.sources.store import TableCatalog

PLACEMENT_COLUMNS = ["race_id", "house_id", "place"]

# Races that no placement of their workbook names, over its ingested tabs, in Spark SQL with a CTE.
RACES_NOT_RUN_SQL = """
WITH run AS (SELECT DISTINCT namespace, try_cast(race_id AS BIGINT) AS race_id FROM placements)
SELECT races.namespace AS workbook, try_cast(races.id AS BIGINT) AS race_id, races.name
FROM races LEFT ANTI JOIN run ON races.namespace = run.namespace AND try_cast(races.id AS BIGINT) = run.race_id
"""


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tab_cells")


def grid_to_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data cell of every tab under its header name."""
    return tabs.grid_to_table(_cells(spark, tables_dir))


def repeated_header_tabs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tab whose header repeats a name, with the repeated names; such tabs are never loaded."""
    return tabs.bad_headers(_cells(spark, tables_dir)).select("workbook", "tab", "repeated")


def tab_scan_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placements tab of every workbook, all cells as text."""
    return tabs.tab_text_columns(_cells(spark, tables_dir), "placements", PLACEMENT_COLUMNS)


def tab_type_inference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inferred type of every tab column."""
    return tabs.column_types(_cells(spark, tables_dir))


def tab_scan_typed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every tab with its typed value."""
    return tabs.tab_scan_typed(_cells(spark, tables_dir))


def tab_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every tab and the grid a new sheet would be given."""
    return tabs.tab_extent(_cells(spark, tables_dir))


def table_create_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table per tab title in a fresh catalog; report each title's status."""
    catalog = TableCatalog(spark, scratch_path(spark, "catalog"))
    return ingest.create_tab_tables(_cells(spark, tables_dir), catalog)


def workbook_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every workbook's tabs, typed, into a fresh catalog; report each tab."""
    catalog = TableCatalog(spark, scratch_path(spark, "catalog"))
    return ingest.ingest_workbooks(_cells(spark, tables_dir), catalog)


def workbook_sql_job(spark: SparkSession, tables_dir: str, sql: str = RACES_NOT_RUN_SQL) -> DataFrame:
    """Ingest every workbook, then run SQL over the ingested tabs by table name.

    By default it lists the races that nobody has been placed in yet.
    """
    catalog = TableCatalog(spark, scratch_path(spark, "catalog"))
    ingest.ingest_workbooks(_cells(spark, tables_dir), catalog)
    views = ingest.union_views(catalog, ["placements", "houses", "races"])
    return ingest.run_sql(spark, views, sql)


def workbook_relations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns link the tabs of every workbook, and whether a join on them loses or multiplies rows."""
    return relations.workbook_relations(_cells(spark, tables_dir))


def tab_csv_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the placements table as a header-first CSV tab of a fresh workbook and read it back as text."""
    book = CsvWorkbook(spark, scratch_path(spark, "csv"))
    book.write_tab("placements", read_table(spark, tables_dir, "placements"),
                   order=[F.col("race_id").asc_nulls_last(), F.col("place").asc_nulls_last(),
                          F.col("house_id").asc_nulls_last()])
    return book.read_tab("placements")
