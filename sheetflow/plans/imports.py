"""Bring plain CSV exports and JSON files into a workbook store, where every other job can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetflow.plans.json_jobs import with_shared_names
from sheetflow.session import stored
from sheetflow.sources import json_tabs as jt
from sheetflow.sources.plain_files import read_csv_exports, read_json_files
from sheetflow.sources.store import WorkbookStore
from sheetflow.sources.tabs import TAB_KEYS


def _stored(grid: DataFrame, store: WorkbookStore) -> DataFrame:
    """Put whole tabs into the store, replacing those of the same names; return them as stored."""
    return store.replaced(store.replace_tabs(grid))


def load_csv_exports(spark: SparkSession, root: str, store: WorkbookStore) -> DataFrame:
    """Load every ``<workbook>/<tab>.csv`` below ``root``; return the loaded grid rows."""
    return _stored(read_csv_exports(spark, root), store)


def _cell(tagged: Column, name: Column) -> Column:
    """A JSON value as a spreadsheet shows it: TRUE and FALSE, UTC times in date columns, "" for null.

    ``tagged`` is a value of ``with_exact_values`` as text: strings and numbers begin with their tag, s or n.
    """
    text = F.substring(tagged, 2, 2**31 - 1)
    number = text.try_cast("double")
    is_number = tagged.startswith("n")
    is_time = is_number & jt.date_named(name) & (number == F.floor(number))
    millis = F.coalesce(text.try_cast("long"), number.try_cast("long"))
    time = F.date_format(jt.epoch_millis_to_timestamp(F.when(is_time, millis)), "yyyy-MM-dd HH:mm:ss.SSS")
    return F.coalesce(F.when(is_time, time).when(is_number | tagged.startswith("s"), text)
                      .when(tagged.isin("true", "false"), F.upper(tagged)).otherwise(tagged), F.lit(""))


def json_grid(json_tabs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """JSON tabs as grid rows, header first, and the ``(folder, title)`` of malformed ones.

    Titles of a folder that would give the same table name are left out, as the ingest of JSON folders does.
    """
    parsed = jt.parsed_once(jt.with_exact_values(json_tabs))
    # Stored, so that Spark sees how small this list is and need not shuffle the bodies to meet it.
    status = stored(with_shared_names(jt.title_status(parsed)), "titles")
    good = parsed.join(status.where("NOT malformed AND _titles = 1").select(*jt.TITLE_KEYS), jt.TITLE_KEYS, "left_semi")
    named = [F.col("folder").alias("workbook"), F.col("title").alias("tab")]
    header = jt.title_columns(good).select(*named, F.lit(0).cast("long").alias("row_no"), F.col("columns").alias("cells"))
    tagged = F.transform("values", lambda value: value.cast("string"))
    cells = F.transform(tagged, lambda value, i: _cell(value, F.get("columns", i)))
    # A spreadsheet's own size limit bounds a tab; its rows are put together once and sorted where they are numbered.
    number = F.row_number().over(Window.partitionBy(*TAB_KEYS).orderBy("_label")).cast("long")
    body = jt.json_rows(good).select(*named, F.col("row_no").alias("_label"), cells.alias("cells")) \
        .withColumn("row_no", number)
    return header.unionByName(body.drop("_label")), status.where("malformed").select(*jt.TITLE_KEYS)


def load_json_files(spark: SparkSession, root: str, store: WorkbookStore) -> tuple[DataFrame, DataFrame]:
    """Load every ``<folder>/<title>.json`` below ``root`` as a tab; return the grid rows and the malformed titles."""
    grid, malformed = json_grid(read_json_files(spark, root))
    return _stored(grid, store), malformed
