"""JSON tab jobs: scans, record lists, exports to JSON folders, and ingest into a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.functions.text import ascii_lower, normalized_title
from sheetflow.operators.numbering import number_rows
from sheetflow.plans import read_table
from sheetflow.session import scratch_path
from sheetflow.sources import json_tabs as jt
from sheetflow.sources import tabs
from sheetflow.sources.json_folder import (DEFAULT_SHARD_ROWS, JsonFolder, empty_tab_body, json_text_of_typed,
                                           shard_bodies)
from sheetflow.sources.store import TYPED_CELL, TableCatalog

PLACEMENT_COLUMNS = ["race_id", "house_id", "place"]


def write_placements(placements: DataFrame, target: JsonFolder, folder: str,
                     shard_rows: int = DEFAULT_SHARD_ROWS) -> DataFrame:
    """Write placements as a column-oriented JSON tab with global labels; return it read back.

    Labels run 0..n-1 in race, place, house order (NULLs last); repeated rows
    are kept.  Returns ``row_label, race_id, house_id, place`` as read from the files.
    """
    labelled = number_rows(placements.select(*PLACEMENT_COLUMNS), ["race_id", "place", "house_id"],
                           name="row_label", start=0)
    texts = F.array(*[F.col(c).cast("string") for c in PLACEMENT_COLUMNS])
    rows = labelled.select(F.lit(folder).alias("folder"), F.lit("placements").alias("title"), "row_label",
                           texts.alias("_json"))
    written = rows.sparkSession.createDataFrame([(folder, "placements")], "folder string, title string")
    target.write(shard_bodies(rows, ["folder", "title"], PLACEMENT_COLUMNS, "row_label", "_json", shard_rows),
                 tabs=written, one_tab=True)
    back, _ = jt.placements_scan(target.read().where(F.col("folder") == folder))
    return back.select(F.col("row_no").alias("row_label"), *PLACEMENT_COLUMNS)


def save_record_lists(json_tabs: DataFrame, target: JsonFolder, shard_rows: int = DEFAULT_SHARD_ROWS) -> DataFrame:
    """Save every well-formed record list as a column-oriented JSON tab; return it read back as text.

    Columns are the union of keys in order of first appearance, rows are
    labelled from 0 in record order, absent keys are written as null, numbers
    keep the digits they were written with.  Returns ``folder, title, label,
    column_name, value``.
    """
    rows = jt.json_rows(jt.parsed_once(jt.with_exact_values(json_tabs)), layout="records")
    texts = rows.withColumn("_json", F.transform("values", jt.exact_json))
    target.write(shard_bodies(texts, jt.TITLE_KEYS, F.col("columns"), "row_no", "_json", shard_rows),
                 tabs=texts.select(*jt.TITLE_KEYS))
    back = jt.json_rows(jt.parsed_once(jt.with_exact_values(target.read())))
    entries = F.transform("columns", lambda c, i: F.struct(
        c.alias("column_name"), jt.exact_text(F.get("values", i)).alias("value")))
    return back.select(*jt.TITLE_KEYS, F.col("row_no").alias("label"), F.inline(entries))


def export_workbooks(cells: DataFrame, target: JsonFolder, shard_rows: int = DEFAULT_SHARD_ROWS) -> DataFrame:
    """Write every loadable tab, typed, as ``<workbook>/<table_name>`` column-oriented JSON.

    Rows are labelled from 0 in sheet order; blank numeric cells become null.
    Returns ``workbook, table_name, rows, columns`` per written tab.
    """
    profiles = tabs.tab_profiles(cells)
    status = tabs.ingest_status(profiles).where(F.col("status") == "loaded").checkpoint(eager=True)
    layouts = profiles.select(*tabs.TAB_KEYS, "header", "types").join(
        status.select(*tabs.TAB_KEYS, "table_name", "rows"), tabs.TAB_KEYS)
    typed = tabs.typed_rows(cells, layouts)
    labelled = number_rows(typed, ["row_no"], name="_label", start=0, within=["workbook", "tab"])
    rows = labelled.select(F.col("workbook").alias("folder"), F.col("table_name").alias("title"), "_label",
                           "header", F.transform("values", json_text_of_typed).alias("_json"))
    bodies = shard_bodies(rows, ["folder", "title"], F.col("header"), "_label", "_json", shard_rows)
    empty = layouts.where(F.col("rows") == 0).select(
        F.col("workbook").alias("folder"), F.col("table_name").alias("title"), F.lit(0).cast("long").alias("shard"),
        empty_tab_body(F.col("header")).alias("body"))
    types = layouts.select(F.col("workbook").alias("folder"), F.col("table_name").alias("title"), F.inline(
        F.transform("header", lambda name, i: F.struct((i + 1).cast("long").alias("position"),
                                                       name.alias("column_name"), F.get("types", i).alias("type")))))
    target.write(bodies.unionByName(empty), columns=types,
                 tabs=status.select(F.col("workbook").alias("folder"), F.col("table_name").alias("title")))
    return status.select("workbook", "table_name", "rows", "columns")


def read_exported_tab(target: JsonFolder, workbook: str, table_name: str) -> DataFrame:
    """A tab that ``export_workbooks`` wrote: ``row_no`` from 0 in sheet order, then its columns with their types."""
    chosen = (F.col("folder") == workbook) & (F.col("title") == table_name)
    columns = target.columns().where(chosen).orderBy("position").collect()
    if not columns:
        raise KeyError(f"no exported tab {table_name!r} of {workbook!r}")
    rows = jt.json_rows(jt.parsed_once(target.read().where(chosen)), [c.column_name for c in columns])
    typed = {"BIGINT": jt.variant_long, "DOUBLE": jt.variant_double, "STRING": jt.variant_string}
    return rows.select("row_no", *[typed[c.type](F.get("values", i)).alias(c.column_name)
                                   for i, c in enumerate(columns)]).orderBy("row_no")


def _column_type(name: F.Column, any_text: F.Column, any_fraction: F.Column, any_integral: F.Column) -> F.Column:
    return (F.when(jt.date_named(name), F.lit("TIMESTAMP")).when(any_text, F.lit("STRING"))
            .when(any_fraction, F.lit("DOUBLE")).when(any_integral, F.lit("BIGINT")).otherwise(F.lit("STRING")))


def _typed_json_cell(value: F.Column, type_: F.Column) -> F.Column:
    return F.struct(
        F.when(type_ == "BIGINT", jt.variant_long(value)).alias("long_value"),
        F.when(type_ == "DOUBLE", jt.variant_double(value)).alias("double_value"),
        F.when(type_ == "STRING", jt.variant_text(value)).alias("text_value"),
        F.when(type_ == "TIMESTAMP", jt.epoch_millis_to_timestamp(jt.variant_long(value))).alias("time_value"))


def with_shared_names(status: DataFrame) -> DataFrame:
    """Title status with ``_fold``, the table name in lower case, and ``_titles``, the well-formed titles it serves."""
    named = status.withColumn("_fold", ascii_lower(normalized_title("title")))
    shared = named.where("NOT malformed").groupBy("folder", "_fold").agg(F.count(F.lit(1)).alias("_titles"))
    return named.join(shared, ["folder", "_fold"], "left")


def ingest_folders(json_tabs: DataFrame, catalog: TableCatalog) -> DataFrame:
    """Load every well-formed JSON tab of every folder, typed, into the folder's namespace.

    A column whose numbers are all integral is BIGINT, else DOUBLE; any text
    makes it STRING (``"007"`` stays text); date-named columns hold timestamps
    from epoch milliseconds.  Titles of a folder whose table names are equal,
    ignoring ASCII case, are not loaded, nor are names the catalog already has.
    Returns ``folder, title, table_name, status (loaded, malformed, name_clash
    or exists), rows, columns``.
    """
    parsed = jt.parsed_once(json_tabs)
    status = with_shared_names(jt.title_status(parsed))
    table_name = normalized_title("title")
    taken = catalog.taken(status.select(F.col("folder").alias("namespace"), table_name.alias("table_name"))).select(
        F.col("namespace").alias("folder"), ascii_lower("table_name").alias("_fold"), F.lit(True).alias("_taken"))
    outcome = F.when(F.col("malformed"), "malformed").when(F.col("_titles") > 1, "name_clash") \
        .when(F.col("_taken"), "exists").otherwise("loaded")
    status = status.join(taken.distinct(), ["folder", "_fold"], "left").withColumn("_outcome", outcome).checkpoint(eager=True)
    parsed = parsed.join(status.where("_outcome IN ('name_clash', 'exists')").select(*jt.TITLE_KEYS), jt.TITLE_KEYS,
                         "left_anti")
    good = jt.valid_shards(parsed)
    cols = jt.title_columns(good)
    rows = jt.json_rows(parsed)
    kinds = rows.select(*jt.TITLE_KEYS, F.posexplode("values").alias("_p", "_v")) \
        .withColumn("_kind", jt.variant_kind(F.col("_v"))) \
        .groupBy(*jt.TITLE_KEYS, (F.col("_p") + 1).cast("long").alias("position")).agg(
            F.max(F.col("_kind").isin("string", "boolean", "nested")).alias("_text"),
            F.max(F.col("_kind") == "fraction").alias("_fraction"),
            F.max(F.col("_kind") == "integral").alias("_integral"))
    positions = cols.select(*jt.TITLE_KEYS, F.posexplode("columns").alias("_p", "column_name")) \
        .select(*jt.TITLE_KEYS, (F.col("_p") + 1).cast("long").alias("position"), "column_name")
    typed_cols = positions.join(kinds, jt.TITLE_KEYS + ["position"], "left").select(
        *jt.TITLE_KEYS, "position", "column_name",
        _column_type(F.col("column_name"), F.coalesce("_text", F.lit(False)), F.coalesce("_fraction", F.lit(False)),
                     F.coalesce("_integral", F.lit(False))).alias("type")).checkpoint(eager=True)
    type_lists = typed_cols.groupBy(*jt.TITLE_KEYS).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "type"))), lambda s: s["type"]).alias("_types"))
    values = F.transform("values", lambda v, i: _typed_json_cell(v, F.get("_types", i)))
    catalog_rows = rows.join(type_lists, jt.TITLE_KEYS).select(
        F.col("folder").alias("namespace"), table_name.alias("table_name"), "row_no",
        values.cast(f"array<{TYPED_CELL}>").alias("values"))
    catalog_cols = typed_cols.select(F.col("folder").alias("namespace"), table_name.alias("table_name"),
                                     "position", "column_name", "type")
    catalog.append(catalog_rows, catalog_cols)
    widths = cols.select(*jt.TITLE_KEYS, F.size("columns").cast("long").alias("_width"))
    out = status.join(widths, jt.TITLE_KEYS, "left")
    loaded = F.col("_outcome") == "loaded"
    return out.select(*jt.TITLE_KEYS, table_name.alias("table_name"), F.col("_outcome").alias("status"),
                      F.when(loaded, F.col("rows")).alias("rows"),
                      F.when(loaded, F.coalesce("_width", F.lit(0)).cast("long")).alias("columns"))


def _json_tabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "json_tabs")


def json_table_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every folder's placements JSON tab as typed rows (malformed folders give none)."""
    rows, _ = jt.placements_scan(_json_tabs(spark, tables_dir))
    return rows


def json_signups_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every folder's sign ups JSON tab as typed rows."""
    rows, _ = jt.signups_scan(_json_tabs(spark, tables_dir))
    return rows


def records_to_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-list JSON tabs as one text value per record and column."""
    return jt.records_as_text(_json_tabs(spark, tables_dir))


def records_save_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lists saved as column-oriented JSON tabs in a fresh folder, read back."""
    return save_record_lists(_json_tabs(spark, tables_dir), JsonFolder(spark, scratch_path(spark, "json")))


def json_table_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placements table written as sharded column-oriented JSON, read back."""
    target = JsonFolder(spark, scratch_path(spark, "json"))
    return write_placements(read_table(spark, tables_dir, "placements"), target, "competition")


def json_folder_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every folder's JSON tabs loaded into a fresh catalog; the load report."""
    return ingest_folders(_json_tabs(spark, tables_dir), TableCatalog(spark, scratch_path(spark, "catalog")))


def workbook_to_json_folder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable workbook tab exported as a column-oriented JSON tab; the export report."""
    target = JsonFolder(spark, scratch_path(spark, "json"))
    return export_workbooks(read_table(spark, tables_dir, "tab_cells"), target)


def json_malformed_folders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (folder, title) whose JSON tab has a shard that is not valid JSON in an accepted layout."""
    status = jt.title_status(jt.parse_shards(_json_tabs(spark, tables_dir)))
    return status.where("malformed").select("folder", "title", "shards")


# Reference SQL (DuckDB dialect): the labels the placements JSON tab is written with.
JSON_TABLE_WRITE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY race_id, place NULLS LAST, house_id NULLS LAST) - 1 AS BIGINT) AS row_label,
       race_id, house_id, place
FROM placements
"""

# Reference SQL (DuckDB dialect): the export report, one row per loadable tab.
WORKBOOK_TO_JSON_FOLDER_SQL = f"""
SELECT workbook, table_name, rows, columns FROM ({tabs.WORKBOOK_INGEST_SQL}) WHERE status = 'loaded'
"""
