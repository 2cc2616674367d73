"""Spreadsheet tabs held as cell grids.

A collection of workbooks is one DataFrame of grid rows::

    workbook STRING, tab STRING, row_no BIGINT, cells ARRAY<STRING>

Row 0 of a tab is its header; data rows follow in sheet order.  A blank cell
is ``""`` and a row may be shorter than its header (the missing cells read as
``""``); cells past the header's length are ignored.

Every operation keeps workbooks independent by carrying ``workbook`` and
``tab`` in its keys.  The header of each tab is turned once into a *schema
row* (names, whether a name repeats, inferred types) and joined to the data
rows of that tab; values are then picked out by position with array
functions, so no tab is ever gathered into a single task and nothing is
pivoted.  Type statistics are aggregated straight from exploded cells, with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.functions.cells import DECIMAL_PATTERN, parse_decimal, parse_whole
from sheetflow.functions.text import ascii_lower, normalized_title, valid_table_name
from sheetflow.session import ensure_checkpoint_dir

CELL_SCHEMA = "workbook string, tab string, row_no bigint, cells array<string>"
TAB_KEYS = ["workbook", "tab"]

# Smallest grid a new sheet tab is given.
MIN_SHEET_ROWS = 10
MIN_SHEET_COLS = 5


def headers(cells: DataFrame) -> DataFrame:
    """One row per tab: its header cells and whether every header name is distinct."""
    return cells.where(F.col("row_no") == 0).select(
        *TAB_KEYS, F.col("cells").alias("header"),
        (F.size(F.array_distinct("cells")) == F.size("cells")).alias("header_ok"))


def data_rows(cells: DataFrame) -> DataFrame:
    """The rows below the headers."""
    return cells.where(F.col("row_no") > 0)


def bad_headers(cells: DataFrame) -> DataFrame:
    """Tabs whose header repeats a name (blank names included), to be reported and skipped.

    ``repeated`` lists each name that occurs more than once, in header order.
    """
    repeated = F.array_distinct(F.filter("header", lambda name: F.size(F.filter("header", lambda o: o == name)) > 1))
    return headers(cells).where(~F.col("header_ok")).select(*TAB_KEYS, "header", repeated.alias("repeated"))


def cell_at(cells: Column | str, position: Column) -> Column:
    """The cell at a 1-based position, ``""`` when the row is shorter (or the position is 0)."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.coalesce(F.get(cells, position - F.lit(1)), F.lit(""))


def grid_to_table(cells: DataFrame) -> DataFrame:
    """Promote each header: one row per data row and header position.

    Columns: workbook, tab, row_no, position (from 1), column_name, value
    (the cell unchanged, ``""`` past the end of a short row).  Header-only tabs
    give no rows; tabs with a repeated header name give no rows (see
    ``bad_headers``).
    """
    good = headers(cells).where("header_ok").drop("header_ok")
    joined = data_rows(cells).join(good, TAB_KEYS)
    entries = F.transform("header", lambda name, i: F.struct(
        (i + 1).cast("long").alias("position"), name.alias("column_name"),
        cell_at("cells", i + 1).alias("value")))
    return joined.select(*TAB_KEYS, "row_no", F.inline(entries))


def tab_text_columns(cells: DataFrame, tab: str, columns: Sequence[str]) -> DataFrame:
    """Data rows of one tab title in every workbook, with the named columns as text.

    Columns are found by header name; a missing cell (short row, or a name the
    header lacks) reads as ``""``.  Tabs whose header repeats a name give no rows.
    """
    subset = cells.where(F.col("tab") == F.lit(tab))
    good = headers(subset).where("header_ok").drop("header_ok")
    joined = data_rows(subset).join(good, TAB_KEYS)
    picked = [cell_at("cells", F.array_position("header", c)).alias(c) for c in columns]
    return joined.select("workbook", "row_no", *picked)


def tab_extent(cells: DataFrame) -> DataFrame:
    """Per tab: grid rows with the header, header length, and the grid a new sheet would get."""
    sized = cells.groupBy(*TAB_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(F.col("row_no") == 0, F.size("cells"))).cast("long").alias("columns"))
    return sized.select(
        *TAB_KEYS, "rows", "columns",
        F.greatest("rows", F.lit(MIN_SHEET_ROWS)).cast("long").alias("sheet_rows"),
        F.greatest("columns", F.lit(MIN_SHEET_COLS)).cast("long").alias("sheet_cols"))


def _column_stats(cells: DataFrame) -> DataFrame:
    """Per (tab, position): non-blank count and whether all non-blank cells are whole / numeric."""
    exploded = data_rows(cells).select(*TAB_KEYS, F.posexplode("cells").alias("_p", "cell"))
    t = F.trim("cell")
    blank = t == F.lit("")
    whole = parse_whole("cell").isNotNull()
    numeric = whole | t.rlike(DECIMAL_PATTERN)
    return exploded.groupBy(*TAB_KEYS, (F.col("_p") + 1).cast("long").alias("position")).agg(
        F.sum(F.when(blank, 0).otherwise(1)).alias("_nonblank"),
        F.bool_and(blank | whole).alias("_all_whole"),
        F.bool_and(blank | numeric).alias("_all_numeric"))


def column_types(cells: DataFrame) -> DataFrame:
    """Inferred type per (workbook, tab, position) for tabs whose header repeats no name.

    BIGINT if the column has a non-blank cell and every non-blank (trimmed) cell
    is whole; else DOUBLE if all are whole or decimal; else STRING.  A column
    with no non-blank cell is STRING.
    """
    good = headers(cells).where("header_ok")
    positions = good.select(*TAB_KEYS, F.posexplode("header").alias("_p", "column_name")) \
        .withColumn("position", (F.col("_p") + 1).cast("long")).drop("_p")
    stats = _column_stats(cells)
    joined = positions.join(stats, TAB_KEYS + ["position"], "left")
    has_value = F.coalesce(F.col("_nonblank"), F.lit(0)) > 0
    type_ = (F.when(has_value & F.col("_all_whole"), F.lit("BIGINT"))
             .when(has_value & F.col("_all_numeric"), F.lit("DOUBLE"))
             .otherwise(F.lit("STRING")))
    return joined.select(*TAB_KEYS, "position", "column_name", type_.alias("type"))


def tab_schemas(cells: DataFrame, types: DataFrame | None = None) -> DataFrame:
    """One row per tab with a usable header: names and inferred types aligned by position.

    ``types`` may pass in an already computed ``column_types(cells)``.
    """
    types = (column_types(cells) if types is None else types).groupBy(*TAB_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("position", "type"))).alias("_typed"))
    good = headers(cells).where("header_ok").drop("header_ok")
    return good.join(types, TAB_KEYS, "left").select(
        *TAB_KEYS, "header",
        F.coalesce(F.transform("_typed", lambda s: s["type"]), F.array().cast("array<string>")).alias("types"))


def tab_profiles(cells: DataFrame) -> DataFrame:
    """One row per tab, from one pass over the grid: data_rows, header, header_ok and types (as ``column_types``).

    ``header_ok`` tells whether the header repeats no name; it is NULL for a tab without a header row.
    The result is small and checkpointed, so names, checks and typed reads can all use it.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    # An extra cell in front of each row counts rows, also those without cells.
    exploded = cells.select(*TAB_KEYS, (F.col("row_no") == 0).alias("_head"),
                            F.posexplode(F.concat(F.array(F.lit("")), "cells")).alias("position", "cell"))
    blank, whole = F.trim("cell") == F.lit(""), parse_whole("cell").isNotNull()
    below = ~F.col("_head")
    columns = exploded.groupBy(*TAB_KEYS, F.col("position").cast("long").alias("position")).agg(
        F.max(F.when(F.col("_head"), F.col("cell"))).alias("name"), F.count_if(below).alias("_rows"),
        F.max(below & ~blank).alias("_filled"), F.min(F.when(below, blank | whole)).alias("_whole"),
        F.min(F.when(below, blank | whole | F.trim("cell").rlike(DECIMAL_PATTERN))).alias("_numeric"))
    type_ = (F.when(F.col("_filled") & F.col("_whole"), F.lit("BIGINT"))
             .when(F.col("_filled") & F.col("_numeric"), F.lit("DOUBLE")).otherwise(F.lit("STRING")))
    named = F.when((F.col("position") > 0) & F.col("name").isNotNull(), F.struct("position", "name", type_.alias("type")))
    tabs = columns.groupBy(*TAB_KEYS).agg(
        F.max(F.when(F.col("position") == 0, F.col("_rows"))).alias("data_rows"),
        F.max((F.col("position") == 0) & F.col("name").isNotNull()).alias("_has_header"),
        F.array_sort(F.collect_list(named)).alias("_columns"))
    header = F.transform("_columns", lambda c: c["name"])
    return tabs.select(
        *TAB_KEYS, "data_rows", header.alias("header"),
        F.when(F.col("_has_header"), F.size(F.array_distinct(header)) == F.size(header)).alias("header_ok"),
        F.transform("_columns", lambda c: c["type"]).alias("types")).checkpoint(eager=True)


def typed_value(cell: Column, type_: Column) -> Column:
    """A cell as (long_value, double_value, text_value), only the field of its column type set."""
    return F.struct(
        F.when(type_ == "BIGINT", parse_whole(cell)).alias("long_value"),
        F.when(type_ == "DOUBLE", parse_decimal(cell)).alias("double_value"),
        F.when(type_ == "STRING", cell).alias("text_value"))


def typed_rows(cells: DataFrame, schemas: DataFrame | None = None) -> DataFrame:
    """Data rows with every header position typed: ``values ARRAY<STRUCT<...>>`` aligned to the header.

    Columns that ``schemas`` has beside those of ``tab_schemas`` are kept.
    """
    schemas = tab_schemas(cells) if schemas is None else schemas
    joined = data_rows(cells).join(schemas, TAB_KEYS)
    values = F.transform("header", lambda name, i: typed_value(cell_at("cells", i + 1), F.get("types", i)))
    return joined.select(*schemas.columns, "row_no", values.alias("values"))


def tab_scan_typed(cells: DataFrame, schemas: DataFrame | None = None) -> DataFrame:
    """Every cell of every tab with a usable header, with its typed value.

    Columns: workbook, tab, row_no, position, column_name, long_value,
    double_value, text_value.  BIGINT cells drop commas (``1,000`` is 1000) and
    blanks become NULL; DOUBLE cells likewise; STRING cells stay exactly as stored.
    ``schemas`` may pass in the ``tab_schemas`` of the tabs to read.
    """
    # Grid rows are short, so header positions are exploded first (carrying the row's cells) and
    # each cell is parsed by ordinary, code-generated expressions.
    joined = data_rows(cells).join(tab_schemas(cells) if schemas is None else schemas, TAB_KEYS)
    exploded = joined.select(*TAB_KEYS, "row_no", "cells", "types",
                             F.posexplode("header").alias("_i", "column_name"))
    position = (F.col("_i") + 1).cast("long")
    value = typed_value(cell_at("cells", position), F.get("types", F.col("_i")))
    return exploded.select(*TAB_KEYS, "row_no", position.alias("position"), "column_name",
                           value["long_value"].alias("long_value"), value["double_value"].alias("double_value"),
                           value["text_value"].alias("text_value"))


def _named(titles: DataFrame, existing: DataFrame | None) -> DataFrame:
    titles = titles.withColumn("table_name", normalized_title("tab")) \
        .withColumn("_ok", valid_table_name("table_name")).withColumn("_fold", ascii_lower("table_name"))
    clashes = titles.where("_ok").groupBy("workbook", "_fold").agg(F.count(F.lit(1)).alias("_same"))
    named = titles.join(clashes, ["workbook", "_fold"], "left")
    if existing is not None:
        present = existing.select("workbook", ascii_lower("table_name").alias("_fold")).distinct() \
            .withColumn("_present", F.lit(True))
        return named.join(present, ["workbook", "_fold"], "left")
    return named.withColumn("_present", F.lit(None).cast("boolean"))


def _name_status() -> Column:
    return (F.when(~F.col("_ok"), F.lit("bad_name"))
            .when((F.col("_same") > 1) | F.coalesce(F.col("_present"), F.lit(False)), F.lit("exists"))
            .when(~F.coalesce("header_ok", F.lit(False)), F.lit("bad_header"))
            .otherwise(F.lit("created")))


def tab_names(profiles: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Table names for every (workbook, tab) of ``tab_profiles`` and whether each can be created.

    ``table_name`` is the title with spaces made underscores.  ``status`` is
    ``bad_name`` for an empty name or one with characters other than ASCII
    letters, digits and ``_``; ``exists`` when the name equals, ignoring ASCII
    case, a name in ``existing(workbook, table_name)`` or another title's name
    in the same workbook (every such title); ``bad_header`` when the tab has no header
    or one that repeats a name, since a table cannot have such columns; else ``created``.
    """
    named = _named(profiles, existing)
    return named.select(*TAB_KEYS, "table_name", _name_status().alias("status"))


def ingest_status(profiles: DataFrame) -> DataFrame:
    """Whether each tab loads, and its size, from its ``tab_profiles``.

    ``status`` is ``bad_name``, then ``name_clash`` (another tab of the
    workbook gives the same name ignoring ASCII case), then ``bad_header``
    (a repeated header name), else ``loaded``; ``rows`` (data rows) and
    ``columns`` (header length) are set for loaded tabs only.
    """
    named = _named(profiles, None)
    status = (F.when(~F.col("_ok"), F.lit("bad_name"))
              .when(F.col("_same") > 1, F.lit("name_clash"))
              .when(~F.coalesce("header_ok", F.lit(False)), F.lit("bad_header"))
              .otherwise(F.lit("loaded")))
    loaded = status == "loaded"
    return named.select(*TAB_KEYS, "table_name", status.alias("status"),
                        F.when(loaded, F.col("data_rows")).alias("rows"),
                        F.when(loaded, F.size("header").cast("long")).alias("columns"))


def text_grid(rows: DataFrame, tab: str, columns: Sequence[str], row_no: str = "row_no",
              workbooks: DataFrame | None = None) -> DataFrame:
    """A typed table as grid rows of one tab in each workbook: header row 0, then the rows.

    ``rows`` holds ``workbook``, the value ``columns`` and ``row_no`` (each
    row's 1-based sheet position).  Numbers are written in plain decimal and
    NULL becomes ``""``.  Header rows go to every workbook in ``workbooks``
    (default: the workbooks that have rows), so an empty table still gets its tab.
    """
    cells = F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    body = rows.select("workbook", F.lit(tab).alias("tab"), F.col(row_no).cast("long").alias("row_no"),
                       cells.alias("cells"))
    owners = rows.select("workbook").distinct() if workbooks is None else workbooks.select("workbook")
    header_row = owners.select("workbook", F.lit(tab).alias("tab"), F.lit(0).cast("long").alias("row_no"),
                               F.array(*[F.lit(c) for c in columns]).alias("cells"))
    return header_row.unionByName(body)


def _one_tab(cells: DataFrame, workbook: str, tab: str) -> tuple[DataFrame, list[str]]:
    rows = cells.where((F.col("workbook") == workbook) & (F.col("tab") == tab))
    header = rows.where(F.col("row_no") == 0).select("cells").first()
    if header is None:
        raise KeyError(f"tab {tab!r} of {workbook!r} has no header row")
    names = list(header.cells)
    if len(set(names)) != len(names):
        raise ValueError(f"tab {tab!r} of {workbook!r} repeats a header name: {names}")
    return rows, names


def promote_header(cells: DataFrame, workbook: str, tab: str) -> DataFrame:
    """One tab as a table whose columns are its header cells, all text, in sheet order.

    Only the header row reaches the Spark driver.  A header-only tab gives no rows;
    a missing or repeated header raises.
    """
    rows, names = _one_tab(cells, workbook, tab)
    return data_rows(rows).orderBy("row_no").select(
        "row_no", *[cell_at("cells", F.lit(i + 1)).alias(n) for i, n in enumerate(names)])


def read_tab_typed(cells: DataFrame, workbook: str, tab: str, schema: dict[str, str] | None = None) -> DataFrame:
    """One tab as a typed table: BIGINT, DOUBLE or STRING per column.

    Types are inferred from the cells unless ``schema`` maps every column name
    to one of those types, which skips the inference pass.  Whole and decimal
    cells drop thousands commas; blanks in number columns are NULL.
    """
    rows, names = _one_tab(cells, workbook, tab)
    if schema is None:
        found = {r.column_name: r.type for r in column_types(rows).collect()}
        types = [found[n] for n in names]
    else:
        types = [schema[n].upper() for n in names]
    picked = []
    for i, (n, t) in enumerate(zip(names, types)):
        cell = cell_at("cells", F.lit(i + 1))
        value = parse_whole(cell) if t == "BIGINT" else parse_decimal(cell) if t == "DOUBLE" else cell
        picked.append(value.alias(n))
    return data_rows(rows).orderBy("row_no").select("row_no", *picked)


# Reference SQL (DuckDB dialect) over a table named tab_cells.
TAB_EXTENT_SQL = f"""
SELECT workbook, tab, CAST(count(*) AS BIGINT) AS rows,
       CAST(max(CASE WHEN row_no = 0 THEN len(cells) END) AS BIGINT) AS columns,
       CAST(greatest(count(*), {MIN_SHEET_ROWS}) AS BIGINT) AS sheet_rows,
       CAST(greatest(max(CASE WHEN row_no = 0 THEN len(cells) END), {MIN_SHEET_COLS}) AS BIGINT) AS sheet_cols
FROM tab_cells GROUP BY workbook, tab
"""

GRID_TO_TABLE_SQL = """
WITH h AS (
    SELECT workbook, tab, cells AS header FROM tab_cells
    WHERE row_no = 0 AND len(list_distinct(cells)) = len(cells)
), d AS (SELECT * FROM tab_cells WHERE row_no > 0)
SELECT d.workbook, d.tab, d.row_no, CAST(p.i AS BIGINT) AS position, h.header[p.i] AS column_name,
       coalesce(d.cells[p.i], '') AS value
FROM d JOIN h USING (workbook, tab), LATERAL (SELECT unnest(range(1, len(h.header) + 1)) AS i) AS p
"""

TAB_SCAN_TEXT_SQL = """
WITH h AS (
    SELECT workbook, tab, cells AS header FROM tab_cells
    WHERE tab = 'placements' AND row_no = 0 AND len(list_distinct(cells)) = len(cells)
), d AS (SELECT * FROM tab_cells WHERE tab = 'placements' AND row_no > 0)
SELECT d.workbook, d.row_no,
       coalesce(d.cells[nullif(list_position(h.header, 'race_id'), 0)], '') AS race_id,
       coalesce(d.cells[nullif(list_position(h.header, 'house_id'), 0)], '') AS house_id,
       coalesce(d.cells[nullif(list_position(h.header, 'place'), 0)], '') AS place
FROM d JOIN h USING (workbook, tab)
"""

# Whole and decimal cells in DuckDB SQL, over a trimmed cell ``t``.
_SQL_WHOLE = ("(regexp_full_match(t, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)') "
              "AND try_cast(replace(t, ',', '') AS BIGINT) IS NOT NULL)")
_SQL_DECIMAL = "regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"

TAB_TYPE_INFERENCE_SQL = f"""
WITH h AS (
    SELECT workbook, tab, cells AS header FROM tab_cells
    WHERE row_no = 0 AND len(list_distinct(cells)) = len(cells)
), pos AS (
    SELECT workbook, tab, p.i AS position, header[p.i] AS column_name
    FROM h, LATERAL (SELECT unnest(range(1, len(h.header) + 1)) AS i) AS p
), d AS (
    SELECT workbook, tab, trim(unnest(cells)) AS t, generate_subscripts(cells, 1) AS position
    FROM tab_cells WHERE row_no > 0
), s AS (
    SELECT workbook, tab, position, count(*) FILTER (WHERE t <> '') AS nonblank,
           bool_and(t = '' OR {_SQL_WHOLE}) AS all_whole,
           bool_and(t = '' OR {_SQL_WHOLE} OR {_SQL_DECIMAL}) AS all_numeric
    FROM d GROUP BY workbook, tab, position
)
SELECT pos.workbook, pos.tab, CAST(pos.position AS BIGINT) AS position, pos.column_name,
       CASE WHEN coalesce(s.nonblank, 0) > 0 AND s.all_whole THEN 'BIGINT'
            WHEN coalesce(s.nonblank, 0) > 0 AND s.all_numeric THEN 'DOUBLE' ELSE 'STRING' END AS type
FROM pos LEFT JOIN s USING (workbook, tab, position)
"""

TAB_SCAN_TYPED_SQL = f"""
WITH types AS ({TAB_TYPE_INFERENCE_SQL}),
cells AS (
    SELECT c.workbook, c.tab, c.row_no, t.position, t.column_name, t.type,
           coalesce(c.cells[t.position], '') AS cell
    FROM tab_cells AS c JOIN types AS t ON c.workbook = t.workbook AND c.tab = t.tab
    WHERE c.row_no > 0
)
SELECT workbook, tab, row_no, position, column_name,
       CASE WHEN type = 'BIGINT' THEN try_cast(replace(trim(cell), ',', '') AS BIGINT) END AS long_value,
       CASE WHEN type = 'DOUBLE' AND trim(cell) <> '' THEN try_cast(replace(trim(cell), ',', '') AS DOUBLE) END
           AS double_value,
       CASE WHEN type = 'STRING' THEN cell END AS text_value
FROM cells
"""

_SQL_TAB_NAMES = """
WITH t AS (
    SELECT workbook, tab, replace(tab, ' ', '_') AS table_name,
           CAST(sum(CASE WHEN row_no > 0 THEN 1 ELSE 0 END) AS BIGINT) AS data_rows,
           CAST(max(CASE WHEN row_no = 0 THEN len(cells) END) AS BIGINT) AS header_len,
           bool_or(CASE WHEN row_no = 0 THEN len(list_distinct(cells)) = len(cells) END) AS header_ok
    FROM tab_cells GROUP BY workbook, tab
), v AS (
    SELECT *, coalesce(regexp_full_match(table_name, '[A-Za-z0-9_]+'), false) AS name_ok,
           lower(table_name) AS fold
    FROM t
), c AS (SELECT workbook, fold, count(*) AS same FROM v WHERE name_ok GROUP BY workbook, fold)
"""

WORKBOOK_INGEST_SQL = _SQL_TAB_NAMES + """, s AS (
    SELECT v.*, CASE WHEN NOT v.name_ok THEN 'bad_name' WHEN c.same > 1 THEN 'name_clash'
                     WHEN NOT coalesce(v.header_ok, false) THEN 'bad_header' ELSE 'loaded' END AS status
    FROM v LEFT JOIN c USING (workbook, fold)
)
SELECT workbook, tab, table_name, status, CASE WHEN status = 'loaded' THEN data_rows END AS rows,
       CASE WHEN status = 'loaded' THEN header_len END AS columns
FROM s
"""

TABLE_CREATE_SQL = _SQL_TAB_NAMES + """
SELECT v.workbook, v.tab, v.table_name,
       CASE WHEN NOT v.name_ok THEN 'bad_name' WHEN c.same > 1 THEN 'exists'
            WHEN NOT coalesce(v.header_ok, false) THEN 'bad_header' ELSE 'created' END AS status
FROM v LEFT JOIN c USING (workbook, fold)
"""

REPEATED_HEADER_TABS_SQL = """
WITH h AS (
    SELECT workbook, tab, unnest(cells) AS name, generate_subscripts(cells, 1) AS pos
    FROM tab_cells WHERE row_no = 0
), counted AS (
    SELECT workbook, tab, name, min(pos) AS first_pos FROM h GROUP BY workbook, tab, name HAVING count(*) > 1
)
SELECT workbook, tab, list(name ORDER BY first_pos) AS repeated FROM counted GROUP BY workbook, tab
"""
