"""JSON tabs: tables kept as JSON files in folders, one title per table.

A collection of JSON tabs is one DataFrame of files or file shards::

    folder STRING, title STRING, shard BIGINT, body STRING

A title's shards are read together, in shard order.  Three layouts are
accepted, chosen per title:

* column-oriented ``{"col": {"label": value, ...}, ...}``, labels numbering
  the rows across all shards;
* an object of arrays ``{"col": [value, ...], ...}``;
* an array of records ``[{"col": value, ...}, ...]`` where a key may be absent.

Anything else, including a truncated file, makes the whole title malformed.

Each shard is parsed once into maps of ``VARIANT`` values, which keeps the key
order as written and tells strings from numbers (``"007"`` stays text).  Rows are assembled inside the shard's own row with
array functions, so a shard never meets another shard except through two small
per-title tables: row offsets for the positional layouts and the column order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.session import ensure_checkpoint_dir, stored

JSON_TABS_SCHEMA = "folder string, title string, shard bigint, body string"
TITLE_KEYS = ["folder", "title"]

# Column names that hold epoch-millisecond timestamps: exactly these names ...
DATE_NAMES = ["date", "datetime", "modified"]
# ... or names starting with one of these prefixes ...
DATE_PREFIXES = ["timestamp"]
# ... or ending with one of these suffixes (compared in lower case).
DATE_SUFFIXES = ["_at", "_time"]

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def date_named(name: Column) -> Column:
    """True for column names that hold epoch-millisecond timestamps (compared in lower case)."""
    low = F.lower(name)
    dated = low.isin(*DATE_NAMES)
    for prefix in DATE_PREFIXES:
        dated = dated | low.startswith(prefix)
    for suffix in DATE_SUFFIXES:
        dated = dated | low.endswith(suffix)
    return dated


def _one_value(body: str, form: str) -> Column:
    """The body read as ``form``; NULL on any syntax error, a cut-off file, or text after its one value."""
    # Spark ignores text after a complete value, so the body is read as the only item of an array.
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{form}>", {"allowNonNumericNumbers": "false"})
    return F.when(F.size(items) == 1, F.get(items, 0))


# A JSON string that is no key, a string that is one, a bracket, or a number.
_TOKEN = re.compile(r'(?P<text>"(?:[^"\\]|\\.)*"(?!\s*:))|"(?:[^"\\]|\\.)*"|(?P<open>[\[{])|(?P<close>[\]}])'
                    r'|(?P<number>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?![\w.+-]))', re.DOTALL)


def _tag_scalars(body: str) -> str:
    """JSON text with the table's numbers as strings "n<digits as written>" and its strings as "s<characters>"."""
    depth = 0

    def tagged(token: re.Match) -> str:
        nonlocal depth
        depth += (token["open"] is not None) - (token["close"] is not None)
        if depth == 2 and token["number"]:
            return f'"n{token[0]}"'
        return f'"s{token[0][1:]}' if depth == 2 and token["text"] else token[0]

    return _TOKEN.sub(tagged, body)


def with_exact_values(json_tabs: DataFrame) -> DataFrame:
    """``json_tabs`` to be read with ``exact_text`` and ``exact_json``, which keep numbers as they were written.

    Spark's JSON functions give a number's value, not its digits (2.50 becomes 2.5), so each body is
    rewritten first.  In all three layouts a table's values are two brackets deep.
    """
    # Arrow would give a Python worker thousands of whole bodies at once.
    tag = F.udf(_tag_scalars, "string", useArrow=False)
    return json_tabs.withColumn("body", tag("body"))


def exact_text(value: Column) -> Column:
    """A value of ``with_exact_values`` as text: characters, a number as written, JSON for nested values."""
    return F.when(F.schema_of_variant(value) == "STRING", F.substring(value.cast("string"), 2, 2**31 - 1)) \
        .otherwise(value.cast("string"))


def exact_json(value: Column) -> Column:
    """A value of ``with_exact_values`` as JSON text, NULL for null."""
    return F.when((F.schema_of_variant(value) == "STRING") & value.cast("string").startswith("s"),
                  json_string(exact_text(value))) \
        .when(F.schema_of_variant(value) == "STRING", exact_text(value)).otherwise(F.to_json(value))


def parse_shards(json_tabs: DataFrame) -> DataFrame:
    """Each shard with its layout (``columns``, ``arrays``, ``records`` or ``invalid``) and parsed body."""
    first = F.regexp_extract("body", r"^\s*(\S)", 1)
    as_columns = F.when(first == "{", _one_value("body", "map<string,map<string,variant>>"))
    as_arrays = F.when(first == "{", _one_value("body", "map<string,array<variant>>"))
    as_records = F.when(first == "[", _one_value("body", "array<map<string,variant>>"))
    parsed = json_tabs.select(*TITLE_KEYS, "shard", as_columns.alias("as_columns"),
                              as_arrays.alias("as_arrays"), as_records.alias("as_records"))
    records_ok = F.col("as_records").isNotNull() & F.forall("as_records", lambda r: r.isNotNull())
    labels_ok = F.forall(F.flatten(F.transform(F.map_values("as_columns"), lambda m: F.map_keys(m))),
                         lambda k: k.rlike(r"^[0-9]+\z"))
    layout = (F.when(F.col("as_columns").isNotNull() & labels_ok, F.lit("columns"))
              .when(F.col("as_arrays").isNotNull(), F.lit("arrays"))
              .when(records_ok, F.lit("records"))
              .otherwise(F.lit("invalid")))
    keys = (F.when(layout == "columns", F.map_keys("as_columns"))
            .when(layout == "arrays", F.map_keys("as_arrays"))
            .when(layout == "records", F.array_distinct(F.flatten(F.transform("as_records", F.map_keys)))))
    labels = F.array_distinct(F.flatten(F.transform(F.map_values("as_columns"), F.map_keys)))
    size = (F.when(layout == "columns", F.size(labels))
            .when(layout == "arrays", F.coalesce(F.array_max(F.transform(F.map_values("as_arrays"), F.size)),
                                                 F.lit(0)))
            .when(layout == "records", F.size("as_records")))
    return parsed.select(*TITLE_KEYS, "shard", layout.alias("layout"), "as_columns", "as_arrays", "as_records",
                         keys.alias("keys"), size.cast("long").alias("_size"))


def parsed_once(json_tabs: DataFrame) -> DataFrame:
    """``parse_shards`` materialized in the checkpoint folder, since several branches read it."""
    ensure_checkpoint_dir(json_tabs.sparkSession)
    return parse_shards(json_tabs).checkpoint(eager=True)


def title_status(parsed: DataFrame) -> DataFrame:
    """Per title: ``malformed`` when any shard is invalid, its layouts, shard count and row count."""
    return parsed.groupBy(*TITLE_KEYS).agg(
        F.max(F.when(F.col("layout") == "invalid", True).otherwise(False)).alias("malformed"),
        F.array_sort(F.collect_set("layout")).alias("layouts"),
        F.count(F.lit(1)).alias("shards"),
        F.sum(F.coalesce("_size", F.lit(0))).cast("long").alias("rows"))


def valid_shards(parsed: DataFrame, layout: str | None = None) -> DataFrame:
    """Shards of titles with no invalid shard (optionally of one layout only)."""
    bad = parsed.where(F.col("layout") == "invalid").select(*TITLE_KEYS).distinct()
    good = parsed.join(bad, TITLE_KEYS, "left_anti")
    return good if layout is None else good.where(F.col("layout") == layout)


def title_columns(shards: DataFrame) -> DataFrame:
    """Per title, the union of column names in order of first appearance (shard order, then as written)."""
    seen = shards.select(*TITLE_KEYS, "shard", F.posexplode("keys").alias("_pos", "column_name"))
    first = seen.groupBy(*TITLE_KEYS, "column_name").agg(F.min(F.struct("shard", "_pos")).alias("_first"))
    return first.groupBy(*TITLE_KEYS).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_first", "column_name"))),
                    lambda s: s["column_name"]).alias("columns"))


def _row_offsets(shards: DataFrame) -> DataFrame:
    """Rows in earlier shards of the same title, for positional row numbers."""
    before = Window.partitionBy(*TITLE_KEYS).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select(*TITLE_KEYS, "shard",
                         F.coalesce(F.sum(F.coalesce("_size", F.lit(0))).over(before), F.lit(0)).alias("_offset"))


def _spread(cells: Column, labels: Column) -> Column:
    """The values of a column ``map<label, variant>`` in the order of the sorted ``labels``, NULL where it lacks one.

    Spark looks map keys up by scanning, so looking each label up would cost the square of a shard's rows.  Instead
    the column's labels, with their places, are sorted among all labels, and the last entry of each label counts.
    """
    entries = F.array_sort(F.concat(
        F.transform(labels, lambda label: F.struct(label.alias("label"), F.lit(-1).alias("at"))),
        F.transform(F.map_keys(cells), lambda label, i: F.struct(label.alias("label"), i.alias("at")))))
    # An array of one array binds the inner one to a name, so that it is computed once.
    last = F.transform(F.array(entries), lambda es: F.filter(
        es, lambda e, i: ~F.coalesce(F.get(es, i + 1)["label"] == e["label"], F.lit(False))))
    return F.get(F.transform(F.array(F.map_values(cells)), lambda values: F.transform(
        F.get(last, 0), lambda e: F.get(values, e["at"]))), 0)


def _with_column_values(shards: DataFrame) -> DataFrame:
    """Add ``_labels`` and ``_column_values`` (one aligned value array per requested column) to column-oriented shards."""
    maps = F.map_values("as_columns")
    first = F.map_keys(F.get(maps, 0))
    same = F.forall(maps, lambda m: F.map_keys(m) == first)
    union = F.array_sort(F.array_distinct(F.flatten(F.transform(maps, F.map_keys))))
    shards = shards.withColumn("_labels", F.when(F.coalesce(same, F.lit(False)), first).otherwise(union))
    return shards.withColumn("_column_values", F.when(F.col("layout") == "columns", F.transform("columns", lambda c: F.transform(
        F.array(F.try_element_at("as_columns", c)), lambda m: F.when(F.map_keys(m) == F.col("_labels"), F.map_values(m))
        .otherwise(_spread(m, F.col("_labels"))))[0])))


def _assembled(columns: Column) -> Column:
    """Per shard: ``array<struct<row_key, values array<variant>>>`` with values aligned to ``columns``."""
    by_label = F.transform("_labels", lambda label, i: F.struct(
        label.cast("long").alias("row_key"),
        F.transform("_column_values", lambda vs: F.get(vs, i)).alias("values")))
    count = F.coalesce(F.col("_size"), F.lit(0))
    indexes = F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1)).otherwise(F.array().cast("array<long>"))
    by_index = F.transform(indexes, lambda i: F.struct(
        i.alias("row_key"),
        F.transform(columns, lambda c: F.try_element_at(F.try_element_at("as_arrays", c), (i + 1).cast("int")))
        .alias("values")))
    by_record = F.transform("as_records", lambda r, i: F.struct(
        i.cast("long").alias("row_key"), F.transform(columns, lambda c: F.try_element_at(r, c)).alias("values")))
    return (F.when(F.col("layout") == "columns", by_label)
            .when(F.col("layout") == "arrays", by_index)
            .otherwise(by_record))


def shard_meta(parsed: DataFrame, layout: str | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """One small row per usable shard: its row offset and the columns to read.

    Built from a light projection (no parsed bodies), so the heavy shard rows
    meet it in a single join.
    """
    light = parsed.select(*TITLE_KEYS, "shard", "layout", "keys", "_size")
    good = valid_shards(light, layout)
    meta = good.join(_row_offsets(good), TITLE_KEYS + ["shard"])
    if columns is None:
        meta = meta.join(title_columns(good), TITLE_KEYS)
    else:
        meta = meta.withColumn("columns", F.array(*[F.lit(c) for c in columns]))
    return meta.select(*TITLE_KEYS, "shard", "_offset", "columns")


def json_rows(parsed: DataFrame, columns: Sequence[str] | None = None, layout: str | None = None) -> DataFrame:
    """Rows of every well-formed title: ``folder, title, row_no, columns, values``.

    ``values`` is an ``array<variant>`` aligned with ``columns`` (NULL for JSON
    null or an absent key).  ``columns`` is the fixed list given, or each
    title's own union of keys.  ``row_no`` is the label in the column-oriented
    layout, else the 0-based position counted across shards in shard order.
    """
    # Stored, so that Spark sees how small these rows are and need not shuffle the bodies to meet them.
    meta = stored(shard_meta(parsed, layout, columns), "shards")
    shards = _with_column_values(parsed.join(meta, TITLE_KEYS + ["shard"]))
    exploded = shards.select(*TITLE_KEYS, "layout", "_offset", "columns", F.inline(_assembled(F.col("columns"))))
    row_no = F.when(F.col("layout") == "columns", F.col("row_key")).otherwise(F.col("_offset") + F.col("row_key"))
    return exploded.select(*TITLE_KEYS, row_no.cast("long").alias("row_no"), "columns", "values")


def variant_kind(value: Column) -> Column:
    """``null``, ``integral``, ``fraction``, ``string``, ``boolean`` or ``nested`` for a JSON value."""
    schema = F.schema_of_variant(value)
    as_double = F.try_variant_get(value, "$", "double")
    return (F.when(value.isNull() | (schema == "VOID"), F.lit("null"))
            .when(schema == "BIGINT", F.lit("integral"))
            .when(schema.startswith("DECIMAL") & schema.endswith(",0)"), F.lit("integral"))
            .when((schema == "DOUBLE") & (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(9.2e18)),
                  F.lit("integral"))
            .when(schema.startswith("DECIMAL") | (schema == "DOUBLE") | (schema == "FLOAT"), F.lit("fraction"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("nested")))


def variant_text(value: Column) -> Column:
    """A JSON value as text: a string's characters, a number's value, JSON for nested values."""
    return value.cast("string")


def variant_long(value: Column) -> Column:
    """A JSON number as BIGINT when it is integral; NULL for anything else."""
    return F.when(variant_kind(value) == "integral", F.try_variant_get(value, "$", "bigint"))


def variant_double(value: Column) -> Column:
    """A JSON number as DOUBLE (the nearest double to the digits written); NULL for anything else."""
    kind = variant_kind(value)
    return F.when((kind == "integral") | (kind == "fraction"), F.try_variant_get(value, "$", "double"))


def variant_string(value: Column) -> Column:
    """A JSON string's characters; NULL for anything else."""
    return F.when(variant_kind(value) == "string", F.try_variant_get(value, "$", "string"))


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ holding the UTC wall time, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", millis, F.expr(_EPOCH))


def table_scan(json_tabs: DataFrame, title: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of every folder's tab of one title, and the folders whose tab is malformed."""
    subset = json_tabs.where(F.col("title") == F.lit(title))
    parsed = parsed_once(subset)
    rows = json_rows(parsed, columns)
    malformed = title_status(parsed).where("malformed").select("folder", "title")
    return rows, malformed


def placements_scan(json_tabs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every folder's placements tab as typed rows, plus the malformed folders."""
    rows, malformed = table_scan(json_tabs, "placements", ["race_id", "house_id", "place"])
    typed = rows.select("folder", "row_no", *[variant_long(F.get("values", i)).alias(c)
                                              for i, c in enumerate(["race_id", "house_id", "place"])])
    return typed, malformed


def signups_scan(json_tabs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every folder's sign ups tab: student id, event, fee at full precision, epoch-ms timestamps."""
    rows, malformed = table_scan(json_tabs, "sign ups", ["student id", "event", "fee", "created_at"])
    v = lambda i: F.get("values", i)
    typed = rows.select(
        "folder", "row_no",
        variant_long(v(0)).alias("student_id"),
        variant_string(v(1)).alias("event"),
        variant_double(v(2)).alias("fee"),
        epoch_millis_to_timestamp(variant_long(v(3))).alias("created_at"))
    return typed, malformed


def records_as_text(json_tabs: DataFrame) -> DataFrame:
    """Record-list titles as one row per record and column of the union of keys, values as text.

    Columns: folder, title, row_no, position (1-based first appearance),
    column_name, value (NULL for null or an absent key).
    """
    rows = json_rows(parsed_once(with_exact_values(json_tabs)), layout="records")
    entries = F.transform("columns", lambda c, i: F.struct(
        (i + 1).cast("long").alias("position"), c.alias("column_name"),
        exact_text(F.get("values", i)).alias("value")))
    return rows.select(*TITLE_KEYS, "row_no", F.inline(entries))


def json_string(text: Column) -> Column:
    """A string as a quoted, escaped JSON string literal."""
    wrapped = F.to_json(F.array(text))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - F.lit(2))


def column_oriented_body(labels: Column, names: Column, json_values: Column) -> Column:
    """Text of a column-oriented JSON object.

    ``labels`` is ``array<bigint>``, ``names`` ``array<string>`` and
    ``json_values`` ``array<array<string>>`` (per row, per column, JSON text of
    the value, or NULL for null).
    """
    columns = F.transform(names, lambda name, j: F.concat(
        json_string(name), F.lit(":{"),
        F.array_join(F.transform(F.arrays_zip(labels.alias("l"), json_values.alias("v")), lambda e: F.concat(
            F.lit('"'), e["l"].cast("string"), F.lit('":'), F.coalesce(F.get(e["v"], j), F.lit("null")))), ","),
        F.lit("}")))
    return F.concat(F.lit("{"), F.array_join(columns, ","), F.lit("}"))


def _json_shards_sql(title: str | None) -> str:
    """DuckDB SQL CTEs over json_tabs: top-level and second-level entries, and each usable shard's offset."""
    where = f"WHERE title = '{title}'" if title else ""
    return f"""
s AS (
    SELECT folder, title, shard, body, json_valid(body) AS ok FROM json_tabs {where}
), top AS (
    SELECT s.folder, s.title, s.shard, j.key AS k, j.value AS v, j.type AS t
    FROM s, json_each(s.body) AS j WHERE s.ok
), second AS (
    SELECT top.folder, top.title, top.shard, top.k, top.t, j.key AS k2, j.value AS v2, j.type AS t2, j.id AS id2
    FROM top, json_each(top.v) AS j WHERE top.t IN ('OBJECT', 'ARRAY')
), shape AS (
    SELECT s.folder, s.title, s.shard, s.ok, CASE WHEN s.ok THEN json_type(s.body) END AS root,
           (SELECT coalesce(bool_and(t = 'OBJECT'), true) FROM top
            WHERE top.folder = s.folder AND top.title = s.title AND top.shard = s.shard) AS all_objects,
           (SELECT coalesce(bool_and(t = 'ARRAY'), true) FROM top
            WHERE top.folder = s.folder AND top.title = s.title AND top.shard = s.shard) AS all_arrays,
           (SELECT coalesce(bool_and(regexp_full_match(k2, '[0-9]+')), true) FROM second
            WHERE second.folder = s.folder AND second.title = s.title AND second.shard = s.shard) AS numeric_labels
    FROM s
), layout AS (
    SELECT folder, title, shard,
           CASE WHEN NOT ok THEN 'invalid'
                WHEN root = 'OBJECT' AND all_objects AND numeric_labels THEN 'columns'
                WHEN root = 'OBJECT' AND all_arrays THEN 'arrays'
                WHEN root = 'ARRAY' AND all_objects THEN 'records'
                ELSE 'invalid' END AS layout
    FROM shape
), good AS (
    SELECT * FROM layout WHERE (folder, title) NOT IN
        (SELECT folder, title FROM layout WHERE layout = 'invalid')
), sizes AS (
    SELECT g.folder, g.title, g.shard, g.layout,
           CASE WHEN g.layout = 'records' THEN (SELECT count(*) FROM top
                    WHERE top.folder = g.folder AND top.title = g.title AND top.shard = g.shard)
                WHEN g.layout = 'arrays' THEN (SELECT coalesce(max(json_array_length(top.v)), 0) FROM top
                    WHERE top.folder = g.folder AND top.title = g.title AND top.shard = g.shard)
                ELSE 0 END AS n
    FROM good AS g
), offsets AS (
    SELECT *, coalesce(sum(n) OVER (PARTITION BY folder, title ORDER BY shard
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM sizes
)"""


def _json_rows_sql(title: str | None) -> str:
    """DuckDB SQL: ``folder, title, layout, row_no, column_name, value, value_type, key_order``."""
    return f"""
WITH {_json_shards_sql(title).strip()}
SELECT o.folder, o.title, o.layout,
       CAST(CASE WHEN o.layout = 'columns' THEN CAST(x.k2 AS BIGINT)
                 WHEN o.layout = 'arrays' THEN o.off + CAST(x.k2 AS BIGINT)
                 ELSE o.off + CAST(x.k AS BIGINT) END AS BIGINT) AS row_no,
       CASE WHEN o.layout = 'records' THEN x.k2 ELSE x.k END AS column_name,
       x.v2 AS value, x.t2 AS value_type, x.id2 AS key_order
FROM offsets AS o JOIN second AS x USING (folder, title, shard)
"""


def _integral_sql(value: str, kind: str) -> str:
    return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN CAST({value} AS BIGINT) "
            f"WHEN {kind} = 'DOUBLE' AND CAST({value} AS DOUBLE) = floor(CAST({value} AS DOUBLE)) "
            f"THEN CAST(CAST({value} AS DOUBLE) AS BIGINT) END")


# Reference SQL (DuckDB dialect) over a table named json_tabs: every folder's placements JSON tab.
JSON_TABLE_SCAN_SQL = f"""
WITH cells AS ({_json_rows_sql('placements')})
SELECT folder, row_no,
       max(CASE WHEN column_name = 'race_id' THEN {_integral_sql('value', 'value_type')} END) AS race_id,
       max(CASE WHEN column_name = 'house_id' THEN {_integral_sql('value', 'value_type')} END) AS house_id,
       max(CASE WHEN column_name = 'place' THEN {_integral_sql('value', 'value_type')} END) AS place
FROM cells GROUP BY folder, row_no
"""

# Reference SQL (DuckDB dialect): every folder's sign ups JSON tab, typed.
JSON_SIGNUPS_SCAN_SQL = f"""
WITH cells AS ({_json_rows_sql('sign ups')})
SELECT folder, row_no,
       max(CASE WHEN column_name = 'student id' THEN {_integral_sql('value', 'value_type')} END) AS student_id,
       max(CASE WHEN column_name = 'event' AND value_type = 'VARCHAR' THEN json_extract_string(value, '$') END)
           AS event,
       max(CASE WHEN column_name = 'fee' AND value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(value AS DOUBLE) END) AS fee,
       max(CASE WHEN column_name = 'created_at'
                THEN epoch_ms({_integral_sql('value', 'value_type')}) END) AS created_at
FROM cells GROUP BY folder, row_no
"""

# Reference SQL (DuckDB dialect): record-list JSON tabs as one text value per record and union column.
RECORDS_TO_TABLE_SQL = f"""
WITH {_json_shards_sql(None).strip()},
records AS (
    SELECT o.folder, o.title, o.shard, CAST(o.off + CAST(t.k AS BIGINT) AS BIGINT) AS row_no
    FROM offsets AS o JOIN top AS t USING (folder, title, shard) WHERE o.layout = 'records'
    AND (o.folder, o.title) NOT IN (SELECT folder, title FROM offsets WHERE layout <> 'records')
), cells AS (
    SELECT r.folder, r.title, r.row_no, x.k2 AS column_name, x.v2 AS value, x.t2 AS value_type, x.id2
    FROM records AS r JOIN offsets AS o USING (folder, title, shard)
    JOIN second AS x ON x.folder = r.folder AND x.title = r.title AND x.shard = r.shard
                    AND CAST(o.off + CAST(x.k AS BIGINT) AS BIGINT) = r.row_no
), firsts AS (
    SELECT folder, title, column_name, min(row_no) AS first_row FROM cells GROUP BY ALL
), ordered AS (
    SELECT f.folder, f.title, f.column_name,
           row_number() OVER (PARTITION BY f.folder, f.title ORDER BY f.first_row,
                              (SELECT min(c.id2) FROM cells AS c WHERE c.folder = f.folder AND c.title = f.title
                               AND c.row_no = f.first_row AND c.column_name = f.column_name)) AS position
    FROM firsts AS f
)
SELECT r.folder, r.title, r.row_no, CAST(k.position AS BIGINT) AS position, k.column_name,
       CASE WHEN c.value_type = 'VARCHAR' THEN json_extract_string(c.value, '$')
            WHEN c.value_type = 'NULL' THEN NULL ELSE CAST(c.value AS VARCHAR) END AS value
FROM records AS r JOIN ordered AS k USING (folder, title)
LEFT JOIN cells AS c ON c.folder = r.folder AND c.title = r.title AND c.row_no = r.row_no
                     AND c.column_name = k.column_name
"""

# Reference SQL (DuckDB dialect): record lists as saved column-oriented and read back.
RECORDS_SAVED_SQL = f"""
SELECT folder, title, row_no AS label, column_name, value FROM ({RECORDS_TO_TABLE_SQL})
"""

# Reference SQL (DuckDB dialect): the load report of every JSON tab of every folder.
JSON_FOLDER_INGEST_SQL = f"""
WITH {_json_shards_sql(None).strip()},
status AS (
    SELECT folder, title, bool_or(layout = 'invalid') AS bad FROM layout GROUP BY folder, title
), shard_rows AS (
    SELECT o.folder, o.title, o.shard,
           CASE WHEN o.layout = 'columns' THEN (SELECT count(DISTINCT x.k2) FROM second AS x
                    WHERE x.folder = o.folder AND x.title = o.title AND x.shard = o.shard)
                ELSE o.n END AS n
    FROM offsets AS o
), names AS (
    SELECT o.folder, o.title, CASE WHEN o.layout = 'records' THEN x.k2 ELSE x.k END AS column_name
    FROM offsets AS o JOIN second AS x USING (folder, title, shard)
    UNION ALL
    SELECT o.folder, o.title, t.k FROM offsets AS o JOIN top AS t USING (folder, title, shard)
    WHERE o.layout IN ('columns', 'arrays')
)
SELECT s.folder, s.title, replace(s.title, ' ', '_') AS table_name,
       CASE WHEN s.bad THEN 'malformed' ELSE 'loaded' END AS status,
       CASE WHEN NOT s.bad THEN (SELECT CAST(coalesce(sum(r.n), 0) AS BIGINT) FROM shard_rows AS r
                                 WHERE r.folder = s.folder AND r.title = s.title) END AS rows,
       CASE WHEN NOT s.bad THEN (SELECT CAST(count(DISTINCT m.column_name) AS BIGINT) FROM names AS m
                                 WHERE m.folder = s.folder AND m.title = s.title) END AS columns
FROM status AS s
"""
