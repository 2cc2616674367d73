"""Resolve "not modified" captures of a web archive to the full responses they stand for.

A crawler that asks for a page it already has may get a bare 304 answer, stored
as a revisit without a body.  Each revisit is joined to the latest earlier full
response of its canonical URL; validators tell whether it is the right one, and
the headers a 304 may update replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.llm.common import shuffle_width, store

#: Headers that describe the stored body, which a 304 answer may not change.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page; NULL if ``url`` has no host.

    Scheme, user, default port, fragment, tracking parameters (utm_*) and a closing slash go, the
    host is lower-cased, and the other parameters are sorted.
    """
    pattern = r"^\s*[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#]+)([^?#]*)(?:\?([^#]*))?"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, pattern, 1)), r":(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(url, pattern, 2), r"/+\s*$", "")
    query = F.array_join(F.array_sort(F.filter(
        F.split(F.regexp_extract(url, pattern, 3), "&"), lambda p: (p != "") & ~F.lower(p).startswith("utm_"))), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _latest_earlier(rows: DataFrame, found: str) -> DataFrame:
    """Add ``found``: the ``response`` struct of the last row before each one that has the same key and one.

    Rows are dealt by ranges of (key, time), so a key with many captures spans many tasks.  Each task's
    stretch is searched on its own; what earlier stretches of the same key ended with comes from a
    table that has a row per stretch of the keys that lie across a border.
    """
    # At equal times revisits come first: only a strictly earlier response counts.
    order = ["key", "fetched_at", F.col("response").isNotNull(), "record_id"]
    dealt = store(rows.repartitionByRange(shuffle_width(rows.sparkSession), *order).withColumn(
        "part", F.spark_partition_id()), "captures")
    before = Window.partitionBy("part", "key").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    near = dealt.withColumn("near", F.last("response", ignorenulls=True).over(before))
    split = dealt.groupBy("key").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b").select("key")
    # A border lies in at most one key, so this has at most two rows per part.
    ends = dealt.join(F.broadcast(split), "key").groupBy("key", "part").agg(
        F.max_by("response", F.when(F.col("response").isNotNull(), F.struct("fetched_at", "record_id"))).alias("end"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "part", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    return near.join(F.broadcast(carried), ["key", "part"], "left").withColumn(
        found, F.coalesce("near", "carried")).drop("near", "carried", "part")


def _tag(column: str) -> Column:
    return F.regexp_replace(F.trim(column), "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit of ``captures`` with the response it stands for.

    ``captures`` has record_id, url, fetched_at, status, etag, last_modified and headers (a map with
    lower-case names); rows of status 304 are revisits and rows of status 200 full responses.  Returns
    record_id, url, response_id, outcome and headers.  outcome is ``confirmed`` (etag, or else
    last_modified, agrees), ``unchecked`` (no validator on both sides), ``changed`` (validators
    differ) or ``missing`` (no earlier response, or no usable url or time).  Headers are the stored
    response's with the permitted ones of the revisit on top for the first two outcomes, else the revisit's own.
    """
    response = F.when(F.col("status") == 200, F.struct("record_id", "etag", "last_modified", "headers"))
    rows = captures.where("status IN (200, 304)").select(
        canonical_url(F.col("url")).alias("key"), "record_id", "url", "fetched_at", "status", "etag", "last_modified",
        F.when(F.col("status") == 304, F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"),
        response.alias("response"))
    usable = F.col("key").isNotNull() & F.col("fetched_at").isNotNull()
    found = _latest_earlier(rows.where(usable), "found").where("status = 304")
    lost = rows.where(~usable & (F.col("status") == 304)).withColumn("found", F.col("response"))
    found = found.unionByName(lost)
    both_tags = F.col("etag").isNotNull() & F.col("found.etag").isNotNull()
    both_dates = F.col("last_modified").isNotNull() & F.col("found.last_modified").isNotNull()
    agrees = F.when(both_tags, _tag("etag") == _tag("found.etag")).when(
        both_dates, F.col("last_modified") == F.col("found.last_modified"))
    outcome = F.when(F.col("found").isNull(), "missing").when(agrees, "confirmed").when(~agrees, "changed").otherwise(
        "unchecked")
    fresh = F.map_filter("headers", lambda name, _: ~name.isin(*BODY_HEADERS))
    stored = F.map_filter(F.coalesce("found.headers", F.create_map().cast("map<string,string>")),
                          lambda name, _: ~F.map_contains_key(F.col("fresh"), name))
    return found.withColumns({"outcome": outcome, "fresh": fresh}).select(
        "record_id", "url", F.col("found.record_id").alias("response_id"), "outcome",
        F.when(F.col("outcome").isin("confirmed", "unchecked"), F.map_concat(stored, "fresh")).otherwise(
            F.col("headers")).alias("headers"))
