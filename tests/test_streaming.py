"""Streaming standings and detail: equal to the batch results, and exactly once across restarts."""

from __future__ import annotations

import os
import shutil

import pytest

from conftest import same_bag
from sheetflow.operators import scoring
from sheetflow.plans import scoring_jobs, stream_jobs
from sheetflow.streaming import standings as st


def _split(spark, folder, target, parts):
    placements = spark.read.parquet(os.path.join(folder, "placements.parquet"))
    chunks = placements.randomSplit([1.0] * parts, seed=5)
    return placements, chunks


def test_standings_stream_restart(spark, sf0001, scratch):
    houses = spark.read.parquet(os.path.join(sf0001, "houses.parquet"))
    races = spark.read.parquet(os.path.join(sf0001, "races.parquet"))
    placements, chunks = _split(spark, sf0001, scratch, 3)
    src = scratch + "/incoming"
    chunks[0].write.parquet(src + "/part0")
    chunks[1].write.mode("append").parquet(src + "/part0")
    ckpt, out = scratch + "/ckpt", scratch + "/standings"
    st.run_standings_stream(spark, src + "/part0", houses, races, ckpt, out)
    first = [tuple(r) for r in st.published_standings(spark, out).collect()]
    partial = placements.limit(0)
    for c in chunks[:2]:
        partial = partial.union(c)
    assert same_bag(first, [tuple(r) for r in scoring.house_standings(partial, houses, races).collect()])
    st.run_standings_stream(spark, src + "/part0", houses, races, ckpt, out)
    chunks[2].write.mode("append").parquet(src + "/part0")
    st.run_standings_stream(spark, src + "/part0", houses, races, ckpt, out)
    got = [tuple(r) for r in st.published_standings(spark, out).collect()]
    want = [tuple(r) for r in scoring.house_standings(placements, houses, races).collect()]
    assert got == want


def test_detail_stream_appends_once(spark, sf0001, scratch):
    houses = spark.read.parquet(os.path.join(sf0001, "houses.parquet"))
    races = spark.read.parquet(os.path.join(sf0001, "races.parquet"))
    placements, chunks = _split(spark, sf0001, scratch, 2)
    src = scratch + "/incoming"
    chunks[0].write.parquet(src)
    ckpt, out = scratch + "/ckpt", scratch + "/detail"
    st.run_detail_stream(spark, src, races, houses, ckpt, out)
    chunks[1].write.mode("append").parquet(src)
    st.run_detail_stream(spark, src, races, houses, ckpt, out)
    st.run_detail_stream(spark, src, races, houses, ckpt, out)
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    want = [tuple(r) for r in scoring.placements_denormalized(placements, races, houses, ordered=False).collect()]
    assert same_bag(got, want)


@pytest.mark.parametrize("parts", [None, 3])
def test_stream_jobs_equal_the_batch_jobs(spark, sf0001, tmp_path, parts):
    """Whether the placements table is one file or a folder of part files."""
    for name in ("placements", "houses", "races"):
        stored = os.path.join(sf0001, f"{name}.parquet")
        if parts:
            spark.read.parquet(stored).repartition(parts).write.parquet(str(tmp_path / f"{name}.parquet"))
        else:
            shutil.copy(stored, tmp_path)
    folder = str(tmp_path)
    standings = [tuple(r) for r in scoring_jobs.house_standings_job(spark, folder).collect()]
    assert standings and [tuple(r) for r in stream_jobs.house_standings_stream_job(spark, folder).collect()] == standings
    detail = [tuple(r) for r in scoring_jobs.placements_denormalized_job(spark, folder).collect()]
    assert same_bag([tuple(r) for r in stream_jobs.placements_denormalized_stream_job(spark, folder).collect()], detail)
