"""The command-line runner: lists jobs and writes a job's result."""

from __future__ import annotations

import os

import pytest

from sheetflow.__main__ import available_jobs, main
from sheetflow.sources.store import WorkbookStore


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out
    assert "house_standings " in listed and "housepoints_transform " in listed
    assert len(available_jobs()) >= 50


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "standings")
    main(["house_standings", sf0001, "--output", out, "--master", "local[2]", "--shuffle-partitions", "4"])
    back = spark.read.parquet(out)
    assert back.columns == ["house_id", "house_name", "total_points", "races_participated"]
    assert back.count() > 0


def test_works_on_a_store_that_lasts(spark, sf0001, scratch):
    book = os.path.join(scratch, "exports", "school")
    os.makedirs(book)
    # Made-up exports for the test.
    for name, text in {"houses": "id,house_name\n1,Oak\n", "races": "id,name\n7,Mile\n",
                       "placements": "race_id,house_id,place\n7,1,2\n"}.items():
        with open(os.path.join(book, f"{name}.csv"), "w", encoding="utf-8") as file:
            file.write(text)
    store, session = ["--store", os.path.join(scratch, "store")], ["--master", "local[2]", "--shuffle-partitions", "4"]
    main(["import_csv", os.path.dirname(book), *store, *session])
    main(["stage", sf0001, *store, "--workbook", "demo", "--only", "races", *session])
    main(["transform", *store, "--workbook", "school", "--output", os.path.join(scratch, "out"), *session])
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "out")).collect()] == [("school", 1, "Oak", 5, 1)]
    tabs = {(r.workbook, r.tab) for r in WorkbookStore(spark, store[1]).cells().select("workbook", "tab").distinct().collect()}
    assert tabs == {("demo", "races"), *(("school", t) for t in (
        "houses", "races", "placements", "results", "placements_denormalized"))}
    with pytest.raises(SystemExit):
        main(["transform", *session])
