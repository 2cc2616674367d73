"""Run one sheetflow job over a folder of tables and save or show its result.

    python -m sheetflow house_standings /data/tables --output /data/out/standings
    python -m sheetflow --list

With --store, a job works on the workbooks of a store that lasts:

    python -m sheetflow import_csv /data/exports --store /data/workbooks
    python -m sheetflow stage /data/tables --store /data/workbooks --workbook demo --only races
    python -m sheetflow transform --store /data/workbooks --workbook demo
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sheetflow.plans import (cleaning, generator_jobs, house_workbooks, housepoints, housepoints_jobs, imports, json_jobs,
                             merge, scoring_jobs, stream_jobs, tab_jobs)
from sheetflow.session import build_session
from sheetflow.sources.store import WorkbookStore
from sheetflow.sources.tabs import tab_extent

_MODULES = [scoring_jobs, generator_jobs, tab_jobs, json_jobs, housepoints_jobs, stream_jobs, merge, cleaning,
            house_workbooks]


def available_jobs() -> dict:
    """Every ``<name>_job(spark, tables_dir)`` of the job modules, by name."""
    jobs = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def _stage(spark: SparkSession, store: WorkbookStore, args: argparse.Namespace) -> DataFrame:
    """Write a generated competition, or only its table --only, into one --workbook; sized like the folder's tables."""
    if not args.workbook or len(args.workbook) > 1:
        raise SystemExit("stage needs one --workbook")
    inputs = housepoints_jobs.stage_inputs(spark, args.tables_dir)
    return housepoints.stage(spark, store, args.workbook[0], inputs, only=args.only)


def _transform(spark: SparkSession, store: WorkbookStore, args: argparse.Namespace) -> DataFrame:
    """Score every workbook of the store, or each --workbook, and write results back; the standings."""
    return housepoints.transform(store, workbooks=args.workbook).standings


def _import_csv(spark: SparkSession, store: WorkbookStore, args: argparse.Namespace) -> DataFrame:
    """Load a folder of <workbook>/<tab>.csv files into the store; the size of every loaded tab."""
    return tab_extent(imports.load_csv_exports(spark, args.tables_dir, store))


def _import_json(spark: SparkSession, store: WorkbookStore, args: argparse.Namespace) -> DataFrame:
    """Load a folder of <folder>/<title>.json files into the store; the size of every loaded tab."""
    return tab_extent(imports.load_json_files(spark, args.tables_dir, store)[0])


STORE_JOBS = {"stage": _stage, "transform": _transform, "import_csv": _import_csv, "import_json": _import_json}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sheetflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files, or the files to import")
    parser.add_argument("--store", help="workbook store that a store job reads and writes")
    parser.add_argument("--workbook", action="append", help="workbook of the store to work on; may be repeated")
    parser.add_argument("--only", help="stage only the table of this title")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master such as local[8]; omit under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200, help="spark.sql.shuffle.partitions")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, job in [*sorted(jobs.items()), *STORE_JOBS.items()]:
            print(f"{name:36s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in (STORE_JOBS if args.store else jobs) or not (args.tables_dir or args.job == "transform"):
        parser.error("give a job name from --list and a folder; stage, transform and imports also need --store")
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.store:
        result = STORE_JOBS[args.job](spark, WorkbookStore(spark, args.store), args)
    else:
        result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
