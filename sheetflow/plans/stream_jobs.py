"""Streaming jobs over a folder of tables: placements stream in, houses and races stay fixed.

Each run starts from a fresh checkpoint and output under the session's
checkpoint folder and consumes every available placement file before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetflow.plans import read_table
from sheetflow.session import scratch_path
from sheetflow.streaming import standings as st


def _placement_files(tables_dir: str) -> str:
    """The placements table, be it one file or a folder of part files, and any files beside it named alike."""
    return f"{tables_dir}/placements*.parquet"


def house_standings_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings kept current from the placement stream; the table as last published."""
    root = scratch_path(spark, "stream")
    st.run_standings_stream(spark, _placement_files(tables_dir), read_table(spark, tables_dir, "houses"),
                            read_table(spark, tables_dir, "races"), f"{root}/checkpoint", f"{root}/standings")
    return st.published_standings(spark, f"{root}/standings")


def placements_denormalized_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored detail rows appended from the placement stream; the appended table."""
    root = scratch_path(spark, "stream")
    st.run_detail_stream(spark, _placement_files(tables_dir), read_table(spark, tables_dir, "races"),
                         read_table(spark, tables_dir, "houses"), f"{root}/checkpoint", f"{root}/detail")
    return spark.read.parquet(f"{root}/detail")
