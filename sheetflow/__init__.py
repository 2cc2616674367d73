"""sheetflow: workbook-style competition data as distributed Spark jobs.

The library reads collections of named tables (spreadsheet exports held as
cell grids, folders of JSON tabs, or typed Parquet tables), infers their
column types, scores a school competition (places become points, points become
house standings), generates reproducible synthetic competitions of any size,
and writes results back as tabs.  Every job is a DataFrame plan; only small
metadata (counts, names, partition offsets) ever reaches the Spark driver.
"""

from sheetflow.session import build_session, ensure_checkpoint_dir, scratch_path

__all__ = ["build_session", "ensure_checkpoint_dir", "scratch_path"]
