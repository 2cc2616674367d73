"""Embedding columns: which vectors can be used, and as what matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, column: str, length: int | None = None) -> DataFrame:
    """Rows whose vector has no null, NaN or infinite entry and the given length.

    Without one, the table's most frequent length counts, of equally frequent ones the greatest.
    Null and empty vectors drop out.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    if length is None:
        lengths = rows.groupBy(F.size(column).alias("length")).count()
        found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
        length = found["length"] if found else 0
    return rows.where(F.size(column) == length)


def fixed_point(vectors: pa.ChunkedArray | pa.Array, scale: int) -> np.ndarray:
    """A matrix of floor(``scale`` * x), one row per vector of equal length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(vectors), -1)
