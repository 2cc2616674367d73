"""Places to points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points for places 1, 2, 3, 4, 5 and 6; every other place, NULL included, scores 0.
POINTS_BY_PLACE = (6, 5, 4, 3, 2, 1)


def place_points(place: Column | str, scale: Sequence[int] = POINTS_BY_PLACE) -> Column:
    """Points for a finishing place, as a BIGINT that is never NULL.

    Built as equality tests (a CASE chain) rather than an array lookup, so that
    0, negative places, places past the scale and NULL all fall to 0.
    """
    place = F.col(place) if isinstance(place, str) else place
    expr = None
    for position, points in enumerate(scale, start=1):
        hit = place == F.lit(position)
        expr = F.when(hit, F.lit(points)) if expr is None else expr.when(hit, F.lit(points))
    if expr is None:
        return F.lit(0).cast("long")
    return expr.otherwise(F.lit(0)).cast("long")
