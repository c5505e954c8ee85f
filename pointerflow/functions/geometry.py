"""Planar geometry on pixel coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def euclidean(x1: Column | str, y1: Column | str, x2: Column | str, y2: Column | str) -> Column:
    """Straight-line distance sqrt(dx^2 + dy^2), computed in doubles."""
    dx = _c(x2).cast("double") - _c(x1).cast("double")
    dy = _c(y2).cast("double") - _c(y1).cast("double")
    return F.sqrt(dx * dx + dy * dy)


def cell_index(v: Column | str, size: int) -> Column:
    """Grid cell of a coordinate: floor(v / size), so negatives get negative cells."""
    return F.floor(_c(v) / F.lit(size)).cast("int")
