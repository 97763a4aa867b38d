"""Planar geometry on pitch coordinates (metres from the centre spot)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar distance. Height is ignored.

    Written as ``sqrt(dx*dx + dy*dy)`` rather than ``hypot`` so that results are
    bit-identical to the same formula in SQL engines.
    """
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)
