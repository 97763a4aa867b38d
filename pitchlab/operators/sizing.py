"""Size-checked broadcast for dimension tables.

Game-level dimensions (one row per game, or per listed player of a game) are
small next to tracking, but they still grow with the number of games. They are
broadcast only after their size in bytes has been checked against a limit; above
the limit the join is left to the planner, which shuffles both sides (and AQE
may still pick a broadcast from runtime sizes).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes a dimension may have, written as JSON text, and still be broadcast.
BROADCAST_BYTES = 64 << 20


def small_side(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its rows take at most ``limit`` bytes.

    One cheap job over the dimension only sums them up, once per DataFrame.
    """
    return F.broadcast(df) if _bytes(df) <= limit else df


@lru_cache(maxsize=256)
def _bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
