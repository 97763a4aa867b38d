"""Match result labels and per-half sides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_result(own: Column, other: Column) -> Column:
    """'win', 'lose' or 'draw' for one side. A NULL score counts as a draw."""
    return (
        F.when(own > other, F.lit("win"))
        .when(own < other, F.lit("lose"))
        .otherwise(F.lit("draw"))
    )


def half_sides(sides: Column) -> tuple[Column, Column]:
    """First and second element of ``home_team_side``; NULL when missing.

    ``get`` returns NULL out of range instead of failing, so one short array
    cannot fail a whole batch of games.
    """
    return F.get(sides, 0), F.get(sides, 1)
