"""How much players' actions raise the chance that their team's possession ends in a shot."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.models.features import attack_direction
from pitchlab.operators.sizing import small_side


def directed_actions(events: DataFrame, summary: DataFrame, cell: float) -> DataFrame:
    """Events with their ``cell`` of the pitch, turned so that the team attacks towards +x,
    whether they are a ``shot``, and the cell ``to`` which the team's next event moves on;
    null if the next event is not the team's own."""
    games = summary.select("game_id", "home_team_id", "away_team_id", "home_team_side_1st_half", "home_team_side_2nd_half")
    side = F.when(F.col("team_id") == F.col("home_team_id"), "home").when(F.col("team_id") == F.col("away_team_id"), "away")
    placed = events.join(small_side(games), "game_id").withColumn("_side", side).withColumn("_way", attack_direction(
        F.col("period"), F.col("_side"), F.col("home_team_side_1st_half"), F.col("home_team_side_2nd_half")
    ))
    finite = [F.col(axis).isNotNull() & ~F.isnan(axis) & (F.abs(axis) != float("inf")) for axis in ("x", "y")]
    placed = placed.where(F.col("_side").isNotNull() & F.col("_way").isNotNull() & F.col("clock_us").isNotNull() & finite[0] & finite[1])
    where = F.struct(*[F.floor(F.col(axis) * F.col("_way") / cell).alias(axis) for axis in ("x", "y")])
    # A half has a few thousand events at most, so each window stays small.
    order = Window.partitionBy("game_id", "period").orderBy("clock_us", "event_id")
    following = F.lead(F.struct("team_id", "cell")).over(order)
    shot = F.coalesce(F.col("event_type") == "shot", F.lit(False))
    return placed.withColumn("cell", where).withColumn("_next", following).select(
        "player_id", "cell", shot.alias("shot"),
        F.when(~shot & (F.col("_next.team_id") == F.col("team_id")), F.col("_next.cell")).alias("to"),
    )


def cell_threat(actions: DataFrame, precision: float = 1e-10) -> DataFrame:
    """The chance that a possession at a ``cell`` ends in a shot: ``cell, threat``.

    Follows possessions from cell to cell, one more action at a time, until the chances no
    longer change. Only counts per pair of cells are gathered, as many as the pitch has.
    """
    spark = actions.sparkSession
    counts = actions.groupBy("cell", "to").agg(F.count("*").alias("n"), F.count_if("shot").alias("shots")).collect()
    cells = sorted({tuple(row["cell"]) for row in counts})
    place = {cell: at for at, cell in enumerate(cells)}
    events, shots = np.zeros(len(cells)), np.zeros(len(cells))
    moves = [(place[tuple(row["cell"])], place[tuple(row["to"])], row["n"]) for row in counts if row["to"] is not None]
    for row in counts:
        events[place[tuple(row["cell"])]] += row["n"]
        shots[place[tuple(row["cell"])]] += row["shots"]
    start, end, often = np.array(moves, dtype=np.int64).reshape(-1, 3).T
    threat, change = np.zeros(len(cells)), 1.0
    while len(cells) and change > precision:
        known = (shots + np.bincount(start, threat[end] * often, len(cells))) / events
        threat, change = known, float(np.abs(known - threat).max())
    return spark.createDataFrame(
        [(cell, value) for cell, value in zip(cells, threat.tolist(), strict=True)], "cell struct<x:bigint,y:bigint>, threat double"
    )


def player_threat(events: DataFrame, summary: DataFrame, cell: float = 10.0) -> DataFrame:
    """Per player, null included: their events, and the threat they ``added`` in all of them.

    A shot is worth 1, a move the threat of the cell where the team goes on, a lost ball 0,
    each less the threat of the cell where the player was. Over all players it adds up to 0.
    """
    actions = directed_actions(events, summary, cell)
    threat = small_side(cell_threat(actions))
    valued = actions.join(threat, "cell").join(threat.select(F.col("cell").alias("to"), F.col("threat").alias("then")), "to", "left")
    gain = F.when(F.col("shot"), 1.0).otherwise(F.coalesce("then", F.lit(0.0))) - F.col("threat")
    return valued.groupBy("player_id").agg(F.count("*").alias("actions"), F.sum(gain).alias("added"))
