"""Players who use the pitch alike, for scouting and for planning replacements."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.models.features import attack_direction
from pitchlab.operators.load import ZONE_DIRECTIONS_SQL
from pitchlab.operators.sizing import small_side

# Players compared at once in a task. It bounds a task's memory, not the result.
BLOCK = 1000


def pitch_profiles(kin: DataFrame, object_teams: DataFrame, summary: DataFrame, cell: float = 5.0) -> DataFrame:
    """Seconds each player spent in each square cell of the pitch over all
    games, with positions turned so that the team attacks towards +x."""
    teams = object_teams.where(F.col("player_id").isNotNull()).select(
        "game_id", "trackable_object", "player_id", "side"
    )
    sides = summary.select("game_id", "home_team_side_1st_half", "home_team_side_2nd_half")
    direction = attack_direction(
        F.col("period"), F.col("side"), F.col("home_team_side_1st_half"), F.col("home_team_side_2nd_half")
    )
    k = kin.join(small_side(teams), ["game_id", "trackable_object"]).join(small_side(sides), "game_id")
    k = k.withColumn("_direction", direction).where(F.col("_direction").isNotNull())

    def cell_of(c: str):
        return F.floor(F.col(c) * F.col("_direction") / F.lit(float(cell))).cast("bigint")

    return (
        k.groupBy("player_id", cell_of("x").alias("cell_x"), cell_of("y").alias("cell_y"))
        .agg(F.sum("dt").alias("seconds"))
        .where(F.col("seconds") != 0)
    )


def similar_players(
    profiles: DataFrame, checkpointed: Callable[[DataFrame], DataFrame], k: int = 5, block: int = BLOCK
) -> DataFrame:
    """For each player the ``k`` players with the most similar profile.

    Similarity is the cosine of two profiles, rounded to 6 decimals; ties go
    to the smaller player id. Every pair of players is compared: players are
    spread over blocks of about ``block``, and each task multiplies the
    profiles of two blocks and keeps only the best ``k`` for each player.
    ``checkpointed`` stores the profiles, which are small next to tracking, so
    they are worked out once.
    """
    profiles = checkpointed(profiles)
    players = profiles.select("player_id").distinct().count()
    blocks = max(1, -(-players // block))
    p = profiles.withColumn("_block", F.pmod(F.xxhash64("player_id"), F.lit(blocks)).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = p.withColumn("_other", others)
    right = p.withColumnRenamed("_block", "_other").withColumn("_block", others)

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        both = pd.concat([a, b])
        cells = both.groupby(["cell_x", "cell_y"]).ngroup().to_numpy()

        def matrix(part: pd.DataFrame, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ids, row = np.unique(part["player_id"].to_numpy(), return_inverse=True)
            m = np.zeros((len(ids), int(cells.max()) + 1 if len(cells) else 0))
            m[row, cell] = part["seconds"].to_numpy()
            return ids, m / np.sqrt((m * m).sum(axis=1, keepdims=True))

        ids_a, m_a = matrix(a, cells[: len(a)])
        ids_b, m_b = matrix(b, cells[len(a):])
        score = np.round(np.clip(m_a @ m_b.T, 0.0, 1.0), 6)
        score[ids_a[:, None] == ids_b[None, :]] = -1.0
        # Ids ascend, so a stable sort leaves ties to the smaller one.
        best = np.argsort(-score, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({
            "player_id": np.repeat(ids_a, best.shape[1]),
            "similar_player_id": ids_b[best].ravel(),
            "similarity": np.take_along_axis(score, best, axis=1).ravel(),
        })
        return found[found["similarity"] >= 0]

    best = (
        left.groupBy("_block", "_other")
        .cogroup(right.groupBy("_block", "_other"))
        .applyInPandas(compare, "player_id bigint, similar_player_id bigint, similarity double")
    )
    w = Window.partitionBy("player_id").orderBy(F.desc("similarity"), "similar_player_id")
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "player_id", "rank", "similar_player_id", "similarity"
    )


# Expected-result SQL (DuckDB dialect) with five players and cells of 5 metres.
SIMILAR_PLAYERS_SQL = f"""
WITH p AS (
  SELECT player_id, floor(x * dir / 5.0) AS cx, floor(y * dir / 5.0) AS cy, sum(dt) AS seconds
  FROM ({ZONE_DIRECTIONS_SQL}) d WHERE player_id IS NOT NULL AND dir IS NOT NULL
  GROUP BY ALL HAVING sum(dt) <> 0
), n AS (SELECT player_id, sqrt(sum(seconds * seconds)) AS norm FROM p GROUP BY ALL),
d AS (
  SELECT a.player_id, b.player_id AS other, sum(a.seconds * b.seconds) AS dot
  FROM p a JOIN p b ON a.cx = b.cx AND a.cy = b.cy GROUP BY ALL
), s AS (
  SELECT a.player_id, b.player_id AS similar_player_id,
         round(coalesce(d.dot, 0) / (a.norm * b.norm), 6) AS similarity
  FROM n a JOIN n b ON a.player_id <> b.player_id
  LEFT JOIN d ON d.player_id = a.player_id AND d.other = b.player_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY similarity DESC, similar_player_id) AS rank FROM s
)
SELECT player_id, CAST(rank AS INTEGER) AS rank, similar_player_id, similarity FROM r WHERE rank <= 5
"""
