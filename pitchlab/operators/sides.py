"""Which way teams attack, found from tracking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.operators.games import GAME_SUMMARY_SQL
from pitchlab.operators.sizing import small_side
from pitchlab.operators.spacing import OBJECT_SIDES_SQL, PLAYER_ROWS_SQL

DIRECTIONS = ("left_to_right", "right_to_left")
#: Mean positions closer than this, in metres, count as equal.
SAME = 1e-9


def attack_sides(team_frames: DataFrame, summary: DataFrame) -> DataFrame:
    """The home team's attack direction per game and half, beside the one its document lists.

    Teams stand nearer their own goal on average, so the team with the smaller mean x
    attacks from left to right. ``verdict`` says what that means for the document:
    ``confirmed``, ``contradicted``, ``filled`` where it lists no direction, or
    ``unknown`` where tracking does not tell. Each frame is summed up by itself, so only
    four numbers per frame reach the shuffle, already combined per partition.
    """
    def of_side(side: str) -> Column:
        return F.transform(F.filter("players", lambda p: (p["side"] == side) & ~F.isnan(p["x"]) & (F.abs(p["x"]) != float("inf"))), lambda p: p["x"])

    per_frame = team_frames.where(F.col("period").isin(1, 2)).select(
        "game_id", "period", *[
            column for side in ("home", "away") for column in (
                F.size(of_side(side)).alias(f"{side}_rows"), F.aggregate(of_side(side), F.lit(0.0), lambda total, x: total + x).alias(f"{side}_x"),
            )
        ],
    )
    sums = per_frame.groupBy("game_id", "period").agg(*[F.sum(name).alias(name) for name in per_frame.columns[2:]]).where("home_rows + away_rows > 0")
    gap = F.try_divide("home_x", "home_rows") - F.try_divide("away_x", "away_rows")
    tracked = F.when(gap < -SAME, DIRECTIONS[0]).when(gap > SAME, DIRECTIONS[1])
    listed = F.when(F.col("period") == 1, F.col("home_team_side_1st_half")).otherwise(F.col("home_team_side_2nd_half"))
    halves = summary.select("game_id", "home_team_side_1st_half", "home_team_side_2nd_half")
    both = sums.join(small_side(halves), "game_id", "left").select("game_id", "period", tracked.alias("tracked_side"), listed.alias("listed_side"))
    lists_none = ~F.coalesce(F.col("listed_side").isin(*DIRECTIONS), F.lit(False))
    verdict = F.when(F.col("tracked_side").isNull(), "unknown").when(lists_none, "filled").when(
        F.col("tracked_side") == F.col("listed_side"), "confirmed"
    ).otherwise("contradicted")
    return both.withColumn("verdict", verdict)


ATTACK_SIDES_SQL = f"""
WITH m AS (
  SELECT r.game_id, r.period, avg(r.x) FILTER (WHERE s.side = 'home') - avg(r.x) FILTER (WHERE s.side = 'away') AS gap
  FROM ({PLAYER_ROWS_SQL}) r JOIN ({OBJECT_SIDES_SQL}) s ON r.game_id = s.game_id AND r.trackable_object = s.trackable_object
  WHERE r.period IN (1, 2) AND isfinite(r.x)
  GROUP BY r.game_id, r.period
), t AS (
  SELECT m.game_id, m.period, CASE WHEN gap < -{SAME} THEN 'left_to_right' WHEN gap > {SAME} THEN 'right_to_left' END AS tracked_side,
         CASE m.period WHEN 1 THEN g.home_team_side_1st_half ELSE g.home_team_side_2nd_half END AS listed_side
  FROM m LEFT JOIN ({GAME_SUMMARY_SQL}) g ON m.game_id = g.game_id
)
SELECT *, CASE WHEN tracked_side IS NULL THEN 'unknown'
               WHEN listed_side IS NULL OR listed_side NOT IN ('left_to_right', 'right_to_left') THEN 'filled'
               WHEN tracked_side = listed_side THEN 'confirmed' ELSE 'contradicted' END AS verdict
FROM t
"""
