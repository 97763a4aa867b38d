"""League tables after every round of a competition edition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.operators.games import GAME_SUMMARY_SQL

COUNTS = ("played", "won", "drawn", "lost", "goals_for", "goals_against")


def standings(summary: DataFrame) -> DataFrame:
    """Each team's place and figures after every round, its earlier rounds included.

    Counts closed games with both scores. A team that does not play in a round keeps its
    figures and may still change its rank. Teams rank by points, then goal difference, then
    goals scored; teams equal in all three share a rank.
    """
    known = ["home_team_id", "away_team_id", "home_team_score", "away_team_score", "competition_id", "competition_round_number"]
    closed = summary.where(F.col("status") == "closed").dropna(subset=known)

    def side(own: str, other: str):
        return F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_team_score").alias("own"), F.col(f"{other}_team_score").alias("other"))

    results = closed.select(
        "competition_id", F.col("competition_round_number").alias("round_number"), F.inline(F.array(side("home", "away"), side("away", "home")))
    )
    keys = ["competition_id", "round_number", "team_id"]
    own, other = F.col("own"), F.col("other")
    by_round = results.groupBy(*keys).agg(
        F.count("*").alias("played"), F.count_if(own > other).alias("won"), F.count_if(own == other).alias("drawn"),
        F.count_if(own < other).alias("lost"), F.sum("own").alias("goals_for"), F.sum("other").alias("goals_against"),
    )
    # An edition has a few dozen rounds and teams, so a row for each pair of them stays small.
    rounds = by_round.select("competition_id", "round_number").distinct()
    teams = by_round.groupBy("competition_id", "team_id").agg(F.min("round_number").alias("first"))
    every = rounds.join(teams, "competition_id").where("round_number >= first").drop("first")
    so_far = Window.partitionBy("competition_id", "team_id").orderBy("round_number")
    table = every.join(by_round, keys, "left").select(*keys, *[F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in COUNTS])
    table = table.withColumn("points", 3 * F.col("won") + F.col("drawn"))
    order = Window.partitionBy("competition_id", "round_number").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for")
    )
    return table.select(*keys, F.rank().over(order).alias("rank"), *COUNTS, "points")


STANDINGS_SQL = f"""
WITH g AS (
  SELECT * FROM ({GAME_SUMMARY_SQL}) s
  WHERE status = 'closed' AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL AND home_team_id IS NOT NULL
    AND away_team_id IS NOT NULL AND competition_id IS NOT NULL AND competition_round_number IS NOT NULL
), r AS (
  SELECT competition_id, competition_round_number AS round_number, home_team_id AS team_id, home_team_score AS f, away_team_score AS a FROM g
  UNION ALL SELECT competition_id, competition_round_number, away_team_id, away_team_score, home_team_score FROM g
), t AS (
  SELECT n.competition_id, n.round_number, r.team_id, count(*) AS played, count(*) FILTER (WHERE f > a) AS won,
         count(*) FILTER (WHERE f = a) AS drawn, count(*) FILTER (WHERE f < a) AS lost,
         CAST(sum(f) AS BIGINT) AS goals_for, CAST(sum(a) AS BIGINT) AS goals_against
  FROM (SELECT DISTINCT competition_id, round_number FROM r) n
  JOIN r ON r.competition_id = n.competition_id AND r.round_number <= n.round_number
  GROUP BY ALL
)
SELECT competition_id, round_number, team_id,
       CAST(rank() OVER (PARTITION BY competition_id, round_number
                         ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS INTEGER) AS rank,
       played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points
FROM t
"""
