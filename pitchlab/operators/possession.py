"""Possession: shares, individual spells, passing links and load on the ball.

Frame-level possession lives on the deduplicated frames, one row per game and
frame; spells are runs over those rows in frame order, found with window
functions (gaps and islands) within each game and period.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.models.features import attack_direction
from pitchlab.operators.ball import BALL_POSITIONS_SQL
from pitchlab.operators.events import LATEST_EVENTS_SQL
from pitchlab.operators.games import GAME_SUMMARY_SQL
from pitchlab.operators.kinematics import KINEMATICS_SQL
from pitchlab.operators.sizing import small_side
from pitchlab.operators.tracking import KEPT_LINES_SQL


def clocked_frames(frames: DataFrame) -> DataFrame:
    """Deduplicated frames that have a period and a clock (empty ones included)."""
    return frames.where(F.col("period").isNotNull() & F.col("clock_us").isNotNull())


def possession_share(frames: DataFrame) -> DataFrame:
    """Share of frames per side in possession, per game and period; a NULL side
    is its own row, and the shares of a game and period sum to 1."""
    counts = clocked_frames(frames).groupBy("game_id", "period", "possession_group").agg(
        F.count(F.lit(1)).alias("frames")
    )
    total = F.sum("frames").over(Window.partitionBy("game_id", "period"))
    return counts.withColumn("share", F.col("frames") / total)


def possession_spells(frames: DataFrame) -> DataFrame:
    """Maximal runs of consecutive frames held by one player, per game and period.

    A frame with another or no possessor ends a spell; gaps in frame numbers do
    not. A running count of possessor changes labels each run.
    """
    f = clocked_frames(frames).select(
        "game_id", "period", "frame", "clock_us", "possession_trackable_object", "possession_group"
    )
    w = Window.partitionBy("game_id", "period").orderBy("frame")
    obj = F.col("possession_trackable_object")
    changed = ~F.coalesce(obj.eqNullSafe(F.lag(obj).over(w)), F.lit(False))
    f = f.withColumn("_change", F.when(changed, 1).otherwise(0))
    f = f.withColumn("_spell", F.sum("_change").over(w))
    spells = f.where(obj.isNotNull()).groupBy("game_id", "period", "_spell").agg(
        F.first("possession_trackable_object").alias("trackable_object"),
        F.min_by("possession_group", "frame").alias("possession_group"),
        F.min("frame").alias("start_frame"),
        F.max("frame").alias("end_frame"),
        F.count(F.lit(1)).alias("frames"),
        F.min_by("clock_us", "frame").alias("start_us"),
        F.max_by("clock_us", "frame").alias("end_us"),
    )
    return spells.select(
        "game_id", "period", "start_frame", "end_frame", "trackable_object", "possession_group",
        "frames", "start_us", "end_us",
        ((F.col("end_us") - F.col("start_us")) / F.lit(1e6)).alias("seconds"),
    )


def possession_links(spells: DataFrame) -> DataFrame:
    """How often possession passes from one player to a team-mate: each spell
    is linked to the next spell of its game and period when both have the same
    side and different players."""
    w = Window.partitionBy("game_id", "period").orderBy("start_frame")
    s = spells.withColumns(
        {
            "to_object": F.lead("trackable_object").over(w),
            "_next_group": F.lead("possession_group").over(w),
        }
    )
    links = s.where(
        F.col("possession_group").isNotNull()
        & (F.col("_next_group") == F.col("possession_group"))
        & (F.col("to_object") != F.col("trackable_object"))
    )
    return links.groupBy(
        "game_id", "possession_group", F.col("trackable_object").alias("from_object"), "to_object"
    ).agg(F.count(F.lit(1)).alias("links"))


# Frames per slice in which a chain looks up its ball positions.
CHAIN_SLICE = 256


def possession_chains(
    spells: DataFrame, ball: DataFrame, current_events: DataFrame, summary: DataFrame
) -> DataFrame:
    """Team possessions: maximal runs of successive spells of the same side.

    Frames without a possessor do not end a chain, a spell of another (or no)
    side does. ``progress`` is how far the ball moved towards the opponent's
    goal between its first and last position in the chain; NULL without a
    ball position or a known attack direction. ``shot`` tells whether the
    side's team shot during the chain. Chains of a period never overlap, so
    the lookup by slice of frames pairs each ball position with few chains.
    """
    w = Window.partitionBy("game_id", "period").orderBy("start_frame")
    side = F.col("possession_group")
    continues = F.coalesce(side == F.lag(side).over(w), F.lit(False))
    s = spells.withColumn("_starts", F.when(continues, 0).otherwise(1))
    s = s.withColumn("_chain", F.sum("_starts").over(w)).where(side.isin("home", "away"))
    chains = s.groupBy("game_id", "period", "_chain", "possession_group").agg(
        F.min("start_frame").alias("start_frame"),
        F.max("end_frame").alias("end_frame"),
        F.min_by("start_us", "start_frame").alias("start_us"),
        F.max_by("end_us", "start_frame").alias("end_us"),
        F.count(F.lit(1)).alias("spells"),
        F.count_distinct("trackable_object").alias("players"),
    ).drop("_chain")
    games = summary.select(
        "game_id", "home_team_id", "away_team_id", "home_team_side_1st_half", "home_team_side_2nd_half"
    )
    chains = chains.join(small_side(games), "game_id", "left").select(
        *chains.columns,
        F.when(side == "home", F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("_team"),
        attack_direction(
            F.col("period"), side, F.col("home_team_side_1st_half"), F.col("home_team_side_2nd_half")
        ).alias("_direction"),
    )

    def slice_of(frame):
        return F.floor(frame / F.lit(CHAIN_SLICE)).cast("bigint")

    keys = chains.columns
    positions = ball.select(
        "game_id", "period", slice_of(F.col("frame")).alias("_slice"), F.col("frame").alias("_frame"),
        F.col("x").alias("_x"),
    )
    sliced = chains.withColumn(
        "_slice", F.explode(F.sequence(slice_of(F.col("start_frame")), slice_of(F.col("end_frame"))))
    ).alias("c")
    moved = sliced.join(
        positions.alias("b"),
        (F.col("c.game_id") == F.col("b.game_id"))
        & (F.col("c.period") == F.col("b.period"))
        & (F.col("c._slice") == F.col("b._slice"))
        & F.col("_frame").between(F.col("start_frame"), F.col("end_frame")),
        "left",
    ).groupBy(*[F.col(f"c.{k}") for k in keys]).agg(
        (F.max_by("_x", "_frame") - F.min_by("_x", "_frame")).alias("_moved")
    )
    shots = current_events.where(F.col("event_type") == "shot").select(
        "game_id", "period", "team_id", F.col("clock_us").alias("_shot_us")
    )
    keys = moved.columns
    out = moved.alias("m").join(
        shots.alias("s"),
        (F.col("m.game_id") == F.col("s.game_id"))
        & (F.col("m.period") == F.col("s.period"))
        & (F.col("_team") == F.col("s.team_id"))
        & F.col("_shot_us").between(F.col("start_us"), F.col("end_us")),
        "left",
    ).groupBy(*[F.col(f"m.{k}") for k in keys]).agg((F.count("_shot_us") > 0).alias("shot"))
    return out.select(
        "game_id", "period", "start_frame", "possession_group", "end_frame", "start_us", "end_us",
        ((F.col("end_us") - F.col("start_us")) / F.lit(1e6)).alias("seconds"),
        "spells", "players", (F.col("_moved") * F.col("_direction")).alias("progress"), "shot",
    )


def possession_influence(links: DataFrame, damping: float = 0.85) -> DataFrame:
    """How much each player matters to the side's ball circulation.

    A player counts more when influential team-mates pass possession to them
    (PageRank over :func:`possession_links`, weighted by the number of links).
    The players of one side in one game are a match squad, so each group is
    one small system of linear equations, solved exactly in its own task.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        players, ends = np.unique(group[["from_object", "to_object"]].to_numpy(), return_inverse=True)
        ends = ends.reshape(-1, 2)
        n = len(players)
        passed = np.zeros((n, n))
        np.add.at(passed, (ends[:, 1], ends[:, 0]), group["links"].to_numpy(dtype=float))
        total = passed.sum(axis=0)
        # A player who never passes on spreads their influence evenly.
        share = np.where(total > 0, passed / np.where(total > 0, total, 1.0), 1.0 / n)
        influence = np.linalg.solve(np.eye(n) - damping * share, np.full(n, (1 - damping) / n))
        return pd.DataFrame({
            "game_id": group["game_id"].iloc[0], "possession_group": group["possession_group"].iloc[0],
            "trackable_object": players, "influence": influence,
        })

    return links.groupBy("game_id", "possession_group").applyInPandas(
        solve, "game_id bigint, possession_group string, trackable_object bigint, influence double"
    )


def possession_load(kin: DataFrame, radius: float = 3.0) -> DataFrame:
    """Per player and game: distance and time in possession, and time within
    ``radius`` metres of the ball. ``kin`` must carry the frame's
    ``possession_trackable_object`` and the sample's ``ball_distance``."""
    held = F.col("possession_trackable_object") == F.col("trackable_object")
    near = F.col("ball_distance") <= F.lit(float(radius))
    agg = kin.groupBy("game_id", "trackable_object").agg(
        F.sum(F.when(held, F.col("distance"))).alias("possession_distance"),
        F.sum(F.when(held, F.col("dt"))).alias("possession_seconds"),
        F.sum(F.when(near, F.col("dt"))).alias("near_ball_seconds"),
    )
    return agg.select(
        "game_id",
        "trackable_object",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
          for c in ["possession_distance", "possession_seconds", "near_ball_seconds"]],
    )


# Expected-result SQL (DuckDB dialect) over the landed tables.
_CLOCKED_FRAMES_SQL = f"""
SELECT game_id, period, frame, clock_us,
       struct_extract(possession, 'trackable_object') AS possession_trackable_object,
       struct_extract(possession, 'group') AS possession_group
FROM ({KEPT_LINES_SQL}) k WHERE period IS NOT NULL AND clock_us IS NOT NULL
"""

POSSESSION_SHARE_SQL = f"""
SELECT game_id, period, possession_group, frames,
       frames / sum(frames) OVER (PARTITION BY game_id, period) AS share
FROM (SELECT game_id, period, possession_group, count(*) AS frames FROM ({_CLOCKED_FRAMES_SQL}) f GROUP BY ALL) g
"""

POSSESSION_SPELLS_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN possession_trackable_object IS NOT DISTINCT FROM
                      lag(possession_trackable_object) OVER w THEN 0 ELSE 1 END AS chg
  FROM ({_CLOCKED_FRAMES_SQL}) f WINDOW w AS (PARTITION BY game_id, period ORDER BY frame)
), s AS (
  SELECT *, sum(chg) OVER (PARTITION BY game_id, period ORDER BY frame) AS spell FROM c
)
SELECT game_id, period, min(frame) AS start_frame, max(frame) AS end_frame,
       any_value(possession_trackable_object) AS trackable_object,
       arg_min(possession_group, frame) AS possession_group, count(*) AS frames,
       arg_min(clock_us, frame) AS start_us, arg_max(clock_us, frame) AS end_us,
       (arg_max(clock_us, frame) - arg_min(clock_us, frame)) / 1e6 AS seconds
FROM s WHERE possession_trackable_object IS NOT NULL
GROUP BY game_id, period, spell
"""

POSSESSION_LINKS_SQL = f"""
SELECT game_id, possession_group, trackable_object AS from_object, to_object, count(*) AS links
FROM (
  SELECT *, lead(trackable_object) OVER w AS to_object, lead(possession_group) OVER w AS next_group
  FROM ({POSSESSION_SPELLS_SQL}) s WINDOW w AS (PARTITION BY game_id, period ORDER BY start_frame)
) l
WHERE possession_group IS NOT NULL AND next_group = possession_group AND to_object <> trackable_object
GROUP BY ALL
"""

# Chains of spells; the ball and the shots are looked up by range.
POSSESSION_CHAINS_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN possession_group = lag(possession_group) OVER w THEN 0 ELSE 1 END AS starts
  FROM ({POSSESSION_SPELLS_SQL}) sp WINDOW w AS (PARTITION BY game_id, period ORDER BY start_frame)
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY game_id, period ORDER BY start_frame) AS chain FROM s
), c AS (
  SELECT game_id, period, chain, possession_group, min(start_frame) AS start_frame, max(end_frame) AS end_frame,
         arg_min(start_us, start_frame) AS start_us, arg_max(end_us, start_frame) AS end_us,
         count(*) AS spells, count(DISTINCT trackable_object) AS players
  FROM n WHERE possession_group IN ('home', 'away') GROUP BY ALL
), b AS (SELECT game_id, period, frame, x FROM ({BALL_POSITIONS_SQL}) bp),
m AS (
  SELECT c.game_id, c.period, c.start_frame, arg_max(b.x, b.frame) - arg_min(b.x, b.frame) AS moved
  FROM c JOIN b ON b.game_id = c.game_id AND b.period = c.period AND b.frame BETWEEN c.start_frame AND c.end_frame
  GROUP BY ALL
), e AS (SELECT game_id, period, team_id, clock_us FROM ({LATEST_EVENTS_SQL}) l WHERE event_type = 'shot'),
g AS (SELECT *, CASE WHEN home_team_side_1st_half = 'left_to_right' THEN 1.0
                     WHEN home_team_side_1st_half = 'right_to_left' THEN -1.0 END AS d1,
                CASE WHEN home_team_side_2nd_half = 'left_to_right' THEN 1.0
                     WHEN home_team_side_2nd_half = 'right_to_left' THEN -1.0 END AS d2
      FROM ({GAME_SUMMARY_SQL}) gs)
SELECT c.game_id, c.period, c.start_frame, c.possession_group, c.end_frame, c.start_us, c.end_us,
       (c.end_us - c.start_us) / 1e6 AS seconds, c.spells, c.players,
       m.moved * CASE WHEN c.period = 1 THEN g.d1 WHEN c.period = 2 THEN g.d2 END
               * CASE WHEN c.possession_group = 'home' THEN 1.0 ELSE -1.0 END AS progress,
       EXISTS (SELECT 1 FROM e WHERE e.game_id = c.game_id AND e.period = c.period
               AND e.team_id = CASE WHEN c.possession_group = 'home' THEN g.home_team_id ELSE g.away_team_id END
               AND e.clock_us BETWEEN c.start_us AND c.end_us) AS shot
FROM c LEFT JOIN g ON c.game_id = g.game_id
LEFT JOIN m ON c.game_id = m.game_id AND c.period = m.period AND c.start_frame = m.start_frame
"""

POSSESSION_LOAD_SQL = f"""
WITH k AS (
  SELECT k.*, f.holder,
         sqrt((k.x - b.x) * (k.x - b.x) + (k.y - b.y) * (k.y - b.y)) AS ball_distance
  FROM ({KINEMATICS_SQL}) k
  JOIN (SELECT game_id, frame, struct_extract(possession, 'trackable_object') AS holder
        FROM ({KEPT_LINES_SQL}) kl) f ON k.game_id = f.game_id AND k.frame = f.frame
  LEFT JOIN ({BALL_POSITIONS_SQL}) b ON k.game_id = b.game_id AND k.frame = b.frame
)
SELECT game_id, trackable_object,
       COALESCE(sum(CASE WHEN holder = trackable_object THEN distance END), 0.0) AS possession_distance,
       COALESCE(sum(CASE WHEN holder = trackable_object THEN dt END), 0.0) AS possession_seconds,
       COALESCE(sum(CASE WHEN ball_distance <= 3.0 THEN dt END), 0.0) AS near_ball_seconds
FROM k GROUP BY ALL
"""
