"""The ball: its resolved position per frame, distances to it, its kinematics.

All of this is computed inside each deduplicated frame's sample array with
higher-order functions, so no join pairs player rows with ball rows and
nothing is shuffled beyond the frame deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.operators.kinematics import add_kinematics
from pitchlab.operators.tracking import CLEAN_TRACKING_SQL, with_players


def _dist(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    dx = ax - bx
    dy = ay - by
    return F.sqrt(dx * dx + dy * dy)


def with_ball(frames: DataFrame) -> DataFrame:
    """Add ``ball`` (the frame's resolved ball, NULL if none) and ``ball_rows``.

    Among ball rows with a position, the lowest ``track_id`` wins, NULL track
    ids last; ``ball_rows`` counts every ball row, positioned or not.
    """
    balls = F.filter("samples", lambda s: s["is_ball"])
    positioned = F.filter(balls, lambda s: s["x"].isNotNull() & s["y"].isNotNull())
    keyed = F.transform(
        positioned,
        lambda s: F.struct(
            s["track_id"].isNull().alias("no_track"),
            s["track_id"].alias("track_id"),
            s["x"].alias("x"),
            s["y"].alias("y"),
            s["z"].alias("z"),
        ),
    )
    return frames.withColumns({"ball": F.array_min(keyed), "ball_rows": F.size(balls)})


def ball_positions(frames: DataFrame) -> DataFrame:
    """The ball's position in each frame that has a positioned ball row, using
    the game's own ball id; several ball rows resolve to the lowest track id."""
    b = with_ball(frames)
    return b.where(F.col("ball").isNotNull()).select(
        "game_id",
        "frame",
        "period",
        "clock_us",
        F.col("ball.x").alias("x"),
        F.col("ball.y").alias("y"),
        F.col("ball.z").alias("z"),
        F.col("ball.track_id").alias("track_id"),
        F.col("ball_rows").cast("bigint").alias("ball_rows"),
    )


def ball_distance(frames: DataFrame) -> DataFrame:
    """Planar distance from every player sample to the frame's ball.

    NULL when the frame has no positioned ball. Height is ignored.
    """
    b = with_players(with_ball(frames))
    rows = F.transform(
        "players",
        lambda p: F.struct(
            p["trackable_object"].alias("trackable_object"),
            _dist(p["x"], p["y"], F.col("ball.x"), F.col("ball.y")).alias("ball_distance"),
        ),
    )
    return b.select("game_id", "frame", "period", "clock_us", F.inline(rows))


def ball_distance_lists(distances: DataFrame) -> DataFrame:
    """Per (game, object, clock): the (frame, distance) pairs, sorted by frame
    then distance with NULL distances first. Groups hold the few samples
    that share one clock value, so collecting them is bounded."""
    return distances.groupBy("game_id", "trackable_object", "clock_us").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("frame"), F.col("ball_distance").alias("distance")))
        ).alias("distances")
    )


def ball_kinematics(positions: DataFrame) -> DataFrame:
    """Ball distance, time step, speed and acceleration per frame, with the same
    definitions as player kinematics, over (game, period) sequences."""
    p = positions.where(F.col("period").isNotNull() & F.col("clock_us").isNotNull())
    k = add_kinematics(p, ["game_id", "period"], ["clock_us", "frame"])
    return k.select(
        "game_id", "period", "frame", "clock_us", "x", "y", "distance", "dt", "speed", "acceleration"
    )


# Expected-result SQL (DuckDB dialect): the resolved ball per frame.
BALL_POSITIONS_SQL = f"""
WITH b AS (SELECT * FROM ({CLEAN_TRACKING_SQL}) c WHERE is_ball),
n AS (SELECT game_id, frame, count(*) AS ball_rows FROM b GROUP BY ALL),
p AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, frame ORDER BY track_id ASC NULLS LAST, x, y, z) AS rn
  FROM b WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT p.game_id, p.frame, p.period, p.clock_us, p.x, p.y, p.z, p.track_id, n.ball_rows
FROM p JOIN n ON p.game_id = n.game_id AND p.frame = n.frame WHERE rn = 1
"""

BALL_DISTANCE_SQL = f"""
SELECT p.game_id, p.frame, p.period, p.clock_us, p.trackable_object,
       sqrt((p.x - b.x) * (p.x - b.x) + (p.y - b.y) * (p.y - b.y)) AS ball_distance
FROM (SELECT * FROM ({CLEAN_TRACKING_SQL}) c
      WHERE NOT is_ball AND trackable_object IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL) p
LEFT JOIN ({BALL_POSITIONS_SQL}) b ON p.game_id = b.game_id AND p.frame = b.frame
"""

BALL_DISTANCE_LISTS_SQL = f"""
SELECT game_id, trackable_object, clock_us,
       list({{'frame': frame, 'distance': ball_distance}} ORDER BY frame, ball_distance NULLS FIRST) AS distances
FROM ({BALL_DISTANCE_SQL}) d GROUP BY ALL
"""

BALL_KINEMATICS_SQL = f"""
WITH s AS (SELECT * FROM ({BALL_POSITIONS_SQL}) b WHERE period IS NOT NULL AND clock_us IS NOT NULL),
l AS (
  SELECT *, COALESCE(x - lag(x) OVER w, 0.0) AS dx, COALESCE(y - lag(y) OVER w, 0.0) AS dy,
         COALESCE((clock_us - lag(clock_us) OVER w) / 1e6, 0.0) AS dt
  FROM s WINDOW w AS (PARTITION BY game_id, period ORDER BY clock_us, frame)
), v AS (
  SELECT *, sqrt(dx * dx + dy * dy) AS distance FROM l
), sp AS (
  SELECT *, CASE WHEN dt <> 0 THEN 3.6 * distance / dt END AS speed FROM v
)
SELECT game_id, period, frame, clock_us, x, y, distance, dt, speed,
       CASE WHEN dt <> 0 THEN (speed - lag(speed) OVER w) / dt END AS acceleration
FROM sp WINDOW w AS (PARTITION BY game_id, period ORDER BY clock_us, frame)
"""
