"""Tracking without short holes, for analyses that need every frame.

Optical tracking loses the ball and players for a moment, and returns samples
whose object it could not identify. Both are repaired from the tracking itself:
an unidentified sample takes the object of its track, and a short gap is filled
along a straight line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.operators.tracking import CLEAN_TRACKING_SQL, KEPT_LINES_SQL


def repair_tracking(frames: DataFrame, max_gap: float = 1.0) -> DataFrame:
    """One row per frame and object: ``measured``, ``identified`` (the object
    was recovered from its track) or ``filled``.

    ``frames`` come from :func:`pitchlab.operators.tracking.tracked_frames`. A
    sample without an object takes the only object its track is known by; it
    is dropped when there is none or more than one. Of several samples of one
    object in a frame the lowest track id stays (then x, y, measured first).
    A gap of at most ``max_gap`` seconds between two samples of an object gets
    a row for each clocked frame in between.

    Frames are numbered within their period, so a gap is expanded into exactly the
    rows it needs, whatever the jumps in frame numbers. Only the clocks enter that
    window, and only samples whose next one is not in the next frame are joined to it.
    """
    clocked = frames.where(F.col("period").isNotNull() & F.col("clock_us").isNotNull())
    number = F.row_number().over(Window.partitionBy("game_id", "period").orderBy("frame"))
    spine = clocked.select("game_id", "period", "frame", "clock_us", number.alias("_seq"))
    samples = clocked.select("game_id", "frame", "period", "clock_us", F.inline("samples")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    columns = ["game_id", "frame", "period", "clock_us", "trackable_object", "track_id", "is_ball", "x", "y"]
    measured = samples.where(F.col("trackable_object").isNotNull())
    tracks = (
        measured.where(F.col("track_id").isNotNull())
        .groupBy("game_id", "track_id")
        .agg(
            F.min("trackable_object").alias("trackable_object"),
            F.max("trackable_object").alias("_other"),
            F.max("is_ball").alias("is_ball"),
        )
        .where(F.col("trackable_object") == F.col("_other"))
        .drop("_other")
    )
    identified = (
        samples.where(F.col("trackable_object").isNull())
        .drop("trackable_object", "is_ball")
        .join(tracks, ["game_id", "track_id"])
    )
    known = measured.select(*columns, F.lit("measured").alias("source")).unionByName(
        identified.select(*columns, F.lit("identified").alias("source"))
    )

    sequence = Window.partitionBy("game_id", "period", "trackable_object")
    every = sequence.orderBy("frame", F.asc_nulls_last("track_id"), "x", "y", F.desc("source"))
    first = ~F.col("frame").eqNullSafe(F.lag("frame").over(every))
    kept = known.withColumn("_first", first).where("_first")
    by_frame = sequence.orderBy("frame")
    kept = kept.withColumn("_next", F.lead(F.struct("frame", "clock_us", "x", "y")).over(by_frame))

    out = ["game_id", "frame", "trackable_object", "period", "clock_us", "is_ball", "x", "y", "source"]
    gaps = kept.where(
        (F.col("_next.frame") > F.col("frame") + 1)
        & (F.abs(F.col("_next.clock_us") - F.col("clock_us")) <= F.lit(int(max_gap * 1_000_000)))
    ).select(
        "game_id", "period", "trackable_object", "is_ball", "frame", F.col("_next.frame").alias("_next_frame"),
        F.struct("clock_us", "x", "y").alias("_from"), F.col("_next").alias("_to"),
    )
    numbers = spine.select("game_id", "period", "frame", "_seq")
    ends = numbers.withColumnsRenamed({"frame": "_next_frame", "_seq": "_end"})
    gaps = gaps.join(numbers, ["game_id", "period", "frame"]).join(ends, ["game_id", "period", "_next_frame"])
    gaps = gaps.where(F.col("_end") > F.col("_seq") + 1).select(
        "game_id", "period", "trackable_object", "is_ball", "_from", "_to",
        F.explode(F.sequence(F.col("_seq") + 1, F.col("_end") - 1)).alias("_seq"),
    )
    part = F.coalesce(
        F.try_divide(
            F.col("clock_us") - F.col("_from.clock_us"), F.col("_to.clock_us") - F.col("_from.clock_us")
        ),
        F.lit(0.0),
    )
    filled = gaps.join(spine, ["game_id", "period", "_seq"]).select(
        "game_id", "frame", "trackable_object", "period", "clock_us", "is_ball",
        (F.col("_from.x") + (F.col("_to.x") - F.col("_from.x")) * part).alias("x"),
        (F.col("_from.y") + (F.col("_to.y") - F.col("_from.y")) * part).alias("y"),
        F.lit("filled").alias("source"),
    )
    return kept.select(*out).unionByName(filled)


# Expected-result SQL (DuckDB dialect) with gaps of at most one second.
REPAIR_TRACKING_SQL = f"""
WITH s AS (
  SELECT * FROM ({CLEAN_TRACKING_SQL}) c
  WHERE period IS NOT NULL AND clock_us IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
), t AS (
  SELECT game_id, track_id, any_value(trackable_object) AS trackable_object, bool_or(is_ball) AS is_ball
  FROM s WHERE trackable_object IS NOT NULL AND track_id IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT trackable_object) = 1
), a AS (
  SELECT game_id, frame, trackable_object, period, clock_us, is_ball, track_id, x, y, 'measured' AS source
  FROM s WHERE trackable_object IS NOT NULL
  UNION ALL
  SELECT s.game_id, s.frame, t.trackable_object, s.period, s.clock_us, t.is_ball, s.track_id, s.x, s.y, 'identified'
  FROM s JOIN t ON s.game_id = t.game_id AND s.track_id = t.track_id WHERE s.trackable_object IS NULL
), k AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, frame, trackable_object
                                 ORDER BY track_id NULLS LAST, x, y, source DESC) AS rn FROM a) r WHERE rn = 1
), n AS (
  SELECT *, lead(frame) OVER w AS f2, lead(clock_us) OVER w AS c2, lead(x) OVER w AS x2, lead(y) OVER w AS y2
  FROM k WINDOW w AS (PARTITION BY game_id, period, trackable_object ORDER BY frame)
)
SELECT game_id, frame, trackable_object, period, clock_us, is_ball, x, y, source FROM k
UNION ALL
SELECT n.game_id, f.frame, n.trackable_object, n.period, f.clock_us, n.is_ball,
       n.x + (n.x2 - n.x) * CASE WHEN n.c2 = n.clock_us THEN 0 ELSE (f.clock_us - n.clock_us) / (n.c2 - n.clock_us) END,
       n.y + (n.y2 - n.y) * CASE WHEN n.c2 = n.clock_us THEN 0 ELSE (f.clock_us - n.clock_us) / (n.c2 - n.clock_us) END,
       'filled'
FROM n JOIN ({KEPT_LINES_SQL}) f
  ON n.game_id = f.game_id AND n.period = f.period AND f.clock_us IS NOT NULL AND f.frame > n.frame AND f.frame < n.f2
WHERE abs(n.c2 - n.clock_us) <= 1000000
"""
