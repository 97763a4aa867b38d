"""The provider event feed: current events, counts and alignment with tracking.

Event-to-tracking matching is a time-range join. It is expressed as an
equi-join on a time bucket (a bucket is at least as wide as the allowed gap,
so each event probes its own bucket and the one before), followed by a filter
and a per-event ``max_by``. Every join key is one object or ball in a short
slice of one game, so the fan-out per key stays small however much data there
is, and no pair of rows beyond that slice is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.clock import parse_clock, strip_blanks
from pitchlab.operators.ball import BALL_POSITIONS_SQL
from pitchlab.operators.games import GAME_PLAYERS_SUMMARY_SQL
from pitchlab.operators.sizing import small_side
from pitchlab.operators.tracking import CLEAN_TRACKING_SQL

EVENT_COLUMNS = [
    "event_id", "revision", "game_id", "period", "clock", "clock_us", "team_id", "player_id",
    "event_type", "outcome", "x", "y", "received_at",
]


def normalise_events(events: DataFrame) -> DataFrame:
    """Trim and lower-case ``event_type`` and add ``clock_us``."""
    return events.withColumns(
        {"event_type": F.lower(strip_blanks("event_type")), "clock_us": parse_clock("clock")}
    ).select(*EVENT_COLUMNS)


def latest_events(events: DataFrame) -> DataFrame:
    """One current row per event: the highest revision wins, whatever the
    arrival order. Equal (event, revision) rows are copies."""
    w = Window.partitionBy("event_id").orderBy(F.desc("revision"))
    latest = events.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
    return normalise_events(latest)


def event_counts(current: DataFrame) -> DataFrame:
    """Events and completed events per game, player and event type."""
    return current.groupBy("game_id", "player_id", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("outcome") == "complete").alias("completed"),
    )


def _buckets(lo: Column, hi: Column, width: int) -> Column:
    """Bucket numbers covering the closed interval [lo, hi]."""
    return F.sequence(
        F.floor(lo / F.lit(width)).cast("bigint"), F.floor(hi / F.lit(width)).cast("bigint")
    )


def align_events(current: DataFrame, clean: DataFrame, players: DataFrame,
                 tolerance_ms: int = 1000) -> DataFrame:
    """Attach to each event its player's latest position at or before the event,
    at most ``tolerance_ms`` earlier (an as-of join, D8).

    The event's object is that of its listed player (smallest if several).
    Among candidate samples the greatest clock wins, then the greatest frame.
    """
    tol = int(tolerance_ms) * 1000
    width = max(tol, 100_000)
    objs = (
        players.where(F.col("player_id").isNotNull() & F.col("trackable_object").isNotNull())
        .groupBy("game_id", "player_id")
        .agg(F.min("trackable_object").alias("trackable_object"))
    )
    ev = current.select("event_id", "game_id", "period", "player_id",
                        F.col("clock_us").alias("event_clock_us"))
    ev = ev.join(small_side(objs), ["game_id", "player_id"], "left")
    probe = ev.where(
        F.col("trackable_object").isNotNull() & F.col("period").isNotNull()
        & F.col("event_clock_us").isNotNull()
    ).select(
        "event_id", "game_id", "period", "trackable_object", "event_clock_us",
        F.explode(_buckets(F.col("event_clock_us") - F.lit(tol), F.col("event_clock_us"), width))
        .alias("_bucket"),
    )
    samples = clean.where(
        ~F.col("is_ball") & F.col("trackable_object").isNotNull() & F.col("x").isNotNull()
        & F.col("y").isNotNull() & F.col("period").isNotNull() & F.col("clock_us").isNotNull()
    ).select(
        "game_id", "period", "trackable_object", "frame", "clock_us", "x", "y",
        F.floor(F.col("clock_us") / F.lit(width)).cast("bigint").alias("_bucket"),
    )
    hits = probe.join(samples, ["game_id", "period", "trackable_object", "_bucket"]).where(
        (F.col("clock_us") <= F.col("event_clock_us"))
        & (F.col("clock_us") >= F.col("event_clock_us") - F.lit(tol))
    )
    best = hits.groupBy("event_id").agg(
        F.max_by(F.struct("frame", "clock_us", "x", "y"), F.struct("clock_us", "frame")).alias("m")
    )
    out = ev.join(best, "event_id", "left")
    return out.select(
        "event_id", "game_id", "player_id", "trackable_object", "event_clock_us",
        F.col("m.frame").alias("frame"),
        F.col("m.clock_us").alias("sample_clock_us"),
        F.col("m.x").alias("x"),
        F.col("m.y").alias("y"),
        ((F.col("event_clock_us") - F.col("m.clock_us")) / F.lit(1000.0)).alias("lag_ms"),
    )


def pass_pressure(aligned: DataFrame, passes: DataFrame, opponents: DataFrame, radius: float = 5.0) -> DataFrame:
    """Each player's pass completion with and without an opponent close by.

    ``aligned`` gives each pass its frame and object (:func:`align_events`),
    ``opponents`` the nearest opponent per sample
    (:func:`pitchlab.operators.spacing.nearest_opponent`). A pass is
    ``pressed`` with an opponent at most ``radius`` metres away, ``free``
    without one, and ``unknown`` when either position is missing.
    """
    near = opponents.groupBy("game_id", "frame", "trackable_object").agg(
        F.round(F.min("distance"), 6).alias("_distance")
    )
    placed = aligned.select("event_id", "game_id", "frame", "trackable_object").join(
        near, ["game_id", "frame", "trackable_object"], "left"
    )
    pressure = (
        F.when(F.col("_distance") <= F.lit(float(radius)), "pressed")
        .when(F.col("_distance").isNotNull(), "free")
        .otherwise("unknown")
    )
    judged = passes.select("event_id", "game_id", "player_id", "outcome").join(
        placed.select("event_id", pressure.alias("pressure")), "event_id"
    )
    return judged.groupBy("game_id", "player_id", "pressure").agg(
        F.count(F.lit(1)).alias("passes"),
        F.count_if(F.col("outcome") == "complete").alias("completed"),
    ).withColumn("completion", F.col("completed") / F.col("passes"))


def event_sync_offset(current: DataFrame, ball: DataFrame, lo_ms: int = -5000, hi_ms: int = 5000,
                      step_ms: int = 100, reach_us: int = 200_000) -> DataFrame:
    """Per game, the clock offset between the event feed and tracking that best
    matches event locations to ball positions.

    For each offset ``o`` an event is matched to the ball's latest position at
    or before ``clock + o`` and no more than ``reach_us`` earlier. Offsets that
    match at least half the game's events are eligible; the one with the
    smallest mean distance wins (then the smallest ``|o|``, then the smallest
    ``o``).

    A ball row holds from its clock until the next row's. Each pair of an event and a
    ball row near it gives the offsets that lead into that time, so events are
    joined once, not once per offset.
    """
    usable = current.where(
        F.col("period").isNotNull() & F.col("clock_us").isNotNull()
        & F.col("x").isNotNull() & F.col("y").isNotNull()
    ).select("game_id", "period", "clock_us", F.col("x").alias("ex"), F.col("y").alias("ey"))
    totals = usable.groupBy("game_id").agg(F.count(F.lit(1)).alias("events"))
    lo, hi, step = lo_ms * 1000, hi_ms * 1000, step_ms * 1000
    width = hi - lo + reach_us
    probe = usable.withColumn(
        "_bucket", F.explode(_buckets(F.col("clock_us") + F.lit(lo - reach_us), F.col("clock_us") + F.lit(hi), width))
    )
    # Of rows with equal clocks only the greatest frame holds for any time.
    following = F.lead("since").over(Window.partitionBy("game_id", "period").orderBy("since", "frame"))
    b = ball.where(F.col("period").isNotNull() & F.col("clock_us").isNotNull()).select(
        "game_id", "period", F.col("clock_us").alias("since"), "frame", F.col("x").alias("bx"), F.col("y").alias("by"),
    ).withColumn("until", F.least(F.col("since") + F.lit(reach_us), following - 1)).where("until >= since")
    b = b.withColumn("_bucket", F.floor(F.col("since") / F.lit(width)).cast("bigint"))
    first = F.greatest(F.ceil((F.col("since") - F.col("clock_us") - F.lit(lo)) / F.lit(step)), F.lit(0))
    last = F.least(F.floor((F.col("until") - F.col("clock_us") - F.lit(lo)) / F.lit(step)), F.lit((hi - lo) // step))
    hits = probe.join(b, ["game_id", "period", "_bucket"]).withColumns({"_first": first, "_last": last}).where("_first <= _last")
    dx, dy = F.col("bx") - F.col("ex"), F.col("by") - F.col("ey")
    matched = hits.select(
        "game_id", F.sqrt(dx * dx + dy * dy).alias("_distance"), F.explode(F.sequence("_first", "_last")).alias("_turn")
    )
    per_offset = matched.groupBy("game_id", (F.lit(lo_ms) + F.col("_turn") * F.lit(step_ms)).cast("bigint").alias("offset_ms")).agg(
        F.count(F.lit(1)).alias("matched"), F.avg("_distance").alias("mean_distance"),
    )
    eligible = per_offset.join(totals, "game_id").where(F.col("matched") * 2 >= F.col("events"))
    w = Window.partitionBy("game_id").orderBy(
        F.asc("mean_distance"), F.abs(F.col("offset_ms")).asc(), F.asc("offset_ms")
    )
    best = eligible.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select(
        "game_id", "offset_ms", "matched", "mean_distance"
    )
    return totals.join(best, "game_id", "left").select(
        "game_id", "events", "offset_ms", "matched", "mean_distance"
    )


# Expected-result SQL (DuckDB dialect) over the ``match_events`` view.
LATEST_EVENTS_SQL = r"""
SELECT event_id, revision, game_id, period, clock,
       CASE WHEN core <> '' THEN
            CAST(substr(core, 1, 2) AS BIGINT) * 3600000000
          + CAST(substr(core, 4, 2) AS BIGINT) * 60000000
          + CAST(substr(core, 7, 2) AS BIGINT) * 1000000
          + CASE WHEN length(core) > 9 THEN CAST(rpad(substr(core, 10, 6), 6, '0') AS BIGINT) ELSE 0 END
       END AS clock_us,
       team_id, player_id, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type,
       outcome, x, y, received_at
FROM (
  SELECT *, regexp_extract(clock, '^\s*(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)\s*$', 1) AS core,
         row_number() OVER (PARTITION BY event_id ORDER BY revision DESC) AS rn
  FROM match_events
) e WHERE rn = 1
"""

EVENT_COUNTS_SQL = f"""
SELECT game_id, player_id, event_type, count(*) AS events,
       count(*) FILTER (WHERE outcome = 'complete') AS completed
FROM ({LATEST_EVENTS_SQL}) e GROUP BY ALL
"""

ALIGN_EVENTS_SQL = f"""
WITH e AS (
  SELECT l.event_id, l.game_id, l.period, l.player_id, l.clock_us AS event_clock_us, o.trackable_object
  FROM ({LATEST_EVENTS_SQL}) l
  LEFT JOIN (SELECT game_id, player_id, min(trackable_object) AS trackable_object
             FROM ({GAME_PLAYERS_SUMMARY_SQL}) p
             WHERE player_id IS NOT NULL AND trackable_object IS NOT NULL GROUP BY ALL) o
    ON l.game_id = o.game_id AND l.player_id = o.player_id
), s AS (
  SELECT game_id, period, trackable_object, frame, clock_us, x, y FROM ({CLEAN_TRACKING_SQL}) c
  WHERE NOT is_ball AND trackable_object IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    AND period IS NOT NULL AND clock_us IS NOT NULL
), m AS (
  SELECT e.event_id, s.frame, s.clock_us, s.x, s.y,
         row_number() OVER (PARTITION BY e.event_id ORDER BY s.clock_us DESC, s.frame DESC) AS rn
  FROM e JOIN s ON e.game_id = s.game_id AND e.period = s.period AND e.trackable_object = s.trackable_object
   AND s.clock_us <= e.event_clock_us AND s.clock_us >= e.event_clock_us - 1000000
)
SELECT e.event_id, e.game_id, e.player_id, e.trackable_object, e.event_clock_us, m.frame,
       m.clock_us AS sample_clock_us, m.x, m.y, (e.event_clock_us - m.clock_us) / 1000.0 AS lag_ms
FROM e LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON e.event_id = m.event_id
"""

EVENT_SYNC_OFFSET_SQL = f"""
WITH u AS (
  SELECT event_id, game_id, period, clock_us, x AS ex, y AS ey FROM ({LATEST_EVENTS_SQL}) l
  WHERE period IS NOT NULL AND clock_us IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
), tot AS (SELECT game_id, count(*) AS events FROM u GROUP BY ALL),
o AS (SELECT u.*, r.range AS offset_ms, u.clock_us + r.range * 1000 AS target
      FROM u CROSS JOIN range(-5000, 5001, 100) r),
b AS (SELECT game_id, period, frame, clock_us AS bc, x AS bx, y AS by FROM ({BALL_POSITIONS_SQL}) bp
      WHERE period IS NOT NULL AND clock_us IS NOT NULL),
m AS (
  SELECT o.game_id, o.event_id, o.offset_ms,
         arg_max(sqrt((b.bx - o.ex) * (b.bx - o.ex) + (b.by - o.ey) * (b.by - o.ey)), (b.bc, b.frame)) AS dist
  FROM o JOIN b ON o.game_id = b.game_id AND o.period = b.period AND b.bc <= o.target AND b.bc >= o.target - 200000
  GROUP BY o.game_id, o.event_id, o.offset_ms
), per AS (
  SELECT game_id, offset_ms, count(*) AS matched, avg(dist) AS mean_distance FROM m GROUP BY ALL
), best AS (
  SELECT * FROM (
    SELECT per.*, row_number() OVER (PARTITION BY per.game_id
                                     ORDER BY mean_distance, abs(offset_ms), offset_ms) AS rn
    FROM per JOIN tot ON per.game_id = tot.game_id WHERE per.matched * 2 >= tot.events) x WHERE rn = 1
)
SELECT tot.game_id, tot.events, best.offset_ms, best.matched, best.mean_distance
FROM tot LEFT JOIN best ON tot.game_id = best.game_id
"""
