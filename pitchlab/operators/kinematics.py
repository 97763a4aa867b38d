"""Distance, speed and acceleration along each object's time series.

Every sequence is one object in one game and one period, ordered by
``clock_us`` then ``frame``. All lags share one window specification, so the
plan has a single exchange and a single sort however many columns are derived.
A sequence never outgrows one period of one game, so no key can skew the
shuffle as data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.clock import US_PER_SECOND, whole_seconds
from pitchlab.operators.tracking import CLEAN_TRACKING_SQL

KINEMATICS_COLUMNS = [
    "game_id",
    "period",
    "trackable_object",
    "frame",
    "clock_us",
    "x",
    "y",
    "dx",
    "dy",
    "distance",
    "dt",
    "speed",
    "acceleration",
]


def player_samples(clean: DataFrame) -> DataFrame:
    """Samples that form movement sequences: no ball, and object, period, clock
    and position all present."""
    return clean.where(
        ~F.col("is_ball")
        & F.col("trackable_object").isNotNull()
        & F.col("period").isNotNull()
        & F.col("clock_us").isNotNull()
        & F.col("x").isNotNull()
        & F.col("y").isNotNull()
    )


def add_kinematics(samples: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``dx, dy, distance, dt, speed, acceleration`` over one window.

    On a sequence's first row ``dx``, ``dy``, ``distance`` and ``dt`` are 0.
    Speed is km/h and acceleration km/h per second; both are NULL when the time
    step is 0, so an undefined value can never win a ranking the way NaN would.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    prev_x = F.lag("x").over(w)
    prev_y = F.lag("y").over(w)
    prev_t = F.lag("clock_us").over(w)
    s = samples.withColumns(
        {
            "dx": F.coalesce(F.col("x") - prev_x, F.lit(0.0)),
            "dy": F.coalesce(F.col("y") - prev_y, F.lit(0.0)),
            "dt": F.coalesce((F.col("clock_us") - prev_t) / F.lit(float(US_PER_SECOND)), F.lit(0.0)),
        }
    )
    s = s.withColumn("distance", F.sqrt(F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")))
    s = s.withColumn(
        "speed", F.when(F.col("dt") != 0, F.lit(3.6) * F.col("distance") / F.col("dt"))
    )
    return s.withColumn(
        "acceleration",
        F.when(F.col("dt") != 0, (F.col("speed") - F.lag("speed").over(w)) / F.col("dt")),
    )


def kinematics(clean: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per-sample kinematics of every tracked player.

    Sequences are (game, period, object) ordered by clock then frame. ``extra``
    names further ``clean`` columns to carry along (for example the frame's
    possession), which costs nothing since every row maps to one output row.
    """
    s = player_samples(clean)
    k = add_kinematics(s, ["game_id", "period", "trackable_object"], ["clock_us", "frame"])
    return k.select(*KINEMATICS_COLUMNS, *extra)


def kinematics_whole_seconds(clean: DataFrame) -> DataFrame:
    """Kinematics on whole-second time steps with table-wide zero filling.

    Sequences are (game, object) with a NULL object counted as 0, the ball
    included, ordered by clock (NULLs first) then frame. ``dx`` is taken
    before filling; every NULL numeric column is then set to 0 and ``dy`` is
    taken on the filled ``y``. The time step is the difference of whole seconds,
    so within one second only the first sample has a speed.
    """
    # The order keys are copied before NULLs are filled, so every window below
    # shares one specification (one exchange, one sort). The copies are made after
    # that exchange, which then moves each value once.
    sequence = F.coalesce(F.col("trackable_object"), F.lit(0).cast("bigint"))
    s = clean.withColumn("_seq_obj", sequence).repartition("game_id", "_seq_obj").withColumns(
        {
            "_clock": F.col("clock_us"),
            "_track": F.col("track_id"),
            "_x": F.col("x"),
            "_y": F.col("y"),
        }
    )
    # Samples tied on clock and frame (several unidentified objects in one
    # frame) are ordered by track id and position, so results are repeatable.
    w = Window.partitionBy("game_id", "_seq_obj").orderBy(
        F.asc_nulls_first("_clock"), "frame", F.asc_nulls_first("_track"),
        F.asc_nulls_first("_x"), F.asc_nulls_first("_y"),
    )
    secs = whole_seconds("_clock")
    s = s.withColumns(
        {
            "_dx": F.coalesce(F.col("x") - F.lag("x").over(w), F.lit(0.0)),
            "_dt": F.coalesce((secs - F.lag(secs).over(w)).cast("double"), F.lit(0.0)),
        }
    )
    numeric = ["x", "y", "z", "period", "frame", "trackable_object", "track_id",
               "possession_trackable_object", "clock_us"]
    s = s.fillna(0, subset=numeric)
    s = s.withColumn("_dy", F.coalesce(F.col("y") - F.lag("y").over(w), F.lit(0.0)))
    s = s.withColumn("distance", F.sqrt(F.col("_dx") * F.col("_dx") + F.col("_dy") * F.col("_dy")))
    s = s.withColumn("speed", F.when(F.col("_dt") != 0, F.lit(3.6) * F.col("distance") / F.col("_dt")))
    s = s.withColumn(
        "acceleration",
        F.when(F.col("_dt") != 0, (F.col("speed") - F.lag("speed").over(w)) / F.col("_dt")),
    )
    return s.select(
        "game_id", "period", "frame", "clock_us", "trackable_object", "track_id",
        "possession_trackable_object", "x", "y", "z", "distance", "speed", "acceleration",
    )


# Expected-result SQL (DuckDB dialect) of player kinematics over the landed tables.
KINEMATICS_SQL = f"""
WITH s AS (
  SELECT * FROM ({CLEAN_TRACKING_SQL}) c
  WHERE NOT is_ball AND trackable_object IS NOT NULL AND period IS NOT NULL
    AND clock_us IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
), l AS (
  SELECT *, COALESCE(x - lag(x) OVER w, 0.0) AS dx, COALESCE(y - lag(y) OVER w, 0.0) AS dy,
         COALESCE((clock_us - lag(clock_us) OVER w) / 1e6, 0.0) AS dt
  FROM s WINDOW w AS (PARTITION BY game_id, period, trackable_object ORDER BY clock_us, frame)
), v AS (
  SELECT *, sqrt(dx * dx + dy * dy) AS distance FROM l
), sp AS (
  SELECT *, CASE WHEN dt <> 0 THEN 3.6 * distance / dt END AS speed FROM v
)
SELECT game_id, period, trackable_object, frame, clock_us, x, y, dx, dy, distance, dt, speed,
       CASE WHEN dt <> 0 THEN (speed - lag(speed) OVER w) / dt END AS acceleration
FROM sp WINDOW w AS (PARTITION BY game_id, period, trackable_object ORDER BY clock_us, frame)
"""
