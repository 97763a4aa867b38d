"""Physical load: per-minute load, intensity rankings, peaks, zones and sprints.

Everything here aggregates kinematics rows. Aggregations are declared with
``groupBy().agg()`` so Spark combines partial results before the shuffle; the
club's players recur in every game, and map-side combining keeps those keys
from concentrating rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.operators.games import GAME_PLAYERS_SUMMARY_SQL, GAME_SUMMARY_SQL, OBJECT_PLAYERS_SQL
from pitchlab.operators.kinematics import KINEMATICS_SQL
from pitchlab.operators.tracking import CLEAN_TRACKING_SQL, KEPT_LINES_SQL
from pitchlab.operators.sizing import small_side
from pitchlab.operators.spacing import PLAYER_SPREAD_SQL

US_PER_MINUTE = 60_000_000


def minute_load(kin: DataFrame) -> DataFrame:
    """Per game, period, object and match minute: samples, distance,
    seconds, mean speed (km/h) and mean absolute acceleration.

    A step belongs to the minute in which it ends. First-half stoppage time
    yields minutes 45 and up in period 1.
    """
    k = kin.withColumn("minute", (F.col("clock_us") / F.lit(US_PER_MINUTE)).cast("bigint"))
    agg = k.groupBy("game_id", "period", "trackable_object", "minute").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("distance").alias("distance"),
        F.sum("dt").alias("seconds"),
        F.avg(F.abs("acceleration")).alias("mean_abs_acceleration"),
    )
    return agg.select(
        "game_id", "period", "trackable_object", "minute", "samples", "distance", "seconds",
        F.when(F.col("seconds") != 0, F.lit(3.6) * F.col("distance") / F.col("seconds")).alias("mean_speed"),
        "mean_abs_acceleration",
    )


def intensity_scores(load: DataFrame) -> DataFrame:
    """Add ``score``: the mean of distance, mean speed and mean absolute
    acceleration, each divided by the player's maximum in the game (0 when
    undefined), rounded to 6 places."""
    w = Window.partitionBy("game_id", "trackable_object")

    def term(c: str) -> Column:
        m = F.max(c).over(w)
        return F.coalesce(F.when(m != 0, F.col(c) / m), F.lit(0.0))

    score = (term("distance") + term("mean_speed") + term("mean_abs_acceleration")) / F.lit(3.0)
    return load.withColumn("score", F.round(score, 6))


def top_intense_minutes(load: DataFrame, object_players: DataFrame, k: int = 5) -> DataFrame:
    """Each player's ``k`` most intense minutes per game.

    Ties are broken by period, then minute. Filtering directly on
    ``row_number`` lets Spark cut each group to ``k`` rows before the final
    sort.
    """
    scored = intensity_scores(load)
    w = Window.partitionBy("game_id", "trackable_object").orderBy(
        F.desc("score"), F.asc("period"), F.asc("minute")
    )
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    ids = object_players.select("game_id", "trackable_object", "player_id")
    return top.join(small_side(ids), ["game_id", "trackable_object"], "left").select(
        "game_id", "trackable_object", "player_id", F.col("rank").cast("int"), "period", "minute",
        "score", "distance", "mean_speed", "mean_abs_acceleration",
    )


def peak_window(kin: DataFrame, seconds: int = 300) -> DataFrame:
    """The continuous span of ``seconds`` with the most distance, per player
    and period.

    A span ends at a sample's clock ``t`` and covers ``(t - S, t]``; only spans
    that start after the sequence's first sample count, and the earliest end
    wins a tie. Distances are summed as whole micrometres so comparisons are
    exact. The span sum is the difference of two running sums, both frames
    growing from the sequence start, which Spark evaluates incrementally
    instead of re-aggregating a sliding frame for every row.
    """
    span = int(seconds) * 1_000_000
    keys = ["game_id", "period", "trackable_object"]
    k = kin.withColumn("_um", F.round(F.col("distance") * F.lit(1e6)).cast("bigint"))
    w = Window.partitionBy(*keys).orderBy("clock_us")
    upto_t = F.sum("_um").over(w.rangeBetween(Window.unboundedPreceding, 0))
    upto_start = F.sum("_um").over(w.rangeBetween(Window.unboundedPreceding, -span))
    first = F.min("clock_us").over(Window.partitionBy(*keys))
    c = k.select(
        *keys,
        "clock_us",
        (upto_t - F.coalesce(upto_start, F.lit(0))).alias("_span_um"),
        first.alias("_first"),
    ).where(F.col("clock_us") >= F.col("_first") + F.lit(span))
    best = Window.partitionBy(*keys).orderBy(F.desc("_span_um"), F.asc("clock_us"))
    return (
        c.withColumn("_rank", F.row_number().over(best))
        .where("_rank = 1")
        .select(
            *keys,
            (F.col("clock_us") - F.lit(span)).alias("window_start_us"),
            F.col("clock_us").alias("window_end_us"),
            (F.col("_span_um") / F.lit(1e6)).alias("distance"),
        )
    )


def distance_per_player(kin: DataFrame, object_players: DataFrame) -> DataFrame:
    """Per game and object: samples, distance, tracked seconds and top speed,
    with the listed player and team when there is one."""
    agg = kin.groupBy("game_id", "trackable_object").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("distance").alias("distance"),
        F.sum("dt").alias("tracked_seconds"),
        F.max("speed").alias("max_speed"),
    )
    ids = object_players.select("game_id", "trackable_object", "player_id", "team_id")
    return agg.join(small_side(ids), ["game_id", "trackable_object"], "left").select(
        "game_id", "trackable_object", "player_id", "team_id", "samples", "distance",
        "tracked_seconds", "max_speed",
    )


def speed_zones(kin: DataFrame, edges: tuple[float, ...] = (7, 15, 20, 25)) -> DataFrame:
    """Distance and time per speed band: ``z1`` below the first edge, then one
    zone per interval, the last open-ended."""
    zone = F.lit(f"z{len(edges) + 1}")
    for i in range(len(edges), 0, -1):
        zone = F.when(F.col("speed") < F.lit(float(edges[i - 1])), F.lit(f"z{i}")).otherwise(zone)
    k = kin.where(F.col("speed").isNotNull()).withColumn("zone", zone)
    return k.groupBy("game_id", "trackable_object", "zone").agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum("distance").alias("distance"),
        F.sum("dt").alias("seconds"),
    )


def sprint_episodes(kin: DataFrame, threshold: float = 25.0, min_seconds: float = 1.0) -> DataFrame:
    """Maximal runs of consecutive steps at or above ``threshold`` km/h that
    last at least ``min_seconds``.

    Runs are found with the gaps-and-islands pattern in the kinematics order:
    a running count of slow steps labels each fast run, so no row-by-row code
    is needed.
    """
    keys = ["game_id", "period", "trackable_object"]
    w = Window.partitionBy(*keys).orderBy("clock_us", "frame")
    fast = F.coalesce(F.col("speed") >= F.lit(float(threshold)), F.lit(False))
    k = kin.withColumn("_fast", fast).withColumn(
        "_run", F.sum(F.when(F.col("_fast"), 0).otherwise(1)).over(w)
    )
    runs = k.where("_fast").groupBy(*keys, "_run").agg(
        F.min_by(F.col("clock_us") - F.round(F.col("dt") * F.lit(1e6)).cast("bigint"),
                 F.struct("clock_us", "frame")).alias("start_us"),
        F.max_by("clock_us", F.struct("clock_us", "frame")).alias("end_us"),
        F.count(F.lit(1)).alias("steps"),
        F.sum("distance").alias("distance"),
        F.max("speed").alias("max_speed"),
    )
    out = runs.withColumn("seconds", (F.col("end_us") - F.col("start_us")) / F.lit(1e6))
    return out.where(F.col("seconds") >= F.lit(float(min_seconds))).select(
        *keys, "start_us", "end_us", "seconds", "steps", "distance", "max_speed"
    )


# 3 m/s^2, the usual cut for a high acceleration or deceleration, in the
# kinematics unit of km/h per second.
HIGH_ACCELERATION = 10.8


def acceleration_efforts(
    kin: DataFrame, threshold: float = HIGH_ACCELERATION, min_seconds: float = 0.5
) -> DataFrame:
    """Maximal runs of consecutive steps with acceleration at or above
    ``threshold`` (kind ``acceleration``) or at or below ``-threshold``
    (kind ``deceleration``) that last at least ``min_seconds``.

    One window pass per player and period marks the steps where a kind starts
    (the previous step has another kind or none); a running count of starts
    numbers the runs, which are then aggregated like sprints. Steps tied on
    clock and frame are ordered by their values, so runs are repeatable.
    """
    keys = ["game_id", "period", "trackable_object"]
    w = Window.partitionBy(*keys).orderBy(
        "clock_us", "frame", "x", "y", "speed", "acceleration", "distance", "dt"
    )
    kind = (
        F.when(F.col("acceleration") >= F.lit(float(threshold)), F.lit("acceleration"))
        .when(F.col("acceleration") <= F.lit(-float(threshold)), F.lit("deceleration"))
    )
    k = kin.withColumn("kind", kind)
    starts = F.col("kind").isNotNull() & ~F.lag("kind").over(w).eqNullSafe(F.col("kind"))
    k = k.withColumn(
        "_run", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    order = F.struct("clock_us", "frame")
    runs = k.where(F.col("kind").isNotNull()).groupBy(*keys, "kind", "_run").agg(
        F.min_by(F.col("clock_us") - F.round(F.col("dt") * F.lit(1e6)).cast("bigint"), order).alias("start_us"),
        F.max_by("clock_us", order).alias("end_us"),
        F.count(F.lit(1)).alias("steps"),
        F.sum("distance").alias("distance"),
        F.max(F.abs("acceleration")).alias("peak_acceleration"),
        F.min_by(F.col("speed") - F.col("acceleration") * F.col("dt"), order).alias("speed_from"),
        F.max_by("speed", order).alias("speed_to"),
    )
    out = runs.withColumn("seconds", (F.col("end_us") - F.col("start_us")) / F.lit(1e6))
    return out.where(F.col("seconds") >= F.lit(float(min_seconds))).select(
        *keys, "kind", "start_us", "end_us", "seconds", "steps", "distance",
        "peak_acceleration", "speed_from", "speed_to",
    )


def half_comparison(load: DataFrame) -> DataFrame:
    """Second-half work rate against the first, per player and game."""
    agg = load.groupBy("game_id", "trackable_object").agg(
        F.sum(F.when(F.col("period") == 1, F.col("distance"))).alias("distance_1"),
        F.sum(F.when(F.col("period") == 1, F.col("seconds"))).alias("seconds_1"),
        F.sum(F.when(F.col("period") == 2, F.col("distance"))).alias("distance_2"),
        F.sum(F.when(F.col("period") == 2, F.col("seconds"))).alias("seconds_2"),
    )
    ok = (F.col("seconds_1") != 0) & (F.col("seconds_2") != 0) & (F.col("distance_1") != 0)
    ratio = (F.col("distance_2") / F.col("seconds_2")) / (F.col("distance_1") / F.col("seconds_1"))
    return agg.withColumn("rate_ratio", F.when(ok, ratio))


def season_player_load(per_player: DataFrame, players: DataFrame) -> DataFrame:
    """Each player's tracked load per competition and season, across games.

    The competition of a game comes from the first players-table row of that
    game and player. The aggregate combines per partition first, so the
    club's squad, present in every game, does not pile onto one reducer.
    """
    w = Window.partitionBy("game_id", "player_id").orderBy(
        F.asc_nulls_last("competition_id"), F.asc_nulls_last("season_id")
    )
    comp = (
        players.where(F.col("player_id").isNotNull())
        .select("game_id", "player_id", "competition_id", "season_id")
        .withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .drop("_rank")
    )
    j = per_player.where(F.col("player_id").isNotNull()).join(
        small_side(comp), ["game_id", "player_id"], "left"
    )
    agg = j.groupBy("player_id", "competition_id", "season_id").agg(
        F.count_distinct("game_id").alias("games"),
        F.sum("distance").alias("distance"),
        F.sum("tracked_seconds").alias("tracked_seconds"),
    )
    return agg.withColumn(
        "distance_per_90",
        F.when(F.col("tracked_seconds") != 0, F.col("distance") / F.col("tracked_seconds") * F.lit(5400.0)),
    )


def workload_ratio(per_player: DataFrame, summary: DataFrame) -> DataFrame:
    """Each player's distance over the last seven days against the weekly
    average over four weeks, at every game.

    ``acute_distance`` covers the game's day and the six before it,
    ``chronic_distance`` a quarter of the distance of 28 days, all teams and
    competitions together. A day without a tracked game is no load. Games
    without a date give no row. A window holds one player's games, a career
    at most.
    """
    days = summary.select("game_id", F.to_date("date_time").alias("day")).where(F.col("day").isNotNull())
    games = (
        per_player.where(F.col("player_id").isNotNull())
        .groupBy("player_id", "game_id")
        .agg(F.sum("distance").alias("distance"))
        .join(small_side(days), "game_id")
    )
    w = Window.partitionBy("player_id").orderBy(F.unix_date("day"))
    month = w.rangeBetween(-27, 0)
    out = games.select(
        "player_id", "game_id", "day",
        F.sum("distance").over(w.rangeBetween(-6, 0)).alias("acute_distance"),
        (F.sum("distance").over(month) / F.lit(4.0)).alias("chronic_distance"),
        F.count(F.lit(1)).over(month).alias("games_28"),
    )
    ratio = F.when(F.col("chronic_distance") != 0, F.col("acute_distance") / F.col("chronic_distance"))
    return out.select(
        "player_id", "game_id", "day", "acute_distance", "chronic_distance", ratio.alias("ratio"), "games_28"
    )


# Relative accuracy of percentile sketches: the rank error is at most
# n / ACCURACY, far inside the 1 % the reports promise.
PERCENTILE_ACCURACY = 10_000


def speed_percentiles(kin: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of each player's speed per game.

    A mergeable quantile sketch per group is combined across partitions, so
    no group's values are ever gathered in one place.
    """
    k = kin.where(F.col("speed").isNotNull())
    agg = k.groupBy("game_id", "trackable_object").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("speed", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "game_id", "trackable_object", "samples",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def spread_quantiles(spread: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of team spread over frames."""
    s = spread.where(F.col("mean_distance").isNotNull())
    agg = s.groupBy("game_id", "team_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.percentile_approx("mean_distance", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "game_id", "team_id", "frames",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def context_load(load: DataFrame, object_players: DataFrame) -> DataFrame:
    """Load by role, and in each game's last five minutes against the rest.

    ``last5`` holds period-2 minutes above the game's last period-2 minute
    minus five; unlisted objects form their own NULL-role group.
    """
    roles = object_players.select("game_id", "trackable_object", "role_acronym")
    j = load.join(small_side(roles), ["game_id", "trackable_object"], "left")
    last = F.max(F.when(F.col("period") == 2, F.col("minute"))).over(Window.partitionBy("game_id"))
    j = j.withColumn(
        "segment",
        F.when((F.col("period") == 2) & (F.col("minute") > last - F.lit(5)), F.lit("last5")).otherwise(
            F.lit("rest")
        ),
    )
    agg = j.groupBy("game_id", "role_acronym", "segment").agg(
        F.count_distinct("trackable_object").alias("players"),
        F.count(F.lit(1)).alias("player_minutes"),
        F.sum("distance").alias("distance"),
        F.sum("seconds").alias("_seconds"),
    )
    return agg.select(
        "game_id", "role_acronym", "segment", "players", "player_minutes", "distance",
        F.when(F.col("_seconds") != 0, F.lit(3.6) * F.col("distance") / F.col("_seconds")).alias("mean_speed"),
    )


def intensity_spread_corr(load: DataFrame, spread: DataFrame) -> DataFrame:
    """Per game: Pearson correlation between a player-minute's intensity score
    and its mean distance to the other players."""
    scored = intensity_scores(load).select("game_id", "period", "trackable_object", "minute", "score")
    s = spread.where(F.col("mean_player_distance").isNotNull()).select(
        "game_id", "period", "trackable_object", "minute", "mean_player_distance"
    )
    pts = scored.join(s, ["game_id", "period", "trackable_object", "minute"], "inner")
    stats = pts.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("score", "mean_player_distance").alias("_cov"),
        F.stddev_samp("score").alias("_sa"),
        F.stddev_samp("mean_player_distance").alias("_sb"),
    )
    games = load.select("game_id").distinct()
    out = games.join(stats, "game_id", "left")
    ok = (F.col("n") >= 2) & (F.col("_sa") != 0) & (F.col("_sb") != 0)
    return out.select(
        "game_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(ok, F.col("_cov") / (F.col("_sa") * F.col("_sb"))).alias("correlation"),
    )


def position_heatmap(kin: DataFrame, cell: float = 5.0) -> DataFrame:
    """Time per square cell of ``cell`` metres, anchored at the centre spot."""
    k = kin.withColumns(
        {
            "cell_x": F.floor(F.col("x") / F.lit(float(cell))).cast("bigint"),
            "cell_y": F.floor(F.col("y") / F.lit(float(cell))).cast("bigint"),
        }
    )
    return k.groupBy("game_id", "trackable_object", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("dt").alias("seconds")
    )


def average_positions(kin: DataFrame, object_players: DataFrame) -> DataFrame:
    """Each object's mean position per game and period, with its listed player."""
    agg = kin.groupBy("game_id", "period", "trackable_object").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
    )
    ids = object_players.select("game_id", "trackable_object", "player_id", "role_acronym")
    return agg.join(small_side(ids), ["game_id", "trackable_object"], "left").select(
        "game_id", "period", "trackable_object", "player_id", "role_acronym", "samples", "mean_x", "mean_y"
    )


def zone_time(kin: DataFrame, object_teams: DataFrame, summary: DataFrame) -> DataFrame:
    """Time and distance per third of the pitch, oriented by attack direction.

    The home team attacks towards +x in a period whose side is
    ``left_to_right`` and towards -x when ``right_to_left``; the away team the
    other way. Rows with another side, or in games without pitch length, are
    left out.
    """
    teams = object_teams.select("game_id", "trackable_object", "team_id", "side")
    games = summary.select(
        "game_id", "pitch_length", "home_team_side_1st_half", "home_team_side_2nd_half"
    )
    j = kin.join(small_side(teams), ["game_id", "trackable_object"]).join(
        small_side(games), "game_id"
    )
    home_side = (
        F.when(F.col("period") == 1, F.col("home_team_side_1st_half"))
        .when(F.col("period") == 2, F.col("home_team_side_2nd_half"))
    )
    home_dir = (
        F.when(home_side == "left_to_right", F.lit(1.0)).when(home_side == "right_to_left", F.lit(-1.0))
    )
    direction = F.when(F.col("side") == "home", home_dir).otherwise(-home_dir)
    j = j.withColumn("_xo", F.col("x") * direction).where(
        F.col("_xo").isNotNull() & F.col("pitch_length").isNotNull()
    )
    third = F.col("pitch_length") / F.lit(6.0)
    zone = (
        F.when(F.col("_xo") < -third, F.lit("defensive"))
        .when(F.col("_xo") >= third, F.lit("attacking"))
        .otherwise(F.lit("middle"))
    )
    return j.withColumn("zone", zone).groupBy("game_id", "trackable_object", "zone").agg(
        F.first("team_id").alias("team_id"),
        F.sum("dt").alias("seconds"),
        F.sum("distance").alias("distance"),
    )


def phase_distance(kin: DataFrame, object_teams: DataFrame) -> DataFrame:
    """Distance and time in possession, out of possession, or with no team in
    possession, per player. ``kin`` must carry ``possession_group``."""
    teams = object_teams.select("game_id", "trackable_object", "team_id", "side")
    j = kin.join(small_side(teams), ["game_id", "trackable_object"])
    other = F.when(F.col("side") == "home", F.lit("away")).otherwise(F.lit("home"))
    phase = (
        F.when(F.col("possession_group") == F.col("side"), F.lit("in"))
        .when(F.col("possession_group") == other, F.lit("out"))
        .otherwise(F.lit("none"))
    )
    return j.withColumn("phase", phase).groupBy("game_id", "trackable_object", "phase").agg(
        F.first("team_id").alias("team_id"),
        F.sum("distance").alias("distance"),
        F.sum("dt").alias("seconds"),
    )


# Expected-result SQL (DuckDB dialect) over the landed tables.
MINUTE_LOAD_SQL = f"""
SELECT game_id, period, trackable_object, minute, samples, distance, seconds,
       CASE WHEN seconds <> 0 THEN 3.6 * distance / seconds END AS mean_speed, mean_abs_acceleration
FROM (
  SELECT game_id, period, trackable_object, clock_us // 60000000 AS minute, count(*) AS samples,
         sum(distance) AS distance, sum(dt) AS seconds, avg(abs(acceleration)) AS mean_abs_acceleration
  FROM ({KINEMATICS_SQL}) k GROUP BY ALL
) m
"""

TOP_INTENSE_MINUTES_SQL = f"""
WITH m AS (
  SELECT *, max(distance) OVER p AS md, max(mean_speed) OVER p AS ms, max(mean_abs_acceleration) OVER p AS ma
  FROM ({MINUTE_LOAD_SQL}) ml WINDOW p AS (PARTITION BY game_id, trackable_object)
), s AS (
  SELECT *, round((COALESCE(CASE WHEN md <> 0 THEN distance / md END, 0.0)
                 + COALESCE(CASE WHEN ms <> 0 THEN mean_speed / ms END, 0.0)
                 + COALESCE(CASE WHEN ma <> 0 THEN mean_abs_acceleration / ma END, 0.0)) / 3.0, 6) AS score
  FROM m
), r AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, trackable_object ORDER BY score DESC, period, minute) AS rnk
  FROM s
)
SELECT r.game_id, r.trackable_object, o.player_id, CAST(rnk AS INTEGER) AS rank, period, minute, score,
       distance, mean_speed, mean_abs_acceleration
FROM r LEFT JOIN ({OBJECT_PLAYERS_SQL}) o
  ON r.game_id = o.game_id AND r.trackable_object = o.trackable_object
WHERE rnk <= 5
"""

DISTANCE_PER_PLAYER_SQL = f"""
SELECT k.game_id, k.trackable_object, o.player_id, o.team_id, samples, distance, tracked_seconds, max_speed
FROM (
  SELECT game_id, trackable_object, count(*) AS samples, sum(distance) AS distance,
         sum(dt) AS tracked_seconds, max(speed) AS max_speed
  FROM ({KINEMATICS_SQL}) k0 GROUP BY ALL
) k LEFT JOIN ({OBJECT_PLAYERS_SQL}) o
  ON k.game_id = o.game_id AND k.trackable_object = o.trackable_object
"""

SPEED_ZONES_SQL = f"""
SELECT game_id, trackable_object,
       CASE WHEN speed < 7 THEN 'z1' WHEN speed < 15 THEN 'z2' WHEN speed < 20 THEN 'z3'
            WHEN speed < 25 THEN 'z4' ELSE 'z5' END AS zone,
       count(*) AS steps, sum(distance) AS distance, sum(dt) AS seconds
FROM ({KINEMATICS_SQL}) k WHERE speed IS NOT NULL GROUP BY ALL
"""

HALF_COMPARISON_SQL = f"""
SELECT *, CASE WHEN seconds_1 <> 0 AND seconds_2 <> 0 AND distance_1 <> 0
               THEN (distance_2 / seconds_2) / (distance_1 / seconds_1) END AS rate_ratio
FROM (
  SELECT game_id, trackable_object,
         sum(CASE WHEN period = 1 THEN distance END) AS distance_1,
         sum(CASE WHEN period = 1 THEN seconds END) AS seconds_1,
         sum(CASE WHEN period = 2 THEN distance END) AS distance_2,
         sum(CASE WHEN period = 2 THEN seconds END) AS seconds_2
  FROM ({MINUTE_LOAD_SQL}) m GROUP BY ALL
) h
"""

PEAK_WINDOW_SQL = f"""
WITH k AS (
  SELECT *, CAST(round(distance * 1e6) AS BIGINT) AS um,
         min(clock_us) OVER (PARTITION BY game_id, period, trackable_object) AS first_us
  FROM ({KINEMATICS_SQL}) k0
), w AS (
  SELECT game_id, period, trackable_object, clock_us, first_us,
         sum(um) OVER (PARTITION BY game_id, period, trackable_object ORDER BY clock_us
                       RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) AS span_um
  FROM k
), r AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, period, trackable_object
                               ORDER BY span_um DESC, clock_us) AS rn
  FROM w WHERE clock_us >= first_us + 300000000
)
SELECT game_id, period, trackable_object, clock_us - 300000000 AS window_start_us,
       clock_us AS window_end_us, span_um / 1e6 AS distance
FROM r WHERE rn = 1
"""

SPRINT_EPISODES_SQL = f"""
WITH k AS (
  SELECT *, COALESCE(speed >= 25, false) AS fast FROM ({KINEMATICS_SQL}) k0
), g AS (
  SELECT *, sum(CASE WHEN fast THEN 0 ELSE 1 END) OVER (
           PARTITION BY game_id, period, trackable_object ORDER BY clock_us, frame) AS run
  FROM k
), e AS (
  SELECT game_id, period, trackable_object,
         arg_min(clock_us - CAST(round(dt * 1e6) AS BIGINT), (clock_us, frame)) AS start_us,
         arg_max(clock_us, (clock_us, frame)) AS end_us,
         count(*) AS steps, sum(distance) AS distance, max(speed) AS max_speed
  FROM g WHERE fast GROUP BY game_id, period, trackable_object, run
)
SELECT game_id, period, trackable_object, start_us, end_us, (end_us - start_us) / 1e6 AS seconds,
       steps, distance, max_speed
FROM e WHERE (end_us - start_us) / 1e6 >= 1
"""

# Expected-result SQL (DuckDB dialect) of acceleration_efforts with its defaults.
ACCELERATION_EFFORTS_SQL = f"""
WITH k AS (
  SELECT *, CASE WHEN acceleration >= 10.8 THEN 'acceleration'
                 WHEN acceleration <= -10.8 THEN 'deceleration' END AS kind
  FROM ({KINEMATICS_SQL}) k0
), s AS (
  SELECT *, kind IS NOT NULL AND (lag(kind) OVER w IS DISTINCT FROM kind) AS starts
  FROM k
  WINDOW w AS (PARTITION BY game_id, period, trackable_object
               ORDER BY clock_us NULLS FIRST, frame NULLS FIRST, x NULLS FIRST, y NULLS FIRST,
                        speed NULLS FIRST, acceleration NULLS FIRST, distance NULLS FIRST, dt NULLS FIRST)
), g AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (
           PARTITION BY game_id, period, trackable_object
           ORDER BY clock_us NULLS FIRST, frame NULLS FIRST, x NULLS FIRST, y NULLS FIRST,
                    speed NULLS FIRST, acceleration NULLS FIRST, distance NULLS FIRST, dt NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s
), e AS (
  SELECT game_id, period, trackable_object, kind,
         arg_min(clock_us - CAST(round(dt * 1e6) AS BIGINT), (clock_us, frame)) AS start_us,
         arg_max(clock_us, (clock_us, frame)) AS end_us,
         count(*) AS steps, sum(distance) AS distance, max(abs(acceleration)) AS peak_acceleration,
         arg_min(speed - acceleration * dt, (clock_us, frame)) AS speed_from,
         arg_max(speed, (clock_us, frame)) AS speed_to
  FROM g WHERE kind IS NOT NULL GROUP BY game_id, period, trackable_object, kind, run
)
SELECT game_id, period, trackable_object, kind, start_us, end_us, (end_us - start_us) / 1e6 AS seconds,
       steps, distance, peak_acceleration, speed_from, speed_to
FROM e WHERE (end_us - start_us) / 1e6 >= 0.5
"""

AVERAGE_POSITIONS_SQL = f"""
SELECT k.game_id, k.period, k.trackable_object, o.player_id, o.role_acronym, samples, mean_x, mean_y
FROM (SELECT game_id, period, trackable_object, count(*) AS samples, avg(x) AS mean_x, avg(y) AS mean_y
      FROM ({KINEMATICS_SQL}) k0 GROUP BY ALL) k
LEFT JOIN ({OBJECT_PLAYERS_SQL}) o ON k.game_id = o.game_id AND k.trackable_object = o.trackable_object
"""

POSITION_HEATMAP_SQL = f"""
SELECT game_id, trackable_object, CAST(floor(x / 5.0) AS BIGINT) AS cell_x,
       CAST(floor(y / 5.0) AS BIGINT) AS cell_y, count(*) AS samples, sum(dt) AS seconds
FROM ({KINEMATICS_SQL}) k GROUP BY ALL
"""

# Per (game, object): team and side when the team is one of the game's two.
_OBJECT_TEAMS_SQL = f"""
SELECT o.game_id, o.trackable_object, o.team_id,
       CASE WHEN o.team_id = g.home_team_id THEN 'home' ELSE 'away' END AS side
FROM ({OBJECT_PLAYERS_SQL}) o JOIN ({GAME_SUMMARY_SQL}) g ON o.game_id = g.game_id
WHERE o.team_id = g.home_team_id OR o.team_id = g.away_team_id
"""

# Kinematics of players of the two teams with their attack direction, NULL if unknown.
ZONE_DIRECTIONS_SQL = f"""
WITH j AS (
  SELECT k.*, o.player_id, t.team_id, t.side, g.pitch_length,
         CASE WHEN k.period = 1 THEN g.home_team_side_1st_half
              WHEN k.period = 2 THEN g.home_team_side_2nd_half END AS home_side
  FROM ({KINEMATICS_SQL}) k
  JOIN ({_OBJECT_TEAMS_SQL}) t ON k.game_id = t.game_id AND k.trackable_object = t.trackable_object
  JOIN ({OBJECT_PLAYERS_SQL}) o ON k.game_id = o.game_id AND k.trackable_object = o.trackable_object
  JOIN ({GAME_SUMMARY_SQL}) g ON k.game_id = g.game_id
)
SELECT *, CASE WHEN home_side = 'left_to_right' THEN 1.0 WHEN home_side = 'right_to_left' THEN -1.0 END
          * CASE WHEN side = 'home' THEN 1.0 ELSE -1.0 END AS dir
FROM j
"""

ZONE_TIME_SQL = f"""
WITH o AS (
  SELECT *, x * dir AS xo FROM ({ZONE_DIRECTIONS_SQL}) d WHERE dir IS NOT NULL AND pitch_length IS NOT NULL
)
SELECT game_id, trackable_object,
       CASE WHEN xo < -(pitch_length / 6.0) THEN 'defensive' WHEN xo >= pitch_length / 6.0 THEN 'attacking'
            ELSE 'middle' END AS zone,
       any_value(team_id) AS team_id, sum(dt) AS seconds, sum(distance) AS distance
FROM o GROUP BY ALL
"""

CONTEXT_LOAD_SQL = f"""
WITH m AS (
  SELECT l.*, o.role_acronym,
         max(CASE WHEN l.period = 2 THEN l.minute END) OVER (PARTITION BY l.game_id) AS last_minute
  FROM ({MINUTE_LOAD_SQL}) l
  LEFT JOIN ({OBJECT_PLAYERS_SQL}) o ON l.game_id = o.game_id AND l.trackable_object = o.trackable_object
), s AS (
  SELECT *, CASE WHEN period = 2 AND minute > last_minute - 5 THEN 'last5' ELSE 'rest' END AS segment FROM m
)
SELECT game_id, role_acronym, segment, count(DISTINCT trackable_object) AS players,
       count(*) AS player_minutes, sum(distance) AS distance,
       CASE WHEN sum(seconds) <> 0 THEN 3.6 * sum(distance) / sum(seconds) END AS mean_speed
FROM s GROUP BY ALL
"""

SEASON_PLAYER_LOAD_SQL = f"""
WITH c AS (
  SELECT game_id, player_id, competition_id, season_id FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id
                                 ORDER BY competition_id NULLS LAST, season_id NULLS LAST) AS rn
    FROM ({GAME_PLAYERS_SUMMARY_SQL}) p WHERE player_id IS NOT NULL) t WHERE rn = 1
)
SELECT d.player_id, c.competition_id, c.season_id, count(DISTINCT d.game_id) AS games,
       sum(d.distance) AS distance, sum(d.tracked_seconds) AS tracked_seconds,
       CASE WHEN sum(d.tracked_seconds) <> 0 THEN sum(d.distance) / sum(d.tracked_seconds) * 5400.0 END
         AS distance_per_90
FROM ({DISTANCE_PER_PLAYER_SQL}) d LEFT JOIN c ON d.game_id = c.game_id AND d.player_id = c.player_id
WHERE d.player_id IS NOT NULL GROUP BY ALL
"""

WORKLOAD_RATIO_SQL = f"""
WITH g AS (
  SELECT d.player_id, d.game_id, CAST(s.date_time AS DATE) AS day, sum(d.distance) AS distance
  FROM ({DISTANCE_PER_PLAYER_SQL}) d JOIN ({GAME_SUMMARY_SQL}) s ON d.game_id = s.game_id
  WHERE d.player_id IS NOT NULL AND s.date_time IS NOT NULL GROUP BY ALL
)
SELECT a.player_id, a.game_id, a.day,
       sum(b.distance) FILTER (WHERE b.day >= a.day - 6) AS acute_distance,
       sum(b.distance) / 4.0 AS chronic_distance,
       CASE WHEN sum(b.distance) <> 0
            THEN sum(b.distance) FILTER (WHERE b.day >= a.day - 6) / (sum(b.distance) / 4.0) END AS ratio,
       count(*) AS games_28
FROM g a JOIN g b ON a.player_id = b.player_id AND b.day BETWEEN a.day - 27 AND a.day
GROUP BY a.player_id, a.game_id, a.day
"""

KINEMATICS_WHOLE_SECONDS_SQL = f"""
WITH c AS (
  SELECT *, COALESCE(trackable_object, 0) AS seq_obj, clock_us AS clock0, track_id AS track0, x AS x0,
         y AS y0, floor(clock_us / 1e6) AS secs
  FROM ({CLEAN_TRACKING_SQL}) c0
), a AS (
  SELECT *, COALESCE(x - lag(x) OVER w, 0.0) AS dx,
         COALESCE(CAST(secs - lag(secs) OVER w AS DOUBLE), 0.0) AS dt,
         COALESCE(y, 0.0) - lag(COALESCE(y, 0.0)) OVER w AS dy0
  FROM c WINDOW w AS (PARTITION BY game_id, seq_obj ORDER BY clock0 NULLS FIRST, frame, track0 NULLS FIRST, x0 NULLS FIRST, y0 NULLS FIRST)
), b AS (
  SELECT *, sqrt(dx * dx + COALESCE(dy0, 0.0) * COALESCE(dy0, 0.0)) AS distance FROM a
), sp AS (
  SELECT *, CASE WHEN dt <> 0 THEN 3.6 * distance / dt END AS speed FROM b
)
SELECT game_id, COALESCE(period, 0) AS period, COALESCE(frame, 0) AS frame, COALESCE(clock_us, 0) AS clock_us,
       COALESCE(trackable_object, 0) AS trackable_object, COALESCE(track_id, 0) AS track_id,
       COALESCE(possession_trackable_object, 0) AS possession_trackable_object,
       COALESCE(x, 0.0) AS x, COALESCE(y, 0.0) AS y, COALESCE(z, 0.0) AS z, distance, speed,
       CASE WHEN dt <> 0 THEN (speed - lag(speed) OVER w) / dt END AS acceleration
FROM sp WINDOW w AS (PARTITION BY game_id, seq_obj ORDER BY clock0 NULLS FIRST, frame, track0 NULLS FIRST, x0 NULLS FIRST, y0 NULLS FIRST)
"""

PHASE_DISTANCE_SQL = f"""
SELECT k.game_id, k.trackable_object,
       CASE WHEN f.grp = t.side THEN 'in'
            WHEN f.grp = CASE WHEN t.side = 'home' THEN 'away' ELSE 'home' END THEN 'out'
            ELSE 'none' END AS phase,
       any_value(t.team_id) AS team_id, sum(k.distance) AS distance, sum(k.dt) AS seconds
FROM ({KINEMATICS_SQL}) k
JOIN ({_OBJECT_TEAMS_SQL}) t ON k.game_id = t.game_id AND k.trackable_object = t.trackable_object
JOIN (SELECT game_id, frame, struct_extract(possession, 'group') AS grp FROM ({KEPT_LINES_SQL}) kl) f
  ON k.game_id = f.game_id AND k.frame = f.frame
GROUP BY ALL
"""

INTENSITY_SPREAD_CORR_SQL = f"""
WITH m AS (
  SELECT *, max(distance) OVER p AS md, max(mean_speed) OVER p AS ms, max(mean_abs_acceleration) OVER p AS ma
  FROM ({MINUTE_LOAD_SQL}) ml WINDOW p AS (PARTITION BY game_id, trackable_object)
), s AS (
  SELECT game_id, period, trackable_object, minute,
         round((COALESCE(CASE WHEN md <> 0 THEN distance / md END, 0.0)
              + COALESCE(CASE WHEN ms <> 0 THEN mean_speed / ms END, 0.0)
              + COALESCE(CASE WHEN ma <> 0 THEN mean_abs_acceleration / ma END, 0.0)) / 3.0, 6) AS score
  FROM m
), pts AS (
  SELECT s.game_id, s.score, p.mean_player_distance AS d
  FROM s JOIN ({PLAYER_SPREAD_SQL}) p ON s.game_id = p.game_id AND s.period = p.period
   AND s.trackable_object = p.trackable_object AND s.minute = p.minute
  WHERE p.mean_player_distance IS NOT NULL
), st AS (
  SELECT game_id, count(*) AS n, covar_samp(score, d) AS c, stddev_samp(score) AS sa, stddev_samp(d) AS sb
  FROM pts GROUP BY ALL
)
SELECT g.game_id, COALESCE(st.n, 0) AS n,
       CASE WHEN st.n >= 2 AND st.sa <> 0 AND st.sb <> 0 THEN st.c / (st.sa * st.sb) END AS correlation
FROM (SELECT DISTINCT game_id FROM ({MINUTE_LOAD_SQL}) ml2) g LEFT JOIN st ON g.game_id = st.game_id
"""
