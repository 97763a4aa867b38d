"""Distances between players: pairs, matrices, team spread and shape.

A frame holds a bounded number of objects (two squads and a ball), so every
pairwise computation runs inside one deduplicated frame row: no self-join
pairs samples and nothing is shuffled for it. Linear per-frame work (shape)
uses Spark's higher-order functions; the quadratic kernels (pairs, matrix
rows, spread, nearest opponent) run vectorised on Arrow batches of frames
(:mod:`pitchlab.operators.frame_kernels`), and Spark aggregates their output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.operators import frame_kernels
from pitchlab.operators.ball import _dist, with_ball
from pitchlab.operators.sizing import small_side
from pitchlab.operators.ball import BALL_POSITIONS_SQL
from pitchlab.operators.events import ALIGN_EVENTS_SQL, LATEST_EVENTS_SQL
from pitchlab.operators.games import LATEST_DOCUMENTS_SQL, OBJECT_PLAYERS_SQL
from pitchlab.operators.tracking import CLEAN_TRACKING_SQL, KEPT_LINES_SQL, with_players
from pitchlab.models.features import attack_direction


def game_rosters(object_teams: DataFrame) -> DataFrame:
    """One row per game: a map from tracked object to (team_id, side).

    Built from :func:`pitchlab.operators.games.object_teams`; a game's map has
    one entry per listed object, so its size is bounded by a squad list.
    """
    return object_teams.groupBy("game_id").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("trackable_object"),
                    F.struct(F.col("team_id"), F.col("side")),
                )
            )
        ).alias("roster")
    )


def with_teams(frames: DataFrame, rosters: DataFrame, home_away: DataFrame) -> DataFrame:
    """Frames with ``players`` carrying each player's team and side.

    ``home_away`` has ``game_id, home_team_id, away_team_id``. Players not on
    either team get NULL team and side. Both lookups have one row per game and
    are broadcast after a size check.
    """
    f = with_players(frames)
    f = f.join(small_side(rosters), "game_id", "left").join(small_side(home_away), "game_id", "left")
    players = F.transform(
        "players",
        lambda p: F.struct(
            p["trackable_object"].alias("trackable_object"),
            p["x"].alias("x"),
            p["y"].alias("y"),
            F.try_element_at(F.col("roster"), p["trackable_object"])["team_id"].alias("team_id"),
            F.try_element_at(F.col("roster"), p["trackable_object"])["side"].alias("side"),
        ),
    )
    return f.withColumn("players", players)


def kernel_players(side: Column | None = None) -> Column:
    """The frame's players as (object, x, y, side code) for the frame kernels;
    side code 1 is home, 2 away, 0 neither."""
    def code(p):
        if side is None:
            return F.lit(0)
        return F.when(p["side"] == "home", 1).when(p["side"] == "away", 2).otherwise(0)

    return F.transform(
        "players",
        lambda p: F.struct(
            p["trackable_object"].alias("trackable_object"),
            p["x"].alias("x"),
            p["y"].alias("y"),
            code(p).cast("int").alias("side"),
        ),
    )


def pair_distances(frames: DataFrame) -> DataFrame:
    """Distance between every unordered pair of player samples in a frame.

    ``object_a`` is the smaller object; the ball is excluded.
    """
    keys = ["game_id", "frame", "period", "clock_us"]
    f = with_players(frames).select(*keys, kernel_players().alias("players"))
    return f.mapInArrow(
        lambda it: frame_kernels.pair_rows(it, keys),
        "game_id bigint, frame bigint, period bigint, clock_us bigint, "
        "object_a bigint, object_b bigint, distance double",
    )


def distance_matrix(frames: DataFrame) -> DataFrame:
    """Each player's row of the frame's symmetric distance matrix.

    ``objects`` lists the frame's player objects ascending (repeats kept) and
    ``distances`` the distance to each, so the diagonal is 0. An object listed
    twice in a frame uses its first occurrence for its own row. A row costs
    ``n`` distances, so the matrix is built by the vectorised frame kernel.
    """
    keys = ["game_id", "frame"]
    f = with_players(frames).select(*keys, kernel_players().alias("players"))
    return f.mapInArrow(
        lambda it: frame_kernels.matrix_rows(it, keys),
        "game_id bigint, frame bigint, trackable_object bigint, "
        "objects array<bigint>, distances array<double>",
    )


def _team_members(side: str) -> Column:
    return F.filter("players", lambda p: p["side"] == F.lit(side))


def team_spread(team_frames: DataFrame) -> DataFrame:
    """Per team and frame: tracked players and their mean pairwise distance.

    ``team_frames`` come from :func:`with_teams`. The mean is NULL with fewer
    than two distinct objects.
    """
    keys = ["game_id", "frame", "period", "clock_us", "home_team_id", "away_team_id"]
    f = team_frames.select(*keys, kernel_players(F.lit(True)).alias("players"))
    rows = f.mapInArrow(
        lambda it: frame_kernels.team_pair_means(it, keys),
        "game_id bigint, frame bigint, period bigint, clock_us bigint, home_team_id bigint, "
        "away_team_id bigint, side int, players bigint, mean_distance double",
    )
    team = F.when(F.col("side") == 1, F.col("home_team_id")).otherwise(F.col("away_team_id"))
    return rows.select(
        "game_id", team.alias("team_id"), "frame", "period", "clock_us", "players", "mean_distance"
    )


def team_shape(team_frames: DataFrame) -> DataFrame:
    """Per team and frame: centroid, length (x extent) and width (y extent)."""
    def per_side(side: str, team_col: str) -> Column:
        members = _team_members(side)
        xs = F.transform(members, lambda p: p["x"])
        ys = F.transform(members, lambda p: p["y"])
        n = F.size(members)
        return F.struct(
            F.col(team_col).alias("team_id"),
            n.cast("bigint").alias("players"),
            F.try_divide(F.aggregate(xs, F.lit(0.0), lambda a, v: a + v), n).alias("centroid_x"),
            F.try_divide(F.aggregate(ys, F.lit(0.0), lambda a, v: a + v), n).alias("centroid_y"),
            (F.array_max(xs) - F.array_min(xs)).alias("length"),
            (F.array_max(ys) - F.array_min(ys)).alias("width"),
        )

    rows = F.filter(
        F.array(per_side("home", "home_team_id"), per_side("away", "away_team_id")),
        lambda r: r["players"] > 0,
    )
    return team_frames.select("game_id", "frame", "period", "clock_us", F.inline(rows)).select(
        "game_id", "team_id", "frame", "period", "clock_us", "players",
        "centroid_x", "centroid_y", "length", "width",
    )


def line_height(
    team_frames: DataFrame, object_players: DataFrame, summary: DataFrame, depth: int = 4
) -> DataFrame:
    """Per team and frame: the height of the defensive line, the mean x of
    the ``depth`` deepest outfield players in the team's attacking frame.

    x is turned so that the team attacks towards +x (from the home side of
    each half), so the line sits below 0 in the team's own half. Goalkeepers
    (role ``GK`` in the game's sheet) are left out; an object sampled twice in
    a frame counts once, at its deepest position. ``line_height`` is NULL
    with fewer than ``depth`` outfield players. Frames whose attack direction
    is unknown (extra periods, missing sides) give no row. The keeper lists
    and sides are one row per game and are broadcast after a size check.
    """
    keepers = (
        object_players.where(F.col("role_acronym") == F.lit("GK"))
        .groupBy("game_id")
        .agg(F.collect_set("trackable_object").alias("_keepers"))
    )
    sides = summary.select("game_id", "home_team_side_1st_half", "home_team_side_2nd_half")
    f = team_frames.join(small_side(keepers), "game_id", "left").join(small_side(sides), "game_id", "left")

    def direction(side: str) -> Column:
        return attack_direction(
            F.col("period"), F.lit(side), F.col("home_team_side_1st_half"), F.col("home_team_side_2nd_half")
        )

    def oriented(side: str) -> Column:
        """The side's outfield samples as (object, oriented x), sorted, so
        each object's first entry is its deepest."""
        members = F.filter(
            "players",
            lambda p: (p["side"] == F.lit(side))
            & ~F.coalesce(F.array_contains(F.col("_keepers"), p["trackable_object"]), F.lit(False)),
        )
        return F.array_sort(
            F.transform(
                members,
                lambda p: F.struct(p["trackable_object"].alias("o"), (p["x"] * direction(side)).alias("xo")),
            )
        )

    f = f.withColumns({"_home": oriented("home"), "_away": oriented("away")})

    def per_side(side: str, team_col: str) -> Column:
        entries = F.col(f"_{side}")
        deepest = F.array_sort(
            F.transform(
                F.filter(entries, lambda e, i: F.coalesce(F.get(entries, i - 1)["o"] != e["o"], F.lit(True))),
                lambda e: e["xo"],
            )
        )
        n = F.size(deepest)
        line = F.when(
            n >= F.lit(depth),
            F.aggregate(F.slice(deepest, 1, depth), F.lit(0.0), lambda acc, v: acc + v) / F.lit(float(depth)),
        )
        return F.struct(
            F.col(team_col).alias("team_id"),
            n.cast("bigint").alias("outfield_players"),
            line.alias("line_height"),
            direction(side).alias("_direction"),
        )

    rows = F.filter(
        F.array(per_side("home", "home_team_id"), per_side("away", "away_team_id")),
        lambda r: (r["outfield_players"] > 0) & r["_direction"].isNotNull(),
    )
    return f.select("game_id", "frame", "period", "clock_us", F.inline(rows)).select(
        "game_id", "team_id", "frame", "period", "clock_us", "outfield_players", "line_height"
    )


def _with_pressers(team_frames: DataFrame, radius: float) -> DataFrame:
    """Frames with the ball carrier's side (``_side``, NULL when no tracked
    player of the two teams holds the ball) and the number of different
    opponents at most ``radius`` metres from the carrier (``_pressers``)."""
    carrier = F.filter("players", lambda p: p["trackable_object"] == F.col("possession_trackable_object"))
    f = team_frames.withColumn("_carrier", carrier)
    side = F.get(F.col("_carrier"), 0)["side"]
    f = f.withColumn("_side", F.when(side.isin("home", "away"), side))
    near = F.filter(
        "players",
        lambda p: (p["side"] != F.col("_side"))
        & F.exists(
            "_carrier", lambda c: F.round(_dist(p["x"], p["y"], c["x"], c["y"]), 6) <= F.lit(float(radius))
        ),
    )
    return f.withColumn("_pressers", F.size(F.array_distinct(F.transform(near, lambda p: p["trackable_object"]))))


def pressing(team_frames: DataFrame, radius: float = 5.0, min_players: int = 2) -> DataFrame:
    """Pressure on the ball carrier, per game, period and pressing team.

    A frame counts for a team when the other team's player holds the ball
    (the frame's possession object is a tracked player with a side). It is a
    pressing frame when at least ``min_players`` distinct players of the team
    are within ``radius`` metres of the carrier (of any of its samples).
    Columns: opponent_ball_frames, pressing_frames, pressing_share and
    mean_pressers. Work is per frame and the grouping is pre-aggregated in
    each task before its small shuffle.
    """
    f = _with_pressers(team_frames, radius).where(F.col("_side").isNotNull())
    team = F.when(F.col("_side") == "home", F.col("away_team_id")).otherwise(F.col("home_team_id"))
    agg = f.groupBy("game_id", "period", team.alias("team_id")).agg(
        F.count(F.lit(1)).alias("opponent_ball_frames"),
        F.sum(F.when(F.col("_pressers") >= F.lit(min_players), 1).otherwise(0)).cast("bigint").alias("pressing_frames"),
        F.avg("_pressers").alias("mean_pressers"),
    )
    return agg.select(
        "game_id", "period", "team_id", "opponent_ball_frames", "pressing_frames",
        (F.col("pressing_frames") / F.col("opponent_ball_frames")).alias("pressing_share"),
        "mean_pressers",
    )


def pressing_episodes(
    team_frames: DataFrame, radius: float = 5.0, min_pressers: int = 2, regain_seconds: float = 5.0
) -> DataFrame:
    """Spells in which a team presses the ball carrier, and whether it wins
    the ball right after.

    An episode is a maximal run of frames in which at least ``min_pressers``
    players of the same team are within ``radius`` metres of the other team's
    carrier; gaps in frame numbers do not end it. ``regained`` is true when a
    player of the team holds the ball in a later frame of the period, no
    more than ``regain_seconds`` after the episode. Only a few numbers per
    frame enter the windows over a period, never the positions.
    """
    f = _with_pressers(
        team_frames.where(F.col("period").isNotNull() & F.col("clock_us").isNotNull()), radius
    )
    holder = F.try_element_at(F.col("roster"), F.col("possession_trackable_object"))["side"]
    pressing_side = F.when(
        F.col("_pressers") >= F.lit(min_pressers), F.when(F.col("_side") == "home", "away").otherwise("home")
    )
    f = f.select(
        "game_id", "period", "frame", "clock_us", "home_team_id", "away_team_id",
        F.when(F.col("_side").isNotNull(), pressing_side).alias("_presses"),
        holder.alias("_holder"),
    )
    forward = Window.partitionBy("game_id", "period").orderBy("frame")
    later = Window.partitionBy("game_id", "period").orderBy(F.desc("frame")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def next_held(side: str) -> Column:
        """The earliest clock of the later frames that the side's players hold."""
        return F.min(F.when(F.col("_holder") == side, F.col("clock_us"))).over(later)

    f = f.withColumns({"_next_home": next_held("home"), "_next_away": next_held("away")})
    starts = ~F.col("_presses").eqNullSafe(F.lag("_presses").over(forward))
    f = f.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(forward))
    home = F.col("_presses") == "home"
    runs = f.where(F.col("_presses").isNotNull()).groupBy("game_id", "period", "_run").agg(
        F.first(F.when(home, F.col("home_team_id")).otherwise(F.col("away_team_id"))).alias("team_id"),
        F.min("frame").alias("start_frame"),
        F.max("frame").alias("end_frame"),
        F.count(F.lit(1)).alias("frames"),
        F.min_by("clock_us", "frame").alias("start_us"),
        F.max_by("clock_us", "frame").alias("end_us"),
        F.max_by(F.when(home, F.col("_next_home")).otherwise(F.col("_next_away")), "frame").alias("_next"),
    )
    reach = F.lit(int(regain_seconds * 1_000_000))
    return runs.select(
        "game_id", "period", "start_frame", "team_id", "end_frame", "frames", "start_us", "end_us",
        ((F.col("end_us") - F.col("start_us")) / F.lit(1e6)).alias("seconds"),
        F.coalesce(F.col("_next") <= F.col("end_us") + reach, F.lit(False)).alias("regained"),
    )


def space_control(team_frames: DataFrame, summary: DataFrame) -> DataFrame:
    """Share of the pitch that each team controls in every frame: the area
    closer to one of its players than to any opponent.

    The areas are exact, not sampled on a grid
    (:func:`pitchlab.operators.frame_kernels.controlled_shares`). Frames
    without a player of each team, and games without a pitch size, give no row.
    """
    keys = ["game_id", "frame", "period", "clock_us"]
    pitch = summary.where((F.col("pitch_length") > 0) & (F.col("pitch_width") > 0)).select(
        "game_id",
        F.col("pitch_length").cast("double").alias("pitch_length"),
        F.col("pitch_width").cast("double").alias("pitch_width"),
    )
    f = team_frames.join(small_side(pitch), "game_id").select(
        *keys, "pitch_length", "pitch_width", kernel_players(F.lit(True)).alias("players")
    )
    return f.mapInArrow(
        lambda it: frame_kernels.controlled_shares(it, keys),
        "game_id bigint, frame bigint, period bigint, clock_us bigint, home_share double, away_share double",
    )


def nearest_opponent(team_frames: DataFrame) -> DataFrame:
    """For each player sample with a team: the nearest opponent in the frame and
    the distance to them (smaller object on ties); NULL when none is tracked."""
    keys = ["game_id", "frame", "home_team_id", "away_team_id"]
    f = team_frames.select(*keys, kernel_players(F.lit(True)).alias("players"))
    rows = f.mapInArrow(
        lambda it: frame_kernels.nearest_opponents(it, keys),
        "game_id bigint, frame bigint, home_team_id bigint, away_team_id bigint, "
        "trackable_object bigint, side int, opponent_object bigint, distance double",
    )
    team = F.when(F.col("side") == 1, F.col("home_team_id")).otherwise(F.col("away_team_id"))
    return rows.select(
        "game_id", "frame", "trackable_object", team.alias("team_id"), "opponent_object", "distance"
    )


def player_spread(frames: DataFrame) -> DataFrame:
    """Per player and match minute: mean distance to the ball and to the other
    players, over samples with a period and a clock.

    Each sample contributes the sum and count of its distances to samples of
    other objects in its frame, so every pair involving the player counts
    once; the minute aggregate then divides the totals.
    """
    keys = ["game_id", "period", "minute"]
    f = with_players(with_ball(frames)).where(
        F.col("period").isNotNull() & F.col("clock_us").isNotNull()
    ).select(
        "game_id",
        "period",
        (F.col("clock_us") / F.lit(60_000_000)).cast("bigint").alias("minute"),
        F.col("ball.x").alias("ball_x"),
        F.col("ball.y").alias("ball_y"),
        kernel_players().alias("players"),
    )
    per_sample = f.mapInArrow(
        lambda it: frame_kernels.player_pair_sums(it, keys),
        "game_id bigint, period bigint, minute bigint, trackable_object bigint, "
        "ball_distance double, pair_sum double, pairs bigint",
    )
    return per_sample.groupBy("game_id", "period", "trackable_object", "minute").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("ball_distance").alias("mean_ball_distance"),
        (F.sum("pair_sum") / F.nullif(F.sum("pairs"), F.lit(0))).alias("mean_player_distance"),
    )


def pivot_positions(frames: DataFrame, track_ids: list[int]) -> DataFrame:
    """Wide positions: one ``x_<id>`` and ``y_<id>`` column per requested
    track id, indexed by game, clock, object and frame; gaps become 0.

    The requested ids bound the number of columns; each (index, id) cell is
    expected once, and a repeated cell keeps its largest value. An object that its
    frame holds once, as nearly all do, is a wide row already. Only samples of objects
    that come several times in a frame (such as unidentified ones) are merged.
    """
    index, objects = ["game_id", "clock_us", "trackable_object", "frame"], F.col("samples.trackable_object")
    samples = F.transform(
        "samples",
        lambda s: F.struct(
            s["trackable_object"].alias("trackable_object"),
            s["track_id"].alias("track_id"),
            s["x"].alias("x"),
            s["y"].alias("y"),
            (F.size(F.filter(objects, lambda o: o.eqNullSafe(s["trackable_object"]))) == 1).alias("alone"),
        ),
    )
    rows = frames.select("game_id", "clock_us", "frame", F.inline(samples))
    cells = {f"{axis}_{one}": F.when(F.col("track_id") == one, F.col(axis)) for one in track_ids for axis in ("x", "y")}
    single = rows.where("alone").select(*index, *[F.coalesce(cell, F.lit(0.0)).alias(name) for name, cell in cells.items()])
    if not cells:
        return single.union(rows.where("NOT alone").select(*index).distinct())
    merged = rows.where("NOT alone").groupBy(*index).agg(*[F.coalesce(F.max(cell), F.lit(0.0)).alias(name) for name, cell in cells.items()])
    return single.union(merged)


# Expected-result SQL (DuckDB dialect): every unordered pair of player samples per frame.
PAIR_DISTANCES_SQL = f"""
WITH p AS (
  SELECT * FROM ({CLEAN_TRACKING_SQL}) c
  WHERE NOT is_ball AND trackable_object IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
)
SELECT a.game_id, a.frame, a.period, a.clock_us, a.trackable_object AS object_a,
       b.trackable_object AS object_b, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM p a JOIN p b ON a.game_id = b.game_id AND a.frame = b.frame AND b.trackable_object > a.trackable_object
"""


# Per (game, object): its team and side, when the team is one of the game's two.
OBJECT_SIDES_SQL = f"""
SELECT o.game_id, o.trackable_object, o.team_id,
       CASE WHEN o.team_id = g.home_team_id THEN 'home' WHEN o.team_id = g.away_team_id THEN 'away' END AS side
FROM ({OBJECT_PLAYERS_SQL}) o
JOIN (SELECT game_id, home_team.id AS home_team_id, away_team.id AS away_team_id
      FROM ({LATEST_DOCUMENTS_SQL}) d) g ON o.game_id = g.game_id
WHERE o.team_id = g.home_team_id OR o.team_id = g.away_team_id
"""

PLAYER_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_TRACKING_SQL}) c
WHERE NOT is_ball AND trackable_object IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
"""

TEAM_SPREAD_SQL = f"""
WITH p AS (
  SELECT r.*, s.team_id FROM ({PLAYER_ROWS_SQL}) r
  JOIN ({OBJECT_SIDES_SQL}) s ON r.game_id = s.game_id AND r.trackable_object = s.trackable_object
), n AS (
  SELECT game_id, team_id, frame, any_value(period) AS period, any_value(clock_us) AS clock_us,
         count(*) AS players
  FROM p GROUP BY game_id, team_id, frame
), d AS (
  SELECT a.game_id, a.team_id, a.frame,
         avg(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS mean_distance
  FROM p a JOIN p b ON a.game_id = b.game_id AND a.frame = b.frame AND a.team_id = b.team_id
   AND b.trackable_object > a.trackable_object
  GROUP BY a.game_id, a.team_id, a.frame
)
SELECT n.game_id, n.team_id, n.frame, n.period, n.clock_us, n.players, d.mean_distance
FROM n LEFT JOIN d ON n.game_id = d.game_id AND n.team_id = d.team_id AND n.frame = d.frame
"""

# Expected-result SQL (DuckDB dialect) of line_height with four players.
LINE_HEIGHT_SQL = f"""
WITH p AS (
  SELECT r.game_id, r.frame, r.period, r.clock_us, r.trackable_object, r.x, s.team_id, s.side
  FROM ({PLAYER_ROWS_SQL}) r
  JOIN ({OBJECT_SIDES_SQL}) s ON r.game_id = s.game_id AND r.trackable_object = s.trackable_object
), g AS (
  SELECT game_id, home_team_side[1] AS h1, home_team_side[2] AS h2 FROM ({LATEST_DOCUMENTS_SQL}) d
), o AS (
  SELECT p.*, p.x * CASE WHEN p.side = 'home' THEN hd WHEN p.side = 'away' THEN -hd END AS xo
  FROM (SELECT p.*, CASE CASE WHEN p.period = 1 THEN g.h1 WHEN p.period = 2 THEN g.h2 END
                      WHEN 'left_to_right' THEN 1.0 WHEN 'right_to_left' THEN -1.0 END AS hd
        FROM p LEFT JOIN g ON p.game_id = g.game_id) p
  WHERE NOT EXISTS (SELECT 1 FROM ({OBJECT_PLAYERS_SQL}) k
                    WHERE k.role_acronym = 'GK' AND k.game_id = p.game_id
                      AND k.trackable_object = p.trackable_object)
), e AS (
  SELECT game_id, frame, period, clock_us, team_id, trackable_object, min(xo) AS xo
  FROM o WHERE hd IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, frame, team_id ORDER BY xo) AS rk,
         count(*) OVER (PARTITION BY game_id, frame, team_id) AS n
  FROM e
)
SELECT game_id, team_id, frame, period, clock_us, any_value(n) AS outfield_players,
       CASE WHEN any_value(n) >= 4 THEN sum(xo) FILTER (WHERE rk <= 4) / 4.0 END AS line_height
FROM r GROUP BY game_id, team_id, frame, period, clock_us
"""

# Expected-result SQL (DuckDB dialect) of pressing with a 5 m radius and two players.
PRESSING_SQL = f"""
WITH p AS (
  SELECT r.game_id, r.frame, r.period, r.trackable_object, r.x, r.y, r.possession_trackable_object, s.side
  FROM ({PLAYER_ROWS_SQL}) r
  JOIN ({OBJECT_SIDES_SQL}) s ON r.game_id = s.game_id AND r.trackable_object = s.trackable_object
), f AS (
  SELECT DISTINCT game_id, frame, period, side AS carrier_side
  FROM p WHERE trackable_object = possession_trackable_object
), n AS (
  SELECT c.game_id, c.frame, count(DISTINCT o.trackable_object) AS pressers
  FROM p c JOIN p o ON c.game_id = o.game_id AND c.frame = o.frame AND o.side <> c.side
   AND round(sqrt((o.x - c.x) * (o.x - c.x) + (o.y - c.y) * (o.y - c.y)), 6) <= 5.0
  WHERE c.trackable_object = c.possession_trackable_object
  GROUP BY c.game_id, c.frame
), g AS (
  SELECT game_id, home_team.id AS home_team_id, away_team.id AS away_team_id FROM ({LATEST_DOCUMENTS_SQL}) d
)
SELECT f.game_id, f.period,
       CASE WHEN f.carrier_side = 'home' THEN g.away_team_id ELSE g.home_team_id END AS team_id,
       count(*) AS opponent_ball_frames,
       count(*) FILTER (WHERE coalesce(n.pressers, 0) >= 2) AS pressing_frames,
       count(*) FILTER (WHERE coalesce(n.pressers, 0) >= 2) / count(*) AS pressing_share,
       avg(coalesce(n.pressers, 0)) AS mean_pressers
FROM f JOIN g ON f.game_id = g.game_id
LEFT JOIN n ON f.game_id = n.game_id AND f.frame = n.frame
GROUP BY 1, 2, 3
"""

PRESSING_EPISODES_SQL = f"""
WITH p AS (
  SELECT r.*, s.side FROM ({PLAYER_ROWS_SQL}) r
  JOIN ({OBJECT_SIDES_SQL}) s ON r.game_id = s.game_id AND r.trackable_object = s.trackable_object
), n AS (
  SELECT c.game_id, c.frame, any_value(o.side) AS presses
  FROM p c JOIN p o ON c.game_id = o.game_id AND c.frame = o.frame AND o.side <> c.side
   AND round(sqrt((o.x - c.x) * (o.x - c.x) + (o.y - c.y) * (o.y - c.y)), 6) <= 5.0
  WHERE c.trackable_object = c.possession_trackable_object
  GROUP BY c.game_id, c.frame HAVING count(DISTINCT o.trackable_object) >= 2
), f AS (
  SELECT k.game_id, k.period, k.frame, k.clock_us, n.presses, h.side AS holder
  FROM ({KEPT_LINES_SQL}) k
  LEFT JOIN n ON k.game_id = n.game_id AND k.frame = n.frame
  LEFT JOIN ({OBJECT_SIDES_SQL}) h
    ON k.game_id = h.game_id AND struct_extract(k.possession, 'trackable_object') = h.trackable_object
  WHERE k.period IS NOT NULL AND k.clock_us IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, period ORDER BY frame)
          - row_number() OVER (PARTITION BY game_id, period, presses ORDER BY frame) AS run
  FROM f
), e AS (
  SELECT game_id, period, presses, min(frame) AS start_frame, max(frame) AS end_frame, count(*) AS frames,
         arg_min(clock_us, frame) AS start_us, arg_max(clock_us, frame) AS end_us
  FROM r WHERE presses IS NOT NULL GROUP BY game_id, period, presses, run
)
SELECT e.game_id, e.period, e.start_frame,
       CASE WHEN e.presses = 'home' THEN g.home_team_id ELSE g.away_team_id END AS team_id,
       e.end_frame, e.frames, e.start_us, e.end_us, (e.end_us - e.start_us) / 1e6 AS seconds,
       EXISTS (SELECT 1 FROM f WHERE f.game_id = e.game_id AND f.period = e.period AND f.holder = e.presses
               AND f.frame > e.end_frame AND f.clock_us <= e.end_us + 5000000) AS regained
FROM e JOIN (SELECT game_id, home_team.id AS home_team_id, away_team.id AS away_team_id
             FROM ({LATEST_DOCUMENTS_SQL}) d) g ON e.game_id = g.game_id
"""

NEAREST_OPPONENT_SQL = f"""
WITH p AS (
  SELECT r.*, s.team_id, s.side FROM ({PLAYER_ROWS_SQL}) r
  JOIN ({OBJECT_SIDES_SQL}) s ON r.game_id = s.game_id AND r.trackable_object = s.trackable_object
), c AS (
  SELECT a.game_id, a.frame, a.trackable_object, a.team_id, a.x, a.y, a.side,
         b.trackable_object AS opponent_object,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
  FROM p a LEFT JOIN p b ON a.game_id = b.game_id AND a.frame = b.frame AND a.side <> b.side
)
SELECT game_id, frame, trackable_object, team_id,
       arg_min(opponent_object, (distance, opponent_object)) AS opponent_object, min(distance) AS distance
FROM c GROUP BY game_id, frame, trackable_object, team_id, x, y, side
"""

PLAYER_SPREAD_SQL = f"""
WITH p AS (
  SELECT * FROM ({PLAYER_ROWS_SQL}) r WHERE period IS NOT NULL AND clock_us IS NOT NULL
), b AS (
  SELECT game_id, frame, x AS bx, y AS by FROM ({BALL_POSITIONS_SQL}) bp
), s AS (
  SELECT p.game_id, p.period, p.trackable_object, p.clock_us // 60000000 AS minute, p.frame, p.x, p.y,
         sqrt((p.x - b.bx) * (p.x - b.bx) + (p.y - b.by) * (p.y - b.by)) AS ball_distance
  FROM p LEFT JOIN b ON p.game_id = b.game_id AND p.frame = b.frame
), q AS (
  SELECT s.game_id, s.period, s.trackable_object, s.minute,
         sum(sqrt((s.x - o.x) * (s.x - o.x) + (s.y - o.y) * (s.y - o.y))) AS pair_sum, count(o.x) AS pairs
  FROM s LEFT JOIN p o ON s.game_id = o.game_id AND s.frame = o.frame AND o.trackable_object <> s.trackable_object
  GROUP BY ALL
), m AS (
  SELECT game_id, period, trackable_object, minute, count(*) AS samples, avg(ball_distance) AS mean_ball_distance
  FROM s GROUP BY ALL
)
SELECT m.game_id, m.period, m.trackable_object, m.minute, m.samples, m.mean_ball_distance,
       CASE WHEN q.pairs > 0 THEN q.pair_sum / q.pairs END AS mean_player_distance
FROM m JOIN q ON m.game_id = q.game_id AND m.period = q.period AND m.trackable_object = q.trackable_object
 AND m.minute = q.minute
"""

TEAM_SHAPE_SQL = f"""
SELECT r.game_id, s.team_id, r.frame, any_value(r.period) AS period, any_value(r.clock_us) AS clock_us,
       count(*) AS players, avg(r.x) AS centroid_x, avg(r.y) AS centroid_y,
       max(r.x) - min(r.x) AS length, max(r.y) - min(r.y) AS width
FROM ({PLAYER_ROWS_SQL}) r
JOIN ({OBJECT_SIDES_SQL}) s ON r.game_id = s.game_id AND r.trackable_object = s.trackable_object
GROUP BY r.game_id, s.team_id, r.frame
"""

PASS_PRESSURE_SQL = f"""
WITH o AS (
  SELECT game_id, frame, trackable_object, round(min(distance), 6) AS distance
  FROM ({NEAREST_OPPONENT_SQL}) n GROUP BY ALL
), p AS (
  SELECT l.game_id, l.player_id, l.outcome,
         CASE WHEN o.distance <= 5.0 THEN 'pressed' WHEN o.distance IS NOT NULL THEN 'free' ELSE 'unknown' END AS pressure
  FROM ({LATEST_EVENTS_SQL}) l JOIN ({ALIGN_EVENTS_SQL}) a ON l.event_id = a.event_id
  LEFT JOIN o ON a.game_id = o.game_id AND a.frame = o.frame AND a.trackable_object = o.trackable_object
  WHERE l.event_type = 'pass'
)
SELECT game_id, player_id, pressure, count(*) AS passes, count(*) FILTER (WHERE outcome = 'complete') AS completed,
       count(*) FILTER (WHERE outcome = 'complete') / count(*) AS completion
FROM p GROUP BY game_id, player_id, pressure
"""
