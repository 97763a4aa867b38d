"""Tracking lines: flattening, deduplication and enrichment.

A tracking line is one camera frame holding a nested ``data`` array of object
positions. Two shapes are used downstream:

* *frames* (:func:`tracked_frames`): one deduplicated line per game and frame,
  still nested, with each sample flagged as ball or not. Frame-local analytics
  (ball resolution, pair distances, team shape) run on this array with
  higher-order functions, so they need no join and no shuffle of samples.
* *samples* (:func:`clean_tracking`): one row per object per frame, the input
  of every time-series analytic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.clock import clock_parts, format_clock
from pitchlab.lineage import DEFAULT_RUN, Run, stamp_lineage
from pitchlab.operators.games import (
    DEFAULT_BALL_ID,
    GAME_PLAYERS_SUMMARY_SQL,
    GAME_TEAMS_SQL,
    LATEST_DOCUMENTS_SQL,
)
from pitchlab.operators.ordering import number_rows
from pitchlab.operators.sizing import BROADCAST_BYTES, small_side
from pitchlab.schemas import GAME_TRACKING_DDL, column_names
from pitchlab.sources.landing import ACCEPTED_TRACKING_SQL, REJECTED_LINES_SQL

CLEAN_COLUMNS = [
    "game_id",
    "frame",
    "period",
    "clock_us",
    "possession_trackable_object",
    "possession_group",
    "trackable_object",
    "track_id",
    "x",
    "y",
    "z",
    "is_visible",
    "is_ball",
]


def _flat_tracking(lines: DataFrame) -> DataFrame:
    """Clock parts and possession per line, computed once before unnesting."""
    parts = clock_parts("clock_us")
    return lines.select(
        "game_id",
        "period",
        format_clock("clock_us").alias("timestamp"),
        parts["game_hour"].alias("game_hour"),
        parts["game_minutes"].alias("game_minutes"),
        parts["game_seconds"].alias("game_seconds"),
        parts["game_microseconds"].alias("game_microseconds"),
        "frame",
        F.col("possession.trackable_object").alias("possession_trackable_object"),
        F.col("possession.group").alias("possession_group"),
        F.inline("data"),
    )


def game_tracking(accepted: DataFrame, run: Run) -> DataFrame:
    """One row per tracked object per accepted line, all deliveries kept.

    The ball and invisible samples stay; lines with empty or NULL ``data``
    yield nothing; ``image_corners_projection`` is dropped. ``timestamp`` is
    the clock re-rendered from ``clock_us`` in canonical form.
    """
    return stamp_lineage(_flat_tracking(accepted), run).select(*column_names(GAME_TRACKING_DDL))


def _repeated_frames(lines: DataFrame) -> DataFrame:
    """Frames with several lines: ``_last`` has the delivery and line number that count
    and ``copies``, the number of lines that have both. Only key columns are shuffled."""
    at = F.struct("file_modified", "line_no").alias("at")
    frames = lines.select("game_id", "frame", at).repartition("game_id", "frame")
    counted = frames.groupBy("game_id", "frame", "at").agg(F.count(F.lit(1)).alias("copies"))
    last = counted.groupBy(F.col("game_id").alias("_game"), F.col("frame").alias("_frame")).agg(
        F.max(F.struct("at", "copies")).alias("_last"), F.sum("copies").alias("_lines")
    )
    return last.where("_lines > 1").drop("_lines")


def kept_lines(accepted: DataFrame, spread: int | None = None) -> DataFrame:
    """One line per (game, frame): the latest delivery's, then the last line.

    Repeated lines count once, and a later partial delivery replaces only the
    frames it holds. Most frames have one line. So the repeated ones are looked up in
    the key columns and, if they are few, the lines are filtered where they are read.
    Otherwise, or if two lines are equally late, whole lines are shuffled by
    (game, frame), a key that never holds more than a handful of lines.

    For tables that are stored by game, ``spread`` deals each game to at most so many
    tasks in that same shuffle.
    """
    lines, keys = accepted.where(F.col("frame").isNotNull()), ["game_id", "frame"]
    if spread:
        lines = lines.withColumn("_share", F.pmod(F.xxhash64("frame"), F.lit(spread))).repartition("game_id", "_share")
        keys.append("_share")
    else:
        repeated = _repeated_frames(lines)
        size, copies = repeated.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.max("_last.copies")).first()
        if (size or 0) <= BROADCAST_BYTES and (copies or 1) == 1:
            same = F.col("game_id").eqNullSafe(F.col("_game")) & (F.col("frame") == F.col("_frame"))
            last = F.struct("file_modified", "line_no").eqNullSafe(F.col("_last.at"))
            return lines.join(F.broadcast(repeated), same, "left").where(F.col("_last").isNull() | last).select(*lines.columns)
    w = Window.partitionBy(*keys).orderBy(F.desc("file_modified"), F.desc("line_no"))
    return lines.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "_share")


def tracked_frames(accepted: DataFrame, balls: DataFrame) -> DataFrame:
    """Deduplicated frames with their samples flagged as ball or not.

    ``balls`` has one row per game with its ``ball_id``
    (:func:`pitchlab.operators.games.game_balls`); a game without a document
    uses 55. The lookup is joined to lines, not samples, and broadcast after a
    size check.
    """
    kept = kept_lines(accepted)
    f = kept.join(small_side(balls), "game_id", "left")
    ball_id = F.coalesce(F.col("ball_id"), F.lit(DEFAULT_BALL_ID))
    samples = F.transform(
        F.coalesce(F.col("data"), F.array().cast(kept.schema["data"].dataType)),
        lambda e: F.struct(
            e["trackable_object"].alias("trackable_object"),
            e["track_id"].alias("track_id"),
            e["x"].alias("x"),
            e["y"].alias("y"),
            e["z"].alias("z"),
            e["is_visible"].alias("is_visible"),
            F.coalesce(e["trackable_object"] == ball_id, F.lit(False)).alias("is_ball"),
        ),
    )
    return f.select(
        "game_id",
        "frame",
        "period",
        "clock_us",
        F.col("possession.trackable_object").alias("possession_trackable_object"),
        F.col("possession.group").alias("possession_group"),
        "source_file",
        "file_modified",
        "line_no",
        "possession",
        "data",
        samples.alias("samples"),
    )


def clean_tracking(frames: DataFrame) -> DataFrame:
    """Deduplicated flat samples with ``clock_us`` and ``is_ball``.

    ``frames`` come from :func:`tracked_frames`. Several ball rows of one frame
    all stay; resolving them is :func:`pitchlab.operators.ball.ball_positions`.
    """
    return frames.select(
        "game_id",
        "frame",
        "period",
        "clock_us",
        "possession_trackable_object",
        "possession_group",
        F.inline("samples"),
    ).select(*CLEAN_COLUMNS)


def with_players(frames: DataFrame) -> DataFrame:
    """Add ``players``: the frame's non-ball samples with an object and a position."""
    return frames.withColumn(
        "players",
        F.filter(
            "samples",
            lambda s: ~s["is_ball"]
            & s["trackable_object"].isNotNull()
            & s["x"].isNotNull()
            & s["y"].isNotNull(),
        ),
    )


def enriched_tracking(
    teams: DataFrame, players: DataFrame, frames: DataFrame, run: Run
) -> DataFrame:
    """Tracking joined to teams and listed players.

    Each team is left-joined to its listed players, then each (team, player)
    row to the samples of that player's object. A team with no player, and a
    player never tracked, keep one row with NULL tracking columns.

    The samples are never shuffled: they are inner-joined to the broadcast
    roster, and only the roster rows that matched nothing are added back,
    found with an anti-join against the distinct tracked objects.
    """
    roster = teams.alias("t").join(
        players.select(
            "game_id",
            "team_id",
            F.col("first_name").alias("player_first_name"),
            F.col("last_name").alias("player_last_name"),
            F.col("short_name").alias("player_short_name"),
            F.col("birthday").alias("player_birthday"),
            "player_id",
            "role_acronym",
            F.col("trackable_object").alias("roster_object"),
        ).alias("p"),
        (F.col("t.game_id") == F.col("p.game_id")) & (F.col("t.team_id") == F.col("p.team_id")),
        "left",
    ).select(
        F.col("t.team_id").alias("team_id"),
        "team_acronym",
        "team_name",
        "team_short_name",
        F.col("t.game_id").alias("game_id"),
        "player_first_name",
        "player_last_name",
        "player_short_name",
        "player_birthday",
        "player_id",
        "role_acronym",
        "roster_object",
    )
    lines = frames.withColumn(
        "data", F.filter("data", lambda e: e["trackable_object"].isNotNull())
    )
    samples = stamp_lineage(_flat_tracking(lines), run).drop("game_microseconds")
    out_cols = column_names(
        "team_id bigint, team_acronym string, team_name string, team_short_name string, "
        "game_id bigint, player_first_name string, player_last_name string, "
        "player_short_name string, player_birthday date, player_id bigint, role_acronym string"
    ) + [c for c in samples.columns if c != "game_id"]

    listed = roster.where(F.col("roster_object").isNotNull())
    matched = samples.join(
        small_side(listed),
        (samples["game_id"] == listed["game_id"])
        & (samples["trackable_object"] == listed["roster_object"]),
        "inner",
    ).select(
        *[listed[c] if c in listed.columns else samples[c] for c in out_cols]
    )
    # Named this way, the objects are all that this second look at the frames reads and shuffles.
    tracked = frames.select("game_id", F.explode("data.trackable_object").alias("roster_object")).distinct()
    unmatched = roster.join(tracked, ["game_id", "roster_object"], "left_anti")
    for c in out_cols:
        if c not in unmatched.columns:
            unmatched = unmatched.withColumn(c, F.lit(None).cast(samples.schema[c].dataType))
    return matched.unionByName(unmatched.select(*out_cols))


def order_trajectories(enriched: DataFrame, checkpointed) -> DataFrame:
    """Trajectories in export order with a consecutive ``seq``.

    Rows are ordered by game, team, player, timestamp, frame and track id
    (ascending, NULLs last) and numbered 1 to n with
    :func:`pitchlab.operators.ordering.number_rows`, which needs no global
    window and no single-task sort. ``checkpointed`` materialises a DataFrame
    in the session's shared checkpoint folder
    (:func:`pitchlab.plans.workspace.checkpoint`).
    """
    keys = ["game_id", "team_id", "player_id", "timestamp", "frame", "track_id"]
    rows = enriched.select(*keys, "period", "x", "y")
    numbered = number_rows(rows, [F.asc_nulls_last(k) for k in keys], checkpointed)
    return numbered.select(
        "seq", "game_id", "team_id", "player_id", "period", "timestamp", "frame", "track_id", "x", "y"
    )


def tracking_quality(accepted: DataFrame, frames: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per-game data quality of tracking deliveries.

    Counts deliveries, accepted and repeated lines, kept frames (with a clock,
    empty), samples (invisible, without position), frames with one or several
    ball rows, and lines rejected for an invalid clock.
    """
    # Frames of a delivery are counted first, so no line is copied for a distinct count.
    delivered = accepted.groupBy("game_id", "file_modified", "frame").agg(F.count(F.lit(1)).alias("_lines"))
    line_stats = delivered.groupBy("game_id").agg(
        F.count_distinct("file_modified").alias("deliveries"),
        F.sum("_lines").alias("lines"),
        F.sum(F.when(F.col("frame").isNotNull(), F.col("_lines") - 1)).alias("repeated_lines"),
    )
    balls = F.size(F.filter("samples", lambda s: s["is_ball"]))
    has_clock = F.col("clock_us").isNotNull()
    frame_stats = frames.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(has_clock).alias("frames_with_clock"),
        F.count_if(has_clock & (F.size("samples") == 0)).alias("empty_frames"),
        F.sum(F.size("samples")).alias("samples"),
        F.sum(F.size(F.filter("samples", lambda s: s["is_visible"] == F.lit(False)))).alias(
            "invisible_samples"
        ),
        F.sum(F.size(F.filter("samples", lambda s: s["x"].isNull() | s["y"].isNull()))).alias(
            "null_position_samples"
        ),
        F.count_if(balls >= 1).alias("ball_frames"),
        F.count_if(balls >= 2).alias("multi_ball_frames"),
    )
    bad = (
        rejected.where((F.col("kind") == "tracking") & (F.col("reason") == "bad_clock"))
        .select(
            F.regexp_extract(F.col("source_file"), r"([0-9]+)_tracking\.json$", 1)
            .try_cast("bigint")
            .alias("game_id")
        )
        .groupBy("game_id")
        .agg(F.count(F.lit(1)).alias("bad_clock_lines"))
    )
    out = line_stats.join(frame_stats, "game_id", "left").join(bad, "game_id", "left")
    return out.select(
        "game_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in [
                "deliveries",
                "lines",
                "repeated_lines",
                "frames",
                "frames_with_clock",
                "empty_frames",
                "samples",
                "invisible_samples",
                "null_position_samples",
                "ball_frames",
                "multi_ball_frames",
                "bad_clock_lines",
            ]
        ],
    )


# Expected-result SQL (DuckDB dialect): one line per (game, frame), latest delivery first.
KEPT_LINES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, frame ORDER BY file_modified DESC, line_no DESC) AS rn
  FROM ({ACCEPTED_TRACKING_SQL}) a WHERE frame IS NOT NULL
) t WHERE rn = 1
"""

CLEAN_TRACKING_SQL = f"""
SELECT k.game_id, k.frame, k.period, k.clock_us,
       struct_extract(k.possession, 'trackable_object') AS possession_trackable_object,
       struct_extract(k.possession, 'group') AS possession_group,
       k.d.trackable_object, k.d.track_id, k.d.x, k.d.y, k.d.z, k.d.is_visible,
       COALESCE(k.d.trackable_object = COALESCE(b.ball_id, 55), false) AS is_ball
FROM (SELECT *, unnest(data) AS d FROM ({KEPT_LINES_SQL}) kl) k
LEFT JOIN (SELECT game_id, ball.trackable_object AS ball_id FROM ({LATEST_DOCUMENTS_SQL}) ld) b
  ON k.game_id = b.game_id
"""


def _game_tracking_sql(lines_sql: str) -> str:
    return f"""
SELECT game_id, period,
       CASE WHEN clock_us IS NOT NULL THEN
            printf('%02d:%02d:%02d', clock_us // 3600000000, (clock_us // 60000000) % 60, (clock_us // 1000000) % 60)
            || CASE WHEN clock_us % 1000000 > 0
                    THEN '.' || rtrim(lpad(CAST(clock_us % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END
       END AS timestamp,
       clock_us // 3600000000 AS game_hour, (clock_us // 60000000) % 60 AS game_minutes,
       (clock_us // 1000000) % 60 AS game_seconds, clock_us % 1000000 AS game_microseconds, frame,
       struct_extract(possession, 'trackable_object') AS possession_trackable_object,
       struct_extract(possession, 'group') AS possession_group,
       d.z, d.y, d.x, d.is_visible, d.trackable_object, d.track_id,
       {_RUN_TEC} AS tec_id, {_RUN_TIME} AS created_at
FROM (SELECT *, unnest(data) AS d FROM ({lines_sql}) l) t
"""


_RUN_TEC = f"'{DEFAULT_RUN.tec_id}'"
_RUN_TIME = f"TIMESTAMP '{DEFAULT_RUN.created_at.isoformat(sep=' ')}'"

# Every accepted line flattened, for the default run.
GAME_TRACKING_SQL = _game_tracking_sql(ACCEPTED_TRACKING_SQL)

# The curated tracking table: only the kept line of each frame, flattened.
CURATED_TRACKING_SQL = _game_tracking_sql(KEPT_LINES_SQL)

CURATED_TRACKING_BY_DAY_SQL = f"""
SELECT *, CAST(created_at AS DATE) AS load_date FROM ({CURATED_TRACKING_SQL}) c
"""

RAW_TRACKING_BACKUP_SQL = f"""
SELECT * EXCLUDE (clock_us) FROM ({ACCEPTED_TRACKING_SQL}) a
"""

TRACKING_QUALITY_SQL = f"""
WITH a AS ({ACCEPTED_TRACKING_SQL}),
ls AS (
  SELECT game_id, count(DISTINCT file_modified) AS deliveries, count(*) AS lines,
         count(*) - count(DISTINCT CASE WHEN frame IS NOT NULL THEN (file_modified, frame) END)
           - count(*) FILTER (WHERE frame IS NULL) AS repeated_lines
  FROM a GROUP BY ALL
), c AS ({CLEAN_TRACKING_SQL}),
k AS ({KEPT_LINES_SQL}),
fb AS (SELECT game_id, frame, count(*) FILTER (WHERE is_ball) AS balls FROM c GROUP BY ALL),
fs AS (
  SELECT k.game_id, count(*) AS frames, count(*) FILTER (WHERE k.clock_us IS NOT NULL) AS frames_with_clock,
         count(*) FILTER (WHERE k.clock_us IS NOT NULL AND COALESCE(len(k.data), 0) = 0) AS empty_frames,
         count(*) FILTER (WHERE fb.balls >= 1) AS ball_frames,
         count(*) FILTER (WHERE fb.balls >= 2) AS multi_ball_frames
  FROM k LEFT JOIN fb ON k.game_id = fb.game_id AND k.frame = fb.frame GROUP BY ALL
), ss AS (
  SELECT game_id, count(*) AS samples, count(*) FILTER (WHERE is_visible = false) AS invisible_samples,
         count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS null_position_samples
  FROM c GROUP BY ALL
), bad AS (
  SELECT TRY_CAST(regexp_extract(source_file, '([0-9]+)_tracking\\.json$', 1) AS BIGINT) AS game_id,
         count(*) AS bad_clock_lines
  FROM ({REJECTED_LINES_SQL}) r WHERE kind = 'tracking' AND reason = 'bad_clock' GROUP BY ALL
)
SELECT ls.game_id, ls.deliveries, ls.lines, ls.repeated_lines,
       COALESCE(fs.frames, 0) AS frames, COALESCE(fs.frames_with_clock, 0) AS frames_with_clock,
       COALESCE(fs.empty_frames, 0) AS empty_frames, COALESCE(ss.samples, 0) AS samples,
       COALESCE(ss.invisible_samples, 0) AS invisible_samples,
       COALESCE(ss.null_position_samples, 0) AS null_position_samples,
       COALESCE(fs.ball_frames, 0) AS ball_frames, COALESCE(fs.multi_ball_frames, 0) AS multi_ball_frames,
       COALESCE(bad.bad_clock_lines, 0) AS bad_clock_lines
FROM ls LEFT JOIN fs ON ls.game_id = fs.game_id LEFT JOIN ss ON ls.game_id = ss.game_id
LEFT JOIN bad ON ls.game_id = bad.game_id
"""

ENRICHED_TRACKING_SQL = f"""
WITH r AS (
  SELECT t.team_id, t.team_acronym, t.team_name, t.team_short_name, t.game_id,
         p.first_name AS player_first_name, p.last_name AS player_last_name,
         p.short_name AS player_short_name, p.birthday AS player_birthday, p.player_id, p.role_acronym,
         p.trackable_object AS roster_object
  FROM ({GAME_TEAMS_SQL}) t
  LEFT JOIN ({GAME_PLAYERS_SUMMARY_SQL}) p ON t.game_id = p.game_id AND t.team_id = p.team_id
)
SELECT r.* EXCLUDE (roster_object), s.period, s.timestamp, s.game_hour, s.game_minutes, s.game_seconds,
       s.frame, s.possession_trackable_object, s.possession_group, s.z, s.y, s.x, s.is_visible,
       s.trackable_object, s.track_id, s.tec_id, s.created_at
FROM r LEFT JOIN ({CURATED_TRACKING_SQL}) s
  ON r.game_id = s.game_id AND r.roster_object = s.trackable_object
"""
