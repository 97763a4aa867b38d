"""Match documents: game and player tables, teams, rosters and results.

All tables here come from the latest accepted document of each game: the one
with the greatest ``file_modified``, then the greatest ``line_no``. Documents
are one line per game, so these operators are cheap next to tracking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.clock import parse_clock
from pitchlab.functions.results import half_sides, match_result
from pitchlab.lineage import DEFAULT_RUN, Run, stamp_lineage
from pitchlab.sources.landing import ACCEPTED_METADATA_SQL
from pitchlab.schemas import GAME_PLAYERS_SUMMARY_DDL, GAME_SUMMARY_DDL, column_names

DEFAULT_BALL_ID = 55


def latest_documents(documents: DataFrame) -> DataFrame:
    """One accepted document per game: greatest ``file_modified``, then ``line_no``.

    ``documents`` are :func:`pitchlab.sources.landing.read_metadata` rows. A
    corrected document delivered again under the same name replaces the first.
    """
    w = Window.partitionBy("game_id").orderBy(F.desc("file_modified"), F.desc("line_no"))
    return documents.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def game_summary(documents: DataFrame, run: Run) -> DataFrame:
    """One flat row per game: teams, scores, round, edition, season,
    stadium, pitch, ball id, sides per half and results.

    ``competition_name`` and ``competition_id`` describe the competition
    *edition* here, unlike in :func:`game_players_summary`.
    """
    d = latest_documents(documents)
    first, second = half_sides(F.col("home_team_side"))
    home, away = F.col("home_team_score"), F.col("away_team_score")
    out = d.select(
        F.col("game_id"),
        F.col("date_time"),
        F.col("status"),
        F.col("home_team.name").alias("home_team_name"),
        F.col("home_team.id").alias("home_team_id"),
        home.alias("home_team_score"),
        away.alias("away_team_score"),
        F.col("away_team.id").alias("away_team_id"),
        F.col("away_team.name").alias("away_team_name"),
        F.col("competition_round.id").alias("competition_round_id"),
        F.col("competition_round.round_number").alias("competition_round_number"),
        F.col("competition_round.name").alias("competition_round_name"),
        F.col("competition_round.potential_overtime").alias("potential_overtime"),
        F.col("competition_edition.name").alias("competition_name"),
        F.col("competition_edition.id").alias("competition_id"),
        F.col("competition_edition.season.name").alias("season_name"),
        F.col("competition_edition.season.id").alias("season_id"),
        F.col("stadium.id").alias("stadium_id"),
        F.col("stadium.name").alias("stadium_name"),
        F.col("pitch_width"),
        F.col("pitch_length"),
        F.col("ball.trackable_object").alias("ball_id"),
        first.alias("home_team_side_1st_half"),
        second.alias("home_team_side_2nd_half"),
        match_result(home, away).alias("home_result"),
        match_result(away, home).alias("away_result"),
    )
    return stamp_lineage(out, run).select(*column_names(GAME_SUMMARY_DDL))


def game_players_summary(documents: DataFrame, run: Run) -> DataFrame:
    """One flat row per listed player per game.

    Unused substitutes, players of neither team and repeated entries all stay.
    ``competition_*`` columns describe the competition, not the edition.
    ``yellow_card`` is not carried.
    """
    d = latest_documents(documents)
    p = d.select(
        "game_id",
        "date_time",
        "status",
        "competition_round",
        "competition_edition",
        F.explode("players").alias("p"),
    )
    out = p.select(
        F.col("game_id"),
        F.col("date_time"),
        F.col("status"),
        F.col("competition_round.round_number").alias("round_number"),
        F.col("competition_edition.season.name").alias("season_name"),
        F.col("competition_edition.season.id").alias("season_id"),
        F.col("competition_edition.competition.name").alias("competition_name"),
        F.col("competition_edition.competition.id").alias("competition_id"),
        F.col("competition_edition.competition.area").alias("competition_area"),
        F.col("p.short_name").alias("short_name"),
        F.col("p.gender").alias("gender"),
        F.col("p.birthday").alias("birthday"),
        F.col("p.first_name").alias("first_name"),
        F.col("p.last_name").alias("last_name"),
        F.col("p.id").alias("player_id"),
        F.col("p.trackable_object").alias("trackable_object"),
        F.col("p.player_role.acronym").alias("role_acronym"),
        F.col("p.player_role.name").alias("role_name"),
        F.col("p.player_role.id").alias("role_id"),
        F.col("p.number").alias("number"),
        F.col("p.team_id").alias("team_id"),
        F.col("p.start_time").alias("start_time"),
        F.col("p.end_time").alias("end_time"),
        F.col("p.goal").alias("goal"),
        F.col("p.red_card").alias("red_card"),
        F.col("p.injured").alias("injured"),
        F.col("p.own_goal").alias("own_goal"),
        F.col("p.team_player_id").alias("team_player_id"),
    )
    return stamp_lineage(out, run, "tec_created_at").select(*column_names(GAME_PLAYERS_SUMMARY_DDL))


def game_teams(documents: DataFrame) -> DataFrame:
    """Both teams of every game as two rows, from one scan of the documents.

    A NULL team struct still yields its row; equal rows are kept.
    """
    d = latest_documents(documents)
    t = d.select("game_id", F.explode(F.array("home_team", "away_team")).alias("t"))
    return t.select(
        F.col("t.id").alias("team_id"),
        F.col("t.acronym").alias("team_acronym"),
        F.col("t.name").alias("team_name"),
        F.col("t.short_name").alias("team_short_name"),
        "game_id",
    )


def team_roster(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Each game's teams left-joined to their listed players.

    A team listing no player keeps one row with NULL player columns; players of
    neither team (or with no team) are dropped by the join.
    """
    p = players.select(
        "game_id",
        "team_id",
        "player_id",
        "first_name",
        "last_name",
        "short_name",
        "birthday",
        "role_acronym",
        "trackable_object",
    )
    joined = teams.alias("t").join(
        p.alias("p"),
        (F.col("t.game_id") == F.col("p.game_id")) & (F.col("t.team_id") == F.col("p.team_id")),
        "left",
    )
    return joined.select(
        F.col("t.game_id").alias("game_id"),
        F.col("t.team_id").alias("team_id"),
        "team_acronym",
        "team_name",
        "team_short_name",
        "player_id",
        "first_name",
        "last_name",
        "short_name",
        "birthday",
        "role_acronym",
        "trackable_object",
    )


def team_results(summary: DataFrame) -> DataFrame:
    """Two rows per game, home and away: goals for and against and the result."""
    sides = F.explode(
        F.array(
            F.struct(
                F.lit("home").alias("side"),
                F.col("home_team_id").alias("team_id"),
                F.col("home_team_name").alias("team_name"),
                F.col("home_team_score").alias("goals_for"),
                F.col("away_team_score").alias("goals_against"),
                F.col("home_result").alias("result"),
            ),
            F.struct(
                F.lit("away").alias("side"),
                F.col("away_team_id").alias("team_id"),
                F.col("away_team_name").alias("team_name"),
                F.col("away_team_score").alias("goals_for"),
                F.col("home_team_score").alias("goals_against"),
                F.col("away_result").alias("result"),
            ),
        )
    ).alias("s")
    return summary.select("game_id", "date_time", "competition_id", sides).select(
        "game_id",
        "s.side",
        "date_time",
        "competition_id",
        "s.team_id",
        "s.team_name",
        "s.goals_for",
        "s.goals_against",
        "s.result",
    )


def minutes_played(players: DataFrame) -> DataFrame:
    """Minutes on the pitch per listed player and game, from start and end times.

    Times use the match-clock rule; an unused substitute (no times) gets NULL
    minutes and ``started`` false.
    """
    start, end = parse_clock("start_time"), parse_clock("end_time")
    return players.select(
        "game_id",
        "player_id",
        "team_id",
        start.alias("start_us"),
        end.alias("end_us"),
    ).select(
        "game_id",
        "player_id",
        "team_id",
        "start_us",
        "end_us",
        F.when(F.col("end_us") >= F.col("start_us"), (F.col("end_us") - F.col("start_us")) / F.lit(60e6))
        .alias("minutes"),
        F.coalesce(F.col("start_us") == 0, F.lit(False)).alias("started"),
    )


def goal_scorers(players: DataFrame) -> DataFrame:
    """Goals, own goals and red cards per player over a competition season.

    ``short_name`` is taken from the player's latest game (by kick-off, then id).
    Partial aggregation runs before the shuffle, so a player who appears in
    every game of a season costs one small row per partition.
    """
    p = players.where(F.col("player_id").isNotNull())
    latest = F.struct(F.col("date_time"), F.col("game_id"))
    return p.groupBy("competition_id", "season_id", "player_id").agg(
        F.max_by("short_name", latest).alias("short_name"),
        F.count_distinct("game_id").alias("games"),
        F.sum(F.coalesce("goal", F.lit(0))).cast("bigint").alias("goals"),
        F.sum(F.coalesce("own_goal", F.lit(0))).cast("bigint").alias("own_goals"),
        F.sum(F.coalesce("red_card", F.lit(0))).cast("bigint").alias("red_cards"),
    )


def object_players(players: DataFrame) -> DataFrame:
    """Per (game, trackable object): the listed player with the smallest id.

    The row carries ``player_id``, ``team_id`` and ``role_acronym``; it is the
    lookup that attaches tracked objects to listed players.
    """
    w = Window.partitionBy("game_id", "trackable_object").orderBy(F.asc_nulls_last("player_id"))
    return (
        players.where(F.col("trackable_object").isNotNull())
        .select("game_id", "trackable_object", "player_id", "team_id", "role_acronym")
        .withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .drop("_rank")
    )


def object_teams(players: DataFrame, summary: DataFrame) -> DataFrame:
    """Per (game, object): the team of :func:`object_players`, kept only when it
    is one of the game's two teams, with the side ('home' or 'away')."""
    op = object_players(players)
    g = summary.select("game_id", "home_team_id", "away_team_id")
    j = op.join(g, "game_id")
    side = (
        F.when(F.col("team_id") == F.col("home_team_id"), F.lit("home"))
        .when(F.col("team_id") == F.col("away_team_id"), F.lit("away"))
    )
    return j.select(
        "game_id", "trackable_object", "player_id", "team_id", "role_acronym", side.alias("side")
    ).where(F.col("side").isNotNull())


def game_balls(summary: DataFrame) -> DataFrame:
    """Ball id per game; 55 when the document gives none."""
    return summary.select(
        "game_id", F.coalesce(F.col("ball_id"), F.lit(DEFAULT_BALL_ID)).cast("bigint").alias("ball_id")
    )


# Expected-result SQL (DuckDB dialect) over the landed tables, for the default run.
LATEST_DOCUMENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY file_modified DESC, line_no DESC) AS rn
  FROM ({ACCEPTED_METADATA_SQL}) a
) t WHERE rn = 1
"""

_RUN_SQL = f"'{DEFAULT_RUN.tec_id}'", f"TIMESTAMP '{DEFAULT_RUN.created_at.isoformat(sep=' ')}'"

GAME_SUMMARY_SQL = f"""
SELECT game_id, date_time, status, home_team.name AS home_team_name, home_team.id AS home_team_id,
       home_team_score, away_team_score, away_team.id AS away_team_id, away_team.name AS away_team_name,
       competition_round.id AS competition_round_id, competition_round.round_number AS competition_round_number,
       competition_round.name AS competition_round_name, competition_round.potential_overtime AS potential_overtime,
       competition_edition.name AS competition_name, competition_edition.id AS competition_id,
       competition_edition.season.name AS season_name, competition_edition.season.id AS season_id,
       stadium.id AS stadium_id, stadium.name AS stadium_name, pitch_width, pitch_length,
       ball.trackable_object AS ball_id,
       home_team_side[1] AS home_team_side_1st_half, home_team_side[2] AS home_team_side_2nd_half,
       CASE WHEN home_team_score > away_team_score THEN 'win'
            WHEN home_team_score < away_team_score THEN 'lose' ELSE 'draw' END AS home_result,
       CASE WHEN away_team_score > home_team_score THEN 'win'
            WHEN away_team_score < home_team_score THEN 'lose' ELSE 'draw' END AS away_result,
       {_RUN_SQL[0]} AS tec_id, {_RUN_SQL[1]} AS created_at
FROM ({LATEST_DOCUMENTS_SQL}) d
"""

GAME_PLAYERS_SUMMARY_SQL = f"""
SELECT game_id, date_time, status, competition_round.round_number AS round_number,
       competition_edition.season.name AS season_name, competition_edition.season.id AS season_id,
       competition_edition.competition.name AS competition_name,
       competition_edition.competition.id AS competition_id,
       competition_edition.competition.area AS competition_area,
       p.short_name, p.gender, p.birthday, p.first_name, p.last_name, p.id AS player_id,
       p.trackable_object, p.player_role.acronym AS role_acronym, p.player_role.name AS role_name,
       p.player_role.id AS role_id, p.number, p.team_id, p.start_time, p.end_time, p.goal,
       p.red_card, p.injured, p.own_goal, p.team_player_id,
       {_RUN_SQL[0]} AS tec_id, {_RUN_SQL[1]} AS tec_created_at
FROM (SELECT *, unnest(players) AS p FROM ({LATEST_DOCUMENTS_SQL}) d) x
"""

GAME_TEAMS_SQL = f"""
SELECT t.id AS team_id, t.acronym AS team_acronym, t.name AS team_name, t.short_name AS team_short_name, game_id
FROM (SELECT game_id, unnest([home_team, away_team]) AS t FROM ({LATEST_DOCUMENTS_SQL}) d) x
"""

TEAM_RESULTS_SQL = f"""
WITH s AS ({GAME_SUMMARY_SQL})
SELECT game_id, 'home' AS side, date_time, competition_id, home_team_id AS team_id,
       home_team_name AS team_name, home_team_score AS goals_for, away_team_score AS goals_against,
       home_result AS result FROM s
UNION ALL
SELECT game_id, 'away', date_time, competition_id, away_team_id, away_team_name,
       away_team_score, home_team_score, away_result FROM s
"""

# Per (game, object): the listed player with the smallest id.
OBJECT_PLAYERS_SQL = f"""
SELECT game_id, trackable_object, player_id, team_id, role_acronym FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, trackable_object ORDER BY player_id ASC NULLS LAST) AS rn
  FROM ({GAME_PLAYERS_SUMMARY_SQL}) p WHERE trackable_object IS NOT NULL
) t WHERE rn = 1
"""

TEAM_ROSTER_SQL = f"""
SELECT t.game_id, t.team_id, t.team_acronym, t.team_name, t.team_short_name, p.player_id, p.first_name,
       p.last_name, p.short_name, p.birthday, p.role_acronym, p.trackable_object
FROM ({GAME_TEAMS_SQL}) t
LEFT JOIN ({GAME_PLAYERS_SUMMARY_SQL}) p ON t.game_id = p.game_id AND t.team_id = p.team_id
"""

_CLOCK_US = r"""(CASE WHEN regexp_extract({c}, '^\s*(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{{1,6}})?)\s*$', 1) <> ''
  THEN CAST(substr(trim({c}), 1, 2) AS BIGINT) * 3600000000 + CAST(substr(trim({c}), 4, 2) AS BIGINT) * 60000000
     + CAST(substr(trim({c}), 7, 2) AS BIGINT) * 1000000
     + CASE WHEN length(trim({c})) > 9 THEN CAST(rpad(substr(trim({c}), 10, 6), 6, '0') AS BIGINT) ELSE 0 END END)"""

MINUTES_PLAYED_SQL = f"""
SELECT game_id, player_id, team_id, start_us, end_us,
       CASE WHEN end_us >= start_us THEN (end_us - start_us) / 60e6 END AS minutes,
       COALESCE(start_us = 0, false) AS started
FROM (SELECT *, {_CLOCK_US.format(c="start_time")} AS start_us, {_CLOCK_US.format(c="end_time")} AS end_us
      FROM ({GAME_PLAYERS_SUMMARY_SQL}) p) t
"""

GOAL_SCORERS_SQL = f"""
SELECT competition_id, season_id, player_id, arg_max(short_name, (date_time, game_id)) AS short_name,
       count(DISTINCT game_id) AS games, CAST(sum(COALESCE(goal, 0)) AS BIGINT) AS goals,
       CAST(sum(COALESCE(own_goal, 0)) AS BIGINT) AS own_goals,
       CAST(sum(COALESCE(red_card, 0)) AS BIGINT) AS red_cards
FROM ({GAME_PLAYERS_SUMMARY_SQL}) p WHERE player_id IS NOT NULL GROUP BY ALL
"""
