"""Reports: one function per analytic, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the landed tables as Parquet (``match_frames``,
``match_sheets``, ``match_events``, ``step_log``). Each function returns a
lazy DataFrame over the whole input; lineage columns use
:data:`pitchlab.lineage.DEFAULT_RUN` unless a run is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.lineage import DEFAULT_RUN, Run
from pitchlab.operators import (
    ball,
    events,
    games,
    load,
    monitoring,
    possession,
    registry,
    repair,
    sides,
    similarity,
    spacing,
    standings,
    threat,
    tracking,
)
from pitchlab.operators.kinematics import KINEMATICS_COLUMNS
from pitchlab.operators.sizing import small_side
from pitchlab.plans.model import GameData
from pitchlab.plans.workspace import checkpoint
from pitchlab.sources.landing import load_landing, read_tracking, route_files


def game_data(spark: SparkSession, tables_dir: str, run: Run = DEFAULT_RUN) -> GameData:
    return GameData(load_landing(spark, tables_dir), run)


# Landed input ---------------------------------------------------------------

def read_tracking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted tracking lines with game id and numeric clock."""
    return read_tracking(load_landing(spark, tables_dir).frames)


def route_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game id, kind and target of every delivery."""
    landing = load_landing(spark, tables_dir)
    return route_files(landing.frames, landing.sheets)


def rejected_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every refused line with its reason."""
    return game_data(spark, tables_dir).rejected


# Match documents ------------------------------------------------------------

def game_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_data(spark, tables_dir).summary


def game_players_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_data(spark, tables_dir).players


def game_teams_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_data(spark, tables_dir).teams


def team_roster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return games.team_roster(g.teams, g.players)


def team_results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.team_results(game_data(spark, tables_dir).summary)


def minutes_played_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.minutes_played(game_data(spark, tables_dir).players)


def goal_scorers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.goal_scorers(game_data(spark, tables_dir).players)


# Tracking tables ------------------------------------------------------------

def game_tracking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return tracking.game_tracking(g.accepted_lines, g.run)


def clean_tracking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_data(spark, tables_dir).clean


def enriched_tracking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return tracking.enriched_tracking(g.teams, g.players, g.frames, g.run)


def order_trajectories_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    enriched = tracking.enriched_tracking(g.teams, g.players, g.frames, g.run)
    return tracking.order_trajectories(enriched, checkpoint)


def repair_tracking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of every frame, with lost identities and short gaps repaired."""
    return repair.repair_tracking(game_data(spark, tables_dir).frames, max_gap=1.0)


def tracking_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return tracking.tracking_quality(g.accepted_lines, g.frames, g.rejected)


# Movement -------------------------------------------------------------------

def kinematics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_data(spark, tables_dir).kin.select(*KINEMATICS_COLUMNS)


def distance_per_player_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return load.distance_per_player(g.kin, g.object_players)


def speed_zones_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.speed_zones(game_data(spark, tables_dir).kin)


def sprint_episodes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.sprint_episodes(game_data(spark, tables_dir).kin)


def acceleration_efforts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High accelerations and decelerations of every tracked player."""
    return load.acceleration_efforts(game_data(spark, tables_dir).kin)


def minute_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_data(spark, tables_dir).minute_load


def top_intense_minutes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return load.top_intense_minutes(g.minute_load, g.object_players, k=5)


def peak_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.peak_window(game_data(spark, tables_dir).kin, seconds=300)


def half_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.half_comparison(game_data(spark, tables_dir).minute_load)


def season_player_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return load.season_player_load(load.distance_per_player(g.kin, g.object_players), g.players)


def workload_ratio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last week's distance against the four-week average, at every game."""
    g = game_data(spark, tables_dir)
    return load.workload_ratio(load.distance_per_player(g.kin, g.object_players), g.summary)


def similar_players_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five players who use the pitch most like each player."""
    g = game_data(spark, tables_dir)
    profiles = similarity.pitch_profiles(g.kin, g.object_teams, g.summary, cell=5.0)
    return similarity.similar_players(profiles, checkpoint, k=5)


def speed_percentiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.speed_percentiles(game_data(spark, tables_dir).kin)


def context_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return load.context_load(g.minute_load, g.object_players)


def position_heatmap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.position_heatmap(game_data(spark, tables_dir).kin, cell=5.0)


def average_positions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return load.average_positions(g.kin, g.object_players)


def zone_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return load.zone_time(g.kin, g.object_teams, g.summary)


def phase_distance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return load.phase_distance(g.kin_context, g.object_teams)


# Ball and spacing -----------------------------------------------------------

def ball_positions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_data(spark, tables_dir).ball_positions


def ball_distance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ball.ball_distance(game_data(spark, tables_dir).frames)


def ball_distance_lists_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ball.ball_distance_lists(ball.ball_distance(game_data(spark, tables_dir).frames))


def ball_kinematics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ball.ball_kinematics(game_data(spark, tables_dir).ball_positions)


def pair_distances_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spacing.pair_distances(game_data(spark, tables_dir).frames)


def distance_matrix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spacing.distance_matrix(game_data(spark, tables_dir).frames)


def pivot_positions_report(spark: SparkSession, tables_dir: str,
                           track_ids: Sequence[int] | None = None, most: int = 50) -> DataFrame:
    """Wide positions for the requested track ids, by default for the ``most`` that
    have the most samples, so the width does not grow with the data."""
    frames = game_data(spark, tables_dir).frames
    if track_ids is None:
        # Named this way, the ids are all that the count reads and shuffles of a frame's samples.
        found = frames.select(F.explode("data.track_id").alias("track_id")).groupBy("track_id").count().dropna().orderBy(F.desc("count"), "track_id").limit(most).collect()
        track_ids = sorted(row["track_id"] for row in found)
    return spacing.pivot_positions(frames, list(track_ids))


def player_spread_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_data(spark, tables_dir).player_spread


def team_spread_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_data(spark, tables_dir).team_spread


def team_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spacing.team_shape(game_data(spark, tables_dir).team_frames)


def line_height_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defensive-line height of each team in every tracked frame."""
    g = game_data(spark, tables_dir)
    return spacing.line_height(g.team_frames, g.object_players, g.summary)


def pressing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pressure on the ball carrier per game, period and pressing team."""
    return spacing.pressing(game_data(spark, tables_dir).team_frames)


def pressing_episodes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of pressing, and whether they won the ball."""
    return spacing.pressing_episodes(game_data(spark, tables_dir).team_frames)


def space_control_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the pitch that each team controls in every frame."""
    g = game_data(spark, tables_dir)
    return spacing.space_control(g.team_frames, g.summary)


def nearest_opponent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spacing.nearest_opponent(game_data(spark, tables_dir).team_frames)


def spread_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.spread_quantiles(game_data(spark, tables_dir).team_spread)


def intensity_spread_corr_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return load.intensity_spread_corr(g.minute_load, g.player_spread)


# Possession -----------------------------------------------------------------

def possession_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return possession.possession_share(game_data(spark, tables_dir).frames)


def possession_spells_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_data(spark, tables_dir).spells


def possession_links_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return possession.possession_links(game_data(spark, tables_dir).spells)


def possession_chains_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team possessions with their length, ball progress and shots."""
    g = game_data(spark, tables_dir)
    current = events.latest_events(g.landing.events)
    return possession.possession_chains(g.spells, g.ball_positions, current, g.summary)


def possession_influence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's influence on the side's ball circulation."""
    return possession.possession_influence(possession.possession_links(game_data(spark, tables_dir).spells))


def possession_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return possession.possession_load(game_data(spark, tables_dir).kin_context, radius=3.0)


# Events ---------------------------------------------------------------------

def latest_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.latest_events(load_landing(spark, tables_dir).events)


def event_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_counts(events.latest_events(load_landing(spark, tables_dir).events))


def align_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    current = events.latest_events(g.landing.events)
    return events.align_events(current, g.clean, g.players, tolerance_ms=1000)


def pass_pressure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass completion under pressure and without; only frames with a pass are measured."""
    g = game_data(spark, tables_dir)
    passes = events.latest_events(g.landing.events).where(F.col("event_type") == "pass")
    # Stored, since three steps need it: one row per pass.
    aligned = checkpoint(events.align_events(passes, g.clean, g.players, tolerance_ms=1000))
    with_pass = aligned.where(F.col("frame").isNotNull()).select("game_id", "frame").distinct()
    # Other frames are left out before the lines are shuffled. All lines of a frame stay, so the same one is kept.
    lines = g.accepted_lines.join(small_side(with_pass), ["game_id", "frame"], "left_semi")
    opponents = spacing.nearest_opponent(g.team_frames_of(lines))
    return events.pass_pressure(aligned, passes, opponents, radius=5.0)


def event_sync_offset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = game_data(spark, tables_dir)
    return events.event_sync_offset(events.latest_events(g.landing.events), g.ball_positions)


# Monitoring -----------------------------------------------------------------

def step_timing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.step_timing_report(load_landing(spark, tables_dir).step_log)


def resume_stopped_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = load_landing(spark, tables_dir)
    return monitoring.resume_stopped_ingest(landing.step_log, landing.frames, landing.sheets)


# Models ---------------------------------------------------------------------

def role_classifier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitchlab.models.roles import role_classifier

    g = game_data(spark, tables_dir)
    return role_classifier(g.kin, g.players, g.object_teams, g.summary)


def formation_clusters_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitchlab.models.formations import formation_clusters

    g = game_data(spark, tables_dir)
    return formation_clusters(g.kin, g.object_teams, g.summary)


def attack_sides_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each half's attack direction from tracking, against the match documents."""
    g = game_data(spark, tables_dir)
    return sides.attack_sides(g.team_frames, g.summary)


def standings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The league table after every round."""
    return standings.standings(game_data(spark, tables_dir).summary)


def player_registry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per person across all games."""
    return registry.player_registry(game_data(spark, tables_dir).players)


def player_threat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each player's actions raise the chance of a shot."""
    g = game_data(spark, tables_dir)
    return threat.player_threat(events.latest_events(g.landing.events), g.summary)
