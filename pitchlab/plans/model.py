"""The derived tables of one set of landed inputs, built lazily and shared.

:class:`GameData` wires the operators together the way every report needs
them: accepted lines and documents, the game and player tables, deduplicated
frames, flat samples and kinematics. Each property is a lazy DataFrame; no
Spark job runs until a report is collected or written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.lineage import DEFAULT_RUN, Run
from pitchlab.operators import ball, games, kinematics, load, possession, spacing, tracking
from pitchlab.sources.landing import Landing, read_metadata, read_tracking, rejected_lines


class GameData:
    """Derived tables over one :class:`~pitchlab.sources.landing.Landing`."""

    def __init__(self, landing: Landing, run: Run = DEFAULT_RUN):
        self.landing = landing
        self.run = run

    # Accepted input -----------------------------------------------------
    @cached_property
    def accepted_lines(self) -> DataFrame:
        return read_tracking(self.landing.frames)

    @cached_property
    def documents(self) -> DataFrame:
        return read_metadata(self.landing.sheets)

    @cached_property
    def rejected(self) -> DataFrame:
        return rejected_lines(self.landing.frames, self.landing.sheets)

    # Match documents ----------------------------------------------------
    @cached_property
    def summary(self) -> DataFrame:
        return games.game_summary(self.documents, self.run)

    @cached_property
    def players(self) -> DataFrame:
        return games.game_players_summary(self.documents, self.run)

    @cached_property
    def teams(self) -> DataFrame:
        return games.game_teams(self.documents)

    @cached_property
    def object_players(self) -> DataFrame:
        return games.object_players(self.players)

    @cached_property
    def object_teams(self) -> DataFrame:
        return games.object_teams(self.players, self.summary)

    # Tracking -----------------------------------------------------------
    def frames_of(self, lines: DataFrame) -> DataFrame:
        """Deduplicated frames of some accepted lines."""
        return tracking.tracked_frames(lines, games.game_balls(self.summary))

    @cached_property
    def frames(self) -> DataFrame:
        return self.frames_of(self.accepted_lines)

    @cached_property
    def clean(self) -> DataFrame:
        return tracking.clean_tracking(self.frames)

    def team_frames_of(self, lines: DataFrame) -> DataFrame:
        """Deduplicated frames of some accepted lines, with each player's team."""
        home_away = self.summary.select("game_id", "home_team_id", "away_team_id")
        return spacing.with_teams(self.frames_of(lines), spacing.game_rosters(self.object_teams), home_away)

    @cached_property
    def team_frames(self) -> DataFrame:
        return self.team_frames_of(self.accepted_lines)

    @cached_property
    def clean_with_ball(self) -> DataFrame:
        """Flat samples with the frame's resolved ball distance."""
        b = ball.with_ball(self.frames)
        return b.select(
            "game_id", "frame", "period", "clock_us", "possession_trackable_object",
            "possession_group", "ball", F.inline("samples"),
        ).withColumn(
            "ball_distance",
            F.sqrt(
                (F.col("x") - F.col("ball.x")) * (F.col("x") - F.col("ball.x"))
                + (F.col("y") - F.col("ball.y")) * (F.col("y") - F.col("ball.y"))
            ),
        ).drop("ball")

    @cached_property
    def kin(self) -> DataFrame:
        return kinematics.kinematics(self.clean)

    @cached_property
    def kin_context(self) -> DataFrame:
        """Kinematics carrying the frame's possession and the ball distance."""
        return kinematics.kinematics(
            self.clean_with_ball,
            extra=("possession_trackable_object", "possession_group", "ball_distance"),
        )

    @cached_property
    def minute_load(self) -> DataFrame:
        return load.minute_load(self.kin)

    @cached_property
    def ball_positions(self) -> DataFrame:
        return ball.ball_positions(self.frames)

    @cached_property
    def team_spread(self) -> DataFrame:
        return spacing.team_spread(self.team_frames)

    @cached_property
    def player_spread(self) -> DataFrame:
        return spacing.player_spread(self.frames)

    @cached_property
    def spells(self) -> DataFrame:
        return possession.possession_spells(self.frames)
