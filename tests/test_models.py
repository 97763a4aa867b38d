"""Roles and formations: every labelled player and every team gets a row."""

from __future__ import annotations

from pyspark.sql import functions as F
from pitchlab.models.roles import role_classifier
from pitchlab.plans.reports import game_data


def test_players_of_neither_team_are_predicted_too(spark, small_tables):
    g = game_data(spark, small_tables)
    usual = role_classifier(g.kin, g.players, g.object_teams, g.summary)
    # As if no listed player belonged to a team.
    teamless = role_classifier(g.kin, g.players, g.object_teams.limit(0), g.summary)
    keys = ["game_id", "trackable_object", "actual_role"]
    assert sorted(usual.select(*keys).collect()) == sorted(teamless.select(*keys).collect())
    assert teamless.where(F.col("predicted_role").isNull()).isEmpty()
