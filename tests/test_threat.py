"""Threat on a hand-worked half, and over the landed events."""

from __future__ import annotations

from pitchlab.operators.threat import player_threat
from pitchlab.plans import reports

EVENTS = "event_id long, game_id long, period long, clock_us long, team_id long, player_id long, event_type string, x double, y double"
GAMES = "game_id long, home_team_id long, away_team_id long, home_team_side_1st_half string, home_team_side_2nd_half string"


def test_a_hand_worked_half(spark):
    games = spark.createDataFrame([(1, 10, 20, "left_to_right", None)], GAMES)
    rows = [
        (1, 1, 1, 1, 10, 100, "pass", 5.0, 5.0),  # on to the cell in front of goal
        (2, 1, 1, 2, 10, 101, "shot", 45.0, 5.0),
        (3, 1, 1, 3, 10, 100, "pass", 5.0, 5.0),  # lost to the other team
        (4, 1, 1, 4, 20, 200, "pass", -5.0, -5.0),  # the same cell, seen from the other side; the half ends
        (5, 1, 1, None, 10, 100, "pass", 5.0, 5.0), (6, 1, 2, 1, 10, 100, "pass", 5.0, 5.0), (7, 1, 1, 1, 30, 100, "pass", 5.0, 5.0),
        (8, 1, 1, 1, 10, 100, "pass", float("nan"), 5.0),
    ]
    found = {row.player_id: (row.actions, round(row.added, 6)) for row in player_threat(spark.createDataFrame(rows, EVENTS), games).collect()}
    # One of three actions in the first cell leads to the shot, so its threat is 1/3.
    assert found == {100: (2, round(1 - 2 / 3, 6)), 101: (1, 0.0), 200: (1, round(-1 / 3, 6))}
    assert player_threat(spark.createDataFrame([], EVENTS), games).isEmpty()


def test_all_players_together_add_nothing(spark, small_tables):
    rows = reports.player_threat_report(spark, small_tables).collect()
    assert len(rows) > 10 and abs(sum(row.added for row in rows)) < 1e-4 and max(row.added for row in rows) > 0
