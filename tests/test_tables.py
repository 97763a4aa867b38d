"""Game, player and tracking tables on a hand-worked game."""

from __future__ import annotations

from datetime import timedelta

from pitchlab.lineage import DEFAULT_RUN
from pitchlab.operators import ball, games, spacing, tracking
from pitchlab.plans.model import GameData
from pitchlab.schemas import GAME_PLAYERS_SUMMARY_DDL, GAME_SUMMARY_DDL, GAME_TRACKING_DDL, struct_type
from pitchlab.sources.landing import read_tracking
from tests.fixtures import DELIVERED, document, frames_df, player, sheets_df, tiny_game, tracking_line, sample


def same_columns(df, ddl):
    """Names and types in declared order (nullability aside)."""
    want = [(f.name, f.dataType) for f in struct_type(ddl).fields]
    return [(f.name, f.dataType) for f in df.schema.fields] == want


class _Landing:
    def __init__(self, frames, sheets, events=None, step_log=None):
        self.frames, self.sheets, self.events, self.step_log = frames, sheets, events, step_log


def game_data(spark):
    frames, sheets = tiny_game(spark)
    return GameData(_Landing(frames, sheets), DEFAULT_RUN)


def test_game_summary(spark):
    g = game_data(spark)
    rows = g.summary.collect()
    assert same_columns(g.summary, GAME_SUMMARY_DDL)
    assert len(rows) == 1
    r = rows[0]
    assert (r.home_result, r.away_result, r.competition_id, r.ball_id) == ("win", "lose", 70, 55)
    assert (r.home_team_side_1st_half, r.home_team_side_2nd_half) == ("left_to_right", "right_to_left")


def test_game_players_summary(spark):
    g = game_data(spark)
    assert same_columns(g.players, GAME_PLAYERS_SUMMARY_DDL)
    rows = g.players.collect()
    assert len(rows) == 4
    assert {r.competition_id for r in rows} == {7}


def test_game_tracking_drops_empty_frame_and_keeps_invisible(spark):
    g = game_data(spark)
    t = tracking.game_tracking(g.accepted_lines, DEFAULT_RUN)
    assert same_columns(t, GAME_TRACKING_DDL)
    rows = t.collect()
    assert len(rows) == 5
    assert any(r.is_visible is False for r in rows)
    assert {r.timestamp for r in rows} == {"00:00:00.1", "00:00:00.6"}


def test_team_roster_keeps_team_without_players(spark):
    g = game_data(spark)
    rows = games.team_roster(g.teams, g.players).collect()
    assert sorted((r.team_id, r.player_id) for r in rows) == [(1, 1), (1, 2), (1, 3), (2, None)]


def test_enriched_tracking(spark):
    g = game_data(spark)
    rows = tracking.enriched_tracking(g.teams, g.players, g.frames, DEFAULT_RUN).collect()
    got = sorted((r.team_id, r.player_id, r.frame) for r in rows)
    none = float("-inf")
    assert sorted(got, key=lambda t: tuple(none if v is None else v for v in t)) == [
        (1, 1, 1), (1, 1, 2), (1, 2, 1), (1, 3, None), (2, None, None)]
    untracked = [r for r in rows if r.player_id == 3][0]
    assert untracked.tec_id is None and untracked.trackable_object is None


def test_ball_distance(spark):
    g = game_data(spark)
    rows = {(r.frame, r.trackable_object): r.ball_distance for r in ball.ball_distance(g.frames).collect()}
    assert rows == {(1, 101): 5.0, (1, 102): 10.0, (1, 109): 5.0, (2, 101): None}


def test_pair_distances_without_ball(spark):
    g = game_data(spark)
    rows = {(r.frame, r.object_a, r.object_b): r.distance for r in spacing.pair_distances(g.frames).collect()}
    assert rows == {(1, 101, 102): 5.0, (1, 101, 109): 10.0, (1, 102, 109): 15.0}


def test_team_spread(spark):
    g = game_data(spark)
    rows = {(r.team_id, r.frame): (r.players, r.mean_distance) for r in g.team_spread.collect()}
    assert rows == {(1, 1): (2, 5.0), (1, 2): (1, None)}


def test_latest_document_wins_and_mismatched_id_is_refused(spark):
    from datetime import datetime

    later = datetime(2024, 1, 7)
    docs = [
        document(10000, [], scores=(1, 1)),
        document(10000, [], scores=(None, 3), modified=later),
        document(20000, [], doc_id=20001),
        document(30000, [], sides=("left_to_right",)),
    ]
    g = GameData(_Landing(frames_df(spark, [tracking_line(1, None, None, 0, [])]), sheets_df(spark, docs)))
    rows = {r.game_id: r for r in g.summary.collect()}
    assert set(rows) == {10000, 30000}
    assert (rows[10000].home_result, rows[10000].away_result) == ("draw", "draw")
    assert rows[30000].home_team_side_2nd_half is None
    rejected = [(r.kind, r.reason, r.raw_value) for r in g.rejected.collect()]
    assert rejected == [("metadata", "id_mismatch", "20001")]


def test_repeated_lines_and_later_delivery(spark):
    from datetime import datetime

    later = datetime(2024, 1, 8)
    lines = [
        tracking_line(1, "00:00:01.00", 1, 1, [sample(1.0, 1.0, 101)]),
        tracking_line(2, "00:00:01.00", 1, 1, [sample(1.0, 1.0, 101)]),
        tracking_line(3, "00:00:02.00", 1, 2, [sample(2.0, 2.0, 101)]),
        tracking_line(1, "00:00:02.00", 1, 2, [sample(9.0, 9.0, 101)], modified=later),
        tracking_line(4, "25:00:00", 1, 3, [sample(3.0, 3.0, 101)]),
        tracking_line(1, "00:00:01.00", 1, 1, [], source="landing/tracking/x_tracking.json"),
    ]
    g = GameData(_Landing(frames_df(spark, lines), sheets_df(spark, [document(10000, [])])))
    clean = sorted((r.frame, r.x) for r in g.clean.collect())
    assert clean == [(1, 1.0), (2, 9.0)]
    reasons = sorted(r.reason for r in g.rejected.collect())
    assert reasons == ["bad_clock", "bad_name"]


def test_the_latest_line_of_a_frame_is_kept(spark):
    # Lines made up for the test: frame 1 has two deliveries, frame 2 a repeated line, frame 3 one line.
    later = DELIVERED + timedelta(days=1)
    lines = [tracking_line(n, "00:00:01.00", 1, frame, [sample(float(n), 0.0, 5)], modified=at)
             for n, frame, at in [(9, 1, DELIVERED), (1, 1, later), (3, 2, DELIVERED), (4, 2, DELIVERED), (5, 3, DELIVERED), (6, None, DELIVERED)]]
    expected = [(1, 1), (2, 4), (3, 5)]
    # The same line twice counts once, too.
    for landed in (lines, lines + [lines[3], lines[4]]):
        kept = tracking.kept_lines(read_tracking(frames_df(spark, landed)))
        assert sorted((row.frame, row.line_no) for row in kept.collect()) == expected
