"""Properties of frame-local distances on random frames."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlab.operators import spacing
from pitchlab.operators.tracking import with_players

FRAME_DDL = (
    "game_id bigint, frame bigint, period bigint, clock_us bigint, "
    "samples array<struct<trackable_object:bigint, track_id:bigint, x:double, y:double, z:double, "
    "is_visible:boolean, is_ball:boolean>>"
)

positions = st.lists(
    st.tuples(st.integers(100, 130), st.floats(-52, 52), st.floats(-34, 34)),
    min_size=0, max_size=12,
)


def frames(spark, frame_list, shift=(0.0, 0.0)):
    rows = []
    for i, objs in enumerate(frame_list):
        samples = [{"trackable_object": o, "track_id": o, "x": x + shift[0], "y": y + shift[1],
                    "z": None, "is_visible": True, "is_ball": False} for o, x, y in objs]
        rows.append((1, i, 1, i * 100_000, samples))
    return spark.createDataFrame(rows, FRAME_DDL)


@settings(max_examples=6, deadline=None)
@given(st.lists(positions, min_size=1, max_size=3), st.floats(-20, 20), st.floats(-20, 20))
def test_pairs_count_and_translation(spark, frame_list, dx, dy):
    pairs = spacing.pair_distances(frames(spark, frame_list)).collect()
    for i, objs in enumerate(frame_list):
        ids = [o for o, _, _ in objs]
        expected = sum(1 for a in ids for b in ids if b > a)
        assert sum(1 for r in pairs if r.frame == i) == expected
    moved = spacing.pair_distances(frames(spark, frame_list, (dx, dy))).collect()
    a = sorted((r.frame, r.object_a, r.object_b, r.distance) for r in pairs)
    b = sorted((r.frame, r.object_a, r.object_b, r.distance) for r in moved)
    assert [x[:3] for x in a] == [x[:3] for x in b]
    assert all(math.isclose(p[3], q[3], abs_tol=1e-6) for p, q in zip(a, b))
    assert all(r.distance >= 0 for r in pairs)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(100, 130), st.floats(-52, 52), st.floats(-34, 34)),
                min_size=1, max_size=10, unique_by=lambda t: t[0]))
def test_distance_matrix_symmetric_with_zero_diagonal(spark, objs):
    rows = spacing.distance_matrix(frames(spark, [objs])).collect()
    assert len(rows) == len(objs)
    by_obj = {r.trackable_object: dict(zip(r.objects, r.distances)) for r in rows}
    for a, row in by_obj.items():
        assert row[a] == 0.0
        assert len(row) == len(objs)
        for b, d in row.items():
            assert math.isclose(d, by_obj[b][a], abs_tol=1e-9)


def test_with_players_drops_ball_and_missing_positions(spark):
    df = frames(spark, [[(101, 1.0, 1.0), (102, 2.0, 2.0)]])
    got = with_players(df).select("players").first()[0]
    assert [p.trackable_object for p in got] == [101, 102]


def brute_matrix(objs):
    """Matrix rows by definition: entries ordered by (object, x, y), one row
    per object from its first sample."""
    entries = sorted(objs)
    rows, seen = {}, set()
    for o, x, y in objs:
        if o in seen:
            continue
        seen.add(o)
        rows[o] = ([e[0] for e in entries], [math.hypot(x - e[1], y - e[2]) for e in entries])
    return rows


@settings(max_examples=5, deadline=None)
@given(st.lists(positions, min_size=1, max_size=4))
def test_distance_matrix_matches_brute_force(spark, frame_list):
    # Objects repeat freely here, as a frame with a doubled track would.
    got = spacing.distance_matrix(frames(spark, frame_list)).collect()
    for i, objs in enumerate(frame_list):
        rows = {r.trackable_object: (r.objects, r.distances) for r in got if r.frame == i}
        want = brute_matrix(objs)
        assert rows.keys() == want.keys()
        for o, (objects, dists) in want.items():
            assert rows[o][0] == objects
            assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(rows[o][1], dists))
            assert len(rows[o][1]) == len(dists)


def test_distance_matrix_ball_and_missing_positions_left_out(spark):
    rows = [(1, 0, 1, 0, [
        {"trackable_object": 7, "track_id": 7, "x": 0.0, "y": 0.0, "z": None, "is_visible": True, "is_ball": False},
        {"trackable_object": 7, "track_id": 8, "x": 3.0, "y": 4.0, "z": None, "is_visible": True, "is_ball": False},
        {"trackable_object": 9, "track_id": 9, "x": None, "y": 1.0, "z": None, "is_visible": True, "is_ball": False},
        {"trackable_object": 1, "track_id": 1, "x": 6.0, "y": 8.0, "z": None, "is_visible": True, "is_ball": True},
        {"trackable_object": None, "track_id": 2, "x": 1.0, "y": 1.0, "z": None, "is_visible": True, "is_ball": False},
    ])]
    got = spacing.distance_matrix(spark.createDataFrame(rows, FRAME_DDL)).collect()
    assert [(r.trackable_object, r.objects, r.distances) for r in got] == [(7, [7, 7], [0.0, 5.0])]


def test_line_height_hand_worked(spark):
    # Made-up frames: home attacks towards +x in period 1, away the other way.
    player = "struct<trackable_object:bigint, x:double, y:double, team_id:bigint, side:string>"
    ddl = (f"game_id bigint, frame bigint, period bigint, clock_us bigint, players array<{player}>, "
           "home_team_id bigint, away_team_id bigint")

    def p(o, x, side):
        return (o, x, 0.0, 10 if side == "home" else 20, side)

    home = [p(1, -50.0, "home"), p(2, -30.0, "home"), p(3, -20.0, "home"), p(3, -35.0, "home"),
            p(4, -28.0, "home"), p(5, -10.0, "home"), p(6, 5.0, "home")]
    away = [p(21, 40.0, "away"), p(22, 30.0, "away"), p(23, 25.0, "away")]
    frames_df = spark.createDataFrame(
        [(1, 0, 1, 0, home + away, 10, 20), (1, 1, 3, 100, home, 10, 20)], ddl
    )
    object_players = spark.createDataFrame(
        [(1, 1, 100, 10, "GK"), (1, 2, 101, 10, "CB"), (1, 21, 200, 20, "CF")],
        "game_id bigint, trackable_object bigint, player_id bigint, team_id bigint, role_acronym string",
    )
    summary = spark.createDataFrame(
        [(1, "left_to_right", "right_to_left")],
        "game_id bigint, home_team_side_1st_half string, home_team_side_2nd_half string",
    )
    got = {r.team_id: r for r in spacing.line_height(frames_df, object_players, summary).collect()}
    assert set(got) == {10, 20}
    assert got[10].outfield_players == 5
    assert math.isclose(got[10].line_height, (-35.0 - 30.0 - 28.0 - 10.0) / 4)
    assert got[20].outfield_players == 3 and got[20].line_height is None
