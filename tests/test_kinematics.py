"""Kinematics on a hand-worked sequence, checked against brute force."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlab.operators.kinematics import kinematics, kinematics_whole_seconds
from pitchlab.operators.load import minute_load, peak_window

CLEAN_DDL = (
    "game_id bigint, frame bigint, period bigint, clock_us bigint, possession_trackable_object bigint, "
    "possession_group string, trackable_object bigint, track_id bigint, x double, y double, z double, "
    "is_visible boolean, is_ball boolean"
)

# (frame, seconds, x, y): a made-up sequence with a sub-second step, a repeated
# clock, and missing x and y.
SEQUENCE = [
    (0, 0.0, 0.0, 0.0), (1, 0.5, 3.0, 4.0), (2, 1.0, 3.0, 4.0), (3, 2.0, 6.0, 8.0),
    (4, 2.0, 9.0, 12.0), (5, 3.0, None, 16.0), (6, 4.0, 9.0, 16.0), (7, 5.0, 12.0, 20.0),
    (8, 6.0, 12.0, None), (9, 7.0, 12.0, 20.0),
]


def clean_rows(spark, seq, game=1, obj=101, period=1):
    rows = [(game, f, period, int(round(s * 1e6)), None, None, obj, obj, x, y, None, True, False)
            for f, s, x, y in seq]
    return spark.createDataFrame(rows, CLEAN_DDL)


def brute_force(seq):
    """Expected kinematics rows, written out step by step."""
    rows = [(f, s, x, y) for f, s, x, y in seq if x is not None and y is not None]
    rows.sort(key=lambda r: (r[1], r[0]))
    out, prev, prev_speed = [], None, None
    for f, s, x, y in rows:
        if prev is None:
            dist, dt, speed, acc = 0.0, 0.0, None, None
        else:
            dx, dy = x - prev[2], y - prev[3]
            dist = math.sqrt(dx * dx + dy * dy)
            dt = (round(s * 1e6) - round(prev[1] * 1e6)) / 1e6
            speed = 3.6 * dist / dt if dt != 0 else None
            acc = (speed - prev_speed) / dt if dt != 0 and speed is not None and prev_speed is not None else None
        out.append((f, dist, dt, speed, acc))
        prev, prev_speed = (f, s, x, y), speed
    return out


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_kinematics_matches_brute_force(spark):
    got = sorted(
        (r.frame, r.distance, r.dt, r.speed, r.acceleration)
        for r in kinematics(clean_rows(spark, SEQUENCE)).collect()
    )
    want = sorted(brute_force(SEQUENCE))
    assert len(got) == len(want) == 8
    for g, w in zip(got, want):
        assert g[0] == w[0] and all(approx(a, b) for a, b in zip(g[1:], w[1:])), (g, w)


def test_whole_second_kinematics_hand_worked(spark):
    # distance, speed, acceleration per frame, worked out by hand.
    expected = {
        0: (0, None, None), 1: (5, None, None), 2: (0, 0, None), 3: (5, 18, 18), 4: (5, None, None),
        5: (4, 14.4, None), 6: (0, 0, -14.4), 7: (5, 18, 18), 8: (20, 72, 54), 9: (20, 72, 0),
    }
    rows = {r.frame: (r.distance, r.speed, r.acceleration)
            for r in kinematics_whole_seconds(clean_rows(spark, SEQUENCE)).collect()}
    assert set(rows) == set(expected)
    for f, want in expected.items():
        assert all(approx(a, b) for a, b in zip(rows[f], want)), (f, rows[f], want)


def test_sequences_are_independent(spark):
    one = clean_rows(spark, SEQUENCE, game=1)
    other = clean_rows(spark, [(f, s, (x or 0.0) * 7.0, y) for f, s, x, y in SEQUENCE], game=2)
    alone = sorted(tuple(r) for r in kinematics(one).collect())
    together = sorted(tuple(r) for r in kinematics(one.unionByName(other)).where("game_id = 1").collect())
    assert alone == together


@settings(max_examples=5, deadline=None)
@given(st.floats(-50, 50), st.floats(-30, 30))
def test_translation_changes_only_positions(spark, ox, oy):
    base = clean_rows(spark, SEQUENCE)
    moved = clean_rows(spark, [(f, s, None if x is None else x + ox, None if y is None else y + oy)
                               for f, s, x, y in SEQUENCE])
    a = sorted((r.frame, r.distance, r.dt, r.speed) for r in kinematics(base).collect())
    b = sorted((r.frame, r.distance, r.dt, r.speed) for r in kinematics(moved).collect())
    for ra, rb in zip(a, b):
        assert ra[0] == rb[0] and approx(ra[2], rb[2])
        assert math.isclose(ra[1], rb[1], abs_tol=1e-6)


def test_minute_load_and_peak_window(spark):
    # Made-up sequence: one metre every second for three minutes.
    seq = [(i, float(i), float(i), 0.0) for i in range(181)]
    kin = kinematics(clean_rows(spark, seq))
    load = {r.minute: r for r in minute_load(kin).collect()}
    assert sorted(load) == [0, 1, 2, 3]
    assert load[1].distance == pytest.approx(60.0) and load[1].mean_speed == pytest.approx(3.6)
    peak = peak_window(kin, seconds=60).collect()
    assert len(peak) == 1
    p = peak[0]
    assert p.distance == pytest.approx(60.0)
    assert (p.window_start_us, p.window_end_us) == (0, 60_000_000)
