"""Controlled space against a fine grid, and passing influence against its equations."""

from __future__ import annotations

import numpy as np
import pytest

from pitchlab.operators.frame_kernels import _home_shares
from pitchlab.operators.possession import possession_influence
from pitchlab.plans import reports


def grid_share(home, away, length, width, cells=400):
    """Share of grid points nearer to a home spot; equally near ones count half."""
    xs = (np.arange(cells) + 0.5) / cells * length - length / 2
    ys = (np.arange(cells) + 0.5) / cells * width - width / 2
    points = (xs[:, None] + 1j * ys[None, :]).ravel()
    h = np.abs(points[:, None] - np.asarray(home)[None, :]).min(axis=1)
    a = np.abs(points[:, None] - np.asarray(away)[None, :]).min(axis=1)
    return ((h < a).sum() + (h == a).sum() / 2) / len(points)


def _home_share(home, away, length, width):
    """The share of a single frame."""
    there = [np.ones((1, len(spots)), dtype=bool) for spots in (home, away)]
    return _home_shares(home[None], there[0], away[None], there[1], np.array([length]), np.array([width]))[0]


def test_frames_of_different_sizes_are_measured_together():
    rng = np.random.default_rng(3)
    home, away = (rng.uniform(-60, 60, (40, 11)) + 1j * rng.uniform(-38, 38, (40, 11)) for _ in range(2))
    at_home, at_away = (rng.random((40, 11)) < 0.7 for _ in range(2))
    together = _home_shares(home, at_home, away, at_away, np.full(40, 105.0), np.full(40, 68.0))
    alone = [_home_share(home[i][at_home[i]], away[i][at_away[i]], 105.0, 68.0) for i in range(40)]
    assert together == pytest.approx(alone, abs=1e-9)


@pytest.mark.parametrize("seed", range(12))
def test_controlled_area_equals_a_fine_grid(seed):
    rng = np.random.default_rng(seed)
    n, m = rng.integers(1, 14, 2)
    # Some spots lie outside the pitch, and whole metres make many equal distances.
    spots = np.unique(np.round(rng.uniform(-60, 60, n + m)) + 1j * np.round(rng.uniform(-38, 38, n + m)))
    home, away = spots[::2], spots[1::2]
    if not len(away):
        away = home + 5
    assert _home_share(home, away, 105, 68) == pytest.approx(grid_share(home, away, 105, 68), abs=2e-3)


def test_a_middle_line_on_the_touchline_gives_all_or_nothing():
    assert _home_share(np.array([52 + 0j]), np.array([53 + 0j]), 105, 68) == pytest.approx(1.0, abs=1e-6)
    assert _home_share(np.array([53 + 0j]), np.array([52 + 0j]), 105, 68) == pytest.approx(0.0, abs=1e-6)


def test_shares_of_every_frame_add_up(spark, tiny_tables):
    rows = reports.space_control_report(spark, tiny_tables).collect()
    assert rows
    assert all(0 <= r.home_share <= 1 and abs(r.home_share + r.away_share - 1) < 1e-9 for r in rows)
    assert len({(r.game_id, r.frame) for r in rows}) == len(rows)


def test_influence_solves_its_equations(spark):
    """Player 4 never passes on; the links are made up for the test."""
    links = {(1, 2): 3, (1, 3): 1, (2, 1): 2, (3, 4): 5}
    rows = [(7, "home", a, b, n) for (a, b), n in links.items()] + [(8, "away", 1, 2, 1)]
    df = spark.createDataFrame(
        rows, "game_id bigint, possession_group string, from_object bigint, to_object bigint, links bigint"
    )
    out = possession_influence(df).collect()
    got = {r.trackable_object: r.influence for r in out if r.game_id == 7}
    assert sum(got.values()) == pytest.approx(1.0)
    sent = {p: sum(n for (a, _), n in links.items() if a == p) for p in got}
    for p in got:
        received = sum(got[a] * n / sent[a] for (a, b), n in links.items() if b == p)
        assert got[p] == pytest.approx(0.15 / 4 + 0.85 * (received + got[4] / 4), abs=1e-9)


def test_influence_needs_a_damping_below_one(spark):
    with pytest.raises(ValueError):
        possession_influence(spark.range(1), damping=1.0)
