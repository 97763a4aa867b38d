"""Vectorised per-frame distance kernels over Arrow batches.

Pairwise distances within a frame cost ``n^2`` arithmetic steps per frame.
Spark's higher-order functions evaluate such nested lambdas interpreted, one
value at a time, so these kernels run instead inside ``mapInArrow``: each
task receives Arrow record batches of frames (one row per frame, with its
player list), pads the frames of a chunk into ``[frames, n]`` NumPy arrays and
evaluates all distances of the chunk at once. Spark still plans, partitions
and aggregates everything around them; a kernel only maps one batch of frames
to rows, holding at most one chunk of frames in memory.

Every kernel expects a ``players`` column of
``array<struct<trackable_object bigint, x double, y double, side int>>``
(``side`` 1 home, 2 away, 0 neither) and passes through the listed key
columns of each frame.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with each task instead of importing it by name on
# the executors, so the kernels run wherever the Python workers start, with
# or without the library on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Frames evaluated together; bounds a task's working memory to about
# CHUNK * n * n * 8 bytes per temporary array (n is the largest frame).
CHUNK = 2048

# Numbers per temporary array where frames are cut into smaller blocks, so that these stay in a processor's cache.
BLOCK = 1 << 14

# Metres from the centre spot at which no player stands.
FAR = 1e150


class PaddedFrames:
    """A chunk of frames as padded ``[frames, n]`` arrays."""

    def __init__(self, players: pa.ListArray):
        offsets = players.offsets.to_numpy()
        counts = np.diff(offsets)
        values = players.values.slice(offsets[0], offsets[-1] - offsets[0]) if len(players) else None
        self.counts = counts
        self.frames = len(counts)
        width = max(int(counts.max()) if self.frames else 0, 1)
        self.frame_of = np.repeat(np.arange(self.frames), counts)
        self.slot_of = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
        self.valid = np.zeros((self.frames, width), dtype=bool)
        self.valid[self.frame_of, self.slot_of] = True
        self.obj = self._pad(values, "trackable_object", np.int64, -1)
        self.x = self._pad(values, "x", np.float64, np.nan)
        self.y = self._pad(values, "y", np.float64, np.nan)
        self.side = self._pad(values, "side", np.int64, 0)

    def _pad(self, values, name, dtype, fill):
        out = np.full(self.valid.shape, fill, dtype=dtype)
        if values is not None and len(values):
            col = values.field(name).to_numpy(zero_copy_only=False)
            out[self.frame_of, self.slot_of] = col
        return out

    def distances(self) -> np.ndarray:
        dx = self.x[:, :, None] - self.x[:, None, :]
        dy = self.y[:, :, None] - self.y[:, None, :]
        return np.sqrt(dx * dx + dy * dy)

    def pair_mask(self) -> np.ndarray:
        """Both slots hold players."""
        return self.valid[:, :, None] & self.valid[:, None, :]

    def repeat(self, column: pa.Array, counts=None) -> pa.Array:
        """A per-frame column repeated once per player of the frame."""
        counts = self.counts if counts is None else counts
        idx = np.repeat(np.arange(len(column)), counts)
        return column.take(pa.array(idx, type=pa.int64()))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            yield batch.slice(start, CHUNK)


def _players(batch: pa.RecordBatch) -> pa.ListArray:
    return batch.column(batch.schema.get_field_index("players"))


def player_pair_sums(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Per player sample: distance to the frame's ball (columns ``ball_x``,
    ``ball_y``; NULL without a ball) and the sum and count of distances to
    samples of other objects in the same frame. Output: ``keys``,
    trackable_object, ball_distance, pair_sum, pairs."""
    for batch in _chunks(batches):
        f = PaddedFrames(_players(batch))
        if f.frames == 0:
            continue
        other = f.pair_mask() & (f.obj[:, :, None] != f.obj[:, None, :])
        d = f.distances()
        sums = np.where(other, d, 0.0).sum(axis=2)
        counts = other.sum(axis=2)
        bx = batch.column(batch.schema.get_field_index("ball_x")).to_numpy(zero_copy_only=False)
        by = batch.column(batch.schema.get_field_index("ball_y")).to_numpy(zero_copy_only=False)
        px, py = f.x[f.frame_of, f.slot_of], f.y[f.frame_of, f.slot_of]
        ex, ey = px - bx[f.frame_of].astype(np.float64), py - by[f.frame_of].astype(np.float64)
        ball = np.sqrt(ex * ex + ey * ey)
        cols = [f.repeat(batch.column(batch.schema.get_field_index(k))) for k in keys]
        cols += [
            pa.array(f.obj[f.frame_of, f.slot_of]),
            pa.array(ball, mask=np.isnan(ball)),
            pa.array(sums[f.frame_of, f.slot_of]),
            pa.array(counts[f.frame_of, f.slot_of].astype(np.int64)),
        ]
        yield pa.RecordBatch.from_arrays(
            cols, names=keys + ["trackable_object", "ball_distance", "pair_sum", "pairs"]
        )


def pair_rows(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Every unordered pair of samples with different objects, the smaller
    object first. Output: ``keys``, object_a, object_b, distance."""
    for batch in _chunks(batches):
        f = PaddedFrames(_players(batch))
        if f.frames == 0:
            continue
        mask = f.pair_mask() & (f.obj[:, None, :] > f.obj[:, :, None])
        frame_idx, i, j = np.nonzero(mask)
        d = f.distances()[frame_idx, i, j]
        per_frame = np.bincount(frame_idx, minlength=f.frames)
        cols = [f.repeat(batch.column(batch.schema.get_field_index(k)), per_frame) for k in keys]
        cols += [pa.array(f.obj[frame_idx, i]), pa.array(f.obj[frame_idx, j]), pa.array(d)]
        yield pa.RecordBatch.from_arrays(cols, names=keys + ["object_a", "object_b", "distance"])


def team_pair_means(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Per frame and side (1 home, 2 away) with at least one player: players
    and mean distance over pairs of different objects of that side (NULL
    without a pair). Output: ``keys``, side, players, mean_distance."""
    for batch in _chunks(batches):
        f = PaddedFrames(_players(batch))
        if f.frames == 0:
            continue
        d = f.distances()
        out_frames, out_side, out_players, out_mean = [], [], [], []
        for side in (1, 2):
            member = f.valid & (f.side == side)
            players = member.sum(axis=1)
            mask = member[:, :, None] & member[:, None, :] & (f.obj[:, None, :] > f.obj[:, :, None])
            n = mask.sum(axis=(1, 2))
            total = np.where(mask, d, 0.0).sum(axis=(1, 2))
            keep = np.nonzero(players > 0)[0]
            out_frames.append(keep)
            out_side.append(np.full(len(keep), side, dtype=np.int32))
            out_players.append(players[keep].astype(np.int64))
            mean = np.divide(total[keep], n[keep], out=np.zeros(len(keep)), where=n[keep] > 0)
            out_mean.append(pa.array(mean, mask=n[keep] == 0))
        frames = np.concatenate(out_frames)
        cols = [batch.column(batch.schema.get_field_index(k)).take(pa.array(frames, type=pa.int64()))
                for k in keys]
        cols += [
            pa.array(np.concatenate(out_side)),
            pa.array(np.concatenate(out_players)),
            pa.concat_arrays(out_mean),
        ]
        yield pa.RecordBatch.from_arrays(cols, names=keys + ["side", "players", "mean_distance"])


def nearest_opponents(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Per player sample with a side: the nearest sample of the other side
    (smaller object on ties) and its distance, NULL when there is none.
    Output: ``keys``, trackable_object, side, opponent_object, distance."""
    for batch in _chunks(batches):
        f = PaddedFrames(_players(batch))
        if f.frames == 0:
            continue
        d = f.distances()
        opp = f.pair_mask() & (f.side[:, :, None] > 0) & (f.side[:, None, :] > 0) & (
            f.side[:, :, None] != f.side[:, None, :]
        )
        dd = np.where(opp, d, np.inf)
        best = dd.min(axis=2, keepdims=True)
        tie = opp & (dd == best)
        obj = np.where(tie, f.obj[:, None, :], np.iinfo(np.int64).max).min(axis=2)
        sel = f.side[f.frame_of, f.slot_of] > 0
        fi, si = f.frame_of[sel], f.slot_of[sel]
        found = np.isfinite(best[fi, si, 0])
        counts = np.bincount(fi, minlength=f.frames)
        cols = [f.repeat(batch.column(batch.schema.get_field_index(k)), counts) for k in keys]
        cols += [
            pa.array(f.obj[fi, si]),
            pa.array(f.side[fi, si].astype(np.int32)),
            pa.array(obj[fi, si], mask=~found),
            pa.array(np.where(found, best[fi, si, 0], 0.0), mask=~found),
        ]
        yield pa.RecordBatch.from_arrays(
            cols, names=keys + ["trackable_object", "side", "opponent_object", "distance"]
        )


def matrix_rows(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Each object's row of its frame's distance matrix. ``objects`` lists the
    frame's samples ordered by (object, x, y), repeats kept, and
    ``distances`` the distance from the row's sample to each; an object seen
    twice in a frame gets one row, from its first sample in ``players``.
    Output: ``keys``, trackable_object, objects, distances."""
    for batch in _chunks(batches):
        f = PaddedFrames(_players(batch))
        if f.frames == 0:
            continue
        width = f.valid.shape[1]
        # Sort slots by (object, x, y); empty slots last.
        last = np.iinfo(np.int64).max
        order = np.lexsort((f.y, f.x, np.where(f.valid, f.obj, last)), axis=-1)
        sorted_obj = np.take_along_axis(f.obj, order, axis=1)
        d = np.take_along_axis(f.distances(), order[:, None, :], axis=2)
        # A slot is its object's row unless an earlier slot holds the same object.
        earlier = np.tril(np.ones((width, width), dtype=bool), k=-1)
        repeat = (f.pair_mask() & (f.obj[:, :, None] == f.obj[:, None, :]) & earlier).any(axis=2)
        fi, si = np.nonzero(f.valid & ~repeat)
        lengths = f.counts[fi]
        inside = np.arange(width)[None, :] < lengths[:, None]
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
        cols = [f.repeat(batch.column(batch.schema.get_field_index(k)), np.bincount(fi, minlength=f.frames))
                for k in keys]
        cols += [
            pa.array(f.obj[fi, si]),
            pa.ListArray.from_arrays(offsets, pa.array(sorted_obj[fi][inside])),
            pa.ListArray.from_arrays(offsets, pa.array(d[fi, si][inside])),
        ]
        yield pa.RecordBatch.from_arrays(
            cols, names=keys + ["trackable_object", "objects", "distances"]
        )


def controlled_shares(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Per frame with players of both teams: the shares of the pitch (columns
    ``pitch_length``, ``pitch_width``, centred on 0) nearer to the home and to
    the away team. Output: ``keys``, home_share, away_share.

    Where players of both teams stand on one spot, the area around them counts
    half for each: the mean of giving it to either team.
    """
    for batch in _chunks(batches):
        f = PaddedFrames(_players(batch))
        length, width = (
            batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("pitch_length", "pitch_width")
        )
        spots = np.where(np.isfinite(f.x) & np.isfinite(f.y), f.x + 1j * f.y, np.nan)
        (home, at_home), (away, at_away) = (_team_spots(spots, f.side == side) for side in (1, 2))
        rows = np.flatnonzero(at_home.any(axis=1) & at_away.any(axis=1))
        shares = np.empty(len(rows))
        step = max(1, BLOCK // (home.shape[1] * (away.shape[1] + 4)))
        for start in range(0, len(rows), step):
            i = rows[start:start + step]
            meet = (home[i][:, :, None] == away[i][:, None, :]) & at_home[i][:, :, None] & at_away[i][:, None, :]
            share = _home_shares(home[i], at_home[i], away[i], at_away[i] & ~meet.any(axis=1), length[i], width[i])
            both = np.flatnonzero(meet.any(axis=(1, 2)))
            if len(both):
                k = i[both]
                other = _home_shares(home[k], at_home[k] & ~meet[both].any(axis=2), away[k], at_away[k], length[k], width[k])
                share[both] = (share[both] + other) / 2
            shares[start:start + step] = share
        kept = pa.array(rows, type=pa.int64())
        cols = [batch.column(batch.schema.get_field_index(k)).take(kept) for k in keys]
        yield pa.RecordBatch.from_arrays(
            [*cols, pa.array(shares), pa.array(1.0 - shares)], names=[*keys, "home_share", "away_share"]
        )


def _team_spots(spots: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per frame a team's spots, moved to the front, and which of them count: each known spot once."""
    own = own & ~np.isnan(spots)
    order = np.argsort(~own, axis=1, kind="stable")[:, :max(1, int(own.sum(axis=1).max(initial=0)))]
    spots, own = np.take_along_axis(spots, order, axis=1), np.take_along_axis(own, order, axis=1)
    earlier = np.tri(spots.shape[1], k=-1, dtype=bool)
    return np.where(own, spots, 0), own & ~((spots[:, :, None] == spots[:, None, :]) & earlier).any(axis=2)


def _home_shares(home: np.ndarray, at_home: np.ndarray, away: np.ndarray, at_away: np.ndarray,
                 length: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Per frame the share of the pitch nearer to a home spot than to any away spot.

    Spots are complex numbers; those that count (``at_home``, ``at_away``) differ. By the
    divergence theorem, twice the home area is the sum over its border pieces of their
    length times their line's distance from the centre spot. The border consists of pieces
    of the middle lines between home and away spots, and of pieces of the touchlines.
    """
    frames, homes, aways = len(home), home.shape[1], away.shape[1]
    # Places without a spot stand so far off that they are never the nearest.
    home, away = np.where(at_home, home, FAR), np.where(at_away, away, FAR)
    # A tenth of a micrometre more, so that no middle line lies on a touchline.
    corners = np.stack([length, width], axis=1) / 2 + 1e-7

    # Middle lines: a point and a direction for each pair of opponents.
    pair = at_home[:, :, None] & at_away[:, None, :]
    gap = np.where(pair, away[:, None, :] - home[:, :, None], 1)
    out = (gap / np.abs(gap)).reshape(frames, -1)
    middle = ((away[:, None, :] + home[:, :, None]) / 2).reshape(frames, -1)
    # Touchlines, once for each home spot.
    sides = np.array([1, -1, 1j, -1j])
    reach = corners[:, [0, 0, 1, 1]]
    out = np.hstack([out, np.tile(sides, (frames, homes))])
    middle = np.hstack([middle, np.tile(sides * reach, (1, homes))])
    owner = home[:, np.concatenate([np.repeat(np.arange(homes), aways), np.repeat(np.arange(homes), 4)])]
    line = np.hstack([pair.reshape(frames, -1), np.repeat(at_home, 4, axis=1)])

    # Along middle + t * along, a spot nearer than the owner rules out one
    # side of a limit on t; so does each touchline.
    along = out * 1j
    (ax, ay), (mx, my), (px, py) = ((v.real.copy(), v.imag.copy()) for v in (along, middle, owner))
    own = (px * px + py * py) / 2 - px * mx - py * my
    upper, lower = np.full(line.shape, np.inf), np.full(line.shape, -np.inf)

    def rule_out(slope: np.ndarray, room: np.ndarray) -> None:
        # Without a slope the whole line is ruled out if there is no room, and nothing otherwise.
        limit = room / (slope + 0.0)
        np.fmin(upper, np.where(slope >= 0, limit, np.inf), out=upper)
        np.fmax(lower, np.where(slope < 0, limit, -np.inf), out=lower)

    with np.errstate(divide="ignore", invalid="ignore"):
        for k, spot in enumerate(np.hstack([home, away]).T):
            x, y = spot.real[:, None], spot.imag[:, None]
            slope = (x - px) * ax + (y - py) * ay
            room = (x * x + y * y) / 2 - x * mx - y * my - own
            # The two spots that a middle line lies between do not limit it.
            same = slice((k - homes), homes * aways, aways) if k >= homes else slice(k * aways, (k + 1) * aways)
            slope[:, same] = room[:, same] = 0.0
            if k < homes:
                edges = slice(homes * aways + 4 * k, homes * aways + 4 * k + 4)
                slope[:, edges] = room[:, edges] = 0.0
            rule_out(slope, room)
        for side, far in zip(sides, reach.T):
            rule_out(side.real * ax + side.imag * ay, far[:, None] - side.real * mx - side.imag * my)
        piece = np.where(line, np.fmax(upper - lower, 0.0), 0.0)
    distance = mx * out.real + my * out.imag
    share = np.clip((piece * distance).sum(axis=1) / 2 / (length * width), 0.0, 1.0)
    return np.where(at_away.any(axis=1), np.where(at_home.any(axis=1), share, 0.0), 1.0)
