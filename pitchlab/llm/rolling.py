"""Rolling hashes and content-chosen seeds over many documents at once.

A batch of documents is laid end to end as one numpy array of units (words or
bytes). Prefix sums of a polynomial hash then give the hash of any stretch in
constant time, so windows are compared without copying text.
"""

from __future__ import annotations

import numpy as np

SEED_BASE = 0x9E3779B97F4A7C15
WINDOW_BASE = 0xD1342543DE82EF95
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64, for ``length`` places."""
    if base not in _powers or len(_powers[base][0]) < length:
        size = 1 << max(16, length - 1).bit_length() if length > 1 << 16 else 1 << 16
        tables = []
        for factor in (base, pow(base, -1, 2**64)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[base] = (tables[0], tables[1])
    return _powers[base]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Stretches:
    """Constant-time hashes of any stretch ``[start, end)`` of an array of unit codes."""

    def __init__(self, codes: np.ndarray, base: int) -> None:
        up, self.down = powers(base, len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def of_length(self, length: int) -> np.ndarray:
        """The hash of every stretch of one length, by its start."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:count]) * self.down[:count])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word (a run of bytes other than ASCII white space)."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], IS_SPACE[data], [True]))))
    return edges[0::2], edges[1::2]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in each full window of ``width`` neighbours."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def seeded_runs(codes: np.ndarray, bounds: np.ndarray, window: int, seed: int) -> dict[str, np.ndarray]:
    """Group the windows of each document by the seed that their content picks.

    ``bounds`` holds each document's first unit, then the end of the last one. Of
    the stretches of ``seed`` units inside a window, the one with the least hash
    is the window's seed (the first, on a tie), so equal windows pick equal seeds
    at equal places. Neighbouring windows with one seed form a run: its document
    (``owner``), first and last window start, the seed's place and hash, and the
    hash of all text that its windows cover (``whole``).
    """
    empty = {name: np.zeros(0, dtype=np.int64) for name in ("owner", "first", "last", "place", "seed", "whole")}
    if len(codes) < window:
        return empty
    short = Stretches(codes, SEED_BASE).of_length(seed)
    ranked = (short & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(short), dtype=np.uint64)
    place = (sliding_least(ranked, window - seed + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(place))
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(place)]
    inside = starts + window <= bounds[owner + 1]
    starts, place, owner = starts[inside], place[inside], owner[inside]
    if not len(starts):
        return empty
    turn = np.flatnonzero((np.diff(place) != 0) | (np.diff(owner) != 0))
    first, last = np.concatenate(([0], turn + 1)), np.concatenate((turn, [len(starts) - 1]))
    place, owner, first, last = place[first], owner[first], starts[first], starts[last]
    whole = Stretches(codes, WINDOW_BASE).hashes(first, last + window)
    whole = mixed(whole ^ ((place - first) << 32 | (last - first)).astype(np.uint64))
    return {
        "owner": owner, "first": first, "last": last, "place": place,
        "seed": short[place].view(np.int64), "whole": whole.view(np.int64),
    }


class Layout:
    """Texts of one batch laid end to end, as byte positions and codes of their units.

    A unit is a word (a run of bytes other than ASCII white space) or a byte.
    ``bounds[i]`` is the first unit of text ``i``; unit ``u`` covers the bytes
    ``data[starts[u]:ends[u]]``.
    """

    def __init__(self, texts: list[bytes], unit: str) -> None:
        gap = b" " if unit == "word" else b""
        self.data = np.frombuffer(gap.join(texts) + gap, dtype=np.uint8)
        ends = np.cumsum(np.array([len(text) + len(gap) for text in texts], dtype=np.int64))
        if unit == "word":
            self.starts, self.ends = word_bounds(self.data)
            self.codes = Stretches(BYTE_CODES[self.data], SEED_BASE).hashes(self.starts, self.ends)
            self.bounds = np.concatenate(([0], np.searchsorted(self.starts, ends)))
        else:
            self.starts = np.arange(len(self.data))
            self.ends = self.starts + 1
            self.codes = BYTE_CODES[self.data]
            self.bounds = np.concatenate(([0], ends))


def split_runs(
    layout: Layout, first: np.ndarray, last: np.ndarray, place: np.ndarray, window: int, block: int
) -> dict[str, np.ndarray]:
    """Cut runs of windows into blocks of up to ``block`` windows, aligned to each run's seed.

    ``seed`` becomes the hash of the stretch that all windows of a full block
    share, ``whole`` the hash of all that the block's windows cover. ``owner`` is
    the index of the run that a block comes from.
    """
    high, low = (place - first) // block, (place - last) // block
    count = high - low + 1
    owner = np.repeat(np.arange(len(first)), count)
    number = low[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = np.maximum(first[owner], place[owner] - number * block - block + 1)
    stop = np.minimum(last[owner], place[owner] - number * block)
    stretches = Stretches(layout.codes, WINDOW_BASE)
    shared_from, shared_to = place[owner] - number * block, place[owner] - number * block - block + 1 + window
    seed = mixed(stretches.hashes(shared_from, shared_to) ^ number.astype(np.uint64))
    extent = (place[owner] - start) << 32 | (stop - start)
    whole = mixed(stretches.hashes(start, stop + window) ^ extent.astype(np.uint64))
    return {"owner": owner, "first": start, "last": stop, "seed": seed.view(np.int64), "whole": whole.view(np.int64)}
