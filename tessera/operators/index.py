"""A k-d tree over the points that one task holds, searched for many places at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tessera.functions.geometry import np_sq_dist
from tessera.operators.regions import median_cut

LEAF = 32
#: Places that are searched together, and distances computed for them before they are parted instead.
TOGETHER = 64
_WIDE = 200_000


def leaves_of(x: np.ndarray, y: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Positions of the points, near ones together, ``size`` at most unless at one place."""
    parts = [np.arange(len(x))]
    while parts:
        own = parts.pop()
        split = median_cut(x[own], y[own]) if len(own) > size else None
        if split is None:
            yield own
        else:
            above = (x, y)[split[0]][own] >= split[1]
            parts += [own[above], own[~above]]


def _box(x: np.ndarray, y: np.ndarray) -> tuple:
    return x.min(), x.max(), y.min(), y.max()


class PointIndex:
    """Finds the nearest of its points; of equally near ones those that come first."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.x, self.y = x, y
        self.leaves = [np.sort(own) for own in leaves_of(x, y, LEAF)] if len(x) else []
        self.sizes = np.array([len(own) for own in self.leaves])
        self.boxes = np.array([_box(x[own], y[own]) for own in self.leaves]).reshape(-1, 4).T

    def _close(self, px: np.ndarray, py: np.ndarray, m: int, slack: float, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the leaves that may hold one of the ``m`` nearest points of any given place, and some that hold ``m``."""
        x0, x1, y0, y1 = _box(px, py)
        bx0, bx1, by0, by1 = self.boxes[:, leaves]
        nearest = np.maximum(0, np.maximum(bx0 - x1, x0 - bx1)) ** 2 + np.maximum(0, np.maximum(by0 - y1, y0 - by1)) ** 2
        # Any point of a leaf is at most this far from any of the places.
        farthest = np.maximum(bx1 - x0, x1 - bx0) ** 2 + np.maximum(by1 - y0, y1 - by0) ** 2
        first = np.argpartition(farthest, m - 1)[:m] if m < len(leaves) else np.arange(len(leaves))
        first = first[np.argsort(farthest[first])]
        enough = np.searchsorted(np.cumsum(self.sizes[leaves[first]]), m)
        if enough == len(first):
            return leaves, leaves
        reach = np.sqrt(farthest[first[enough]]) * (1 + 1e-9) + slack
        return leaves[nearest <= reach**2 * (1 + 1e-9)], leaves[first[: enough + 1]]

    def _candidates(self, px: np.ndarray, py: np.ndarray, m: int, slack: float, leaves: np.ndarray) -> np.ndarray:
        """Positions that hold the ``m`` nearest points of all the given places, which lie in some of the leaves."""
        leaves, some = self._close(px, py, m, slack, leaves)
        close = np.concatenate([self.leaves[i] for i in some])
        if len(some) < len(leaves) and len(close) >= m:
            held = np.partition(np_sq_dist(px, py, self.x[close], self.y[close]), m - 1, axis=1)[:, m - 1]
            reach = np.sqrt(held.max()) * (1 + 1e-9) + slack
            x0, x1, y0, y1 = _box(px, py)
            bx0, bx1, by0, by1 = self.boxes[:, leaves]
            nearest = np.hypot(np.maximum(0, np.maximum(bx0 - x1, x0 - bx1)), np.maximum(0, np.maximum(by0 - y1, y0 - by1)))
            leaves = leaves[nearest <= reach]
        return np.sort(np.concatenate([self.leaves[i] for i in leaves]))

    def groups(self, px: np.ndarray, py: np.ndarray, m: int, slack: float = 0.0) -> Iterator[tuple]:
        """Places that lie together, as positions, with the points that may be among their ``m`` nearest."""
        parts = [(np.arange(len(px)), np.arange(len(self.leaves)))] if len(px) and len(self.x) else []
        while parts:
            own, leaves = parts.pop()
            if len(own) > TOGETHER:
                # Halves of the places look only where the whole could find its nearest points.
                leaves = self._close(px[own], py[own], m, slack, leaves)[0]
                split = median_cut(px[own], py[own])
                if split:
                    above = (px, py)[split[0]][own] >= split[1]
                    parts += [(own[above], leaves), (own[~above], leaves)]
                    continue
                if len(own) > 4 * TOGETHER:  # all at one place
                    parts += [(part, leaves) for part in np.array_split(own, -(-len(own) // TOGETHER))]
                    continue
            near = self._candidates(px[own], py[own], m, slack, leaves)
            if len(own) * len(near) > _WIDE and len(own) > 1:
                # A place far from the others makes the search wide for all: part them in the middle.
                x0, x1, y0, y1 = _box(px[own], py[own])
                values, middle = (px[own], (x0 + x1) / 2) if x1 - x0 >= y1 - y0 else (py[own], (y0 + y1) / 2)
                above = values > middle
                if above.any() and not above.all():
                    parts += [(own[above], leaves), (own[~above], leaves)]
                    continue
            yield own, near

    def nearest(self, px: np.ndarray, py: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position of the nearest point of each place, and its squared distance (NaN for a place that is not finite)."""
        at, d2 = np.zeros(len(px), np.int64), np.full(len(px), np.nan)
        known = np.flatnonzero(np.isfinite(px) & np.isfinite(py))
        for own, near in self.groups(px[known], py[known], 1):
            own = known[own]
            for part in np.array_split(own, -(-len(own) * len(near) // 4_000_000)):
                away = np_sq_dist(px[part], py[part], self.x[near], self.y[near])
                best = away.argmin(1)
                at[part], d2[part] = near[best], away[np.arange(len(part)), best]
        return at, d2

    def nearest_few(self, px: np.ndarray, py: np.ndarray, m: int, digits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``m`` nearest points of each place: place, point and distance, compared after rounding to ``digits``."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for own, near in self.groups(px, py, m, slack=2 * 10.0**-digits):
            away = np.sqrt(np_sq_dist(px[own], py[own], self.x[near], self.y[near]))
            key = np.round(away, digits)
            last = np.partition(key, m - 1, axis=1)[:, m - 1 : m] if len(near) > m else np.inf
            row, column = np.nonzero(key <= last)
            order = np.lexsort((column, key[row, column], row))
            row, column = row[order], column[order]
            starts = np.searchsorted(row, np.arange(len(own)))
            first = np.arange(len(row)) - starts[row] < m
            row, column = row[first], column[first]
            found.append((own[row], near[column], away[row, column]))
        return tuple(map(np.concatenate, zip(*found)))
