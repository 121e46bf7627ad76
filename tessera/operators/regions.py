"""Nested rectangular regions of the plane, and Euclidean spanning trees built from one region up to the next.

``plant`` halves the plane again and again where half of a sample of points
lies on either side, so that regions hold about equal numbers of points and two
neighbours join into one larger rectangle. Regions are numbered like the nodes
of a binary heap: region ``n`` splits into ``2n`` and ``2n + 1``, and 1 is the
whole plane.

``region_tree`` finds spanning-tree candidates among the points of one region
and tells which points may still have a tree edge to a point outside. An edge
from ``p`` to ``q`` is in no spanning tree of all points if some ``z`` lies
closer to ``p`` than ``q`` does, and less than 60 degrees off its direction:
``q`` is then closer to ``z`` than to ``p`` as well. So once other points of the
region stand close enough in all directions in which ``p`` could look out of
it, ``p`` is done. What remains are points along the borders and along gaps.
"""

from __future__ import annotations

import numpy as np

from tessera.operators.kernels import prim_block

#: Directions are told apart by sectors of 10 degrees; one bit each says that a point is closed to it.
SECTORS = 36
CLOSED = (1 << SECTORS) - 1
#: A neighbour's sector and this many to either side are less than 60 degrees off its direction.
COVERED = 4
LEAF_POINTS = 256
_PAIRS = 2_000_000

PLANE = (-np.inf, np.inf, -np.inf, np.inf)


def halves(rect: tuple, axis: int, cut: float) -> tuple[tuple, tuple]:
    """The parts of a rectangle (x0, x1, y0, y1) below a cut, and from it on."""
    low, high = list(rect), list(rect)
    low[2 * axis + 1] = high[2 * axis] = cut
    return tuple(low), tuple(high)


def median_cut(x: np.ndarray, y: np.ndarray) -> tuple[int, float] | None:
    """Axis and value that leave about half of the points on either side, or None if all are equal."""
    spread = np.ptp(x), np.ptp(y)
    axis = int(spread[1] > spread[0])
    if not spread[axis]:
        return None
    values = (x, y)[axis]
    cut = float(np.median(values))
    if cut == values.min():
        cut = float(values[values > cut].min())
    return axis, cut


class Regions:
    """Regions of ``2 ** levels`` leaves that hold about equal shares of the given points."""

    def __init__(self, x: np.ndarray, y: np.ndarray, levels: int):
        self.levels = levels
        self.axis = np.zeros(1 << levels, np.int8)
        self.cut = np.full(1 << levels, np.inf)
        held = {1: np.arange(len(x))}
        for node in range(1, 1 << levels):
            own = held.pop(node)
            split = median_cut(x[own], y[own]) if len(own) else None
            if split:
                self.axis[node], self.cut[node] = split
            above = (x, y)[self.axis[node]][own] >= self.cut[node]
            held[2 * node], held[2 * node + 1] = own[~above], own[above]

    def place(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The leaf region of each point."""
        node = np.ones(len(x), np.int64)
        for _ in range(self.levels):
            node = 2 * node + (np.where(self.axis[node] == 0, x, y) >= self.cut[node])
        return node

    def rect(self, node: int) -> tuple:
        """The rectangle (x0, x1, y0, y1) of a region."""
        if node == 1:
            return PLANE
        parent = node // 2
        return halves(self.rect(parent), int(self.axis[parent]), self.cut[parent])[node % 2]


def _reach() -> np.ndarray:
    """For each sector the largest share of a step in it that leads right, left, up and down."""
    turns = 2 * np.pi * (np.arange(SECTORS)[:, None] + np.linspace(0, 1, 21)) / SECTORS - np.pi
    steps = np.stack([np.cos(turns), -np.cos(turns), np.sin(turns), -np.sin(turns)]).max(2)
    return np.where(steps > 1e-12, steps + 1e-3, 0)


_TOWARDS = _reach()


def ways_out(x: np.ndarray, y: np.ndarray, rect: tuple) -> np.ndarray:
    """The least distance from each point to the outside of ``rect`` in each sector."""
    walls = np.stack([rect[1] - x, x - rect[0], rect[3] - y, y - rect[2]])
    with np.errstate(divide="ignore", invalid="ignore"):
        far = np.where(_TOWARDS[:, None, :] > 0, walls[:, :, None] / _TOWARDS[:, None, :], np.inf)
    return far.min(0) * (1 - 1e-9)


def closed_sectors(x: np.ndarray, y: np.ndarray, rect: tuple, extent: float) -> np.ndarray:
    """The sectors, as bits, in which no point outside ``rect`` can share a tree edge with each point."""
    n, bits = len(x), 1 << np.arange(SECTORS, dtype=np.int64)
    found = np.zeros(n, np.int64)
    step = max(1, _PAIRS // max(n, 1))
    for i in range(0, n, step):
        dx, dy = x - x[i : i + step, None], y - y[i : i + step, None]
        away = np.sqrt(dx * dx + dy * dy)
        # A neighbour at almost no distance says nothing about far points: rounding hides its direction.
        away[away <= 1e-9 * extent] = np.inf
        sector = np.minimum(((np.arctan2(dy, dx) + np.pi) * (SECTORS / (2 * np.pi))).astype(np.int64), SECTORS - 1)
        near = np.full(len(dx) * SECTORS, np.inf)
        np.minimum.at(near, (sector + SECTORS * np.arange(len(dx))[:, None]).ravel(), away.ravel())
        near = near.reshape(-1, SECTORS)
        covering = np.min([np.roll(near, k, 1) for k in range(-COVERED, COVERED + 1)], 0)
        out = ways_out(x[i : i + step], y[i : i + step], rect)
        found[i : i + step] = ((covering < out) | np.isinf(out)) @ bits
    return found


def region_tree(ids, x, y, closed, rect: tuple, extent: float) -> tuple[list, np.ndarray]:
    """Candidate edges among the points of a region, as (src, dst, w) arrays, and the points that are not done.

    Points lie at distinct places. ``closed`` holds each point's closed sectors and is brought up to
    date. Every edge of the tree of all points whose ends both lie in the
    region is among the candidates found here or in the regions before.
    """
    edges = []

    def solve(own: np.ndarray, rect: tuple) -> np.ndarray:
        split = median_cut(x[own], y[own]) if len(own) > LEAF_POINTS else None
        if split is None:
            edges.append(prim_block(ids[own], x[own], y[own]))
        else:
            axis, cut = split
            above = (x, y)[axis][own] >= cut
            low, high = (solve(part, r) for part, r in zip((own[~above], own[above]), halves(rect, axis, cut)))
            own = np.concatenate([low, high])
            src, dst, w = prim_block(ids[own], x[own], y[own])
            upper = np.sort(ids[high])
            cross = np.isin(src, upper) != np.isin(dst, upper)
            edges.append((src[cross], dst[cross], w[cross]))
        closed[own] |= closed_sectors(x[own], y[own], rect, extent)
        return own[closed[own] != CLOSED]

    return edges, solve(np.arange(len(ids)), rect)
