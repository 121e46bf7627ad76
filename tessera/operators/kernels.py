"""NumPy kernels that run inside Spark tasks on bounded inputs.

Each kernel receives at most one task's worth of rows (an edge budget, one
block pair of points) and is called from ``applyInPandas``; none of them is a
standalone solver for a whole table.
"""

from __future__ import annotations

import numpy as np


_EDGES_AT_ONCE = 50_000


def order_edges(w: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Permutation sorting edges by the total order (w, src, dst)."""
    return np.lexsort((dst, src, w))


def kruskal_keep(a: np.ndarray, b: np.ndarray, w: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Boolean mask of the edges in the minimum spanning forest.

    ``a``/``b`` are the endpoints to connect (current component labels);
    ``(w, src, dst)`` is the edge's original key, which fixes the order, so
    the kept set is unique even when weights tie.
    """
    n = len(a)
    keep = np.zeros(n, dtype=bool)
    if n == 0:
        return keep
    labels, inv = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(labels)))
    order = order_edges(w, src, dst)
    # Python's numbers take several times the room of NumPy's: only some edges become them at a time.
    parts = (order[s : s + _EDGES_AT_ONCE] for s in range(0, n, _EDGES_AT_ONCE))
    edges = (edge for p in parts for edge in zip(p.tolist(), inv[p].tolist(), inv[n + p].tolist()))
    kept = 0
    limit = len(labels) - 1
    for e, x, y in edges:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        while parent[y] != y:
            parent[y] = parent[parent[y]]
            y = parent[y]
        if x != y:
            if x < y:
                parent[y] = x
            else:
                parent[x] = y
            keep[e] = True
            kept += 1
            if kept == limit:
                break
    return keep


def component_labels(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connected components of an edge list: (vertex ids, lowest id in component).

    Vectorised hooking and pointer jumping: every round hooks the larger root
    of each edge onto the smaller one and then flattens the trees; labels only
    decrease, so the final root is the component's lowest id.
    """
    ids, inv = np.unique(np.concatenate([u, v]), return_inverse=True)
    n = len(u)
    a = inv[:n]
    b = inv[n:]
    lab = np.arange(len(ids))
    while True:
        ra = lab[a]
        rb = lab[b]
        diff = ra != rb
        if not diff.any():
            break
        hi = np.maximum(ra[diff], rb[diff])
        lo = np.minimum(ra[diff], rb[diff])
        np.minimum.at(lab, hi, lo)
        while True:
            nxt = lab[lab]
            if np.array_equal(nxt, lab):
                break
            lab = nxt
    return ids, ids[lab]


def prim_block(ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree of the complete Euclidean graph on a block of points.

    Dense Prim in O(n^2) time and O(n) memory. The arrays of vertices not yet
    in the tree shrink by swap-removal, so each step touches only the
    remaining vertices. Edges compare by the total order (w, lower id, higher
    id), so the tree is the unique minimum one even when distances tie.
    Returns (src, dst, w) with src < dst.
    """
    n = len(ids)
    if n < 2:
        return (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float64))
    ids = np.asarray(ids, dtype=np.int64)
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    # remaining vertices (compacted) and their best edge into the tree
    r_id = ids[1:].copy()
    r_x = x[1:].copy()
    r_y = y[1:].copy()
    dx = r_x - x[0]
    dy = r_y - y[0]
    bw = np.sqrt(dx * dx + dy * dy)
    bp = np.full(n - 1, ids[0], dtype=np.int64)  # id of the tree end of the best edge
    out_s = np.empty(n - 1, np.int64)
    out_d = np.empty(n - 1, np.int64)
    out_w = np.empty(n - 1, np.float64)
    size = n - 1
    for step in range(n - 1):
        w = bw[:size]
        c = int(np.argmin(w))
        m = w[c]
        tied = np.flatnonzero(w == m)
        if len(tied) > 1:
            lo = np.minimum(r_id[tied], bp[tied])
            hi = np.maximum(r_id[tied], bp[tied])
            best = np.lexsort((hi, lo))[0]
            c = int(tied[best])
        v_id, v_x, v_y, u_id = r_id[c], r_x[c], r_y[c], bp[c]
        out_s[step] = min(v_id, u_id)
        out_d[step] = max(v_id, u_id)
        out_w[step] = m
        size -= 1
        r_id[c], r_x[c], r_y[c], bw[c], bp[c] = r_id[size], r_x[size], r_y[size], bw[size], bp[size]
        if size == 0:
            break
        ddx = r_x[:size] - v_x
        ddy = r_y[:size] - v_y
        d = np.sqrt(ddx * ddx + ddy * ddy)
        cur = bw[:size]
        better = d < cur
        eq = np.flatnonzero(d == cur)
        if len(eq):
            # equal weight: the new edge wins when its (lower id, higher id) is smaller
            other = r_id[eq]
            new_lo = np.minimum(other, v_id)
            new_hi = np.maximum(other, v_id)
            old_lo = np.minimum(other, bp[eq])
            old_hi = np.maximum(other, bp[eq])
            better[eq] = (new_lo < old_lo) | ((new_lo == old_lo) & (new_hi < old_hi))
        cur[better] = d[better]
        bp[:size][better] = v_id
    return out_s, out_d, out_w


def closest_pair(a_ids, a_x, a_y, b_ids, b_x, b_y, chunk: int = 2_000_000):
    """Least edge between two point sets under (w, lower id, higher id): (src, dst, w)."""
    best = (np.inf, np.iinfo(np.int64).max, np.iinfo(np.int64).max)
    step = max(1, chunk // max(1, len(b_ids)))
    for s in range(0, len(a_ids), step):
        dx = a_x[s : s + step, None] - b_x[None, :]
        dy = a_y[s : s + step, None] - b_y[None, :]
        d = np.sqrt(dx * dx + dy * dy)
        m = d.min()
        if m > best[0]:
            continue
        ia, ib = np.nonzero(d == m)
        lo = np.minimum(a_ids[s + ia], b_ids[ib])
        hi = np.maximum(a_ids[s + ia], b_ids[ib])
        k = np.lexsort((hi, lo))[0]
        cand = (float(m), int(lo[k]), int(hi[k]))
        if cand < best:
            best = cand
    return best[1], best[2], best[0]
