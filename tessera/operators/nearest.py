"""Nearest-center assignment and the aggregates built on it.

``assign_nearest`` labels every point with its nearest center (squared
Euclidean distance; ties go to the lowest center id) and picks one of three
physical strategies from the number of centers, which it counts first:

- few centers (``UNROLL_LIMIT``): the centers become literals in one
  ``least(struct(d2, id), ...)`` expression, evaluated in generated code
  inside the scan's stage; no shuffle, no Python.
- a bounded number (``BROADCAST_LIMIT``): the centers are shipped once as a
  broadcast NumPy array and each Arrow batch of points is scored in vectorised
  blocks (``mapInPandas``), against all of them or, from ``INDEX_FROM`` on,
  against those that a k-d tree finds near; still no shuffle.
- more centers than that: an exact grid join. Centers are bucketed into square
  cells; each point is joined (equi-join on the cell key) with the 3x3 cells
  around it and keeps the best candidate when it is closer than the block's
  margin, which proves no unseen center can beat it. Points that are not
  proven move on to a grid three times coarser, until all are resolved.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geometry import np_sq_dist, sq_dist
from tessera.operators.index import PointIndex
from tessera.session import cut_lineage

UNROLL_LIMIT = 16
BROADCAST_LIMIT = 200_000
INDEX_FROM = 256  # centers from which on a task indexes them
_CHUNK_CELLS = 100_000  # points x centers per NumPy block, few enough for a processor cache


def _centers_frame(centers: DataFrame, cid: str, cx: str, cy: str) -> DataFrame:
    return centers.select(
        F.col(cid).cast("bigint").alias("_cid"),
        F.col(cx).cast("double").alias("_cx"),
        F.col(cy).cast("double").alias("_cy"),
    )


def assign_nearest(
    points: DataFrame,
    centers: DataFrame,
    *,
    pid: str = "id",
    px: str = "x",
    py: str = "y",
    cid: str = "cluster_no",
    cx: str = "x",
    cy: str = "y",
    out_id: str = "cluster_no",
    out_d2: str = "d2",
    strategy: str | None = None,
) -> DataFrame:
    """Append ``out_id`` (nearest center id) and ``out_d2`` (its squared distance).

    ``points`` keeps all of its columns; ``pid`` must be unique (the grid
    strategy joins results back on it). ``strategy`` forces "unrolled",
    "broadcast" or "grid"; by default it follows the center count. With no
    centers at all the two new columns are null.
    """
    c = _centers_frame(centers, cid, cx, cy).persist()
    id_type = centers.schema[cid].dataType
    n = c.count()
    if strategy is None:
        if n > BROADCAST_LIMIT:
            strategy = "grid"
        else:
            strategy = "unrolled" if n <= UNROLL_LIMIT else "broadcast"
    if n == 0:
        return points.withColumn(out_id, F.lit(None).cast(id_type)).withColumn(out_d2, F.lit(None).cast("double"))
    if strategy == "grid":
        out = _assign_grid(points, c, pid, px, py, out_id, out_d2)
    else:
        if n > BROADCAST_LIMIT:
            raise ValueError(f"{n} centers exceed the broadcast limit {BROADCAST_LIMIT}")
        rows = sorted(c.collect(), key=lambda r: r["_cid"])
        c.unpersist()
        ids = np.array([r["_cid"] for r in rows], dtype=np.int64)
        xs = np.array([r["_cx"] for r in rows], dtype=np.float64)
        ys = np.array([r["_cy"] for r in rows], dtype=np.float64)
        if strategy == "unrolled":
            out = _assign_unrolled(points, ids, xs, ys, px, py, out_id, out_d2)
        else:
            out = _assign_broadcast(points, ids, xs, ys, px, py, out_id, out_d2)
    return out.withColumn(out_id, F.col(out_id).cast(id_type))


def _assign_unrolled(points, ids, xs, ys, px, py, out_id, out_d2) -> DataFrame:
    cands = [
        F.struct(
            sq_dist(px, py, F.lit(float(x)), F.lit(float(y))).alias("d2"),
            F.lit(int(i)).alias("cid"),
        )
        for i, x, y in zip(ids, xs, ys)
    ]
    best = cands[0] if len(cands) == 1 else F.least(*cands)
    return points.withColumn("_best", best).select(
        *[F.col(f"`{c}`") for c in points.columns],
        F.col("_best.cid").alias(out_id),
        F.col("_best.d2").alias(out_d2),
    )


def center_index(xs: np.ndarray, ys: np.ndarray) -> PointIndex | None:
    """An index over many centers, to be built once per task; None for few, which are compared one by one."""
    return PointIndex(xs, ys) if len(xs) >= INDEX_FROM else None


def nearest_numpy(
    px: np.ndarray, py: np.ndarray, ids: np.ndarray, xs: np.ndarray, ys: np.ndarray, index: PointIndex | None = None
):
    """Nearest of the (sorted-by-id) centers for each point: (center ids, d2).

    ``argmin`` returns the first minimum, i.e. the lowest id on ties, because
    the centers are sorted by id. ``index`` (see ``center_index``) gives the same faster.
    """
    if index:
        at, d2 = index.nearest(px, py)
        return ids[at], d2
    n = len(px)
    out_i = np.empty(n, dtype=np.int64)
    out_d = np.empty(n, dtype=np.float64)
    step = max(1, _CHUNK_CELLS // max(1, len(ids)))
    for s in range(0, n, step):
        d2 = np_sq_dist(px[s : s + step], py[s : s + step], xs, ys)
        arg = np.argmin(d2, axis=1)
        out_i[s : s + step] = ids[arg]
        out_d[s : s + step] = d2[np.arange(len(arg)), arg]
    return out_i, out_d


def _assign_broadcast(points, ids, xs, ys, px, py, out_id, out_d2) -> DataFrame:
    spark = points.sparkSession
    bc = spark.sparkContext.broadcast((ids, xs, ys))
    schema = T.StructType(
        list(points.schema.fields)
        + [T.StructField(out_id, T.LongType(), True), T.StructField(out_d2, T.DoubleType(), True)]
    )

    def score(batches):
        cids, cxs, cys = bc.value
        index = center_index(cxs, cys)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            i, d = nearest_numpy(
                pdf[px].to_numpy(dtype=np.float64), pdf[py].to_numpy(dtype=np.float64), cids, cxs, cys, index
            )
            pdf[out_id] = i
            pdf[out_d2] = d
            yield pdf

    return points.mapInPandas(score, schema)


def _assign_grid(points, c: DataFrame, pid, px, py, out_id, out_d2) -> DataFrame:
    bounds = c.agg(
        F.min("_cx").alias("x0"), F.max("_cx").alias("x1"), F.min("_cy").alias("y0"), F.max("_cy").alias("y1"),
        F.count("*").alias("n"),
    ).first()
    extent = max(bounds["x1"] - bounds["x0"], bounds["y1"] - bounds["y0"], 1e-9)
    cell = 2.0 * extent / math.sqrt(bounds["n"])
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    remaining = points.select(F.col(pid).alias("_pk"), F.col(px).alias("_px"), F.col(py).alias("_py"))
    resolved = []
    level = 0
    # A point whose best candidate in the 3x3 block is closer than one cell
    # width is exact: every center outside the block is at least that far.
    # Each level triples the cell, so a point resolves once the cell exceeds
    # its nearest-center distance.
    while True:
        size = cell * (3.0**level)
        cg = c.select(
            F.floor(F.col("_cx") / size).alias("_gx"), F.floor(F.col("_cy") / size).alias("_gy"), "_cid", "_cx", "_cy"
        )
        probe = remaining.select("_pk", "_px", "_py", F.explode(offsets).alias("o")).select(
            "_pk",
            "_px",
            "_py",
            (F.floor(F.col("_px") / size) + F.col("o.dx")).alias("_gx"),
            (F.floor(F.col("_py") / size) + F.col("o.dy")).alias("_gy"),
        )
        best = (
            probe.join(cg, ["_gx", "_gy"])
            .groupBy("_pk")
            .agg(F.min(F.struct(sq_dist("_px", "_py", "_cx", "_cy").alias("d2"), F.col("_cid").alias("cid"))).alias("b"))
        )
        done = cut_lineage(best.where(F.col("b.d2") < F.lit(size * size)))
        resolved.append(done.select("_pk", F.col("b.cid").alias(out_id), F.col("b.d2").alias(out_d2)))
        remaining = cut_lineage(remaining.join(done.select("_pk"), "_pk", "left_anti"))
        if remaining.isEmpty():
            break
        level += 1
    found = resolved[0]
    for r in resolved[1:]:
        found = found.unionByName(r)
    return points.join(found.withColumnRenamed("_pk", pid), pid)


# --------------------------------------------------------------------------- aggregates


def clustering_cost(points: DataFrame, centers: DataFrame, weighting: str = "min", **kw) -> DataFrame:
    """One row (cost, points): sum of squared distance to the nearest center ("min")
    or to every center ("sum", the summed seeding weight)."""
    if weighting == "min":
        a = assign_nearest(points, centers, **kw)
        return a.agg(F.sum("d2").alias("cost"), F.count("*").alias("points"))
    if weighting != "sum":
        raise ValueError("weighting must be 'min' or 'sum'")
    # Summed over all centers: sum_c |p - c|^2 = n |p - m|^2 + sum_c |c - m|^2
    # around the centers' mean m, so the centers reduce to four numbers and
    # any number of them works without shipping them to the tasks.
    cid = kw.get("cid", "cluster_no")
    cx, cy = kw.get("cx", "x"), kw.get("cy", "y")
    px, py = kw.get("px", "x"), kw.get("py", "y")
    c = _centers_frame(centers, cid, cx, cy)
    m = c.agg(F.count("*").alias("n"), F.avg("_cx").alias("mx"), F.avg("_cy").alias("my")).first()
    n, mx, my = int(m["n"]), m["mx"], m["my"]
    if n == 0:
        return points.agg(F.lit(0.0).alias("cost"), F.count("*").alias("points"))
    ddx = F.col("_cx") - F.lit(mx)
    ddy = F.col("_cy") - F.lit(my)
    spread = c.agg(F.sum(ddx * ddx + ddy * ddy)).first()[0]
    dx = F.col(px) - F.lit(mx)
    dy = F.col(py) - F.lit(my)
    per_point = F.lit(float(n)) * (dx * dx + dy * dy) + F.lit(float(spread))
    return points.agg(F.sum(per_point).alias("cost"), F.count("*").alias("points"))


def center_weights(points: DataFrame, centers: DataFrame, *, cid="cluster_no", cx="x", cy="y", **kw) -> DataFrame:
    """Every center with the number of points nearest to it (0 when none)."""
    a = assign_nearest(points, centers, cid=cid, cx=cx, cy=cy, out_id="_c", **kw)
    counts = a.groupBy("_c").agg(F.count("*").alias("weight"))
    return (
        centers.join(counts, centers[cid] == counts["_c"], "left")
        .select(cid, cx, cy, F.coalesce("weight", F.lit(0)).cast("bigint").alias("weight"))
    )


def centroids(assigned: DataFrame, *, cluster="cluster_no", x="x", y="y") -> DataFrame:
    """Mean location and size per cluster from point-to-cluster assignments.

    Sums and counts are combined map-side, so only one row per cluster and
    partition is shuffled.
    """
    return assigned.groupBy(cluster).agg(
        F.avg(x).alias("x"), F.avg(y).alias("y"), F.count("*").alias("size")
    )


def assign_nearest_grouped(
    points: DataFrame,
    centers: DataFrame,
    group: str,
    *,
    px: str = "x",
    py: str = "y",
    cid: str = "cluster_no",
    cx: str = "x",
    cy: str = "y",
    out_id: str = "cluster_no",
    out_d2: str = "d2",
    by: str | None = None,
) -> DataFrame:
    """Nearest center within the point's own group (for example its center set).

    The centers are shipped to the tasks and every Arrow batch is scored group
    by group, so many center sets are evaluated in a single pass over the
    points. Centers beyond the broadcast limit are dealt, by group, to several
    passes.

    Points name their group, or with ``by``, a column of both sides, take part in every
    group whose centers share its value: one row for each, with the group added.
    """
    names = {"px": px, "py": py, "cid": cid, "cx": cx, "cy": cy, "out_id": out_id, "out_d2": out_d2, "by": by}
    passes = -(-centers.count() // BROADCAST_LIMIT)
    if passes > 1:
        turn = F.pmod(F.xxhash64(group), F.lit(passes))
        own = [points if by else points.where(turn == i) for i in range(passes)]
        parts = [_score_groups(own[i], centers.where(turn == i), group, **names) for i in range(passes)]
        return reduce(DataFrame.unionByName, parts)
    return _score_groups(points, centers, group, **names)


def _score_groups(points, centers, group, *, px, py, cid, cx, cy, out_id, out_d2, by) -> DataFrame:
    rows = centers.select(group, cid, cx, cy).orderBy(group, cid).collect()
    members: dict = {}
    for r in centers.select(by, group).distinct().collect() if by else ():
        members.setdefault(r[0], []).append(r[1])
    table: dict = {}
    for r in rows:
        table.setdefault(r[0], ([], [], []))
        table[r[0]][0].append(int(r[1]))
        table[r[0]][1].append(float(r[2]))
        table[r[0]][2].append(float(r[3]))
    arrays = {
        g: (np.array(i, dtype=np.int64), np.array(x, dtype=np.float64), np.array(y, dtype=np.float64))
        for g, (i, x, y) in table.items()
    }
    bc = points.sparkSession.sparkContext.broadcast((arrays, members))
    id_type = centers.schema[cid].dataType
    schema = T.StructType(
        list(points.schema.fields)
        + [centers.schema[group]] * bool(by)
        + [T.StructField(out_id, T.LongType(), True), T.StructField(out_d2, T.DoubleType(), True)]
    )

    def in_every_group(batches):
        # A batch meets each group as a whole, so that its points are many and close enough for the index.
        for pdf in batches:
            for value, own in pdf.groupby(by, sort=False):
                for g in bc.value[1].get(value, ()):
                    yield own.assign(**{group: g})

    def score(batches):
        groups, indexes = bc.value[0], {}
        for pdf in in_every_group(batches) if by else batches:
            if len(pdf) == 0:
                continue
            out_i = np.full(len(pdf), -1, dtype=np.int64)
            out_d = np.full(len(pdf), np.nan)
            keys = pdf[group].to_numpy()
            for g in pd.unique(keys):
                if g not in groups:
                    continue
                sel = np.flatnonzero(keys == g)
                ids, xs, ys = groups[g]
                if g not in indexes:
                    indexes[g] = center_index(xs, ys)
                own = (pdf[c].to_numpy(dtype=np.float64)[sel] for c in (px, py))
                i, d = nearest_numpy(*own, ids, xs, ys, indexes[g])
                out_i[sel] = i
                out_d[sel] = d
            pdf[out_id] = out_i
            pdf[out_d2] = out_d
            yield pdf

    out = points.mapInPandas(score, schema)
    return out.withColumn(out_id, F.when(F.col(out_id) >= 0, F.col(out_id)).cast(id_type))
