"""The nearest neighbours of every point among all points, as rows and as a sparse graph.

Each region of the plane (see ``regions``) first searches its own points. The
farthest neighbour found bounds how far nearer ones can lie. So only a point whose
circle of that radius leaves its region visits others, and only those the circle
meets. The result is exact for points however far from the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import plant_regions
from tessera.operators.index import PointIndex
from tessera.session import cut_lineage

#: Distances are compared after rounding to this many decimals.
DIGITS = 9
_OWN_SCHEMA = "id long, other long, w double, done boolean, x double, y double, reach double, visits long"


def _search_own(shipped, m: int):
    """Search a region's own points: rows of neighbours, and rows of points that visit other regions."""

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes, (x0, x1, y0, y1) = shipped.value
        pdf = pdf.sort_values("id")
        ids, x, y = pdf["id"].to_numpy(np.int64), pdf["x"].to_numpy(np.float64), pdf["y"].to_numpy(np.float64)
        # One more than wanted, as every point finds itself (or another at its place).
        place, other, w = PointIndex(x, y).nearest_few(x, y, m + 1, DIGITS)
        strange = place != other
        place, other, w = place[strange], other[strange], w[strange]
        order = np.lexsort((other, np.round(w, DIGITS), place))
        place, other, w = place[order], other[order], w[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        place, other, w = place[rank < m], other[rank < m], w[rank < m]
        reach = np.full(len(ids), np.inf)
        full = np.bincount(place, minlength=len(ids)) == m
        farthest = np.zeros(len(ids))
        np.maximum.at(farthest, place, w)
        reach[full] = farthest[full] + 2 * 10.0**-DIGITS
        home = int(pdf["node"].iloc[0])
        visitor, region = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        mine = np.flatnonzero(nodes == home)[0]
        walls = np.min([x - x0[mine], x1[mine] - x, y - y0[mine], y1[mine] - y], 0)
        crossing = np.flatnonzero(reach >= walls)
        for part in np.array_split(crossing, -(-len(crossing) * len(nodes) // 4_000_000) or 1):
            dx = np.maximum(0, np.maximum(x0 - x[part, None], x[part, None] - x1))
            dy = np.maximum(0, np.maximum(y0 - y[part, None], y[part, None] - y1))
            row, column = np.nonzero((np.hypot(dx, dy) <= reach[part, None]) & (nodes != home))
            visitor.append(part[row])
            region.append(nodes[column])
        visitor, region = np.concatenate(visitor), np.concatenate(region)
        done = np.ones(len(ids), bool)
        done[visitor] = False
        near = pd.DataFrame({"id": ids[place], "other": ids[other], "w": w, "done": done[place]})
        visits = pd.DataFrame({"id": ids[visitor], "x": x[visitor], "y": y[visitor], "reach": reach[visitor], "visits": region})
        columns = ["id", "other", "w", "done", "x", "y", "reach", "visits"]
        return pd.concat([near, visits]).reindex(columns=columns).astype({"other": "Int64", "visits": "Int64", "done": "boolean"})

    return search


def _search_visited(m: int):
    """Search a region for the neighbours of its visitors."""

    def search(visitors: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id")
        index = PointIndex(pdf["x"].to_numpy(np.float64), pdf["y"].to_numpy(np.float64))
        place, other, w = index.nearest_few(visitors["x"].to_numpy(np.float64), visitors["y"].to_numpy(np.float64), m, DIGITS)
        close = w <= visitors["reach"].to_numpy()[place]
        ids = visitors["id"].to_numpy(np.int64)[place[close]], pdf["id"].to_numpy(np.int64)[other[close]]
        return pd.DataFrame({"id": ids[0], "other": ids[1], "w": w[close]})

    return search


def nearest_neighbours(points: DataFrame, m: int, *, block_size: int | None = None) -> DataFrame:
    """The ``m`` nearest other points of each of ``points`` (id, x, y): id, other, w.

    All others are given where there are fewer. Distances are compared after
    rounding to nine decimals, ties go to the lower id; ``w`` is not rounded.
    """
    if m < 1:
        raise ValueError("m must be at least 1")
    points = cut_lineage(points.select("id", "x", "y"))
    regions = plant_regions(points, points.count(), block_size)
    shipped = points.sparkSession.sparkContext.broadcast(regions)

    @F.pandas_udf("long")
    def place(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(shipped.value.place(x.to_numpy(), y.to_numpy()))

    count = 1 << regions.levels
    nodes = np.arange(count, 2 * count)
    rects = points.sparkSession.sparkContext.broadcast((nodes, np.array([regions.rect(n) for n in nodes.tolist()]).T))
    placed = points.withColumn("node", place("x", "y")).repartition(count, "node")
    own = cut_lineage(placed.groupBy("node").applyInPandas(_search_own(rects, m), _OWN_SCHEMA))
    near, visits = own.where("other is not null"), own.where("visits is not null")
    renamed = visits.select(F.col("visits").alias("node"), F.col("id").alias("id"), "x", "y", "reach")
    visited = renamed.groupBy("node").cogroup(placed.groupBy("node"))
    met = visited.applyInPandas(_search_visited(m), "id long, other long, w double")
    order = Window.partitionBy("id").orderBy(F.round("w", DIGITS), "other")
    best = (
        near.where("not done").select("id", "other", "w").unionByName(met)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= m)
    )
    return near.where("done").select("id", "other", "w").unionByName(best.select("id", "other", "w"))


def neighbour_graph(points: DataFrame, m: int, *, block_size: int | None = None) -> DataFrame:
    """One edge per pair of points of which one is among the ``m`` nearest of the other: src, dst, w, mutual."""
    near = nearest_neighbours(points, m, block_size=block_size)
    ends = near.select(F.least("id", "other").alias("src"), F.greatest("id", "other").alias("dst"), "w")
    return ends.groupBy("src", "dst").agg(F.min("w").alias("w"), (F.count("*") == 2).alias("mutual"))
