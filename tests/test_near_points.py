"""Nearest centers, neighbour graphs and Euclidean trees against distances of all pairs, far-off points included."""

import os

import numpy as np
import pytest

from tessera.functions.geometry import np_sq_dist
from tessera.operators import graph as G
from tessera.operators import nearest as N
from tessera.operators.index import PointIndex
from tessera.operators.kernels import prim_block
from tessera.operators.neighbours import nearest_neighbours, neighbour_graph
from tessera.plans import sites
from tessera.state import LoopState

from conftest import data_root


def made_up(kind: str, n: int) -> np.ndarray:
    """Distinct places: a lattice full of ties, a thin ring, or clusters with far-off points."""
    rng = np.random.default_rng(n)
    if kind == "lattice":
        places = rng.integers(0, 25, (n, 2)).astype(float)
    elif kind == "ring":
        turn = rng.random(n) * 2 * np.pi
        places = np.c_[np.cos(turn), np.sin(turn)]
    else:
        places = np.r_[rng.normal(size=(n // 2, 2)), rng.normal(50, 0.01, (n // 2, 2)), [[0, 0], [-4e3, 9e3]]]
    return rng.permutation(np.unique(places, axis=0))


def frame(spark, places):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(places)], "id bigint, x double, y double")


@pytest.mark.parametrize("kind", ["lattice", "ring", "clusters"])
def test_index_finds_the_nearest_and_of_equally_near_the_first(kind):
    centers, points = made_up(kind, 900), made_up(kind, 500)
    points[3] = np.nan, 1.0
    away = np_sq_dist(*points.T, *centers.T)
    at, d2 = PointIndex(*centers.T).nearest(*points.T)
    known = np.arange(len(points)) != 3
    assert (at[known] == away[known].argmin(1)).all() and (d2[known] == away[known].min(1)).all() and np.isnan(d2[3])


def test_index_computes_few_distances():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2, 5_000))
    cost = [sum(len(a) * len(b) for a, b in PointIndex(*rng.normal(size=(2, k))).groups(*points, 1)) for k in (1_000, 100_000)]
    assert cost[1] < 30 * cost[0] and cost[1] < 5_000 * 100_000 / 20  # for a hundred times the centers


def test_indexed_assignment_equals_the_plain_one(spark, monkeypatch):
    centers, points = frame(spark, made_up("lattice", 700)), frame(spark, made_up("clusters", 600))
    centers = centers.withColumnRenamed("id", "cluster_no")
    wanted = sorted(map(tuple, N.assign_nearest(points, centers).collect()))
    monkeypatch.setattr(N, "INDEX_FROM", 10**9)
    assert sorted(map(tuple, N.assign_nearest(points, centers).collect())) == wanted


@pytest.mark.parametrize("kind, m, size", [("lattice", 10, 40), ("ring", 3, None), ("clusters", 6, 60), ("lattice", 600, 100)])
def test_neighbours_equal_the_closest_of_all_points(spark, kind, m, size):
    places = made_up(kind, 500)
    n = len(places)
    away = np.sqrt(np_sq_dist(*places.T, *places.T))
    np.fill_diagonal(away, np.inf)
    nearest = np.argsort(np.round(away, 9), axis=1, kind="stable")[:, : min(m, n - 1)]
    pairs = {(i, int(j)) for i in range(n) for j in nearest[i]}
    expected = sorted({(min(p), max(p), away[p], p[::-1] in pairs) for p in pairs})
    found = neighbour_graph(frame(spark, places), m, block_size=size).collect()
    assert sorted(map(tuple, found)) == expected


def test_neighbours_of_few_points(spark):
    one = frame(spark, np.array([[1.0, 2.0]]))
    assert nearest_neighbours(one, 3).count() == nearest_neighbours(one.limit(0), 3).count() == 0
    with pytest.raises(ValueError):
        nearest_neighbours(one, 0)


@pytest.mark.parametrize("kind", ["lattice", "ring", "clusters"])
def test_euclidean_tree_equals_the_dense_one(spark, kind, monkeypatch):
    places = made_up(kind, 600)
    points = frame(spark, places)
    expected = sorted(zip(*(v.tolist() for v in prim_block(np.arange(len(places)), *places.T.copy()))))
    assert sorted(map(tuple, G.euclidean_mst(points, block_size=30).collect())) == expected
    # Points that stay open in large numbers are compared by pairs of blocks.
    monkeypatch.setattr(G, "LAST_REGION_POINTS", 1)
    assert sorted(map(tuple, G.euclidean_mst(points, block_size=4).collect())) == expected


def test_euclidean_tree_resumes_after_its_last_round(spark, scratch_dir, monkeypatch):
    places = made_up("clusters", 600)
    points = frame(spark, places)
    wanted = sorted(map(tuple, G.euclidean_mst(points, block_size=5).collect()))
    rounds, grow = [], G._region_round

    def stops(*args):
        rounds.append(args[3])
        if len(rounds) == 3:
            raise InterruptedError
        return grow(*args)

    monkeypatch.setattr(G, "_region_round", stops)
    with pytest.raises(InterruptedError):
        G.euclidean_mst(points, block_size=5, state=LoopState(spark, "tree", (scratch_dir,)))
    found = G.euclidean_mst(points, block_size=5, state=LoopState(spark, "tree", (scratch_dir,)))
    assert sorted(map(tuple, found.collect())) == wanted
    assert rounds == sorted(set(rounds[:2]), reverse=True) + [rounds[2]] + rounds[3:] and rounds[3] == rounds[2]


def test_demand_graph_keeps_its_laws(spark):
    edges = sites.demand_neighbour_graph(spark, os.path.join(data_root(), "odd"), m=4).collect()
    touched = {}
    for e in edges:
        assert e.src < e.dst and e.w > 0
        for end in (e.src, e.dst):
            touched[end] = touched.get(end, 0) + 1
    assert min(touched.values()) >= 4
    assert len(edges) + sum(e.mutual for e in edges) == 4 * len(touched)
    assert len({(e.src, e.dst) for e in edges}) == len(edges)
