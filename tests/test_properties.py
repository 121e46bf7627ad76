"""Properties checked against brute force on small generated inputs."""

import itertools
import math
import os

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import graph as G

from conftest import data_root

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def brute_forest(edges):
    """Kruskal over the total order (w, src, dst) with a plain union-find."""
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            v = parent[v]
        return v

    kept = []
    for s, d, w in sorted(edges, key=lambda e: (e[2], e[0], e[1])):
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append((s, d, w))
    return sorted(kept)


edge_lists = st.lists(
    st.tuples(st.integers(0, 15), st.integers(0, 15), st.sampled_from([1.0, 2.0, 2.0, 3.0, 5.5])),
    min_size=1,
    max_size=40,
).map(lambda es: list({(min(a, b), max(a, b)): w for a, b, w in es if a != b}.items()))


@SETTINGS
@given(edge_lists, st.sampled_from([2, 3, 7, 1000]))
def test_forest_equals_brute_force_for_any_budget(spark, pairs, budget):
    if not pairs:
        return
    rows = [(a, b, w) for (a, b), w in pairs]
    df = spark.createDataFrame(rows, "src bigint, dst bigint, w double")
    got = sorted((r.src, r.dst, r.w) for r in G.minimum_spanning_forest(df, budget=budget).collect())
    assert got == brute_forest(rows)


points_strategy = st.lists(
    st.tuples(st.integers(0, 6).map(float), st.integers(0, 6).map(float)), min_size=2, max_size=30
)


@SETTINGS
@given(points_strategy, st.sampled_from([2, 5, 100]))
def test_euclidean_tree_equals_complete_graph_forest(spark, pts, block):
    # Integer grid coordinates force many equal distances, so ties matter.
    rows = [(i, x, y) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double")
    complete = [
        (a[0], b[0], math.sqrt((a[1] - b[1]) * (a[1] - b[1]) + (a[2] - b[2]) * (a[2] - b[2])))
        for a, b in itertools.combinations(rows, 2)
    ]
    got = sorted((r.src, r.dst, r.w) for r in G.euclidean_mst(df, block_size=block, budget=7).collect())
    assert got == brute_forest(complete)


@SETTINGS
@given(edge_lists, st.integers(1, 6))
def test_single_linkage_refines_as_k_grows(spark, pairs, k):
    if not pairs:
        return
    rows = [(a, b, w) for (a, b), w in pairs]
    verts = spark.range(16)
    forest = G.minimum_spanning_forest(spark.createDataFrame(rows, "src bigint, dst bigint, w double"))
    coarse = {r.id: r.cluster_id for r in G.single_linkage(verts, forest, k).collect()}
    fine = {r.id: r.cluster_id for r in G.single_linkage(verts, forest, k + 1).collect()}
    # every fine cluster lies inside one coarse cluster
    owner = {}
    for v, c in fine.items():
        assert owner.setdefault(c, coarse[v]) == coarse[v]
    assert len(set(fine.values())) >= len(set(coarse.values()))


def test_components_match_brute_force_on_budgets(spark):
    rng = np.random.default_rng(5)
    rows = [(int(a), int(b)) for a, b in rng.integers(0, 400, size=(300, 2)) if a != b]
    verts = spark.range(400)
    e = spark.createDataFrame(rows, "src bigint, dst bigint")
    want = None
    for budget in (10, 50, 10_000):
        got = {r.id: r.component for r in G.connected_components(verts, e, budget=budget).collect()}
        if want is None:
            parent = list(range(400))

            def find(v):
                while parent[v] != v:
                    v = parent[v]
                return v

            for a, b in rows:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
            want = {v: find(v) for v in range(400)}
        assert got == want


def test_euclidean_tree_with_separated_blocks(spark):
    # Three far-apart clusters on a grid: most block pairs take the closest-pair path.
    rng = np.random.default_rng(11)
    rows = []
    for c, (cx, cy) in enumerate([(0.0, 0.0), (50.0, 0.0), (0.0, 80.0)]):
        for k in range(40):
            rows.append((len(rows), cx + float(rng.integers(0, 6)), cy + float(rng.integers(0, 6))))
    df = spark.createDataFrame(rows, "id bigint, x double, y double")
    complete = [
        (a[0], b[0], math.sqrt((a[1] - b[1]) * (a[1] - b[1]) + (a[2] - b[2]) * (a[2] - b[2])))
        for a, b in itertools.combinations(rows, 2)
    ]
    got = sorted((r.src, r.dst, r.w) for r in G.euclidean_mst(df, block_size=10, budget=50).collect())
    assert got == brute_forest(complete)


def test_site_scoring_fallback_matches_broadcast_path(spark, monkeypatch):
    from tessera.operators import nearest as N
    from tessera.plans import sites as S

    folder = os.path.join(data_root(), "sf0.001")
    want = sorted(tuple(r) for r in S.score_center_sets_against_sites(spark, folder).collect())
    monkeypatch.setattr(N, "BROADCAST_LIMIT", 1)
    got = sorted(tuple(r) for r in S.score_center_sets_against_sites(spark, folder).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    for g, w in zip(got, want):
        assert g[2:] == pytest.approx(w[2:], rel=1e-9)


def test_blocked_tree_on_demand_locations_equals_one_block(spark):
    from tessera.operators.kernels import prim_block
    from tessera.operators.points import prepare_demand_points

    folder = os.path.join(data_root(), "sf0.001")
    locs = prepare_demand_points(spark.read.parquet(f"{folder}/demand_blocks.parquet")).select(
        "id", F.col("lat").alias("x"), F.col("lon").alias("y")
    )
    rows = sorted((r.id, r.x, r.y) for r in locs.collect())
    s, d, w = prim_block(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows]))
    want = sorted(zip(s.tolist(), d.tolist(), w.tolist()))
    got = sorted((r.src, r.dst, r.w) for r in G.euclidean_mst(locs, block_size=60, budget=300).collect())
    assert got == want


def test_cost_per_center_set_fallback_matches(spark, monkeypatch):
    from tessera.operators import nearest as N
    from tessera.plans import clustering as CL

    folder = os.path.join(data_root(), "sf0.001")
    want = sorted(tuple(r) for r in CL.clustering_cost_per_center_set(spark, folder).collect())
    monkeypatch.setattr(N, "BROADCAST_LIMIT", 5)
    got = sorted(tuple(r) for r in CL.clustering_cost_per_center_set(spark, folder).collect())
    assert [g[:3] + g[4:] for g in got] == [w[:3] + w[4:] for w in want]
    for g, w in zip(got, want):
        assert g[3] == pytest.approx(w[3], rel=1e-9)
