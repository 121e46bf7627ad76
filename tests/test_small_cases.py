"""Small hand-worked cases for the core operators."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import dataset_shape, dataset_size, parse_lonlat
from tessera.operators import graph as G
from tessera.operators import nearest as N
from tessera.operators.points import marker_size


def edges_of(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint, w double")


def test_complete_graph_pairs(six):
    g = G.complete_graph(six, block_size=2)
    rows = g.collect()
    assert len(rows) == 15
    assert all(r.src < r.dst for r in rows)


@pytest.mark.parametrize("budget", [2, 4, 100])
def test_spanning_forest_of_six(six, budget):
    f = G.minimum_spanning_forest(G.complete_graph(six, block_size=2), budget=budget)
    got = sorted((r.src, r.dst, r.w) for r in f.collect())
    assert got == [(0, 1, 1.0), (0, 2, 2.0), (1, 3, 9.0), (3, 4, 3.0), (3, 5, 20.0)]


def test_euclidean_tree_matches_forest(six):
    t = G.euclidean_mst(six, block_size=2, budget=4)
    got = sorted((r.src, r.dst, r.w) for r in t.collect())
    assert got == [(0, 1, 1.0), (0, 2, 2.0), (1, 3, 9.0), (3, 4, 3.0), (3, 5, 20.0)]


@pytest.mark.parametrize(
    "k,expected",
    [
        (2, {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5}),
        (3, {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5}),
        (7, {i: i for i in range(6)}),
    ],
)
def test_single_linkage_six(six, k, expected):
    f = G.euclidean_mst(six)
    got = {r.id: r.cluster_id for r in G.single_linkage(six, f, k).collect()}
    assert got == expected


def test_single_linkage_rejects_k0(six):
    with pytest.raises(ValueError):
        G.single_linkage(six, G.euclidean_mst(six), 0)


def test_square_ties_break_by_ids(spark):
    sq = edges_of(spark, [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0), (0, 3, 1.0)])
    got = sorted((r.src, r.dst) for r in G.minimum_spanning_forest(sq, budget=2).collect())
    assert got == [(0, 1), (0, 3), (1, 2)]


def test_path_larger_than_budget_terminates(spark):
    path = edges_of(spark, [(i, i + 1, 1.0) for i in range(10)])
    assert G.minimum_spanning_forest(path, budget=4).count() == 10


def test_forest_keeps_lightest_parallel_edge(spark):
    e = edges_of(spark, [(0, 1, 5.0), (0, 1, 2.0)])
    assert [(r.src, r.dst, r.w) for r in G.minimum_spanning_forest(e, budget=2).collect()] == [(0, 1, 2.0)]


def test_disconnected_single_linkage(spark):
    verts = spark.range(5)
    forest = edges_of(spark, [(0, 1, 1.0), (2, 3, 2.0)])
    got = {r.id: r.cluster_id for r in G.single_linkage(verts, forest, 2).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


def test_components_long_path_distributed(spark):
    n = 3000
    e = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    cc = G.connected_components(spark.range(n + 2), e, budget=200)
    labels = {r.id: r.component for r in cc.collect()}
    assert all(labels[i] == 0 for i in range(n))
    assert labels[n] == n and labels[n + 1] == n + 1


def test_nearest_and_weights(six, two):
    for strategy in ("unrolled", "broadcast", "grid"):
        a = N.assign_nearest(six, two, strategy=strategy).orderBy("id").collect()
        assert [r.d2 for r in a] == [0.0, 1.0, 4.0, 0.0, 9.0, 400.0]
        assert [r.cluster_no for r in a] == [0, 0, 0, 3, 3, 3]
    w = {r.cluster_no: r.weight for r in N.center_weights(six, two).collect()}
    assert w == {0: 3, 3: 3}


def test_costs(six, two):
    assert N.clustering_cost(six, two).first()["cost"] == 414.0
    assert N.clustering_cost(six, two, weighting="sum").first()["cost"] == pytest.approx(1808.0)


def test_parse_and_names(spark):
    # Coordinate text variants, made up for the test.
    df = spark.createDataFrame(
        [("[-120.5, 36.25]",), ("[ -1 , 2 ]",), ("[1;2]",), ("",), (None,), ("[5]",)], "t string"
    )
    got = [tuple(r) for r in df.select(parse_lonlat("t").alias("p")).select("p.lat", "p.lon").collect()]
    assert got == [(36.25, -120.5), (2.0, -1.0), (None, None), (None, None), (None, None), (None, None)]
    names = spark.createDataFrame([("blobs-500",), ("housing",), ("moons-150-low",), ("x-",)], "n string")
    got = [tuple(r) for r in names.select(dataset_shape("n"), dataset_size("n")).collect()]
    assert got == [("blobs", 500), ("housing", None), ("moons", 150), ("x", None)]


def test_marker_size(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (None,)], "r double")
    assert [r[0] for r in df.select(marker_size("r")).collect()] == [50.0, 200.0, None]
