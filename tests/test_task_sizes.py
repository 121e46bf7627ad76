"""Work that is spread over enough tasks, and tasks that hold no more than they need."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import nearest as N
from tessera.operators.kernels import kruskal_keep
from tessera.plans import clustering, graphs, points
from tessera.sources.tables import SCHEMAS, table_path


def write(spark, folder, name, rows):
    columns = SCHEMAS[name].names
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name]).write.parquet(table_path(folder, name))


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def places(spark, n):
    return spark.range(n).select("id", F.col("id").cast("double").alias("x"), F.lit(0.0).alias("y"))


def test_sketches_of_locations_are_not_kept_per_block(spark, scratch_dir):
    rows = [{"block_id": i, "latitude": 33.5 + i % 2, "longitude": float(i % 5)} for i in range(20)] * 2
    write(spark, scratch_dir, "demand_blocks", rows + [{"block_id": 99}])
    found = points.approx_distinct_demand_locations(spark, scratch_dir)
    assert sorted((r.band or 0, r.blocks, round(r.locations)) for r in found.collect()) == [(0, 20, 10), (33, 10, 5), (34, 10, 5)]
    assert not [line for line in plan(found).splitlines() if "approx_count_distinct" in line and "block_id" in line]


def test_pairs_of_blocks_are_dealt_over_many_tasks(spark):
    graph = G.complete_graph(places(spark, 60), block_size=6)
    assert graph.count() == 60 * 59 // 2
    assert graph.rdd.getNumPartitions() == 55


def test_edges_of_a_complete_graph_come_in_runs_that_store_small(spark):
    graph = G.complete_graph(places(spark, 60), block_size=6)
    runs = [sum(a != b for a, b in zip([None, *own], own)) for own in graph.select("src").rdd.map(lambda r: r.src).glom().collect()]
    # Each point starts one run per block that holds higher ids, its own included.
    assert sum(runs) <= 60 * 11
    assert graph.where("src >= dst").count() == 0


def test_few_points_are_dealt_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(G, "MIN_PAIR_BLOCK", 5)
    graph = G.complete_graph(places(spark, 160))
    sizes = [len(own) for own in graph.rdd.glom().collect()]
    assert sum(sizes) == 160 * 159 // 2
    assert max(sizes) < sum(sizes) / 10


def test_points_meet_every_center_set_of_their_dataset(spark, monkeypatch):
    pts = places(spark, 10).withColumn("dataset", F.when(F.col("id") < 6, "a").otherwise("b"))
    sets = [("s", "a", 0, 0.0, 0.0), ("s", "a", 1, 5.0, 0.0), ("t", "a", 7, 2.0, 0.0), ("u", "c", 0, 0.0, 0.0)]
    centers = spark.createDataFrame(sets, "center_set string, dataset string, cluster_no int, x double, y double")
    for limit in (N.BROADCAST_LIMIT, 2):
        monkeypatch.setattr(N, "BROADCAST_LIMIT", limit)
        found = N.assign_nearest_grouped(pts, centers, "center_set", by="dataset")
        got = {(r.center_set, r.id): (r.cluster_no, r.d2) for r in found.collect()}
        want = {("s", i): (int(i > 2), float(min(i, 5 - i) ** 2)) for i in range(6)}
        assert got == want | {("t", i): (7, float((i - 2) ** 2)) for i in range(6)}


def test_cost_per_center_set_scores_each_place_once(spark, scratch_dir, monkeypatch):
    write(spark, scratch_dir, "demand_blocks", [{"block_id": i, "latitude": float(i % 2), "longitude": 0.0} for i in range(10)])
    write(spark, scratch_dir, "point_sets", [{"point_id": 1, "dataset": "a", "x": 3.0, "y": 4.0}])
    sets = [("h", "housing", 0, 0.0), ("h", "housing", 1, 9.0), ("p", "a", 0, 0.0), ("q", "gone", 0, 0.0)]
    write(spark, scratch_dir, "center_sets", [dict(zip(("center_set", "dataset", "cluster_no", "x"), s), y=0.0) for s in sets])
    scored, assign = [], N.assign_nearest_grouped
    monkeypatch.setattr(N, "assign_nearest_grouped", lambda p, *a, **k: scored.append(p.count()) or assign(p, *a, **k))
    found = clustering.clustering_cost_per_center_set(spark, scratch_dir).orderBy("center_set").collect()
    assert [tuple(r) for r in found] == [("h", "housing", 2, 5.0, 1, 10), ("p", "a", 1, 25.0, 0, 1), ("q", "gone", 1, 0.0, 1, 0)]
    assert scored == [3]


def test_kruskal_holds_few_edges_as_python_numbers():
    rng = np.random.default_rng(1)
    a, b, w = rng.integers(0, 1000, 300_000), rng.integers(1000, 2000, 300_000), rng.random(300_000)
    w[0] = 2.0
    a[0] = 5000  # the heaviest edge alone reaches this vertex, so all edges are looked at
    tracemalloc.start()
    keep = kruskal_keep(a, b, w, a, b)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert keep[0] and keep.sum() == len(np.unique(np.concatenate([a, b]))) - 1
    assert peak < 115 * len(a)


def test_forests_of_all_datasets_are_grown_once(spark, scratch_dir):
    write(spark, scratch_dir, "point_sets", [{"point_id": i, "dataset": "a", "x": float(i), "y": 0.0, "label": i // 3} for i in range(6)])
    edges = [{"edge_id": i, "dataset": "a", "p1x": float(i), "p1y": 0.0, "p2x": i + 1.0, "p2y": 0.0, "w": 1.0 + (i == 2)} for i in range(5)]
    write(spark, scratch_dir, "graph_edges", edges)
    found = graphs.shape_recovery_purity(spark, scratch_dir)
    assert [tuple(r) for r in found.collect()] == [("a", 2, 2, 1.0, 6)]
    assert "_kruskal_group" not in plan(found)
