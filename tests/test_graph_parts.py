"""Forests and components are the same however their edges are spread over tasks."""

import numpy as np

from tessera.operators import graph as G


def test_separate_graphs_and_parts_give_the_same_result(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = set()
    for g in range(3):  # three graphs of 60 vertices, of which some stay alone; many weights tie
        for a, b in rng.integers(100 * g, 100 * g + 60, (150, 2)).tolist():
            if a != b:
                rows.add((f"g{g}", min(a, b), max(a, b), float((a * b) % 7)))
    edges = spark.createDataFrame(sorted(rows), "name string, src bigint, dst bigint, w double")
    vertices = spark.range(300)

    def results(**options):
        forest = G.minimum_spanning_forest(edges, **options)
        parts = G.connected_components(vertices, edges, **options)
        return sorted(map(tuple, forest.collect())), sorted(map(tuple, parts.collect()))

    wanted = results()
    assert results(by="name") == wanted
    monkeypatch.setattr(G, "PART_EDGES", 40)
    assert results() == results(by="name") == results(by="name", budget=90) == wanted
    assert G.minimum_spanning_forest(edges.limit(0), by="name").count() == 0
