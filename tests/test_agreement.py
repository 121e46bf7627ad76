"""Agreement of clusterings against values worked by hand and a comparison of all pairs of points."""

import itertools
import os

import pytest

from tessera.operators import agreement
from tessera.operators.agreement import compare_clusterings
from tessera.plans import clustering, graphs

from conftest import data_root


def plain_agreement(a, b):
    """Adjusted Rand index from the pairs of points that each clustering keeps together."""
    pairs = list(itertools.combinations(range(len(a)), 2))
    in_a, in_b = ({(i, j) for i, j in pairs if c[i] == c[j]} for c in (a, b))
    chance = len(in_a) * len(in_b) / len(pairs)
    spread = (len(in_a) + len(in_b)) / 2 - chance
    return (len(in_a & in_b) - chance) / spread if spread else 1.0


def test_clusterings_worked_by_hand(spark):
    groups = {
        "same": [(0, 7, 0), (0, 7, 0), (1, 3, 1), (1, 3, 0)],
        "crossed": [(0, 0, 0), (0, 1, 0), (1, 0, 1), (1, 1, 1)],
        "single": [(0, 0, 0)],
        "apart": [(0, 5, 0), (1, 6, 0)],
    }
    rows = [(name, *r) for name, own in groups.items() for r in own]
    found = compare_clusterings(spark.createDataFrame(rows, "run string, a int, b long, label int"), "run").collect()
    assert {r.run: tuple(r)[1:] for r in found} == {
        "same": (4, 2, 2, 0.75, 0.75, 1.0),
        "crossed": (4, 2, 2, 1.0, 0.5, pytest.approx(-0.5)),
        "single": (1, 1, 1, 1.0, 1.0, None),
        "apart": (2, 2, 2, 1.0, 1.0, 1.0),
    }


def test_comparison_of_saved_center_sets(spark):
    tables = os.path.join(data_root(), "odd")
    found = clustering.cluster_method_comparison(spark, tables).collect()
    sets = {r.center_set: r for r in found}
    assert len(sets) == len(found) > 3
    row = max((r for r in found if r.points < 700), key=lambda r: r.points)
    near = {r.id: r.cluster_no for r in clustering.nearest_center_assignment(spark, tables, row.center_set).collect()}
    linked = {r.id: r.cluster_id for r in graphs.single_linkage(spark, tables, dataset=row.dataset, k=row.k).collect()}
    assert near.keys() == linked.keys() and row.points == len(near)
    assert row.kmeans_clusters == len(set(near.values())) and row.linkage_clusters == len(set(linked.values()))
    assert row.agreement == pytest.approx(plain_agreement(list(near.values()), [linked[i] for i in near]))


def test_each_dataset_is_cut_in_a_task_of_its_own(spark, monkeypatch):
    rows = [(name, i + 1, start + i, start + i + 1) for name, start in (("a", 0), ("b", 100)) for i in range(4)]
    steps = spark.createDataFrame(rows, "dataset string, step long, src long, dst long")
    points = spark.createDataFrame([(n, s + i) for n, s in (("a", 0), ("b", 100)) for i in range(5)], "dataset string, id long")
    ks = spark.createDataFrame([("a", 2), ("a", 3), ("b", 1)], "dataset string, k long")
    together = []
    components = agreement.connected_components

    def noted(vertices, edges, by=None):
        together.append(max(r["count"] for r in edges.groupBy(*[by] * bool(by)).count().collect()))
        return components(vertices, edges, by=by)

    monkeypatch.setattr(agreement, "connected_components", noted)
    found = {(r.k, r.id): r.cluster_id for r in agreement.linkage_at_every_k(points, steps, ks).collect()}
    assert together == [4, 2]  # edges of one dataset, not of both
    assert [found[2, i] for i in range(5)] == [0, 0, 0, 0, 4]
    assert [found[3, i] for i in range(5)] == [0, 0, 0, 3, 4]
    assert [found[1, 100 + i] for i in range(5)] == [100] * 5
