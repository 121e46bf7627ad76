"""Merge trees against clusters written out, plain merging, and single linkage at several k."""

import os

import numpy as np
import pytest

from tessera.operators.dendrogram import merge_tree
from tessera.plans import graphs

from conftest import data_root

SCHEMA = "dataset string, src bigint, dst bigint, w double"


def plain_merges(edges):
    """Sets of vertices, joined edge by edge."""
    found = []
    for name in {e[0] for e in edges}:
        of = {}
        for step, (_, src, dst, w) in enumerate(sorted((e for e in edges if e[0] == name), key=lambda e: (e[3], e[1], e[2])), 1):
            a, b = of.setdefault(src, {src}), of.setdefault(dst, {dst})
            left, right = sorted([min(a), min(b)])
            whole = a | b
            of.update(dict.fromkeys(whole, whole))
            found.append((name, step, src, dst, w, left, right, len(whole)))
    return sorted(found)


def test_merges_written_out(spark):
    edges = [("a-5", 1, 2, 1.0), ("a-5", 3, 4, 1.0), ("a-5", 2, 3, 2.0), ("a-5", 4, 9, 7.0), ("b-2", 11, 12, 3.0)]
    assert sorted(map(tuple, merge_tree(spark.createDataFrame(edges, SCHEMA)).collect())) == [
        ("a-5", 1, 1, 2, 1.0, 1, 2, 2),
        ("a-5", 2, 3, 4, 1.0, 3, 4, 2),
        ("a-5", 3, 2, 3, 2.0, 1, 3, 4),
        ("a-5", 4, 4, 9, 7.0, 1, 9, 5),
        ("b-2", 1, 11, 12, 3.0, 11, 12, 2),
    ]
    assert merge_tree(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("budget", [1_000_000, 12])
def test_merges_equal_plain_merging(spark, budget):
    rng = np.random.default_rng(8)
    edges, first = [], 0
    for name, n in (("tree", 70), ("forest", 40), ("pair", 2)):
        ids = first + rng.permutation(n)
        for i in range(1, n):
            if name != "forest" or i % 9:
                ends = sorted((int(ids[i]), int(ids[rng.integers(max(0, i - 3), i)])))
                edges.append((name, *ends, float(rng.integers(1, 6))))
        first += n
    found = merge_tree(spark.createDataFrame(edges, SCHEMA), budget)
    assert sorted(map(tuple, found.collect())) == plain_merges(edges)


def test_a_long_chain_finishes(spark):
    chain = spark.range(100_000).selectExpr("'chain' dataset", "id src", "id + 1 dst", "cast(id % 1000 as double) w")
    found = merge_tree(chain, budget=40_000)
    last = found.orderBy("step", ascending=False).first()
    assert found.count() == 100_000 and last.step == 100_000 and last["size"] == 100_001 and last.left_id == 0
    assert found.select("right_id").distinct().count() == 100_000


def test_cutting_the_tree_gives_single_linkage(spark):
    tables = os.path.join(data_root(), "odd")
    tree = graphs.single_linkage_dendrogram(spark, tables).cache()
    dataset = tree.groupBy("dataset").count().orderBy("count", ascending=False).first()
    own = tree.where(tree.dataset == dataset["dataset"]).toPandas().sort_values("step")
    assert (own["w"].diff().dropna() >= 0).all() and own["right_id"].is_unique
    for k in (1, 7):
        wanted = {r.id: r.cluster_id for r in graphs.single_linkage(spark, tables, dataset=dataset["dataset"], k=k).collect()}
        cluster = {i: i for i in wanted}
        into = dict(zip(own["right_id"][: len(own) - k + 1], own["left_id"]))
        for i in cluster:
            # A cluster's name is gone once it is the higher of two that merge.
            while cluster[i] in into:
                cluster[i] = into[cluster[i]]
        for r in own.head(len(own) - k + 1).itertuples():
            assert cluster[r.src] == cluster[r.dst] == wanted[r.src]
        assert len(set(cluster.values())) == len(set(wanted.values()))
    tree.unpersist()
