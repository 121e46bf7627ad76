"""Generators, CSV round trips and shape recovery."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import graph as G
from tessera.sources import generators as GEN


def test_generators_are_repeatable_and_shaped(spark):
    b1 = GEN.make_blobs(spark, 300, seed=5).orderBy("id").collect()
    b2 = GEN.make_blobs(spark, 300, seed=5).repartition(7).orderBy("id").collect()
    assert b1 == b2
    c = GEN.make_circles(spark, 100, factor=0.5).collect()
    radii = {round((r.x * r.x + r.y * r.y) ** 0.5, 9) for r in c}
    assert radii == {1.0, 0.5}
    grid = GEN.make_dataset_grid(spark, ("blobs", "moons"), (50, 80))
    counts = {r.dataset: r["count"] for r in grid.groupBy("dataset").count().collect()}
    assert counts == {"blobs-50": 50, "blobs-80": 80, "moons-50": 50, "moons-80": 80}
    assert grid.select("id").distinct().count() == 260


@pytest.mark.parametrize("maker", [GEN.make_circles, GEN.make_moons])
def test_single_linkage_recovers_noise_free_shapes(spark, maker):
    pts = maker(spark, 150, **({"factor": 0.5} if maker is GEN.make_circles else {}))
    clusters = G.single_linkage(pts, G.euclidean_mst(pts.select("id", "x", "y")), 2)
    j = clusters.join(pts, "id").groupBy("cluster_id").agg(F.count_distinct("label").alias("labels"))
    assert j.count() == 2 and all(r.labels == 1 for r in j.collect())
