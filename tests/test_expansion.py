"""New sites against a plain search over all locations, ties and far-off places included."""

import numpy as np
import pytest

from tessera.operators import expansion
from tessera.operators.expansion import farthest_first


def plain_plan(locations, sites, m):
    """Open one site after the other, comparing all distances each time."""
    away = {i: [(round(float(np.hypot(x - a, y - b)), 9), float(np.hypot(x - a, y - b))) for _, a, b in sites] for i, x, y, _ in locations}
    place = {i: (x, y) for i, x, y, _ in locations}
    opened = []
    while len(opened) < min(m, len(locations)):
        left = {i: min(d) if d else None for i, d in away.items()}
        pick = min(left) if None in left.values() else min(left, key=lambda i: (-left[i][0], i))
        if left[pick] and left[pick][0] == 0:
            break
        opened.append((pick, left[pick] and left[pick][1]))
        for i, d in away.items():
            way = float(np.hypot(*np.subtract(place[i], place[pick])))
            d.append((round(way, 9), way))
    blocks = [0] * len(opened)
    for i, _, _, n in locations:
        rounded = [d[0] for d in away[i]]
        nearest = rounded.index(min(rounded)) - len(sites)
        if nearest >= 0:
            blocks[nearest] += n
    return [(step, i, *place[i], pytest.approx(d) if d is not None else None, n) for step, ((i, d), n) in enumerate(zip(opened, blocks), 1)]


@pytest.mark.parametrize("pool, count", [(10_000, 5), (7, 5), (7, 0)])
def test_plan_equals_a_plain_search(spark, monkeypatch, pool, count):
    monkeypatch.setattr(expansion, "POOL", pool)
    rng = np.random.default_rng(2)
    places = np.unique(rng.integers(0, 12, (90, 2)) / 100, axis=0)
    places = rng.permutation(np.r_[places, [[0.0, 50.0], [-9.0, 0.0]]])
    locations = [(i, float(x), float(y), int(rng.integers(1, 9))) for i, (x, y) in enumerate(places)]
    sites = [(1000 + i, *map(float, places[i])) for i in range(count)]
    plan, farthest = farthest_first(
        spark.createDataFrame(locations, "id long, x double, y double, blocks long"),
        spark.createDataFrame(sites, "id long, x double, y double"),
        20,
    )
    found = sorted(map(tuple, plan.select("step", "id", "x", "y", "distance", "blocks").collect()))
    assert found == plain_plan(locations, sites, 20)
    assert 0 < farthest < found[-1][4] + 1e-9


def test_plan_ends_when_every_location_has_a_site(spark):
    locations = spark.createDataFrame([(1, 0.0, 0.0, 3), (2, 1.0, 0.0, 2)], "id long, x double, y double, blocks long")
    none = spark.createDataFrame([], "id long, x double, y double")
    plan, farthest = farthest_first(locations, none, 9)
    assert [(r.id, r.distance, r.blocks) for r in plan.orderBy("step").collect()] == [(1, None, 3), (2, 1.0, 2)] and farthest == 0
    assert farthest_first(locations.limit(0), none, 3)[0].count() == 0
