"""Hard negatives against scores of all pairs, odd rows included."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import negatives
from tessera.llm.negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, cluster string"


def plain_negatives(rows, every, least_percent=80):
    first = {}
    for i, label, v, *_ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            first[i] = min(first.get(i, (label, v)), (label, v))
    width = max(len(v) for _, v in first.values())
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (width - len(v)) for i, (_, v) in first.items()}
    found = []
    for a in [i for i in first if i % every == 0]:
        score = {i: sum(x * y for x, y in zip(whole[a], whole[i])) for i in first}
        order = sorted(first, key=lambda i: (-score[i], i))
        for p in [i for i in order if first[i][0] == first[a][0] and i != a][:5]:
            fit = [i for i in order if first[i][0] != first[a][0] and least_percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:5], 1)]
    return sorted(found)


def made_up(n=400, width=8):
    rng = np.random.default_rng(11)
    near = rng.normal(size=(6, width))
    rows = []
    for i in range(n):
        v = near[rng.integers(6)] + rng.normal(size=width) * rng.choice([0.1, 0.5, 2])
        rows.append((i, int(rng.integers(4)), [float(np.float32(x)) for x in v], "clash", "clash"))
    same = rows[10][2]
    rows += [(n + i, i % 3, same, None, None) for i in range(30)]  # ties
    rows += [(1000, None, same, None, None), (None, 1, same, None, None), (1001, 1, None, None, None)]
    rows += [(1002, 1, [1.0, None], None, None), (1003, 1, [float("nan")] * width, None, None), (1004, 2, [math.inf], None, None)]
    rows += [(1005, 2, [], None, None), (1010, 2, [0.0] * width, None, None), (1020, 1, [3.0], None, None)]
    return rows + [rows[3], (20, 0, same, None, None), (-10, 1, same, None, None)]


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    rows = made_up()
    vectors = spark.createDataFrame(rows, SCHEMA)
    expected = plain_negatives(rows, 10)
    assert len(expected) > 300
    assert sorted(map(tuple, hard_negatives(vectors, F.col("id") % 10 == 0).collect())) == expected
    # Many small blocks and shards find the same.
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(negatives, "MEMBERS", 3)
    monkeypatch.setattr(negatives, "SHARD_COMPONENTS", 300)
    assert sorted(map(tuple, hard_negatives(vectors, F.col("id") % 10 == 0).collect())) == expected


def test_walks_end_early():
    rng = np.random.default_rng(1)
    members = np.floor(256 * (rng.normal(size=(4, 16)) * 0.05 + 1))
    candidates = np.floor(256 * rng.normal(size=(50_000, 16)))
    candidates[:50] = members[0]
    seen = []
    wanted = [[negatives.Best(5)] for _ in members]
    negatives.walk(members, candidates, np.arange(50_000), lambda m, at: seen.append(len(at)) or np.ones(len(at), bool), wanted)
    exact = members @ candidates.T
    for best, score in zip(wanted, exact):
        assert best[0].id.tolist() == np.lexsort((np.arange(50_000), -score))[:5].tolist()
    assert sum(seen) < 4 * 25_000


def test_no_anchors_or_rows(spark):
    vectors = spark.createDataFrame(made_up(30), SCHEMA)
    assert hard_negatives(vectors, F.col("id") < -100).count() == 0
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
