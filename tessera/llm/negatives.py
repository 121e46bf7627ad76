"""Hard negatives for contrastive training: rows of other labels that score almost as high as an anchor's positives.

Anchors are clustered by direction. No member of a cluster can score higher
with a candidate than the candidate's length, times the cosine of its angle to
the cluster's center less the cluster's radius, times the member's length. So
each cluster sorts the candidates by that bound once, and every member walks
this shared list from the top until the bound shows that nothing further down
can change its result. The search is exact.

Candidates are dealt to shards and clusters to blocks of bounded size; a task
holds one shard and one block, and the best rows of all shards are ranked at
the end. The first walk finds the positives, the second the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Vector components are rounded down to multiples of 1 / SCALE, so that scores are whole numbers and ties exact.
SCALE = 256
#: A negative scores at least this many percent of the positive, and at most as much.
LEAST_PERCENT = 80
KEPT = 5
#: Anchors that the cluster centers are fitted to, at most.
SAMPLE = 8192
MEMBERS = 64
MAX_CLUSTERS = 256
BLOCK_ANCHORS = 4096
SHARD_COMPONENTS = 4_000_000

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = f"{POSITIVES}, negative_id long, negative_score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors):
        row[: len(v)] = v
    return np.floor(SCALE * rows)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-300)


def fit_centers(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` directions, each the mean of the rows nearest to it."""
    unit = _unit(rows)
    centers = unit[np.linspace(0, len(unit) - 1, count).astype(int)]
    for _ in range(rounds):
        sums = np.zeros_like(centers)
        np.add.at(sums, (unit @ centers.T).argmax(1), unit)
        centers = np.where(sums.any(1, keepdims=True), _unit(sums), centers)
    return centers


def shared_list(members: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates by falling bound, and the bounds: no member scores more than its own length times the bound."""
    center = _unit(_unit(members).sum(0))

    def angle(rows: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(_unit(rows) @ center, -1, 1))

    apart = np.maximum(angle(candidates) - angle(members).max() - 1e-6, 0)
    bounds = np.linalg.norm(candidates, axis=1) * np.cos(apart)
    order = np.argsort(-bounds, kind="stable")
    return order, bounds[order]


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products as exact whole numbers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Best:
    """The ``kept`` best of the rows seen that score from ``least`` to ``most``; higher first, ties by smaller id."""

    def __init__(self, kept: int, least: int | None = None, most: int | None = None):
        self.kept, self.least, self.most = kept, least, most
        self.score, self.id = np.empty(0, np.int64), np.empty(0, np.int64)

    def needs(self) -> float:
        """The least score that could still change the result."""
        if len(self.score) == self.kept:
            return self.score[-1]
        return -np.inf if self.least is None else self.least

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        fits = score >= self.needs()
        if self.most is not None:
            fits &= score <= self.most
        if fits.any():
            score, ids = np.append(self.score, score[fits]), np.append(self.id, ids[fits])
            first = np.lexsort((ids, -score))[: self.kept]
            self.score, self.id = score[first], ids[first]


def walk(
    members: np.ndarray, candidates: np.ndarray, ids: np.ndarray, allowed: Callable, wanted: list[list[Best]]
) -> None:
    """Let every member of a cluster walk the shared list until all its ``wanted`` results are certain.

    ``allowed(member, rows)`` tells which candidates count for a member.
    """
    order, bounds = shared_list(members, candidates)
    # Rounding may lift a score just over its bound.
    lengths = np.linalg.norm(members, axis=1) * (1 + 1e-9)
    active, start, step = np.arange(len(members)), 0, 256
    while start < len(order) and len(active):
        reach = lengths[active] * bounds[start] + 1e-3 * (1 + np.abs(bounds[start]))
        active = active[[any(r >= b.needs() for b in wanted[m]) for m, r in zip(active, reach)]]
        rows = order[start : start + step]
        for m, score in zip(active, scores(members[active], candidates[rows])):
            own = allowed(m, rows)
            for best in wanted[m]:
                best.add(score[own], ids[rows[own]])
        start, step = start + step, min(2 * step, 8192)


def _clusters(anchors: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for _, members in anchors.groupby("cluster"):
        yield members.reset_index(drop=True)


def _positives(width: int, kept: int):
    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((3, 0), np.int64)]
        if len(anchors) and len(rows):
            vectors, ids, labels = whole_vectors(rows["vector"], width), rows["id"].to_numpy(), rows["label"].to_numpy()
            for own in _clusters(anchors):
                own_id, own_label = own["id"].to_numpy(), own["label"].to_numpy()
                wanted = [[Best(kept)] for _ in own_id]

                def allowed(m, at):
                    return (labels[at] == own_label[m]) & (ids[at] != own_id[m])

                walk(whole_vectors(own["vector"], width), vectors, ids, allowed, wanted)
                found += [[np.full(len(b.id), i), b.id, b.score] for i, (b,) in zip(own_id, wanted)]
        return pd.DataFrame(np.concatenate(found, 1).T, columns=["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(width: int, kept: int, least_percent: int):
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((5, 0), np.int64)]
        if len(anchors) and len(rows):
            vectors, ids, labels = whole_vectors(rows["vector"], width), rows["id"].to_numpy(), rows["label"].to_numpy()
            for own in _clusters(anchors):
                own_label = own["label"].to_numpy()
                wanted = [[Best(kept, -(-least_percent * int(s) // 100), int(s)) for s in p] for p in own["scores"]]
                walk(
                    whole_vectors(own["vector"], width), vectors, ids, lambda m, at: labels[at] != own_label[m], wanted
                )
                for i, positives, points, bests in zip(own["id"], own["positives"], own["scores"], wanted):
                    for p, s, b in zip(positives, points, bests):
                        found.append([*(np.full(len(b.id), x) for x in (i, p, s)), b.id, b.score])
        return pd.DataFrame(np.concatenate(found, 1).T, columns=names)

    return search


def _usable(vectors: DataFrame) -> DataFrame:
    """One row per id with a label and a vector of finite numbers."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding")
    return (
        rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy("id")
        .agg(F.min(F.struct("label", F.col("embedding").alias("vector"))).alias("row"))
        .select("id", "row.*")
    )


def _in_blocks(anchors: DataFrame, width: int) -> tuple[DataFrame, int]:
    """``anchors`` with their ``cluster`` and ``block``, and the number of blocks.

    The centers are fitted to a sample of bounded size, then every anchor joins the nearest.
    """
    n = anchors.count()
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    centers = fit_centers(whole_vectors(sample["vector"], width), min(MAX_CLUSTERS, -(-n // MEMBERS)))

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series((whole_vectors(vectors, width) @ centers.T).argmax(1))

    placed = cut_lineage(anchors.withColumn("cluster", nearest("vector")))
    blocks, filled, plan = 1, 0, []
    for cluster, size in sorted(map(tuple, placed.groupBy("cluster").count().collect())):  # MAX_CLUSTERS rows at most
        if filled and filled + size > BLOCK_ANCHORS:
            blocks, filled = blocks + 1, 0
        parts = -(-size // BLOCK_ANCHORS)
        plan.append((cluster, blocks - 1, parts))
        blocks, filled = blocks + parts - 1, filled + size if parts == 1 else BLOCK_ANCHORS
    plan = anchors.sparkSession.createDataFrame(plan, "cluster int, first int, parts int")
    block = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int")
    return placed.join(F.broadcast(plan), "cluster").withColumn("block", block).drop("first", "parts"), blocks


def _first(rows: DataFrame, by: list[str], score: str, other: str, kept: int) -> DataFrame:
    """The ``kept`` best rows of each group, with their ``rank`` from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = KEPT,
    negatives: int = KEPT,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on the column ``id``. A row's score is its inner product with the
    anchor. An anchor's positives are the best other rows of its label; for
    each, the negatives are the best rows of other labels that score at least
    ``least_percent`` of the positive and at most as much. Ties go to the smaller id. Fewer rows
    are given where there are fewer.

    Rows without id or label, or whose vector is null or holds a null or
    non-finite number, take no part. Of rows that repeat an id the one with the
    smallest label and vector counts. Shorter vectors count as ending in zeros.
    An empty table, or one without anchors, gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = cut_lineage(_usable(vectors))
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if rows.where(is_anchor).isEmpty():
        return spark.createDataFrame([], RESULT)
    width = max(width, 1)
    anchors, blocks = _in_blocks(rows.where(is_anchor), width)
    shards = max(-(-n * width // SHARD_COMPONENTS), spark.sparkContext.defaultParallelism)
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int"))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def searched(members: DataFrame, search, schema: str) -> DataFrame:
        own = [F.col(c).alias(c) for c in members.columns]  # under new names to Spark, as both sides stem from one table
        everywhere = members.select(*own, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
        keys = ["block", "shard"]
        return everywhere.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(search, schema)

    near = _first(searched(anchors, _positives(width, positives), POSITIVES), ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near"))
    members = anchors.join(near, "id").select(
        "*", F.col("near.positive_id").alias("positives"), F.col("near.positive_score").alias("scores")
    )
    found = searched(cut_lineage(members.drop("near")), _negatives(width, negatives, least_percent), NEGATIVES)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
