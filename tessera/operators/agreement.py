"""How far two clusterings of the same points agree, with each other and with the points' true groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.session import cut_lineage


def linkage_at_every_k(points: DataFrame, steps: DataFrame, ks: DataFrame) -> DataFrame:
    """Single-linkage clusters of several datasets, each at several k: dataset, k, id, cluster_id.

    ``steps`` are the datasets' forests with each edge's place from the lightest to the heaviest
    (``dendrogram.numbered``), ``ks`` the wanted pairs of ``dataset`` and ``k``. All datasets are cut at once at
    the first k of each, then at the second, and so on. Each dataset is finished in a task of its own, and one turn
    after the other, so that an executor never holds the edges of several turns.
    """
    turn = ks.withColumn("turn", F.row_number().over(Window.partitionBy("dataset").orderBy("k")))
    turn = cut_lineage(turn.join(steps.groupBy("dataset").agg(F.max("step").alias("edges")), "dataset", "left"))
    found = []
    for i in range(1, (turn.agg(F.max("turn")).first()[0] or 1) + 1):
        own = turn.where(F.col("turn") == i)
        kept = steps.join(own, "dataset").where(F.col("step") <= F.col("edges") - F.col("k") + 1)
        wanted = points.join(own.select("dataset", "k"), "dataset").select("dataset", "k", "id")
        clusters = connected_components(wanted, kept.select("dataset", "src", "dst"), by="dataset")
        found.append(cut_lineage(wanted.join(clusters.withColumnRenamed("component", "cluster_id"), "id")))
    return reduce(DataFrame.unionByName, found).select("dataset", "k", "id", "cluster_id")


def compare_clusterings(members: DataFrame, by: str) -> DataFrame:
    """Per group ``by``: points, clusters and purity of the clusterings ``a`` and ``b``, and their adjusted Rand index.

    ``members`` has one row per point with its clusters ``a`` and ``b`` and its true ``label``. A clustering's purity is
    the share of points that have their cluster's most frequent label. ``agreement`` is 1 for equal clusterings
    and about 0 for unrelated ones; it is null for a single point.
    """
    counts = cut_lineage(members.groupBy(by, "a", "b", "label").agg(F.count("*").alias("n")))

    def pairs(column: str):
        n = F.col(column).cast("double")
        return F.sum(n * (n - 1) / 2)

    shared = counts.groupBy(by, "a", "b").agg(F.sum("n").alias("n")).groupBy(by)
    found = shared.agg(F.sum("n").alias("points"), pairs("n").alias("together"))
    for side in ("a", "b"):
        labels = counts.groupBy(by, side, "label").agg(F.sum("n").alias("n"))
        clusters = labels.groupBy(by, side).agg(F.sum("n").alias("n"), F.max("n").alias("most")).groupBy(by)
        own = clusters.agg(
            F.count("*").alias(f"{side}_clusters"), F.sum("most").alias(f"{side}_most"), pairs("n").alias(f"{side}_pairs")
        )
        found = found.join(own, by).withColumn(f"{side}_purity", F.col(f"{side}_most") / F.col("points"))
    n = F.col("points").cast("double")
    chance = F.try_divide(F.col("a_pairs") * F.col("b_pairs"), n * (n - 1) / 2)
    spread = (F.col("a_pairs") + F.col("b_pairs")) / 2 - chance
    agreement = F.when(spread == 0, 1.0).otherwise(F.try_divide(F.col("together") - chance, spread))
    return found.select(
        by, "points", "a_clusters", "b_clusters", "a_purity", "b_purity", F.when(n > 1, agreement).alias("agreement")
    )
