"""Merge trees of single-linkage clustering, built from spanning forests.

A forest's edges, taken from the lightest to the heaviest, merge one cluster
after the other. A graph whose edges fit one task is merged there. A larger one
is parted at its middle step. The lighter half falls into components that
don't touch each other, and each is a smaller problem of its own. For the heavier half every
such component is one vertex, which already has its lowest id and size. So all
parts of all graphs go on at once, and are halved until they fit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import DEFAULT_BUDGET, connected_components
from tessera.session import cut_lineage

_MERGE_SCHEMA = "dataset string, step long, src long, dst long, w double, left_id long, right_id long, size long"


def numbered(forest: DataFrame) -> DataFrame:
    """``forest`` with ``step``: 1, 2, ... within each dataset in (w, src, dst) order.

    Edges are sorted by range over all tasks, however many a dataset has.
    """
    order = ["dataset", "w", "src", "dst"]
    placed = cut_lineage(
        forest.select("dataset", "src", "dst", "w")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", 33))
    )
    held = placed.groupBy("dataset", "_part").agg(F.count("*").alias("n"), F.min("_id").alias("first"))
    earlier = held.select("dataset", F.col("_part").alias("_before"), F.col("n").alias("_n"))
    start = (
        held.join(earlier, "dataset")
        .groupBy("dataset", "_part", "first")
        .agg(F.sum(F.when(F.col("_before") < F.col("_part"), F.col("_n")).otherwise(0)).alias("start"))
    )
    return placed.join(start, ["dataset", "_part"]).select(
        "dataset", (F.col("start") + F.col("_id") - F.col("first") + 1).alias("step"), "src", "dst", "w"
    )


def _merge(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge the clusters of one problem edge by edge; each starts with the name and size given at its first edge."""
    pdf = pdf.sort_values("step", ignore_index=True)
    a, b = pdf["a"].to_numpy(np.int64), pdf["b"].to_numpy(np.int64)
    names, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    size = np.zeros(len(names), np.int64)
    size[at] = np.concatenate([pdf["size_a"], pdf["size_b"]])
    ends, size, names = at.reshape(2, -1).T.tolist(), size.tolist(), names.tolist()
    root = list(range(len(names)))
    merged = []
    for pair in ends:
        low, high = pair
        while root[low] != low:
            root[low] = low = root[root[low]]
        while root[high] != high:
            root[high] = high = root[root[high]]
        # The names are in order, so the lower root has the lower name.
        if low > high:
            low, high = high, low
        root[high] = low
        size[low] += size[high]
        merged.append((names[low], names[high], size[low]))
    found = pd.DataFrame(merged, columns=["left_id", "right_id", "size"], dtype=np.int64)
    return pd.concat([pdf[["dataset", "step", "src", "dst", "w"]], found], axis=1)


def _halved(problems: DataFrame, budget: int) -> DataFrame:
    """Every problem parted at its middle step into components of lighter edges and a rest of heavier ones."""
    middle = problems.groupBy("problem").agg(F.percentile_approx("step", 0.5).alias("middle"))
    # A vertex may stand in several problems: the lowest of its edge ends names it among all.
    sides = [("a", "size_a", 0), ("b", "size_b", 1)]
    ends = [
        problems.select("problem", F.col(v).alias("name"), F.col(s).alias("size"), (2 * F.col("row") + i).alias("end"))
        for v, s, i in sides
    ]
    vertices = cut_lineage(ends[0].unionByName(ends[1]).groupBy("problem", "name").agg(F.min("end").alias("end"), F.max("size").alias("size")))
    tied = problems.join(middle, "problem")
    for v, _, _ in sides:
        own = vertices.select("problem", F.col("name").alias(v), F.col("end").alias(f"end_{v}"))
        tied = tied.join(own, ["problem", v])
    tied = cut_lineage(tied.withColumn("light", F.col("step") <= F.col("middle")))
    light = tied.where("light")
    joined = cut_lineage(
        connected_components(vertices.select("end"), light.select(F.col("end_a").alias("src"), F.col("end_b").alias("dst")), vid="end", budget=budget)
    )
    component = vertices.join(joined.withColumnRenamed("id", "end"), "end")
    whole = cut_lineage(component.groupBy("component").agg(F.min("name").alias("name"), F.sum("size").alias("size")))
    rest = ["dataset", "step", "src", "dst", "w", "row"]
    inside = light.join(joined.withColumnRenamed("id", "end_a"), "end_a").select(
        F.concat_ws("/", "problem", "component").alias("problem"), *rest, "a", "size_a", "b", "size_b"
    )
    between = tied.where("not light").select("problem", *rest, "end_a", "end_b")
    for v, s, _ in sides:
        named = joined.join(whole, "component").select(F.col("id").alias(f"end_{v}"), F.col("name").alias(v), F.col("size").alias(s))
        between = between.join(named, f"end_{v}")
    heavy = F.concat_ws("/", "problem", F.lit("rest")).alias("problem")
    return inside.unionByName(between.select(heavy, *rest, "a", "size_a", "b", "size_b"))


def merge_tree(forest: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """One row per edge of ``forest`` (dataset, src, dst, w): the clusters it merges.

    Gives ``dataset, step, src, dst, w, left_id, right_id, size``: ``step``
    counts a dataset's edges from 1 in (w, src, dst) order, ``left_id`` and
    ``right_id`` are the lowest vertex ids of the two clusters just before, the
    lower first, and ``size`` counts the vertices of the merged one. Leaving out a
    dataset's last k - 1 steps leaves its single-linkage clusters at k. No task
    holds more than about ``budget`` edges, and the result doesn't depend on it.
    """
    if budget < 1:
        raise ValueError("budget must be at least 1 edge")
    steps = numbered(forest)
    one = F.lit(1).cast("long")
    problems = cut_lineage(
        steps.select(
            F.col("dataset").alias("problem"), "*", F.monotonically_increasing_id().alias("row"),
            F.col("src").alias("a"), one.alias("size_a"), F.col("dst").alias("b"), one.alias("size_b"),
        )
    )
    merged = []
    while True:
        large = problems.groupBy("problem").count().where(F.col("count") > budget).select("problem")
        small = problems.join(large, "problem", "left_anti")
        merged.append(cut_lineage(small.groupBy("problem").applyInPandas(_merge, _MERGE_SCHEMA)))
        problems = problems.join(large, "problem", "left_semi")
        if problems.isEmpty():
            break
        problems = cut_lineage(_halved(problems, budget))
    found = merged[0]
    for more in merged[1:]:
        found = found.unionByName(more)
    return found
