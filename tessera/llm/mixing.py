"""Mix sources to target weights by balanced (cube-method) sampling.

Every source has a target number of words. A document is taken ``floor(m)``
times for sure, with ``m`` its source's target over its size, and once more
with probability ``m - floor(m)``. The cube method decides the latter: it moves
the probabilities of three documents at a time along the direction that leaves
both the expected words and the expected documents unchanged, until one of the
three is certain. At most two documents stay open in a block of documents. The open ones
of all blocks of a source are decided together, and only the last two are rounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, running_totals, small_side, words
from tessera.session import cut_lineage

#: Weights of the sources in their order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix over words of all documents.
SHARE = 1.5
#: Most times a source, and so a document, may be taken.
MOST = 2
BLOCK_ROWS = 20_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a frame of ``source`` and ``size``.

    Targets are in proportion to the weights, but stop at ``most`` times the
    source's size; what a full source can't take is shared among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("_last", F.col("source").isNull())
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod("rank", F.lit(len(weights))).cast("int"))
    weighted = cut_lineage(
        running_totals(totals, ["_last", "source"], "source_size").select("source", "source_size", weight.alias("weight"))
    )
    rate, full = 0.0, F.col("source_size") * most
    while True:  # ends: each round fills at least one more source or is the last
        above = F.col("weight") * rate > full
        r = weighted.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(above, full)).alias("full"),
            F.sum(F.when(~above, F.col("weight"))).alias("weights"),
        ).first()
        if not r["weights"]:
            break
        new = (share * (r["all"] or 0) - (r["full"] or 0)) / r["weights"]
        if new <= rate:
            break
        rate = new
    return weighted.select("source", "source_size", F.least(F.col("weight") * F.lit(rate), full).cast("double").alias("target"))


def fly(chance: np.ndarray, rows: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move chances to 0 or 1 while their weighted sums over ``rows`` and ``size`` stay the same.

    At most two chances stay between 0 and 1; ``land`` rounds them so that the
    words stay as near to their expectation as they can.
    """
    p = chance.astype(float).tolist()
    a, b = rows.astype(float).tolist(), size.astype(float).tolist()
    draws = rng.random(len(p)).tolist()
    held: list[int] = []
    for i, draw in enumerate(draws):
        if not 0 < p[i] < 1:
            continue
        held.append(i)
        if len(held) < 3:
            continue
        x, y, z = held
        u = (a[y] * b[z] - a[z] * b[y], a[z] * b[x] - a[x] * b[z], a[x] * b[y] - a[y] * b[x])
        if not any(u):
            u = (a[y], -a[x], 0.0)
        up = min((1 - p[k]) / v if v > 0 else -p[k] / v for k, v in zip(held, u) if v)
        down = min(p[k] / v if v > 0 else (p[k] - 1) / v for k, v in zip(held, u) if v)
        step = up if draw * (up + down) < down else -down
        for k, v in zip(held, u):
            p[k] += step * v
            if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                p[k] = round(p[k])
        held = [k for k in held if 0 < p[k] < 1]
    if land and held:
        want = sum(p[k] * b[k] for k in held)
        choices = [[(m >> j) & 1 for j in range(len(held))] for m in range(1 << len(held))]
        best = min(choices, key=lambda c: abs(sum(x * b[k] for x, k in zip(c, held)) - want))
        for k, x in zip(held, best):
            p[k] = x
    return np.array(p)


def balanced_sample(units: DataFrame, seed: int = 0) -> DataFrame:
    """Decide ``chance`` of every unit: the frame with ``chance`` 0 or 1.

    Needs ``doc_id``, ``source``, ``size``, ``rows`` and ``chance``. The sums of
    rows and words are kept within each source.
    """
    schema = units.schema

    def decide(group: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: those left open at the end are short, so rounding them moves few words.
        group = group.sort_values(["size", "_order", "doc_id"], ascending=[False, True, True], ignore_index=True)
        rng = np.random.default_rng([seed, int(group["_block"].iloc[0])])
        land = group["_blocks"].iloc[0] == 1
        words_of = group["rows"] * group["size"]
        chance = fly(group["chance"].to_numpy(), group["rows"].to_numpy(), words_of.to_numpy(), rng, land)
        return group.assign(chance=chance)[schema.names]

    settled = F.col("chance").isin(0.0, 1.0)
    done, open_units = units.where(settled), units.where(~settled)
    while True:
        blocks = open_units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("_blocks"))
        order = F.xxhash64("doc_id", "size", F.lit(seed))
        dealt = (
            open_units.alias("u")
            .join(small_side(blocks).alias("b"), F.col("u.source").eqNullSafe(F.col("b.source")))
            .select("u.*", "_blocks", order.alias("_order"))
            .withColumn("_block", F.pmod(F.xxhash64("_order"), "_blocks"))
        )
        flown = cut_lineage(dealt.groupBy("source", "_block").applyInPandas(decide, schema))
        done, open_units = done.unionByName(flown.where(settled)), flown.where(~settled)
        if open_units.isEmpty():
            return done


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often each document is taken: ``doc_id, source, size, rows, source_size, target, copies``.

    Rows alike in ``doc_id``, ``source`` and size are one unit of ``rows`` rows,
    taken equally often. A null source is a source of its own, the last one; null
    and empty texts have size 0. Reruns agree. An empty table gives an empty result.
    """
    sized = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.size(words(F.col("text"))).cast("long").alias("size")
    )
    units = cut_lineage(sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")))
    targets = source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    planned = (
        units.alias("u")
        .join(small_side(targets).alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
        .select("u.*", "source_size", "target", times.alias("_times"))
        .withColumn("sure", F.floor("_times"))
        .withColumn("chance", F.col("_times") - F.col("sure"))
        .drop("_times")
    )
    return balanced_sample(planned, seed).select(
        "doc_id", "source", "size", "rows", "source_size", "target", (F.col("sure") + F.col("chance")).cast("int").alias("copies")
    )


def take_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it."""
    mix = mix_sources(docs, seed).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("copies").alias("_copies")
    )
    size = F.size(words(F.col("text")))
    same = (
        F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
        & F.col("source").eqNullSafe(F.col("_source"))
        & (size == F.col("_size"))
    )
    taken = docs.join(small_side(mix.where("_copies > 0")), same)
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(docs.columns)


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mix = mix_sources(read_table(spark, base_dir, "documents"))
    each = mix.withColumn("_row", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))))
    return each.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
