"""Near-duplicate documents by SimHash fingerprints, linked through a vantage-point tree.

A text's fingerprint holds, bit by bit, the majority vote of its shingles'
hashes. Distinct fingerprints are dealt to shards by their Hamming distance to
the vantage points of a small tree, which is planted on a bounded sample.
A fingerprint lies inside a vantage point's ball or outside it. Two
fingerprints within ``radius`` bits differ by at most ``radius`` in their
distance to the vantage point, so those just inside the border also visit the
outer shard, and every near pair meets in some shard. Each shard is searched
by the same splits and returns one link per joined fingerprint, never all
pairs. The links of all shards are joined into components.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.operators.graph import connected_components
from tessera.operators.kernels import component_labels
from tessera.session import cut_lineage

SHINGLE_WORDS = 3
RADIUS = 2
#: Fingerprints the tree is planted on, at most.
SAMPLE = 50_000
#: Fingerprints a shard should hold; with more than SAMPLE / 50 shards' worth they grow instead.
SHARD_ROWS = 15_000
LEAF = 512


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text; a text without words has fingerprint 0."""
    w = (text or "").encode("utf-8", "replace").lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(shingle_words)))) if len(w) >= shingle_words else [b" ".join(w)]
    h = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype=">u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(h), 65536):
        votes += np.unpackbits(h[i : i + 65536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(h)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (as a signed long) of every row."""

    def run(batches):
        for b in batches:
            prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in b["text"]), np.uint64, len(b))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["text_hash"], pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "fingerprint"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def _split(prints: np.ndarray, sample: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """The vantage point and ball size, of a few candidates, that leave the smallest larger side."""
    best = None
    for v in sample[:: max(1, len(sample) // 8)][:8]:
        d = np.bitwise_count(prints ^ v)
        for ball in {int(np.median(d)), int(np.median(d)) - 1}:
            larger = max(np.count_nonzero(d <= ball), np.count_nonzero(d > ball - radius))
            if best is None or larger < best[0]:
                best = (larger, v, ball)
    return best[1:] if best and best[0] < 0.9 * len(prints) else None


def plant(prints: np.ndarray, radius: int, leaf: int):
    """A tree of (vantage point, ball, inner, outer); None is a shard."""
    cut = _split(prints, prints, radius) if len(prints) > leaf else None
    if cut is None:
        return None
    d = np.bitwise_count(prints ^ cut[0])
    return (*cut, plant(prints[d <= cut[1]], radius, leaf), plant(prints[d > cut[1]], radius, leaf))


def visits(tree, prints: np.ndarray, radius: int, shard: int = 1):
    """The shards that fingerprints belong to or overlap, as (shard, fingerprints)."""
    if tree is None or not len(prints):
        yield shard, prints
        return
    vantage, ball, inner, outer = tree
    d = np.bitwise_count(prints ^ vantage)
    yield from visits(inner, prints[d <= ball], radius, 2 * shard)
    yield from visits(outer, prints[d > ball - radius], radius, 2 * shard + 1)


def _links(prints: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of a shard that lie within ``radius`` bits, directly or in chains."""
    if len(prints) > LEAF and (cut := _split(prints, prints, radius)):
        d = np.bitwise_count(prints ^ cut[0])
        return _links(prints[d <= cut[1]], radius) + _links(prints[d > cut[1] - radius], radius)
    if len(prints) > 8 * LEAF and radius <= 2:
        # A dense cluster no ball can split: near pairs share a fingerprint with one bit turned, or none.
        turned = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])
        keys = (prints[:, None] ^ turned).ravel()
        order = np.argsort(keys, kind="stable")
        same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
        pairs = [(order[same] // 65, order[same + 1] // 65)]
    else:
        pairs = []
        for i in range(0, len(prints), LEAF):
            a, b = np.nonzero(np.bitwise_count(prints[i : i + LEAF, None] ^ prints[None, :]) <= radius)
            pairs.append((a[a + i < b] + i, b[a + i < b]))
    found = [_star(prints[a], prints[b]) for a, b in pairs if len(a)]
    return found


def _star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections with one link per fingerprint."""
    ids, root = component_labels(a.view(np.int64), b.view(np.int64))
    return ids[ids != root], root[ids != root]


def near_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``src``, ``dst`` between distinct fingerprints that join all near ones into components."""
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fingerprint", F.lit(7)), "fingerprint").limit(SAMPLE).toPandas()
    prints = sample["fingerprint"].to_numpy(np.int64).view(np.uint64)
    tree = plant(prints, radius, max(50, len(prints) * SHARD_ROWS // max(n, 1)))

    def route(batches):
        for b in batches:
            own = b["fingerprint"].to_numpy().view(np.uint64)
            for shard, some in visits(tree, own, radius):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(some), shard)), pa.array(some.view(np.int64))], ["shard", "fingerprint"]
                )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = _links(rows["fingerprint"].to_numpy(np.int64).view(np.uint64), radius)
        if not found:
            return pd.DataFrame({"src": [], "dst": []}, dtype=np.int64)
        src, dst = _star(*(np.concatenate(x) for x in zip(*found)))
        return pd.DataFrame({"src": src, "dst": dst})

    dealt = distinct.select("fingerprint").mapInArrow(route, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInPandas(search, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component, component_id`` of every row of ``docs``.

    ``component`` tells components apart; ``component_id`` is the smallest
    ``doc_id`` that near links reach. Null and
    empty texts have fingerprint 0 and are linked like others. Repeated rows
    get equal results; a null ``doc_id`` never names a component unless no
    other row of it has one. Other columns are ignored.
    """
    own = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = cut_lineage(near_links(distinct, radius))
    joined = connected_components(distinct, links, budget=0, vid="fingerprint").withColumnRenamed("id", "fingerprint")
    smallest = distinct.join(joined, "fingerprint")
    named = smallest.join(
        smallest.groupBy("component").agg(F.min("first").alias("component_id")), "component"
    ).select("fingerprint", "component", "component_id")
    return own.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that of the smallest ``doc_id``.

    Rows that share a ``doc_id``, or have none, are told apart by their texts, so
    each component keeps a row even if their ids are equal.
    """
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))
    first = (
        near_duplicates(docs, shingle_words, radius)
        .groupBy("component")
        .agg(F.min_by(F.struct("doc_id", "text_hash"), order).alias("first"))
        .select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    )
    keys = docs.withColumn("_text_hash", F.xxhash64("text"))
    kept = keys.join(
        first, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi"
    )
    return kept.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
