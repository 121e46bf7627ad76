"""Shards of equal size whose files can be skipped by several metadata columns at once.

Each column is cut into cells of about as many rows. The cells of a row are the
coordinates of a point, and rows are sorted by the point's place on a Hilbert
curve, which keeps near points near. Cutting that order into runs of equal size
gives shards that each span a small range of every column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, running_totals
from tessera.session import cut_lineage

SHARDS = 8
DIMENSIONS = ("source", "lang", "n_chars")
#: Bits per dimension: each column is cut into 2 ** BITS cells at most.
BITS = 5
#: Distinct strings of a column that may be broadcast; more are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points whose coordinates are the rows of ``cells``."""
    x = cells.astype(np.int64).copy()
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns and mirrors of each level, coarsest first
        for axis in x:
            low = np.where(axis & q, q - 1, 0)
            swap = np.where(axis & q, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= low | swap
            axis ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


def _numbered(docs: DataFrame, name: str, number: str) -> DataFrame:
    """``docs`` with a column as a number in the same order, nulls first; strings by how many rows have a smaller one."""
    if dict(docs.dtypes)[name] != "string":
        return docs.withColumn(number, F.coalesce(F.col(name).cast("double"), F.lit(float("-inf"))))
    values = docs.groupBy(F.col(name).alias("_value")).agg(F.count("*").alias("_rows"))
    ranks = running_totals(values, ["_value"], "_rows").select("_value", F.col("before").cast("double").alias(number))
    held = ranks.agg(F.sum(F.coalesce(F.octet_length("_value"), F.lit(0)) + 64)).first()[0] or 0
    ranks = F.broadcast(ranks) if held <= BROADCAST_BYTES else ranks
    return docs.join(ranks, F.col(name).eqNullSafe(F.col("_value"))).drop("_value")


def shard_by_curve(
    docs: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; shards hold near equal numbers of bytes.

    ``size`` is the text's UTF-8 bytes plus one. A null text counts as empty, a
    null in a dimension comes before all values. Ties on the curve are ordered by
    ``doc_id``, checksum and size; rows that are equal in all these take
    neighbouring slots. An empty table gives an empty result.
    """
    for i, d in enumerate(dimensions):
        docs = _numbered(docs, d, f"_{i}")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = cut_lineage(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            *(f"_{i}" for i in range(len(dimensions))),
        )
    )
    cuts = [k / 2**bits for k in range(1, 2**bits)]
    found = rows.agg(*(F.percentile_approx(f"_{i}", cuts, 10_000) for i in range(len(dimensions)))).first()
    edges = [np.unique(e or []) for e in found]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = np.stack([np.searchsorted(e, c.to_numpy(), side="left") for e, c in zip(edges, columns)])
        return pd.Series(hilbert_index(cells, bits))

    curve = rows.select("doc_id", "size", "text_crc32", place(*(f"_{i}" for i in range(len(dimensions)))).alias("_curve"))
    ordered = cut_lineage(running_totals(curve, ["_curve", "doc_id", "text_crc32", "size"], "size"))
    total = ordered.agg(F.sum("size")).first()[0] or 1
    middle = F.col("before") + F.col("size") / 2
    placed = ordered.withColumn("shard", F.floor(middle * shards / total).cast("int"))
    first = placed.groupBy("shard").agg(F.min("rank").alias("_first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("_first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS) -> None:
    """Write ``docs`` as one folder ``shard=<n>`` per shard, rows in curve order, to a new path."""
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    keyed = docs.withColumns({"_id": F.col("doc_id").cast("long"), "_crc": F.crc32(text)})
    places = (
        shard_by_curve(docs, shards, dimensions)
        .groupBy(F.col("doc_id").alias("_pid"), F.col("text_crc32").alias("_pcrc"))
        .agg(F.min_by("shard", "slot").alias("shard"), F.min("slot").alias("_slot"))
    )
    same = F.col("_id").eqNullSafe(F.col("_pid")) & (F.col("_crc") == F.col("_pcrc"))
    (
        keyed.join(places, same)
        .repartitionByRange(shards, "shard")
        .sortWithinPartitions("shard", "_slot")
        .drop("_id", "_crc", "_pid", "_pcrc", "_slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_by_curve(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
