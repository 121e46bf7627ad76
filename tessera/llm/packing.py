"""Best-two-fit packing of tokenized documents into training sequences of fixed length.

Only documents longer than a sequence are cut. All pieces are dealt by hash to
blocks of a bounded number of pieces, and each block is packed on its own: a
sequence takes the longest piece that fits until none does, then its shortest
piece gives way to two unpacked ones if they fill the place more tightly.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
BLOCK_PIECES = 20_000
#: How a byte-level BPE of this kind splits text before it merges bytes.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_MARKER = "<|endoftext|>"


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def _encoding(ranks_path: str):
    """The byte-level BPE of a file of base64 tokens and their ids; the end marker's id follows them."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_MARKER: len(ranks)}
    )


def token_ids(text: str, ranks_path: str) -> array:
    """The ids of a whole text; an end marker that the text spells out is one token."""
    bpe = _encoding(ranks_path)
    return array("I", bpe.encode(text, allowed_special="all") if END_MARKER in text else bpe.encode_ordinary(text))


def token_pieces(
    docs: DataFrame, ranks_path: str | None = None, length: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, if asked, ``ids``.

    A document is its tokens and an end token (null text: the end token only).
    One that exceeds ``length`` is cut into full pieces after a first piece
    that holds the rest.
    """
    path = ranks_path or default_ranks()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def run(batches):
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                rows = []
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    ids = token_ids(text.as_py() or "", path)
                    ids.append(END_OF_TEXT)
                    n = len(ids)
                    cuts = [0, *range(n % length or length, n + 1, length)] if n > length else [0, n]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[a:b].tobytes()
                        rows.append((doc, k, a, b - a, zlib.crc32(own)) + (own,) * with_ids)
                names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset there of every piece."""
    order = np.argsort(lengths, kind="stable")
    stacks = {int(n): list(rows) for n, rows in zip(*_runs(lengths[order], order))}
    open_lengths = sorted(stacks)
    left = np.zeros(capacity + 1, np.int64)
    left[open_lengths] = [len(stacks[n]) for n in open_lengths]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(n: int) -> int:
        left[n] -= 1
        if not left[n]:
            open_lengths.remove(n)
        return n

    def give_back(n: int) -> None:
        if not left[n]:
            open_lengths.insert(bisect_right(open_lengths, n), n)
        left[n] += 1

    number = 0
    while open_lengths:
        chosen, gap = [], capacity
        while (k := bisect_right(open_lengths, gap)) and gap:
            chosen.append(take(open_lengths[k - 1]))
            gap -= chosen[-1]
        if gap and open_lengths and (two := _two_that_fit(left, gap + chosen[-1], chosen[-1])):
            give_back(chosen.pop())
            chosen += [take(n) for n in two]
        at = 0
        for n in chosen:
            row = stacks[n].pop()
            bins[row], offsets[row] = number, at
            at += n
        number += 1
    return bins, offsets


def _runs(values: np.ndarray, rows: np.ndarray):
    distinct, starts = np.unique(values, return_index=True)
    return distinct, np.split(rows, starts[1:])


def _two_that_fit(left: np.ndarray, room: int, beyond: int) -> tuple[int, int] | None:
    """Two unpacked lengths whose sum is the largest up to ``room``, if it exceeds ``beyond``."""
    here = left[: room + 1] > 0
    largest = np.maximum.accumulate(np.where(here, np.arange(room + 1), 0))
    a = np.flatnonzero(here)
    b = largest[room - a]
    lone = (a == b) & (left[a] < 2)
    b = np.where(lone, largest[np.maximum(a - 1, 0)], b)
    total = np.where(b > 0, a + b, 0)
    if not len(a) or total.max() <= beyond:
        return None
    best = int(total.argmax())
    return int(a[best]), int(b[best])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``doc_id``, ``piece``, ``length`` up to ``capacity``.

    Ties are broken by ``doc_id`` and ``piece``, so reruns agree. An empty
    table gives an empty result; repeated rows are packed once each.
    """
    blocks = max(1, -(-pieces.count() // block_pieces))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        bins, offsets = best_two_fit(rows["length"].to_numpy(np.int64), capacity)
        return rows.drop(columns="_block").assign(sequence_id=rows["_block"] * (1 << 32) + bins, offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))
    return (
        pieces.withColumn("_block", block)
        .groupBy("_block")
        .applyInPandas(run, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(
    docs: DataFrame, ranks_path: str | None = None, length: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``; other columns are ignored) and place every piece in a sequence."""
    return pack(cut_lineage(token_pieces(docs, ranks_path, length, with_ids)), length)


def pack_all_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"))
