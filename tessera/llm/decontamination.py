"""Benchmark decontamination: which words of a document also stand, in order, in a benchmark item.

Every item is cut into windows of ten words. A document holds a window only if
it holds each of its shingles of two words, so it is enough to look for one of
them, the window's prefix: the one whose first word is rarest in all documents.
Positions of documents whose word begins no prefix are passed over. The others
are joined with the prefixes by shingle, together with the words around them. A
match counts if the window fits between the document's ends at the prefix's
place in it, and if all its words are equal.

All text work is Spark SQL functions. Documents are read twice, once to count
words and once to look for prefixes; their texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import let, read_table
from tessera.session import cut_lineage

WINDOW_WORDS = 10
#: What stands between words: all ASCII characters but letters and digits. Listed one by one, they are found faster.
BETWEEN = "[" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
#: Slots of the table of wanted hashes, at least and at most, as powers of two.
SLOT_BITS = (16, 22)
#: Words and prefixes of up to this many bytes are broadcast, more are joined by a shuffle.
BROADCAST_BYTES = 64 << 20


def split_words(text: Column) -> Column:
    """The words of a text as they are written (null text: none)."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), BETWEEN), "")


def lowered(word: Column) -> Column:
    """``word`` with A to Z in lower case, other letters as they are."""
    return F.translate(word, ascii_uppercase, ascii_lowercase)


def word_hash(word: Column) -> Column:
    """Equal for words that are equal in lower case; cheaper than ``lowered``, and a match is verified anyway."""
    return F.xxhash64(F.lower(word))


def among(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test whether a hash may be in the only column of ``hashes``; it never misses one that is.

    The hashes are marked in a table of bounded size, which travels with the
    plan. The more there are, the more others pass the test too.
    """
    least, most = SLOT_BITS
    slots = 1 << min(most, max(least, (16 * hashes.count()).bit_length()))
    slot = F.pmod(F.col(hashes.columns[0]), F.lit(slots))
    marked = (
        hashes.select(slot.alias("slot"))
        .groupBy(F.expr("slot div 64").alias("row"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
        .collect()  # at most slots / 64 rows
    )
    rows = np.zeros(slots // 64, "<i8")
    for r in marked:
        rows[r["row"]] = r["bits"]
    table = F.lit(bytearray(np.unpackbits(rows.view(np.uint8), bitorder="little").tobytes()))
    return lambda h: F.substring(table, F.pmod(h, F.lit(slots)).cast("int") + 1, F.lit(1)) == F.lit(bytearray(b"\x01"))


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows as ``words``, with the ``items`` they stand in; a shorter item is one window."""
    size = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return (
        items.select(F.col("item_id").cast("string"), F.transform(split_words(F.col("text")), lowered).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("items"))
    )


def prefixes(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window that may occur, with its rarest shingle: ``first`` word, whole ``shingle`` and ``place`` in the window.

    A shingle is as rare as its first word. A window with a word that no
    document holds can't occur.
    """
    places = windows.select("words", "items", F.posexplode(F.transform("words", word_hash)).alias("place", "first"))
    vocabulary = cut_lineage(places.select("first").distinct())
    words = docs.select(F.explode(split_words(F.col("text"))).alias("word")).select(word_hash(F.col("word")).alias("first"))
    if 16 * vocabulary.count() <= BROADCAST_BYTES:
        words = words.join(F.broadcast(vocabulary), "first", "left_semi")
    counts = words.groupBy("first").count()
    begins = (F.col("place") < F.size("words") - 1) | (F.size("words") == 1)
    order = F.struct(F.col("count"), F.col("place"), F.col("first"))
    return (
        places.join(counts, "first", "left")
        .groupBy("words")
        .agg(
            F.first("items").alias("items"),
            F.min(F.when(begins, order)).alias("rarest"),
            F.count("count").alias("known"),
        )
        .where(F.col("known") == F.size("words"))
        .select("words", "items", "rarest.place", "rarest.first")
        .withColumn("shingle", _shingle(F.col("words"), F.col("place")))
    )


def _shingle(words: Column, place: Column) -> Column:
    """Hash of the word at ``place`` and the next one; of the word alone if it is the last."""
    return F.xxhash64(F.lower(F.get(words, place)), F.lower(F.get(words, place + 1)))


def _near_prefixes(words: Column, begins_prefix: Callable[[Column], Column], window_words: int) -> Column:
    """The positions of ``words`` where a prefix may begin, with the words of all windows around them."""
    found = F.array_compact(F.transform(words, lambda w, i: F.when(begins_prefix(word_hash(w)), i)))

    def surrounded(i: Column) -> Column:
        before = F.least(i, F.lit(window_words - 1))
        around = F.slice(words, i - before + 1, before + window_words)
        return F.struct(i.alias("at"), before.alias("before"), around.alias("around"))

    return F.transform(found, surrounded)


def _covered(hits: Column) -> Column:
    """Number of words in the union of (start, end) spans, given in order."""
    return F.aggregate(
        hits,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], a["end"]))).alias("n"),
            F.greatest(a["end"], x["end"]).alias("end"),
        ),
        lambda a: a["n"],
    )


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """For each row of ``docs``: ``doc_id, n_words, n_hit, items, contaminated``.

    ``n_hit`` counts the words inside any window of an item of ``items``
    (``item_id``, ``text``), and ``items`` lists the ids of the items whose
    windows occur, as strings in order. Null and empty texts have no words and
    hit nothing, on either side. Repeated rows get equal results; an item that
    is given twice counts once, one without an id is looked for but not
    listed. Without items no document is contaminated. Texts are used whole;
    other columns are ignored.
    """
    windows = cut_lineage(item_windows(items, window_words))
    rarest = cut_lineage(prefixes(windows, docs))
    size = F.octet_length(F.array_join("words", "")) + F.octet_length(F.array_join("items", "")) + 16 * F.size("words")
    few = (rarest.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES
    begins_prefix = among(rarest.select("first").distinct())
    read = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            let(
                split_words(F.col("text")),
                lambda w: F.struct(
                    F.size(w).alias("n_words"), _near_prefixes(w, begins_prefix, window_words).alias("near")
                ),
            ).alias("read"),
        ).select("row", "doc_id", "read.*")
    )
    near = read.select("row", "n_words", F.explode("near").alias("near")).select("row", "n_words", "near.*")
    alone = F.xxhash64(F.lower(F.get("around", F.col("before"))), F.lit(None).cast("string"))
    shingles = near.withColumn("shingle", F.explode(F.array_distinct(F.array(_shingle(F.col("around"), F.col("before")), alone))))
    start = F.col("at") - F.col("place")
    end = start + F.size("words")
    fits = (F.col("place") <= F.col("before")) & (end <= F.col("n_words"))
    there = F.slice("around", F.greatest(F.col("before") - F.col("place"), F.lit(0)) + 1, F.size("words"))
    hits = (
        shingles.join(F.broadcast(rarest) if few else rarest, "shingle")
        .where(fits & (F.transform(there, lowered) == F.col("words")))
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set(F.struct(start.alias("start"), end.alias("end")))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("row", _covered(F.col("hits")).alias("n_hit"), "items")
    )
    return read.join(hits, "row", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def mark_contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold every document against all benchmark items."""
    found = find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
