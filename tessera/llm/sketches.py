"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

A text's sketch keeps a hash of five words if it lies below the threshold,
whatever the text's length. So the sketch of joined texts is the union of their
sketches, and the share of one sketch found in another estimates how much of
the first text the second contains, even if one is far longer. A short text may
have no hash below the threshold; its sketch holds all its hashes, and it is
compared with all hashes of the other text.

All text work is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import doubled, let, read_table, running_totals, small_side, word_hashes

#: One in 2 ** KEEP_BITS hashes is kept.
KEEP_BITS = 2
#: The texts that are compared, and the columns of their sketches.
SKETCHED = {"text": "sketch", "edited": "edited_sketch", "next_text": "next_sketch"}


def _shingles(h: Column) -> Column:
    """Hashes of all runs of five words, given the hashes of the words."""

    def five(fours: Column) -> Column:
        n = F.greatest(F.size(fours) - 1, F.lit(0))
        return F.zip_with(F.slice(fours, 1, n), F.slice(h, 5, n), lambda a, b: F.xxhash64(a, b))

    return let(doubled(doubled(h, 1), 2), five)


def shingle_hashes(text: Column) -> Column:
    """The hashes of all shingles of a text; one of one to four words is one shingle."""
    return let(
        word_hashes(text),
        lambda h: F.when(F.size(h) >= 5, _shingles(h)).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(h),
    )


def _is_low(x: Column, keep_bits: int) -> Column:
    return (x >= 0) & (x < F.lit(1 << (64 - keep_bits)))


def _kept(hashes: Column, keep_bits: int) -> Column:
    """The hashes below the threshold, or all if there are none; distinct and in order."""
    return let(
        F.filter(hashes, lambda x: _is_low(x, keep_bits)),
        lambda low: F.sort_array(F.array_distinct(F.when(F.size(low) > 0, low).otherwise(hashes))),
    )


def sketch(text: Column, keep_bits: int = KEEP_BITS) -> Column:
    """The kept shingle hashes of a text, distinct and in order.

    If no hash is below the threshold, all are kept, so only a null text or one
    without words has an empty sketch.
    """
    return let(shingle_hashes(text), lambda hashes: _kept(hashes, keep_bits))


def merged(a: Column, b: Column, keep_bits: int = KEEP_BITS) -> Column:
    """The sketch of two texts taken together, given their sketches."""
    return let(F.array_union(a, b), lambda both: _kept(both, keep_bits))


def contained_in_text(a: Column, b: Column, text: Column, keep_bits: int = KEEP_BITS) -> Column:
    """Estimated share of the text of sketch ``a`` that ``text``, whose sketch is ``b``, contains.

    If ``a`` holds all hashes of its text, the share is exact.
    """
    whole = ~_is_low(F.get(a, F.lit(0)), keep_bits)
    return F.when(whole, contained(a, shingle_hashes(text))).otherwise(contained(a, b))


def contained(a: Column, b: Column) -> Column:
    """Share of the hashes ``a`` that are among the hashes ``b``; 1 for two empty arrays."""
    return (
        F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))
        .when(F.size(b) > 0, 0.0)
        .otherwise(1.0)
    )


def written(a: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, joined by dots."""
    return F.array_join(F.transform(a, lambda x: F.hex(x)), ".")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Sketch every text, its successor's and an edited text that ends in the successor's beginning.

    The successor is the text of the next larger ``doc_id``; the largest is
    followed by the smallest. The edited text replaces the last half of the text
    by as many characters of the successor. Null texts count as empty. Rows that
    repeat a ``doc_id`` share one successor, and where the next ``doc_id`` has
    several texts, that with the smallest hash is taken. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    hashed = F.xxhash64("text")
    ids = rows.groupBy("doc_id").agg(F.min(hashed).alias("text_hash"), F.count("*").alias("texts"))
    ranked = running_totals(ids, ["doc_id"], "texts")
    n = ranked.count()
    before = ranked.select(
        F.col("doc_id").alias("previous_id"), F.pmod(F.col("rank") + 1, F.lit(max(n, 1))).alias("rank")
    )
    wanted = before.join(ranked, "rank").select(
        "previous_id", F.col("doc_id").alias("next_id"), F.col("text_hash").alias("next_hash")
    )

    def key(name: str) -> list[Column]:
        # Plain columns, missing ids included, so that texts dealt out for one step stay there for the next.
        return [F.coalesce(name, F.lit(0)).alias("_id"), F.isnull(name).alias("_missing")]

    successors = (
        rows.join(small_side(wanted), F.col("doc_id").eqNullSafe(F.col("next_id")) & (hashed == F.col("next_hash")))
        .select(*key("previous_id"), F.col("text").alias("next_text"))
        .dropDuplicates(["_id", "_missing"])
    )
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - half), F.substring(F.col("next_text"), F.lit(1), half))
    return (
        rows.select("*", *key("doc_id"))
        .join(successors, ["_id", "_missing"])
        .select("doc_id", "text", edited.alias("edited"), "next_text")
        .select("*", *(sketch(F.col(t)).alias(s) for t, s in SKETCHED.items()))
    )


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited copy and with the next document."""
    return compare_with_next(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        written(F.col("sketch")).alias("fingerprint"),
        written(F.col("edited_sketch")).alias("edited_fingerprint"),
        contained_in_text(F.col("sketch"), F.col("edited_sketch"), F.col("edited")).alias("near_edited"),
        contained_in_text(F.col("sketch"), F.col("next_sketch"), F.col("next_text")).alias("near_next"),
    )
