"""Quality rules: how much more a text reads like trusted documents than like the raw corpus.

Every text is reduced to hashed word unigrams and bigrams. Two multinomials
over the hash buckets are counted, one over the trusted documents and one over
the whole corpus, and a document scores the mean log-ratio of its n-grams under
the two. A document is kept if it passes the base rules (enough words, not
mostly repeated passages) and its score reaches a fixed threshold.

All text work is Spark SQL functions. The model is one number per bucket. Texts
hold about as many different n-grams as the square root of their length, so
the number of buckets grows like that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import doubled, let, read_table, small_side, word_hashes
from tessera.session import cut_lineage, run_id

#: Buckets of the model per square root of the corpus' bytes, rounded up to a power of two.
BUCKETS_PER_ROOT = 8
#: Tasks hold the model in memory: at most so many buckets, of 4 bytes each.
LEAST_BUCKETS, MOST_BUCKETS = 1 << 14, 1 << 24
CHUNK = 4096
#: Imaginary n-grams per bucket and side, so that rare buckets say little.
PRIOR = 5.0
#: Least mean log-ratio per n-gram of a kept document.
THRESHOLD = -0.05
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"


def _bucket(ngram: Column, buckets: int) -> Column:
    return F.pmod(ngram, F.lit(buckets)).cast("int")


def buckets_for(docs: DataFrame) -> int:
    """How many buckets the n-grams of ``docs`` need."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    wanted = max(1, math.ceil(BUCKETS_PER_ROOT * math.sqrt(size)))
    return min(MOST_BUCKETS, max(LEAST_BUCKETS, 1 << (wanted - 1).bit_length()))


def _in_order(position: str, value: str) -> Column:
    """All values of a group as an array, by position."""
    return F.transform(F.sort_array(F.collect_list(F.struct(position, F.col(value).alias("v")))), lambda x: x["v"])


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """Log-ratio of trusted to raw frequency per bucket, counted over all of ``docs``: one row of arrays of CHUNK ratios.

    ``trusted`` holds the ``doc_id`` of trusted documents. With no trusted
    document (or no text) every ratio is 0, so nothing is rejected for its score.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("_trusted", F.lit(1))
    ngrams = let(word_hashes(F.col("text")), lambda h: F.concat(h, doubled(h, 1)))
    counts = cut_lineage(
        docs.select("doc_id", "text")
        .join(small_side(ids), "doc_id", "left")
        .select("_trusted", F.explode(ngrams).alias("ngram"))
        .groupBy(_bucket(F.col("ngram"), buckets).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count("_trusted").alias("trusted"))
    )
    raw, good = counts.agg(F.sum("raw"), F.sum("trusted")).first()
    expected = F.col("raw") * F.lit(good / raw if good else 0.0)
    ratio = F.log((F.col("trusted") + PRIOR) / (expected + PRIOR))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (
        every.join(counts.select("bucket", ratio.alias("ratio")), "bucket", "left")
        .select(
            F.floor(F.col("bucket") / CHUNK).alias("chunk"), "bucket", F.coalesce("ratio", F.lit(0.0)).cast("float").alias("ratio")
        )
        .groupBy("chunk")
        .agg(_in_order("bucket", "ratio").alias("ratios"))
        .agg(_in_order("chunk", "ratios").alias("model"))
    )


@contextmanager
def constant(row: DataFrame) -> Iterator[Column]:
    """The only value of a one-row frame as a constant, which never leaves the JVM.

    A session variable holds it while columns are made; these keep its value.
    """
    spark, name = row.sparkSession, f"model_{run_id()}"
    spark.sql(f"DECLARE VARIABLE {name} {row.schema[0].dataType.simpleString()}")
    try:
        spark.sql(f"SET VARIABLE {name} = (SELECT * FROM {{row}})", row=row)
        yield F.expr(name)
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {name}")


def _removed(text: Column, characters: str) -> Column:
    """How many of the given ASCII characters the text holds."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")


def repeated_words(windows: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window found twice or more, given the hashes of all windows of a text."""

    def covered(windows: Column) -> Column:
        # Equal windows stand side by side once (hash, start) pairs are sorted.
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            pairs,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(
                        p,
                        lambda x, k: (F.get(p, k - 1)["h"].eqNullSafe(x["h"])) | (F.get(p, k + 1)["h"].eqNullSafe(x["h"])),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        # Each start covers the words up to the next start, or a whole window.
        return let(
            starts,
            lambda s: F.aggregate(
                s,
                F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                lambda a, i: F.struct(
                    (a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")
                ),
                lambda a: a["n"],
            ),
        )

    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(0).cast("long")


def quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = THRESHOLD,
    buckets: int | None = None,
) -> DataFrame:
    """``docs`` with its quality measures, ``score``, ``base_failed`` and ``kept``.

    Needs ``doc_id`` and ``text``; columns named like the results are replaced.
    A null or empty text has no words, scores 0 and fails the base rules.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    buckets = buckets or buckets_for(docs)
    with constant(log_ratios(docs, trusted, buckets)) as ratios:
        return _judged(docs, ratios, threshold, buckets)


def _judged(docs: DataFrame, ratios: Column, threshold: float, buckets: int) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def ratio(ngram: Column) -> Column:
        bucket = _bucket(ngram, buckets)
        return F.get(F.get(ratios, F.floor(bucket / CHUNK).cast("int")), bucket % CHUNK)

    def total(ngrams: Column) -> Column:
        return F.aggregate(ngrams, F.lit(0.0), lambda a, x: a + ratio(x))

    def measures(h: Column, pairs: Column) -> Column:
        n = F.size(h)
        return F.struct(
            n.cast("long").alias("n_words"),
            let(doubled(doubled(pairs, 2), 4), lambda w: repeated_words(w)).alias("n_repeat_words"),
            F.when(n > 0, (total(h) + total(pairs)) / (2 * n - 1)).otherwise(0.0).alias("score"),
        )

    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        docs.withColumn("_measures", let(word_hashes(text), lambda h: let(doubled(h, 1), lambda pairs: measures(h, pairs))))
        .withColumns(
            {
                "n_words": F.col("_measures.n_words"),
                "word_chars": F.length(text).cast("long") - _removed(text, WHITE),
                "n_symbols": _removed(text, SYMBOLS),
                "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": F.col("_measures.n_repeat_words"),
                "score": F.col("_measures.score"),
            }
        )
        .drop("_measures")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    )


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document; documents labelled as good are the trusted ones."""
    trusted = read_table(spark, base_dir, "labels").where("quality = 1")
    return quality_rules(read_table(spark, base_dir, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
