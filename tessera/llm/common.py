"""Small helpers the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: A word is a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: Rows of (key, flag) size that may be broadcast; larger sides are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, with the schema it carries."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text, in order (null text: no words)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body(value)``."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: Column) -> Column:
    """The words of a text as 64-bit hashes."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def doubled(windows: Column, width: int) -> Column:
    """Hashes of all windows of ``2 * width`` words, given those of ``width`` words."""

    def joined(w: Column) -> Column:
        left = F.greatest(F.size(w) - width, F.lit(0))
        return F.zip_with(F.slice(w, 1, left), F.slice(w, width + 1, left), lambda a, b: F.xxhash64(a, b))

    return let(windows, joined)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is counted to be small, else unchanged.

    ``df`` holds a key and at most a few numbers per row, so the row count
    bounds its size. The join's result is the same either way.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def running_totals(df: DataFrame, order: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Number all rows in a global order and total ``value`` over the rows before each.

    Adds ``rank`` (from 0, gapless) and ``before``. The rows are dealt out by
    range and sorted once; each range is totalled on its own and then shifted
    by the totals of the ranges before it, of which there are as many as
    partitions. Rows that tie on all of ``order`` are numbered arbitrarily, so
    the order should name every column that tells rows apart.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", 33))
    )
    parts = (
        placed.groupBy("_part").agg(F.count("*").alias("rows"), F.sum(value).alias("total")).orderBy("_part").collect()
    )
    shifts, rank, total = [], 0, 0
    for p in parts:
        shifts.append((p["_part"], rank, total))
        rank, total = rank + p["rows"], total + p["total"]
    shift = spark.createDataFrame(shifts, "_part bigint, _rank bigint, _total bigint")
    earlier = Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_before", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
        .join(F.broadcast(shift), "_part")
        .withColumn("rank", F.col("_rank") + F.col("_id").bitwiseAND((1 << 33) - 1))
        .withColumn("before", F.col("_total") + F.col("_before"))
        .drop("_id", "_part", "_rank", "_total", "_before")
    )
