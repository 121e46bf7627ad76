"""Synthetic 2-D shape tables: blobs, concentric circles and interleaved moons.

Each generator is ``spark.range(n)`` plus column expressions, so rows are
produced in parallel with no driver-side data. Randomness comes from the
hash-based uniform draws keyed by (seed, row id), so a seed gives the same
table however it is partitioned. The true group is kept as ``label``. The
distributions follow the usual definitions (Gaussian blobs around centers
drawn uniformly in [-10, 10]^2; two circles with radius ratio ``factor``;
two half circles), not any particular library's random stream.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.random import uniform


def _gauss(seed: int, tag: str, idc="id"):
    """Standard normal draw per row (Box-Muller over two hash uniforms)."""
    u1 = uniform(seed, tag + ":u1", 0, idc)
    u2 = uniform(seed, tag + ":u2", 0, idc)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def make_blobs(spark: SparkSession, n: int, centers: int = 3, std: float = 1.0, seed: int = 0) -> DataFrame:
    """n points split evenly over ``centers`` Gaussian blobs: id, x, y, label."""
    base = spark.range(n).withColumn("label", (F.col("id") % centers).cast("int"))
    cx = F.lit(-10.0) + F.lit(20.0) * uniform(seed, "blob_cx", 0, "label")
    cy = F.lit(-10.0) + F.lit(20.0) * uniform(seed, "blob_cy", 0, "label")
    return base.select(
        "id",
        (cx + F.lit(std) * _gauss(seed, "bx")).alias("x"),
        (cy + F.lit(std) * _gauss(seed, "by")).alias("y"),
        "label",
    )


def make_circles(spark: SparkSession, n: int, factor: float = 0.8, noise: float = 0.0, seed: int = 0) -> DataFrame:
    """n // 2 evenly spaced points on the unit circle (label 0), the rest on radius ``factor`` (label 1)."""
    outer = n // 2
    inner = n - outer
    base = spark.range(n).withColumn("label", F.when(F.col("id") < outer, 0).otherwise(1))
    k = F.when(F.col("label") == 0, F.col("id")).otherwise(F.col("id") - outer).cast("double")
    m = F.when(F.col("label") == 0, F.lit(float(max(outer, 1)))).otherwise(F.lit(float(max(inner, 1))))
    t = F.lit(2 * math.pi) * k / m
    r = F.when(F.col("label") == 0, F.lit(1.0)).otherwise(F.lit(float(factor)))
    x = r * F.cos(t)
    y = r * F.sin(t)
    if noise > 0:
        x = x + F.lit(noise) * _gauss(seed, "cx")
        y = y + F.lit(noise) * _gauss(seed, "cy")
    return base.select("id", x.alias("x"), y.alias("y"), F.col("label").cast("int").alias("label"))


def make_moons(spark: SparkSession, n: int, noise: float = 0.0, seed: int = 0) -> DataFrame:
    """Two interleaved half circles: (cos t, sin t) and (1 - cos t, 0.5 - sin t), t over [0, pi]."""
    outer = n // 2
    inner = n - outer
    base = spark.range(n).withColumn("label", F.when(F.col("id") < outer, 0).otherwise(1))
    k = F.when(F.col("label") == 0, F.col("id")).otherwise(F.col("id") - outer).cast("double")
    m = F.when(F.col("label") == 0, F.lit(float(max(outer - 1, 1)))).otherwise(F.lit(float(max(inner - 1, 1))))
    t = F.lit(math.pi) * k / m
    x = F.when(F.col("label") == 0, F.cos(t)).otherwise(F.lit(1.0) - F.cos(t))
    y = F.when(F.col("label") == 0, F.sin(t)).otherwise(F.lit(0.5) - F.sin(t))
    if noise > 0:
        x = x + F.lit(noise) * _gauss(seed, "mx")
        y = y + F.lit(noise) * _gauss(seed, "my")
    return base.select("id", x.alias("x"), y.alias("y"), F.col("label").cast("int").alias("label"))


def make_dataset_grid(
    spark: SparkSession, shapes: tuple[str, ...], sizes: tuple[int, ...], seed: int = 0, noise: float = 0.035
) -> DataFrame:
    """Every shape at every size, named ``<shape>-<n>``, with ids unique across the grid.

    Columns: dataset, n, id, x, y, label. Write it with
    ``partitionBy("dataset")`` to get one folder per named set.
    """
    out = None
    offset = 0
    for shape in shapes:
        for n in sizes:
            if shape == "blobs":
                df = make_blobs(spark, n, seed=seed)
            elif shape == "circles":
                df = make_circles(spark, n, noise=noise, seed=seed)
            elif shape == "moons":
                df = make_moons(spark, n, noise=noise, seed=seed)
            else:
                raise ValueError(f"unknown shape {shape!r}")
            part = df.select(
                F.lit(f"{shape}-{n}").alias("dataset"),
                F.lit(n).cast("bigint").alias("n"),
                (F.col("id") + F.lit(offset)).alias("id"),
                "x",
                "y",
                "label",
            )
            offset += n
            out = part if out is None else out.unionByName(part)
    return out
