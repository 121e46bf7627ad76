"""A named folder of CSV outputs per dataset, replaced as a whole.

New outputs of all datasets are first written beside the published ones. Only
then does each dataset's folder change places with its successor, by moving folders. So a
run that stops while it writes leaves all folders as they were, and one that
stops while it moves leaves whole folders of the old or the new version;
``settle`` puts back the one folder that may be away just then. Replaced
folders are kept under ``_replaced``, as the caller owns the root.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import hadoop_list_dirs, hadoop_make_dir, hadoop_path_exists, hadoop_rename, run_id


def settle(spark: SparkSession, root: str) -> None:
    """Put back folders that a stopped run had moved away but not yet replaced."""
    for run in sorted(hadoop_list_dirs(spark, f"{root}/_replaced"), reverse=True):
        for name in hadoop_list_dirs(spark, f"{root}/_replaced/{run}"):
            if not hadoop_path_exists(spark, f"{root}/{name}"):
                hadoop_rename(spark, f"{root}/_replaced/{run}/{name}", f"{root}/{name}")


def publish_folders(spark: SparkSession, root: str, names: Iterable[str], outputs: dict[str, list[DataFrame]]) -> None:
    """Write ``<root>/<name>/<file>`` for every name and file of ``outputs``, headerless CSV, replacing earlier folders.

    Each file's frames hold a column ``dataset`` and the columns to write; a dataset's rows stand in one of them.
    One job writes a frame, however many datasets it has. A dataset
    without rows gets an empty file.
    """
    root, run = root.rstrip("/"), run_id()
    settle(spark, root)
    names = sorted(names)
    numbered = spark.createDataFrame(list(enumerate(names)), "_slot int, dataset string")
    fresh = f"{root}/_incoming/{run}"
    for i in range(len(names)):
        hadoop_make_dir(spark, f"{fresh}/{i}")
    for file, frames in outputs.items():
        for part, frame in enumerate(frames):
            written = f"{fresh}/{file}-{part}"
            frame.join(F.broadcast(numbered), "dataset").drop("dataset").write.partitionBy("_slot").csv(written, header=False)
            for folder in hadoop_list_dirs(spark, written):
                hadoop_rename(spark, f"{written}/{folder}", f"{fresh}/{folder.split('=')[1]}/{file}")
        for i in range(len(names)):
            hadoop_make_dir(spark, f"{fresh}/{i}/{file}")
    for i, name in enumerate(names):
        if hadoop_path_exists(spark, f"{root}/{name}"):
            hadoop_make_dir(spark, f"{root}/_replaced/{run}")
            hadoop_rename(spark, f"{root}/{name}", f"{root}/_replaced/{run}/{name}")
        hadoop_rename(spark, f"{fresh}/{i}", f"{root}/{name}")


def summarise_folders(spark: SparkSession, root: str, names: Iterable[str], files: Iterable[str]) -> DataFrame:
    """Read published files of numbers back: dataset, file, lines, and total, the sum of all absolute values."""
    rows = []
    for file in files:
        lines = spark.read.text(f"{root.rstrip('/')}/*/{file}")
        folder = F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+/[^/]+$", 1))
        numbers = F.array_remove(F.split("value", ","), "")
        size = F.aggregate(numbers, F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
        rows.append(lines.select(folder.alias("dataset"), F.lit(file).alias("file"), size.alias("size")))
    found = rows[0]
    for more in rows[1:]:
        found = found.unionByName(more)
    found = found.groupBy("dataset", "file").agg(F.count("*").alias("lines"), F.sum("size").alias("total"))
    every = spark.createDataFrame([(n, f) for n in names for f in files], "dataset string, file string")
    return every.join(found, ["dataset", "file"], "left").select(
        "dataset", "file", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("total", F.lit(0.0)).alias("total")
    )
