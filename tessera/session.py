"""Session-level helpers: the shared work folder and reliable checkpoints.

Iterative jobs cut their lineage by writing each finished round to a folder
under the cluster's checkpoint directory (``spark.checkpoint.dir``). That
directory is read from the session; only when nothing is configured does the
library fall back to a folder inside the SQL warehouse, which on a cluster is
shared storage as well.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_SUBDIR = "_tessera_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, stable across applications.

    Taken from ``spark.checkpoint.dir``; when only ``setCheckpointDir`` was
    called, its folder (Spark adds a per-application subfolder, which a
    restarted job could not find again); when neither is set, a folder in the
    SQL warehouse, which is then also registered for RDD checkpoints.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not configured and current:
        configured = current.rstrip("/").rsplit("/", 1)[0]
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/" + _FALLBACK_SUBDIR
    if not current:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work area (sibling of the RDD checkpoint folders)."""
    root = checkpoint_root(spark)
    return "/".join([root, "tessera"] + [p.strip("/") for p in parts])


def job_key(*items: object) -> str:
    """Stable short key for a job and its parameters, used to find saved state."""
    text = "\x1f".join(repr(i) for i in items)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def run_id() -> str:
    """A fresh id for outputs that belong to one run only."""
    return uuid.uuid4().hex[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint directory and cut its plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def hadoop_list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def data_version(spark: SparkSession, path: str) -> tuple:
    """Changes whenever the files at ``path`` are replaced, added to or removed: size, count and time of change."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return ()
    held = fs.getContentSummary(p)
    return held.getLength(), held.getFileCount(), fs.getFileStatus(p).getModificationTime()


def hadoop_write(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to the file system that holds ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p)
    out.write(bytearray(text, "utf-8"))
    out.close()


def hadoop_delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def hadoop_make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it; one that exists stays as it is."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def hadoop_rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that doesn't exist yet, in one step."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(p, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {source} to {target}")
