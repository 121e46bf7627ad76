"""Shared pieces of the end-to-end jobs: table access, default parameters, outputs.

A job takes the Spark session and the folder that holds the project tables,
plus its own parameters. Parameters left unset are chosen from the data with a
small aggregate (for example the named point set with the most edges), so a job
always runs over whole tables and grows with them.

Outputs a job must keep (forests, quarantines, centers, logs) go to a fresh
folder of the shared work area for each run; loop state that lets a stopped
job resume is keyed by the job and its parameters instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage, data_version, job_key, run_id, work_path
from tessera.sources.tables import SCHEMAS, Tables, table_path
from tessera.state import LoopState

log = logging.getLogger("tessera")


class JobContext:
    """Tables, output folders and loop state for one run of one job."""

    def __init__(self, spark: SparkSession, base_dir: str, job: str, params: tuple = ()):
        self.spark = spark
        self.base_dir = base_dir
        self.job = job
        self.params = params
        self.t = Tables(spark, base_dir)
        from tessera import __version__

        self.key = job_key(job, __version__, base_dir, *params)
        self.run = run_id()

    def out(self, name: str) -> str:
        """A fresh output folder for this run."""
        return work_path(self.spark, "jobs", self.job, self.key, f"run={self.run}", name)

    def write(
        self, df: DataFrame, name: str, partition_by: tuple[str, ...] = (), path: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet to ``path``, a fresh output folder if unset, and return it re-read."""
        path = path or self.out(name)
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def run_log(self) -> str:
        """The log that all k-means runs over this folder of tables append to."""
        return work_path(self.spark, "run_log", job_key(self.base_dir))

    def state(self, name: str, *extra: object) -> LoopState:
        """Loop state of this job over the tables as they are now; changed tables start afresh."""
        version = tuple(data_version(self.spark, table_path(self.base_dir, t)) for t in sorted(SCHEMAS))
        return LoopState(self.spark, f"{self.job}.{name}", (self.base_dir, version) + tuple(self.params) + extra)

    def report(self, **values: object) -> None:
        log.info("%s %s", self.job, values)


# --------------------------------------------------------------------------- defaults


def largest_graph_dataset(t: Tables, leveled: bool | None = None) -> str:
    """The dataset in graph_edges with the most distinct edges (ties by name).

    ``leveled`` restricts to names with a level suffix (``<shape>-<n>-<level>``)
    or to names without one.
    """
    e = t.graph_edges
    if leveled is True:
        e = e.where(F.col("dataset").like("%-%-%"))
    elif leveled is False:
        e = e.where(~F.col("dataset").like("%-%-%"))
    row = (
        e.groupBy("dataset")
        .agg(F.count_distinct("edge_id").alias("n"))
        .orderBy(F.desc("n"), "dataset")
        .select("dataset")
        .first()
    )
    if row is None:
        raise ValueError("graph_edges has no dataset")
    return row["dataset"]


def largest_center_set(t: Tables, housing: bool = True) -> str:
    """The center set with the most centers (ties by name), for housing or point sets."""
    c = t.center_sets
    c = c.where(F.col("dataset") == "housing") if housing else c.where(F.col("dataset") != "housing")
    row = c.groupBy("center_set").count().orderBy(F.desc("count"), "center_set").select("center_set").first()
    if row is None:
        raise ValueError("center_sets has no matching set")
    return row["center_set"]


def two_largest_center_sets(t: Tables) -> tuple[str, str]:
    rows = (
        t.center_sets.groupBy("center_set").count().orderBy(F.desc("count"), "center_set").limit(2).collect()
    )
    names = [r["center_set"] for r in rows]
    return (names[0], names[-1])


def center_set_frame(t: Tables, name: str) -> tuple[DataFrame, str]:
    """Centers of one set (cluster_no, x, y, center_id) and the set's dataset."""
    c = t.center_sets.where(F.col("center_set") == F.lit(name))
    ds = c.select("dataset").first()
    if ds is None:
        raise ValueError(f"unknown center set {name!r}")
    return c.select("cluster_no", "x", "y", "center_id"), ds["dataset"]


def points_for_dataset(t: Tables, dataset: str) -> DataFrame:
    """Points (id, x, y) of a dataset: demand blocks for 'housing', else a point set."""
    from tessera.operators.points import demand_points, load_point_set

    if dataset == "housing":
        return demand_points(t.demand_blocks)
    pts, _ = load_point_set(t.point_sets, dataset)
    return pts.select("id", "x", "y")


def ca_sites(t: Tables, region: str = "CA") -> DataFrame:
    """Prepared sites of a region as points: id = site_id, x = lat, y = lon."""
    from tessera.operators.points import prepare_site_points

    sites, _ = prepare_site_points(t.store_sites, region)
    # Jobs count, collect and join the sites; each job prepares them once, from the table as it is then.
    return cut_lineage(sites.select(F.col("site_id").alias("id"), F.col("lat").alias("x"), F.col("lon").alias("y")))
