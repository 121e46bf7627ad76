"""Jobs that prepare and profile points, sites and demand locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import points as P
from tessera.plans.common import (
    JobContext,
    ca_sites,
    center_set_frame,
    largest_center_set,
    largest_graph_dataset,
)
from tessera.sources import csv as C


def load_point_set(spark: SparkSession, base_dir: str, dataset: str | None = None) -> DataFrame:
    """Validated points of one named set; bad rows are written to a quarantine table."""
    ctx = JobContext(spark, base_dir, "load_point_set", (dataset,))
    dataset = dataset or largest_graph_dataset(ctx.t)
    pts, bad = P.load_point_set(ctx.t.point_sets, dataset)
    ctx.write(bad, "quarantine")
    return pts


def parse_site_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every store record's coordinate text parsed into lat and lon (stored order swapped)."""
    return P.parse_site_coordinates(JobContext(spark, base_dir, "parse_site_coordinates").t.store_sites)


def prepare_site_points(spark: SparkSession, base_dir: str, region: str = "CA") -> DataFrame:
    """Site points of one region; unreadable coordinates are quarantined with a reason."""
    ctx = JobContext(spark, base_dir, "prepare_site_points", (region,))
    sites, bad = P.prepare_site_points(ctx.t.store_sites, region)
    ctx.write(bad, "quarantine")
    return ctx.write(sites, "sites")


def import_store_locator(spark: SparkSession, csv_path: str, stores_path: str | None = None) -> DataFrame:
    """Store records of all regions from the locator's CSV export, written as a table.

    The table goes to ``stores_path``, a fresh folder if unset; records with
    unreadable coordinates are quarantined with their raw text.
    """
    ctx = JobContext(spark, csv_path, "import_store_locator")
    stores, bad = P.store_records(C.read_locations_csv(spark, csv_path, C.STORE_LOCATOR_SCHEMA))
    ctx.write(bad, "quarantine")
    return ctx.write(stores, "stores", path=stores_path)


def site_region_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region code and location checks per site; non-ok rows go to a quarantine table."""
    ctx = JobContext(spark, base_dir, "site_region_validation")
    out = ctx.write(P.site_region_validation(ctx.t.store_sites, ctx.t.subdivisions), "validation")
    ctx.write(out.where(F.col("status") != "ok"), "quarantine")
    return out


def site_region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised region code: sites, status counts and relisted stores."""
    ctx = JobContext(spark, base_dir, "site_region_summary")
    return P.site_region_summary(ctx.t.store_sites, ctx.t.subdivisions)


def prepare_demand_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct demand locations (lowest block_id per location), written as a table."""
    ctx = JobContext(spark, base_dir, "prepare_demand_points")
    return ctx.write(P.prepare_demand_points(ctx.t.demand_blocks), "locations")


def distinct_demand_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct demand locations with the number of distinct blocks at each."""
    return P.distinct_demand_locations(JobContext(spark, base_dir, "distinct_demand_locations").t.demand_blocks)


def approx_distinct_demand_locations(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct locations per 1-degree latitude band and overall.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) are merged
    map-side per band; the whole-table row comes from the same sketches via a
    rollup. Block counts are exact, and counted apart: in one aggregate with
    them every single block would get a sketch of its own.
    """
    d = JobContext(spark, base_dir, "approx_distinct_demand_locations").t.demand_blocks
    d = d.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.floor("latitude").cast("int").alias("band"), "block_id", "latitude", "longitude"
    )
    blocks = d.rollup("band").agg(F.count_distinct("block_id").alias("blocks"))
    places = F.approx_count_distinct(F.struct("latitude", "longitude"), rsd).cast("double").alias("locations")
    sketched = d.rollup("band").agg(places).withColumnRenamed("band", "_band")
    return blocks.join(sketched, F.col("band").eqNullSafe(F.col("_band"))).select("band", "blocks", "locations")


def duplicate_location_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of each named set that share an exact location with another point."""
    return P.duplicate_location_groups(JobContext(spark, base_dir, "duplicate_location_groups").t.point_sets)


def point_set_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, repeats, missing coordinates, locations, labels and bounds per point set."""
    return P.point_set_summary(JobContext(spark, base_dir, "point_set_summary").t.point_sets)


def with_radius(
    spark: SparkSession, base_dir: str, dataset: str | None = None, level: str = "medium", seed: int = 42
) -> DataFrame:
    """A repeatable random marker radius per valid point of one set."""
    ctx = JobContext(spark, base_dir, "with_radius")
    dataset = dataset or largest_graph_dataset(ctx.t)
    pts, _ = P.load_point_set(ctx.t.point_sets, dataset)
    return P.with_radius(pts, level, seed)


def _demand_sites_centers(ctx: JobContext, center_set: str | None):
    center_set = center_set or largest_center_set(ctx.t, housing=True)
    centers, _ = center_set_frame(ctx.t, center_set)
    demand = P.prepare_demand_points(ctx.t.demand_blocks)
    sites = ca_sites(ctx.t).select("id", F.col("x").alias("lat"), F.col("y").alias("lon"))
    cs = centers.select(F.col("center_id").alias("id"), F.col("x").alias("lat"), F.col("y").alias("lon"))
    return demand, sites, cs


def stack_labelled(spark: SparkSession, base_dir: str, center_set: str | None = None) -> DataFrame:
    """Demand locations, CA sites and a center set stacked into one tagged table."""
    ctx = JobContext(spark, base_dir, "stack_labelled")
    demand, sites, centers = _demand_sites_centers(ctx, center_set)
    return P.stack_labelled({"demand": demand, "sites": sites, "centers": centers})


def shared_bounds(spark: SparkSession, base_dir: str, center_set: str | None = None) -> DataFrame:
    """One bounding box over demand blocks, CA sites and a center set."""
    ctx = JobContext(spark, base_dir, "shared_bounds")
    _, sites, centers = _demand_sites_centers(ctx, center_set)
    blocks = ctx.t.demand_blocks.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    return P.shared_bounds(blocks, sites, centers)


def export_points_csv(
    spark: SparkSession, base_dir: str, dataset: str | None = None, quote_all: bool = False
) -> DataFrame:
    """Write a point set as headerless x,y[,radius] CSV and return the file read back."""
    ctx = JobContext(spark, base_dir, "export_points_csv", (dataset, quote_all))
    dataset = dataset or largest_graph_dataset(ctx.t)
    pts, _ = P.load_point_set(ctx.t.point_sets, dataset)
    has_radius = pts.where(F.col("radius").isNotNull()).limit(1).count() > 0
    cols = ["x", "y"] + (["radius"] if has_radius else [])
    path = ctx.out("points_csv")
    C.write_points_csv(pts.select(*cols), path, quote_all=quote_all, mode="overwrite")
    return C.read_points_csv(spark, path)
