"""Point preparation: validated point sets, store sites and demand locations.

All functions are DataFrame in, DataFrame out. Deduplication of exact repeated
rows is a single shuffle on the row's id; location grouping relies on partial
(map-side) aggregation, so a location that holds a large share of all rows
(the demand table's fallback location) is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import is_finite
from tessera.functions.random import uniform
from tessera.functions.text import parse_lonlat


# --------------------------------------------------------------------------- point sets


def valid_points(point_sets: DataFrame, dataset: str | None = None) -> DataFrame:
    """One row per point_id with finite coordinates: dataset, id, x, y, radius, label.

    ``dataset`` (exact, case-sensitive) restricts to one named set; the filter
    is pushed into the Parquet scan.
    """
    df = point_sets
    if dataset is not None:
        df = df.where(F.col("dataset") == F.lit(dataset))
    return (
        df.where(is_finite("x") & is_finite("y"))
        .dropDuplicates(["point_id"])
        .select(
            "dataset",
            F.col("point_id").alias("id"),
            "x",
            "y",
            "radius",
            "label",
        )
    )


def load_point_set(point_sets: DataFrame, dataset: str) -> tuple[DataFrame, DataFrame]:
    """Read one named point set as (points, quarantine).

    Points: id, x, y, radius, label, one row per point_id. Quarantine: the
    point_ids whose x or y is null or not finite, with a reason.
    """
    rows = point_sets.where(F.col("dataset") == F.lit(dataset))
    good = is_finite("x") & is_finite("y")
    points = (
        rows.where(good)
        .dropDuplicates(["point_id"])
        .select(F.col("point_id").alias("id"), "x", "y", "radius", "label")
    )
    quarantine = (
        rows.where(~good)
        .dropDuplicates(["point_id"])
        .select(
            F.col("point_id").alias("id"),
            "x",
            "y",
            F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("missing_coordinates"))
            .otherwise(F.lit("non_finite_coordinates"))
            .alias("reason"),
        )
    )
    return points, quarantine


def duplicate_location_groups(point_sets: DataFrame) -> DataFrame:
    """Groups of two or more distinct point_ids at one exact location per set."""
    pts = valid_points(point_sets)
    return (
        pts.groupBy("dataset", "x", "y")
        .agg(
            F.min("id").alias("keep_id"),
            F.count("*").alias("members"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .where(F.col("members") >= 2)
    )


def point_set_summary(point_sets: DataFrame) -> DataFrame:
    """Profile of every named point set (sizes, repeats, missing, bounds)."""
    valid = is_finite("x") & is_finite("y")
    per_id = point_sets.dropDuplicates(["point_id"]).withColumn("_valid", valid)
    raw = point_sets.groupBy("dataset").agg(
        F.count("*").alias("rows"),
        F.max(F.col("radius").isNotNull()).alias("has_radius"),
    )
    ids = per_id.groupBy("dataset").agg(
        F.count("*").alias("ids"),
        F.count(F.when(F.col("x").isNull() | F.col("y").isNull(), 1)).alias("missing"),
        F.count_distinct(F.when(F.col("_valid"), F.struct("x", "y"))).alias("locations"),
        F.count_distinct("label").alias("labels"),
        F.min(F.when(F.col("_valid"), F.col("x"))).alias("x_min"),
        F.max(F.when(F.col("_valid"), F.col("x"))).alias("x_max"),
        F.min(F.when(F.col("_valid"), F.col("y"))).alias("y_min"),
        F.max(F.when(F.col("_valid"), F.col("y"))).alias("y_max"),
    )
    return raw.join(ids, "dataset").select(
        "dataset",
        "rows",
        "ids",
        (F.col("rows") - F.col("ids")).alias("repeated"),
        "missing",
        "locations",
        "labels",
        "x_min",
        "x_max",
        "y_min",
        "y_max",
        F.coalesce(F.col("has_radius"), F.lit(False)).alias("has_radius"),
    )


def with_radius(points: DataFrame, level: str, seed: int) -> DataFrame:
    """Attach a plot-marker radius: 0 (low), U^2 (medium) or (2U)^2 (high).

    U is a repeatable uniform draw from the seed and the point id, so the
    radius of a point does not depend on partitioning. Positions are unchanged.
    """
    u = uniform(seed, "radius", 0, "id")
    if level == "low":
        radius = F.lit(0.0)
    elif level == "medium":
        radius = u * u
    elif level == "high":
        radius = (u * 2.0) * (u * 2.0)
    else:
        raise ValueError(f"level must be low, medium or high, not {level!r}")
    return points.select("id", "x", "y", radius.alias("radius"))


def marker_size(radius_col) -> F.Column:
    """Scatter-plot marker size max(400 * radius, 50), null when radius is null."""
    r = F.col(radius_col) if isinstance(radius_col, str) else radius_col
    return F.when(r.isNotNull(), F.greatest(r * 400.0, F.lit(50.0)))


def cluster_members(assignments: DataFrame, points: DataFrame) -> DataFrame:
    """Members with coordinates, radius and plot marker size, plus their cluster's size.

    ``assignments`` is id, cluster_id; ``points`` is id, x, y, radius.
    Columns: cluster_id, id, x, y, radius, size (marker), members.
    """
    j = assignments.join(points.select("id", "x", "y", "radius"), "id")
    counts = j.groupBy("cluster_id").agg(F.count("*").alias("members"))
    return j.join(counts, "cluster_id").select(
        "cluster_id", "id", "x", "y", "radius", marker_size("radius").alias("size"), "members"
    )


# --------------------------------------------------------------------------- store sites


def normalised_region(col="subdivision") -> F.Column:
    """Region code trimmed of spaces and upper-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def parse_site_coordinates(store_sites: DataFrame) -> DataFrame:
    """site_id, lat, lon for every site (one per site_id), any region."""
    return (
        store_sites.select("site_id", "coordinates")
        .dropDuplicates(["site_id"])
        .select("site_id", parse_lonlat("coordinates").alias("p"))
        .select("site_id", "p.lat", "p.lon")
    )


def prepare_site_points(store_sites: DataFrame, region: str = "CA") -> tuple[DataFrame, DataFrame]:
    """Validated site points of one region as (sites, quarantine).

    Sites: site_id, lat, lon for in-region records whose coordinate text reads
    as "[lon, lat]"; relisted stores stay as separate rows. Quarantine:
    in-region site_ids with null, empty or unreadable text, with the raw text
    and a reason.
    """
    region = region.strip().upper()
    rows = (
        store_sites.select("site_id", "subdivision", "coordinates")
        .where(normalised_region() == F.lit(region))
        .dropDuplicates(["site_id"])
        .withColumn("p", parse_lonlat("coordinates"))
    )
    readable = F.col("p.lat").isNotNull() & F.col("p.lon").isNotNull()
    sites = rows.where(readable).select("site_id", "p.lat", "p.lon")
    quarantine = rows.where(~readable).select(
        "site_id",
        "coordinates",
        F.when(F.col("coordinates").isNull(), F.lit("null_coordinates"))
        .when(F.trim(F.col("coordinates")) == "", F.lit("empty_coordinates"))
        .otherwise(F.lit("unreadable_coordinates"))
        .alias("reason"),
    )
    return sites, quarantine


def store_records(exported: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store records of every region from a locator export, as (stores, quarantine).

    One row per site_id. Regions are trimmed and upper-cased, empty text becomes
    null and all other text stays as it is. Records whose coordinates can't be
    read are quarantined with the raw text.
    """

    def text(name: str) -> F.Column:
        return F.nullif(F.col(name), F.lit("")).alias(name)

    raw = F.col("`geometry.coordinates`")
    rows = exported.dropDuplicates(["site_id"]).withColumn("p", parse_lonlat(raw))
    readable = F.col("p.lat").isNotNull() & F.col("p.lon").isNotNull()
    stores = rows.where(readable).select(
        "site_id",
        text("store_number"),
        F.nullif(normalised_region("`properties.subDivision`"), F.lit("")).alias("region"),
        *map(text, ("city", "address_line1", "postcode")),
        "drive_thru",
        "p.lat",
        "p.lon",
    )
    return stores, rows.where(~readable).select("site_id", raw.alias("coordinates"))


def site_region_validation(store_sites: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """Status per site: no_region, no_coordinates, outside or ok."""
    sites = (
        store_sites.dropDuplicates(["site_id"])
        .select(
            "site_id",
            normalised_region().alias("code"),
            parse_lonlat("coordinates").alias("p"),
        )
        .select("site_id", "code", "p.lat", "p.lon")
    )
    # The region lookup is a fixed, small table (one row per code).
    boxes = F.broadcast(
        subdivisions.select(
            F.col("code").alias("_code"), "lat_min", "lat_max", "lon_min", "lon_max"
        )
    )
    j = sites.join(boxes, sites["code"] == boxes["_code"], "left")
    inside = F.col("lat").between(F.col("lat_min"), F.col("lat_max")) & F.col("lon").between(
        F.col("lon_min"), F.col("lon_max")
    )
    status = (
        F.when(F.col("_code").isNull(), F.lit("no_region"))
        .when(F.col("lat").isNull(), F.lit("no_coordinates"))
        .when(~inside, F.lit("outside"))
        .otherwise(F.lit("ok"))
    )
    return j.select("site_id", "code", "lat", "lon", status.alias("status"))


def site_region_summary(store_sites: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """Per normalised code (null included): sites, status counts and relisted sites."""
    status = site_region_validation(store_sites, subdivisions)
    numbers = store_sites.dropDuplicates(["site_id"]).select(
        "site_id",
        normalised_region().alias("code"),
        F.trim("store_number").alias("store_number"),
    )
    # A relisted site shares its trimmed store number with another site_id of
    # the same code. Null codes group together, hence the null-safe key.
    shared = (
        numbers.groupBy("code", "store_number")
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") >= 2)
        .select(F.col("code").alias("_c"), F.col("store_number").alias("_s"), F.lit(1).alias("_r"))
    )
    relisted = numbers.join(
        shared,
        numbers["code"].eqNullSafe(shared["_c"]) & (numbers["store_number"] == shared["_s"]),
        "left",
    ).select("site_id", F.coalesce("_r", F.lit(0)).alias("_relisted"))
    j = status.join(relisted, "site_id")
    return j.groupBy("code").agg(
        F.count("*").alias("sites"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("ok"),
        F.count(F.when(F.col("status") == "no_coordinates", 1)).alias("no_coordinates"),
        F.count(F.when(F.col("status") == "outside", 1)).alias("outside"),
        F.sum("_relisted").cast("bigint").alias("relisted"),
    )


# --------------------------------------------------------------------------- demand blocks


def demand_points(demand_blocks: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per block_id with non-null coordinates: id, x = latitude, y = longitude."""
    return (
        demand_blocks.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("block_id", "latitude", "longitude", *extra)
        .dropDuplicates(["block_id"])
        .select(
            F.col("block_id").alias("id"),
            F.col("latitude").alias("x"),
            F.col("longitude").alias("y"),
            *extra,
        )
    )


def prepare_demand_points(demand_blocks: DataFrame) -> DataFrame:
    """One row per distinct non-null (latitude, longitude): id (lowest block_id), lat, lon."""
    return (
        demand_blocks.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.min("block_id").alias("id"))
        .select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    )


def distinct_demand_locations(demand_blocks: DataFrame) -> DataFrame:
    """Distinct locations with the lowest block_id and the count of distinct blocks there.

    Repeated rows are exact copies, so they share a location; grouping first by
    (location, block_id) removes them without a separate shuffle on block_id,
    and the second grouping is combined map-side.
    """
    per_block = (
        demand_blocks.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("latitude", "longitude", "block_id")
        .distinct()
    )
    return (
        per_block.groupBy("latitude", "longitude")
        .agg(F.min("block_id").alias("id"), F.count("*").alias("blocks"))
        .select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "blocks")
    )


# --------------------------------------------------------------------------- stacking


def stack_labelled(sets: dict[str, DataFrame]) -> DataFrame:
    """Union-all of point sets (id, lat, lon) tagged by their label in ``source``."""
    out = None
    for label, df in sets.items():
        part = df.select(F.lit(label).alias("source"), "id", "lat", "lon")
        out = part if out is None else out.unionByName(part)
    return out


def shared_bounds(*point_sets: DataFrame) -> DataFrame:
    """One bounding box over several (lat, lon) sets: rows (dim, lo, hi), no margin."""
    stacked = None
    for df in point_sets:
        part = df.select(F.col("lat").alias("a"), F.col("lon").alias("b"))
        stacked = part if stacked is None else stacked.unionByName(part)
    agg = stacked.agg(
        F.min("a").alias("lo0"), F.max("a").alias("hi0"), F.min("b").alias("lo1"), F.max("b").alias("hi1")
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("dim"), F.col("lo0").alias("lo"), F.col("hi0").alias("hi")),
                F.struct(F.lit(1).alias("dim"), F.col("lo1").alias("lo"), F.col("hi1").alias("hi")),
            )
        ).alias("s")
    ).select("s.dim", "s.lo", "s.hi")
