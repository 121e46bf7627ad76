"""Jobs that relate demand, store sites and center sets.

Store sites are the prepared sites of one region (``CA`` by default) with
point (lat, lon); demand locations are the distinct (latitude, longitude)
pairs of the demand blocks. Spanning trees over them are the trees of their
complete distance graphs, computed block pair by block pair without
materialising the graph.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import graph as G
from tessera.operators import nearest as N
from tessera.operators import setdist as SD
from tessera.operators.expansion import farthest_first
from tessera.operators.neighbours import neighbour_graph
from tessera.operators.points import demand_points, distinct_demand_locations, prepare_demand_points
from tessera.plans.common import JobContext, ca_sites, center_set_frame, largest_center_set
from tessera.session import cut_lineage


def _center_points(ctx: JobContext, center_set: str | None) -> DataFrame:
    name = center_set or largest_center_set(ctx.t, housing=True)
    centers, _ = center_set_frame(ctx.t, name)
    return centers.select(F.col("center_id").alias("id"), "x", "y")


def _demand_locations(ctx: JobContext) -> DataFrame:
    return prepare_demand_points(ctx.t.demand_blocks).select("id", F.col("lat").alias("x"), F.col("lon").alias("y"))


# --------------------------------------------------------------------------- nearest site


def _nearest_site_by_location(ctx: JobContext, region: str) -> DataFrame:
    """Nearest site per distinct block location (the answer depends only on the location).

    Locations are deduplicated with a map-side aggregate first, so a location
    that holds a large share of the blocks is scored once.
    """
    sites = ca_sites(ctx.t, region)
    locs = (
        ctx.t.demand_blocks.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.min("block_id").alias("id"))
    )
    a = N.assign_nearest(locs, sites, px="latitude", py="longitude", cid="id", out_id="site_id", out_d2="d2")
    near = cut_lineage(a.select("latitude", "longitude", "site_id", F.sqrt("d2").alias("distance")))
    # Broadcast, the locations leave a place that holds many blocks in all the tasks that read it.
    return F.broadcast(near) if near.count() <= N.BROADCAST_LIMIT else near


def demand_nearest_site(spark: SparkSession, base_dir: str, region: str = "CA") -> DataFrame:
    """Nearest site (lowest site_id on ties) and distance for every demand block."""
    ctx = JobContext(spark, base_dir, "demand_nearest_site", (region,))
    near = _nearest_site_by_location(ctx, region)
    blocks = demand_points(ctx.t.demand_blocks).select("id", F.col("x").alias("latitude"), F.col("y").alias("longitude"))
    return blocks.join(near, ["latitude", "longitude"]).select(
        F.col("id").alias("block_id"), "site_id", "distance"
    )


def site_catchment_counts(spark: SparkSession, base_dir: str, region: str = "CA") -> DataFrame:
    """Blocks, population and farthest block per site; sites without blocks included."""
    ctx = JobContext(spark, base_dir, "site_catchment_counts", (region,))
    near = _nearest_site_by_location(ctx, region)
    blocks = demand_points(ctx.t.demand_blocks, extra=("population",)).select(
        F.col("x").alias("latitude"), F.col("y").alias("longitude"), "population"
    )
    per_loc = blocks.groupBy("latitude", "longitude").agg(
        F.count("*").alias("blocks"), F.sum("population").alias("population")
    )
    per_site = (
        per_loc.join(near, ["latitude", "longitude"])
        .groupBy("site_id")
        .agg(F.sum("blocks").alias("blocks"), F.sum("population").alias("population"), F.max("distance").alias("max_distance"))
    )
    sites = ca_sites(ctx.t, region).select(F.col("id").alias("site_id"))
    return sites.join(per_site, "site_id", "left").select(
        "site_id",
        F.coalesce("blocks", F.lit(0)).cast("bigint").alias("blocks"),
        F.coalesce("population", F.lit(0.0)).alias("population"),
        "max_distance",
    )


def expand_site_plan(spark: SparkSession, base_dir: str, m: int = 50, region: str = "CA") -> DataFrame:
    """Where the next ``m`` stores should open so that no demand location stays far from one."""
    ctx = JobContext(spark, base_dir, "expand_site_plan", (m, region))
    locations = distinct_demand_locations(ctx.t.demand_blocks).withColumnsRenamed({"lat": "x", "lon": "y"})
    plan, farthest = farthest_first(locations, ca_sites(ctx.t, region), m)
    ctx.report(largest_distance_left=farthest)
    return plan.select("step", "id", F.col("x").alias("lat"), F.col("y").alias("lon"), "distance", "blocks")


# --------------------------------------------------------------------------- set distances


def directed_hausdorff(
    spark: SparkSession, base_dir: str, center_set: str | None = None, direction: str = "to_sites"
) -> DataFrame:
    """Largest nearest-neighbour distance from a center set to the sites, or back."""
    ctx = JobContext(spark, base_dir, "directed_hausdorff")
    c = _center_points(ctx, center_set)
    s = ca_sites(ctx.t)
    if direction == "to_sites":
        return SD.directed_hausdorff(c, s)
    if direction == "from_sites":
        return SD.directed_hausdorff(s, c)
    raise ValueError("direction must be 'to_sites' or 'from_sites'")


def symmetric_hausdorff(spark: SparkSession, base_dir: str, center_set: str | None = None) -> DataFrame:
    """Both directed Hausdorff distances between a center set and the sites, and their max."""
    ctx = JobContext(spark, base_dir, "symmetric_hausdorff")
    return SD.symmetric_hausdorff(_center_points(ctx, center_set), ca_sites(ctx.t))


def pairwise_distance_sum(
    spark: SparkSession, base_dir: str, set_a: str | None = None, set_b: str = "sites"
) -> DataFrame:
    """Sum of distances over all ordered pairs of two sets ('sites' names the CA sites)."""
    ctx = JobContext(spark, base_dir, "pairwise_distance_sum")

    def pick(name):
        return ca_sites(ctx.t) if name == "sites" else _center_points(ctx, name)

    return SD.pairwise_distance_sum(pick(set_a), pick(set_b))


PART_CENTERS = 2000  # centers that one task scores against all sites
_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("center_set", T.StringType()),
        T.StructField("k", T.LongType()),
        T.StructField("to_sites", T.DoubleType()),
        T.StructField("from_sites", T.DoubleType()),
        T.StructField("distance_sum", T.DoubleType()),
    ]
)


def _score_part(sites_bc):
    """Scores of one part of a set: every n-th center against all sites, every n-th site against all centers."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sid, sx, sy = sites_bc.value
        part = slice(int(pdf["part"].iloc[0]), None, int(pdf["parts"].iloc[0]))
        cid = pdf["center_id"].to_numpy(np.int64)
        order = np.argsort(cid, kind="stable")
        cx = pdf["x"].to_numpy(np.float64)[order]
        cy = pdf["y"].to_numpy(np.float64)[order]
        cid = cid[order]
        _, d_from = N.nearest_numpy(sx[part], sy[part], cid, cx, cy)
        cx, cy = cx[part], cy[part]
        _, d_to = N.nearest_numpy(cx, cy, sid, sx, sy)
        total = 0.0
        step = max(1, 4_000_000 // max(1, len(sx)))
        for s in range(0, len(cx), step):
            dx = cx[s : s + step, None] - sx[None, :]
            dy = cy[s : s + step, None] - sy[None, :]
            total += float(np.sqrt(dx * dx + dy * dy).sum())
        return pd.DataFrame(
            {
                "center_set": [pdf["center_set"].iloc[0]],
                "k": [len(cx)],
                "to_sites": [float(np.sqrt(d_to.max()))],
                "from_sites": [float(np.sqrt(d_from.max(initial=0.0)))],
                "distance_sum": [total],
            }
        )

    return run


def score_center_sets_against_sites(spark: SparkSession, base_dir: str, region: str = "CA") -> DataFrame:
    """Hausdorff distances and distance sum of every housing center set against the sites.

    The sites are checked against the broadcast limit and shipped once; center
    sets are scored in NumPy, large ones in several parts. A baseline row
    'sites' scores the sites against themselves.
    """
    ctx = JobContext(spark, base_dir, "score_center_sets_against_sites", (region,))
    sites = ca_sites(ctx.t, region)
    n_sites = sites.count()
    if n_sites > N.BROADCAST_LIMIT:
        return _score_sets_distributed(ctx, sites)
    rows = sorted(sites.collect(), key=lambda r: r["id"])
    arrays = (
        np.array([r["id"] for r in rows], dtype=np.int64),
        np.array([r["x"] for r in rows], dtype=np.float64),
        np.array([r["y"] for r in rows], dtype=np.float64),
    )
    bc = spark.sparkContext.broadcast(arrays)
    housing = ctx.t.center_sets.where(F.col("dataset") == "housing").select("center_set", "center_id", "x", "y")
    baseline = sites.select(F.lit("sites").alias("center_set"), F.col("id").alias("center_id"), "x", "y")
    sets = housing.unionByName(baseline)
    parts = sets.groupBy("center_set").agg(F.ceil(F.count("*") / PART_CENTERS).cast("int").alias("parts"))
    dealt = sets.join(parts, "center_set").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (
        dealt.groupBy("center_set", "part")
        .applyInPandas(_score_part(bc), _SCORE_SCHEMA)
        .groupBy("center_set")
        .agg(
            F.sum("k").alias("k"),
            F.max("to_sites").alias("to_sites"),
            F.max("from_sites").alias("from_sites"),
            F.sum("distance_sum").alias("distance_sum"),
        )
    )


def _score_sets_distributed(ctx: JobContext, sites: DataFrame) -> DataFrame:
    """Scoring when the sites are too many to ship to every task.

    Each center set (and the baseline) is scored with the distributed
    operators: grid nearest-neighbour joins for the Hausdorff distances and
    block-pair joins for the distance sum. One pass per set; the set names
    are one row each.
    """
    housing = ctx.t.center_sets.where(F.col("dataset") == "housing")
    names = sorted(r["center_set"] for r in housing.select("center_set").distinct().collect())
    parts = []
    for name in names:
        c = housing.where(F.col("center_set") == F.lit(name)).select(F.col("center_id").alias("id"), "x", "y")
        parts.append(_score_row(c, sites).select(F.lit(name).alias("center_set"), "k", "to_sites", "from_sites", "distance_sum"))
    parts.append(_score_row(sites, sites).select(F.lit("sites").alias("center_set"), "k", "to_sites", "from_sites", "distance_sum"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("center_set", F.col("k").cast("bigint").alias("k"), "to_sites", "from_sites", "distance_sum")


_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("k", T.LongType()),
        T.StructField("set_a", T.StringType()),
        T.StructField("set_b", T.StringType()),
        T.StructField("hausdorff", T.DoubleType()),
    ]
)


def _pair_hausdorff(pdf: pd.DataFrame) -> pd.DataFrame:
    a_name, b_name = pdf["set_a"].iloc[0], pdf["set_b"].iloc[0]
    a = pdf[pdf["center_set"] == a_name]
    b = pdf[pdf["center_set"] == b_name]
    ai = a["center_id"].to_numpy(np.int64)
    bi = b["center_id"].to_numpy(np.int64)
    _, d_ab = N.nearest_numpy(a["x"].to_numpy(float), a["y"].to_numpy(float), bi, b["x"].to_numpy(float), b["y"].to_numpy(float))
    _, d_ba = N.nearest_numpy(b["x"].to_numpy(float), b["y"].to_numpy(float), ai, a["x"].to_numpy(float), a["y"].to_numpy(float))
    h = float(np.sqrt(max(d_ab.max(), d_ba.max())))
    return pd.DataFrame(
        {"dataset": [pdf["dataset"].iloc[0]], "k": [int(pdf["k"].iloc[0])], "set_a": [a_name], "set_b": [b_name], "hausdorff": [h]}
    )


def center_set_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symmetric Hausdorff distance between every two runs with the same dataset and k.

    Pairs of sets are formed by a join on (dataset, k); each pair's centers
    meet in one group of 2k rows and are compared in NumPy.
    """
    ctx = JobContext(spark, base_dir, "center_set_stability")
    cs = ctx.t.center_sets
    sets = cs.groupBy("center_set", "dataset").agg(F.count("*").alias("k"))
    a = sets.select(F.col("center_set").alias("set_a"), "dataset", "k")
    b = sets.select(F.col("center_set").alias("set_b"), "dataset", "k")
    pairs = a.join(b, ["dataset", "k"]).where(F.col("set_a") < F.col("set_b"))
    members = cs.select("center_set", "center_id", "x", "y")
    side_a = pairs.join(members, pairs["set_a"] == members["center_set"])
    side_b = pairs.join(members, pairs["set_b"] == members["center_set"])
    both = side_a.unionByName(side_b)
    return both.groupBy("set_a", "set_b").applyInPandas(_pair_hausdorff, _PAIR_SCHEMA)


# --------------------------------------------------------------------------- complete graphs and trees


def build_site_distance_graph(spark: SparkSession, base_dir: str, region: str = "CA") -> DataFrame:
    """Complete distance graph over the prepared sites, written with endpoint coordinates."""
    ctx = JobContext(spark, base_dir, "build_site_distance_graph", (region,))
    g = G.complete_graph(ca_sites(ctx.t, region), keep_coords=True)
    out = g.select(
        "src",
        "dst",
        F.col("src_x").alias("src_lat"),
        F.col("src_y").alias("src_lon"),
        F.col("dst_x").alias("dst_lat"),
        F.col("dst_y").alias("dst_lon"),
        "w",
    )
    return ctx.write(out, "edges")


def demand_distance_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete distance graph over distinct demand locations, written as an edge list."""
    ctx = JobContext(spark, base_dir, "demand_distance_graph")
    return ctx.write(G.complete_graph(_demand_locations(ctx)), "edges")


def demand_neighbour_graph(spark: SparkSession, base_dir: str, m: int = 10) -> DataFrame:
    """Each demand location joined to its ``m`` nearest ones, written with endpoint coordinates.

    A sparse stand-in for the complete graph, whose edges grow with the square of the locations.
    """
    ctx = JobContext(spark, base_dir, "demand_neighbour_graph", (m,))
    locations = _demand_locations(ctx)
    stored = ctx.write(_with_coordinates(neighbour_graph(locations, m), locations), "edges")
    ctx.report(edges=stored.count())
    return stored.select("src", "dst", "w", "mutual")


def _with_coordinates(forest: DataFrame, pts: DataFrame) -> DataFrame:
    p1 = pts.select(F.col("id").alias("src"), F.col("x").alias("src_lat"), F.col("y").alias("src_lon"))
    p2 = pts.select(F.col("id").alias("dst"), F.col("x").alias("dst_lat"), F.col("y").alias("dst_lon"))
    return forest.join(p1, "src").join(p2, "dst")


def site_spanning_forest(spark: SparkSession, base_dir: str, region: str = "CA", budget: int = G.DEFAULT_BUDGET) -> DataFrame:
    """Minimum spanning tree of the sites' complete graph; written with coordinates."""
    ctx = JobContext(spark, base_dir, "site_spanning_forest", (region, budget))
    sites = ca_sites(ctx.t, region)
    tree = G.euclidean_mst(sites, budget=budget, state=ctx.state("tree"))
    stored = ctx.write(_with_coordinates(tree, sites), "forest")
    ctx.report(forest_edges=stored.count())
    return stored.select("src", "dst", "w")


def site_single_linkage(spark: SparkSession, base_dir: str, k: int = 10, region: str = "CA") -> DataFrame:
    """CA sites in k single-linkage clusters with each cluster's centroid."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ctx = JobContext(spark, base_dir, "site_single_linkage", (k, region))
    sites = ca_sites(ctx.t, region)
    tree = G.euclidean_mst(sites, state=ctx.state("tree"))
    cl = G.single_linkage(sites, tree, k)
    return (
        cl.join(sites, "id")
        .groupBy("cluster_id")
        .agg(F.count("*").alias("size"), F.avg("x").alias("lat"), F.avg("y").alias("lon"))
    )


def demand_spanning_forest(spark: SparkSession, base_dir: str, budget: int = G.DEFAULT_BUDGET) -> DataFrame:
    """Minimum spanning tree over distinct demand locations, never materialising all pairs."""
    ctx = JobContext(spark, base_dir, "demand_spanning_forest", (budget,))
    tree = G.euclidean_mst(_demand_locations(ctx), budget=budget, state=ctx.state("tree"))
    stored = ctx.write(tree, "forest")
    ctx.report(forest_edges=stored.count())
    return stored


def _single_linkage_centers(ctx: JobContext, k: int) -> tuple[DataFrame, int]:
    locs = _demand_locations(ctx)
    tree = ctx.write(G.euclidean_mst(locs, state=ctx.state("tree")), "tree")
    cl = G.single_linkage(locs, tree, k)
    centers = (
        cl.join(locs, "id")
        .groupBy("cluster_id")
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
        .select(F.col("cluster_id").alias("id"), "x", "y")
    )
    return ctx.write(centers, "centers"), k


def site_plan_single_linkage_scores(
    spark: SparkSession, base_dir: str, k: int | None = None, region: str = "CA"
) -> DataFrame:
    """Single-linkage centroids of demand locations (k = site count) scored against the sites."""
    ctx = JobContext(spark, base_dir, "site_plan_single_linkage_scores", (k, region))
    sites = ca_sites(ctx.t, region)
    k = k or sites.count()
    centers, k = _single_linkage_centers(ctx, k)
    return _score_row(centers, sites).select(
        F.lit(k).cast("bigint").alias("k"), F.col("k").alias("clusters"), "to_sites", "from_sites", "distance_sum"
    )


def _score_row(centers: DataFrame, sites: DataFrame) -> DataFrame:
    to_s = SD.directed_hausdorff(centers, sites).select(F.col("distance").alias("to_sites"))
    from_s = SD.directed_hausdorff(sites, centers).select(F.col("distance").alias("from_sites"))
    total = SD.pairwise_distance_sum(centers, sites).select(F.col("total").alias("distance_sum"))
    k = centers.agg(F.count("*").alias("k"))
    return k.crossJoin(to_s).crossJoin(from_s).crossJoin(total)  # one-row frames


def site_plan_comparison(
    spark: SparkSession, base_dir: str, k: int | None = None, region: str = "CA", seed: int = 42
) -> DataFrame:
    """Single-linkage and k-means site plans on demand against the existing sites.

    One row per method (single_linkage on distinct demand locations, kmeans on
    all blocks) plus a 'sites' baseline: k, to_sites, from_sites and the
    pairwise distance sum.
    """
    from tessera.operators import kmeans as K

    ctx = JobContext(spark, base_dir, "site_plan_comparison", (k, region, seed))
    sites = ca_sites(ctx.t, region)
    k = k or sites.count()
    sl_centers, _ = _single_linkage_centers(ctx, k)
    pts = demand_points(ctx.t.demand_blocks)
    res, _ = K.kmeans(pts, k, seed=seed, state=ctx.state)
    km_centers = ctx.write(res.centers.select(F.col("cluster_no").alias("id"), "x", "y"), "kmeans_centers")
    rows = [
        _score_row(sl_centers, sites).withColumn("method", F.lit("single_linkage")),
        _score_row(km_centers, sites).withColumn("method", F.lit("kmeans")),
        _score_row(sites, sites).withColumn("method", F.lit("sites")),
    ]
    out = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return out.select("method", "k", "to_sites", "from_sites", "distance_sum")
