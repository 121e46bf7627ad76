"""Edge lists: resolving coordinate edges to point ids, audits and degrees.

Edge rows name their endpoints by coordinates. Resolution is two equi-joins
on ``(dataset, x, y)`` against the table of distinct point locations (lowest
point_id per location), so every dataset is cleaned in the same job and no
lookup table is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import dist, is_finite
from tessera.operators.points import valid_points
from tessera.session import cut_lineage


@dataclass
class CleanEdges:
    """Result of edge validation.

    edges:      dataset, src, dst, w, edge_id (one row per dataset and vertex pair)
    quarantine: dataset, edge_id, reason (null_weight, bad_weight, unresolved_endpoint)
    dropped:    dataset, edge_id, reason (self_loop, parallel) for usable rows left out
    """

    edges: DataFrame
    quarantine: DataFrame
    dropped: DataFrame


def location_index(points: DataFrame) -> DataFrame:
    """Lowest point id per (dataset, x, y): the id an edge endpoint resolves to."""
    return points.groupBy("dataset", "x", "y").agg(F.min("id").alias("pid"))


def resolve_edges(graph_edges: DataFrame, point_sets: DataFrame, dataset: str | None = None) -> CleanEdges:
    """Clean coordinate edge lists into oriented, loop-free edges, one per vertex pair.

    Endpoints resolve by exact coordinates to the lowest point_id at that
    place within the same dataset. Rows with a null, negative or non-finite
    weight, or an endpoint that matches no point, are quarantined with a
    reason. Self-loops are dropped; edges are oriented src < dst and only the
    least weight per pair is kept, with the lowest edge_id holding it.
    """
    edges = graph_edges
    if dataset is not None:
        edges = edges.where(F.col("dataset") == F.lit(dataset))
    edges = edges.dropDuplicates(["edge_id"])
    loc = location_index(valid_points(point_sets, dataset))
    l1 = loc.select(
        F.col("dataset").alias("_d1"), F.col("x").alias("_x1"), F.col("y").alias("_y1"), F.col("pid").alias("a")
    )
    l2 = loc.select(
        F.col("dataset").alias("_d2"), F.col("x").alias("_x2"), F.col("y").alias("_y2"), F.col("pid").alias("b")
    )
    j = edges.join(
        l1,
        (edges["dataset"] == l1["_d1"]) & (edges["p1x"] == l1["_x1"]) & (edges["p1y"] == l1["_y1"]),
        "left",
    ).join(
        l2,
        (edges["dataset"] == l2["_d2"]) & (edges["p2x"] == l2["_x2"]) & (edges["p2y"] == l2["_y2"]),
        "left",
    )
    reason = (
        F.when(F.col("w").isNull(), F.lit("null_weight"))
        .when(~is_finite("w") | (F.col("w") < 0), F.lit("bad_weight"))
        .when(F.col("a").isNull() | F.col("b").isNull(), F.lit("unresolved_endpoint"))
    )
    # All three results come from these rows; kept, the endpoints are looked up once.
    j = cut_lineage(j.select("dataset", "edge_id", "w", "a", "b", reason.alias("reason")))
    quarantine = j.where(F.col("reason").isNotNull()).select("dataset", "edge_id", "reason")
    usable = j.where(F.col("reason").isNull())
    loops = usable.where(F.col("a") == F.col("b")).select(
        "dataset", "edge_id", F.lit("self_loop").alias("reason")
    )
    oriented = usable.where(F.col("a") != F.col("b")).select(
        "dataset",
        F.least("a", "b").alias("src"),
        F.greatest("a", "b").alias("dst"),
        "w",
        "edge_id",
    )
    best = oriented.groupBy("dataset", "src", "dst").agg(F.min(F.struct("w", "edge_id")).alias("m"))
    clean = best.select("dataset", "src", "dst", F.col("m.w").alias("w"), F.col("m.edge_id").alias("edge_id"))
    parallel = (
        oriented.join(clean.select("dataset", F.col("edge_id").alias("_keep"), "src", "dst"), ["dataset", "src", "dst"])
        .where(F.col("edge_id") != F.col("_keep"))
        .select("dataset", "edge_id", F.lit("parallel").alias("reason"))
    )
    return CleanEdges(clean, quarantine, loops.unionByName(parallel))


def dangling_edge_endpoints(graph_edges: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Edge rows with an endpoint that matches no point of their dataset."""
    edges = graph_edges.dropDuplicates(["edge_id"])
    locs = (
        point_sets.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select("dataset", "x", "y")
        .distinct()
    )
    l1 = locs.select(F.col("dataset").alias("_d1"), F.col("x").alias("_x1"), F.col("y").alias("_y1"), F.lit(True).alias("_f1"))
    l2 = locs.select(F.col("dataset").alias("_d2"), F.col("x").alias("_x2"), F.col("y").alias("_y2"), F.lit(True).alias("_f2"))
    j = edges.join(
        l1, (edges["dataset"] == l1["_d1"]) & (edges["p1x"] == l1["_x1"]) & (edges["p1y"] == l1["_y1"]), "left"
    ).join(l2, (edges["dataset"] == l2["_d2"]) & (edges["p2x"] == l2["_x2"]) & (edges["p2y"] == l2["_y2"]), "left")
    out = j.select(
        "edge_id",
        "dataset",
        F.coalesce("_f1", F.lit(False)).alias("p1_found"),
        F.coalesce("_f2", F.lit(False)).alias("p2_found"),
    )
    return out.where(~(F.col("p1_found") & F.col("p2_found")))


def edge_weight_audit(graph_edges: DataFrame) -> DataFrame:
    """Stored weight against Euclidean length: null_weight, self_loop, ok or mismatch."""
    edges = graph_edges.dropDuplicates(["edge_id"])
    length = dist("p1x", "p1y", "p2x", "p2y")
    e = edges.select("edge_id", "dataset", "w", length.alias("length"), "p1x", "p1y", "p2x", "p2y")
    status = (
        F.when(F.col("w").isNull(), F.lit("null_weight"))
        .when((F.col("p1x") == F.col("p2x")) & (F.col("p1y") == F.col("p2y")), F.lit("self_loop"))
        .when(
            F.abs(F.col("w") - F.col("length")) <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.col("length")),
            F.lit("ok"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return e.select("edge_id", "dataset", "w", "length", status.alias("status"))


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Unpivot each edge into its two endpoint rows: src, dst, side (0 or 1), vertex, w."""
    return edges.select(
        "src", "dst", "w", F.posexplode(F.array("src", "dst")).alias("side", "vertex")
    ).select("src", "dst", "side", "vertex", "w")


def vertex_degrees(clean_edges: DataFrame, points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per valid point of every dataset in ``datasets``: degree, min_w and max_w.

    ``clean_edges`` has dataset, src, dst, w; ``points`` has dataset, id.
    Points without edges get degree 0 and null weights.
    """
    ends = clean_edges.select("dataset", F.explode(F.array("src", "dst")).alias("point_id"), "w")
    deg = ends.groupBy("dataset", "point_id").agg(
        F.count("*").alias("degree"), F.min("w").alias("min_w"), F.max("w").alias("max_w")
    )
    verts = points.select("dataset", F.col("id").alias("point_id")).join(datasets, "dataset", "left_semi")
    return verts.join(deg, ["dataset", "point_id"], "left").select(
        "dataset", "point_id", F.coalesce("degree", F.lit(0)).alias("degree"), "min_w", "max_w"
    )


def edge_stats_per_dataset(graph_edges: DataFrame, clean_edges: DataFrame, points: DataFrame) -> DataFrame:
    """Raw and cleaned edge counts, cleaned total weight and vertex count per dataset."""
    raw = graph_edges.groupBy("dataset").agg(F.count_distinct("edge_id").alias("raw_edges"))
    clean = clean_edges.groupBy("dataset").agg(F.count("*").alias("clean_edges"), F.sum("w").alias("total_weight"))
    verts = points.groupBy("dataset").agg(F.count("*").alias("vertices"))
    return (
        raw.join(clean, "dataset", "left")
        .join(verts, "dataset", "left")
        .select(
            "dataset",
            "raw_edges",
            F.coalesce("clean_edges", F.lit(0)).alias("clean_edges"),
            F.coalesce("total_weight", F.lit(0.0)).alias("total_weight"),
            F.coalesce("vertices", F.lit(0)).alias("vertices"),
        )
    )
