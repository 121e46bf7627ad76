"""Jobs over the named point sets' edge lists: cleaning, forests, components, clusters.

Point ids are unique across all point sets, so the graphs of all datasets form
one disjoint union: jobs that cover every dataset run the forest and
component rounds once over all of them, carrying the dataset name along.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.geometry import is_finite
from tessera.operators import edges as E
from tessera.operators import graph as G
from tessera.operators import points as P
from tessera.operators.dendrogram import merge_tree
from tessera.plans.common import JobContext, largest_graph_dataset
from tessera.session import cut_lineage, job_key, work_path
from tessera.sources import csv as C
from tessera.sources.folders import publish_folders, summarise_folders

VISUAL_K = {  # clusters drawn per shape for the low, medium and high radius levels
    "blobs": {"low": 3, "medium": 6, "high": 10},
    "circles": {"low": 2, "medium": 6, "high": 10},
    "moons": {"low": 2, "medium": 6, "high": 10},
}


def _clean(ctx: JobContext, dataset: str | None) -> E.CleanEdges:
    return E.resolve_edges(ctx.t.graph_edges, ctx.t.point_sets, dataset)


def _vertices(ctx: JobContext, dataset: str | None) -> DataFrame:
    return P.valid_points(ctx.t.point_sets, dataset)


def validate_edge_list(spark: SparkSession, base_dir: str, dataset: str | None = None) -> DataFrame:
    """Canonical edges of one dataset; unusable rows are quarantined with a reason."""
    ctx = JobContext(spark, base_dir, "validate_edge_list", (dataset,))
    dataset = dataset or largest_graph_dataset(ctx.t)
    clean = _clean(ctx, dataset)
    ctx.write(clean.quarantine, "quarantine")
    dropped = ctx.write(clean.dropped, "dropped")
    ctx.report(dropped=dict(dropped.groupBy("reason").count().collect()))
    return clean.edges.select("src", "dst", "w", "edge_id")


def canonical_edges_all_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dataset's cleaned edges in one job; quarantined rows are written aside."""
    ctx = JobContext(spark, base_dir, "canonical_edges_all_datasets")
    clean = _clean(ctx, None)
    ctx.write(clean.quarantine, "quarantine")
    return clean.edges


def dangling_edge_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge rows whose endpoint coordinates match no point of their dataset."""
    ctx = JobContext(spark, base_dir, "dangling_edge_endpoints")
    return E.dangling_edge_endpoints(ctx.t.graph_edges, ctx.t.point_sets)


def edge_weight_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored weight against Euclidean length for every edge row."""
    return E.edge_weight_audit(JobContext(spark, base_dir, "edge_weight_audit").t.graph_edges)


def vertex_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct neighbours and weight range per point of every dataset with edges."""
    ctx = JobContext(spark, base_dir, "vertex_degrees")
    return E.vertex_degrees(_clean(ctx, None).edges, _vertices(ctx, None), ctx.t.graph_edges.select("dataset"))


def edge_stats_per_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and cleaned edge counts, cleaned weight and vertices per dataset."""
    ctx = JobContext(spark, base_dir, "edge_stats_per_dataset")
    return E.edge_stats_per_dataset(ctx.t.graph_edges, _clean(ctx, None).edges, _vertices(ctx, None))


def complete_distance_graph(spark: SparkSession, base_dir: str, dataset: str | None = None) -> DataFrame:
    """Every pair of valid points of one set with its Euclidean distance."""
    ctx = JobContext(spark, base_dir, "complete_distance_graph", (dataset,))
    dataset = dataset or largest_graph_dataset(ctx.t)
    pts, _ = P.load_point_set(ctx.t.point_sets, dataset)
    return G.complete_graph(pts)


# --------------------------------------------------------------------------- forests


def minimum_spanning_forest(
    spark: SparkSession, base_dir: str, dataset: str | None = None, budget: int = G.DEFAULT_BUDGET
) -> DataFrame:
    """Exact minimum spanning forest of one dataset's cleaned edges."""
    ctx = JobContext(spark, base_dir, "minimum_spanning_forest", (dataset, budget))
    dataset = dataset or largest_graph_dataset(ctx.t)
    edges = _clean(ctx, dataset).edges.select("src", "dst", "w")
    return G.minimum_spanning_forest(edges, budget=budget, state=ctx.state("forest", dataset))


def spanning_forest_job(
    spark: SparkSession, base_dir: str, dataset: str | None = None, budget: int = G.DEFAULT_BUDGET
) -> DataFrame:
    """Validate one dataset's edges, compute its forest, write it and report its size."""
    ctx = JobContext(spark, base_dir, "spanning_forest_job", (dataset, budget))
    dataset = dataset or largest_graph_dataset(ctx.t)
    clean = _clean(ctx, dataset)
    ctx.write(clean.quarantine, "quarantine")
    forest = G.minimum_spanning_forest(
        clean.edges.select("src", "dst", "w"), budget=budget, state=ctx.state("forest", dataset)
    )
    out = ctx.write(forest, "forest")
    ctx.report(dataset=dataset, forest_edges=out.count())
    return out


def spanning_forest_all_datasets(spark: SparkSession, base_dir: str, budget: int = G.DEFAULT_BUDGET) -> DataFrame:
    """Every dataset's forest in one job, written partitioned by dataset, and summarised."""
    ctx = JobContext(spark, base_dir, "spanning_forest_all_datasets", (budget,))
    clean = cut_lineage(_clean(ctx, None).edges.select("dataset", "src", "dst", "w"))
    forest = G.minimum_spanning_forest(clean, by="dataset", budget=budget, state=ctx.state("forest"))
    tagged = forest.join(clean.select("dataset", "src", "dst"), ["src", "dst"])
    stored = ctx.write(tagged, "forests", partition_by=("dataset",))
    touched = (
        clean.select("dataset", F.explode(F.array("src", "dst")).alias("v"))
        .groupBy("dataset")
        .agg(F.count_distinct("v").alias("touched"))
    )
    per = stored.groupBy("dataset").agg(
        F.count("*").alias("forest_edges"), F.sum("w").alias("total_weight"), F.max("w").alias("max_w")
    )
    names = ctx.t.graph_edges.select("dataset").distinct()
    return (
        names.join(per, "dataset", "left")
        .join(touched, "dataset", "left")
        .select(
            "dataset",
            F.coalesce("forest_edges", F.lit(0)).cast("bigint").alias("forest_edges"),
            F.coalesce("total_weight", F.lit(0.0)).alias("total_weight"),
            "max_w",
            (F.coalesce("touched", F.lit(0)) - F.coalesce("forest_edges", F.lit(0))).cast("bigint").alias("trees"),
        )
    )


def single_linkage_dendrogram(spark: SparkSession, base_dir: str, budget: int = G.DEFAULT_BUDGET) -> DataFrame:
    """Every dataset's single-linkage merge tree, written by dataset; the clusters at any k can be read from it."""
    ctx = JobContext(spark, base_dir, "single_linkage_dendrogram", (budget,))
    clean = cut_lineage(_clean(ctx, None).edges.select("dataset", "src", "dst", "w"))
    forest = G.minimum_spanning_forest(clean, by="dataset", budget=budget, state=ctx.state("forest"))
    tree = merge_tree(forest.join(clean.select("dataset", "src", "dst"), ["src", "dst"]), budget)
    return ctx.write(tree, "merges", partition_by=("dataset",)).select(tree.columns)


def forest_budget_invariance(
    spark: SparkSession, base_dir: str, budgets: tuple[int, ...] = (200, 5000, 1_000_000)
) -> DataFrame:
    """Every dataset's spanning forest under several numbers of edges per task, which must all agree.

    ``same_edges`` compares a forest with the one found under the largest budget.
    """
    ctx = JobContext(spark, base_dir, "forest_budget_invariance", tuple(budgets))
    clean = cut_lineage(_clean(ctx, None).edges.select("dataset", "src", "dst", "w"))
    found = [
        G.minimum_spanning_forest(clean, by="dataset", budget=b).withColumn("budget", F.lit(b).cast("long"))
        for b in sorted(set(budgets))
    ]
    forests = cut_lineage(reduce(DataFrame.unionByName, found).join(clean.select("dataset", "src", "dst"), ["src", "dst"]))
    largest = forests.where(F.col("budget") == max(budgets))
    sizes = largest.groupBy("dataset").agg(F.count("*").alias("_size"))
    weight = F.sum(F.col("w").cast("decimal(30,18)")).cast("double")  # the same in any order
    per = (
        forests.join(largest.select("src", "dst", "w", F.lit(1).alias("_same")), ["src", "dst", "w"], "left")
        .groupBy("dataset", "budget")
        .agg(F.count("*").alias("forest_edges"), weight.alias("total_weight"), F.count("_same").alias("_shared"))
        .join(sizes, "dataset", "left")
    )
    same = (F.col("_shared") == F.col("forest_edges")) & F.col("forest_edges").eqNullSafe(F.col("_size"))
    each = F.explode(F.array(*(F.lit(b).cast("long") for b in sorted(set(budgets))))).alias("budget")
    return (
        ctx.t.graph_edges.select("dataset").distinct().select("dataset", each)
        .join(per, ["dataset", "budget"], "left")
        .join(sizes.withColumnRenamed("_size", "_wanted"), "dataset", "left")
        .select(
            "dataset",
            "budget",
            F.coalesce("forest_edges", F.lit(0)).alias("forest_edges"),
            F.coalesce("total_weight", F.lit(0.0)).alias("total_weight"),
            F.coalesce(same, F.col("_wanted").isNull()).alias("same_edges"),
        )
    )


PUBLISHED = ("v.csv", "e.csv", "mst.csv", "centers.csv")


def publish_dataset_folders(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish every point set as a folder of ``root`` with its vertices, edges, spanning forest and latest centers.

    Earlier folders of the same datasets are replaced as a whole and kept under ``<root>/_replaced``.
    ``root`` is a lasting folder of the shared work area if unset. Returns what was read back: lines and
    sum of absolute values of each of a dataset's four files. Unusable points and edges are written aside.
    """
    ctx = JobContext(spark, base_dir, "publish_dataset_folders")
    root = root or work_path(spark, "published", job_key(base_dir))
    clean = _clean(ctx, None)
    ctx.write(clean.quarantine, "edge_quarantine")
    unusable = ~(is_finite("x") & is_finite("y"))
    ctx.write(ctx.t.point_sets.where(unusable).dropDuplicates(["point_id"]), "point_quarantine")
    points = cut_lineage(_vertices(ctx, None).select("dataset", "id", "x", "y", "radius"))
    edges = cut_lineage(clean.edges.select("dataset", "src", "dst", "w"))
    forest = G.minimum_spanning_forest(edges, by="dataset", state=ctx.state("forest"))
    with_radii = points.where("radius is not null").select("dataset").distinct()
    latest = ctx.t.center_sets.groupBy("dataset").agg(F.max_by("center_set", "center_id").alias("center_set"))

    def drawn(found: DataFrame) -> DataFrame:
        placed = C.forest_with_coordinates(found, points).join(edges.select("dataset", "src", "dst"), ["src", "dst"])
        return placed.select("dataset", "p1x", "p1y", "p2x", "p2y", "w")

    names = [r["dataset"] for r in ctx.t.point_sets.select("dataset").distinct().collect()]
    outputs = {
        "v.csv": [
            points.join(with_radii, "dataset", "left_semi").select("dataset", "x", "y", "radius"),
            points.join(with_radii, "dataset", "left_anti").select("dataset", "x", "y"),
        ],
        "e.csv": [drawn(edges.select("src", "dst", "w"))],
        "mst.csv": [drawn(forest)],
        "centers.csv": [ctx.t.center_sets.join(latest, ["dataset", "center_set"], "left_semi").select("dataset", "x", "y")],
    }
    publish_folders(spark, root, names, outputs)
    return summarise_folders(spark, root, names, PUBLISHED)


def export_forest_with_coordinates(
    spark: SparkSession, base_dir: str, dataset: str | None = None, budget: int = G.DEFAULT_BUDGET
) -> DataFrame:
    """Write a dataset's forest as headerless five-field lines in ascending weight order."""
    ctx = JobContext(spark, base_dir, "export_forest_with_coordinates", (dataset, budget))
    dataset = dataset or largest_graph_dataset(ctx.t)
    clean = _clean(ctx, dataset)
    forest = G.minimum_spanning_forest(
        clean.edges.select("src", "dst", "w"), budget=budget, state=ctx.state("forest", dataset)
    )
    pts = _vertices(ctx, dataset)
    with_xy = C.forest_with_coordinates(forest, pts)
    path = ctx.out("forest_csv")
    C.write_edges_csv(with_xy, path, mode="overwrite", ordered=True)
    return C.read_edges_csv(spark, path)


# --------------------------------------------------------------------------- components


def connected_components(spark: SparkSession, base_dir: str, dataset: str | None = None) -> DataFrame:
    """Component label (lowest point_id) of every valid point of one dataset."""
    ctx = JobContext(spark, base_dir, "connected_components", (dataset,))
    dataset = dataset or largest_graph_dataset(ctx.t)
    return G.connected_components(_vertices(ctx, dataset), _clean(ctx, dataset).edges)


def component_size_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: vertices, components, singletons and the largest component."""
    ctx = JobContext(spark, base_dir, "component_size_summary")
    verts = _vertices(ctx, None)
    comp = G.connected_components(verts, _clean(ctx, None).edges, by="dataset")
    sizes = (
        comp.join(verts.select("dataset", "id"), "id")
        .groupBy("dataset", "component")
        .agg(F.count("*").alias("size"))
    )
    with_edges = ctx.t.graph_edges.select("dataset").distinct()
    # A dataset without any valid point has no component, but still a row.
    return with_edges.join(sizes, "dataset", "left").groupBy("dataset").agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("vertices"),
        F.count("size").alias("components"),
        F.count(F.when(F.col("size") == 1, 1)).alias("singletons"),
        F.max("size").alias("largest"),
        F.min(F.struct((-F.col("size")).alias("ns"), F.col("component").alias("c")))["c"].alias("largest_id"),
    )


# --------------------------------------------------------------------------- single linkage


def _forest(ctx: JobContext, dataset: str, budget: int = G.DEFAULT_BUDGET) -> DataFrame:
    return G.minimum_spanning_forest(
        _clean(ctx, dataset).edges.select("src", "dst", "w"), budget=budget, state=ctx.state("forest", dataset)
    )


def cut_heaviest_edges(spark: SparkSession, base_dir: str, dataset: str | None = None, k: int = 10) -> DataFrame:
    """A dataset's forest without its k-1 heaviest edges."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ctx = JobContext(spark, base_dir, "cut_heaviest_edges", (dataset,))
    dataset = dataset or largest_graph_dataset(ctx.t)
    return G.cut_heaviest_edges(_forest(ctx, dataset), k)


def single_linkage(
    spark: SparkSession, base_dir: str, dataset: str | None = None, k: int = 10, given_edges: bool = True
) -> DataFrame:
    """Single-linkage cluster of every valid point of one dataset at k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ctx = JobContext(spark, base_dir, "single_linkage", (dataset, given_edges))
    dataset = dataset or largest_graph_dataset(ctx.t)
    verts = _vertices(ctx, dataset)
    if given_edges:
        forest = _forest(ctx, dataset)
    else:
        forest = G.euclidean_mst(verts.select("id", "x", "y"), state=ctx.state("emst", dataset))
    return G.single_linkage(verts, forest, k)


def single_linkage_k_sweep(
    spark: SparkSession, base_dir: str, dataset: str | None = None, ks: tuple[int, ...] = (1, 2, 3, 5, 10, 20, 50)
) -> DataFrame:
    """Cluster count, largest cluster, singletons and cut weight for each k, from one forest."""
    if any(k < 1 for k in ks):
        raise ValueError("every k must be at least 1")
    ctx = JobContext(spark, base_dir, "single_linkage_k_sweep", (dataset,))
    dataset = dataset or largest_graph_dataset(ctx.t)
    verts = _vertices(ctx, dataset)
    forest = ctx.write(_forest(ctx, dataset), "forest")
    rows = []
    for k in sorted(set(ks)):
        cl = G.single_linkage(verts, forest, k)
        sizes = cl.groupBy("cluster_id").agg(F.count("*").alias("size"))
        stats = sizes.agg(
            F.count("*").alias("clusters"),
            F.max("size").alias("largest"),
            F.count(F.when(F.col("size") == 1, 1)).alias("singletons"),
        )
        cut = G.removed_heaviest_edges(forest, k).agg(F.min("w").alias("cut_w"))
        rows.append(stats.crossJoin(cut).select(F.lit(k).alias("k"), "clusters", "largest", "singletons", "cut_w"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def single_linkage_report(spark: SparkSession, base_dir: str, dataset: str | None = None, k: int = 10) -> DataFrame:
    """Cut a dataset's forest into k clusters; write assignments and centroids."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ctx = JobContext(spark, base_dir, "single_linkage_report", (dataset, k))
    dataset = dataset or largest_graph_dataset(ctx.t)
    verts = _vertices(ctx, dataset)
    assign = ctx.write(G.single_linkage(verts, _forest(ctx, dataset), k), "assignments")
    cent = (
        assign.join(verts.select("id", "x", "y"), "id")
        .groupBy("cluster_id")
        .agg(F.count("*").alias("size"), F.avg("x").alias("x"), F.avg("y").alias("y"))
    )
    return ctx.write(cent, "centroids")


def cluster_member_sizes(spark: SparkSession, base_dir: str, dataset: str | None = None, k: int = 3) -> DataFrame:
    """Cluster, coordinates, radius and marker size of each point of one dataset."""
    ctx = JobContext(spark, base_dir, "cluster_member_sizes", (dataset, k))
    dataset = dataset or largest_graph_dataset(ctx.t, leveled=True)
    verts = _vertices(ctx, dataset)
    cl = G.single_linkage(verts, _forest(ctx, dataset), k)
    return cl.join(verts, "id").select(
        "cluster_id", "id", "x", "y", "radius", P.marker_size("radius").alias("size")
    )


def _single_linkage_per_dataset(ctx: JobContext, k_by_dataset: DataFrame) -> DataFrame:
    """Single linkage of several datasets at once, each at its own k.

    Returns dataset, id, cluster_id over all valid points of those datasets.
    The k-1 heaviest edges are ranked within each dataset's forest by a window
    partitioned by dataset.
    """
    k_by_dataset = cut_lineage(k_by_dataset)
    clean = _clean(ctx, None).edges.join(k_by_dataset.select("dataset"), "dataset", "left_semi")
    clean = cut_lineage(clean.select("dataset", "src", "dst", "w"))
    forest = G.minimum_spanning_forest(clean, by="dataset", state=ctx.state("forest_all"))
    # The forest is read twice, to rank its edges and to cut them: grow it once.
    tagged = cut_lineage(
        forest.join(clean.select("dataset", "src", "dst"), ["src", "dst"]).join(F.broadcast(k_by_dataset), "dataset")
    )
    # The k-1 heaviest edges per dataset, ranked first within each input
    # partition and then among those few survivors, so no window holds a
    # whole dataset's forest.
    order = (F.desc("w"), F.desc("src"), F.desc("dst"))
    local = tagged.withColumn("_p", F.spark_partition_id()).withColumn(
        "_r", F.row_number().over(Window.partitionBy("dataset", "_p").orderBy(*order))
    ).where(F.col("_r") < F.col("k"))
    cut = local.withColumn("_r2", F.row_number().over(Window.partitionBy("dataset").orderBy(*order))).where(
        F.col("_r2") < F.col("k")
    )
    kept = tagged.join(cut.select("src", "dst"), ["src", "dst"], "left_anti")
    verts = P.valid_points(ctx.t.point_sets).join(k_by_dataset.select("dataset"), "dataset", "left_semi")
    comp = G.connected_components(verts, kept, by="dataset")
    return verts.join(comp, "id").select("dataset", "id", F.col("component").alias("cluster_id"))


def visualization_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-linkage clusters of every small leveled set at its shape's k, with marker sizes."""
    ctx = JobContext(spark, base_dir, "visualization_clusters")
    ks = [(shape, level, k) for shape, levels in VISUAL_K.items() for level, k in levels.items()]
    k_table = spark.createDataFrame(ks, "shape string, level string, k int")
    names = (
        ctx.t.point_sets.select("dataset")
        .distinct()
        .where(F.col("dataset").rlike(r"^[^-]+-[0-9]+-[^-]+$"))
        .select(
            "dataset",
            F.substring_index("dataset", "-", 1).alias("shape"),
            F.substring_index("dataset", "-", -1).alias("level"),
        )
    )
    k_by_dataset = names.join(F.broadcast(k_table), ["shape", "level"]).select("dataset", "k")
    cl = _single_linkage_per_dataset(ctx, k_by_dataset)
    verts = P.valid_points(ctx.t.point_sets)
    return cl.join(verts.select("id", "x", "y", "radius"), "id").select(
        "dataset",
        F.col("id").alias("point_id"),
        "cluster_id",
        "x",
        "y",
        "radius",
        P.marker_size("radius").alias("size"),
    )


def shape_recovery_purity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well single linkage at k = number of true groups recovers each set's labels."""
    ctx = JobContext(spark, base_dir, "shape_recovery_purity")
    verts = P.valid_points(ctx.t.point_sets)
    with_edges = ctx.t.graph_edges.select("dataset").distinct()
    k_by_dataset = (
        with_edges.join(verts, "dataset", "left")
        .groupBy("dataset")
        .agg(F.count_distinct("label").cast("int").alias("k"))
    )
    cl = _single_linkage_per_dataset(ctx, k_by_dataset)
    labelled = cl.join(verts.select("id", "label"), "id")
    per_label = labelled.groupBy("dataset", "cluster_id", "label").agg(F.count("*").alias("n"))
    per_cluster = per_label.groupBy("dataset", "cluster_id").agg(F.max("n").alias("majority"), F.sum("n").alias("size"))
    return (
        per_cluster.groupBy("dataset")
        .agg(F.count("*").alias("clusters"), F.sum("majority").alias("maj"), F.sum("size").alias("points"))
        .join(k_by_dataset, "dataset", "right")
        .select(
            "dataset",
            "k",
            F.coalesce("clusters", F.lit(0)).cast("bigint").alias("clusters"),
            (F.col("maj") / F.col("points")).alias("purity"),
            F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        )
    )
