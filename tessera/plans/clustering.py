"""Jobs around saved center sets and k-means runs.

A center set's points are its dataset's: the demand blocks (one per block_id,
latitude as x and longitude as y) for ``housing``, the named point set
otherwise.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import dataset_size
from tessera.operators import kmeans as K
from tessera.operators import nearest as N
from tessera.operators.agreement import compare_clusterings, linkage_at_every_k
from tessera.operators.dendrogram import numbered
from tessera.operators.edges import resolve_edges
from tessera.operators.graph import minimum_spanning_forest
from tessera.operators.points import demand_points, valid_points
from tessera.plans.common import (
    JobContext,
    center_set_frame,
    largest_center_set,
    largest_graph_dataset,
    points_for_dataset,
)
from tessera.session import cut_lineage, data_version, hadoop_path_exists, job_key, run_id, work_path
from tessera.sources import csv as C
from tessera.sources.tables import table_path


def _set(ctx: JobContext, center_set: str | None, housing: bool = True):
    name = center_set or largest_center_set(ctx.t, housing=housing)
    centers, dataset = center_set_frame(ctx.t, name)
    return name, centers, dataset, points_for_dataset(ctx.t, dataset)


def nearest_center_assignment(spark: SparkSession, base_dir: str, center_set: str | None = None) -> DataFrame:
    """Nearest center (lowest cluster_no on ties) and squared distance for every point."""
    ctx = JobContext(spark, base_dir, "nearest_center_assignment")
    _, centers, _, pts = _set(ctx, center_set)
    return N.assign_nearest(pts, centers).select("id", "cluster_no", "d2")


def clustering_cost(
    spark: SparkSession, base_dir: str, center_set: str | None = None, weighting: str = "min"
) -> DataFrame:
    """k-means cost of a center set on its dataset, nearest-center or summed over centers."""
    ctx = JobContext(spark, base_dir, "clustering_cost")
    _, centers, _, pts = _set(ctx, center_set)
    return N.clustering_cost(pts, centers, weighting=weighting)


def clustering_cost_per_center_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost, empty centers and point count of every saved center set, in one pass."""
    ctx = JobContext(spark, base_dir, "clustering_cost_per_center_set")
    cs = ctx.t.center_sets
    sets = cs.groupBy("center_set", "dataset").agg(F.count("*").alias("k"))
    demand = demand_points(ctx.t.demand_blocks).select(F.lit("housing").alias("dataset"), "id", "x", "y")
    pts = valid_points(ctx.t.point_sets).select("dataset", "id", "x", "y").unionByName(demand)
    # Points at one place have the same nearest center: each place is scored once and counts them.
    places = K.spread_points(cut_lineage(pts.groupBy("dataset", "x", "y").agg(F.count("*").alias("w"))))
    a = N.assign_nearest_grouped(places, cs, "center_set", by="dataset")
    agg = a.groupBy("center_set").agg(
        F.sum(F.col("d2") * F.col("w")).alias("cost"), F.sum("w").alias("points"), F.count_distinct("cluster_no").alias("used")
    )
    return sets.join(agg, "center_set", "left").select(
        "center_set",
        "dataset",
        "k",
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        (F.col("k") - F.coalesce("used", F.lit(0))).cast("bigint").alias("empty"),
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
    )


def center_weights(spark: SparkSession, base_dir: str, center_set: str | None = None) -> DataFrame:
    """Points nearest to each center of a set, unused centers included with 0."""
    ctx = JobContext(spark, base_dir, "center_weights")
    _, centers, _, pts = _set(ctx, center_set)
    return N.center_weights(pts, centers.select("cluster_no", "x", "y"))


def centroids(spark: SparkSession, base_dir: str, center_set: str | None = None) -> DataFrame:
    """Mean location and size of each non-empty cluster of a set's assignment."""
    ctx = JobContext(spark, base_dir, "centroids")
    _, centers, _, pts = _set(ctx, center_set)
    return N.centroids(N.assign_nearest(pts, centers)).select("cluster_no", "x", "y", "size")


def lloyd_step(spark: SparkSession, base_dir: str, center_set: str | None = None) -> DataFrame:
    """One Lloyd round from a saved center set."""
    ctx = JobContext(spark, base_dir, "lloyd_step")
    _, centers, _, pts = _set(ctx, center_set)
    return K.lloyd_step(pts, centers.select("cluster_no", "x", "y"))


def lloyd_fixed_rounds(spark: SparkSession, base_dir: str, center_set: str | None = None, rounds: int = 5) -> DataFrame:
    """Exactly ``rounds`` Lloyd rounds; the cost of the final centers on every row."""
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    ctx = JobContext(spark, base_dir, "lloyd_fixed_rounds", (center_set, rounds))
    name, centers, _, pts = _set(ctx, center_set)
    state = ctx.state("lloyd", name)
    res = K.lloyd(pts, centers.select("cluster_no", "x", "y"), max_iter=rounds, fixed_rounds=True, state=state)
    state.finish()
    final = res.centers
    a = N.assign_nearest(pts, final.select("cluster_no", "x", "y"))
    # One row per center, kept so that the points are assigned once.
    sizes = cut_lineage(a.groupBy("cluster_no").agg(F.count("*").alias("size"), F.sum("d2").alias("part")))
    cost = sizes.agg(F.sum("part").alias("cost"))
    return (
        final.select("cluster_no", "x", "y")
        .join(sizes, "cluster_no", "left")
        .crossJoin(cost)  # one-row frame
        .select("cluster_no", "x", "y", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "cost")
    )


def lloyd(
    spark: SparkSession, base_dir: str, center_set: str | None = None, tol: float = 1e-9, max_iter: int = 300
) -> DataFrame:
    """Lloyd rounds from a saved set until no center moves more than tol, or max_iter."""
    ctx = JobContext(spark, base_dir, "lloyd", (center_set, tol, max_iter))
    name, centers, _, pts = _set(ctx, center_set)
    state = ctx.state("lloyd", name)
    res = K.lloyd(pts, centers.select("cluster_no", "x", "y"), max_iter=max_iter, tol=tol, state=state)
    state.finish()
    ctx.report(center_set=name, rounds=res.rounds, converged=res.converged)
    return res.centers.select(
        "cluster_no", "x", "y", "size", F.lit(res.rounds).alias("rounds"), F.lit(res.converged).alias("converged")
    )


def sample_points(
    spark: SparkSession, base_dir: str, dataset: str | None = None, n: int = 10, seed: int = 42
) -> DataFrame:
    """A repeatable uniform sample of n valid points of one set."""
    ctx = JobContext(spark, base_dir, "sample_points")
    dataset = dataset or largest_graph_dataset(ctx.t)
    return K.sample_points(points_for_dataset(ctx.t, dataset), n, seed).select("id", "x", "y")


def sample_by_distance(
    spark: SparkSession,
    base_dir: str,
    center_set: str | None = None,
    expected: float = 20.0,
    seed: int = 42,
    round_no: int = 0,
) -> DataFrame:
    """The k-means|| draw: keep points with probability min(1, l * d2 / cost)."""
    ctx = JobContext(spark, base_dir, "sample_by_distance")
    _, centers, _, pts = _set(ctx, center_set)
    a = N.assign_nearest(pts, centers).select("id", "x", "y", "d2").cache()
    cost = a.agg(F.sum("d2")).first()[0] or 0.0
    return K.sample_by_distance(a, expected, cost, seed, round_no).select("id", "x", "y", "d2")


def kmeans_parallel_candidates(
    spark: SparkSession,
    base_dir: str,
    dataset: str | None = None,
    k: int = 8,
    oversampling: float = 0.5,
    seed: int = 42,
    weighting: str = "min",
) -> DataFrame:
    """Weighted k-means|| candidates drawn from one dataset."""
    ctx = JobContext(spark, base_dir, "kmeans_parallel_candidates", (dataset, k, oversampling, seed, weighting))
    dataset = dataset or largest_graph_dataset(ctx.t, leveled=False)
    pts = points_for_dataset(ctx.t, dataset)
    state = ctx.state("seed", dataset)
    candidates = K.kmeans_parallel_candidates(
        pts, k, oversampling=oversampling, seed=seed, weighting=weighting, state=state
    )
    state.finish()
    return candidates


def weighted_kmeans_plusplus(
    spark: SparkSession, base_dir: str, center_set: str | None = None, k: int = 8, seed: int = 42
) -> DataFrame:
    """Reduce a saved center set, weighted by its point counts, to k centers."""
    ctx = JobContext(spark, base_dir, "weighted_kmeans_plusplus")
    _, centers, _, pts = _set(ctx, center_set)
    w = N.center_weights(pts, centers.select("cluster_no", "x", "y"))
    cand = w.select(F.col("cluster_no").cast("bigint").alias("cluster_id"), "x", "y", "weight")
    chosen = K.weighted_kmeans_plusplus(cand, k, seed)
    return spark.createDataFrame(
        [(c["cluster_no"], c["candidate"], c["x"], c["y"]) for c in chosen],
        "cluster_no int, candidate int, x double, y double",
    )


def _run_kmeans(ctx: JobContext, dataset: str, pts: DataFrame, k: int, oversampling: float, seed: int,
                max_iter: int, tol: float):
    return K.kmeans(
        pts, k, oversampling=oversampling, seed=seed, max_iter=max_iter, tol=tol,
        state=lambda loop: ctx.state(loop, dataset),
    )


def kmeans_job(
    spark: SparkSession,
    base_dir: str,
    dataset: str | None = None,
    k: int = 8,
    oversampling: float = 0.5,
    seed: int = 42,
    tol: float = 1e-9,
    max_iter: int = 300,
    centers_path: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """k-means|| seeding and Lloyd refinement; write the centers and append a run-log row.

    Centers go to ``centers_path``, a fresh folder if unset. The row is added to
    the CSV log at ``log_path``; unless set, all runs over the same tables share one log.
    """
    ctx = JobContext(spark, base_dir, "kmeans_job", (dataset, k, oversampling, seed, tol, max_iter))
    dataset = dataset or largest_graph_dataset(ctx.t, leveled=False)
    pts = points_for_dataset(ctx.t, dataset)
    res, elapsed = _run_kmeans(ctx, dataset, pts, k, oversampling, seed, max_iter, tol)
    centers = ctx.write(res.centers.select("cluster_no", "x", "y"), "centers", path=centers_path)
    log_row = spark.createDataFrame([(dataset, int(elapsed), k)], "dataset string, runtime bigint, k int").select(
        "dataset", dataset_size("dataset").alias("n"), "runtime", "k", F.current_timestamp().alias("finished_at")
    )
    C.append_run_log_csv(log_row, log_path or ctx.run_log())
    ctx.report(dataset=dataset, k=k, rounds=res.rounds, converged=res.converged, runtime_ns=elapsed)
    return centers


def kmeans_demand_centers(
    spark: SparkSession, base_dir: str, k: int = 100, oversampling: float = 0.5, seed: int = 42,
    tol: float = 1e-9, max_iter: int = 300,
) -> DataFrame:
    """k centers for all demand blocks (one point per block_id, duplicates in place counted)."""
    ctx = JobContext(spark, base_dir, "kmeans_demand_centers", (k, oversampling, seed, tol, max_iter))
    pts = demand_points(ctx.t.demand_blocks)
    res, _ = _run_kmeans(ctx, "housing", pts, k, oversampling, seed, max_iter, tol)
    return ctx.write(res.centers.select("cluster_no", "x", "y", "size"), "centers")


def _bulk_datasets(ctx: JobContext) -> list[str]:
    names = ctx.t.point_sets.select("dataset").distinct().where(~F.col("dataset").like("%-%-%"))
    return sorted(r["dataset"] for r in names.collect())


_SWEEP_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("rounds", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
        T.StructField("runtime", T.LongType()),
        T.StructField("cost", T.DoubleType()),
    ]
)


def kmeans_k_sweep(
    spark: SparkSession, base_dir: str, ks: tuple[int, ...] = (50, 100, 250), seed: int = 42,
    oversampling: float = 0.5, max_iter: int = 300, tol: float = 1e-9, log_path: str | None = None,
) -> DataFrame:
    """The benchmark sweep: k-means on every bulk point set at each k, timed and logged.

    All runs advance together (one pass over all runs' points per round). A
    run whose k exceeds the set's distinct locations is recorded as
    ``too_few_points``. ``runtime`` is the run's own share of the passes it took
    part in; every finished run appends one row to the CSV log at ``log_path``,
    unless set the log that all runs over the same tables share.
    """
    from tessera.operators.kmeans_grouped import kmeans_many

    ctx = JobContext(spark, base_dir, "kmeans_k_sweep", (ks, seed, oversampling, max_iter, tol))
    datasets = _bulk_datasets(ctx)
    runs = [(d, f"{d}/k{k}", int(k)) for d in datasets for k in ks]
    run_df = spark.createDataFrame(runs, "dataset string, run string, k int")
    pts = valid_points(ctx.t.point_sets).join(F.broadcast(run_df), "dataset").select("run", "id", "x", "y")
    res = kmeans_many(pts, {r: k for _, r, k in runs}, oversampling=oversampling, seed=seed, max_iter=max_iter, tol=tol)
    rows = [
        (d, k, res[r]["status"], int(res[r]["rounds"]), bool(res[r]["converged"]), res[r]["elapsed_ns"], res[r]["cost"])
        for d, r, k in runs
    ]
    out = spark.createDataFrame(
        rows, "dataset string, k int, status string, rounds int, converged boolean, runtime bigint, cost double"
    ).select("dataset", dataset_size("dataset").alias("n"), "k", "status", "rounds", "converged", "runtime", "cost")
    out = ctx.write(out, "sweep")
    log_rows = out.where(F.col("status") == "ok").select(
        "dataset", "n", "runtime", "k", F.current_timestamp().alias("finished_at")
    )
    C.append_run_log_csv(log_rows, log_path or ctx.run_log())
    return out


def complete_benchmark_sweep(
    spark: SparkSession, base_dir: str, log_path: str | None = None, centers_path: str | None = None,
    ks: tuple[int, ...] = (50, 100, 250), repeats: int = 10, oversampling: float = 2.0, seed: int = 42,
) -> DataFrame:
    """Run the benchmark runs that the log still lacks, append each to it, and report the whole sweep from it.

    Planned are ``repeats`` runs of every bulk point set at each k that its distinct locations allow. A log
    that doesn't exist yet starts as the table ``run_log``. It is a lasting CSV log at ``log_path``, unless set
    one that belongs to these tables as they are. Each run is timed by itself and logged once its centers are
    saved, so a sweep that was stopped goes on with the runs that are missing, and a complete one adds nothing.
    """
    ctx = JobContext(spark, base_dir, "complete_benchmark_sweep", (ks, repeats, oversampling, seed))
    versions = [data_version(spark, table_path(base_dir, t)) for t in ("run_log", "point_sets")]
    log_path = (log_path or work_path(spark, "sweep_log", job_key(base_dir, *versions))).rstrip("/")
    centers_path = centers_path or ctx.out("centers")
    if not hadoop_path_exists(spark, f"{log_path}/_SUCCESS"):
        C.append_run_log_csv(ctx.t.run_log, log_path)
    planned_ks = F.explode(F.array(*(F.lit(k) for k in sorted(ks)))).alias("k")
    points = cut_lineage(valid_points(ctx.t.point_sets).where(F.col("dataset").isin(_bulk_datasets(ctx))).select("dataset", "id", "x", "y"))
    places = points.select("dataset", "x", "y").distinct().groupBy("dataset").agg(F.count("*").alias("places"))
    logged = C.read_run_log_csv(spark, log_path).distinct().groupBy("dataset", "k").agg(F.count("*").alias("runs_before"))
    planned = (
        places.select("dataset", "places", planned_ks)
        .where(F.col("k") <= F.col("places"))
        .join(logged, ["dataset", "k"], "left")
        .select("dataset", "k", F.coalesce("runs_before", F.lit(0)).alias("runs_before"))
        .orderBy("dataset", "k")
        .collect()  # one row per dataset and k
    )
    report = []
    for dataset, k, before in planned:
        own = points.where(F.col("dataset") == F.lit(dataset)).select("id", "x", "y")
        for run in range(before, repeats):
            result, elapsed = K.kmeans(own, k, oversampling=oversampling, seed=seed + run)
            ctx.write(result.centers, "centers", path=f"{centers_path}/{dataset}/k{k}/run{run + 1}-{run_id()}")
            row = spark.createDataFrame([(dataset, int(elapsed), k)], "dataset string, runtime bigint, k int")
            finished = F.lit(datetime.now(timezone.utc)).alias("finished_at")
            C.append_run_log_csv(row.select("dataset", dataset_size("dataset").alias("n"), "runtime", "k", finished), log_path)
        report.append((dataset, k, before, max(0, repeats - before)))
    minutes = C.read_run_log_csv(spark, log_path).groupBy("dataset", "k").agg((F.avg("runtime") / F.lit(6e10)).alias("minutes"))
    return (
        spark.createDataFrame(report, "dataset string, k int, runs_before bigint, runs_added bigint")
        .join(minutes, ["dataset", "k"], "left")
        .select("dataset", dataset_size("dataset").alias("n"), "k", "runs_before", "runs_added", "minutes")
    )


def cluster_method_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every saved center set of a point set against single linkage at equal k: purities and adjusted Rand index."""
    ctx = JobContext(spark, base_dir, "cluster_method_comparison")
    edges = cut_lineage(resolve_edges(ctx.t.graph_edges, ctx.t.point_sets, None).edges.select("dataset", "src", "dst", "w"))
    forest = minimum_spanning_forest(edges, by="dataset", state=ctx.state("forest"))
    tree = cut_lineage(numbered(forest.join(edges.select("dataset", "src", "dst"), ["src", "dst"])))
    sets = ctx.t.center_sets.join(ctx.t.graph_edges.select("dataset").distinct(), "dataset", "left_semi")
    sizes = cut_lineage(sets.groupBy("center_set", "dataset").agg(F.count("*").alias("k")))
    points = cut_lineage(valid_points(ctx.t.point_sets).select("dataset", "id", "x", "y", "label"))
    near = N.assign_nearest_grouped(points.join(sizes, "dataset"), sets.select("center_set", "cluster_no", "x", "y"), "center_set")
    linked = linkage_at_every_k(points, tree, sizes.select("dataset", "k").distinct())
    both = near.join(linked, ["dataset", "k", "id"]).select("center_set", "label", F.col("cluster_no").alias("a"), F.col("cluster_id").alias("b"))
    found = compare_clusterings(cut_lineage(both), "center_set")
    return sizes.join(found, "center_set", "left").select(
        "center_set",
        "dataset",
        "k",
        *(F.coalesce(c, F.lit(0)).alias(n) for c, n in (("points", "points"), ("a_clusters", "kmeans_clusters"), ("b_clusters", "linkage_clusters"))),
        F.col("a_purity").alias("kmeans_purity"),
        F.col("b_purity").alias("linkage_purity"),
        "agreement",
    )


def kmeans_shape_recovery(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """k-means at k = number of true groups on every point set, scored by label purity.

    All sets are clustered together (one pass per round over all of them);
    purity is the share of points whose cluster's majority label is their own.
    """
    from tessera.operators.kmeans_grouped import kmeans_many

    ctx = JobContext(spark, base_dir, "kmeans_shape_recovery", (seed,))
    vp = valid_points(ctx.t.point_sets).withColumn("run", F.col("dataset"))
    ks = {r["run"]: int(r["k"]) for r in vp.groupBy("run").agg(F.count_distinct("label").alias("k")).collect()}
    res = kmeans_many(vp.select("run", "id", "x", "y"), ks, seed=seed)
    centers = spark.createDataFrame(
        [(n, c[0], c[1], c[2]) for n, r in res.items() for c in r["centers"]],
        "run string, cluster_no bigint, x double, y double",
    )
    a = N.assign_nearest_grouped(vp.select("run", "id", "x", "y", "label"), centers, "run")
    per = a.groupBy("run", "cluster_no", "label").agg(F.count("*").alias("n"))
    maj = per.groupBy("run", "cluster_no").agg(F.max("n").alias("m"), F.sum("n").alias("s"))
    agg = maj.groupBy("run").agg(F.sum("m").alias("m"), F.sum("s").alias("s"), F.count("*").alias("clusters"))
    k_df = spark.createDataFrame(list(ks.items()), "run string, k int")
    return agg.join(k_df, "run").select(
        F.col("run").alias("dataset"),
        "k",
        "clusters",
        (F.col("m") / F.col("s")).alias("purity"),
        F.col("s").cast("bigint").alias("points"),
    )


def union_centers(spark: SparkSession, base_dir: str, set_a: str | None = None, set_b: str | None = None) -> DataFrame:
    """Two center sets merged with each exact location once (lowest center_id kept)."""
    ctx = JobContext(spark, base_dir, "union_centers")
    if set_a is None or set_b is None:
        from tessera.plans.common import two_largest_center_sets

        set_a, set_b = two_largest_center_sets(ctx.t)
    cs = ctx.t.center_sets.select("center_set", "center_id", "x", "y")
    a = cs.where(F.col("center_set") == F.lit(set_a))
    b = cs.where(F.col("center_set") == F.lit(set_b))
    return K.union_centers(a, b)
