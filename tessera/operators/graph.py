"""Graph algorithms on edge DataFrames: spanning forests, components, single linkage.

Edges are ``src, dst, w`` with ``src < dst`` and one row per vertex pair.
Every choice follows the total order ``(w, src, dst)``, so the minimum
spanning forest is unique and independent of partitioning and of the per-task
budget.

**Spanning forest.** While the edges exceed ``budget`` (the most one task may
hold), rounds either *filter* (hash the edges into buckets of at most
``budget`` rows and keep each bucket's own forest; an edge outside its
bucket's forest closes a cycle of lighter edges and cannot be in the global
forest) or, once filtering stops shrinking the graph, run a *Borůvka* round
(every component keeps its lightest outgoing edge, and components joined by
those edges are contracted with the components routine below). What is left is
finished with Kruskal's algorithm, after a last filter that spreads it over
tasks. Graphs that share no vertex, told apart by a column, are finished in a
task each. Each round is written to resumable loop state.

**Connected components.** Alternating large-star and small-star rounds
(shuffle joins and min-aggregations) until the edge set fits one task, which
then finishes with vectorised hooking and pointer jumping; before that, tasks
reduce parts of the edges to one link per vertex. The label of a
component is its lowest vertex id.

**Complete Euclidean graphs.** ``complete_graph`` emits every pair through a
block-pair equi-join; ``euclidean_mst`` instead finds about as many candidate
edges as there are points, region by region, and only then runs the
spanning-forest rounds, so the quadratic graph is never materialised.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geometry import dist
from tessera.operators.kernels import closest_pair, component_labels, kruskal_keep, prim_block
from tessera.operators.regions import Regions, region_tree
from tessera.session import cut_lineage
from tessera.state import LoopState

DEFAULT_BUDGET = 2_000_000
#: Edges that are finished in one task at once; more are first reduced in parts of about this size.
PART_EDGES = 100_000
#: Points of one region, sample that places the regions, and most halvings; more data makes regions larger.
REGION_POINTS = 50_000
REGION_SAMPLE = 200_000
MAX_REGION_LEVELS = 14
#: Points that one task may end with if rounds don't halve them.
LAST_REGION_POINTS = 100_000
#: Partitions over which the block pairs of a complete graph are dealt at most.
MAX_PAIR_PARTS = 5_000
#: Points in a block of a complete graph at least, if the blocks may be as large.
MIN_PAIR_BLOCK = 500

_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("w", T.DoubleType()),
        T.StructField("a", T.LongType()),
        T.StructField("b", T.LongType()),
        T.StructField("g", T.LongType()),
    ]
)
_LABEL_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("component", T.LongType())])


# --------------------------------------------------------------------------- components


def _graph_key(by: str | None) -> Column:
    """A number for each graph; graphs that happen to share one are finished together."""
    return (F.xxhash64(by) if by else F.lit(0).cast("bigint")).alias("g")


def _labels(edges: DataFrame, n: int) -> DataFrame:
    """Finish components of a bounded edge list (u, v, g): one task per graph, after tasks for parts of it."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, lab = component_labels(pdf["u"].to_numpy(np.int64), pdf["v"].to_numpy(np.int64))
        return pd.DataFrame({"id": ids, "component": lab})

    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        found = run(pdf)
        found = found[found["id"] != found["component"]]
        return pd.DataFrame({"u": found["component"], "v": found["id"], "g": pdf["g"].iloc[0]})

    if n > PART_EDGES:
        part = F.pmod(F.xxhash64("u", "v"), F.lit(math.ceil(n / PART_EDGES)))
        edges = edges.groupBy("g", part.alias("_part")).applyInPandas(links, "u long, v long, g long")
    return edges.groupBy("g").applyInPandas(run, _LABEL_SCHEMA)


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("mv"))
    out = both.join(m, "u").where(F.col("v") > F.col("u"))
    out = out.select(F.col("v").alias("x"), F.least("u", "mv").alias("y"))
    return out.select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # e has u < v; for each vertex v, its smaller neighbours are the u's.
    m = e.groupBy("v").agg(F.min("u").alias("m"))
    j = e.join(m, "v")
    to_min = j.where(F.col("u") != F.col("m")).select(F.col("m").alias("u"), F.col("u").alias("v"))
    self_edge = m.select(F.col("m").alias("u"), F.col("v"))
    return to_min.unionByName(self_edge).distinct()


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    budget: int = DEFAULT_BUDGET,
    vid: str = "id",
    by: str | None = None,
    state: LoopState | None = None,
) -> DataFrame:
    """Label every vertex with the lowest id of its component: (id, component).

    ``edges`` has ``src, dst`` (direction and weights are ignored). Vertices
    with no edge are their own component. Edge endpoints that are not in
    ``vertices`` are ignored in the output. ``by`` names a column of ``edges``
    that tells apart graphs without a common vertex.
    """
    e = (
        edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"), _graph_key(by))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )
    start = 0
    if state is not None:
        saved = state.latest()
        if saved is not None:
            e, start = saved.frames["edges"], saved.number + 1
    n = e.count()
    r = start
    while n > budget:
        e = _small_star(_large_star(e))
        if state is not None:
            e = state.save(r, {"edges": e}, {}).frames["edges"]
        else:
            e = cut_lineage(e)
        n = e.count()
        r += 1
        if _is_star_forest(e):
            break
    if n <= budget:
        labels = _labels(e if "g" in e.columns else e.withColumn("g", _graph_key(None)), n)
    else:
        labels = (
            e.select(F.col("v").alias("id"), F.col("u").alias("c"))
            .unionByName(e.select(F.col("u").alias("id"), F.col("u").alias("c")))
            .groupBy("id")
            .agg(F.min("c").alias("component"))
        )
    v = vertices.select(F.col(vid).alias("id")).distinct()
    return v.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _is_star_forest(e: DataFrame) -> bool:
    """Converged when every edge points at a vertex that is itself a root, and no vertex has two roots."""
    if not e.groupBy("v").count().where("count > 1").isEmpty():
        return False
    roots = e.select(F.col("u").alias("r")).distinct()
    non_root_centers = roots.join(e.select(F.col("v").alias("r")), "r", "left_semi")
    return non_root_centers.isEmpty()


# --------------------------------------------------------------------------- spanning forest


def _kruskal_group(pdf: pd.DataFrame) -> pd.DataFrame:
    if len(pdf) == 0:
        return pdf[_EDGE_SCHEMA.names]
    keep = kruskal_keep(
        pdf["a"].to_numpy(np.int64),
        pdf["b"].to_numpy(np.int64),
        pdf["w"].to_numpy(np.float64),
        pdf["src"].to_numpy(np.int64),
        pdf["dst"].to_numpy(np.int64),
    )
    return pdf.loc[keep, _EDGE_SCHEMA.names]


def _filter_round(e: DataFrame, buckets: int, r: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("src", "dst", F.lit(r)), F.lit(buckets))
    return e.groupBy(bucket.alias("_bk")).applyInPandas(_kruskal_group, _EDGE_SCHEMA)


def _boruvka_round(e: DataFrame, budget: int) -> tuple[DataFrame, DataFrame]:
    """One Borůvka step on the contracted graph: (forest edges found, contracted edges)."""
    key = F.struct("w", "src", "dst", "a", "b")
    ends = e.select(F.col("a").alias("c"), key.alias("k")).unionByName(e.select(F.col("b").alias("c"), key.alias("k")))
    chosen = ends.groupBy("c").agg(F.min("k").alias("k")).select("k.*").distinct()
    chosen = chosen.persist()
    comp = connected_components(
        chosen.select(F.col("a").alias("id")).unionByName(chosen.select(F.col("b").alias("id"))),
        chosen.select(F.col("a").alias("src"), F.col("b").alias("dst")),
        budget=budget,
    )
    ma = comp.select(F.col("id").alias("a"), F.col("component").alias("na"))
    mb = comp.select(F.col("id").alias("b"), F.col("component").alias("nb"))
    relabelled = (
        e.join(ma, "a", "left")
        .join(mb, "b", "left")
        .select("src", "dst", "w", F.coalesce("na", "a").alias("a"), F.coalesce("nb", "b").alias("b"), "g")
        .where(F.col("a") != F.col("b"))
    )
    # Orient the contracted pair and keep only its least edge.
    oriented = relabelled.select(
        "src", "dst", "w", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "g"
    )
    best = oriented.groupBy("a", "b").agg(F.min(F.struct("w", "src", "dst", "g")).alias("k")).select(
        "k.src", "k.dst", "k.w", "a", "b", "k.g"
    )
    return chosen.select("src", "dst", "w"), best


def minimum_spanning_forest(
    edges: DataFrame,
    *,
    budget: int = DEFAULT_BUDGET,
    by: str | None = None,
    state: LoopState | None = None,
) -> DataFrame:
    """Exact minimum spanning forest under the total order (w, src, dst).

    ``edges`` must be canonical (src < dst, no loops); heavier parallel edges
    may be present and are simply never chosen. Returns ``src, dst, w``.
    The result does not depend on ``budget``, which only bounds how many edges
    one task holds, nor on ``by``, a column of ``edges`` that tells apart graphs
    without a common vertex, so that each is finished in its own task.
    """
    if budget < 1:
        raise ValueError("budget must be at least 1 edge")
    spark = edges.sparkSession
    # Counted first and reduced afterwards: keep the input once.
    e = edges.select(
        "src", "dst", "w", F.col("src").alias("a"), F.col("dst").alias("b"), _graph_key(by)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    found = spark.createDataFrame([], "src bigint, dst bigint, w double")
    r = 0
    mode = "filter"
    if state is not None:
        saved = state.latest()
        if saved is not None:
            e, found = saved.frames["edges"], saved.frames["found"]
            r, mode = saved.number + 1, saved.meta["mode"]
    n = e.count()
    while n > budget:
        if mode == "filter":
            nxt = _filter_round(e, max(2, math.ceil(2 * n / budget)), r)
            new_found = found
        else:
            picked, nxt = _boruvka_round(e, budget)
            new_found = found.unionByName(picked)
        if state is not None:
            saved = state.save(r, {"edges": nxt, "found": new_found}, {"mode": mode})
            nxt, new_found = saved.frames["edges"], saved.frames["found"]
        else:
            nxt, new_found = cut_lineage(nxt), cut_lineage(new_found)
        m = nxt.count()
        if mode == "filter" and m > 0.75 * n:
            mode = "boruvka"
        e, found, n = nxt, new_found, m
        r += 1
    if n > PART_EDGES:
        e = _filter_round(e, math.ceil(n / PART_EDGES), r)
    last = e.groupBy("g").applyInPandas(_kruskal_group, _EDGE_SCHEMA)
    return found.unionByName(last.select("src", "dst", "w"))


def cut_heaviest_edges(forest: DataFrame, k: int) -> DataFrame:
    """Remove the k-1 heaviest forest edges in (w, src, dst) order, descending.

    Raises for k < 1. The removed set is a top-k selection (k is the number of
    clusters requested), so a bounded sort per partition suffices.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if k == 1:
        return forest.select("src", "dst", "w")
    cut = forest.orderBy(F.desc("w"), F.desc("src"), F.desc("dst")).limit(k - 1).select("src", "dst")
    return forest.join(cut, ["src", "dst"], "left_anti").select("src", "dst", "w")


def removed_heaviest_edges(forest: DataFrame, k: int) -> DataFrame:
    """The k-1 edges that ``cut_heaviest_edges`` removes."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return forest.orderBy(F.desc("w"), F.desc("src"), F.desc("dst")).limit(max(0, k - 1)).select("src", "dst", "w")


def single_linkage(
    vertices: DataFrame, forest: DataFrame, k: int, *, vid: str = "id", budget: int = DEFAULT_BUDGET
) -> DataFrame:
    """Single-linkage clusters from a spanning forest: (id, cluster_id).

    Cutting the k-1 heaviest forest edges of a forest with c trees gives
    c + k - 1 clusters (all singletons once k exceeds the edge count).
    ``cluster_id`` is the lowest vertex id in the cluster.
    """
    kept = cut_heaviest_edges(forest, k)
    comp = connected_components(vertices, kept, vid=vid, budget=budget)
    return comp.select("id", F.col("component").alias("cluster_id"))


# --------------------------------------------------------------------------- complete graphs


def _block_count(n: int, block_size: int) -> int:
    return max(1, math.ceil(n / block_size))


def _id_blocks(points: DataFrame, blocks: int) -> DataFrame:
    """Points with ``_blk``: about equally many blocks of consecutive ids, in ascending order from 0."""
    shares = [i / blocks for i in range(1, blocks)]
    starts = sorted(set(points.approxQuantile("id", shares, 0.1 / blocks))) if shares else []
    if not starts:
        return points.withColumn("_blk", F.lit(0))
    ranges = Bucketizer(splits=[-math.inf, *starts, math.inf], inputCol="_id", outputCol="_blk")
    found = ranges.transform(points.withColumn("_id", F.col("id").cast("double")))
    return found.withColumn("_blk", F.col("_blk").cast("int")).drop("_id")


def complete_graph(points: DataFrame, *, block_size: int = 2000, keep_coords: bool = False) -> DataFrame:
    """Every unordered pair of distinct ids once: src < dst, w = Euclidean distance.

    Points lie in blocks of consecutive ids; each block pair (i <= j) is an equi-join key,
    so pairs are produced by sort-merge join tasks of bounded input, never by a
    Cartesian product. The partitions are as many as the block pairs, up to
    ``MAX_PAIR_PARTS``: few bytes go in but many rows come out, and left to its
    own Spark would join them in a few tasks. For the same reason few points lie in smaller blocks, and there
    are no fewer partitions than the session's shuffles have: Spark would deal those anew and merge them.
    Coincident points get weight 0.

    A task gives all edges of one ``src`` in a row, each time with the same ``dst`` in the same order. Stored
    by column, ids and coordinates then take little room beside the weights.
    """
    n = points.count()
    nb = _block_count(n, min(block_size, max(MIN_PAIR_BLOCK, n // 16)))
    p = _id_blocks(points.select("id", "x", "y"), nb)
    others = F.sequence(F.lit(0), F.lit(nb - 1))
    low = p.select(
        F.col("_blk").alias("_i"), F.explode(others).alias("_j"), F.col("id").alias("src"), F.col("x").alias("src_x"), F.col("y").alias("src_y")
    ).where(F.col("_i") <= F.col("_j"))
    high = p.select(
        F.explode(others).alias("_i"), F.col("_blk").alias("_j"), F.col("id").alias("dst"), F.col("x").alias("dst_x"), F.col("y").alias("dst_y")
    ).where(F.col("_i") <= F.col("_j"))
    parts = max(min(nb * (nb + 1) // 2, MAX_PAIR_PARTS), int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    low, high = (
        side.repartition(parts, "_i", "_j").sortWithinPartitions("_i", "_j", end) for side, end in ((low, "src"), (high, "dst"))
    )
    pairs = low.join(high.hint("merge"), ["_i", "_j"]).where(F.col("src") < F.col("dst"))
    coords = ["src_x", "src_y", "dst_x", "dst_y"] if keep_coords else []
    return pairs.select("src", "dst", *coords, dist("src_x", "src_y", "dst_x", "dst_y").alias("w"))


_PRIM_SCHEMA = T.StructType(
    [T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()), T.StructField("w", T.DoubleType())]
)


_BLOCK_TREE_SCHEMA = T.StructType(list(_PRIM_SCHEMA.fields) + [T.StructField("_b", T.IntegerType())])


def _prim_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Tree of one block, edges tagged with the block."""
    s, d, w = prim_block(
        pdf["id"].to_numpy(np.int64), pdf["x"].to_numpy(np.float64), pdf["y"].to_numpy(np.float64)
    )
    return pd.DataFrame({"src": s, "dst": d, "w": w, "_b": np.full(len(s), int(pdf["_blk"].iloc[0]), dtype=np.int32)})


def _cross_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Cross edges of the tree of a block pair's union.

    Mode "closest": the blocks' boxes are farther apart than the heaviest
    edge of either block's own tree, so the union's tree holds exactly one
    cross edge, the least one; found by one vectorised scan. Mode "prim":
    dense Prim on the union, keeping its cross edges.
    """
    i = pdf["_i"].iloc[0]
    a = pdf[pdf["_blk"] == i]
    b = pdf[pdf["_blk"] != i]
    if len(a) == 0 or len(b) == 0:
        return pd.DataFrame({"src": [], "dst": [], "w": []}).astype({"src": "int64", "dst": "int64", "w": "float64"})
    if pdf["_mode"].iloc[0] == "closest":
        s, d, w = closest_pair(
            a["id"].to_numpy(np.int64), a["x"].to_numpy(np.float64), a["y"].to_numpy(np.float64),
            b["id"].to_numpy(np.int64), b["x"].to_numpy(np.float64), b["y"].to_numpy(np.float64),
        )
        return pd.DataFrame({"src": [s], "dst": [d], "w": [w]})
    s, d, w = prim_block(pdf["id"].to_numpy(np.int64), pdf["x"].to_numpy(np.float64), pdf["y"].to_numpy(np.float64))
    in_a = set(a["id"].tolist())
    cross = np.fromiter(((x in in_a) != (y in in_a) for x, y in zip(s.tolist(), d.tolist())), dtype=bool, count=len(s))
    return pd.DataFrame({"src": s[cross], "dst": d[cross], "w": w[cross]})


def spatial_blocks(points: DataFrame, blocks: int) -> DataFrame:
    """Add ``_blk``: compact rectangular cells holding about equal counts.

    The plane is cut into vertical strips at approximate x quantiles, and each
    strip into cells at approximate y quantiles of its own points (one
    grouped ``percentile_approx``). Cut points are a few numbers per strip,
    so they are shipped to the tasks, which look cells up by binary search.
    """
    if blocks <= 1:
        return points.withColumn("_blk", F.lit(0))
    spark = points.sparkSession
    strips = max(1, int(math.ceil(math.sqrt(blocks))))
    per = max(1, int(math.ceil(blocks / strips)))
    xcuts = sorted(set(points.approxQuantile("x", [i / strips for i in range(1, strips)], 0.001)))
    xb = np.array(xcuts, dtype=np.float64)
    strip_col = F.lit(0)
    for c in xcuts:
        strip_col = strip_col + F.when(F.col("x") >= F.lit(c), 1).otherwise(0)
    with_strip = points.withColumn("_s", strip_col.cast("int"))
    fr = [i / per for i in range(1, per)]
    ycuts = {}
    if fr:
        for r in with_strip.groupBy("_s").agg(F.percentile_approx("y", fr, 10_000).alias("q")).collect():
            ycuts[int(r["_s"])] = np.array(sorted(set(r["q"])), dtype=np.float64)
    bc = spark.sparkContext.broadcast((xb, ycuts, per))
    schema = T.StructType(list(points.schema.fields) + [T.StructField("_blk", T.IntegerType())])
    cols = points.columns

    def assign(batches):
        xcut, ycut, width = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            st = np.searchsorted(xcut, pdf["x"].to_numpy(np.float64), side="right")
            yv = pdf["y"].to_numpy(np.float64)
            cell = np.zeros(len(pdf), dtype=np.int64)
            for sidx in np.unique(st):
                sel = st == sidx
                cuts = ycut.get(int(sidx), np.empty(0))
                cell[sel] = np.searchsorted(cuts, yv[sel], side="right")
            out = pdf[cols].copy()
            out["_blk"] = (st * width + cell).astype(np.int32)
            yield out

    return points.mapInPandas(assign, schema)


def _pair_candidates(points: DataFrame, block_size: int) -> DataFrame:
    """Tree candidates of points (id, x, y) from all pairs of blocks: exact for any points, but quadratic.

    Candidates are each block's own tree and, for each pair of blocks, the
    cross edges of the tree of their union. When the gap between the two
    blocks' bounding boxes exceeds the heaviest edge of both blocks' trees,
    that is exactly one edge, the closest pair, found by a vectorised scan.
    """
    spark = points.sparkSession
    n = points.count()
    nb = _block_count(n, block_size)
    p = spatial_blocks(points.select("id", "x", "y"), nb).persist()
    par = spark.sparkContext.defaultParallelism
    if nb > 1:
        nb = int(p.agg(F.max("_blk")).first()[0]) + 1
    # Each block's own tree; block trees are CPU-heavy but small in bytes, so an
    # explicit partition count keeps adaptive execution from packing them
    # into a few tasks.
    inner = (
        p.repartition(max(1, min(nb, 4 * par)), "_blk")
        .groupBy("_blk")
        .applyInPandas(_prim_group, _BLOCK_TREE_SCHEMA)
    )
    if nb == 1:
        tree = cut_lineage(inner.select("src", "dst", "w"))
        p.unpersist()
        return tree
    tagged = inner.persist()
    heaviest = {r["_b"]: r["m"] for r in tagged.groupBy("_b").agg(F.max("w").alias("m")).collect()}
    boxes = {
        r["_blk"]: (r["x0"], r["x1"], r["y0"], r["y1"])
        for r in p.groupBy("_blk")
        .agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
        .collect()
    }
    modes = []
    for i in range(nb):
        for j in range(i + 1, nb):
            if i not in boxes or j not in boxes:
                continue
            ax0, ax1, ay0, ay1 = boxes[i]
            bx0, bx1, by0, by1 = boxes[j]
            gx = max(0.0, bx0 - ax1, ax0 - bx1)
            gy = max(0.0, by0 - ay1, ay0 - by1)
            gap = math.sqrt(gx * gx + gy * gy)
            far = gap > max(heaviest.get(i, 0.0), heaviest.get(j, 0.0))
            modes.append((i, j, "closest" if far else "prim"))
    mode_df = spark.createDataFrame(modes, "_i int, _j int, _mode string")
    keyed = (
        p.select("id", "x", "y", "_blk", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("_m"))
        .where(F.col("_m") != F.col("_blk"))
        .select("id", "x", "y", "_blk", F.least("_blk", "_m").alias("_i"), F.greatest("_blk", "_m").alias("_j"))
    )
    # The pair table has nb * (nb - 1) / 2 rows, a number fixed by the block
    # count, so it is broadcast.
    keyed = keyed.join(F.broadcast(mode_df), ["_i", "_j"])
    parts = max(1, min(len(modes), 4 * par))
    cross = keyed.repartition(parts, "_i", "_j").groupBy("_i", "_j").applyInPandas(_cross_group, _PRIM_SCHEMA)
    # Materialise the candidates once in the checkpoint folder: they are
    # counted and then reduced, and recomputing them would repeat every Prim.
    candidates = cut_lineage(tagged.select("src", "dst", "w").unionByName(cross))
    tagged.unpersist()
    p.unpersist()
    return candidates


_REGION_SCHEMA = "src long, dst long, w double, id long, x double, y double, closed long, node long"


def plant_regions(points: DataFrame, n: int, block_size: int | None) -> Regions:
    """Regions of about ``block_size`` points, or as many as keep all cores busy; the same for the same points."""
    size = block_size or min(REGION_POINTS, max(2_000, n // (2 * points.sparkSession.sparkContext.defaultParallelism)))
    levels = min(MAX_REGION_LEVELS, max(0, math.ceil(math.log2(n / size)))) if n else 0
    sample = points.orderBy(F.xxhash64("id"), "id").limit(REGION_SAMPLE).select("x", "y").toPandas()
    return Regions(sample["x"].to_numpy(np.float64), sample["y"].to_numpy(np.float64), levels)


def _region_round(points: DataFrame, regions: Regions, extent: float, depth: int, up: int) -> DataFrame:
    """``region_tree`` in every region: rows of edges, and rows of points that are not done, ``up`` levels higher."""
    shipped = points.sparkSession.sparkContext.broadcast(regions)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        node = int(pdf["node"].iloc[0])
        closed = pdf["closed"].to_numpy(np.int64).copy()
        columns = [pdf["id"].to_numpy(np.int64), *(pdf[c].to_numpy(np.float64) for c in "xy"), closed]
        edges, left = region_tree(*columns, shipped.value.rect(node), extent)
        found = pd.DataFrame(dict(zip(("src", "dst", "w"), map(np.concatenate, zip(*edges)))))
        rest = pd.DataFrame({c: v[left] for c, v in zip(("id", "x", "y", "closed"), columns)}).assign(node=node >> up)
        whole = {c: "Int64" for c in ("src", "dst", "id", "closed", "node")}
        return pd.concat([found, rest]).reindex(columns=["src", "dst", "w", "id", "x", "y", "closed", "node"]).astype(whole)

    # Regions are small in bytes but take long: a fixed number of partitions keeps them apart.
    return points.repartition(1 << depth, "node").groupBy("node").applyInPandas(grow, _REGION_SCHEMA)


def euclidean_candidates(points: DataFrame, *, block_size: int | None = None, state: LoopState | None = None) -> DataFrame:
    """Edges (src, dst, w) that hold the spanning tree of the complete graph over points (id, x, y) at distinct places.

    The plane is cut into nested regions of about ``block_size`` points, by a
    sample of bounded size. Each region finds the tree edges among its points and
    passes on only the points that may still have one to the outside; then
    eight regions become one, until one is left. Of points spread over a plane
    about as many are passed on as lie along the regions' borders, so the work
    grows in proportion to the points. Where most points stay open, as on thin
    curves, and are too many for one task, the rest is compared by pairs of blocks.
    Every round is saved to ``state``.
    """
    n, x0, x1, y0, y1 = points.agg(F.count("*"), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    regions = plant_regions(points, n, block_size)
    shipped = points.sparkSession.sparkContext.broadcast(regions)

    @F.pandas_udf("long")
    def place(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(shipped.value.place(x.to_numpy(), y.to_numpy()))

    left = points.select("id", "x", "y", F.lit(0).cast("long").alias("closed"), place("x", "y").alias("node"))
    found = points.limit(0).select(F.col("id").alias("src"), F.col("id").alias("dst"), F.col("x").alias("w"))
    depth, number = regions.levels, 0
    saved = state.latest() if state else None
    if saved:
        found, left = saved.frames["found"], saved.frames["left"]
        n, depth, number = saved.meta["n"], saved.meta["depth"], saved.number + 1
    while n and depth >= 0:
        up = min(depth, 3)
        grown = cut_lineage(_region_round(left, regions, max(x1 - x0, y1 - y0), depth, up))
        found = found.unionByName(grown.where("src is not null").select("src", "dst", "w"))
        left = grown.where("id is not null").select("id", "x", "y", "closed", "node")
        before, n = n, left.count()
        depth = depth - up if depth else -1
        if depth >= 0 and n > LAST_REGION_POINTS and 2 * n > before:
            found, n = found.unionByName(_pair_candidates(left.select("id", "x", "y"), 2500)), 0
        if state:
            frames = state.save(number, {"found": found, "left": left}, {"n": n, "depth": depth}).frames
            found, left = frames["found"], frames["left"]
        number += 1
    return found


def euclidean_mst(
    points: DataFrame,
    *,
    block_size: int | None = None,
    budget: int = DEFAULT_BUDGET,
    state: LoopState | None = None,
) -> DataFrame:
    """Minimum spanning forest of the complete Euclidean graph over ``points`` (id, x, y).

    The edges of the complete graph never exist: ``euclidean_candidates`` finds
    about as many as there are points, and ``minimum_spanning_forest`` picks the
    tree. Of points at one place the lowest id stands for all; the others hang
    on it by edges of weight 0.
    """
    places = cut_lineage(points.groupBy("x", "y").agg(F.min("id").alias("id"), F.count("*").alias("n")))
    regions = LoopState(state.spark, f"{state.job}.regions", state.params) if state else None
    candidates = euclidean_candidates(places.select("id", "x", "y"), block_size=block_size, state=regions)
    shared = places.where("n > 1").select("x", "y", F.col("id").alias("src"))
    if not shared.isEmpty():
        hung = points.select("x", "y", F.col("id").alias("dst")).join(shared, ["x", "y"]).where("src < dst")
        candidates = candidates.unionByName(hung.select("src", "dst", F.lit(0.0).alias("w")))
    return minimum_spanning_forest(candidates, budget=budget, state=state)
