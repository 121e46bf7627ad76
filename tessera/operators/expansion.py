"""Farthest-first choice of new sites: each opens where the way to the nearest site is longest."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import np_sq_dist
from tessera.operators.index import PointIndex
from tessera.operators.nearest import assign_nearest
from tessera.session import cut_lineage

#: Distances are compared after rounding to this many decimals.
DIGITS = 9
#: Farthest locations that the driver holds at a time.
POOL = 10_000


def _with_new_sites(locations: DataFrame, opened: list[dict]) -> DataFrame:
    """Add ``step`` and ``away`` of the nearest new site (the earlier of equally near ones); null without any."""
    if not opened:
        return locations.withColumns({"step": F.lit(None).cast("int"), "away": F.lit(None).cast("double")})
    x, y = (np.array([o[c] for o in opened]) for c in "xy")

    def search(batches):
        index = PointIndex(x, y)
        for pdf in batches:
            place, site, away = index.nearest_few(pdf["x"].to_numpy(), pdf["y"].to_numpy(), 1, DIGITS)
            order = np.argsort(place)
            yield pdf.assign(step=site[order] + 1, away=away[order])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in locations.schema)
    return locations.mapInPandas(search, f"{fields}, step int, away double")


def _open_from_pool(pool: list, whole: bool, m: int) -> list[dict]:
    """Open up to ``m`` sites among the farthest locations, until one outside the pool may be farther."""
    ids, x, y, away = (np.array([r[c] for r in pool]) for c in ("id", "x", "y", "left"))
    last = (-round(away[-1], DIGITS), ids[-1])
    opened = []
    while len(opened) < m:
        rounded = np.round(away, DIGITS)
        at = np.lexsort((ids, -rounded))[0]
        if rounded[at] == 0 or not (whole or (-rounded[at], ids[at]) <= last):
            break
        opened.append({"id": int(ids[at]), "x": float(x[at]), "y": float(y[at]), "distance": float(away[at])})
        away = np.minimum(away, np.sqrt(np_sq_dist(x, y, x[at : at + 1], y[at : at + 1])[:, 0]))
    return opened


def farthest_first(locations: DataFrame, sites: DataFrame, m: int) -> tuple[DataFrame, float]:
    """Open ``m`` sites one after the other, each at the location farthest from its nearest site.

    ``locations`` has ``id, x, y, blocks`` and one row per place, ``sites`` has
    ``id, x, y``. Returns ``step, id, x, y, distance, blocks`` of the new sites and the
    largest distance left: ``distance`` is that to the nearest site just before the opening, ``blocks``
    counts the blocks nearest to it in the end (of equally near sites an
    existing one wins, then the earlier). Without any site the lowest id opens
    first, with no distance. Stops early when every location has a site.

    A pass over all locations finds the farthest ones, of which several sites
    are opened before the next pass.
    """
    if m < 1:
        raise ValueError("m must be at least 1")
    spark = locations.sparkSession
    known = assign_nearest(locations.select("id", "x", "y", "blocks"), sites, cid="id", out_id="_site", out_d2="_d2")
    known = cut_lineage(known.select("id", "x", "y", "blocks", F.sqrt("_d2").alias("known")))
    opened: list[dict] = []
    if not known.where("known is null").isEmpty():
        first = known.orderBy("id").first()
        opened.append({"id": first["id"], "x": first["x"], "y": first["y"], "distance": None})
    while True:
        current = _with_new_sites(known, opened).withColumn("left", F.least("known", "away"))
        if len(opened) >= m:
            break
        pool = current.orderBy(F.desc(F.round("left", DIGITS)), "id").limit(POOL).select("id", "x", "y", "left").collect()
        more = _open_from_pool(pool, len(pool) < POOL, m - len(opened)) if pool else []
        if not more:
            break
        opened += more
    current = cut_lineage(current)
    farthest = current.agg(F.max("left")).first()[0] or 0.0
    near_new = F.col("known").isNull() | (F.round("away", DIGITS) < F.round("known", DIGITS))
    won = current.where(F.col("step").isNotNull() & near_new).groupBy("step").agg(F.sum("blocks").alias("blocks"))
    rows = [(i, o["id"], o["x"], o["y"], o["distance"]) for i, o in enumerate(opened, 1)]
    plan = spark.createDataFrame(rows, "step int, id long, x double, y double, distance double")
    return plan.join(won, "step", "left").withColumn("blocks", F.coalesce("blocks", F.lit(0).cast("long"))), farthest
