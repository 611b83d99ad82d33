"""Exact k-nearest neighbours on the sphere without comparing all pairs.

Points become unit vectors and are bucketed into cubes of side ``h``. A
query point is compared only with points in its own and the 26 surrounding
cubes, an equi-join on cube keys. Any point outside that block is at least
``h`` away in straight-line (chord) distance, and chord distance orders
points exactly as great-circle distance does, so when a query's k-th
candidate is closer than ``h`` its answer is final. Unresolved queries move
on to coarser cubes; the last level's cube covers the whole sphere, so every
query is resolved, and only the few isolated points ever reach it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import great_circle_miles
from skyledger.session import checkpoint_root

# Cube sides in chord units of the unit sphere (1.0 is about 3,960 miles); the last covers all.
CUBE_SIDES = [0.005, 0.02, 0.08, 0.32, 4.0]
_OFFSETS = list(itertools.product([-1, 0, 1], repeat=3))


def _unit_vector(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.select("id", "lat", "lon", (F.cos(lat) * F.cos(lon)).alias("x"),
                     (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _cells(df: DataFrame, h: float) -> DataFrame:
    return df.select("*", *[F.floor(F.col(a) / F.lit(h)).alias(f"c{a}") for a in "xyz"])


def nearest_neighbors(points: DataFrame, k: int = 3) -> DataFrame:
    """For each point (``id``, ``lat``, ``lon`` in degrees) its ``k`` nearest others.

    Ranked by great-circle miles, ties by id; returns ``id``, ``rank``,
    ``neighbor`` and ``miles``.
    """
    checkpoint_root(points.sparkSession)
    pts = _unit_vector(points).checkpoint(eager=True)
    pending = pts.select("id", "lat", "lon", "x", "y", "z")
    answers = None
    for level, h in enumerate(CUBE_SIDES):
        last = level == len(CUBE_SIDES) - 1
        cells = _cells(pts, h).select(*[F.col(c).alias(f"n_{c}") for c in
                                        ["id", "lat", "lon", "x", "y", "z", "cx", "cy", "cz"]])
        offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                            for a, b, c in _OFFSETS])
        queries = _cells(pending, h).withColumn("_o", F.explode(offsets)).select(
            "id", "lat", "lon", "x", "y", "z", (F.col("cx") + F.col("_o.a")).alias("n_cx"),
            (F.col("cy") + F.col("_o.b")).alias("n_cy"), (F.col("cz") + F.col("_o.c")).alias("n_cz"))
        cands = (queries.join(cells, ["n_cx", "n_cy", "n_cz"]).where(F.col("id") != F.col("n_id"))
                 .select("id", F.col("n_id").alias("neighbor"),
                         great_circle_miles(F.col("lat"), F.col("lon"), F.col("n_lat"),
                                            F.col("n_lon")).alias("miles"),
                         F.sqrt(F.pow(F.col("x") - F.col("n_x"), 2) + F.pow(F.col("y") - F.col("n_y"), 2)
                                + F.pow(F.col("z") - F.col("n_z"), 2)).alias("_chord")))
        w = Window.partitionBy("id").orderBy("miles", "neighbor")
        top = (cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .withColumn("_found", F.count(F.lit(1)).over(Window.partitionBy("id")))
               .withColumn("_reach", F.max("_chord").over(Window.partitionBy("id"))))
        done = top if last else top.where((F.col("_found") == k) & (F.col("_reach") < h))
        done = done.select("id", F.col("rank").cast("int").alias("rank"), "neighbor",
                           "miles").checkpoint(eager=True)
        answers = done if answers is None else answers.unionByName(done)
        if last:
            break
        pending = pending.join(done.select("id").distinct(), "id", "left_anti").checkpoint(eager=True)
        if pending.limit(1).count() == 0:
            break
    return answers
