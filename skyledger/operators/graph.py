"""Iterative graph algorithms over airport networks, as DataFrame joins and aggregates.

Edges are distinct airport-code pairs, so the graph is bounded by the number
of airports, not by the number of flights; the fact is read once to build
it, with a map-side partial aggregation. Each iteration is a join of the
current vertex values with the edges and an aggregate per vertex; its result
is checkpointed to the session's shared checkpoint folder, which cuts the
lineage so a lost executor recomputes one iteration, not all of them. The
loop runs on the driver but only ever brings back one number per iteration
(how many vertices changed), never vertex or edge data.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root

def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id reachable from each vertex through undirected edges.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst``. Returns
    ``id`` and ``component``. Labels spread by min-label propagation until no
    label changes.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = _materialize(both)
    labels = _materialize(vertices.select("id", F.col("id").alias("component")))
    while True:
        offered = (both.join(labels, both["src"] == labels["id"])
                   .groupBy(F.col("dst").alias("id")).agg(F.min("component").alias("_offer")))
        updated = (labels.join(offered, "id", "left")
                   .select("id", F.least("component", F.coalesce("_offer", "component"))
                           .alias("component"), (F.col("_offer") < F.col("component"))
                           .alias("_changed")))
        updated = _materialize(updated)
        changed = updated.where(F.col("_changed")).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    return labels


def hop_distances(source: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest directed edges from the single vertex in ``source`` (column ``id``) to each vertex.

    Breadth-first: each round joins the newest frontier to the edges and keeps
    vertices not reached before. Returns ``id`` and ``hops``.
    """
    edges = _materialize(edges.select("src", "dst").distinct())
    reached = _materialize(source.select("id", F.lit(0).alias("hops")))
    frontier = reached
    for depth in count(1):
        nxt = (frontier.join(edges, frontier["id"] == edges["src"])
               .select(F.col("dst").alias("id")).distinct()
               .join(reached, "id", "left_anti"))
        nxt = _materialize(nxt.select("id", F.lit(depth).alias("hops")))
        if nxt.count() == 0:
            break
        reached = _materialize(reached.unionByName(nxt))
        frontier = nxt
    return reached


def shortest_paths(source: DataFrame, edges: DataFrame) -> DataFrame:
    """Least total weight from the vertex in ``source`` to each reachable vertex.

    ``edges`` has ``src``, ``dst`` and ``weight`` (non-negative). Among paths
    of least weight the one with fewest edges sets ``legs``. Relaxation
    (Bellman-Ford) on (weight, legs) pairs runs until no vertex improves.
    Returns ``id``, ``miles`` and ``legs``.
    """
    edges = _materialize(edges.groupBy("src", "dst").agg(F.min("weight").alias("weight")))
    best = _materialize(source.select("id", F.struct(F.lit(0).cast("long").alias("miles"),
                                                     F.lit(0).alias("legs")).alias("d")))
    while True:
        offers = (best.join(edges, best["id"] == edges["src"])
                  .select(F.col("dst").alias("id"),
                          F.struct((F.col("d.miles") + F.col("weight")).cast("long").alias("miles"),
                                   (F.col("d.legs") + 1).alias("legs")).alias("_o"))
                  .groupBy("id").agg(F.min("_o").alias("_o")))
        merged = (best.join(offers, "id", "full")
                  .select("id", F.when(F.col("d").isNull() | (F.col("_o") < F.col("d")), F.col("_o"))
                          .otherwise(F.col("d")).alias("d"),
                          (F.col("d").isNull() | (F.col("_o") < F.col("d"))).alias("_changed")))
        merged = _materialize(merged)
        changed = merged.where(F.col("_changed")).count()
        best = merged.drop("_changed")
        if changed == 0:
            break
    return best.select("id", F.col("d.miles").alias("miles"), F.col("d.legs").alias("legs"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
             max_iterations: int = 500) -> DataFrame:
    """Weighted PageRank over ``edges`` (``src``, ``dst``, ``weight``); returns ``id``, ``rank``.

    Vertices are the edge ends; rank leaving a vertex splits by edge weight,
    and vertices without out-weight spread their rank evenly over all
    vertices. Iterates from the uniform vector until the largest change is
    below ``tolerance``, and raises if that takes over ``max_iterations``. The dangling mass and the change are two numbers
    per iteration brought to the driver.
    """
    spark = edges.sparkSession
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("_out"))
    norm = _materialize(weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out"))
                                                        .alias("p")))
    vertices = _materialize(edges.select(F.col("src").alias("id"))
                            .unionByName(edges.select(F.col("dst").alias("id"))).distinct()
                            .join(out.select(F.col("src").alias("id"), "_out"), "id", "left")
                            .select("id", F.col("_out").isNull().alias("dangling")))
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "id string, rank double")
    ranks = _materialize(vertices.select("id", "dangling", F.lit(1.0 / n).alias("rank")))
    for _ in range(max_iterations):
        dangling_mass = ranks.where(F.col("dangling")).agg(F.sum("rank")).first()[0] or 0.0
        flow = (ranks.join(norm, ranks["id"] == norm["src"])
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p"))
                                                       .alias("_in")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        nxt = (ranks.join(flow, "id", "left")
               .select("id", "dangling", F.col("rank").alias("_old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")))
        nxt = _materialize(nxt)
        delta = nxt.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0] or 0.0
        ranks = nxt.drop("_old")
        if delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iterations} iterations")
    return ranks.select("id", "rank")
