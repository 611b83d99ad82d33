"""Near-duplicate vectors by exact cosine, from tile products of eight-bit codes.

Equal vectors first become one. The rest is cut into tiles. Every pair of tiles
is multiplied in eight-bit codes, and each vector carries the length of what
its code leaves out, which bounds the error of every product. Only pairs whose
bound reaches the threshold are recomputed in double precision. A tile pair
returns link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.components import smallest_reachable
from skyledger.session import checkpoint_root
from skyledger.sources.tables import read_table

THRESHOLD = 0.95
TILE_ROWS = 2048
SLACK = 1e-5  # covers rounding in the bound itself


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes from -127 to 127, their scale, and the length of the remainder, for each unit vector."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs with cosine of at least ``threshold``."""
    units = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right)]
    (a, sa, ea), (b, sb, eb) = map(quantise, units)
    # u.v = code(u).code(v) + rest(u).v + code(u).rest(v): off by at most e(u) + (1 + e(u)) e(v).
    # Products of codes are whole numbers below 2**24 up to 1,040 dimensions, so exact in 32-bit floats.
    kind = np.float32 if left.shape[1] <= 1040 else np.float64
    product = (a.astype(kind) @ b.astype(kind).T) * sa[:, None].astype(kind) * sb[None, :].astype(kind)
    rows, columns = np.nonzero(product >= (threshold - SLACK - ea)[:, None] - ((1 + ea.max()) * eb)[None, :])
    exact = np.concatenate([np.einsum("ij,ij->i", units[0][rows[i:i + 100_000]], units[1][columns[i:i + 100_000]])
                            for i in range(0, len(rows), 100_000)] or [np.zeros(0)])
    return rows[exact >= threshold], columns[exact >= threshold]


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect what the pairs ``a``-``b`` connect: each item with the smallest it reaches."""
    items, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, low = at[:len(a)], at[len(a):], np.arange(len(items))
    while True:
        new = low.copy()
        np.minimum.at(new, x, low[y])
        np.minimum.at(new, y, low[x])
        new = new[new]
        if (new == low).all():
            return [(int(i), int(items[r])) for i, r in zip(items, low) if items[r] != i]
        low = new


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Cosine links of every ``embedding``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``;
    ``component_id`` is the smallest id reachable by links. A vector that is
    null, empty, zero, or holds a null or non-finite value links with nothing,
    and vectors of different lengths do not link. ``vec_id`` identifies a row;
    other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    values = F.col("embedding").cast("array<double>")
    sound = (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(sound, values).alias("v")).withColumn(
        "v", F.transform("v", lambda x: x + F.lit(0.0)))
    same = rows.where("v IS NOT NULL").groupBy("v").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    same = same.checkpoint()
    tiles = max(1, -(-same.count() // TILE_ROWS))

    def join_rows(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tile": group["tile"].iloc[:1], "dims": group["dims"].iloc[:1],
                             "ids": [group["rep"].to_numpy(np.int64).tobytes()],
                             "copies": [group["copies"].to_numpy(np.int64).tobytes()],
                             "data": [np.stack(group["v"]).astype(np.float64).tobytes()]})

    stored = (same.withColumn("dims", F.size("v")).withColumn("tile", F.pmod(F.xxhash64("rep"), F.lit(tiles)))
              .groupBy("tile", "dims").applyInPandas(join_rows, "tile long, dims int, ids binary, copies binary, data binary")
              .checkpoint())

    def compare(batches):
        for batch in batches:
            for row in batch.itertuples():
                left, right = (np.frombuffer(x).reshape(-1, row.dims) for x in (row.data, row.other_data))
                ids, others = np.frombuffer(row.ids, np.int64), np.frombuffer(row.other_ids, np.int64)
                a, b = linked_pairs(left, right, threshold)
                if row.tile == row.other:
                    a, b = a[a < b], b[a < b]
                counts = pd.concat([
                    pd.Series(np.frombuffer(row.other_copies, np.int64)[b], ids[a]),
                    pd.Series(np.frombuffer(row.copies, np.int64)[a], others[b])]).groupby(level=0).sum()
                yield pd.DataFrame({"a": counts.index, "b": counts.index, "links": counts.to_numpy()}).astype("int64")
                yield pd.DataFrame(_forest(ids[a], others[b]), columns=["a", "b"], dtype="int64").assign(links=0)

    # Each tile goes to the tiles up to half the circle ahead of it, so every pair of tiles meets once.
    ahead = stored.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(tiles // 2)))).withColumn(
        "other", F.pmod(F.col("tile") + F.col("step"), F.lit(tiles)))
    if tiles % 2 == 0:
        ahead = ahead.where((F.col("step") < tiles // 2) | (F.col("tile") < F.col("other")))
    others = stored.select(F.col("tile").alias("other"), "dims", F.col("ids").alias("other_ids"),
                           F.col("copies").alias("other_copies"), F.col("data").alias("other_data"))
    found = (ahead.join(others, ["other", "dims"]).select(
        "tile", "other", "dims", "ids", "copies", "data", "other_ids", "other_copies", "other_data")
        .mapInPandas(compare, "a long, b long, links long").checkpoint())
    links = found.where("links > 0").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    groups = smallest_reachable(found.where("a <> b").select("a", "b")).withColumnRenamed("id", "rep")
    classes = (same.join(links, "rep", "left").join(groups, "rep", "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    return (rows.join(classes, "v", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def run_vector_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding."""
    return link_vectors(read_table(spark, folder, "embeddings"))
