"""The prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

A node is a distinct sequence of first turns. Its key is the combined hash of
its turns, so all nodes come from one running aggregate and one grouping, and
no conversation or node has to fit into a task. Subtree totals roll up by depth
bands: within a band of fixed height each node adds its values to its ancestors
there; the band's top nodes then form a trie of their own, a band height
lower, which is totalled in the same way and hands its totals to the band above.
The number of rounds is therefore the logarithm of the greatest depth, and each
node is copied to at most one band of ancestors in each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.running import SLICE, ordered_slices, with_position, with_running

BAND_HEIGHT = 16
# Conversation ids are joined to text in blocks of this many neighbouring ids.
ID_BLOCK = 4096
NODE = ["depth", "key1", "key2"]


def turn_keys(turns: DataFrame) -> DataFrame:
    """``conv_id``, the node reached by each turn (``depth``, ``key1``, ``key2``), its parent and text bytes.

    Keys are exclusive ors of two 64-bit hashes of (depth, role, text).
    """
    order = ["turn", "role", "text"]
    known = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The start of a text is enough to deal out slices; the full order holds within them.
    sliced = ordered_slices(known.withColumn("_start", F.left("text", F.lit(32))), ["conv_id"],
                            ["turn", "role", "_start"])
    steps = with_position(sliced, ["conv_id"], order, "depth").select(
        SLICE, "conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(f"own{seed}") for seed in (1, 2)]).checkpoint()
    for seed in (1, 2):
        steps = with_running(steps, ["conv_id"], ["depth"], f"key{seed}", F.bit_xor, F.col(f"own{seed}"),
                             lambda a, b: a.bitwiseXOR(b))
    return steps.select("conv_id", *NODE, *[F.col(f"key{s}").bitwiseXOR(F.col(f"own{s}")).alias(f"parent{s}")
                                            for s in (1, 2)], "bytes")


def _above(values: DataFrame, spine: DataFrame, step: int, height: int) -> DataFrame:
    """Each node of ``values`` below its trie's top, once for every ancestor in the band that it reports to.

    Only depths 1, 1 + step, 1 + 2 * step and so on belong to the trie. A node
    at the top of a band reports to the whole band above it.
    """
    band, at = step * height, F.col("depth") - 1
    at_top = at % band == 0
    group = (at / band).cast("long")
    rows = spine.where(at % step == 0).withColumn(
        "_band", F.explode(F.when(at_top, F.array(group, group - 1)).otherwise(F.array(group))))
    so_far = (Window.partitionBy("conv_id", "_band").orderBy("depth")
              .rowsBetween(Window.unboundedPreceding, -1))
    paths = (rows.withColumn("_above", F.collect_list(F.struct(*NODE)).over(so_far)).where("own")
             .select(*NODE, F.explode("_above").alias("_up")))
    return values.join(paths, NODE).select(
        *[F.col(f"_up.{c}").alias(c) for c in NODE], (F.col("depth") - 1).alias("_at"), "leaves", "saved")


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def subtree_totals(values: DataFrame, spine: DataFrame, deepest: int, height: int, step: int = 1) -> DataFrame:
    """``leaves`` and ``saved`` of each node in ``values``, summed over its subtree."""
    band, columns = step * height, [*NODE, "leaves", "saved"]
    at_top = (F.col("depth") - 1) % band == 0
    inner = _above(values.where(~at_top), spine, step, height).select(*columns)
    within = _summed(values.select(*columns).unionByName(inner))
    if deepest <= band:
        return within
    within = within.checkpoint()
    tops = subtree_totals(within.where(at_top), spine, deepest, height, band).checkpoint()
    handed = _above(tops, spine, step, height).where((F.col("depth") - 1) % band != 0).select(*columns)
    return tops.unionByName(_summed(within.where(~at_top).unionByName(handed)))


def _hash_ids(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's id blocks, which arrive in order; a node may continue in the next batch."""
    node = digest = None
    for batch in blocks:
        done = []
        for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False, name=None):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def hash_members(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node in ``ends``: the hash of its ids in ascending order, joined by commas.

    Ids are first joined in blocks, in parallel. A hash cannot be split, so
    one task then reads the blocks of a node, but never holds more than a batch.
    """
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return (blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
            .mapInPandas(_hash_ids, "depth long, key1 long, key2 long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      band_height: int = BAND_HEIGHT) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, null first, ties by role and text; repeated rows are
    turns of their own. A null role or text is empty. Rows without a
    ``conv_id`` are left out, and other columns are ignored.
    ``conversations`` (``conv_id``) adds conversations that have no turns.
    Without any conversation the result is empty.

    A node is named by ``conv_id``, the smallest conversation that starts with
    it, and ``depth``. ``n_convs`` conversations start with it and ``n_children``
    nodes follow it. ``n_leaves`` counts the childless nodes of its subtree, and
    ``saved_tokens`` adds up the bytes that need no second reading if each node's
    last text is read once. ``ends_sha256`` identifies the conversations that end here.
    """
    steps = turn_keys(turns).checkpoint()
    root = F.struct(*[F.lit(0).cast("long").alias(c) for c in NODE])
    last = steps.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id", root.alias("last"))
        last = last.unionByName(silent).groupBy("conv_id").agg(F.max("last").alias("last"))
    last = last.select("conv_id", "last.*").checkpoint()

    nodes = steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("parent1").alias("parent1"),
        F.first("parent2").alias("parent2"), F.first("bytes").alias("bytes"))
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"),
                             F.col("parent2").alias("key2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = (nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
             .withColumn("leaves", (F.col("n_children") == 0).cast("long"))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")).checkpoint())

    # The smallest conversation of a node is also that of the nodes below on its
    # path. So a conversation names all its nodes from some depth on, or none.
    names = nodes.groupBy("conv_id").agg(F.min("depth").alias("_first"))
    spine = steps.select("conv_id", *NODE).join(names, "conv_id").withColumn(
        "own", F.col("depth") >= F.col("_first")).drop("_first").checkpoint()
    below = nodes.agg(F.coalesce(F.max("depth"), F.lit(0)), F.count_if(F.col("depth") == 1), F.sum("leaves"),
                      F.coalesce(F.sum("saved"), F.lit(0))).first()
    totals = subtree_totals(nodes.select(*NODE, "leaves", "saved"), spine, below[0], band_height)
    smallest, n_convs = last.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    columns = [*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "leaves", "saved"]
    top = turns.sparkSession.createDataFrame(
        [(0, 0, 0, smallest, None, n_convs, below[1], below[2] or 1, below[3])] if n_convs else [],
        ", ".join(f"{c} long" for c in columns))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"),
                           F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    first_turns = nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(smallest).cast("long"))
    named = nodes.where("depth > 1").join(parents, ["depth", "parent1", "parent2"]).unionByName(first_turns)
    rest = named.drop("leaves", "saved").join(totals, NODE).select(*columns)
    nothing = hashlib.sha256(b"").hexdigest()
    return (rest.unionByName(top).join(hash_members(last), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
