"""Near-duplicate documents: MinHash signatures joined through an inverted index.

Documents with the same set of five-word shingles first become one. Every
document is posted under each coordinate and value of its signature. Two
documents that agree on at least ``MIN_MATCHES`` coordinates must share one of
their rarest postings, so only those (the prefix) propose pairs and the long
lists of common values are skipped. Proposed pairs count all their collisions,
and those above the threshold are confirmed on the full shingle sets.

Large groups of copies would propose the square of their size. So each list
first compares its members with a few pivots, the most typical member among
them. Lists that still hold several groups are then cut into blocks of bounded
size, and each pair of blocks is compared inside one task. A task returns only
confirmed links, at most one from a document to each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.components import smallest_reachable
from skyledger.session import checkpoint_root
from skyledger.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# At a similarity of 0.75, fewer than 9 of 24 coordinates agree about once in 40,000 pairs.
COORDINATES, MIN_MATCHES = 24, 9
PIVOTS = 3
# Blocks hold about so many shingles; each member counts as some more, for its signature.
BLOCK_SHINGLES, MEMBER_COST = 50_000, 50

_MIX = np.random.default_rng(7).integers(1, 2**63, (COORDINATES + SHINGLE_WORDS, 2)).astype(np.uint64) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for i in range(SHINGLE_WORDS):
        total += (hashes[i:i + len(total)] ^ _MIX[i, 1]) * _MIX[i, 0]
    return np.unique(total ^ total >> np.uint64(32))


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest value under each of the coordinate's own orders, as 32-bit numbers."""
    return np.array([(((values ^ b) * a) >> np.uint64(32)).min() for a, b in _MIX[SHINGLE_WORDS:]],
                    np.uint64).astype(np.uint32).view(np.int32)


def _sketches(documents: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "signature": [signature(s) if len(s) else None for s in sets]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, set_key binary, signature array<int>")


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose signatures collide often enough and whose sets are similar."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("rep").alias(side), F.col("signature").alias(f"sign_{side}"),
                                          F.col("n_shingles").alias(f"size_{side}")), side)
    collisions = F.size(F.filter(F.zip_with("sign_a", "sign_b", lambda x, y: x == y), lambda same: same))
    sizes_allow = 100 * F.least("size_a", "size_b") >= SIMILAR_PERCENT * F.greatest("size_a", "size_b")
    pairs = pairs.where(sizes_allow & (collisions >= MIN_MATCHES)).select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("rep").alias(side), F.col("shingles").alias(f"set_{side}")), side)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                similar.append(100 * shared >= SIMILAR_PERCENT * (len(both) - shared))
            yield batch.loc[np.array(similar, bool), ["a", "b"]]

    return pairs.mapInPandas(compare, "a long, b long")


def candidates(left: dict[str, np.ndarray], right: dict[str, np.ndarray], coordinate: int) -> np.ndarray:
    """Which members of two blocks of the list of ``coordinate`` may be similar but are in different groups.

    A block holds ``part`` (groups), ``n_shingles``, ``signature`` and ``posted`` (the coordinates
    of each member's prefix, as bits). Two members can meet in several lists; only the one of the
    lowest coordinate counts them.
    """
    both_posted = left["posted"][:, None] & right["posted"]
    collisions = np.zeros(both_posted.shape, np.int8)
    sizes = left["n_shingles"][:, None]
    wanted = (left["part"][:, None] != right["part"]) & (
        100 * np.minimum(sizes, right["n_shingles"]) >= SIMILAR_PERCENT * np.maximum(sizes, right["n_shingles"]))
    for c in range(COORDINATES):
        same = left["signature"][:, c, None] == right["signature"][:, c]
        collisions += same
        if c < coordinate:
            wanted &= ~(same & (both_posted >> c & 1).astype(bool))
    return wanted & (collisions >= MIN_MATCHES)


def block_links(left: dict[str, np.ndarray], right: dict[str, np.ndarray], coordinate: int) -> list[tuple[int, int]]:
    """Confirmed links between the ``candidates`` of two blocks, at most one from a document to each group."""
    wanted, links = candidates(left, right, coordinate), []
    for i in np.flatnonzero(wanted.any(axis=1)):
        own, near = np.frombuffer(left["shingles"][i], np.uint64), np.flatnonzero(wanted[i])
        sizes = right["n_shingles"][near]
        values = np.frombuffer(b"".join(right["shingles"][j] for j in near), np.uint64)
        found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        shared = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
        near = near[100 * shared >= SIMILAR_PERCENT * (len(own) + sizes - shared)]
        _, first = np.unique(right["part"][near], return_index=True)
        links += [(int(left["rep"][i]), int(right["rep"][j])) for j in near[first]]
    return links


def _compare_blocks(members: DataFrame, compare: Callable, columns: list[str], schema: str) -> DataFrame:
    """What ``compare(left, right, row)`` returns for each pair of blocks of each list that holds several groups."""
    by = ["coordinate", "value"]
    mixed = (members.groupBy(*by).agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                      F.sum(F.col("n_shingles") + MEMBER_COST).alias("total")).where("low < high")
             .select(*by, F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks")))
    blocks = (members.join(mixed, by).groupBy(*by, F.pmod(F.xxhash64("rep"), "blocks").alias("block"))
              .agg(F.collect_list(F.struct(*columns)).alias("members"))
              .select(*by, "block", *(F.col(f"members.{name}").alias(name) for name in columns))
              .withColumn("signature", F.flatten("signature")))
    pairs = (blocks.alias("x").join(blocks.alias("y"), by).where("x.block <= y.block")
             .select(*by, *(F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in "xy" for name in columns)))

    def side(row: tuple, name: str) -> dict[str, np.ndarray]:
        found = {c: np.asarray(getattr(row, f"{name}_{c}")) for c in columns}
        return found | {"signature": found["signature"].reshape(-1, COORDINATES)}

    def compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in schema.split(", ")]
        for batch in batches:
            rows = [r for row in batch.itertuples() for r in compare(side(row, "x"), side(row, "y"), row)]
            yield pd.DataFrame(rows, columns=names, dtype="int64")

    return pairs.mapInPandas(compare_all, schema)


def _links_between_groups(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the groups that share a list.

    Signatures are compared first, so shingle sets travel only to lists where they are needed.
    """
    def needed(left: dict, right: dict, row: tuple) -> list[tuple[int, int, int]]:
        wanted = candidates(left, right, row.coordinate)
        reps = {*left["rep"][wanted.any(axis=1)].tolist(), *right["rep"][wanted.any(axis=0)].tolist()}
        return [(row.coordinate, row.value, rep) for rep in reps]

    columns = ["rep", "part", "n_shingles", "posted", "signature"]
    near = _compare_blocks(labelled.join(sets.select("rep", "signature"), "rep"), needed, columns,
                           "coordinate int, value int, rep long").distinct().checkpoint()
    return _compare_blocks(labelled.join(near, ["coordinate", "value", "rep"], "left_semi").join(sets, "rep"),
                           lambda left, right, row: block_links(left, right, row.coordinate),
                           [*columns, "shingles"], "a long, b long")


def link_near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents whose shingle sets overlap by 75 % or more, directly or in a chain.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept`` (true for that document). Words are split at ASCII blanks
    and A-Z is lowered. A null text or one without words has no shingles and
    links with nothing. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    rows = _sketches(documents).checkpoint()
    classes = (rows.where("n_shingles > 0").groupBy("set_key")
               .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"),
                    F.first("n_shingles").alias("n_shingles")))
    postings = classes.select("rep", "n_shingles", F.posexplode("signature").alias("coordinate", "value"))
    shared = postings.groupBy("coordinate", "value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    prefix = (postings.join(shared, ["coordinate", "value"]).groupBy("rep", "n_shingles")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "coordinate", "value"))).alias("own"))
              .where(F.size("own") >= MIN_MATCHES)
              .withColumn("common", F.aggregate("own", F.lit(0).cast("long"), lambda n, x: n + x["holders"]))
              .withColumn("own", F.slice("own", F.lit(1), F.size("own") - MIN_MATCHES + 1))
              .withColumn("posted", F.expr("aggregate(own, 0, (bits, x) -> bits | shiftleft(1, x.coordinate))"))
              .select("rep", "n_shingles", "common", "posted", F.explode("own").alias("at"))
              .select("rep", "n_shingles", "common", "posted", "at.coordinate", "at.value").checkpoint())

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"rep": batch["doc_id"], "signature": batch["signature"],
                                "shingles": [shingles(t).tobytes() for t in batch["text"]]})

    related = (classes.join(prefix.select("rep").distinct(), "rep", "left_semi")
               .select(F.col("rep").alias("doc_id"), "signature"))
    sets = (documents.select(F.col("doc_id").cast("long"), "text").join(related, "doc_id")
            .mapInPandas(hashed, "rep long, signature array<int>, shingles binary").checkpoint())

    by = ["coordinate", "value"]
    # The member with the most common values is closest to what a group's copies were made from.
    pivots = prefix.groupBy(*by).agg(F.max(F.struct("common", "rep"))["rep"].alias("p0"),
                                     *(F.min(F.struct(F.xxhash64("rep", F.lit(i)), "rep"))["rep"].alias(f"p{i}")
                                       for i in range(1, PIVOTS)))
    stars = (prefix.join(pivots, by).select("rep", F.explode(F.array(*(f"p{i}" for i in range(PIVOTS)))).alias("p"))
             .where("rep <> p").select(F.least("rep", "p").alias("a"), F.greatest("rep", "p").alias("b")).distinct())
    links = _confirmed(stars, classes, sets).checkpoint()

    groups = smallest_reachable(links)
    labelled = (prefix.join(groups.withColumnRenamed("id", "rep"), "rep", "left")
                .select(*by, "rep", "n_shingles", "posted", F.coalesce("component", "rep").alias("part")))
    links = links.unionByName(_links_between_groups(labelled, sets).checkpoint())
    groups = smallest_reachable(links)
    named = (classes.select("set_key", "rep").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
             .select("set_key", F.coalesce("component", "rep").alias("_part")))
    return (rows.drop("signature").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_part"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def run_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of each document."""
    return link_near_duplicates(read_table(spark, folder, "documents"))
