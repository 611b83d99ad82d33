"""Removes lines that an earlier document already holds, across the whole corpus.

A line counts by its key: stripped of blanks at both ends, A-Z in lower case.
Keys are 128-bit hashes. The keys that several documents hold go into an index
cut into shards: per shard a minimal perfect hash, and flat arrays of
fingerprints, document counts and first documents. Documents send their line
hashes to the shards and get back the ones to drop; lines never meet lines in
a join. The few keys that make up a fixed share of all lines would overload
their shard, so they are answered inside each document's own task instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.perfect_hash import PerfectHash
from skyledger.session import checkpoint_root
from skyledger.sources.tables import read_table

MIN_KEY_LENGTH = 10
# A key is frequent if it makes up at least 1 / FREQUENT_KEYS of all lines; so there are at most this many.
FREQUENT_KEYS = 4096
LINES_PER_SHARD = 200_000

_BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: str) -> bytes | None:
    """Hash of a line's key, or None for keys too short to count."""
    key = line.strip(_BLANKS)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= MIN_KEY_LENGTH else None


def _halves(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)


def _document_lines(documents: DataFrame, skip=None) -> DataFrame:
    """One row per document and distinct line key, without the keys in broadcast ``skip``."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = skip.value if skip else {}
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = {line_key(line) for line in (text or "").split("\n")} - {None}
                own = [k for k in own if k not in known]
                keys += own
                ids += [doc_id] * len(own)
            halves = _halves(keys)
            yield pd.DataFrame({"doc_id": np.array(ids, np.int64), "high": halves[:, 0], "low": halves[:, 1]})

    return (documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(split, "doc_id long, high long, low long"))


def build_index(repeated: DataFrame, shards: int) -> DataFrame:
    """One row per shard: the perfect hash and the arrays it points into.

    ``repeated`` has distinct keys (``high``, ``low``) with ``holders`` and ``first_doc``.
    """
    def build(group: pd.DataFrame) -> pd.DataFrame:
        high, low = (group[c].to_numpy().astype(np.uint64) for c in ("high", "low"))
        table = PerfectHash.build(high, low)
        order = np.argsort(table.lookup(high, low))
        sizes, bits = table.to_bytes()
        return pd.DataFrame({
            "shard": group["shard"].iloc[:1], "sizes": [sizes], "bits": [bits],
            "fingerprints": [low[order].tobytes()],
            "holders": [group["holders"].to_numpy(np.int64)[order].tobytes()],
            "first_docs": [group["first_doc"].to_numpy(np.int64)[order].tobytes()]})

    return (repeated.withColumn("shard", F.pmod("high", F.lit(shards)))
            .groupBy("shard").applyInPandas(build, "shard long, sizes binary, bits binary, "
                                            "fingerprints binary, holders binary, first_docs binary"))


def probe_index(lines: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """The rows of ``lines`` whose key an earlier document holds: ``doc_id`` and ``key``."""
    def probe(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or shard.empty:
            return pd.DataFrame({"doc_id": [], "key": []})
        row = shard.iloc[0]
        high, low = (asked[c].to_numpy().astype(np.uint64) for c in ("high", "low"))
        ids = asked["doc_id"].to_numpy(np.int64)
        at = PerfectHash.from_bytes(row["sizes"], row["bits"]).lookup(high, low)
        drop = ((at >= 0) & (np.frombuffer(row["fingerprints"], np.uint64)[at] == low)
                & (np.frombuffer(row["first_docs"], np.int64)[at] != ids))
        keys = np.stack([high[drop], low[drop]], axis=1)
        return pd.DataFrame({"doc_id": ids[drop], "key": [k.tobytes() for k in keys]})

    return (lines.withColumn("shard", F.pmod("high", F.lit(shards))).groupBy("shard")
            .cogroup(index.groupBy("shard")).applyInPandas(probe, "doc_id long, key binary"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with ``kept_text``, ``n_lines`` and ``n_dropped`` added.

    A key of at least ten code points that two or more documents hold keeps its
    lines only in the document with the smallest ``doc_id`` (all of them there).
    Other lines stay, joined by newlines. A null or empty text is one empty
    line, and its ``kept_text`` is empty. Rows that repeat a ``doc_id`` count as
    one document; a row with a null ``doc_id`` keeps all lines. Columns of the
    added names are replaced, other columns pass through.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    documents = documents.drop("kept_text", "n_lines", "n_dropped")
    counted = (_document_lines(documents).groupBy("high", "low")
               .agg(F.count(F.lit(1)).alias("holders"), F.min("doc_id").alias("first_doc"),
                    F.max("doc_id").alias("last_doc")))
    repeated = counted.where("first_doc < last_doc").drop("last_doc").checkpoint()
    total = repeated.agg(F.sum("holders")).first()[0] or 0
    often = F.col("holders") * FREQUENT_KEYS >= total
    frequent = spark.sparkContext.broadcast({
        np.array([r.high, r.low], np.int64).tobytes(): r.first_doc for r in repeated.where(often).collect()})
    shards = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // LINES_PER_SHARD)
    index = build_index(repeated.where(~often), shards)
    dropped = (probe_index(_document_lines(documents, frequent), index, shards)
               .groupBy("doc_id").agg(F.collect_set("key").alias("_drop")))

    @F.pandas_udf("kept_text string, n_lines long, n_dropped long")
    def rebuild(ids: pd.Series, texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        known, rows = frequent.value, []
        for doc_id, text, drop in zip(ids, texts, drops):
            lines = (text or "").split("\n")
            drop = set() if drop is None else set(drop)
            kept = lines
            if (drop or known) and not pd.isna(doc_id):
                keys = [line_key(line) for line in lines]
                kept = [line for line, key in zip(lines, keys)
                        if key not in drop and known.get(key, doc_id) == doc_id]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["kept_text", "n_lines", "n_dropped"])

    return (documents.join(dropped.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left")
            .withColumn("_new", rebuild("doc_id", "text", "_drop"))
            .select(*(documents[c] for c in documents.columns), "_new.*"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the remaining text of each document."""
    return (drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")))
