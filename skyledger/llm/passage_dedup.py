"""Removes every repeat of 100-byte strings, by parsing texts into shared phrases.

A rolling hash triggers phrase boundaries by content, so repeated passages fall
into the same phrases wherever they stand. Every 100-byte string belongs to one
trigger: the smallest hash inside it. The parse says which document holds a
phrase first; later copies go whole. Distinct phrases with the same trigger can
still share strings. They form the dictionary, whose suffixes are sorted to a
depth of 100 bytes to find the strings that an earlier phrase holds. A trigger
at the edge of a very common passage has too many phrases for one task. These are
sorted by what stands around the trigger, which shows how far a phrase can agree
with any other; only strings within that reach are compared, spread by their own
content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.session import new_work_folder
from skyledger.sources.tables import read_table

LENGTH = 100
TRIGGER = 24  # bytes under the rolling hash
REACH = LENGTH - TRIGGER  # bytes of a string that may stand on one side of its trigger
BLOCK = 1 << 15  # string starts parsed at a time
PHRASES_PER_FRAME = 200_000
PHRASES_PER_SHARD = 10_000
PHRASES_PER_TRIGGER = 1000  # with more, strings are compared one by one

_PRIMES = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xBF58476D1CE4E5B9)]
_PLACE = np.uint64(0xFFFF)


def _block_phrases(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    n = len(data) - TRIGGER + 1
    rolled = words[:n] * _PRIMES[0] + words[8:8 + n] * _PRIMES[1] + words[16:16 + n] * _PRIMES[2]
    rolled = (rolled ^ rolled >> np.uint64(32)) * _PRIMES[3]
    # The low bits hold the place, so a minimum also says where it is, the first of equal ones.
    lowest, size, span = rolled & ~_PLACE | np.arange(n, dtype=np.uint64), 1, LENGTH - TRIGGER + 1
    while 2 * size <= span:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
    strings = len(data) - LENGTH + 1
    at = (np.minimum(lowest[:strings], lowest[span - size:span - size + strings]) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return rolled[at[first]].view(np.int64), at[first], first, np.diff(first, append=strings)


def phrases(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Trigger, content hash, trigger position, first string start and number of strings of each phrase."""
    for start in range(0, len(data) - LENGTH + 1, BLOCK):
        block = data[start:start + BLOCK + LENGTH - 1]
        trigger, at, first, strings = _block_phrases(block)
        content = [xxhash.xxh3_64_intdigest(block[f:f + n], lead) for f, n, lead in
                   zip(first.tolist(), (strings + LENGTH - 1).tolist(), (at - first).tolist())]
        yield trigger, np.array(content, np.uint64).view(np.int64), at + start, first + start, strings


def _parse(texts: DataFrame, once: bool) -> DataFrame:
    """The phrases of all texts; with ``once``, equal ones of a frame are counted in the first one's row."""
    names = ["trigger", "phrase", "at", "first", "strings", "doc_id"]

    def frame(found: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))
        if once:
            out = out.sort_values(["trigger", "phrase", "doc_id", "at"], ignore_index=True)
            new = ~out.duplicated(["trigger", "phrase"]).to_numpy()
            out = out[new].assign(n=np.diff(np.flatnonzero(new), append=len(out)))
        return out

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for part in phrases(text.encode()):
                    found.append((*part, np.full(len(part[0]), doc_id)))
                    held += len(part[0])
                    if held >= PHRASES_PER_FRAME:
                        yield frame(found)
                        found, held = [], 0
        if found:
            yield frame(found)

    return texts.mapInPandas(parse, "trigger long, phrase long, at long, first long, strings int, doc_id long"
                             + ", n long" * once)


def repeated_spans(bodies: list[bytes]) -> list[list[dict[str, int]]]:
    """For each phrase, the byte spans whose strings also lie in a phrase before it in the list."""
    lengths = np.array([len(b) for b in bodies])
    counts = lengths - LENGTH + 1
    phrase = np.repeat(np.arange(len(bodies)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    text = b"".join(bodies)
    suffixes = np.ndarray((len(text) - LENGTH + 1,), f"S{LENGTH}", text, strides=(1,))
    suffixes = suffixes[np.repeat(np.cumsum(lengths) - lengths, counts) + inside]
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    seen = np.sort(order[1:][ordered[1:] == ordered[:-1]])
    out: list[list[dict[str, int]]] = [[] for _ in bodies]
    new = np.flatnonzero((np.diff(seen, prepend=-2) > 1) | (np.diff(phrase[seen], prepend=-1) > 0))
    for low, high in zip(seen[new], seen[np.append(new[1:], len(seen)) - 1] if len(seen) else seen):
        out[phrase[low]].append({"low": int(inside[low]), "high": int(inside[high]) + LENGTH})
    return out


def _with_agreement(phrases: DataFrame, side: str) -> DataFrame:
    """Adds ``<side>_shared``: how many bytes of ``side`` a phrase shares at most with another of its trigger.

    Sorted phrases share most with a neighbour. One at the end of a task does not
    see its neighbour, so it counts as sharing all.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, before = None, REACH
        for batch in batches:
            batch = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            if not len(batch):
                continue
            sides = np.array(batch[side].tolist(), f"S{REACH}").view(np.uint8).reshape(len(batch), REACH)
            trigger = batch["trigger"].to_numpy()
            same = (sides[1:] == sides[:-1]) & (trigger[1:] == trigger[:-1])[:, None]
            shared = np.concatenate([[before], np.logical_and.accumulate(same, 1).sum(1), [REACH]])
            yield batch.assign(**{f"{side}_shared": np.maximum(shared[:-1], shared[1:])})[:-1]
            waiting, before = batch[-1:], shared[-2]
        if waiting is not None:
            yield waiting.assign(**{f"{side}_shared": REACH})

    order = ["trigger", side, "doc_id", "first"]
    return phrases.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        measure, T.StructType([*phrases.schema.fields, T.StructField(f"{side}_shared", T.IntegerType())]))


def _strings_to_compare(bodies: DataFrame) -> DataFrame:
    """The phrases with the first and last string (``low``, ``high``) that another phrase of the trigger may hold."""
    # The bytes before the trigger are turned round, to sort by the nearest ones first.
    around = (bodies.withColumn("lead", (F.col("at") - F.col("first")).cast("int"))
              .withColumn("before", F.expr("unhex(reverse(hex(substring(body, 1, lead))))"))
              .withColumn("after", F.expr(f"substring(body, lead + {TRIGGER + 1})")))
    return _with_agreement(_with_agreement(around, "before"), "after").select(
        "trigger", "phrase", "doc_id", "first", "body", F.greatest(F.lit(0), F.expr("lead - before_shared")).alias("low"),
        F.least(F.length("body") - LENGTH, F.expr(f"lead + after_shared - {REACH}")).alias("high")).where("low <= high")


def _spans_of_common_triggers(bodies: DataFrame) -> DataFrame:
    """What ``repeated_spans`` finds, for phrases of any number with the same trigger.

    Each string has one first place. All other strings of a phrase that are
    compared are repeats, so only first places are brought together, and never
    all copies of a string.
    """
    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                origins: dict[bytes, tuple[int, int, int]] = {}
                for doc_id, first, body, low, high in batch[[*place, "body", "low", "high"]][at:at + 2000].itertuples(index=False):
                    for i in range(low, high + 1):
                        string = xxhash.xxh3_128_digest(body[i:i + LENGTH])
                        origins[string] = min(origins.get(string, (doc_id, first, i)), (doc_id, first, i))
                yield pd.DataFrame([(string, *origin) for string, origin in origins.items()],
                                   columns=["string", *place, "inside"])

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = []
            for low, high, new in zip(batch["low"], batch["high"], batch["new"]):
                seen = np.ones(high - low + 3, np.int8)
                seen[[0, -1]] = 0
                if new is not None:
                    seen[np.asarray(new, np.int64) - low + 1] = 0
                edges = np.flatnonzero(np.diff(seen)).reshape(-1, 2).tolist()
                spans.append([{"low": low + start, "high": low + end - 1 + LENGTH} for start, end in edges])
            out = batch[["trigger", "phrase"]].assign(spans=spans)
            yield out[out["spans"].map(len) > 0]

    place = ["doc_id", "first"]
    # Stored, as the reach of phrases at the ends of tasks may differ when it is computed again.
    folder = new_work_folder(bodies.sparkSession, "common-passages")
    _strings_to_compare(bodies).write.parquet(folder)
    compared = bodies.sparkSession.read.schema(
        "trigger long, phrase long, doc_id long, first long, body binary, low int, high int").parquet(folder)
    new = (compared.select(*place, "body", "low", "high")
           .mapInPandas(strings, "string binary, doc_id long, first long, inside int")
           .groupBy("string").agg(F.min(F.struct(*place, "inside")).alias("origin"))
           .groupBy("origin.doc_id", "origin.first").agg(F.collect_list("origin.inside").alias("new")))
    return (compared.select("trigger", "phrase", *place, "low", "high").join(new, place, "left")
            .select("trigger", "phrase", "low", "high", "new")
            .mapInPandas(others, "trigger long, phrase long, spans array<struct<low:int,high:int>>"))


def _compressed(texts: DataFrame) -> DataFrame:
    """``doc_id`` and the text's bytes, compressed for the way through a shuffle."""
    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "data": [packer.compress(t.encode()) for t in batch["text"]]})

    return texts.mapInPandas(compress, "doc_id long, data binary")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """What is left of every text after each byte inside an earlier 100-byte string goes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``remaining``
    (bytes, as cuts may fall inside a character). Earlier means a smaller
    ``doc_id``, or an earlier start in the same document; strings are compared
    in the input, not in what is left. A null text is empty. ``doc_id`` must
    identify a row; other columns are ignored.
    """
    spark = documents.sparkSession
    work = new_work_folder(spark, "passages")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    key = ["trigger", "phrase"]
    # One shuffle by trigger serves both the distinct phrases and the count of them for each trigger.
    repeated = stored(
        _parse(texts, once=True).repartition("trigger").groupBy(*key)
        .agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "at", "first", "strings")).alias("origin"))
        .withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("trigger")))
        .where("n > 1 OR variants > 1").select(*key, "n", "variants", "origin.*"), "phrases")

    dictionary = repeated.where("variants > 1")
    wanted = dictionary.groupBy("doc_id").agg(F.collect_list(F.struct(
        *key, "at", "first", "strings", (F.col("variants") > PHRASES_PER_TRIGGER).alias("common"))).alias("phrases"))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), dictionary.count() // PHRASES_PER_SHARD)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, data, own in batch[["doc_id", "data", "phrases"]][at:at + 500].itertuples(index=False):
                    data = unpacker.decompress(data)
                    rows += [(p["trigger"], p["phrase"], p["common"], doc_id, p["at"], p["first"],
                              data[p["first"]:p["first"] + p["strings"] + LENGTH - 1]) for p in own]
                yield pd.DataFrame(rows, columns=[*key, "common", "doc_id", "at", "first", "body"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "at"], ignore_index=True)
        group["spans"] = repeated_spans(list(group["body"]))
        return group.loc[group["spans"].map(len) > 0, [*key, "spans"]]

    bodies = stored(_compressed(texts).join(wanted, "doc_id").mapInPandas(
        cut, "trigger long, phrase long, common boolean, doc_id long, at long, first long, body binary"), "bodies")
    shared = stored(
        bodies.where("NOT common").select(*key, "doc_id", "at", "body")
        .groupBy(F.pmod(F.xxhash64("trigger"), F.lit(shards)))
        .applyInPandas(compare, "trigger long, phrase long, spans array<struct<low:int,high:int>>")
        .unionByName(_spans_of_common_triggers(bodies.where("common"))), "shared")

    origins = (repeated.join(shared, key, "left").where("n > 1 OR spans IS NOT NULL")
               .select(*key, F.col("doc_id").alias("origin_doc"), F.col("at").alias("origin_at"), "spans"))
    is_origin = (F.col("doc_id") == F.col("origin_doc")) & (F.col("at") == F.col("origin_at"))
    whole = F.array(F.struct(F.lit(0).alias("low"), (F.col("strings") + LENGTH - 1).alias("high")))
    cuts = (_parse(texts, once=False).join(origins, key)
            .select("doc_id", "first", F.explode(F.when(is_origin, F.col("spans")).otherwise(whole)).alias("span"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
                (F.col("first") + F.col("span.low")).alias("low"), (F.col("first") + F.col("span.high")).alias("high")))).alias("cuts")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc_id, data, own in zip(batch["doc_id"], batch["data"], batch["cuts"]):
                data, kept, end, spans = unpacker.decompress(data), [], 0, 0
                for c in own if own is not None else []:
                    if c["low"] > end or not spans:
                        kept.append(data[end:c["low"]])
                        spans += 1
                    end = max(end, c["high"])
                remaining = b"".join(kept) + data[end:]
                rows.append((doc_id, len(data), len(data) - len(remaining), spans, remaining))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "remaining"])

    return _compressed(texts).join(cuts, "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, remaining binary")


def run_passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Removed bytes and spans of each document, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))
